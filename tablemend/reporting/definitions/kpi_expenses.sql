-- Expenses (accounts of class 6) on posted entries by company, fiscal year and two-character account group, with
-- each group's share of its year. The fiscal year ends on 31 August. The window runs over the groups' totals.
WITH yearly AS (
    SELECT
        company_id,
        year(add_months(date, 4)) AS fiscal_year,
        account_group,
        CAST(coalesce(sum(balance), 0) AS DECIMAL(30, 6)) AS expenses
    FROM {entry_expenses}
    GROUP BY ALL
)
SELECT *, try_divide(double(expenses), double(sum(expenses) OVER (PARTITION BY company_id, fiscal_year))) AS share
FROM yearly
