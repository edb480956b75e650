-- Monthly turnover of each company: the credit balance of revenue accounts (class 7) on posted entries.
SELECT company_id, month, CAST(coalesce(turnover, 0) AS DECIMAL(30, 6)) AS turnover, entries, customers
FROM {monthly_revenue}
