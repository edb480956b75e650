-- Turnover cumulated over the fiscal year, which ends on 31 August, for every month from a company's first to its
-- last revenue. The windows run over monthly totals, not over lines.
WITH booked AS (
    SELECT company_id, month AS booked_month, coalesce(turnover, 0) AS amount
    FROM {monthly_revenue}
),
stretches AS (
    SELECT *, add_months(lead(booked_month) OVER (PARTITION BY company_id ORDER BY booked_month), -1) AS last_month
    FROM booked
),
months AS (
    SELECT
        company_id,
        month,
        year(add_months(month, 4)) AS fiscal_year,
        CAST(if(month = booked_month, amount, 0) AS DECIMAL(30, 6)) AS turnover
    FROM stretches
    LATERAL VIEW explode(sequence(booked_month, coalesce(last_month, booked_month), INTERVAL 1 MONTH)) AS month
)
SELECT *, CAST(sum(turnover) OVER (PARTITION BY company_id, fiscal_year ORDER BY month) AS DECIMAL(30, 6)) AS cumulated
FROM months
