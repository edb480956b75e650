-- How many of the customers first invoiced in one month are invoiced again in each later month. A customer is
-- reduced to one row per month first, so the windows are bounded by the number of months.
WITH invoiced AS (
    SELECT DISTINCT partner_id, trunc(date, 'month') AS month
    FROM {account_move}
    WHERE move_type = 'out_invoice' AND state = 'posted' AND date IS NOT NULL AND partner_id IS NOT NULL
),
in_cohorts AS (
    SELECT month, min(month) OVER (PARTITION BY partner_id) AS cohort
    FROM invoiced
),
counted AS (
    SELECT
        cohort,
        12 * (year(month) - year(cohort)) + month(month) - month(cohort) AS months_since,
        count(*) AS customers
    FROM in_cohorts
    GROUP BY ALL
),
sized AS (
    SELECT *, max(customers) OVER (PARTITION BY cohort) AS cohort_size
    FROM counted
)
SELECT *, customers / cohort_size AS retention
FROM sized
