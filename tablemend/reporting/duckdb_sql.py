"""DuckDB SQL reference implementations of the KPIs, independent of their definition files."""

_BOOKED = """
SELECT m.id AS move_id, m.company_id, m.partner_id, CAST(date_trunc('month', m.date) AS DATE) AS month, a.code,
    coalesce(l.balance, 0) AS balance
FROM account_move_line AS l JOIN account_move AS m ON m.id = l.move_id JOIN account_account AS a ON a.id = l.account_id
WHERE m.state = 'posted' AND m.date IS NOT NULL AND m.company_id IS NOT NULL
"""

_FISCAL_YEAR = "CAST(year(month) + if(month(month) >= 9, 1, 0) AS INTEGER)"

MONTHLY_TURNOVER = f"""
SELECT company_id, month, CAST(-sum(balance) AS DECIMAL(30, 6)) AS turnover, count(DISTINCT move_id) AS entries,
    count(DISTINCT partner_id) AS customers
FROM ({_BOOKED})
WHERE code LIKE '7%'
GROUP BY ALL
"""

CUMULATIVE_TURNOVER = f"""
WITH booked AS ({MONTHLY_TURNOVER}),
months AS (
    SELECT company_id, CAST(unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH)) AS DATE) AS month
    FROM booked
    GROUP BY company_id
)
SELECT *, CAST(sum(turnover) OVER (PARTITION BY company_id, fiscal_year ORDER BY month) AS DECIMAL(30, 6)) AS cumulated
FROM (
    SELECT company_id, month, {_FISCAL_YEAR} AS fiscal_year, coalesce(turnover, 0) AS turnover
    FROM months LEFT JOIN booked USING (company_id, month)
)
"""

EXPENSE_SHARES = f"""
SELECT *, expenses / nullif(sum(expenses) OVER (PARTITION BY company_id, fiscal_year), 0) AS share
FROM (
    SELECT company_id, {_FISCAL_YEAR} AS fiscal_year, code[:2] AS account_group,
        CAST(sum(balance) AS DECIMAL(30, 6)) AS expenses
    FROM ({_BOOKED})
    WHERE code LIKE '6%'
    GROUP BY ALL
)
"""

COHORT_RETENTION = """
WITH invoices AS (
    SELECT partner_id, date, CAST(date_trunc('month', min(date) OVER (PARTITION BY partner_id)) AS DATE) AS cohort
    FROM account_move
    WHERE move_type = 'out_invoice' AND state = 'posted' AND date IS NOT NULL AND partner_id IS NOT NULL
),
cohorts AS (SELECT cohort, count(DISTINCT partner_id) AS cohort_size FROM invoices GROUP BY cohort)
SELECT cohort, CAST(date_diff('month', cohort, date) AS INTEGER) AS months_since,
    count(DISTINCT partner_id) AS customers, cohort_size, customers / cohort_size AS retention
FROM invoices JOIN cohorts USING (cohort)
GROUP BY cohort, months_since, cohort_size
"""

PRODUCT_SALES = """
SELECT
    m.company_id, l.product_id,
    CASE WHEN p.id IS NULL THEN 'unknown' WHEN p.is_company OR parent.is_company THEN 'b2b' ELSE 'b2c' END AS market,
    count(DISTINCT m.id) FILTER (move_type = 'out_invoice') AS orders,
    count(DISTINCT m.id) FILTER (move_type = 'out_refund') AS refunds,
    CAST(sum(price_subtotal * if(move_type = 'out_refund', -1, 1)) AS DECIMAL(30, 6)) AS net_amount
FROM account_move_line AS l
JOIN account_move AS m ON m.id = l.move_id
LEFT JOIN res_partner AS p ON p.id = m.partner_id
LEFT JOIN res_partner AS parent ON parent.id = p.parent_id
WHERE display_type = 'product' AND product_id IS NOT NULL AND price_subtotal IS NOT NULL
    AND state = 'posted' AND move_type IN ('out_invoice', 'out_refund')
GROUP BY ALL
"""

REFRESHED_TABLES = f"""
SELECT 'kpi_expenses' AS table_name, 2 AS weight, 1 AS position, count(*) AS row_count FROM ({EXPENSE_SHARES})
UNION ALL SELECT 'kpi_turnover_cumulated', 2, 2, count(*) FROM ({CUMULATIVE_TURNOVER})
UNION ALL SELECT 'kpi_customer_fidelity', 2, 3, count(*) FROM ({COHORT_RETENTION})
UNION ALL SELECT 'kpi_turnover', 1, 4, count(*) FROM ({MONTHLY_TURNOVER})
UNION ALL SELECT 'kpi_orders_by_product', 0, 5, count(*) FROM ({PRODUCT_SALES})
"""
