"""Independent DuckDB reference queries for the results of the streaming jobs once all input is processed."""

from tablemend.ledger.duckdb_sql import ENTRY_DECIMAL_PLACES, round_amount_sql
from tablemend.messages.duckdb_sql import DISTINCT_MESSAGES
from tablemend.payments.duckdb_sql import STATEMENT_RECORDS

MONTHLY_CASH_FLOW = f"""
SELECT
    bank, CAST(date_trunc('month', date) AS DATE) AS month, count(*) AS records,
    CAST(sum(if(amount > 0, amount, 0)) AS DECIMAL(30, 6)) AS money_in,
    CAST(sum(if(amount < 0, -amount, 0)) AS DECIMAL(30, 6)) AS money_out
FROM ({STATEMENT_RECORDS})
WHERE path IN (
    SELECT min(path) FROM file_store WHERE starts_with(path, 'statements/') GROUP BY left(path, 18), content
)
GROUP BY ALL
"""

NON_CONFIDENTIAL_MESSAGES = (
    f"SELECT id, date, model, body FROM ({DISTINCT_MESSAGES}) WHERE NOT confidential"
)

MONTHLY_NPS = f"""
SELECT
    CAST(date_trunc('month', date) AS DATE) AS month, rating.operator AS operator,
    count(*) FILTER (rating.score >= 9) AS promoters,
    count(*) FILTER (rating.score > 6 AND rating.score < 9) AS neutrals,
    count(*) FILTER (rating.score <= 6) AS detractors, 100 * (promoters - detractors) / count(*) AS nps
FROM ({DISTINCT_MESSAGES})
WHERE date IS NOT NULL AND rating.score BETWEEN 0 AND 10
GROUP BY 1, 2
"""

CURRENT_TEXTS = """
SELECT name, res_id, lang, id, value, state
FROM ir_translation
WHERE name IS NOT NULL AND res_id IS NOT NULL AND lang IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY name, res_id, lang ORDER BY write_date DESC NULLS LAST, id DESC) = 1
    AND value IS NOT NULL
"""

ENTRY_IMBALANCES = f"""
SELECT move_id, count(*) AS line_count, {round_amount_sql("sum(balance)")} AS imbalance, max(write_date) AS last_write
FROM account_move_line JOIN ({ENTRY_DECIMAL_PLACES}) USING (move_id)
GROUP BY move_id, places
HAVING imbalance <> 0
"""
