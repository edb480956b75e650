"""DuckDB reference queries for the full migration, composed from the reference queries of its jobs."""

from tablemend.filters.duckdb_sql import REPAIRED_FILTERS
from tablemend.ledger import duckdb_sql as ledger
from tablemend.payments.duckdb_sql import ASSIGNED_METHOD_LINES, RECONCILED_FLAGS
from tablemend.registry.duckdb_sql import RENAMED_EXTERNAL_IDS, RETIRED_ROWS
from tablemend.snapshots.duckdb_sql import build_column_aggregates_sql
from tablemend.sources.schemas import DATABASE_TABLES
from tablemend.translations.duckdb_sql import (
    TRANSLATED_ACCOUNT_NAMES,
    TRANSLATION_STATES,
)

CHANGED_VALUES = " UNION ALL ".join(
    f"""
    SELECT {step} AS step, '{table}' AS table_name, old.id, '{column}' AS column_name,
        CAST(old.{column} AS VARCHAR) AS old_value, CAST(new.{column} AS VARCHAR) AS new_value
    FROM {table} AS old JOIN ({query}) AS new ON new.{join_key} = old.id
    WHERE old.{column} IS DISTINCT FROM new.{column}
    """
    for step, table, column, query, join_key in (
        (2, "account_move_line", "account_root_id", ledger.FILLED_ACCOUNT_ROOTS, "id"),
        (3, "ir_translation", "state", TRANSLATION_STATES, "id"),
        (3, "account_move", "is_reconciled", RECONCILED_FLAGS, "move_id"),
        (4, "account_move", "payment_method_line_id", ASSIGNED_METHOD_LINES, "move_id"),
    )
)

MIGRATED_LINES = ledger.repaired(f"""(
    SELECT l.* REPLACE (
        roots.account_root_id AS account_root_id,
        if(l.journal_id IN (2, 3) AND l.move_id IN ({ledger.DEPRECIATION_IDS}), 900, l.journal_id) AS journal_id
    )
    FROM account_move_line AS l JOIN ({ledger.FILLED_ACCOUNT_ROOTS}) AS roots ON roots.id = l.id
)""")

MIGRATED_ENTRIES = f"""
SELECT m.* REPLACE (
    coalesce(bank.is_reconciled, m.is_reconciled) AS is_reconciled,
    coalesce(payment.payment_method_line_id, m.payment_method_line_id) AS payment_method_line_id,
    if(d.id IS NULL, m.journal_id, if(m.journal_id IN (2, 3, 900), 900, NULL)) AS journal_id,
    coalesce(d.name, m.name) AS name, if(d.id IS NULL, m.ref, d.ref) AS ref,
    coalesce(d.sequence_prefix, m.sequence_prefix) AS sequence_prefix,
    coalesce(d.sequence_number, m.sequence_number) AS sequence_number
)
FROM account_move AS m
LEFT JOIN ({RECONCILED_FLAGS}) AS bank ON bank.move_id = m.id
LEFT JOIN ({ASSIGNED_METHOD_LINES}) AS payment ON payment.move_id = m.id
LEFT JOIN ({ledger.DEPRECIATION_NUMBERS}) AS d ON d.id = m.id
"""

MIGRATED_ACCOUNTS = f"""
SELECT a.* REPLACE (replace(a.code, '-', '.') AS code, t.name AS name)
FROM account_account AS a JOIN ({TRANSLATED_ACCOUNT_NAMES}) AS t ON t.id = a.id
"""

_REGISTRY_BEFORE_LAST_STEP = f"""
SELECT * EXCLUDE (status)
FROM ({RENAMED_EXTERNAL_IDS})
WHERE id NOT IN (SELECT id FROM ({RETIRED_ROWS}) WHERE table_name = 'ir_model_data')
"""

MIGRATED_FILTERS = f"""
WITH registry AS ({_REGISTRY_BEFORE_LAST_STEP})
SELECT f.* REPLACE (r.domain AS domain, r.action_id AS action_id, r.active AS active)
FROM ir_filters AS f JOIN (WITH ir_model_data AS (FROM registry) FROM ({REPAIRED_FILTERS})) AS r ON r.id = f.id
"""

MIGRATED_REGISTRY = f"""
FROM ({_REGISTRY_BEFORE_LAST_STEP})
WHERE module NOT IN ('account_invoice_view_payment', 'crm_phone', 'mass_operation_abstract')
"""

MIGRATED_TRANSLATIONS = f"""
SELECT t.* REPLACE (s.state AS state) FROM ir_translation AS t JOIN ({TRANSLATION_STATES}) AS s ON s.id = t.id
"""

MIGRATED_TABLES = {
    "account_move": MIGRATED_ENTRIES,
    "account_move_line": MIGRATED_LINES,
    "account_account": MIGRATED_ACCOUNTS,
    "ir_filters": MIGRATED_FILTERS,
    "ir_model_data": MIGRATED_REGISTRY,
    "ir_translation": MIGRATED_TRANSLATIONS,
}

MIGRATION_SUMMARY = " UNION ALL ".join(f"""
    SELECT '{table}' AS table_name, count(*) AS rows_before, count(new.id) AS rows_after,
        rows_before - rows_after AS deleted, count(new.id) FILTER (old IS DISTINCT FROM new) AS changed
    FROM {table} AS old LEFT JOIN ({query}) AS new ON new.id = old.id
    """ for table, query in MIGRATED_TABLES.items())


def _build_unnest_sql(table: str, column: str, foreign_key: str) -> str:
    return f"SELECT {foreign_key}, e.* FROM (SELECT id AS {foreign_key}, unnest({column}) AS e FROM {table}) WHERE e IS NOT NULL"


# Expected tables after the upgrade to the flat schema. Account names are in ACCOUNT_NAME_TEXTS, one row per language.
FLAT_TABLES = {table: f"FROM {table}" for table in DATABASE_TABLES} | {
    "account_move": """
        SELECT * EXCLUDE (payment_id, payment_type, payment_method_id, payment_method_line_id, statement_line_id,
                          is_reconciled)
        FROM account_move
    """,
    "account_payment": f"""
        SELECT a.move_id, a.payment_id, payment_type, payment_method_id, a.payment_method_line_id
        FROM ({ASSIGNED_METHOD_LINES}) AS a JOIN account_move AS m ON m.id = a.move_id
    """,
    "account_bank_statement_line": f"SELECT move_id, statement_line_id, is_reconciled FROM ({RECONCILED_FLAGS})",
    "res_company": "SELECT id, name, currency FROM res_company",
    "account_journal": _build_unnest_sql("res_company", "journals", "company_id"),
    "account_payment_method_line": _build_unnest_sql(
        "res_company", "method_lines", "company_id"
    ),
    "res_company_setting": _build_unnest_sql("res_company", "settings", "company_id"),
    "res_partner": "SELECT * EXCLUDE (users, follows, channel_ids) FROM res_partner",
    "res_users": _build_unnest_sql("res_partner", "users", "partner_id"),
    "mail_followers": _build_unnest_sql("res_partner", "follows", "partner_id"),
    "mail_channel_member": """
        FROM (SELECT id AS partner_id, unnest(channel_ids) AS channel_id FROM res_partner) WHERE channel_id IS NOT NULL
    """,
    "mail_message": "SELECT * EXCLUDE (rating) FROM mail_message",
    "rating_rating": "SELECT DISTINCT id AS message_id, rating.* FROM mail_message WHERE rating IS NOT NULL",
    "account_account": "SELECT * EXCLUDE (name) FROM account_account",
    "mail_template": f"""
        FROM mail_template WHERE id NOT IN (SELECT id FROM ({RETIRED_ROWS}) WHERE table_name = 'mail_template')
    """,
    "ir_model_data": _REGISTRY_BEFORE_LAST_STEP,
    "ir_filters": MIGRATED_FILTERS,
}

ACCOUNT_NAME_TEXTS = """
SELECT id, lang, arg_min(text, place) AS text
FROM (
    SELECT id, 'en_US' AS lang, name AS text, [0] AS place FROM account_account WHERE name IS NOT NULL
    UNION ALL
    SELECT res_id, lang, value, [1, id] FROM ir_translation
    WHERE name = 'account.account,name' AND state = 'translated' AND lang IS NOT NULL AND value <> ''
        AND res_id IN (SELECT id FROM account_account)
)
GROUP BY ALL
"""

_FLAT_COLUMN_STATS = " UNION ALL ".join(
    build_column_aggregates_sql(
        table, query, "count(*)", "count(COLUMNS(*))", "count(DISTINCT COLUMNS(*))"
    )
    for table, query in FLAT_TABLES.items()
)

FLAT_COLUMN_COUNTS = f"""
SELECT table_name, column_name, figures[1] AS row_count, figures[2] AS value_count, figures[3] AS distinct_count
FROM ({_FLAT_COLUMN_STATS})
UNION ALL
SELECT 'account_account', 'name', (SELECT count(*) FROM account_account), count(*), count(DISTINCT text)
FROM ({ACCOUNT_NAME_TEXTS})
"""
