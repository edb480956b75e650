"""Independent DuckDB SQL reference queries for the snapshot jobs with their default options."""

from collections.abc import Iterable

from tablemend.messages.duckdb_sql import DISTINCT_MESSAGES
from tablemend.sources.duckdb_sql import FILE_TEXTS
from tablemend.sources.schemas import ALL_TABLES, DATABASE_TABLES

SANITIZED_RECORDS = f"""
WITH stubs (model, name, value) AS (
    VALUES
        ('ir.mail_server', 'mail-devel', NULL),
        ('fetchmail.server', 'mail-devel', NULL),
        ('ir.config_parameter', 'web.base.url', 'https://test.invalid'),
        ('ir.config_parameter', 'campaign.base_url', 'deactivated')
)
SELECT 'mail.message' AS model, id AS owner_id, record_name AS name, NULL AS value, NULL AS active
FROM ({DISTINCT_MESSAGES})
WHERE NOT confidential
UNION ALL
SELECT s.model, id, s.name, if(s.model = 'website', 'https://test.invalid', s.value),
    if(s.model = 'ir.cron', false, s.active)
FROM (SELECT id, unnest(settings) AS s FROM res_company)
WHERE s IS NOT NULL
    AND NOT EXISTS (FROM stubs WHERE stubs.model = s.model AND (stubs.value IS NULL OR stubs.name = s.name))
UNION ALL
SELECT model, id, stubs.name, value, true FROM res_company, stubs
"""

SYNC_ACTIONS = """
SELECT rel_path,
    CASE WHEN old.content IS NULL THEN 'add' WHEN new.content IS NULL THEN 'delete' ELSE 'replace' END AS action,
    octet_length(new.content) AS size_bytes, sha256(new.content) AS sha256
FROM (SELECT path[8:] AS rel_path, content FROM file_store WHERE starts_with(path, 'backup/')) AS new
FULL JOIN (SELECT path[7:] AS rel_path, content FROM file_store WHERE starts_with(path, 'local/')) AS old
    USING (rel_path)
WHERE new.content IS DISTINCT FROM old.content
"""

_FOREIGN_KEYS = [
    ("account_move_line", "move_id", "account_move", "true"),
    ("account_asset_line", "move_id", "account_move", "true"),
    ("account_move_line", "account_id", "account_account", "true"),
    ("res_partner", "account_id", "account_account", "true"),
    ("account_move_line", "partner_id", "res_partner", "true"),
    ("account_move", "partner_id", "res_partner", "true"),
    ("res_partner", "parent_id", "res_partner", "true"),
    ("account_move", "company_id", "res_company", "true"),
] + [
    (table, "res_id", model.replace(".", "_"), condition)
    for model in ("account.account", "res.partner", "mail.template")
    for table, condition in (
        ("ir_model_data", f"model = '{model}'"),
        ("ir_translation", f"name LIKE '{model},%'"),
    )
]

DANGLING_REFERENCES = " UNION ALL ".join(f"""
    SELECT '{table}.{column}' AS reference, id, '{target}' AS target_table, {column} AS missing_id
    FROM {table}
    WHERE {condition} AND {column} IS NOT NULL AND {column} NOT IN (SELECT id FROM {target})
    """ for table, column, target, condition in _FOREIGN_KEYS)

CHECKED_TOKENS = rf"""
SELECT *,
    CASE
        WHEN id IS NULL THEN 'bad'
        WHEN list_name = 'outdated_templates' THEN if(id IN (SELECT id FROM mail_template), 'found', 'unknown')
        ELSE if(id IN (SELECT id FROM ir_filters), 'found', 'unknown')
    END AS status
FROM (
    SELECT list_name, token, if(regexp_full_match(token, '[0-9]{{1,18}}'), TRY_CAST(token AS BIGINT), NULL) AS id,
        count(*) AS occurrences
    FROM (
        SELECT split_part(path, '/', 2) AS list_name, unnest(regexp_extract_all(text, '[^ \t\n\v\f\r]+')) AS token
        FROM ({FILE_TEXTS})
        WHERE regexp_matches(path, '^lists/(outdated_filters|inactive_filters|outdated_templates)/')
    )
    GROUP BY list_name, token
)
"""

_JOURNALS = "res_company.journals"
_METHOD_LINES = "res_company.method_lines"

_TARGET_IDS = {table: f"SELECT id FROM {table}" for table in DATABASE_TABLES} | {
    _JOURNALS: "SELECT unnest([j.id FOR j IN journals IF j.id IS NOT NULL]) FROM res_company",
    _METHOD_LINES: "SELECT unnest([l.id FOR l IN method_lines IF l.id IS NOT NULL]) FROM res_company",
}

_REPAIRED_KEYS = [
    ("account_move_line", "move_id", "account_move", "true", "keep"),
    ("account_move_line", "account_id", "account_account", "true", "keep"),
    ("account_move_line", "journal_id", _JOURNALS, "true", "keep"),
    ("account_move_line", "partner_id", "res_partner", "true", "clear"),
    ("account_move", "company_id", "res_company", "true", "keep"),
    ("account_move", "journal_id", _JOURNALS, "true", "keep"),
    ("account_move", "payment_method_line_id", _METHOD_LINES, "true", "keep"),
    ("account_move", "partner_id", "res_partner", "true", "clear"),
    ("account_asset_line", "move_id", "account_move", "true", "clear"),
    ("account_asset_profile", "journal_id", _JOURNALS, "true", "keep"),
    ("res_partner", "account_id", "account_account", "true", "clear"),
    ("res_partner", "parent_id", "res_partner", "true", "clear"),
    ("mail_message", "partner_id", "res_partner", "true", "clear"),
    ("mail_message", "parent_id", "mail_message", "true", "clear"),
    ("ir_ui_view", "inherit_id", "ir_ui_view", "true", "keep"),
] + [
    (table, "res_id", target, f"replace({model}, '.', '_') = '{target}'", "delete")
    for table, model in (
        ("ir_model_data", "model"),
        ("ir_translation", "regexp_extract(name, '^([^,]*),', 1)"),
    )
    for target in DATABASE_TABLES
    if target not in ("ir_model_data", "ir_translation")
]

REFERENCE_REPAIRS = " UNION ALL ".join(f"""
    SELECT DISTINCT '{table}.{column}' AS reference, id, '{target}' AS target_table, {column} AS missing_id,
        '{action}' AS action
    FROM {table}
    WHERE {condition} AND {column} IS NOT NULL AND {column} NOT IN ({_TARGET_IDS[target]})
    """ for table, column, target, condition, action in _REPAIRED_KEYS)

_TABLE_SIZES = " UNION ALL ".join(
    f"SELECT '{table}' AS table_name, count(*) AS n FROM {table}"
    for table in ALL_TABLES
)

REFERENCE_REPAIR_COUNTS = f"""
SELECT table_name, n AS rows_before, n - count(*) FILTER (is_deleted) AS rows_after, 0 AS inserted,
    count(*) FILTER (is_deleted) AS deleted, count(*) FILTER (NOT is_deleted) AS changed
FROM ({_TABLE_SIZES})
LEFT JOIN (
    SELECT split_part(reference, '.', 1) AS table_name, id, bool_or(action = 'delete') AS is_deleted
    FROM ({REFERENCE_REPAIRS})
    WHERE action <> 'keep'
    GROUP BY ALL
) USING (table_name)
GROUP BY table_name, n
"""

TABLE_STATS = " UNION ALL ".join(f"""
    SELECT '{table}' AS table_name, count(*) AS row_count, count(DISTINCT id) AS distinct_ids,
        min(id) AS min_id, max(id) AS max_id
    FROM {table}
    """ for table in DATABASE_TABLES)


def build_column_aggregates_sql(table: str, source_sql: str, *aggregates: str) -> str:
    """Build a query for (table_name, column_name, figures), listing the ``COLUMNS(*)`` aggregates of each column."""
    return f"""
    SELECT '{table}' AS table_name, column_name, figures
    FROM (UNPIVOT (SELECT [{", ".join(aggregates)}] FROM ({source_sql})) ON COLUMNS(*) INTO NAME column_name VALUE figures)
    """


def build_column_profile_sql(tables: Iterable[str]) -> str:
    """Build a query that profiles the columns of the given tables."""
    length_sql = """CASE typeof(any_value(COLUMNS(*)))
        WHEN 'VARCHAR' THEN CAST(coalesce(sum(length(CAST(COLUMNS(*) AS VARCHAR))), 0) AS BIGINT)
    END"""
    queries = (
        build_column_aggregates_sql(
            table, f"FROM {table}", "count(*)", "count(COLUMNS(*))", length_sql
        )
        for table in tables
    )
    return f"""
    SELECT table_name, column_name, figures[1] AS row_count, figures[1] - figures[2] AS null_count,
        figures[3] AS text_length
    FROM ({" UNION ALL ".join(queries)})
    """


PATCHED_CONFIGURATION = """
WITH gateway AS (
    SELECT name, CAST(arg_min_null(res_id, id) AS VARCHAR) AS res_id FROM ir_model_data WHERE module = 'gateway'
    GROUP BY ALL
),
parameters (name, value) AS (
    SELECT 'support.subscribed_roles', 'role.support'
    UNION ALL SELECT 'payment.provider_id', (SELECT res_id FROM gateway WHERE name = 'payment_acquirer')
    UNION ALL SELECT 'payment.redirect_form_view_id', (SELECT res_id FROM gateway WHERE name = 'redirect_form')
)
SELECT 'res_partner' AS table_name, coalesce(max(id), 0) + 1 AS id, 'parent_id' AS name,
    CAST(min(id) FILTER (active AND is_company) AS VARCHAR) AS value
FROM res_partner
UNION ALL
SELECT 'res_company', id, s.name, 'https://' || s.name || '.test.invalid'
FROM (SELECT id, unnest(settings) AS s FROM res_company)
WHERE s.model = 'website' AND s.name IN ('shop', 'pro')
UNION ALL
SELECT 'res_company', id, parameters.* FROM res_company, parameters
UNION ALL
SELECT 'ir_model_fields', id, 'translate', 'true'
FROM ir_model_fields
WHERE model = 'product.template' AND name = 'sale_line_warn_msg' OR model = 'website' AND name = 'name'
"""
