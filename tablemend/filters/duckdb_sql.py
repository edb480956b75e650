"""Independent DuckDB SQL reference queries for the saved-filter jobs with their default options."""

from tablemend.sources.duckdb_sql import LISTED_IDS


def _rewrite_domain_sql(domain: str) -> str:
    today = """'context_today().strftime("%Y-%m-%d")'"""
    return f"""
    CASE
        WHEN model_id = 'account.move' THEN ({domain})
            .replace('dummy_account_id', 'line_ids.account_id')
            .replace('reference', 'payment_reference')
            .replace('tax_line_ids', 'invoice_line_ids.tax_ids')
            .replace('("state", "=", "paid")', '("payment_state", "=", "paid")')
            .replace('''open''', '"posted"')
            .replace('"open"', '"posted"')
        WHEN model_id = 'contract.contract' THEN replace(replace({domain}, '"TODAY"', {today}), '''TODAY''', {today})
        WHEN model_id = 'crm.lead' THEN replace({domain}, '"TODAY"', {today})
        WHEN model_id = 'project.task' THEN replace({domain}, 'user_id', 'user_ids')
        WHEN model_id IN ('res.partner', 'res.users') THEN replace({domain}, 'customer', 'customer_rank')
        ELSE {domain}
    END
    """


def _remap_actions_sql(filters_table: str) -> str:
    return f"""
    SELECT
        f.* REPLACE (if(s.old IS NULL OR (s.module IS NOT NULL AND r.id IS NULL), f.action_id, r.res_id) AS action_id),
        CASE
            WHEN s.old IS NULL THEN 'kept' WHEN s.module IS NULL THEN 'cleared' WHEN r.id IS NULL THEN 'unresolved'
            ELSE 'remapped'
        END AS status
    FROM {filters_table} AS f
    LEFT JOIN (VALUES
        (133, NULL, NULL),
        (173, 'account', 'action_account_moves_all'),
        (210, 'account', 'action_move_out_invoice_type'),
        (362, 'crm', 'crm_lead_action_pipeline'),
        (363, 'crm', 'crm_lead_action_my_activities'),
        (399, 'mass_mailing', 'mailing_mailing_action_mail'),
        (699, 'stock', 'dashboard_open_quants'),
        (701, NULL, NULL),
        (1053, 'account', 'action_move_in_invoice_type'),
        (1063, 'account_asset_management', 'action_account_asset_report')
    ) AS s (old, module, name) ON s.old = f.action_id AND f.active
    LEFT JOIN ir_model_data AS r ON r.module = s.module AND r.name = s.name
    QUALIFY row_number() OVER (PARTITION BY f.id ORDER BY r.id) = 1
    """


REMAPPED_ACTIONS = (
    f"SELECT id, action_id, status FROM ({_remap_actions_sql('ir_filters')})"
)

REPAIRED_FILTERS = f"""
WITH listed AS ({LISTED_IDS}),
kept AS (
    SELECT *,
        active IS NOT TRUE AND id NOT IN (SELECT id FROM listed WHERE list_name = 'inactive_filters') AS reactivated
    FROM ir_filters
    WHERE id NOT IN (SELECT id FROM listed WHERE list_name = 'outdated_filters')
),
revived AS (
    SELECT * REPLACE (if(reactivated, {_rewrite_domain_sql("domain")}, domain) AS domain, active OR reactivated AS active)
    FROM kept
)
SELECT id, model_id, domain, action_id, active, reactivated FROM ({_remap_actions_sql("revived")})
"""

REWRITE_RERUN_COUNTS = f"""
SELECT model_id, count(*) AS filters, count(*) FILTER (once <> domain) AS changed_once,
    count(*) FILTER ({_rewrite_domain_sql("once")} <> once) AS changed_again
FROM (SELECT model_id, domain, {_rewrite_domain_sql("domain")} AS once FROM ir_filters)
GROUP BY model_id
"""

NARROWED_RULES = """
SELECT id, xmlid, narrowed AS domain,
    CAST(coalesce(if(chosen, len(string_split(domain, $$'id', 'child_of'$$)) - 1, 0), 0) AS INTEGER) AS replacements,
    coalesce(chosen AND contains(narrowed, 'child_of'), false) AS needs_review
FROM (
    SELECT *, model = 'res.partner' AS chosen,
        if(chosen, replace(domain, $$'id', 'child_of'$$, $$'parent_id', '='$$), domain) AS narrowed
    FROM ir_rule
)
LEFT JOIN (
    SELECT res_id, arg_min(module || '.' || name, id) AS xmlid FROM ir_model_data WHERE model = 'ir.rule' GROUP BY ALL
) ON res_id = id
"""
