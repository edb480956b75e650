"""Independent DuckDB SQL reference implementations of the registry jobs with their default options."""

RESOLVED_TEMPLATE_NAMES = """
SELECT m.id, m.template_xmlid,
    CASE WHEN dot = 0 THEN 'malformed' WHEN r.id IS NULL THEN 'unknown' ELSE 'resolved' END AS status, r.model, r.res_id
FROM (
    SELECT DISTINCT id, template_xmlid, strpos(template_xmlid, '.') AS dot
    FROM mail_message
    WHERE template_xmlid IS NOT NULL
) AS m
LEFT JOIN ir_model_data AS r
    ON r.module = if(dot > 0, left(template_xmlid, dot - 1), NULL) AND r.name = substr(template_xmlid, dot + 1)
QUALIFY row_number() OVER (PARTITION BY m.id ORDER BY r.id) = 1
"""

RENAMED_EXTERNAL_IDS = """
WITH proposed AS (
    SELECT *,
        CASE
            WHEN module = 'team_manager' AND name = 'group_customer_admin' THEN 'manager_base'
            WHEN module = 'shop_b2b' AND name = 'b2b_website' THEN 'site_b2b'
            WHEN module = 'self_help' AND starts_with(name, 'stage_') THEN 'support'
            ELSE module
        END AS new_module,
        CASE
            WHEN module = 'l10n_fr' AND name = '1_pcg_58' AND model = 'account.account' THEN '1_pcg_58_'
            WHEN module = 'gateway' AND name = 'payment_acquirer' THEN 'payment_provider'
            ELSE name
        END AS new_name
    FROM ir_model_data
),
decided AS (
    SELECT *,
        CASE
            WHEN new_module = module AND new_name = name THEN 'kept'
            WHEN EXISTS (FROM ir_model_data AS r WHERE r.module = p.new_module AND r.name = p.new_name) THEN 'collision'
            ELSE 'renamed'
        END AS status
    FROM proposed AS p
)
SELECT id, if(status = 'renamed', new_module, module) AS module, if(status = 'renamed', new_name, name) AS name,
    model, res_id, status
FROM decided
"""

REGISTERED_PARTNERS = """
SELECT partner_id, name, if(taken, 'conflict', 'added') AS status,
    if(taken, NULL, highest + row_number() OVER (PARTITION BY taken ORDER BY partner_id)) AS registry_id
FROM (
    SELECT id AS partner_id, 'res_partner_' || id AS name, (SELECT coalesce(max(id), 0) FROM ir_model_data) AS highest,
        EXISTS (FROM ir_model_data AS r WHERE r.module = '__export__' AND r.name = 'res_partner_' || p.id) AS taken
    FROM res_partner AS p
    WHERE NOT EXISTS (FROM ir_model_data AS r WHERE r.model = 'res.partner' AND r.res_id = p.id)
)
"""

RETIRED_ROWS = """
WITH names AS (FROM ir_model_data WHERE model = 'mail.template')
SELECT 'mail_template' AS table_name, id FROM mail_template
WHERE id IN (SELECT res_id FROM names WHERE module IN ('legacy_sms', 'old_billing'))
UNION ALL
SELECT 'ir_model_data', id FROM names
WHERE module IN ('legacy_sms', 'old_billing') OR res_id IN (SELECT res_id FROM names WHERE module = 'old_billing')
"""

UNINSTALLED_RECORDS = """
SELECT
    model, res_id,
    count(*) FILTER (module IN ('account_invoice_view_payment', 'crm_phone', 'mass_operation_abstract')) AS own_names,
    count(*) - own_names AS other_names, if(other_names = 0, 'delete', 'keep') AS action,
    other_names = 0 AND model = 'mail.template' AND res_id IN (SELECT id FROM mail_template) AS removed
FROM ir_model_data
WHERE res_id IS NOT NULL
GROUP BY model, res_id
HAVING own_names > 0
"""
