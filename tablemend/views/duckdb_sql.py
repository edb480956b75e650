"""Independent DuckDB reference queries for the view jobs with their default options."""

DELETED_VIEWS = """
WITH RECURSIVE judged AS (
    SELECT id, inherit_id, CASE
        WHEN name IN ('phonecall.res.partner.form', 'crm_phone.crm_lead.form', 'crm.phone.preferences.option.view',
                      'crm.phone.res.users.form', 'automated_control.base_automation') THEN 'listed'
        WHEN inherit_id NOT IN (SELECT id FROM ir_ui_view) THEN 'no_parent'
    END AS reason
    FROM ir_ui_view
),
doomed AS (
    SELECT id, reason, id AS origin_id, 0 AS depth FROM judged WHERE reason IS NOT NULL
    UNION ALL
    SELECT j.id, 'inherits', origin_id, depth + 1
    FROM doomed AS d JOIN judged AS j ON j.inherit_id = d.id AND j.reason IS NULL
)
SELECT *, (SELECT count(*) FROM ir_model_data WHERE model = 'ir.ui.view' AND res_id = doomed.id) AS aliases
FROM doomed
"""

EXTENSION_ORDER = """
WITH RECURSIVE named AS (SELECT module, res_id FROM ir_model_data WHERE model = 'ir.ui.view'),
views AS (
    SELECT id, inherit_id,
        if(id IN (SELECT res_id FROM named WHERE module = 'shop_b2b'), 99, priority) AS priority,
        if(id IN (SELECT res_id FROM named WHERE module = 'self_help'), false, active) AS active
    FROM ir_ui_view
),
applying AS (
    SELECT id, id AS base_id, [id] AS way FROM views WHERE active AND inherit_id IS NULL
    UNION ALL
    SELECT v.id, base_id, way || [coalesce(v.priority, 1099511627776), v.id]
    FROM applying AS a JOIN views AS v ON v.inherit_id = a.id AND v.active
)
SELECT id, priority, active, base_id, position
FROM views
LEFT JOIN (SELECT id, base_id, row_number() OVER (PARTITION BY base_id ORDER BY way) AS position FROM applying)
    USING (id)
"""
