"""Independent DuckDB reference queries for the partner jobs with their default options."""

_USERS = """
SELECT partner_id, CAST(place AS INTEGER) AS user_no, person.login, person.group_names
FROM (SELECT id AS partner_id, unnest(users) AS person, generate_subscripts(users, 1) AS place FROM res_partner)
WHERE person IS NOT NULL
"""

USER_GROUPS = f"""
WITH held AS (SELECT partner_id, user_no, unnest(group_names) AS group_name FROM ({_USERS}))
SELECT partner_id, user_no, group_name, bool_and(granted) AS added
FROM (
    SELECT *, false AS granted FROM held WHERE group_name IS NOT NULL
    UNION ALL
    SELECT partner_id, user_no, 'shipping.group_print_label', true FROM held
    WHERE group_name IN ('role.logistics', 'role.support', 'role.contracts', 'role.sales', 'role.admin', 'role.board')
    UNION ALL
    SELECT partner_id, user_no, 'base.group_allow_export', true FROM held WHERE group_name = 'base.group_user'
)
GROUP BY ALL
"""

USERS_WITH_ROLE_LINES = f"""
WITH users AS (SELECT *, row_number() OVER (ORDER BY partner_id, user_no) AS user_id FROM ({_USERS})),
roles AS (
    SELECT user_id, group_name, row_number() OVER (ORDER BY user_id, place) AS role_line_id
    FROM (SELECT user_id, unnest(group_names) AS group_name, generate_subscripts(group_names, 1) AS place FROM users)
    WHERE group_name IS NOT NULL
)
SELECT user_id, role_line_id, partner_id, login, group_name FROM users LEFT JOIN roles USING (user_id)
"""

PRUNED_CHANNEL_LINKS = f"""
WITH links AS (
    SELECT 'member' AS kind, unnest(channel_ids) AS channel_id, id AS partner_id FROM res_partner
    UNION
    SELECT 'follower', unnest([f.res_id FOR f IN follows IF f.res_model = 'mail.channel']), id FROM res_partner
),
targets AS (SELECT mail_channel_id AS channel_id FROM res_partner WHERE mail_channel_id IS NOT NULL UNION SELECT 289),
leaving AS (
    SELECT id FROM res_partner WHERE active IS NOT TRUE
    UNION
    SELECT partner_id FROM ({_USERS}) WHERE list_contains(group_names, 'base.group_user')
)
FROM links WHERE channel_id IS NOT NULL AND NOT (channel_id IN (FROM targets) AND partner_id IN (FROM leaving))
UNION ALL
SELECT 'member', channel_id, (SELECT coalesce(max(id), 0) + 1 FROM res_partner) FROM targets
"""

PARTNER_ROOTS = """
WITH RECURSIVE rooted AS (
    SELECT id, id AS root_id, 0 AS depth, if(parent_id IS NULL, 'ok', 'orphan') AS status
    FROM res_partner
    WHERE parent_id IS NULL OR parent_id NOT IN (SELECT id FROM res_partner)
    UNION ALL
    SELECT child.id, root_id, depth + 1, status FROM rooted JOIN res_partner AS child ON child.parent_id = rooted.id
)
SELECT id, root_id, depth, coalesce(status, 'cycle') AS status FROM res_partner LEFT JOIN rooted USING (id)
"""

VISIBLE_CONTACTS = """
WITH RECURSIVE visible AS (
    SELECT id AS partner_id, id, parent_id FROM res_partner WHERE is_company
    UNION
    SELECT partner_id, child.id, child.parent_id FROM visible JOIN res_partner AS child ON child.parent_id = visible.id
)
SELECT partner_id, count(*) AS visible_before, count(*) FILTER (parent_id = partner_id) AS visible_after,
    visible_before - visible_after AS lost
FROM visible
GROUP BY partner_id
"""

PARTNER_SELECTIONS = f"""
SELECT 'archived' AS selection, id AS partner_id, name FROM res_partner WHERE active IS NOT TRUE
UNION ALL
SELECT 'live_without_user', id, name FROM res_partner WHERE active AND id NOT IN (SELECT partner_id FROM ({_USERS}))
UNION ALL
SELECT 'with_grouped_line', id, name FROM res_partner
WHERE id IN (
    SELECT m.partner_id FROM account_move AS m JOIN account_move_line AS l ON l.move_id = m.id
    WHERE contains(l.name, '(OLD GROUPED ITEM)')
)
"""
