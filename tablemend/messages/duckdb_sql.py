"""Independent DuckDB SQL reference queries for the message jobs with their default options."""

DISTINCT_MESSAGES = """
SELECT DISTINCT ON (id) *,
    coalesce(list_bool_or([
        regexp_matches(translate(channel, 'DIRECTOH', 'directoh'), 'directoire|rh') FOR channel IN channel_names
    ]), false) AS confidential
FROM mail_message
"""

DELETED_THREADS = f"""
WITH RECURSIVE messages AS ({DISTINCT_MESSAGES}),
deleted AS (
    SELECT id, id AS origin_id, 0 AS depth FROM messages WHERE confidential
    UNION ALL
    SELECT reply.id, origin_id, depth + 1
    FROM deleted JOIN messages AS reply ON reply.parent_id = deleted.id AND NOT reply.confidential
)
FROM deleted
"""

RATING_LABELS = f"""
SELECT id, rating.score AS score, rating.rating_text AS old_text,
    CASE WHEN rating.score <= 6 THEN 'detractor' WHEN rating.score >= 9 THEN 'promoter' ELSE 'neutral'
    END AS rating_text
FROM ({DISTINCT_MESSAGES})
WHERE rating IS NOT NULL
"""

RATING_REQUEST_PARTS = f"""
SELECT
    m.id, if(p.lang IN ('fr_FR', 'de_DE'), p.lang, 'en_US') AS lang,
    coalesce(
        CASE p.lang WHEN 'fr_FR' THEN 'Bonjour ' WHEN 'de_DE' THEN 'Hallo ' ELSE 'Hello ' END || nullif(p.name, ''),
        'Hello'
    ) || ',' AS greeting,
    array_to_string(['/rate/' || m.rating.access_token || '/' || score FOR score IN range(11)], ' ') AS links,
    coalesce(m.rating.operator, '') <> '' AS operator_note,
    CASE
        WHEN m.rating.rating_status = 'stage' THEN 'thanks'
        WHEN m.rating.rating_status = 'periodic' AND p.lang = 'fr_FR' THEN 'regards'
        ELSE 'none'
    END AS closing
FROM ({DISTINCT_MESSAGES}) AS m LEFT JOIN res_partner AS p ON p.id = m.partner_id
WHERE m.rating.access_token <> ''
"""
