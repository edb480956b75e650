"""DuckDB SQL queries over the file store, serving as an independent reference implementation of the file readers."""

FILE_TEXTS = "SELECT path, try(decode(content)) AS text FROM file_store"

# Any non-ASCII byte invalidates its token, so whitespace and digits are matched on the hex-encoded file content.
LISTED_IDS = r"""
SELECT split_part(path, '/', 2) AS list_name, CAST(decode(unhex(replace(token, ',', ''))) AS BIGINT) AS id
FROM (
    SELECT path, unnest(regexp_split_to_array(regexp_replace(hex(content), '(..)', '\1,', 'g'), '(20|09|0A|0B|0C|0D),'))
    FROM file_store
    WHERE path LIKE 'lists/%/%'
) AS tokens (path, token)
WHERE regexp_full_match(token, '(3[0-9],){1,18}')
"""

APPROVED_TEXTS = rf"""
SELECT CAST(regexp_extract(path, '[0-9]+') AS BIGINT) AS template_id, path[-9:-5] AS lang, text
FROM ({FILE_TEXTS})
WHERE regexp_full_match(path, 'approved/[1-9][0-9]{{0,17}}_[a-z]{{2}}_[A-Z]{{2}}\.txt') AND text IS NOT NULL
"""
