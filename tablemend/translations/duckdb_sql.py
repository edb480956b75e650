"""Independent DuckDB reference queries for the results of the translation jobs with their default options."""

from tablemend.sources.duckdb_sql import APPROVED_TEXTS, LISTED_IDS


def _texts(field: str) -> str:
    return f"""(
    SELECT template_id, lang, text
    FROM (
        SELECT t.id AS template_id, member.key AS lang, member.value ->> '$' AS text, member.type
        FROM mail_template AS t, json_each(if(try(json_type(t.{field})) = 'OBJECT', t.{field}, NULL)) AS member
        QUALIFY row_number() OVER (PARTITION BY t.id, member.key ORDER BY member.id DESC) = 1
    )
    WHERE type = 'VARCHAR'
    )"""


def _text(field: str, lang: str, table_alias: str = "m") -> str:
    return f"(SELECT text FROM {_texts(field)} AS x WHERE x.template_id = {table_alias}.id AND x.lang = '{lang}')"


BODY_TEXTS = f"FROM {_texts('body_html')}"
NAME_TEXTS = f"FROM {_texts('name')}"

SAVED_BODIES = f"""
SELECT m.id AS template_id, wanted.lang, coalesce(own.text, base.text) AS text, own.text IS NULL AS fallback
FROM mail_template AS m
JOIN ({BODY_TEXTS}) AS base ON base.template_id = m.id AND base.lang = 'en_US'
JOIN (VALUES ('fr_FR'), ('de_DE'), ('en_US')) AS wanted (lang) ON m.active
LEFT JOIN ({BODY_TEXTS}) AS own ON own.template_id = m.id AND own.lang = wanted.lang
"""

TRANSLATION_STATES = f"""
SELECT id, if(changed, 'translated', state) AS state, changed
FROM (
    SELECT id, state, coalesce(
        name = 'mail.template,body_html' AND state = 'to_translate'
        AND res_id IN (SELECT template_id FROM ({SAVED_BODIES})),
        false
    ) AS changed
    FROM ir_translation
)
"""

TRANSLATED_ACCOUNT_NAMES = """
SELECT a.id, if(t.id IS NULL, a.name, t.value) AS name, t.id AS translation_id
FROM account_account AS a
LEFT JOIN ir_translation AS t ON t.res_id = a.id AND t.name = 'account.account,name' AND t.lang = 'fr_FR'
QUALIFY row_number() OVER (PARTITION BY a.id ORDER BY t.id) = 1
"""

FOLDED_TRANSLATIONS = """
SELECT
    split_part(name, ',', 1) AS model, substr(name, strpos(name, ',') + 1) AS field, res_id,
    string_agg(lang, ',' ORDER BY lang) AS langs,
    coalesce(min(value) FILTER (lang = 'fr_FR'), min(value) FILTER (lang = 'en_US')) AS text_fr,
    CAST(to_json(map(list(lang ORDER BY lang), list(value ORDER BY lang))) AS VARCHAR) AS language_map
FROM (
    FROM ir_translation
    WHERE state = 'translated' AND contains(name, ',') AND res_id IS NOT NULL AND lang IS NOT NULL AND value <> ''
    QUALIFY row_number() OVER (PARTITION BY name, res_id, lang ORDER BY id) = 1
)
GROUP BY name, res_id
"""

PATCHED_GERMAN_TEXTS = f"""
WITH patches AS (
    FROM ir_translation WHERE lang = 'de_DE' QUALIFY row_number() OVER (PARTITION BY name, res_id ORDER BY id DESC) = 1
)
SELECT
    m.id, if(n.id IS NULL, {_text("name", "de_DE")}, n.value) AS name_de,
    if(b.id IS NULL, {_text("body_html", "de_DE")}, b.value) AS body_de,
    if(n.id IS NULL, 0, 1) + if(b.id IS NULL, 0, 1) AS patched_fields
FROM mail_template AS m
LEFT JOIN patches AS n ON n.res_id = m.id AND n.name = 'mail.template,name'
LEFT JOIN patches AS b ON b.res_id = m.id AND b.name = 'mail.template,body_html'
"""

MERGED_BODIES = f"""
SELECT template_id, lang, if(new.id IS NULL, old.text, new.value) AS text,
    CASE WHEN new.id IS NULL THEN 'kept' WHEN old.text IS NULL THEN 'inserted' ELSE 'replaced' END AS action
FROM ({BODY_TEXTS}) AS old
FULL JOIN (
    SELECT res_id AS template_id, lang, id, value
    FROM ir_translation
    WHERE name = 'mail.template,body_html' AND state = 'translated' AND res_id IS NOT NULL AND lang IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY res_id, lang ORDER BY id DESC) = 1
) AS new USING (template_id, lang)
"""

COPIED_BODIES = f"""
SELECT template_id, lang, coalesce(new.text, old.text) AS text,
    coalesce(new.text, old.text) IS DISTINCT FROM old.text AS changed
FROM ({BODY_TEXTS}) AS old
FULL JOIN (
    SELECT template_id, 'en_US' AS lang, text
    FROM ({BODY_TEXTS}) AS french
    WHERE french.lang = 'fr_FR' AND template_id IN (SELECT id FROM mail_template WHERE model = 'crm.lead')
) AS new USING (template_id, lang)
"""

REWRITTEN_BODIES = f"""
SELECT template_id, lang, array_to_string(pieces, 'object.user_ids and object.user_ids[0]') AS text,
    CAST(len(pieces) - 1 AS INTEGER) AS replacements
FROM (
    SELECT *, if(lang IN ('en_US', 'de_DE'), string_split(text, 'object.user_id'), [text]) AS pieces FROM ({BODY_TEXTS})
)
"""

TAGGED_NAMES = f"""
SELECT id, english || coalesce(tag, '') AS name_en, name_fr, english || tag IS NOT NULL AS tagged
FROM (
    SELECT id, {_text("name", "en_US")} AS english, {_text("name", "fr_FR")} AS name_fr,
        CASE model WHEN 'project.task' THEN ' [after-sale: pending]' WHEN 'crm.lead' THEN ' [after-sale: manual]'
        END AS tag
    FROM mail_template AS m
)
"""

RESET_TEMPLATES = f"""
WITH templates AS (
    SELECT *, {_text("name", "en_US")} AS name_en, {_text("body_html", "en_US")} AS body_en,
        {_text("body_html", "fr_FR")} AS body_fr
    FROM mail_template AS m
),
base AS (
    FROM templates
    WHERE id = (SELECT res_id FROM ir_model_data WHERE module = 'survey' AND name = 'nps_request' ORDER BY id LIMIT 1)
)
SELECT
    t.id, if(base.id IS NULL, t.body_en, base.body_en) AS body_en, t.body_fr,
    if(base.id IS NULL, t.partner_to, base.partner_to) AS partner_to, if(base.id IS NULL, t.lang, base.lang) AS lang,
    base.id IS NOT NULL AS was_reset
FROM templates AS t LEFT JOIN base ON t.active AND contains(t.name_en, '[Copy] NPS')
"""

ARCHIVED_TEMPLATES = f"""
SELECT id, active AND NOT listed AS active, listed
FROM (
    SELECT id, active, id IN (SELECT id FROM ({LISTED_IDS}) WHERE list_name = 'outdated_templates') AS listed
    FROM mail_template
)
"""

SURVIVING_TEMPLATES = f"""
FROM (SELECT id, {_text("name", "en_US")} AS name_en, model, active FROM mail_template AS m)
WHERE name_en IS DISTINCT FROM 'Warn partner of a payment issue'
"""

CONTENT_DRIFT = f"""
SELECT template_id, lang,
    CASE WHEN body.text IS NULL THEN 'missing' WHEN file.text IS NULL THEN 'unapproved' ELSE 'changed' END AS status,
    CAST(length(body.text) AS INTEGER) AS current_length, CAST(length(file.text) AS INTEGER) AS approved_length
FROM ({BODY_TEXTS}) AS body FULL JOIN ({APPROVED_TEXTS}) AS file USING (template_id, lang)
WHERE body.text IS DISTINCT FROM file.text
"""

LOADED_BODIES = f"""
SELECT template_id, lang, coalesce(file.text, body.text) AS text, file.text IS NOT NULL AS loaded
FROM ({BODY_TEXTS}) AS body FULL JOIN ({APPROVED_TEXTS}) AS file USING (template_id, lang)
WHERE template_id IN (SELECT id FROM mail_template)
"""

_TEXT_PAIRS = " UNION ALL ".join(f"""
    SELECT model, '{field}' AS field, '{lang}' AS lang, {_text(field, lang)} AS text, {_text(field, "en_US")} AS base
    FROM mail_template AS m WHERE active
    """ for field in ("name", "body_html") for lang in ("fr_FR", "de_DE"))

TRANSLATION_COVERAGE = f"""
SELECT
    model, field, lang, count(*) FILTER (text <> base OR (text IS NOT NULL AND base IS NULL)) AS translated,
    count(*) FILTER (text = base) AS same_as_base, count(base) FILTER (text IS NULL) AS falls_back,
    count(*) FILTER (coalesce(text, base) IS NULL) AS missing
FROM ({_TEXT_PAIRS})
GROUP BY ALL
"""

MISMATCHED_FIELDS = rf"""
WITH printed AS (
    SELECT template_id, lang, list_sort(list_distinct(regexp_extract_all(text, '(?:^|[^\w.])(object(?:\.\w+)+)', 1)))
        AS paths
    FROM ({BODY_TEXTS})
    WHERE template_id IN (SELECT id FROM mail_template WHERE active)
)
SELECT
    own.template_id, own.lang,
    coalesce(array_to_string([path FOR path IN base.paths IF NOT list_contains(own.paths, path)], ','), '') AS lacking,
    coalesce(array_to_string([path FOR path IN own.paths IF NOT list_contains(base.paths, path)], ','), '') AS extra
FROM printed AS own JOIN printed AS base ON base.template_id = own.template_id AND base.lang = 'en_US'
WHERE own.paths <> base.paths
"""

TRANSLATION_CONFLICTS = """
SELECT
    name, res_id, lang, count(DISTINCT value) AS texts, min(id) AS kept_id,
    first(id ORDER BY write_date DESC NULLS LAST, id DESC) AS latest_id,
    first(value ORDER BY write_date DESC NULLS LAST, id DESC) <> first(value ORDER BY id) AS loses_latest
FROM ir_translation
WHERE state = 'translated' AND value <> '' AND name IS NOT NULL AND res_id IS NOT NULL AND lang IS NOT NULL
GROUP BY name, res_id, lang
HAVING texts > 1
"""

EDITED_TEXTS = f"""
WITH named AS (SELECT module, res_id FROM ir_model_data WHERE model = 'mail.template'),
old AS (SELECT 'body_html' AS field, * {BODY_TEXTS} UNION ALL SELECT 'name', * {NAME_TEXTS}),
copies AS (
    SELECT * REPLACE ('en_US' AS lang) FROM old
    WHERE field = 'body_html' AND lang = 'fr_FR'
        AND (template_id IN (278, 340) OR template_id IN (SELECT res_id FROM named WHERE module = 'support'))
),
edited AS (
    SELECT template_id, field, lang, CASE
        WHEN field = 'body_html' AND lang IN ('en_US', 'de_DE')
            AND (template_id = 406 OR template_id IN (SELECT res_id FROM named WHERE module IN ('account', 'core')))
            THEN replace(text, 'object.user_id', 'object.user_ids and object.user_ids[0]')
        WHEN field = 'name' AND lang = 'en_US' AND template_id IN (SELECT res_id FROM named WHERE module = 'survey')
            THEN text || ' [after-sale: pending]'
        ELSE text
    END AS text
    FROM (FROM copies UNION ALL FROM old ANTI JOIN copies USING (field, template_id, lang))
)
SELECT template_id, field, lang, old.text AS old_text, edited.text
FROM edited LEFT JOIN old USING (template_id, field, lang)
WHERE edited.text IS DISTINCT FROM old.text
"""

_PLAIN_NAMES = " UNION ALL ".join(
    f"SELECT '{model}' AS model, id AS res_id, name FROM {model.replace('.', '_')}"
    for model in ("account.account", "ir.ui.view", "ir.rule")
)

EDITED_NAMES = f"""
WITH translated AS (
    SELECT name, res_id, arg_min(value, id) FILTER (lang = 'fr_FR') AS fr,
        arg_min(value, id) FILTER (lang = 'de_DE') AS de
    FROM ir_translation
    WHERE value IS NOT NULL
    GROUP BY ALL
),
old AS (
    SELECT model, r.res_id, r.name AS en, fr, de
    FROM ({_PLAIN_NAMES}) AS r LEFT JOIN translated AS t ON t.name = r.model || ',name' AND t.res_id = r.res_id
    UNION ALL
    SELECT 'mail.template', id, {_text("name", "en_US")}, {_text("name", "fr_FR")}, {_text("name", "de_DE")}
    FROM mail_template AS m
),
edited AS (
    SELECT *,
        if(list_has_any(modules, ['l10n_fr', 'account']), coalesce(fr, en), en) AS en_1,
        if(list_contains(modules, '__import__'), coalesce(en_1, de), de) AS de_2,
        if(list_has_any(modules, ['__import__', 'l10n_fr']), replace(de_2, 'Account', 'Konto'), de_2) AS de_3,
        if(list_has_any(modules, ['account', 'self_help']), en_1 || ' [after-sale: manual]', en_1) AS en_4
    FROM old JOIN (SELECT model, res_id, list(module) AS modules FROM ir_model_data GROUP BY ALL) USING (model, res_id)
)
FROM (
    SELECT model, res_id, 'en_US' AS lang, en AS old_text, en_4 AS text FROM edited
    UNION ALL
    SELECT model, res_id, 'de_DE', de, de_3 FROM edited
)
WHERE text IS DISTINCT FROM old_text
"""
