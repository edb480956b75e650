"""Independent DuckDB reference queries for the payment jobs with their default options."""

from tablemend.payments.notices import NoticeTemplates
from tablemend.sources.duckdb_sql import FILE_TEXTS

_METHOD_LINES = "SELECT unnest(method_lines, recursive := true) FROM res_company"

UNSUPPORTED_PAYMENTS = f"""
SELECT id AS move_id, journal_id, payment_method_id, payment_type,
    CASE WHEN payment_method_id IS NULL THEN 'no_method' WHEN journal_id IS NULL THEN 'no_journal' ELSE 'not_offered'
    END AS problem
FROM account_move AS m
WHERE payment_id IS NOT NULL AND NOT EXISTS (
    FROM ({_METHOD_LINES}) AS o WHERE o.journal_id = m.journal_id AND o.payment_method_id = m.payment_method_id
)
"""

JOURNAL_METHOD_LINKS = f"""
SELECT journal_id, payment_method_id, bool_and(offered) AS inserted, count(*) FILTER (offered) AS payments
FROM (
    SELECT journal_id, payment_method_id, false AS offered FROM ({_METHOD_LINES})
    UNION ALL
    SELECT journal_id, payment_method_id, true FROM account_move WHERE payment_id IS NOT NULL
)
WHERE journal_id IS NOT NULL AND payment_method_id IS NOT NULL
GROUP BY ALL
"""

ASSIGNED_METHOD_LINES = f"""
SELECT m.id AS move_id, m.payment_id, coalesce(min(o.id), m.payment_method_line_id) AS payment_method_line_id,
    count(DISTINCT o.id) AS candidates
FROM account_move AS m LEFT JOIN ({_METHOD_LINES}) AS o USING (journal_id, payment_method_id)
WHERE m.payment_id IS NOT NULL
GROUP BY m.id, m.payment_id, m.payment_method_line_id
"""

GATEWAY_METHOD_LINES = """
WITH lines AS (
    SELECT id AS company_id, unnest(method_lines) AS line, generate_subscripts(method_lines, 1) AS place,
        list_min([j.id FOR j IN journals IF j.name LIKE '%Règlements % Gateway%']) AS gateway_journal
    FROM res_company
),
provider AS (
    SELECT res_id FROM ir_model_data
    WHERE module = 'gateway' AND name IN ('payment_provider', 'payment_acquirer')
    ORDER BY name DESC, id LIMIT 1
)
SELECT
    company_id, CAST(place AS INTEGER) AS position, line.id AS id,
    if(line.code = 'electronic', 'gateway', line.code) AS code,
    if(line.code = 'electronic', 'Gateway (' || line.payment_type || ')', line.name) AS name,
    if(line.code IN ('electronic', 'gateway'), (FROM provider), line.payment_provider_id) AS payment_provider_id,
    if(
        line.code IN ('electronic', 'gateway') AND line.payment_type IN ('inbound', 'outbound'),
        coalesce(gateway_journal, line.journal_id), line.journal_id
    ) AS journal_id
FROM lines
WHERE line IS NOT NULL
"""

RECONCILED_FLAGS = """
SELECT move_id, statement_line_id, open_lines, open_lines = 0 AS is_reconciled,
    stored IS DISTINCT FROM (open_lines = 0) AS changed
FROM (
    SELECT id AS move_id, statement_line_id, is_reconciled AS stored,
        (SELECT count(*) FROM account_move_line AS l WHERE l.move_id = m.id AND l.amount_residual <> 0) AS open_lines
    FROM account_move AS m
    WHERE statement_line_id IS NOT NULL
)
"""

PAYMENT_NOTICES = f"""
SELECT
    partner_id,
    count(*) FILTER (payment_id IS NOT NULL AND payment_type = 'inbound' AND state = 'cancel') AS rejected,
    count(*) FILTER (move_type = 'out_invoice' AND state = 'posted' AND payment_state IN ('not_paid', 'partial'))
        AS unpaid,
    if(unpaid <= 1, 'first', 'reminder') AS variant,
    if(unpaid <= 1, '{NoticeTemplates.first}', '{NoticeTemplates.reminder}') AS body
FROM account_move
WHERE partner_id IN (SELECT id FROM res_partner)
GROUP BY partner_id
HAVING rejected > 0
"""

STATEMENT_RECORDS = rf"""
WITH files AS (
    SELECT
        path,
        split_part(path, '/', 2) AS bank,
        if(bank = 'bank_a', 5, 1) AS header,
        if(bank = 'bank_a', 1, 0) AS footer,
        regexp_replace(text, '^\x{{FEFF}}', '') AS unmarked,
        [line FOR line IN regexp_split_to_array(unmarked, '\r?\n') IF line <> ''] AS lines
    FROM ({FILE_TEXTS})
    WHERE starts_with(path, 'statements/bank_a/') OR starts_with(path, 'statements/bank_b/')
),
lines AS (
    SELECT path, bank, unnest(lines) AS line, generate_subscripts(lines, 1) - header AS record_no,
        len(lines) - header - footer AS records
    FROM files
),
cells AS (
    SELECT *, [
        if(
            starts_with(cell, '"'),
            replace(regexp_extract(cell, '^"((?:[^"]|"")*)', 1), '""', '"')
                || regexp_replace(cell, '^"(?:[^"]|"")*"?', ''),
            cell
        )
        FOR cell IN regexp_extract_all(';' || line, ';("(?:[^"]|"")*"?[^;]*|[^;]*)', 1)
    ] AS names,
    [nullif(trim(name, ' '), '') FOR name IN names] AS cells
    FROM lines
),
named AS (
    SELECT
        r.path, CAST(r.record_no AS INTEGER) AS record_no, r.bank,
        r.cells[list_position(h.names, 'Date')] AS day,
        r.cells[list_position(h.names, 'Débit')] AS debit,
        r.cells[list_position(h.names, 'Crédit')] AS credit,
        r.cells[list_position(h.names, if(r.bank = 'bank_a', 'Libellé', 'Libellé de la dépense'))] AS description,
        if(r.bank = 'bank_b', r.cells[list_position(h.names, 'Type de dépense')], NULL) AS notes,
        if(r.bank = 'bank_a', r.cells[list_position(h.names, 'Référence')], NULL) AS reference
    FROM cells AS r JOIN cells AS h ON h.path = r.path AND h.record_no = 0
    WHERE r.record_no BETWEEN 1 AND r.records
)
SELECT
    path, record_no, bank, CAST(try_strptime(day, '%d/%m/%Y') AS DATE) AS date,
    CAST(
        TRY_CAST(replace(coalesce(credit, '0'), ',', '.') AS DECIMAL(20, 6))
        - TRY_CAST(replace(coalesce(debit, '0'), ',', '.') AS DECIMAL(20, 6)) AS DECIMAL(20, 6)
    ) AS amount,
    description, notes, reference
FROM named
WHERE regexp_full_match(day, '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}}') AND year(try_strptime(day, '%d/%m/%Y')) >= 1
    AND coalesce(debit, credit) IS NOT NULL
    AND regexp_full_match(coalesce(debit, '0'), '-?[0-9]{{1,12}}(,[0-9]{{1,2}})?')
    AND regexp_full_match(coalesce(credit, '0'), '-?[0-9]{{1,12}}(,[0-9]{{1,2}})?')
"""
