"""Independent DuckDB SQL reference implementations of the ledger jobs with their default options."""

_IS_GROUPED_LINE = "coalesce(contains(l.name, '(OLD GROUPED ITEM)'), false)"
_IS_CUSTOMER_ENTRY = "coalesce(m.move_type IN ('out_invoice', 'out_refund'), false)"

ENTRY_DECIMAL_PLACES = """
SELECT m.id AS move_id, m.company_id, c.currency.decimal_places AS places
FROM account_move AS m JOIN res_company AS c ON c.id = m.company_id
WHERE c.currency.decimal_places BETWEEN 0 AND 6
"""

_DEPRECIATIONS = """
SELECT * FROM account_move AS m
WHERE move_type = 'entry' AND date IS NOT NULL AND EXISTS (FROM account_asset_line AS a WHERE a.move_id = m.id)
"""


def round_amount_sql(amount: str) -> str:
    """Build a SQL expression that rounds ``amount`` to the scale in the ``places`` column."""
    branches = " ".join(
        f"WHEN {scale} THEN CAST(round({amount}, {scale}) AS DECIMAL(30, 6))"
        for scale in range(7)
    )
    return f"CASE places {branches} END"


def _rebalance_sql(lines: str) -> str:
    return f"""
    SELECT * REPLACE (
        if(missed, target, amount_currency) AS amount_currency, if(missed, target, balance) AS balance,
        if(missed, greatest(target, 0), debit) AS debit, if(missed, greatest(-target, 0), credit) AS credit
    )
    FROM (
        SELECT
            l.*, l.amount_currency AS old_amount, {_IS_CUSTOMER_ENTRY} AND {_IS_GROUPED_LINE} AS grouped,
            if(m.move_type = 'out_invoice', -coalesce(price_subtotal, 0), coalesce(price_subtotal, 0)) AS target,
            coalesce(
                {_IS_CUSTOMER_ENTRY} AND m.id NOT IN (34334, 274745, 304850, 304851) AND display_type = 'product'
                AND bool_or({_IS_GROUPED_LINE}) OVER (PARTITION BY l.move_id) AND coalesce(amount_currency, 0) <> target,
                false
            ) AS missed
        FROM {lines} AS l LEFT JOIN account_move AS m ON m.id = l.move_id
    )
    """


def repaired(lines: str) -> str:
    """Build a query that applies all three repair stages to the ``lines`` table or subquery."""
    return f"""
    SELECT * EXCLUDE (old_amount, grouped, target, missed, due) REPLACE (coalesce(date_maturity, due) AS date_maturity)
    FROM (
        SELECT *, min(date_maturity) FILTER (grouped AND product_id IS NOT NULL) OVER by_product AS due
        FROM ({_rebalance_sql(lines)})
        WINDOW by_product AS (PARTITION BY move_id, product_id)
    )
    WHERE NOT (grouped AND balance IS NOT DISTINCT FROM 0)
    """


def _audit_balance_sql(lines: str) -> str:
    return f"""
    SELECT move_id, {round_amount_sql("sum(debit)")} AS debit, {round_amount_sql("sum(credit)")} AS credit,
        {round_amount_sql("sum(balance)")} AS imbalance
    FROM {lines} JOIN ({ENTRY_DECIMAL_PLACES}) USING (move_id)
    GROUP BY move_id, places
    HAVING count(old_invoice_line_id) > 0 AND imbalance <> 0
    """


_REPAIRED = f"({repaired('account_move_line')})"

DEPRECIATION_IDS = f"SELECT id FROM ({_DEPRECIATIONS})"

UNBALANCED_ENTRIES = (
    f"SELECT move_id, debit, credit FROM ({_audit_balance_sql('account_move_line')})"
)

ROUNDED_BALANCES = f"""
SELECT id, company_id, places AS decimal_places, {round_amount_sql("balance")} AS rounded,
    CAST(balance - rounded AS DECIMAL(30, 6)) AS remainder
FROM account_move_line JOIN ({ENTRY_DECIMAL_PLACES}) USING (move_id)
"""

REPAIRED_LINES = f"SELECT id, move_id, date_maturity, amount_currency, balance, debit, credit FROM {_REPAIRED}"

REBALANCED_LINES = f"""
SELECT id, move_id, old_amount, amount_currency, balance, debit, credit
FROM ({_rebalance_sql("account_move_line")})
WHERE missed
"""

PROPAGATED_DUE_DATES = f"""
SELECT u.id, u.move_id, u.product_id, min(l.date_maturity) AS date_maturity,
    count(DISTINCT l.date_maturity) AS source_dates
FROM account_move_line AS u
JOIN account_move_line AS l ON l.move_id = u.move_id AND l.product_id = u.product_id
JOIN account_move AS m ON m.id = l.move_id
WHERE u.date_maturity IS NULL AND l.date_maturity IS NOT NULL AND {_IS_GROUPED_LINE} AND {_IS_CUSTOMER_ENTRY}
GROUP BY ALL
"""

PURGED_LINE_COUNTS = f"""
SELECT
    move_id, count(*) FILTER (grouped AND balance = 0) AS deleted,
    count(*) FILTER (grouped) - deleted AS grouped_left, count(*) - deleted AS lines_left
FROM ({_rebalance_sql("account_move_line")})
GROUP BY move_id
HAVING bool_or(grouped)
"""

TRIAL_BALANCE_DELTAS = f"""
SELECT
    m.company_id, b.account_id, count(*) AS lines_before, count(a.id) AS lines_after,
    CAST(coalesce(sum(b.balance), 0) AS DECIMAL(30, 6)) AS balance_before,
    CAST(coalesce(sum(a.balance), 0) AS DECIMAL(30, 6)) AS balance_after,
    CAST(balance_after - balance_before AS DECIMAL(30, 6)) AS difference
FROM account_move_line AS b
JOIN account_move AS m ON m.id = b.move_id AND m.state = 'posted'
LEFT JOIN {_REPAIRED} AS a ON a.id = b.id
GROUP BY m.company_id, b.account_id
"""

AUDIT_OUTCOMES = f"""
SELECT
    move_id,
    CASE WHEN a.imbalance IS NULL THEN 'fixed' WHEN b.imbalance IS NULL THEN 'broken' ELSE 'remains' END AS outcome,
    b.imbalance AS imbalance_before, a.imbalance AS imbalance_after
FROM ({_audit_balance_sql("account_move_line")}) AS b FULL JOIN ({_audit_balance_sql(_REPAIRED)}) AS a USING (move_id)
"""

MOVED_DEPRECIATIONS = f"""
SELECT 'entry' AS kind, id, id AS move_id, journal_id AS old_journal_id,
    if(old_journal_id IN (2, 3, 900), 900, NULL) AS journal_id, '/' AS name
FROM ({_DEPRECIATIONS})
UNION ALL
SELECT 'line', id, move_id, journal_id, if(journal_id IN (2, 3, 900), 900, journal_id), name
FROM account_move_line
WHERE move_id IN ({DEPRECIATION_IDS})
UNION ALL
SELECT 'profile', id, NULL, journal_id, 900, name FROM account_asset_profile
"""

DEPRECIATION_NUMBERS = f"""
SELECT id, date <= DATE '2025-08-31' AS locked, strftime(date, 'AMOR/%Y/%m/') AS sequence_prefix,
    number AS sequence_number, sequence_prefix || printf('%04d', number) AS name,
    (SELECT first(asset_name || ' - ' || name ORDER BY id) FROM account_asset_line WHERE move_id = d.id) AS ref
FROM (
    SELECT id, date,
        row_number() OVER (PARTITION BY year(date), month(date) ORDER BY date, coalesce(ref, ''), id) AS number
    FROM ({_DEPRECIATIONS})
) AS d
"""

FILLED_ACCOUNT_ROOTS = """
SELECT l.id, l.account_id, coalesce(l.account_root_id, a.root_id) AS account_root_id,
    l.account_root_id IS NULL AND a.root_id IS NOT NULL AS filled
FROM account_move_line AS l LEFT JOIN account_account AS a ON a.id = l.account_id
"""

NORMALIZED_CODES = """
SELECT id, new AS code, new IS DISTINCT FROM old AS changed,
    new IS NOT NULL AND count(*) OVER (PARTITION BY new) > 1 AS clashes
FROM (SELECT id, code AS old, replace(code, '-', '.') AS new FROM account_account)
"""

EXTENDED_ACCOUNTS = """
SELECT id, code, name, root_id, NULL AS partner_id FROM account_account
UNION ALL
SELECT (SELECT coalesce(max(id), 0) FROM account_account) + row_number() OVER (ORDER BY id),
    '411.C.' || id, name, NULL, id
FROM res_partner
WHERE active AND account_id IS NULL
"""

DOCUMENT_NUMBER_PARTS = """
SELECT id, part.prefix AS prefix, CAST(part.digits AS BIGINT) AS number, part.suffix AS suffix,
    prefix || printf('%0' || length(part.digits) || 'd', number + 1) || suffix AS next_name
FROM (
    SELECT id, if(length(found.digits) BETWEEN 1 AND 18, found, NULL) AS part
    FROM (
        SELECT id, regexp_extract(name, '(?s)^(.*?)([0-9]+)([^0-9]*)$', ['prefix', 'digits', 'suffix']) AS found
        FROM account_move
    )
)
"""

NUMBER_GAPS = f"""
WITH used AS (
    SELECT journal_id, prefix, number, count(*) AS entries,
        lead(number) OVER (PARTITION BY journal_id, prefix ORDER BY number) AS following
    FROM ({DOCUMENT_NUMBER_PARTS}) JOIN account_move USING (id)
    WHERE journal_id IS NOT NULL AND number IS NOT NULL
    GROUP BY journal_id, prefix, number
)
SELECT journal_id, prefix, number + 1 AS first_number, following - 1 AS last_number, 'gap' AS kind, 0 AS entries
FROM used WHERE following > number + 1
UNION ALL
SELECT journal_id, prefix, number, number, 'repeat', entries FROM used WHERE entries > 1
"""

VOIDED_NUMBERS = """
SELECT id, if(hit, '/', m.name) AS name, if(hit, m.name || ' (' || move_type || ')', ref) AS ref,
    if(hit, NULL, sequence_prefix) AS sequence_prefix, if(hit, 0, sequence_number) AS sequence_number, hit AS updated
FROM (SELECT *, coalesce(state = 'cancel' AND name <> '/', false) AS hit FROM account_move) AS m
"""

ENTRIES_TO_REVIEW = """
SELECT id, move_type, state, payment_state, date, ref
FROM account_move
WHERE (
        move_type IN ('out_invoice', 'out_refund') AND payment_state NOT IN ('paid', 'reversed')
        AND date BETWEEN DATE '2024-09-01' AND DATE '2025-08-31' AND partner_id IS NOT NULL
    )
    OR (state <> 'posted' AND date > DATE '2025-08-31' AND (ref IS NULL OR journal_id < 4))
"""

LABEL_MATCHES = """
SELECT
    id, name LIKE 'Location % - mois 0_' AS anchored, name LIKE '%[LOC] %mois%' AS unanchored,
    contains(translate(name, 'OLDGRUPE', 'oldgrupe'), 'old grouped') AS any_case,
    coalesce(display_type = 'product' AND contains(name, '5%'), false) AS literal
FROM account_move_line
WHERE anchored OR unanchored OR any_case OR literal
"""

ENTRY_MONTHS = """
SELECT
    CAST(date_trunc('month', date) AS DATE) AS month_start, last_day(date) + 1 AS next_month, count(*) AS entries,
    count(DISTINCT journal_id) AS journals, min(date) AS first_date, max(date) AS last_date
FROM account_move
GROUP BY ALL
"""

ENTRY_POSITIONS = """
SELECT id, row_number() OVER (ORDER BY date NULLS LAST, coalesce(ref, ''), id) AS position, date, ref FROM account_move
"""

NEW_DOCUMENT_NUMBERS = f"""
WITH named AS (
    SELECT journal_id, move_type, date, prefix, length(name) - length(prefix) - length(suffix) AS width,
        regexp_extract(
            prefix, '(?s)^(.*?)((?:19|20)[0-9][0-9])([^0-9]*)(?:(0[1-9]|1[0-2])([^0-9]*))?$',
            ['head', 'year', 'after_year', 'month', 'after_month']
        ) AS p
    FROM ({DOCUMENT_NUMBER_PARTS}) JOIN account_move USING (id)
    WHERE number IS NOT NULL
),
uses AS (
    SELECT journal_id, move_type, if(p.year = '', prefix, p.head) AS head, width,
        if(p.year = '', NULL, p.after_year) AS after_year, if(p.month = '', NULL, p.after_month) AS after_month,
        count(*) AS uses, max(date) AS last_use
    FROM named
    GROUP BY ALL
),
styles AS (
    SELECT DISTINCT ON (journal_id, move_type) * FROM uses
    ORDER BY uses DESC, last_use DESC, head DESC, after_year DESC, after_month DESC, width DESC
),
waiting AS (
    SELECT id, date, journal_id, width,
        concat(head, strftime(date, '%Y') || after_year, strftime(date, '%m') || after_month) AS prefix
    FROM account_move JOIN styles USING (journal_id, move_type)
    WHERE state = 'posted' AND (name IS NULL OR name = '/') AND date IS NOT NULL
),
used AS (
    SELECT journal_id, prefix, max(number) AS highest
    FROM ({DOCUMENT_NUMBER_PARTS}) JOIN account_move USING (id)
    GROUP BY ALL
)
SELECT id, prefix AS sequence_prefix,
    coalesce(highest, 0) + row_number() OVER (PARTITION BY journal_id, prefix ORDER BY date, id) AS sequence_number,
    prefix || printf('%0' || width || 'd', sequence_number) AS name
FROM waiting LEFT JOIN used USING (journal_id, prefix)
"""

STALE_STORED_VALUES = " UNION ALL ".join(
    f"""
    SELECT '{column}' AS column_name, l.id, l.move_id, CAST(l.{column} AS VARCHAR) AS stored,
        CAST({expected} AS VARCHAR) AS expected
    FROM account_move_line AS l
    LEFT JOIN account_account AS a ON a.id = l.account_id
    LEFT JOIN account_move AS m ON m.id = l.move_id
    WHERE l.{column} <> {expected}
    """
    for column, expected in (
        ("balance", "l.debit - l.credit"),
        ("account_root_id", "a.root_id"),
        ("journal_id", "m.journal_id"),
    )
)

REPEATED_LINES = f"""
WITH repeats AS (
    SELECT move_id, first_id, copies, CAST((copies - 1) * coalesce(balance, 0) AS DECIMAL(30, 6)) AS excess
    FROM (
        SELECT * EXCLUDE (id, write_date), min(id) AS first_id, count(*) AS copies FROM account_move_line GROUP BY ALL
    )
    WHERE copies > 1
),
entries AS (
    SELECT move_id, total, total - repeated AS rest, coalesce(places, 6) AS places
    FROM (SELECT move_id, coalesce(sum(balance), 0) AS total FROM account_move_line GROUP BY ALL)
    JOIN (SELECT move_id, sum(excess) AS repeated FROM repeats GROUP BY ALL) USING (move_id)
    LEFT JOIN ({ENTRY_DECIMAL_PLACES}) USING (move_id)
)
SELECT repeats.*, {round_amount_sql("total")} <> 0 AND {round_amount_sql("rest")} = 0 AS explains_imbalance
FROM repeats JOIN entries USING (move_id)
"""

LOCKED_CHANGES = f"""
SELECT
    company_id, CAST(year(date) + if(month(date) >= 9, 1, 0) AS INTEGER) AS fiscal_year,
    count(DISTINCT move_id) AS entries, count(*) AS lines, count(a.id) FILTER (missed) AS rebalanced,
    count(a.id) FILTER (a.date_maturity IS DISTINCT FROM b.date_maturity) AS dated, count(*) - count(a.id) AS deleted,
    CAST(coalesce(sum(a.balance), 0) - coalesce(sum(b.balance), 0) AS DECIMAL(30, 6)) AS difference
FROM (SELECT id, move_id, balance, date_maturity FROM account_move_line) AS b
JOIN account_move AS m ON m.id = b.move_id AND state = 'posted' AND date <= DATE '2025-08-31'
JOIN (SELECT id, missed FROM ({_rebalance_sql("account_move_line")})) AS r ON r.id = b.id
LEFT JOIN (SELECT id, balance, date_maturity FROM {_REPAIRED}) AS a ON a.id = b.id
WHERE missed OR a.id IS NULL OR a.date_maturity IS DISTINCT FROM b.date_maturity
GROUP BY ALL
"""

ENTRY_TOTALS = """
SELECT m.id AS move_id, m.company_id, count(*) AS line_count, sum(debit) AS debit, sum(credit) AS credit,
    sum(balance) AS balance
FROM account_move AS m JOIN account_move_line AS l ON l.move_id = m.id
GROUP BY ALL
"""
