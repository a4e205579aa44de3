"""DuckDB reference queries for the ``line_checks`` jobs."""

from erario.plans.books_sql import (
    FIXED_RATE,
    parse_rows_sql,
    build_query,
    total,
    total_or_zero,
)

QUARANTINED_LINES = build_query("""
SELECT ledger, load_id, line_no, source_label, item, amount_text, loaded_at, concat_ws(',',
    if(source_label IS NULL, 'no_source', NULL),
    if(NOT regexp_matches(source_label, '^[0-9]+ - [^ ]'), 'bad_source', NULL),
    if(item IS NULL OR regexp_full_match(item, ' *'), 'no_item', NULL),
    if(amount_text IS NULL, 'no_amount', NULL),
    if(amount_text IS NOT NULL AND amount_usd IS NULL, 'bad_amount', NULL),
    if(contains(concat(source_label, item), chr(65533)), 'lost_characters', NULL)) AS reasons
FROM raw_rows WHERE NOT coalesce(contains(item, 'TOTAL'), false) AND reasons <> ''""")

ENCODING_ERRORS = build_query(
    r"""
    SELECT column_name, stored_text,
        if(contains(stored_text, chr(65533)), 'lost', 'repaired') AS status,
        CASE WHEN regexp_full_match(stored_text, '[\x00-\xFF]*') THEN try(decode(unhex(
            array_to_string([printf('%02x', unicode(c)) FOR c IN string_split(stored_text, '')], '')
        ))) END AS repaired_text,
        occurrences
    FROM accented WHERE status = 'lost' OR repaired_text IS NOT NULL""",
    accented=r"""
    SELECT column_name, stored_text, count(*) AS occurrences
    FROM (
        SELECT unnest(['source_label', 'item']) AS column_name,
            unnest([source_label, item]) AS stored_text
        FROM raw
    )
    WHERE regexp_matches(stored_text, '[^\x00-\x7F]') GROUP BY ALL""",
)

DUPLICATE_BOOKINGS = build_query("""
SELECT ledger, load_id, source_label, item, amount_usd, count(DISTINCT line_no) AS bookings,
    min(line_no) AS first_line_no,
    (amount_usd::DECIMAL(24,2) * (bookings - 1))::DECIMAL(30,2) AS excess_usd
FROM lines WHERE amount_usd <> 0
GROUP BY ledger, load_id, source_label, item, amount_usd HAVING bookings > 1""")

CHECK_RESULTS = build_query(
    """
    SELECT table_name, check_name, count(outcomes.check_name) AS checked_rows,
        checked_rows - count(*) FILTER (holds) AS failed_rows, failed_rows = 0 AS passed
    FROM checks LEFT JOIN outcomes USING (table_name, check_name)
    GROUP BY table_name, check_name""",
    checks="""
    SELECT unnest([zone || '_expenses', zone || '_revenues']) AS table_name, check_name
    FROM (VALUES
        ('raw', 'label_present'), ('raw', 'item_present'), ('raw', 'amount_readable'),
        ('raw', 'no_repeats'), ('trusted', 'id_digits'), ('trusted', 'name_present'),
        ('trusted', 'amount_not_negative')
    ) AS of_ledgers (zone, check_name)
    UNION ALL SELECT 'consolidated', unnest(['name_unique', 'totals_present'])""",
    outcomes="""
    SELECT 'raw_' || ledger AS table_name,
        unnest(['label_present', 'item_present', 'amount_readable', 'no_repeats']) AS check_name,
        unnest([source_label IS NOT NULL, item IS NOT NULL, amount_usd IS NOT NULL,
            row_number() OVER (PARTITION BY ledger, load_id, line_no) = 1]) AS holds
    FROM raw_rows
    UNION ALL
    SELECT 'trusted_' || ledger, unnest(['id_digits', 'name_present', 'amount_not_negative']),
        unnest([regexp_full_match(source_id, '[0-9]+'), source_name <> '',
            coalesce(amount, 0) >= 0])
    FROM lines
    UNION ALL
    SELECT 'consolidated', unnest(['name_unique', 'totals_present']),
        unnest([count(*) OVER (PARTITION BY source_name) = 1,
            total_spent IS NOT NULL AND total_collected IS NOT NULL])
    FROM consolidated""",
)

ROW_RECONCILIATION = build_query(
    f"""
    SELECT ledger, fate, count(*) AS row_count, count(*) - count(amount) AS null_amounts,
        {total_or_zero("amount")} AS amount
    FROM fates GROUP BY ledger, fate""",
    fates="""
    SELECT ledger, amount, CASE WHEN item IS NULL THEN 'null_item'
        WHEN contains(item, 'TOTAL') THEN 'total_line'
        WHEN source_name IS NULL THEN 'null_name'
        WHEN source_name IN (SELECT source_name FROM consolidated) THEN 'consolidated'
        ELSE 'one_sided' END AS fate
    FROM raw_rows""",
)

TOTAL_FILTER_AUDIT = build_query(
    f"""
SELECT ledger, item, contains(item, 'TOTAL') AS dropped,
    regexp_matches(translate(item, 'SUBTOAL', 'subtoal'), '^ *(sub)?total( |$)')
        AS looks_like_total,
    dropped <> looks_like_total AS suspect, count(*) AS row_count,
    {total_or_zero("amount_usd")} AS amount_usd
FROM raw_rows WHERE contains(translate(item, 'TOAL', 'toal'), 'total') GROUP BY ledger, item"""
)

AMOUNT_NOTATIONS = build_query(
    f"""
    SELECT ledger, notation, count(*) AS line_count, count(*) - count(as_read) AS unreadable_lines,
        {total_or_zero("as_read")} AS amount_usd,
        count(*) FILTER (as_read <> meant.amount_usd) AS misread_lines,
        {total_or_zero("as_read::DECIMAL(24,2) - meant.amount_usd")} AS misread_usd
    FROM ({parse_rows_sql("respelt")}) AS meant GROUP BY ledger, notation""",
    respelt=r"""
    SELECT ledger, source_label, amount_usd AS as_read,
        regexp_replace(trim(amount_text, ' '), '[0-9]+', '9', 'g') AS notation,
        CASE WHEN regexp_matches(amount_text, '\.[0-9][0-9]?[^0-9.,]*$')
            THEN translate(amount_text, '.,', ',.') END AS amount_text
    FROM lines""",
)

SUBTOTAL_CHECKS = build_query(
    f"""
    SELECT s.ledger, s.load_id, s.line_no, s.amount_usd AS stated_usd,
        count(l.line_no) AS covered_lines, {total_or_zero("l.amount_usd")} AS lines_usd,
        stated_usd = lines_usd AS balanced
    FROM subtotals s LEFT JOIN (SELECT DISTINCT * FROM lines) l
        ON l.ledger = s.ledger AND l.load_id = s.load_id
        AND l.source_label IS NOT DISTINCT FROM s.source_label
        AND l.line_no < s.line_no AND l.line_no > s.previous_line
    GROUP BY s.ledger, s.load_id, s.line_no, s.amount_usd""",
    subtotals="""
    SELECT *, lag(line_no::BIGINT, 1, -4294967296) OVER (
        PARTITION BY ledger, load_id, source_label ORDER BY line_no) AS previous_line
    FROM (SELECT DISTINCT * FROM raw_rows WHERE starts_with(item, 'SUBTOTAL'))""",
)

ROUNDING_DRIFT = build_query(f"""
SELECT ledger, source_name, count(*) AS line_count, {total("amount_usd")} AS total_usd,
    {total("amount")} AS rounded_per_line,
    round(total_usd * {FIXED_RATE}, 2)::DECIMAL(30,2) AS rounded_once,
    (rounded_per_line - rounded_once)::DECIMAL(30,2) AS drift
FROM lines WHERE amount IS NOT NULL GROUP BY ledger, source_name""")
