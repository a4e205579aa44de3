"""DuckDB equivalents of the views in ``books``, shared as CTEs by the other ``*_sql`` modules.

The reference queries define each job's expected output and favor clarity over performance. They
expect each input table to be registered as a view of the same name.
"""

FIXED_RATE = "5.1945"
FIXED_RUN_TIME = "TIMESTAMPTZ '2024-04-01 00:00:00+00'"

_CSV_FIELD = r"""(?:"(?:[^"]|"")*"?)?[^,\n]*"""


def to_reais(rate: str, dollars: str = "amount_usd") -> str:
    """Return SQL that converts ``dollars`` to reais at ``rate``, rounded to cents."""
    return (
        f"round({dollars}::DECIMAL(24,2) * ({rate})::DECIMAL(10,4), 2)::DECIMAL(20,2)"
    )


def total(amount: str, condition: str = "true") -> str:
    """Return SQL that sums ``amount`` over rows matching ``condition`` (null if none match)."""
    return f"(sum({amount}) FILTER ({condition}))::DECIMAL(30,2)"


def total_or_zero(amount: str, condition: str = "true") -> str:
    """Return SQL that sums ``amount`` over rows matching ``condition`` (zero if none match)."""
    return f"coalesce(sum({amount}) FILTER ({condition}), 0)::DECIMAL(30,2)"


IS_EXPENSE = "ledger = 'expenses'"
IS_REVENUE = "ledger = 'revenues'"
LEDGER_TOTALS = (
    f"{total_or_zero('amount', IS_EXPENSE)} AS total_spent, "
    f"{total_or_zero('amount', IS_REVENUE)} AS total_collected"
)
LOAD_DAY = "make_timestamp(epoch_us(loaded_at))::DATE"
DAILY_RATE = "SELECT rate FROM fx_rates WHERE pair = 'USD-BRL' AND quote_date = DATE '2022-06-22'"


def parse_rows_sql(relation: str, rate: str = FIXED_RATE) -> str:
    """Return SQL that adds the source id, source name and amount in both currencies to raw rows."""
    return rf"""
    SELECT *, {to_reais(rate)} AS amount
    FROM (
        SELECT * EXCLUDE (bare),
            split_part(source_label, ' - ', 1) AS source_id,
            CASE WHEN contains(source_label, ' - ')
                THEN substr(source_label, strpos(source_label, ' - ') + 3) END AS source_name,
            CASE WHEN regexp_full_match(bare, '[+-]?([0-9]+,?[0-9]*|,[0-9]+)')
                THEN TRY_CAST(TRY_CAST(replace(bare, ',', '.') AS DECIMAL(38,2)) AS DECIMAL(18,2))
                END AS amount_usd
        FROM (
            SELECT *, replace(
                regexp_replace(amount_text, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g'), '.', ''
            ) AS bare
            FROM {relation}
        )
    )"""


def clean_rows_sql(relation: str, rate: str = FIXED_RATE) -> str:
    """Return SQL that parses the raw rows in ``relation`` and filters out total lines."""
    return f"SELECT * FROM ({parse_rows_sql(relation, rate)}) WHERE NOT contains(item, 'TOTAL')"


def consolidate_sql(lines: str, within: str = "") -> str:
    """Return SQL that builds the refined table from both ledgers' ``lines``.

    ``within`` lists extra grouping and join columns, each followed by a comma.
    """
    return f"""
    SELECT {within} source_id, source_name, total_spent, total_collected
    FROM (
        SELECT {within} source_id, source_name, {total("amount")} AS total_spent
        FROM {lines} WHERE {IS_EXPENSE} GROUP BY ALL
    ) JOIN (
        SELECT {within} source_name, {total("amount")} AS total_collected
        FROM {lines} WHERE {IS_REVENUE} GROUP BY ALL
    ) USING ({within} source_name)"""


def extract_price_sql(field: str) -> str:
    """Return SQL that parses a price ``field`` of the ``quote`` JSON as a rate, null if invalid."""
    return rf"""
    CASE WHEN json_type(quote, '$.{field}') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
            OR regexp_full_match(quote ->> '$.{field}', '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)')
        THEN nullif(greatest(TRY_CAST(
            TRY_CAST(quote ->> '$.{field}' AS DECIMAL(38,4)) AS DECIMAL(10,4)), 0), 0)::DECIMAL(10,4)
        END"""


_COMMON_CTES = rf"""
WITH RECURSIVE
raw AS (
    SELECT 'expenses' AS ledger, * FROM raw_expenses
    UNION ALL SELECT 'revenues', * FROM raw_revenues
),
raw_rows AS ({parse_rows_sql("raw")}),
lines AS (SELECT * FROM raw_rows WHERE NOT contains(item, 'TOTAL')),
consolidated AS ({consolidate_sql("lines")}),
current_loads AS (
    SELECT * FROM export_loads
    QUALIFY row_number() OVER (
        PARTITION BY ledger, unit_id, fiscal_month ORDER BY exported_at DESC, load_id DESC) = 1
),
current_lines AS (
    SELECT *, year(fiscal_month)::INT AS fiscal_year
    FROM lines JOIN current_loads USING (ledger, load_id)
),
fx_rates AS (
    SELECT pair, quote_date, {extract_price_sql("bid")} AS rate, response_id, quote
    FROM (
        SELECT *, CASE WHEN json_valid(body) THEN json_extract(body, '$[#-1]') END AS quote
        FROM fx_responses WHERE http_status = 200
    )
    WHERE rate IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY pair, quote_date ORDER BY fetched_at DESC, response_id DESC) = 1
),
file_texts AS (
    SELECT file_id, ledger, array_to_string(list_transform(
        regexp_extract_all(hex(file_bytes), '..'), lambda byte: chr(('0x' || byte)::INT)
    ), '') AS text
    FROM export_files
),
written_records AS (
    SELECT file_id, ledger, generate_subscripts(found, 1) - 1 AS line_no, unnest(found) AS record
    FROM (
        SELECT *, list_filter(
            regexp_extract_all(text, '{_CSV_FIELD}(?:,{_CSV_FIELD})*\n?'),
            lambda record: record NOT IN ('', chr(10), chr(13) || chr(10))) AS found
        FROM file_texts
    )
),
split_records AS (
    SELECT file_id, ledger, line_no::INT AS line_no, list_transform(
        regexp_extract_all(',' || record, ',({_CSV_FIELD}\n?)', 1),
        lambda field: nullif(
            replace(regexp_extract(field, '^"((?:[^"]|"")*)', 1), '""', '"')
            || regexp_replace(regexp_replace(field, '^"(?:[^"]|"")*"?', ''), '\r?\n$', ''), '')
    ) AS fields
    FROM written_records
),
accepted_files AS (
    SELECT file_id, len(fields) AS width,
        list_position(fields, 'Fonte de Recursos') AS label_at,
        list_position(fields, if({IS_EXPENSE}, 'Despesa', 'Receita')) AS item_at,
        list_position(fields, if({IS_EXPENSE}, 'Liquidado', 'Arrecadado')) AS amount_at
    FROM split_records
    WHERE line_no = 0 AND label_at + item_at + amount_at IS NOT NULL
),
records AS (
    SELECT file_id, ledger, line_no, fields[label_at] AS source_label, fields[item_at] AS item,
        fields[amount_at] AS amount_text, len(fields) <> width AS is_ragged,
        line_no = max(line_no) OVER (PARTITION BY file_id) AS is_last
    FROM split_records JOIN accepted_files USING (file_id)
    WHERE line_no > 0
),
file_lines AS (SELECT * FROM records WHERE NOT is_last)"""


def build_query(select: str, **ctes: str) -> str:
    """Build a full query from the shared CTEs, any extra ``ctes`` and the final ``select``."""
    extra_ctes = "".join(f",\n{name} AS ({query})" for name, query in ctes.items())
    return f"{_COMMON_CTES}{extra_ctes}\n{select}"
