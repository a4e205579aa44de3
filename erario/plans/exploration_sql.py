"""DuckDB reference queries for the ``exploration`` jobs. Lossy decoding can't be expressed here."""

from erario.plans.books_sql import clean_rows_sql, consolidate_sql, build_query

SORT_ORDER = """row_number() OVER (
    ORDER BY total_spent DESC NULLS LAST, total_collected DESC NULLS LAST, source_id, source_name
) AS sort_order"""

SORTED_TOTALS_FROM_FILES = build_query(
    f"SELECT *, {SORT_ORDER} FROM ({consolidate_sql('explored')})",
    explored=clean_rows_sql("records"),
)

EXPORT_HEADS = build_query(
    """
SELECT file_id, ledger, line_no, source_label, item, amount_text FROM records WHERE line_no <= 5"""
)

NORMALIZED_AMOUNTS = build_query(
    "SELECT ledger, load_id, line_no, amount_text, amount_usd FROM raw_rows"
)

TRUSTED_TAILS = build_query("""
SELECT *
FROM (SELECT DISTINCT ledger, load_id, line_no, source_id, source_name, item, amount FROM lines)
QUALIFY row_number() OVER (PARTITION BY ledger, load_id ORDER BY line_no DESC) <= 5""")

TRUSTED_COLUMN_PROFILES = build_query(
    """
    SELECT ledger, column_name, count(text) + count(number) AS value_count,
        count(load_id) - value_count AS null_count, min(text) AS min_text, max(text) AS max_text,
        avg(number) AS mean, stddev_samp(number) AS stddev, min(number) AS min_amount,
        list(number ORDER BY number)[(count(number) + 1) // 4 + 1] AS p25,
        list(number ORDER BY number)[count(number) // 2 + 1] AS p50,
        list(number ORDER BY number)[(3 * count(number) - 1) // 4 + 1] AS p75,
        max(number) AS max_amount
    FROM cells GROUP BY ledger, column_name""",
    cells="""
    SELECT ledger, load_id,
        unnest(['source_id', 'source_name', 'item', 'amount']) AS column_name,
        unnest([source_id, source_name, item, NULL]) AS text,
        unnest([NULL, NULL, NULL, amount]) AS number
    FROM (SELECT unnest(['expenses', 'revenues']) AS ledger) LEFT JOIN lines USING (ledger)""",
)
