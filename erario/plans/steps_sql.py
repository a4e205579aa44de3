"""DuckDB SQL equivalents of the jobs in ``steps``."""

from erario.plans.books_sql import (
    DAILY_RATE,
    IS_EXPENSE,
    IS_REVENUE,
    to_reais,
    build_query,
    total,
)
from erario.plans.exploration_sql import SORT_ORDER

EXPORT_RECORDS = build_query("SELECT * EXCLUDE (is_ragged) FROM records")

NAMED_COLUMNS = build_query("""
SELECT file_id, own.line_no,
    list_filter(head.fields, lambda name: name IS NOT NULL) AS headers,
    list_transform(
        list_filter(range(1, len(head.fields) + 1), lambda n: head.fields[n] IS NOT NULL),
        lambda n: own.fields[n]) AS fields
FROM split_records AS own JOIN split_records AS head USING (file_id)
WHERE head.line_no = 0 AND own.line_no > 0""")

EXPORT_LINES = build_query("SELECT * EXCLUDE (is_ragged, is_last) FROM file_lines")

BOOKINGS = build_query("SELECT * FROM raw WHERE NOT contains(item, 'TOTAL')")

SPLIT_LABELS = build_query("""
SELECT ledger, source_label, count(*) AS row_count, source_id, source_name
FROM raw_rows GROUP BY ALL""")

CONVERTED_AMOUNTS = build_query(
    f"SELECT ledger, load_id, line_no, amount_usd, {to_reais(DAILY_RATE)} AS amount FROM lines"
)

EXPENSE_TOTALS = build_query(f"""
SELECT source_id, source_name, {total("amount")} AS total_spent
FROM lines WHERE {IS_EXPENSE} GROUP BY ALL""")

REVENUE_TOTALS = build_query(f"""
SELECT source_name, {total("amount")} AS total_collected
FROM lines WHERE {IS_REVENUE} GROUP BY ALL""")

SORTED_CONSOLIDATED = build_query(f"SELECT *, {SORT_ORDER} FROM consolidated")

RANKING_INPUTS = build_query(f"""
SELECT source_name, max(total_spent) AS total_spent,
    {total("consolidated.total_spent")} AS ranked_sum
FROM consolidated GROUP BY ALL""")
