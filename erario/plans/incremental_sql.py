"""DuckDB reference queries for the ``incremental`` jobs, whose results match a full load."""

from erario.plans.books_sql import (
    IS_EXPENSE,
    IS_REVENUE,
    LOAD_DAY,
    build_query,
    total_or_zero,
)

LINES_PER_LOAD_DAY = build_query(f"""
SELECT ledger, {LOAD_DAY} AS load_date, count(*) AS line_count,
    count(*) - count(amount) AS null_amounts, {total_or_zero("amount")} AS amount
FROM lines GROUP BY ledger, load_date""")

CONSOLIDATED_WITH_LAST_LOAD = build_query(f"""
SELECT consolidated.*, greatest(spent_at, collected_at) AS last_loaded_at
FROM consolidated
JOIN (
    SELECT source_id, source_name, max(loaded_at) AS spent_at
    FROM lines WHERE {IS_EXPENSE} GROUP BY ALL
) USING (source_id, source_name)
JOIN (
    SELECT source_name, max(loaded_at) AS collected_at FROM lines WHERE {IS_REVENUE} GROUP BY ALL
) USING (source_name)""")
