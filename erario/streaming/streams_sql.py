"""DuckDB reference queries for the streaming jobs' output once all input is processed."""

from erario.plans.books_sql import (
    DAILY_RATE,
    IS_EXPENSE,
    IS_REVENUE,
    LEDGER_TOTALS,
    LOAD_DAY,
    to_reais,
    build_query,
    total_or_zero,
)

INGESTED_LINES = build_query(
    "SELECT ledger, file_id, line_no, source_label, item, amount_text FROM file_lines"
)

TRUSTED_LINES = build_query(f"""
SELECT DISTINCT ledger, load_id, line_no, source_id, source_name, item,
    {to_reais(DAILY_RATE)} AS amount, loaded_at
FROM lines""")

DAILY_LOAD_TOTALS = build_query(f"""
SELECT ledger, {LOAD_DAY} AS load_date, count(*) AS row_count,
    count(*) - count(*) FILTER (is_kept) AS dropped_rows,
    count(*) FILTER (is_kept AND dollars IS NULL) AS unreadable_rows,
    {total_or_zero("dollars", "is_kept")} AS amount_usd
FROM (SELECT *, amount_usd AS dollars, NOT contains(item, 'TOTAL') AS is_kept FROM raw_rows)
GROUP BY ledger, load_date""")

UNIT_TOTALS = build_query(f"""
SELECT unit_id, year(fiscal_month)::INT AS fiscal_year, {LEDGER_TOTALS},
    count(DISTINCT load_id) AS current_loads
FROM current_loads LEFT JOIN lines USING (ledger, load_id) GROUP BY ALL""")

MONTH_READINESS = build_query(
    f"""
    SELECT unit_id, fiscal_month, max(load_id) FILTER ({IS_EXPENSE}) AS expense_load_id,
        max(load_id) FILTER ({IS_REVENUE}) AS revenue_load_id,
        CASE WHEN expense_load_id IS NULL THEN 'awaits_expenses'
            WHEN revenue_load_id IS NULL THEN 'awaits_revenues' ELSE 'ready' END AS status,
        if(count(*) = 2, max(first_exported_at), NULL) AS ready_since
    FROM current_loads JOIN first_exports USING (ledger, unit_id, fiscal_month)
    GROUP BY unit_id, fiscal_month""",
    first_exports="""
    SELECT ledger, unit_id, fiscal_month, min(exported_at) AS first_exported_at
    FROM export_loads GROUP BY ALL""",
)
