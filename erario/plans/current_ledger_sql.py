"""DuckDB SQL equivalents of the jobs in ``current_ledger``."""

from erario.plans.books_sql import clean_rows_sql, build_query, total_or_zero

CURRENT_LINES = build_query("""
SELECT ledger, unit_id, fiscal_month, load_id, line_no, source_id, source_name, item, amount
FROM current_lines""")

FILE_MERGE_OUTCOMES = build_query(
    f"""
    SELECT ledger, unit_id, fiscal_month, outcome, file_id, count(line_no) AS line_count,
        {total_or_zero("amount")} AS amount
    FROM outcomes LEFT JOIN stored_lines USING (ledger, unit_id, fiscal_month) GROUP BY ALL""",
    candidates="""
    SELECT ledger, unit_id, fiscal_month, file_id, exported_at
    FROM export_files SEMI JOIN accepted_files USING (file_id)
    QUALIFY row_number() OVER (
        PARTITION BY ledger, unit_id, fiscal_month ORDER BY exported_at DESC, file_id DESC) = 1""",
    outcomes="""
    SELECT ledger, unit_id, fiscal_month, file_id, load_id,
        CASE WHEN load_id IS NULL THEN 'inserted' WHEN file_id IS NULL THEN 'untouched'
            WHEN current_loads.exported_at > candidates.exported_at THEN 'stale'
            ELSE 'replaced' END AS outcome
    FROM current_loads FULL JOIN candidates USING (ledger, unit_id, fiscal_month)""",
    stored_lines=f"""
    SELECT ledger, unit_id, fiscal_month, line_no, amount
    FROM outcomes JOIN lines USING (ledger, load_id) WHERE outcome IN ('untouched', 'stale')
    UNION ALL
    SELECT ledger, unit_id, fiscal_month, line_no, amount
    FROM outcomes JOIN ({clean_rows_sql("file_lines")}) USING (ledger, file_id)
    WHERE outcome IN ('inserted', 'replaced')""",
)
