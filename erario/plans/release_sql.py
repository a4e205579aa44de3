"""DuckDB SQL equivalents of the jobs in ``release``."""

from erario.plans.books_sql import (
    DAILY_RATE,
    clean_rows_sql,
    build_query,
    total_or_zero,
)
from erario.plans.delivery_checks_sql import FILE_VALIDATION, FOOTER_RECONCILIATION

QUALITY_GATE_RESULTS = build_query(
    f"""
    SELECT file_id, judged.ledger, unit_id, fiscal_month, verdict,
        count(line_no) FILTER (verdict = 'released') AS line_count,
        {total_or_zero("amount", "verdict = 'released'")} AS amount
    FROM judged LEFT JOIN loaded USING (file_id) GROUP BY ALL""",
    loaded=clean_rows_sql("file_lines", DAILY_RATE),
    checked=f"""
    SELECT file_id, ledger, unit_id, fiscal_month, exported_at,
        CASE WHEN status <> 'ok' THEN status WHEN charset = 'utf8' THEN 'wrong_charset'
            WHEN balanced IS NOT TRUE THEN 'unbalanced' END AS fault
    FROM export_files JOIN ({FILE_VALIDATION}) USING (file_id)
    LEFT JOIN ({FOOTER_RECONCILIATION}) USING (file_id)""",
    judged="""
    SELECT *, coalesce(fault, if(row_number() OVER latest = 1, 'released', 'superseded')) AS verdict
    FROM checked
    WINDOW latest AS (
        PARTITION BY ledger, unit_id, fiscal_month, fault ORDER BY exported_at DESC, file_id DESC
    )""",
)
