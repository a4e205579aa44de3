"""DuckDB SQL equivalents of the jobs in ``etl``."""

from erario.plans.books_sql import (
    DAILY_RATE,
    clean_rows_sql,
    consolidate_sql,
    build_query,
)

_LOADED_LINES = clean_rows_sql("file_lines", DAILY_RATE)

CONSOLIDATED_FROM_FILES = build_query(consolidate_sql("loaded"), loaded=_LOADED_LINES)

RECOVERY_DRILL = build_query(
    """
    SELECT task_name, first_attempts, second_attempts, count(outputs.task_name) AS row_count
    FROM (VALUES
        ('land_expenses', 1, 0), ('load_expenses', 1, 0), ('clean_expenses', 1, 0),
        ('land_revenues', 1, 0), ('load_revenues', 1, 0), ('clean_revenues', 4, 1),
        ('consolidate', 0, 1)
    ) AS tasks (task_name, first_attempts, second_attempts)
    LEFT JOIN outputs USING (task_name)
    GROUP BY ALL""",
    loaded=_LOADED_LINES,
    outputs=f"""
    SELECT 'land_' || ledger AS task_name FROM export_files
    UNION ALL SELECT 'load_' || ledger FROM file_lines
    UNION ALL SELECT 'clean_' || ledger FROM loaded
    UNION ALL SELECT 'consolidate' FROM ({consolidate_sql("loaded")})""",
)
