"""DuckDB reference queries for the ``publishing`` jobs."""

from erario.plans.books_sql import (
    DAILY_RATE,
    clean_rows_sql,
    consolidate_sql,
    build_query,
    total,
)
from erario.plans.reports_sql import ALL_ANSWERS

_ZONE_CTES = {
    "loaded": clean_rows_sql("file_lines", DAILY_RATE),
    "refined": consolidate_sql("loaded"),
}

ANSWERS_FROM_FILES = build_query(
    f"FROM (WITH lines AS (FROM loaded), consolidated AS (FROM refined) {ALL_ANSWERS})",
    **_ZONE_CTES,
)

PUBLISHED_TABLES = build_query(
    f"""
    SELECT table_name, count(published.table_name) AS row_count,
        {total("spent")} AS spent_sum, {total("collected")} AS collected_sum,
        CASE WHEN row_count > 0 AND table_name <> 'consolidated'
            THEN TIMESTAMPTZ '2024-04-02 00:00:00+00' END AS first_loaded_at,
        first_loaded_at AS last_loaded_at
    FROM (VALUES
        ('raw_expenses'), ('raw_revenues'), ('trusted_expenses'), ('trusted_revenues'),
        ('consolidated')
    ) AS addresses (table_name)
    LEFT JOIN published USING (table_name) GROUP BY table_name""",
    **_ZONE_CTES,
    published="""
    SELECT 'consolidated' AS table_name, total_spent AS spent, total_collected AS collected
    FROM refined
    UNION ALL SELECT 'raw_' || ledger, NULL, NULL FROM file_lines
    UNION ALL SELECT 'trusted_expenses', amount, NULL FROM loaded WHERE ledger = 'expenses'
    UNION ALL SELECT 'trusted_revenues', NULL, amount FROM loaded WHERE ledger = 'revenues'""",
)
