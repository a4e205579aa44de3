"""DuckDB SQL equivalents of the jobs in ``delivery_checks``."""

from erario.plans.books_sql import parse_rows_sql, build_query, total_or_zero

FILE_VALIDATION = build_query(
    """
    SELECT file_id,
        CASE WHEN regexp_full_match(hex(file_bytes), '([0-7].)*') THEN 'ascii'
            WHEN try(decode(file_bytes)) IS NOT NULL THEN 'utf8' ELSE 'latin1' END AS charset,
        CASE WHEN file_id NOT IN (SELECT file_id FROM split_records) THEN 'empty'
            WHEN record_count IS NULL THEN 'bad_header'
            WHEN record_count = 0 THEN 'no_records'
            WHEN footers = 0 THEN 'no_footer'
            WHEN is_ragged THEN 'ragged' ELSE 'ok' END AS status,
        record_count
    FROM export_files LEFT JOIN shapes USING (file_id)""",
    shapes="""
    SELECT file_id, count(line_no) AS record_count, bool_or(is_ragged) AS is_ragged,
        count(*) FILTER (is_last AND contains(item, 'TOTAL')) AS footers
    FROM accepted_files LEFT JOIN records USING (file_id) GROUP BY file_id""",
)

FOOTER_RECONCILIATION = build_query(
    f"""
    SELECT file_id, max(amount_usd) FILTER (is_last) AS footer_usd,
        {total_or_zero("amount_usd", "is_line")} AS lines_usd,
        count(*) FILTER (is_line AND amount_usd IS NULL) AS unreadable_lines,
        (footer_usd - lines_usd)::DECIMAL(30,2) AS difference_usd, difference_usd = 0 AS balanced
    FROM amounts GROUP BY file_id""",
    amounts=f"""
    SELECT *, NOT is_last AND NOT contains(item, 'TOTAL') AS is_line
    FROM ({parse_rows_sql("records")})""",
)

DUPLICATE_FILES = """
SELECT file_id, first(file_id) OVER copies AS original_file_id,
    count(*) OVER (PARTITION BY file_bytes) AS copy_count,
    (ledger, unit_id, fiscal_month) = first((ledger, unit_id, fiscal_month)) OVER copies
        AS same_report
FROM export_files
WINDOW copies AS (PARTITION BY file_bytes ORDER BY file_id)
QUALIFY file_id > original_file_id"""

LOAD_COMPLETENESS = build_query("""
SELECT ledger, load_id, count(exported_at) > 0 AS logged, count(line_no) AS row_count,
    count(line_no) - count(DISTINCT line_no) AS repeated_rows,
    greatest(max(line_no), 0) - count(DISTINCT line_no) FILTER (line_no >= 1) AS missing_lines,
    floor((epoch_us(min(loaded_at)) - epoch_us(min(exported_at))) / 1e6)::BIGINT AS delay_seconds
FROM raw FULL JOIN export_loads USING (ledger, load_id) GROUP BY ALL""")

MISSING_EXPORTS = """
WITH span AS (
    SELECT unnest(generate_series(min(fiscal_month), max(fiscal_month), INTERVAL 1 MONTH))::DATE
        AS fiscal_month
    FROM export_loads
), owed AS (
    SELECT unit_id, ledger, unnest((SELECT list(fiscal_month) FROM span)) AS fiscal_month
    FROM (SELECT unit_id, unnest(['expenses', 'revenues']) AS ledger FROM budget_units)
), uncovered AS (
    SELECT *, 12 * year(fiscal_month) + month(fiscal_month)
        - row_number() OVER (PARTITION BY unit_id, ledger ORDER BY fiscal_month) AS run
    FROM owed ANTI JOIN export_loads USING (unit_id, ledger, fiscal_month)
)
SELECT unit_id, ledger, min(fiscal_month) AS first_month, max(fiscal_month) AS last_month,
    count(*)::INT AS month_count
FROM uncovered GROUP BY unit_id, ledger, run"""

EXPORT_TIMELINESS = """
SELECT unit_id, ledger, year(fiscal_month)::INT AS fiscal_year, count(*) AS reports,
    count(*) FILTER (delay > 30) AS late_reports, count(*) FILTER (exports > 1) AS restated_reports,
    avg(delay) AS mean_delay_days, max(delay)::INT AS max_delay_days
FROM (
    SELECT unit_id, ledger, fiscal_month, count(*) AS exports,
        make_timestamp(epoch_us(min(exported_at)))::DATE - last_day(fiscal_month) AS delay
    FROM export_loads GROUP BY unit_id, ledger, fiscal_month
)
GROUP BY ALL"""
