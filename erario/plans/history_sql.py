"""DuckDB reference queries for the ``history`` jobs."""

from erario.plans.books_sql import IS_EXPENSE, LEDGER_TOTALS, build_query, total_or_zero

RESTATEMENT_CHANGES = build_query(
    """
    SELECT load_id, previous_load_id, entry.source_id, entry.source_name, entry.item,
        CASE WHEN old_amount IS NULL THEN 'added' WHEN new_amount IS NULL THEN 'removed'
            ELSE 'changed' END AS change_kind,
        old_amount, new_amount
    FROM (SELECT * FROM older FULL JOIN newer USING (load_id, previous_load_id, entry))
    WHERE old_amount IS DISTINCT FROM new_amount""",
    successions="""
    SELECT ledger, load_id, lag(load_id) OVER (
        PARTITION BY ledger, unit_id, fiscal_month ORDER BY exported_at, load_id
    ) AS previous_load_id
    FROM export_loads QUALIFY previous_load_id IS NOT NULL""",
    entries=f"""
    SELECT ledger, load_id, struct_pack(source_id, source_name, item) AS entry,
        {total_or_zero("amount")} AS amount
    FROM lines GROUP BY ALL""",
    older="""
    SELECT s.load_id, previous_load_id, entry, amount AS old_amount
    FROM successions s JOIN entries e ON e.ledger = s.ledger AND e.load_id = previous_load_id""",
    newer="""
    SELECT load_id, previous_load_id, entry, amount AS new_amount
    FROM successions JOIN entries USING (ledger, load_id)""",
)

SOURCE_NAME_HISTORY = build_query(
    """
    SELECT source_id, (row_number() OVER in_order)::INT AS version_no, source_name,
        fiscal_month AS valid_from, lead(fiscal_month) OVER in_order AS valid_to
    FROM changes WINDOW in_order AS (PARTITION BY source_id ORDER BY fiscal_month)""",
    monthly_names=f"""
    SELECT source_id, fiscal_month, source_name
    FROM current_lines WHERE {IS_EXPENSE} AND source_name IS NOT NULL
    GROUP BY source_id, fiscal_month, source_name
    QUALIFY row_number() OVER (
        PARTITION BY source_id, fiscal_month ORDER BY count(*) DESC, source_name) = 1""",
    changes="""
    SELECT * FROM monthly_names
    QUALIFY source_name
        IS DISTINCT FROM lag(source_name) OVER (PARTITION BY source_id ORDER BY fiscal_month)""",
)

TOTALS_AS_KNOWN = build_query(
    f"""
    SELECT cutoff, source_name, {LEDGER_TOTALS}
    FROM lines JOIN in_force USING (ledger, load_id) GROUP BY ALL""",
    in_force="""
    SELECT * FROM (
        SELECT *, unnest(
            ['2022-01-01', '2022-07-01', '2023-01-01', '2023-07-01', '2024-01-01'])::DATE AS cutoff
        FROM export_loads
    )
    WHERE epoch_us(exported_at) < epoch_us(cutoff::TIMESTAMP)
    QUALIFY row_number() OVER (
        PARTITION BY cutoff, ledger, unit_id, fiscal_month
        ORDER BY exported_at DESC, load_id DESC) = 1""",
)

SOURCE_OVERSTATEMENT = build_query(
    f"""
    SELECT ledger, source_name, {total_or_zero("line_amount")} AS amount,
        {total_or_zero("line_amount", "is_first AND is_current")} AS in_force,
        {total_or_zero("line_amount", "is_first AND is_logged AND NOT is_current")} AS superseded,
        {total_or_zero("line_amount", "is_first AND NOT is_logged")} AS unlogged,
        {total_or_zero("line_amount", "NOT is_first")} AS repeated
    FROM marked GROUP BY ledger, source_name""",
    marked="""
    SELECT ledger, source_name, amount AS line_amount,
        row_number() OVER (PARTITION BY ledger, load_id, line_no) = 1 AS is_first,
        export_loads.unit_id IS NOT NULL AS is_logged,
        current_loads.unit_id IS NOT NULL AS is_current
    FROM lines
    LEFT JOIN export_loads USING (ledger, load_id)
    LEFT JOIN current_loads USING (ledger, load_id)""",
)
