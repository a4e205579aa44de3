"""DuckDB reference queries for the jobs in ``budgets``."""

from erario.plans.books_sql import (
    IS_EXPENSE,
    IS_REVENUE,
    LEDGER_TOTALS,
    consolidate_sql,
    build_query,
    total,
    total_or_zero,
)


def _rank_in_budget(measure: str) -> str:
    return f"""if({measure} IS NULL, NULL, dense_rank() OVER (
        PARTITION BY unit_id, fiscal_year ORDER BY {measure} DESC NULLS LAST))::INT"""


CONSOLIDATED_PER_BUDGET = build_query(f"""
SELECT *, (total_collected - total_spent)::DECIMAL(30,2) AS gross_margin,
    {_rank_in_budget("total_collected")} AS collected_rank,
    {_rank_in_budget("total_spent")} AS spent_rank,
    {_rank_in_budget("gross_margin")} AS margin_rank
FROM ({consolidate_sql("current_lines", "unit_id, fiscal_year,")})""")

MONTHLY_SOURCE_BALANCE = build_query(
    """
    SELECT *, (collected - spent)::DECIMAL(30,2) AS gross_margin, (sum(collected - spent) OVER (
        PARTITION BY source_name, year(fiscal_month) ORDER BY fiscal_month
    ))::DECIMAL(30,2) AS ytd_margin
    FROM balances""",
    calendar="""
    SELECT source_name,
        unnest(generate_series(min(fiscal_month), max(fiscal_month), INTERVAL 1 MONTH))::DATE
            AS fiscal_month
    FROM current_lines WHERE source_name IS NOT NULL GROUP BY source_name""",
    balances=f"""
    SELECT source_name, fiscal_month, {total_or_zero("amount", IS_EXPENSE)} AS spent,
        {total_or_zero("amount", IS_REVENUE)} AS collected
    FROM calendar LEFT JOIN current_lines USING (source_name, fiscal_month) GROUP BY ALL""",
)

YEAR_OVER_YEAR = build_query(
    f"""
    SELECT ledger, source_name, shown_year AS fiscal_year,
        {total_or_zero("line_amount", "is_current")} AS amount,
        {total_or_zero("line_amount", "NOT is_current")} AS previous_amount,
        CASE WHEN bool_and(is_current) THEN 'new' WHEN bool_or(is_current) THEN 'continued'
            ELSE 'ended' END AS status,
        (amount - previous_amount)::DOUBLE / nullif(abs(previous_amount), 0)::DOUBLE AS growth
    FROM shown
    WHERE shown_year > (SELECT min(booked_year) FROM shown)
        AND shown_year <= (SELECT max(booked_year) FROM shown)
    GROUP BY ledger, source_name, shown_year""",
    shown="""
    SELECT ledger, source_name, amount AS line_amount, fiscal_year AS booked_year,
        unnest([fiscal_year, fiscal_year + 1]) AS shown_year, unnest([true, false]) AS is_current
    FROM current_lines WHERE source_name IS NOT NULL""",
)

DEFICIT_STREAKS = build_query(
    f"""
    SELECT unit_id, min(fiscal_month) AS first_month, max(fiscal_month) AS last_month,
        count(*)::INT AS month_count, {total("total_spent - total_collected")} AS deficit
    FROM runs GROUP BY unit_id, run HAVING month_count >= 3""",
    deficits=f"""
    SELECT unit_id, fiscal_month, {LEDGER_TOTALS} FROM current_lines GROUP BY ALL
    HAVING count(DISTINCT ledger) = 2 AND total_spent > total_collected""",
    runs="""
    SELECT *, 12 * year(fiscal_month) + month(fiscal_month)
        - row_number() OVER (PARTITION BY unit_id ORDER BY fiscal_month) AS run
    FROM deficits""",
)

REVENUE_CONCENTRATION = build_query(
    f"""
    SELECT unit_id, fiscal_year, count(*) AS source_count, {total("collected")} AS total_collected,
        first(source_name ORDER BY collected DESC, source_name) AS main_source,
        max(share) AS main_share, sum(share * share) AS concentration
    FROM sources GROUP BY ALL""",
    sources=f"""
    SELECT unit_id, fiscal_year, source_name, sum(amount) AS collected,
        sum(amount) / sum(sum(amount)) OVER (PARTITION BY unit_id, fiscal_year) AS share
    FROM current_lines WHERE {IS_REVENUE} AND source_name IS NOT NULL
    GROUP BY unit_id, fiscal_year, source_name HAVING sum(amount) > 0""",
)

_GRAINS = {
    "all": "",
    "year": "fiscal_year,",
    "kind": "fiscal_year, unit_kind,",
    "unit": "fiscal_year, unit_kind, unit_id,",
    "source": "fiscal_year, source_name,",
}

BUDGET_ROLLUP = build_query(
    """
    SELECT grain, fiscal_year, unit_kind, unit_id, source_name, total_spent, total_collected,
        unit_count
    FROM levels WHERE unit_count > 0""",
    levels=" UNION ALL BY NAME ".join(
        f"""
        SELECT '{grain}' AS grain, {columns} {LEDGER_TOTALS}, count(DISTINCT unit_id) AS unit_count
        FROM current_lines LEFT JOIN budget_units USING (unit_id) GROUP BY ALL"""
        for grain, columns in _GRAINS.items()
    ),
)

UNIT_HIERARCHY_TOTALS = build_query(
    f"""
    SELECT top_id AS unit_id, count(DISTINCT covers.unit_id) AS covered_units, {LEDGER_TOTALS}
    FROM covers LEFT JOIN current_lines USING (unit_id) GROUP BY top_id""",
    covers="""
    SELECT unit_id AS top_id, unit_id FROM budget_units
    UNION
    SELECT top_id, below.unit_id
    FROM covers JOIN budget_units below ON parent_id = covers.unit_id""",
)
