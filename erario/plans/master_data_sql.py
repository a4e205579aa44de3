"""DuckDB reference queries for the ``master_data`` jobs.

The two fuzzy-matching jobs are omitted because DuckDB's edit distance counts bytes, not characters.
"""

from erario.plans.books_sql import IS_EXPENSE, IS_REVENUE, LEDGER_TOTALS, build_query

KEY_CONFLICTS = build_query(
    """
    SELECT source_id, source_name, count(*) OVER (PARTITION BY source_id) AS names_of_id,
        count(*) OVER same_name AS ids_of_name, expense_lines, revenue_lines,
        sum(revenue_lines) OVER same_name > 0 AND sum(sign(expense_lines)) OVER same_name > 1
            AS repeats_revenue
    FROM pairs WINDOW same_name AS (PARTITION BY source_name)
    QUALIFY names_of_id > 1 OR ids_of_name > 1""",
    pairs=f"""
    SELECT source_id, source_name, count(*) FILTER ({IS_EXPENSE}) AS expense_lines,
        count(*) FILTER ({IS_REVENUE}) AS revenue_lines
    FROM lines WHERE source_name IS NOT NULL GROUP BY ALL""",
)

SOURCE_IDENTITIES = build_query(
    """
    SELECT source_id, source_name, identity_id, count(*) OVER same AS pair_count,
        (sum(total_spent) OVER same)::DECIMAL(30,2) AS identity_spent,
        (sum(total_collected) OVER same)::DECIMAL(30,2) AS identity_collected
    FROM pairs JOIN (
        SELECT source_id, min(other_id) AS identity_id FROM reachable GROUP BY ALL
    ) USING (source_id)
    WINDOW same AS (PARTITION BY identity_id)""",
    pairs=f"""
    SELECT source_id, source_name, {LEDGER_TOTALS}
    FROM lines WHERE source_id <> '' AND source_name <> '' GROUP BY ALL""",
    links="""
    SELECT DISTINCT a.source_id, b.source_id AS other_id
    FROM pairs a JOIN pairs b USING (source_name)""",
    reachable="""
    SELECT * FROM links
    UNION
    SELECT r.source_id, l.other_id FROM reachable r JOIN links l ON l.source_id = r.other_id""",
)
