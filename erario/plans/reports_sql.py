"""DuckDB SQL equivalents of the jobs in ``reports``."""

from erario.plans.books_sql import IS_EXPENSE, LEDGER_TOTALS, build_query, total

_MARGINS = """(
    SELECT *, (total_collected - total_spent)::DECIMAL(30,2) AS gross_margin FROM consolidated
)"""


def _build_ranking_sql(measure: str, direction: str) -> str:
    return f"""
    SELECT source_name, max({measure}) AS {measure}, {total(f"margins.{measure}")} AS ranked_sum,
        (dense_rank() OVER (ORDER BY ranked_sum {direction}))::INT AS source_rank
    FROM {_MARGINS} AS margins WHERE margins.{measure} IS NOT NULL
    GROUP BY source_name QUALIFY source_rank <= 5"""


def _build_means_sql(ledger: str, alias: str) -> str:
    return f"""
    SELECT source_name,
        ((sign(cents) * ((2 * abs(cents) + n) // (2 * n)))::DECIMAL(30,0) * 0.01)::DECIMAL(20,2)
            AS {alias},
        row_number() OVER (ORDER BY {alias} DESC NULLS LAST, source_name NULLS LAST) AS sort_order
    FROM (
        SELECT source_name, (sum(amount) * 100)::HUGEINT AS cents, count(amount) AS n
        FROM lines WHERE ledger = '{ledger}' GROUP BY ALL
    )"""


_QUESTIONS = {
    1: _build_ranking_sql("total_collected", "DESC"),
    2: _build_ranking_sql("total_spent", "DESC"),
    3: _build_ranking_sql("gross_margin", "DESC"),
    4: _build_ranking_sql("total_collected", "ASC"),
    5: _build_ranking_sql("total_spent", "ASC"),
    6: _build_ranking_sql("gross_margin", "ASC"),
    7: _build_means_sql("revenues", "avg_collected"),
    8: _build_means_sql("expenses", "avg_spent"),
}

TOP_SOURCES_COLLECTED = build_query(_QUESTIONS[1])
TOP_SOURCES_SPENT = build_query(_QUESTIONS[2])
BEST_MARGIN_SOURCES = build_query(_QUESTIONS[3])
BOTTOM_SOURCES_COLLECTED = build_query(_QUESTIONS[4])
BOTTOM_SOURCES_SPENT = build_query(_QUESTIONS[5])
WORST_MARGIN_SOURCES = build_query(_QUESTIONS[6])
AVG_COLLECTED_PER_SOURCE = build_query(_QUESTIONS[7])
AVG_SPENT_PER_SOURCE = build_query(_QUESTIONS[8])

ALL_ANSWERS = " UNION ALL ".join(f"""
    SELECT {question_number} AS question, source_name,
        COLUMNS('^(ranked_sum|avg_.*)$')::DECIMAL(30,2) AS amount,
        COLUMNS('^(source_rank|sort_order)$')::BIGINT AS place
    FROM ({query})""" for question_number, query in _QUESTIONS.items())
REPORT_PACK = build_query(ALL_ANSWERS)

SOURCE_DRILLDOWN = build_query("SELECT * FROM consolidated WHERE source_id = '001'")

SOURCE_GROSS_MARGIN = build_query(
    f"SELECT *, gross_margin < 0 AS in_deficit FROM {_MARGINS}"
)

ALL_SOURCE_RANKS = build_query(
    """
    SELECT *,
        if(collected_sum IS NULL, NULL, dense_rank() OVER (ORDER BY collected_sum DESC NULLS LAST))
            AS collected_rank,
        if(spent_sum IS NULL, NULL, dense_rank() OVER (ORDER BY spent_sum DESC NULLS LAST))
            AS spent_rank,
        if(margin_sum IS NULL, NULL, dense_rank() OVER (ORDER BY margin_sum DESC NULLS LAST))
            AS margin_rank
    FROM sums""",
    sums=f"""
    SELECT source_name, {total("total_collected")} AS collected_sum,
        {total("total_spent")} AS spent_sum, {total("gross_margin")} AS margin_sum
    FROM {_MARGINS} GROUP BY ALL""",
)

ALL_SOURCE_TOTALS = build_query(f"""
SELECT source_name,
    if(count(DISTINCT ledger) = 2, 'both', min(ledger) || '_only') AS presence,
    {LEDGER_TOTALS}, (total_collected - total_spent)::DECIMAL(30,2) AS gross_margin
FROM lines GROUP BY source_name""")

SOURCE_ITEM_STATEMENT = build_query(f"""
SELECT source_name, ledger, item, count(*) AS line_count, {total("amount")} AS amount
FROM lines WHERE source_name IN (SELECT source_name FROM consolidated) GROUP BY ALL""")

TOP_ITEMS_PER_SOURCE = build_query(
    """
    SELECT *,
        (dense_rank() OVER (PARTITION BY ledger, source_name ORDER BY amount DESC))::INT
            AS item_rank
    FROM items QUALIFY item_rank <= 5""",
    items=f"""
    SELECT ledger, source_name, item, {total("amount")} AS amount
    FROM lines WHERE source_name IS NOT NULL AND lines.amount IS NOT NULL GROUP BY ALL""",
)

EXPENSE_ITEM_PARETO = build_query(
    """
    SELECT item, spent, row_number() OVER in_order AS sort_order,
        (sum(spent) OVER in_order)::DECIMAL(30,2) AS running_spent,
        running_spent::DOUBLE / (sum(spent) OVER ())::DOUBLE AS running_share,
        5 * (running_spent - spent) < 4 * sum(spent) OVER () AS is_major
    FROM items WINDOW in_order AS (ORDER BY spent DESC, item)""",
    items=f"""
    SELECT item, {total("amount")} AS spent FROM lines WHERE {IS_EXPENSE}
    GROUP BY ALL HAVING spent > 0""",
)
