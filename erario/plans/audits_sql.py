"""DuckDB reference queries for the jobs in ``audits``."""

from erario.plans.books_sql import IS_EXPENSE, build_query

_PAYMENTS = f"""
SELECT DISTINCT load_id, line_no, source_name, item, amount AS spent
FROM lines WHERE {IS_EXPENSE} AND amount > 0"""

AMOUNT_OUTLIERS = build_query(
    """
    SELECT load_id, line_no, item, spent, median_spent, peer_count
    FROM payments JOIN items USING (item) WHERE peer_count >= 30 AND spent > 20 * median_spent""",
    payments=_PAYMENTS,
    items="""
    SELECT item, count(*) AS peer_count,
        list(spent ORDER BY spent)[(count(*) + 1) // 2] AS median_spent
    FROM payments GROUP BY item""",
)

AUDIT_SAMPLE = build_query(
    """
    SELECT load_id, line_no, source_name, item, spent, count(*)::INT AS hits
    FROM stretches JOIN points
        ON scaled_point > 2000 * (through - spent) AND scaled_point <= 2000 * through
    GROUP BY ALL""",
    payments=_PAYMENTS,
    stretches="SELECT *, sum(spent) OVER (ORDER BY load_id, line_no) AS through FROM payments",
    points="SELECT (2 * unnest(range(1, 1001)) - 1) * sum(spent) AS scaled_point FROM payments",
)

FIRST_DIGIT_SCREENING = build_query(
    """
    SELECT unit_id, ledger, line_count, line_count * sum(gap * gap / share) AS chi_square,
        avg(abs(gap)) AS mean_deviation, arg_max(digit, gap)::INT AS overused_digit,
        chi_square > 26.12 AND mean_deviation > 0.015 AS suspect
    FROM gaps GROUP BY unit_id, ledger, line_count""",
    digits="""
    SELECT unit_id, ledger, count(*) AS line_count, unnest(range(1, 10)) AS digit,
        histogram(regexp_extract(amount_usd::VARCHAR, '[1-9]')::BIGINT) AS counts
    FROM current_lines WHERE amount_usd <> 0 GROUP BY unit_id, ledger""",
    gaps="""
    SELECT *, log10(1 + 1 / digit) AS share, coalesce(counts[digit], 0) / line_count - share AS gap
    FROM digits""",
)
