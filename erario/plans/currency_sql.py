"""DuckDB SQL equivalents of the jobs in ``currency``."""

from erario.plans.books_sql import (
    consolidate_sql,
    extract_price_sql,
    to_reais,
    build_query,
    total,
)

DAILY_RATE_CALENDAR = build_query(
    """
    SELECT d.pair, calendar_date, quote_date, rate, (calendar_date - quote_date)::INT AS age_days
    FROM calendar d ASOF JOIN fx_rates r ON d.pair = r.pair AND calendar_date >= quote_date""",
    calendar="""
    SELECT pair,
        unnest(generate_series(min(quote_date), max(quote_date), INTERVAL 1 DAY))::DATE
            AS calendar_date
    FROM fx_rates GROUP BY pair""",
)

MONTH_END_CONVERSION = build_query(f"""
SELECT ledger, fiscal_month, source_name, rate, {total(to_reais("rate"))} AS at_month_rate,
    {total("amount")} AS at_fixed_rate, (at_month_rate - at_fixed_rate)::DECIMAL(30,2) AS fx_effect
FROM current_lines ASOF LEFT JOIN (SELECT * FROM fx_rates WHERE pair = 'USD-BRL')
    ON last_day(fiscal_month) >= quote_date
GROUP BY ledger, fiscal_month, source_name, rate""")

QUOTE_SENSITIVITY = build_query(
    consolidate_sql("converted", "basis, rate,"),
    bases=f"""
    SELECT unnest(['bid', 'ask', 'high', 'low']) AS basis,
        unnest([{extract_price_sql("bid")}, {extract_price_sql("ask")}, {extract_price_sql("high")}, {extract_price_sql("low")}]) AS rate
    FROM fx_rates WHERE pair = 'USD-BRL' AND quote_date = DATE '2022-06-22'""",
    converted=f"""
    SELECT basis, rate, ledger, source_id, source_name, {to_reais("rate")} AS amount
    FROM lines JOIN bases ON rate IS NOT NULL""",
)
