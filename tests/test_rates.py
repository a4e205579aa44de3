"""Tests for exchange rates. All API responses, including malformed ones, are synthetic."""

from datetime import date
from decimal import Decimal

import pytest

from erario.operators import rates
from erario.plans.currency import fx_quote_sensitivity
from erario.plans.zone_builds import build_fx_rates
from erario.sources import zones
from erario.sources.tables import SCHEMAS
from erario.sources.warehouse import Warehouse
from tests.building import make_df, make_raw_lines, make_response, write_input_tables
from tests.comparing import rows


def make_fx_responses_df(spark, *responses):
    return make_df(spark, responses, SCHEMAS["fx_responses"])


def parse_bids(spark, bodies):
    responses_df = make_fx_responses_df(
        spark, *[make_response(n, body) for n, body in enumerate(bodies)]
    )
    return dict(rows(rates.parse_responses(responses_df).select("body", "bid")))


def test_parses_bid_from_valid_response_bodies(spark):
    expected = {
        '[{"bid":"1"},{"bid":"5.12345"}]': "5.1235",
        ' [ {"bid": 5} ]\n': "5",
        '[null,"x",{"bid":51e-1}]': "5.1",
        '[{"bid":"0.00005","extra":{"bid":[]}}]': "0.0001",
        '[{"bid":999999.99994}]': "999999.9999",
        '[{"bid":5.19454999999999999999}]': "5.1945",
        '[{"bid":0.0519454999999999999999e2}]': "5.1945",
        '[{"bid":5.19455000000000000000}]': "5.1946",
    }
    assert parse_bids(spark, expected) == {
        body: Decimal(bid) for body, bid in expected.items()
    }


def test_bid_is_null_for_invalid_response_bodies(spark):
    bodies = [
        None,
        "",
        "[]",
        "null",
        "<html>",
        '{"bid":5}',
        '[{"bid":5}',
        '[{"bid":5}]]',
        "[{'bid':5}]",
    ]
    bodies += [
        '[{"bid":5}],[{"bid":5}]',
        '[{"bid":5}] [{"bid":5}]',
        '[{"bid":5},1]',
        '[{"bid":5},{}]',
    ]
    bodies += [
        '["{\\"bid\\":5}"]',
        '[[{"bid":5}]]',
        '[{"BID":5}]',
        '[{"bid":"5"}]],"x":[[{}]',
    ]
    invalid_bids = ["NaN", "null", "true", "0", "-1", "[5]", "1e6", "999999.99995"]
    invalid_bids += ['""', '"5e0"', '" 5"', '"5,1"', '"0.00004"']
    bodies += ['[{"bid":' + bid + "}]" for bid in invalid_bids]
    assert parse_bids(spark, bodies) == dict.fromkeys(bodies)


def test_uses_latest_valid_response_and_quarantines_invalid_ones(
    spark, tmp_path, output_root
):
    responses = [
        make_response(9, [{"bid": "4"}], fetched_at="2022-06-22"),
        make_response(1, [{"bid": "5"}]),
        make_response(2, [{"bid": "6"}]),
        make_response(3, [{"bid": "7"}], fetched_at="2022-07-01", status=500),
        make_response(4, None, fetched_at="2022-07-01", status=None),
        make_response(5, [], fetched_at="2022-07-01"),
        make_response(6, [{"bid": "n/d"}], fetched_at="2022-07-01"),
    ]
    rates_df = build_fx_rates(
        spark,
        write_input_tables(tmp_path, fx_responses=responses),
        output_root=output_root,
    )
    assert rows(rates_df) == [("USD-BRL", rates.RATE_DATE, Decimal(6), 2)]
    quarantined_df = Warehouse(spark, output_root).read(zones.UNUSABLE_RESPONSES)
    reasons = dict(rows(quarantined_df.select("response_id", "reason")))
    assert reasons == {3: "http_error", 4: "no_answer", 5: "no_quote", 6: "bad_bid"}


def test_missing_rate_does_not_fall_back_to_other_pair_or_date(spark):
    responses_df = make_fx_responses_df(
        spark,
        make_response(1, [{"bid": 5}], pair="EUR-BRL"),
        make_response(2, [{"bid": 5}], day="2022-06-21"),
    )
    with pytest.raises(rates.MissingRateError):
        rates.require_rate(responses_df, rates.RATE_DATE)


def test_closing_rate_is_latest_rate_as_of_month_end(spark):
    responses = [
        make_response(1, [{"bid": 5}], day="2022-02-28"),
        make_response(2, [{"bid": 6}], day="2022-04-01"),
    ]
    months_df = make_df(
        spark, [(date(2022, n, 1),) for n in (1, 2, 3, 3, 9)], "fiscal_month date"
    )
    closing_rates_df = rates.get_month_end_rates(
        months_df, rates.get_daily_rates(make_fx_responses_df(spark, *responses))
    )
    assert [(month.month, rate) for month, rate in rows(closing_rates_df)] == [
        (1, None),
        (2, 5),
        (3, 5),
        (9, 6),
    ]


def test_sensitivity_is_empty_without_a_quote(spark, tmp_path):
    lines = make_raw_lines(("1 - A", "x", "1,00"))
    data_dir = write_input_tables(
        tmp_path, raw_expenses=lines, raw_revenues=lines, fx_responses=[]
    )
    assert rows(fx_quote_sensitivity(spark, data_dir)) == []
