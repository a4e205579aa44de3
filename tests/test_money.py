"""Tests for parsing, converting and averaging monetary amounts."""

import random
from decimal import Decimal

import pytest
from pyspark.sql.functions import col

from erario.functions.money import (
    FIXED_RATE,
    sum_in_reais,
    sum_in_dollars,
    exact_mean,
    is_unparseable,
    parse_cents,
    to_dollars,
    to_reais,
)
from tests import brute_force
from tests.building import make_df
from tests.comparing import collect_ordered_rows, rows


def parse_amounts(spark, texts):
    df = make_df(spark, [(text,) for text in texts], "text string")
    return dict(rows(df.select("text", to_dollars(parse_cents("text")))))


def test_parses_valid_amounts(spark):
    expected = {
        " 1.234,56 ": "1234.56",
        "1.5": "15.00",
        "1,234.56": "1.23",
        "\t\xa0-2,00 \n": "-2.00",
        "+7": "7.00",
        ",5": "0.50",
        "5,": "5.00",
        "0,005": "0.01",
        "-0,005": "-0.01",
        "1,004" + "9" * 60: "1.00",
        "0" * 60 + "3": "3.00",
        "9.999.999.999.999.999,99": "9999999999999999.99",
    }
    assert parse_amounts(spark, expected) == {
        text: Decimal(value) for text, value in expected.items()
    }


def test_unparseable_amounts_are_null(spark):
    texts = [
        None,
        "",
        " ",
        "-",
        ",",
        ".",
        "NaN",
        "(5,00)",
        "1e3",
        "1 000",
        "1,2,3",
        "5-",
        "٣",
    ]
    texts += ["US$ 1,00", ". 5", "9" * 40, "9.999.999.999.999.999,995"]
    assert parse_amounts(spark, texts) == dict.fromkeys(texts)


def test_null_text_is_not_flagged_as_unparseable(spark):
    cases = [
        (None, False),
        (" 1,00 ", False),
        ("\t1.5", False),
        ("", True),
        ("9" * 17 + ",00", True),
    ]
    df = make_df(spark, [case[:1] for case in cases], "text string")
    assert (
        collect_ordered_rows(df.withColumn("unreadable", is_unparseable("text")))
        == cases
    )


def test_parsing_matches_reference_on_random_strings(spark):
    rng = random.Random(1)
    texts = {
        "".join(rng.choices("0159959..,,+- \xa0e", k=rng.randrange(9)))
        for _ in range(20_000)
    }
    assert parse_amounts(spark, texts) == {
        text: brute_force.amount(text) for text in texts
    }


def test_formatted_amounts_round_trip(spark):
    rng = random.Random(2)
    amounts = [
        Decimal(rng.randrange(-(10**n), 10**n)).scaleb(-2)
        for n in range(1, 19)
        for _ in range(50)
    ]
    expected = {
        f" {amount:,} ".translate(str.maketrans(",.", ".,")): amount
        for amount in amounts
    }
    assert parse_amounts(spark, expected) == expected


def test_conversion_rounds_half_away_from_zero(spark):
    df = make_df(spark, [(1000,), (-1000,), (1,)], "cents bigint")
    converted = collect_ordered_rows(df.select(to_reais("cents", FIXED_RATE)))
    assert converted == [(Decimal("51.95"),), (Decimal("-51.95"),), (Decimal("0.05"),)]


@pytest.mark.parametrize(
    "rate", [FIXED_RATE, Decimal("0.0001"), Decimal("999999.9999")]
)
def test_totals_equal_the_sum_of_rounded_lines(spark, rate):
    rng = random.Random(3)
    groups = [
        [rng.randrange(1 - 10**n, 10**n) for _ in range(40)] for n in range(1, 19)
    ]
    groups += [[1, 1, 1], [5000, -15000], [10**18 - 1] * 1000]
    lines = [(n, cents) for n, group in enumerate(groups) for cents in [*group, None]]
    grouped = make_df(spark, [*lines, (-1, None)], "n int, cents bigint").groupBy("n")
    assert rows(grouped.agg(sum_in_dollars("cents"), sum_in_reais("cents", rate))) == [
        (-1, None, None),
        *[
            (
                n,
                Decimal(sum(group)) / 100,
                sum(brute_force.round_to_cents(rate * x / 100) for x in group),
            )
            for n, group in enumerate(groups)
        ],
    ]


def test_mean_is_rounded_only_once(spark):
    cases = [
        (Decimal("0.01"), 2, Decimal("0.01")),
        (Decimal("-0.01"), 2, Decimal("-0.01")),
        (Decimal("0.01"), 3, Decimal("0.00")),
        (Decimal("49999999999.99"), 10**13, Decimal("0.00")),
        (Decimal("1999999999999999999.97"), 2, Decimal("999999999999999999.99")),
        (None, 0, None),
    ]
    totals_df = make_df(
        spark, [case[:2] for case in cases], "total decimal(30,2), n bigint"
    )
    assert (
        collect_ordered_rows(
            totals_df.withColumn("mean", exact_mean(col("total"), col("n")))
        )
        == cases
    )
