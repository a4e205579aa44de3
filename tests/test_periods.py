"""Tests for monthly deficit streaks, reporting gaps and source name history."""

from datetime import date
from decimal import Decimal

from erario.operators import periods
from tests.building import make_df
from tests.comparing import rows


def month(offset: int) -> date:
    """Return October 2022 plus ``offset`` months, so short ranges cross a year boundary."""
    years, month_index = divmod(9 + offset, 12)
    return date(2022 + years, month_index + 1, 1)


def test_deficit_streaks_end_at_break_even_gap_or_missing_ledger(spark):
    deficit = {"expenses": 3, "revenues": 1}
    break_even = {"expenses": 1, "revenues": 1}
    null_revenue = {"expenses": 5, "revenues": None}
    no_revenue = {"expenses": 9}
    months = [
        deficit,
        null_revenue,
        deficit,
        deficit,
        no_revenue,
        deficit,
        deficit,
        break_even,
    ]
    months += [deficit, deficit, {}, deficit, deficit, deficit]
    totals = [
        (1, month(offset), ledger, amount and Decimal(amount))
        for offset, amounts in enumerate(months)
        for ledger, amount in amounts.items()
    ]
    schema = "unit_id bigint, fiscal_month date, ledger string, amount decimal(30,2)"
    streaks_df = periods.find_deficit_streaks(
        make_df(spark, totals, schema), min_months=3
    )
    assert rows(streaks_df) == [
        (1, month(0), month(3), 4, 11),
        (1, month(11), month(13), 3, 6),
    ]


def test_unknown_units_extend_date_range_but_have_no_gaps(spark):
    loads = [
        (9, "expenses", month(0)),
        (1, "expenses", month(1)),
        (1, "expenses", month(5)),
    ]
    gaps_df = periods.find_coverage_gaps(
        make_df(spark, [(1,)], "unit_id bigint"),
        make_df(spark, loads, "unit_id bigint, ledger string, fiscal_month date"),
    )
    assert rows(gaps_df) == [
        (1, "expenses", month(0), month(0), 1),
        (1, "expenses", month(2), month(4), 3),
        (1, "revenues", month(0), month(5), 6),
    ]


def test_reverting_to_previous_name_creates_new_version(spark):
    names_by_month = {0: "AAB", 2: "BA", 3: "B", 7: "A"}
    lines = [
        ("1", month(offset), name)
        for offset, names in names_by_month.items()
        for name in names
    ]
    schema = "source_id string, fiscal_month date, source_name string"
    assert rows(
        periods.name_versions(make_df(spark, [*lines, ("1", month(5), None)], schema))
    ) == [
        ("1", 1, "A", month(0), month(3)),
        ("1", 2, "B", month(3), month(7)),
        ("1", 3, "A", month(7), None),
    ]
