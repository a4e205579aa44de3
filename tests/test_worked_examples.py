"""Check audits and reports against hand-calculated results on small synthetic datasets.

The shared dataset uses an exchange rate of 1. Unit 1 restated December 2022 (load 2 supersedes
load 1), and load 9 is missing from export_loads.
"""

import math
from datetime import date
from decimal import Decimal

import pytest

from erario.plans import (
    audits,
    budgets,
    currency,
    delivery_checks,
    history,
    line_checks,
    master_data,
    reports,
)
from tests.building import (
    make_export_file,
    load,
    make_raw_line,
    make_raw_lines,
    make_response,
    write_input_tables,
)
from tests.comparing import assert_same_rows, rows

ONE = Decimal(1)
E, R = "expenses", "revenues"


@pytest.fixture(scope="module")
def books(tmp_path_factory):
    return write_input_tables(
        tmp_path_factory.mktemp("worked"),
        budget_units=[(1, None, "Works", "agency")],
        export_loads=[
            load(1, E, month="2022-12", exported_at="2023-01-01"),
            load(2, E, month="2022-12", exported_at="2023-01-15 00:00:00.5"),
            load(3, R, month="2023-02", exported_at="2023-03-31", unit_id=2),
            load(4, R, month="2023-03", exported_at="2023-04-30 23:59:59", unit_id=2),
        ],
        raw_expenses=[
            make_raw_line(1, 1, "1 - A", "pay", "100"),
            make_raw_line(1, 2, "1 - A", "rent", "7"),
            make_raw_line(1, 3, None, "odd", "2"),
            make_raw_line(2, 1, "1 - A", "pay", "10"),
            make_raw_line(2, 1, "1 - A", "pay", "10"),
            make_raw_line(2, 2, "2 - A", "fuel", None),
            make_raw_line(2, 3, None, "odd", "2"),
            make_raw_line(2, 6, "1 - A", "SUBTOTAL", "20"),
            make_raw_line(9, 1, "x - B", "pay", "-5"),
            make_raw_line(9, 2, "x - B", None, "1"),
        ],
        raw_revenues=[
            make_raw_line(3, 1, "1 - A", "tax", "30", "2023-04-01"),
            make_raw_line(3, 2, "1 - C", "tax", "30", "2023-04-02"),
            make_raw_line(3, 3, "5 - D", "tax", "0", "2023-04-02"),
        ],
    )


def test_overstatement_splits_total_into_four_components(spark, books):
    assert rows(
        history.source_overstatement(spark, books, rate=ONE).filter(f"ledger = '{E}'")
    ) == [
        (E, None, 4, 2, 2, 0, 0),
        (E, "A", 127, 10, 107, 0, 10),
        (E, "B", -5, 0, 0, -5, 0),
    ]


def test_report_is_late_only_if_first_export_exceeds_thirty_days(spark, books):
    assert rows(delivery_checks.export_timeliness(spark, books)) == [
        (1, E, 2022, 1, 0, 1, 1.0, 1),
        (2, R, 2023, 2, 1, 0, 30.5, 31),
    ]


def test_concentration_is_half_for_two_equal_sources_and_ties_break_by_name(
    spark, books
):
    result_df = budgets.revenue_concentration(spark, books, rate=ONE)
    assert rows(result_df) == [(2, 2023, 2, 60, "A", 0.5, 0.5)]


def test_completeness_reports_duplicates_gaps_and_empty_or_unlogged_loads(spark, books):
    assert rows(delivery_checks.load_completeness(spark, books)) == [
        (E, 1, True, 3, 0, 0, 14 * 86_400),
        (E, 2, True, 5, 1, 2, -1),
        (E, 9, False, 2, 0, 0, None),
        (R, 3, True, 3, 0, 0, 86_400),
        (R, 4, True, 0, 0, 0, None),
    ]


def test_quality_checks_count_failing_rows(spark, books):
    checks = rows(line_checks.zone_quality_checks(spark, books))
    assert len(checks) == 16
    assert [check[:4] for check in checks if not check[4]] == [
        ("consolidated", "name_unique", 2, 2),
        ("consolidated", "totals_present", 2, 1),
        ("raw_expenses", "amount_readable", 10, 1),
        ("raw_expenses", "item_present", 10, 1),
        ("raw_expenses", "label_present", 10, 2),
        ("raw_expenses", "no_repeats", 10, 1),
        ("trusted_expenses", "amount_not_negative", 8, 1),
        ("trusted_expenses", "id_digits", 8, 3),
        ("trusted_expenses", "name_present", 8, 2),
    ]


def test_reconciliation_assigns_one_outcome_per_raw_row(spark, books):
    assert rows(line_checks.reconcile_zones(spark, books, rate=ONE)) == [
        (E, "consolidated", 5, 1, 127),
        (E, "null_item", 1, 0, 1),
        (E, "null_name", 2, 0, 4),
        (E, "one_sided", 1, 0, -5),
        (E, "total_line", 1, 0, 20),
        (R, "consolidated", 1, 0, 30),
        (R, "one_sided", 2, 0, 30),
    ]


def test_detects_conflicts_between_source_ids_and_names(spark, books):
    assert rows(master_data.source_key_conflicts(spark, books)) == [
        ("1", "A", 2, 2, 4, 1, True),
        ("1", "C", 2, 1, 0, 1, False),
        ("2", "A", 1, 2, 1, 0, True),
    ]


def test_item_statement_includes_only_sources_in_both_ledgers(spark, books):
    assert rows(reports.source_item_statement(spark, books, rate=ONE)) == [
        ("A", E, "fuel", 1, None),
        ("A", E, "pay", 3, 120),
        ("A", E, "rent", 1, 7),
        ("A", R, "tax", 1, 30),
    ]


def test_consolidate_all_sources_keeps_unmatched_and_null_names(spark, books):
    assert rows(reports.consolidate_all_sources(spark, books, rate=ONE)) == [
        (None, "expenses_only", 4, 0, -4),
        ("A", "both", 127, 30, -97),
        ("B", "expenses_only", -5, 0, 5),
        ("C", "revenues_only", 0, 30, 30),
        ("D", "revenues_only", 0, 0, 0),
    ]


def test_restatement_changes_exclude_unchanged_entries(spark, books):
    assert rows(history.restatement_changes(spark, books, rate=ONE)) == [
        (2, 1, "1", "A", "pay", "changed", 100, 20),
        (2, 1, "1", "A", "rent", "removed", 7, None),
        (2, 1, "2", "A", "fuel", "added", None, 0),
    ]


def test_point_in_time_totals_use_exclusive_cutoff(spark, books):
    cutoffs = [date(2023, 1, day) for day in (1, 2, 16)]
    assert rows(
        history.source_totals_as_known(spark, books, cutoffs=cutoffs, rate=ONE)
    ) == [
        (cutoffs[1], None, 2, 0),
        (cutoffs[1], "A", 107, 0),
        (cutoffs[2], None, 2, 0),
        (cutoffs[2], "A", 20, 0),
    ]


def test_monthly_balance_fills_gaps_and_resets_each_year(spark, books):
    assert rows(budgets.monthly_source_balance(spark, books, rate=ONE)) == [
        ("A", date(2022, 12, 1), 20, 0, -20, -20),
        ("A", date(2023, 1, 1), 0, 0, 0, 0),
        ("A", date(2023, 2, 1), 0, 30, 30, 30),
        ("C", date(2023, 2, 1), 0, 30, 30, 30),
        ("D", date(2023, 2, 1), 0, 0, 0, 0),
    ]


def test_year_over_year_flags_new_and_ended_sources(spark, books):
    assert rows(budgets.source_year_over_year(spark, books, rate=ONE)) == [
        (E, "A", 2023, 0, 20, "ended", -1.0),
        (R, "A", 2023, 30, 0, "new", None),
        (R, "C", 2023, 30, 0, "new", None),
        (R, "D", 2023, 0, 0, "new", None),
    ]


def test_rollup_keeps_null_kinds_and_names_as_groups(spark, books):
    assert rows(budgets.budget_rollup(spark, books, rate=ONE)) == [
        ("all", None, None, None, None, 22, 60, 2),
        ("kind", 2022, "agency", None, None, 22, 0, 1),
        ("kind", 2023, None, None, None, 0, 60, 1),
        ("source", 2022, None, None, None, 2, 0, 1),
        ("source", 2022, None, None, "A", 20, 0, 1),
        ("source", 2023, None, None, "A", 0, 30, 1),
        ("source", 2023, None, None, "C", 0, 30, 1),
        ("source", 2023, None, None, "D", 0, 0, 1),
        ("unit", 2022, "agency", 1, None, 22, 0, 1),
        ("unit", 2023, None, 2, None, 0, 60, 1),
        ("year", 2022, None, None, None, 22, 0, 1),
        ("year", 2023, None, None, None, 0, 60, 1),
    ]


def test_notation_audit_reports_overstatement_from_decimal_points(spark, tmp_path):
    amounts = [" 1.234,50 ", "2.000,00", "12.50", "1.000", "R$ 3", None]
    data_dir = write_input_tables(
        tmp_path, raw_expenses=make_raw_lines(*[("1 - A", "x", a) for a in amounts])
    )
    assert [
        row[1:] for row in rows(line_checks.amount_notation_audit(spark, data_dir))
    ] == [
        (None, 1, 1, 0, 0, 0),
        ("9.9", 2, 0, 2250, 1, Decimal("1237.50")),
        ("9.9,9", 2, 0, Decimal("3234.50"), 0, 0),
        ("R$ 9", 1, 1, 0, 0, 0),
    ]


def test_first_digit_screening_ignores_sign_scale_and_zero(spark, tmp_path):
    lines = make_raw_lines(*[("1 - A", "x", a) for a in ["900", "-0,09", "0", None]])
    lines += make_raw_lines(("1 - A", "x", "15"), load_id=2)
    loads = [load(1, E), load(2, E, unit_id=2)]
    data_dir = write_input_tables(tmp_path, raw_expenses=lines, export_loads=loads)
    benford_p9 = math.log10(10 / 9)
    benford_p1 = math.log10(2)
    assert_same_rows(
        rows(audits.first_digit_screening(spark, data_dir)),
        [
            (1, E, 2, 2 * (1 / benford_p9 - 1), 2 * (1 - benford_p9) / 9, 9, True),
            (2, E, 1, 1 / benford_p1 - 1, 2 * (1 - benford_p1) / 9, 1, False),
        ],
    )


def test_footer_reconciliation_requires_exact_match(spark, tmp_path):
    bodies = [
        b'a,x,1\na,SUBTOTAL,1\na,y,?\n,TOTAL,"1,00"',
        b'a,x,1\na,last line,"1,01"',
        b",TOTAL,",
        b"",
    ]
    header = b"Fonte de Recursos,Receita,Arrecadado\n"
    files = [make_export_file(n, R, header + body) for n, body in enumerate(bodies)]
    data_dir = write_input_tables(tmp_path, export_files=files)
    assert rows(delivery_checks.reconcile_export_footers(spark, data_dir)) == [
        (0, 1, 1, 1, 0, True),
        (1, Decimal("1.01"), 1, 0, Decimal("0.01"), False),
        (2, None, 0, 0, None, None),
    ]


def test_only_byte_identical_files_are_duplicates(spark, tmp_path):
    exports = [(E, b"a\n"), (E, b"a\r\n"), (E, b"a\n"), (R, b"a\n"), (R, b""), (R, b"")]
    data_dir = write_input_tables(
        tmp_path,
        export_files=[make_export_file(n, *export) for n, export in enumerate(exports)],
    )
    duplicates_df = delivery_checks.duplicate_export_files(spark, data_dir)
    assert rows(duplicates_df) == [(2, 0, 3, True), (3, 0, 3, False), (5, 4, 2, True)]


def test_duplicate_booking_requires_distinct_line_numbers_and_nonzero_amount(
    spark, tmp_path
):
    lines = make_raw_lines(
        ("1 - A", "x", "5"),
        (None, "x", "-5"),
        (None, "x", " -5,00 "),
        *[("1 - A", "y", "0")] * 2,
    )
    duplicates_df = line_checks.double_booked_lines(
        spark, write_input_tables(tmp_path, raw_expenses=lines * 2)
    )
    assert rows(duplicates_df) == [(E, 1, None, "x", -5, 2, 2, -5)]


def test_total_filter_audit_flags_false_positives_and_negatives(spark, tmp_path):
    amount_by_item = {
        " Subtotal A": "1",
        "PERDA TOTAL": "2",
        "TOTAL": "?",
        "Totalizador": "4",
        None: "5",
    }
    data_dir = write_input_tables(
        tmp_path,
        raw_expenses=make_raw_lines(
            *[(None, *entry) for entry in amount_by_item.items()]
        ),
    )
    assert [
        row[1:] for row in rows(line_checks.total_filter_audit(spark, data_dir))
    ] == [
        (" Subtotal A", False, True, True, 1, 1),
        ("PERDA TOTAL", True, False, True, 1, 2),
        ("TOTAL", True, True, False, 1, 0),
        ("Totalizador", False, False, False, 1, 4),
    ]


def test_rounding_drift_compares_per_line_and_total_rounding(spark, tmp_path):
    lines = make_raw_lines(
        *[("1 - A", "x", "0,01")] * 2, ("1 - B", "x", None), (None, "x", "-0,01")
    )
    data_dir = write_input_tables(tmp_path, raw_expenses=lines)
    drift_rows = rows(line_checks.rounding_drift(spark, data_dir, rate=Decimal("1.5")))
    assert [(*row[1:3], *map(str, row[3:])) for row in drift_rows] == [
        (None, 1, "-0.01", "-0.02", "-0.02", "0.00"),
        ("A", 2, "0.02", "0.04", "0.03", "0.01"),
    ]


def test_fx_calendar_forward_fills_missing_rates(spark, tmp_path):
    responses = [
        make_response(1, [{"bid": "5"}], day="2024-02-28"),
        make_response(2, [], day="2024-02-29"),
        make_response(3, [{"bid": "6"}], day="2024-03-01"),
        make_response(4, [{"bid": "7"}], day="2024-02-29", pair="EUR-BRL"),
        make_response(5, [], day="2024-03-02"),
    ]
    assert rows(
        currency.fx_daily_calendar(
            spark, write_input_tables(tmp_path, fx_responses=responses)
        )
    ) == [
        ("EUR-BRL", date(2024, 2, 29), date(2024, 2, 29), 7, 0),
        ("USD-BRL", date(2024, 2, 28), date(2024, 2, 28), 5, 0),
        ("USD-BRL", date(2024, 2, 29), date(2024, 2, 28), 5, 1),
        ("USD-BRL", date(2024, 3, 1), date(2024, 3, 1), 6, 0),
    ]
