"""Tests for rank ties, duplicate source names and row ordering in reports."""

from decimal import Decimal

from erario.plans import reports, steps
from erario.sources.warehouse import Warehouse
from tests.building import make_raw_lines, write_input_tables
from tests.comparing import collect_ordered_rows, rows

PARITY_RATE = Decimal(1)


def test_ties_share_a_rank_and_can_return_more_than_five_rows(spark, tmp_path):
    amounts = dict(zip("ABCDEFGH", ["9", "9", "8", "7", "6", "5", "4", None]))
    lines = make_raw_lines(
        *[(f"1 - {name}", "x", amount) for name, amount in amounts.items()]
    )
    data_dir = write_input_tables(tmp_path, raw_expenses=lines, raw_revenues=lines)
    top_df = reports.top_sources_spent(spark, data_dir).select(
        "source_name", "source_rank"
    )
    assert collect_ordered_rows(top_df) == list(zip("ABCDEF", [1, 1, 2, 3, 4, 5]))
    bottom_df = reports.bottom_sources_collected(spark, data_dir, count=2)
    assert collect_ordered_rows(bottom_df.select("source_name", "source_rank")) == [
        ("G", 1),
        ("F", 2),
    ]


def test_revenue_is_duplicated_for_expense_ids_sharing_a_name(spark, tmp_path):
    data_dir = write_input_tables(
        tmp_path,
        raw_expenses=make_raw_lines(
            ("1 - A", "x", "1"),
            ("2 - A", "x", "2"),
            ("3 - B", "x", "4"),
            ("4", "x", "8"),
        ),
        raw_revenues=make_raw_lines(
            ("7 - A", "x", "10"),
            ("8 - A", "x", "20"),
            ("3 - b", "x", "4"),
            ("4", "x", "8"),
        ),
    )
    consolidated_df = steps.show_sorted_consolidated(spark, data_dir, rate=PARITY_RATE)
    assert collect_ordered_rows(consolidated_df) == [
        ("2", "A", 2, 30, 1),
        ("1", "A", 1, 30, 2),
    ]
    assert rows(reports.top_sources_collected(spark, data_dir, rate=PARITY_RATE)) == [
        ("A", 30, 60, 1)
    ]
    assert rows(
        reports.source_drilldown(spark, data_dir, source_id="2", rate=PARITY_RATE)
    ) == [("2", "A", 2, 30)]
    assert rows(reports.source_drilldown(spark, data_dir, source_id="3")) == []


def test_means_are_sorted_descending(spark, sample_dir, many_partitions):
    means = collect_ordered_rows(reports.avg_spent_per_source(spark, sample_dir))
    assert [position for *_, position in means] == list(range(1, len(means) + 1))
    non_null_means = [mean for _, mean, _ in means if mean is not None]
    assert non_null_means == sorted(non_null_means, reverse=True)


def test_republishing_overwrites_entire_report_pack(
    spark, sample_dir, tmp_path, output_root
):
    reports.publish_report_pack(spark, sample_dir, output_root=output_root)
    report_pack = Warehouse(spark, output_root).open(reports.REPORT_PACK)
    standalone_df = reports.best_margin_sources(spark, sample_dir).drop("gross_margin")
    assert rows(report_pack.read(["3"]).drop("question")) == rows(standalone_df)

    expenses_only_dir = write_input_tables(
        tmp_path, raw_expenses=make_raw_lines(("1 - A", "x", "1"))
    )
    reports.publish_report_pack(
        spark, expenses_only_dir, output_root=output_root, rate=PARITY_RATE
    )
    assert rows(report_pack.read()) == [(8, "A", 1, 1)]
