"""Test that incremental loads and merges are idempotent and match a full load in any order."""

from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import pmod

from erario.functions.money import FIXED_RATE
from erario.plans import (
    current_ledger,
    current_ledger_sql,
    incremental,
    incremental_sql,
)
from erario.plans.books import Books
from erario.plans.incremental import IncrementalConsolidator, DayRange
from erario.sources.input_log import iter_pending_batches
from erario.sources.warehouse import StoredTable, Warehouse
from tests.building import (
    REVENUES_CSV,
    add_rows,
    make_export_file,
    parse_utc_timestamp,
    load,
    make_raw_line,
    make_raw_lines,
    write_input_tables,
)
from tests.comparing import assert_matches_sql, rows


def test_daily_load_overwrites_only_its_date_range(spark, tmp_path, output_root):
    def load_days(dir_name, amounts_by_day, day_range):
        lines = [
            make_raw_line(day, 1, "1 - A", "x", amount, f"2023-03-{day} 23:59:59")
            for day, amount in amounts_by_day.items()
        ]
        data_dir = write_input_tables(tmp_path / dir_name, raw_expenses=lines)
        stored_df = incremental.load_trusted_daily(
            spark, data_dir, output_root=output_root, runs=[day_range], rate=Decimal(1)
        )
        return dict(rows(stored_df.select(F.day("load_date"), "amount")))

    def list_first_day_files():
        files = Warehouse(spark, output_root).read(incremental.DAILY_LINES).inputFiles()
        return [path for path in files if "2023-03-10" in path]

    assert load_days("first", dict.fromkeys([10, 11, 12, 13], "1"), DayRange()) == {
        10: 1,
        11: 1,
        12: 1,
        13: 1,
    }
    files_before = list_first_day_files()
    reload_range = DayRange(date(2023, 3, 11), date(2023, 3, 12))
    assert load_days("second", dict.fromkeys([10, 11, 13], "2"), reload_range) == {
        10: 1,
        11: 2,
        13: 1,
    }
    assert list_first_day_files() == files_before != []


def test_totals_are_independent_of_batch_boundaries_and_replays(
    spark, odd_dir, output_root
):
    raw_df = Books(spark, odd_dir).raw()
    batch_filters = [
        "ledger = 'revenues' AND line_no < 5",
        "ledger = 'expenses'",
        "ledger = 'revenues' AND line_no >= 5",
    ]
    for batch_id in (0, 1, 0, 2, 1):
        consolidator = IncrementalConsolidator(
            Warehouse(spark, output_root), "totals", FIXED_RATE
        )
        consolidator.merge(raw_df.filter(batch_filters[batch_id]), batch_id)
    assert_matches_sql(
        consolidator.read(), incremental_sql.CONSOLIDATED_WITH_LAST_LOAD, odd_dir
    )


def test_later_run_merges_new_rows_from_same_year(spark, tmp_path, output_root):
    lines = make_raw_lines(("1 - A", "x", "3"), loaded_at="2023-01-15")
    data_dir = write_input_tables(tmp_path, raw_expenses=lines, raw_revenues=lines)
    options = {"output_root": output_root, "rate": Decimal(1)}
    incremental.merge_consolidated_increments(spark, data_dir, **options)
    add_rows(
        data_dir, "raw_expenses", [make_raw_line(2, 1, "1 - A", "x", "4", "2023-08-01")]
    )
    merged_df = incremental.merge_consolidated_increments(spark, data_dir, **options)
    assert rows(merged_df) == [("1", "A", 7, 3, parse_utc_timestamp("2023-08-01"))]


def test_late_rows_are_merged_once_regardless_of_load_time(
    spark, tmp_path, output_root
):
    lines = make_raw_lines(("1 - A", "x", "3"), loaded_at="2023-01-15")
    data_dir = write_input_tables(tmp_path, raw_expenses=lines, raw_revenues=lines)
    options = {"output_root": output_root, "rate": Decimal(1)}
    incremental.merge_consolidated_increments(spark, data_dir, **options)
    late_amounts = {"2021-05-05": "40", "2023-01-15": "500", "2023-02-01": "6000"}
    late_rows = [
        make_raw_line(2, n, "1 - A", "x", late_amounts[day], day)
        for n, day in enumerate(late_amounts)
    ]
    add_rows(data_dir, "raw_expenses", late_rows)
    merged_df = incremental.merge_consolidated_increments(spark, data_dir, **options)
    assert rows(merged_df) == [("1", "A", 6543, 3, parse_utc_timestamp("2023-02-01"))]
    rerun_df = incremental.merge_consolidated_increments(spark, data_dir, **options)
    assert rerun_df.inputFiles() == merged_df.inputFiles()

    lines = make_raw_lines(("2 - B", "x", "7"))
    rewritten_dir = write_input_tables(
        tmp_path / "rewritten", raw_expenses=lines, raw_revenues=lines
    )
    merged_df = incremental.merge_consolidated_increments(
        spark, rewritten_dir, **options
    )
    assert rows(merged_df) == [("2", "B", 7, 7, parse_utc_timestamp("2023-01-15"))]


def test_uncommitted_batch_is_replayed_unchanged(spark, tmp_path, output_root):
    def get_pending_batches():
        return iter_pending_batches(Warehouse(spark, output_root), "job", data_dir)

    data_dir = write_input_tables(
        tmp_path, raw_expenses=make_raw_lines(("1 - A", "first", "3"))
    )
    next(get_pending_batches())
    add_rows(data_dir, "raw_revenues", make_raw_lines(("1 - A", "second", "3")))
    actual = [
        (batch.number, batch.starts_over, rows(batch.raw.select("item")))
        for batch in get_pending_batches()
    ]
    assert actual == [(1, True, [("first",)]), (2, False, [("second",)])]
    assert list(get_pending_batches()) == []


def test_late_lines_are_merged_only_for_current_load(spark, tmp_path, output_root):
    def run_upsert():
        options = {"output_root": output_root, "rate": Decimal(1)}
        return current_ledger.upsert_restated_exports(spark, data_dir, **options)

    loads = [load(1, "expenses", exported_at="2022-06-01"), load(2, "expenses")]
    lines = [
        make_raw_line(1, 1, "1 - A", "x", "1"),
        make_raw_line(2, 1, "1 - A", "x", "2"),
    ]
    data_dir = write_input_tables(tmp_path, export_loads=loads, raw_expenses=lines)
    run_upsert()
    add_rows(
        data_dir,
        "raw_expenses",
        [make_raw_line(n, 2, "1 - A", "x", "5", "2022-01-01") for n in (1, 2)],
    )
    merged_df = run_upsert()
    assert rows(merged_df.select("load_id", "line_no", "amount")) == [
        (2, 1, 2),
        (2, 2, 5),
    ]
    assert run_upsert().inputFiles() == merged_df.inputFiles()


def test_small_batch_rewrites_only_affected_file(
    spark, tmp_path, output_root, configured
):
    configured({"spark.sql.files.maxRecordsPerFile": "2"})
    lines = make_raw_lines(*[(f"{n} - N{n}", "x", "1") for n in range(12)])
    raw_df = Books(
        spark, write_input_tables(tmp_path, raw_expenses=lines, raw_revenues=lines)
    ).raw()
    consolidator = IncrementalConsolidator(
        Warehouse(spark, output_root), "totals", Decimal(1)
    )
    consolidator.merge(raw_df, 0)
    files_before = set(consolidator.read().inputFiles())
    consolidator.merge(raw_df.filter("ledger = 'revenues' AND line_no = 1"), 1)
    assert (
        len(files_before - set(consolidator.read().inputFiles()))
        == 1
        < len(files_before)
    )
    assert [row[2:4] for row in rows(consolidator.read())] == [(1, 2)] + [(1, 1)] * 11


def test_restatement_rewrites_only_files_of_affected_unit(
    spark, tmp_path, output_root, many_partitions
):
    loads = [load(n, "expenses", unit_id=n % 10 * 5000) for n in range(11)]
    lines = [make_raw_line(n, 1, "1 - A", "x", "1") for n in range(11)]
    views = Books(
        spark, write_input_tables(tmp_path, export_loads=loads, raw_expenses=lines)
    )
    warehouse = Warehouse(spark, output_root)
    tables = [current_ledger.CURRENT_LINES, current_ledger.CURRENT_EXPORTS]
    current_ledger.upsert_loads(
        warehouse, views.loads().filter("load_id < 10"), views.lines()
    )
    files_before = [set(warehouse.read(table).inputFiles()) for table in tables]
    current_ledger.upsert_loads(warehouse, views.loads(), views.lines())
    for table, files in zip(tables, files_before):
        assert len(files - set(warehouse.read(table).inputFiles())) == 1 < len(files)
        assert rows(warehouse.read(table).select("load_id")) == [
            (n,) for n in range(1, 11)
        ]


def test_retrying_interrupted_merge_does_not_double_count(
    spark, tmp_path, output_root, monkeypatch
):
    lines = make_raw_lines(("1 - A", "x", "3"))
    raw_df = Books(
        spark, write_input_tables(tmp_path, raw_expenses=lines, raw_revenues=lines)
    ).raw()
    consolidator = IncrementalConsolidator(
        Warehouse(spark, output_root), "totals", Decimal(1)
    )
    original_upsert = StoredTable.upsert

    def upsert_then_fail(table, *args):
        original_upsert(table, *args)
        raise OSError("made-up crash")

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(StoredTable, "upsert", upsert_then_fail)
        consolidator.merge(raw_df, 0)
    consolidator.merge(raw_df, 0)
    assert rows(consolidator.read()) == [
        ("1", "A", 3, 3, parse_utc_timestamp("2023-01-15"))
    ]


def test_upsert_loads_is_order_independent_and_idempotent(spark, odd_dir, output_root):
    views = Books(spark, odd_dir)
    warehouse = Warehouse(spark, output_root)
    for bucket in (2, 0, 1):
        current_ledger.upsert_loads(
            warehouse, views.loads().filter(pmod("load_id", 3) == bucket), views.lines()
        )
    merged_df = warehouse.read(current_ledger.CURRENT_LINES)
    assert_matches_sql(
        merged_df.drop("file_id"), current_ledger_sql.CURRENT_LINES, odd_dir
    )
    current_ledger.upsert_loads(warehouse, views.loads(), views.lines())
    assert sorted(warehouse.read(current_ledger.CURRENT_LINES).inputFiles()) == sorted(
        merged_df.inputFiles()
    )


def test_empty_restatement_deletes_all_lines(spark, tmp_path):
    loads = [
        load(1, "expenses", exported_at="2022-06-01"),
        load(2, "expenses", exported_at="2023-06-01"),
    ]
    data_dir = write_input_tables(
        tmp_path, export_loads=loads, raw_expenses=make_raw_lines(("1 - A", "x", "3"))
    )
    assert rows(current_ledger.upsert_restated_exports(spark, data_dir)) == []


def test_export_file_merge_reports_outcomes_and_is_idempotent(
    spark, tmp_path, output_root
):
    months = {1: "2023-01", 2: "2023-02", 3: "2023-03"}
    data_dir = write_input_tables(
        tmp_path,
        export_loads=[
            load(n, "revenues", month=month, exported_at="2023-06-01")
            for n, month in months.items()
        ],
        raw_revenues=[make_raw_line(n, 1, "1 - A", "x", "1") for n in months],
        export_files=[
            make_export_file(
                11, "revenues", REVENUES_CSV, month="2023-01", exported_at="2023-05-31"
            ),
            make_export_file(
                12, "revenues", REVENUES_CSV, month="2023-02", exported_at="2023-06-01"
            ),
            make_export_file(13, "revenues", b"", month="2023-03"),
            make_export_file(14, "revenues", REVENUES_CSV, month="2023-04"),
        ],
    )
    outcomes_df = current_ledger.merge_new_export_files(
        spark, data_dir, output_root=output_root
    )
    monthly_outcomes = rows(
        outcomes_df.select("fiscal_month", "outcome", "file_id", "line_count")
    )
    assert [row[1:] for row in monthly_outcomes] == [
        ("stale", 11, 1),
        ("replaced", 12, 4),
        ("untouched", None, 1),
        ("inserted", 14, 4),
    ]
    warehouse = Warehouse(spark, output_root)
    assert rows(warehouse.read(current_ledger.UNMERGED_FILES).select("file_id")) == [
        (13,)
    ]
    stored_files = sorted(warehouse.read(current_ledger.CURRENT_LINES).inputFiles())
    rerun_df = current_ledger.merge_new_export_files(
        spark, data_dir, output_root=output_root
    )
    assert rows(rerun_df) == rows(outcomes_df)
    assert (
        sorted(warehouse.read(current_ledger.CURRENT_LINES).inputFiles())
        == stored_files
    )
