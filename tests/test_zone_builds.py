"""Tests for zone build side outputs, reruns and failure handling."""

import hashlib
from decimal import Decimal
from pathlib import Path

import pytest

from erario import EXPENSES
from erario.operators.rates import MissingRateError
from erario.plans import line_checks, zone_builds
from erario.sources import zones
from erario.sources.warehouse import Warehouse
from tests import brute_force
from tests.building import (
    EXPENSES_CSV,
    REVENUES_CSV,
    make_export_file,
    parse_utc_timestamp,
    make_raw_lines,
    write_input_tables,
)
from tests.comparing import rows

RAW_LINES = make_raw_lines(
    ("1 - A", "x", "1,00"),
    ("1 - A", "y", None),
    ("1 - A", "z", "?"),
    (None, "TOTAL", "?"),
)


def test_landing_overwrites_redelivered_files_and_keeps_others(
    spark, tmp_path, output_root
):
    first_batch = [
        make_export_file(n, "expenses", content)
        for n, content in enumerate([b"", b"\xe7\r\n", b"old"])
    ]
    second_batch = [
        make_export_file(2, "revenues", b"new", month="2023-05"),
        make_export_file(3, "expenses", b""),
    ]
    for run_index, batch in enumerate([first_batch, second_batch, second_batch]):
        data_dir = write_input_tables(tmp_path / str(run_index), export_files=batch)
        landed_df = zone_builds.land_export_files(
            spark, data_dir, output_root=output_root
        )
    assert rows(landed_df.drop("file_name")) == [
        (file_id, ledger, len(content), hashlib.sha256(content).hexdigest())
        for file_id, ledger, *_, content in first_batch[:2] + second_batch
    ]


def test_raw_build_records_rejected_files_and_adds_no_rows_on_rerun(
    spark, tmp_path, output_root
):
    files = [
        make_export_file(1, "expenses", EXPENSES_CSV),
        make_export_file(2, "expenses", REVENUES_CSV),
    ]
    data_dir = write_input_tables(tmp_path, export_files=files)
    for run_time in (
        parse_utc_timestamp("2024-05-01"),
        parse_utc_timestamp("2024-06-01"),
    ):
        raw_df = zone_builds.build_raw_expenses(
            spark, data_dir, output_root=output_root, run_time=run_time
        )
    assert rows(raw_df.select("line_no", "loaded_at")) == [
        (n, run_time) for n in range(1, 6)
    ]
    rejected_df = Warehouse(spark, output_root).read(zones.rejected_files(EXPENSES))
    assert rows(rejected_df.drop("file_name")) == [(2, ["Despesa", "Liquidado"])]


def test_trusted_build_keeps_and_reports_lines_with_null_amounts(
    spark, tmp_path, output_root
):
    data_dir = write_input_tables(tmp_path, raw_expenses=RAW_LINES)
    trusted_df = zone_builds.build_trusted_expenses(
        spark, data_dir, output_root=output_root
    )
    assert rows(trusted_df.select("item", "spent")) == [
        ("x", Decimal("5.19")),
        ("y", None),
        ("z", None),
    ]
    invalid_amounts_df = Warehouse(spark, output_root).read(
        zones.unreadable_amounts(EXPENSES)
    )
    assert rows(invalid_amounts_df.select("export_id", "line_no", "amount_text")) == [
        (1, 2, None),
        (1, 3, "?"),
    ]


def test_strict_build_fails_on_unparseable_amount_and_keeps_old_table(
    spark, tmp_path, output_root
):
    valid_dir = write_input_tables(
        tmp_path / "sound", raw_expenses=RAW_LINES[:2] + RAW_LINES[3:]
    )
    rows_before = rows(
        zone_builds.build_trusted_expenses(
            spark, valid_dir, output_root=output_root, strict=True
        )
    )
    invalid_dir = write_input_tables(tmp_path / "faulty", raw_expenses=RAW_LINES)
    with pytest.raises(zone_builds.UnreadableAmountError, match="line 3"):
        zone_builds.build_trusted_expenses(
            spark, invalid_dir, output_root=output_root, strict=True
        )
    assert (
        rows(Warehouse(spark, output_root).read(zones.trusted(EXPENSES))) == rows_before
    )


def test_trusted_build_writes_nothing_without_fx_rate(spark, tmp_path, output_root):
    data_dir = write_input_tables(tmp_path, raw_revenues=RAW_LINES, fx_responses=[])
    with pytest.raises(MissingRateError):
        zone_builds.build_trusted_revenues(spark, data_dir, output_root=output_root)
    assert not Path(output_root).exists()


def test_quarantine_row_counts_reconcile_after_rerun(spark, odd_dir, output_root):
    for _ in range(2):
        quarantined_df = line_checks.quarantine_bad_lines(
            spark, odd_dir, output_root=output_root
        )
    valid_df = Warehouse(spark, output_root).read(line_checks.PASSED_LINES)
    raw_rows = brute_force.table(odd_dir, "raw_expenses") + brute_force.table(
        odd_dir, "raw_revenues"
    )
    skipped_count = sum("TOTAL" in (row["item"] or "") for row in raw_rows)
    assert min(valid_df.count(), quarantined_df.count(), skipped_count) > 0
    assert valid_df.count() + quarantined_df.count() + skipped_count == len(raw_rows)
