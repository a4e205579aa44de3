"""End-to-end ETL tests: runs, reruns, failures, resumption, the data catalog and the CLI."""

from decimal import Decimal
from pathlib import Path

import pytest

from erario import EXPENSES, REVENUES, cli
from erario.operators.rates import MissingRateError
from erario.plans import catalog, etl, zone_builds
from erario.plans.ad_hoc import query_zones
from erario.plans.journal import RetryPolicy
from erario.plans.publishing import publish_zone_reports
from erario.sources import zones
from erario.sources.warehouse import Warehouse
from tests.building import (
    EXPENSES_CSV,
    REVENUES_CSV,
    make_export_file,
    parse_utc_timestamp,
    write_input_tables,
)
from tests.comparing import collect_ordered_rows, rows

NO_DELAY_RETRY_POLICY = RetryPolicy(delay_seconds=0)
EXPORT_FILES = [
    make_export_file(1, "expenses", EXPENSES_CSV, exported_at="2024-02-01"),
    make_export_file(2, "revenues", REVENUES_CSV, exported_at="2024-02-02"),
    make_export_file(
        3, "revenues", b"<html>made-up error page</html>", exported_at="2024-02-02"
    ),
]
EXPECTED_CONSOLIDATED_ROWS = [
    ("001", "TESOURO", Decimal("5246.45"), Decimal("10389.05")),
    ("002", "FUNDO - SUPERAVIT", Decimal("1038.90"), Decimal("519.45")),
]


@pytest.fixture
def books(tmp_path):
    return write_input_tables(tmp_path, export_files=EXPORT_FILES)


@pytest.fixture
def csv_folder(tmp_path):
    for ledger, content in {"expenses": EXPENSES_CSV, "revenues": REVENUES_CSV}.items():
        (tmp_path / ledger).mkdir()
        (tmp_path / ledger / "year 2022.csv").write_bytes(content)
    return str(tmp_path)


@pytest.fixture
def run(spark, books, output_root):
    return etl.EtlRun.set_up(
        Warehouse(spark, output_root),
        books,
        Decimal("5.1945"),
        parse_utc_timestamp("2024-05-05"),
    )


def test_run_produces_refined_table_and_eight_reports(spark, books, output_root):
    assert (
        rows(etl.run_budget_etl(spark, books, output_root=output_root))
        == EXPECTED_CONSOLIDATED_ROWS
    )
    answers = {}
    for question, name, amount, _ in collect_ordered_rows(
        publish_zone_reports(spark, output_root)
    ):
        answers.setdefault(question, []).append(f"{name[:5]} {amount}")
    assert answers == {
        1: ["TESOU 10389.05", "FUNDO 519.45"],
        2: ["TESOU 5246.45", "FUNDO 1038.90"],
        3: ["TESOU 5142.60", "FUNDO -519.45"],
        4: ["FUNDO 519.45", "TESOU 10389.05"],
        5: ["FUNDO 1038.90", "TESOU 5246.45"],
        6: ["FUNDO -519.45", "TESOU 5142.60"],
        7: ["TESOU 5194.53", "FUNDO 519.45", "EXTRA 0.00"],
        8: ["TESOU 2623.23", "FUNDO 1038.90", "AVULS -10.39"],
    }


def test_zones_are_queryable_by_english_and_portuguese_names(spark, books, output_root):
    etl.run_budget_etl(spark, books, output_root=output_root)
    assert (
        rows(query_zones(spark, output_root, sql="TABLE refined_consolidated"))
        == EXPECTED_CONSOLIDATED_ROWS
    )
    covered_expenses_sql = """
        SELECT despesa FROM despesas JOIN consolidado USING (id_fonte_recurso, nome_fonte_recurso)
        WHERE liquidado < total_arrecadado"""
    assert rows(query_zones(spark, output_root, sql=covered_expenses_sql)) == [
        ("AUXÍLIO, 13º",),
        ("SALÁRIOS",),
    ]


def test_rerun_overwrites_every_zone(spark, books, tmp_path, output_root):
    previous_data_dir = write_input_tables(
        tmp_path / "earlier",
        export_files=[*EXPORT_FILES, make_export_file(4, "expenses", EXPENSES_CSV)],
    )
    etl.run_budget_etl(spark, previous_data_dir, output_root=output_root)
    assert (
        rows(etl.run_budget_etl(spark, books, output_root=output_root))
        == EXPECTED_CONSOLIDATED_ROWS
    )
    warehouse = Warehouse(spark, output_root)
    tables = [zone(EXPENSES) for zone in (zones.landing, zones.raw, zones.trusted)]
    assert [warehouse.read(table).count() for table in tables] == [1, 5, 4]


def test_missing_rate_fails_before_writing(spark, tmp_path, output_root):
    data_dir = write_input_tables(tmp_path, export_files=EXPORT_FILES, fx_responses=[])
    with pytest.raises(MissingRateError):
        etl.run_budget_etl(spark, data_dir, output_root=output_root)
    assert not Path(output_root).exists()


def test_transient_failure_is_retried_after_delay(run, monkeypatch):
    delays = []
    pending_failures = ["load_expenses", "load_expenses"]
    monkeypatch.setattr("erario.plans.journal.sleep", delays.append)

    def fail_twice(task):
        if task.name in pending_failures:
            raise OSError(f"made-up fault in {pending_failures.pop()}")

    assert rows(run.execute(RetryPolicy(), fail_twice)) == EXPECTED_CONSOLIDATED_ROWS
    attempts_df = run.journal.attempts().filter("task_name = 'load_expenses'")
    assert rows(attempts_df.select("attempt", "succeeded")) == [
        (1, False),
        (2, False),
        (3, True),
    ]
    assert delays == [30, 30]


def test_failed_run_resumes_from_persisted_outputs(spark, run, output_root):
    def fail_load_task(task):
        if task.name == "load_revenues":
            raise OSError("made-up fault")

    with pytest.raises(
        etl.RunFailedError, match="load_revenues, clean_revenues, consolidate"
    ):
        run.execute(NO_DELAY_RETRY_POLICY, fail_load_task)
    warehouse = run.warehouse
    assert [warehouse.open(task.output).exists() for task in run.tasks] == [
        True
    ] * 4 + [False] * 3
    files_before_resume = warehouse.read(zones.trusted(EXPENSES)).inputFiles()

    assert (
        rows(etl.resume_run(spark, output_root, run_id=run.run_id))
        == EXPECTED_CONSOLIDATED_ROWS
    )
    assert warehouse.read(zones.trusted(EXPENSES)).inputFiles() == files_before_resume
    load_times_df = warehouse.read(zones.raw(REVENUES)).select("loaded_at").distinct()
    assert rows(load_times_df) == [(parse_utc_timestamp("2024-05-05"),)]
    assert [outcome["status"] for outcome in run.journal.outcomes()] == [
        "failed",
        "succeeded",
    ]


def test_superseded_run_cannot_be_resumed(spark, run, books, output_root):
    def fail_clean_task(task):
        if task.name == "clean_revenues":
            raise OSError("made-up fault")

    with pytest.raises(etl.RunFailedError):
        run.execute(NO_DELAY_RETRY_POLICY, fail_clean_task)
    later_run_rows = rows(
        etl.run_budget_etl(spark, books, output_root=output_root, rate=Decimal(10))
    )
    with pytest.raises(etl.RunSupersededError, match="landing.expenses has changed"):
        etl.resume_run(spark, output_root, run_id=run.run_id)
    assert (
        rows(Warehouse(spark, output_root).read(zones.CONSOLIDATED)) == later_run_rows
    )


@pytest.mark.parametrize("rate", ["0", "-1", "0.00004", "1000000", "NaN"])
def test_rate_override_has_same_bounds_as_stored_rates(spark, books, output_root, rate):
    for job in (etl.run_budget_etl, zone_builds.build_consolidated):
        with pytest.raises(ValueError, match="above zero and below one million"):
            job(spark, books, output_root=output_root, rate=Decimal(rate))
    assert not Path(output_root).exists()


def test_catalog_describes_every_stored_column(spark, books, output_root):
    entries = (
        catalog.publish_zone_catalog(spark, books, output_root=output_root)
        .toArrow()
        .to_pylist()
    )
    warehouse = Warehouse(spark, output_root)
    for table in catalog.ZONE_TABLES:
        stored_df = warehouse.read(table)
        table_entries = [
            entry for entry in entries if entry["table_name"] == table.full_name
        ]
        assert [
            (entry["column_name"], entry["data_type"]) for entry in table_entries
        ] == stored_df.dtypes
        assert {entry["row_count"] for entry in table_entries} == {stored_df.count()}

    entries_by_name = {
        f"{entry['table_name']}.{entry['column_name']}": entry for entry in entries
    }
    for entry in entries:
        assert entry["description"] and entry["origins"]
        upstream_columns = entry["computed_from"].split(", ")
        assert all(
            column in entries_by_name or column.startswith("input.")
            for column in upstream_columns
        )
    total_spent_entry = entries_by_name["refined.consolidated.total_spent"]
    assert (
        total_spent_entry["origins"]
        == "input.export_files.file_bytes, input.fx_responses.body"
    )
    assert total_spent_entry["newest_input_at"] == parse_utc_timestamp("2024-02-02")
    assert entries_by_name["raw.expenses.item"][
        "newest_input_at"
    ] == parse_utc_timestamp("2024-02-01")


def test_block_reader_produces_same_refined_table(spark, csv_folder):
    refined_df = etl.build_zones_from_large_files(
        spark, csv_folder, rate=Decimal("5.1945")
    )
    assert rows(refined_df) == EXPECTED_CONSOLIDATED_ROWS


def test_cli_runs_job_on_plain_csv_files(
    spark, csv_folder, tmp_path, output_root, monkeypatch, capsys
):
    monkeypatch.setattr(cli, "build_session", lambda name, cores: spark)
    save_path = str(tmp_path / "saved")
    cli.main(
        [
            "--save",
            save_path,
            "run_budget_etl",
            csv_folder,
            "--rate",
            "5.1945",
            "--output-root",
            output_root,
        ]
    )
    assert "10389.05" in capsys.readouterr().out
    assert rows(spark.read.parquet(save_path)) == EXPECTED_CONSOLIDATED_ROWS


def test_cli_parses_typed_options():
    parser = cli.build_parser()
    options = parser.parse_args(
        [
            "load_trusted_daily",
            "in",
            "--runs",
            "..2023-01-31",
            "2023-03-10",
            "--rate",
            "5.5",
        ]
    )
    assert [
        (str(day_range.first), str(day_range.last)) for day_range in options.runs
    ] == [
        ("None", "2023-01-31"),
        ("2023-03-10", "2023-03-10"),
    ]
    assert options.rate == Decimal("5.5")
    assert parser.parse_args(["build_trusted_expenses", "in", "--strict"]).strict
    assert all(name in parser.format_help() for name in cli.jobs())
