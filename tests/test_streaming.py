"""Check that streams match batch results regardless of row order, micro-batching or restarts."""

import random
import time
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from erario.operators.rates import MissingRateError
from erario.plans import zone_builds_sql
from erario.sources.warehouse import StoredTable, Warehouse
from erario.streaming import ingestion, loads, streams_sql, totals
from tests.building import (
    REVENUES_CSV,
    add_rows,
    make_export_file,
    load,
    write_input_tables,
)
from tests.comparing import assert_matches_sql, rows
from tests.odd_books import generate_edge_case_tables

RAW_TABLES = ["raw_expenses", "raw_revenues"]
STREAMS = {
    ingestion.stream_export_ingest: (["export_files"], streams_sql.INGESTED_LINES),
    ingestion.stream_trusted_lines: (RAW_TABLES, streams_sql.TRUSTED_LINES),
    totals.stream_consolidated: (RAW_TABLES, zone_builds_sql.CONSOLIDATED),
    totals.stream_daily_load_totals: (RAW_TABLES, streams_sql.DAILY_LOAD_TOTALS),
    loads.stream_current_unit_totals: (["export_loads"], streams_sql.UNIT_TOTALS),
    loads.stream_pair_ledger_exports: (["export_loads"], streams_sql.MONTH_READINESS),
}


def delete_last_commits(output_root: str) -> None:
    """Simulate a crash between writing and committing the last batch, so it is replayed."""
    for commits_dir in Path(output_root).glob("checkpoints/*/commits"):
        last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
        (commits_dir / str(last_batch_id)).unlink()
        (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)


@pytest.mark.parametrize("job", STREAMS, ids=lambda job: job.__name__)
def test_out_of_order_stream_matches_sql_after_crash_recovery(
    spark, tmp_path, output_root, job
):
    source_names, expected_sql = STREAMS[job]
    tables = generate_edge_case_tables(seed=12)
    shuffled_rows = {
        name: random.Random(13).sample(tables[name], len(tables[name]))
        for name in source_names
    }
    data_dir = write_input_tables(
        tmp_path,
        **{**tables, **{name: shuffled_rows[name][0::3] for name in source_names}},
    )
    job(spark, data_dir, output_root=output_root)
    delete_last_commits(output_root)
    for name in source_names:
        add_rows(data_dir, name, shuffled_rows[name][1::3])
        add_rows(data_dir, name, shuffled_rows[name][2::3])
    assert_matches_sql(
        job(spark, data_dir, output_root=output_root, files_per_batch=1),
        expected_sql,
        data_dir,
    )
    assert_matches_sql(
        job(spark, data_dir, output_root=output_root), expected_sql, data_dir
    )


def test_ingest_records_rejected_files_and_one_timestamp_per_file(
    spark, tmp_path, output_root
):
    files = [
        make_export_file(1, "revenues", REVENUES_CSV),
        make_export_file(2, "expenses", REVENUES_CSV),
    ]
    ingestion.stream_export_ingest(
        spark, write_input_tables(tmp_path, export_files=files), output_root=output_root
    )
    warehouse = Warehouse(spark, output_root)
    assert rows(
        warehouse.sink(ingestion.STREAMED_REJECTS).read().select("file_id")
    ) == [(2,)]
    lines_df = warehouse.sink(ingestion.STREAMED_RAW_LINES).read()
    timestamp_counts_df = lines_df.groupBy("file_id", "loaded_at").count()
    assert rows(timestamp_counts_df.dropna().drop("loaded_at")) == [(1, 4)]


def test_trusted_stream_does_not_start_without_fx_rate(spark, tmp_path, output_root):
    with pytest.raises(MissingRateError):
        ingestion.stream_trusted_lines(
            spark,
            write_input_tables(tmp_path, fx_responses=[]),
            output_root=output_root,
        )
    assert not Path(output_root).exists()


def test_failed_write_stops_stream_without_data_loss(
    spark, tmp_path, output_root, monkeypatch
):
    data_dir = write_input_tables(tmp_path, export_loads=[load(1, "expenses")])

    def fail(*_):
        raise OSError("made-up failure")

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(StoredTable, "upsert", fail)
        loads.stream_pair_ledger_exports(spark, data_dir, output_root=output_root)
    readiness_df = loads.stream_pair_ledger_exports(
        spark, data_dir, output_root=output_root
    )
    assert rows(readiness_df.select("status")) == [("awaits_revenues",)]


def test_long_running_stream_processes_new_rows_until_stopped(
    spark, tmp_path, output_root
):
    data_dir = write_input_tables(tmp_path, export_loads=[load(1, "expenses")])
    table = Warehouse(spark, output_root).open(loads.MONTH_READINESS)

    def wait_for_status(status):
        deadline = time.monotonic() + 120
        while rows(table.read().select("status")) != [(status,)]:
            assert time.monotonic() < deadline, f"the month never became {status}"
            time.sleep(0.2)

    with ThreadPoolExecutor(1) as pool:
        stream_future = pool.submit(
            loads.stream_pair_ledger_exports,
            spark,
            data_dir,
            output_root=output_root,
            every="1 second",
        )
        try:
            wait_for_status("awaits_revenues")
            add_rows(data_dir, "export_loads", [load(2, "revenues")])
            wait_for_status("ready")
        finally:
            for query in spark.streams.active:
                query.processAllAvailable()
                query.stop()
        assert rows(
            stream_future.result().select("expense_load_id", "revenue_load_id")
        ) == [(1, 2)]
