"""Streaming ingestion of files and lines into the raw and trusted zones, exactly once."""

from datetime import date
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import trunc

from erario.functions.dates import utc_day
from erario.ledgers import LINE_KEY
from erario.operators.cleaning import (
    drop_total_lines,
    parse_raw_lines,
    with_load_timestamp,
)
from erario.operators.exports import parse_export_lines, rejected_files
from erario.operators.rates import RATE_DATE, require_rate
from erario.operators.repeats import deduplicate_lines
from erario.plans.books import Books
from erario.plans.incremental import DayRange
from erario.sources.warehouse import StoredTable, Table, Warehouse
from erario.streaming.runner import InputStreams, run_streams

STREAMED_RAW_LINES = Table(
    "raw",
    "streamed_lines",
    "The records of accepted exports of both ledgers, appended as their files arrive.",
    "ledger string, file_id bigint, line_no int, source_label string, item string, "
    "amount_text string, loaded_at timestamp",
    partition_by="ledger",
)
STREAMED_REJECTS = Table(
    "quality",
    "streamed_rejects",
    "Arrived files that were not loaded, with the headers they lack.",
    "file_id bigint, ledger string, file_name string, missing_headers array<string>",
)
STREAMED_TRUSTED_LINES = Table(
    "trusted",
    "streamed_lines",
    "Cleaned lines of both ledgers, each once, appended as they arrive.",
    "ledger string, load_id bigint, line_no int, source_id string, source_name string, "
    "item string, amount decimal(20,2), loaded_at timestamp, load_month date",
    partition_by="load_month",
    bucket="pmod(load_id DIV 16384, 4096)",
    key=tuple(LINE_KEY),
)


def stream_export_ingest(
    spark: SparkSession,
    data_dir: str,
    *,
    output_root: str | None = None,
    every: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Append the lines of incoming export files to the raw zone, and record rejected files.

    Each file is one row of the stream, so its lines share a load timestamp and need no state.
    """
    warehouse = Warehouse(spark, output_root)
    files_df = InputStreams(spark, data_dir, files_per_batch).table("export_files")
    raw_sink = warehouse.sink(STREAMED_RAW_LINES)
    rejects_sink = warehouse.sink(STREAMED_REJECTS)
    writers = {
        "raw_lines": raw_sink.writer(with_load_timestamp(parse_export_lines(files_df))),
        "rejected_files": rejects_sink.writer(rejected_files(files_df)),
    }
    run_streams(warehouse, writers, every)
    return raw_sink.read().drop("loaded_at")


def append_new_lines(table: StoredTable, raw_df: DataFrame, rate: Decimal) -> None:
    """Clean and deduplicate raw rows, and append those not already in the table.

    Duplicates can arrive arbitrarily late, so tracking them would need unbounded streaming state.
    They share the same ``loaded_at``, however, so an anti join against the stored lines for the
    batch's load dates is sufficient. This also makes batch replays idempotent.
    """
    new_df = deduplicate_lines(drop_total_lines(raw_df))
    if table.exists():
        load_dates = [
            day for (day,) in raw_df.select(utc_day("loaded_at")).distinct().collect()
        ]
        if not load_dates:
            return
        load_months = {day.replace(day=1).isoformat() for day in load_dates}
        existing_df = DayRange(min(load_dates), max(load_dates)).loaded_rows(
            table.read(load_months)
        )
        new_df = new_df.join(
            existing_df.filter(utc_day("loaded_at").isin(load_dates)),
            LINE_KEY,
            "left_anti",
        )
    load_month = trunc(utc_day("loaded_at"), "month")
    table.append(parse_raw_lines(new_df, rate).withColumn("load_month", load_month))


def stream_trusted_lines(
    spark: SparkSession,
    data_dir: str,
    *,
    output_root: str | None = None,
    rate_date: date = RATE_DATE,
    every: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Clean and deduplicate incoming raw lines and append them to the trusted zone.

    The job requires a valid exchange rate for ``rate_date`` to start. Late data is never dropped.
    """
    rate = require_rate(Books(spark, data_dir).fx_responses(), rate_date)
    warehouse = Warehouse(spark, output_root)
    trusted_table = warehouse.open(STREAMED_TRUSTED_LINES)
    raw_df = InputStreams(spark, data_dir, files_per_batch).raw()
    writer = raw_df.writeStream.foreachBatch(
        lambda batch_df, _: append_new_lines(trusted_table, batch_df, rate)
    )
    run_streams(warehouse, {"trusted_lines": writer}, every)
    return trusted_table.read().drop("load_month")
