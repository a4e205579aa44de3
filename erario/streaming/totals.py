"""Streaming aggregations over incoming raw rows. Late data is always included."""

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, when

from erario.functions.dates import utc_day
from erario.functions.money import FIXED_RATE, sum_in_dollars, zero_if_null
from erario.functions.text import is_line_item
from erario.operators.cleaning import parse_amounts
from erario.plans.incremental import IncrementalConsolidator
from erario.sources.warehouse import Table, Warehouse
from erario.streaming.runner import InputStreams, foreach_changed_batch, run_streams

DAILY_LOAD_TOTALS = Table(
    "quality",
    "daily_load_totals",
    "Volume, money and unreadable amounts of the raw rows, per ledger and UTC load day.",
    "ledger string, load_date date, row_count bigint, dropped_rows bigint, unreadable_rows bigint, "
    "amount_usd decimal(30,2)",
    key=("ledger", "load_date"),
)


def stream_consolidated(
    spark: SparkSession,
    data_dir: str,
    *,
    output_root: str | None = None,
    rate: Decimal = FIXED_RATE,
    every: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Keep the refined table up to date as expense and revenue lines arrive.

    A funding source is included, with its full history, once its name appears in both ledgers.
    """
    warehouse = Warehouse(spark, output_root)
    consolidator = IncrementalConsolidator(warehouse, "streamed_consolidated", rate)
    raw_df = InputStreams(spark, data_dir, files_per_batch).raw()
    writer = raw_df.drop("load_id", "line_no").writeStream.foreachBatch(
        consolidator.merge
    )
    run_streams(warehouse, {"consolidated": writer}, every)
    return consolidator.read().drop("last_loaded_at")


def stream_daily_load_totals(
    spark: SparkSession,
    data_dir: str,
    *,
    output_root: str | None = None,
    every: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Aggregate raw row metrics per ledger and load date, updating past dates on late data.

    State is one row per ledger and day, so it stays small without a watermark.
    """
    warehouse = Warehouse(spark, output_root)
    is_item = is_line_item(col("item"))
    cents = col("usd_cents")
    daily_totals_df = (
        parse_amounts(InputStreams(spark, data_dir, files_per_batch).raw())
        .withColumn("kept_cents", when(is_item, cents))
        .groupBy("ledger", utc_day("loaded_at").alias("load_date"))
        .agg(
            count("*").alias("row_count"),
            count_if(~is_item).alias("dropped_rows"),
            count_if(is_item & cents.isNull()).alias("unreadable_rows"),
            zero_if_null(sum_in_dollars("kept_cents")).alias("amount_usd"),
        )
    )
    table = warehouse.open(DAILY_LOAD_TOTALS)
    run_streams(
        warehouse,
        {"daily_load_totals": foreach_changed_batch(daily_totals_df, table.upsert)},
        every,
    )
    return table.read()
