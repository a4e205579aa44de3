"""Streaming jobs that consume the load log.

A report can be restated at any time, so late loads are always accepted and state must never expire.
State is one small row per report. On a cluster, ``build_session`` keeps it off-heap in RocksDB.
"""

from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, struct, when

from erario.functions.money import FIXED_RATE
from erario.ledgers import EXPENSES, LOAD_KEY, REPORT_KEY, REVENUES, Ledger
from erario.operators.consolidation import ledger_totals
from erario.operators.restatements import get_latest_exports
from erario.plans.books import Books
from erario.sources.warehouse import Table, Warehouse
from erario.streaming.runner import InputStreams, foreach_changed_batch, run_streams

REPORT_TOTALS = Table(
    "refined",
    "report_totals",
    "The current load of each unit, ledger and month, with the sum of its lines.",
    "ledger string, unit_id bigint, fiscal_month date, load_id bigint, amount decimal(30,2), "
    "fiscal_year int",
    partition_by="fiscal_year",
    key=(*REPORT_KEY, "fiscal_year"),
)
UNIT_TOTALS = Table(
    "refined",
    "unit_totals",
    "Each unit's yearly spending and revenue, over the current load of every month.",
    "unit_id bigint, fiscal_year int, total_spent decimal(30,2), total_collected decimal(30,2), "
    "current_loads bigint",
    partition_by="fiscal_year",
    key=("unit_id", "fiscal_year"),
)
MONTH_READINESS = Table(
    "refined",
    "month_readiness",
    "Whether both ledgers of a unit's month have been loaded, and since when.",
    "unit_id bigint, fiscal_month date, expense_load_id bigint, revenue_load_id bigint, "
    "status string, ready_since timestamp, fiscal_year int",
    partition_by="fiscal_year",
    key=("unit_id", "fiscal_month", "fiscal_year"),
)


def update_unit_totals(
    warehouse: Warehouse, current_loads_df: DataFrame, books: Books
) -> None:
    """Upsert report totals for the given loads and recompute the affected units' yearly totals.

    Both steps overwrite totals rather than increment them, so batch replays are idempotent.
    """
    key_cols = list(UNIT_TOTALS.key)
    loads_df = current_loads_df.withColumn("fiscal_year", F.year("fiscal_month"))
    years = [
        str(year) for (year,) in loads_df.select("fiscal_year").distinct().collect()
    ]
    reports_table = warehouse.open(REPORT_TOTALS)
    new_loads_df = loads_df.join(reports_table.read(years), LOAD_KEY, "left_anti")
    min_id, max_id = new_loads_df.agg(F.min("load_id"), F.max("load_id")).first()
    if min_id is not None:
        # IDs increase in load order, so a range filter lets the scan skip most of the raw zone.
        sums_df = books.sums("load_id").filter(col("load_id").between(min_id, max_id))
        reports_table.upsert(
            new_loads_df.join(sums_df, LOAD_KEY, "left"), replacing=new_loads_df
        )
    totals_df = (
        reports_table.read(years)
        .join(loads_df, key_cols, "left_semi")
        .groupBy(*key_cols)
        .agg(*ledger_totals(), count("*").alias("current_loads"))
    )
    warehouse.open(UNIT_TOTALS).upsert(totals_df, replacing=loads_df)


def stream_current_unit_totals(
    spark: SparkSession,
    data_dir: str,
    *,
    output_root: str | None = None,
    rate: Decimal = FIXED_RATE,
    every: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Keep each unit's yearly totals current as loads are logged.

    A restated export supersedes the previous one. Exports older than the current one are ignored.
    """
    books = Books(spark, data_dir, rate)
    warehouse = Warehouse(spark, output_root)
    latest_df = get_latest_exports(
        InputStreams(spark, data_dir, files_per_batch).table("export_loads")
    )
    writer = foreach_changed_batch(
        latest_df, lambda loads_df: update_unit_totals(warehouse, loads_df, books)
    )
    run_streams(warehouse, {"unit_totals": writer}, every)
    return warehouse.read(UNIT_TOTALS)


def stream_pair_ledger_exports(
    spark: SparkSession,
    data_dir: str,
    *,
    output_root: str | None = None,
    every: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Track whether both ledgers have been loaded for each unit and month, as loads are logged.

    A month is ``ready`` as of the later of the two ledgers' first export timestamps.
    """

    def get_latest_load_id(ledger: Ledger) -> Column:
        return F.max(ledger.only(struct("exported_at", "load_id")))["load_id"]

    first_expenses_at, first_revenues_at = (
        F.min(ledger.only("exported_at")) for ledger in (EXPENSES, REVENUES)
    )
    status = (
        when(first_expenses_at.isNull(), "awaits_expenses")
        .when(first_revenues_at.isNull(), "awaits_revenues")
        .otherwise("ready")
    )
    ready_since = when(
        status == "ready", greatest(first_expenses_at, first_revenues_at)
    )
    readiness_df = (
        InputStreams(spark, data_dir, files_per_batch)
        .table("export_loads")
        .groupBy("unit_id", "fiscal_month")
        .agg(
            get_latest_load_id(EXPENSES).alias("expense_load_id"),
            get_latest_load_id(REVENUES).alias("revenue_load_id"),
            status.alias("status"),
            ready_since.alias("ready_since"),
        )
        .withColumn("fiscal_year", F.year("fiscal_month"))
    )
    warehouse = Warehouse(spark, output_root)
    table = warehouse.open(MONTH_READINESS)
    run_streams(
        warehouse,
        {"month_readiness": foreach_changed_batch(readiness_df, table.upsert)},
        every,
    )
    return table.read().drop("fiscal_year")
