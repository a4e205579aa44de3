"""Serving layer: answer the budget questions from stored zones and publish the zones as Parquet."""

from datetime import timedelta
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit

from erario.functions.money import FIXED_RATE, TOTAL, total
from erario.ledgers import LEDGERS, Ledger
from erario.operators.questions import answer_all_questions
from erario.plans.etl import run_budget_etl
from erario.plans.reports import REPORT_PACK
from erario.plans.zone_builds import DEFAULT_RUN_TIME
from erario.session import run_concurrently
from erario.sources import zones
from erario.sources.tables import union_ledgers
from erario.sources.warehouse import Warehouse

OPEN_TABLES = {
    **{f"raw_{ledger.name}": zones.raw(ledger) for ledger in LEDGERS},
    **{f"trusted_{ledger.name}": zones.trusted(ledger) for ledger in LEDGERS},
    "consolidated": zones.CONSOLIDATED,
}


def answer_stored_questions(spark: SparkSession, output_root: str) -> DataFrame:
    """Answer the eight budget questions from a previous run's zones without modifying them.

    The six rankings come directly from the refined table, and the means from the trusted tables.
    A missing table raises an error.
    """
    warehouse = Warehouse(spark, output_root)

    def aggregate_by_source(ledger: Ledger) -> DataFrame:
        by_name = warehouse.read(zones.trusted(ledger)).groupBy("source_name")
        return by_name.agg(
            total(ledger.measure).alias("amount"),
            count(ledger.measure).alias("known_amounts"),
        )

    answers = answer_all_questions(
        union_ledgers(aggregate_by_source), warehouse.read(zones.CONSOLIDATED)
    )
    return REPORT_PACK.conform(answers)


def answer_from_stored_zones(
    spark: SparkSession, data_dir: str, *, output_root: str | None = None
) -> DataFrame:
    """Run the full ETL on the input files, then answer the eight questions from its zones."""
    root = Warehouse(spark, output_root).root.path
    run_budget_etl(spark, data_dir, output_root=root)
    return answer_stored_questions(spark, root)


def publish_zone_reports(spark: SparkSession, output_root: str) -> DataFrame:
    """Answer the eight questions from the stored zones and write the report to the warehouse."""
    answers = answer_stored_questions(spark, output_root)
    report = Warehouse(spark, output_root).replace(REPORT_PACK, answers)
    return report.orderBy("question", "place", "source_name")


def publish_zones(spark: SparkSession, output_root: str) -> DataFrame:
    """Publish the raw, trusted and refined tables as plain Parquet under ``open/<name>``.

    Each directory holds exactly the table's current rows, readable by any client. All tables are
    staged first, so a failed write leaves the published paths unchanged. The previously published
    version is archived under ``history``. Returns a summary read back from each published path.
    """
    warehouse = Warehouse(spark, output_root)
    history_dir = (warehouse.root / "history").new_child("publication")
    write_tasks = [
        partial(
            warehouse.read(table).write.parquet, (history_dir / "draft" / name).path
        )
        for name, table in OPEN_TABLES.items()
    ]
    run_concurrently(spark, *write_tasks)

    summaries = []
    for name in OPEN_TABLES:
        target_dir = warehouse.root / "open" / name
        (history_dir / "draft" / name).take_place_of(
            target_dir, keep_as=history_dir / "replaced" / name
        )
        summaries.append(_summarize_table(name, spark.read.parquet(target_dir.path)))
    return reduce(DataFrame.union, summaries)


def _summarize_table(name: str, df: DataFrame) -> DataFrame:
    def coalesce_existing(data_type: str, *names: str) -> Column:
        existing_columns = [col(name) for name in names if name in df.columns]
        return coalesce(*existing_columns, lit(None).cast(data_type))

    return df.select(
        lit(name).alias("table_name"),
        count("*").alias("row_count"),
        *[
            total(coalesce_existing(TOTAL, ledger.measure, ledger.total)).alias(
                f"{ledger.measure}_sum"
            )
            for ledger in LEDGERS
        ],
        F.min(coalesce_existing("timestamp", "loaded_at")).alias("first_loaded_at"),
        F.max(coalesce_existing("timestamp", "loaded_at")).alias("last_loaded_at"),
    )


def publish_open_zones(
    spark: SparkSession, data_dir: str, *, output_root: str | None = None
) -> DataFrame:
    """Publish provisional zones at the fixed rate, then rebuild and republish at the stored rate.

    The second run is timestamped one day later. Returns a summary of the republished tables.
    """
    root = Warehouse(spark, output_root).root.path
    run_budget_etl(spark, data_dir, output_root=root, rate=FIXED_RATE)
    publish_zones(spark, root)
    run_budget_etl(
        spark, data_dir, output_root=root, run_time=DEFAULT_RUN_TIME + timedelta(days=1)
    )
    return publish_zones(spark, root)
