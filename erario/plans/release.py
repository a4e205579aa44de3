"""Quality gate that loads only the latest valid export of each report into the zones."""

from datetime import date, datetime
from decimal import Decimal
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count, isnull, lit, when, zeroifnull

from erario.functions.money import zero_if_null, total
from erario.ledgers import LEDGERS, REPORT_KEY, Ledger
from erario.operators.exports import validate_files
from erario.operators.lookups import prepare_lookup_table
from erario.operators.rates import RATE_DATE, resolve_rate
from erario.operators.restatements import get_latest_exports, require_report_keys
from erario.plans.books import Books
from erario.plans.delivery_checks import reconcile_export_footers
from erario.plans.zone_builds import (
    DEFAULT_RUN_TIME,
    read_lines_with_lineage,
    write_consolidated,
    write_raw,
    write_trusted,
)
from erario.session import run_concurrently
from erario.sources import zones
from erario.sources.scratch import materialize
from erario.sources.warehouse import Table, Warehouse

QUARANTINED_FILES = Table(
    "quality",
    "held_files",
    "The delivered files that the quality gate kept out of the zones, and why.",
    "file_id bigint, ledger string, unit_id bigint, fiscal_month date, verdict string",
)


def _evaluate_quality_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each file's report key and verdict. Only check results are joined, not file bytes."""
    files = Books(spark, data_dir).export_files()
    failure_reason = (
        when(col("status") != "ok", col("status"))
        .when(col("charset") == "utf8", "wrong_charset")
        .when(~col("balanced").eqNullSafe(True), "unbalanced")
    )
    checked_files = materialize(
        files.select("file_id", *REPORT_KEY, "exported_at")
        .join(validate_files(files), "file_id")
        .join(reconcile_export_footers(spark, data_dir), "file_id", "left")
        .select("file_id", *REPORT_KEY, "exported_at", failure_reason.alias("fault"))
    )
    require_report_keys(checked_files)
    latest_valid_files = get_latest_exports(
        checked_files.filter(isnull("fault")), "file_id"
    )
    released_files = latest_valid_files.select(
        "file_id", lit("released").alias("passed")
    )
    verdict = coalesce("fault", "passed", lit("superseded"))
    verdicts = checked_files.join(released_files, "file_id", "left").withColumn(
        "verdict", verdict
    )
    return materialize(QUARANTINED_FILES.conform(verdicts))


def release_checked_exports(
    spark: SparkSession,
    data_dir: str,
    *,
    output_root: str | None = None,
    rate_date: date = RATE_DATE,
    rate: Decimal | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Land every file, but build downstream zones only from each report's latest valid export.

    A file is quarantined for its first format error, for being UTF-8 encoded, or for a footer total
    that doesn't match its lines. An invalid file never supersedes an older, valid one. Returns
    every file's verdict, with its line count and total amount in the trusted zone.
    """
    views = Books(spark, data_dir)
    warehouse = Warehouse(spark, output_root)
    rate = resolve_rate(rate, views.fx_responses, rate_date)
    verdicts = _evaluate_quality_gate(spark, data_dir)
    released_ids = prepare_lookup_table(
        verdicts.filter("verdict = 'released'").select("file_id")
    )

    def build_ledger_zones(ledger: Ledger) -> DataFrame:
        landing_df = warehouse.replace(
            zones.landing(ledger), views.export_files(ledger)
        )
        raw_df = write_raw(
            warehouse,
            ledger,
            landing_df.join(released_ids, "file_id", "left_semi"),
            run_time,
        )
        return write_trusted(warehouse, ledger, raw_df, rate, traced=True)

    *trusted_dfs, _ = run_concurrently(
        spark,
        *[partial(build_ledger_zones, ledger) for ledger in LEDGERS],
        partial(
            warehouse.replace,
            QUARANTINED_FILES,
            verdicts.filter("verdict != 'released'"),
        ),
    )
    write_consolidated(warehouse, *trusted_dfs)

    by_file = read_lines_with_lineage(warehouse).groupBy("file_id")
    file_totals = by_file.agg(
        count("*").alias("line_count"), total("amount").alias("amount")
    )
    return verdicts.join(file_totals, "file_id", "left").withColumns(
        {"line_count": zeroifnull("line_count"), "amount": zero_if_null("amount")}
    )
