"""Select the current export of each report and diff consecutive exports.

Exports of a report are ordered by ``exported_at`` and then by id, regardless of the order in
which they were loaded.
"""

from collections.abc import Sequence
from datetime import date
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    explode,
    isnull,
    lit,
    sort_array,
    struct,
    when,
    year,
)

from erario.functions.dates import utc_day
from erario.functions.money import TOTAL, zero_if_null, total, sum_or_zero
from erario.ledgers import LINE_KEY, LOAD_KEY, REPORT_KEY
from erario.operators.cleaning import sum_lines
from erario.operators.ordering import number_rows
from erario.operators.repeats import deduplicate_lines
from erario.sources.scratch import materialize

ENTRY_KEY = ["source_id", "source_name", "item"]


def get_latest_exports(
    exports: DataFrame, id_column: str = "load_id", within: Sequence[str] = ()
) -> DataFrame:
    """Return the timestamp and id of each report's latest export. Supports streaming input."""
    return (
        exports.groupBy(*REPORT_KEY, *within)
        .agg(F.max(struct("exported_at", id_column)).alias("latest"))
        .select(*within, *REPORT_KEY, "latest.*")
    )


def require_report_keys(files: DataFrame) -> None:
    """Raise ``ValueError`` if any file is missing its unit or month.

    Files without these keys would all be treated as restatements of a single report.
    """
    if invalid_count := files.filter(
        isnull("unit_id") | isnull("fiscal_month")
    ).count():
        raise ValueError(
            f"{invalid_count} files belong to no report; put them in folders like "
            "expenses/unit_id=7/fiscal_month=2024-01"
        )


def filter_current_lines(lines: DataFrame, loads: DataFrame) -> DataFrame:
    """Filter lines or per-load sums to each report's latest load, adding unit, month and year.

    Lines from superseded and unlogged loads are dropped. With a shuffle hash join, each task holds
    only its partition of the loads and the lines need no sort.
    """
    current = lines.join(
        get_latest_exports(loads).drop("exported_at").hint("shuffle_hash"), LOAD_KEY
    )
    return current.withColumn("fiscal_year", year("fiscal_month"))


def filter_lines_as_of(
    lines: DataFrame, loads: DataFrame, cutoffs: Sequence[date]
) -> DataFrame:
    """Return the lines that were current as of any cutoff, each with its matching ``cutoffs``.

    A cutoff includes only exports made before the start of that UTC day.
    """
    cutoff_dates = lit(sorted(set(cutoffs))).cast("array<date>")
    eligible_loads = loads.withColumn("cutoff", explode(cutoff_dates)).filter(
        utc_day("exported_at") < col("cutoff")
    )
    cutoffs_by_load = (
        get_latest_exports(eligible_loads, within=["cutoff"])
        .groupBy(*LOAD_KEY)
        .agg(sort_array(collect_list("cutoff")).alias("cutoffs"))
    )
    return lines.join(materialize(cutoffs_by_load), LOAD_KEY)


def link_previous_loads(loads: DataFrame) -> DataFrame:
    """Return each restating load with the ``previous_load_id`` it supersedes."""
    versioned = materialize(
        number_rows(loads, ["exported_at", "load_id"], "version", REPORT_KEY)
    )
    previous = versioned.select(
        *REPORT_KEY,
        (col("version") + 1).alias("version"),
        col("load_id").alias("previous_load_id"),
    )
    restatements = versioned.filter(col("version") > 1)
    return restatements.join(previous, [*REPORT_KEY, "version"]).select(
        *LOAD_KEY, "previous_load_id"
    )


def diff_load_versions(lines: DataFrame, loads: DataFrame) -> DataFrame:
    """Return the entries that each restating load added, removed or changed.

    Entries are keyed by source and item. A load appears in at most two comparisons, once as the
    newer and once as the older version, so one join and one aggregation compute all diffs.
    """
    load_pairs = materialize(link_previous_loads(loads)).withColumn(
        "side_load_id", explode(array("load_id", "previous_load_id"))
    )
    entries = lines.select(
        "ledger", col("load_id").alias("side_load_id"), *ENTRY_KEY, "amount"
    ).join(load_pairs, ["ledger", "side_load_id"])
    is_newer = col("side_load_id") == col("load_id")
    entry_totals = entries.groupBy("load_id", "previous_load_id", *ENTRY_KEY).agg(
        total(when(~is_newer, zero_if_null("amount"))).alias("old_amount"),
        total(when(is_newer, zero_if_null("amount"))).alias("new_amount"),
    )
    old = col("old_amount")
    new = col("new_amount")
    change_kind = (
        when(old.isNull(), "added").when(new.isNull(), "removed").otherwise("changed")
    )
    return entry_totals.filter(~old.eqNullSafe(new)).select(
        "load_id",
        "previous_load_id",
        *ENTRY_KEY,
        change_kind.alias("change_kind"),
        old,
        new,
    )


def split_amounts_by_status(
    lines: DataFrame, loads: DataFrame, rate: Decimal
) -> DataFrame:
    """Return the total ``amount`` per ledger and source name, broken down by status.

    Deduplicated lines take the status of their load: ``in_force``, ``superseded`` or ``unlogged``.
    The remainder comes from duplicate rows and is reported as ``repeated``.
    """
    source_key = ["ledger", "source_name"]
    statuses = ["in_force", "superseded", "unlogged"]
    latest_loads = get_latest_exports(loads).select(
        *LOAD_KEY, lit("in_force").alias("standing")
    )
    logged_loads = loads.select(*LOAD_KEY).join(latest_loads, LOAD_KEY, "left")
    distinct_lines = (
        deduplicate_lines(lines.select(*LINE_KEY, "source_name", "usd_cents"))
        .join(
            materialize(logged_loads.fillna({"standing": "superseded"})),
            LOAD_KEY,
            "left",
        )
        .fillna({"standing": "unlogged"})
    )
    sums = sum_lines(distinct_lines, rate, *source_key, "standing").unionByName(
        sum_lines(lines, rate, *source_key).withColumn("standing", lit("amount"))
    )
    aggs = [
        sum_or_zero(when(col("standing") == name, col("amount"))).alias(name)
        for name in ["amount", *statuses]
    ]
    repeated = col("amount") - sum(map(col, statuses))
    return (
        sums.groupBy(*source_key)
        .agg(*aggs)
        .withColumn("repeated", repeated.cast(TOTAL))
    )
