"""Data quality checks for raw lines and for the raw, trusted and refined zones."""

from collections.abc import Mapping
from decimal import Decimal
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    bit_or,
    call_function,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    greatest,
    inline,
    lit,
    shiftright,
    struct,
    trim,
    when,
    zeroifnull,
)

from erario.functions import text
from erario.functions.money import sum_in_reais, is_unparseable, sum_or_zero
from erario.ledgers import LEDGERS, LOAD_KEY
from erario.operators.cleaning import parse_raw_lines, sum_lines
from erario.operators.consolidation import consolidate_lines
from erario.sources.scratch import materialize

_WELL_FORMED_LABEL = rf"^[0-9]+{text.LABEL_SEPARATOR}[^ ]"


def validate_lines(raw_df: DataFrame) -> DataFrame:
    """Drop total lines and list each row's validation errors in ``reasons`` (empty if valid)."""
    label = col("source_label")
    item = col("item")
    amount = col("amount_text")
    error_rules = {
        "no_source": label.isNull(),
        "bad_source": ~label.rlike(_WELL_FORMED_LABEL),
        "no_item": item.isNull() | (trim(item) == ""),
        "no_amount": amount.isNull(),
        "bad_amount": is_unparseable("amount_text"),
        "lost_characters": text.has_replacement_characters(label)
        | text.has_replacement_characters(item),
    }
    reasons = concat_ws(
        ",", *[when(condition, name) for name, condition in error_rules.items()]
    )
    return raw_df.filter(~text.is_total_line(item)).withColumn("reasons", reasons)


def compute_line_number_stats(raw_df: DataFrame) -> DataFrame:
    """Compute each load's row count, counts of duplicate and missing line numbers, and earliest
    load timestamp.

    Line numbers are stored in a bitmap of 64-bit words, so the distinct count shuffles one row per
    word instead of one per line.
    """
    position = col("line_no").cast("bigint") - 1
    mask = call_function(
        "shiftleft", lit(1).cast("bigint"), position.bitwiseAND(63).cast("int")
    )
    bitmap_df = raw_df.groupBy(*LOAD_KEY, shiftright(position, 6).alias("word")).agg(
        count("*").alias("rows"),
        bit_count(bit_or(mask)).alias("numbers"),
        F.max("line_no").alias("last_line"),
        F.min("loaded_at").alias("loaded_at"),
    )
    distinct_positive_count = F.sum(when(col("word") >= 0, col("numbers")).otherwise(0))
    return bitmap_df.groupBy(*LOAD_KEY).agg(
        F.sum("rows").alias("row_count"),
        (F.sum("rows") - F.sum("numbers")).alias("repeated_rows"),
        (greatest(F.max("last_line"), lit(0)) - distinct_positive_count).alias(
            "missing_lines"
        ),
        F.min("loaded_at").alias("first_loaded_at"),
    )


def summarize_checks(
    table_name: str, grouped_df: DataFrame, failures: Mapping[str, Column]
) -> DataFrame:
    """Return one result row per check on a table, computed in a single aggregation.

    Each row of ``grouped_df`` represents ``row_count`` rows of the table, and ``failures`` maps
    each check name to the number of those rows that fail it.
    """
    check_results = [
        struct(
            lit(name).alias("check_name"),
            zeroifnull(F.sum(failed)).alias("failed_rows"),
        )
        for name, failed in failures.items()
    ]
    return (
        grouped_df.agg(
            zeroifnull(F.sum("row_count")).alias("checked_rows"),
            array(*check_results).alias("outcomes"),
        )
        .select("checked_rows", inline("outcomes"))
        .select(
            lit(table_name).alias("table_name"),
            "check_name",
            "checked_rows",
            "failed_rows",
            (col("failed_rows") == 0).alias("passed"),
        )
    )


def _count_failing_rows(condition: Column) -> Column:
    return when(condition, 0).otherwise(col("row_count"))


def check_zones(raw_df: DataFrame, rate: Decimal) -> DataFrame:
    """Run quality checks on the raw tables and the trusted and refined tables derived from them.

    Rows that are equivalent for every check are pre-aggregated, so amounts are parsed only once.
    """
    # Null for unparseable amounts, which puts them in their own group. The first predicate is cheaper.
    is_negative = (col("usd_cents") < 0) & (col("amount") < 0)
    grouped_df = materialize(
        parse_raw_lines(raw_df, rate)
        .groupBy(
            "ledger",
            "source_id",
            "source_name",
            col("item").isNotNull().alias("has_item"),
            text.is_line_item(col("item")).alias("is_trusted"),
            is_negative.alias("is_negative"),
        )
        .agg(
            count("*").alias("row_count"),
            sum_in_reais("usd_cents", rate).alias("amount"),
        )
    )
    trusted_df = grouped_df.filter("is_trusted")
    load_stats_df = compute_line_number_stats(raw_df)
    raw_checks = {
        "label_present": _count_failing_rows(col("source_id").isNotNull()),
        "item_present": _count_failing_rows(col("has_item")),
        "amount_readable": _count_failing_rows(col("amount").isNotNull()),
    }
    trusted_checks = {
        "id_digits": _count_failing_rows(col("source_id").rlike(r"^[0-9]+\z")),
        "name_present": _count_failing_rows(col("source_name") != ""),
        "amount_not_negative": when(col("is_negative"), col("row_count")),
    }
    reports = []
    for ledger in LEDGERS:
        in_ledger = ledger.owns_row()
        raw_name = f"raw_{ledger.name}"
        reports += [
            summarize_checks(raw_name, grouped_df.filter(in_ledger), raw_checks),
            summarize_checks(
                raw_name,
                load_stats_df.filter(in_ledger),
                {"no_repeats": col("repeated_rows")},
            ),
            summarize_checks(
                f"trusted_{ledger.name}", trusted_df.filter(in_ledger), trusted_checks
            ),
        ]

    has_null_total = col("total_spent").isNull() | col("total_collected").isNull()
    name_counts_df = (
        consolidate_lines(trusted_df)
        .groupBy("source_name")
        .agg(
            count("*").alias("row_count"),
            count_if(has_null_total).alias("lacking_totals"),
        )
    )
    refined_checks = {
        "name_unique": _count_failing_rows(col("row_count") == 1),
        "totals_present": col("lacking_totals"),
    }
    reports.append(summarize_checks("consolidated", name_counts_df, refined_checks))
    return reduce(DataFrame.union, reports)


def reconcile_row_counts(raw_df: DataFrame, rate: Decimal) -> DataFrame:
    """Sum row counts and amounts per ledger and ``fate`` (the drop reason, or ``consolidated``)."""
    drop_reason = (
        when(col("item").isNull(), "null_item")
        .when(text.is_total_line(col("item")), "total_line")
        .when(col("source_name").isNull(), "null_name")
    )
    name_totals_df = sum_lines(
        parse_raw_lines(raw_df, rate),
        rate,
        "ledger",
        "source_name",
        drop_reason.alias("dropped_as"),
    )
    ledgers_with_name = count("*").over(Window.partitionBy("source_name", "dropped_as"))
    join_status = when(ledgers_with_name == len(LEDGERS), "consolidated").otherwise(
        "one_sided"
    )
    return (
        name_totals_df.withColumn("fate", coalesce("dropped_as", join_status))
        .groupBy("ledger", "fate")
        .agg(
            F.sum("line_count").alias("row_count"),
            (F.sum("line_count") - F.sum("known_amounts")).alias("null_amounts"),
            sum_or_zero("amount").alias("amount"),
        )
    )
