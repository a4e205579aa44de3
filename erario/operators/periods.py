"""Monthly and yearly time series. Lines are aggregated by period first to keep windows small."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    count,
    explode,
    expr,
    lag,
    lead,
    lit,
    sequence,
    struct,
    trunc,
    try_divide,
    when,
    year,
)

from erario.functions.dates import month_index
from erario.functions.money import TOTAL, difference, zero_if_null, total, sum_or_zero
from erario.ledgers import EXPENSES, LEDGERS, REVENUES
from erario.sources.scratch import materialize


def find_coverage_gaps(units_df: DataFrame, loads_df: DataFrame) -> DataFrame:
    """Find the month ranges with no load per unit and ledger, within the date range of all loads."""
    month = trunc("fiscal_month", "month")
    min_month, max_month = (
        lit(day).cast("date")
        for day in loads_df.agg(F.min(month), F.max(month)).first()
    )
    loaded_months_df = loads_df.select(
        "unit_id", "ledger", month.alias("month")
    ).distinct()
    # A sentinel load one month past the date range closes each unit's trailing gap.
    sentinel_df = units_df.select(
        "unit_id",
        explode(lit([ledger.name for ledger in LEDGERS])).alias("ledger"),
        add_months(max_month, 1).alias("month"),
    )
    previous_month = lag("month").over(
        Window.partitionBy("unit_id", "ledger").orderBy("month")
    )
    return (
        loaded_months_df.join(units_df.select("unit_id"), "unit_id")
        .unionByName(sentinel_df)
        .select(
            "unit_id",
            "ledger",
            coalesce(add_months(previous_month, 1), min_month).alias("first_month"),
            add_months("month", -1).alias("last_month"),
        )
        .withColumn(
            "month_count", month_index("last_month") - month_index("first_month") + 1
        )
        .filter(col("month_count") > 0)
    )


def monthly_balance(lines_df: DataFrame) -> DataFrame:
    """Compute monthly and year-to-date margins per source name, zero-filling gaps between months."""
    monthly_df = (
        lines_df.filter(col("source_name").isNotNull())
        .groupBy("source_name", trunc("fiscal_month", "month").alias("booked_month"))
        .agg(
            *[total(ledger.only("amount")).alias(ledger.measure) for ledger in LEDGERS]
        )
    )
    next_booked = lead("booked_month").over(
        Window.partitionBy("source_name").orderBy("booked_month")
    )
    month_range = sequence("booked_month", "quiet_until", expr("INTERVAL 1 MONTH"))
    is_booked = col("fiscal_month") == col("booked_month")
    ytd_window = Window.partitionBy("source_name", year("fiscal_month")).orderBy(
        "fiscal_month"
    )
    return (
        monthly_df.withColumn(
            "quiet_until", coalesce(add_months(next_booked, -1), "booked_month")
        )
        .withColumn("fiscal_month", explode(month_range))
        .select(
            "source_name",
            "fiscal_month",
            zero_if_null(when(is_booked, col("spent"))).alias("spent"),
            zero_if_null(when(is_booked, col("collected"))).alias("collected"),
        )
        .withColumn("gross_margin", difference("collected", "spent"))
        .withColumn("ytd_margin", F.sum("gross_margin").over(ytd_window).cast(TOTAL))
    )


def year_over_year(lines_df: DataFrame) -> DataFrame:
    """Compute year-over-year growth per ledger and source name, from the data's second year on."""
    key_cols = ["ledger", "source_name", "fiscal_year"]
    yearly_df = materialize(
        lines_df.filter(col("source_name").isNotNull())
        .groupBy(*key_cols)
        .agg(sum_or_zero("amount").alias("amount"))
    )
    min_year, max_year = yearly_df.agg(
        F.min("fiscal_year"), F.max("fiscal_year")
    ).first()
    previous_year_df = yearly_df.withColumn(
        "fiscal_year", col("fiscal_year") + 1
    ).withColumnRenamed("amount", "previous_amount")
    amount = zero_if_null("amount")
    previous = zero_if_null("previous_amount")
    status = (
        when(col("previous_amount").isNull(), "new")
        .when(col("amount").isNull(), "ended")
        .otherwise("continued")
    )
    growth = try_divide(
        (amount - previous).cast("double"), F.abs(previous).cast("double")
    )
    return (
        yearly_df.join(previous_year_df, key_cols, "full")
        .filter(
            (col("fiscal_year") > lit(min_year)) & (col("fiscal_year") <= lit(max_year))
        )
        .select(
            *key_cols,
            amount.alias("amount"),
            previous.alias("previous_amount"),
            status.alias("status"),
            growth.alias("growth"),
        )
    )


def find_deficit_streaks(lines_df: DataFrame, min_months: int) -> DataFrame:
    """Find each unit's streaks of at least ``min_months`` months with expenses above revenue.

    A month with no lines in one of the ledgers has an unknown balance and ends the streak.
    """
    spent, collected = (
        total(ledger.only(zero_if_null("amount"))) for ledger in (EXPENSES, REVENUES)
    )
    deficits_df = (
        lines_df.groupBy("unit_id", trunc("fiscal_month", "month").alias("month"))
        .agg((spent - collected).alias("deficit"))
        .filter(col("deficit") > 0)
    )
    # Gaps and islands: the month index minus the row number is constant within a streak.
    row_number = F.row_number().over(Window.partitionBy("unit_id").orderBy("month"))
    return (
        deficits_df.withColumn("run", month_index("month") - row_number)
        .groupBy("unit_id", "run")
        .agg(
            F.min("month").alias("first_month"),
            F.max("month").alias("last_month"),
            count("*").cast("int").alias("month_count"),
            total("deficit").alias("deficit"),
        )
        .filter(col("month_count") >= min_months)
        .drop("run")
    )


def name_versions(lines_df: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each source id's most frequent name per fiscal month."""
    most_frequent_name = F.min(struct(-col("line_count"), "source_name"))["source_name"]
    monthly_names_df = (
        lines_df.filter(col("source_name").isNotNull())
        .groupBy("source_id", "fiscal_month", "source_name")
        .agg(count("*").alias("line_count"))
        .groupBy("source_id", "fiscal_month")
        .agg(most_frequent_name.alias("source_name"))
    )
    source_window = Window.partitionBy("source_id").orderBy("fiscal_month")
    return (
        monthly_names_df.withColumn(
            "name_before", lag("source_name").over(source_window)
        )
        .filter(~col("source_name").eqNullSafe(col("name_before")))
        .select(
            "source_id",
            F.row_number().over(source_window).alias("version_no"),
            "source_name",
            col("fiscal_month").alias("valid_from"),
            lead("fiscal_month").over(source_window).alias("valid_to"),
        )
    )
