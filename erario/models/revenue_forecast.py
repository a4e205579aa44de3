"""Forecast each funding source's monthly revenue.

A forecast is the source's level multiplied by a seasonality and growth index. The index is pooled
across all sources, because a single source has too little history to estimate seasonality. Both
level and index are based on medians, making them robust to outliers such as mistyped amounts.
"""

import logging
import math
from collections.abc import Mapping
from dataclasses import dataclass
from datetime import date
from statistics import fmean, median

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    avg,
    col,
    count,
    get,
    greatest,
    least,
    lit,
    posexplode,
    shiftright,
    sort_array,
    when,
)

from erario.functions.dates import month_index
from erario.functions.money import sum_or_zero
from erario.ledgers import REVENUES
from erario.plans.books import Books
from erario.sources.scratch import materialize
from erario.sources.warehouse import Table, Warehouse

log = logging.getLogger(__name__)

MONTHS_PER_YEAR = 12

# A source with no lines for this many months is inactive. This is also the minimum lookback
# window for a new source.
INACTIVITY_MONTHS = 3

FORECASTS = Table(
    "models",
    "revenue_forecasts",
    "Forecast and actual revenue per source name and month, beside the mean of the year before.",
    "source_name string, fiscal_month date, collected decimal(30,2), baseline double, "
    "forecast double",
)
FORECAST_ERRORS = Table(
    "models",
    "revenue_forecast_errors",
    "The summed absolute errors of the forecast and of its baseline.",
    "forecasts bigint, forecast_error double, baseline_error double",
)


@dataclass(frozen=True)
class SeasonalIndex:
    """Monthly growth rate and the seasonal effect of each calendar month, both on a log scale.

    Months are offsets from the first forecast month, so training months are negative.
    """

    growth: float
    season: Mapping[int, float]

    @classmethod
    def fit(cls, history: DataFrame) -> "SeasonalIndex":
        """Fit the index on sources with at least 12 months of positive ``revenue``."""
        source_window = (
            Window.partitionBy("source_name")
            .orderBy("offset")
            .rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
        )
        log_revenue = F.log("revenue")
        # Rounding reduces cardinality, which keeps the exact median's aggregation state small.
        monthly_medians = (
            history.filter(col("revenue") > 0)
            .withColumn(
                "relative",
                F.round(log_revenue - avg(log_revenue).over(source_window), 2),
            )
            .withColumn("months", count("*").over(source_window))
            .filter(col("months") >= MONTHS_PER_YEAR)
            .groupBy("offset")
            .agg(F.median("relative"))
        )
        median_by_month = dict(sorted(monthly_medians.collect()))
        yoy_changes = [
            value - median_by_month[month - MONTHS_PER_YEAR]
            for month, value in median_by_month.items()
            if month - MONTHS_PER_YEAR in median_by_month
        ]
        growth = median(yoy_changes) / MONTHS_PER_YEAR if yoy_changes else 0.0
        detrended: dict[int, list[float]] = {}
        for month, value in median_by_month.items():
            detrended.setdefault(month % MONTHS_PER_YEAR, []).append(
                value - growth * month
            )
        return cls(
            growth, {month: fmean(values) for month, values in detrended.items()}
        )

    def at(self, offset: int) -> float:
        """Return a month's multiplier. Unseen calendar months use the mean seasonal effect."""
        mean_effect = fmean(self.season.values()) if self.season else 0.0
        return math.exp(
            self.season.get(offset % MONTHS_PER_YEAR, mean_effect)
            + self.growth * offset
        )


def _deseasonalized_level(index: SeasonalIndex) -> Column:
    """Return the median of a source's ``last_year`` revenue, adjusted for seasonality and growth.

    The window starts when the source first appeared, but spans at least ``INACTIVITY_MONTHS``.
    Inactive sources have a level of zero.
    """
    adjusted = array(
        *[
            get("last_year", month + MONTHS_PER_YEAR) / index.at(month)
            for month in range(-MONTHS_PER_YEAR, 0)
        ]
    )
    lookback = least(
        greatest(-col("first_offset"), lit(INACTIVITY_MONTHS)), lit(MONTHS_PER_YEAR)
    )
    sorted_values = sort_array(F.slice(adjusted, -lookback, lookback))
    median_level = (
        get(sorted_values, shiftright(lookback - 1, 1))
        + get(sorted_values, shiftright(lookback, 1))
    ) / 2
    return when(col("last_offset") >= -INACTIVITY_MONTHS, median_level).otherwise(0.0)


def forecast_revenue(revenues: DataFrame, first_month: date, months: int) -> DataFrame:
    """Forecast ``months`` months starting at ``first_month`` for each source name with history.

    ``revenues`` must have ``source_name``, ``fiscal_month`` and ``amount``. Amounts from
    ``first_month`` onwards are held out of the forecast and reported as ``collected``.
    """
    offset = col("offset")
    start = lit(first_month.replace(day=1))
    monthly_revenue = materialize(
        revenues.filter(col("source_name").isNotNull())
        .withColumn("offset", month_index("fiscal_month") - month_index(start))
        .groupBy("source_name", "offset")
        .agg(sum_or_zero("amount").alias("revenue"))
    )
    index = SeasonalIndex.fit(monthly_revenue.filter(offset < 0))

    def pivot_revenue(offsets: range) -> list[Column]:
        return [sum_or_zero(when(offset == month, col("revenue"))) for month in offsets]

    factors = lit([index.at(month) for month in range(months)])
    last_year_sum = sum_or_zero(
        when(offset.between(-MONTHS_PER_YEAR, -1), col("revenue"))
    )
    return (
        monthly_revenue.groupBy("source_name")
        .agg(
            F.min(offset).alias("first_offset"),
            F.max(when(offset < 0, offset)).alias("last_offset"),
            array(*pivot_revenue(range(-MONTHS_PER_YEAR, 0)))
            .cast("array<double>")
            .alias("last_year"),
            array(*pivot_revenue(range(months))).alias("actual"),
            (last_year_sum.cast("double") / MONTHS_PER_YEAR).alias("baseline"),
        )
        .filter(col("first_offset") < 0)
        .withColumn("level", _deseasonalized_level(index))
        .select(
            "source_name",
            "baseline",
            "level",
            posexplode("actual").alias("offset", "collected"),
        )
        .select(
            "source_name",
            add_months(start, offset).alias("fiscal_month"),
            "collected",
            "baseline",
            (col("level") * get(factors, offset)).alias("forecast"),
        )
    )


def forecast_source_revenue(
    spark: SparkSession,
    data_dir: str,
    *,
    output_root: str | None = None,
    first_month: date = date(2023, 10, 1),
    months: int = 3,
) -> DataFrame:
    """Forecast monthly revenue per source name and backtest it against ledger actuals.

    The errors of the forecast and of the baseline (mean monthly revenue over the previous 12
    months) are logged and written alongside the forecasts.
    """
    warehouse = Warehouse(spark, output_root)
    revenues = Books(spark, data_dir).current_sums(
        "source_name", "fiscal_month", ledger=REVENUES
    )
    forecasts = warehouse.replace(
        FORECASTS, forecast_revenue(revenues, first_month, months)
    )
    errors = forecasts.agg(
        count("*").alias("forecasts"),
        F.sum(F.abs(col("forecast") - col("collected"))).alias("forecast_error"),
        F.sum(F.abs(col("baseline") - col("collected"))).alias("baseline_error"),
    )
    log.info(
        "revenue forecast: %s",
        warehouse.replace(FORECAST_ERRORS, errors).first().asDict(),
    )
    return forecasts
