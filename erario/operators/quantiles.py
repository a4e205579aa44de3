"""Exact quantiles for groups of any size, computed in two passes without a full sort.

The first pass builds a log-scale histogram per group to locate the bucket containing each
requested position. The second pass sorts only the values in those buckets.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, coalesce, col, floor, lit, log1p, signum, when

from erario.operators.cleaning import filter_without_pushdown
from erario.operators.groups import join_group_aggregates
from erario.operators.ordering import running_totals
from erario.sources.scratch import materialize

# Maps a value count to the requested 1-based position in ascending order.
Position = Callable[[Column], Column]


@dataclass(frozen=True)
class BucketedValues:
    """The non-null numbers in column ``value`` of ``rows``, grouped by ``keys`` and bucketed.

    ``resolution`` is the number of buckets per factor of e. A group of amounts has fewer than
    ``100 * resolution`` buckets, so use a high resolution for a few large groups and a low one for
    many small groups. It affects performance only, not the results.
    """

    rows: DataFrame
    keys: Sequence[str]
    value: str
    resolution: int

    def _banded(self) -> DataFrame:
        number = col(self.value).cast("double")
        bucket = floor(signum(number) * log1p(F.abs(number)) * self.resolution)
        bucketed_df = self.rows.select(
            *self.keys, self.value, coalesce(bucket, lit(0)).alias("_band")
        )
        return filter_without_pushdown(bucketed_df, col(self.value).isNotNull())

    def histogram(self, *aggregates: Column) -> DataFrame:
        """Compute ``band_count`` and any extra aggregates per group and bucket (first pass)."""
        by_bucket = self._banded().groupBy(*self.keys, "_band")
        return by_bucket.agg(F.count("*").alias("band_count"), *aggregates)

    def values_at(
        self, positions: Mapping[str, Position], histogram_df: DataFrame
    ) -> DataFrame:
        """Return each group's ``value_count`` and value at each named position (second pass)."""
        bucket_key = [*self.keys, "_band"]
        group_window = Window.partitionBy(*self.keys)
        count = col("band_count")
        cumulative_df = histogram_df.withColumns(
            {
                "value_count": F.sum(count).over(group_window),
                "_below": F.sum(count).over(group_window.orderBy("_band")) - count,
            }
        )
        positions_in_bucket = {
            name: position_fn(col("value_count")) - col("_below")
            for name, position_fn in positions.items()
        }
        target_buckets_df = cumulative_df.select(
            *bucket_key,
            "value_count",
            *[
                when(pos.between(1, count), pos).alias(name)
                for name, pos in positions_in_bucket.items()
            ],
        ).dropna(how="all", subset=list(positions))

        candidates_df = (
            join_group_aggregates(
                self._banded(), materialize(target_buckets_df), bucket_key
            )
            .groupBy(*target_buckets_df.columns, self.value)
            .count()
        )
        ranked_df = running_totals(
            candidates_df, [self.value], {"_through": col("count")}, bucket_key
        )
        return ranked_df.groupBy(*self.keys, "value_count").agg(
            *[
                F.min(when(col("_through") >= col(name), col(self.value))).alias(name)
                for name in positions
            ]
        )


def lower_median(count: Column) -> Column:
    """Return the position of the median, using the lower middle value for an even count."""
    return ceil(count / 2)


def nearest_rank(quantile: float) -> Position:
    """Return a function that computes the position nearest to ``quantile``, rounding half up."""
    return lambda count: floor((count - 1) * quantile + 0.5) + 1
