"""Select lines and units for audit review."""

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from erario.functions.money import FIXED_RATE
from erario.ledgers import EXPENSES
from erario.operators.auditing import (
    first_digit_test,
    monetary_unit_sample,
    outliers_by_item,
)
from erario.plans.books import Books

# Chi-square critical value for 8 degrees of freedom at a significance level of 0.001.
CHI_SQUARE_LIMIT = 26.12
# Standard conformity threshold for the mean absolute deviation of first-digit proportions.
DEVIATION_LIMIT = 0.015


def amount_outliers(
    spark: SparkSession,
    data_dir: str,
    *,
    min_peers: int = 30,
    factor: Decimal = Decimal(20),
    rate: Decimal = FIXED_RATE,
) -> DataFrame:
    """Flag expense lines far above their item's median, e.g. from a misplaced decimal separator.

    Items with fewer than ``min_peers`` payments are skipped.
    """
    return outliers_by_item(
        Books(spark, data_dir).lines(EXPENSES), rate, min_peers, factor
    )


def sample_lines_for_audit(
    spark: SparkSession, data_dir: str, *, size: int = 1000, rate: Decimal = FIXED_RATE
) -> DataFrame:
    """Draw a deterministic sample of expense lines, with probability proportional to amount.

    Any line that accounts for at least ``1 / size`` of total spending is always selected.
    """
    return monetary_unit_sample(Books(spark, data_dir).lines(EXPENSES), rate, size)


def first_digit_screening(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test each unit's current dollar amounts against Benford's law, per ledger.

    Fabricated, split or capped amounts distort the first-digit distribution. A unit is flagged as
    ``suspect`` if its deviation is both statistically significant and material.
    """
    digit_stats = first_digit_test(
        Books(spark, data_dir).current_lines(), ["unit_id", "ledger"], "usd_cents"
    )
    suspect = (col("chi_square") > CHI_SQUARE_LIMIT) & (
        col("mean_deviation") > DEVIATION_LIMIT
    )
    return digit_stats.withColumn("suspect", suspect)
