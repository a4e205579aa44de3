"""Compute an anomaly score for each ledger line, given its unit, source, item and month.

The score is the sum of three surprisals (negative log-probabilities):

* size: how far the log amount deviates from its expected value for the item, unit, source and season;
* pairing: how rare the unit-source and item-source combinations are;
* sign: how rare a negative, zero or unparseable amount is for the item.

Estimates for small groups are smoothed towards their parent group. Expected values are
leave-one-out, so an outlier cannot mask itself.
"""

from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count,
    exp,
    get,
    greatest,
    lit,
    log,
    rint,
    sqrt,
    try_divide,
    when,
    zeroifnull,
)

from erario.functions.money import FIXED_RATE
from erario.ledgers import LINE_KEY, LOAD_KEY
from erario.operators.abbreviations import Abbreviations
from erario.operators.cleaning import convert_currency
from erario.operators.groups import SKEW_THRESHOLD_ROWS, with_nested_sums
from erario.operators.repeats import deduplicate_lines
from erario.plans.books import Books
from erario.sources.scratch import materialize

# Smoothing weight of the prior (the parent group's estimate), as a pseudo-count of lines.
PRIOR_LINES = 3

# Floor on the standard deviation of log amounts, so that small differences are not anomalous
# even where amounts never vary.
MIN_SPREAD = 0.1

# Prior probability of each sign category, assumed for an item with no history.
SIGN_PRIORS = {"positive": 0.97, "negative": 0.01, "zero": 0.01, "unreadable": 0.01}
REASONS = ("size", "pairing", "sign")


def _smoothed_mean(
    group_sum: Column, group_count: Column, prior: Column | float
) -> Column:
    """Return the group mean shrunk towards ``prior``. Smaller groups are shrunk more."""
    return (zeroifnull(group_sum) + PRIOR_LINES * prior) / (group_count + PRIOR_LINES)


def _round_two_places(value: Column) -> Column:
    return rint(value * 100) / 100


def _sign_index() -> Column:
    """Return the index of the amount's sign category in ``SIGN_PRIORS``."""
    amount = col("amount")
    return when(amount > 0, 0).when(amount < 0, 1).when(amount == 0, 2).otherwise(3)


def _log_amount() -> Column:
    return log(F.abs("amount"))


def _seasonal_baseline(lines: DataFrame) -> Column:
    """Return the smoothed mean log amount for each line's ledger and calendar month."""
    month = zeroifnull(F.month("fiscal_month"))
    window = Window.partitionBy("ledger")
    ledger_mean = zeroifnull(
        try_divide(F.sum("log_sum").over(window), F.sum("sized").over(window))
    )
    # Safe to collect: at most 13 rows per ledger, one per calendar month plus one for null months.
    monthly_means = (
        lines.groupBy("ledger", month.alias("month"))
        .agg(F.sum(_log_amount()).alias("log_sum"), count(_log_amount()).alias("sized"))
        .select(
            "ledger", "month", _smoothed_mean(col("log_sum"), col("sized"), ledger_mean)
        )
    )
    means_by_ledger = {}
    for ledger, month_number, mean in monthly_means.collect():
        means_by_ledger.setdefault(ledger, [0.0] * 13)[month_number] = mean
    baselines = [
        when(col("ledger") == ledger, get(lit(means), month))
        for ledger, means in means_by_ledger.items()
    ]
    return coalesce(*baselines, lit(0.0))


def _nonzero_amount_flag() -> Column:
    return when(col("amount") != 0, 1).otherwise(0)


def _peer_count() -> Column:
    """Count the other lines with a nonzero amount in the same (unit, source, item) cell."""
    return col("cell_sized") - _nonzero_amount_flag()


def _size_sums(group: str, size: Column) -> dict[str, Column]:
    return {
        f"{group}_sized": _nonzero_amount_flag(),
        f"{group}_size_sum": coalesce(size, lit(0.0)),
    }


def _learn(
    lines: DataFrame, size: Column, crowd_rows: int
) -> tuple[DataFrame, DataFrame]:
    """Return the lines with their group counts and size sums, and each ledger's ``spread``: the
    pooled within-cell standard deviation of ``size``.

    A cell is the finest grouping: one unit, source and item. There are nearly as many cells as
    lines, so cell sums are computed within each partition rather than aggregated into a separate
    table and joined back.
    """
    one, cell_count = lit(1), col("cell_sized")
    unit_levels = [
        (["unit_id", "ledger"], {"unit_lines": one, **_size_sums("unit", size)}),
        (["source_id"], {"unit_source_lines": one}),
        (["item"], _size_sums("cell", size)),
    ]
    with_sums = with_nested_sums(lines, unit_levels, crowd_rows)
    # Many lines have no peers. Their cell sum equals their own size, so store null to save space.
    sparse_cell_sum = when(_peer_count() > 0, col("cell_size_sum"))
    with_unit_stats = materialize(
        with_sums.withColumn("cell_size_sum", sparse_cell_sum)
    )

    residual = size - try_divide("cell_size_sum", cell_count)
    degrees_of_freedom = when(
        _nonzero_amount_flag() == 1, (cell_count - 1) / cell_count
    )
    variance = try_divide(F.sum(residual * residual), F.sum(degrees_of_freedom))
    stddev = greatest(coalesce(sqrt(variance), lit(1.0)), lit(MIN_SPREAD))
    ledger_stats = materialize(
        with_unit_stats.groupBy("ledger").agg(stddev.alias("spread"))
    )

    sign_flags = {
        f"item_{sign}": (_sign_index() == index).cast("int")
        for index, sign in enumerate(SIGN_PRIORS)
    }
    item_levels = [
        (
            ["item", "ledger"],
            {"item_lines": one, **_size_sums("item", size), **sign_flags},
        ),
        (["source_id"], {"item_source_lines": one}),
    ]
    return with_nested_sums(with_unit_stats, item_levels, crowd_rows), ledger_stats


def score_lines(lines: DataFrame, crowd_rows: int = SKEW_THRESHOLD_ROWS) -> DataFrame:
    """Add ``expected_amount``, the three surprisal columns, ``anomaly_score`` and ``main_reason``.

    ``lines`` must have ``ledger``, ``unit_id``, ``fiscal_month``, ``source_id``, ``item`` and
    ``amount``. Skewed groups of more than ``crowd_rows`` lines are split across tasks, which does
    not affect the scores.
    """
    materialized = materialize(lines)
    baseline = _seasonal_baseline(materialized)
    deseasonalized_size = _log_amount() - baseline
    with_stats, ledger_stats = _learn(materialized, deseasonalized_size, crowd_rows)
    size = col("size")
    cell_count = col("cell_sized")
    peer_count = _peer_count()
    cell_sum = coalesce("cell_size_sum", size, lit(0.0))

    def mean_excluding_cell(group: str) -> Column:
        return _smoothed_mean(
            col(f"{group}_size_sum") - cell_sum, col(f"{group}_sized") - cell_count, 0.0
        )

    def source_surprisal(group: str) -> Column:
        return -log((col(f"{group}_source_lines") - 0.5) / col(f"{group}_lines"))

    prior_size = mean_excluding_cell("item") + mean_excluding_cell("unit")
    expected_size = _smoothed_mean(cell_sum - zeroifnull(size), peer_count, prior_size)
    # Widen the standard deviation for lines with few peers, whose expected size is less certain.
    z_score = (size - expected_size) / (col("spread") * sqrt(1 + 1 / (peer_count + 1)))
    same_sign_count = get(array(*[f"item_{sign}" for sign in SIGN_PRIORS]), "sign") - 1
    sign_prior = get(lit(list(SIGN_PRIORS.values())), "sign")
    sign_probability = _smoothed_mean(
        same_sign_count, col("item_lines") - 1, sign_prior
    )

    surprisals = {reason: col(f"{reason}_surprise") for reason in REASONS}
    max_surprisal = greatest(*surprisals.values())
    main_reason = coalesce(
        *[when(value == max_surprisal, name) for name, value in surprisals.items()]
    )
    return (
        with_stats.withColumns({"size": deseasonalized_size, "sign": _sign_index()})
        .join(broadcast(ledger_stats), "ledger")
        .select(
            *lines.columns,
            _round_two_places(exp(expected_size + baseline)).alias("expected_amount"),
            _round_two_places(zeroifnull(z_score * z_score / 2)).alias("size_surprise"),
            _round_two_places(
                (source_surprisal("item") + source_surprisal("unit")) / 2
            ).alias("pairing_surprise"),
            _round_two_places(-log(sign_probability)).alias("sign_surprise"),
        )
        .withColumn("anomaly_score", _round_two_places(sum(surprisals.values())))
        .withColumn("main_reason", main_reason)
    )


def score_line_anomalies(
    spark: SparkSession, data_dir: str, *, rate: Decimal = FIXED_RATE
) -> DataFrame:
    """Score every cleaned line of both ledgers for audit. Higher scores are more anomalous.

    Lines are deduplicated first. Those whose load is missing from the load log are scored with a
    null unit and month.
    """
    views = Books(spark, data_dir, rate)
    columns = [*LINE_KEY, "source_id", "item"]
    abbreviations = Abbreviations.of(views.lines(), "item")
    lines = abbreviations.shorten(
        deduplicate_lines(views.lines().select(*columns, "usd_cents"))
    )
    loads = views.loads().select(*LOAD_KEY, "unit_id", "fiscal_month")
    enriched = convert_currency(
        lines.join(loads.hint("shuffle_hash"), LOAD_KEY, "left"), rate
    )
    scored = score_lines(enriched.select(*columns, "amount", "unit_id", "fiscal_month"))
    return abbreviations.spell_out(scored)
