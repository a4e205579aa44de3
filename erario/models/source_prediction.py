"""Predict the funding source of expense lines whose label is missing or malformed.

The model predicts the most frequent source for the line's item, unless the line's unit clearly
uses another source more often for that item. For unseen items, it falls back to the unit's most
frequent source, and then to the most frequent source overall.
"""

import logging
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    lit,
    struct,
    when,
    zeroifnull,
)

from erario.functions.dates import day_start
from erario.ledgers import EXPENSES, LINE_KEY
from erario.operators.groups import join_group_aggregates
from erario.operators.repeats import deduplicate_lines
from erario.plans.books import Books
from erario.sources.scratch import materialize, materialize_all
from erario.sources.warehouse import Table, Warehouse

log = logging.getLogger(__name__)

# Weight of the prior pooled across all units, as a pseudo-count of the unit's own lines.
PRIOR_LINES = 4

PREDICTIONS = Table(
    "models",
    "source_predictions",
    "The predicted source id of each expense line that was not trained on.",
    "load_id bigint, line_no int, actual_id string, predicted_id string, baseline_id string",
)
PREDICTION_ACCURACY = Table(
    "models",
    "source_prediction_accuracy",
    "Accuracy on held-out labelled lines, beside that of answering each item's commonest source.",
    "held_out_lines bigint, accuracy double, baseline_accuracy double",
)


def _most_frequent_source(line_count: Column) -> Column:
    """Aggregate to the source with the highest line count, breaking ties by smallest id."""
    return F.min(struct(-line_count, "actual_id"))["actual_id"]


def _sum_line_counts(counts: DataFrame, *group_columns: str) -> DataFrame:
    return counts.groupBy(*group_columns, "actual_id").agg(
        F.sum("lines").alias("lines")
    )


@dataclass(frozen=True)
class SourceModel:
    """The most frequent source per item, per unit and overall, with overrides per (unit, item)."""

    by_unit_and_item: DataFrame
    by_item: DataFrame
    by_unit: DataFrame
    overall: str | None

    @classmethod
    def fit(cls, training: DataFrame) -> "SourceModel":
        """Fit the model on lines with ``item``, ``actual_id`` and a nullable ``unit_id``."""
        line_count = col("lines")
        counts = materialize(
            training.groupBy("unit_id", "item", "actual_id").agg(
                count("*").alias("lines")
            )
        )
        item_counts, unit_counts = materialize_all(
            _sum_line_counts(counts, "item"), _sum_line_counts(counts, "unit_id")
        )
        by_item, by_unit = materialize_all(
            item_counts.groupBy("item").agg(
                _most_frequent_source(line_count).alias("item_source"),
                F.max(line_count).alias("item_source_lines"),
                F.sum(line_count).alias("item_lines"),
            ),
            unit_counts.groupBy("unit_id").agg(
                _most_frequent_source(line_count).alias("unit_source")
            ),
        )
        # The item's most frequent source gets a pseudo-count proportional to its overall share.
        pseudo_count = PRIOR_LINES * col("item_source_lines") / col("item_lines")
        is_top_source = col("actual_id") == col("item_source")
        top_source_count = zeroifnull(F.max(when(is_top_source, line_count)))
        margin = (
            F.max(when(~is_top_source, line_count - pseudo_count)) - top_source_count
        )
        overrides = (
            join_group_aggregates(counts, by_item, ["item"])
            .filter(is_top_source | (line_count > pseudo_count))
            .groupBy("unit_id", "item")
            .agg(
                _most_frequent_source(line_count).alias("own_source"),
                margin.alias("lead"),
            )
            .filter(col("lead") > 0)
            .drop("lead")
        )
        overall = (
            _sum_line_counts(unit_counts)
            .agg(_most_frequent_source(line_count))
            .first()[0]
        )
        return cls(
            materialize(overrides),
            by_item.select("item", "item_source"),
            by_unit,
            overall,
        )

    def predict(self, lines: DataFrame) -> DataFrame:
        """Add ``predicted_id`` and ``baseline_id`` (the most frequent source for the item)."""
        overall = lit(self.overall).cast("string")
        predicted = coalesce("own_source", "item_source", "unit_source", overall)
        return (
            lines.join(self.by_unit_and_item, ["unit_id", "item"], "left")
            .join(self.by_item, "item", "left")
            .join(self.by_unit, "unit_id", "left")
            .select(
                *lines.columns,
                predicted.alias("predicted_id"),
                coalesce("item_source", overall).alias("baseline_id"),
            )
        )


def predict_missing_sources(
    spark: SparkSession,
    data_dir: str,
    *,
    output_root: str | None = None,
    train_until: date = date(2023, 7, 1),
) -> DataFrame:
    """Train the model and predict the funding source of each expense line outside the training set.

    The training set is the labelled lines loaded before ``train_until``. Later labelled lines are
    held out, and the holdout accuracy is logged and written alongside the predictions.
    """
    views = Books(spark, data_dir)
    warehouse = Warehouse(spark, output_root)
    is_labelled = col("source_name").isNotNull()
    is_training = is_labelled & (col("loaded_at") < day_start(train_until))

    def select_lines(condition: Column) -> DataFrame:
        actual_id = when(is_labelled, col("source_id")).alias("actual_id")
        lines = (
            views.lines(EXPENSES).filter(condition).select(*LINE_KEY, "item", actual_id)
        )
        load_units = views.loads(EXPENSES).select("load_id", "unit_id")
        return deduplicate_lines(lines).join(load_units, "load_id", "left")

    model = SourceModel.fit(select_lines(is_training))
    predictions = warehouse.replace(
        PREDICTIONS, model.predict(select_lines(~is_training))
    )
    accuracy = predictions.agg(
        count("actual_id").alias("held_out_lines"),
        avg((col("predicted_id") == col("actual_id")).cast("int")).alias("accuracy"),
        avg((col("baseline_id") == col("actual_id")).cast("int")).alias(
            "baseline_accuracy"
        ),
    )
    report = warehouse.replace(PREDICTION_ACCURACY, accuracy)
    log.info("source prediction: %s", report.first().asDict())
    return predictions.drop("baseline_id")
