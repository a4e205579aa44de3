"""Queries that answer the eight budget questions from the refined and trusted tables."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    coalesce,
    desc_nulls_last,
    inline,
    lit,
    struct,
)

from erario.functions.money import exact_mean, gross_margin, total
from erario.ledgers import EXPENSES, REVENUES
from erario.operators.consolidation import consolidate_lines
from erario.operators.ordering import number_summary, top_ranks
from erario.sources.scratch import materialize

TOP_COUNT = 5


@dataclass(frozen=True)
class Ranking:
    """The measure and sort direction used to rank sources for a question."""

    measure: str
    highest: bool


MOST_COLLECTED = Ranking("total_collected", highest=True)
MOST_SPENT = Ranking("total_spent", highest=True)
BEST_MARGIN = Ranking("gross_margin", highest=True)
LEAST_COLLECTED = Ranking("total_collected", highest=False)
LEAST_SPENT = Ranking("total_spent", highest=False)
WORST_MARGIN = Ranking("gross_margin", highest=False)

# Keyed by question number in the report pack.
RANKINGS = {
    1: MOST_COLLECTED,
    2: MOST_SPENT,
    3: BEST_MARGIN,
    4: LEAST_COLLECTED,
    5: LEAST_SPENT,
    6: WORST_MARGIN,
}
MEAN_QUESTIONS = {7: REVENUES, 8: EXPENSES}


def with_gross_margin(consolidated_df: DataFrame) -> DataFrame:
    """Add ``gross_margin`` to rows that have both totals."""
    return consolidated_df.withColumn("gross_margin", gross_margin())


def aggregate_measure_by_name(consolidated_df: DataFrame, measure: str) -> DataFrame:
    """Return one row per source name, with the measure's display value and its sum for ranking.

    The two differ only when a name has multiple expense ids. The maximum is then used as the
    display value, to keep the result deterministic.
    """
    return (
        with_gross_margin(consolidated_df)
        .groupBy("source_name")
        .agg(F.max(measure).alias(measure), total(measure).alias("ranked_sum"))
    )


def get_top_ranked_sources(
    consolidated_df: DataFrame, ranking: Ranking, n: int = TOP_COUNT
) -> DataFrame:
    """Return the source names in the top ``n`` ranks, including ties, ordered by rank."""
    name_totals_df = aggregate_measure_by_name(consolidated_df, ranking.measure)
    top_df = top_ranks(
        name_totals_df, "ranked_sum", n, "source_rank", highest=ranking.highest
    )
    return top_df.orderBy("source_rank", "source_name")


def rank_mean_line_amounts(sums_df: DataFrame) -> DataFrame:
    """Rank each ledger's source names by mean line ``amount``, descending, in column ``place``.

    ``sums_df`` holds partial sums of lines, each with its non-null count in ``known_amounts``.
    """
    means_df = sums_df.groupBy("ledger", "source_name").agg(
        exact_mean(total("amount"), F.sum("known_amounts")).alias("amount")
    )
    order_by = [desc_nulls_last("amount"), asc_nulls_last("source_name")]
    return number_summary(means_df, order_by, "place", within=["ledger"])


def answer_all_questions(
    sums_df: DataFrame, consolidated_df: DataFrame | None = None
) -> DataFrame:
    """Answer all eight questions from one snapshot of both ledgers' sums per source id and name.

    The result has the columns ``question``, ``source_name``, ``amount`` and ``place``. If
    ``consolidated_df`` is provided, rankings are computed from it and ``sums_df`` needs no ids.
    """
    if consolidated_df is None:
        sums_df = materialize(sums_df)
        consolidated_df = consolidate_lines(sums_df)
    question = coalesce(
        *[ledger.only(lit(number)) for number, ledger in MEAN_QUESTIONS.items()]
    )
    output_cols = ["question", "source_name", "amount", "place"]
    means_df = (
        rank_mean_line_amounts(sums_df)
        .withColumn("question", question)
        .select(*output_cols)
    )
    return _compute_all_rankings(consolidated_df).select(*output_cols).union(means_df)


def _compute_all_rankings(consolidated_df: DataFrame) -> DataFrame:
    """Compute all six rankings at once, negating the measure for ascending rankings."""
    score_structs = [
        struct(
            lit(question).alias("question"),
            total(ranking.measure).alias("amount"),
            (
                total(ranking.measure) if ranking.highest else -total(ranking.measure)
            ).alias("merit"),
        )
        for question, ranking in RANKINGS.items()
    ]
    scores_df = (
        with_gross_margin(consolidated_df)
        .groupBy("source_name")
        .agg(array(*score_structs).alias("entries"))
        .select("source_name", inline("entries"))
    )
    return top_ranks(scores_df, "merit", TOP_COUNT, "place", within=["question"])
