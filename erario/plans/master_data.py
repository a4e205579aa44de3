"""Master data jobs for sources and items: key conflicts, fuzzy matching and entity resolution."""

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from erario.functions.money import FIXED_RATE
from erario.ledgers import EXPENSES
from erario.operators import identities
from erario.plans.books import Books


def source_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List source ids with multiple names and names with multiple ids.

    An id with multiple names splits a source's totals. A name with multiple ids duplicates its
    revenue in the refined table if two of the ids have expenses; ``repeats_revenue`` flags those.
    """
    return identities.find_key_conflicts(Books(spark, data_dir).lines())


def suggest_source_matches(
    spark: SparkSession, data_dir: str, *, max_distance: int = 3
) -> DataFrame:
    """Suggest the closest name in the other ledger for each name consolidation drops as unmatched.

    Names are compared by the edit distance between their uppercase forms. A name with no match
    within ``max_distance`` is listed without a suggestion.
    """
    return identities.suggest_matches(Books(spark, data_dir).lines(), max_distance)


def link_source_identities(
    spark: SparkSession, data_dir: str, *, rate: Decimal = FIXED_RATE
) -> DataFrame:
    """Resolve source identities across name and id changes, and total both ledgers for each."""
    return identities.resolve_source_identities(
        Books(spark, data_dir, rate).sums("source_id", "source_name")
    )


def group_item_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster spelling variants of expense items and map each to its canonical spelling."""
    return identities.cluster_spelling_variants(Books(spark, data_dir).lines(EXPENSES))
