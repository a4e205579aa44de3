"""Tests for nested group sums and the dictionary encoding that reduces their shuffle size."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, spark_partition_id

from erario.models.anomalies import score_lines
from erario.operators.abbreviations import Abbreviations
from erario.operators.groups import with_nested_sums
from erario.plans.books import Books
from tests.building import make_df
from tests.comparing import assert_same_rows, rows


@pytest.mark.parametrize("crowd_rows", [0, 50, 5000])
def test_nested_sums_match_window_sums_and_split_skewed_groups(
    spark, many_partitions, crowd_rows
):
    df = spark.range(2000, numPartitions=8).selectExpr(
        "id",
        "if(id % 2 = 0, NULL, id % 61) AS unit",
        "if(id % 10 < 8, NULL, id % 7) AS source",
    )
    levels = [(["unit"], {"wide": col("id")}), (["source"], {"narrow": lit(1)})]
    summed_df = with_nested_sums(df, levels, crowd_rows)
    unit_sum = F.sum("id").over(Window.partitionBy("unit"))
    unit_source_count = count("*").over(Window.partitionBy("unit", "source"))
    assert rows(summed_df) == rows(df.select("*", unit_sum, unit_source_count))
    partition_assignments = rows(
        summed_df.select("unit", "source", spark_partition_id())
    )
    assert (
        len({row for row in partition_assignments if row[:2] == (None, None)}) > 1
    ) == (crowd_rows < 800)


def test_scores_are_independent_of_skew_threshold(spark, odd_dir):
    columns = ["ledger", "unit_id", "fiscal_month", "source_id", "item", "amount"]
    lines_df = Books(spark, odd_dir).current_lines().select(columns)
    assert_same_rows(
        rows(score_lines(lines_df, crowd_rows=3)), rows(score_lines(lines_df))
    )


@pytest.mark.parametrize("most", [0, 2, 100])
def test_dictionary_encoding_round_trips_without_collisions(spark, most):
    texts = [
        "OBRAS",
        "OBRAS",
        "AÇÃO",
        "AÇÃO",
        "0",
        "1",
        " 0",
        "",
        " ",
        None,
        "long " * 100,
    ]
    df = make_df(spark, list(enumerate(texts)), "id int, item string")
    encoder = Abbreviations.of(df, "item", most)
    encoded_df = encoder.shorten(df)
    assert len(set(rows(encoded_df.select("item")))) == len(set(texts))
    assert rows(encoder.spell_out(encoded_df)) == rows(df)
