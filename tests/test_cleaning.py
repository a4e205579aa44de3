"""Test the cleaning rules that transform raw lines into trusted lines."""

from datetime import datetime

from pyspark.sql.functions import col

from erario.functions.text import repair_mojibake
from erario.operators import cleaning
from tests.building import make_df, parse_utc_timestamp
from tests.comparing import collect_ordered_rows, rows


def test_splits_source_label_on_first_separator(spark):
    cases = [
        ("002 - A - B", "002", "A - B"),
        ("solo", "solo", None),
        ("003 - ", "003", ""),
        (" - ÁGUA ", "", "ÁGUA "),
        ("çã😀 - - x", "çã😀", "- x"),
        (None, None, None),
    ]
    labels_df = make_df(spark, [case[:1] for case in cases], "source_label string")
    assert collect_ordered_rows(cleaning.split_source_label(labels_df)) == cases


def test_total_filter_is_case_sensitive_and_drops_null_items(spark):
    items_df = make_df(
        spark,
        [("SUBTOTAL",), ("Total",), (None,), ("",), ("PERDA TOTAL",)],
        "item string",
    )
    assert rows(cleaning.drop_total_lines(items_df)) == [("",), ("Total",)]


def test_load_timestamp_is_identical_for_all_rows(spark):
    df = spark.range(1000, numPartitions=8)
    assert cleaning.with_load_timestamp(df).select("loaded_at").distinct().count() == 1
    timestamps_df = (
        cleaning.with_load_timestamp(df, datetime(2024, 4, 1))
        .select("loaded_at")
        .distinct()
    )
    assert rows(timestamps_df) == [(parse_utc_timestamp("2024-04-01"),)]


def test_filter_without_pushdown_matches_standard_filter(spark):
    numbers_df = make_df(spark, [(1,), (1,), (0,), (None,)], "n int")
    assert rows(cleaning.filter_without_pushdown(numbers_df, col("n") > 0)) == [
        (1,),
        (1,),
    ]


def test_repairs_only_utf8_mojibake(spark):
    # The mojibake is intentional test data.
    cases = [
        ("AÃ\x87Ã\x83O", "AÇÃO"),
        ("AÇÃO", None),
        ("plain", None),
        ("Ã©€", None),
        ("Ã\x83Â©", "Ã©"),
    ]
    texts_df = make_df(spark, [case[:1] for case in cases], "text string")
    assert (
        collect_ordered_rows(
            texts_df.withColumn("original", repair_mojibake(col("text")))
        )
        == cases
    )
