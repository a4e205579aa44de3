"""Test that key filters preserve all rows and have no false negatives, even when saturated."""

import pytest

from erario.operators.key_filters import FILTER_WORDS, KeyFilter
from tests.comparing import sort_rows, rows


@pytest.mark.parametrize(
    ("size", "most_suspects"), [(1, 1000), (64, 120), (FILTER_WORDS, 100)]
)
def test_key_filter_has_no_false_negatives(spark, size, most_suspects):
    df = spark.range(1000).selectExpr(
        "nullif(id, 0) AS id", "nullif(id % 3, 0) AS kind"
    )
    keys_df = df.filter("id IS NULL OR id < 100")
    key_filter = KeyFilter.of(keys_df, ["id", "kind"], size)
    candidate_rows, unmatched_rows = map(rows, key_filter.split(df))
    assert (
        set(rows(keys_df)) <= set(candidate_rows)
        and len(candidate_rows) <= most_suspects
    )
    assert sort_rows(candidate_rows + unmatched_rows) == rows(df)
    assert key_filter.words.count() <= size
