"""Test Poisson replication: copy count distribution, source proportions and output order."""

import math
from collections import Counter
from itertools import count

import pytest
from pyspark.sql.functions import create_map, lit, spark_partition_id, xxhash64

from erario.llm import queries
from erario.llm.mixing import mix_sources
from erario.llm.tables import SCHEMAS
from tests.llm.corpora import CLASHING_COLUMNS, EDGE_CASE_TEXTS, make_documents, prose


def make_corpus(spark, **sizes):
    sources = [source for source, size in sizes.items() for _ in range(size)]
    rows = [
        (i, f"text {i}", "en", source, len(source)) for i, source in enumerate(sources)
    ]
    return spark.createDataFrame(rows, SCHEMAS["documents"])


def collect_repeat_rates(mixed):
    return dict(mixed.select("source", "repeat_rate").distinct().collect())


def poisson_quantile(rate, probability):
    cdf = 0.0
    for k in count():
        cdf += math.exp(k * math.log(rate) - rate - math.lgamma(k + 1))
        if cdf > probability:
            return k


def test_copy_count_is_poisson_quantile_of_row_hash(spark):
    docs = make_corpus(spark, web=3000, books=300, laws=2, spam=698)
    mixed = mix_sources(docs, {"web": 1, "books": 1, "laws": 2, "absent": 9}, seed=7)
    rates = {"web": 1 / 3, "books": 10 / 3, "laws": 1000}
    assert collect_repeat_rates(mixed) == pytest.approx(rates)

    hashed_rows = docs.select(
        "doc_id", "source", xxhash64(lit(7), "doc_id", "text")
    ).collect()
    expected = [
        (doc_id, copy)
        for doc_id, source, row_hash in hashed_rows
        if source in rates
        for copy in range(poisson_quantile(rates[source], row_hash % 2**64 / 2**64))
    ]
    assert sorted(map(tuple, mixed.select("doc_id", "copy").collect())) == expected


def test_source_proportions_hold_throughout_output(spark):
    mixed = mix_sources(make_corpus(spark, web=9000, books=1000), epochs=2).collect()
    assert len(mixed) == pytest.approx(20_000, rel=0.03)
    assert [row.shuffle_key for row in mixed] == sorted(
        row.shuffle_key for row in mixed
    )
    for chunk in (mixed[:4000], mixed[-4000:]):
        assert Counter(row.source for row in chunk)["books"] == pytest.approx(
            1000, rel=0.1
        )


def test_output_order_depends_only_on_seed(spark, configured):
    docs = make_corpus(spark, web=300, books=40)
    baseline = mix_sources(docs).collect()
    configured({"spark.sql.shuffle.partitions": "3"})
    assert mix_sources(docs.repartition(5)).collect() == baseline
    assert mix_sources(docs, seed=1).collect() != baseline


def test_proportions_can_be_measured_in_characters(spark):
    mixed = mix_sources(
        make_corpus(spark, ab=100, abcdef=100),
        {"ab": 1, "abcdef": 1},
        size_column="n_chars",
    )
    assert collect_repeat_rates(mixed) == pytest.approx({"ab": 2, "abcdef": 2 / 3})


def test_samples_null_and_duplicate_rows(spark):
    rows = make_documents([*EDGE_CASE_TEXTS, prose(1, 30_000)])
    rows += [(None, "nameless", None, None, None), rows[3]]
    mixed = mix_sources(
        spark.createDataFrame(rows, SCHEMAS["documents"]), epochs=30
    ).collect()
    assert {row[:5] for row in mixed} == set(rows)
    assert Counter(row[:5] for row in mixed if row.copy == 0) == Counter(rows)
    assert len({row.shuffle_key for row in mixed}) == len(mixed)


@pytest.mark.parametrize("doc_id", [7, None])
def test_many_duplicates_are_sampled_independently_without_partition_skew(
    spark, doc_id
):
    duplicates = [(doc_id, "again", "en", "web", 5)] * 4000
    docs = make_corpus(spark, web=8000).union(
        spark.createDataFrame(duplicates, SCHEMAS["documents"])
    )
    mixed = mix_sources(docs).withColumn("task", spark_partition_id()).collect()

    copy_counts = Counter(row.copy for row in mixed if row.text == "again")
    tail_probs = [1 - 1 / math.e, 1 - 2 / math.e, 1 - 2.5 / math.e]
    assert [copy_counts[copy] / 4000 for copy in range(3)] == pytest.approx(
        tail_probs, abs=0.03
    )
    partition_sizes = Counter(row.task for row in mixed).values()
    assert len(partition_sizes) == 8 and max(partition_sizes) < 1.2 * min(
        partition_sizes
    )
    assert [row[:-1] for row in mixed] == mix_sources(docs.repartition(3)).collect()


def test_duplicate_rows_preserve_extra_columns(spark):
    extra_columns = dict.fromkeys(
        [*CLASHING_COLUMNS, "row", "_identity", "_shared", "_last"], "mine"
    )
    docs = spark.createDataFrame(
        [(None, None, None, None, None)] * 3, SCHEMAS["documents"]
    )
    docs = docs.withColumns({name: lit(value) for name, value in extra_columns.items()})
    docs = docs.withColumn("tags", create_map(lit("kind"), lit("blank")))
    mixed = mix_sources(docs, epochs=30)
    assert mixed.columns == [*docs.columns, "repeat_rate", "copy", "shuffle_key"]
    assert [row[:-3] for row in mixed.collect() if row.copy == 0] == docs.collect()


@pytest.mark.parametrize(
    "options", [{"epochs": 0}, {"weights": {}}, {"weights": {"web": 0}}]
)
def test_zero_epochs_or_weights_return_empty_result(spark, options):
    assert mix_sources(make_corpus(spark, web=5), **options).isEmpty()


def test_rejects_negative_weights(spark):
    with pytest.raises(ValueError, match="not negative"):
        mix_sources(make_corpus(spark, web=1), {"web": -1})


def test_one_epoch_approximately_preserves_corpus_size(spark, larger_sample_dir):
    assert queries.mixed_documents(spark, larger_sample_dir).count() == pytest.approx(
        1000, rel=0.1
    )
