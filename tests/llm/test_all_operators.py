"""Contract tests for all operators: empty inputs, extra columns and physical plans."""

import re

import pytest
from pyspark.sql.functions import lit

from erario.llm import (
    bpe,
    embeddings,
    licenses,
    mixing,
    quality,
    queries,
    secrets,
    simhash,
    toxicity,
    urls,
    warc,
)
from erario.llm.tables import read_corpus
from tests.llm.corpora import (
    CLASHING_COLUMNS,
    make_documents,
    sort_rows,
    prose,
    write_corpus,
)

BUILT_IN_ONLY_QUERIES = [
    queries.document_licenses,
    queries.mixed_documents,
    queries.document_quality,
    queries.document_secrets,
    queries.page_verdicts,
]
OTHER_QUERIES = [
    queries.embedding_duplicates,
    queries.document_tokens,
    queries.document_toxicity,
    queries.archived_pages,
    queries.simhash_duplicates,
]


def toxicity_without_labels(docs):
    labels = docs.sparkSession.createDataFrame([], "doc_id long, toxic int")
    return toxicity.score_toxicity(docs, toxicity.fit_toxicity_tagger(docs, labels))


def block_one_host(pages):
    rules = pages.sparkSession.createDataFrame(
        [("a.net", "/", "block")], ["host", "path", "verdict"]
    )
    return urls.filter_urls(pages, rules)


def encode(docs):
    return bpe.encode_documents(docs, queries.default_tokenizer_path(), decode=True)


@pytest.fixture(scope="module")
def small_corpus(tmp_path_factory):
    return write_corpus(
        tmp_path_factory.mktemp("corpus"),
        documents=make_documents(
            [prose(1), prose(1), "MIT License, token=made-up", None]
        ),
        embeddings=[(1, [1.0, 0.0], 0), (2, [1.0, 0.1], 0)],
        pages=[(1, "http://a.net/", "x"), (2, "http://b.net/", "x")],
    )


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("query", BUILT_IN_ONLY_QUERIES + OTHER_QUERIES)
def test_empty_input_returns_empty_result(spark, tmp_path, query):
    assert query(spark, write_corpus(tmp_path)).collect() == []


@pytest.mark.parametrize(
    ("table", "operator", "passes_columns_on"),
    [
        ("documents", licenses.scan_licenses, True),
        ("documents", mixing.mix_sources, True),
        ("documents", quality.apply_quality_rules, True),
        ("documents", secrets.scan_secrets, True),
        ("documents", simhash.drop_near_duplicates, True),
        ("documents", simhash.simhash_groups, False),
        ("documents", toxicity_without_labels, True),
        ("documents", encode, True),
        ("pages", block_one_host, True),
        ("embeddings", embeddings.embedding_groups, False),
    ],
)
def test_extra_columns_do_not_affect_results(
    spark, small_corpus, table, operator, passes_columns_on
):
    df = read_corpus(spark, small_corpus, table)
    baseline_df = operator(df)
    extra_columns = [
        *CLASHING_COLUMNS,
        *(name for name in baseline_df.columns if name not in df.columns),
    ]
    actual = operator(
        df.withColumns({name: lit("mine") for name in extra_columns})
    ).collect()
    assert sort_rows(
        [row[name] for name in baseline_df.columns] for row in actual
    ) == sort_rows(baseline_df.collect())
    passthrough = {
        name: value
        for name, value in actual[0].asDict().items()
        if name not in baseline_df.columns
    }
    assert passthrough == dict.fromkeys(CLASHING_COLUMNS * passes_columns_on, "mine")


def test_extra_columns_are_not_archived(spark, small_corpus, tmp_path):
    extra_columns = dict.fromkeys(
        [*CLASHING_COLUMNS, "payload", "refers_to", "original"], lit("mine")
    )
    pages = read_corpus(spark, small_corpus, "pages").withColumns(extra_columns)
    records = warc.read_warc(warc.write_warc(pages, str(tmp_path)))
    assert dict(records.select("page_id", "refers_to").collect()) == {1: 2, 2: None}


@pytest.mark.parametrize("query", BUILT_IN_ONLY_QUERIES)
def test_plan_has_no_python_udfs_or_cross_joins(spark, small_corpus, query):
    assert not re.search(
        "Python|Pandas|Arrow|Cartesian|NestedLoop",
        get_executed_plan(query(spark, small_corpus)),
    )


@pytest.mark.parametrize(
    ("query", "shuffles"),
    [
        (queries.document_licenses, 0),
        (queries.document_quality, 0),
        (queries.document_secrets, 0),
        (queries.document_tokens, 0),
        (queries.document_toxicity, 0),
        (queries.page_verdicts, 0),
        (queries.mixed_documents, 1),
    ],
)
def test_only_mixing_requires_a_shuffle(
    spark, small_corpus, configured, query, shuffles
):
    configured({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    assert (
        len(re.findall(r"\bExchange ", get_executed_plan(query(spark, small_corpus))))
        == shuffles
    )
