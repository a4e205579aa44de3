"""End-to-end and per-stage tests for the corpus pipeline. The credential used here is fake."""

from collections import Counter

import numpy as np
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

import corpus_pipeline
from erario.llm.queries import default_tokenizer_path
from erario.llm.tables import read_corpus
from erario.sources.scratch import materialize
from tests.llm.corpora import (
    CLASHING_COLUMNS,
    EDGE_CASE_TEXTS,
    make_documents,
    sort_rows,
    prose,
    write_corpus,
)


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    clean = make_documents([prose(1, 30_000), *map(prose, range(2, 40))])
    clean.append((None, prose(50), None, None, None))
    doc_with_secret = (100, prose(60) + " password: made-up-value", "en", "mail", 0)
    duplicates = [
        (101, clean[0][1] + " again", "en", "web", 0),
        (102, *clean[1][1:]),
        clean[2],
    ]
    low_quality = [
        (200 + i, text, "en", "web", 0)
        for i, text in enumerate([*EDGE_CASE_TEXTS, "$$ " * 50])
    ]
    corpus_dir = write_corpus(
        tmp_path, documents=[*clean, doc_with_secret, *duplicates, *low_quality]
    )

    docs = read_corpus(spark, corpus_dir, "documents")
    results = []
    schema = docs.schema
    extra_columns = dict.fromkeys(
        [*CLASHING_COLUMNS, "kept", "secrets", "copy", "decoded"], lit("mine")
    )
    for _, stage in corpus_pipeline.STAGES:
        assert docs.schema == schema
        docs = materialize(stage(spark, docs.withColumns(extra_columns), corpus_dir))
        results.append(docs.collect())
    filtered, deduplicated, redacted, mixed, encoded = results

    redacted_text = prose(60) + " password: [REDACTED]"
    assert sort_rows(filtered) == sort_rows([*clean, doc_with_secret, *duplicates])
    assert sort_rows(deduplicated) == sort_rows([*clean, doc_with_secret])
    assert sort_rows(redacted) == sort_rows(
        [*clean, (100, redacted_text, "en", "mail", len(redacted_text))]
    )
    assert set(mixed) <= set(redacted) and max(Counter(mixed).values()) > 1

    tokenizer = Tokenizer.from_file(default_tokenizer_path())
    expected = [(row.doc_id, tokenizer.encode(row.text).ids) for row in mixed]
    actual = [
        (row.doc_id, np.frombuffer(row.token_ids, "<u4").tolist()) for row in encoded
    ]
    assert sort_rows(actual) == sort_rows(expected)
    assert sort_rows(corpus_pipeline.run(spark, corpus_dir).collect()) == sort_rows(
        encoded
    )


def test_each_stage_handles_edge_case_rows_in_isolation(spark, tmp_path):
    rows = [*make_documents(EDGE_CASE_TEXTS), (None,) * 5] * 2
    docs = read_corpus(spark, write_corpus(tmp_path, documents=rows), "documents")
    counts = [
        len(stage(spark, docs, str(tmp_path)).collect())
        for _, stage in corpus_pipeline.STAGES
    ]
    assert counts[:3] == [0, len(EDGE_CASE_TEXTS) - 2, len(rows)]
    assert counts[3] > 0 and counts[4] == len(rows)


def test_empty_corpus_produces_no_tokens(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path)).collect() == []
