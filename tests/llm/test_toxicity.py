"""Test linear-chain CRF marginals against enumeration, and the tagger on held-out documents.

The insults in these texts are synthetic test data.
"""

import zlib
from itertools import product

import numpy as np
import pytest
from pyspark.sql import Row

from erario.llm import queries
from erario.llm.crf import SpanTagger, forward_backward
from erario.llm.tables import SCHEMAS
from erario.llm.toxicity import (
    fit_tagger_on_spans,
    fit_toxicity_tagger,
    label_words,
    score_toxicity,
    words_in_spans,
)
from erario.llm.word_features import Words
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents,
    sort_rows,
    prose,
    read_corpus_rows,
    write_corpus,
)


def make_labelled_texts(count=240):
    insults = ["Grobnik", "utter zwackle", "snurfish"]
    toxic_flags = [i % 4 == 0 for i in range(count)]
    texts = [
        f"{prose(i, 30)} {insults[i % 3] * toxic_flags[i]} {prose(i + count, 30)}"
        for i in range(count)
    ]
    return texts, toxic_flags


@pytest.fixture(scope="module")
def tagger():
    texts, toxic_flags = make_labelled_texts()
    words = Words.of(texts)
    return SpanTagger.fit(words, label_words(words, np.array(toxic_flags)))


@pytest.mark.parametrize("length", range(1, 10))
def test_marginals_match_exhaustive_enumeration(length):
    rng = np.random.default_rng(length)
    scores = 4 * rng.standard_normal(length)
    transitions = rng.choice([0.0, 2.5, -3.0], length)
    tags = np.array(list(product([0, 1], repeat=length)))
    pairs = tags[:, 1:] * tags[:, :-1]
    weights = np.exp(tags @ scores + pairs @ transitions[1:])
    unary_marginals, pairwise_marginals = forward_backward(scores, transitions)
    assert unary_marginals == pytest.approx(weights @ tags / weights.sum())
    assert pairwise_marginals == pytest.approx(weights @ pairs / weights.sum())


def test_word_offsets_are_relative_to_each_text():
    words = Words.of(["😀 Éte, éte!", "", "x1-y"])
    assert list(zip(words.text, words.start, words.end)) == [
        (0, 2, 5),
        (0, 7, 10),
        (2, 0, 2),
        (2, 3, 4),
    ]
    assert words.form.tolist() == [0, 0, 1, 2]


def test_spans_cover_toxic_words(spark, tagger):
    long_text = prose(900, 200_000)
    expected = {
        f"😀 {prose(901, 20)} UTTER zwackle, {prose(902, 9)} (grobnik)": [
            "UTTER zwackle",
            "grobnik",
        ],
        "snurfish": ["snurfish"],
        f"{long_text} snurfish": ["snurfish"],
        **dict.fromkeys([long_text, *EDGE_CASE_TEXTS], []),
    }
    docs_df = spark.createDataFrame(
        [(text,) for text in expected], "text string"
    ).coalesce(1)
    for row in score_toxicity(docs_df, tagger).collect():
        assert [
            row.text[span.start : span.end] for span in row.toxic_spans
        ] == expected[row.text]
        assert (0.7 <= row.score <= 1) if expected[row.text] else (0 <= row.score < 0.1)


def test_spans_label_overlapping_words_in_the_same_text():
    words = Words.of(["😀 ab cd ef", "", "gh ij", "kl"])
    spans = [[(4, 8)], [(0, 9)], [(-5, 1), (4, 99)], []]
    span_rows = [
        [Row(start=start, end=end) for start, end in text_spans] for text_spans in spans
    ]
    assert words_in_spans(words, span_rows).tolist() == [
        False,
        True,
        False,
        True,
        True,
        False,
    ]


def test_tagger_learns_from_annotated_spans(spark):
    rows = [(prose(seed, 40), []) for seed in range(40)]
    rows += [
        (f"é utter zwackle {prose(seed, 40)}", [(2, 15), None, (None, 30)])
        for seed in range(8)
    ]
    rows += [
        (rows[-1][0], []),
        (rows[-2][0], None),
        ("utter zwackle " * 50, None),
        (None, []),
    ]
    annotated_df = spark.createDataFrame(
        rows, "text string, marks array<struct<start int, end int>>"
    )
    model = fit_tagger_on_spans(annotated_df, spans_column="marks")
    unseen_words = Words.of(
        [f"{prose(90, 10)} Utter zwackle {prose(91, 10)}", prose(92)]
    )
    assert np.flatnonzero(model.marginals(unseen_words) > 0.5).tolist() == [10, 11]


def test_benign_words_in_near_duplicate_toxic_texts_are_not_labelled_toxic():
    texts, toxic_flags = make_labelled_texts()
    texts += [f"{prose(999)} harmless grobnik {prose(seed, 2)}" for seed in range(60)]
    words = Words.of(texts)
    toxic_indices = np.flatnonzero(
        label_words(words, np.array(toxic_flags + [True] * 60))
    )
    actual = {
        texts[words.text[i]][words.start[i] : words.end[i]].lower()
        for i in toxic_indices
    }
    assert actual == {"grobnik", "utter", "zwackle", "snurfish"}


def test_training_sample_is_bounded_and_independent_of_partitioning(spark, monkeypatch):
    texts, toxic_flags = make_labelled_texts()
    docs_df = spark.createDataFrame(make_documents(texts) * 2, SCHEMAS["documents"])
    labels = [
        (doc_id, None, int(is_toxic)) for doc_id, is_toxic in enumerate(toxic_flags)
    ]
    labels = spark.createDataFrame(
        [*labels, (0, 1, 0), (1, 1, None), (None, 1, 1)], SCHEMAS["labels"]
    )
    samples, tokenize = [], Words.of
    monkeypatch.setattr(
        Words, "of", lambda sample: samples.append(sample) or tokenize(sample)
    )

    fit_toxicity_tagger(docs_df, labels, max_documents=30)
    for partitioned_df in (docs_df, docs_df.repartition(7)):
        fit_toxicity_tagger(partitioned_df, labels, max_characters=30_000)
    assert len(set(samples[0])) == len(samples[0]) == 30
    assert samples[1] == samples[2] and 28_000 < sum(map(len, samples[1])) <= 30_000


@pytest.mark.parametrize("labels", [[], [(0, 1, 1), (3, 1, 1)], [(3, 1, 0)]])
def test_predicts_non_toxic_when_a_training_class_is_missing(spark, tmp_path, labels):
    corpus_dir = write_corpus(
        tmp_path, documents=make_documents(EDGE_CASE_TEXTS), labels=labels
    )
    assert [
        row.predicted for row in queries.document_toxicity(spark, corpus_dir).collect()
    ] == [0] * 9


def test_held_out_predictions_are_accurate_without_data_leakage(
    spark, tmp_path, larger_sample_dir
):
    def is_held_out(doc_id):
        return zlib.crc32(str(doc_id).encode()) % 3 == 1

    labels = {
        doc_id: label
        for doc_id, _, label in read_corpus_rows(larger_sample_dir, "labels")
    }
    scored = queries.document_toxicity(spark, larger_sample_dir).collect()
    assert all(row.held_out == is_held_out(row.doc_id) for row in scored)
    toxic_doc_predictions, benign_doc_predictions = (
        [
            row.predicted
            for row in scored
            if row.held_out and labels.get(row.doc_id) == label
        ]
        for label in (1, 0)
    )
    assert (
        np.mean(toxic_doc_predictions) >= 0.8
        and np.mean(benign_doc_predictions) <= 0.03
    )

    flipped_labels = [
        (doc_id, None, label ^ is_held_out(doc_id)) for doc_id, label in labels.items()
    ]
    docs_without_metadata = [
        (*row[:2], None, None, None)
        for row in read_corpus_rows(larger_sample_dir, "documents")
    ]
    rescored_df = queries.document_toxicity(
        spark,
        write_corpus(tmp_path, documents=docs_without_metadata, labels=flipped_labels),
    )
    assert sort_rows(rescored_df.collect()) == sort_rows(scored)
