"""Test quality metrics against a brute-force reference, and each rule on a text that fails it."""

import random
import re
from collections import Counter

import pytest

from erario.llm import queries
from erario.llm.quality import PROSE_RULES, Threshold, apply_quality_rules
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents,
    sort_rows,
    prose,
    read_corpus_rows,
    write_corpus,
)

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def reference_counts(text):
    words = WORD.findall(text)
    lines = [line for line in text.split("\n") if WORD.search(line)]
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated = {
        i + k
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for k in range(8)
    }
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall("[#*$%&|<>]", text)),
        len(lines) - len(set(lines)),
        len(repeated),
        len(words) < 20 or 100 * len(repeated) > 30 * len(words),
    )


def failed_rules(spark, texts, *rules):
    df = spark.createDataFrame([(text,) for text in texts], "text string")
    return [row.failed_rules for row in apply_quality_rules(df, *rules).collect()]


def test_counts_match_brute_force(spark, tmp_path, sample_dir):
    rng = random.Random(1)
    fragments = ["a ", "a ", "b ", "a\n", "\n", "\r\n", "<é> "]
    texts = ["".join(rng.choices(fragments, k=length)) for length in range(150)]
    texts += [
        *EDGE_CASE_TEXTS,
        "x " * 8,
        "x " * 9,
        prose(1, 50_000) + " " + prose(1, 9000),
        "so\n" * 60_000,
    ]
    rows = make_documents(texts) + read_corpus_rows(sample_dir, "documents")
    rows += [rows[-1], (None, prose(2), None, None, None)]
    actual = queries.document_quality(
        spark, write_corpus(tmp_path, documents=rows)
    ).collect()
    expected = [(row[0], *reference_counts(row[1] or "")) for row in rows]
    assert sort_rows(row[:7] for row in actual) == sort_rows(expected)
    assert not any(row.kept and row.base_failed for row in actual)


def test_each_rule_flags_only_its_own_violation(spark):
    lines = [prose(seed, 6) for seed in range(20)]
    failing_texts = {
        "too_short": prose(1, 19),
        "repeated_passages": f"{prose(1)} {prose(1, 30)}",
        "word_length": " ".join(word * 3 for word in prose(1, 40).split()),
        "symbols": prose(1).replace(".", " | $"),
        "capitals": prose(1, 40).upper(),
        "digits": " ".join(f"the {number}" for number in range(1000, 1040)),
        "few_stop_words": " ".join(word for word in prose(1).split() if len(word) > 5),
        "repeated_lines": "\n".join([*(f"{line}\nread on here" for line in lines)]),
        "bullet_lines": "\n".join(f"- {line}" for line in lines),
        "cut_off_lines": "\n".join(f"{line}... " for line in lines),
        "short_lines": "\n".join(dict.fromkeys(prose(1).split())),
    }
    assert list(failing_texts) == [rule.name for rule in PROSE_RULES]
    assert failed_rules(spark, [prose(1), *failing_texts.values()]) == [
        [],
        *([name] for name in failing_texts),
    ]


def test_bounds_are_inclusive(spark):
    passage = " ".join(f"the passage{letter}" for letter in "abcd") + " ends"
    filler = [f"filler{a}{b}" for a in "abcdefg" for b in "abcdef"]
    texts = [f"{passage} {' '.join(filler[:size])} {passage}" for size in (42, 41)]
    assert failed_rules(spark, [prose(1, 20), *texts]) == [
        [],
        [],
        ["repeated_passages"],
    ]


@pytest.mark.parametrize(
    ("rules", "expected"),
    [
        ([], [[], [], []]),
        ([Threshold("long", "n_words", most=2)], [[], [], ["long"]]),
        (
            [Threshold("marks", "n_symbols", per="n_words", most=0.2, from_words=3)],
            [[], [], ["marks"]],
        ),
    ],
)
def test_applies_custom_rules(spark, rules, expected):
    assert failed_rules(spark, [None, "# #", "# a b"], rules) == expected


def test_keeps_high_quality_documents_and_drops_most_low_quality_ones(
    spark, larger_sample_dir
):
    labels = {
        doc_id: quality
        for doc_id, quality, _ in read_corpus_rows(larger_sample_dir, "labels")
    }
    results = queries.document_quality(spark, larger_sample_dir).collect()
    good_kept_flags = [
        row.kept
        for row in results
        if labels.get(row.doc_id) == 1 and not row.base_failed
    ]
    bad_kept_flags = [row.kept for row in results if labels.get(row.doc_id) == 0]
    assert sum(good_kept_flags) >= 0.99 * len(good_kept_flags)
    assert sum(bad_kept_flags) <= 0.1 * len(bad_kept_flags)
