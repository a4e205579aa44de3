"""Test byte-pair encoding against the tokenizers library and a naive reference merge."""

import hashlib
import json
import os
import random
from functools import cache
from itertools import pairwise, product
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from erario.llm import bpe, queries
from erario.llm.bpe_merges import MergeTable
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents,
    sort_rows,
    prose,
    read_corpus_rows,
    write_corpus,
)

WORD_ENDS = "word_bpe_49k.json"
SPACES_KEPT = "byte_bpe_50k.json"


def get_tokenizer_path(name):
    return str(Path(os.environ["TOKENIZER_DIR"], name))


@cache
def codec_and_library(name):
    return bpe.Codec(
        Path(get_tokenizer_path(name)).read_text("utf-8")
    ), Tokenizer.from_file(get_tokenizer_path(name))


def assert_matches_reference(name, texts):
    codec, tokenizer = codec_and_library(name)
    packed = codec.encode([text.encode() for text in texts])
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert [np.frombuffer(ids, "<u4").tolist() for ids in packed] == expected
    decoded = [tokenizer.decode(ids, skip_special_tokens=False) for ids in expected]
    assert codec.decode(packed).to_pylist() == decoded


def reference_merge(merges, tokens):
    tokens, rules = list(tokens), {
        (a, b): (rank, c) for rank, (a, b, c) in enumerate(merges)
    }
    while candidates := [
        (rules[pair], i) for i, pair in enumerate(pairwise(tokens)) if pair in rules
    ]:
        (_, merged), i = min(candidates)
        tokens[i : i + 2] = [merged]
    return tokens


def make_random_vocabulary(seed):
    """Generate merges over a three-byte alphabet, with repeated-token runs and unreachable tokens."""
    rng = random.Random(seed)
    vocab = [(0,), (1,), (2,)]
    merges = []
    while len(merges) < 25:
        a, b = (min(rng.choices(range(len(vocab)), k=2)) for _ in range(2))
        if vocab[a] + vocab[b] not in vocab:
            merges.append((a, b, len(vocab)))
            vocab.append(vocab[a] + vocab[b])
    return merges, vocab


@pytest.mark.parametrize("seed", range(20))
def test_verification_and_merging_on_random_vocabularies(seed):
    merges, vocab = make_random_vocabulary(seed)
    table = MergeTable(np.array(merges), len(vocab))
    reachable = [
        i for i, text in enumerate(vocab) if reference_merge(merges, text) == [i]
    ]
    pairs = list(product(reachable, repeat=2))
    expected = [
        reference_merge(merges, vocab[a] + vocab[b]) == [a, b] for a, b in pairs
    ]
    assert table.compatible(*np.array(pairs).T).tolist() == expected

    rng = random.Random(seed)
    words = [
        rng.choices([0, 0, 1, 2], k=rng.choice([1, 2, 5, 9, 20, 90]))
        for _ in range(150)
    ]
    tokens, word_ids = table.encode(
        np.concatenate(words), np.repeat(range(150), list(map(len, words)))
    )
    assert [tokens[word_ids == i].tolist() for i in range(150)] == [
        reference_merge(merges, word) for word in words
    ]


def test_only_words_that_fail_verification_are_merged(monkeypatch):
    codec, _ = codec_and_library(WORD_ENDS)
    merged_word_counts = []
    original_merge = MergeTable.merge

    def merge_spy(table, tokens, word_ids):
        merged_word_counts.append(len(set(word_ids.tolist())))
        return original_merge(table, tokens, word_ids)

    monkeypatch.setattr(MergeTable, "merge", merge_spy)
    codec.encode([b"ordinary english sentences rarely surprise anybody"])
    codec.encode([prose(77).encode()])
    assert merged_word_counts[0] == 0 < merged_word_counts[1] < 120


TEXT_FRAGMENTS = st.sampled_from(
    ["<|endoftext|>", "<|startoftext|>", "<|", " ", "  ", "\n", "'s", "Σ", "\u0301"]
)


@pytest.mark.parametrize("name", [WORD_ENDS, SPACES_KEPT])
@settings(max_examples=200, database=None, deadline=None, derandomize=True)
@given(
    texts=st.lists(
        st.lists(TEXT_FRAGMENTS | st.text(max_size=6)).map("".join), max_size=4
    )
)
def test_encoding_matches_reference_on_arbitrary_text(name, texts):
    assert_matches_reference(name, texts)


@pytest.mark.parametrize("name", [WORD_ENDS, SPACES_KEPT])
def test_handles_long_words_and_cache_eviction(name, monkeypatch):
    monkeypatch.setattr(bpe, "_REMEMBERED_BYTES", 100)
    long_word = "".join(random.Random(1).choices("etaoinshré", k=100_000))
    for texts in (
        [long_word, "a" * 5001, "!" * 63],
        [prose(1), "<|endoftext|>"],
        [prose(1)],
    ):
        assert_matches_reference(name, texts)


def test_digests_match_reference(spark, tmp_path, sample_dir):
    rows = make_documents(
        [*EDGE_CASE_TEXTS, prose(1, 200_000), "a<|endoftext|>B <|ENDOFTEXT|>"]
    )
    rows += [
        *read_corpus_rows(sample_dir, "documents"),
        rows[4],
        (None, "nameless", None, None, None),
    ]
    _, tokenizer = codec_and_library(WORD_ENDS)

    def compute_digests(text):
        ids = tokenizer.encode(text, add_special_tokens=False).ids
        payloads = np.array(ids, "<u4").tobytes(), tokenizer.decode(ids, False).encode()
        return len(ids), *(hashlib.sha256(payload).hexdigest() for payload in payloads)

    actual = queries.document_tokens(
        spark, write_corpus(tmp_path, documents=rows)
    ).collect()
    assert sort_rows(actual) == sort_rows(
        (row[0], *compute_digests(row[1] or "")) for row in rows
    )


def test_lossless_vocabulary_round_trips_text(spark):
    docs = spark.createDataFrame([(text,) for text in EDGE_CASE_TEXTS], "text string")
    path = get_tokenizer_path(SPACES_KEPT)
    decoded = bpe.decode_documents(bpe.encode_documents(docs, path), path)
    assert [row.decoded for row in decoded.collect()] == [
        text or "" for text in EDGE_CASE_TEXTS
    ]


def test_decoding_skips_null_and_unknown_ids(spark):
    rows = [(None,), (np.array([99_999, 64, 99_999, 65], "<u4").tobytes(),)]
    decoded = bpe.decode_documents(
        spark.createDataFrame(rows, "token_ids binary"), get_tokenizer_path(WORD_ENDS)
    )
    assert [row.decoded for row in decoded.collect()] == ["", "a b"]


def test_rejects_unsupported_options():
    spec = json.loads(Path(get_tokenizer_path(WORD_ENDS)).read_text("utf-8"))
    spec["model"]["dropout"] = 0.1
    with pytest.raises(ValueError, match="plain byte-level"):
        bpe.Codec(json.dumps(spec))
