"""Vectorized tokenization of text batches, with hashed word, prefix and suffix features."""

import sys
import unicodedata
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cache

import numpy as np
import pandas as pd

_PREFIX_LENGTHS = (4, 5, 6, 7)
_SUFFIX_LENGTHS = (3,)
_HASH_BASE = 0x9E3779B97F4A7C15
NO_FEATURE = 0


@dataclass(frozen=True)
class Words:
    """A batch's words in order, each with its ``text`` index, offsets in that text and ``form`` id.

    Words that differ only in case share a form. ``features`` has one row per form, with hashes of
    the whole word, its prefixes and its suffixes. Affixes longer than the word are ``NO_FEATURE``.
    """

    text: np.ndarray
    start: np.ndarray
    end: np.ndarray
    form: np.ndarray
    features: np.ndarray

    @classmethod
    def of(cls, texts: Sequence[str]) -> "Words":
        """Tokenize ``texts`` into runs of letters, marks and digits. Offsets are in code points."""
        joined = " ".join(["", *texts, ""]).encode("utf-32-le")
        code_points = _case_fold_table()[np.frombuffer(joined, "<u4")]
        in_word = code_points > 0
        start, end = (np.flatnonzero(in_word[:-1] != in_word[1:]) + 1).reshape(-1, 2).T

        # Polynomial rolling hash: prefix sums give the hash of any substring in constant time.
        prefix_sums = np.cumsum(code_points * _powers(_HASH_BASE, len(code_points)))
        inverse_powers = _powers(pow(_HASH_BASE, -1, 1 << 64), len(code_points))

        def hash_spans(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
            return (prefix_sums[ends - 1] - prefix_sums[starts - 1]) * inverse_powers[
                starts - 1
            ]

        form_ids, word_hashes = pd.factorize(hash_spans(start, end))
        word_index_by_form = np.empty(len(word_hashes), np.int64)
        word_index_by_form[form_ids] = np.arange(len(form_ids))
        form_start = start[word_index_by_form]
        form_end = end[word_index_by_form]
        affixes = [
            (size, form_start, np.minimum(form_start + size, form_end))
            for size in _PREFIX_LENGTHS
        ]
        affixes += [
            (size, np.maximum(form_end - size, form_start), form_end)
            for size in _SUFFIX_LENGTHS
        ]
        features = [
            np.where(
                form_end - form_start >= size,
                hash_spans(*span) + np.uint64(affix_id),
                NO_FEATURE,
            )
            for affix_id, (size, *span) in enumerate(affixes, start=1)
        ]

        text_starts = np.cumsum([1, *(len(text) + 1 for text in texts)])
        text_ids = np.repeat(
            np.arange(len(texts)), np.diff(np.searchsorted(start, text_starts))
        )
        offset = text_starts[text_ids]
        return cls(
            text_ids,
            start - offset,
            end - offset,
            form_ids,
            np.column_stack([word_hashes, *features]),
        )

    @property
    def follows(self) -> np.ndarray:
        """Boolean mask of the words preceded by another word in the same text."""
        return np.diff(self.text, prepend=-1) == 0


@cache
def _case_fold_table() -> np.ndarray:
    """Build a lookup table from code point to lowercase code point, or 0 for non-word characters."""
    characters = map(chr, range(sys.maxunicode + 1))
    folded = (
        ord(c.lower()[0]) if unicodedata.category(c)[0] in "LMN" else 0
        for c in characters
    )
    return np.fromiter(folded, np.uint32)


def _powers(base: int, count: int) -> np.ndarray:
    return np.cumprod(np.full(count, base, np.uint64))
