"""Vectorized byte-pair merging using speculative tokenization and verification.

A token sequence is the byte-pair encoding of its text if and only if every adjacent pair is the
encoding of its own text (Berglund and van der Merwe, 2023). Greedy longest matching proposes the
tokens, all adjacent pairs are validated in bulk, and only words that fail are merged iteratively.

Words are passed as two parallel arrays: ``tokens``, and ascending ``word_ids`` that map each token
to its word.
"""

import heapq
from itertools import pairwise

import numpy as np
import pandas as pd

_NO_MERGE_RANK = np.iinfo(np.int64).max
_MAX_VECTORIZED_LENGTH = 64


class MergeTable:
    """BPE merge rules for a vocabulary of ``size`` ids, as (left, right, merged) rows by rank."""

    def __init__(self, merges: np.ndarray, size: int):
        self._left, self._right, self._merged = merges.T
        self._size = size
        self._pairs = pd.Index(self._left * size + self._right)
        ranks = np.arange(len(merges))
        self._made_at = np.full(size, -1)
        self._made_at[self._merged] = ranks
        if (self._made_at[merges].max(axis=1) > ranks).any():
            raise ValueError(
                "every token must be made by one merge, of tokens made before it"
            )
        self._build_trie(merges)

    def encode(
        self, tokens: np.ndarray, word_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Merge each word's single-byte tokens into its final BPE tokens."""
        proposed, proposed_word_ids = self.propose(tokens, word_ids)
        pos = np.flatnonzero(proposed_word_ids[:-1] == proposed_word_ids[1:])
        failed_ids = proposed_word_ids[
            pos[~self.compatible(proposed[pos], proposed[pos + 1])]
        ]
        valid = ~np.isin(proposed_word_ids, failed_ids)
        fallback = np.isin(word_ids, failed_ids)
        merged = self.merge(tokens[fallback], word_ids[fallback])
        return _concat_by_word([(proposed[valid], proposed_word_ids[valid]), merged])

    def propose(
        self, tokens: np.ndarray, word_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Tokenize each word from left to right by greedy longest match."""
        has_next = np.append(word_ids[:-1] == word_ids[1:], False)
        start = np.arange(len(tokens))
        longest, end = tokens.copy(), start + 1
        node, pos = tokens, start
        while len(start):
            active = has_next[pos]
            start, pos = start[active], pos[active] + 1
            edge = self._edges.get_indexer(node[active] * self._size + tokens[pos])
            start = start[edge >= 0]
            pos = pos[edge >= 0]
            edge = edge[edge >= 0]
            node = edge + self._size
            token = self._token_after[edge]
            is_match = token >= 0
            longest[start[is_match]], end[start[is_match]] = (
                token[is_match],
                pos[is_match] + 1,
            )

        selected = np.zeros(len(tokens), bool)
        start = _word_start_indices(word_ids)
        while len(start):
            selected[start] = True
            start = end[start]
            start = start[has_next[start - 1]]
        return longest[selected], word_ids[selected]

    def compatible(
        self, left: np.ndarray, right: np.ndarray, before=_NO_MERGE_RANK
    ) -> np.ndarray:
        """Check, per token pair, that no merge with rank below ``before`` crosses its boundary.

        Repeatedly splits the more recently merged token until only the two boundary bytes remain.
        A pair is incompatible if the boundary tokens would have merged before either was consumed
        by another merge. Ties in rank go to the leftmost merge.
        """
        is_compatible = np.ones(len(left), bool)
        pair_ids = np.arange(len(left))
        while len(pair_ids):
            crosses_boundary = self._rank(left, right) < before
            is_compatible[pair_ids[crosses_boundary]] = False
            rank = np.maximum(self._made_at[left], self._made_at[right])
            active = ~crosses_boundary & (rank >= 0)
            pair_ids = pair_ids[active]
            left = left[active]
            right = right[active]
            rank = rank[active]
            split_right = self._made_at[right] == rank
            left = np.where(split_right, left, self._right[rank])
            right = np.where(split_right, self._left[rank], right)
            before = rank + split_right
        return is_compatible

    def merge(
        self, tokens: np.ndarray, word_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run exact BPE: merge each word's lowest-rank pair, leftmost first, until none remain."""
        lengths = np.bincount(word_ids)
        results = []
        for word_id in np.flatnonzero(lengths > _MAX_VECTORIZED_LENGTH):
            start = np.searchsorted(word_ids, word_id)
            merged = self._merge_long_word(
                tokens[start : start + lengths[word_id]].tolist()
            )
            results.append((np.array(merged), np.full(len(merged), word_id)))

        is_short = lengths[word_ids] <= _MAX_VECTORIZED_LENGTH
        tokens = tokens[is_short]
        word_ids = word_ids[is_short]
        while len(tokens):
            starts = _word_start_indices(word_ids)
            rank = np.append(self._rank(tokens[:-1], tokens[1:]), _NO_MERGE_RANK)
            rank[starts - 1] = _NO_MERGE_RANK
            min_rank = np.repeat(
                np.minimum.reduceat(rank, starts), np.diff(starts, append=len(word_ids))
            )
            active = min_rank < _NO_MERGE_RANK
            results.append((tokens[~active], word_ids[~active]))
            pos = np.flatnonzero(active & (rank == min_rank))
            pos = pos[_word_start_indices(word_ids[pos])]
            tokens[pos], active[pos + 1] = self._merged[rank[pos]], False
            tokens = tokens[active]
            word_ids = word_ids[active]
        return _concat_by_word([*results, (tokens, word_ids)])

    def _merge_long_word(self, tokens: list[int]) -> list[int]:
        """Run exact BPE with a heap, avoiding the quadratic cost of rescanning the word."""
        ranks, count = self._rank_of_pair, len(tokens)
        heap = [
            (ranks[pair], pos)
            for pos, pair in enumerate(pairwise(tokens))
            if pair in ranks
        ]
        heapq.heapify(heap)
        tokens.append(None)
        prev_pos = list(range(-1, count))
        next_pos = list(range(1, count + 1))
        while heap:
            rank, pos = heapq.heappop(heap)
            if ranks.get((tokens[pos], tokens[next_pos[pos]])) != rank:
                continue
            tokens[pos], tokens[next_pos[pos]] = int(self._merged[rank]), None
            next_pos[pos] = next_pos[next_pos[pos]]
            prev_pos[next_pos[pos]] = pos
            for left_pos, right_pos in ((prev_pos[pos], pos), (pos, next_pos[pos])):
                if (pair := (tokens[left_pos], tokens[right_pos])) in ranks:
                    heapq.heappush(heap, (ranks[pair], left_pos))
        return [token for token in tokens if token is not None]

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        rank = self._pairs.get_indexer(left * self._size + right)
        return np.where(rank < 0, _NO_MERGE_RANK, rank)

    def _build_trie(self, merges: np.ndarray) -> None:
        """Build a trie of the reachable tokens: those whose text encodes to the token itself.

        No other token can appear in a valid encoding. A single byte's node id is its token id.
        A deeper node's id is ``size`` plus the index of its incoming edge.
        """
        is_valid = self.compatible(
            self._left, self._right, before=np.arange(len(merges))
        )
        token_bytes = {
            token: (token,) for token in np.flatnonzero(self._made_at < 0).tolist()
        }
        edges: dict[int, int] = {}
        edge_to_token = {}
        for left, right, merged in merges[is_valid].tolist():
            if left in token_bytes and right in token_bytes:
                node, *rest = token_bytes[merged] = (
                    token_bytes[left] + token_bytes[right]
                )
                for byte in rest:
                    node = self._size + edges.setdefault(
                        node * self._size + byte, len(edges)
                    )
                edge_to_token[node - self._size] = merged
        self._edges = pd.Index(list(edges), dtype=np.int64)
        self._token_after = np.array(
            [edge_to_token.get(edge, -1) for edge in range(len(edges))], int
        )
        self._rank_of_pair = {
            (a, b): rank for rank, (a, b, _) in enumerate(merges.tolist())
        }


def _word_start_indices(word_ids: np.ndarray) -> np.ndarray:
    return np.flatnonzero(np.diff(word_ids, prepend=-1))


def _concat_by_word(
    parts: list[tuple[np.ndarray, np.ndarray]],
) -> tuple[np.ndarray, np.ndarray]:
    tokens, word_ids = map(np.concatenate, zip(*parts))
    order = np.argsort(word_ids, kind="stable")
    return tokens[order], word_ids[order]
