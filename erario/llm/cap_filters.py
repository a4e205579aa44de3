"""Spherical-cap filters from random product codes (Becker, Ducas, Gama and Laarhoven, 2016).

Each filter is a direction. A unit vector passes a filter if their inner product is at least the cap
height. A code's directions are all combinations of one random codeword per block of coordinates, so
millions of filters can be searched with a few hundred inner products.
"""

import math
from dataclasses import dataclass, replace
from functools import lru_cache

import numpy as np

_NUM_BLOCKS = 3
_MIN_BLOCK_WIDTH = 20
_MIN_CODEWORDS = 32
_PASSES_PER_CODE = 0.5
_FILTERS_PER_VECTOR = 8
_TRIAL_PAIRS = 4000


@dataclass(frozen=True)
class CapFilters:
    """A set of ``codes`` independent product codes, each with ``words`` codewords per block."""

    dimension: int
    words: int
    height: float
    codes: int
    seed: int

    @classmethod
    def design(
        cls,
        dimension: int,
        num_vectors: int,
        threshold: float,
        miss_rate: float,
        seed: int,
    ) -> "CapFilters":
        """Build filters with a false negative rate of about ``miss_rate`` at cosine ``threshold``.

        Code size grows with ``num_vectors`` so that unrelated vectors rarely collide. Each code is
        randomly rotated, so a pair's collision probability depends only on its angle and can be
        estimated from random pairs.
        """
        padded_dim = _NUM_BLOCKS * _block_width(dimension)
        num_words = max(
            _MIN_CODEWORDS,
            math.ceil((_FILTERS_PER_VECTOR * num_vectors) ** (1 / _NUM_BLOCKS)),
        )
        trial = cls(
            padded_dim,
            num_words,
            _cap_height(padded_dim, _PASSES_PER_CODE / num_words**_NUM_BLOCKS),
            1,
            seed,
        )

        left, orthogonal = np.random.default_rng(seed).standard_normal(
            (2, _TRIAL_PAIRS, padded_dim)
        )
        left = normalize_rows(left)
        orthogonal = normalize_rows(
            orthogonal - left * (orthogonal * left).sum(axis=1, keepdims=True)
        )
        right = threshold * left + math.sqrt(1 - threshold**2) * orthogonal
        collisions = set(zip(*trial.decode(left))) & set(zip(*trial.decode(right)))
        collision_rate = len({pair for pair, _ in collisions}) / _TRIAL_PAIRS
        if collision_rate < 0.001:
            raise ValueError(
                f"a cosine of {threshold} is too low to search {num_vectors} vectors for"
            )
        num_codes = math.ceil(math.log(miss_rate) / math.log1p(-collision_rate))
        return replace(trial, dimension=dimension, codes=num_codes)

    def decode(self, unit_vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return (row indices, filter ids) for every filter passed by a row of ``unit_vectors``.

        Directions are built block by block. A prefix is pruned as soon as the best codewords of the
        remaining blocks cannot bring its score up to the cap height.
        """
        unit_vectors = unit_vectors.astype(np.float32)
        matches = []
        for code, directions in enumerate(_codeword_directions(self)):
            scores = unit_vectors @ directions
            max_scores = scores.max(axis=2)
            rows = np.flatnonzero(max_scores.sum(axis=0) >= self.height)
            filter_ids = np.full(len(rows), code)
            prefix_scores = np.zeros(len(rows), np.float32)
            for block in range(_NUM_BLOCKS):
                required_scores = (
                    self.height
                    - prefix_scores
                    - max_scores[block + 1 :, rows].sum(axis=0)
                )
                prefix_idx, word_idx = np.nonzero(
                    scores[block, rows] >= required_scores[:, None]
                )
                rows = rows[prefix_idx]
                filter_ids = filter_ids[prefix_idx] * self.words + word_idx
                prefix_scores = (
                    prefix_scores[prefix_idx] + scores[block, rows, word_idx]
                )
            matches.append(np.stack([rows, filter_ids]))
        return tuple(np.hstack(matches))


def normalize_rows(vectors: np.ndarray) -> np.ndarray:
    """L2-normalize each row in double precision, avoiding overflow and underflow."""
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True).astype(np.float64)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def _block_width(dimension: int) -> int:
    # Embed low-dimensional vectors in a larger space, or small caps are too narrow to hold a pair.
    return max(_MIN_BLOCK_WIDTH, math.ceil(dimension / _NUM_BLOCKS))


def _cap_height(dimension: int, area_fraction: float) -> float:
    """Return the height of a cap covering ``area_fraction`` of the unit sphere in ``dimension``."""
    heights = np.linspace(1, -1, 20_001)
    cumulative_area = np.cumsum((1 - heights**2) ** ((dimension - 3) / 2))
    return float(
        heights[np.searchsorted(cumulative_area, area_fraction * cumulative_area[-1])]
    )


@lru_cache(maxsize=4)
def _codeword_directions(filters: CapFilters) -> list[np.ndarray]:
    """Return each code's codewords in input coordinates, shaped (block, coordinate, codeword)."""
    rng = np.random.default_rng([filters.seed, filters.dimension])
    width = _block_width(filters.dimension)
    directions = []
    for _ in range(filters.codes):
        rotation = np.linalg.qr(
            rng.standard_normal((_NUM_BLOCKS * width, filters.dimension))
        ).Q
        codewords = rng.standard_normal((_NUM_BLOCKS, width, filters.words))
        codewords /= np.linalg.norm(codewords, axis=1, keepdims=True) * math.sqrt(
            _NUM_BLOCKS
        )
        directions.append(
            (rotation.reshape(_NUM_BLOCKS, width, -1).mT @ codewords).astype(np.float32)
        )
    return directions
