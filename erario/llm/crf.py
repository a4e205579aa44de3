"""A linear-chain conditional random field that tags each word as inside or outside a span.

With two tags, a sequence's score is the sum of the feature weights of its inside words, plus a
transition weight for each adjacent pair of inside words. Each forward-backward message then reduces
to a scalar: the odds of being inside a span.
"""

from dataclasses import dataclass

import numpy as np
import pandas as pd

from erario.llm.word_features import NO_FEATURE, Words

_MAX_SCORE = 30.0


@dataclass(frozen=True)
class SpanTagger:
    """A binary CRF with per-feature ``weights``, a shared ``bias`` and a ``transition`` weight."""

    features: pd.Index
    weights: np.ndarray
    bias: float
    transition: float

    def marginals(self, words: Words) -> np.ndarray:
        """Return each word's marginal probability of being inside a span, given its full text."""
        feature_lookup = self.features.get_indexer(words.features.ravel()).reshape(
            words.features.shape
        )
        scores = np.append(self.weights, 0.0)[feature_lookup].sum(axis=1) + self.bias
        return forward_backward(scores[words.form], self.transition * words.follows)[0]

    @classmethod
    def fit(
        cls,
        words: Words,
        labels: np.ndarray,
        *,
        l2_penalty: float = 0.05,
        num_epochs: int = 40
    ) -> "SpanTagger":
        """Fit the tagger by maximizing the L2-regularized log-likelihood of the in-span ``labels``.

        As is standard, only features seen on at least one inside word get a weight. Training uses
        resilient backpropagation (Rprop): each weight has its own step size, which grows while the
        sign of its gradient stays the same.
        """
        features = pd.Index(
            np.setdiff1d(words.features[words.form[labels]], [np.uint64(NO_FEATURE)])
        )
        if features.empty:
            return cls(features, np.zeros(0), -_MAX_SCORE, 0.0)
        feature_lookup = features.get_indexer(words.features.ravel()).reshape(
            words.features.shape
        )
        form_idx = np.nonzero(feature_lookup >= 0)[0]
        feature_idx = feature_lookup[feature_lookup >= 0]
        has_previous = words.follows
        num_forms = len(feature_lookup)
        observed_transitions = np.count_nonzero(
            labels[1:] & labels[:-1] & has_previous[1:]
        )

        theta = np.append(np.zeros(len(features) + 1), np.log(labels.mean()))
        weights = theta[:-2]
        transition = theta[-2:-1]
        bias = theta[-1:]
        step = np.full(len(theta), 0.5)
        prev_sign = np.zeros(len(theta))
        for _ in range(num_epochs):
            scores = np.bincount(form_idx, weights[feature_idx], num_forms) + bias
            word_probs, pair_probs = forward_backward(
                scores[words.form], transition * has_previous
            )
            residuals = np.bincount(words.form, labels - word_probs, num_forms)
            gradient = [
                np.bincount(feature_idx, residuals[form_idx], len(features))
                - l2_penalty * weights,
                observed_transitions - pair_probs[has_previous[1:]].sum() - transition,
                [residuals.sum()],
            ]
            sign = np.sign(np.concatenate(gradient))
            step *= np.select(
                [sign * prev_sign > 0, sign * prev_sign < 0], [1.2, 0.5], 1.0
            )
            prev_sign = np.where(sign * prev_sign < 0, 0.0, sign)
            theta += prev_sign * np.minimum(step, 2.0)
        return cls(features, weights, bias.item(), transition.item())


def forward_backward(
    scores: np.ndarray, transitions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the marginal probabilities that each word, and each adjacent pair, is inside a span.

    ``transitions`` holds the weight between each word and its predecessor. A zero weight splits the
    chain into independent segments, so multiple texts can be processed as a single chain.
    """
    unary = np.exp(np.clip(scores, -_MAX_SCORE, _MAX_SCORE))
    pairwise = np.exp(transitions)
    ones = np.ones_like(unary)
    forward = _prefix_scan_odds(unary, unary * pairwise, ones)
    backward = _prefix_scan_odds(
        unary[::-1], (unary * np.roll(pairwise, -1))[::-1], ones
    )[::-1]
    pair_mass = forward[:-1] * backward[1:] * pairwise[1:]
    word_mass = forward * backward
    return word_mass / (word_mass + unary), pair_mass / (
        1 + forward[:-1] + backward[1:] + pair_mass
    )


def _prefix_scan_odds(a: np.ndarray, b: np.ndarray, c: np.ndarray) -> np.ndarray:
    """Compute ``x[t] = (a[t] + b[t] x[t-1]) / (1 + c[t] x[t-1])`` for all t, starting from zero.

    Two consecutive steps compose into one step of the same form. Recursively halving the chain
    replaces the per-word loop with a logarithmic number of vectorized operations.
    """
    if len(a) <= 1:
        return a
    (a1, b1, c1), (a2, b2, c2) = (
        (a[s], b[s], c[s]) for s in (np.s_[:-1:2], np.s_[1::2])
    )
    scale = 1 / (1 + c2 * a1)
    odds = np.empty_like(a)
    odds[0] = a[0]
    odds[1::2] = _prefix_scan_odds(
        (a2 + b2 * a1) * scale, (a2 * c1 + b2 * b1) * scale, (c1 + c2 * b1) * scale
    )
    prev_odds = odds[1:-1:2]
    odds[2::2] = (a[2::2] + b[2::2] * prev_odds) / (1 + c[2::2] * prev_odds)
    return odds
