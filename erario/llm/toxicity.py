"""Tag toxic words with a conditional random field (CRF) and score texts from the marginals."""

from collections.abc import Sequence
from itertools import accumulate

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, length, lit, size, xxhash64

from erario.llm.crf import SpanTagger
from erario.llm.expressions import text_or_empty, with_struct_fields
from erario.llm.word_features import NO_FEATURE, Words
from erario.llm.workers import map_slices
from erario.sources.scratch import materialize

_MIN_FEATURE_COUNT = 5
_SIGNIFICANCE_LEVEL = 0.05
_MIN_RATE_RATIO = 10.0
_SINGLE_TOXIC_WORD_SCORE = 0.8
_SPAN_MARGINAL_THRESHOLD = 0.5
_SPAN_SCHEMA = "struct<start long, end long, probability double>"
_SCORE_SCHEMA = f"struct<score double, toxic_spans array<{_SPAN_SCHEMA}>>"


def fit_toxicity_tagger(
    docs: DataFrame,
    labels: DataFrame,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "toxic",
    max_documents: int = 4000,
    max_characters: int = 8_000_000,
) -> SpanTagger:
    """Train the tagger on documents that ``labels`` marks as toxic (1) or clean (0).

    Training uses a stratified sample of whole documents, capped at ``max_documents`` and
    ``max_characters``, with half of each limit per class. Sampling is hash-based and deterministic.
    Texts longer than 2% of ``max_characters`` are excluded so they don't dominate the sample.

    Labels are document-level, so word labels are inferred: a word in a toxic document is labelled
    toxic if the word, its prefix or its suffix is significantly overrepresented in toxic documents.

    Null ids and labels are ignored. A document with conflicting labels is toxic, and duplicate rows
    count once. Without examples of both classes, the tagger predicts nothing as toxic.
    """
    examples = docs.select(
        col(id_column).alias("id"), text_or_empty(text_column).alias("text")
    )
    doc_labels = labels.select(
        col(id_column).alias("id"), (col(label_column) == 1).alias("toxic")
    )
    rows = _training_sample(examples, doc_labels, max_documents, max_characters)
    words = Words.of([row.text for row in rows])
    return SpanTagger.fit(
        words, label_words(words, np.array([row.toxic for row in rows], bool))
    )


def fit_tagger_on_spans(
    annotated: DataFrame,
    *,
    text_column: str = "text",
    spans_column: str = "toxic_spans",
    max_documents: int = 4000,
    max_characters: int = 8_000_000,
) -> SpanTagger:
    """Train the tagger on texts annotated with toxic spans.

    Spans have a ``start`` and an exclusive ``end`` in code points, as in ``score_toxicity``, so
    corrected predictions can be used for retraining. Every word that overlaps a span is toxic.
    Sampling and its limits are the same as in ``fit_toxicity_tagger``.

    An empty span list marks a clean text. Null lists are ignored, as are spans that are empty, null
    or have a null bound. Duplicate texts count once, using the span list that sorts last.
    If no word is annotated, the tagger predicts nothing as toxic.
    """
    text = text_or_empty(text_column)
    spans = col(spans_column)
    valid_spans = F.filter(spans, lambda span: span["start"] < span["end"])
    examples = annotated.select(xxhash64(text), text, valid_spans).toDF(
        "id", "text", "spans"
    )
    doc_labels = annotated.where(spans.isNotNull()).select(
        xxhash64(text), size(valid_spans) > 0
    )
    rows = _training_sample(
        examples, doc_labels.toDF("id", "toxic"), max_documents, max_characters
    )
    words = Words.of([row.text for row in rows])
    return SpanTagger.fit(words, words_in_spans(words, [row.spans for row in rows]))


def words_in_spans(words: Words, spans: Sequence[Sequence[Row]]) -> np.ndarray:
    """Return a boolean mask of the words that overlap any of their text's ``spans``."""
    in_span = np.zeros(len(words.form), bool)
    offsets = np.searchsorted(words.text, np.arange(len(spans) + 1))
    for text_spans, start, stop in zip(spans, offsets, offsets[1:]):
        for span in text_spans:
            overlap_start = np.searchsorted(words.end[start:stop], span.start, "right")
            overlap_stop = np.searchsorted(words.start[start:stop], span.end)
            in_span[start + overlap_start : start + overlap_stop] = True
    return in_span


def _training_sample(
    examples: DataFrame, doc_labels: DataFrame, max_documents: int, max_characters: int
) -> list[Row]:
    """Collect a stratified sample of ``examples``, one row per ``id`` with its ``toxic`` label."""
    unique_labels = (
        doc_labels.dropna()
        .groupBy("id")
        .agg(F.max("toxic").alias("toxic"))
        .withColumn("draw", xxhash64("id"))
    )
    toxic_df, clean_df = (
        unique_labels.where(col("toxic") == label)
        .orderBy("draw")
        .limit(max_documents // 2)
        for label in (True, False)
    )
    sample = materialize(
        examples.join(broadcast(toxic_df.union(clean_df)), "id")
        .groupBy("toxic", "draw")
        .agg(*[F.max(name).alias(name) for name in examples.columns if name != "id"])
        .withColumn("size", length("text"))
        .where(col("size") <= max_characters // 50)
    )
    return sorted(
        _limit_to_character_budget(sample, max_characters // 2).collect(),
        key=lambda row: row.draw,
    )


def _limit_to_character_budget(sample: DataFrame, budget: int) -> DataFrame:
    """Keep the first documents in ``draw`` order, up to ``budget`` characters per class."""
    sizes = sorted(sample.select("draw", "toxic", "size").collect())
    within_budget = lit(False)
    for label in (True, False):
        class_rows = [row for row in sizes if row.toxic == label]
        if count := sum(
            total <= budget for total in accumulate(row.size for row in class_rows)
        ):
            within_budget |= (col("toxic") == label) & (
                col("draw") <= class_rows[count - 1].draw
            )
    return sample.where(within_budget)


def label_words(words: Words, is_toxic: np.ndarray) -> np.ndarray:
    """Infer word-level toxicity labels from document-level labels.

    Each feature is counted once per distinct text and word form. Near-duplicates are excluded;
    otherwise every rare word in a heavily duplicated toxic text would appear toxic.
    """
    keep_mask = ~_is_near_duplicate(words, len(is_toxic))[words.text]
    num_forms = len(words.features)
    text_ids, form_ids = np.divmod(
        pd.unique(words.text[keep_mask] * num_forms + words.form[keep_mask]), num_forms
    )
    if is_toxic[text_ids].all() or not is_toxic[text_ids].any():
        return np.zeros(len(words.form), bool)

    feature_ids, feature_values = pd.factorize(words.features.ravel())
    toxic_counts, clean_counts = (
        np.bincount(
            feature_ids,
            np.bincount(form_ids, class_mask, num_forms).repeat(
                words.features.shape[1]
            ),
        )
        for class_mask in (is_toxic[text_ids], ~is_toxic[text_ids])
    )
    prior = is_toxic[text_ids].mean()
    toxic_rate = (toxic_counts + 0.01) / (toxic_counts + clean_counts + 0.02)
    log_likelihood_ratio = toxic_counts * np.log(
        toxic_rate / prior
    ) + clean_counts * np.log((1 - toxic_rate) / (1 - prior))
    is_overrepresented = toxic_counts / prior >= _MIN_RATE_RATIO * clean_counts / (
        1 - prior
    )
    is_tested = (toxic_counts + clean_counts >= _MIN_FEATURE_COUNT) & (
        feature_values != NO_FEATURE
    )
    is_toxic_feature = (
        is_tested
        & is_overrepresented
        & (is_tested.sum() * np.exp(-log_likelihood_ratio) <= _SIGNIFICANCE_LEVEL)
    )
    return (
        is_toxic_feature[feature_ids].reshape(num_forms, -1).any(axis=1)[words.form]
        & is_toxic[words.text]
    )


def _is_near_duplicate(words: Words, num_texts: int) -> np.ndarray:
    """Flag texts in which more than half of the word trigrams occur in earlier texts."""
    form_ids = words.form
    num_forms = len(words.features)
    trigram_ids, unique_trigrams = pd.factorize(
        (form_ids[:-2] * num_forms + form_ids[1:-1]) * num_forms + form_ids[2:]
    )
    text_ids = words.text[2:]
    first_seen = np.full(len(unique_trigrams), num_texts)
    np.minimum.at(first_seen, trigram_ids, text_ids)
    return 2 * np.bincount(
        text_ids, first_seen[trigram_ids] < text_ids, num_texts
    ) > np.bincount(text_ids, minlength=num_texts)


def score_toxicity(
    docs: DataFrame, tagger: SpanTagger, *, text_column: str = "text"
) -> DataFrame:
    """Add a toxicity ``score`` between 0 and 1 and the ``toxic_spans`` of each text.

    A span covers consecutive words with a marginal of at least 0.5. It has a ``start``, an
    exclusive ``end`` (both in code points) and its maximum ``probability``. The score is a noisy-OR
    over all words: one word with probability 1 gives 0.8, and further words increase it. Marginals
    are squared so that many small probabilities don't accumulate in a long clean text.

    Only the text column is read, without truncation or a shuffle. Null texts and texts without
    words score 0 and have no spans. Duplicate rows get the same score, and empty input gives an
    empty result.
    """
    spark = docs.sparkSession
    scores = map_slices(
        spark,
        text_or_empty(text_column),
        lambda t: _score_batch(t, tagger),
        _SCORE_SCHEMA,
    )
    return with_struct_fields(docs, scores)


def _score_batch(texts: pa.Array, tagger: SpanTagger) -> pa.Array:
    encoded = texts.cast(pa.large_binary()).to_pylist()
    words = Words.of([text.decode(errors="replace") for text in encoded])
    marginals = tagger.marginals(words)
    clean_log_probs = np.log1p(-_SINGLE_TOXIC_WORD_SCORE * marginals**2)
    # Round because the low-order bits depend on which other texts are in the batch.
    scores = (1 - np.exp(np.bincount(words.text, clean_log_probs, len(texts)))).round(9)

    toxic_indices = np.flatnonzero(marginals >= _SPAN_MARGINAL_THRESHOLD)
    is_span_start = (np.diff(toxic_indices, prepend=-2) > 1) | ~words.follows[
        toxic_indices
    ]
    first = toxic_indices[is_span_start]
    last = toxic_indices[np.roll(is_span_start, -1)]
    span_probs = np.maximum.reduceat(
        marginals[toxic_indices], np.flatnonzero(is_span_start)
    ).round(9)
    spans = pa.StructArray.from_arrays(
        [words.start[first], words.end[last], span_probs],
        ["start", "end", "probability"],
    )
    offsets = np.searchsorted(words.text[first], np.arange(len(texts) + 1))
    return pa.StructArray.from_arrays(
        [scores, pa.ListArray.from_arrays(offsets, spans)], ["score", "toxic_spans"]
    )
