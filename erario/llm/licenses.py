"""License detection with prioritized signatures and a keyword prefilter, without UDFs."""

from collections.abc import Sequence
from dataclasses import asdict

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    array_max,
    arrays_overlap,
    coalesce,
    concat_ws,
    exists,
    flatten,
    get,
    greatest,
    lit,
    lower,
    octet_length,
    regexp_extract_all,
    replace,
    size,
    sort_array,
    struct,
    transform,
    when,
    zeroifnull,
)

from erario.llm.expressions import (
    nested_literal,
    let,
    match_spans,
    prefix_scan,
    text_or_empty,
    with_struct_fields,
)
from erario.llm.license_signatures import NO_LICENSE, SIGNATURES, Signature

# Digits, lowercase letters and all non-ASCII characters. A negated class is much slower in Java.
_WORD = r"[a-z0-9\x{80}-\x{10FFFF}]+"
_SIGNATURES_SCHEMA = (
    "array<struct<priority int, label string, keywords array<string>, pattern string, "
    "confidence double, evidence string>>"
)


def scan_licenses(
    docs: DataFrame,
    signatures: Sequence[Signature] = SIGNATURES,
    *,
    text_column: str = "text",
) -> DataFrame:
    """Detect licenses, adding ``n_words``, ``detections``, ``licenses`` and ``score`` columns.

    ``detections`` lists every signature match with its ``label``, ``evidence``, ``confidence`` and
    zero-based word offsets ``start`` and ``end`` (exclusive). A signature runs only on texts that
    contain one of its keywords. ``licenses`` lists the detections left after resolving overlaps:
    nested matches are suppressed, and the earlier signature takes priority for identical or partly
    overlapping spans. For example, "Lesser General Public License" is not also reported as the GPL.
    ``score`` is the highest confidence in ``licenses``, or 0 if there are none.

    Each row is scanned independently and in full, without a shuffle. Duplicate rows get identical
    results, and empty input gives empty output. Null and empty texts have no words or detections.
    """
    signature_array = nested_literal(
        [
            {
                **asdict(signature),
                "priority": i,
                "pattern": f"(?<![^ ])(?:{signature.pattern}) ",
            }
            for i, signature in enumerate(signatures)
        ],
        _SIGNATURES_SCHEMA,
    )
    keywords = nested_literal(
        sorted({word for s in signatures for word in s.keywords}), "array<string>"
    )

    def prefilter(keyword_hits: Column) -> Column:
        candidates = F.filter(
            signature_array, lambda s: arrays_overlap(s["keywords"], keyword_hits)
        )
        return when(size(keyword_hits) > 0, candidates).otherwise(array())

    def scan(words: Column, candidates: Column) -> Column:
        def build_result(detections: Column) -> Column:
            return struct(
                size(words).cast("long").alias("n_words"),
                detections.alias("detections"),
                _resolve_overlaps(detections, size(candidates)).alias("licenses"),
            )

        normalized_text = when(size(candidates) > 0, concat_ws(" ", words, lit("")))
        return let(
            let(normalized_text, lambda text: _match_signatures(text, candidates)),
            build_result,
        )

    def scan_words(words: Column) -> Column:
        return let(
            let(array_intersect(words, keywords), prefilter),
            lambda candidates: scan(words, candidates),
        )

    all_words = regexp_extract_all(lower(text_or_empty(text_column)), lit(_WORD), 0)
    score = coalesce(array_max("licenses.confidence"), lit(0.0))
    return with_struct_fields(docs, let(all_words, scan_words)).withColumn(
        "score", score
    )


def _match_signatures(normalized_text: Column, signatures: Column) -> Column:
    """Return all matches, sorted by start offset, then longest first, then by priority.

    Every word in ``normalized_text`` must be followed by a single space.
    """

    def count_words(segment: Column) -> Column:
        return octet_length(segment) - octet_length(replace(segment, lit(" ")))

    def find_matches(signature: Column) -> Column:
        return transform(
            match_spans(normalized_text, signature["pattern"], measure=count_words),
            lambda span: struct(
                span["start"].alias("start"),
                (-span["end"]).alias("longest_first"),
                signature["priority"].alias("priority"),
                span["end"].alias("end"),
                *[
                    signature[name].alias(name)
                    for name in ("label", "evidence", "confidence")
                ],
            ),
        )

    sorted_matches = sort_array(flatten(transform(signatures, find_matches)))
    return transform(
        sorted_matches, lambda detection: detection.dropFields("longest_first")
    )


def _resolve_overlaps(detections: Column, n_signatures: Column) -> Column:
    """Drop nested detections, then negations and those overlapped by a higher-priority match."""

    def drop_nested(max_ends: Column) -> Column:
        return F.filter(
            detections, lambda span, i: span["end"] > zeroifnull(get(max_ends, i - 1))
        )

    def filter_by_priority(spans: Column) -> Column:
        def should_keep(span: Column, i: Column) -> Column:
            def takes_priority(other: Column) -> Column:
                overlaps = (other["start"] < span["end"]) & (
                    span["start"] < other["end"]
                )
                return overlaps & (other["priority"] < span["priority"])

            # Checking neighbors is enough: an overlapping span must cover this span's first or last
            # word, and each signature matches a given word at most once.
            neighbors = F.slice(
                spans, greatest(i + 1 - n_signatures, lit(1)), 2 * n_signatures
            )
            return (span["label"] != NO_LICENSE) & ~exists(neighbors, takes_priority)

        return F.filter(spans, should_keep)

    return let(
        let(prefix_scan(detections["end"], greatest), drop_nested), filter_by_priority
    )
