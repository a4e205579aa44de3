"""Detect and redact credentials with regex rules, using a trigram index as a prefilter."""

from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_join,
    col,
    concat,
    decode,
    element_at,
    encode,
    flatten,
    get,
    greatest,
    length,
    lit,
    size,
    sort_array,
    struct,
    substring,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from erario.llm.expressions import (
    nested_literal,
    let,
    match_spans,
    prefix_scan,
    unique_column_name,
    text_or_empty,
)
from erario.llm.trigrams import (
    ANY_TEXT,
    TrigramIndex,
    selective_trigrams,
    trigram_query,
)
from erario.operators.lookups import BROADCAST_BYTES, prepare_lookup_table

REDACTED = "[REDACTED]"


@dataclass(frozen=True)
class SecretRule:
    """Detection rule for one kind of secret. ``pattern`` must be valid in both Java and Python.

    Capture group ``group`` holds the secret and must end where the match ends. Secrets shorter
    than ``min_length`` characters are ignored. The reported span covers the secret or, with
    ``whole_match``, the entire match, such as an assignment including its keyword.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1
    whole_match: bool = False


_ASSIGNED_VALUE = r"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""

GENERIC_RULES = (
    SecretRule(
        "assign", "(?i)(password|passwd|secret|token|api_?key)" + _ASSIGNED_VALUE, 2, 6
    ),
    SecretRule("access", "AKIA[A-Z0-9]+", min_length=20),
    SecretRule("hex", "[0-9a-f]{24,}"),
)
# The published formats of widely used keys and tokens.
FORMAT_RULES = (
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----[A-Za-z0-9+/=\s]*(?:-----END [A-Z ]{1,40}-----)?",
    ),
    SecretRule("jwt", r"(?<![\w-])eyJ[\w-]{8,}\.eyJ[\w-]{8,}\.[\w-]{8,}"),
    SecretRule("bearer", r"(?i)\bbearer ([A-Za-z0-9._~+/-]{24,}=*)", group=1),
    SecretRule("url_password", r"://[^\s:/@]{1,64}:([^\s/@]{3,128})(?=@)", group=1),
    SecretRule("github", r"\bgh[pousr]_[A-Za-z0-9]{36,}|\bgithub_pat_\w{40,}"),
    SecretRule("gitlab", r"\bglpat-[\w-]{20,}"),
    SecretRule("slack", r"\bxox[a-s]-[A-Za-z0-9-]{20,}"),
    SecretRule("stripe", r"\b[rs]k_live_[A-Za-z0-9]{20,}"),
    SecretRule("google", r"\bAIza[\w-]{35}"),
    SecretRule("npm", r"\bnpm_[A-Za-z0-9]{36}"),
    SecretRule("pypi", r"\bpypi-[\w-]{60,}"),
    SecretRule("sendgrid", r"\bSG\.[\w-]{22}\.[\w-]{43}"),
)
RULES = GENERIC_RULES + FORMAT_RULES


def build_secret_index(
    docs: DataFrame,
    rules: Sequence[SecretRule] = RULES,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> TrigramIndex:
    """Index all documents by the most selective trigrams that ``rules`` require."""
    trigrams = selective_trigrams(trigram_query(rule.pattern) for rule in rules)
    key = _doc_key(id_column, text_column)
    return TrigramIndex.build(docs, key, text_or_empty(text_column), trigrams)


def scan_secrets(
    docs: DataFrame,
    rules: Sequence[SecretRule] = RULES,
    *,
    index: TrigramIndex | None = None,
    id_column: str = "doc_id",
    text_column: str = "text",
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Add a ``secrets`` array of ``kind``, ``start`` and exclusive ``end`` (code point offsets).

    Each rule runs only on its candidate documents from the index; a rule with no required trigrams
    runs on all documents. Pass an ``index`` built on the same documents to reuse it. Matches of the
    same kind never overlap, but different kinds may. Matches are sorted by start, then rule order.

    Null and empty texts have no secrets. Texts are not truncated. Null and duplicate ids are safe,
    since each candidate is verified against its own text. Empty input gives an empty result.
    """
    if len({rule.kind for rule in rules}) < len(rules):
        raise ValueError("every rule needs a kind of its own")
    index = index or build_secret_index(
        docs, rules, id_column=id_column, text_column=text_column
    )
    queries = {
        rule.kind: index.answerable(trigram_query(rule.pattern)) for rule in rules
    }
    indexed = {kind: query for kind, query in queries.items() if query != ANY_TEXT}

    key_column = unique_column_name(docs, "key")
    kinds_column = unique_column_name(docs, "kinds")
    candidates = index.candidates(indexed).toDF(key_column, kinds_column)
    candidates = prepare_lookup_table(
        candidates, 24 * size(kinds_column), broadcast_bytes
    )
    all_rules = nested_literal(
        [
            {**asdict(r), "place": i, "always": r.kind not in indexed}
            for i, r in enumerate(rules)
        ],
        "array<struct<kind string, pattern string, group int, min_length int, place int, "
        "whole_match boolean, always boolean>>",
    )
    applicable_rules = F.filter(
        all_rules, lambda r: r["always"] | array_contains(kinds_column, r["kind"])
    )
    return (
        docs.join(
            candidates, _doc_key(id_column, text_column) == col(key_column), "left"
        )
        .withColumn(
            "secrets", _match_secret_rules(text_or_empty(text_column), applicable_rules)
        )
        .drop(key_column, kinds_column)
    )


def _doc_key(id_column: str, text_column: str) -> Column:
    return xxhash64(id_column, text_column)


def _match_secret_rules(text: Column, rules: Column) -> Column:
    def match_rule(rule: Column) -> Column:
        def build_match(span: Column) -> Column:
            start = when(rule["whole_match"], span["match_start"]).otherwise(
                span["start"]
            )
            field_sources = {"place": rule, "end": span, "kind": rule}
            other_fields = [
                source[name].alias(name) for name, source in field_sources.items()
            ]
            return struct(start.alias("start"), *other_fields)

        spans = match_spans(text, rule["pattern"], rule["group"])
        valid_spans = F.filter(
            spans, lambda s: s["end"] - s["start"] >= rule["min_length"]
        )
        return transform(valid_spans, build_match)

    sorted_matches = sort_array(flatten(transform(rules, match_rule)))
    return transform(
        sorted_matches,
        lambda m: struct(*[m[n].alias(n) for n in ("kind", "start", "end")]),
    )


def redact(text: Column, secrets: Column, replacement: str = REDACTED) -> Column:
    """Replace the ``secrets`` in ``text`` with ``replacement``, merging overlapping spans.

    Null text and text without secrets are returned unchanged.
    """

    def replace_spans(utf32: Column, max_ends: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            # The decoder strips a leading byte order mark. Prepend one to preserve any in the text.
            bom = lit(b"\x00\x00\xfe\xff")
            return decode(
                concat(bom, substring(utf32, 4 * start + 1, 4 * (end - start))),
                "UTF-32",
            )

        def redact_segment(secret: Column, i: Column) -> Column:
            prev_end = zeroifnull(get(max_ends, i - 1))
            segment = concat(slice_text(prev_end, secret["start"]), lit(replacement))
            return when(secret["start"] >= prev_end, segment)

        tail = slice_text(element_at(max_ends, -1), length(text))
        return concat(array_join(transform(secrets, redact_segment), ""), tail)

    # UTF-32 has four bytes per code point, so slicing doesn't need to scan the preceding text.
    redacted = let(
        encode(text, "UTF-32"),
        lambda utf32: let(
            prefix_scan(secrets["end"], greatest),
            lambda max_ends: replace_spans(utf32, max_ends),
        ),
    )
    return when(size(secrets) > 0, redacted).otherwise(text)
