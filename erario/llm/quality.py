"""Threshold-based text quality rules, compiled into a single projection of built-in functions."""

from collections.abc import Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    concat_ws,
    get,
    length,
    lit,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    rtrim,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from erario.llm.expressions import let, text_or_empty, with_struct_fields

REPEAT_WINDOW = 8
_WORD = r"[^\x20\x09-\x0D]+"
_SYMBOL = r"[#*$%&|<>]"

# The most common function words in English, German, French, Spanish and Portuguese.
STOP_WORDS = frozenset("""
    the of and to a in is that it for was on with as be by are this at from or an not have
    der die und in den von zu das sich mit des auf für ist im nicht dem ein eine als auch
    de la le et les en des un du une que est pour par dans avec qui pas sur au il ce
    de la que el en y los las se del un por con no una su para es al lo como más
    de a o que e do da em um para com não uma os no se na por mais as dos
    """.split())


@dataclass(frozen=True)
class Threshold:
    """Inclusive bounds on a ``text_counts`` field, or on its ratio to the field ``per``.

    The rule is skipped for texts with fewer than ``from_words`` words, whose ratios are
    unreliable, and when the denominator ``per`` is zero.
    """

    name: str
    count: str
    per: str | None = None
    least: float | None = None
    most: float | None = None
    from_words: int = 0

    def is_broken(self, counts: Column) -> Column:
        """Return whether a text with these counts violates the threshold."""
        count = counts[self.count]
        value = try_divide(count, counts[self.per]) if self.per else count
        out_of_bounds = (value < lit(self.least)) | (value > lit(self.most))
        return out_of_bounds & (counts["n_words"] >= self.from_words)


PROSE_RULES = (
    Threshold("too_short", "n_words", least=20),
    Threshold("repeated_passages", "n_repeat_words", per="n_words", most=0.3),
    Threshold("word_length", "word_chars", per="n_words", least=3, most=12),
    Threshold("symbols", "n_symbols", per="n_words", most=0.1),
    Threshold("capitals", "n_capitals", per="word_chars", most=0.5),
    Threshold("digits", "n_digits", per="word_chars", most=0.4),
    Threshold(
        "few_stop_words", "n_stop_words", per="n_words", least=0.02, from_words=50
    ),
    Threshold("repeated_lines", "n_dup_lines", per="n_lines", most=0.4),
    Threshold("bullet_lines", "n_bullet_lines", per="n_lines", most=0.9),
    Threshold(
        "cut_off_lines", "n_ellipsis_lines", per="n_lines", most=0.5, from_words=50
    ),
    Threshold("short_lines", "n_words", per="n_lines", least=3),
)


def apply_quality_rules(
    docs: DataFrame,
    rules: Sequence[Threshold] = PROSE_RULES,
    *,
    text_column: str = "text",
    stop_words: Collection[str] = STOP_WORDS,
) -> DataFrame:
    """Add each text's counts, its ``failed_rules`` and a ``kept`` flag set if no rule failed.

    Rows are evaluated independently, without a shuffle. Duplicate rows get identical results, and
    empty input gives empty output. Null text is treated as empty, so all its counts are zero. Texts
    are scanned in full, in near-linear time. Pass ``stop_words`` to support other languages.
    """

    def evaluate_rules(counts: Column) -> Column:
        violations = array(*[when(rule.is_broken(counts), rule.name) for rule in rules])
        failed = array_compact(violations.cast("array<string>"))
        return counts.withField("failed_rules", failed).withField(
            "kept", size(failed) == 0
        )

    return with_struct_fields(
        docs, let(text_counts(text_or_empty(text_column), stop_words), evaluate_rules)
    )


def text_counts(text: Column, stop_words: Collection[str] = STOP_WORDS) -> Column:
    """Return a struct of the counts that quality rules can check.

    Words are split on ASCII whitespace. Lines are split on line feeds, and blank lines are
    ignored. The uppercase letter and digit counts cover ASCII only.
    """
    stop_word_forms = sorted(
        {form for word in stop_words for form in (word, word.capitalize())}
    )

    def count_chars(pattern: str) -> Column:
        return octet_length(text) - octet_length(regexp_replace(text, pattern, ""))

    def build_counts(words: Column, lines: Column) -> Column:
        def count_matching_lines(pattern: str) -> Column:
            return size(F.filter(lines, lambda line: line.rlike(pattern)))

        def ends_with_ellipsis(line: Column) -> Column:
            return line.endswith("...") | line.endswith("…")

        trimmed = transform(lines, lambda line: rtrim(line, lit(" \t\r")))
        counts = {
            "n_words": size(words),
            "word_chars": length(concat_ws("", words)),
            "n_symbols": count_chars(_SYMBOL),
            "n_capitals": count_chars("[A-Z]"),
            "n_digits": count_chars("[0-9]"),
            "n_stop_words": size(
                F.filter(words, lambda word: word.isin(stop_word_forms))
            ),
            "n_repeat_words": _count_words_in_repeated_windows(words),
            "n_lines": size(lines),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_bullet_lines": count_matching_lines(r"^\s*[-*•‣▪]\s"),
            "n_ellipsis_lines": size(F.filter(trimmed, ends_with_ellipsis)),
        }
        return struct(
            *[value.cast("long").alias(name) for name, value in counts.items()]
        )

    all_words = regexp_extract_all(text, lit(_WORD), 0)
    all_lines = F.filter(split(text, "\n"), lambda line: line.rlike(_WORD))
    return let(
        all_words,
        lambda words: let(all_lines, lambda lines: build_counts(words, lines)),
    )


def _count_words_in_repeated_windows(words: Column) -> Column:
    """Count the words covered by duplicate n-grams of ``REPEAT_WINDOW`` words.

    Most texts take a fast path: if all n-gram hashes are distinct, there are no duplicates.
    Otherwise, the n-grams themselves are sorted so that duplicates are adjacent.
    """
    n_windows = size(words) - (REPEAT_WINDOW - 1)
    starts = sequence(lit(1), n_windows)
    hashes = transform(
        starts, lambda start: xxhash64(F.slice(words, start, REPEAT_WINDOW))
    )

    def build_ngram(start: Column) -> Column:
        passage = concat_ws(" ", F.slice(words, start, REPEAT_WINDOW))
        return struct(passage.alias("passage"), start.alias("start"))

    def find_duplicate_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, i: Column) -> Column:
            return ngram["passage"].isin(
                *[get(sorted_ngrams, i + offset)["passage"] for offset in (-1, 1)]
            )

        return sort_array(F.filter(sorted_ngrams, is_duplicate)["start"])

    def count_covered_words(duplicate_starts: Column) -> Column:
        def count_new_words(start: Column, i: Column) -> Column:
            return F.least(start - get(duplicate_starts, i - 1), lit(REPEAT_WINDOW))

        return aggregate(
            transform(duplicate_starts, count_new_words), lit(0), lambda acc, x: acc + x
        )

    exact_count = let(
        let(sort_array(transform(starts, build_ngram)), find_duplicate_starts),
        count_covered_words,
    )
    all_distinct = size(array_distinct(hashes)) == n_windows
    return when(n_windows < 2, 0).when(all_distinct, 0).otherwise(exact_count)
