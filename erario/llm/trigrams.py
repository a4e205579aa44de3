"""Inverted trigram index for prefiltering the texts that a regular expression may match.

Every match of ``api_?key`` contains the trigrams of either ``apikey`` or ``api_key``. Such queries
are derived from the regex syntax tree and evaluated against posting lists (Cox, 2012).
"""

import operator
from collections.abc import Collection, Iterable, Mapping
from dataclasses import dataclass
from functools import reduce
from itertools import groupby
from re import _constants as syntax
from re import _parser

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    bit_or,
    broadcast,
    col,
    explode_outer,
    isnotnull,
    lit,
    lower,
    regexp_extract_all,
    size,
    when,
)

from erario.sources.literals import create_literal_df

# A text satisfies a query if it contains all trigrams of at least one clause (an OR of ANDs).
Query = frozenset[frozenset[str]]
ANY_TEXT: Query = frozenset({frozenset()})

_MAX_EXACT_STRINGS = 16
_MAX_CHAR_CLASS_SIZE = 6
_MAX_CLAUSES = 64
_CHARS_BY_FREQUENCY = " eatinsrolhdcumpgfbyvwkxjqz"
_REPEAT_OPCODES = (syntax.MAX_REPEAT, syntax.MIN_REPEAT, syntax.POSSESSIVE_REPEAT)


def trigram_query(pattern: str) -> Query:
    """Build a lowercase trigram query that every text matching ``pattern`` satisfies.

    Returns ``ANY_TEXT`` if the pattern has no required trigrams.
    """
    return _analyze_sequence(_parser.parse(pattern))[1]


def selective_trigrams(queries: Iterable[Query], per_clause: int = 2) -> frozenset[str]:
    """Select the trigrams of each clause that are likely to be rarest in prose.

    They filter out almost as many texts as the full clause would, with far fewer postings.
    """

    def rarity_key(trigram: str) -> tuple[int, str]:
        return (
            sum((_CHARS_BY_FREQUENCY + char).index(char) for char in trigram),
            trigram,
        )

    clauses = (clause for query in queries for clause in query)
    return frozenset().union(
        *(sorted(clause, key=rarity_key)[-per_clause:] for clause in clauses)
    )


def _analyze_sequence(nodes: Iterable) -> tuple[set[str] | None, Query]:
    """Return a sequence's exact match set (None if unknown or too large) and its trigram query."""
    strings, query, is_exact = {""}, ANY_TEXT, True
    for opcode, argument in nodes:
        node_strings, node_query = _analyze_node(opcode, argument)
        if (
            node_strings is not None
            and len(strings) * len(node_strings) <= _MAX_EXACT_STRINGS
        ):
            strings = {prefix + suffix for prefix in strings for suffix in node_strings}
        else:
            query = _and_queries(
                _and_queries(query, _query_from_strings(strings)), node_query
            )
            strings, is_exact = node_strings or {""}, False
    return strings if is_exact else None, _and_queries(
        query, _query_from_strings(strings)
    )


def _analyze_node(opcode, argument) -> tuple[set[str] | None, Query]:
    if opcode is syntax.LITERAL and argument < 128:
        return {chr(argument).lower()}, ANY_TEXT
    if opcode is syntax.SUBPATTERN:
        return _analyze_sequence(argument[-1])
    if opcode is syntax.BRANCH:
        return _analyze_alternation(
            [_analyze_sequence(branch) for branch in argument[1]]
        )
    if opcode is syntax.IN and len(argument) <= _MAX_CHAR_CLASS_SIZE:
        return _analyze_alternation([_analyze_node(*member) for member in argument])
    if opcode in _REPEAT_OPCODES:
        min_repeats, max_repeats, body = argument
        if (min_repeats, max_repeats) == (0, 1):
            return _analyze_alternation(
                [_analyze_sequence(body), _analyze_sequence([])]
            )
        return None, _analyze_sequence(body)[1] if min_repeats else ANY_TEXT
    if opcode in (syntax.AT, syntax.ASSERT, syntax.ASSERT_NOT):
        return {""}, ANY_TEXT
    return None, ANY_TEXT


def _analyze_alternation(
    branches: list[tuple[set[str] | None, Query]],
) -> tuple[set[str] | None, Query]:
    string_sets, queries = zip(*branches)
    or_query = _simplify_clauses(clause for query in queries for clause in query)
    return None if None in string_sets else set().union(*string_sets), or_query


def _query_from_strings(strings: set[str]) -> Query:
    return _simplify_clauses(
        frozenset(text[i : i + 3] for i in range(len(text) - 2)) for text in strings
    )


def _and_queries(left: Query, right: Query) -> Query:
    if len(left) * len(right) > _MAX_CLAUSES:
        return left  # Safe to relax: dropping a condition can only add candidates.
    return _simplify_clauses(a | b for a in left for b in right)


def _simplify_clauses(clauses: Iterable[frozenset[str]]) -> Query:
    clauses = set(clauses)
    return frozenset(
        clause for clause in clauses if not any(other < clause for other in clauses)
    )


@dataclass(frozen=True)
class TrigramIndex:
    """Inverted index over ``trigrams``, with ``postings`` rows of ``trigram`` and ``doc_key``.

    The postings are a regular table and can be persisted to serve queries without rescanning text.
    """

    postings: DataFrame
    trigrams: frozenset[str]

    @classmethod
    def build(
        cls, docs: DataFrame, key: Column, text: Column, trigrams: Collection[str]
    ) -> "TrigramIndex":
        """Build a case-insensitive index of ``trigrams`` over the full text of each document."""
        # Three character classes reject most positions much faster than the trie's branches would.
        char_classes = "".join(
            f"[{_hex_escape(sorted(set(chars)))}]" for chars in zip(*trigrams)
        )
        pattern = lit(
            f"(?={char_classes})(?=({_build_trie_regex(trigrams)}))"
            if trigrams
            else "((?!))"
        )
        matches = array_distinct(regexp_extract_all(lower(text), pattern, 1))
        keyed_df = docs.select(key.alias("doc_key"), matches.alias("found"))
        # explode_outer stops Spark from recomputing the trigrams for an inferred non-empty filter.
        postings = keyed_df.select(explode_outer("found").alias("trigram"), "doc_key")
        return cls(postings.filter(isnotnull("trigram")), frozenset(trigrams))

    def answerable(self, query: Query) -> Query:
        """Restrict ``query`` to the indexed trigrams."""
        return _simplify_clauses(clause & self.trigrams for clause in query)

    def candidates(self, queries: Mapping[str, Query]) -> DataFrame:
        """Return each ``doc_key`` that satisfies any of ``queries``, with the matching ``names``.

        All posting lists are intersected in one aggregation: each trigram is assigned a bit, the
        bits are ORed into a bitset per document, and each clause is tested as a bitmask.
        """
        queries = {name: self.answerable(query) for name, query in queries.items()}
        if ANY_TEXT in queries.values():
            raise ValueError("a query without indexed trigrams needs a full scan")
        trigrams = sorted(
            {trigram for query in queries.values() for c in query for trigram in c}
        )
        trigram_bits = {
            trigram: (i // 63, 1 << i % 63) for i, trigram in enumerate(trigrams)
        }
        terms = [(trigram, *trigram_bits[trigram]) for trigram in trigrams]
        terms = create_literal_df(
            self.postings.sparkSession, terms, "trigram string, word int, bit long"
        )
        bitset_aggs = [
            bit_or(when(col("word") == word, col("bit"))).alias(f"word_{word}")
            for word in range(len(trigrams) // 63 + 1)
        ]
        bitsets = (
            self.postings.join(broadcast(terms), "trigram")
            .groupBy("doc_key")
            .agg(*bitset_aggs)
        )

        def matches_clause(clause: frozenset[str]) -> Column:
            by_word = groupby(
                sorted(map(trigram_bits.get, clause)), key=operator.itemgetter(0)
            )
            masks = {word: sum(bit for _, bit in bits) for word, bits in by_word}
            conditions = [
                col(f"word_{word}").bitwiseAND(mask) == mask
                for word, mask in masks.items()
            ]
            return reduce(operator.and_, conditions)

        query_matches = [
            when(
                reduce(operator.or_, map(matches_clause, sorted(query, key=sorted))),
                name,
            )
            for name, query in queries.items()
        ]
        names = array_compact(array(*query_matches).cast("array<string>"))
        return bitsets.select("doc_key", names.alias("names")).filter(size("names") > 0)


def _hex_escape(chars: Iterable[str]) -> str:
    return "".join(rf"\x{ord(char):02x}" for char in chars)


def _build_trie_regex(strings: Collection[str]) -> str:
    """Build a trie regex that matches any of the equal-length ASCII ``strings`` in one pass."""
    branches = []
    for first_char, group in groupby(sorted(strings), key=operator.itemgetter(0)):
        suffixes = [text[1:] for text in group]
        branches.append(
            _hex_escape(first_char)
            + (_build_trie_regex(suffixes) if suffixes[0] else "")
        )
    return branches[0] if len(branches) == 1 else f"(?:{'|'.join(branches)})"
