"""Helpers for building complex per-row expressions using only built-in Spark functions."""

import json
import operator
from collections.abc import Callable
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    call_function,
    coalesce,
    col,
    from_json,
    get,
    greatest,
    length,
    lit,
    log2,
    octet_length,
    regexp_extract_all,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
    zeroifnull,
    zip_with,
)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once per row.

    Spark otherwise re-evaluates an expression at every reference, and per element inside a lambda.
    """
    return transform(array(value), lambda bound: body(bound))[0]


def nested_literal(value: Any, data_type: str) -> Column:
    """Encode nested lists and dicts as a single literal, regardless of their size."""
    return from_json(lit(json.dumps(value)), data_type)


def text_or_empty(column: str) -> Column:
    """Return ``column`` with nulls replaced by empty strings."""
    return coalesce(col(column), lit(""))


def text_bytes(value: Column) -> Column:
    """Return the size in bytes of ``value`` cast to a string, or 0 if it is null."""
    return zeroifnull(octet_length(value.cast("string")))


def prefix_scan(
    values: Column, combine: Callable[[Column, Column], Column] = operator.add
) -> Column:
    """Compute the inclusive prefix scan of an array using an associative ``combine`` function.

    Each pass doubles the range covered by each running total. Appending to an accumulator instead
    would copy it for every element, which takes quadratic time.
    """

    def scan_step(totals: Column, step: Column) -> Column:
        offset = call_function("shiftleft", lit(1), step)

        def update_total(total: Column, i: Column) -> Column:
            return when(i >= offset, combine(get(totals, i - offset), total)).otherwise(
                total
            )

        return transform(totals, update_total)

    def run_scan(initial: Column) -> Column:
        last_step = log2(greatest(size(initial), lit(1))).cast("int")
        return aggregate(sequence(lit(0), last_step), initial, scan_step)

    return let(values, run_scan)


def match_spans(
    text: Column,
    pattern: Column,
    group: Column | int = 0,
    measure: Callable[[Column], Column] = length,
) -> Column:
    """Return ``start`` and exclusive ``end`` of ``group`` in each leftmost, non-overlapping match.

    Matches must be non-empty, and ``group`` must end where its match ends. ``measure`` returns the
    length of a string in the unit used for offsets. ``match_start`` is the start of the full match.
    """

    def build_span(lengths: Column, end: Column) -> Column:
        start = end - lengths[0]
        match_start = end - lengths[1]
        return struct(
            start.alias("start"), end.alias("end"), match_start.alias("match_start")
        )

    def locate_matches(matches: Column) -> Column:
        gaps = F.slice(split(text, pattern), 1, size(matches))
        end_offsets = prefix_scan(
            zip_with(gaps, matches, lambda gap, match: measure(gap) + measure(match))
        )
        captures = regexp_extract_all(text, pattern, group)
        lengths = zip_with(
            captures,
            matches,
            lambda capture, match: array(measure(capture), measure(match)),
        )
        spans = zip_with(lengths, end_offsets, build_span)
        return when(size(matches) > 0, spans).otherwise(array())

    return let(regexp_extract_all(text, pattern, 0), locate_matches)


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {name.lower() for name in df.columns}
    name = f"_{base_name}"
    while name in existing_names:
        name += "_"
    return name


def with_struct_fields(df: DataFrame, struct_expr: Column) -> DataFrame:
    """Evaluate ``struct_expr`` once per row and add each of its fields as a column."""
    temp_column = unique_column_name(df, "fields")
    df = df.withColumn(temp_column, struct_expr)
    names = df.schema[temp_column].dataType.names
    return df.withColumns({name: col(temp_column)[name] for name in names}).drop(
        temp_column
    )
