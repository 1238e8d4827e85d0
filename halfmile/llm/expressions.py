"""Column expressions shared by the text operators, using only built-in Spark functions."""

import json
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import Column
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once. Spark would otherwise recompute it per element inside a lambda."""
    return F.transform(F.array(value), lambda bound_value: body(bound_value))[0]


def split_words(text: Column, pattern: str = WORD) -> Column:
    """Tokenize text into words, splitting on ASCII whitespace by default. Null yields an empty array."""
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(pattern), 0)


def sliding_windows(
    items: Column, width: int, combine: Callable[..., Column]
) -> Column:
    """Apply `combine` to each window of `width` consecutive elements. A shorter array yields no windows."""

    def build_windows(array: Column) -> Column:
        starts = F.when(
            F.size(array) >= width, F.sequence(F.lit(0), F.size(array) - width)
        ).otherwise(F.array())
        return F.transform(
            starts,
            lambda start: combine(*(array[start + offset] for offset in range(width))),
        )

    return let(items, build_windows)


def merge_windows(starts: Column, width: int) -> Column:
    """Merge windows of a fixed `width` at distinct `starts` into sorted, disjoint spans (`start`, `length`)."""

    def merge(sorted_starts: Column) -> Column:
        def find_boundaries(direction: int) -> Column:
            return F.filter(
                sorted_starts,
                lambda pos, i: F.ifnull(
                    F.abs(F.get(sorted_starts, i + direction) - pos) > width,
                    F.lit(True),
                ),
            )

        def build_span(first: Column, last: Column) -> Column:
            return F.struct(
                first.alias("start"), (last - first + width).alias("length")
            )

        return F.zip_with(find_boundaries(-1), find_boundaries(1), build_span)

    return let(F.sort_array(starts), merge)


def merge_spans(spans: Column) -> Column:
    """Merge variable-length spans (`start`, `length`) into sorted, disjoint spans.

    Starts and ends are sorted independently; there is a gap wherever an end precedes the next start.
    """

    def merge(starts: Column, ends: Column) -> Column:
        merged_starts = F.filter(
            starts, lambda start, i: F.ifnull(F.get(ends, i - 1) < start, F.lit(True))
        )
        merged_ends = F.filter(
            ends, lambda end, i: F.ifnull(end < F.get(starts, i + 1), F.lit(True))
        )
        return F.zip_with(
            merged_starts,
            merged_ends,
            lambda start, end: F.struct(
                start.alias("start"), (end - start).alias("length")
            ),
        )

    def sort_and_merge(bound_spans: Column) -> Column:
        ends = F.sort_array(
            F.transform(bound_spans, lambda span: span["start"] + span["length"])
        )
        return let(
            F.sort_array(bound_spans["start"]),
            lambda starts: let(ends, partial(merge, starts)),
        )

    return let(spans, sort_and_merge)


def total_length(spans: Column) -> Column:
    return F.aggregate(
        spans, F.lit(0).cast("long"), lambda total, span: total + span["length"]
    )


def long_array(values: Sequence[int]) -> Column:
    """Build a constant bigint array, sending all values to the JVM in a single call."""
    return F.from_json(
        F.lit(json.dumps([int(value) for value in values])), "array<bigint>"
    )


def bucket_index(value: Column, bounds: Sequence[int]) -> Column:
    """Count the ascending `bounds` that are at most `value`, using binary search. Returns 0 for null."""
    return search_sorted(value, long_array(bounds), len(bounds))


def search_sorted(value: Column, sorted_array: Column, length: int) -> Column:
    """Compute `bucket_index` over an ascending array column with `length` elements of any type."""
    steps = long_array([1 << bit for bit in reversed(range(length.bit_length()))])
    return F.aggregate(
        steps.cast("array<int>"),
        F.lit(0),
        lambda index, step: F.when(
            F.get(sorted_array, index + step - 1) <= value, index + step
        ).otherwise(index),
    )
