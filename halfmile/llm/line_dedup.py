"""Removal of boilerplate as repeated runs of lines (Raffel et al., 2020), in built-in functions only."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from halfmile.llm.expressions import (
    WORD,
    let,
    merge_windows,
    sliding_windows,
    total_length,
)
from halfmile.llm.rows import (
    document_key,
    pack_columns,
    unpack_columns,
    with_group_totals,
)


def remove_repeated_lines(docs: DataFrame, window_lines: int = 3) -> DataFrame:
    """Remove every line in a window of `window_lines` consecutive lines that has occurred before.

    Lines end at a line feed and are compared exactly, through a 128-bit hash of the window. Before
    means in a document with a smaller `doc_id`, or higher up in the same one. Windows are judged on
    the input, and those without any word are left alone. Replaces `text` by the remaining lines, and
    adds `n_lines`, `n_removed_lines` and the merged `removed_spans` (`start` from 0, `length`).

    A null text stays null and has no lines. Null ids come last, and different texts under one id are
    ordered by their hash. Rows with the same id and text are one document, and get the same result.
    Texts of any length are taken whole. Results replace columns of their names; an empty table stays empty.
    """
    if window_lines < 1:
        raise ValueError("A window has at least one line")
    rows = pack_columns(docs, document=document_key(), text=F.col("text"))
    lines = F.coalesce(F.split("text", "\n"), F.array())
    windows = rows.select(
        "document",
        F.posexplode(sliding_windows(lines, window_lines, _window_hash)).alias(
            "start", "hash"
        ),
    )
    repeated = with_group_totals(
        windows.filter("hash IS NOT NULL").select(
            "hash.*", F.struct("document", "start").alias("place")
        ),
        ["high", "low"],
        spread_by="place",
        having="occurrences > 1",
        first_place=("min", "place"),
        occurrences=("sum", "1"),
    )
    removals = (
        repeated.filter("place != first_place")
        .groupBy("place.document")
        .agg(merge_windows(F.collect_set("place.start"), window_lines).alias("spans"))
    )
    spans = F.coalesce("spans", F.array())
    return unpack_columns(
        rows.join(removals.hint("merge"), "document", "left"),
        text=F.when(F.isnull("spans"), F.col("text")).otherwise(
            F.array_join(_lines_outside_spans(lines, spans), "\n")
        ),
        n_lines=F.size(lines).cast("long"),
        n_removed_lines=total_length(spans),
        removed_spans=spans,
    )


def _window_hash(*lines: Column) -> Column:
    halves = F.struct(
        F.xxhash64(*lines).alias("high"), F.xxhash64(F.lit(1), *lines).alias("low")
    )
    return F.when(F.exists(F.array(*lines), lambda line: line.rlike(WORD)), halves)


def _lines_outside_spans(lines: Column, spans: Column) -> Column:
    """The lines before, between and after the spans."""

    def gaps(bound: Column) -> Column:
        starts = F.array_prepend(
            F.transform(spans, lambda span: span["start"] + span["length"]), 0
        )
        ends = F.concat(spans["start"], F.array(F.size(bound)))
        return F.flatten(
            F.zip_with(
                starts, ends, lambda start, end: F.slice(bound, start + 1, end - start)
            )
        )

    return let(lines, gaps)
