"""Maximal repeat detection and substring deduplication using prefix-partitioned suffix trees.

A prefilter first drops text that cannot be part of a repeat. Every window has an anchor (minimizer):
its half-length n-gram with the smallest hash. If the anchor occurs in no other text, neither does the
window. The remaining passages go to `suffix_trees`, whose deep internal nodes are the maximal repeats.
At each of a text's leaves, the longest repeat that also occurs in an earlier text is removed.
"""

from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfmile.llm.arrays import Words, doubling_widths, run_bounds
from halfmile.llm.census import DistinctTexts, Frequencies
from halfmile.llm.expressions import total_length, merge_spans
from halfmile.llm.rows import unpack_columns
from halfmile.llm.suffix_trees import (
    SUFFIXES_PER_GROUP,
    WindowConfig,
    leaf_visits,
    maximal_nodes,
)
from halfmile.operators.skew import salted_join
from halfmile.runtime import materialize, materialize_and_measure, release_materialized


def maximal_repeats(
    docs: DataFrame, min_words: int = 50, suffixes_per_group: int = SUFFIXES_PER_GROUP
) -> DataFrame:
    """Return the maximal repeats of at least `min_words` words that are shared by different texts.

    A repeat is maximal if extending it would lose an occurrence. Each row has the repeat's `length` in
    words, its number of `occurrences`, and the `doc_id` and `start` of the first occurrence. Exact
    duplicate texts count once, under their smallest id. Texts with only null ids are ignored.
    """
    nodes = maximal_nodes(
        _compute_leaf_visits(DistinctTexts(docs), min_words, suffixes_per_group)
    )
    return nodes.selectExpr(
        "depth AS length",
        "leaves AS occurrences",
        "first.first_id AS doc_id",
        "first.start",
    )


def remove_repeated_passages(
    docs: DataFrame, min_words: int = 50, suffixes_per_group: int = SUFFIXES_PER_GROUP
) -> DataFrame:
    """Remove every sequence of `min_words` words that also occurs in a document with a smaller id.

    Words are split on ASCII whitespace and compared without normalization. Matches are computed on the
    original input, and repeats within a single document are kept. Replaces `text` with the remaining
    text, preserving its spacing, and adds `n_words`, `n_removed` and the maximal `removed_spans`
    (zero-based `start`, `length`), all measured in words.

    A null text stays null and has no words. Rows with the same id are not deduplicated against each
    other, and rows with a null id are excluded from matching. Texts are searched in full regardless of
    length. Output columns overwrite existing columns of the same name, and empty input gives empty output.
    """
    texts = DistinctTexts(docs)
    visits = _compute_leaf_visits(texts, min_words, suffixes_per_group)
    spans_by_text = materialize(
        _text_owners(texts).join(_repeated_spans(visits), ["first_id", "tag"], "left")
    )
    release_materialized(visits)
    is_duplicate = F.coalesce(F.col("id") > F.col("first_id"), F.lit(False))
    cleaned = _make_span_remover(min_words)(
        "text", F.when(F.isnotnull("id"), F.col("spans")), is_duplicate
    )
    return unpack_columns(
        texts.attach(spans_by_text).withColumn("cut", cleaned),
        text=F.col("cut.text").cast("string"),
        n_words=F.col("cut.n_words"),
        n_removed=total_length(F.col("cut.spans")),
        removed_spans=F.col("cut.spans"),
    )


def _text_owners(texts: DistinctTexts) -> DataFrame:
    return texts.summary().select(
        "digest", "first_id", F.xxhash64("digest").alias("tag")
    )


def _compute_leaf_visits(
    texts: DistinctTexts, min_words: int, suffixes_per_group: int
) -> DataFrame:
    if min_words < 1:
        raise ValueError("A repeat has at least one word")
    owners = _text_owners(texts).filter("first_id IS NOT NULL")
    passages, metrics = materialize_and_measure(
        _anchored_passages(texts, min_words).join(owners.hint("merge"), "digest"),
        suffixes=F.sum("suffixes"),
    )
    visits = leaf_visits(
        passages,
        metrics["suffixes"] or 0,
        WindowConfig(min_words, texts.key),
        suffixes_per_group,
    )
    release_materialized(passages)
    return visits


def _repeated_spans(visits: DataFrame) -> DataFrame:
    """Return each text's merged `spans`, using the deepest ancestor each leaf shares with an earlier text."""
    deepest = (
        maximal_nodes(visits)
        .groupBy("path", "earliest")
        .agg(F.max("depth").alias("depth"))
    )
    paths = deepest.groupBy("path").agg(
        F.collect_list(F.struct("earliest", "depth")).alias("nodes")
    )
    shared_depth = (
        "nvl(array_max(filter(nodes, node -> node.earliest < first_id).depth), 0)"
    )
    repeats = salted_join(visits, paths, ["path"]).withColumn(
        "length", F.expr(f"least(depth, {shared_depth})")
    )
    spans = merge_spans(F.collect_list(F.struct("start", "length")))
    return (
        repeats.filter("length > 0")
        .groupBy("first_id", "tag")
        .agg(spans.alias("spans"))
    )


def _anchored_passages(texts: DistinctTexts, min_words: int) -> DataFrame:
    """Return the runs of windows whose anchors occur in at least two texts.

    Each row covers `suffixes` consecutive windows, beginning at word offset `start`.
    """

    def find_anchors(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the anchor hash, first window and last window of each run of windows that share an anchor."""
        anchor_words = (min_words + 1) // 2
        *_, min_hashes = words.window_hashes(anchor_words)
        for prev_width, width in pairwise(
            doubling_widths(min_words - anchor_words + 1)
        ):
            min_hashes = np.minimum(min_hashes, np.roll(min_hashes, prev_width - width))
        windows = np.flatnonzero(words.remaining >= min_words)
        runs = run_bounds(words.text_of[windows], min_hashes[windows])
        return min_hashes[windows[runs[:-1]]], windows[runs[:-1]], windows[runs[1:] - 1]

    def distinct_anchors_per_text(words: Words) -> np.ndarray:
        hashes, first, _ = find_anchors(words)
        order = np.lexsort((hashes, words.text_of[first]))
        return hashes[order][
            run_bounds(words.text_of[first][order], hashes[order])[:-1]
        ]

    def extract_passages(
        words: Words, digests: pa.Array, frequencies: Frequencies
    ) -> pa.RecordBatch:
        hashes, first, last = find_anchors(words)
        is_shared = frequencies(hashes) > 1
        runs = run_bounds(words.text_of[first], is_shared)
        is_shared_run = is_shared[runs[:-1]]
        first = first[runs[:-1][is_shared_run]]
        last = last[runs[1:][is_shared_run] - 1]
        byte_ranges = zip(
            words.starts[first].tolist(), words.ends[last + min_words - 1].tolist()
        )
        return pa.record_batch(
            {
                "digest": digests.take(words.text_of[first]),
                "start": words.positions[first],
                "suffixes": last - first + 1,
                "passage": pa.array(
                    [words.data[start:end] for start, end in byte_ranges], pa.binary()
                ),
            }
        )

    schema = "digest binary, start bigint, suffixes bigint, passage binary"
    return texts.map_with_frequencies(
        distinct_anchors_per_text, extract_passages, schema
    )


def _make_span_remover(min_words: int):
    """Build a UDF that removes spans from a text, or all words from a duplicate with at least `min_words` words."""
    span_type = pa.list_(pa.struct({"start": pa.int32(), "length": pa.int32()}))
    result_type = pa.struct(
        {"text": pa.binary(), "n_words": pa.int64(), "spans": span_type}
    )

    def get_remaining_text(words: Words, text_idx: int, spans: list[dict]) -> bytes:
        """Return the text without the given spans and their trailing whitespace."""
        end = words.offsets[text_idx + 1] - 1
        word_offsets = np.append(
            words.starts[words.bounds[text_idx] : words.bounds[text_idx + 1]], end
        )
        span_bounds = [
            word_offsets[word]
            for span in spans
            for word in (span["start"], span["start"] + span["length"])
        ]
        bounds = [words.offsets[text_idx], *span_bounds, end]
        return b"".join(
            words.data[start:stop] for start, stop in zip(bounds[::2], bounds[1::2])
        )

    @F.arrow_udf(
        "text binary, n_words bigint, spans array<struct<start: int, length: int>>"
    )
    def remove_spans(texts: pa.Array, spans: pa.Array, is_dup: pa.Array) -> pa.Array:
        spans = spans.to_pylist()
        is_dup = is_dup.to_pylist()
        has_text = texts.is_valid().to_pylist()
        results = []
        for first_row, words in Words.slabs(texts):
            for text_idx, n_words in enumerate(words.counts.tolist()):
                row = first_row + text_idx
                removed = (
                    [{"start": 0, "length": n_words}]
                    if is_dup[row] and n_words >= min_words
                    else spans[row]
                )
                cleaned = (
                    get_remaining_text(words, text_idx, removed)
                    if removed
                    else words.texts[text_idx]
                )
                results.append(
                    (cleaned if has_text[row] else None, n_words, removed or [])
                )
        return pa.array(results, result_type)

    return remove_spans
