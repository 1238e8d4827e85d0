"""Partitioned construction of the deep nodes of a generalized suffix tree (based on Mansour et al., 2011).

1. Prefixes are counted over all suffixes and extended until each is infrequent enough. Their subtrees
   are partitioned into groups that fit in memory.
2. Each group builds its subtrees to depth `min_words`, represented as sorted suffixes and the depth at
   which adjacent suffixes diverge. Edges are labelled with fingerprints instead of words.
3. Deeper levels are built without shuffling the words. Each node at depth `min_words` has a default
   next word, that of its largest child, and a passage branches wherever it continues with another word.
   Two suffixes with the same prefix match up to the first branch at which they differ. A subtree is
   therefore a set of paths, each identified by the branches that lead to it, with an internal node
   wherever some leaves branch off.

An internal node is a maximal repeat if it is left-diverse: its leaves are not all preceded by the same
word. Only subtrees that can contain such a node are expanded.
"""

from collections.abc import Callable, Iterator
from functools import partial
from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from halfmile.functions.sweeps import spans
from halfmile.llm.arrays import (
    Words,
    combine_hashes,
    doubling_widths,
    lookup_sorted,
    pack_cells,
    run_bounds,
    unpack_cells,
)
from halfmile.llm.census import Route
from halfmile.llm.rows import shuffle_partitions
from halfmile.runtime import materialize

SUFFIXES_PER_GROUP = 400_000
# Maximum number of prefixes extended per length, which bounds the size of the broadcast.
MAX_HEAVY_PREFIXES = 2_000_000
_MIN_GROUP_SIZE = 2_000

# Sentinel for the word before or after a passage. Each occurrence is treated as unique.
_END = 0
_BUCKETED_LEAVES_SCHEMA = "source bigint, bucket bigint, leaves binary"
_MARKS_SCHEMA = "first_id bigint, tag bigint, start int, subtree bigint, before bigint, after bigint"
_VISITS_SCHEMA = "first_id bigint, tag bigint, start int, before bigint, path bigint, depth int, after bigint"


class WindowConfig(NamedTuple):
    """The minimum repeat length in words and the key used to hash words."""

    min_words: int
    key: int

    def suffixes(
        self, batches: Iterator[pa.RecordBatch], levels: int | None = None
    ) -> Iterator["_Suffixes"]:
        for batch in batches:
            for first_row, words in Words.slabs(batch["passage"], key=self.key):
                yield _Suffixes(batch[first_row:], words, self.min_words, levels)


def leaf_visits(
    passages: DataFrame,
    num_suffixes: int,
    config: WindowConfig,
    suffixes_per_group: int,
) -> DataFrame:
    """Materialize each `path` a leaf follows and the `depth` at which it branches to the word `after`.

    Each `passage` begins at word offset `start` of a text (`first_id`, `tag`), and `num_suffixes` is the
    total across all passages. A leaf is identified by its text and its own `start`; `before` is the
    preceding word.
    """
    capacity = min(
        suffixes_per_group,
        max(_MIN_GROUP_SIZE, num_suffixes // (2 * shuffle_partitions(passages))),
    )
    heavy = _HeavyPrefixes(
        passages, config, limit=max(capacity // 2, num_suffixes // MAX_HEAVY_PREFIXES)
    )
    marks = _build_subtree_marks(
        passages, config, heavy, groups=1 + num_suffixes // capacity
    )
    sorted_marks = F.sort_array(
        F.collect_list(F.struct("start", "subtree", "before", "after"))
    ).alias("marks")
    marks_by_text = marks.groupBy("first_id", "tag").agg(sorted_marks)
    visits = materialize(
        marks_by_text.mapInArrow(
            partial(_follow_branches, config.min_words), _VISITS_SCHEMA
        )
    )
    for level in heavy.levels:
        level.unpersist()
    return visits


def maximal_nodes(visits: DataFrame) -> DataFrame:
    """Return the internal nodes (`path`, `depth`) that are maximal repeats in at least two texts.

    Each row has the number of `leaves`, their smallest id as `earliest`, and the `first` leaf (`first_id`, `start`).
    """
    ranges = [
        (f"{agg}_{name}", agg, name)
        for name in ("before", "after", "tag")
        for agg in ("min", "max")
    ]
    totals = [
        ("leaves", "sum", "1L"),
        ("earliest", "min", "first_id"),
        ("first", "min", "struct(first_id, start)"),
    ]
    stats = visits.groupBy("path", "depth").agg(
        *(F.expr(f"{agg}({col}) AS {name}") for name, agg, col in ranges + totals)
    )
    subtree_window = Window.partitionBy("path").orderBy(F.desc("depth"))
    nodes = stats.select(
        "path",
        "depth",
        (
            F.expr(f"min_after != max_after OR min_after = {_END}")
            | (F.row_number().over(subtree_window) > 1)
        ).alias("branches"),
        *(
            F.expr(f"{agg}({name})").over(subtree_window).alias(name)
            for name, agg, col in ranges + totals
            if col != "after"
        ),
    )
    maximal = nodes.filter(
        f"branches AND (min_before != max_before OR min_before = {_END}) AND min_tag != max_tag"
    )
    return maximal.select("path", "depth", "leaves", "earliest", "first")


def _leaf_dtype(min_words: int) -> np.dtype:
    """Return the structured dtype of a suffix.

    There is one fingerprint per length in `doubling_widths`: 32 bits for each prefix in `path`, and 64
    bits for the full `window`. `before` and `after` are the hashes of the words adjacent to the window.
    """
    label = [
        ("path", np.uint32, (len(doubling_widths(min_words)) - 1,)),
        ("window", np.int64),
        ("after", np.int64),
    ]
    location = [("first_id", np.int64), ("tag", np.int64), ("start", np.int32)]
    return np.dtype([*label, ("before", np.int64), *location, ("group", np.uint32)])


class _Suffixes:
    """The suffixes of a chunk of passages.

    `prefixes` holds their prefix hashes, with one row for each of the first `levels` lengths.
    """

    def __init__(
        self, passages: pa.RecordBatch, words: Words, min_words: int, levels: int | None
    ):
        self._passages = passages
        self._words = words
        self._min_words = min_words
        self._at = np.flatnonzero(words.remaining >= min_words)
        hashes_by_length = islice(words.window_hashes(min_words), levels)
        self.prefixes = np.stack(
            [hashes[self._at] for hashes in hashes_by_length]
        ).view(np.int64)

    def flanks(self) -> tuple[np.ndarray, np.ndarray]:
        words = self._words
        idx = self._at
        hashes = self._words.hashes.view(np.int64)
        after = np.where(
            words.remaining[idx] > self._min_words,
            hashes.take(idx + self._min_words, mode="clip"),
            _END,
        )
        return np.where(words.positions[idx] > 0, hashes[idx - 1], _END), after

    def leaves(self) -> np.ndarray:
        leaves = np.empty(len(self._at), _leaf_dtype(self._min_words))
        leaves["path"], leaves["window"] = self.prefixes[:-1].T, self.prefixes[-1]
        leaves["before"], leaves["after"] = self.flanks()
        for name in ("first_id", "tag", "start"):
            leaves[name] = self._passages[name].to_numpy()[
                self._words.text_of[self._at]
            ]
        leaves["start"] += self._words.positions[self._at]
        return leaves


class _HeavyPrefixes:
    """The top levels of the tree: for each length, the prefixes with too many suffixes for one group.

    When a full window is heavy, its leaves are salted across groups. No single group sees them all, so
    the window's global statistics are stored here: its default next word (`usual`) and whether it is
    left-diverse (`diverse`).
    """

    def __init__(self, passages: DataFrame, config: WindowConfig, limit: int):
        self.levels: list[Broadcast] = []
        self._lengths = len(doubling_widths(config.min_words))
        for _ in range(self._lengths):
            schema = (
                "prefix bigint, after bigint, suffixes bigint, low bigint, high bigint"
            )
            totals = (
                passages.mapInArrow(self._counter(config), schema)
                .groupBy("prefix")
                .agg(
                    F.sum("suffixes").alias("suffixes"),
                    F.max_by("after", "suffixes").alias("usual"),
                    F.expr(f"min(low) != max(high) OR min(low) = {_END} AS diverse"),
                )
            )
            heavy = (
                totals.filter(F.col("suffixes") > limit)
                .drop("suffixes")
                .toArrow()
                .sort_by("prefix")
            )
            if not len(heavy):
                break
            level = [
                column.to_numpy()
                for column in heavy.columns[: 3 if self._next_is_whole() else 1]
            ]
            self.levels = [
                *self.levels,
                passages.sparkSession.sparkContext.broadcast(level),
            ]

    def depths(self, prefixes: np.ndarray) -> np.ndarray:
        """Count the heavy prefixes of each suffix."""
        depth = np.zeros(prefixes.shape[1], np.int64)
        active = np.arange(prefixes.shape[1])
        for hashes, level in zip(prefixes, self.levels):
            heavy = level.value[0]
            active = active[
                heavy.take(np.searchsorted(heavy, hashes[active]), mode="clip")
                == hashes[active]
            ]
            depth[active] += 1
        return depth

    def of_windows(
        self, windows: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return a mask of the full windows that are heavy, and the `usual` and `diverse` values of those windows."""
        heavy, usual, diverse = (
            self.levels[-1].value
            if len(self.levels) == self._lengths
            else np.zeros((3, 0), int)
        )
        indices = lookup_sorted(heavy, np.arange(len(heavy)), windows, -1)
        return (
            indices >= 0,
            usual[indices[indices >= 0]],
            diverse[indices[indices >= 0]],
        )

    def _next_is_whole(self) -> bool:
        return len(self.levels) + 1 == self._lengths

    def _counter(self, config: WindowConfig) -> Callable:
        def count_extensions(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for suffixes in config.suffixes(batches, len(self.levels) + 1):
                prefix = suffixes.prefixes[-1]
                before, after = (
                    suffixes.flanks()
                    if self._next_is_whole()
                    else (0 * prefix, 0 * prefix)
                )
                extensions = pa.table(
                    {"prefix": prefix, "after": after, "before": before}
                )
                extensions = extensions.filter(
                    self.depths(suffixes.prefixes) == len(self.levels)
                )
                counts = extensions.group_by(["prefix", "after"], use_threads=False)
                counts = counts.aggregate(
                    [("before", agg) for agg in ("count", "min", "max")]
                )
                yield from counts.rename_columns(
                    ["prefix", "after", "suffixes", "low", "high"]
                ).to_batches()

        return count_extensions


def _build_subtree_marks(
    passages: DataFrame, config: WindowConfig, heavy: _HeavyPrefixes, groups: int
) -> DataFrame:
    """Build each group's subtrees and return the leaves that start a deeper `subtree` or branch off."""
    route = Route.to(groups)
    leaf_type = _leaf_dtype(config.min_words)

    def partition_leaves(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in config.suffixes(batches):
            leaves = chunk.leaves()
            salted = combine_hashes(
                leaves["window"].astype(np.uint64), leaves["tag"].astype(np.uint64)
            ).view(np.int64)
            subtree = np.vstack([chunk.prefixes, salted])[
                heavy.depths(chunk.prefixes), np.arange(len(leaves))
            ]
            leaves["group"] = subtree % groups
            yield from _bucket_leaves(
                leaves, salted[0] % groups, route.buckets_left(1)
            ).to_batches()

    def make_rebucket_fn(hop: int) -> Callable:
        def rebucket(table: pa.Table) -> pa.Table:
            leaves, _ = unpack_cells(table["leaves"], leaf_type)
            return _bucket_leaves(
                leaves, table["meeting"][0].as_py(), route.buckets_left(hop)
            )

        return rebucket

    def build_subtrees(group: pa.Table) -> pa.Table:
        return _sort_and_mark_leaves(unpack_cells(group["leaves"], leaf_type)[0], heavy)

    bucketed = passages.mapInArrow(partition_leaves, _BUCKETED_LEAVES_SCHEMA)
    for hop in range(2, route.hops + 1):
        bucketed = route.meetings(bucketed).applyInArrow(
            make_rebucket_fn(hop), _BUCKETED_LEAVES_SCHEMA
        )
    return route.meetings(bucketed).applyInArrow(build_subtrees, _MARKS_SCHEMA)


def _bucket_leaves(leaves: np.ndarray, source: int, groups_per_bucket: int) -> pa.Table:
    """Pack the leaves into one row per non-empty bucket of groups."""
    leaves = leaves[np.argsort(leaves["group"], kind="stable")]
    buckets = leaves["group"].astype(np.int64) // groups_per_bucket
    bounds = run_bounds(buckets)
    sources = np.full(len(bounds) - 1, source)
    return pa.table(
        {
            "source": sources,
            "bucket": buckets[bounds[:-1]],
            "leaves": pack_cells(leaves, bounds),
        }
    )


def _sort_and_mark_leaves(leaves: np.ndarray, heavy: _HeavyPrefixes) -> pa.Table:
    """Sort a group's leaves into tree order and mark subtree starts and branches.

    A branch to a single-leaf child is terminal.
    """
    leaves = leaves[np.argsort(leaves.view(f"S{leaves.itemsize}"))]
    window = leaves["window"]
    before = leaves["before"]
    after = leaves["after"]
    nodes = run_bounds(window)
    children = run_bounds(window, after)
    node_idx = np.repeat(np.arange(len(nodes) - 1), np.diff(nodes))
    child_size = np.repeat(np.diff(children), np.diff(children))

    def varies_within_node(column: np.ndarray) -> np.ndarray:
        return np.minimum.reduceat(column, nodes[:-1]) != np.maximum.reduceat(
            column, nodes[:-1]
        )

    default_next = after[
        np.maximum.reduceat(child_size << 32 | np.arange(len(leaves)), nodes[:-1])
        & 0xFFFFFFFF
    ]
    is_diverse = (
        varies_within_node(before) | (before[nodes[:-1]] == _END)
    ) & varies_within_node(leaves["tag"])
    is_heavy, *heavy_stats = heavy.of_windows(window[nodes[:-1]])
    default_next[is_heavy], is_diverse[is_heavy] = heavy_stats
    after = np.where((child_size == 1) & ~is_heavy[node_idx], _END, after)
    should_expand = is_diverse[node_idx]
    is_branch = (after != default_next[node_idx]) | (after == _END)
    marks = {
        **{name: leaves[name].copy() for name in ("first_id", "tag", "start")},
        "subtree": pa.array(window.copy(), mask=~should_expand),
        "before": pa.array(before.copy(), mask=~should_expand),
        "after": pa.array(after, mask=~is_branch),
    }
    return pa.table(marks).filter(should_expand | is_branch)


def _follow_branches(
    min_words: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Trace each leaf of an expanded subtree through its text's branches, up to the first terminal branch."""
    for batch in batches:
        marks = batch["marks"].flatten()
        text_idx = np.repeat(
            np.arange(len(batch)), batch["marks"].value_lengths().to_numpy()
        )
        start, subtree, before, after = (
            field.fill_null(0).to_numpy() for field in marks.flatten()
        )
        leaves, branches = (
            np.flatnonzero(marks.field(name).is_valid())
            for name in ("subtree", "after")
        )
        first_branch = np.searchsorted(branches, leaves)
        terminals = np.flatnonzero(after[branches] == _END)
        for leaf_idx, branch in spans(
            first_branch, terminals[np.searchsorted(terminals, first_branch)] + 1
        ):
            leaf, branch = leaves[leaf_idx], branches[branch]
            extra_depth = start[branch] - start[leaf]
            branch_hashes = combine_hashes(
                after[branch].astype(np.uint64), extra_depth.astype(np.uint64)
            ).view(np.int64)
            prefix_sums = np.cumsum(branch_hashes) - branch_hashes
            yield pa.record_batch(
                {
                    **{
                        name: batch[name].take(text_idx[leaf])
                        for name in ("first_id", "tag")
                    },
                    "start": start[leaf],
                    "before": before[leaf],
                    "path": subtree[leaf]
                    + prefix_sums
                    - prefix_sums[np.searchsorted(leaf_idx, leaf_idx)],
                    "depth": min_words + extra_depth,
                    "after": after[branch],
                }
            )
