"""Shard documents with a minimax contiguous partition, minimizing the largest shard for a fixed order.

Spark sorts the atomic groups and assigns each a cumulative offset. The shard capacity is then found
by binary search with a greedy feasibility check, which only needs the boundaries of the group at a
given offset. The search initially treats every offset as a valid split point, fetches the groups
around the proposed splits, and repeats until all splits fall on group boundaries. Unfetched groups
can only make a capacity look more feasible than it is, so the first valid partition is optimal. The
amount of data collected to the driver depends on the number of shards, not on the size of the corpus.
"""

from bisect import bisect_left, bisect_right
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from halfmile.llm.expressions import bucket_index, long_array
from halfmile.llm.rows import (
    digest,
    pack_columns,
    shuffle_partitions,
    unpack_columns,
    with_salt,
)
from halfmile.runtime import materialize, materialize_and_measure, release_materialized

RECORD_OVERHEAD = 16
# Average number of groups per page of offsets. Three pages are fetched around each split point.
GROUPS_PER_PAGE = 64


def assign_shards(
    docs: DataFrame,
    num_shards: int,
    group: Column | None = None,
    size: Column | None = None,
) -> DataFrame:
    """Add each row's `size`, zero-based `shard`, and consecutive zero-based `slot` within that shard.

    Rows with the same `group` key (the text by default) go to the same shard. Groups are ordered by
    digest, which gives a deterministic shuffle. `size` defaults to the text's UTF-8 byte length plus
    `RECORD_OVERHEAD` and is clamped to at least 1. Among the partitions with minimal capacity, a
    balanced one is chosen, so a very large group does not leave other shards empty.

    Null texts count as zero bytes and are grouped with the empty text. Ids may be null or duplicated;
    each row gets its own slot. With fewer groups than shards, some shards are empty, and empty input
    gives empty output. A text is never split across shards. Output columns overwrite existing columns
    of the same name.
    """
    if num_shards < 1:
        raise ValueError("There is at least one shard")
    size = _default_size() if size is None else size
    group = F.col("text") if group is None else group
    rows = pack_columns(
        docs,
        id=F.col("doc_id"),
        digest=digest(group),
        size=F.greatest(size.cast("long"), F.lit(1)),
    )
    rows = with_salt(rows, "id")
    parts = materialize(
        rows.groupBy("digest", "salt").agg(
            F.sum("size").alias("size"), F.count("*").alias("rows")
        )
    )
    layout = _GroupLayout(parts, num_shards)
    release_materialized(parts)
    starts = layout.partition()
    shard = bucket_index(F.col("start"), starts) - 1
    first_slot = (
        F.col("first_row")
        - long_array([layout.rows_before(start) for start in starts])[shard]
    )
    assignments = layout.parts.select(
        "digest", "salt", shard.alias("shard"), first_slot.alias("first_slot")
    )
    index_in_part = (
        F.row_number().over(Window.partitionBy("digest", "salt").orderBy("id", "size"))
        - 1
    )
    assigned = rows.join(assignments.hint("merge"), ["digest", "salt"])
    return unpack_columns(
        assigned,
        size=F.col("size"),
        shard=F.col("shard"),
        slot=F.col("first_slot") + index_in_part,
    )


def assign_shuffled_shards(docs: DataFrame, num_shards: int) -> DataFrame:
    """Run `assign_shards` for training data, treating every row as its own group, including duplicates.

    Shards and slots follow a deterministic pseudorandom order, so duplicates are colocated only by chance.
    """
    doc_digest = digest(F.concat_ws(":", F.col("doc_id").cast("string"), "text"))
    rows = pack_columns(
        docs, doc_id=F.col("doc_id"), document=doc_digest, size=_default_size()
    )
    copy_number = F.row_number().over(Window.partitionBy("document").orderBy("size"))
    group = F.concat(F.hex("document"), F.col("copy").cast("string"))
    assigned = assign_shards(
        rows.withColumn("copy", copy_number), num_shards, group, F.col("size")
    )
    return unpack_columns(
        assigned, **{name: F.col(name) for name in ("size", "shard", "slot")}
    )


def sort_by_slot(assigned: DataFrame) -> DataFrame:
    """Range-partition and sort a stored table so each shard's output files, read in name order, follow `slot`."""
    return assigned.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )


def write_shards(assigned: DataFrame, out_dir: str) -> None:
    """Write each shard as Parquet to a new `shard=<n>` directory, ordered with `sort_by_slot`."""
    sort_by_slot(assigned).write.partitionBy("shard").parquet(out_dir)


def _default_size() -> Column:
    return F.coalesce(F.octet_length("text"), F.lit(0)) + RECORD_OVERHEAD


def _assign_offsets(parts: DataFrame) -> DataFrame:
    """Add to each salted part its group's `start` and `end` offsets and its own `first_row` index.

    Each task computes running totals within its digest ranges, offset by the total of all preceding ranges.
    """
    num_ranges = 8 * shuffle_partitions(parts)
    leading_bits = "bigint(conv(hex(substring(digest, 1, 4)), 16, 10))"
    parts = parts.withColumn(
        "stretch", F.expr(f"int(shiftright({leading_bits} * {num_ranges}, 32))")
    )
    totals = {
        row.stretch: row
        for row in parts.groupBy("stretch").sum("size", "rows").collect()
    }

    def running_total(measure: str, *order_cols: str) -> Column:
        range_totals = (
            totals[index][f"sum({measure})"] if index in totals else 0
            for index in range(num_ranges)
        )
        range_offset = long_array(list(accumulate(range_totals, initial=0)))[
            F.col("stretch")
        ]
        return range_offset + F.sum(measure).over(
            Window.partitionBy("stretch").orderBy(*order_cols)
        )

    end = running_total("size", "digest")
    start = end - F.sum("size").over(
        Window.partitionBy("stretch").orderBy("digest").rangeBetween(0, 0)
    )
    first_row = running_total("rows", "digest", "salt") - F.col("rows")
    return parts.select(
        "digest",
        "salt",
        "rows",
        start.alias("start"),
        end.alias("end"),
        first_row.alias("first_row"),
    )


class _GroupLayout:
    """Contiguous group offsets, stored in full in the `parts` table with a small driver-side cache in `known`."""

    def __init__(self, parts: DataFrame, num_shards: int):
        self.shards = num_shards
        self.parts, metrics = materialize_and_measure(
            _assign_offsets(parts),
            size=F.max("end"),
            rows=F.sum("rows"),
            parts=F.count("*"),
        )
        self.size = metrics["size"] or 0
        self.rows = metrics["rows"] or 0
        self.known: list[Row] = []
        self._learn((F.col("end") - F.col("start")) > self.size // num_shards)
        self.oversized = list(self.known)
        regular_size = self.size - sum(
            group.end - group.start for group in self.oversized
        )
        self.page = max(1, GROUPS_PER_PAGE * regular_size // max(1, metrics["parts"]))

    def partition(self) -> list[int]:
        """Return the start offset of each shard."""
        while True:
            capacity = bisect_left(range(self.size + 1), True, key=self._fits)
            starts = self._even_cuts(capacity)
            unverified = [
                start
                for start in starts
                if start < self.size and self._group_at(start) is None
            ]
            if not unverified:
                return starts
            self._learn_around(unverified)

    def rows_before(self, start: int) -> int:
        return self._group_at(start).first_row if start < self.size else self.rows

    def _fits(self, capacity: int) -> bool:
        """Check whether `capacity` is feasible by filling each shard greedily."""
        offset = 0
        for _ in range(self.shards):
            offset = self._around(offset + capacity)[0]
        return offset >= self.size

    def _even_cuts(self, capacity: int) -> list[int]:
        """Choose balanced split points that keep each shard within `capacity` and let the remaining groups fit."""
        min_starts = [self.size]
        for _ in range(self.shards - 1):
            min_starts.append(self._around(min_starts[-1] - capacity)[1])
        starts = [0]
        for remaining_shards in range(self.shards - 1, 0, -1):
            start = starts[-1]
            target = start + self._even_share(start, remaining_shards + 1)
            nearest = min(self._around(target), key=lambda split: abs(split - target))
            split = max(
                nearest, self._around(start + 1)[1], min_starts[remaining_shards]
            )
            starts.append(min(split, self._around(start + capacity)[0]))
        return starts

    def _even_share(self, start: int, num_shards: int) -> int:
        """Return the target size of the next shard.

        Each oversized group gets its own shard, and the runs between them share the remaining shards.
        """
        oversized = [group for group in self.oversized if group.start >= start]
        bounds = [
            start,
            *(bound for group in oversized for bound in (group.start, group.end)),
            self.size,
        ]
        run, *later_runs = (
            end - begin for begin, end in zip(bounds[::2], bounds[1::2])
        )
        available = num_shards - len(oversized)
        run_shards = min(
            round(available * run / max(1, run + sum(later_runs))),
            available - sum(map(bool, later_runs)),
        )
        return run // max(1, run_shards)

    def _around(self, offset: int) -> tuple[int, int]:
        """Round `offset` down and up to the nearest split points, based on the cached groups."""
        offset = min(max(offset, 0), self.size)
        group = self._group_at(offset)
        return (
            (group.start, group.end)
            if group and group.start < offset
            else (offset, offset)
        )

    def _group_at(self, offset: int) -> Row | None:
        index = bisect_right(self.known, offset, key=lambda group: group.start) - 1
        return (
            self.known[index] if index >= 0 and offset < self.known[index].end else None
        )

    def _learn_around(self, splits: list[int]) -> None:
        start, end = F.col("start"), F.col("end")
        pages = sorted(
            {split // self.page + step for split in splits for step in (-1, 0, 1)}
        )
        nearby = F.expr(f"start div {self.page} IN ({', '.join(map(str, pages))})")
        spanning = (end - start > self.page) & F.exists(
            long_array(splits), lambda x: (start <= x) & (x < end)
        )
        self._learn(nearby | spanning)

    def _learn(self, wanted: Column) -> None:
        groups = (
            self.parts.filter(wanted)
            .groupBy("start", "end")
            .agg(F.min("first_row").alias("first_row"))
        )
        self.known = sorted({*self.known, *groups.collect()})
