"""Deduplicate a corpus's texts and compute the document frequency of each hashed feature.

A corpus has about as many features as words, so shuffling one row per feature is too expensive. Instead,
texts are hash-partitioned into chunks. Each chunk sends one row of packed counts to each feature bucket,
and the bucket returns the features that occur more than once. A feature costs four bytes per chunk that
contains it, regardless of frequency. Chunks depend only on content, so task retries are deterministic.

With many chunks, an all-to-all exchange would produce a quadratic number of rows. Counts are then
aggregated over multiple shuffle stages (hops), so no task writes to more than `MAX_FAN_OUT` others.
"""

from collections.abc import Callable, Iterator
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from halfmile.llm.arrays import (
    Words,
    lookup_sorted,
    mix,
    pack_cells,
    run_bounds,
    unpack_cells,
)
from halfmile.llm.rows import digest, pack_columns, shuffle_partitions, with_salt
from halfmile.runtime import materialize_and_measure

CHUNK_BYTES = 4 << 20
MAX_FAN_OUT = 256
_MIN_CHUNK_BYTES = 64 << 10
_DIGEST_CACHE_SIZE = 200_000

Frequencies = Callable[[np.ndarray], np.ndarray]


class Route(NamedTuple):
    """A multi-stage shuffle plan from `fan_out ** hops` sources to the same number of buckets.

    Each hop resolves one base-`fan_out` digit of the bucket number. It groups the rows of `fan_out` adjacent
    sources for `1 / fan_out` of the remaining buckets, so each group is about the size of one source.
    """

    fan_out: int
    hops: int

    @classmethod
    def to(cls, buckets: int) -> "Route":
        hops = next(hops for hops in count(1) if MAX_FAN_OUT**hops >= buckets)
        return cls(
            next(fan_out for fan_out in count(1) if fan_out**hops >= buckets), hops
        )

    def buckets_left(self, hop: int) -> int:
        """Return the number of final buckets that one `bucket` covers after `hop` hops."""
        return self.fan_out ** (self.hops - hop)

    def meetings(self, rows: DataFrame) -> GroupedData:
        return rows.withColumn("meeting", F.expr(f"source div {self.fan_out}")).groupBy(
            "meeting", "bucket"
        )


class DistinctTexts:
    """Deduplicates texts by `digest` so an operator can process each once and join the result to all duplicates.

    `key` seeds the word hashes. It is derived from every text, so it is reproducible across runs but not
    predictable by a document's author.
    """

    def __init__(self, docs: DataFrame):
        text = F.col("text")
        self._rows = with_salt(
            pack_columns(
                docs, id=F.col("doc_id").cast("long"), digest=digest(text), text=text
            ),
            "id",
        )
        self._parts, metrics = materialize_and_measure(
            self._rows.groupBy("digest", "salt").agg(
                F.min("id").alias("first_id"),
                F.count("*").alias("copies"),
                F.max(F.octet_length("text")).alias("size"),
            ),
            size=F.sum("size"),
            key=F.bit_xor(F.xxhash64("digest", "salt")),
        )
        total_bytes = metrics["size"] or 0
        self.key = metrics["key"] or 0
        self._chunks = 1 + max(
            total_bytes // CHUNK_BYTES,
            min(total_bytes // _MIN_CHUNK_BYTES, shuffle_partitions(docs)),
        )

    def summary(self) -> DataFrame:
        """Return the row count (`copies`) and minimum id (`first_id`) for each `digest`."""
        return self._parts.groupBy("digest").agg(
            F.min("first_id").alias("first_id"), F.sum("copies").alias("copies")
        )

    def attach(self, results: DataFrame) -> DataFrame:
        """Join one result per `digest` to the packed rows (`id`, `text`), salting the join key to avoid skew."""
        salted = self._parts.select("digest", "salt").join(
            results.hint("merge"), "digest"
        )
        return self._rows.join(salted.hint("merge"), ["digest", "salt"])

    def map_with_frequencies(
        self,
        extract_features: Callable[[Words], np.ndarray],
        map_batch: Callable[[Words, pa.Array, Frequencies], pa.RecordBatch],
        schema: str,
        lower: bool = False,
    ) -> DataFrame:
        """Count 64-bit features across all distinct texts, then apply `map_batch` to each sub-batch of texts.

        `map_batch` receives the words, the text digests, and a function mapping features to their counts.
        Counts are consistent across batches. About one feature in 5,000 collides with another, so a count
        may be an overestimate but never an underestimate: a count of 1 is exact.
        """
        route, key = Route.to(self._chunks), self.key

        def hash_to_slots(features: np.ndarray) -> np.ndarray:
            return mix(features) % np.uint64(route.buckets_left(0) << 32)

        def tokenize_distinct(texts: pa.Table) -> Iterator[tuple[Words, pa.Array]]:
            texts = pa.Table.from_batches(
                _drop_recent_duplicates(texts.to_batches(), memory=len(texts)),
                texts.schema,
            )
            digests = texts["digest"].combine_chunks()
            for start, words in Words.slabs(texts["text"], lower, key):
                yield words, digests.slice(start, len(words.texts))

        def count_features(texts: pa.Table) -> pa.Table:
            slots = np.sort(
                np.concatenate(
                    [
                        hash_to_slots(extract_features(words))
                        for words, _ in tokenize_distinct(texts)
                    ]
                )
            )
            bounds = run_bounds(slots)
            slots = slots[bounds[:-1]]
            return _encode_counts(
                np.full(len(slots), texts["chunk"][0].as_py()),
                slots,
                np.diff(bounds),
                route,
                1,
            )

        def map_chunk(texts: pa.Table, global_counts: pa.Table) -> pa.Table:
            _, repeated_slots, counts = _decode_counts(
                global_counts.sort_by("bucket"), route, 1
            )

            def lookup_frequencies(features: np.ndarray) -> np.ndarray:
                return lookup_sorted(
                    repeated_slots, counts.astype(np.int64), hash_to_slots(features), 1
                )

            return pa.Table.from_batches(
                [
                    map_batch(words, digests, lookup_frequencies)
                    for words, digests in tokenize_distinct(texts)
                ]
            )

        texts = self._rows.select(
            F.pmod(F.xxhash64("digest"), F.lit(self._chunks)).alias("chunk"),
            "digest",
            "text",
        )
        chunks = texts.mapInArrow(_drop_recent_duplicates, texts.schema).groupBy(
            "chunk"
        )
        global_counts = _answers(
            chunks.applyInArrow(count_features, _COUNTS_SCHEMA), route, 1
        )
        return chunks.cogroup(global_counts.groupBy("source")).applyInArrow(
            map_chunk, schema
        )


def _drop_recent_duplicates(
    batches: Iterator[pa.RecordBatch], memory: int = _DIGEST_CACHE_SIZE
) -> Iterator[pa.RecordBatch]:
    """Deduplicate texts within a task using a bounded cache of recent digests, to reduce the rows it emits."""
    seen: set[bytes] = set()
    for batch in batches:
        if len(seen) > memory:
            seen.clear()
        unseen = {
            text_digest: index
            for index, text_digest in enumerate(batch["digest"].to_pylist())
            if text_digest not in seen
        }
        seen.update(unseen)
        yield batch.take(pa.array(unseen.values(), pa.int64()))


# A slot consists of a bucket number and an offset within that bucket. Each row holds the
# ascending offsets (`marks`) for one source and bucket.
_COUNTS_SCHEMA = "source bigint, bucket bigint, marks binary, counts binary"


def _answers(reports: DataFrame, route: Route, hop: int) -> DataFrame:
    """Aggregate the partial counts in `reports` and return the global totals above 1 for each source's slots."""

    def merge_counts(partial_counts: pa.Table) -> pa.Table:
        _, slots, counts = _decode_counts(partial_counts, route, hop)
        slots, inverse = np.unique(slots, return_inverse=True)
        sources = np.full(len(slots), partial_counts["meeting"][0].as_py())
        return _encode_counts(
            sources, slots, np.bincount(inverse, counts), route, hop + 1
        )

    def resolve_totals(
        partial_counts: pa.Table, next_hop_totals: pa.Table | None
    ) -> pa.Table:
        sources, slots, counts = _decode_counts(partial_counts, route, hop)
        if next_hop_totals is None:
            _, inverse = np.unique(slots, return_inverse=True)
            totals = np.bincount(inverse, counts)[inverse]
        else:
            totals = lookup_sorted(
                *_decode_counts(next_hop_totals.sort_by("bucket"), route, hop + 1)[1:],
                slots,
                1,
            )
        return _encode_counts(
            *(column[totals > 1] for column in (sources, slots, totals)), route, hop
        )

    grouped_counts = route.meetings(reports)
    if hop == route.hops:
        return grouped_counts.applyInArrow(
            lambda partial_counts: resolve_totals(partial_counts, None), _COUNTS_SCHEMA
        )
    next_hop_totals = _answers(
        grouped_counts.applyInArrow(merge_counts, _COUNTS_SCHEMA), route, hop + 1
    )
    grouped_totals = next_hop_totals.withColumn(
        "sent_from", F.expr(f"bucket div {route.fan_out}")
    ).groupBy("source", "sent_from")
    return grouped_counts.cogroup(grouped_totals).applyInArrow(
        resolve_totals, _COUNTS_SCHEMA
    )


def _bucket_layout(route: Route, hop: int) -> tuple[np.uint64, int]:
    """Return the number of slots per bucket after `hop` hops and the byte width of an offset within a bucket."""
    n_slots = route.buckets_left(hop) << 32
    return np.uint64(n_slots), ((n_slots - 1).bit_length() + 7) // 8


def _encode_counts(
    sources: np.ndarray, slots: np.ndarray, counts: np.ndarray, route: Route, hop: int
) -> pa.Table:
    bucket_size, byte_width = _bucket_layout(route, hop)
    buckets = slots // bucket_size
    slot_offsets = np.ndarray(
        len(slots), f"V{byte_width}", slots - buckets * bucket_size, strides=(8,)
    ).copy()
    row_bounds = run_bounds(sources, buckets)
    return pa.table(
        {
            "source": sources[row_bounds[:-1]],
            "bucket": buckets[row_bounds[:-1]].astype(np.int64),
            "marks": pack_cells(slot_offsets, row_bounds),
            "counts": pack_cells(
                np.minimum(counts, 2**32 - 1).astype(np.uint32), row_bounds
            ),
        }
    )


def _decode_counts(
    encoded: pa.Table, route: Route, hop: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    (bucket_size, byte_width), (counts, lengths) = _bucket_layout(
        route, hop
    ), unpack_cells(encoded["counts"], np.uint32)
    padded = unpack_cells(encoded["marks"], np.uint8)[0].tobytes() + bytes(8)
    slot_offsets = np.ndarray(
        len(counts), "<u8", padded, strides=(byte_width,)
    ) & np.uint64(256**byte_width - 1)
    sources, buckets = (
        np.repeat(encoded[name].to_numpy(), lengths) for name in ("source", "bucket")
    )
    return sources, buckets.astype(np.uint64) * bucket_size + slot_offsets, counts
