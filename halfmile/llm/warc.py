"""A deterministic, sharded WARC writer and its matching reader.

The same pages produce byte-identical files on any cluster. Each task writes a file under a temporary
name and then renames it to a name that includes its digest, so task retries are idempotent. The
manifest defines which files belong to the archive and is committed last.
"""

import gzip
import hashlib
import io
import json
import math
import re
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import groupby

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from halfmile.llm.expressions import search_sorted
from halfmile.llm.rows import digest, with_group_totals
from halfmile.llm.warc_records import read_records, serialize_record, serialize_warcinfo
from halfmile.runtime import materialize_and_measure, release_materialized
from halfmile.sources.store import TableStore

MANIFEST_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "records": pa.int64(),
        "bytes": pa.int64(),
        "sha256": pa.string(),
        "first_page_id": pa.int64(),
        "last_page_id": pa.int64(),
    }
)
RECORD_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "record_id": pa.string(),
        "record_type": pa.string(),
        "payload": pa.binary(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "refers_to": pa.int64(),
        "refers_to_record": pa.string(),
        "file": pa.string(),
    }
)

# Each task writes one range of pages. Range size depends only on the data, never on the cluster: it is the geometric
# mean of this value and the total bytes, so task count and file size grow together until a range fills a file.
_RANGE_UNIT_BYTES = 1 << 17
_TYPICAL_COMPRESSION_RATIO = 4
_SAMPLES_PER_RANGE = 32
_HEADER_BYTES = 512
_BATCH_BYTES = 8 << 20


def write_archive(
    pages: DataFrame,
    out_dir: str,
    *,
    max_file_bytes: int = 10**9,
    revisit_from_bytes: int = 1000,
    captured_at: datetime = datetime(1970, 1, 1, tzinfo=UTC),
) -> DataFrame:
    """Write one record per page (`page_id`, `url`, `html`) in id order and return the file manifest.

    Each record is a separate gzip member. Files roll over before exceeding `max_file_bytes`, but always
    hold at least one page. Identical payloads of at least `revisit_from_bytes` are deduplicated: the
    page with the largest id gets the response record and the others get revisit records. Executors
    access `out_dir` through PyArrow. Writing to it again commits a new manifest and leaves earlier
    files in place.

    A null `html` becomes an empty payload, and a null `url` is written as about:blank. Null ids sort
    first, so they become revisits of any duplicate with a non-null id. Rows tied on the largest id are
    all responses, and duplicate rows each get a record. Other columns are ignored. Empty input gives
    an empty manifest.
    """
    payload = F.coalesce("html", F.lit("")).cast("binary")
    rows = pages.select(
        F.col("page_id").cast("long"),
        "url",
        digest(payload).alias("digest"),
        payload.alias("payload"),
    )
    index, metrics = materialize_and_measure(
        rows.select("page_id", "url", "digest", F.length("payload").alias("size")),
        bytes=F.sum(F.col("size") + _HEADER_BYTES),
    )
    bounds = _range_bounds(index, metrics["bytes"] or 0, max_file_bytes)
    bounds_array = F.from_json(
        F.lit(json.dumps(bounds)), "array<struct<page_id: bigint, content: bigint>>"
    )
    # Each revisit marker sorts just before the page it applies to, so payloads are shuffled only once.
    ordered = (
        rows.unionByName(
            _find_revisits(index, revisit_from_bytes), allowMissingColumns=True
        )
        .withColumn("range", search_sorted(_range_key(), bounds_array, len(bounds)))
        .repartitionById(len(bounds) + 1, "range")
        .sortWithinPartitions("page_id", "digest", F.isnull("original"), "url")
    )
    store = TableStore(pages.sparkSession, out_dir)
    root_uri = store.root.qualified_uri()
    date = f"{captured_at.astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for range_id, range_rows in groupby(
            _iter_rows(batches), key=lambda row: row["range"]
        ):
            entries = _write_rolling_files(
                _iter_gzip_members(range_rows, date),
                root_uri,
                f"part-{range_id:06d}",
                date,
                max_file_bytes,
            )
            yield pa.RecordBatch.from_pylist(list(entries), MANIFEST_SCHEMA)

    manifest = store.replace(
        "manifest",
        ordered.mapInArrow(write_partition, from_arrow_schema(MANIFEST_SCHEMA)),
    )
    release_materialized(index)
    return manifest


def read_archive(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Read the files in an archive's manifest as `RECORD_SCHEMA` rows, streaming with one task per file.

    Revisit records have the size and digest of the full payload, but a null `payload`. The read fails
    on a digest mismatch or if a file's record count differs from the manifest.
    """
    store = TableStore(spark, archive_dir)
    manifest = store.read("manifest")
    root_uri = store.root.qualified_uri()

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batch, batch_bytes = [], 0
        for record in (
            record
            for entry in _iter_rows(batches)
            for record in _read_file_records(root_uri, entry)
        ):
            batch.append(record)
            batch_bytes += _HEADER_BYTES + len(record["payload"] or b"")
            if batch_bytes >= _BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(batch, RECORD_SCHEMA)
                batch, batch_bytes = [], 0
        yield pa.RecordBatch.from_pylist(batch, RECORD_SCHEMA)

    return manifest.repartition(max(1, manifest.count()), "file").mapInArrow(
        read_partition, from_arrow_schema(RECORD_SCHEMA)
    )


def _find_revisits(index: DataFrame, revisit_from_bytes: int) -> DataFrame:
    """Return revisit markers that map each duplicate's `page_id` and `digest` to its `original` (`page_id`, `url`)."""
    eligible = index.where(F.col("size") >= revisit_from_bytes)
    duplicates = with_group_totals(
        eligible,
        ["digest"],
        "page_id",
        having="pages > 1",
        original=("max", "struct(page_id, url)"),
        pages=("sum", "1"),
    )
    return duplicates.where("NOT page_id <=> original.page_id").select(
        "page_id", "digest", "original"
    )


def _range_key() -> Column:
    """Return the range partitioning key, a prefix of the sort key.

    Including the digest spreads pages with duplicate or null ids across ranges.
    """
    return F.expr(
        "struct(page_id, bigint(conv(hex(substring(digest, 1, 7)), 16, 10)) AS content)"
    )


def _range_bounds(
    index: DataFrame, total_bytes: int, max_file_bytes: int
) -> list[dict]:
    """Return boundary keys that split the pages into ranges of roughly equal size.

    The keys come from a size-weighted sample with about `_SAMPLES_PER_RANGE` keys per range. Sampling
    is hash-based, so the result is deterministic.
    """
    range_bytes = min(
        _TYPICAL_COMPRESSION_RATIO * max_file_bytes,
        math.isqrt(_RANGE_UNIT_BYTES * total_bytes),
    )
    sample_hash = F.pmod(
        F.xxhash64("page_id", "digest"),
        F.lit(max(_RANGE_UNIT_BYTES, range_bytes) // _SAMPLES_PER_RANGE),
    )
    sample = (
        index.where(sample_hash < F.col("size") + _HEADER_BYTES)
        .select(_range_key().alias("key"))
        .select("key.*")
    )
    sort_order = [(name, "ascending") for name in sample.columns]
    keys = sample.distinct().toArrow().sort_by(sort_order, null_placement="at_start")
    return keys[_SAMPLES_PER_RANGE::_SAMPLES_PER_RANGE].to_pylist()


def _iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for offset in range(0, len(batch), 256):
            yield from batch.slice(offset, 256).to_pylist()


def _iter_gzip_members(
    rows: Iterator[dict], date: str
) -> Iterator[tuple[int | None, bytes]]:
    """Yield each page's id and compressed record from a sorted stream of pages and revisit markers."""
    for (page_id, _), page_rows in groupby(
        rows, key=lambda row: (row["page_id"], row["digest"])
    ):
        original = None
        for (marker, _), identical_rows in groupby(
            page_rows, key=lambda row: (row["original"], row["url"])
        ):
            original = marker or original
            for occurrence, page in enumerate(() if marker else identical_rows):
                yield page_id, _compress_record(
                    serialize_record(page, occurrence, original, date)
                )


def _compress_record(record: bytes) -> bytes:
    return gzip.compress(record, compresslevel=6, mtime=0)


def _write_rolling_files(
    members: Iterator[tuple[int | None, bytes]],
    root_uri: str,
    stem: str,
    date: str,
    max_file_bytes: int,
) -> Iterator[dict]:
    """Write the gzip members to sequentially numbered files and yield a manifest entry for each file."""
    filesystem, root = _resolve_filesystem(root_uri)
    filesystem.create_dir(f"{root}/_drafts")
    file_number, pending = 0, next(members, None)
    while pending:
        name = f"{stem}-{file_number:05d}"
        temp_path = f"{root}/_drafts/{uuid.uuid4().hex}.open"
        warcinfo = _compress_record(
            serialize_warcinfo(f"{name} {hashlib.sha256(pending[1]).hexdigest()}", date)
        )
        checksum = hashlib.sha256(warcinfo)
        entry = {"records": 0, "bytes": len(warcinfo), "first_page_id": pending[0]}
        with filesystem.open_output_stream(
            temp_path, compression=None, buffer_size=1 << 20
        ) as output:
            output.write(warcinfo)
            while pending and (
                not entry["records"]
                or entry["bytes"] + len(pending[1]) <= max_file_bytes
            ):
                page_id, member = pending
                output.write(member)
                checksum.update(member)
                entry.update(
                    records=entry["records"] + 1,
                    bytes=entry["bytes"] + len(member),
                    last_page_id=page_id,
                )
                pending = next(members, None)
        entry.update(
            file=f"{name}-{checksum.hexdigest()[:16]}.warc.gz",
            sha256=checksum.hexdigest(),
        )
        filesystem.move(temp_path, f"{root}/{entry['file']}")
        file_number += 1
        yield entry


def _read_file_records(root_uri: str, entry: dict) -> Iterator[dict]:
    filesystem, root = _resolve_filesystem(root_uri)
    record_count = 0
    with filesystem.open_input_stream(
        f"{root}/{entry['file']}", compression="gzip"
    ) as stream:
        for record_count, record in enumerate(
            read_records(io.BufferedReader(stream, 1 << 20)), 1
        ):
            yield record | {"file": entry["file"]}
    if record_count != entry["records"]:
        raise ValueError(
            f"{entry['file']} has {record_count} records, but the manifest says {entry['records']}"
        )


def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop-style URI to a PyArrow filesystem and path."""
    if uri.startswith("file:"):
        return fs.LocalFileSystem(), re.sub("^file:/*", "/", uri)
    return fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", uri))
