import gzip
import hashlib
import zlib
from pathlib import Path

import pytest

from halfmile.llm import warc
from tests.llm.support import sort_rows, documents, random_words

SCHEMA = "page_id bigint, url string, html string"
LARGE = "é" * 600
EDGE = "x" * 1000
SMALL = "x" * 999
# Synthetic pages, including attempts at WARC header and record injection.
PAGES = [
    *(
        (i, f"https://example.org/{i}", " ".join(random_words(i, 20 + 7 * i)))
        for i in range(100, 160)
    ),
    *((i, f"https://example.org/{i}", LARGE) for i in range(200, 240)),
    *(
        (i, "https://example.org/same", html)
        for i, html in enumerate([EDGE, SMALL, EDGE, SMALL, None, ""])
    ),
    *[
        (239, "https://example.org/239", LARGE),
        (200, "https://example.org/200", LARGE),
        (None, None, LARGE),
    ],
    (
        -7,
        "https://example.org/a b\r\nWARC-Type: forged",
        "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n",
    ),
    (None, "https://example.org/unnamed", "y" * 2000),
    (2**62, "https://example.org/long", " ".join(random_words(1, 100_000))),
]


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory):
    archive_dir = tmp_path_factory.mktemp("archive") / "a folder"
    manifest_df = warc.write_archive(
        documents(spark, PAGES, SCHEMA), str(archive_dir), max_file_bytes=10_000
    )
    return archive_dir, sorted(manifest_df.collect())


def test_round_trip(spark, archive):
    def build_expected_record(page_id, _, html):
        payload = (html or "").encode()
        canonical_id = max(
            (
                other_id
                for other_id, _, other_html in PAGES
                if other_html == html and other_id is not None
            ),
            default=None,
        )
        record = (
            ("revisit", None, canonical_id)
            if len(payload) >= 1000 and page_id != canonical_id
            else ("response", payload, None)
        )
        return page_id, len(payload), hashlib.sha1(payload).hexdigest(), *record

    records = warc.read_archive(spark, str(archive[0])).toArrow().to_pylist()
    columns = (
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "payload",
        "refers_to",
    )
    assert sort_rows(
        tuple(map(record.get, columns)) for record in records
    ) == sort_rows(build_expected_record(*page) for page in PAGES)
    records_by_id = {record["record_id"]: record for record in records}
    assert len(records_by_id) == len(PAGES)
    for revisit in (record for record in records if record["record_type"] == "revisit"):
        original = records_by_id[revisit["refers_to_record"]]
        assert (original["record_type"], original["page_id"]) == (
            "response",
            revisit["refers_to"],
        )
    assert {None, "https://example.org/a%20b%0D%0AWARC-Type:%20forged"} < {
        record["url"] for record in records
    }


def test_files_roll_by_size_in_id_order_with_a_gzip_member_per_record(archive):
    archive_dir, manifest = archive
    assert sorted(path.name for path in archive_dir.glob("*.gz")) == [
        entry.file for entry in manifest
    ]
    assert len({entry.file[:11] for entry in manifest}) > 1 and not any(
        (archive_dir / "_drafts").iterdir()
    )
    boundary_ids = [
        page_id
        for entry in manifest
        for page_id in (entry.first_page_id, entry.last_page_id)
        if page_id is not None
    ]
    assert boundary_ids == sorted(boundary_ids)
    for entry in manifest:
        data = (archive_dir / entry.file).read_bytes()
        assert (len(data), hashlib.sha256(data).hexdigest()) == (
            entry.bytes,
            entry.sha256,
        )
        assert entry.bytes <= 10_000 or entry.records == 1
        for _ in range(1 + entry.records):
            decompressor = zlib.decompressobj(31)
            assert decompressor.decompress(data).startswith(b"WARC/1.1\r\n")
            data = decompressor.unused_data
        assert not data


def test_rerun_after_partial_write_is_byte_identical_regardless_of_partitioning(
    spark, archive, out
):
    archive_dir, manifest = archive
    Path(out, "_drafts").mkdir(parents=True)
    Path(out, "_drafts/lost.open").write_bytes(b"half a file")
    Path(out, manifest[0].file).write_bytes(
        (archive_dir / manifest[0].file).read_bytes()
    )
    with pytest.raises(FileNotFoundError):
        warc.read_archive(spark, out)
    rerun_manifest_df = warc.write_archive(
        documents(spark, PAGES[::-1], SCHEMA).repartition(7), out, max_file_bytes=10_000
    )
    assert sorted(rerun_manifest_df.collect()) == manifest


def test_duplicate_and_null_page_ids_are_spread_across_range_partitions(spark, out):
    page_id_expr = "CASE id % 3 WHEN 1 THEN 7 WHEN 2 THEN id END AS page_id"
    pages_df = spark.range(3000).selectExpr(
        page_id_expr, "string(id) AS url", "rpad(id div 2, 1500, '.') AS html"
    )
    manifest = warc.write_archive(pages_df, out).collect()
    assert (
        sum(entry.records for entry in manifest) == 3000
        and max(entry.records for entry in manifest) < 750
    )
    assert (
        warc.read_archive(spark, out).filter("record_type = 'revisit'").count() == 1500
    )


def test_detects_corrupted_payload(spark, out):
    (entry,) = warc.write_archive(
        documents(spark, [(1, "u", "some page")], SCHEMA), out
    ).collect()
    path = Path(out, entry.file)
    path.write_bytes(
        gzip.compress(
            gzip.decompress(path.read_bytes()).replace(b"some page", b"same page")
        )
    )
    with pytest.raises(Exception, match="does not match its digest"):
        warc.read_archive(spark, out).collect()


def test_empty_table(spark, out):
    assert warc.write_archive(documents(spark, [], SCHEMA), out).collect() == []
    assert warc.read_archive(spark, out).collect() == []
