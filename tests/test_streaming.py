import random

import pytest
from pyspark.errors import StreamingQueryException

from halfmile.sources.store import Load, TableStore, Warehouse
from halfmile.streaming import deliveries, sinks, totals
from tests.support.awkward import point, write_table
from tests.support.compare import assert_rows
from tests.support.world import group_by_key, matches, share, sum_by_key


def ingested_files(world):
    return [
        (
            *key,
            len(file["rows"]),
            len(file["bad"]),
            sum(row["c000"] or 0 for row in file["rows"]),
        )
        for key, file in world.files.items()
        if file["family"] in ("rac", "wac")
    ]


def new_site_totals(world):
    pairs = matches(world.pieces(), world.counts("residents"))
    residents = sum_by_key(
        (world.name(piece), share(piece, row["c000"])) for piece, row in pairs
    )
    sites_by_name = group_by_key((world.name(piece), piece.site) for piece, _ in pairs)
    return [
        (name, total, len(set(sites_by_name[name])))
        for name, total in residents.items()
    ]


def revised_site_totals(world):
    def get_latest_record(rows):
        return max(
            rows,
            key=lambda row: [
                (row[column] is not None, row[column])
                for column in ("createdate", "c000")
            ],
        )

    latest_by_block = {
        geoid: [
            get_latest_record(releases)
            for year, releases in group_by_key(
                (row["year"], row) for row in rows
            ).items()
            if year
        ]
        for geoid, rows in world.counts("employees", year=None).items()
    }
    pairs = matches(world.pieces(), latest_by_block)
    jobs = sum_by_key(
        ((piece.site, row["year"]), share(piece, row["c000"] or 0))
        for piece, row in pairs
    )
    return [(*key, total) for key, total in jobs.items()]


def by_sql(job):
    return lambda world: world.by_sql(job)[1]


STREAMS = [
    (deliveries.stream_ingest_files, "delivery_lines", ingested_files),
    (totals.stream_new_site_totals, "site_points", new_site_totals),
    (totals.stream_revised_site_totals, "wac_counts", revised_site_totals),
    (
        deliveries.stream_hourly_arrivals,
        "delivery_lines",
        by_sql(deliveries.stream_hourly_arrivals),
    ),
    (totals.stream_county_flows, "od_flows", by_sql(totals.stream_county_flows)),
]
parametrize_streams = pytest.mark.parametrize(
    ("job", "table", "expected"), STREAMS, ids=[job.__name__ for job, *_ in STREAMS]
)


@parametrize_streams
def test_processes_full_table_in_single_run(spark, world, job, table, expected):
    assert_rows(job(spark, world.folder), expected(world))


@parametrize_streams
def test_handles_out_of_order_input_with_restart_and_replay(
    spark, awkward, tmp_path, job, table, expected
):
    rows = random.Random(1).sample(awkward.rows(table), len(awkward.rows(table)))
    input_dir = awkward.copy_to(tmp_path / "in", **{table: None})
    out = tmp_path / "out"
    source_dir = tmp_path / f"in/{table}.parquet"
    source_dir.mkdir()
    assert job(spark, input_dir, str(out)).isEmpty()

    for part in (0, 1):
        write_table(source_dir / f"{part}.parquet", table, rows[part::3])
    job(spark, input_dir, str(out), files_per_batch=1)
    # Simulate a crash after the last micro-batch is written but before it is committed to the checkpoint.
    last_commits = list(out.glob("_progress/*/commits/*1*"))
    assert last_commits
    for commit in last_commits:
        commit.unlink()
    write_table(source_dir / "2.parquet", table, rows[2::3])
    assert_rows(job(spark, input_dir, str(out)), expected(awkward))


def test_revised_totals_recover_from_failure_between_table_writes(
    spark, awkward, out, monkeypatch
):
    def fail(*_):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(sinks, "add_into", fail)
        totals.stream_revised_site_totals(spark, awkward.folder, out)
    assert TableStore(spark, out).find("standing_block_counts") is not None
    assert_rows(
        totals.stream_revised_site_totals(spark, awkward.folder, out),
        revised_site_totals(awkward),
    )


def test_ingestion_uses_single_query_and_commits_atomically(
    spark, awkward, tmp_path, monkeypatch
):
    def fail(*_):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(Load, "commit", fail)
        deliveries.stream_ingest_files(spark, awkward.folder, str(tmp_path))
    assert not Warehouse(spark, str(tmp_path)).tables()
    assert_rows(
        deliveries.stream_ingest_files(spark, awkward.folder, str(tmp_path)),
        ingested_files(awkward),
    )
    assert len(list((tmp_path / "_progress").iterdir())) == 1


def test_invalid_sites_are_quarantined(spark, awkward, out):
    totals.stream_new_site_totals(spark, awkward.folder, out)
    invalid_ids = [
        (str(row["site_id"]),)
        for row in awkward.rows("site_points")
        if row["site_id"] not in awkward.sites
    ]
    assert_rows(
        TableStore(spark, out).read("unusable_sites").select("feature_id"), invalid_ids
    )


def test_micro_batch_rewrites_only_affected_partitions_and_reuses_static_tables(
    spark, awkward, tmp_path
):
    input_dir = awkward.copy_to(tmp_path / "in", wac_counts=None)
    out = tmp_path / "out"
    geoid = max(
        awkward.counts("employees").keys() & {piece.zone for piece in awkward.pieces()}
    )
    revision = {
        "w_geocode": geoid,
        "year": 2013,
        "jt": 0,
        "seg": "S000",
        "createdate": 20990101,
        "c000": 1,
    }
    for batch_id, rows in enumerate([awkward.rows("wac_counts"), [revision]]):
        write_table(
            f"{input_dir}/wac_counts.parquet/{batch_id}.parquet", "wac_counts", rows
        )
        totals.stream_revised_site_totals(spark, input_dir, str(out))
    v1_partitions, v2_partitions = (
        len(list(out.glob(f"standing_block_counts/0000000{version}/part=*")))
        for version in (1, 2)
    )
    assert v1_partitions > v2_partitions == 1

    input_dir = awkward.copy_to(tmp_path / "sites", site_points=None)
    for batch_id in range(2):
        site = {"site_id": batch_id, "site_geom": point(2, 2)}
        write_table(
            f"{input_dir}/site_points.parquet/{batch_id}.parquet", "site_points", [site]
        )
        assert (
            totals.stream_new_site_totals(spark, input_dir, str(out)).first().site_count
            == batch_id + 1
        )
    for table in ("regional_pieces", "tiled_blocks", "tiled_residents"):
        assert len(list((out / table).iterdir())) == 1
