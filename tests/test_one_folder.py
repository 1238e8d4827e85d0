"""Tests for jobs that use the same directory for input and output."""

import shutil
from pathlib import Path

import pytest

from halfmile.plans import loads, releases
from halfmile.sources.checksums import checksum
from halfmile.sources.store import Warehouse
from halfmile.sources.tables import ChangedSourceError, read_table
from halfmile.streaming import totals
from tests.support.awkward import write_table
from tests.support.compare import assert_rows, rows_of
from tests.support.world import World
from tests.test_streaming import by_sql, revised_site_totals

RELEASE_JOBS = [
    (releases.crosswalk_history, loads.load_crosswalk),
    (releases.wac_release_diff, loads.load_wac),
    (releases.replace_rac_slices, loads.load_rac),
    (releases.upsert_od, loads.load_od),
]
STREAMS = [
    (
        totals.stream_county_flows,
        loads.load_od,
        "od_flows",
        "od",
        by_sql(totals.stream_county_flows),
    ),
    (
        totals.stream_revised_site_totals,
        loads.load_wac,
        "wac_counts",
        "wac",
        revised_site_totals,
    ),
]


@pytest.mark.parametrize(
    ("job", "loader"), RELEASE_JOBS, ids=lambda func: func.__name__
)
def test_release_job_is_idempotent_across_output_dirs_and_prior_loads(
    spark, awkward, tmp_path, job, loader
):
    expected = rows_of(job(spark, awkward.folder))
    assert expected
    fresh = awkward.copy_to(tmp_path / "fresh")
    preloaded = awkward.copy_to(tmp_path / "loaded")
    loader(spark, preloaded, preloaded)
    for data_dir, out_dir in (
        (fresh, fresh),
        (fresh, fresh),
        (preloaded, None),
        (preloaded, preloaded),
    ):
        assert_rows(job(spark, data_dir, out_dir), expected)


def test_release_diff_publishes_no_tables(spark, awkward, tmp_path):
    folder = awkward.copy_to(tmp_path / "in")
    releases.wac_release_diff(spark, folder, folder)
    assert not Warehouse(spark, folder).tables()


def test_cleaned_table_is_invalidated_only_by_source_content_changes(
    spark, awkward, tmp_path
):
    folder = awkward.copy_to(tmp_path / "in")
    raw_rows = awkward.rows("wac_counts")
    releases.latest_wac_release(spark, folder, folder)
    cleaned_rows = rows_of(read_table(spark, folder, "wac_counts"))
    assert len(cleaned_rows) < len(raw_rows)

    copy_dir = str(
        shutil.copytree(folder, tmp_path / "copy", copy_function=shutil.copyfile)
    )
    Path(folder, "wac_counts.parquet").touch()
    assert_rows(read_table(spark, copy_dir, "wac_counts"), cleaned_rows)
    assert_rows(read_table(spark, folder, "wac_counts"), cleaned_rows)
    write_table(f"{copy_dir}/wac_counts.parquet", "wac_counts", raw_rows[::-1])
    assert_rows(read_table(spark, copy_dir, "wac_counts"), cleaned_rows)

    write_table(
        f"{folder}/wac_counts.parquet",
        "wac_counts",
        [raw_rows[0] | {"c000": 123_456}, *raw_rows[1:]],
    )
    with pytest.raises(ChangedSourceError):
        read_table(spark, folder, "wac_counts")


def test_checksum_detects_duplicates_and_null_positions_but_ignores_row_order(spark):
    def hash_rows(*rows):
        return checksum(spark.createDataFrame(rows, "a int, b int"))

    assert hash_rows((1, None), (2, 3)) == hash_rows((2, 3), (1, None))
    assert (
        len(
            {
                hash_rows(),
                hash_rows((1, None)),
                hash_rows((None, 1)),
                hash_rows((1, None), (1, None)),
            }
        )
        == 4
    )


@pytest.mark.parametrize(
    ("job", "loader", "table", "family", "expected"),
    STREAMS,
    ids=["flows", "revisions"],
)
def test_streams_include_only_committed_loads(
    spark, awkward, tmp_path, job, loader, table, family, expected
):
    folder = awkward.copy_to(tmp_path / "in")
    assert_rows(job(spark, folder, folder), expected(awkward))
    uncommitted_df = read_table(spark, folder, table).selectExpr(
        "* EXCEPT (createdate)", "20990101 AS createdate"
    )
    Warehouse(spark, folder).begin().append(family, uncommitted_df, ["year"])
    loader(spark, folder, folder)
    combined = World(
        awkward.copy_to(
            tmp_path / "whole",
            **{table: awkward.rows(table) + awkward.published(family)},
        )
    )
    assert sorted(expected(combined), key=repr) != sorted(expected(awkward), key=repr)
    assert_rows(job(spark, folder, folder), expected(combined))


def test_stream_raises_when_source_table_was_replaced(spark, awkward, tmp_path):
    folder = awkward.copy_to(tmp_path / "in")
    releases.latest_wac_release(spark, folder, folder)
    with pytest.raises(ChangedSourceError):
        totals.stream_revised_site_totals(spark, folder)
