from itertools import zip_longest
from pathlib import Path

import pytest

from halfmile.operators.merging import greatest_per_key
from halfmile.plans import loads, releases
from halfmile.sources.layouts import FLOW_COUNTS, WAC, WORKPLACE_COUNTS
from halfmile.sources.store import TableStore
from halfmile.sources.tables import read_table
from tests.support.awkward import (
    area_line,
    make_delivery_rows,
    write_table,
    write_tables,
)
from tests.support.compare import assert_rows
from tests.support.world import group_by_key, sum_by_key


def pick(row, *columns):
    return tuple(row.get(column) for column in columns)


def nulls_first_key(*columns):
    return lambda row: [(value is not None, value) for value in pick(row, *columns)]


def stored_and_delivered(world, table, family):
    return [
        {**row, "delivered": "batch_id" in row}
        for row in world.rows(table) + world.published(family)
    ]


def county_slice(row, geocode_col):
    return (row[geocode_col] and row[geocode_col][:5], *pick(row, "year", "jt", "seg"))


def test_upsert_keeps_latest_release_per_flow(spark, world, out):
    key_cols = ("h_geocode", "w_geocode", "year", "job_type")
    order_cols = ("createdate", "delivered", *FLOW_COUNTS, "jt")
    expected, null_key_count = [], 0
    for key, rows in group_by_key(
        (pick(row, *key_cols), row)
        for row in stored_and_delivered(world, "od_flows", "od")
    ).items():
        if None in key:
            null_key_count += len(rows)
            continue
        latest = max(rows, key=nulls_first_key(*order_cols))
        action = (
            "inserted"
            if all(row["delivered"] for row in rows)
            else "updated" if latest["delivered"] else "kept"
        )
        expected.append((*key, *pick(latest, "jt", *FLOW_COUNTS, "createdate"), action))
    assert_rows(releases.upsert_od(spark, world.folder, out), expected)
    assert TableStore(spark, out).read("od_flows_null_keys").count() == null_key_count


def test_upsert_is_idempotent(spark, awkward, out):
    assert_rows(
        releases.upsert_od(spark, awkward.folder, out),
        releases.upsert_od(spark, awkward.folder, out),
    )


@pytest.mark.parametrize(
    "in_place", [False, True], ids=["another folder", "one folder"]
)
def test_incremental_upsert_rewrites_only_affected_year_partitions(
    spark, tmp_path, out, in_place
):
    def make_od_batch(batch_id, year, *rows):
        lines = (
            f"{h_geocode},9,{jobs},0,0,0,0,0,0,0,0,0,{createdate}"
            for h_geocode, jobs, createdate in rows
        )
        return make_delivery_rows(
            batch_id, f"xa_od_main_JT00_{year}.csv", "h_geocode,w_geocode", *lines
        )

    key_values = {"h_geocode": "1".zfill(15), "w_geocode": "9".zfill(15), "job_type": 0}
    existing_rows = [
        {**key_values, "year": year, "s000": 5, "createdate": 2}
        for year in (2011, 2013)
    ]
    first_batch = make_od_batch(1, 2012, (1, 6, 1), ("", 1, 1)) + make_od_batch(
        1, 2013, (2, 7, 5)
    )
    folder = write_tables(
        tmp_path / "in", od_flows=existing_rows, delivery_lines=first_batch
    )
    out = folder if in_place else out
    releases.upsert_od(spark, folder, out)
    second_batch = make_od_batch(2, 2013, (1, 8, 3), (2, 9, 4), ("", 2, 1))
    write_table(
        f"{folder}/delivery_lines.parquet", "delivery_lines", first_batch + second_batch
    )
    merged_df = releases.upsert_od(spark, folder, out).selectExpr(
        "year", "int(h_geocode)", "s000", "action"
    )
    expected = [
        (2011, 1, 5, "kept"),
        (2012, 1, 6, "inserted"),
        (2013, 1, 8, "updated"),
        (2013, 2, 7, "inserted"),
    ]
    assert_rows(merged_df, expected)
    assert_rows(
        read_table(spark, out, "od_flows").select("s000"),
        [(row[2],) for row in expected],
    )
    assert [path.name for path in Path(out).glob("od_flows/00000002/part=*")] == [
        "part=2013"
    ]
    assert_rows(
        TableStore(spark, out).read("od_flows_null_keys").select("s000"), [(1,), (2,)]
    )


def test_read_table_unions_new_loads_with_raw_or_cleaned_table(spark, tmp_path, out):
    def load_batch(batch_id, *rows):
        lines = make_delivery_rows(
            batch_id,
            "xa_wac_S000_JT00_2013.csv",
            "header",
            *(area_line(WAC, *row) for row in rows),
        )
        loads.load_wac(
            spark, write_tables(tmp_path / str(batch_id), delivery_lines=lines), out
        )

    def read_job_counts():
        return sorted(
            row.c000 for row in read_table(spark, out, "wac_counts").collect()
        )

    raw_row = {
        "w_geocode": "7".zfill(15),
        "c000": 5,
        "year": 2013,
        "jt": 0,
        "seg": "S000",
    }
    write_table(f"{out}/wac_counts.parquet", "wac_counts", [raw_row])
    load_batch(1, (1, 10), (1, 10))
    assert read_job_counts() == [5, 10, 10]
    releases.latest_wac_release(spark, out, out)
    assert read_job_counts() == [5, 10]
    load_batch(2, (2, 20), (3, 30))
    assert read_job_counts() == [5, 10, 20, 30]
    assert (
        releases.latest_wac_release(spark, out, out).count()
        == len(read_job_counts())
        == 4
    )


def test_latest_batch_overwrites_entire_slice(spark, world, out):
    slices = group_by_key(
        (county_slice(row, "h_geocode"), row)
        for row in world.published("rac")
        if row["h_geocode"]
    )
    rows = [
        row
        for row in world.rows("rac_counts")
        if county_slice(row, "h_geocode") not in slices
    ]
    for incoming_rows in slices.values():
        latest_batch_id = max(row["batch_id"] for row in incoming_rows)
        rows += [row for row in incoming_rows if row["batch_id"] == latest_batch_id]
    result = releases.replace_rac_slices(spark, world.folder, out)
    assert_rows(
        result,
        [
            pick(
                row, "h_geocode", "c000", "createdate", "year", "jt", "seg", "batch_id"
            )
            for row in rows
        ],
    )
    stored = TableStore(spark, out).read("rac_counts")
    assert_rows(
        stored, [pick(row, *world.rows("rac_counts")[0], "batch_id") for row in rows]
    )


def test_crosswalk_history(spark, world):
    crosswalk_rows = [
        row
        for row in stored_and_delivered(world, "crosswalk", "xwalk")
        if row["tabblk2010"]
    ]
    expected = []
    for block, rows in group_by_key(
        (row["tabblk2010"], row) for row in crosswalk_rows
    ).items():
        dates, versions = [], []
        for createdate, candidates in sorted(
            group_by_key((row["createdate"] or 0, row) for row in rows).items()
        ):
            areas = pick(
                max(candidates, key=nulls_first_key("delivered", "stplc", "zcta")),
                "stplc",
                "zcta",
            )
            if versions[-1:] != [areas]:
                dates.append(createdate)
                versions.append(areas)
        expected += [
            (block, start, end, *areas)
            for start, end, areas in zip_longest(dates, dates[1:], versions)
        ]
    assert_rows(releases.crosswalk_history(spark, world.folder), expected)


def test_latest_release_deduplication_keeps_whole_rows_and_is_idempotent(
    spark, awkward, out
):
    key_cols = ["w_geocode", "year", "jt", "seg"]
    order_cols = ["createdate", *WORKPLACE_COUNTS]
    releases.latest_wac_release(spark, awkward.folder, out)
    deduplicated_df = (
        TableStore(spark, out).read("wac_counts").select(*key_cols, *order_cols)
    )
    groups = group_by_key(
        (pick(row, *key_cols), row) for row in awkward.rows("wac_counts")
    )
    latest_rows = [
        max(rows, key=nulls_first_key(*order_cols))
        for key, rows in groups.items()
        if None not in key
    ]
    assert_rows(
        deduplicated_df, [pick(row, *key_cols, *order_cols) for row in latest_rows]
    )
    assert_rows(
        greatest_per_key(deduplicated_df, key_cols, order_cols), deduplicated_df
    )
    null_key_count = sum(len(rows) for key, rows in groups.items() if None in key)
    assert TableStore(spark, out).read("wac_counts_null_keys").count() == null_key_count


def test_tagging_writes_every_column(spark, awkward, out):
    releases.tag_untagged_rows(spark, awkward.folder, out, year=2001, jt=4, seg="SI02")
    tags = {"year": 2001, "jt": 4, "seg": "SI02"}
    expected = [
        (row | tags if row["year"] is None else row).values()
        for row in awkward.rows("rac_counts")
    ]
    assert_rows(TableStore(spark, out).read("rac_counts"), expected)


def test_release_diff(spark, world):
    def sum_jobs_by_block(rows):
        return sum_by_key((row["w_geocode"], row["c000"] or 0) for row in rows)

    existing_slices = group_by_key(
        (county_slice(row, "w_geocode"), row) for row in world.rows("wac_counts")
    )
    batches = group_by_key(
        ((row["batch_id"], county_slice(row, "w_geocode")), row)
        for row in world.published("wac")
    )
    expected = []
    for (batch_id, slice_key), rows in batches.items():
        if None in slice_key or slice_key not in existing_slices:
            continue
        before = sum_jobs_by_block(existing_slices[slice_key])
        after = sum_jobs_by_block(rows)
        for block in before.keys() | after.keys():
            change_type = (
                "added"
                if block not in before
                else "removed" if block not in after else "changed"
            )
            if before.get(block) != after.get(block):
                expected.append(
                    (
                        batch_id,
                        block,
                        *slice_key[1:],
                        change_type,
                        before.get(block),
                        after.get(block),
                    )
                )
    assert_rows(releases.wac_release_diff(spark, world.folder), expected)
