from pathlib import Path

import pytest
from pyspark.sql import functions as F

from halfmile.operators.colocated import (
    JoinSide,
    bucket_count,
    join_bucketed_tables,
    write_bucketed_tables,
)
from halfmile.plans import bucketed
from halfmile.sources.store import TableStore
from tests.conftest import also_on_sample_tables
from tests.support.awkward import write_table
from tests.support.compare import assert_rows, rows_of
from tests.support.plans import plan_of
from tests.support.world import SIDES, World, group_by_key, matches, share, sum_by_key


def expected_totals(world, measure):
    totals = sum_by_key(
        (
            (piece.site, side, row["year"], row["jt"], row["seg"]),
            share(piece, row[measure]),
        )
        for side, (table, key_column) in SIDES.items()
        for piece, row in matches(
            world.pieces(),
            group_by_key((row[key_column], row) for row in world.rows(table)),
        )
        if measure in row
    )
    return [(*key, total) for key, total in totals.items()]


def assert_no_shuffle(joined):
    plan = plan_of(joined)
    assert (
        "Exchange" not in plan
        and "SortMergeJoin" in plan
        and plan.count("Bucketed: true") == 2
    )


def test_bucketed_pieces_join_counts_without_shuffle(spark, world, out):
    assert_rows(
        bucketed.bucketed_site_totals(spark, world.folder, out),
        expected_totals(world, "c000"),
    )
    joined = join_bucketed_tables(
        TableStore(spark.newSession(), out),
        "pieces_beside_rac_counts",
        "bucketed_rac_counts",
    )
    filtered = joined.filter("year = 2013").select("site_id", "ca01")
    assert_no_shuffle(filtered)
    assert "EqualTo(year,2013)" in plan_of(filtered) and "c000" not in plan_of(filtered)
    assert not [table for table in spark.catalog.listTables() if not table.isTemporary]


def test_changing_sites_and_measure_does_not_rewrite_bucketed_counts(
    spark, awkward, tmp_path, out
):
    folder = awkward.copy_to(tmp_path / "in")
    bucketed.bucketed_site_totals(spark, folder, out, measure="cfa01")
    write_table(
        f"{folder}/site_points.parquet", "site_points", awkward.rows("site_points")[:5]
    )
    result = bucketed.bucketed_site_totals(
        spark, folder, out, measure="cfs02", year=2013
    )
    assert_rows(
        result,
        [row for row in expected_totals(World(folder), "cfs02") if row[2] == 2013],
    )
    assert [
        len(list(Path(out, f"{prefix}_wac_counts").iterdir()))
        for prefix in ("pieces_beside", "bucketed")
    ] == [2, 1]


@also_on_sample_tables
def test_block_groups_join_counts_without_shuffle(spark, world, out):
    tables = {
        "acs_population": (2013, "pop_tot"),
        "acs_workers": (2013, "worker_total"),
    }
    expected = [
        (
            table,
            code,
            vintage,
            row[measure],
            area,
            None if row[measure] is None else row[measure] * 1e6 / area,
        )
        for table, (vintage, measure) in (
            tables | {"decennial_population": (2010, "total_pop")}
        ).items()
        for code, area in world.groups(vintage).areas.items()
        for row in world.survey(table).get(code, [])
    ]
    result = bucketed.bucketed_group_densities(spark, world.folder, out)
    assert "Exchange" not in plan_of(result)
    assert_rows(result, expected, rel=1e-6)
    assert_rows(result, world.by_sql(bucketed.bucketed_group_densities)[1], rel=1e-6)


def test_skewed_keys_on_either_side_are_split_across_buckets(spark, out):
    left = spark.range(600).selectExpr(
        "CASE WHEN id < 200 THEN 1 WHEN id < 204 THEN 0 ELSE nullif(id, 599) END AS key"
    )
    right = spark.range(3_000).selectExpr(
        "IF(id < 1030, id div 1000, id % 700) AS key", "id"
    )
    left = left.withColumn("site", F.monotonically_increasing_id())
    store = TableStore(spark, out)
    write_bucketed_tables(
        store,
        JoinSide("pieces", "1", left, 20),
        JoinSide("counts", "1", right, 20),
        ["key"],
        buckets=8,
    )
    joined = join_bucketed_tables(store, "pieces", "counts")
    assert_no_shuffle(joined)
    assert_rows(joined, left.join(right, "key"))
    for key, num_pairs in ((0, 4 * 1000), (1, 200 * 30)):
        partition_counts = rows_of(
            joined.filter(F.col("key") == key).groupBy(F.spark_partition_id()).count()
        )
        assert max(num_rows for _, num_rows in partition_counts) < num_pairs / 3

    write_bucketed_tables(
        store,
        JoinSide("pieces", "1", left),
        JoinSide("others", "1", right),
        ["key"],
        buckets=8,
    )
    with pytest.raises(ValueError, match="not stored together"):
        join_bucketed_tables(store, "pieces", "counts")


def test_bucket_count_scales_with_row_count_regardless_of_compression(spark, out):
    df = TableStore(spark, out).replace(
        "counts", spark.range(5_000_000).selectExpr("0 AS c000")
    )
    assert [bucket_count(table) for table in (df.limit(10), df, df.union(df))] == [
        8,
        32,
        64,
    ]
