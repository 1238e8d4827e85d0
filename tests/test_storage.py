import os
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException

from halfmile import runtime
from halfmile.filesystem import Location
from halfmile.sources.store import TableStore, Warehouse
from tests.support.compare import assert_rows


def make_fake_session(master, conf):
    return SimpleNamespace(
        conf=conf,
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )


def test_failed_replace_preserves_previous_version(spark, out):
    store = TableStore(spark, out)
    with pytest.raises(FileNotFoundError):
        store.read("numbers")
    store.replace("numbers", spark.range(2))
    with pytest.raises(PySparkException):
        store.replace(
            "numbers",
            spark.range(9).selectExpr("IF(id < 8, id, raise_error('stopped')) AS id"),
        )
    assert_rows(store.read("numbers"), [(0,), (1,)])
    assert_rows(
        store.replace("numbers", store.read("numbers").selectExpr("id + 5 AS id")),
        [(5,), (6,)],
    )


def test_empty_and_partitioned_tables_preserve_schema(spark, out):
    df = spark.createDataFrame([(2013, "a"), (None, "b")], "year int, code string")
    store = TableStore(spark, out)
    assert_rows(store.replace("full", df, partition_by=["year"]), df)
    assert (
        store.replace("empty", df.limit(0), partition_by=["year"]).dtypes == df.dtypes
    )


def test_column_names_with_special_characters_round_trip(spark, out):
    df = spark.range(1).toDF("a.b `c`")
    assert TableStore(spark, out).replace("odd_names", df).columns == df.columns


def test_load_commits_atomically_across_tables(spark, out):
    warehouse = Warehouse(spark, out)
    abandoned_load = warehouse.begin()
    successful_load = warehouse.begin()
    abandoned_load.append("first", spark.range(5))
    successful_load.append("first", spark.range(1))
    successful_load.append("second", spark.range(2))
    assert warehouse.find("first") is None
    successful_load.commit()
    assert (warehouse.read("first").count(), warehouse.read("second").count()) == (1, 2)


def test_read_opens_one_commit_marker_regardless_of_load_count(spark, out, monkeypatch):
    warehouse = Warehouse(spark, out)
    for table, columns in (
        ("first", ["1 AS id"]),
        ("first", ["2 AS id", "'new' AS note"]),
        ("second", ["3 AS id"]),
    ):
        load = warehouse.begin()
        load.append(table, spark.range(1).selectExpr(*columns))
        load.commit()
    opened_uris, read_text = [], Location.read_text
    monkeypatch.setattr(
        Location,
        "read_text",
        lambda marker: opened_uris.append(marker.uri) or read_text(marker),
    )
    assert_rows(warehouse.read("first"), [(1, None), (2, "new")])
    assert len(opened_uris) == 1
    assert_rows(warehouse.find("first", after=1), [(2, "new")])
    assert warehouse.find("first", after=2) is None


def test_out_of_order_commit_raises(spark, out):
    warehouse = Warehouse(spark, out)
    earlier_load = warehouse.begin()
    later_load = warehouse.begin()
    later_load.commit()
    with pytest.raises(RuntimeError, match="finished first"):
        earlier_load.commit()


def test_fingerprint_detects_overwritten_nested_file(spark, tmp_path):
    file = tmp_path / "year=2013/part"
    file.parent.mkdir()
    file.write_text("old")
    fingerprint_before = Location(spark, tmp_path).fingerprint()
    file.write_text("new")
    os.utime(file, (0, file.stat().st_mtime + 1))
    assert Location(spark, tmp_path).fingerprint() != fingerprint_before


def test_materialize_writes_to_shared_folder(spark):
    assert all(
        runtime.get_shared_folder(spark) in path
        for path in runtime.materialize(spark.range(3)).inputFiles()
    )
    cluster_session = make_fake_session(
        "yarn", {"spark.checkpoint.dir": "hdfs:///scratch/"}
    )
    assert runtime.get_shared_folder(cluster_session) == "hdfs:///scratch/halfmile"


def test_release_materialized_deletes_only_temporary_tables(spark, out):
    temp_df = runtime.materialize(spark.range(3))
    stored_df = TableStore(spark, out).replace("numbers", spark.range(3))
    runtime.release_materialized(temp_df.filter("id > 0"), stored_df, None)
    assert temp_df.count() == stored_df.count() == 3
    runtime.release_materialized(temp_df, temp_df)
    assert not any(Location(spark, path).exists() for path in temp_df.inputFiles())


def test_cluster_does_not_fall_back_to_local_folder():
    assert runtime.get_shared_folder(make_fake_session("local[2]", {}))
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        runtime.get_shared_folder(make_fake_session("yarn", {}))
