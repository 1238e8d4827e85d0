import gzip
from datetime import datetime, timezone

import pytest

from halfmile.plans import commuting, loads
from halfmile.sources import layouts, loading
from halfmile.sources.loading import LoadGranularityError
from halfmile.sources.store import Load, TableStore, Warehouse
from tests.conftest import also_on_sample_tables
from tests.support import csv_rules
from tests.support.awkward import area_line, write_tables
from tests.support.compare import assert_rows
from tests.support.world import group_by_key, sum_by_key

LOADERS = {
    "od": loads.load_od,
    "rac": loads.load_rac,
    "wac": loads.load_wac,
    "xwalk": loads.load_crosswalk,
    "acs_population": loads.load_acs_population,
    "acs_workers": loads.load_acs_workers,
    "decennial_population": loads.load_decennial_population,
}
INGESTED_AT = datetime(2016, 4, 1, 12, tzinfo=timezone.utc)


def write_file(path, *lines):
    path.parent.mkdir(parents=True, exist_ok=True)
    data = "".join(f"{line}\n" for line in lines).encode()
    path.write_bytes(gzip.compress(data) if path.suffix == ".gz" else data)


def expected_ledger(world):
    batches = group_by_key(
        ((batch_id, file["family"]), file)
        for (batch_id, _), file in world.files.items()
    )
    for (batch_id, family), files in batches.items():
        good, bad = (sum(len(file[kind]) for file in files) for kind in ("rows", "bad"))
        if family in ("od", "rac", "wac", "xwalk"):
            yield batch_id, family, len(files), good + bad, bad, (
                "rejected" if bad else "published"
            ), (0 if bad else good)


@pytest.mark.parametrize("family", LOADERS)
def test_loader_publishes_valid_batches_and_quarantines_bad_lines(
    spark, world, out, family
):
    assert_rows(
        LOADERS[family](spark, world.folder, out),
        [row.values() for row in world.published(family)],
    )
    bad_lines = [
        line
        for file in world.files.values()
        if file["family"] == family
        for line in file["bad"]
    ]
    assert_rows(Warehouse(spark, out).read("quarantine"), bad_lines)


@also_on_sample_tables
def test_rejected_lines(spark, world):
    expected = [line for file in world.files.values() for line in file["bad"]]
    assert_rows(loads.rejected_lines(spark, world.folder), expected)


@also_on_sample_tables
def test_warehouse_ledger(spark, world):
    assert_rows(loads.build_warehouse(spark, world.folder), expected_ledger(world))


def test_warehouse_build_recovers_from_failed_commit_and_is_idempotent(
    spark, awkward, tmp_path, out, monkeypatch
):
    later_batches = [
        row for row in awkward.rows("delivery_lines") if row["batch_id"] >= 5
    ]
    loads.build_warehouse(
        spark, write_tables(tmp_path / "first", delivery_lines=later_batches), out
    )
    warehouse = Warehouse(spark, out)
    assert warehouse.read("od").count() == 0

    def fail_commit(_):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Load, "commit", fail_commit)
        loads.build_warehouse(spark, awkward.folder, out)
    assert_rows(warehouse.read("rac").select("batch_id").distinct(), [(5,)])

    for _ in range(2):
        assert_rows(
            loads.build_warehouse(spark, awkward.folder, out), expected_ledger(awkward)
        )
    assert_rows(
        warehouse.read("rac").drop("file_name"),
        [row.values() for row in awkward.published("rac")],
    )
    assert warehouse.read("quarantine").count() == sum(
        row[4] for row in expected_ledger(awkward)
    )
    assert_rows(TableStore(spark, out).read("ledger"), expected_ledger(awkward))


def test_downstream_jobs_can_read_from_warehouse(spark, awkward, out):
    loads.build_warehouse(spark, awkward.folder, out)
    totals_df = (
        commuting.county_flow_matrix(spark, out).groupBy("year").sum("low_wage_jobs")
    )
    assert_rows(
        totals_df,
        sum_by_key(
            (row["year"], row["se01"]) for row in awkward.published("od")
        ).items(),
    )


def test_folder_loads_as_single_batch(spark, tmp_path, out):
    counts = "1,2,3,4,5,6,7,8,9,20160219"
    write_file(
        tmp_path / "good/xa_od_main_JT00_2014.csv.gz",
        "w_geocode,h_geocode",
        f"1,2,30,{counts}",
    )
    write_file(
        tmp_path / "good/deeper/xa_od_aux_JT03_2014.csv",
        "h_geocode,w_geocode\r",
        f"1,2,40,{counts}\r",
    )
    write_file(tmp_path / "good/notes.csv", "header", "not a flow")
    write_file(tmp_path / "bad/xa_od_main_JT00_2014.csv", "header", f"1,2,50,{counts}")
    write_file(
        tmp_path / "bad/xa_od_main_JT01_2014.csv", "header", f"1,2,60,{counts}", ""
    )
    loads.load_od(spark, str(tmp_path / "good"), out, batch_id=1)
    od_df = loads.load_od(spark, str(tmp_path / "bad"), out, batch_id=2)
    loaded_df = od_df.selectExpr("batch_id", "int(h_geocode)", "s000", "jt", "job_type")
    assert_rows(loaded_df, [(1, 2, 30, 1, 0), (1, 1, 40, 2, 3)])
    assert_rows(
        Warehouse(spark, out).read("quarantine"),
        [(2, "xa_od_main_JT01_2014.csv", 3, "shape", None, "")],
    )


def test_landing_folder_ingests_each_subfolder_once(spark, tmp_path, out):
    landing = tmp_path / "landing"
    name = "xa_rac_S000_JT00_2014.csv"
    line = area_line(layouts.RAC, 1, 10)
    write_file(landing / f"7/{name}.gz", "header", line, line)
    write_file(landing / f"8/{name}", "header", line, "short")
    assert_rows(
        loads.load_landing_folder(spark, str(landing), out), [(7, name, "rac", 2, 20)]
    )
    write_file(landing / f"batch_id=9/{name}", "header", line)
    assert_rows(
        loads.load_landing_folder(spark, str(landing), out),
        [(7, name, "rac", 2, 20), (9, name, "rac", 1, 10)],
    )


def test_late_files_are_loaded_or_rejected_and_processed_files_are_skipped(
    spark, tmp_path, out
):
    landing = tmp_path / "landing"
    line = area_line(layouts.RAC, 1, 10)
    first_file = "xa_rac_S000_JT00_2014.csv"
    late_file = "xa_rac_S000_JT01_2014.csv"
    for batch, last_line in ((7, line), (8, "short"), (9, line)):
        write_file(landing / f"[march]/{batch}/{first_file}.gz", "header", last_line)
    loads.load_landing_folder(spark, str(landing), out)
    for batch, last_line in ((7, line), (8, line), (9, "short")):
        (landing / f"[march]/{batch}/{first_file}.gz").write_text(
            "a made-up corrupt archive, which would fail if opened"
        )
        write_file(landing / f"[march]/{batch}/{late_file}", "header", last_line)
    for _ in range(2):
        loaded_df = loads.load_landing_folder(spark, str(landing), out).select(
            "batch_id", "file_name", "rows_loaded"
        )
        assert_rows(
            loaded_df, [(7, first_file, 1), (7, late_file, 1), (9, first_file, 1)]
        )
    warehouse = Warehouse(spark, out)
    status_df = (
        warehouse.read("delivered_files")
        .filter("late")
        .select("batch_id", "status", "reason")
    )
    rejected = [(8, "rejected", "batch already rejected"), (9, "rejected", "bad lines")]
    assert_rows(status_df, [(7, "published", None), *rejected])
    assert warehouse.last_load() == 2, "a run with nothing new writes nothing"
    ledger_df = loads.build_warehouse(
        spark, write_tables(tmp_path / "none"), out
    ).select("batch_id", "files", "status")
    assert_rows(
        ledger_df, [(7, 2, "published"), (8, 2, "rejected"), (9, 2, "incomplete")]
    )


def test_manifest_ingest(spark, world, out):
    manifest_names = {
        row[3].removesuffix(".gz")
        for row in world.by_sql(loads.manifest_file_names)[1]
        if row[3]
    }
    copies = group_by_key((name, file) for (_, name), file in world.files.items())
    expected = []
    for name in manifest_names:
        known = copies.get(name, []) if csv_rules.parse_file_name(name)[0] else []
        row_counts = [len(file["rows"]) for file in known if not file["bad"]]
        status = (
            "missing"
            if name not in copies
            else "unknown" if not known else "loaded" if row_counts else "refused"
        )
        expected.append(
            (
                name,
                status,
                len(row_counts),
                len(known) - len(row_counts),
                sum(row_counts),
                INGESTED_AT,
            )
        )
    assert_rows(
        loads.manifest_ingest(spark, world.folder, out, at=INGESTED_AT), expected
    )
    flow_counts_df = (
        Warehouse(spark, out).read("od").groupBy("file_name", "ingested_at").count()
    )
    assert_rows(
        flow_counts_df,
        [
            (row[0], INGESTED_AT, row[4])
            for row in expected
            if "_od_" in row[0] and row[4]
        ],
    )
    with pytest.raises(LoadGranularityError, match="folder of its own"):
        loads.build_warehouse(spark, world.folder, out)


def test_manifest_ingest_from_storage_root(spark, tmp_path, out, caplog):
    # These are placeholder URLs.
    urls = (
        f"https://files.example/{name}"
        for name in ("xa_acs_workers.csv.gz", "xb_xwalk.csv", "notes.txt")
    )
    write_file(tmp_path / "links.csv", " ".join(urls))
    write_file(
        tmp_path / "root/xa/xa_acs_workers.csv.gz", "header", '1,"two\nlines",3,2,1'
    )
    write_file(tmp_path / "root/xa/xa_acs_population.csv", "header", "1,not listed,3,2")
    write_file(tmp_path / "root/notes.txt", "text")
    (tmp_path / "root/xa_xwalk.csv.gz").write_text(
        "a made-up corrupt archive that is not listed"
    )
    options = {
        "manifest_path": str(tmp_path / "links.csv"),
        "storage_root": str(tmp_path / "root"),
    }
    with pytest.raises(loads.MissingFilesError, match="xb_xwalk.csv"):
        loads.manifest_ingest(spark, "", out, strict=True, **options)
    assert Warehouse(spark, out).find("acs_workers") is None
    assert_rows(
        TableStore(spark, out).read("manifest_errors"),
        [("xb_xwalk.csv", "not delivered")],
    )

    for _ in range(2):
        report = loads.manifest_ingest(spark, "", out, **options).select(
            "file_name", "status", "rows_loaded"
        )
        assert_rows(
            report,
            [
                ("xa_acs_workers.csv", "loaded", 1),
                ("xb_xwalk.csv", "missing", 0),
                ("notes.txt", "unknown", 0),
            ],
        )
    assert "xb_xwalk.csv" in caplog.text
    assert_rows(
        Warehouse(spark, out).read("acs_workers").select("label"), [("two\nlines",)]
    )
    assert Warehouse(spark, out).read("acs_population").isEmpty()


def test_large_file_is_split_across_multiple_tasks(spark, tmp_path, out, monkeypatch):
    monkeypatch.setattr(loading, "ROWS_PER_WRITE", 100, raising=False)
    monkeypatch.setattr(loading, "_LINES_PER_RUN", 5, raising=False)
    file = tmp_path / "landing/2/ca_wac_S000_JT00_2014.csv"
    file.parent.mkdir(parents=True)
    file.write_text(
        "header\n" + "".join(f"{block}{',1' * 52}\n" for block in range(1_200))
    )
    assert_rows(
        loads.load_landing_folder(spark, str(tmp_path / "landing"), out),
        [(2, file.name, "wac", 1_200, 1_200)],
    )
    rows_per_file = (
        Warehouse(spark, out)
        .read("wac")
        .groupBy("_metadata.file_path")
        .count()
        .collect()
    )
    assert max(row_count for _, row_count in rows_per_file) < 250
