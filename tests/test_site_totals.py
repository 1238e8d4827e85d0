import csv
from datetime import datetime, timezone
from pathlib import Path

import pytest

from halfmile.functions import clipping, geodesy
from halfmile.plans import site_totals
from halfmile.plans.inputs import Inputs
from halfmile.sources.csv_files import BadLineError
from halfmile.sources.store import TableStore, Warehouse
from tests.conftest import also_on_sample_tables
from tests.support import geometry
from tests.support.awkward import point, write_table
from tests.support.compare import assert_rows, rows_of
from tests.support.memory import limit_unpacked_shape_bytes
from tests.support.plans import plan_of
from tests.support.world import World, group_by_key, matches, share, sum_by_key


def totals_by_name(world, pieces, rows, count_col):
    return sum_by_key(
        (world.name(piece), share(piece, row[count_col]))
        for piece, row in matches(pieces, rows)
    )


def expected_files(world):
    """Return the expected totals for the five exports, keyed by file name."""
    sources = {
        "total_residents_per_site.csv": (
            world.pieces(),
            world.counts("residents"),
            "c000",
        ),
        "total_employees_per_site.csv": (
            world.pieces(),
            world.counts("employees"),
            "c000",
        ),
        "total_2013_population_per_site.csv": (
            world.pieces(2013),
            world.survey("acs_population"),
            "pop_tot",
        ),
        "total_workers_per_site.csv": (
            world.pieces(2013),
            world.survey("acs_workers"),
            "worker_total",
        ),
        "total_2010_population_per_site.csv": (
            world.pieces(2010),
            world.survey("decennial_population"),
            "total_pop",
        ),
    }
    return {
        file_name: totals_by_name(world, *source)
        for file_name, source in sources.items()
    }


def outer_join_totals(results):
    return [
        (name, *(totals.get(name) for totals in results))
        for name in set().union(*results)
    ]


def get_file_mtimes(directory):
    return {
        path: path.stat().st_mtime_ns
        for path in Path(directory).rglob("*")
        if path.is_file()
    }


@pytest.mark.parametrize(
    ("job", "column", "table", "file_name"),
    [
        (
            "residents_per_site",
            "total_residents_per_site",
            "tot_rac_per_site",
            "total_residents_per_site.csv",
        ),
        (
            "employees_per_site",
            "total_employees_per_site",
            "tot_wac_per_site",
            "total_employees_per_site.csv",
        ),
        (
            "acs_population_per_site",
            "total_population_per_site",
            "tot_pop_per_site",
            "total_2013_population_per_site.csv",
        ),
        (
            "acs_workers_per_site",
            "worker_total_per_site",
            "worker_total_per_site",
            "total_workers_per_site.csv",
        ),
        (
            "decennial_population_per_site",
            "total_population_per_site",
            "tot_2010_pop_per_site",
            "total_2010_population_per_site.csv",
        ),
    ],
)
def test_estimate_is_returned_stored_and_exported(
    spark, world, out, job, column, table, file_name
):
    expected = [
        (total, name) for name, total in expected_files(world)[file_name].items()
    ]
    result_df = getattr(site_totals, job)(spark, world.folder, out)
    assert result_df.columns == [column, "name"]
    assert_rows(result_df, expected)
    assert_rows(TableStore(spark, out).read(table), expected)
    (intermediate_dir,) = Path(out).glob("*_clipped_*")
    pieces_df = TableStore(spark, out).read(intermediate_dir.name)
    assert_rows(
        pieces_df.groupBy("name").sum(pieces_df.columns[-1]),
        [(name, total) for total, name in expected],
    )
    with open(f"{out}/{file_name}", encoding="utf-8", newline="") as file:
        header, *records = csv.reader(file)
    assert header == [column, "name"]
    assert_rows(
        records,
        [("" if total is None else str(total), name or "") for total, name in expected],
    )


@also_on_sample_tables
def test_exports_round_trip(spark, world):
    expected = [
        (file, total, name)
        for file, totals in expected_files(world).items()
        for name, total in totals.items()
    ]
    assert_rows(site_totals.export_site_totals(spark, world.folder), expected)


def test_study_skips_completed_stages_on_resume(spark, world, out, monkeypatch):
    def fail(*_):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(site_totals, "sum_by_site", fail)
        site_totals.site_study(spark, world.folder, out)
    partial_run_mtimes = get_file_mtimes(out)
    assert TableStore(spark, out).find("tot_rac_per_site") is None

    expected = outer_join_totals(expected_files(world).values())
    assert_rows(site_totals.site_study(spark, world.folder, out), expected)
    full_run_mtimes = get_file_mtimes(out)
    assert partial_run_mtimes.items() <= full_run_mtimes.items()
    assert not list(Path(out).glob("*/00000002"))
    assert len(list(Path(out).glob("*.csv"))) == 5

    assert_rows(site_totals.site_study(spark, world.folder, out), expected)
    assert get_file_mtimes(out) == full_run_mtimes


def test_changed_parameters_overwrite_stored_results(spark, awkward, out):
    site_totals.residents_per_site(spark, awkward.folder, out)
    options = {"year": None, "radius_m": 500, "utm_zone": 10, "resume": True}
    result_df = site_totals.residents_per_site(spark, awkward.folder, out, **options)
    centres = {
        site: geometry.project(point, meridian=-123)
        for site, point in awkward.site_degrees.items()
    }
    pieces = awkward.blocks.cut_by(centres, 500, meridian=-123)
    expected = totals_by_name(
        awkward, pieces, awkward.counts("residents", year=None), "c000"
    )
    assert_rows(result_df.select("name", "total_residents_per_site"), expected.items())
    assert f"\n{expected['Depot']},Depot\n" in Path(
        out, "total_residents_per_site.csv"
    ).read_text(encoding="utf-8")


def test_reads_population_from_csv(spark, awkward, tmp_path):
    path = tmp_path / "any name.csv"
    path.write_text('geoid,label,people,moe\n30010001001,"North,\nand east",1000,5\n')
    result_df = site_totals.acs_population_per_site(
        spark, awkward.folder, survey_csv=str(path)
    )
    expected = totals_by_name(
        awkward, awkward.pieces(2013), {"030010001001": [{"people": 1000}]}, "people"
    )
    assert_rows(result_df.select("name", "total_population_per_site"), expected.items())

    path.write_text("geoid,label,people,moe\n30010001001,North,many,5\n")
    with pytest.raises(BadLineError, match="line 2, field 3"):
        site_totals.acs_population_per_site(spark, awkward.folder, survey_csv=str(path))


def test_deliveries_to_site_totals(spark, world, out):
    def compute_totals(family, join_key):
        rows = group_by_key(
            (row[join_key], row)
            for row in world.published(family)
            if (row["seg"], row["jt"]) == ("S000", 0)
        )
        pairs = matches(world.pieces(), rows)
        return sum_by_key(
            ((world.name(piece), row["year"]), share(piece, row["c000"]))
            for piece, row in pairs
        )

    joined_totals = outer_join_totals(
        [compute_totals("rac", "h_geocode"), compute_totals("wac", "w_geocode")]
    )
    expected = [(*key, *totals) for key, *totals in joined_totals]
    assert_rows(
        site_totals.deliveries_to_site_totals(spark, world.folder, out), expected
    )
    assert Warehouse(spark, out).read("rac").count() == len(world.published("rac"))
    assert (
        Path(out, "site_totals_by_year.csv")
        .read_bytes()
        .startswith(b"name,year,residents,employees\n")
    )


def test_refresh_merges_new_sites_idempotently(spark, world, out):
    cutoff = datetime(2015, 10, 1, tzinfo=timezone.utc)
    is_new = {
        site: row["added_at"] is not None and row["added_at"] >= cutoff
        for site, row in world.sites.items()
    }
    old, new, merged = (
        totals_by_name(
            world,
            [p for p in world.pieces() if is_new[p.site] in flags],
            world.counts("residents"),
            "c000",
        )
        for flags in ([False], [True], [False, True])
    )
    actions = {
        (True, False): "kept",
        (False, True): "inserted",
        (True, True): "updated",
    }
    expected = [
        (name, old.get(name), total, actions[name in old, name in new])
        for name, total in merged.items()
    ]
    for _ in range(2):
        assert_rows(site_totals.refresh_site_totals(spark, world.folder, out), expected)
        assert {
            name: total
            for total, name in rows_of(TableStore(spark, out).read("tot_rac_per_site"))
        } == merged
    assert (
        len(list(Path(out, "tot_rac_per_site").iterdir())) == 3
    ), "the older sites were clipped and stored once"


def test_refresh_clips_incrementally_without_returning_stale_totals(
    spark, awkward, tmp_path, out, monkeypatch
):
    input_dir = awkward.copy_to(tmp_path / "in")
    clipped_counts = []
    original_with_sites = Inputs.with_sites

    def with_sites_spy(inputs, sites):
        clipped_counts.append(sites.count())
        return original_with_sites(inputs, sites)

    monkeypatch.setattr(Inputs, "with_sites", with_sites_spy)

    def refresh_and_verify(**options):
        current_world = World(input_dir)
        totals_df = site_totals.refresh_site_totals(spark, input_dir, out, **options)
        expected = totals_by_name(
            current_world,
            current_world.pieces(),
            current_world.counts("residents"),
            "c000",
        )
        assert_rows(
            totals_df.select("name", "total_residents_per_site"), expected.items()
        )

    refresh_and_verify()
    refresh_and_verify(new_from=datetime(2015, 12, 1, tzinfo=timezone.utc))
    _, moved_site, *other_sites = awkward.rows("site_points")
    undated_site = {"site_id": 900, "name": "Late", "site_geom": point(2.4, 2.6)}
    sites = [moved_site | {"site_geom": point(1.4, 3.3)}, *other_sites, undated_site]
    write_table(f"{input_dir}/site_points.parquet", "site_points", sites)
    refresh_and_verify()
    write_table(
        f"{input_dir}/rac_counts.parquet", "rac_counts", awkward.rows("rac_counts")[::2]
    )
    refresh_and_verify()
    assert clipped_counts == [len(sites), 2, len(sites)]


def test_study_clips_geometries_in_small_batches(spark, awkward, monkeypatch):
    expected = rows_of(site_totals.site_study(spark, awkward.folder))
    limit_unpacked_shape_bytes(monkeypatch, clipping, geodesy)
    assert_rows(site_totals.site_study(spark, awkward.folder), expected)


def test_buffer_table_uses_one_python_worker_per_task(spark, awkward):
    stages = plan_of(
        site_totals.buffer_table(Inputs(spark, awkward.folder), 800)
    ).split("Exchange")
    assert [stage.count("ArrowEvalPython") for stage in stages] == [1, 1]
