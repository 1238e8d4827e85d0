import shutil
from itertools import product
from pathlib import Path

import numpy as np
import pytest

from halfmile.functions import clipping, geodesy, vertices
from halfmile.functions.curves import hilbert_distances
from halfmile.plans import (
    indexed_maps,
    map_layers,
    models,
    site_commutes,
    site_profiles,
    site_totals,
)
from halfmile.plans.inputs import Inputs
from halfmile.runtime import materialize
from halfmile.sources import zone_index
from halfmile.sources.store import TableStore
from halfmile.sources.tables import ChangedSourceError
from tests.conftest import also_on_sample_tables
from tests.support import geometry
from tests.support.awkward import point, write_table, write_tables, zone
from tests.support.compare import assert_rows, rows_of
from tests.support.memory import limit_unpacked_shape_bytes, record_batches
from tests.support.plans import bytes_read, sum_scan_metric
from tests.support.world import World, group_by_key
from tests.test_site_totals import expected_files, get_file_mtimes, outer_join_totals


def expected_lookup(world):
    rows = []
    for name, vintage in (
        ("blocks", None),
        ("groups_2010", 2010),
        ("groups_2013", 2013),
    ):
        layer = world.groups(vintage) if vintage else world.blocks
        areas = group_by_key(
            (piece.site, piece.area) for piece in world.pieces(vintage)
        )
        for site, centre in world.site_metres.items() if layer else ():
            candidates = layer.near([(1, geometry.unproject(geometry.buffer(centre)))])
            rows.append(
                (
                    site,
                    name,
                    len(candidates),
                    len(areas.get(site, [])),
                    float(sum(areas.get(site, []))),
                )
            )
    return rows


@pytest.fixture(scope="module")
def index_dir(spark, awkward, tmp_path_factory):
    output_dir = str(tmp_path_factory.mktemp("index"))
    indexed_maps.build_zone_index(
        spark, awkward.folder, output_dir, zones_per_row_group=3
    )
    return output_dir


def test_hilbert_curve_visits_each_cell_once_in_unit_steps():
    x, y = np.divmod(np.arange(32 * 32), 32)
    distances = hilbert_distances(x, y, 5)
    path = (x + 1j * y)[np.argsort(distances)]
    assert sorted(distances) == list(range(32 * 32)) and (abs(np.diff(path)) == 1).all()


@also_on_sample_tables
def test_lookup_matches_brute_force(spark, world):
    assert_rows(
        indexed_maps.indexed_zone_lookup(spark, world.folder),
        expected_lookup(world),
        rel=1e-6,
    )


def test_lookup_reuses_index_without_source_layers(spark, awkward, tmp_path, index_dir):
    mtimes_before = get_file_mtimes(index_dir)
    expected = expected_lookup(awkward)
    for name, sites in (("some", awkward.rows("site_points")[3:8]), ("none", [])):
        write_table(tmp_path / name / "site_points.parquet", "site_points", sites)
        expected_subset = [
            row for row in expected if row[0] in {site["site_id"] for site in sites}
        ]
        assert_rows(
            indexed_maps.indexed_zone_lookup(spark, str(tmp_path / name), index_dir),
            expected_subset,
            rel=1e-6,
        )
    assert get_file_mtimes(index_dir) == mtimes_before


def test_jobs_read_index_instead_of_source_layers(
    spark, awkward, tmp_path, out, index_dir, monkeypatch
):
    monkeypatch.setattr(zone_index, "_MAX_WINDOWS", 3)
    input_dir = awkward.copy_to(tmp_path / "in", census_blocks=None, block_groups=None)
    for job in (map_layers.block_pieces, map_layers.group_pieces):
        assert_rows(
            job(spark, input_dir, index_dir=index_dir), job(spark, awkward.folder)
        )
    expected = outer_join_totals(expected_files(awkward).values())
    assert_rows(
        site_totals.site_study(spark, input_dir, out, index_dir=index_dir), expected
    )
    assert_rows(
        TableStore(spark, out).read("unusable_features"),
        awkward.by_sql(map_layers.layer_validation)[1],
    )


def test_modified_layer_requires_reindexing_but_copied_layer_does_not(
    spark, awkward, tmp_path, index_dir
):
    input_dir = awkward.copy_to(
        tmp_path / "in", census_blocks=awkward.rows("census_blocks")[1:]
    )
    shutil.copytree(index_dir, input_dir, dirs_exist_ok=True)
    assert all(
        "block_groups_index" in path
        for path in Inputs(spark, input_dir).groups().inputFiles()
    )
    with pytest.raises(ChangedSourceError):
        map_layers.block_pieces(spark, input_dir)
    with pytest.raises(FileNotFoundError):
        map_layers.block_pieces(spark, input_dir, index_dir=str(tmp_path / "elsewhere"))
    assert_rows(
        indexed_maps.indexed_zone_lookup(spark, input_dir, input_dir),
        expected_lookup(World(input_dir)),
        rel=1e-6,
    )
    assert [
        len(list(Path(input_dir, f"{t}_index").iterdir()))
        for t in ("census_blocks", "block_groups")
    ] == [2, 1]


def test_index_supports_any_utm_zone_and_prunes_distant_tiles(spark, tmp_path, out):
    def make_block(west, width, closed):
        ring = [
            {"x": west + dx, "y": 40 + dy}
            for dx, dy in ((0, 0), (width, 0), (width, 0.5), (0, 0.5), (0, 0))
        ]
        return {
            "geoid10": f"{west} {width} {closed}",
            "blk_geom": zone([ring if closed else ring[:-1]]),
        }

    block_specs = product(
        (-170, -130.5, -130, -118, -106, -105.5, -105, -104.5, -75, 10),
        (0.25, 1, 3),
        (True, False),
    )
    sites = [{"site_id": 1, "site_geom": point(0, 0, x=-117.9, y=40.1)}]
    input_dir = write_tables(
        tmp_path / "in",
        census_blocks=[make_block(*spec) for spec in block_specs],
        site_points=sites,
    )
    indexed_maps.build_zone_index(spark, input_dir, out)
    for utm_zone in (11, 18, None):
        raw = Inputs(spark, input_dir, utm_zone)
        indexed = Inputs(spark, input_dir, utm_zone, index_dir=out)
        assert_rows(indexed.blocks().select("geoid10"), raw.blocks().select("geoid10"))
        assert_rows(indexed.unusable(), raw.unusable())
    input_files = indexed.blocks(near=indexed.buffers()).inputFiles()
    assert (
        len({Path(path).parent for path in input_files})
        == 2
        < len(list(Path(out).rglob("tile=*"))) / 4
    )


def test_site_jobs_return_same_rows_without_reading_distant_tiles(
    spark, awkward, tmp_path
):
    ring = [
        {"x": x, "y": y}
        for x, y in ((-110.5, 45.2), (-110.4, 45.2), (-110.4, 45.3), (-110.5, 45.2))
    ]
    blocks = [
        *awkward.rows("census_blocks"),
        {"geoid10": "far", "blk_geom": zone([ring])},
    ]
    input_dir = awkward.copy_to(tmp_path / "in", census_blocks=blocks)
    indexed_maps.build_zone_index(spark, input_dir, input_dir)
    distant_tile = (
        TableStore(spark, input_dir)
        .read("census_blocks_index")
        .filter("geoid = 'far'")
        .first()
        .tile
    )
    (distant_file,) = Path(input_dir).rglob(f"tile={distant_tile}/*.parquet")
    distant_file.write_bytes(b"damaged on purpose, so that reading it fails")
    jobs = [
        site_profiles.site_estimate_quality,
        site_profiles.site_distance_bands,
        site_profiles.site_locations,
        site_profiles.site_population_change,
        site_commutes.site_to_site_flows,
        lambda *args: models.industry_mix(Inputs(*args)),
    ]
    for job in jobs:
        assert_rows(job(spark, input_dir), job(spark, awkward.folder))


def test_lookup_finds_zone_wider_than_tile_and_omits_layer_without_valid_zones(
    spark, tmp_path
):
    ring = [
        {"x": x, "y": y}
        for x, y in ((-124, 30), (-117, 30), (-117, 35), (-124, 35), (-124, 30))
    ]
    blocks = [
        {
            "geoid10": "1",
            "blk_geom": {"kind": "MultiPolygon", "srid": 4269, "polygons": [[ring]]},
        }
    ]
    groups = [{"geoid": "2", "vintage": 2010}]
    sites = [{"site_id": 5, "site_geom": point(0, 0)}]
    input_dir = write_tables(
        tmp_path, census_blocks=blocks, block_groups=groups, site_points=sites
    )
    assert_rows(
        indexed_maps.indexed_zone_lookup(spark, input_dir),
        [(5, "blocks", 1, 1, 2.022e6)],
        rel=1e-3,
    )


def test_selective_lookup_scans_under_ten_percent_of_large_index(spark, tmp_path, out):
    side, input_dir = 500, str(tmp_path / "in")
    vertex_template = "struct(-118.95 + 0.0018 * {0} + 1e-4 * sin({1}) AS x, 33.05 + 0.0018 * {1} + 1e-4 * sin({0}) AS y)"
    ring_expr = ", ".join(
        vertex_template.format(f"(u + {a})", f"(v + {b})")
        for a, b in ((0, 0), (1, 0), (1, 1), (0, 1), (0, 0))
    )
    geom_expr = f"struct('MultiPolygon' AS kind, 4269 AS srid, array(array(array({ring_expr}))) AS polygons) AS blk_geom"
    grid_df = spark.range(side**2).selectExpr(
        "id", f"id * 7919 % {side**2} div {side} AS u", f"id % {side} AS v"
    )
    grid_df.selectExpr("lpad(id, 15, '0') AS geoid10", geom_expr).write.parquet(
        f"{input_dir}/census_blocks.parquet"
    )
    site_coords = [(-118.9, 33.1), (-118.5, 33.5), (-118.2, 33.87)]
    sites = [
        {"site_id": n, "site_geom": point(0, 0, x=x, y=y)}
        for n, (x, y) in enumerate(site_coords)
    ]
    write_table(f"{input_dir}/site_points.parquet", "site_points", sites)
    indexed_maps.build_zone_index(spark, input_dir, out)

    inputs = Inputs(spark, input_dir, index_dir=out)
    assert (
        sum_scan_metric(
            inputs.blocks(near=materialize(inputs.buffers())), "numOutputRows"
        )
        < side * side / 20
    )
    bytes_before = bytes_read(spark)
    pieces = rows_of(map_layers.block_pieces(spark, input_dir, index_dir=out))
    assert (
        bytes_read(spark) - bytes_before
        < sum(path.stat().st_size for path in Path(out).rglob("*.parquet")) / 10
    )
    assert len(pieces) > 200
    assert_rows(pieces, map_layers.block_pieces(spark, input_dir))


def test_zones_are_indexed_and_looked_up_in_small_batches(spark, awkward, monkeypatch):
    expected = rows_of(indexed_maps.indexed_zone_lookup(spark, awkward.folder))
    limit_unpacked_shape_bytes(monkeypatch, clipping, geodesy)
    assert_rows(indexed_maps.indexed_zone_lookup(spark, awkward.folder), expected)


@pytest.mark.parametrize(
    ("job", "area"),
    [
        (indexed_maps.indexed_zone_lookup, "piece_sqmeters"),
        (map_layers.block_pieces, "new_blk_sqmeters"),
    ],
)
def test_sites_clustered_on_complex_boundary_are_clipped_in_small_batches(
    spark, tmp_path, monkeypatch, job, area
):
    boundary = [(-117.0, y) for y in np.linspace(34, 34.05, 10_000).tolist()]
    ring = [
        {"x": x, "y": y}
        for x, y in (*boundary, (-117.05, 34.05), (-117.05, 34.0), boundary[0])
    ]
    sites = [
        {"site_id": n, "site_geom": point(0, 0, x=-117.0, y=34.025 + n / 1e6)}
        for n in range(200)
    ]
    blocks = [{"geoid10": "1", "blk_geom": zone([ring])}]
    input_dir = write_tables(tmp_path / "in", census_blocks=blocks, site_points=sites)
    get_batches = record_batches(monkeypatch, tmp_path / "batches", vertices)
    half_buffer_area = 8 * (804.672 / 0.9996) ** 2 * np.sin(np.pi / 16)
    assert_rows(
        job(spark, input_dir).select("site_id", area),
        [(n, half_buffer_area) for n in range(200)],
        rel=1e-6,
    )
    assert max(batch.nbytes for batch in get_batches()) < 3_000_000
