"""Tests for map layer repair. The invalid geometries are synthetic."""

import random

import numpy as np
import pytest

from halfmile.operators.layer_repair import repair_zones
from halfmile.plans import layer_overlays, map_layers
from halfmile.plans.layer_repairs import repair_layers
from halfmile.sources.tables import LAYERS, SCHEMAS, read_layer, read_table
from tests.conftest import also_on_sample_tables
from tests.support import geometry
from tests.support.awkward import box, place, point, write_tables, zone
from tests.support.compare import assert_rows, rows_of
from tests.test_layer_overlays import ORIGIN, polygon, square, star


def in_degrees(*rings):
    return zone(polygon(*map(geometry.unproject, rings)))


def in_metres(vertex):
    projected = complex(geometry.project(complex(vertex["x"], vertex["y"])))
    return {"x": projected.real, "y": projected.imag}


def run_repair(spark, zones, **options):
    features_df = spark.createDataFrame(zones.items(), SCHEMAS["census_blocks"]).toDF(
        "feature_id", "geometry"
    )
    rows = (
        repair_zones(features_df.selectExpr("'blocks' AS layer", "*"), **options)
        .toArrow()
        .to_pylist()
    )
    assert len(rows) == len(zones)
    return {row["feature_id"]: row for row in rows}


def covers(shape, points):
    """Return a point-in-polygon mask using eastward ray casting (even-odd rule)."""
    rings = [ring for _, ring in geometry.as_shape(shape["polygons"])]
    a = np.concatenate(rings)[:, None]
    b = np.concatenate([geometry.next_vertices(ring) for ring in rings])[:, None]
    spans_y = (a.imag > points.imag) != (b.imag > points.imag)
    return (
        spans_y & ((geometry.cross(b - a, points - a) > 0) == (b.imag > a.imag))
    ).sum(0) % 2 == 1


def test_invalid_geometries_are_repaired_or_flagged_for_manual_review(
    spark, tmp_path, out
):
    short_ring = box(0, 0, 1, 1)[:2]
    bow_tie = [box(12, 0, 13, 1)[corner] for corner in (0, 2, 1, 3, 0)]
    blocks = {
        "sound": (zone([box(0, 0, 1, 1)]), None, None),
        "polygon": (
            zone([box(2, 0, 3, 1)], kind="Polygon", srid=4326),
            "kind,srid",
            None,
        ),
        "metres": (
            zone([[in_metres(vertex) for vertex in box(4, 0, 5, 1)]], srid=26911),
            "srid",
            None,
        ),
        "open": (
            zone(
                [box(6, 0, 7, 1)[:-1], short_ring, None, []],
                [short_ring, box(8, 0, 9, 1)],
                None,
                [],
            ),
            "rings",
            None,
        ),
        "bow tie": (zone([bow_tie[:-1]]), "rings,crossings", None),
        "county": (zone([box(20, 0, 60, 40)]), "overlap", None),
        "enclave": (zone([box(21, 1, 22, 2)]), None, None),
        "enclave again": (zone([box(21, 1, 22, 2)]), None, "covered"),
        "open copy": (zone([box(0, 0, 1, 1)[:-1]]), None, "covered"),
        "degrees called metres": (zone([box(0, 2, 1, 3)], srid=26911), None, "srid"),
        "unlabelled": (zone([box(2, 2, 3, 3)], kind="Polygon", srid=0), None, "srid"),
        "lines": (zone([box(4, 2, 5, 3)], kind="MultiLineString"), None, "kind"),
        "stub": (zone([short_ring]), None, "empty"),
        "gap": (
            zone([[in_metres(place(0, 0)), None, {"x": None, "y": 1.0}]], srid=26911),
            None,
            "coordinate",
        ),
        "nothing": (None, None, "null"),
    }
    site_coords = place(1, 1)
    sites = [
        (point(1, 1), None, None),
        (point(1, 1, kind="Point"), "kind", None),
        (point(1, 1, srid=26911, **in_metres(site_coords)), "srid", None),
        (point(1, 1, x=site_coords["y"], y=site_coords["x"]), "axes", None),
        (point(1, 1, x=0.0, y=0.0), None, "coordinate"),
    ]
    folder = write_tables(
        tmp_path / "in",
        census_blocks=[
            {"geoid10": code, "blk_geom": case[0]} for code, case in blocks.items()
        ],
        site_points=[
            {"site_id": site_id, "site_geom": case[0]}
            for site_id, case in enumerate(sites)
        ],
    )
    cases = [("blocks", *case) for case in blocks.items()]
    cases += [("sites", str(site_id), case) for site_id, case in enumerate(sites)]
    assert_rows(
        repair_layers(spark, folder, out),
        [(*key, *case[1:]) for *key, case in cases if any(case[1:])],
    )
    stored = dict(rows_of(read_table(spark, out, "census_blocks")))
    assert all(
        stored[code] == shape
        for code, (shape, repairs, _) in blocks.items()
        if not repairs
    )
    assert (stored["polygon"], stored["open"]) == (
        zone([box(2, 0, 3, 1)]),
        zone([box(6, 0, 7, 1)]),
    )
    assert stored["metres"]["polygons"][0][0] == [
        pytest.approx(vertex, abs=1e-9) for vertex in box(4, 0, 5, 1)
    ]
    assert [
        len(rings)
        for code in ("bow tie", "county")
        for rings in stored[code]["polygons"]
    ] == [1, 1, 2]
    assert all(
        vertex in stored["county"]["polygons"][0][0] for vertex in box(20, 0, 60, 40)
    )
    coords_df = (
        read_table(spark, out, "site_points")
        .filter("site_id < 4")
        .select("site_geom.x", "site_geom.y")
    )
    assert_rows(coords_df, [(site_coords["x"], site_coords["y"])] * 4, rel=1e-11)


@pytest.mark.parametrize(
    "edges_per_cell", [20_000, 12], ids=["one contest", "a heap in parts"]
)
def test_overlaps_are_assigned_to_highest_priority_zone(spark, edges_per_cell):
    rng = random.Random(4)
    rings = [
        star(rng, complex(rng.uniform(-150, 150), rng.uniform(-150, 150)), 90 + n, 9)
        for n in range(40)
    ]
    zones = {
        f"{n}": in_degrees(ring if n % 4 else ring[rng.sample(range(9), 9)])
        for n, ring in enumerate(rings)
    }
    zones["hole through its shell"] = in_degrees(
        square(200, 100), square(290 + 10j, 20)
    )
    repaired = run_repair(spark, zones, edges_per_cell=edges_per_cell)
    isolated_df = spark.createDataFrame(zones.items(), SCHEMAS["census_blocks"]).toDF(
        "layer", "geometry"
    )
    rows = rows_of(
        repair_zones(isolated_df.selectExpr("*", "'' AS feature_id")).select(
            "repairs", "geometry", "layer"
        )
    )
    ranks = (
        (repairs, geometry.ellipsoid_area(geometry.as_shape(s["polygons"])), code)
        for repairs, s, code in rows
    )
    sample_points = geometry.unproject(
        ORIGIN + np.random.default_rng(5).uniform(-320, 320, 18_000).view(complex)
    )
    assigned_mask = np.zeros(len(sample_points), bool)
    for *_, code in sorted(ranks):
        expected_mask, row = (
            covers(zones[code], sample_points) & ~assigned_mask,
            repaired[code],
        )
        if row["problem"]:
            assert not expected_mask.any() and (row["problem"], row["geometry"]) == (
                "covered",
                zones[code],
            )
        else:
            assert (covers(row["geometry"], sample_points) == expected_mask).all()
            geometry.assert_valid(row["geometry"]["polygons"])
        assigned_mask |= expected_mask
    assert {tuple(row["repairs"]) for row in repaired.values()} >= {
        ("overlap",),
        ("crossings", "overlap"),
    }


@also_on_sample_tables
def test_repair_is_idempotent_and_passes_validation_and_topology_audit(
    spark, world, tmp_path
):
    folder = world.copy_to(tmp_path / "in")
    report = rows_of(repair_layers(spark, folder, folder))
    invalid_rows = world.by_sql(map_layers.layer_validation)[1]
    assert {row[:2] for row in report} == {row[:2] for row in invalid_rows} and any(
        row[2] for row in report
    )
    unrepaired_rows = [row for row in report if row[3]]
    assert_rows(
        map_layers.layer_validation(spark, folder).drop("problem"),
        [row[:2] for row in unrepaired_rows],
    )
    audit_df = layer_overlays.layer_topology_audit(spark, folder)
    assert audit_df.filter("self_crossings > 0 OR overlapping_zones > 0").isEmpty()
    first_run = {
        table: sorted(map(repr, rows_of(read_table(spark, folder, table))))
        for table in LAYERS
    }
    assert all(len(first_run[table]) == len(world.rows(table)) for table in LAYERS)
    valid_rows = {
        repr(tuple(row.values()))
        for row in world.rows("census_blocks")
        if row["geoid10"] in world.blocks
    }
    assert valid_rows <= set(first_run["census_blocks"])
    assert_rows(repair_layers(spark, folder, folder), unrepaired_rows)
    assert {
        table: sorted(map(repr, rows_of(read_table(spark, folder, table))))
        for table in LAYERS
    } == first_run


def test_repair_preserves_extra_columns_regardless_of_name(spark, tmp_path, out):
    sites_df = spark.createDataFrame(
        [{"site_id": 1, "site_geom": point(0, 0, kind="Point")}], SCHEMAS["site_points"]
    )
    sites_df = sites_df.selectExpr("*", "7 AS problem", "8 AS geometry", "9 AS `a.b`")
    sites_df.write.parquet(f"{tmp_path}/site_points.parquet")
    assert_rows(
        repair_layers(spark, str(tmp_path), out), [("sites", "1", "kind", None)]
    )
    stored_df = read_layer(spark, out, "site_points")
    assert stored_df.dtypes == sites_df.dtypes and stored_df.first()[-3:] == (7, 8, 9)
    with pytest.raises(FileNotFoundError):
        repair_layers(spark, str(tmp_path / "elsewhere"))
