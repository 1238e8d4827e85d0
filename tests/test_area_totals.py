"""Tests for estimates over arbitrary polygons. The districts are synthetic test data."""

import pytest

from halfmile.functions import geodesy
from halfmile.operators import layer_overlay
from halfmile.operators.layers import LayerError
from halfmile.plans import indexed_maps, site_totals
from halfmile.plans.area_totals import area_totals
from halfmile.plans.inputs import Inputs
from halfmile.sources.store import TableStore
from halfmile.sources.tables import SCHEMAS
from tests.conftest import also_on_sample_tables
from tests.support import geometry
from tests.support.awkward import place, zone
from tests.support.compare import assert_rows, rows_of
from tests.support.memory import limit_unpacked_shape_bytes
from tests.support.world import sum_by_key

MEASURES = [measure.name for measure in site_totals.MEASURES]


def outline(*corners):
    return [place(*corner) for corner in (*corners, corners[0])]


DISTRICTS = {
    "horseshoe": zone(
        [
            outline(
                (0.3, 0.2),
                (4.6, 0.4),
                (4.4, 4.7),
                (3.3, 4.5),
                (3.1, 1.6),
                (1.4, 1.7),
                (0.6, 4.2),
            )
        ]
    ),
    "holed": zone(
        [
            outline((-1, -1), (5.5, -1), (5.2, 5.4), (-1, 5.6)),
            outline((1.2, 1.3), (3.7, 1.4), (2.4, 3.6)),
        ]
    ),
    "two parts": zone(
        [outline((0.1, 0.1), (0.9, 0.2), (0.4, 0.8))],
        [outline((2.5, 2.5), (2.4, 4.3), (4.2, 2.6))],
    ),
    "offshore": zone([outline((-90, -90), (-89, -90), (-89, -89))]),
}


def with_districts(spark, world, folder, key_column="district"):
    districts = spark.createDataFrame(
        [*DISTRICTS.items(), ("unusable", None)], SCHEMAS["census_blocks"]
    )
    districts.toDF(key_column, "border").write.parquet(
        f"{world.copy_to(folder)}/districts.parquet"
    )
    return str(folder)


@also_on_sample_tables
def test_buffer_polygon_totals_match_site_study(spark, world, tmp_path):
    folder = world.copy_to(tmp_path / "in")
    shape_expr = "struct('MultiPolygon' AS kind, 4269 AS srid, array(array(outline)) AS polygons) AS shape"
    buffers = (
        Inputs(spark, folder)
        .buffers("site_id", "name")
        .selectExpr("site_id", "name", shape_expr)
    )
    buffers.write.parquet(f"{folder}/catchments.parquet")
    by_name = (
        area_totals(spark, folder, areas="catchments")
        .groupBy("name")
        .sum(*MEASURES)
        .toDF("name", *MEASURES)
    )
    study = site_totals.site_study(spark, folder)
    assert_rows(
        *(totals.dropna(how="all", subset=MEASURES) for totals in (by_name, study))
    )


def test_concave_holed_and_overlapping_areas_match_brute_force_with_and_without_index(
    spark, awkward, tmp_path, out
):
    folder = with_districts(spark, awkward, tmp_path / "in")
    totals = area_totals(spark, folder, out, areas="districts")
    pieces = TableStore(spark, out).read("districts_pieces").filter("layer = 'blocks'")
    pieces = rows_of(pieces.select("area.district", "zone", "area_proportion"))
    expected_shares = (
        (
            name,
            code,
            geometry.intersection_area(block_shape, district_shape)
            / geometry.planar_area(block_shape),
        )
        for name, district in DISTRICTS.items()
        for district_shape in [
            [
                (sign, geometry.project(ring))
                for sign, ring in geometry.as_shape(district["polygons"])
            ]
        ]
        for code, block_shape in awkward.blocks.in_metres.items()
    )
    assert_rows(
        pieces, [piece for piece in expected_shares if piece[2] > 1e-7], within=5e-4
    )
    rows_by_block = awkward.counts("residents")
    counts = (
        (name, share, row["c000"])
        for name, code, share in pieces
        for row in rows_by_block.get(code, ())
    )
    residents = sum_by_key(
        (name, count and round(count * share)) for name, share, count in counts
    )
    assert_rows(
        totals.select("district", "residents"), [*residents.items(), ("offshore", None)]
    )
    indexed_maps.build_zone_index(spark, folder, folder)
    assert_rows(area_totals(spark, folder, areas="districts"), totals)


def test_area_identical_to_zone_gets_full_count(spark, world):
    rows = (
        (code, row["total_pop"])
        for code, rows in world.survey("decennial_population").items()
        for row in rows
    )
    population = sum_by_key(rows)
    totals = area_totals(spark, world.folder).filter("vintage = 2010")
    assert_rows(
        totals.select("geoid", "population_2010"),
        [(code, population.get(code)) for code in world.groups(2010)],
    )


def test_rejects_column_name_that_collides_with_measure(spark, awkward, tmp_path):
    with pytest.raises(LayerError, match="residents"):
        area_totals(
            spark,
            with_districts(spark, awkward, tmp_path / "in", "Residents"),
            areas="districts",
        )


def test_overlay_and_area_calculation_respect_memory_limit(spark, awkward, monkeypatch):
    expected = rows_of(area_totals(spark, awkward.folder))
    limit_unpacked_shape_bytes(monkeypatch, geodesy, layer_overlay)
    assert_rows(area_totals(spark, awkward.folder), expected)
