import numpy as np
import pytest

from halfmile.operators.layers import LayerError, layer_to_lonlat
from halfmile.plans import map_layers
from halfmile.sources.store import TableStore
from tests.conftest import also_on_sample_tables
from tests.support import geometry
from tests.support.compare import assert_rows, rows_of
from tests.support.world import group_by_key, sum_by_key

# Area tolerance: the two projections differ by about a micrometre along a 5 km buffer perimeter.
PIECE_SQMETERS = 0.01


def xy(point):
    return float(np.real(point)), float(np.imag(point))


def outline_length(shape):
    return sum(abs(geometry.next_vertices(ring) - ring).sum() for _, ring in shape)


def test_strict_validation_raises_after_writing_invalid_features(spark, awkward, out):
    with pytest.raises(LayerError):
        map_layers.layer_validation(spark, awkward.folder, out, strict=True)
    errors_df = (
        TableStore(spark, out).read("unusable_features").select("problem").distinct()
    )
    assert {problem for (problem,) in rows_of(errors_df)} == {
        "null",
        "kind",
        "srid",
        "empty",
        "coordinate",
        "ring",
    }


def test_block_utm_projection_round_trips(spark, world, out):
    expected = [
        (row["geoid10"], polygon_num, ring_num, vertex_num, *xy(point))
        for row in world.rows("census_blocks")
        if row["geoid10"] in world.blocks
        for polygon_num, polygon in enumerate(row["blk_geom"]["polygons"], 1)
        for ring_num, ring in enumerate(polygon, 1)
        for vertex_num, point in enumerate(
            geometry.project(np.array([complex(*vertex.values()) for vertex in ring])),
            1,
        )
    ]
    assert_rows(
        map_layers.blocks_to_utm(spark, world.folder, out), expected, rel=0, within=1e-5
    )
    stored = TableStore(spark, out).read("blocks_utm")
    assert_rows(
        stored.select("blk_geom.kind", "blk_geom.srid").distinct(),
        [("MultiPolygon", 26911)],
    )
    for geoid, shape in rows_of(layer_to_lonlat(stored, "blk_geom")):
        assert shape["srid"] == 4269
        for (_, ring), (_, original) in zip(
            geometry.as_shape(shape["polygons"]), world.blocks[geoid], strict=True
        ):
            assert abs(ring - original).max() < 1e-10


def test_reproject_sites(spark, world):
    expected = []
    for row in world.rows("site_points"):
        geom_type, srid, x, y, z, m = (
            row["site_geom"] or dict.fromkeys(range(6))
        ).values()
        if row["site_id"] in world.sites:
            expected.append(
                (
                    row["site_id"],
                    srid,
                    x,
                    y,
                    *xy(world.site_metres[row["site_id"]]),
                    z,
                    m,
                )
            )
        elif (
            (geom_type, srid) == ("PointZM", 26911)
            and -1e6 <= x <= 2e6
            and 0 <= y <= 9e6
        ):
            expected.append(
                (
                    row["site_id"],
                    srid,
                    *xy(geometry.unproject(complex(x, y))),
                    x,
                    y,
                    z,
                    m,
                )
            )
    assert_rows(map_layers.reproject_sites(spark, world.folder), expected, rel=1e-11)


def test_site_buffers(spark, world, out):
    expected = [
        (
            site,
            vertex_num,
            row["name"],
            row["latitude"],
            row["longitude"],
            *xy(utm),
            *xy(lonlat),
        )
        for site, row in world.sites.items()
        for ring in [geometry.buffer(world.site_metres[site])]
        for vertex_num, (utm, lonlat) in enumerate(
            zip(ring, geometry.unproject(ring)), 1
        )
    ]
    map_layers.site_buffers(spark, world.folder, out, radius_m=100)
    assert_rows(map_layers.site_buffers(spark, world.folder, out), expected, rel=1e-11)
    stored = (
        TableStore(spark, out)
        .read("site_buffers")
        .selectExpr("buff_geom.*", "buff_geom.polygons[0][0] AS ring")
    )
    assert_rows(
        stored.selectExpr("kind", "srid", "ring[0] = ring[32]"),
        [("Polygon", 26911, True)] * len(world.sites),
    )


@also_on_sample_tables
def test_zone_areas(spark, world):
    block_geoids = (row["geoid10"] for row in world.rows("census_blocks"))
    expected = [
        ("blocks", geoid, world.blocks.areas.get(geoid)) for geoid in block_geoids
    ]
    for row in world.rows("block_groups"):
        geoid, vintage = row["geoid"], row["vintage"]
        expected.append(
            (f"groups_{vintage}", geoid, world.groups(vintage).areas.get(geoid))
        )
    assert_rows(map_layers.zone_areas(spark, world.folder), expected, rel=1e-8)


def test_site_block_pairs(spark, world):
    expected = [
        (piece.site, piece.zone, world.name(piece), piece.inside)
        for piece in world.pieces()
    ]
    assert_rows(map_layers.site_block_pairs(spark, world.folder), expected)


@also_on_sample_tables
def test_block_pieces(spark, world):
    result = map_layers.block_pieces(spark, world.folder)
    areas = [
        (piece.site, piece.zone, world.name(piece), piece.zone_area, piece.area)
        for piece in world.pieces()
    ]
    assert_rows(result.drop("area_proportion"), areas, rel=1e-8, within=PIECE_SQMETERS)
    proportions = [
        (piece.site, piece.zone, piece.proportion) for piece in world.pieces()
    ]
    assert_rows(
        result.select("site_id", "geoid10", "area_proportion"), proportions, within=2e-7
    )


def test_group_pieces(spark, world):
    expected = [
        (
            piece.site,
            piece.zone,
            vintage,
            world.name(piece),
            piece.zone_area,
            piece.area,
            piece.area,
        )
        for vintage in (2010, 2013)
        for piece in world.pieces(vintage)
    ]
    result = map_layers.group_pieces(spark, world.folder)
    areas_df = result.withColumn(
        "area_proportion", result.area_proportion * result.bg_sqmeters
    )
    assert_rows(areas_df, expected, rel=1e-8, within=PIECE_SQMETERS)


@also_on_sample_tables
def test_block_piece_shapes_are_valid_and_match_expected_areas(spark, world):
    areas = []
    result = map_layers.block_piece_shapes(spark, world.folder)
    for site, block, polygon_count, hole_count, *bbox, polygons in rows_of(result):
        geometry.assert_valid(polygons)
        shape = geometry.as_shape(polygons)
        assert (polygon_count, hole_count) == (
            len(polygons),
            len(shape) - len(polygons),
        )
        assert tuple(bbox) == geometry.bounds(shape)
        areas.append((site, block, geometry.ellipsoid_area(shape)))
    assert_rows(
        areas,
        [(piece.site, piece.zone, piece.area) for piece in world.pieces()],
        within=PIECE_SQMETERS,
    )


@also_on_sample_tables
def test_group_piece_shapes_are_valid_and_match_expected_areas_for_both_vintages(
    spark, world
):
    areas = []
    for *key, polygon_count, hole_count, xmin, ymin, xmax, ymax, polygons in rows_of(
        map_layers.group_piece_shapes(spark, world.folder)
    ):
        geometry.assert_valid(polygons)
        shape = geometry.as_shape(polygons)
        assert (polygon_count, hole_count) == (
            len(polygons),
            len(shape) - len(polygons),
        )
        assert (xmin, ymin, xmax, ymax) == geometry.bounds(shape)
        areas.append((*key, geometry.ellipsoid_area(shape)))
    expected = [
        (p.site, p.zone, year, world.name(p), p.area)
        for year in (2010, 2013)
        for p in world.pieces(year)
    ]
    assert_rows(areas, expected, rel=1e-7, within=PIECE_SQMETERS)


def test_clipped_blocks_have_expected_polygon_and_hole_counts(spark, awkward):
    result = map_layers.block_piece_shapes(spark, awkward.folder)
    counts = {
        (site, block): (polygons, holes)
        for site, block, polygons, holes, *_ in rows_of(result)
    }
    assert counts[100, "030010001001000"] == (2, 0), "the two arms of the U"
    assert counts[99, "030010001001001"] == (1, 0), "a cut hole is a notch"
    assert counts[98, "030010001001001"] == (
        1,
        1,
    ), "a hole within the buffer stays a hole"
    assert (97, "030010003001000") not in counts, "a buffer within a hole meets nothing"
    assert counts[96, "030020001001000"] == (
        1,
        0,
    ), "a buffer within a block is the piece"


def test_vintage_overlay(spark, world):
    rows = world.survey("decennial_population")
    population = sum_by_key(
        (geoid, row["total_pop"]) for geoid in rows for row in rows[geoid]
    )
    expected = []
    for old, old_shape in world.groups(2010).in_metres.items():
        for new, new_shape in world.groups(2013).in_metres.near(old_shape):
            share = geometry.intersection_area(
                old_shape, new_shape
            ) / geometry.planar_area(old_shape)
            if share >= 0.001:
                expected.append(
                    (
                        old,
                        new,
                        share,
                        (
                            None
                            if population.get(old) is None
                            else share * population[old]
                        ),
                    )
                )
    assert_rows(map_layers.vintage_overlay(spark, world.folder), expected, rel=1e-7)


def test_block_adjacency(spark, world):
    expected = [(*pair, length) for pair, length in world.borders.items()]
    assert_rows(map_layers.block_adjacency(spark, world.folder), expected, rel=1e-8)


def test_dissolve_tracts(spark, world):
    shared_border_lengths = sum_by_key(
        (a[:11], length) for (a, b), length in world.borders.items() if a[:11] == b[:11]
    )
    expected = [
        (
            tract,
            len(shapes),
            sum(map(geometry.planar_area, shapes)),
            sum(map(outline_length, shapes)) - 2 * shared_border_lengths.get(tract, 0),
        )
        for tract, shapes in group_by_key(
            (geoid[:11], geom) for geoid, geom in world.blocks.in_metres.items()
        ).items()
    ]
    result = map_layers.dissolve_tracts(spark, world.folder)
    assert_rows(result.drop("polygons"), expected, rel=1e-8)
    measured = []
    for tract, block_count, _, _, polygons in rows_of(result):
        geometry.assert_valid(polygons)
        shape = [
            (sign, geometry.project(ring)) for sign, ring in geometry.as_shape(polygons)
        ]
        measured.append(
            (tract, block_count, geometry.planar_area(shape), outline_length(shape))
        )
    assert_rows(measured, expected, rel=1e-8)
