"""Tests for parsing layers exported as well-known binary (WKB). Hand-written and malformed geometries are synthetic."""

import csv
import math
import random
import struct

import pytest

from halfmile.functions import wkb
from halfmile.plans import layer_exchange, map_layers
from halfmile.sources.layer_files import parse_layer
from halfmile.sources.tables import LAYERS, read_table
from tests.conftest import also_on_sample_tables
from tests.support.awkward import box, point, zone
from tests.support.compare import assert_rows, rows_of

# Geometry type codes as (EWKB, ISO WKB).
CODES = {
    "Point": (1, 1),
    "PointZM": (0xC0000001, 3001),
    "Polygon": (3, 3),
    "MultiPolygon": (6, 6),
}
ZONE_WITH_HOLE = zone([box(0, 0, 3, 3), box(1, 1, 2, 2)], [box(5, 0, 6, 1)])


def encode_wkb_hex(geometry, order="<", iso=False):
    def pack(fmt, *values):
        return struct.pack(
            order + fmt, *(math.nan if value is None else value for value in values)
        )

    def encode_array(items, encode_item):
        return pack("I", len(items or ())) + b"".join(map(encode_item, items or ()))

    def encode_ring(vertices):
        return encode_array(
            vertices, lambda vertex: pack("dd", *map((vertex or {}).get, "xy"))
        )

    def encode_polygon(rings):
        return pack("?I", order == "<", 3) + encode_array(rings, encode_ring)

    if geometry is None:
        return None
    code = CODES.get(geometry["kind"], (7, 7))[iso]
    header = (
        pack("?I", order == "<", code)
        if iso
        else pack("?Ii", order == "<", code | 1 << 29, geometry["srid"] or 0)
    )
    if "polygons" not in geometry:
        return (header + pack("4d", *map(geometry.get, "xyzm"))).hex()
    return (header + encode_array(geometry["polygons"], encode_polygon)).hex()


def parse_geometries(spark, table, hex_strings, srid=None):
    _, key_column, geometry_column = LAYERS[table]
    raw_df = spark.createDataFrame(
        list(enumerate(hex_strings)), f"{key_column} string, {geometry_column} string"
    )
    parsed_df = parse_layer(raw_df, table, srid)
    return [
        problem or value
        for problem, value in rows_of(parsed_df.select("problem", geometry_column))
    ]


def test_all_wkb_variants_parse_to_same_geometry(spark):
    for table, geometry in (
        ("census_blocks", ZONE_WITH_HOLE),
        ("site_points", point(1, 1)),
    ):
        variants = [
            encode_wkb_hex(geometry, order, iso)
            for order in "<>"
            for iso in (False, True)
        ]
        variants += [variants[0].upper(), f"\\x{variants[1]}", f" {variants[2]}\n"]
        assert parse_geometries(spark, table, variants, srid=4269) == [geometry] * len(
            variants
        )
        assert parse_geometries(spark, table, variants[:2]) == [geometry, "srid"]
    site_hex = "01 010000E0 AD100000 0000000000805DC0 0000000000804040 000000000000F03F 0000000000000040"
    expected_site = {
        "kind": "PointZM",
        "srid": 4269,
        "x": -118,
        "y": 33,
        "z": 1,
        "m": 2,
    }
    assert parse_geometries(spark, "site_points", [site_hex.replace(" ", "")]) == [
        expected_site
    ]


def test_malformed_wkb_is_flagged_without_failing_job(spark):
    zone_hex = encode_wkb_hex(ZONE_WITH_HOLE)
    site_hex = encode_wkb_hex(point(1, 1))
    rng = random.Random(1)
    huge_counts = [
        zone_hex[:i] + count + zone_hex[i + 8 :]
        for i in (18, 36, 44)
        for count in ("ffffffff", "ffffff7f")
    ]
    malformed = [
        *(zone_hex[:length] for length in range(1, len(zone_hex))),
        zone_hex + "00",
        "02" + zone_hex[2:],
        *huge_counts,
    ]
    assert parse_geometries(spark, "census_blocks", [*malformed, site_hex]) == [
        "syntax"
    ] * len(malformed) + ["kind"]
    assert parse_geometries(
        spark, "site_points", [site_hex[:-2], site_hex + "00", zone_hex]
    ) == ["syntax", "syntax", "kind"]
    fuzzed = [
        zone_hex[:i] + rng.randbytes(1).hex() + zone_hex[i + 2 :]
        for i in range(0, len(zone_hex), 2)
    ]
    assert all(
        len(parse_geometries(spark, table, fuzzed)) == len(fuzzed)
        for table in ("census_blocks", "site_points")
    )


def test_doubles_round_trip_losslessly(spark):
    rng = random.Random(2)
    numbers = [
        0.0,
        -0.0,
        5e-324,
        -2.2e-308,
        1.7976931348623157e308,
        math.inf,
        -math.inf,
        math.nan,
    ]
    numbers += struct.unpack("2000d", rng.randbytes(16_000))
    encoded_df = spark.createDataFrame(
        [(encode_wkb_hex(point(0, 0, z=number)),) for number in numbers], "text string"
    )
    decoded = [
        repr(z) for (z,) in rows_of(encoded_df.select(wkb.parse_point("text")["z"]))
    ]
    assert decoded == [
        repr(None if math.isnan(number) else number) for number in numbers
    ]


def test_parses_multipolygon_with_long_ring_and_many_parts(spark):
    long_ring = [{"x": -118 + n / 1e6, "y": 33.0 + n % 2} for n in (*range(100_000), 0)]
    multipolygon = zone([long_ring], *([box(0, 0, 1, 1)] for _ in range(3_000)))
    assert parse_geometries(spark, "census_blocks", [encode_wkb_hex(multipolygon)]) == [
        multipolygon
    ]


@also_on_sample_tables
@pytest.mark.parametrize("order", "<>", ids=["little-endian", "big-endian"])
def test_layer_import_preserves_geometry_and_reports_validation_errors(
    spark, world, tmp_path, out, order
):
    for table, (_, key_column, geometry_column) in LAYERS.items():
        with open(tmp_path / f"{table}.csv", "w", newline="") as file:
            rows = (
                (
                    row[key_column],
                    row.get("vintage"),
                    encode_wkb_hex(row[geometry_column], order),
                )
                for row in world.rows(table)
            )
            csv.writer(file).writerows(
                [(key_column, "vintage", geometry_column), *rows]
            )
    features = layer_exchange.import_spatial_layers(spark, str(tmp_path), out)
    assert_rows(
        features.select(features.columns[:3]).dropna(),
        world.by_sql(map_layers.layer_validation)[1],
    )
    shapes = {row["geoid10"]: row["blk_geom"] for row in world.rows("census_blocks")}
    assert dict(rows_of(read_table(spark, out, "census_blocks"))) == {
        code: shapes[code] for code in world.blocks
    }
