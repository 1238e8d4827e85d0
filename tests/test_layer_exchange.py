"""Tests for exporting and importing layers as text. The hand-written and invalid geometries are synthetic."""

import csv
import gzip
import math
import re

import pytest
from py4j.protocol import Py4JJavaError

from halfmile.plans import layer_exchange, map_layers, site_totals
from halfmile.sources.layer_files import (
    parse_layer,
    read_layer_files,
    with_geometry_as_text,
)
from halfmile.sources.store import TableStore
from halfmile.sources.tables import LAYERS, read_table
from tests.conftest import also_on_sample_tables
from tests.support.awkward import point, write_tables
from tests.support.compare import assert_rows, rows_of
from tests.support.plans import plan_of
from tests.test_site_totals import expected_files, get_file_mtimes

RING = "(-118 33,-117 33,-117 34,-118 33)"
TRIANGLE = [
    {"x": x, "y": y} for x, y in ((-118, 33), (-117, 33), (-117, 34), (-118, 33))
]
GEOJSON = '{"type": "MultiPolygon", "coordinates": [[[[-118, 33], [-117.0, 33], [-1.17e2, 34], [-118, 33]]]]%s}'
ZONE_TEXTS = {
    f"SRID=4269;MULTIPOLYGON(({RING}))": [[TRIANGLE]],
    f"srid = 4269 ;\n MultiPolygon\t( ( {RING} , {RING} ) ,({RING}) ) ": [
        [TRIANGLE] * 2,
        [TRIANGLE],
    ],
    "SRID=4269;MULTIPOLYGON(((-118.  +33, -1.17e2 33,-.117E+3 34.0,-118 33)))": [
        [TRIANGLE]
    ],
    GEOJSON
    % ', "crs": {"type": "name", "properties": {"name": "EPSG:4269"}}': [[TRIANGLE]],
    GEOJSON % "": "srid",
    f"MULTIPOLYGON(({RING}))": "srid",
    f"SRID=4326;MULTIPOLYGON(({RING}))": "srid",
    f"SRID=99999999999;MULTIPOLYGON(({RING}))": "srid",
    "": "null",
    f"SRID=4269;POLYGON({RING})": "kind",
    f"SRID=4269;GEOMETRYCOLLECTION(POINT(1 2),LINESTRING{RING})": "kind",
    "SRID=4269;MULTIPOLYGON(((-118 33 1,-117 33 1,-117 34 1,-118 33 1)))": "kind",
    "SRID=4269;MULTIPOLYGON EMPTY": "empty",
    f"SRID=4269;MULTIPOLYGON(({RING}, empty))": "empty",
    "SRID=4269;MULTIPOLYGON(((-118 33,nan 33,-117 Infinity,-118 33)))": "coordinate",
    "SRID=4269;MULTIPOLYGON(((-118 33,-117 33,-117 34,-118 34)))": "ring",
    f"SRID=4269;MULTIPOLYGON(({RING})": "syntax",
    f"SRID=4269;MULTIPOLYGON({RING})": "syntax",
    f"SRID=4269;MULTIPOLYGON(({RING},))": "syntax",
    f"SRID=4269;MULTIPOLYGON(({RING})) and more": "syntax",
    "SRID=4269;MULTIPOLYGON(((-118 33,-117,-117 34,-118 33)))": "syntax",
    "SRID=4269;MULTIPOLYGON EMPT": "syntax",
    (GEOJSON % "")[:-9]: "syntax",
}
SITE_TEXTS = {
    "SRID=4269;POINT ZM (-118 33 5 NaN)": (-118, 33, 5, None),
    "SRID=4269;point(-118 33 5 -0.5)": (-118, 33, 5, -0.5),
    "SRID=4269;POINTZM( -118 33 1e400 0 )": (-118, 33, math.inf, 0),
    "POINT (-118 33 1 2)": (-118, 33, 1, 2),
    '{"type": "Point", "coordinates": [-118, 33, 1, 2]}': (-118, 33, 1, 2),
    "SRID=4269;POINT(-118 33)": "kind",
    "SRID=4269;POINT Z (-118 33 5)": "kind",
    "SRID=26911;POINT(380000 3730000 0 0)": "srid",
    "SRID=4269;POINT ZM EMPTY": "coordinate",
    "SRID=4269;POINT ZM (-118 33 5 0": "syntax",
}


def test_import_parses_valid_geometries_and_rejects_invalid_ones(spark, tmp_path, out):
    with gzip.open(tmp_path / "census_blocks.csv.gz", "wt", newline="") as file:
        csv.writer(file).writerows(
            [
                ("aland10", "BLK_GEOM", "GEOID10"),
                *((7, t, n) for n, t in enumerate(ZONE_TEXTS)),
            ]
        )
    with open(tmp_path / "site_points.csv", "w", newline="") as file:
        csv.writer(file).writerows([("site_id", "site_geom"), *enumerate(SITE_TEXTS)])

    def run_import(layer, **options):
        features = (
            layer_exchange.import_spatial_layers(spark, str(tmp_path), out, **options)
            .toArrow()
            .to_pylist()
        )
        rows = sorted(
            (row for row in features if row["layer"] == layer),
            key=lambda row: int(row["feature_id"]),
        )
        return [
            row["problem"] or row["polygons"] or tuple(row[axis] for axis in "xyzm")
            for row in rows
        ]

    assert dict(zip(SITE_TEXTS, run_import("sites", srid=4269))) == SITE_TEXTS
    assert dict(zip(ZONE_TEXTS, run_import("blocks"))) == ZONE_TEXTS
    rejected = [
        (text or None, problem, "7")
        for text, problem in ZONE_TEXTS.items()
        if isinstance(problem, str)
    ]
    store = TableStore(spark, out)
    assert_rows(
        store.read("census_blocks_rejected").select(
            "geometry_text", "problem", "aland10"
        ),
        rejected,
    )
    assert store.read("census_blocks").columns == ["geoid10", "blk_geom", "aland10"]


@also_on_sample_tables
def test_round_trip_preserves_features_and_validation_errors_without_python_udfs(
    spark, world, tmp_path, out
):
    export_dir = str(tmp_path / "exports")
    invalid_rows = world.by_sql(map_layers.layer_validation)[1]
    layer_exchange.export_spatial_layers(spark, world.folder, export_dir)
    features_df = layer_exchange.import_spatial_layers(spark, export_dir, out)
    assert_rows(
        features_df.select("layer", "feature_id", "problem").dropna(), invalid_rows
    )
    for table, (layer_expr, key_col, _) in LAYERS.items():
        source_df = read_table(spark, world.folder, table)
        keyed_rows = rows_of(
            source_df.selectExpr(layer_expr, f"string({key_col})", "*")
        )
        valid_rows = (
            repr(row[2:])
            for row in keyed_rows
            if row[:2] not in {invalid[:2] for invalid in invalid_rows}
        )
        imported_rows = map(repr, rows_of(read_table(spark, out, table)))
        assert sorted(imported_rows) == sorted(
            row.replace("': nan", "': None") for row in valid_rows
        )
        dfs = (
            with_geometry_as_text(source_df, table),
            parse_layer(read_layer_files(spark, export_dir, table), table),
        )
        assert not any(re.search("Python|Pandas|Arrow", plan_of(df)) for df in dfs)


def test_import_is_idempotent_and_usable_by_downstream_jobs(spark, awkward, tmp_path):
    export_dir = str(tmp_path / "exports")
    folder = awkward.copy_to(tmp_path / "in", **dict.fromkeys(LAYERS))
    layer_exchange.export_spatial_layers(spark, awkward.folder, export_dir)
    mtimes_before = get_file_mtimes(export_dir)
    runs = [
        sorted(
            map(
                repr,
                rows_of(
                    layer_exchange.import_spatial_layers(spark, export_dir, folder)
                ),
            )
        )
        for _ in range(2)
    ]
    assert runs[0] == runs[1] and get_file_mtimes(export_dir) == mtimes_before
    expected = expected_files(awkward)["total_residents_per_site.csv"]
    assert_rows(
        site_totals.residents_per_site(spark, folder),
        [(total, name) for name, total in expected.items()],
    )


def test_round_trip_preserves_null_empty_and_special_character_names(
    spark, tmp_path, out
):
    names = [
        None,
        "",
        "\r",
        "a\rb",
        "x\r",
        "\n\r",
        "\r\n",
        "\0",
        'a\0"',
        "\ufeffx",
        '""',
        "\\",
        '\\"',
        "\t",
        ",",
    ]
    sites = [
        {"site_id": n, "name": name, "site_geom": point(0, 0) if n % 2 else None}
        for n, name in enumerate(names)
    ]
    layer_exchange.export_spatial_layers(
        spark, write_tables(tmp_path / "in", site_points=sites), out
    )
    features_df = layer_exchange.import_spatial_layers(spark, out)
    assert_rows(features_df.selectExpr("int(feature_id)", "name"), enumerate(names))


def test_import_raises_on_mismatched_csv_headers(spark, tmp_path):
    (tmp_path / "census_blocks.csv").mkdir()
    for i, header in enumerate(("geoid10,blk_geom", "blk_geom,geoid10")):
        (tmp_path / f"census_blocks.csv/{i}.csv").write_text(f"{header}\n1,2\n")
    with pytest.raises(Py4JJavaError, match="header"):
        layer_exchange.import_spatial_layers(spark, str(tmp_path))


def test_parses_ring_with_200k_vertices(spark):
    ring = ",".join(f"{-118 + n / 1e6} {33 + n % 2}" for n in (*range(200_000), 0))
    raw_df = spark.createDataFrame(
        [("1", f"SRID=4269;MULTIPOLYGON((({ring})))")],
        "geoid10 string, blk_geom string",
    )
    parsed_df = parse_layer(raw_df, "census_blocks")
    assert_rows(
        parsed_df.selectExpr("problem", "size(blk_geom.polygons[0][0])"),
        [(None, 200_001)],
    )


def test_import_raises_when_no_export_files_exist(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        layer_exchange.import_spatial_layers(spark, str(tmp_path))
