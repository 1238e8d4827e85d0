"""Small input tables covering edge cases. All names, URLs and malformed lines are synthetic."""

import math
import random
from datetime import datetime, timedelta, timezone
from itertools import pairwise
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from halfmile.sources import layouts
from halfmile.sources.tables import SCHEMAS

SITE_NAMES = [
    "Depot",
    "Depot",
    "depot",
    " Depot ",
    None,
    None,
    "",
    'Yard, "Phase 2"',
    "two\nlines",
    "dos\r\nbreak",
    "back\\slash\\",
    "Caf\u00e9",
    "Cafe\u0301",
    "#1 \U0001f3ed",
    '"',
    "x" * 254,
]


def write_table(path, table, rows):
    """Write rows to a single Parquet file with the table's schema. Rows may omit columns."""
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(
            list(rows), to_arrow_schema(StructType.fromDDL(SCHEMAS[table]))
        ),
        path,
    )


def write_tables(input_dir, **tables):
    """Write all input tables to a directory; omitted tables are written empty."""
    for table in SCHEMAS:
        write_table(f"{input_dir}/{table}.parquet", table, tables.get(table, []))
    return str(input_dir)


def place(u, v):
    """Return the coordinates of a point on a slightly warped grid with about 400 m spacing."""
    return {
        "x": round(-118.3 + 0.0043 * u + 0.0003 * math.sin(v), 6),
        "y": round(33.7 + 0.0036 * v + 0.0002 * u, 6),
    }


def ring(*corners):
    """Build a closed ring with a vertex at every grid point, so that adjacent polygons share vertices."""
    points = []
    for (u, v), (next_u, next_v) in pairwise([*corners, corners[0]]):
        steps = max(abs(next_u - u), abs(next_v - v))
        points += [
            place(u + (next_u - u) * i // steps, v + (next_v - v) * i // steps)
            for i in range(steps)
        ]
    return [*points, points[0]]


def box(west, south, east, north):
    return ring((west, south), (east, south), (east, north), (west, north))


def zone(*polygons, kind="MultiPolygon", srid=4269):
    return {"kind": kind, "srid": srid, "polygons": list(polygons)}


def point(u, v, **overrides):
    return {
        "kind": "PointZM",
        "srid": 4269,
        **place(u, v),
        "z": 12.5,
        "m": None,
        **overrides,
    }


def make_delivery_rows(batch_id, file_name, *lines):
    """Build the rows for one delivered file; the first line is its header."""
    start = datetime(2016, 3, 9, 23, 40, tzinfo=timezone.utc) - timedelta(
        hours=7 * (batch_id % 5)
    )
    return [
        {
            "batch_id": batch_id,
            "file_name": file_name,
            "line_no": line_no,
            "line": line,
            "received_at": start + line_no * timedelta(minutes=10),
        }
        for line_no, line in enumerate(lines, 1)
    ]


def area_line(family, geocode, jobs, fill_value="0"):
    """Build a CSV line for a residence (RAC) or workplace (WAC) file."""
    return ",".join(
        [str(geocode), str(jobs), *[fill_value] * (len(family.fields) - 3), "20160219"]
    )


U_SHAPE = ring((0, 0), (3, 0), (3, 3), (2, 3), (2, 1), (1, 1), (1, 3), (0, 3))
SQUARE = box(30, 0, 31, 1)
UNUSABLE_SHAPES = [
    None,
    zone([SQUARE], kind="Polygon"),
    zone([SQUARE], kind=None, srid=None),
    zone([SQUARE], srid=26911),
    zone([SQUARE], srid=None),
    {"kind": "MultiPolygon", "srid": 4269, "polygons": None},
    zone(),
    zone([SQUARE], None),
    zone([]),
    zone([SQUARE, []]),
    zone([None, SQUARE[:2]]),
    zone([[None, *SQUARE]]),
    zone([[*SQUARE[:2], {"x": math.nan, "y": 33.0}, *SQUARE[2:]]]),
    zone([[*SQUARE[:2], {"x": -118.0, "y": None}, *SQUARE[2:]]]),
    zone([[{"x": vertex["y"], "y": vertex["x"]} for vertex in SQUARE]]),
    zone([SQUARE[:-1]]),
    zone([[*SQUARE[:2], SQUARE[0]]]),
]
BLOCKS = {
    "030010001001000": zone([U_SHAPE]),
    "030010002001000": zone([box(1, 1, 2, 3)[::-1]]),
    "030010001001001": zone([box(3, 0, 6, 3), box(4, 1, 5, 2)]),
    # An island in the previous block's hole, with a second polygon that touches its neighbours at a corner.
    "030010002001001": zone([box(4, 1, 5, 2)], [box(6, -1, 7, 0)[::-1]]),
    "030010003001000": zone([box(10, 0, 20, 10)[::-1], box(11, 1, 19, 9)[::-1]]),
    "030020001001000": zone(
        [[vertex for vertex in box(-45, 0, 0, 50) for _ in range(2)]]
    ),
    # This GEOID differs from the first block's only in the leading digit, which a truncated key drops.
    "430010001001000": zone([box(8, 20, 9, 21)]),
    # Tracts in a chequerboard pattern, so each tract's blocks touch at their corners.
    **{
        f"14001000{1 + (u + v) % 2 + 2 * (u > 2)}001{u}{v}0": zone(
            [box(u, v, u + 1, v + 1)]
        )
        for u in range(6)
        for v in range(3, 6)
    },
    # A tract that encloses a hole and touches itself at a single vertex.
    **{
        f"140020001001{u}{v}0": zone([box(u, v, u + 1, v + 1)])
        for u, v in [(0, 6), (1, 6), (2, 6), (2, 7), (0, 7), (0, 8), (1, 8)]
    },
    **{
        f"030010001002{index:03d}": geometry
        for index, geometry in enumerate(UNUSABLE_SHAPES)
    },
}
GROUPS = {
    ("030010001001", 2010): zone([U_SHAPE], [box(10, 0, 20, 10), box(11, 1, 19, 9)]),
    ("030010002001", 2010): zone([box(3, 0, 6, 3)[::-1], box(4, 1, 5, 2)]),
    ("030020001001", 2010): zone([box(-45, 0, 0, 50)]),
    ("140010001001", 2010): zone([box(0, 3, 6, 6)]),
    ("140010002001", 2010): None,
    ("030010001001", 2013): zone([ring((0, 0), (6, 0), (6, 6))]),
    ("030010002001", 2013): zone([box(12, 2, 14, 4)], [box(18, 5, 22, 7)]),
    ("030020001001", 2013): zone([box(-45, 0, 0, 50)[::-1]]),
    ("140010001001", 2013): zone([ring((0, 0), (0, 6), (6, 6))]),
    ("140010002001", 2013): zone([SQUARE], srid=0),
    ("140020001001", 2013): zone([box(0, 6, 3, 9)]),
}


def _make_sites(rng):
    grid_coords = [
        (1.5, 4.4),  # buffer intersects both arms of the U
        (4.5, -0.45),  # buffer partially overlaps a hole
        (4.5, 1.5),  # on the island, with the whole hole in its buffer
        (15, 5),  # buffer lies entirely within a hole
        (-20.3, 25.4),  # buffer lies entirely within one block
        (3, 3),  # on a vertex shared by four blocks
        (3, 3),  # duplicate location
        (60, -40),  # outside all blocks
        *((rng.uniform(-1, 8), rng.uniform(-1, 9)) for _ in range(20)),
    ]
    points = [point(u, v) for u, v in grid_coords] + [
        None,
        point(1, 1, kind="Point"),
        point(1, 1, srid=0),
        point(1, 1, srid=26911, x=380000.5, y=3730000.25),
        point(1, 1, srid=26911, x=3e6, y=3730000.0),
        point(1, 1, srid=26911, x=math.nan, y=3730000.0),
        point(1, 1, x=33.7, y=-118.3),
        point(1, 1, x=math.nan),
        point(1, 1, y=None),
    ]
    cutoff = datetime(2015, 10, 1, tzinfo=timezone.utc)
    timestamps = [
        None,
        cutoff,
        cutoff - timedelta(seconds=1),
        cutoff + timedelta(days=30),
        cutoff - timedelta(days=90),
    ]
    return [
        {
            "site_id": 100 - index,
            "name": SITE_NAMES[index % len(SITE_NAMES)],
            "latitude": rng.choice([None, 12.0]),
            "longitude": rng.choice([None, 99.0]),
            "site_geom": geometry,
            "added_at": timestamps[index % len(timestamps)],
        }
        for index, geometry in enumerate(points)
    ]


def _counts(rng, num_rows, geocode_columns, count_columns, **dimensions):
    """Generate random rows with duplicates, revisions and nulls, skewed so that a third belong to the first block."""
    blocks = [*BLOCKS, None, "999990001001000"]
    blocks += blocks[:1] * (len(blocks) // 2)
    rows = [
        {
            **{column: rng.choice(blocks) for column in geocode_columns},
            **{
                column: rng.choice([None, -1, 0, *range(1, 40)])
                for column in count_columns
            },
            **{column: rng.choice(values) for column, values in dimensions.items()},
            "createdate": rng.choice([None, 20150101, 20160219, 20170101]),
            "year": rng.choice([None, 2009, 2011, 2012, 2012, 2013, 2013, 2013]),
        }
        for _ in range(num_rows)
    ]
    return rows + rows[: num_rows // 8]


def _make_survey(rng, geoid_column, *columns):
    geoids = sorted({geoid for geoid, _ in GROUPS})[:-1]
    geoids = [
        *geoids,
        *(geoid.lstrip("0") for geoid in geoids),
        None,
        " 30010001001",
        geoids[0] + "9",
        "7",
    ]
    rows = [
        {
            geoid_column: geoid,
            "label": "a group",
            **{name: rng.randrange(-9, 900) for name in columns},
        }
        for geoid in geoids
    ]
    return [
        *rows,
        rows[0],
        {geoid_column: geoids[1]},
        {geoid_column: geoids[2], columns[0]: 50},
        {geoid_column: "140020001001"},
    ]


def _make_crosswalk(rng):
    return [
        {
            "tabblk2010": geoid,
            "st": int(geoid[:2]),
            "cty": int(geoid[:5]),
            "trct": geoid[:11],
            "bgrp": geoid[:12],
            "stplc": rng.choice([None, 9999999, 300025, 300025, 1400010]),
            "createdate": rng.choice([None, 20150101]),
            **{
                name: rng.choice([None, 99999, 125])
                for name in ("zcta", "cbsa", "stwib")
            },
        }
        for index, geoid in enumerate(BLOCKS)
        if index % 9 != 3
    ]


def _crosswalk_line(**values):
    return ",".join(
        str(values.get(field.name, "")) for field in layouts.CROSSWALK.fields
    )


def _make_deliveries():
    rac = layouts.RAC
    wac = layouts.WAC
    block_a = 30010001001000
    block_b = 30010001001001
    od_suffix = "1,2,3,4,5,6,7,8,9,20160219"
    files = [
        make_delivery_rows(
            1,
            "xa_od_main_JT00_2013.csv",
            "\ufeffW_GEOCODE,h_geocode\r",
            f"{block_a},{block_b},+7,{od_suffix}\r",
        ),
        make_delivery_rows(
            1,
            "xa_od_aux_JT05_2014.csv",
            "h_geocode,w_geocode",
            f'3.0010001001E13,"{block_b}.0", 3 ,{od_suffix}',
            f",0,,{od_suffix}",
        ),
        make_delivery_rows(1, "xa_od_aux_JT01_2014.csv", "a header and nothing else"),
        make_delivery_rows(
            2,
            "xa_od_main_JT00_2013.csv",
            "w_geocode only",
            *[f"{block_a},{block_a},-2147483648,{od_suffix}"] * 2,
        ),
        make_delivery_rows(
            2, "xa_rac_S000_JT00_2013.csv", "", area_line(rac, block_a, 9), ""
        ),
        make_delivery_rows(
            3, "xa_od_main_JT00_2013.csv", "h,w", f"{block_a},{block_b},5,{od_suffix}"
        ),
        make_delivery_rows(
            3,
            "xb_od_main_JT02_2012.csv",
            "h,w",
            f"{block_a},1.5,x,{od_suffix}",
            f"1e15,1,1,{od_suffix}",
            f'"1,2,3,{od_suffix}',
            "1,2",
        ),
        make_delivery_rows(
            4,
            "xa_rac_S000_JT00_2013.csv",
            "h",
            area_line(rac, block_a, 40),
            area_line(rac, block_b, '"41"', '" 1"'),
        ),
        make_delivery_rows(
            4,
            "xb_rac_S000_JT00_2014.csv",
            "h",
            area_line(rac, 140010002001030, ""),
            area_line(rac, "", 5, ""),
        ),
        make_delivery_rows(
            5, "xa_rac_S000_JT00_2013.csv", "h", *[area_line(rac, block_b, 17)] * 2
        ),
        make_delivery_rows(
            5, "xa_rac_SE03_JT04_2013.csv", "h", area_line(rac, block_a, 3)
        ),
        make_delivery_rows(
            5,
            "xa_wac_S000_JT00_2013.csv",
            "w",
            area_line(wac, block_a, 300),
            area_line(wac, 30010009001000, ""),
        ),
        make_delivery_rows(
            5, "xc_wac_S000_JT00_2014.csv", "w", area_line(wac, block_a, 25)
        ),
        make_delivery_rows(
            6, "xa_wac_S000_JT00_2013.csv", "w", area_line(wac, block_b, 8)
        ),
        make_delivery_rows(
            6,
            "xa_wac_SI01_JT01_2013.csv",
            "w",
            area_line(wac, block_a, 2**31),
            area_line(wac, '""', 1),
            "<p>" * 6000,
        ),
        make_delivery_rows(
            7,
            "xa_xwalk.csv",
            "header",
            _crosswalk_line(
                tabblk2010=block_a,
                stname='""',
                ctyname='" ""Big"", old\r\ncounty "',
                stplc=5,
                createdate=20150101,
            ),
            _crosswalk_line(
                tabblk2010=block_a, trct=3001000100, stplc=5, createdate=20160101
            )
            + "\r",
            _crosswalk_line(
                tabblk2010=block_a, stusps="\U0001f3ed\U0001f3ed", createdate=20160301
            ),
            _crosswalk_line(tabblk2010=1),
            _crosswalk_line(stplc=8),
        ),
        make_delivery_rows(
            8,
            "xa_xwalk.csv",
            "header",
            _crosswalk_line(tabblk2010=block_b),
            _crosswalk_line(stusps="XYZ", cty="x"),
        ),
        make_delivery_rows(
            9,
            "xa_acs_population.csv",
            "header",
            '30010001001,"a\n\nb",5,',
            f"1E0,{'é' * 100},-0,007",
            ',"",,',
        ),
        make_delivery_rows(
            9, "xa_acs_workers.csv", "header", "30010001001, spaced ,5,2,3"
        ),
        make_delivery_rows(
            9,
            "xa_decennial_population.csv",
            "header",
            f"1,{'é' * 101},5",
            '1,a"b,5',
            '1,"a"b,5',
            "1,a,1.0",
        ),
        make_delivery_rows(
            10, "xa_decennial_population.csv", "header", "140010001001,a\\,5"
        ),
        make_delivery_rows(10, "XA_WAC_S000_JT00_2013.CSV", "w", "not checked"),
        make_delivery_rows(10, "xa_rac_S000_JT06_2013.csv", "h", "not checked"),
        make_delivery_rows(10, "xa_xwalk.csv\n", "header", "not checked"),
        make_delivery_rows(10, "readme.txt", "Release notes"),
    ]
    return [row for file in files for row in file]


MANIFEST = [
    "https://files.example/xa/xa_od_main_JT00_2013.csv.gz\thttps://mirror.example/xa_od_main_JT00_2013.csv \r",
    '"https://files.example/xb_od_main_JT02_2012.csv.gz" \'xa_xwalk.csv\' "unmatched\' "" "',
    "",
    "  https://files.example/folder// /// https://files.example/readme.txt xa_acs_workers.csv,xa_acs_population.csv",
    "xa_wac_S000_JT00_2013.csv.gz xa_od_aux_JT01_2014.csv xa_rac_S000_JT00_1999.csv.gz a%20b.csv?v=1",
]


def make_edge_case_tables():
    rng = random.Random(7)
    dimensions = {
        "jt": [0] * 8 + [1, None],
        "seg": ["S000"] * 9 + ["SA01", "s000", None],
    }
    return {
        "census_blocks": [
            {"geoid10": geoid, "blk_geom": geometry}
            for geoid, geometry in BLOCKS.items()
        ],
        "block_groups": [
            {"geoid": geoid, "vintage": year, "bg_geom": geometry}
            for (geoid, year), geometry in GROUPS.items()
        ],
        "site_points": _make_sites(rng),
        "rac_counts": _counts(
            rng, 400, ["h_geocode"], layouts.RESIDENCE_COUNTS, **dimensions
        ),
        "wac_counts": _counts(
            rng, 300, ["w_geocode"], layouts.WORKPLACE_COUNTS, **dimensions
        ),
        "od_flows": _counts(
            rng,
            900,
            ["h_geocode", "w_geocode"],
            layouts.FLOW_COUNTS,
            jt=[1, 2],
            job_type=dimensions["jt"],
        ),
        "crosswalk": _make_crosswalk(rng),
        "acs_population": _make_survey(rng, "acs_geoid", "pop_tot", "moe"),
        "acs_workers": _make_survey(
            rng, "acs_geoid", "worker_total", "imputed", "not_imputed"
        ),
        "decennial_population": _make_survey(rng, "census_geoid", "total_pop"),
        "delivery_lines": _make_deliveries(),
        "url_manifest": [
            {"line_no": line_no, "line": line}
            for line_no, line in enumerate(MANIFEST, 1)
        ],
    }
