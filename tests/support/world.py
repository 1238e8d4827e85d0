"""Loads a folder of input tables into memory and computes brute-force reference results from them."""

import shutil
from collections import Counter, defaultdict
from functools import cache, cached_property
from itertools import combinations
from typing import NamedTuple

import duckdb
import numpy as np
import pyarrow.parquet as pq

from halfmile.plans.map_layers import layer_validation
from halfmile.sources.tables import SCHEMAS
from halfmile.statements import read_job_sql
from tests.support import csv_rules, geometry
from tests.support.awkward import write_table

HALF_MILE = 804.672
SIDES = {
    "residents": ("rac_counts", "h_geocode"),
    "employees": ("wac_counts", "w_geocode"),
}


class Piece(NamedTuple):
    site: int
    zone: str
    zone_area: float
    area: float
    inside: bool

    @property
    def proportion(self):
        return self.area / self.zone_area


class Layer(dict):
    """Mapping of zone code to shape."""

    @cached_property
    def _boxes(self):
        return (
            np.array([geometry.bounds(shape) for shape in self.values()])
            .reshape(-1, 4)
            .T
        )

    @cached_property
    def areas(self):
        return {code: geometry.ellipsoid_area(shape) for code, shape in self.items()}

    @cached_property
    def in_metres(self):
        return Layer(
            {
                code: [(sign, geometry.project(ring)) for sign, ring in shape]
                for code, shape in self.items()
            }
        )

    def near(self, shape):
        """Return the (code, shape) pairs whose bounding boxes intersect that of `shape`."""
        (west, south, east, north), (xmin, ymin, xmax, ymax) = (
            geometry.bounds(shape),
            self._boxes,
        )
        codes = list(self)
        indices = np.flatnonzero(
            (xmin <= east) & (xmax >= west) & (ymin <= north) & (ymax >= south)
        )
        return [(codes[i], self[codes[i]]) for i in indices]

    def cut_by(self, centres, radius=HALF_MILE, meridian=-117):
        """Clip the zones to a buffer around each centre, given in projected metres, and return the pieces."""
        pieces = []
        for site, centre in centres.items():
            outline = geometry.unproject(geometry.buffer(centre, radius), meridian)
            tolerance = 1e-13 * abs(outline[0] - outline[16])
            for code, shape in self.near([(1, outline)]):
                clipped = geometry.clip(shape, outline)
                if clipped is shape:
                    pieces.append(
                        Piece(site, code, self.areas[code], self.areas[code], True)
                    )
                elif geometry.planar_area(clipped) > tolerance:
                    area = geometry.ellipsoid_area(geometry.node_edges(clipped))
                    pieces.append(Piece(site, code, self.areas[code], area, False))
        return pieces


class World:
    def __init__(self, folder):
        self.folder = str(folder)

    @cache
    def rows(self, table):
        return pq.read_table(f"{self.folder}/{table}.parquet").to_pylist()

    def copy_to(self, folder, **overrides):
        """Copy the tables to a new folder, replacing the rows of those in `overrides`. Pass None to omit a table."""
        folder.mkdir()
        for table in SCHEMAS:
            if table not in overrides:
                shutil.copyfile(
                    f"{self.folder}/{table}.parquet", folder / f"{table}.parquet"
                )
            elif overrides[table] is not None:
                write_table(folder / f"{table}.parquet", table, overrides[table])
        return str(folder)

    def by_sql(self, job):
        """Run a job's reference SQL in DuckDB and return the column names and rows."""
        with duckdb.connect() as connection:
            for table in SCHEMAS:
                connection.read_parquet(f"{self.folder}/{table}.parquet").create_view(
                    table
                )
            result = connection.sql(read_job_sql(job))
            return result.columns, result.fetchall()

    @cached_property
    def _unusable(self):
        return {
            (layer, feature) for layer, feature, _ in self.by_sql(layer_validation)[1]
        }

    @cached_property
    def blocks(self):
        valid_rows = (
            row
            for row in self.rows("census_blocks")
            if ("blocks", row["geoid10"]) not in self._unusable
        )
        return Layer(
            {
                row["geoid10"]: geometry.as_shape(row["blk_geom"]["polygons"])
                for row in valid_rows
            }
        )

    @cache
    def groups(self, vintage):
        rows = (row for row in self.rows("block_groups") if row["vintage"] == vintage)
        valid_rows = (
            row
            for row in rows
            if (f"groups_{vintage}", row["geoid"]) not in self._unusable
        )
        return Layer(
            {
                row["geoid"]: geometry.as_shape(row["bg_geom"]["polygons"])
                for row in valid_rows
            }
        )

    @cached_property
    def sites(self):
        """Valid site rows, keyed and sorted by site ID."""
        rows = sorted(self.rows("site_points"), key=lambda row: row["site_id"])
        return {
            row["site_id"]: row
            for row in rows
            if ("sites", str(row["site_id"])) not in self._unusable
        }

    @cached_property
    def site_degrees(self):
        return {
            site: complex(row["site_geom"]["x"], row["site_geom"]["y"])
            for site, row in self.sites.items()
        }

    @cached_property
    def site_metres(self):
        return {
            site: complex(geometry.project(point))
            for site, point in self.site_degrees.items()
        }

    @cached_property
    def block_centres(self):
        return {
            code: geometry.centroid(shape)
            for code, shape in self.blocks.in_metres.items()
        }

    @cached_property
    def crosswalk(self):
        return {row["tabblk2010"]: row for row in self.rows("crosswalk")}

    @cached_property
    def borders(self):
        """Shared border length for each pair of adjacent blocks."""
        blocks_by_edge, lengths = defaultdict(set), {}
        for code, shape in self.blocks.items():
            for (_, ring), (_, projected) in zip(shape, self.blocks.in_metres[code]):
                for a, b, length in zip(
                    ring,
                    geometry.next_vertices(ring),
                    abs(geometry.next_vertices(projected) - projected),
                ):
                    if a != b:
                        blocks_by_edge[frozenset((a, b))].add(code)
                        lengths[frozenset((a, b))] = length
        shared_edges = (
            (pair, edge)
            for edge, codes in blocks_by_edge.items()
            for pair in combinations(sorted(codes), 2)
        )
        return sum_by_key((pair, lengths[edge]) for pair, edge in shared_edges)

    @cache
    def pieces(self, vintage=None, radius=HALF_MILE):
        """Return the blocks, or the block groups of `vintage` if given, clipped to the site buffers."""
        return (self.groups(vintage) if vintage else self.blocks).cut_by(
            self.site_metres, radius
        )

    @cache
    def counts(self, side, year=2013):
        """Return the all-jobs rows for `year` (all years if None), grouped by block."""
        table, key_column = SIDES[side]
        all_jobs = (
            row for row in self.rows(table) if (row["seg"], row["jt"]) == ("S000", 0)
        )
        rows = (row for row in all_jobs if year in (None, row["year"]))
        return group_by_key((row[key_column], row) for row in rows)

    def positive(self, *sides):
        """Sum the positive all-jobs counts for 2013 by block."""
        rows = (
            (code, row)
            for side in sides
            for code, rows in self.counts(side).items()
            for row in rows
        )
        return Counter(
            sum_by_key((code, max(row["c000"] or 0, 0)) for code, row in rows)
        )

    def survey(self, table):
        key_column = "census_geoid" if table == "decennial_population" else "acs_geoid"
        return group_by_key(
            (row[key_column].rjust(12, "0"), row)
            for row in self.rows(table)
            if row[key_column] is not None
        )

    def commutes(self, year=None):
        """Return (home, work, year, jobs) for each all-jobs flow that has a year and a positive count."""
        return [
            (row["h_geocode"], row["w_geocode"], row["year"], row["s000"])
            for row in self.rows("od_flows")
            if row["job_type"] == 0
            and row["year"]
            and year in (None, row["year"])
            and (row["s000"] or 0) > 0
        ]

    def name(self, piece):
        return self.sites[piece.site]["name"]

    @cached_property
    def files(self):
        """Delivered files keyed by (batch, name), each with its `family`, parsed valid `rows` and `bad` lines."""
        files = {}
        lines_by_file = group_by_key(
            ((row["batch_id"], row["file_name"]), row)
            for row in self.rows("delivery_lines")
        )
        for key, lines in lines_by_file.items():
            family, tags = csv_rules.parse_file_name(key[1])
            file = files[key] = {"family": family, "rows": [], "bad": []}
            header = "".join(
                line["line"] for line in lines if line["line_no"] == 1
            ).lower()
            for line in (line for line in lines if family and line["line_no"] > 1):
                try:
                    row = csv_rules.parse(line["line"], family)
                except csv_rules.BadLine as error:
                    file["bad"].append(
                        (*key, line["line_no"], *error.args, line["line"])
                    )
                    continue
                if family == "od" and 0 <= header.find("w_geocode") < header.find(
                    "h_geocode"
                ):
                    row["h_geocode"], row["w_geocode"] = (
                        row["w_geocode"],
                        row["h_geocode"],
                    )
                file["rows"].append({"batch_id": key[0], **row, **tags})
        return files

    def published_files(self, family):
        files = {
            key: file for key, file in self.files.items() if file["family"] == family
        }
        rejected_batches = {batch for (batch, _), file in files.items() if file["bad"]}
        return {
            key: file for key, file in files.items() if key[0] not in rejected_batches
        }

    def published(self, family):
        return [
            row
            for file in self.published_files(family).values()
            for row in file["rows"]
        ]


def group_by_key(pairs):
    groups = defaultdict(list)
    for key, value in pairs:
        groups[key].append(value)
    return dict(groups)


def sum_by_key(pairs):
    """Sum values by key, ignoring nulls. A key with only null values sums to None."""
    non_null = {
        key: [value for value in values if value is not None]
        for key, values in group_by_key(pairs).items()
    }
    return {key: sum(values) if values else None for key, values in non_null.items()}


def matches(pieces, rows_by_zone):
    return [
        (piece, row) for piece in pieces for row in rows_by_zone.get(piece.zone, ())
    ]


def share(piece, count):
    """Return the area-weighted count for a piece. Note that Python rounds half to even."""
    return None if count is None else round(count * piece.proportion)
