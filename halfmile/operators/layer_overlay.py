"""Planar overlay of arbitrary polygons, partitioned by grid cell.

Zones are split into square cells before the shuffle, and dense cells are subdivided, so a huge zone is
never replicated in full to every zone it overlaps. Cells that stay skewed because many zones are stacked
in them are salted into lanes. Within each cell the edges are noded and the intersection boundary of every
zone pair is computed. Areas are then simple sums, and polygons are only ever assembled for one pair at a
time. Unions and differences generate no pairs: a cell's shapes are merged with a tree reduction.

Zones have `polygons` in metres, within 30,000 km of the origin, or in degrees scaled by `scale_to_plane`. They may
be concave, have holes or be multipart, with either ring orientation. Their other columns must form a unique key.
"""

import math
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from halfmile.functions.arrangements import (
    GRID_UNITS_PER_METRE,
    intersection_edges,
    split_into_cells,
    even_odd_edges,
    restore_from_grid,
    snap_to_grid,
    resolve_overlaps,
    difference_edges,
    union_edges,
    dissolve_cell_borders,
)
from halfmile.functions.geodesy import ellipsoid_area
from halfmile.functions.outlines import build_polygons
from halfmile.functions.shapes import polygons_area
from halfmile.functions.sweeps import find_proper_crossings, concat_pairs
from halfmile.functions.vertices import (
    POLYGONS,
    Edges,
    make_arrow_udf,
    edges_of,
    in_slices,
    list_lengths,
    nest,
)
from halfmile.operators.merging import union_all
from halfmile.operators.skew import lookup_join
from halfmile.runtime import (
    materialize,
    materialize_and_measure,
    release_materialized,
    small_batches,
    repartition_if_small,
)

EDGES_PER_CELL = 20_000

# Widths in grid units: the whole plane, then cells from 8,192 m down to 128 m.
_PLANE_WIDTH = GRID_UNITS_PER_METRE << 26
_CELL_WIDTHS = tuple(GRID_UNITS_PER_METRE << bits for bits in range(13, 6, -2))
_CELL_KEY = ["scope", "west", "south"]
_PIECE_SCHEMA = "west bigint, south bigint, edges array<double>, inner_edges bigint"
# The power of two closest to the number of metres in a degree of latitude.
_UNITS_PER_DEGREE = 1 << 17
# Tree reduction fan-in: each round divides an oversized cell's partition count by this factor.
_PARTS_PER_STEP = 8


def scale_to_plane(polygons: str = "polygons") -> Column:
    """Scale polygons losslessly from degrees to a plane whose unit is slightly less than a metre.

    Edges stay straight in longitude and latitude, and the same plane works for all UTM zones.
    """
    return _scale_polygons(polygons, _UNITS_PER_DEGREE)


def scale_to_degrees(polygons: str = "polygons") -> Column:
    return _scale_polygons(polygons, 1 / _UNITS_PER_DEGREE)


def intersect_layers(
    left: DataFrame,
    right: DataFrame,
    min_sqmeters: float = 0.0,
    edges_per_cell: int = EDGES_PER_CELL,
) -> DataFrame:
    """Return both zones' columns, `sqmeters` and valid `polygons` for each intersection larger than `min_sqmeters`.

    Line and point intersections are excluded. Boundaries shift by at most a few hundredths of a
    millimetre, and gain a vertex wherever they cross a cell border.
    """
    layers = {"left": left, "right": right}
    combined = union_all(
        [
            zones.select(_attribute_struct(zones).alias(side), "polygons")
            for side, zones in layers.items()
        ]
    )
    zones = combined.selectExpr(
        "0 AS scope",
        "left IS NULL AS second",
        "struct(left, right) AS zone",
        "polygons",
    )
    intersections = _intersect_pieces(
        _materialize_and_split(zones, edges_per_cell), edges_per_cell, two_layers=True
    )
    pairs = intersections.groupBy("a", "b").agg(
        F.sum("sqmeters").alias("sqmeters"), F.collect_list("edges").alias("edges")
    )
    above_min_area = pairs.filter(F.col("sqmeters") > min_sqmeters)
    return above_min_area.select(
        "a.left.*",
        "b.right.*",
        "sqmeters",
        _polygonize(F.flatten("edges")).alias("polygons"),
    )


def subtract_layers(
    zones: DataFrame,
    mask: DataFrame,
    min_sqmeters: float = 0.0,
    edges_per_cell: int = EDGES_PER_CELL,
) -> DataFrame:
    """Subtract `mask` from each zone, returning the zone's columns and its remaining `sqmeters` and valid `polygons`.

    Zones with at most `min_sqmeters` remaining are dropped. Either input may contain overlaps or duplicates, and
    zones are not subtracted from each other. Boundaries shift and gain vertices as in `intersect_layers`.
    """

    def subtract_in_cell(cell: pa.Table) -> pa.Table:
        cell = cell.sort_by("second")
        num_zones = len(cell) - cell["second"].to_numpy().sum()
        edges = difference_edges(
            _unpack_edges(cell["edges"].combine_chunks()), num_zones
        )
        areas = _compute_areas(edges, num_zones, cell)
        return pa.table(
            {
                "zone": cell["zone"][:num_zones],
                "sqmeters": areas,
                "edges": _pack_edges(edges, num_zones),
            }
        )

    combined = union_all(
        [
            zones.select(_attribute_struct(zones).alias("zone"), "polygons"),
            _add_shape_number(mask.select("polygons")),
        ]
    )
    pieces = _materialize_and_split(
        combined.selectExpr("0 AS scope", "zone IS NULL AS second", "*"), edges_per_cell
    )
    oversized_cells, _ = _find_oversized_cells(
        pieces.filter("NOT second"), edges_per_cell
    )
    mask_union = _union_pieces(pieces.filter("second"), edges_per_cell).withColumn(
        "second", F.lit(True)
    )
    with_parts = lookup_join(
        union_all([pieces.filter("NOT second"), mask_union]),
        oversized_cells,
        _CELL_KEY,
        "left",
    ).fillna(1, "parts")
    salted = with_parts.selectExpr(
        "*",
        "explode(IF(second, sequence(0, parts - 1), array(pmod(hash(zone), parts)))) AS lane",
    )
    schema = _extend_schema(
        combined.select("zone"), "sqmeters double, edges array<double>"
    ).toNullable()
    differences = (
        repartition_if_small(salted, *_CELL_KEY, "lane")
        .groupBy(*_CELL_KEY, "lane")
        .applyInArrow(subtract_in_cell, schema)
    )
    remainders = differences.groupBy("zone").agg(
        F.sum("sqmeters").alias("sqmeters"), F.collect_list("edges").alias("edges")
    )
    above_min_area = remainders.filter(F.col("sqmeters") > min_sqmeters)
    return above_min_area.select(
        "zone.*", "sqmeters", _polygonize(F.flatten("edges")).alias("polygons")
    )


def union_tiles(
    zones: DataFrame, by: Sequence[str] = (), edges_per_cell: int = EDGES_PER_CELL
) -> DataFrame:
    """Return the geometric union of the zones in each `by` group as non-overlapping square tiles.

    Each tile has the `by` columns, `tile_west`, `tile_south`, and the `sqmeters` and valid `polygons` within it.
    Tiles are at most 8,192 m wide and smaller in dense areas, so row size does not grow with the size of the union.
    """
    scoped_zones = _add_shape_number(
        zones.select(F.struct(F.lit(0), *by).alias("scope"), "polygons")
    )
    tiles = _union_pieces(
        cell_pieces(scoped_zones, edges_per_cell), edges_per_cell
    ).filter("sqmeters > 0")
    key_cols = (F.col("scope")[name].alias(name) for name in by)
    corner_cols = (
        (F.col(side) / GRID_UNITS_PER_METRE).alias(f"tile_{side}")
        for side in ("west", "south")
    )
    return tiles.select(
        *key_cols,
        *corner_cols,
        "sqmeters",
        _polygonize(F.col("edges")).alias("polygons"),
    )


def area_shares(
    zones: DataFrame, areas: DataFrame, edges_per_cell: int = EDGES_PER_CELL
) -> DataFrame:
    """Return both inputs' columns for each overlapping zone and area. Input `polygons` are in degrees.

    `area_proportion` is the fraction of the zone's ellipsoidal area that lies in the area. Slivers about a millimetre
    wide are treated as a shared boundary: they produce no pair, and a zone missing only a sliver is fully contained.
    """
    zones = repartition_if_small(zones).withColumns(
        {"zone_sqmeters": ellipsoid_area("polygons"), "polygons": scale_to_plane()}
    )
    areas = repartition_if_small(areas).withColumn("polygons", scale_to_plane())
    pairs = intersect_layers(
        zones.withColumn("whole", polygons_area()), areas, edges_per_cell=edges_per_cell
    )
    sliver_area = F.sqrt("whole") / 1000
    is_partial = F.col("sqmeters") < F.col("whole") - sliver_area
    with_area = pairs.filter(F.col("sqmeters") > sliver_area).withColumn(
        "piece", ellipsoid_area(F.when(is_partial, scale_to_degrees()))
    )
    shares = with_area.withColumn(
        "area_proportion",
        F.when(is_partial, F.expr("piece / zone_sqmeters")).otherwise(1.0),
    )
    return shares.drop("zone_sqmeters", "whole", "sqmeters", "polygons", "piece")


def find_overlaps(
    zones: DataFrame,
    by: Sequence[str] = (),
    min_sqmeters: float = 0.0,
    edges_per_cell: int = EDGES_PER_CELL,
) -> DataFrame:
    """Find zone pairs in the same `by` group that overlap by more than `min_sqmeters`, including containment.

    `a` and `b` hold the zones' columns, with `a` sorting first. Zones that only touch produce no pairs,
    so the second shuffle is empty for a layer without overlaps.
    """
    scope = F.struct(F.lit(0), *by).alias("scope")
    scoped_zones = zones.select(
        scope,
        F.lit(False).alias("second"),
        _attribute_struct(zones).alias("zone"),
        "polygons",
    )
    intersections = _intersect_pieces(
        cell_pieces(scoped_zones, edges_per_cell), edges_per_cell, two_layers=False
    )
    pairs = intersections.groupBy(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    )
    return pairs.agg(F.sum("sqmeters").alias("sqmeters")).filter(
        F.col("sqmeters") > min_sqmeters
    )


def self_crossings(zones: DataFrame, tolerance_m: float = 0.001) -> DataFrame:
    """Return the zone's columns and the position (`x`, `y`) of each self-intersection, within or between its rings.

    Two edges cross if each has its endpoints on opposite sides of the other's line and over `tolerance_m` from it.
    Runs a sweep line over each shape within its input partition, without a shuffle.
    """

    def find_crossings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches):
            for row, point in find_proper_crossings(
                edges_of(batch["polygons"]), tolerance_m
            ):
                yield pa.record_batch(
                    {
                        "zone": batch["zone"].take(row),
                        "x": point.real.copy(),
                        "y": point.imag.copy(),
                    }
                )

    keyed_zones = zones.select(_attribute_struct(zones).alias("zone"), "polygons")
    return keyed_zones.mapInArrow(
        find_crossings, _extend_schema(keyed_zones.select("zone"), "x double, y double")
    ).select("zone.*", "x", "y")


def repair_self_intersections(polygons: Column, tolerance_m: float = 0.001) -> Column:
    """Rebuild shapes that have `self_crossings` as valid polygons, using the even-odd rule.

    Returns no polygons for other shapes. Retained vertices keep their exact coordinates.
    """

    def repair_batch(shapes: pa.Array) -> pa.Array:
        edges = edges_of(shapes)
        invalid_rows = np.unique(
            concat_pairs(find_proper_crossings(edges, tolerance_m))[0]
        )
        invalid_shapes = [
            edges.take(slice(*bounds))
            for bounds in zip(
                *np.searchsorted(edges.row, [invalid_rows, invalid_rows + 1])
            )
        ]
        boundaries = (
            restore_from_grid(even_odd_edges(snap_to_grid(shape)), shape)
            for shape in invalid_shapes
        )
        return build_polygons(
            Edges.of_all(edges.take(slice(0)), *boundaries), len(shapes)
        )

    return make_arrow_udf(repair_batch, POLYGONS)(polygons)


def trimmed_zones(
    zones: DataFrame,
    by: Sequence[str] = (),
    min_sqmeters: float = 0.0,
    edges_per_cell: int = EDGES_PER_CELL,
) -> DataFrame:
    """Resolve overlaps within each `by` group by assigning the shared area to the zone whose columns sort first.

    Returns the zones that lose more than `min_sqmeters`, with their remaining valid `polygons`, if any. No pairs
    are generated: oversized cells are resolved with a tree reduction. Pass a materialized DataFrame.
    """
    scoped_zones = zones.select(
        F.struct(F.lit(0), *by).alias("scope"),
        _attribute_struct(zones).alias("zone"),
        "polygons",
    )
    disjoint_pieces = _subtract_earlier_zones(
        cell_pieces(scoped_zones, edges_per_cell), edges_per_cell
    )
    lost_areas = (
        disjoint_pieces.filter("lost != 0")
        .groupBy("zone")
        .agg(F.sum("lost").alias("lost"))
    )
    trimmed_keys = materialize(
        lost_areas.filter(F.col("lost") > min_sqmeters).select("zone")
    )
    remainders = (
        lookup_join(disjoint_pieces, trimmed_keys, ["zone"])
        .groupBy("zone")
        .agg(F.flatten(F.collect_list("edges")).alias("edges"))
    )

    def dissolve_and_restore(packed_edges: pa.Array, originals: pa.Array) -> pa.Array:
        return build_polygons(
            restore_from_grid(
                dissolve_cell_borders(_unpack_edges(packed_edges)), edges_of(originals)
            ),
            len(packed_edges),
        )

    joined = lookup_join(scoped_zones, trimmed_keys, ["zone"]).join(
        remainders.hint("merge"), "zone"
    )
    return joined.select(
        "zone.*",
        make_arrow_udf(dissolve_and_restore, POLYGONS)("edges", "polygons").alias(
            "polygons"
        ),
    )


def cell_pieces(zones: DataFrame, edges_per_cell: int = EDGES_PER_CELL) -> DataFrame:
    """Split `polygons` into one row per cell, with the piece's `edges` and the cell's `west` and `south`, in grid units.

    Zones with the same `scope` use the same cells. Only the smallest cells may exceed `edges_per_cell` inner edges.
    """
    pieces = _subdivide(zones, _PLANE_WIDTH, _CELL_WIDTHS[0])
    completed = []
    for width, next_width in zip(_CELL_WIDTHS, _CELL_WIDTHS[1:]):
        edge_counts = pieces.groupBy(*_CELL_KEY).agg(F.sum("inner_edges").alias("load"))
        dense_cells, metrics = materialize_and_measure(
            edge_counts.filter(F.col("load") > edges_per_cell), cells=F.count("*")
        )
        if not metrics["cells"]:
            break
        completed.append(lookup_join(pieces, dense_cells, _CELL_KEY, "left_anti"))
        pieces = _subdivide(
            lookup_join(pieces, dense_cells, _CELL_KEY, "left_semi"), width, next_width
        )
    return union_all([*completed, pieces])


def assign_cell_lanes(
    pieces: DataFrame, edges_per_cell: int, two_layers: bool
) -> DataFrame:
    """Hash-partition each oversized cell's pieces and replicate them to one `lane` per pair of partitions to compare.

    Within a lane, `second` pieces are compared with the rest. If `one_part` is set, all pairs are compared.
    """
    edge_counts = (
        f"sum(IF({side}, size(edges) div 4, 0))" for side in ("NOT second", "second")
    )
    part_counts = F.array(
        *(
            F.expr(f"int(greatest(1, {count} div {edges_per_cell}))")
            for count in edge_counts
        )
    )
    oversized_cells = materialize(
        pieces.groupBy(*_CELL_KEY)
        .agg(part_counts.alias("parts"))
        .filter("array_max(parts) > 1")
    )
    num_replicas = "parts[int(NOT second)]" if two_layers else "parts[0]"
    replicated = lookup_join(pieces, oversized_cells, _CELL_KEY, "left").selectExpr(
        "* EXCEPT (parts)",
        "nvl(pmod(hash(zone), parts[int(second)]), 0) AS own",
        f"explode(sequence(0, nvl({num_replicas}, 1) - 1)) AS other",
    )
    flag_exprs = (
        {"one_part": "false"}
        if two_layers
        else {"one_part": "own = other", "second": "own > other"}
    )
    replicated = replicated.withColumns(
        {name: F.expr(value) for name, value in flag_exprs.items()}
    )
    return replicated.withColumn(
        "lane", F.expr("IF(second, array(other, own), array(own, other))")
    ).drop("own", "other")


def _scale_polygons(polygons: str, factor: float) -> Column:
    scaled_ring = (
        f"transform(ring, v -> struct(v.x * {factor}d AS x, v.y * {factor}d AS y))"
    )
    return F.expr(
        f"transform({polygons}, polygon -> transform(polygon, ring -> {scaled_ring}))"
    )


def _attribute_struct(zones: DataFrame) -> Column:
    return F.struct(*(name for name in zones.columns if name != "polygons"))


def _add_shape_number(shapes: DataFrame) -> DataFrame:
    """Add a `number` that is unique even for duplicate shapes. It is materialized before use as a partition key."""
    return shapes.withColumn("number", F.monotonically_increasing_id())


def _extend_schema(df: DataFrame, extra_ddl: str) -> StructType:
    return StructType([*df.schema, *StructType.fromDDL(extra_ddl)])


def _pack_edges(edges: Edges, rows: int) -> pa.ListArray:
    """Pack each row's edges into a flat coordinate list, which Spark transfers much faster than nested structs."""
    edges = edges.take(np.argsort(edges.row, kind="stable"))
    coords = np.column_stack([edges.start, edges.end]).view(float).ravel()
    return nest(pa.array(coords), 4 * np.bincount(edges.row, minlength=rows))


def _unpack_edges(packed_edges: pa.ListArray) -> Edges:
    start, end = packed_edges.flatten().to_numpy().view(complex).reshape(-1, 2).T
    return Edges(
        np.repeat(np.arange(len(packed_edges)), list_lengths(packed_edges) // 4),
        start,
        end,
    )


def _materialize_and_split(zones: DataFrame, edges_per_cell: int) -> DataFrame:
    """Materialize zones before `cell_pieces`, since a task that also projected them would need two Python workers."""
    with small_batches(zones.sparkSession):
        materialized = materialize(zones)
    pieces = cell_pieces(materialized, edges_per_cell)
    release_materialized(materialized)
    return pieces


def _subdivide(shapes: DataFrame, width: int, cell_width: int) -> DataFrame:
    """Split whole zones, or their pieces in cells of `width`, into cells of `cell_width` and materialize the result."""
    passthrough = shapes.drop("polygons", "west", "south", "edges", "inner_edges")
    passthrough_cols = passthrough.columns

    def split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches):
            if width == _PLANE_WIDTH:
                edges = snap_to_grid(edges_of(batch["polygons"]))
                corner = np.full(len(batch), -(1 + 1j) * _PLANE_WIDTH / 2)
            else:
                edges = _unpack_edges(batch["edges"])
                corner = batch["west"].to_numpy() + 1j * batch["south"].to_numpy()
            edges, source_rows, corner = split_into_cells(
                edges, corner, width, cell_width
            )
            midpoints = (edges.start + edges.end) / 2
            is_inner = (midpoints.real % cell_width != 0) & (
                midpoints.imag % cell_width != 0
            )
            yield pa.record_batch(
                {
                    **{
                        name: batch[name].take(source_rows) for name in passthrough_cols
                    },
                    "west": corner.real.astype(np.int64),
                    "south": corner.imag.astype(np.int64),
                    "edges": _pack_edges(edges, len(source_rows)),
                    "inner_edges": np.bincount(
                        edges.row[is_inner], minlength=len(source_rows)
                    ),
                }
            )

    with small_batches(shapes.sparkSession):
        return materialize(
            shapes.mapInArrow(split_batches, _extend_schema(passthrough, _PIECE_SCHEMA))
        )


def _intersect_pieces(
    pieces: DataFrame, edges_per_cell: int, two_layers: bool
) -> DataFrame:
    """Return the `sqmeters` and boundary `edges` of the intersection of each zone pair (`a`, `b`) in each cell."""

    def intersect_in_cell(cell: pa.Table) -> pa.Table:
        cell = cell.sort_by("second")
        num_left = (
            None
            if cell["one_part"][0].as_py()
            else len(cell) - cell["second"].to_numpy().sum()
        )
        a, b, edges = intersection_edges(
            _unpack_edges(cell["edges"].combine_chunks()), num_left
        )
        zone = cell["zone"]
        areas = _compute_areas(edges, len(a), cell)
        return pa.table(
            {
                "a": zone.take(a),
                "b": zone.take(b),
                "sqmeters": areas,
                "edges": _pack_edges(edges, len(a)),
            }
        )

    pair_fields = [StructField(name, pieces.schema["zone"].dataType) for name in "ab"]
    schema = StructType(
        [*pair_fields, *StructType.fromDDL("sqmeters double, edges array<double>")]
    ).toNullable()
    salted = assign_cell_lanes(pieces, edges_per_cell, two_layers)
    return (
        repartition_if_small(salted, *_CELL_KEY, "lane")
        .groupBy(*_CELL_KEY, "lane")
        .applyInArrow(intersect_in_cell, schema)
    )


def _subtract_earlier_zones(pieces: DataFrame, edges_per_cell: int) -> DataFrame:
    """Subtract every earlier `zone` in the cell from each piece, returning its remaining `edges` and square metres `lost`."""

    def resolve_in_cell(cell: pa.Table) -> pa.Table:
        cell = cell.sort_by("zone")
        before = _unpack_edges(cell["edges"].combine_chunks())
        after = resolve_overlaps(before)
        lost_area = (
            cell["lost"].to_numpy()
            + _compute_areas(before, len(cell), cell)
            - _compute_areas(after, len(cell), cell)
        )
        return pa.table(
            dict(zip(cell.column_names, cell.columns))
            | {"edges": _pack_edges(after, len(cell)), "lost": lost_area}
        )

    initial_pieces = pieces.selectExpr(*_CELL_KEY, "zone", "edges", "0d AS lost")
    return _tree_reduce_cells(initial_pieces, resolve_in_cell, "zone", edges_per_cell)


def _union_pieces(pieces: DataFrame, edges_per_cell: int) -> DataFrame:
    """Return the `edges` and `sqmeters` of the union of each cell's pieces. Requires `number` from `_add_shape_number`."""

    def union_in_cell(cell: pa.Table) -> pa.Table:
        edges = union_edges(_unpack_edges(cell["edges"].combine_chunks()))
        first_row = cell.slice(0, 1)
        merged = {
            "edges": _pack_edges(edges, 1),
            "sqmeters": _compute_areas(edges, 1, cell),
        }
        return pa.table(dict(zip(first_row.column_names, first_row.columns)) | merged)

    initial_pieces = pieces.selectExpr(*_CELL_KEY, "number", "edges", "0d AS sqmeters")
    return _tree_reduce_cells(
        initial_pieces, union_in_cell, "number", edges_per_cell
    ).select(*_CELL_KEY, "edges", "sqmeters")


def _find_oversized_cells(
    pieces: DataFrame, edges_per_cell: int
) -> tuple[DataFrame, int]:
    """Return the cells that need multiple partitions (`parts`), and the maximum partition count of any cell."""
    part_counts = pieces.groupBy(*_CELL_KEY).agg(
        F.expr(f"sum(size(edges) div 4) div {edges_per_cell} AS parts")
    )
    oversized_cells, metrics = materialize_and_measure(
        part_counts.filter("parts > 1"), parts=F.max("parts")
    )
    return oversized_cells, metrics["parts"] or 1


def _tree_reduce_cells(
    pieces: DataFrame,
    reduce_fn: Callable[[pa.Table], pa.Table],
    partition_key: str,
    edges_per_cell: int,
) -> DataFrame:
    """Apply `reduce_fn` to each cell. Oversized cells are reduced in rounds, with fewer partitions in each round."""
    oversized_cells, max_parts = _find_oversized_cells(pieces, edges_per_cell)
    pending = lookup_join(pieces, oversized_cells, _CELL_KEY, "left").withColumn(
        "parts", F.expr("nvl(parts, 1)")
    )
    is_complete = F.expr("parts = 1 OR size(edges) = 0")
    completed = []
    while True:
        pending = repartition_if_small(
            pending.withColumn("part", F.expr(f"pmod(hash({partition_key}), parts)")),
            *_CELL_KEY,
            "part",
        )
        results = materialize(
            pending.groupBy(*_CELL_KEY, "part").applyInArrow(reduce_fn, pending.schema)
        )
        if max_parts == 1:
            return union_all([*completed, results])
        completed.append(results.filter(is_complete))
        pending = results.filter(~is_complete).withColumn(
            "parts", F.ceil(F.col("parts") / _PARTS_PER_STEP)
        )
        max_parts = math.ceil(max_parts / _PARTS_PER_STEP)


def _compute_areas(edges: Edges, rows: int, cell: pa.Table) -> np.ndarray:
    height_sum = edges.start.imag + edges.end.imag - 2 * cell["south"][0].as_py()
    return np.bincount(edges.row, (edges.start - edges.end).real * height_sum, rows) / (
        2 * GRID_UNITS_PER_METRE**2
    )


def _polygonize(edges: Column) -> Column:
    def polygonize_batch(packed_edges: pa.Array) -> pa.Array:
        row, start, end = dissolve_cell_borders(_unpack_edges(packed_edges))
        return build_polygons(
            Edges(row, start / GRID_UNITS_PER_METRE, end / GRID_UNITS_PER_METRE),
            len(packed_edges),
        )

    return make_arrow_udf(polygonize_batch, POLYGONS)(edges)
