"""Nearest-site search and buffer coverage in the UTM plane.

Both are computed on square tiles. In each tile, sites dominated throughout the tile by the
best-ranked site (the `leader`) are pruned. A tile with too many remaining candidates (`rivals`)
is subdivided and pruned again. Every leaf tile thus has a short candidate list that gives an exact
result at any site density, without joining each site to all its neighbours.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfmile.functions import buffers
from halfmile.functions.tiles import catchment_part, covered_parts, crossing_sides
from halfmile.operators.skew import join_aggregate, salted_join
from halfmile.runtime import materialize_and_measure, repartition_if_small

MAX_RIVALS = 64
# Rings returned by this module never cross the lines of a grid of this size.
TILE_M = 512.0

_TILE = ["tile_x", "tile_y"]
_SPLIT = 8
# The limit of coordinate precision; tiles this small keep only their leader.
_SMALLEST_TILE_M = 1e-6


@dataclass(frozen=True)
class _PruningRules:
    """SQL expressions for pruning a site at offset (`x`, `y`) from the centre of a tile of half-width `half`.

    Among the sites that satisfy `enters`, the one with the lowest `rank` is the tile's `leader`.
    The others are kept only if they satisfy `challenges_leader`.
    """

    enters: str
    rank: str
    challenges_leader: str


_NEAREST_SITE_RULES = _PruningRules(
    enters="true",
    rank="x * x + y * y",
    # The site is at least as near as the leader to one of the tile's corners.
    challenges_leader="""(x - leader.x) * (x + leader.x) + (y - leader.y) * (y + leader.y)
        <= 2 * half * (abs(x - leader.x) + abs(y - leader.y))""",
)


def nearest_sites(
    points: DataFrame, sites: DataFrame, max_rivals: int = MAX_RIVALS
) -> DataFrame:
    """Replace each point's `centre` with the `site_id` of the nearest site and its `distance_m`.

    The search distance is unbounded. Ties go to the lowest id; both columns are null if there are no sites.
    """
    (points, point_bounds), (sites, site_bounds) = _with_bounds(points), _with_bounds(
        _deduplicate_positions(sites)
    )
    other_cols = [name for name in points.columns if name != "centre"]
    if None in (*point_bounds, *site_bounds):
        return points.selectExpr(
            *other_cols, "bigint(NULL) AS site_id", "double(NULL) AS distance_m"
        )
    west, south, east, north = (
        fn(bounds)
        for fn, *bounds in zip((min, min, max, max), point_bounds, site_bounds)
    )
    root_width = 2.0 ** math.ceil(math.log2(max(east - west, north - south) + 1))
    relative_centre = F.expr(
        f"struct(centre.x - {west}d AS x, centre.y - {south}d AS y)"
    )
    points, sites = points.withColumn("centre", relative_centre), sites.withColumn(
        "centre", relative_centre
    )

    def get_occupied_tiles(width: float) -> DataFrame:
        return points.selectExpr(*_tile_of("centre", f"{width}d")).distinct()

    root = sites.selectExpr("*", "0L AS tile_x", "0L AS tile_y")
    tiles, widths = _refine_tiles(
        root, root_width, _NEAREST_SITE_RULES, max_rivals, get_occupied_tiles
    )
    tiled_points = points.selectExpr(
        "*", f"explode(array({', '.join(f'{width}d' for width in widths)})) AS width"
    )
    tiled_points = tiled_points.selectExpr("*", *_tile_of("centre", "width"))
    x, y = (
        f"(centre.{axis} - (tile_{axis} + 0.5d) * width - rival.{axis})"
        for axis in "xy"
    )
    nearest = f"array_min(transform(rivals, rival -> struct(sqrt({x} * {x} + {y} * {y}) AS distance_m, rival.site_id)))"
    matches = salted_join(tiled_points, tiles, [*_TILE, "width"], rows_per_task=100_000)
    return matches.selectExpr(*other_cols, f"{nearest} AS best").select(
        *other_cols, "best.site_id", "best.distance_m"
    )


def exclusive_catchments(
    sites: DataFrame, radius_m: float, max_rivals: int = MAX_RIVALS
) -> DataFrame:
    """Return convex rings (`site_id`, `ring`) that tile each site's buffer clipped to its Voronoi cell.

    If several sites share a position, the whole catchment is assigned to the lowest id.
    """
    rules = replace(_NEAREST_SITE_RULES, enters=_within_radius_sql(radius_m))
    site_tiles = _buffer_tiles(sites, radius_m, rules, max_rivals).selectExpr(
        "*", "explode(rivals) AS site"
    )
    corners_sql = catchment_part("site", "rivals", radius_m)
    return _to_absolute_rings(
        site_tiles.selectExpr(
            "site.site_id", *_TILE, "width", f"{corners_sql} AS corners"
        )
    )


def covered_ground(
    sites: DataFrame, radius_m: float, max_rivals: int = MAX_RIVALS
) -> DataFrame:
    """Return non-overlapping convex rings (`ring`) that tile the union of all site buffers."""
    distance_sql = buffers.side_distance("x", "y")
    rules = _PruningRules(
        enters=f"{_within_radius_sql(radius_m)} AND {distance_sql} <= {buffers.apothem(radius_m)}d + sqrt(2) * half",
        rank=distance_sql,
        # A site adds coverage only if its buffer extends past an edge of the leader's buffer that crosses the tile.
        challenges_leader=f"""exists({crossing_sides("leader", radius_m)},
            n -> n.x * (x - leader.x) + n.y * (y - leader.y) > 0)""",
    )
    tiles = _buffer_tiles(sites, radius_m, rules, max_rivals)
    return _to_absolute_rings(
        tiles.selectExpr(
            *_TILE, "width", f"explode({covered_parts('rivals', radius_m)}) AS corners"
        )
    )


def _deduplicate_positions(sites: DataFrame) -> DataFrame:
    return sites.groupBy("centre").agg(F.min("site_id").alias("site_id"))


def _with_bounds(points: DataFrame) -> tuple[DataFrame, list[float | None]]:
    x, y = F.col("centre.x"), F.col("centre.y")
    points, bounds = materialize_and_measure(
        points, west=F.min(x), south=F.min(y), east=F.max(x), north=F.max(y)
    )
    return points, [bounds[edge] for edge in ("west", "south", "east", "north")]


def _tile_of(point_col: str, width_sql: str) -> list[str]:
    return [f"floor({point_col}.{axis} / {width_sql}) AS tile_{axis}" for axis in "xy"]


def _buffer_tiles(
    sites: DataFrame, radius_m: float, rules: _PruningRules, max_rivals: int
) -> DataFrame:
    root_width = TILE_M * _SPLIT
    candidates = _deduplicate_positions(sites)
    for axis in "xy":
        first, last = (
            f"floor((centre.{axis} {sign} {radius_m}d) / {root_width}d)"
            for sign in "-+"
        )
        candidates = candidates.selectExpr(
            "*", f"explode(sequence({first}, {last})) AS tile_{axis}"
        )
    tiles, _ = _refine_tiles(candidates, root_width, rules, max_rivals)
    return repartition_if_small(tiles, *_TILE).selectExpr("*", "width / 2 AS half")


def _refine_tiles(
    candidates: DataFrame,
    width: float,
    rules: _PruningRules,
    max_rivals: int,
    get_tile_filter: Callable[[float], DataFrame] | None = None,
) -> tuple[DataFrame, list[float]]:
    """Subdivide tiles until each has at most `max_rivals` candidates.

    Return the tiles, with their `rivals` as offsets from the tile centre, and the tile widths used.
    """
    leaf_dfs, widths = [], []
    while True:
        width /= _SPLIT
        remaining = _split_and_prune(
            candidates,
            width,
            rules,
            get_tile_filter(width) if get_tile_filter else None,
        )
        with_counts = join_aggregate(
            remaining, remaining.groupBy(*_TILE).count(), *_TILE
        )
        with_counts, metrics = materialize_and_measure(with_counts, most=F.max("count"))
        leaf_dfs.append(
            with_counts.filter(F.col("count") <= max_rivals).withColumn(
                "width", F.lit(width)
            )
        )
        widths.append(width)
        if (metrics["most"] or 0) <= max_rivals:
            break
        candidates = with_counts.filter(F.col("count") > max_rivals).select(
            "site_id", "centre", *_TILE
        )
    tiles = reduce(DataFrame.unionByName, leaf_dfs).groupBy(*_TILE, "width")
    sorted_candidates = F.expr(
        "sort_array(collect_list(struct(x * x + y * y, site_id, x, y))) AS rivals"
    )
    return tiles.agg(sorted_candidates), widths


def _split_and_prune(
    candidates: DataFrame,
    width: float,
    rules: _PruningRules,
    tile_filter: DataFrame | None,
) -> DataFrame:
    """Split the candidates' tiles into child tiles of `width`, pruning the sites dominated by each child's leader."""
    parent_keys = ["parent_x", "parent_y"]
    candidates = candidates.withColumnsRenamed(dict(zip(_TILE, parent_keys)))
    offsets = [
        f"centre.{axis} - (tile_{axis} + 0.5d) * {width}d AS {axis}" for axis in "xy"
    ]
    offsets.append(f"{width / 2}d AS half")
    children = candidates
    for axis in "xy":
        first = f"parent_{axis} * {_SPLIT}"
        children = children.selectExpr(
            "*", f"explode(sequence({first}, {first} + {_SPLIT - 1})) AS tile_{axis}"
        )
    leaders = (
        children.selectExpr("*", *offsets)
        .filter(rules.enters)
        .groupBy(*parent_keys, *_TILE)
        .agg(F.expr(f"min(struct({rules.rank} AS rank, site_id, x, y)) AS leader"))
    )
    if tile_filter is not None:
        leaders = leaders.join(tile_filter, _TILE, "left_semi")
    # Collect the leaders into one row per parent tile, so each site is shuffled once rather than once per child tile.
    leaders = leaders.groupBy(*parent_keys).agg(
        F.collect_list(F.struct(*_TILE, "leader")).alias("leaders")
    )
    not_dominated = rules.challenges_leader if width > _SMALLEST_TILE_M else "false"
    return (
        salted_join(candidates, leaders, parent_keys, rows_per_task=100_000)
        .selectExpr("site_id", "centre", "inline(leaders)")
        .selectExpr("*", *offsets)
        .filter(f"({rules.enters}) AND (site_id = leader.site_id OR {not_dominated})")
        .select(*_TILE, "site_id", "centre", "x", "y")
    )


def _within_radius_sql(radius_m: float) -> str:
    dx, dy = (f"greatest(abs({axis}) - half, 0)" for axis in "xy")
    return f"{dx} * {dx} + {dy} * {dy} <= {radius_m**2}d"


def _to_absolute_rings(pieces: DataFrame) -> DataFrame:
    position = ", ".join(
        f"corner.{axis} + (tile_{axis} + 0.5d) * width AS {axis}" for axis in "xy"
    )
    ring_sql = f"transform(concat(corners, slice(corners, 1, 1)), corner -> struct({position}))"
    rings = pieces.selectExpr(
        "*", f"explode(IF(size(corners) > 2, array({ring_sql}), array())) AS ring"
    )
    return rings.drop(*_TILE, "width", "corners")
