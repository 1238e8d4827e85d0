"""Validate, reproject, measure, index and clip the map layers, and compute spatial relationships between zones."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from halfmile.functions import shapes
from halfmile.functions.buffers import HALF_MILE_M, SIDES
from halfmile.functions.geocodes import tract_geoid, trim_geoid
from halfmile.functions.geodesy import DEFAULT_UTM_ZONE, ellipsoid_area, utm_srid
from halfmile.functions.outlines import polygonize
from halfmile.operators import layers, overlay, planar
from halfmile.operators.apportion import attach_count_rows
from halfmile.operators.merging import union_all
from halfmile.operators.spatial_join import (
    CELL_DEGREES,
    explode_to_cells,
    cell_size_for,
)
from halfmile.plans.inputs import (
    POPULATION_2010,
    SURVEYS,
    Inputs,
    Survey,
    group_layer_name,
)
from halfmile.plans.site_totals import BLOCKS, buffer_table, block_group_layer
from halfmile.runtime import (
    run_concurrently,
    materialize,
    small_batches,
    repartition_if_small,
)
from halfmile.sources.layouts import BLOCK_DIGITS, GROUP_DIGITS
from halfmile.sources.store import TableStore

# Points supplied in UTM metres are reprojected if they lie within these bounds.
_PLAUSIBLE_METRES = (
    "site_geom.x BETWEEN -1000000 AND 2000000 AND site_geom.y BETWEEN 0 AND 9000000"
)
# Narrow cells limit candidate edge pairs; tall cells limit edge replication to the grid rows below.
_OVERLAY_CELL_M = (128, 4096)


def layer_validation(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    strict: bool = False,
) -> DataFrame:
    """Write the zones and sites that spatial jobs cannot use, each with its first validation error.

    With `strict`, an incorrect geometry type or coordinate system raises `LayerError` after the write.
    """
    invalid_features = TableStore(spark, out_dir).replace(
        "unusable_features", Inputs(spark, data_dir).unusable()
    )
    if strict:
        layers.validate_layer(invalid_features)
    return invalid_features


def blocks_to_utm(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    utm_zone: int = DEFAULT_UTM_ZONE,
) -> DataFrame:
    """Write the block layer in UTM metres and return its vertices. `layer_to_lonlat` is the inverse projection."""
    blocks = (
        Inputs(spark, data_dir)
        .table("census_blocks")
        .filter(shapes.zone_problem("blk_geom", utm_zone).isNull())
    )
    utm_blocks = TableStore(spark, out_dir).replace(
        "blocks_utm", layers.layer_to_utm(blocks, "blk_geom", utm_zone)
    )
    return (
        utm_blocks.selectExpr(
            "geoid10", "posexplode(blk_geom.polygons) AS (p, polygon)"
        )
        .selectExpr("geoid10", "p", "posexplode(polygon) AS (r, ring)")
        .selectExpr("geoid10", "p", "r", "posexplode(ring) AS (v, vertex)")
        .selectExpr("geoid10", "p + 1", "r + 1", "v + 1", "vertex.x", "vertex.y")
        .toDF("geoid10", "polygon_no", "ring_no", "vertex_no", "easting", "northing")
    )


def reproject_sites(
    spark: SparkSession, data_dir: str, *, utm_zone: int = DEFAULT_UTM_ZONE
) -> DataFrame:
    """Return site coordinates in both degrees and UTM metres, including points supplied in metres."""
    is_utm_point = f"site_geom.kind = '{shapes.SITE_KIND}' AND site_geom.srid = {utm_srid(utm_zone)}"
    sites = (
        Inputs(spark, data_dir)
        .table("site_points")
        .filter(
            shapes.site_problem("site_geom", utm_zone).isNull()
            | F.expr(f"{is_utm_point} AND {_PLAUSIBLE_METRES}")
        )
        .selectExpr(
            "site_id",
            "site_geom.srid AS source_srid",
            "site_geom AS degrees",
            "site_geom AS metres",
        )
    )
    reprojected = layers.layer_to_utm(
        layers.layer_to_lonlat(sites, "degrees", utm_zone), "metres", utm_zone
    )
    coordinates = (
        "degrees.x AS lon",
        "degrees.y AS lat",
        "metres.x AS easting",
        "metres.y AS northing",
    )
    return reprojected.selectExpr(
        "site_id", "source_srid", *coordinates, "metres.z", "metres.m"
    )


def site_buffers(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    radius_m: float = HALF_MILE_M,
    utm_zone: int = DEFAULT_UTM_ZONE,
) -> DataFrame:
    """Write each site's buffer as a closed polygon, and return its 32 vertices in metres and in degrees."""
    buffers = buffer_table(Inputs(spark, data_dir, utm_zone), radius_m)
    stored_buffers = TableStore(spark, out_dir).replace("site_buffers", buffers)
    vertices = (
        stored_buffers.withColumn(
            "metres", F.expr(f"slice(buff_geom.polygons[0][0], 1, {SIDES})")
        )
        .selectExpr("*", "posexplode(metres) AS (index, vertex)")
        .selectExpr("*", "index + 1 AS vertex_no", "outline[index] AS degrees")
    )
    coordinates = (
        "vertex.x AS easting",
        "vertex.y AS northing",
        "degrees.x AS lon",
        "degrees.y AS lat",
    )
    return vertices.selectExpr(
        "site_id", "vertex_no", "name", "latitude", "longitude", *coordinates
    )


def _read_all_zones(inputs: Inputs) -> DataFrame:
    blocks = inputs.table("census_blocks").select(
        F.lit("blocks"), "geoid10", "blk_geom"
    )
    groups = inputs.table("block_groups").select(group_layer_name(), "geoid", "bg_geom")
    return blocks.union(groups).toDF("layer", "geoid", "shape")


def zone_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ellipsoidal area of every block and block group in square metres; null for invalid geometries."""
    polygons = F.when(shapes.zone_problem("shape").isNull(), F.col("shape.polygons"))
    return _read_all_zones(Inputs(spark, data_dir)).select(
        "layer", "geoid", ellipsoid_area(polygons).alias("sqmeters")
    )


def short_zone_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive join keys for GEOIDs without a leading zero, and report key collisions across states."""
    block_key, group_key = (
        trim_geoid("geoid", digits - 1) for digits in (BLOCK_DIGITS, GROUP_DIGITS)
    )
    zone_keys = _read_all_zones(Inputs(spark, data_dir)).select(
        "layer",
        "geoid",
        F.when(F.col("layer") == "blocks", block_key)
        .otherwise(group_key)
        .alias("short_key"),
        F.col("geoid").startswith("0").alias("lossless"),
    )
    # GEOIDs are unique and only one digit is dropped, so at most ten zones share a key.
    return zone_keys.withColumn(
        "zones_with_key", F.count("*").over(Window.partitionBy("layer", "short_key"))
    )


def groups_with_survey_counts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write each population or worker table joined to the block groups of its vintage, and return the counts."""
    inputs = Inputs(spark, data_dir)
    store = TableStore(spark, out_dir)

    def write_survey_layer(survey: Survey) -> DataFrame:
        name = survey.family.table
        joined = attach_count_rows(
            inputs.table("block_groups"), inputs.survey(survey), ["geoid", "vintage"]
        )
        layer = store.replace(f"groups_{name}", joined)
        return (
            layer.drop("bg_geom")
            .withColumnRenamed(survey.count, "total")
            .withColumn("survey", F.lit(name))
        )

    counts = union_all(
        run_concurrently(
            spark, (partial(write_survey_layer, survey) for survey in SURVEYS)
        )
    )
    return counts.select(
        "survey", "geoid", "vintage", "total", "moe", "imputed", "not_imputed"
    )


def block_cell_index(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    cell_degrees: float = CELL_DEGREES,
) -> DataFrame:
    """Write a spatial index with each block's bounding box and every grid cell that the box intersects."""
    boxes = (
        Inputs(spark, data_dir)
        .blocks()
        .select("geoid10", shapes.polygons_box().alias("box"))
    )
    index = explode_to_cells(boxes, "box", cell_degrees).selectExpr(
        "geoid10", "int(cell_x)", "int(cell_y)", "box.*"
    )
    return TableStore(spark, out_dir).replace("block_cell_index", index)


def site_block_pairs(
    spark: SparkSession,
    data_dir: str,
    *,
    radius_m: float = HALF_MILE_M,
    index_dir: str | None = None,
) -> DataFrame:
    """Join each site to the blocks that its buffer intersects, and flag the blocks it fully contains."""
    inputs = Inputs(spark, data_dir, index_dir=index_dir)
    buffers = inputs.buffers("site_id", "name", radius_m=radius_m)
    pairs = overlay.spatial_join(
        inputs.blocks(near=buffers), buffers, cell_size_for(radius_m)
    )
    return pairs.selectExpr("site_id", "geoid10", "name", "inside AS block_inside")


def block_pieces(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    radius_m: float = HALF_MILE_M,
    index_dir: str | None = None,
) -> DataFrame:
    """Clip blocks to site buffers and write each piece's share of its block's area, for apportioning counts."""
    inputs = Inputs(spark, data_dir, index_dir=index_dir)
    pieces = BLOCKS.pieces(
        inputs,
        materialize(inputs.buffers("site_id", "name", radius_m=radius_m)),
        radius_m,
    )
    with small_batches(spark):
        return TableStore(spark, out_dir).replace("blocks_clipped", pieces)


def group_pieces(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    radius_m: float = HALF_MILE_M,
    index_dir: str | None = None,
) -> DataFrame:
    """Clip the block groups of every vintage to site buffers and write each piece's share of its group's area."""
    inputs = Inputs(spark, data_dir, index_dir=index_dir)
    pieces = block_group_layer().pieces(
        inputs,
        materialize(inputs.buffers("site_id", "name", radius_m=radius_m)),
        radius_m,
    )
    with small_batches(spark):
        return TableStore(spark, out_dir).replace("groups_clipped", pieces)


def block_piece_shapes(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    radius_m: float = HALF_MILE_M,
    index_dir: str | None = None,
) -> DataFrame:
    """Write the clipped block geometries as valid polygons, one row per intersecting block and buffer."""
    inputs = Inputs(spark, data_dir, index_dir=index_dir)
    buffers = materialize(inputs.buffers("site_id", radius_m=radius_m))
    pieces = overlay.clip_overlay(
        inputs.blocks(near=buffers), buffers, cell_size_for(radius_m)
    )
    with small_batches(spark):
        return TableStore(spark, out_dir).replace(
            "block_piece_shapes", _described(pieces, "site_id", "geoid10")
        )


def group_piece_shapes(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    radius_m: float = HALF_MILE_M,
    index_dir: str | None = None,
) -> DataFrame:
    """Write each vintage's clipped block-group geometries as valid polygons, for mapping population estimates."""
    inputs = Inputs(spark, data_dir, index_dir=index_dir)
    buffers = materialize(inputs.buffers("site_id", "name", radius_m=radius_m))
    pieces = overlay.clip_overlay(
        inputs.groups(near=buffers), buffers, cell_size_for(radius_m)
    )
    layer = _described(pieces, "site_id", "geoid", "vintage", "name")
    with small_batches(spark):
        return TableStore(spark, out_dir).replace(
            "group_piece_shapes", layer, partition_by=["vintage"]
        )


def _described(pieces: DataFrame, *keys: str) -> DataFrame:
    """Return `polygons` with polygon and hole counts and bounds. Boundary-only contact gives no polygons and null bounds."""
    return pieces.withColumn(
        "box", F.when(F.size("polygons") > 0, shapes.polygons_box())
    ).selectExpr(
        *keys,
        "size(polygons) AS polygon_count",
        "size(flatten(polygons)) - size(polygons) AS hole_count",
        "box.*",
        "polygons",
    )


def vintage_overlay(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    min_share: float = 0.001,
) -> DataFrame:
    """Overlay the 2010 and 2013 block groups and apportion the 2010 population to the 2013 boundaries by area.

    All area shares are written, for apportioning other counts; those below `min_share` are not returned.
    """
    inputs = Inputs(spark, data_dir)

    def build_trapezoids(vintage: int, *columns: str) -> DataFrame:
        groups = planar.projected(repartition_if_small(inputs.groups(vintage), "geoid"))
        groups = groups.selectExpr(f"geoid AS geoid_{vintage}", "polygons", *columns)
        return planar.zone_trapezoids(groups, *_OVERLAY_CELL_M)

    pair_keys = ["geoid_2010", "geoid_2013"]
    overlaps = planar.intersection_areas(
        build_trapezoids(2010, "zone_sqmeters"),
        build_trapezoids(2013),
        [*pair_keys, "zone_sqmeters"],
    )
    shares = overlaps.selectExpr(
        *pair_keys, "least(sqmeters / zone_sqmeters, 1) AS share"
    )
    shares = TableStore(spark, out_dir).replace("vintage_shares", shares)
    population_by_group = inputs.survey(POPULATION_2010).groupBy(
        F.col("geoid").alias("geoid_2010")
    )
    return (
        shares.filter(F.col("share") >= min_share)
        .join(
            population_by_group.agg(F.sum("total_pop").alias("people")),
            "geoid_2010",
            "left",
        )
        .selectExpr(*pair_keys, "share", "share * people AS population")
    )


def neighbouring_blocks(blocks: DataFrame) -> DataFrame:
    """Return the pairs of blocks that share an edge, with their shared border length in UTM metres."""
    # Blocks do not overlap, so an edge belongs to at most two blocks and no self-join is needed.
    shared_edges = (
        layers.zone_edges(blocks)
        .groupBy("start", "end")
        .agg(F.min("geoid10").alias("geoid_a"), F.max("geoid10").alias("geoid_b"))
        .filter("geoid_a < geoid_b")
    )
    return (
        layers.measure_edges(shared_edges)
        .groupBy("geoid_a", "geoid_b")
        .agg(F.sum("length_m").alias("border_m"))
    )


def block_adjacency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the block adjacency graph with shared border lengths, excluding pairs that touch only at a corner."""
    return neighbouring_blocks(
        repartition_if_small(Inputs(spark, data_dir).blocks(), "geoid10")
    )


def dissolve_tracts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Dissolve blocks into tracts and write the layer with each tract's planar area and perimeter.

    Interior edges cancel out in a signed sum per edge, so only a tract's boundary edges are collected.
    """
    blocks = (
        Inputs(spark, data_dir)
        .blocks()
        .select(tract_geoid("geoid10").alias("trct"), "polygons")
    )
    boundary_edges = (
        layers.zone_edges(repartition_if_small(blocks, "trct"))
        .groupBy("trct", "start", "end")
        .agg(F.sum("side").alias("side"))
        .filter("side != 0")
        .selectExpr(
            "trct",
            "IF(side > 0, start, end) AS start",
            "IF(side > 0, end, start) AS end",
        )
    )
    tracts = (
        layers.measure_edges(boundary_edges)
        .groupBy("trct")
        .agg(
            F.expr("sum((from_m.x - to_m.x) * (from_m.y + to_m.y)) / 2 AS sqmeters"),
            F.sum("length_m").alias("outline_m"),
            F.expr("sort_array(collect_list(struct(start, end))) AS edges"),
        )
    )
    block_counts = blocks.groupBy("trct").agg(F.count("*").alias("block_count"))
    layer = block_counts.join(
        tracts.withColumn("polygons", polygonize("edges")).drop("edges"), "trct"
    )
    return TableStore(spark, out_dir).replace("tracts", layer)
