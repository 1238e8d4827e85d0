"""Spatial index of a zone layer, for reading the zones near a few sites without a full scan.

Validation, bounding boxes and areas are computed once. The layer is partitioned by square degree, sorted
along a Hilbert curve and written in small Parquet row groups. Each row group therefore covers a compact area,
and the statistics of its four top-level bounding box columns give that area's bounds. The result is a packed
Hilbert R-tree (Kamel and Faloutsos, 1993) that any Parquet reader can query through predicate pushdown.

Each zone stores a hash of its source row, so refreshes are incremental: only zones whose hashes changed are
validated and measured, and only their tiles are rewritten. Other tiles are reused from the previous version.
"""

import json
from collections import Counter
from dataclasses import dataclass
from functools import partial
from itertools import groupby, takewhile

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from halfmile.functions import shapes
from halfmile.functions.curves import hilbert_key
from halfmile.functions.geodesy import ellipsoid_area
from halfmile.operators.skew import lookup_join, sparse_lookup_join
from halfmile.operators.spatial_join import anchor_of, anchored_within, anchors_near
from halfmile.runtime import (
    run_concurrently,
    materialize,
    release_materialized,
    small_batches,
)
from halfmile.sources.checksums import Identity, row_hash
from halfmile.sources.store import TableStore, partition_folder
from halfmile.sources.tables import (
    LAYERS,
    ChangedSourceError,
    read_table,
    table_fingerprint,
)

ZONES_PER_ROW_GROUP = 512

# A zone is assigned to the tile of its south-west corner. The few zones wider than a tile share a separate tile.
_TILE_DEGREES = (1, 360)
# Probes are grouped at the smallest of these cell sizes that yields few enough windows for a single filter.
_WINDOW_DEGREES = (32, 8, 2, 1 / 2, 1 / 8, 1 / 32)
_MAX_WINDOWS = 256
_PARTITION_COLUMNS = ["layer", "tile"]
# Reads need one scan per version that holds tiles. Past this limit, the versions with the fewest tiles are compacted.
_MAX_SHARED_VERSIONS = 3


@dataclass(frozen=True)
class ZoneIndex:
    """Spatial index of the zone `table` in `data_dir`, persisted in `store`.

    One index serves all UTM zones. Geometries too far from `utm_zone` are filtered out at read time.
    """

    store: TableStore
    data_dir: str
    table: str
    utm_zone: int | None

    def stamp(self) -> str | None:
        """Return a version stamp that changes when the index is rebuilt, or None if there is no index."""
        return self.store.stamp(self._name)

    def source_files(self) -> str:
        return table_fingerprint(self.store.spark, self.data_dir, self.table)

    def exists(self) -> bool:
        return self.stamp() is not None

    def is_current(self) -> bool:
        """Return whether the index matches the current source rows. It remains valid if the source is deleted."""
        stamp = self.stamp()
        if stamp is None:
            return False
        fingerprint = self.source_files()
        return not fingerprint or Identity(*json.loads(stamp)).still_describes(
            fingerprint, self._source
        )

    def checked(self) -> "ZoneIndex":
        if not self.exists():
            raise FileNotFoundError(
                f"No index of {self.table} in {self.store.root.uri}; run build_zone_index"
            )
        if not self.is_current():
            raise ChangedSourceError(
                f"The index of {self.table} in {self.store.root.uri} is of other rows; run build_zone_index again"
            )
        return self

    def refreshed(self, zones_per_row_group: int = ZONES_PER_ROW_GROUP) -> "ZoneIndex":
        """Build the index, or rewrite tiles with changed zones. An interrupted run leaves the previous index intact."""
        if not self.is_current():
            compute_identity = partial(Identity.of, self.source_files(), self._source)
            build_tiles = (
                self._revised_tiles
                if self.store.partitions(self._name)
                else self._all_tiles
            )
            with small_batches(self.store.spark):
                identity, (zones, reused) = run_concurrently(
                    self.store.spark, [compute_identity, build_tiles]
                )
            sort_cols = [*_PARTITION_COLUMNS, "curve", "geoid"]
            sorted_df = zones.repartitionByRange(*sort_cols).sortWithinPartitions(
                *sort_cols
            )
            options = {"parquet.block.row.count.limit": zones_per_row_group}
            self.store.replace_partitions(
                self._name,
                sorted_df,
                _PARTITION_COLUMNS,
                reused,
                json.dumps(identity),
                **options,
            )
            release_materialized(zones)
        self.store.ensure(self._summary_name, self.stamp(), self._summary)
        return self

    def entries(self) -> DataFrame:
        """Return a snapshot of each zone's `layer`, `geoid`, `problem`, `zone_sqmeters` and `source_hash`."""
        return self.store.read(self._name).select(
            "layer", "geoid", "problem", "zone_sqmeters", "source_hash"
        )

    def layers(self) -> DataFrame:
        """Return the valid (`zones`) and invalid (`unusable`) counts per `layer`, with the valid zones' bounds."""
        return self.store.read(self._summary_name, self.stamp())

    def unusable(self) -> DataFrame:
        """Return the `layer`, `feature_id` and `problem` of each rejected zone."""
        in_range = anchored_within("tile", *shapes.longitude_range(self.utm_zone))
        candidates = self.store.read(self._name).filter(F.isnull("tile") | ~in_range)
        return candidates.select(
            "layer", F.col("geoid").alias("feature_id"), self._problem()
        ).dropna(subset="problem")

    def zones(self, probes: DataFrame | None = None) -> DataFrame:
        """Return the valid zones: `layer`, `geoid`, `vintage`, `polygons`, `zone_box` and `zone_sqmeters`.

        If a materialized `probes` table is given, the result includes every zone whose bounding box
        intersects a `probe_box`, and most other data is pruned from the scan.
        """
        zones = (
            self.store.read(self._name).filter("tile IS NOT NULL")
            if probes is None
            else self._near(probes)
        )
        zones = zones.filter(~self._too_far())
        bbox = F.struct(*shapes.BOUNDS).alias("zone_box")
        return zones.select(
            "layer", "geoid", "vintage", "polygons", bbox, "zone_sqmeters"
        )

    @property
    def _name(self) -> str:
        return f"{self.table}_index"

    @property
    def _summary_name(self) -> str:
        return f"{self._name}_layers_{self.utm_zone or 'all'}"

    def _near(self, probes: DataFrame) -> DataFrame:
        """Prune the file listing to the probes' tiles and read only row groups that intersect their windows."""
        tasks = [
            anchors_near(probes, _TILE_DEGREES).collect,
            partial(_compute_covering_windows, probes),
        ]
        tiles, windows = run_concurrently(self.store.spark, tasks)
        tile_folders = {partition_folder(tile=tile.anchor) for tile in tiles}
        zones = self.store.read_partitions(
            self._name, lambda folder: folder.rpartition("/")[2] in tile_folders
        )
        intersects_sql = "xmin <= {xmax}d AND xmax >= {xmin}d AND ymin <= {ymax}d AND ymax >= {ymin}d"
        condition = " OR ".join(
            intersects_sql.format(**window.asDict()) for window in windows
        )
        return zones.filter(condition or "false")

    def _all_tiles(self) -> tuple[DataFrame, set[str]]:
        return materialize(self._described(self._hashed_source())), set()

    def _revised_tiles(self) -> tuple[DataFrame, set[str]]:
        """Return the zones of the tiles to rewrite and the partition folders to reuse.

        Changes are detected by comparing row hashes, so no geometry outside those tiles is shuffled or measured.
        """
        source = self._hashed_source()
        stored = self.store.read(self._name)
        key = ["source_hash"]
        deltas = source.selectExpr(*key, "1 AS surplus").union(
            stored.selectExpr(*key, "-1")
        )
        changed = materialize(
            deltas.groupBy(key)
            .agg(F.sum("surplus").alias("rows"))
            .filter("rows != 0")
            .select(key)
        )
        added = materialize(
            self._described(sparse_lookup_join(source, changed, key, "left_semi"))
        )
        removed = sparse_lookup_join(
            stored.select(*key, *_PARTITION_COLUMNS), changed, key, "left_semi"
        )
        # Safe to collect: a layer has at most one tile per square degree, regardless of how many zones change.
        affected = (
            added.select(_PARTITION_COLUMNS)
            .union(removed.select(_PARTITION_COLUMNS))
            .distinct()
            .collect()
        )
        reused = self._shareable(
            {partition_folder(**tile.asDict()) for tile in affected}
        )
        existing_zones = self.store.read_partitions(
            self._name, lambda folder: folder not in reused
        )
        zones = materialize(
            added.unionByName(lookup_join(existing_zones, changed, key, "left_anti"))
        )
        release_materialized(changed, added)
        return zones, reused

    def _shareable(self, affected: set[str]) -> set[str]:
        versions = {
            tile: version
            for tile, version in self.store.partitions(self._name).items()
            if tile not in affected
        }
        largest_versions = dict(
            Counter(versions.values()).most_common(_MAX_SHARED_VERSIONS)
        )
        return {
            tile for tile, version in versions.items() if version in largest_versions
        }

    def _too_far(self) -> Column:
        west, east = shapes.longitude_range(self.utm_zone)
        return (F.col("xmin") < west) | (F.col("xmax") > east)

    def _problem(self) -> Column:
        return (
            F.when(self._too_far(), "coordinate")
            .otherwise(F.col("problem"))
            .alias("problem")
        )

    def _source(self) -> DataFrame:
        return read_table(self.store.spark, self.data_dir, self.table)

    def _hashed_source(self) -> DataFrame:
        source = self._source()
        return source.withColumn("source_hash", row_hash(source))

    def _described(self, source: DataFrame) -> DataFrame:
        layer = LAYERS[self.table]
        is_valid = F.isnull("problem")
        # Coordinate errors take precedence over ring errors, so zones with an invalid ring also need a bounding box.
        in_range = F.expr("nvl(problem, 'ring') = 'ring'")
        return (
            source.withColumn(
                "problem", shapes.zone_problem(layer.geometry, utm_zone=None)
            )
            .withColumn("polygons", F.when(is_valid, F.col(layer.geometry)["polygons"]))
            .withColumn(
                "box",
                F.when(in_range, shapes.polygons_box(f"{layer.geometry}.polygons")),
            )
            .select(
                F.expr(layer.name).alias("layer"),
                F.col(layer.key).alias("geoid"),
                F.expr(
                    "vintage" if "vintage" in source.columns else "int(NULL) AS vintage"
                ),
                *("source_hash", "problem", "polygons", "box.*"),
                ellipsoid_area("polygons").alias("zone_sqmeters"),
                F.when(is_valid, anchor_of("box", _TILE_DEGREES)).alias("tile"),
                hilbert_key("box").alias("curve"),
            )
        )

    def _summary(self) -> DataFrame:
        bounds = (
            F.when(F.isnull(self._problem()), F.col(bound)).alias(bound)
            for bound in shapes.BOUNDS
        )
        by_layer = (
            self.store.read(self._name)
            .select("layer", self._problem(), *bounds)
            .groupBy("layer")
        )
        count_exprs = (
            F.count("xmin").alias("zones"),
            F.count("problem").alias("unusable"),
        )
        return by_layer.agg(*count_exprs, *_bounds_agg_exprs())


def _bounds_agg_exprs() -> list[Column]:
    return [F.expr(f"{bound[1:]}({bound}) AS {bound}") for bound in shapes.BOUNDS]


def _compute_covering_windows(probes: DataFrame) -> list[Row]:
    """Return at most `_MAX_WINDOWS` bounding boxes that cover every `probe_box`, for any number of probes."""
    exploded = probes.select(
        "probe_box.*",
        F.explode(F.lit([float(size) for size in _WINDOW_DEGREES])).alias("size"),
    )
    cells = exploded.groupBy(
        "size", F.expr("floor(xmin / size)"), F.expr("floor(ymin / size)")
    ).agg(*_bounds_agg_exprs())
    coarsest_first = cells.orderBy(F.desc("size")).take(
        len(_WINDOW_DEGREES) * _MAX_WINDOWS + 1
    )
    by_size = (
        list(windows)
        for _, windows in groupby(coarsest_first, key=lambda window: window.size)
    )
    return [[], *takewhile(lambda windows: len(windows) <= _MAX_WINDOWS, by_size)][-1]
