import pytest
from pyspark.sql import functions as F

from halfmile.operators import kd_join
from halfmile.operators.layers import buffer_sites
from halfmile.operators.overlay import spatial_join
from halfmile.plans.inputs import Inputs
from halfmile.runtime import materialize
from tests.conftest import also_on_sample_tables
from tests.support.compare import assert_rows, rows_of


def zones_and_buffers(inputs, radii):
    sites = inputs.sites().withColumn("radius", F.explode(F.lit(radii)))
    zones = inputs.blocks().selectExpr(
        "polygons", "nullif(pmod(hash(geoid10), 9), 0) AS people"
    )
    return zones, materialize(
        buffer_sites(sites, F.col("radius")).select("site_id", "radius", "outline")
    )


def aggregate_pairs(pairs):
    weighted_population = F.expr("sum(nvl(people, 0) * area_proportion)")
    return rows_of(
        pairs.groupBy("site_id", "radius").agg(F.count("*"), weighted_population)
    )


@also_on_sample_tables
def test_preaggregated_join_matches_pairwise_totals_with_fewer_rows(
    spark, world, monkeypatch
):
    zones, buffers = zones_and_buffers(
        Inputs(spark, world.folder), [100.0, 2_000.0, 8_000.0, 20_000.0]
    )
    expected = aggregate_pairs(spatial_join(zones, buffers, cell_size=None))
    monkeypatch.setattr(kd_join, "_PAIRS_PER_WHOLE_LANE", 3_000)
    subtotals = materialize(
        spatial_join(zones, buffers, cell_size=None, summing=["people"])
    )
    assert_rows(subtotals.groupBy("site_id", "radius").sum("zones", "people"), expected)
    assert subtotals.count() < sum(row[2] for row in expected) / 5


def test_preaggregation_handles_grid_join_and_empty_zones(spark, awkward):
    zones, buffers = zones_and_buffers(Inputs(spark, awkward.folder), [800.0])
    totals = (
        spatial_join(zones, buffers, summing=["people"])
        .groupBy("site_id", "radius")
        .sum("zones", "people")
    )
    assert_rows(totals, aggregate_pairs(spatial_join(zones, buffers)))
    assert spatial_join(
        zones.limit(0), buffers, cell_size=None, summing=["people"]
    ).isEmpty()
