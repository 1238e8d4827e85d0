from halfmile.operators import reach
from halfmile.plans import site_reach
from tests.support.compare import assert_rows, rows_of
from tests.support.plans import plan_of


def test_radius_search_limits_sorts_per_level_and_scales_partition_count(
    spark, awkward, monkeypatch
):
    expected = rows_of(site_reach.site_threshold_radius(spark, awkward.folder))
    original_narrowed = reach._narrowed
    level_stats = []

    def narrowed_spy(*args):
        boundary_df = original_narrowed(*args)
        level_stats.append(
            (plan_of(boundary_df).count("Sort ["), boundary_df.rdd.getNumPartitions())
        )
        return boundary_df

    monkeypatch.setattr(reach, "_narrowed", narrowed_spy)
    monkeypatch.setattr(reach, "_RIM_ROWS_PER_TASK", 50, raising=False)
    assert_rows(site_reach.site_threshold_radius(spark, awkward.folder), expected)
    sort_counts, partition_counts = zip(*level_stats)
    assert (
        max(sort_counts) == 2
        and max(partition_counts) > spark.sparkContext.defaultParallelism
    )
