import re

from pyspark.sql import functions as F

from halfmile.operators import flows
from tests.support.compare import assert_rows, rows_of
from tests.support.plans import plan_of


def test_endpoint_join_partitions_scale_with_flow_count(spark, configure, monkeypatch):
    flows_df = spark.range(3_000).selectExpr(
        "nullif(id % 701, 5) AS h_geocode", "id % 811 AS w_geocode", "id AS s000"
    )
    areas_df = spark.range(650).selectExpr("id AS geoid10", "id % 3 AS cty")
    expected = rows_of(
        flows.sum_between_areas(flows_df, areas_df, [], {"jobs": "s000"}, "left")
    )
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(flows, "_FLOWS_PER_TASK", 150, raising=False)
    matrix_df = flows.sum_between_areas(
        flows_df, areas_df, [], {"jobs": "s000"}, "left"
    )
    assert re.findall(
        r"hashpartitioning\([hw]_geocode[^)]*, (\d+)\)", plan_of(matrix_df)
    ) == ["20", "20"]
    assert_rows(matrix_df, expected)
    counts_df = (
        flows.join_endpoints(flows_df, areas_df, "left")
        .groupBy(F.spark_partition_id())
        .agg(F.count("s000"))
    )
    assert max(row_count for _, row_count in rows_of(counts_df)) < 300
