"""Helpers for inspecting Spark physical plans and scan metrics."""

from pyspark.sql import DataFrame


def plan_of(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def bytes_read(spark) -> int:
    """Return the total bytes this JVM has read from Hadoop file systems so far."""
    statistics = getattr(
        spark.sparkContext._jvm, "org.apache.hadoop.fs.FileSystem"
    ).getAllStatistics()
    return sum(fs_stats.getBytesRead() for fs_stats in statistics)


def sum_scan_metric(df: DataFrame, metric: str) -> int:
    """Execute a query and sum a metric across its scan nodes. The query must have no joins or shuffles."""
    plan = df._jdf.queryExecution().executedPlan()
    plan.execute().count()
    scans = plan.collectLeaves()
    return sum(
        scans.apply(i).metrics().apply(metric).value() for i in range(scans.size())
    )
