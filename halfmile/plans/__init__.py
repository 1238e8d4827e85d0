"""Batch jobs.

Every job is a function `job(spark, data_dir, ...)` that returns its result as a DataFrame. Jobs
that write tables or files also take `out_dir`, which defaults to a new directory under
`spark.checkpoint.dir`.
"""
