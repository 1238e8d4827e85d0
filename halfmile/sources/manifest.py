"""Parse URL manifests that list the files to load. Nothing is downloaded."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from halfmile.functions.file_names import strip_gz_suffix


def read_manifest(spark: SparkSession, path: str) -> DataFrame:
    """Read a headerless text file of URLs, one `line` per row."""
    return spark.read.text(path).toDF("line")


def extract_urls(manifest_df: DataFrame) -> DataFrame:
    """Explode each `line` into one row per whitespace-separated URL, with `token_no`, `url` and `file_name`."""
    tokens = F.regexp_extract_all("line", F.lit(r"[^ \t\r\n]+"), 0)
    passthrough_cols = [name for name in manifest_df.columns if name != "line"]
    return (
        manifest_df.select(
            *passthrough_cols, F.posexplode(tokens).alias("index", "token")
        )
        .select(
            *passthrough_cols,
            (F.col("index") + 1).alias("token_no"),
            F.regexp_replace("token", r"""(?s)^(["'])(.*)\1\z""", "$2").alias("url"),
        )
        .withColumn(
            "file_name", F.expr("substring_index(trim(TRAILING '/' FROM url), '/', -1)")
        )
    )


def get_requested_files(manifest_df: DataFrame) -> DataFrame:
    """Return the distinct file names in a manifest, with any `.gz` suffix removed."""
    urls_df = extract_urls(manifest_df).filter("file_name != ''")
    return urls_df.select(strip_gz_suffix("file_name").alias("file_name")).distinct()
