"""Read and write map layers in spatial database export format: CSV with a header and WKT or hex WKB geometry.

Each table is `<folder>/<name>.csv` or `<name>.csv.gz`, either a single file or a folder of files with the same header.
"""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from halfmile.filesystem import Location
from halfmile.functions import shapes, wkb, wkt
from halfmile.functions.geodesy import DEFAULT_UTM_ZONE
from halfmile.sources.tables import LAYERS, SCHEMAS, ZONE_TABLES

# NUL escapes a quote by default. Disable that by using a character that never occurs in the data.
_CSV_OPTIONS = {"header": True, "escape": '"', "charToEscapeQuoteEscaping": "\uffff"}


def with_geometry_as_text(df: DataFrame, table: str) -> DataFrame:
    geometry_col = LAYERS[table].geometry
    return df.withColumn(
        geometry_col,
        (wkt.shape_text if table in ZONE_TABLES else wkt.point_text)(geometry_col),
    )


def write_layer_files(df: DataFrame, folder: str, table: str) -> None:
    """Write CSV files to a new folder in parallel. Nulls become empty fields and empty strings are quoted."""
    writer = df.write.options(
        **_CSV_OPTIONS, ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False
    )
    writer.options(timestampFormat="yyyy-MM-dd HH:mm:ss.SSSSSSXXX", timeZone="UTC").csv(
        f"{folder}/{table}.csv"
    )


def read_layer_files(
    spark: SparkSession, folder: str, table: str, multiline: bool = True
) -> DataFrame | None:
    """Read a table's CSV files as string columns named by the header, or return None if there are no files.

    With `multiline`, fields may contain line breaks, so each file is read by one task. Otherwise large files are split.
    """
    paths = [
        path
        for ext in ("csv", "csv.gz")
        if Location(spark, path := f"{folder}/{table}.{ext}").exists()
    ]
    # Without a distinct nullValue sentinel, Spark also reads quoted empty strings as null.
    reader = spark.read.options(
        **_CSV_OPTIONS,
        multiLine=multiline,
        nullValue=uuid.uuid4().hex,
        enforceSchema=False,
    )
    return reader.csv(paths) if paths else None


def parse_layer(
    raw_df: DataFrame,
    table: str,
    srid: int | None = None,
    utm_zone: int | None = DEFAULT_UTM_ZONE,
) -> DataFrame:
    """Cast raw records to the table's schema, adding `problem` and `geometry_text` (both null for valid rows).

    `problem` is 'syntax' for malformed geometry text, and otherwise the validation result. Missing declared
    columns are filled with null, extra columns stay as strings, and a value that cannot be cast raises an error.
    """
    layer = LAYERS[table]
    schema = StructType.fromDDL(SCHEMAS[table])
    raw_cols = {
        name.lower(): raw_df[f"`{name.replace('`', '``')}`"] for name in raw_df.columns
    }
    if missing := {layer.key, layer.geometry} - set(raw_cols):
        raise ValueError(
            f"The files of {table} have no column {', '.join(sorted(missing))}"
        )
    typed_cols = {}
    for field in schema:
        raw_col = raw_cols.pop(field.name, F.lit(None).cast("string"))
        skip_cast = field.dataType == StringType() or field.name == layer.geometry
        typed_cols[field.name] = (
            raw_col
            if skip_cast
            else F.nullif(F.trim(raw_col), F.lit("")).cast(field.dataType)
        )
    parse_wkb, parse_wkt = (
        codec.parse_shape if table in ZONE_TABLES else codec.parse_point
        for codec in (wkb, wkt)
    )
    validate = shapes.zone_problem if table in ZONE_TABLES else shapes.site_problem
    return (
        raw_df.select(
            *(column.alias(name) for name, column in (typed_cols | raw_cols).items())
        )
        .withColumn("geometry_text", F.col(layer.geometry))
        .withColumn("decoded_geometry", parse_wkb("geometry_text", srid))
        .withColumn(
            layer.geometry,
            F.when(F.isnull("decoded_geometry"), wkt.normalise_text("geometry_text")),
        )
        .withColumn("problem", F.when(~wkt.is_well_formed(layer.geometry), "syntax"))
        .withColumn(
            layer.geometry, F.when(F.isnull("problem"), parse_wkt(layer.geometry, srid))
        )
        .withColumn(layer.geometry, F.coalesce("decoded_geometry", layer.geometry))
        .drop("decoded_geometry")
        .withColumn(
            "problem", F.coalesce("problem", validate(layer.geometry, utm_zone))
        )
        .withColumn(
            "geometry_text", F.when(F.isnotnull("problem"), F.col("geometry_text"))
        )
    )
