import math

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from halfmile.functions.geocodes import geocode_to_text
from halfmile.plans import migration, site_totals
from halfmile.sources.store import TableStore
from halfmile.sources.tables import read_table
from tests.support.compare import assert_rows


def test_geocode_to_text_zero_pads_and_rejects_fractional_values(spark):
    df = spark.sql(
        "SELECT 60372074001001.0d AS a, 60372074001001L AS b, ' 7' AS c, double(NULL) AS d, 7.5d AS e"
    )
    geocodes_df = df.select(*(geocode_to_text(name, 15).alias(name) for name in "abcd"))
    assert_rows(
        geocodes_df, [("060372074001001", "060372074001001", "0000000000000 7", None)]
    )
    with pytest.raises(PySparkException, match="7.5 in e is fractional"):
        df.select(geocode_to_text("e", 15)).collect()


def test_double_typed_geocodes_give_same_totals_as_strings(spark, awkward, tmp_path):
    folder = awkward.copy_to(tmp_path / "in", rac_counts=None)
    numeric_geocode = F.when(
        F.col("h_geocode").rlike("^[0-9]{15}$"), F.col("h_geocode").cast("double")
    )
    counts_df = read_table(spark, awkward.folder, "rac_counts")
    counts_df.withColumn("h_geocode", numeric_geocode).write.parquet(
        f"{folder}/rac_counts.parquet"
    )
    assert_rows(
        site_totals.residents_per_site(spark, folder),
        site_totals.residents_per_site(spark, awkward.folder),
    )


def test_migration_pads_valid_geocodes_and_quarantines_invalid_ones(
    spark, tmp_path, out
):
    invalid = {
        1.5: "fractional",
        -1.0: "negative",
        math.nan: "not finite",
        math.inf: "not finite",
        1e15: "too wide",
    }
    flows = [(30010001001000.0, None, 4), (30010001001000.0, None, 4), (1.0, 0.5, 9)]
    tables = {
        "od_flows": ("h_geocode double, w_geocode double, s000 int", flows),
        "rac_counts": (
            "h_geocode double, c000 int",
            [(7.0, None), *((geocode, 1) for geocode in invalid)],
        ),
        "wac_counts": (
            "w_geocode bigint, c000 int, note string",
            [(999999999999999, 3, "kept")],
        ),
        "crosswalk": (
            "tabblk2010 string, trct double, mil double",
            [("as text", 3e9, 0.0), ("wide tract", 1e11, 0.0)],
        ),
    }
    for name, (schema, rows) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(
            f"{tmp_path}/in/{name}.parquet"
        )
    expected = [
        ("od_flows", "h_geocode", "030010001001000", 2, 8),
        ("od_flows", "w_geocode", None, 2, 8),
        ("rac_counts", "h_geocode", "000000000000007", 1, 0),
        ("wac_counts", "w_geocode", "999999999999999", 1, 3),
        ("crosswalk", "tabblk2010", "as text", 1, 0),
        ("crosswalk", "trct", "03000000000", 1, 0),
        ("crosswalk", "mil", "0000000000000", 1, 0),
    ]
    for _ in range(2):
        assert_rows(
            migration.migrate_numeric_geocodes(spark, f"{tmp_path}/in", out), expected
        )
    store = TableStore(spark, out)
    assert_rows(store.read("wac_counts"), [("999999999999999", 3, "kept")])
    assert_rows(
        store.read("rac_counts_bad_codes").select("reason"),
        [(f"h_geocode is {reason}",) for reason in invalid.values()],
    )
    assert_rows(
        store.read("od_flows_bad_codes"), [(1.0, 0.5, 9, "w_geocode is fractional")]
    )
