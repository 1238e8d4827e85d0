"""Synthetic documents for testing the text operators."""

import random
import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Names that collide with the operators' internal columns.
CLASHING_COLUMNS = (
    "row:text",
    "id",
    "salt",
    "digest",
    "document",
    "spans",
    "origin",
    "verdict",
    "cut",
    "head",
    "a.b `c`",
)
# Two single-word texts crafted to collide under a hash that adds a word's length to its bytes.
HASH_COLLISION_DOCS = list(
    enumerate(
        bytes.fromhex(word).decode() * 50
        for word in ("ebb085307061707020", "2dd0af29dba70e20")
    )
)


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower(text):
    return (text or "").encode().lower().decode()


def random_words(seed, length, vocabulary=50_000):
    rng = random.Random(seed)
    return [f"w{rng.randrange(vocabulary)}" for _ in range(length)]


def apply_random_edits(words, seed, num_edits):
    rng, words = random.Random(seed), list(words)
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = f"edit{rng.randrange(40)}"
    return words


def with_clashing_columns(df: DataFrame) -> DataFrame:
    clashing_cols = (F.lit(name).alias(name) for name in CLASHING_COLUMNS)
    return df.select("*", *clashing_cols, F.create_map(F.lit(1), F.lit(2)).alias("map"))


def documents(spark, rows, schema="doc_id bigint, text string") -> DataFrame:
    return with_clashing_columns(spark.createDataFrame(rows, schema))


def collect_checked_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect `columns` as sorted tuples, after asserting that the clashing columns are unchanged."""
    rows = df.toArrow().to_pylist()
    assert len(set(df.columns)) == len(df.columns)
    assert all(row[name] == name for row in rows for name in CLASHING_COLUMNS)
    return sort_rows(tuple(row[name] for name in columns) for row in rows)


def sort_rows(rows) -> list[tuple]:
    return sorted(rows, key=repr)


def spans_of(positions) -> list[dict]:
    spans = []
    for position in sorted(positions):
        if spans and spans[-1]["start"] + spans[-1]["length"] == position:
            spans[-1]["length"] += 1
        else:
            spans.append({"start": position, "length": 1})
    return spans


def plan_of(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def assert_native(df: DataFrame) -> None:
    assert not re.search(
        "Python|Pandas|Arrow|Cartesian|NestedLoop",
        re.sub(r"Scan ExistingRDD.*", "", plan_of(df)),
    )
