"""Benchmark decontamination as a prefix-filtered set join, in built-in functions only.

Each window of a benchmark item is a set of short shingles. A document contains the window only if
it has all of them, so with the shingles in order of rarity the prefix that must match is the first
one alone (Chaudhuri, Ganti and Kaushik, 2006). That shingle's offset tells where the window would
start. Starts that leave it no room are dropped, and the rest are verified on the window's words.

Rarity is judged within the benchmark, so the prefixes are known before the corpus is read, and a stock
phrase of many items is never joined at all.

Where the benchmark's shingles or the documents that quote them are too many to broadcast, Bloom
filters keep the rest of the corpus out of the shuffles.
"""

import string
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from halfmile.llm.expressions import (
    let,
    sliding_windows,
    total_length,
    merge_spans,
    split_words,
)
from halfmile.llm.rows import digest, document_key, pack_columns, unpack_columns
from halfmile.operators.skew import (
    prefilter_by_join_keys,
    join_aggregate,
    lookup_join,
    sparse_lookup_join,
)
from halfmile.runtime import (
    materialize,
    materialize_and_measure,
    release_materialized,
    repartition_if_small,
)

# Anything but ASCII punctuation, white space and control characters. Java matches negated ranges far more slowly.
WORD = r"[\p{Alnum}\P{ASCII}]+"
SHINGLE_WORDS = 4


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 13,
    min_share: float = 0.05,
) -> DataFrame:
    """Find the passages of `benchmark` (`item_id`, `text`) in every document.

    A window is `window_words` consecutive words of an item, or all of a shorter item. Punctuation and
    the case of A-Z are ignored. Adds `n_words`, the `n_hit` words inside an occurrence of any window,
    their `hit_spans` (`start` from 0, `length`), the sorted `item_ids` that occur, and `contaminated`
    if some words are hit and they are at least `min_share` of all.

    Null and empty texts have no words, and neither hit nor are hit. Repeated items count once; one
    with a null id hits but is not listed. Each document is judged alone, so ids may be null or repeat.
    Texts of any length are searched whole. Results replace columns of their names, an empty corpus stays
    empty, and an empty benchmark hits nothing.
    """
    rows = pack_columns(
        repartition_if_small(docs),
        document=document_key(),
        n_words=F.size(split_words(F.col("text"), WORD)).cast("long"),
    )
    found = _find_matches(docs, benchmark, window_words).drop("n_words")
    spans = F.coalesce("spans", F.array())
    return unpack_columns(
        rows.join(found.hint("merge"), "document", "left"),
        n_words=F.col("n_words"),
        n_hit=total_length(spans),
        hit_spans=spans,
        item_ids=F.coalesce("item_ids", F.array()),
        contaminated=_is_contaminated(spans, min_share),
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 13,
    min_share: float = 0.05,
) -> DataFrame:
    """The rows that `find_contamination` does not call contaminated, with their own columns only."""
    found = _find_matches(docs, benchmark, window_words).filter(
        _is_contaminated(F.col("spans"), min_share)
    )
    rows = pack_columns(docs, document=document_key())
    return unpack_columns(
        sparse_lookup_join(rows, found.select("document"), ["document"], "left_anti")
    )


def _words(text: Column) -> Column:
    return split_words(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase), WORD
    )


def _is_contaminated(spans: Column, min_share: float) -> Column:
    share = Fraction(str(min_share)).limit_denominator()
    return (F.size(spans) > 0) & (
        total_length(spans) * share.denominator >= F.col("n_words") * share.numerator
    )


def _find_matches(
    docs: DataFrame, benchmark: DataFrame, window_words: int
) -> DataFrame:
    """The `n_words`, hit `spans` and `item_ids` of each `document` in which some window occurs."""
    if window_words < 1:
        raise ValueError("A window has at least one word")
    texts = docs.select(document_key().alias("document"), "text")
    windows = materialize(_benchmark_windows(benchmark, window_words))
    prefixes, found = materialize_and_measure(
        _rarest_shingles(windows), widths=F.expr("bit_or(shiftleft(1, width))")
    )
    widths = [
        width
        for width in range(1, SHINGLE_WORDS + 1)
        if (found["widths"] or 0) >> width & 1
    ]
    positions = _explode_shingles(
        repartition_if_small(texts), widths or [SHINGLE_WORDS]
    )
    candidates = materialize(
        sparse_lookup_join(positions, prefixes.drop("width"), ["shingle"])
        .withColumn("start", F.col("position") - F.col("offset"))
        .filter("length <= n_words AND start BETWEEN 0 AND n_words - length")
        .groupBy("document", "n_words")
        .agg(F.collect_set(F.struct("start", "length", "passage")).alias("candidates"))
    )
    hits = prefilter_by_join_keys(texts, candidates, ["document"]).join(
        candidates.hint("merge"), "document"
    )
    hits = hits.select(
        "document", "n_words", F.inline(let(_words(F.col("text")), _verify_candidates))
    )
    covered = merge_spans(F.collect_set(F.struct("start", "length")))
    findings = materialize(
        lookup_join(
            hits, windows.withColumn("passage", digest(F.col("passage"))), ["passage"]
        )
        .groupBy("document", "n_words")
        .agg(
            covered.alias("spans"),
            F.sort_array(F.collect_set("item_id")).alias("item_ids"),
        )
    )
    release_materialized(windows, prefixes, candidates)
    return findings


def _benchmark_windows(benchmark: DataFrame, window_words: int) -> DataFrame:
    """Each item's distinct windows, as a `passage` of words joined by spaces."""

    def passages(words: Column) -> Column:
        starts = F.sequence(
            F.lit(1), F.greatest(F.size(words) - window_words + 1, F.lit(1))
        )
        return F.transform(
            starts, lambda start: F.array_join(F.slice(words, start, window_words), " ")
        )

    windows = benchmark.select(
        "item_id", F.explode(let(_words(F.col("text")), passages)).alias("passage")
    )
    return windows.filter("passage != ''").distinct()


def _rarest_shingles(windows: DataFrame) -> DataFrame:
    """Each passage's rarest `shingle` and its `offset`. A passage too short for a shingle is its own.

    Rarest is what the fewest items have, and among those the longest, as long words are the rare ones.
    From here on a passage is its digest, so that a count of rows bounds the size of a broadcast.
    """
    words = F.split("passage", " ")
    width = F.least("length", F.lit(SHINGLE_WORDS))

    def described(*of: Column) -> Column:
        return F.struct(
            F.xxhash64(*of).alias("shingle"),
            F.octet_length(F.concat(*of)).alias("size"),
        )

    every = F.coalesce(
        *(
            F.when(width == n, sliding_windows(words, n, described))
            for n in range(1, SHINGLE_WORDS + 1)
        )
    )
    shingles = windows.withColumn("length", F.size(words)).select(
        "*", F.posexplode(every).alias("offset", "one")
    )
    shingles = shingles.select(
        "item_id",
        digest(F.col("passage")).alias("passage"),
        "length",
        "offset",
        "one.*",
    )
    items = shingles.groupBy("shingle").agg(F.count_distinct("item_id").alias("items"))
    return (
        join_aggregate(shingles, items, "shingle")
        .groupBy("passage", "length")
        .agg(F.expr("min(struct(items, -size AS size, shingle, offset)) AS rarest"))
        .select(
            "rarest.shingle", "rarest.offset", "length", "passage", width.alias("width")
        )
    )


def _explode_shingles(texts: DataFrame, widths: list[int]) -> DataFrame:
    """The `shingle` of each width at every `position` of every document. They are joined where they arise."""

    def by_width(words: Column) -> Column:
        n_words = F.size(words).cast("long").alias("n_words")
        return F.array(
            *(
                F.struct(n_words, sliding_windows(words, n, F.xxhash64).alias("hashes"))
                for n in widths
            )
        )

    hashed = texts.select("document", F.inline(let(_words(F.col("text")), by_width)))
    return hashed.select(
        "document", "n_words", F.posexplode("hashes").alias("position", "shingle")
    )


def _verify_candidates(words: Column) -> Column:
    def occurs(candidate: Column) -> Column:
        window = F.slice(words, candidate["start"] + 1, candidate["length"])
        return digest(F.array_join(window, " ")) == candidate["passage"]

    return F.filter("candidates", occurs)
