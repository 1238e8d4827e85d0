"""Exact Jaccard self-join on word shingles, using adaptive multi-match prefix filtering.

1. Deduplicate the texts, count shingle frequencies across the corpus, and select a prefix for each set.
2. Partition sets that cluster around the same prefix tokens into blocks of bounded size.
3. Join blocks on prefix tokens, and compare those that share enough of them in a task. There each
   pair of sets must reach its required number of prefix matches before its overlap is verified.

A large cluster of near duplicates, or of pages from one template, would still produce many candidate
block pairs. However, sets that contain enough of the cluster centre's shared shingles all link to each
other. They form the cluster's core, whose links are counted without pairwise comparison. Sets with too
much unique text to link have no template tokens in their short prefixes, so the template does not
generate candidate pairs for their blocks.
"""

from collections.abc import Iterator
from fractions import Fraction

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from halfmile.llm.census import DistinctTexts
from halfmile.llm.prefixes import LINK_SCHEMA, SET_SCHEMA, PrefixScheme
from halfmile.llm.rows import unpack_columns, with_group_totals, with_salt
from halfmile.operators.graph import connected_components
from halfmile.runtime import materialize, release_materialized

BLOCK_TOKENS = 1 << 16
# Each set counts as at least this many tokens, which bounds the number of sets per block as well as tokens.
_MIN_TOKENS_PER_SET = 256


def jaccard_join(
    docs: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    block_tokens: int = BLOCK_TOKENS,
    count_links: bool = False,
) -> DataFrame:
    """Link documents whose shingle sets have a Jaccard similarity of at least `threshold`.

    Text is split on ASCII whitespace and A-Z is lowercased. Each set holds the distinct shingles of
    `shingle_words` words from the full text, as keyed 64-bit hashes; a shorter text is a single shingle.
    Adds `n_shingles` and `component_id` (the smallest id in the connected component), replacing any
    existing columns of those names. `count_links` also adds `n_links`, the number of other rows linked.
    Unlike finding components, this may require comparing every pair in a large cluster of near duplicates.

    A text that is null or has no words has an empty set and no links, and forms its own component.
    Duplicate rows link like any identical texts. Rows with null ids also link; a component with only
    null ids has a null id. Empty input produces empty output.
    """
    texts = DistinctTexts(docs)
    components = _find_components(
        texts, _build_prefix_scheme(threshold, shingle_words), block_tokens, count_links
    )
    is_empty = F.col("size") == 0
    return unpack_columns(
        texts.attach(components),
        n_shingles=F.col("size"),
        component_id=F.when(is_empty, F.col("id")).otherwise(F.col("head.id")),
        **(
            {"n_links": F.when(is_empty, 0).otherwise(F.col("links"))}
            if count_links
            else {}
        ),
    )


def drop_near_duplicates(
    docs: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    block_tokens: int = BLOCK_TOKENS,
) -> DataFrame:
    """Keep the row with the smallest id in each `jaccard_join` component, returning only the input columns.

    Texts with no words are all retained, but rows with the same id and text are deduplicated.
    """
    texts = DistinctTexts(docs)
    components = _find_components(
        texts,
        _build_prefix_scheme(threshold, shingle_words),
        block_tokens,
        count_links=False,
    )
    representatives = components.filter("digest = head.digest").select(
        "digest", "size", "head"
    )
    return unpack_columns(
        texts.attach(representatives)
        .filter("size = 0 OR id <=> head.id")
        .dropDuplicates(["digest", "salt", "id"])
    )


def _build_prefix_scheme(threshold: float, shingle_words: int) -> PrefixScheme:
    if not 0 < threshold <= 1 or shingle_words < 1:
        raise ValueError(
            "The threshold must be above 0 and at most 1, and a shingle has at least one word"
        )
    return PrefixScheme(Fraction(str(threshold)).limit_denominator(), shingle_words)


def _find_components(
    texts: DistinctTexts, scheme: PrefixScheme, block_tokens: int, count_links: bool
) -> DataFrame:
    """Return each `digest` with its `size`, component representative `head` (`id`, `digest`) and optional `links`."""
    ordered_sets = texts.map_with_frequencies(
        lambda words: scheme.shingles(words)[0],
        scheme.ordered_sets,
        SET_SCHEMA,
        lower=True,
    )
    all_sets = materialize(ordered_sets.join(texts.summary().hint("merge"), "digest"))
    sets = _assign_blocks(
        all_sets.filter("prefix > 0"),
        block_tokens,
        _in_core(scheme.threshold, count_links),
    )
    verified_links = _compare_blocks(sets, scheme)
    core_links = sets.filter("core").selectExpr(
        "digest", "centre AS leader", "core_copies - copies AS links"
    )
    links = verified_links.unionByName(core_links)
    labels = connected_components(links.selectExpr("digest AS a", "leader AS b"))
    nodes = all_sets.selectExpr(
        "digest",
        "size",
        "copies",
        "struct(first_id IS NULL, first_id AS id, digest) AS own",
    )
    link_counts = links.groupBy("digest").agg(F.sum("links").alias("links"))
    linked_nodes = materialize(
        nodes.join(labels.withColumnRenamed("node", "digest"), "digest").join(
            link_counts, "digest"
        )
    )
    release_materialized(sets, verified_links, labels)
    with_representatives = with_group_totals(
        linked_nodes, ["component"], "digest", head=("min", "own")
    )
    components = nodes.join(
        with_representatives.select("digest", "head", "links"), "digest", "left"
    ).selectExpr(
        "digest",
        "size",
        "coalesce(head, own) AS head",
        "coalesce(links, 0) + copies - 1 AS links",
    )
    components = materialize(components if count_links else components.drop("links"))
    release_materialized(all_sets, linked_nodes)
    return components


def _postings(sets: DataFrame, *columns: str) -> DataFrame:
    return sets.selectExpr(
        "posexplode(slice(tokens, 1, prefix)) AS (place, token)", *columns
    )


def _in_core(threshold: Fraction, require_clique: bool) -> Column:
    """Check whether a set links to its centre and, with `require_clique`, to every other set that passes this check.

    Two sets that contain `s` and `t` of the centre's `n` tokens share at least `s + t - n`. It is therefore enough
    for each to cover its share of the required overlap: `s - n / 2 >= size * threshold / (1 + threshold)`.
    """
    numerator, denominator = threshold.as_integer_ratio()
    overlap = F.size(F.array_intersect("centre_tokens", "tokens")).cast("long")
    size = F.col("size")
    centre_bound = 2 * (size + F.col("centre_size")) * numerator
    clique_bound = 2 * size * numerator + F.size("centre_tokens").cast("long") * (
        numerator + denominator
    )
    return 2 * overlap * (numerator + denominator) >= (
        F.greatest(centre_bound, clique_bound) if require_clique else centre_bound
    )


def _assign_blocks(sets: DataFrame, block_tokens: int, in_core: Column) -> DataFrame:
    """Assign each set a cluster `centre`, a `core` membership flag and a `block`.

    A set's centre is the set with the highest `crowding` among those that share a prefix token with it.
    For near duplicates, this is the original. Only clusters too large for one block have a core.
    """
    postings = _postings(sets, "digest", "crowding")
    candidates = with_group_totals(
        postings, ["token"], "digest", best=("max", "struct(crowding, digest)")
    )
    centres = candidates.groupBy("digest").agg(F.max("best")["digest"].alias("centre"))
    members = materialize(
        sets.join(centres, "digest").withColumn(
            "load", F.greatest(F.size("tokens"), F.lit(_MIN_TOKENS_PER_SET))
        )
    )
    salted = with_salt(members, "digest")
    cluster_load = F.expr("sum(sum(load)) OVER (PARTITION BY centre) AS family_load")
    large_clusters = (
        salted.groupBy("centre", "salt")
        .agg(cluster_load)
        .filter(F.col("family_load") > block_tokens)
    )
    centre_sets = members.selectExpr(
        "digest AS centre", "size AS centre_size", "tokens AS centre_tokens"
    )
    with_centres = salted.join(
        large_clusters.join(centre_sets.hint("merge"), "centre").hint("merge"),
        ["centre", "salt"],
        "left",
    )
    flagged = materialize(
        with_centres.select(
            *members.columns, F.coalesce(in_core, F.lit(False)).alias("core")
        )
    )
    release_materialized(members)
    with_totals = with_group_totals(
        flagged,
        ["centre", "core"],
        "digest",
        total=("sum", "load"),
        core_copies=("sum", "copies"),
    )
    block_key = F.expr(
        f"struct(centre, core, pmod(xxhash64(digest), ceil(total / {block_tokens})) AS part)"
    )
    with_blocks = materialize(with_totals.withColumn("block", block_key))
    release_materialized(flagged)
    return with_blocks


def _meeting_blocks(sets: DataFrame) -> DataFrame:
    """Return candidate pairs (`block`, `other`) that share enough prefix tokens for at least one of their sets.

    The short prefixes of one block are joined to the full prefixes of the other. The first join is at the
    `party` level (an entire core, or a single non-core block), so pairs within a core are never generated.
    """
    postings = (
        _postings(sets, "block", "matches", "short_prefix")
        .groupBy("token", "block")
        .agg(
            F.min("matches").alias("matches"),
            F.expr("bool_or(place < short_prefix) AS early"),
        )
    )
    postings = postings.withColumn(
        "party",
        F.col("block").withField("part", F.expr("IF(block.core, 0, block.part)")),
    )
    other_postings = postings.drop("early").toDF(
        "token", "other", "other_matches", "other_party"
    )
    return (
        postings.filter("early")
        .join(
            other_postings.select("token", "other_party").distinct().hint("merge"),
            "token",
        )
        .filter("party != other_party")
        .join(other_postings.hint("merge"), ["token", "other_party"])
        .groupBy("block", "other")
        .agg(F.expr("count(*) >= min(least(matches, other_matches)) AS enough"))
        .filter("enough")
        .select(
            F.least("block", "other").alias("block"),
            F.greatest("block", "other").alias("other"),
        )
        .distinct()
    )


def _compare_blocks(sets: DataFrame, scheme: PrefixScheme) -> DataFrame:
    def compare_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            yield pa.concat_batches(
                [scheme.compare(a.values, b.values) for a, b in zip(*batch.columns)]
            )

    collected_sets = F.collect_list(
        F.struct("digest", "size", "copies", "matches", "prefix", "tokens")
    ).alias("sets")
    blocks = materialize(sets.groupBy("block").agg(collected_sets))
    cross_block = (
        _meeting_blocks(sets)
        .join(blocks.hint("merge"), "block")
        .join(blocks.toDF("other", "other_sets").hint("merge"), "other")
        .select("sets", "other_sets")
    )
    within_block = blocks.filter("NOT block.core AND size(sets) > 1").select("sets")
    pairs = cross_block.unionByName(within_block, allowMissingColumns=True).hint(
        "rebalance"
    )
    verified_links = materialize(pairs.mapInArrow(compare_batches, LINK_SCHEMA))
    release_materialized(blocks)
    return verified_links
