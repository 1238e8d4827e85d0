import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from halfmile.llm import census, jaccard
from halfmile.llm.arrays import Words
from halfmile.llm.prefixes import PrefixScheme
from tests.llm.support import (
    HASH_COLLISION_DOCS,
    sort_rows,
    documents,
    apply_random_edits,
    lower,
    random_words,
    collect_checked_rows,
    words_of,
)


def shingles(text, width=5):
    words = words_of(lower(text))
    return (
        {tuple(words[i : i + width]) for i in range(max(len(words) - width + 1, 1))}
        if words
        else set()
    )


def find_similar_sets(sets, threshold=Fraction(4, 5)):
    neighbors = [set() for _ in sets]
    for (i, a), (j, b) in combinations(enumerate(sets), 2):
        if a and len(a & b) >= threshold * len(a | b):
            neighbors[i].add(j)
            neighbors[j].add(i)
    return neighbors


def brute_force(rows):
    shingle_sets = [shingles(text) for _, text in rows]
    neighbors = find_similar_sets(shingle_sets)
    for i, (doc_id, text) in enumerate(rows):
        visited = frontier = {i}
        while frontier := set().union(*(neighbors[j] for j in frontier)) - visited:
            visited = visited | frontier
        component_id = min(
            (rows[j][0] for j in visited if rows[j][0] is not None), default=None
        )
        yield doc_id, text, len(shingle_sets[i]), component_id, len(neighbors[i])


@pytest.fixture(scope="module")
def rows():
    base_doc = random_words(1, 120)
    long_doc = random_words(2, 30_000)
    word_stream = random_words(3, 400)
    word_lists = [
        *[base_doc] * 20,
        *(apply_random_edits(base_doc, seed, 1 + seed % 4) for seed in range(60)),
        *(word_stream[start : start + 100] for start in range(0, 200, 10)),
        *(random_words(4, 60) + random_words(seed, 9) for seed in range(10, 20)),
        *(
            random_words(8, 204) + random_words(100 + suffix_length, suffix_length)
            for suffix_length in range(1, 55)
        ),
        long_doc,
        apply_random_edits(long_doc, 5, 200),
        *(random_words(6, length) for length in (14, 12)),
        *(random_words(7, length) for length in (104, 83)),
    ]
    edge_cases = [
        None,
        None,
        "",
        " \n",
        "One two",
        "one\tTWO ",
        "one two three",
        "É",
        "é",
        "a b",
        "a b",
    ]
    edge_cases += ["x " * 500, "x " * 5]
    texts = [*map(" ".join, word_lists), *edge_cases]
    random.Random(0).shuffle(texts)
    duplicate_id_rows = [
        (-5, "said twice"),
        (-5, "said twice"),
        (-5, "one id, another text"),
    ]
    return [
        *enumerate(texts),
        *duplicate_id_rows,
        (None, "no id at all"),
        (None, "ONE two"),
        (2**62, " ".join(base_doc)),
    ]


@pytest.mark.parametrize(
    "block_tokens",
    [jaccard.BLOCK_TOKENS, 2_000],
    ids=["whole families", "cores and blocks"],
)
def test_join_matches_brute_force(spark, rows, block_tokens):
    docs_df = documents(spark, rows).withColumn("component_id", F.lit("stale"))
    joined_df = jaccard.jaccard_join(
        docs_df, block_tokens=block_tokens, count_links=True
    )
    assert collect_checked_rows(
        joined_df, "doc_id", "text", "n_shingles", "component_id", "n_links"
    ) == sort_rows(brute_force(rows))


def test_deduplication_keeps_one_row_per_component(spark, rows):
    expected = {
        (doc_id, text)
        for doc_id, text, _, component_id, _ in brute_force(rows)
        if doc_id == component_id
    }
    deduplicated_df = jaccard.drop_near_duplicates(
        documents(spark, rows), block_tokens=2_000
    )
    assert deduplicated_df.columns == documents(spark, []).columns
    assert collect_checked_rows(deduplicated_df, "doc_id", "text") == sort_rows(
        expected
    )


@pytest.fixture
def meetings(monkeypatch):
    """Record the number of candidate block pairs and distinct blocks for each join."""
    counts = []
    find_block_pairs = jaccard._meeting_blocks

    def spy_find_block_pairs(sets_df):
        counts.append(
            (
                find_block_pairs(sets_df).count(),
                sets_df.select("block").distinct().count(),
            )
        )
        return find_block_pairs(sets_df)

    monkeypatch.setattr(jaccard, "_meeting_blocks", spy_find_block_pairs)
    return counts


def test_templated_pages_skip_block_comparisons_whether_linked_or_not(spark, meetings):
    linked_pages = [
        random_words(1, 204) + [f"a{page}-{i}" for i in range(20 + page % 6)]
        for page in range(300)
    ]
    unlinked_pages = [
        random_words(2, 204) + [f"b{page}-{i}" for i in range(26 + page % 20)]
        for page in range(300)
    ]
    docs_df = documents(
        spark, list(enumerate(map(" ".join, linked_pages + unlinked_pages)))
    )
    joined_df = jaccard.jaccard_join(docs_df, block_tokens=5_000, count_links=True)
    assert collect_checked_rows(joined_df, "component_id", "n_links") == sort_rows(
        [(0, 299)] * 300 + [(i, 0) for i in range(300, 600)]
    )
    assert meetings[0][0] == 0 and meetings[0][1] > 30


def test_links_dense_near_duplicate_cluster_without_block_comparisons(spark, meetings):
    texts = [
        " ".join(apply_random_edits(random_words(1, 300), seed, min(seed, 1)))
        for seed in range(600)
    ]
    joined_df = jaccard.jaccard_join(
        documents(spark, list(enumerate(texts))), block_tokens=5_000, count_links=True
    )
    assert (
        collect_checked_rows(joined_df, "component_id", "n_links") == [(0, 599)] * 600
    )
    assert meetings[0][0] == 0 and meetings[0][1] > 30


def test_finds_components_of_sparse_cluster_without_block_comparisons(spark, meetings):
    texts = [
        " ".join(apply_random_edits(random_words(1, 300), seed, 5 * bool(seed)))
        for seed in range(1_000)
    ]
    joined_df = jaccard.jaccard_join(
        documents(spark, list(enumerate(texts))), block_tokens=5_000
    )
    assert collect_checked_rows(joined_df, "component_id") == [(0,)] * 1_000
    assert meetings[0][0] == 0 and meetings[0][1] > 30


def test_multi_stage_count_shuffle_gives_same_components(
    spark, rows, monkeypatch, configure
):
    configure({"spark.sql.shuffle.partitions": "7"})
    monkeypatch.setattr(census, "MAX_FAN_OUT", 2)
    stage_row_counts = []
    original_answers = census._answers
    monkeypatch.setattr(
        census,
        "_answers",
        lambda df, *args: stage_row_counts.append(df.count())
        or original_answers(df, *args),
    )
    joined_df = jaccard.jaccard_join(documents(spark, rows), block_tokens=2_000)
    assert collect_checked_rows(
        joined_df, "doc_id", "text", "n_shingles", "component_id"
    ) == sort_rows(row[:4] for row in brute_force(rows))
    assert stage_row_counts == [16, 16, 16]


def test_words_with_colliding_byte_and_length_sums_are_not_linked(spark):
    assert collect_checked_rows(
        jaccard.jaccard_join(documents(spark, HASH_COLLISION_DOCS)), "component_id"
    ) == [(0,), (1,)]


def test_empty_table(spark):
    assert (
        collect_checked_rows(jaccard.jaccard_join(documents(spark, [])), "component_id")
        == []
    )


@pytest.mark.parametrize("seed", range(30))
def test_variable_length_prefixes_have_no_false_negatives(seed):
    rng = random.Random(seed)
    scheme = PrefixScheme(
        Fraction(rng.choice([3, 5, 8, 10]), 10), shingle_words=rng.choice([1, 2, 5])
    )
    base_docs = [
        random_words(seed + k, rng.randrange(1, 150), vocabulary=200) for k in range(4)
    ]
    texts = [
        " ".join(
            apply_random_edits(rng.choice(base_docs), rng.random(), rng.randrange(12))
        )
        for _ in range(40)
    ] + ["a", "A"]
    words = Words([text.lower().encode() for text in texts])
    counts = Counter(scheme.shingles(words)[0].tolist())
    digests = pa.array([bytes([i]) for i in range(len(texts))])
    sets = scheme.ordered_sets(
        words,
        digests,
        lambda hashes: np.array([counts[value] for value in hashes.tolist()]),
    )
    block = sets.append_column("copies", pa.array([1] * len(texts))).filter(
        np.array(sets["prefix"]) > 0
    )
    actual = scheme.compare(block.to_struct_array(), None).to_pylist()
    expected = find_similar_sets(
        [shingles(text, scheme.shingle_words) for text in texts], scheme.threshold
    )
    assert {row["digest"][0]: row["links"] for row in actual} == {
        i: len(neighbors) for i, neighbors in enumerate(expected) if neighbors
    }
    set_rows = sets.to_pylist()
    for small, large in (
        (set_rows[i], set_rows[j])
        for i, neighbors in enumerate(expected)
        for j in neighbors
    ):
        common_tokens = {*small["tokens"][: small["short_prefix"]]} & {
            *large["tokens"][: large["prefix"]]
        }
        assert (
            small["size"] > large["size"]
            or len(common_tokens) >= min(small["matches"], large["matches"]) > 0
        )


def test_prefix_extension_stops_at_high_frequency_tokens():
    scheme = PrefixScheme(Fraction(4, 5), 5)
    assert (
        scheme.cheapest_matches(np.array([3] * 40), basic=20, size=100)
        == scheme.max_matches
    )
    assert (
        scheme.cheapest_matches(np.array([3] * 22 + [9_000] * 18), basic=20, size=100)
        == 3
    )
    assert (
        scheme.cheapest_matches(np.array([3] * 20 + [9_000] * 20), basic=20, size=100)
        == 1
    )
