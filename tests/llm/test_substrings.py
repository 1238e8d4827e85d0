import random

import pytest
from pyspark.sql import functions as F

from halfmile.llm import census, substrings
from tests.llm.support import (
    HASH_COLLISION_DOCS,
    sort_rows,
    documents,
    apply_random_edits,
    random_words,
    collect_checked_rows,
    spans_of,
    words_of,
)
from tests.support.compare import rows_of
from tests.support.world import group_by_key


def brute_force(rows, width):
    def get_ngrams(text):
        words = words_of(text)
        return [tuple(words[i : i + width]) for i in range(len(words) - width + 1)]

    min_doc_ids = {}
    for doc_id, text in sorted(
        (row for row in rows if row[0] is not None), key=lambda row: -row[0]
    ):
        min_doc_ids.update(dict.fromkeys(get_ngrams(text), doc_id))
    for doc_id, text in rows:
        starts = [
            i
            for i, ngram in enumerate(get_ngrams(text))
            if doc_id is not None and min_doc_ids[ngram] < doc_id
        ]
        removed_indices = {i + offset for i in starts for offset in range(width)}
        remaining_words = [
            word for i, word in enumerate(words_of(text)) if i not in removed_indices
        ]
        yield doc_id, len(words_of(text)), len(removed_indices), spans_of(
            removed_indices
        ), (remaining_words if removed_indices else text)


def all_maximal_repeats(rows, width):
    """Yield maximal repeats by extending each shared n-gram word by word and checking that its contexts differ on both sides."""
    min_doc_ids = {
        text: doc_id
        for doc_id, text in sorted(
            (row for row in rows if None not in row), reverse=True
        )
    }
    docs = [
        (doc_id, [object(), *words_of(text), object()])
        for text, doc_id in min_doc_ids.items()
    ]
    starts = [
        (doc_idx, pos)
        for doc_idx, (_, words) in enumerate(docs)
        for pos in range(1, len(words) - width)
    ]
    ngrams = group_by_key(
        (tuple(docs[doc_idx][1][pos : pos + width]), (doc_idx, pos))
        for doc_idx, pos in starts
    )
    pending = [(width, occurrences) for occurrences in ngrams.values()]
    for length, occurrences in pending:
        if (
            len({doc_idx for doc_idx, _ in occurrences}) > 1
            and len({docs[doc_idx][1][pos - 1] for doc_idx, pos in occurrences}) > 1
        ):
            children = group_by_key(
                (docs[doc_idx][1][pos + length], (doc_idx, pos))
                for doc_idx, pos in occurrences
            ).values()
            pending += [(length + 1, child) for child in children]
            if len(children) > 1:
                yield length, len(occurrences), *min(
                    (docs[doc_idx][0], pos - 1) for doc_idx, pos in occurrences
                )


def outcome(df):
    rows = collect_checked_rows(
        df, "doc_id", "n_words", "n_removed", "removed_spans", "text"
    )
    return sort_rows((*row[:4], words_of(row[4]) if row[2] else row[4]) for row in rows)


@pytest.fixture(scope="module")
def rows():
    passage = random_words(1, 80)
    long_doc = random_words(2, 20_000)
    word_lists = [
        *(
            random_words(seed, seed % 7) + passage + random_words(-seed, seed % 5)
            for seed in range(100, 190)
        ),
        *(
            random_words(seed, 30)
            + random_words(3, length)
            + random_words(seed + 50, 30)
            for seed, length in ((10, 50), (11, 50), (12, 49))
        ),
        random_words(4, 60) * 3,
        *[random_words(5, 50), random_words(6, 49)] * 3,
        *(["la"] * length for length in (49, 50, 400)),
        long_doc,
        apply_random_edits(long_doc, 7, 150),
    ]
    texts = [
        *map(" ".join, word_lists),
        "\n\t".join(passage),
        " ".join(passage).upper(),
        None,
        "",
        " \n",
    ]
    random.Random(0).shuffle(texts)
    unshared_text = " ".join(random_words(8, 70))
    shared_text = " ".join(passage)
    return [
        *enumerate(texts),
        (-3, unshared_text),
        (-3, unshared_text),
        (-3, unshared_text + " more"),
        (None, shared_text),
        (None, unshared_text),
    ]


@pytest.mark.parametrize(
    "group",
    [substrings.SUFFIXES_PER_GROUP, 160],
    ids=["short prefixes", "heavy prefixes"],
)
def test_removals_match_brute_force(spark, rows, group):
    deduped_df = substrings.remove_repeated_passages(
        documents(spark, rows), suffixes_per_group=group
    )
    assert outcome(deduped_df) == sort_rows(brute_force(rows, 50))


@pytest.mark.parametrize(
    "group",
    [substrings.SUFFIXES_PER_GROUP, 160],
    ids=["short prefixes", "heavy prefixes"],
)
def test_maximal_repeats_match_brute_force(spark, rows, group):
    near_duplicates = [
        (
            1_000 + seed,
            " ".join(apply_random_edits(random_words(9, 400), seed % 50, seed % 4)),
        )
        for seed in range(120)
    ]
    repeats_df = substrings.maximal_repeats(
        documents(spark, rows + near_duplicates), suffixes_per_group=group
    )
    assert sort_rows(rows_of(repeats_df)) == sort_rows(
        all_maximal_repeats(rows + near_duplicates, 50)
    )


def test_injected_repeat_is_reported_once_at_full_length(spark):
    rows = [
        (
            n,
            " ".join(
                random_words(n, 10 * n)
                + random_words(0, 400)
                + random_words(-n - 10, 70)
            ),
        )
        for n in (3, 5, 8)
    ]
    assert rows_of(substrings.maximal_repeats(documents(spark, rows))) == [
        (400, 3, 3, 30)
    ]


def test_handles_multi_stage_fan_out_and_stale_result_columns(spark, rows, monkeypatch):
    monkeypatch.setattr(census, "MAX_FAN_OUT", 3)
    docs_df = documents(spark, rows).withColumns(
        dict.fromkeys(("N_WORDS", "removed_spans"), F.lit("stale"))
    )
    assert outcome(
        substrings.remove_repeated_passages(docs_df, suffixes_per_group=2_000)
    ) == sort_rows(brute_force(rows, 50))


def test_hash_collisions_are_not_treated_as_repeats(spark):
    assert collect_checked_rows(
        substrings.remove_repeated_passages(documents(spark, HASH_COLLISION_DOCS)),
        "n_removed",
    ) == [(0,), (0,)]


def test_short_ngrams_with_small_vocabulary(spark):
    rows = [
        (seed, " ".join(random_words(seed, seed * 3, vocabulary=4)))
        for seed in range(30)
    ]
    deduped_df = substrings.remove_repeated_passages(
        documents(spark, rows), min_words=5, suffixes_per_group=40
    )
    assert outcome(deduped_df) == sort_rows(brute_force(rows, 5))
    assert sort_rows(
        rows_of(substrings.maximal_repeats(documents(spark, rows), 1))
    ) == sort_rows(all_maximal_repeats(rows, 1))


def test_preserves_whitespace_in_remaining_text(spark):
    rows = [(1, "a b c"), (2, " x\n\na  b\tc \n y  z\n"), (3, "q a b c ")]
    deduped_df = substrings.remove_repeated_passages(
        documents(spark, rows), min_words=3
    )
    assert collect_checked_rows(deduped_df, "doc_id", "text") == [
        (1, "a b c"),
        (2, " x\n\ny  z\n"),
        (3, "q "),
    ]


def test_empty_table(spark):
    assert outcome(substrings.remove_repeated_passages(documents(spark, []))) == []
