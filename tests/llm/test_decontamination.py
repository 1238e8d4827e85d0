import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from halfmile.llm import decontamination
from halfmile.operators import skew
from tests.llm.support import (
    assert_native,
    sort_rows,
    documents,
    lower,
    random_words,
    collect_checked_rows,
    spans_of,
)

COLUMNS = (
    "doc_id",
    "text",
    "n_words",
    "n_hit",
    "hit_spans",
    "item_ids",
    "contaminated",
)
ITEMS_SCHEMA = "item_id bigint, text string"


def words_of(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))


def brute_force(rows, items):
    item_ids_by_ngram = defaultdict(set)
    for item_id, text in items:
        words = words_of(text)
        for i in range(max(len(words) - 12, 1) if words else 0):
            item_ids_by_ngram[tuple(words[i : i + 13])].add(item_id)
    for doc_id, text in rows:
        words = words_of(text)
        hit_positions = set()
        matched_ids = set()
        for length in set(map(len, item_ids_by_ngram)):
            for i in range(len(words) - length + 1):
                if (ngram := tuple(words[i : i + length])) in item_ids_by_ngram:
                    hit_positions.update(range(i, i + length))
                    matched_ids |= item_ids_by_ngram[ngram] - {None}
        yield doc_id, text, len(words), len(hit_positions), spans_of(
            hit_positions
        ), sorted(matched_ids), 0 < len(words) <= 20 * len(hit_positions)


@pytest.fixture(scope="module")
def tables():
    """Return synthetic document rows and the benchmark items they partially or fully contain."""
    question = random_words(1, 30)
    short_item = random_words(2, 7)
    word_lists = [
        question,
        question[5:25],
        short_item,
        ["lone"],
        ["two", "words"],
        ["ha"] * 20,
        random_words(3, 40, vocabulary=2),
    ]
    items = [*enumerate(map(" ".join, word_lists), 8), (8, " ".join(question))]
    items += [(None, "an unnamed item"), (1, None), (2, "?!")]
    word_lists = [
        question,
        question[:12],
        question[17:] + question[:13],
        question[:6] + ["other"] + question[7:19],
        *(random_words(5, length) + question[:13] for length in (247, 248)),
        random_words(6, 30_000) + short_item + random_words(7, 9) + short_item,
        short_item[1:],
        ["ha"] * 12,
        ["ha"] * 300,
        random_words(8, 3_000, vocabulary=2),
    ]
    texts = [
        *map(" ".join, word_lists),
        ",\n".join(short_item).upper(),
        "LONE, alone loné",
    ]
    texts += ["two_words", "An unnamed item.", None, ""]
    return [*enumerate(texts), (0, texts[0]), (0, "lone"), (None, "lone")], items


@pytest.fixture(params=["broadcast", "filtered", "shuffled"])
def every_join(request, configure, monkeypatch):
    if request.param == "filtered":
        monkeypatch.setattr(skew, "MAX_BROADCAST_ROWS", 4)
        monkeypatch.setattr(skew, "leaves_cores_idle", lambda *_: False)
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": (
                "-1" if request.param == "shuffled" else "10MB"
            )
        }
    )


def test_hits_match_brute_force(spark, tables, monkeypatch, every_join):
    materialize = decontamination.materialize
    monkeypatch.setattr(
        decontamination, "materialize", lambda df: assert_native(df) or materialize(df)
    )
    rows, items = tables
    result_df = decontamination.find_contamination(
        documents(spark, rows), documents(spark, items, ITEMS_SCHEMA)
    )
    assert collect_checked_rows(result_df, *COLUMNS) == sort_rows(
        brute_force(rows, items)
    )
    assert_native(result_df)


def test_drops_only_contaminated_rows(spark, tables, every_join):
    rows, items = tables
    clean_df = decontamination.drop_contaminated(
        documents(spark, rows), documents(spark, items, ITEMS_SCHEMA)
    )
    assert clean_df.columns == documents(spark, []).columns
    assert collect_checked_rows(clean_df, "doc_id", "text") == sort_rows(
        row[:2] for row in brute_force(rows, items) if not row[-1]
    )


def test_word_delimiters_and_lowercasing_are_ascii_only(spark):
    rows = [
        (code_point, f"one{chr(code_point)}Two")
        for code_point in [*range(0x180), 0x2028, 0x212A, 0x3000, 0x1F600]
    ]
    items = [(1, "one two"), (2, "onektwo"), (3, "oneétwo")]
    result_df = decontamination.find_contamination(
        documents(spark, rows), documents(spark, items, ITEMS_SCHEMA)
    )
    assert collect_checked_rows(result_df, *COLUMNS) == sort_rows(
        brute_force(rows, items)
    )


def test_merges_nested_adjacent_and_overlapping_hits_of_all_lengths(spark):
    items = [
        (length, " ".join(random_words(length, length, vocabulary=2)))
        for length in range(3, 16)
    ]
    rows = [
        (seed, " ".join(random_words(seed, 400, vocabulary=2))) for seed in range(30)
    ]
    result_df = decontamination.find_contamination(
        documents(spark, rows), documents(spark, items, ITEMS_SCHEMA)
    )
    assert collect_checked_rows(result_df, *COLUMNS) == sort_rows(
        brute_force(rows, items)
    )


def test_documents_matching_only_a_common_prefix_are_not_materialized(
    spark, monkeypatch
):
    prefix = "which of the following is true "
    materialized_rows = []
    materialize = decontamination.materialize
    items = [(seed, prefix + " ".join(random_words(seed, 9))) for seed in range(50)]
    rows = [*((doc_id, prefix * 20) for doc_id in range(300)), (300, items[7][1])]

    def spy_materialize(df):
        materialized_rows.extend(
            df.select("document.id").collect() if "document" in df.columns else []
        )
        return materialize(df)

    monkeypatch.setattr(decontamination, "materialize", spy_materialize)
    docs_df = documents(spark, rows).withColumns(
        dict.fromkeys(("N_HIT", "contaminated"), F.lit("stale"))
    )
    result_df = decontamination.find_contamination(
        docs_df, documents(spark, items, ITEMS_SCHEMA)
    )
    assert collect_checked_rows(result_df, *COLUMNS) == sort_rows(
        brute_force(rows, items)
    ) and {row.id for row in materialized_rows} == {300}


def test_empty_tables(spark, tables):
    for rows, items in (([], tables[1]), ([(1, "lone")], [])):
        result_df = decontamination.find_contamination(
            documents(spark, rows), documents(spark, items, ITEMS_SCHEMA)
        )
        assert collect_checked_rows(result_df, *COLUMNS) == sort_rows(
            brute_force(rows, items)
        )
