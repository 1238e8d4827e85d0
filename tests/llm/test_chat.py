"""Tests for chat formatting. All conversations are synthetic."""

import random
from collections import defaultdict

from pyspark.sql import functions as F

from halfmile.llm import chat
from halfmile.llm import rows as row_helpers
from tests.llm.support import assert_native, documents

SCHEMA = f"conv_id bigint, turn bigint, role string, parts array<{chat.PART}>"


def text(content):
    return {"type": "text", "text": content}


def test_parts_become_ordered_placeholders_with_references_and_token_counts(spark):
    image = {"type": "image", "uri": "cat.png", "width": 56, "height": 57}
    pdf = {"type": "document", "uri": "a.pdf", "pages": 2, "text": "Résumé"}
    rows = [
        (
            1,
            1,
            "assistant",
            [text("Ça 😀"), {"type": "image", "uri": "sketch.png"}, text("!")],
        ),
        (
            1,
            0,
            "user",
            [
                text("See "),
                image,
                {"type": "audio", "uri": "a.wav", "seconds": 1.5},
                pdf,
                {"type": "3d"},
            ],
        ),
    ]
    formatted = chat.format_conversations(documents(spark, rows, SCHEMA))
    (row,) = formatted.collect()
    assert row.text == (
        "<|im_start|>user\nSee <|image_1|><|audio_2|><|document_3|>Résumé<|unknown_4|><|im_end|>\n"
        "<|im_start|>assistant\nÇa 😀<|image_5|>!<|im_end|>\n"
    )
    assert [(item.kind, item.uri, item.tokens) for item in row.attachments] == [
        ("image", "cat.png", 6),
        ("audio", "a.wav", 38),
        ("document", "a.pdf", 512),
        ("unknown", None, None),
        ("image", "sketch.png", None),
    ]
    assert all(
        row.text.startswith(item.placeholder, item.start) for item in row.attachments
    )
    assert [row.text[span.start :][: span.length] for span in row.loss_spans] == [
        "Ça 😀",
        "!",
    ]
    assert (row.n_turns, row.attachment_tokens) == (2, 556)
    assert_native(formatted)


def test_adversarial_text_and_edge_case_rows_round_trip(spark):
    rng = random.Random(0)
    tokens = [
        "<",
        "|",
        "\\",
        "\n",
        "é",
        "im_end|>",
        chat.TURN_START,
        chat.TURN_END,
        chat.ROLE_LINE_FEED,
        "<|image_1|>",
    ]

    def random_text():
        return "".join(rng.choices(tokens, k=rng.randrange(5)))

    rows = [
        (
            i % 40,
            i,
            rng.choice(["assistant", random_text()]),
            [text(random_text()) for _ in range(rng.randrange(4))],
        )
        for i in range(600)
    ]
    rows += [
        (None, 0, None, None),
        *[(None, 1, "assistant", [text("twice"), None, text(None)])] * 2,
    ]
    rows += [(None, None, "assistant", [text("long " * 200_000)])]
    expected_turns = defaultdict(list)
    expected_loss_text = defaultdict(str)
    for conv_id, _, role, parts in rows:
        content = "".join((part or {}).get("text") or "" for part in parts or [])
        expected_turns[conv_id].append((role or "", content))
        expected_loss_text[conv_id] += content if role == "assistant" else ""
    formatted = chat.format_conversations(
        documents(spark, rows[::-1], SCHEMA), segment_turns=5
    )
    parsed_df = formatted.orderBy(F.asc_nulls_last("segment")).select(
        "conv_id",
        "n_turns",
        chat.parse_turns(F.col("text")),
        chat.trained_text(F.col("text"), F.col("loss_spans")),
    )
    actual_turns = defaultdict(list)
    actual_loss_text = defaultdict(str)
    for conv_id, n_turns, parsed_turns, loss_text in parsed_df.collect():
        assert n_turns == len(parsed_turns) <= 5
        actual_turns[conv_id] += map(tuple, parsed_turns)
        actual_loss_text[conv_id] += loss_text
    assert actual_turns == expected_turns and actual_loss_text == expected_loss_text


def test_segment_size_is_bounded_with_duplicate_or_null_turn_numbers(
    spark, monkeypatch, configure
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    materialize = row_helpers.materialize
    monkeypatch.setattr(
        row_helpers, "materialize", lambda df: assert_native(df) or materialize(df)
    )
    conversations = {
        None: sorted(
            (i % 3, ("user", "assistant")[i % 2], f"reused id {i:03d}")
            for i in range(300)
        ),
        1: [(5, "user", "first")] + [(None, "assistant", "again")] * 900,
        2: [(turn, "user", "just fits") for turn in range(50)],
        3: [(49, "user", "numbered high"), (50, "assistant", "but short")],
    }
    rows = [
        (conv_id, turn, role, [text(content)])
        for conv_id, turns in conversations.items()
        for turn, role, content in turns
    ]
    formatted = chat.format_conversations(
        documents(spark, rows[::-1], SCHEMA), segment_turns=50
    )
    parsed_df = formatted.select(
        "segment",
        "conv_id",
        "whole",
        F.spark_partition_id(),
        chat.parse_turns(F.col("text")),
    )
    actual_turns = defaultdict(list)
    partition_ids = defaultdict(set)
    for _, conv_id, is_whole, partition_id, turns in sorted(
        parsed_df.collect(), key=lambda row: row.segment
    ):
        assert len(turns) <= 50 and is_whole == (conv_id in (2, 3))
        actual_turns[conv_id] += map(tuple, turns)
        partition_ids[conv_id].add(partition_id)
    assert actual_turns == {
        conv_id: [turn[1:] for turn in turns]
        for conv_id, turns in conversations.items()
    }
    assert len(partition_ids[1]) > 1


def test_large_turn_numbers_do_not_split_conversations(spark):
    rows = [(1, 1023, "user", [text("Ask")]), (1, 1024, "assistant", [text("Answer")])]
    rows += [
        (2, 1_700_000_000_000 + 9_999 * turn, "user", [text("Tick")])
        for turn in range(3_000)
    ]
    formatted = chat.format_conversations(documents(spark, rows, SCHEMA))
    assert sorted(
        map(tuple, formatted.select("conv_id", "whole", "n_turns").collect())
    ) == [(1, 1, 2), (2, 1, 3_000)]


def test_segments_concatenate_to_full_text_regardless_of_partitioning(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rows = [
        (
            1,
            n // 700,
            "user",
            [text(str(n % 50)), {"type": "image", "uri": f"{n % 9}.png"}],
        )
        for n in range(3_000)
    ]
    turns = documents(spark, rows, SCHEMA)
    (unsegmented,) = chat.format_conversations(turns).collect()
    first, second = (
        chat.format_conversations(df, segment_turns=256).orderBy("segment").collect()
        for df in (turns, turns.repartition(7))
    )
    assert (
        first == second
        and len(first) == 12
        and "".join(row.text for row in first) == unsegmented.text
    )
    assert len({item.placeholder for row in first for item in row.attachments}) == 3_000


def test_custom_visitor_supports_new_part_type(spark):
    class VideoPartVisitor(chat.PartVisitor):
        def visit_video(self, part):
            return self.piece(
                attachment="video", uri=part["uri"], tokens=part["seconds"] * 100
            )

    turns = documents(
        spark, [(1, 0, "user", [{"type": "video", "seconds": 2.0}])], SCHEMA
    )
    (row,) = chat.format_conversations(turns, VideoPartVisitor()).collect()
    assert "<|video_1|>" in row.text and row.attachment_tokens == 200


def test_empty_table(spark):
    assert chat.format_conversations(documents(spark, [], SCHEMA)).collect() == []
