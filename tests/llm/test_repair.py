"""Tests for conversation repair. All conversations are synthetic, and most are deliberately malformed."""

import hashlib
import random
import re
from itertools import pairwise, product

import pytest
from pyspark.sql import functions as F

from halfmile.llm import edit_grammar as grammar
from halfmile.llm import queries, repair
from tests.llm.support import sort_rows, documents, plan_of
from tests.support.compare import rows_of
from tests.support.world import group_by_key

SCHEMA = "conv_id bigint, turn bigint, role string, text string"


def find_faults(turns):
    seen = set()
    for role, text in turns:
        last_char = text.rstrip(" \t\n\v\f\r")[-1:]
        yield (
            "blank"
            if not last_char
            else (
                "duplicate"
                if (role, text) in seen
                else "" if last_char in ".!?" else "truncated"
            )
        )
        seen.add((role, text))


def find_min_cost_repair(turns, faults, every_script=False, costs=(3, 4, 3, 3)):
    """Return the minimum (cost, audit, turns), pruning to the best script per last role unless `every_script` is set."""
    rerole_cost, delete_cost, insert_cost, truncation_cost = costs

    def get_role_initials(script):
        return "".join(role[:1] or "?" for role, _ in script[2])

    def prune_scripts(scripts):
        scripts = sorted(
            (
                script
                for script in scripts
                if re.fullmatch("s?(ua)*u?", get_role_initials(script))
            ),
            reverse=True,
        )
        return (
            scripts
            if every_script
            else list(
                {get_role_initials(script)[-1:]: script for script in scripts}.values()
            )
        )

    def expand_with_insertions(scripts):
        insertions = [
            [(role, "") for role in roles]
            for n in range(3)
            for roles in product(("user", "assistant"), repeat=n)
        ]
        return [
            (c + insert_cost * len(new), a + "I" * len(new), t + new)
            for c, a, t in scripts
            for new in insertions
        ]

    scripts = [(0, "", [])]
    for (role, text), fault in zip(turns, faults):
        penalty, edits = truncation_cost * (fault == "truncated"), [
            (delete_cost, "D", [])
        ]
        if fault not in ("blank", "duplicate"):
            edits.append((penalty, "K", [(role, text)]))
            edits += [
                (rerole_cost + penalty, "R", [(r, text)]) for r in ("user", "assistant")
            ]
        prefixes = expand_with_insertions(scripts)
        scripts = prune_scripts(
            (c + cost, a + edit, t + new)
            for c, a, t in prefixes
            for cost, edit, new in edits
        )
    return min(
        script
        for script in expand_with_insertions(scripts)
        if re.fullmatch("(s?(ua)+)?", get_role_initials(script))
    )


def brute_force(rows, conv_ids):
    conversations = group_by_key(
        (row[0], (row[1] is not None, row[1], row[2] or "", row[3] or ""))
        for row in rows
    )
    for conv_id in conv_ids:
        sorted_rows = sorted(conversations.get(conv_id, []))
        turns, turn_numbers = [row[2:] for row in sorted_rows], {
            row[1] for row in sorted_rows
        } - {None}
        faults = list(find_faults(turns))
        cost, audit, repaired = find_min_cost_repair(turns, faults)
        gaps = (
            max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
            if turn_numbers
            else 0
        )
        invalid_transitions = sum(
            a[:1] + "," + b[:1] not in ("s,u", "u,a", "a,u")
            for (a, _), (b, _) in pairwise(turns)
        )
        digest = hashlib.sha256("\n".join(map(":".join, repaired)).encode()).hexdigest()
        yield conv_id, gaps, *map(
            faults.count, ("blank", "duplicate", "truncated")
        ), invalid_transitions, cost, audit, digest


def best_by_grammar(sequences):
    paths = (
        grammar.closed(matrix)[grammar.START][grammar.CLOSED]
        for matrix in grammar.build_transfer_matrices(sequences)
    )
    return [(path.cost, grammar.flatten_rope(path.rope)[::2]) for path in paths]


def best_by_search(sequence, every_script=False):
    faults = [
        ("", "truncated", "duplicate", "blank")[symbol // 4] for symbol in sequence
    ]
    return find_min_cost_repair(
        [(grammar.ROLE_INITIALS[symbol % 4], "") for symbol in sequence],
        faults,
        every_script,
    )[:2]


def test_short_sequences_match_exhaustive_search():
    sequences = [
        seq
        for length in (1, 2, 3)
        for seq in product([0, 1, 2, 3, 5, 6, 7, 10], repeat=length)
    ]
    assert best_by_grammar(sequences) == [
        best_by_search(seq, every_script=True) for seq in sequences
    ]


def test_long_sequences_share_rules_and_preserve_tie_breaking():
    rng = random.Random(1)
    motifs = [
        [2, 3] * 4,
        [2] * 5,
        [6, 7],
        [3, 7, 14],
        *([symbol] for symbol in range(grammar.TERMINALS)),
    ]
    sequences = [sum(rng.choices(motifs, k=rng.randint(1, 25)), []) for _ in range(150)]
    assert best_by_grammar(sequences) == [best_by_search(seq) for seq in sequences]
    rules, compressed = grammar.re_pair(sequences)
    expansions = [[symbol] for symbol in range(grammar.TERMINALS)]
    for left, right in rules:
        expansions.append(expansions[left] + expansions[right])
    assert [
        sum((expansions[symbol] for symbol in seq), []) for seq in compressed
    ] == sequences
    pairs = [pair for seq in compressed for pair in pairwise(seq)]
    assert len(pairs) == len(set(pairs))


def test_alternating_conversation_needs_logarithmic_number_of_matrix_products():
    long_sequence = [1, *[2, 3] * 50_000, 2]
    rules, (compressed,) = grammar.re_pair([long_sequence])
    assert len(rules) + len(compressed) < 40
    assert best_by_grammar([long_sequence]) == [(3, "K" * len(long_sequence) + "I")]


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(2)
    roles = ["user", "assistant"] * 5 + ["system", "tool", "User", "someone", "", None]
    texts = [
        None,
        "",
        " \t\v\f\r\n",
        "\xa0",
        "Yes.",
        "Yes. \n",
        "Why?",
        "cut off",
        "a:b\nc!",
    ]

    def make_turn(conv_id, length):
        text = rng.choice(texts) if rng.random() < 0.4 else f"Said {rng.random()}."
        return (
            conv_id,
            rng.choice([None, *range(-2, 2 * length)]),
            rng.choice(roles),
            text,
        )

    lengths = {None: 9, -1: 150, **{conv_id: 1 + conv_id % 12 for conv_id in range(80)}}
    random_rows = [
        make_turn(conv_id, length)
        for conv_id, length in lengths.items()
        for _ in range(length)
    ]
    return [
        *random_rows,
        *[(100, 5, "user", "Again.")] * 40,
        *[(101, 0, "user", "long " * 200_000 + ".")] * 2,
    ]


@pytest.mark.parametrize(
    "segment_turns", [repair.SEGMENT_TURNS, 4], ids=["whole", "in segments"]
)
def test_report_matches_brute_force(spark, rows, configure, segment_turns):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    conv_ids = {row[0] for row in rows} | {999}
    turns_df = documents(spark, rows, SCHEMA).withColumns(
        dict.fromkeys(("cost", "rows", "conversation"), F.lit("stale"))
    )
    report_df = queries.repair_report(
        turns_df, spark.createDataFrame(zip(conv_ids), "conv_id bigint"), segment_turns
    )
    assert plan_of(report_df).count("ArrowEvalPython [cheapest_edits") == 1 + (
        segment_turns == 4
    )
    assert sort_rows(rows_of(report_df)) == sort_rows(brute_force(rows, conv_ids))


def test_repaired_turns_record_lineage(spark):
    messages = [
        ("assistant", "Hello."),
        ("user", "Hi."),
        ("user", "Hi."),
        ("tool", "42."),
        ("user", " "),
    ]
    turns_df = documents(
        spark, [(7, 2 * index, *turn) for index, turn in enumerate(messages)], SCHEMA
    )
    (row,) = repair.repair_conversations(turns_df).collect()
    assert row[:-1] == (7, 0, True, 4, 1, 1, 0, 3, 14, "IKKDRD")
    assert [tuple(turn) for turn in row.turns] == [
        (None, "user", "", "I"),
        (0, "assistant", "Hello.", "K"),
        (2, "user", "Hi.", "K"),
        (6, "assistant", "42.", "R"),
    ]


def test_repaired_turn_numbers_are_contiguous_across_segments(spark, rows):
    repaired_rows = rows_of(
        repair.repaired_turns(documents(spark, rows, SCHEMA), segment_turns=8)
    )
    conversations = group_by_key((conv_id, turn) for conv_id, *turn in repaired_rows)
    for conv_id, *_, digest in brute_force(rows, {row[0] for row in rows}):
        turns = sorted(conversations.get(conv_id, []))
        assert [turn[0] for turn in turns] == list(range(len(turns)))
        assert (
            hashlib.sha256(
                "\n".join(f"{turn[1]}:{turn[2]}" for turn in turns).encode()
            ).hexdigest()
            == digest
        )


def test_skewed_conversation_is_split_across_partitions(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    columns = (
        "1L AS conv_id",
        "id AS turn",
        "IF(id % 2 = 0, 'user', 'assistant') AS role",
        "id || '.' AS text",
    )
    segments_df = repair.repair_conversations(spark.range(20_000).selectExpr(*columns))
    sizes, costs, partition_ids = zip(
        *rows_of(segments_df.select(F.size("turns"), "cost", F.spark_partition_id()))
    )
    assert (sum(sizes), max(sizes), sum(costs)) == (
        20_000,
        repair.SEGMENT_TURNS,
        0,
    ) and len(set(partition_ids)) > 1


def test_empty_table(spark):
    assert repair.repair_conversations(documents(spark, [], SCHEMA)).collect() == []


@pytest.mark.parametrize(
    "costs", [(9, 2, 50, 1), (0, 7, 1, 20)], ids=["rather delete", "rather insert"]
)
def test_repairs_are_optimal_with_custom_costs(spark, rows, costs):
    repaired_df = repair.repair_conversations(
        spark.createDataFrame(rows, SCHEMA), 6, repair.Costs(*costs)
    )
    segments = group_by_key(
        (row[0], row[1:])
        for row in rows_of(repaired_df.select("conv_id", "segment", "cost", "audit"))
    )
    conversations = group_by_key(
        (row[0], (row[1] is not None, row[1], row[2] or "", row[3] or ""))
        for row in rows
    )
    for conv_id, conv_rows in conversations.items():
        turns = [row[2:] for row in sorted(conv_rows)]
        _, segment_costs, audits = zip(*sorted(segments[conv_id]))
        assert (sum(segment_costs), "".join(audits)) == find_min_cost_repair(
            turns, list(find_faults(turns)), costs=costs
        )[:2]


@pytest.mark.parametrize("cost", [{"insert": 0}, {"delete": -1}, {"rerole": 2.5}])
def test_rejects_invalid_costs(cost):
    with pytest.raises(ValueError):
        repair.Costs(**cost)
