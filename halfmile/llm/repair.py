"""Repair conversations into an optional system turn followed by pairs of user and assistant turns.

Built-in functions sort the turns and detect faults. Only the resulting symbols are sent to Python, where
all conversations in a batch share one grammar (`edit_grammar`); the edits are then applied to the text
in the JVM. Long conversations are split into segments, whose transfer matrices are multiplied to find
the state at each boundary. The result is identical to repairing the conversation in a single task.
"""

from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from halfmile.llm import edit_grammar as grammar
from halfmile.llm.edit_grammar import Costs
from halfmile.llm.rows import (
    digest,
    with_group_rank,
    split_by_group_size,
    with_group_totals,
)
from halfmile.runtime import materialize

SEGMENT_TURNS = 1_024

_FAULTS = {
    "blank": grammar.BLANK,
    "duplicate": grammar.DUPLICATE,
    "truncated": grammar.TRUNCATED,
}
_VALID_ROLE_PAIRS = ("su", "ua", "au")
_ROLES = {"u": "user", "a": "assistant"}
_EDIT_PATH_SCHEMA = "struct<start: int, end: int, cost: bigint, rank: int>"


def repair_conversations(
    turns: DataFrame, segment_turns: int = SEGMENT_TURNS, costs: Costs = Costs()
) -> DataFrame:
    """Find the minimum-cost edits that make each conversation (`conv_id`, `turn`, `role`, `text`) well formed.

    A turn's fault is the first match among blank, duplicate (same role and text as an earlier turn) and
    truncated (does not end in '.', '!' or '?'). Roles are identified by their first letter. The edits, weighted
    by `costs`, are Keep, Rerole, Delete (required for blank and duplicate turns) and Insert (an empty turn).
    Ties are broken by the lexicographic order of the edit initials. Raise an edit's cost to discourage it:
    with `Costs(insert=5)` an unanswered question is deleted instead of getting an empty answer.

    Returns one row per `conv_id`, with `whole` set to true. Conversations of more than `segment_turns` turns
    instead get one row per zero-based `segment`; to combine them, sum the counts and concatenate the audits
    and turns. Each row contains:

    - counts of `blank`, `duplicate` and `truncated` turns, missing turn numbers (`gaps`) and invalid role
      transitions (`illegal`), all measured before the repair;
    - the repair `cost`, and an `audit` string of the edit initials;
    - the repaired `turns`, possibly empty: `turn` (null if inserted), `role`, `text` and `edit`.

    Null roles and texts are treated as empty, null ids form one conversation, and null turn numbers sort
    first. Ties on `turn` are ordered by role and text, so a repeated row counts as a duplicate. Texts are
    compared in full regardless of length. Other columns are ignored regardless of name, and empty input
    produces empty output.
    """
    if segment_turns < 1:
        raise ValueError("A segment has at least one turn")
    normalized = turns.selectExpr(
        "struct(conv_id) AS conversation",
        "bigint(turn) AS turn",
        "nvl(role, '') AS role",
        "nvl(text, '') AS text",
    )
    short_convs, long_convs = split_by_group_size(
        normalized, "conversation", segment_turns
    )
    repaired = _repair_segments(_as_single_segments(short_convs), costs)
    if long_convs is None:
        return repaired
    return repaired.unionByName(
        _repair_segments(_split_into_segments(long_convs, segment_turns, costs), costs)
    )


def repaired_turns(
    turns: DataFrame, segment_turns: int = SEGMENT_TURNS, costs: Costs = Costs()
) -> DataFrame:
    """Run `repair_conversations` and explode the result to one row per turn, ready for formatting.

    `turn` is renumbered consecutively from 0, `source_turn` is the original number (null for inserted turns),
    and `edit` is K, R or I. Conversations left empty produce no rows. For long conversations, the offset
    window runs over segment lengths only, so their turns are never collected in one task.
    """
    repaired = repair_conversations(turns, segment_turns, costs)
    segments = materialize(repaired.select("conv_id", "segment", "whole", "turns"))
    segmented = segments.filter("NOT whole").withColumn(
        "place", F.struct("conv_id", "segment")
    )
    offset_sql = "sum(length) OVER (PARTITION BY place.conv_id ORDER BY place.segment) - length AS before"
    offsets = segmented.selectExpr("place", "size(turns) AS length").selectExpr(
        "place", offset_sql
    )
    with_offsets = segments.filter("whole").unionByName(
        segmented.join(offsets.hint("merge"), "place"), allowMissingColumns=True
    )
    return with_offsets.selectExpr(
        "conv_id", "before", "posexplode(turns) AS (number, row)"
    ).selectExpr(
        "conv_id",
        "nvl(before, 0) + number AS turn",
        "row.role",
        "row.text",
        "row.turn AS source_turn",
        "row.edit",
    )


def _as_single_segments(turns: DataFrame) -> DataFrame:
    duplicate_window = Window.partitionBy("conversation", "role", "text").orderBy(
        "turn"
    )
    flagged = turns.repartition("conversation").withColumn(
        "repeated", F.row_number().over(duplicate_window) > 1
    )
    return (
        flagged.groupBy("conversation")
        .agg(_ordered_turns())
        .selectExpr(
            *(
                "*",
                "0L AS segment",
                "true AS whole",
                f"{grammar.START} AS entry",
                f"{grammar.CLOSED} AS exit",
            ),
            "cast(NULL AS struct<turn: bigint, symbol: int>) AS previous",
        )
    )


def _split_into_segments(
    turns: DataFrame, segment_turns: int, costs: Costs
) -> DataFrame:
    """Return each segment's turns, its `entry` and `exit` states on the minimum-cost path, and the `previous` turn."""
    content_hash = digest(
        F.concat(F.length("role").cast("string"), F.lit(":"), "role", "text")
    )
    ranked = with_group_rank(
        turns, "conversation", ["turn", "role", "text"]
    ).withColumn("said", content_hash)
    flagged = with_group_totals(
        ranked, ["conversation", "said"], "rank", first_said=("min", "rank")
    )
    flagged = flagged.selectExpr(
        "*", "rank > first_said AS repeated", f"rank div {segment_turns} AS segment"
    )
    segments = materialize(
        flagged.groupBy("conversation", "segment").agg(_ordered_turns())
    )
    last_turn = F.element_at("rows", -1).dropFields("role", "text").alias("last")
    summary = F.struct("segment", last_turn, _transfer_matrix(costs).alias("ways"))
    summaries = segments.select("conversation", summary.alias("summary"))
    chains = summaries.groupBy("conversation").agg(
        F.sort_array(F.collect_list("summary")).alias("chain")
    )
    boundaries = chains.withColumn(
        "states", _boundary_states(F.col("chain.ways"), costs)
    ).selectExpr(
        "conversation",
        """inline(transform(chain, (link, n) -> struct(
            link.segment, states[n] AS entry, states[n + 1] AS exit, get(chain, n - 1).last AS previous)))""",
    )
    return segments.join(
        boundaries.hint("merge"), ["conversation", "segment"]
    ).withColumn("whole", F.lit(False))


def _ordered_turns() -> Column:
    last_char = r"right(trim(TRAILING ' \t\n\u000B\u000C\r' FROM text), 1)"
    fault = f"""CASE WHEN {last_char} = '' THEN {grammar.BLANK} WHEN repeated THEN {grammar.DUPLICATE}
        WHEN {last_char} IN ('.', '!', '?') THEN {grammar.SOUND} ELSE {grammar.TRUNCATED} END"""
    symbol = f"{len(grammar.ROLE_INITIALS)} * {fault} + greatest(instr('{grammar.ROLE_INITIALS}', left(role, 1)) - 1, 0)"
    return F.expr(
        f"sort_array(collect_list(struct(turn, role, text, {symbol} AS symbol))) AS rows"
    )


def _repair_segments(segments: DataFrame, costs: Costs) -> DataFrame:
    n_roles = len(grammar.ROLE_INITIALS)

    def lag_sql(field: str) -> str:
        return f"IF(n = 0, previous.{field}, rows[n - 1].{field})"

    def sum_sql(expr: str) -> str:
        return f"aggregate(transform(rows, (row, n) -> nvl(bigint({expr}), 0)), 0L, (sum, each) -> try_add(sum, each))"

    def role_sql(symbol: str) -> str:
        return f"substring('{grammar.ROLE_INITIALS}', {symbol} % {n_roles} + 1, 1)"

    count_exprs = {
        "gaps": f"greatest(try_subtract(row.turn, {lag_sql('turn')}) - 1, 0)",
        **{
            name: f"row.symbol div {n_roles} = {fault}"
            for name, fault in _FAULTS.items()
        },
        "illegal": f"concat({role_sql(lag_sql('symbol'))}, {role_sql('row.symbol')}) NOT IN {_VALID_ROLE_PAIRS}",
    }
    return segments.withColumn("best", _best_edits(costs)).selectExpr(
        *("conversation.conv_id", "segment", "whole"),
        *(f"{sum_sql(expr)} AS {name}" for name, expr in count_exprs.items()),
        *("best.cost", "best.audit"),
        """transform(best.steps, step -> struct(
            IF(step.edit = 'I', NULL, rows[step.row].turn) AS turn, nvl(step.role, rows[step.row].role) AS role,
            IF(step.edit = 'I', '', rows[step.row].text) AS text, step.edit AS edit)) AS turns""",
    )


def _best_edits(costs: Costs) -> Column:
    """Compute a segment's `cost`, `audit` and `steps` (the `edit`, `row` and any new `role` of each output turn)."""
    step_type = pa.struct({"edit": pa.string(), "row": pa.int32(), "role": pa.string()})
    result_type = pa.struct(
        {"cost": pa.int64(), "audit": pa.string(), "steps": pa.list_(step_type)}
    )

    def decode_path(matrix: grammar.TransferMatrix, start: int, end: int) -> tuple:
        path = (grammar.closed(matrix, costs) if end == grammar.CLOSED else matrix)[
            start
        ][end]
        edits = grammar.flatten_rope(path.rope)
        steps = []
        row = 0
        for edit, role in zip(edits[::2], edits[1::2]):
            if edit != "D":
                steps.append((edit, row, None if edit == "K" else _ROLES[role]))
            row += edit != "I"
        return path.cost, edits[::2], steps

    @F.arrow_udf(
        "cost bigint, audit string, steps array<struct<edit: string, row: int, role: string>>"
    )
    def find_min_cost_edits(
        symbols: pa.Array, entry_states: pa.Array, exit_states: pa.Array
    ) -> pa.Array:
        key_to_index: dict[tuple, int] = {}
        keys = zip(
            map(tuple, symbols.to_pylist()),
            entry_states.to_pylist(),
            exit_states.to_pylist(),
        )
        indices = pa.array(
            [key_to_index.setdefault(key, len(key_to_index)) for key in keys],
            pa.int64(),
        )
        matrices = grammar.build_transfer_matrices(
            [sequence for sequence, _, _ in key_to_index], costs
        )
        return pa.array(
            [
                decode_path(matrix, *key[1:])
                for matrix, key in zip(matrices, key_to_index)
            ],
            result_type,
        ).take(indices)

    return find_min_cost_edits("rows.symbol", "entry", "exit")


def _transfer_matrix(costs: Costs) -> Column:
    """Compute a segment's transfer matrix, omitting the edit sequences (ropes)."""
    path_type = pa.struct(
        {"start": pa.int32(), "end": pa.int32(), "cost": pa.int64(), "rank": pa.int32()}
    )

    def flatten_matrix(matrix: grammar.TransferMatrix) -> list[tuple]:
        return [
            (start, end, *path[:2])
            for start, paths in enumerate(matrix)
            for end, path in paths.items()
        ]

    @F.arrow_udf(f"array<{_EDIT_PATH_SCHEMA}>")
    def compute_transfer_matrix(symbols: pa.Array) -> pa.Array:
        return pa.array(
            map(
                flatten_matrix,
                grammar.build_transfer_matrices(symbols.to_pylist(), costs),
            ),
            pa.list_(path_type),
        )

    return compute_transfer_matrix("rows.symbol")


def _boundary_states(matrices: Column, costs: Costs) -> Column:
    """Return the state at each segment boundary, including both ends, on the minimum-cost path through all segments."""

    def build_state_tracking_matrix(paths: pa.ListScalar) -> grammar.TransferMatrix:
        matrix = [{} for _ in grammar.STATES]
        for path in paths.as_py():
            matrix[path["start"]][path["end"]] = grammar.EditPath(
                path["cost"], path["rank"], str(path["end"])
            )
        return matrix

    def decode_states(chain: pa.ListScalar) -> list[int]:
        composed = grammar.closed(
            reduce(grammar.compose, map(build_state_tracking_matrix, chain.values)),
            costs,
        )
        visited_states = grammar.flatten_rope(
            composed[grammar.START][grammar.CLOSED].rope
        )
        return [
            grammar.START,
            *map(int, visited_states[: len(chain) - 1]),
            grammar.CLOSED,
        ]

    @F.arrow_udf("array<int>")
    def find_boundary_states(chains: pa.Array) -> pa.Array:
        return pa.array(map(decode_states, chains), pa.list_(pa.int32()))

    return find_boundary_states(matrices)
