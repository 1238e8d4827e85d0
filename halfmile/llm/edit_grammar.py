"""Minimum-cost edits for a batch of turn sequences, using dynamic programming over a shared grammar.

Each turn is encoded as a symbol for its role and fault type. Re-Pair (Larsson and Moffat, 2000) compresses
the sequences into binary rules. Each rule gets one min-plus transfer matrix, the product of its two
children's matrices, so a repeated run of turns is solved once regardless of where or how often it occurs.
"""

from collections import defaultdict
from collections.abc import Iterable, Sequence
from dataclasses import astuple, dataclass
from functools import reduce
from heapq import heappop, heappush
from itertools import product
from typing import NamedTuple

# A symbol is encoded as fault * len(ROLE_INITIALS) + role index. '?' represents any other role.
ROLE_INITIALS = "?sua"
SOUND, TRUNCATED, DUPLICATE, BLANK = FAULTS = range(4)
TERMINALS = len(FAULTS) * len(ROLE_INITIALS)

# States of the automaton for (s?(ua)+)?. CLOSED is the final state after the last turn.
START, AFTER_SYSTEM, AFTER_USER, AFTER_ASSISTANT = STATES = range(4)
CLOSED = -1
_EXPECTED_ROLES = "uuau"
_TRANSITIONS = {
    (START, "s"): AFTER_SYSTEM,
    (START, "u"): AFTER_USER,
    (AFTER_SYSTEM, "u"): AFTER_USER,
    (AFTER_USER, "a"): AFTER_ASSISTANT,
    (AFTER_ASSISTANT, "u"): AFTER_USER,
}

# An edit script: a string with two characters per edit (operation and resulting role), or a pair of ropes.
Rope = str | tuple


@dataclass(frozen=True)
class Costs:
    """Cost of each edit operation. Keeping a turn is free; `truncation` is added for a retained truncated turn."""

    rerole: int = 3
    delete: int = 4
    insert: int = 3
    truncation: int = 3

    def __post_init__(self):
        if (
            not all(isinstance(cost, int) and cost >= 0 for cost in astuple(self))
            or not self.insert
        ):
            raise ValueError(
                "Costs are whole numbers from 0, and from 1 for an insertion"
            )


class EditPath(NamedTuple):
    """The optimal edits between two states. `rank` orders the edit scripts of all paths from the same state."""

    cost: int
    rank: int | tuple | str
    rope: Rope


# For each start state, the optimal path to every reachable end state.
TransferMatrix = list[dict[int, EditPath]]


def compose(first: TransferMatrix, second: TransferMatrix) -> TransferMatrix:
    """Return the min-plus product, using ranks to break ties by the lexicographically smaller edit script.

    Every script in `first` ends with the edit of its last turn, so none is a prefix of another. Their
    order therefore takes precedence, and `second` only orders paths through the same intermediate state.
    """
    return [
        _select_best_paths(
            (
                end,
                EditPath(
                    left.cost + right.cost,
                    (left.rank, right.rank),
                    (left.rope, right.rope),
                ),
            )
            for middle, left in paths.items()
            for end, right in second[middle].items()
        )
        for paths in first
    ]


def closed(transfer: TransferMatrix, costs: Costs = Costs()) -> TransferMatrix:
    """Insert any missing trailing turns, so that every path ends in the `CLOSED` state."""
    suffixes = {START: "", AFTER_SYSTEM: "IuIa", AFTER_USER: "Ia", AFTER_ASSISTANT: ""}
    return compose(
        transfer,
        [
            {
                CLOSED: EditPath(
                    costs.insert * suffixes[state].count("I"), 0, suffixes[state]
                )
            }
            for state in STATES
        ],
    )


def flatten_rope(rope: Rope) -> str:
    parts, stack = [], [rope]
    while stack:
        part = stack.pop()
        if isinstance(part, str):
            parts.append(part)
        else:
            stack += part[::-1]
    return "".join(parts)


def build_transfer_matrices(
    sequences: Sequence[Sequence[int]], costs: Costs = Costs()
) -> list[TransferMatrix]:
    """Build the transfer matrix of each non-empty sequence, bottom-up over the shared grammar."""
    rules, compressed = re_pair(sequences)
    matrices = [_turn_transfer_matrix(symbol, costs) for symbol in range(TERMINALS)]
    for first, second in rules:
        matrices.append(compose(matrices[first], matrices[second]))
    return [
        reduce(compose, (matrices[symbol] for symbol in sequence))
        for sequence in compressed
    ]


def re_pair(
    sequences: Sequence[Sequence[int]],
) -> tuple[list[tuple[int, int]], list[list[int]]]:
    """Replace the most frequent adjacent pair with a new symbol until no pair occurs twice.

    Returns the rules, whose symbols are numbered from `TERMINALS`, and the compressed sequences.
    """
    symbols = [
        None,
        *(symbol for sequence in sequences for symbol in (*sequence, None)),
    ]
    boundaries = [pos for pos, symbol in enumerate(symbols) if symbol is None]
    prev_pos = list(range(-1, len(symbols) - 1))
    next_pos = list(range(1, len(symbols) + 1))
    occurrences = defaultdict(set)
    heap = []
    rules = []
    dirty_pairs = set()

    def update_occurrences(pos: int, present: bool) -> None:
        if None not in (pair := (symbols[pos], symbols[next_pos[pos]])):
            (occurrences[pair].add if present else occurrences[pair].discard)(pos)
            dirty_pairs.add(pair)

    def replace_pair(pos: int, symbol: int) -> None:
        removed = next_pos[pos]
        for neighbour in (prev_pos[pos], pos, removed):
            update_occurrences(neighbour, present=False)
        symbols[pos], symbols[removed], next_pos[pos], prev_pos[next_pos[removed]] = (
            symbol,
            None,
            next_pos[removed],
            pos,
        )
        for neighbour in (prev_pos[pos], pos):
            update_occurrences(neighbour, present=True)

    for pos in range(len(symbols) - 1):
        update_occurrences(pos, present=True)
    while dirty_pairs or heap:
        if dirty_pairs:
            if len(occurrences[pair := dirty_pairs.pop()]) > 1:
                heappush(heap, (-len(occurrences[pair]), pair))
            continue
        neg_count, pair = heappop(heap)
        if -neg_count == len(occurrences[pair]):
            for pos in sorted(occurrences[pair]):
                # In a run of identical symbols, a replacement invalidates the overlapping occurrence.
                if pos in occurrences[pair]:
                    replace_pair(pos, TERMINALS + len(rules))
            rules.append(pair)
    return rules, [
        [symbol for symbol in symbols[a:b] if symbol is not None]
        for a, b in zip(boundaries, boundaries[1:])
    ]


def _select_best_paths(
    candidates: Iterable[tuple[int, EditPath]],
) -> dict[int, EditPath]:
    """Select the path with the lowest (cost, rank) for each end state, and renumber the ranks from 0."""
    best = dict(
        sorted(candidates, key=lambda candidate: candidate[1][:2], reverse=True)
    )
    ranked_states = sorted(best, key=lambda end: best[end].rank)
    return {
        end: EditPath(best[end].cost, rank, best[end].rope)
        for rank, end in enumerate(ranked_states)
    }


def _turn_transfer_matrix(symbol: int, costs: Costs) -> TransferMatrix:
    """Build one turn's matrix: up to two insertions, then its own edit. A third insertion would only form a cycle."""
    fault, initial = divmod(symbol, len(ROLE_INITIALS))
    initial = ROLE_INITIALS[initial]
    penalty = costs.truncation * (fault == TRUNCATED)
    candidates = [[] for _ in STATES]
    for start, insertions in product(STATES, range(3)):
        state, script = start, ""
        for _ in range(insertions):
            state, script = (
                _TRANSITIONS[state, _EXPECTED_ROLES[state]],
                f"{script}I{_EXPECTED_ROLES[state]}",
            )
        edits = [(state, costs.delete, "D-")]
        for edit, cost, role in (
            ("K", 0, initial),
            ("R", costs.rerole, _EXPECTED_ROLES[state]),
        ):
            if fault < DUPLICATE and (state, role) in _TRANSITIONS:
                edits.append((_TRANSITIONS[state, role], cost + penalty, edit + role))
        insert_cost = costs.insert * insertions
        candidates[start] += [
            (end, EditPath(insert_cost + cost, script + edit, script + edit))
            for end, cost, edit in edits
        ]
    return [_select_best_paths(state_candidates) for state_candidates in candidates]
