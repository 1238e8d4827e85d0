"""Task-local shingling, adaptive prefix filtering and block-wise comparison of shingle sets."""

from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa

from halfmile.llm.arrays import Words, lengths_to_offsets, combine_hashes, run_bounds
from halfmile.llm.census import Frequencies

SET_SCHEMA = "digest binary, size bigint, tokens array<bigint>, prefix int, short_prefix int, matches int, crowding double"
LINK_SCHEMA = "digest binary, leader binary, links bigint"
# Cost model: verifying this many shingles of a candidate costs about as much as scanning one posting.
_SHINGLES_PER_POSTING = 8
_TOKENS_PER_PRODUCT = 4096


@dataclass(frozen=True)
class PrefixScheme:
    """Adaptive prefix filtering for a Jaccard threshold (Wang, Li and Feng, 2012).

    With shingles sorted by ascending frequency, two similar sets share a token among the first
    `size - ceil(threshold * size) + 1` of each. Extending the prefixes by `matches - 1` tokens guarantees
    `matches` shared tokens. If the two sets use different values of `matches`, the smaller one applies.

    The overlap must cover a larger fraction of the smaller set of a pair, so its required matches all
    fall within a shorter prefix (Xiao, Wang, Lin and Yu, 2008).
    """

    threshold: Fraction
    shingle_words: int
    max_matches: int = 8

    def shingles(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct shingle hashes of each text, and the text index of each hash."""
        starts = np.flatnonzero(
            (words.remaining >= self.shingle_words) | (words.positions == 0)
        )
        hashes = words.hashes[starts]
        remaining = words.remaining[starts]
        text_ids = words.text_of[starts]
        for offset in range(1, self.shingle_words):
            extended = combine_hashes(
                hashes, words.hashes.take(starts + offset, mode="clip")
            )
            hashes = np.where(remaining > offset, extended, hashes)
        for start, end in pairwise(run_bounds(text_ids).tolist()):
            hashes[start:end].sort()
        distinct = run_bounds(text_ids, hashes)[:-1]
        return hashes[distinct], text_ids[distinct]

    def ordered_sets(
        self, words: Words, digests: pa.Array, frequencies: Frequencies
    ) -> pa.RecordBatch:
        """Build one `SET_SCHEMA` row per text, with tokens sorted by ascending frequency.

        Shingles unique to one text sort first and cannot match, so they are excluded from `tokens`
        and from the prefix lengths. A set whose prefix contains only unique shingles gets no tokens.
        `crowding` is the mean number of other sets containing each shingle of the basic prefix.
        """
        hashes, text_ids = self.shingles(words)
        counts = frequencies(hashes)
        is_shared = counts > 1
        sizes, n_shared = (
            np.bincount(ids, minlength=len(digests))
            for ids in (text_ids, text_ids[is_shared])
        )
        numer, denom = self.threshold.as_integer_ratio()
        min_overlap = -(-sizes * numer // denom)
        min_overlap_if_smaller = -(-sizes * 2 * numer // (numer + denom))
        n_tokens = np.where(n_shared >= min_overlap, n_shared, 0)
        token_idx = np.flatnonzero(is_shared & (n_tokens > 0)[text_ids])
        token_idx = token_idx[
            np.lexsort((hashes[token_idx], counts[token_idx], text_ids[token_idx]))
        ]
        offsets = lengths_to_offsets(n_tokens)
        posting_counts = counts[token_idx] - 1
        prefix, matches = np.zeros((2, len(digests)), np.int32)
        prefix_postings = np.zeros(len(digests))
        for i in np.flatnonzero(n_tokens):
            postings = posting_counts[offsets[i] : offsets[i + 1]]
            basic_length = n_tokens[i] - min_overlap[i] + 1
            matches[i] = self.cheapest_matches(postings, basic_length, sizes[i])
            prefix[i], prefix_postings[i] = (
                basic_length + matches[i] - 1,
                postings[:basic_length].sum(),
            )
        slack = n_tokens - min_overlap_if_smaller
        return pa.record_batch(
            {
                "digest": digests,
                "size": sizes,
                "tokens": pa.ListArray.from_arrays(
                    offsets.astype(np.int32), hashes[token_idx].view(np.int64)
                ),
                "prefix": prefix,
                "short_prefix": np.where(slack >= 0, slack + matches, 0).astype(
                    np.int32
                ),
                "matches": matches,
                "crowding": prefix_postings / (sizes - min_overlap + 1),
            }
        )

    def cheapest_matches(self, postings: np.ndarray, basic: int, size: int) -> int:
        """Choose the number of required prefix matches that minimizes the estimated cost.

        `postings` counts the other sets containing each token, and `basic` is the basic prefix length.
        Each extra token adds its postings to the scan, but requiring m matches limits P postings to at
        most P / m candidates.
        """
        scanned = np.cumsum(postings[: basic + self.max_matches - 1])[basic - 1 :]
        candidates = scanned / np.arange(1, len(scanned) + 1)
        return 1 + int(np.argmin(scanned + candidates * size / _SHINGLES_PER_POSTING))

    def compare(
        self, left: pa.StructArray, right: pa.StructArray | None
    ) -> pa.RecordBatch:
        """Similarity-join two blocks of sets, or self-join `left` if `right` is None.

        Returns one `LINK_SCHEMA` row per matched set, so the output is never larger than the input.
        `links` counts the set's matches, including their copies, and `leader` is the representative of
        its connected component within these blocks.
        """
        a = _Block(left)
        b = a if right is None else _Block(right)
        numer, denom = self.threshold.as_integer_ratio()
        linked = _count_overlaps(
            *a.postings(a.in_prefix), *b.postings(b.in_prefix)
        ) >= np.minimum.outer(a.matches, b.matches)
        linked &= (
            np.minimum.outer(a.size, b.size) * denom
            >= np.maximum.outer(a.size, b.size) * numer
        )
        if right is None:
            np.fill_diagonal(linked, False)
        overlaps = _count_overlaps(
            *a.postings(linked.any(1)[a.owner]), *b.postings(linked.any(0)[b.owner])
        )
        linked &= overlaps * denom >= (np.add.outer(a.size, b.size) - overlaps) * numer
        if right is None:
            digests, links = a.digests, linked @ a.copies
            leaders, _ = _component_leaders(linked | np.eye(len(linked), dtype=bool))
        else:
            digests = pa.concat_arrays([a.digests, b.digests])
            links = np.concatenate([linked @ b.copies, a.copies @ linked])
            leaders = np.concatenate(_component_leaders(linked))
        matched_idx = np.flatnonzero(links)
        columns = [
            digests.take(matched_idx),
            digests.take(leaders[matched_idx]),
            links[matched_idx],
        ]
        return pa.record_batch(columns, names=["digest", "leader", "links"])


class _Block:
    def __init__(self, sets: pa.StructArray):
        self.digests = sets.field("digest")
        self.size, self.copies, self.matches, prefix = (
            sets.field(name).to_numpy()
            for name in ("size", "copies", "matches", "prefix")
        )
        lengths = sets.field("tokens").value_lengths().to_numpy()
        self.tokens = sets.field("tokens").flatten().to_numpy()
        self.owner = np.repeat(np.arange(len(sets)), lengths)
        self.in_prefix = (
            np.arange(len(self.tokens))
            < (lengths_to_offsets(lengths)[:-1] + prefix)[self.owner]
        )

    def postings(self, mask: np.ndarray) -> tuple[np.ndarray, np.ndarray, int]:
        return self.tokens[mask], self.owner[mask], len(self.size)


def _count_overlaps(
    a_tokens: np.ndarray,
    a_set_ids: np.ndarray,
    n_a: int,
    b_tokens: np.ndarray,
    b_set_ids: np.ndarray,
    n_b: int,
) -> np.ndarray:
    """Count the tokens shared by each pair of sets across two blocks by multiplying incidence matrices."""
    tokens = np.concatenate([a_tokens, b_tokens])
    order = np.argsort(tokens)
    row_idx = np.concatenate([a_set_ids, n_a + b_set_ids])[order]
    run_offsets = run_bounds(tokens[order])
    overlaps = np.zeros((n_a, n_b), np.int64)
    for start in range(0, len(run_offsets) - 1, _TOKENS_PER_PRODUCT):
        bounds = run_offsets[start : start + _TOKENS_PER_PRODUCT + 1]
        incidence = np.zeros((n_a + n_b, len(bounds) - 1), np.float32)
        incidence[
            row_idx[bounds[0] : bounds[-1]],
            np.repeat(np.arange(len(bounds) - 1), np.diff(bounds)),
        ] = 1
        overlaps += (incidence[:n_a] @ incidence[n_a:].T).astype(np.int64)
    return overlaps


def _component_leaders(adjacency: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Label each row and column of `adjacency` with the lowest row index in its connected component."""
    n_rows = len(adjacency)
    row_labels = np.arange(n_rows)
    while True:
        column_labels = np.where(adjacency, row_labels[:, None], n_rows).min(0)
        new_labels = np.minimum(
            row_labels, np.where(adjacency, column_labels, n_rows).min(1)
        )
        if (new_labels == row_labels).all():
            return row_labels, column_labels
        row_labels = new_labels[new_labels]
