"""Document fingerprints using context-triggered piecewise hashing (based on Kornblum, 2006).

A seven-byte window slides over the text. A piece ends wherever the window hash falls below a threshold,
and each piece contributes one character to the signature. Cut points depend only on nearby bytes, so an
edit changes only the characters of the pieces it touches, even if it shifts the rest of the text.

The format is `block size:signature:signature at twice that size`. The block size (the mean piece
length) is the first power of two that covers the whole text in at most 64 pieces.
"""

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from halfmile.llm.arrays import lengths_to_offsets, mix, pack_cells
from halfmile.llm.rows import pack_columns, unpack_columns
from halfmile.runtime import repartition_if_small

WINDOW_BYTES = 7
MAX_PIECES = 64
ALPHABET = string.ascii_uppercase + string.ascii_lowercase + string.digits + "+/"
# Minimum common substring length. Below this, similarity between signatures is treated as coincidental.
COMMON_RUN = 4

# Hash texts in chunks of this size so that temporary arrays stay in the CPU cache.
_CHUNK_BYTES = 1 << 16
# A cut point of level n applies to block sizes up to 2 ** n. The end of a text is a cut point for all sizes.
_END_LEVEL = 63
_FINGERPRINT_PATTERN = rf"^[1-9][0-9]{{0,17}}(:[{ALPHABET}]{{0,{MAX_PIECES}}}){{2}}$"


def add_fingerprints(docs: DataFrame) -> DataFrame:
    """Add a `fingerprint` column computed from `text`, replacing any existing column of that name.

    Texts are hashed in full, and memory use grows little with their length. Null is treated as empty
    text, whose fingerprint is '1::'. Rows are hashed independently, so identical texts get identical
    fingerprints and ids may be null or duplicated. Empty input produces empty output.
    """
    return unpack_columns(
        pack_columns(repartition_if_small(docs), result=fingerprint(F.col("text"))),
        fingerprint=F.col("result"),
    )


def fingerprint(text: Column) -> Column:
    @F.arrow_udf("string")
    def piecewise_hash(texts: pa.Array) -> pa.Array:
        return compute_fingerprints(texts)

    return piecewise_hash(text)


def fingerprint_similarity(left: Column, right: Column) -> Column:
    """Return the similarity of two fingerprints from 0 to 1, or null if either is null or malformed.

    Signatures are compared at the smallest shared block size. The score is 1 - edit distance / combined
    length, where a substitution costs 2. Identical fingerprints score 1. The score is 0 if the block sizes
    differ by more than a factor of two, or if the signatures have no common substring of `COMMON_RUN`
    characters (or half the shorter signature, if that is less).
    """

    @F.arrow_udf("double")
    def signature_similarity(left_batch: pa.Array, right_batch: pa.Array) -> pa.Array:
        return compute_similarities(left_batch, right_batch)

    return signature_similarity(left, right)


def compute_fingerprints(texts: pa.Array) -> pa.Array:
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    sizes = pc.binary_length(texts).to_numpy()
    # Start the search at a block size expected to produce two to four times `MAX_PIECES` pieces.
    min_levels = np.frexp(np.maximum(sizes // (2 * MAX_PIECES), 1))[1] - 1
    text_idx, cut_levels, prefix_sums = _find_cut_points(texts, sizes, min_levels)
    level_counts = np.bincount(
        text_idx * (_END_LEVEL + 1) + cut_levels,
        minlength=len(texts) * (_END_LEVEL + 1),
    )
    piece_counts = np.cumsum(
        level_counts.reshape(len(texts), _END_LEVEL + 1)[:, ::-1], axis=1
    )
    selected_levels = np.maximum(min_levels, (piece_counts > MAX_PIECES).sum(1))

    def build_signatures(levels: np.ndarray) -> pa.Array:
        is_cut = cut_levels >= levels[text_idx]
        piece_hashes = mix(np.diff(prefix_sums[is_cut], prepend=np.uint64(0)))
        characters = np.frombuffer(ALPHABET.encode(), np.uint8)[piece_hashes >> 58]
        return pack_cells(
            characters,
            lengths_to_offsets(np.bincount(text_idx[is_cut], minlength=len(texts))),
        ).cast(pa.string())

    block_sizes = pa.array(1 << selected_levels).cast(pa.string())
    return pc.binary_join_element_wise(
        block_sizes,
        build_signatures(selected_levels),
        build_signatures(selected_levels + 1),
        ":",
    )


def compute_similarities(left: pa.Array, right: pa.Array) -> pa.Array:
    sides = [side.cast(pa.string()).fill_null("") for side in (left, right)]
    valid_masks = [
        pc.match_substring_regex(side, _FINGERPRINT_PATTERN) for side in sides
    ]
    fields = [
        pc.split_pattern(pc.if_else(is_valid, side, "1::"), ":")
        for side, is_valid in zip(sides, valid_masks)
    ]
    sizes = [pc.list_element(side, 0).cast(pa.int64()).to_numpy() for side in fields]
    common_size = np.maximum(*sizes)
    a, b = (
        pc.if_else(size == common_size, *(pc.list_element(side, n) for n in (1, 2)))
        for side, size in zip(fields, sizes)
    )
    lengths = np.array([pc.binary_length(side).to_numpy() for side in (a, b)])
    lcs_lengths, run_lengths = _align_signatures(a, b)
    is_comparable = (2 * np.minimum(*sizes) >= common_size) & (
        run_lengths >= np.minimum(COMMON_RUN, (lengths.min(0) + 1) // 2)
    )
    scores = is_comparable * np.divide(
        2 * lcs_lengths,
        lengths.sum(0),
        out=np.ones(len(lcs_lengths)),
        where=lengths.any(0),
    )
    return pa.array(scores, mask=~pc.and_(*valid_masks).to_numpy(zero_copy_only=False))


def _find_cut_points(
    texts: pa.Array, sizes: np.ndarray, min_levels: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the text index, level and window-hash prefix sum of each cut point at or above its text's minimum level.

    A piece's hash is the difference of two prefix sums. Windows overlap, so the hash is sensitive to byte order.
    """
    # Zero-pad before each text so that no window spans two texts and an eight-byte read can end at any text byte.
    data = bytes(WINDOW_BYTES).join([b"", *texts.to_pylist()])
    ends = np.cumsum(sizes + WINDOW_BYTES)
    region_bounds = np.append(
        np.column_stack(
            [ends - sizes - WINDOW_BYTES, ends - sizes, ends - (sizes > 0)]
        ),
        len(data),
    )
    thresholds = np.zeros((len(texts), 3), np.uint64)
    thresholds[:, 1], thresholds[:, 2] = (
        np.uint64(1 << 63) >> min_levels.astype(np.uint64),
        1 << 63,
    )
    cut_points = [
        (np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(0, np.uint64))
    ]
    running_sum = np.zeros(1, np.uint64)
    for start in range(WINDOW_BYTES, len(data), _CHUNK_BYTES):
        stop = min(start + _CHUNK_BYTES, len(data))
        first = np.searchsorted(region_bounds, start, "right") - 1
        last = np.searchsorted(region_bounds, stop)
        threshold = np.repeat(
            thresholds.ravel()[first:last],
            np.diff(np.clip(region_bounds[first : last + 1], start, stop)),
        )
        windows = (
            np.ndarray(stop - start, "<u8", data, start - WINDOW_BYTES, strides=(1,))
            | 0xFF
        )
        hashes = mix(windows) >> 1
        prefix_sums = running_sum + np.cumsum(hashes * (threshold > 0))
        offsets = np.flatnonzero(hashes < threshold)
        cut_points.append((start + offsets, hashes[offsets], prefix_sums[offsets]))
        running_sum = prefix_sums[-1:]
    positions, hashes, prefix_sums = map(np.concatenate, zip(*cut_points))
    text_idx = np.searchsorted(ends, positions, "right")
    leading_zeros = 52 - np.frexp(hashes >> 11)[1]
    return (
        text_idx,
        np.where(positions == ends[text_idx] - 1, _END_LEVEL, leading_zeros),
        prefix_sums,
    )


def _align_signatures(left: pa.Array, right: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return each pair's longest common subsequence (LCS) and substring lengths, the latter capped at `COMMON_RUN`.

    A column of the DP table fits in one machine word (Allison and Dix, 1986), so all pairs are processed together.
    """
    padded = (
        pc.ascii_rpad(side, MAX_PIECES, pad).to_pylist()
        for side, pad in ((left, "<"), (right, ">"))
    )
    a, b = (
        np.frombuffer("".join(side).encode(), np.uint8).reshape(len(left), MAX_PIECES)
        for side in padded
    )
    unmatched = np.full(len(a), 2**64 - 1, np.uint64)
    runs, seen_runs = np.zeros((2, COMMON_RUN, len(a)), np.uint64)
    for character in b.T:
        match_mask = (
            np.packbits(a == character[:, None], axis=1, bitorder="little")
            .view("<u8")
            .ravel()
        )
        unmatched = (unmatched + (unmatched & match_mask)) | (unmatched & ~match_mask)
        runs = np.vstack([match_mask, (runs[:-1] << 1) & match_mask])
        seen_runs |= runs
    return np.bitwise_count(~unmatched).astype(np.int64), (seen_runs != 0).sum(0)
