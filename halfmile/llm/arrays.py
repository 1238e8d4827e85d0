"""NumPy utilities for Arrow batches: vectorized word tokenization and packing arrays into binary cells."""

from collections.abc import Iterator, Sequence
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Texts are processed in slabs (sub-batches) of about this many bytes to keep temporary arrays in the CPU cache.
SLAB_BYTES = 1 << 19
# The multipliers of the SplitMix64 generator (Steele, Lea and Flood, 2014).
_GOLDEN, _FIRST_MIX, _SECOND_MIX = np.array(
    [0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB], np.uint64
)


def mix(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection on 64-bit values."""
    values = (values ^ (values >> 30)) * _FIRST_MIX
    values = (values ^ (values >> 27)) * _SECOND_MIX
    return values ^ (values >> 31)


def combine_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Combine two hash arrays element-wise. The result depends on argument order."""
    return mix(left * _GOLDEN + right)


def lengths_to_offsets(lengths: np.ndarray | Sequence[int]) -> np.ndarray:
    """Return the start offset of each consecutive run, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def run_bounds(*columns: np.ndarray) -> np.ndarray:
    """Return the boundary indices of runs of consecutive rows that are equal in all `columns`."""
    is_boundary = np.zeros(len(columns[0]) + 1, bool)
    is_boundary[[0, -1]] = True
    for column in columns:
        is_boundary[1:-1] |= column[1:] != column[:-1]
    return np.flatnonzero(is_boundary)


def lookup_sorted(
    keys: np.ndarray, values: np.ndarray, query_keys: np.ndarray, default: int
) -> np.ndarray:
    """Return the value for each query key, or `default` if it is missing. `keys` must be sorted ascending."""
    if not len(keys):
        return np.full(len(query_keys), default, values.dtype)
    index = np.minimum(np.searchsorted(keys, query_keys), len(keys) - 1)
    return np.where(keys[index] == query_keys, values[index], default)


def pack_cells(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Pack each run of `values` into one binary cell, which is much cheaper to shuffle than a row per value."""
    offsets = (bounds * values.itemsize).astype(np.int32)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(values.tobytes())]
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, buffers)


def unpack_cells(
    cells: pa.Array | pa.ChunkedArray, dtype: np.dtype | type
) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values of the binary cells and the number of values in each cell."""
    cells = cells.cast(pa.large_binary())
    cells = cells.combine_chunks() if isinstance(cells, pa.ChunkedArray) else cells
    if not len(cells):
        return np.empty(0, dtype), np.empty(0, np.int64)
    _, offsets, data = cells.buffers()
    offsets = np.frombuffer(offsets, np.int64)[cells.offset :][: len(cells) + 1]
    return (
        np.frombuffer(data[offsets[0] : offsets[-1]], dtype),
        np.diff(offsets) // np.dtype(dtype).itemsize,
    )


class Words:
    """A batch of UTF-8 texts tokenized on ASCII whitespace, with words stored as ranges of one buffer.

    Word `i` is `data[starts[i]:ends[i]]`. Text `t` starts at byte `offsets[t]` and has `counts[t]` words,
    starting at word index `bounds[t]`. Hashes are keyed, so crafting a collision requires knowing `key`.
    """

    def __init__(self, texts: Sequence[bytes], key: int = 0):
        self.texts = texts
        self._key = np.uint64(key % 2**64)
        # Pad the buffer so an 8-byte read from the start of any word stays in bounds.
        self.data = b" ".join([b"", *texts, b" " * 8])
        self.bytes = np.frombuffer(self.data, np.uint8)
        self.offsets = 1 + lengths_to_offsets([len(text) + 1 for text in texts])
        is_space = (self.bytes == 32) | (self.bytes - 9 < 5)
        self.starts, self.ends = (
            (np.flatnonzero(is_space[1:] != is_space[:-1]) + 1).reshape(-1, 2).T
        )
        self.bounds = np.searchsorted(self.starts, self.offsets)
        self.counts = np.diff(self.bounds)

    @classmethod
    def slabs(
        cls, texts: pa.Array | pa.ChunkedArray, lower: bool = False, key: int = 0
    ) -> Iterator[tuple[int, "Words"]]:
        """Yield (first text index, `Words`) for each sub-batch of whole texts. `lower` affects A-Z only."""
        slab_ids = (
            np.cumsum(pc.binary_length(texts).fill_null(0).to_numpy(), dtype=np.int64)
            // SLAB_BYTES
        )
        for start, end in pairwise(run_bounds(slab_ids).tolist()):
            raw_texts = [
                text or b""
                for text in texts[start:end].cast(pa.large_binary()).to_pylist()
            ]
            yield start, cls(
                [text.lower() for text in raw_texts] if lower else raw_texts, key
            )

    @cached_property
    def text_of(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.texts)), self.counts)

    @cached_property
    def positions(self) -> np.ndarray:
        """The zero-based position of each word within its text."""
        return np.arange(len(self.starts)) - self.bounds[self.text_of]

    @cached_property
    def remaining(self) -> np.ndarray:
        """The number of words from each word to the end of its text, inclusive."""
        return self.counts[self.text_of] - self.positions

    @cached_property
    def hashes(self) -> np.ndarray:
        """The 64-bit hash of each word: the sum of the position-dependent hashes of its 8-byte blocks."""
        blocks = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))

        def hash_blocks(offsets: np.ndarray, bytes_left: np.ndarray) -> np.ndarray:
            bytes_left = bytes_left.astype(np.uint64)
            return mix(
                mix(
                    (blocks[offsets] << (64 - 8 * np.minimum(bytes_left, 8)))
                    ^ self._key
                )
                + bytes_left * _GOLDEN
            )

        lengths = self.ends - self.starts
        hashes = hash_blocks(self.starts, lengths)
        long_words = np.flatnonzero(lengths > 8)
        n_extra_blocks = (lengths[long_words] - 1) >> 3
        bounds = lengths_to_offsets(n_extra_blocks)
        offsets = np.repeat(
            self.starts[long_words] + 8 - 8 * bounds[:-1], n_extra_blocks
        ) + 8 * np.arange(bounds[-1])
        hashes[long_words] += np.add.reduceat(
            hash_blocks(
                offsets, np.repeat(self.ends[long_words], n_extra_blocks) - offsets
            ),
            bounds[:-1],
        )
        return hashes

    def window_hashes(self, width: int) -> Iterator[np.ndarray]:
        """For each n in `doubling_widths(width)`, yield the hash of the n-gram starting at every word.

        Hashes are invalid at positions where fewer than n words remain in the text.
        """
        hashes = self.hashes
        yield hashes
        for prev_width, next_width in pairwise(doubling_widths(width)):
            hashes = combine_hashes(hashes, np.roll(hashes, prev_width - next_width))
            yield hashes


def doubling_widths(width: int) -> list[int]:
    """Return the powers of two below `width`, then `width`. Two windows of one size cover a window of the next."""
    return [1 << power for power in range((width - 1).bit_length())] + [width]
