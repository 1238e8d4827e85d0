import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from halfmile.llm.arrays import Words, pack_cells, unpack_cells
from tests.llm.support import words_of

TEXTS = st.lists(
    st.none() | st.text("aaaaaaab\0é\x1f\x85 \t\x0b\r", max_size=60), max_size=6
)


@given(TEXTS, st.integers(1, 7))
@settings(deadline=None, database=None)
def test_window_hashes_match_iff_words_match(texts, width):
    for _, words in Words.slabs(pa.array(texts, pa.string())):
        expected = [word for text in texts for word in words_of(text)]
        assert [
            words.data[start:end].decode()
            for start, end in zip(words.starts, words.ends)
        ] == expected
        assert words.counts.tolist() == [len(words_of(text)) for text in texts]
        *_, hashes = words.window_hashes(width)
        pairs = {
            (tuple(expected[i : i + width]), hashes[i])
            for i in np.flatnonzero(words.remaining >= width)
        }
        assert (
            len(pairs)
            == len({window for window, _ in pairs})
            == len({hash_value for _, hash_value in pairs})
        )


def test_packed_cells_round_trip_even_when_sliced():
    cells = pack_cells(np.arange(6, dtype=np.uint32), np.array([0, 1, 1, 4, 6]))
    values, lengths = unpack_cells(pa.chunked_array([cells[1:3], cells[:1]]), np.uint32)
    assert (values.tolist(), lengths.tolist()) == ([1, 2, 3, 0], [0, 3, 1])
