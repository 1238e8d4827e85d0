"""A blocked Bloom filter (Putze, Sanders and Singler, 2007) built as a DataFrame with only built-in functions.

Each key hashes to one block (row) and to one bit in each of that block's 64-bit words. The number of
blocks is fixed up front, so the filter can be broadcast even when the key set is too large to broadcast.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The false positive rate is about 1 in 250 at KEYS_PER_BLOCK and about 50% at MAX_KEYS_PER_BLOCK.
KEYS_PER_BLOCK = 16
MAX_KEYS_PER_BLOCK = 120
_WORDS = [f"filter_word_{i}" for i in range(4)]


def keys_are_hash_compatible(
    facts: DataFrame, lookup: DataFrame, keys: Sequence[str]
) -> bool:
    """Return whether matching join keys are guaranteed to hash equally: same types and no collation."""
    left_types, right_types = (
        [dtype for _, dtype in df.select(*keys).dtypes] for df in (facts, lookup)
    )
    return left_types == right_types and not any(
        "collate" in dtype for dtype in left_types
    )


def split(
    facts: DataFrame, lookup: DataFrame, keys: Sequence[str], num_blocks: int
) -> tuple[DataFrame, DataFrame]:
    """Split `facts`, without shuffling it, into rows that may match `lookup` and rows that definitely do not."""
    hash_cols = {
        "filter_hash": F.xxhash64(*keys),
        "filter_block": F.pmod(F.xxhash64(F.lit(1), *keys), F.lit(num_blocks)),
    }
    word_aggs = (
        F.bit_or(F.expr(f"shiftleft(1L, {_bit_index_sql(word)})")).alias(word)
        for word in _WORDS
    )
    bloom_filter = (
        lookup.select(*keys)
        .withColumns(hash_cols)
        .groupBy("filter_block")
        .agg(*word_aggs)
    )
    probed = facts.withColumns(hash_cols).join(
        F.broadcast(bloom_filter), "filter_block", "left"
    )

    def filter_facts(condition: Column) -> DataFrame:
        return probed.filter(condition).drop(*hash_cols, *_WORDS)

    might_match = F.expr(
        " AND ".join(
            f"bit_get({word}, {_bit_index_sql(word)}) <=> 1" for word in _WORDS
        )
    )
    return filter_facts(might_match), filter_facts(~might_match)


def _bit_index_sql(word: str) -> str:
    return f"int(shiftright(filter_hash, {6 * _WORDS.index(word)}) & 63)"
