import hashlib
import random
from collections import Counter, defaultdict
from itertools import accumulate, pairwise

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from halfmile.llm import sharding
from tests.llm.support import sort_rows, documents, collect_checked_rows


def min_shard_capacity(sizes, num_shards):
    """Return the smallest possible maximum shard size over contiguous splits, using dynamic programming."""
    prefix_sums = np.array(list(accumulate(sizes, initial=0)))
    best = prefix_sums
    for _ in range(num_shards - 1):
        best = np.array(
            [
                np.maximum(best[: i + 1], total - prefix_sums[: i + 1]).min()
                for i, total in enumerate(prefix_sums)
            ]
        )
    return best[-1]


def checked_loads(spark, rows, num_shards):
    assignments = collect_checked_rows(
        sharding.assign_shards(documents(spark, rows), num_shards),
        "doc_id",
        "text",
        "size",
        "shard",
        "slot",
    )
    assert sort_rows(row[:2] for row in assignments) == sort_rows(rows)
    group_sizes = Counter()
    loads = Counter()
    slots_by_shard = defaultdict(list)
    for _, text, size, shard, slot in assignments:
        data = (text or "").encode()
        assert size == len(data) + 16 and 0 <= shard < num_shards
        group_sizes[hashlib.sha256(data).digest(), shard] += size
        loads[shard] += size
        slots_by_shard[shard].append(slot)
    sorted_keys = sorted(group_sizes)
    assert len(dict(sorted_keys)) == len(sorted_keys) and [
        shard for _, shard in sorted_keys
    ] == sorted(shard for _, shard in sorted_keys)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    assert max(loads.values(), default=0) == min_shard_capacity(
        [group_sizes[key] for key in sorted_keys], num_shards
    )
    return loads


def texts(seed, count):
    rng = random.Random(seed)
    return [f"{i}é" + "x" * int(rng.lognormvariate(4, 1)) for i in range(count)]


def test_finds_optimal_capacity_while_fetching_few_groups(spark, monkeypatch):
    monkeypatch.setattr(sharding, "GROUPS_PER_PAGE", 4)
    fetched = []
    original_partition = sharding._GroupLayout.partition
    monkeypatch.setattr(
        sharding._GroupLayout,
        "partition",
        lambda layout: (original_partition(layout), fetched.extend(layout.known))[0],
    )
    rows = [
        *enumerate(texts(1, 3_000)),
        (None, None),
        (None, ""),
        (5, "twice"),
        (5, "twice"),
    ]
    loads = checked_loads(spark, rows, 7)
    assert len(loads) == 7 and min(loads.values()) > 0.95 * max(loads.values())
    assert len(fetched) < 300


def test_skewed_group_gets_own_shard_and_remaining_shards_are_balanced(spark):
    loads = sorted(
        checked_loads(
            spark, list(enumerate(texts(2, 1_000) + ["hot " * 30] * 500)), 12
        ).values()
    )
    assert (
        len(loads) == 12
        and loads[-1] == 500 * 136
        and loads[-2] < 1.5 * sum(loads[:-1]) / 11
    )


@pytest.mark.parametrize(("count", "shards"), [(0, 40), (3, 40), (60, 40), (5, 1)])
def test_few_groups(spark, count, shards):
    assert (
        len(checked_loads(spark, list(enumerate(texts(3, count))), shards))
        >= min(count, shards) * 0.8
    )


def test_shuffled_shards_separate_duplicates_and_are_deterministic(spark):
    rows = (
        [*enumerate(texts(5, 300))] * 3 + [(None, None)] * 2 + [(-1, "long " * 100_000)]
    )
    docs_df = documents(spark, rows).withColumns(
        dict.fromkeys(("Size", "slot", "copy"), F.lit("stale"))
    )
    first, second = (
        sorted(
            collect_checked_rows(
                sharding.assign_shuffled_shards(input_df, 5),
                "shard",
                "slot",
                "doc_id",
                "text",
                "size",
                "copy",
            )
        )
        for input_df in (docs_df, docs_df.repartition(7))
    )
    assert first == second and len({row[:2] for row in first}) == len(rows)
    assert sort_rows(row[2:] for row in first) == sort_rows(
        (*row, len((row[1] or "").encode()) + 16, "stale") for row in rows
    )
    assert sum(a[2] == b[2] for a, b in pairwise(first)) < 10


def test_shards_are_written_in_slot_order(spark, tmp_path):
    assigned_df = sharding.assign_shards(
        spark.createDataFrame(enumerate(texts(4, 200)), "doc_id bigint, text string"), 3
    )
    sharding.write_shards(assigned_df, str(tmp_path / "shards"))
    for shard in range(3):
        files = sorted((tmp_path / f"shards/shard={shard}").glob("*.parquet"))
        slots = [
            slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()
        ]
        assert slots and slots == list(range(len(slots)))
