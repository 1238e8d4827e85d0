import random

import pytest

from halfmile.operators import graph
from tests.support.compare import assert_rows, rows_of
from tests.support.world import group_by_key


@pytest.mark.parametrize("scattered", [False, True])
def test_connected_components_spanning_multiple_chunks(
    spark, monkeypatch, configure, scattered
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "100"})
    monkeypatch.setattr(graph, "_EDGES_PER_CHUNK", 100)
    nodes = (
        random.Random(2).sample(range(1000), 1000) if scattered else list(range(1000))
    )
    chain = nodes[:650]
    star = nodes[650:998]
    pair = nodes[998:]
    edges = [
        *zip(chain, chain[1:]),
        *((star[0], leaf) for leaf in star),
        tuple(pair),
        tuple(pair[::-1]),
    ]
    labels = rows_of(
        graph.connected_components(spark.createDataFrame(edges, "a int, b int"))
    )
    components = group_by_key((component, node) for node, component in labels)
    assert sorted(map(sorted, components.values())) == sorted(
        map(sorted, (chain, star, pair))
    )


def test_pagerank_with_dangling_node_and_closed_cycle(spark):
    edges = [(1, 2, 3), (1, 3, 1), (3, 4, 5), (4, 3, 5), (5, 1, 2)]
    scores = dict.fromkeys(range(1, 6), 0.2)
    for _ in range(300):
        inflow = {
            1: scores[5],
            2: 0.75 * scores[1],
            3: 0.25 * scores[1] + scores[4],
            4: scores[3],
            5: 0,
        }
        scores = {
            node: 0.03 + 0.85 * (contribution + scores[2] / 5)
            for node, contribution in inflow.items()
        }
    assert_rows(
        graph.pagerank(
            spark.createDataFrame(edges, "source int, target int, weight int")
        ),
        scores.items(),
    )


def test_greedy_cover_tie_breaking_matches_sequential_algorithm(spark):
    rng = random.Random(3)
    coverage = {
        candidate: set(rng.sample(range(40), rng.randint(1, 5)))
        for candidate in range(25)
    }
    rows = [
        (candidate, item, 1) for candidate, items in coverage.items() for item in items
    ]
    expected, covered = [], set()
    for pick_no in range(1, 9):
        best = max(coverage, key=lambda candidate: len(coverage[candidate] - covered))
        expected.append(
            (
                pick_no,
                best,
                len(coverage[best] - covered),
                len(coverage[best] | covered),
            )
        )
        covered |= coverage[best]
    assert_rows(
        graph.greedy_cover(
            spark.createDataFrame(rows, "candidate int, item int, weight int"), 8
        ),
        expected,
    )
