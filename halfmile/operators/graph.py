"""Iterative graph algorithms. Each truncates its lineage by checkpointing to scratch tables in shared storage."""

import json
from collections.abc import Iterator
from itertools import combinations_with_replacement, count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from halfmile.operators.skew import join_aggregate, lookup_join
from halfmile.runtime import materialize, materialize_and_measure, release_materialized

_STEPS_PER_CHECKPOINT = 10
_MAX_PAGERANK_CHECKPOINTS = 50
_EDGES_PER_CHUNK = 1_000_000
# Partitioning a graph that has contracted to this many edges would only add passes.
_FINAL_PASS_MAX_EDGES = 100_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` in the edge list (`a`, `b`) with a representative node of its `component`.

    Each pass sorts the edges to colocate nearby census codes, then contracts the connected nodes
    within each bounded chunk. The edges remaining between contracted nodes form the next pass's
    graph. Representatives are chosen by a hash reseeded on every pass, so even a long chain of
    scattered codes shrinks by a constant factor per pass (Łącki, Mirrokni and Włodarczyk, 2018).
    Once the graph is small enough, it is processed as a single chunk.
    """
    node_type = edges.schema["a"].dataType.simpleString()
    labels, to_release = None, ()
    for seed in count():
        edges, metrics = materialize_and_measure(
            edges.select("a", "b"), edges=F.count("*")
        )
        release_materialized(*to_release)
        is_final = metrics["edges"] <= min(_FINAL_PASS_MAX_EDGES, _EDGES_PER_CHUNK)
        chunks = (
            edges.coalesce(1)
            if is_final
            else edges.repartitionByRange("a", "b").sortWithinPartitions("a")
        )
        ranked = chunks.selectExpr(
            "*", f"xxhash64(a, {seed}) AS a_rank", f"xxhash64(b, {seed}) AS b_rank"
        )
        chunk_labels = materialize(
            ranked.mapInArrow(
                _iter_chunk_components, f"node {node_type}, component {node_type}"
            )
        )
        mapping, num_conflicts = (
            (chunk_labels, 0)
            if is_final
            else _reconcile_component_labels(chunk_labels, seed)
        )
        prev_labels = labels
        labels = materialize(
            mapping if labels is None else relabel(labels, "component", mapping)
        )
        release_materialized(edges, prev_labels)
        to_release = (chunk_labels, mapping)
        if not num_conflicts:
            release_materialized(*to_release)
            return labels
        edges = (
            relabel(relabel(chunk_labels.toDF("a", "b"), "a", mapping), "b", mapping)
            .filter("a != b")
            .distinct()
        )


def _reconcile_component_labels(
    chunk_labels: DataFrame, seed: int
) -> tuple[DataFrame, int]:
    """Return each node's lowest-ranked `component` across chunks, and the number of nodes with conflicting labels."""
    observation = Observation()
    resolved = chunk_labels.groupBy("node").agg(
        F.expr(
            f"min(struct(xxhash64(component, {seed}), component)).component AS lowest"
        ),
        F.expr("min(component) != max(component) AS disputed"),
    )
    resolved = resolved.observe(observation, F.count_if("disputed").alias("disputed"))
    return (
        materialize(resolved.selectExpr("node", "lowest AS component")),
        observation.get["disputed"],
    )


def relabel(df: DataFrame, column: str, components: DataFrame) -> DataFrame:
    """Replace the nodes in `column` with their component labels, leaving unmatched nodes unchanged."""
    joined = lookup_join(
        df,
        components.selectExpr(f"node AS {column}", "component AS new_label"),
        [column],
        "left",
    )
    return joined.withColumn(column, F.coalesce("new_label", column)).select(df.columns)


def _iter_chunk_components(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    chunk, num_edges = [], 0
    for batch in batches:
        chunk.append(batch)
        num_edges += len(batch)
        if num_edges >= _EDGES_PER_CHUNK:
            yield _find_chunk_components(pa.concat_batches(chunk))
            chunk, num_edges = [], 0
    if num_edges:
        yield _find_chunk_components(pa.concat_batches(chunk))


def _find_chunk_components(edges: pa.RecordBatch) -> pa.RecordBatch:
    """Label each node with the lowest-ranked node of its component in this chunk, using vectorised union-find."""
    endpoints = pa.concat_arrays([edges["a"], edges["b"]]).dictionary_encode()
    nodes = endpoints.dictionary
    indices = endpoints.indices.to_numpy()
    rank = np.empty(len(nodes), np.int64)
    rank[indices] = np.concatenate([edges["a_rank"], edges["b_rank"]])
    rank_order = np.argsort(rank, kind="stable")
    a, b = np.split(np.argsort(rank_order)[indices], 2)
    parent = np.arange(len(nodes))
    while (a != b).any():
        np.minimum.at(parent, np.maximum(a, b), np.minimum(a, b))
        while (parent[parent] != parent).any():
            parent = parent[parent]
        a, b = parent[a], parent[b]
    return pa.record_batch(
        {"node": nodes.take(rank_order), "component": nodes.take(rank_order[parent])}
    )


def pagerank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-9
) -> DataFrame:
    """Compute the converged PageRank `score` of each `node` from weighted edges (`source`, `target`, `weight`).

    Dangling nodes distribute their score uniformly. That only scales the solution of
    `value = 1 + damping * inflow`, so this system is solved and then normalised. Every ten steps,
    the iterates are combined to minimise the residual (reduced rank extrapolation), which takes
    far fewer shuffles than plain iteration.
    """
    edges = materialize(edges)
    outflow = edges.groupBy("source").agg(F.sum("weight").alias("outflow"))
    nodes = edges.selectExpr("explode(array(source, target)) AS node").distinct()
    share_expr = f"{damping}d * weight / outflow AS share"
    shares = join_aggregate(edges, outflow, "source").selectExpr(
        "source AS node", "target", share_expr
    )
    # A self-loop with a null share carries each node's previous iterates through a step.
    transitions = materialize(
        shares.unionByName(
            nodes.selectExpr("node", "node AS target", "double(NULL) AS share")
        )
    )
    scores = transitions.filter("share IS NULL").selectExpr(
        "node", f"{1 / (1 - damping)}d AS v0"
    )
    checkpoint = None
    for _ in range(_MAX_PAGERANK_CHECKPOINTS):
        for step in range(_STEPS_PER_CHECKPOINT):
            prev_iterates = (
                F.expr(f"max(IF(share IS NULL, v{k}, NULL)) AS v{k}")
                for k in range(step + 1)
            )
            next_iterate = F.expr(
                f"1 + coalesce(sum(share * v{step}), 0) AS v{step + 1}"
            )
            contributions = join_aggregate(transitions, scores, "node")
            scores = contributions.groupBy(F.col("target").alias("node")).agg(
                *prev_iterates, next_iterate
            )
        prev_checkpoint, (checkpoint, scores, residual) = checkpoint, _extrapolate(
            scores
        )
        release_materialized(prev_checkpoint)
        if residual <= tolerance:
            return scores.select(
                "node", (F.col("v0") / scores.agg(F.sum("v0")).scalar()).alias("score")
            )
    raise RuntimeError(f"PageRank did not converge: the residual is still {residual}")


def _extrapolate(iterates: DataFrame) -> tuple[DataFrame, DataFrame, float]:
    """Checkpoint and extrapolate iterates `v0`, `v1`, ...; return the checkpoint, the new `v0` and its RMS residual."""
    pairs = list(combinations_with_replacement(range(_STEPS_PER_CHECKPOINT), 2))
    products = ", ".join(
        f"coalesce(avg((v{i + 1} - v{i}) * (v{j + 1} - v{j})), 0)" for i, j in pairs
    )
    iterates, metrics = materialize_and_measure(
        iterates, products=F.expr(f"to_json(array({products}))")
    )
    gram = np.zeros((_STEPS_PER_CHECKPOINT, _STEPS_PER_CHECKPOINT))
    for (i, j), product in zip(pairs, json.loads(metrics["products"])):
        gram[i, j] = gram[j, i] = product
    norms = np.sqrt(gram.diagonal())
    if not norms.all():
        return (
            iterates,
            iterates.selectExpr("node", f"v{_STEPS_PER_CHECKPOINT} AS v0"),
            0.0,
        )
    weights = (
        np.linalg.solve(
            gram / np.outer(norms, norms) + 1e-13 * np.eye(_STEPS_PER_CHECKPOINT),
            1 / norms,
        )
        / norms
    )
    weighted_sum = " + ".join(
        f"{weight}d * v{k}" for k, weight in enumerate(weights / weights.sum(), 1)
    )
    return (
        iterates,
        iterates.selectExpr("node", f"{weighted_sum} AS v0"),
        abs(weights.sum()) ** -0.5,
    )


def fit_margins(
    cells: DataFrame, row_targets: DataFrame, column_targets: DataFrame, iterations: int
) -> DataFrame:
    """Fit a sparse matrix (`row`, `column`, `start`) to its `target` sums by iterative proportional fitting.

    Cells whose row or column has no target are dropped; the others get a `fitted` value. The cells
    are materialized once, and only one scaling factor per row or column is carried between steps.
    """
    if iterations < 1:
        raise ValueError("Fitting takes at least one iteration")
    for margin, targets in (("row", row_targets), ("column", column_targets)):
        cells = join_aggregate(
            cells, targets.withColumnRenamed("target", f"{margin}_target"), margin
        )
    cells = materialize(cells)

    def compute_factors(scaled_cells: DataFrame, margin: str) -> DataFrame:
        return scaled_cells.groupBy(margin).agg(
            F.expr(f"max({margin}_target) / sum(start * factor) AS factor")
        )

    row_factors = compute_factors(cells.selectExpr("*", "1d AS factor"), "row")
    prev_checkpoint = None
    for iteration in range(2, iterations + 1):
        column_factors = compute_factors(
            join_aggregate(cells, row_factors, "row"), "column"
        )
        row_factors = compute_factors(
            join_aggregate(cells, column_factors, "column"), "row"
        )
        if 2 * iteration % _STEPS_PER_CHECKPOINT == 0:
            row_factors = materialize(row_factors)
            release_materialized(prev_checkpoint)
            prev_checkpoint = row_factors
    with_row_factors = join_aggregate(cells, row_factors, "row")
    column_factors = compute_factors(with_row_factors, "column").withColumnRenamed(
        "factor", "column_factor"
    )
    return join_aggregate(with_row_factors, column_factors, "column").selectExpr(
        "row", "column", "start", "start * factor * column_factor AS fitted"
    )


def greedy_cover(reach: DataFrame, max_picks: int) -> DataFrame:
    """Run greedy maximum coverage over rows (`candidate`, `item`, positive `weight` of the item).

    Selects the candidate with the highest marginal gain up to `max_picks` times, breaking ties by
    lowest candidate, and returns `pick_no`, `candidate`, `gain` and the running `total`. A candidate
    that ranks first for all of its items is guaranteed to keep its current gain, so each pass selects
    all such candidates at once. Candidates that can no longer reach the top `max_picks` are pruned.
    """
    selected = None
    scored = None
    is_eligible = F.lit(True)
    while True:
        prev_scored = scored
        gains = (
            reach.groupBy("candidate")
            .agg(F.sum("weight").alias("gain"))
            .filter(is_eligible)
        )
        scored, metrics = materialize_and_measure(
            join_aggregate(reach, gains, "candidate"), rows=F.count("*")
        )
        release_materialized(prev_scored)
        if selected is not None and not metrics["rows"]:
            return _rank_picks(selected)
        best_per_item = scored.groupBy("item", "weight").agg(
            F.expr("min(struct(-gain AS loss, candidate)) AS best")
        )
        dominant = (
            best_per_item.groupBy("best")
            .agg(F.sum("weight").alias("gain"))
            .filter("gain = -best.loss")
        )
        dominant = dominant.select("best.candidate", "gain")
        selected, cutoff = materialize_and_measure(
            (dominant if selected is None else selected.unionByName(dominant))
            .orderBy(F.desc("gain"), "candidate")
            .limit(max_picks),
            pick_no=F.count("*"),
            gain=F.min("gain"),
            candidate=F.expr("max_by(candidate, struct(-gain, candidate))"),
        )
        if cutoff["pick_no"] == max_picks:
            wins_tie = (F.col("gain") == cutoff["gain"]) & (
                F.col("candidate") < cutoff["candidate"]
            )
            is_eligible = (F.col("gain") > cutoff["gain"]) | wins_tie
        covered = scored.join(F.broadcast(selected), "candidate", "left_semi")
        reach = scored.drop("gain").join(covered.select("item"), "item", "left_anti")


def _rank_picks(selected: DataFrame) -> DataFrame:
    picks = selected.agg(
        F.expr("sort_array(collect_list(struct(-gain, candidate, gain))) AS picks")
    )
    running_total = "aggregate(slice(picks.gain, 1, pos + 1), 0L, (so_far, gain) -> so_far + gain) AS total"
    ranked = picks.selectExpr("*", "posexplode(picks) AS (pos, pick)")
    return ranked.selectExpr(
        "pos + 1 AS pick_no", "pick.candidate", "pick.gain", running_total
    )
