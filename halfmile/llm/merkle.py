"""Merkle manifest of a corpus, with a witness (inclusion proof) for every document.

Each source's documents, sorted by id, are the leaves of a Merkle tree with a fan-out of sixteen. The root
of that tree is the source's subroot, and the subroots are combined into the corpus root in the same way.

Nodes are appended incrementally, and each witness is tracked by the incomplete subtree containing its leaf.
Completing a sibling group extends all the witnesses below it. Spark distributes the nodes in aligned
blocks, then processes the block roots recursively. Work is therefore split into bounded blocks
regardless of source size, and only block-level witnesses are shuffled.
"""

import hashlib
from collections.abc import Callable, Iterator, Mapping, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from halfmile.llm.arrays import lengths_to_offsets, run_bounds
from halfmile.llm.rows import with_group_rank
from halfmile.operators.skew import sparse_lookup_join
from halfmile.runtime import materialize_and_measure, repartition_if_small

FAN_OUT = 16
BLOCK_LEVELS = 3
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")

# The left and right siblings at each level of the path from leaf to root, as concatenated hex digests.
Witness = list[tuple[str, str]]
WITNESS = "array<struct<before: string, after: string>>"
_DIGEST_CHARS = 64
_DIGEST_RUN_PATTERN = rf"^(?:[0-9a-f]{{{_DIGEST_CHARS}}}){{0,{FAN_OUT - 1}}}\z"


def build_manifest(
    docs: DataFrame,
    fields: Sequence[str] = FIELDS,
    carry: Mapping[str, Column] | None = None,
    block_levels: int = BLOCK_LEVELS,
) -> DataFrame:
    """Return each row's `doc_id`, `source`, zero-based `position` in the source, `leaf`, `subroot`, `root` and `witness`.

    The leaf hash covers all `fields` in full and distinguishes null from an empty string. Texts are
    hashed at the scan and never shuffled. Null sources and null ids sort first. Rows with the same id
    are ordered by leaf hash, and duplicate rows each get their own position. Empty input produces no
    rows and therefore no root.

    Other columns are dropped unless listed in `carry`. Output columns replace carried columns of the
    same name. `block_levels` sets the block size per task and does not affect the result.
    """
    return _build_manifest_from_leaves(
        docs, leaf_hash(*map(F.col, fields)), carry or {}, block_levels
    )


def revise_manifest(
    manifest: DataFrame,
    added: DataFrame,
    removed: DataFrame | None = None,
    fields: Sequence[str] = FIELDS,
    block_levels: int = BLOCK_LEVELS,
) -> DataFrame:
    """Build the next release's manifest from the previous manifest and the `added` documents.

    The result equals `build_manifest` on the full release, but reuses the stored leaf hashes without reading
    existing texts or witnesses. Existing rows whose `doc_id` is in `removed` are dropped, so a document that is
    both removed and added is replaced. Null and unknown ids in `removed` are ignored, and duplicates count once.
    Other columns are dropped, and any of the inputs may be empty.
    """
    retained_leaves = manifest.select("doc_id", "source", "leaf")
    if removed is not None:
        retained_leaves = sparse_lookup_join(
            retained_leaves,
            removed.select("doc_id").distinct(),
            ["doc_id"],
            "left_anti",
        )
    new_leaves = added.select(
        "doc_id", "source", leaf_hash(*map(F.col, fields)).alias("leaf")
    )
    return _build_manifest_from_leaves(
        retained_leaves.unionByName(new_leaves), F.col("leaf"), {}, block_levels
    )


def compute_root(manifest: DataFrame) -> str | None:
    """Recompute the root from a manifest's leaves, ignoring its `root` column. Returns None if it is empty.

    The result matches the published root only if no leaf was removed, added, duplicated, modified or reordered.
    """
    row = (
        _build_manifest_from_leaves(manifest, F.col("leaf"), {}, BLOCK_LEVELS)
        .select("root")
        .first()
    )
    return row and row.root


def verify_corpus(
    docs: DataFrame, manifest: DataFrame, root: str, fields: Sequence[str] = FIELDS
) -> DataFrame:
    """Verify a received corpus against a stored manifest, trusting only the published `root`.

    Returns each (`doc_id`, `leaf`) from either side with its row count (`received`), its number of distinct valid
    witnesses (`proven`) and a `status`: 'verified' if the counts match, 'missing' if fewer rows were received,
    'repeated' if more were, and 'unproven' if there is no valid witness. A modified document therefore has one
    unproven and one missing leaf. Witnesses only prove inclusion; use `compute_root` to detect a document
    that was removed from both sides.

    Nulls and long texts are hashed as in `build_manifest`, and duplicates are aggregated before the shuffle.
    Other columns are ignored, and either side may be empty.
    """
    key_columns = ["doc_id", "leaf"]
    is_proven = verify_witness(F.col("leaf"), F.col("witness"), root)
    path_offsets = F.transform("witness", lambda siblings: F.length(siblings["before"]))
    paths = manifest.select(
        *key_columns, F.when(is_proven, path_offsets).alias("path")
    ).distinct()
    received = docs.select(
        "doc_id",
        leaf_hash(*map(F.col, fields)).alias("leaf"),
        F.lit(True).alias("came"),
    )
    combined = received.unionByName(paths, allowMissingColumns=True)
    status = """CASE WHEN proven = 0 THEN 'unproven' WHEN received < proven THEN 'missing'
        WHEN received > proven THEN 'repeated' ELSE 'verified' END AS status"""
    counts = combined.groupBy(*key_columns).agg(
        F.count("came").alias("received"), F.count("path").alias("proven")
    )
    return counts.selectExpr("*", status)


def leaf_hash(*values: Column) -> Column:
    """Return the SHA-256 of the values, each encoded as `<UTF-8 byte length>:<value>`, or as '-' if null."""
    texts = (value.cast("string") for value in values)
    encoded = (
        F.concat(F.octet_length(text).cast("string"), F.lit(":"), text)
        for text in texts
    )
    return F.sha2(F.concat(*(F.coalesce(field, F.lit("-")) for field in encoded)), 256)


def folded_root(leaf: Column, witness: Column) -> Column:
    """Compute the root from a leaf and its witness. It matches the manifest root if and only if the leaf is unchanged."""
    return F.aggregate(
        witness,
        leaf,
        lambda node, siblings: F.sha2(
            F.concat(siblings["before"], node, siblings["after"]), 256
        ),
    )


def verify_witness(leaf: Column, witness: Column, root: Column | str) -> Column:
    """Check whether an untrusted witness proves that `leaf` is included under `root`. Returns false for nulls.

    The siblings must consist of complete digests. Otherwise a document whose text embeds a forged leaf hash
    could be passed off as a sibling group, proving inclusion of a document that is not in the corpus.
    """
    is_well_formed = F.forall(
        witness,
        lambda siblings: siblings["before"].rlike(_DIGEST_RUN_PATTERN)
        & siblings["after"].rlike(_DIGEST_RUN_PATTERN),
    )
    return F.coalesce(
        is_well_formed & (folded_root(leaf, witness) == root), F.lit(False)
    )


def concat_siblings(witness: Column) -> Column:
    """Concatenate all digests in a witness, level by level and from left to right."""
    return F.concat_ws(
        "",
        F.flatten(
            F.transform(
                witness, lambda siblings: F.array(siblings["before"], siblings["after"])
            )
        ),
    )


class IncrementalMerkleTree:
    """An append-only Merkle tree of fixed height that stores only the incomplete sibling group at each level."""

    def __init__(self, height: int):
        self._runs: list[list[tuple[str, list[Witness]]]] = [
            [] for _ in range(height + 1)
        ]

    def append(self, node: str, witnesses: list[Witness], level: int = 0) -> None:
        """Append a leaf, or a complete subtree at `level`. Its witnesses are extended in place as the tree grows."""
        self._runs[level].append((node, witnesses))
        if len(self._runs[level]) == FAN_OUT:
            self._complete(level)

    def finish(self) -> str:
        """Flush the incomplete sibling groups at the right edge and return the root."""
        for level in range(len(self._runs) - 1):
            if self._runs[level]:
                self._complete(level)
        ((root, _),) = self._runs[-1]
        return root

    def _complete(self, level: int) -> None:
        children, self._runs[level] = self._runs[level], []
        digests = "".join(node for node, _ in children)
        subtree_witnesses = []
        for index, (_, witnesses) in enumerate(children):
            siblings = (
                digests[: index * _DIGEST_CHARS],
                digests[(index + 1) * _DIGEST_CHARS :],
            )
            for witness in witnesses:
                witness.append(siblings)
            subtree_witnesses += witnesses
        self.append(
            hashlib.sha256(digests.encode()).hexdigest(), subtree_witnesses, level + 1
        )


def _build_manifest_from_leaves(
    docs: DataFrame, leaf: Column, carry: Mapping[str, Column], block_levels: int
) -> DataFrame:
    if block_levels < 1:
        raise ValueError("A block has at least one level")
    leaves = docs.select(
        F.struct(F.col("source").alias("name")).alias("tree"),
        F.col("doc_id").alias("id"),
        leaf.alias("node"),
        F.struct(
            "doc_id", "source", *(value.alias(name) for name, value in carry.items())
        ).alias("row"),
    )
    nodes = with_group_rank(leaves, "tree", ["id", "node"]).withColumn(
        "item", F.struct("row", "rank", "node")
    )
    with_witnesses = _attach_witnesses(
        nodes, block_levels, partial(_build_root_tree, block_levels=block_levels)
    )
    output_exprs = (
        "item.rank AS position",
        "item.node AS leaf",
        "tops[0] AS subroot",
        "tops[1] AS root",
        "witness",
    )
    output_columns = with_witnesses.selectExpr(*output_exprs).columns
    passthrough_columns = (
        name
        for name in leaves.schema["row"].dataType.names
        if name.lower() not in output_columns
    )
    return with_witnesses.select(
        *(F.col("item.row")[name].alias(name) for name in passthrough_columns),
        *map(F.expr, output_exprs),
    )


def _attach_witnesses(
    nodes: DataFrame, block_levels: int, process_roots: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Build a witness for each `node`, given its `rank` among the `rows` of its `tree`.

    Returns the node's `item`, its `witness` and `tops`, the roots of the trees along its path.
    `process_roots` receives each tree's root as a `node` with an `item`, and returns the same three columns for it.
    """
    width = FAN_OUT**block_levels
    height = sum(
        (F.col("rows") > FAN_OUT**level).cast("int") for level in range(block_levels)
    )
    sorted_members = F.expr(
        "array_sort(collect_list(struct(rank, node, item)), (a, b) -> int(a.rank - b.rank)) AS members"
    )
    grouped = nodes.groupBy("tree", "rows", F.expr(f"rank div {width} AS block")).agg(
        sorted_members
    )
    blocks, metrics = materialize_and_measure(
        grouped.withColumn("height", height).withColumn("top", _block_root()),
        rows=F.max("rows"),
    )
    block_roots = blocks.selectExpr(
        "tree",
        "block AS rank",
        f"(rows - 1) div {width} + 1 AS rows",
        "top AS node",
        "struct(tree, block) AS item",
    )
    block_witnesses = (
        _attach_witnesses(block_roots, block_levels, process_roots)
        if (metrics["rows"] or 0) > width
        else process_roots(block_roots)
    )
    joined = blocks.join(
        block_witnesses.select("item.*", "witness", "tops").hint("merge"),
        ["tree", "block"],
    )
    schema = joined.select(
        F.col("members")[0]["item"].alias("item"), "witness", "tops"
    ).schema
    return repartition_if_small(
        joined.select("members", "height", "witness", "tops")
    ).mapInArrow(partial(_extend_witnesses, width), schema)


def _build_root_tree(subroots: DataFrame, block_levels: int) -> DataFrame:
    """Build the top-level tree from the subroots, ordered by source."""

    def attach_empty_witness(root: DataFrame) -> DataFrame:
        return root.select(
            "item",
            F.array().cast(WITNESS).alias("witness"),
            F.array("node").alias("tops"),
        )

    sources = subroots.selectExpr(
        "0 AS tree", "tree.name", "node", "struct(item AS block, node) AS item"
    )
    with_witnesses = _attach_witnesses(
        with_group_rank(sources, "tree", ["name"]), block_levels, attach_empty_witness
    )
    return with_witnesses.selectExpr(
        "item.block AS item", "witness", "array_prepend(tops, item.node) AS tops"
    )


def _append_all(
    nodes: list[str], height: int, witnesses: Sequence[Witness] = ()
) -> str:
    tree = IncrementalMerkleTree(height)
    for index, node in enumerate(nodes):
        tree.append(node, list(witnesses[index : index + 1]))
    return tree.finish()


def _block_root() -> Column:
    @F.arrow_udf("string")
    def compute_block_roots(nodes: pa.Array, heights: pa.Array) -> pa.Array:
        return pa.array(
            map(_append_all, (block.as_py() for block in nodes), heights.to_pylist()),
            pa.string(),
        )

    return compute_block_roots("members.node", "height")


def _extend_witnesses(
    width: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Rebuild each block's subtree to get its members' witnesses, then extend them with the block's own witness."""
    for batch in batches:
        sizes = batch["members"].value_lengths().to_numpy()
        chunk_bounds = run_bounds(lengths_to_offsets(sizes)[:-1] // width)
        for start, end in zip(chunk_bounds, chunk_bounds[1:]):
            blocks, witnesses = batch[start:end], []
            for members, height, block_witness in zip(
                blocks["members"], blocks["height"], blocks["witness"].to_pylist()
            ):
                local_witnesses, suffix = [[] for _ in range(len(members))], [
                    (siblings["before"], siblings["after"])
                    for siblings in block_witness
                ]
                _append_all(
                    members.values.field("node").to_pylist(),
                    height.as_py(),
                    local_witnesses,
                )
                witnesses += (witness + suffix for witness in local_witnesses)
            yield pa.record_batch(
                {
                    "item": blocks["members"].flatten().field("item"),
                    "witness": pa.array(witnesses, blocks["witness"].type),
                    "tops": blocks["tops"].take(
                        np.repeat(np.arange(end - start), sizes[start:end])
                    ),
                }
            )
