import hashlib
from itertools import batched, groupby

import pytest
from pyspark.sql import functions as F

from halfmile.llm import merkle, queries
from tests.llm.support import sort_rows, documents
from tests.support.compare import rows_of

SCHEMA = "doc_id bigint, source string, lang string, n_chars bigint, text string"


def sha256(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf_hash(row):
    return sha256(
        *(
            "-" if value is None else f"{len(str(value).encode())}:{value}"
            for value in row
        )
    )


def build_merkle_tree(nodes):
    """Build the tree level by level and return its root and the left and right siblings along each leaf's path."""
    paths, subtree_size = [[] for _ in nodes], 1
    while len(nodes) > 1:
        groups = list(batched(nodes, 16))
        for leaf_index, path in enumerate(paths):
            group_index, offset = divmod(leaf_index // subtree_size, 16)
            path.append(
                (
                    "".join(groups[group_index][:offset]),
                    "".join(groups[group_index][offset + 1 :]),
                )
            )
        nodes, subtree_size = [sha256(*group) for group in groups], 16 * subtree_size
    return nodes[0], paths


def brute_force(rows):
    """Yield each row with its position, leaf, subroot, root and witness."""

    def sort_key(row):
        return (
            row[1] is not None,
            (row[1] or "").encode(),
            row[0] is not None,
            row[0],
            leaf_hash(row),
        )

    source_groups = [
        list(source_rows)
        for _, source_rows in groupby(
            sorted(rows, key=sort_key), key=lambda row: row[1]
        )
    ]
    trees = [
        build_merkle_tree([leaf_hash(row) for row in source_rows])
        for source_rows in source_groups
    ]
    root, subroot_paths = build_merkle_tree([subroot for subroot, _ in trees])
    for source_rows, (subroot, paths), subroot_path in zip(
        source_groups, trees, subroot_paths
    ):
        for position, (row, path) in enumerate(zip(source_rows, paths)):
            yield row, position, leaf_hash(row), subroot, root, path + subroot_path


def expected_report(rows, get_received_text):
    for row, _, leaf, subroot, root, witness in brute_force(rows):
        computed_hash = leaf_hash((*row[:4], get_received_text(row)))
        for left_siblings, right_siblings in witness:
            computed_hash = sha256(left_siblings, computed_hash, right_siblings)
        yield row[0], leaf, subroot, root, sha256(
            *sum(witness, ())
        ), computed_hash, computed_hash == root


def make_corpus(sizes):
    return [
        (n * 7 % 1009, source, "en", n, f"Text é{n}")
        for source, size in sizes.items()
        for n in range(size)
    ]


SIZES = {
    "hot": 700,
    "a": 16,
    "b": 17,
    "c": 256,
    "Z": 257,
    **dict.fromkeys(map(str, range(30)), 1),
}
EDGE_CASE_ROWS = [
    (None, None, None, None, None),
    (None, "", "", 0, ""),
    (-1, "é", "fr", -5, "long " * 300_000),
]
EDGE_CASE_ROWS += [(3, "\U0001f600", "en", 1, "twice")] * 2 + [
    (3, "\U0001f600", "en", 1, "same id")
]
EDGE_CASE_ROWS += [(1, "\uffff", "-", 1, "-")]


@pytest.mark.parametrize(
    ("rows", "block_levels"),
    [
        (make_corpus(SIZES) + EDGE_CASE_ROWS, 1),
        (
            make_corpus({"hot": 4_100, None: 3}) + [(5, "hot", "en", 1, "copy")] * 300,
            merkle.BLOCK_LEVELS,
        ),
        (make_corpus({"alone": 1}), 2),
    ],
    ids=["three tiers", "production blocks", "one row"],
)
def test_manifest_matches_brute_force(spark, configure, rows, block_levels):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    docs_df = documents(spark, rows, SCHEMA).withColumns(
        dict.fromkeys(("leaf", "tree", "node", "rank"), F.lit("stale"))
    )
    manifest_df = merkle.build_manifest(
        docs_df,
        carry={"Leaf": docs_df.leaf, "map": docs_df.map},
        block_levels=block_levels,
    )
    assert manifest_df.columns == [
        "doc_id",
        "source",
        "map",
        "position",
        "leaf",
        "subroot",
        "root",
        "witness",
    ]
    actual = [
        (*row[:-1], [tuple(siblings.values()) for siblings in row[-1]])
        for row in rows_of(manifest_df)
    ]
    assert sort_rows(actual) == sort_rows(
        (*row[:2], [(1, 2)], *results) for row, *results in brute_force(rows)
    )


def test_only_unchanged_documents_are_verified(spark):
    rows = make_corpus({"a": 40, "b": 2}) + EDGE_CASE_ROWS
    received_text_col = F.expr(
        "CASE doc_id % 3 WHEN 0 THEN text || '!' WHEN 1 THEN NULL ELSE text END"
    )

    def get_received_text(row):
        return (
            row[4]
            if row[0] is None or row[0] % 3 == 2
            else None if row[0] % 3 else row[4] + "!"
        )

    report = rows_of(
        queries.manifest_report(
            documents(spark, rows, SCHEMA).withColumn(
                "received_text", received_text_col
            )
        )
    )
    assert sort_rows(report) == sort_rows(expected_report(rows, get_received_text))
    assert {row[-1] for row in report} == {True, False}


def test_witness_grows_as_each_ancestor_node_is_completed():
    tree = merkle.IncrementalMerkleTree(3)
    witness = []
    lengths = []
    for i in range(300):
        tree.append(sha256(str(i)), [witness] if i == 5 else [])
        lengths.append(len(witness))
    root, paths = build_merkle_tree([sha256(str(i)) for i in range(300)])
    assert (
        (lengths.index(1), lengths.index(2)) == (15, 255)
        and tree.finish() == root
        and witness == paths[5]
    )


def test_empty_table(spark):
    assert merkle.build_manifest(documents(spark, [], SCHEMA)).collect() == []


def test_corpus_verification_trusts_only_the_root(spark):
    rows = [(n, f"source {n % 3}", None, n, f"text {n}") for n in range(60)] + [
        (None, None, None, None, None)
    ] * 2
    manifest = merkle.build_manifest(documents(spark, rows, SCHEMA)).toArrow()
    root = manifest["root"][0].as_py()
    # Simulate tampering: modify two texts, and update the manifest leaf for only one of them.
    changed = (*rows[2][:4], "changed")
    forged = (*rows[3][:4], "forged " * 100_000)
    leaf_col = F.when(F.col("doc_id") == 3, leaf_hash(forged)).otherwise(F.col("leaf"))
    tampered_manifest_df = spark.createDataFrame(manifest).withColumn("leaf", leaf_col)
    received_df = documents(
        spark, [rows[1], rows[1], changed, forged, *rows[4:]], SCHEMA
    ).withColumn("leaf", F.lit(0))
    expected = [
        *[
            (rows[0], 0, 1, "missing"),
            (rows[1], 2, 1, "repeated"),
            (rows[2], 0, 1, "missing"),
        ],
        *[
            (changed, 1, 0, "unproven"),
            (forged, 1, 0, "unproven"),
            (rows[-1], 2, 2, "verified"),
        ],
        *((row, 1, 1, "verified") for row in rows[4:60]),
    ]
    report_df = merkle.verify_corpus(
        received_df, tampered_manifest_df.union(tampered_manifest_df), root
    )
    assert sort_rows(rows_of(report_df)) == sort_rows(
        (row[0], leaf_hash(row), *results) for row, *results in expected
    )
    assert (
        merkle.verify_corpus(
            received_df.limit(0), tampered_manifest_df.limit(0), root
        ).collect()
        == []
    )


def test_rejects_forged_leaf_embedded_in_document_text(spark):
    # Simulate an attack: a document in the corpus contains the leaf hash of a document injected later.
    forged = (9, "web", "en", 6, "forged")
    rows = [(1, "web", "en", 64, leaf_hash(forged)), (2, "web", "en", 5, "other")]
    (_, _, leaf, _, root, witness), _ = brute_force(rows)
    forged_witness = [("1:13:web2:en2:6464:", ""), *witness]
    manifest_rows = [
        (1, leaf, witness),
        (9, leaf_hash(forged), forged_witness),
        (2, leaf_hash(rows[1]), None),
    ]
    manifest_df = spark.createDataFrame(
        manifest_rows, f"doc_id bigint, leaf string, witness {merkle.WITNESS}"
    )
    assert (
        manifest_df.filter(
            merkle.folded_root(F.col("leaf"), F.col("witness")) == root
        ).count()
        == 2
    )
    report_df = merkle.verify_corpus(
        documents(spark, [*rows, forged], SCHEMA), manifest_df, root
    )
    assert sort_rows(rows_of(report_df.select("doc_id", "status"))) == sort_rows(
        [(1, "verified"), (2, "unproven"), (9, "unproven")]
    )


def test_revised_manifest_matches_full_rebuild(spark):
    previous_rows = make_corpus({"hot": 250, "gone": 1, None: 3}) + EDGE_CASE_ROWS[:2]
    added_rows = [
        (7, "hot", "en", 1, "replaced"),
        *((2000 + n, "hot", "en", n, "new") for n in range(20)),
        *EDGE_CASE_ROWS[2:],
    ]
    manifest_rows = [
        (*row[:2], leaf, "stale") for row, _, leaf, *_ in brute_force(previous_rows)
    ]
    manifest_df = spark.createDataFrame(
        manifest_rows, "doc_id bigint, source string, leaf string, root string"
    )
    deleted_ids_df = spark.createDataFrame(
        [(0,), (7,), (7,), (None,), (-99,)], "doc_id bigint"
    )
    revised_df = merkle.revise_manifest(
        manifest_df, documents(spark, added_rows, SCHEMA), deleted_ids_df
    )
    actual = [
        (*row[:-1], [tuple(siblings.values()) for siblings in row[-1]])
        for row in rows_of(revised_df)
    ]
    release_rows = [row for row in previous_rows if row[0] not in (0, 7)] + added_rows
    assert sort_rows(actual) == sort_rows(
        (*row[:2], *results) for row, *results in brute_force(release_rows)
    )
    assert (
        merkle.revise_manifest(
            manifest_df.limit(0), documents(spark, [], SCHEMA)
        ).collect()
        == []
    )


def test_removing_manifest_row_changes_computed_root(spark):
    manifest_rows = [
        (*row[:2], leaf, root)
        for row, _, leaf, _, root, _ in brute_force(make_corpus({"a": 20, "b": 2}))
    ]
    manifest_df = spark.createDataFrame(
        manifest_rows, "doc_id bigint, source string, leaf string, root string"
    )
    assert (
        merkle.compute_root(manifest_df)
        == manifest_rows[0][-1]
        != merkle.compute_root(manifest_df.filter("doc_id != 70"))
    )
    assert merkle.compute_root(manifest_df.limit(0)) is None
