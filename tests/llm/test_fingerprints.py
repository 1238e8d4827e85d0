import random
from itertools import count, product

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from halfmile.llm import fingerprints
from tests.llm.support import sort_rows, documents, random_words, collect_checked_rows
from tests.support.compare import rows_of


def mix_bits(value):
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        value = (value ^ value >> shift) * factor % 2**64
    return value ^ value >> 31


def brute_force(text):
    """Compute the reference fingerprint byte by byte, trying block sizes in increasing order."""
    window, hashes = 0, []
    for byte in (text or "").encode():
        window = window >> 8 | byte << 56
        hashes.append(mix_bits(window | 0xFF) >> 1)

    def compute_signature(block_size):
        characters, chunk_sum = [], 0
        for position, value in enumerate(hashes, 1):
            chunk_sum += value
            if value < 2**63 // block_size or position == len(hashes):
                characters.append(
                    fingerprints.ALPHABET[mix_bits(chunk_sum % 2**64) >> 58]
                )
                chunk_sum = 0
        return "".join(characters)

    size = next(
        2**n
        for n in count()
        if 256 * 2**n > len(hashes) and len(compute_signature(2**n)) <= 64
    )
    return f"{size}:{compute_signature(size)}:{compute_signature(2 * size)}"


def reference_similarity(left, right):
    left_signatures, right_signatures = (
        {int(n): fine, 2 * int(n): coarse}
        for n, fine, coarse in (left.split(":"), right.split(":"))
    )
    if not (common_sizes := left_signatures.keys() & right_signatures.keys()):
        return 0
    a = left_signatures[min(common_sizes)]
    b = right_signatures[min(common_sizes)]
    min_match_length = min(4, (min(len(a), len(b)) + 1) // 2)
    if not any(
        a[i : i + min_match_length] in b for i in range(len(a) - min_match_length + 1)
    ):
        return 0
    distances = list(range(len(b) + 1))
    for i, char_a in enumerate(a, 1):
        prev_distances, distances = distances, [i]
        for j, char_b in enumerate(b):
            distances.append(
                min(
                    prev_distances[j] + 2 * (char_a != char_b),
                    prev_distances[j + 1] + 1,
                    distances[j] + 1,
                )
            )
    return 1 - distances[-1] / max(len(a) + len(b), 1)


def likeness(left_text, right_text):
    fingerprint_pair = fingerprints.compute_fingerprints(
        pa.array([left_text, right_text])
    )
    return fingerprints.compute_similarities(
        fingerprint_pair[:1], fingerprint_pair[1:]
    )[0].as_py()


TEXTS = [
    None,
    "",
    "",
    "a",
    "\0" * 9,
    "é😀",
    "ab" * 5_000,
    "x" * 70_000,
    " ".join(random_words(1, 30_000)),
]
TEXTS += [
    " ".join(random_words(2, 2_000))[:length]
    for length in (4, 63, 64, 65, 255, 256, 900, 1_300, 2_000, 3_000, 9_000)
]


def test_fingerprints_match_brute_force_and_depend_only_on_text(spark):
    rows = [(i % 5 or None, text) for i, text in enumerate(TEXTS * 2)]
    result_df = fingerprints.add_fingerprints(
        documents(spark, rows).withColumn("Fingerprint", F.lit("stale"))
    )
    expected = {text: brute_force(text) for text in TEXTS}
    assert collect_checked_rows(
        result_df, "doc_id", "text", "fingerprint"
    ) == sort_rows((*row, expected[row[1]]) for row in rows)
    assert expected[None] == expected[""] == "1::"


def test_similarity_matches_reference_edit_distance(spark):
    rng = random.Random(0)
    sample_fingerprints = fingerprints.compute_fingerprints(pa.array(TEXTS)).to_pylist()
    signatures = [
        "".join(rng.choices("ABC", k=rng.choice([0, 1, 3, 9, 40, 64])))
        for _ in range(60)
    ]
    sample_fingerprints += [
        f"{rng.choice([1, 2, 4])}:{a}:{b}"
        for a, b in zip(signatures[::2], signatures[1::2])
    ]
    pairs_df = spark.createDataFrame(
        [*product(sample_fingerprints, repeat=2), (None, "1::")], "a string, b string"
    )
    for a, b, score in rows_of(
        pairs_df.withColumn(
            "score", fingerprints.fingerprint_similarity(F.col("a"), F.col("b"))
        )
    ):
        assert score == (
            None
            if a is None
            else 1 if a == b else pytest.approx(reference_similarity(a, b))
        )


@pytest.mark.parametrize("words", [30, 300, 30_000])
def test_similarity_drops_roughly_in_proportion_to_edit_size(words):
    scores = []
    for seed in range(20):
        original, other, quarter = (
            random_words(seed, words),
            random_words(-seed - 100, words),
            words // 4,
        )
        variants = (
            other[:quarter] + original,
            original[:-quarter] + other[:quarter],
            original[:quarter] + other[quarter:],
            other,
        )
        scores.append(
            [likeness(" ".join(original), " ".join(variant)) for variant in variants]
        )
    prefix_added, suffix_replaced, mostly_replaced, unrelated = (
        sum(column) / len(scores) for column in zip(*scores)
    )
    assert (
        0.8 < prefix_added < 0.95
        and 0.7 < suffix_replaced < 0.85
        and 0.2 < mostly_replaced < 0.5
        and unrelated < 0.02
    )


def test_empty_table(spark):
    assert (
        collect_checked_rows(
            fingerprints.add_fingerprints(documents(spark, [])), "fingerprint"
        )
        == []
    )
    assert len(fingerprints.compute_fingerprints(pa.array([], pa.string()))) == 0


def test_malformed_fingerprints_score_null_without_affecting_valid_rows():
    # Simulate corrupt values in a stored fingerprint column.
    malformed = ["", "4:ABCD", "x:AB:C", "0:AB:C", "4:Aé:C", "4:A:B:C", "4:A:B\n", None]
    malformed += [f"4:{'A' * 65}:B", f"{'9' * 30}:A:B"]
    stored = pa.array([*malformed, "4:AB+/:E"])
    valid = pa.array(["4:AB+/:E"] * len(stored))
    for operands in ((stored, valid), (valid, stored)):
        assert fingerprints.compute_similarities(*operands).to_pylist() == [None] * len(
            malformed
        ) + [1]
