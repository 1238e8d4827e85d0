import math
import random
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from halfmile.llm import classifier
from tests.llm.support import documents, collect_checked_rows, words_of


def generate_text(seed, is_positive):
    """Generate synthetic prose, corrupted in one of four ways unless `is_positive` is true."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices("aeioulmnrst", k=rng.randint(2, 8)))
        for _ in range(rng.randint(50, 200))
    ]
    words = [word + "." * (i % 12 == 11) for i, word in enumerate(words)]
    corrupted = [
        map(str.upper, words),
        [word + "{}" for word in words],
        words[:3] * 40,
        map(str, range(900, 999)),
    ]
    return " ".join(words if is_positive else rng.choice(corrupted))


@pytest.mark.parametrize("prior", [0.5, 0.85])
def test_recovers_prior_and_held_out_labels_from_positive_labels_only(spark, prior):
    labels = [random.Random(-i).random() < prior for i in range(1, 1_501)]
    docs = documents(
        spark,
        [(i, generate_text(i, is_positive)) for i, is_positive in enumerate(labels)],
    )
    trusted = [(i,) for i in range(600) if labels[i]]
    model = classifier.fit_on_trusted_ids(
        docs, spark.createDataFrame([*trusted * 2, (None,), (-1,)], "doc_id bigint")
    )
    assert model.prior == pytest.approx(prior, abs=0.05)
    predictions = collect_checked_rows(
        classifier.classify(docs.filter("doc_id >= 600"), model), "doc_id", "predicted"
    )
    assert (
        np.mean([labels[doc_id] == predicted for doc_id, predicted in predictions])
        > 0.98
    )


def test_handles_external_positives_and_edge_case_rows(spark):
    edge_cases = [
        (None, None),
        (1, ""),
        (1, ""),
        (2, " \n"),
        (3, "😀" * 9),
        (4, "x" * 2_000_000),
        (5, generate_text(0, True)),
    ]
    corpus = documents(
        spark,
        [*edge_cases, *((i, generate_text(i, i % 3 > 0)) for i in range(10, 400))],
    )
    positives = documents(
        spark, [(None, generate_text(-seed, True)) for seed in range(1_000, 1_200)]
    )
    model = classifier.fit_quality_model(corpus, positives)
    assert model == classifier.fit_quality_model(corpus.repartition(5), positives)
    docs = documents(spark, edge_cases).withColumn("score", F.lit("stale"))
    scored = collect_checked_rows(
        classifier.classify(docs, model), "doc_id", "score", "predicted"
    )
    scores = {doc_id: score for doc_id, score, _ in scored}
    assert (
        len(scored) == len(edge_cases)
        and scores[None] == scores[1] == scores[2]
        and scores[5] > 0.9
    )
    assert all(
        0 <= score <= 1 and predicted == (score >= 0.5)
        for _, score, predicted in scored
    )
    filtered = collect_checked_rows(
        classifier.drop_low_quality(docs, model), "doc_id", "score"
    )
    assert filtered == [
        (doc_id, "stale") for doc_id, _, predicted in scored if predicted
    ]


def substitute_letters(text, letters):
    return text.translate(str.maketrans("aeioulmnrst", letters))


def reference_trigrams(text):
    data = b" " + text.encode() + b" \0"
    return [
        int.from_bytes(data[i : i + 3], "little") * 0x9E3779B1 % 2**32 >> 16
        for i in range(len(data) - 2)
    ]


def reference_familiarity(text, corpus, positives):
    fold = zlib.crc32(text.encode()) % 2
    out_of_fold = (
        [doc for doc in docs if zlib.crc32(doc.encode()) % 2 != fold]
        for docs in (corpus, positives)
    )
    corpus_counts, positive_counts = (
        Counter(bucket for doc in docs for bucket in reference_trigrams(doc))
        for docs in out_of_fold
    )
    scale = positive_counts.total() / corpus_counts.total()
    shrinkage = 1 / (1 + (len(positives) / 50) ** 2)
    counts = (
        (positive_counts[bucket], scale * corpus_counts[bucket])
        for bucket in reference_trigrams(text)
    )
    ratios = (
        ((1 - shrinkage) * observed + shrinkage * expected + math.exp(-3))
        / (expected + 1)
        for observed, expected in counts
    )
    return (
        np.mean([max(math.log(ratio), -3) for ratio in ratios])
        if words_of(text)
        else -3
    )


def reference_score(text, familiarity, weights):
    words = [word.encode() for word in words_of(text)]
    word_bytes = b"".join(words)
    bigrams = list(zip(words, words[1:]))
    char_classes = (
        b"#$%&*+/<=>@[\\]^_`{|}~",
        b".,;:!?'\"()-",
        range(65, 91),
        b"0123456789",
    )
    signals = [len(words), max(len(word_bytes), 1) / max(len(words), 1)]
    signals += [sum(len(word) in (2, 3) for word in words) / max(len(words), 1)]
    signals += [(len(bigrams) - len(set(bigrams))) / max(len(bigrams), 1)]
    signals += [
        sum(byte in chars for byte in word_bytes) / max(len(word_bytes), 1)
        for chars in char_classes
    ]
    *bin_edges, knots = classifier.SIGNALS.values()
    features = [
        1,
        *(value >= edge for value, edges in zip(signals, bin_edges) for edge in edges),
    ]
    features += [
        min(max((familiarity - high) / (high - low), -1), 0)
        for low, high in zip((-3, *knots), knots)
    ]
    return 1 / (
        1
        + math.exp(
            -sum(
                weight * feature
                for weight, feature in zip(weights, features, strict=True)
            )
        )
    )


def test_separates_texts_by_vocabulary_alone_and_matches_reference_scores(spark):
    prose = [generate_text(seed, True) for seed in range(900)]
    corpus = [
        text if n % 4 else substitute_letters(text, "aeioubcdfgh")
        for n, text in enumerate(prose[:600])
    ]
    corpus += [generate_text(seed, False) for seed in range(100)]
    model = classifier.fit_quality_model(
        *(documents(spark, list(enumerate(docs))) for docs in (corpus, prose[600:]))
    )
    held_out = generate_text(1_000, True)
    spam, gibberish = (
        substitute_letters(held_out, letters)
        for letters in ("aeioubcdfgh", "qwxzkjvbpfg")
    )
    texts = [held_out, spam, gibberish, "", "é 12 {}", held_out * 3]
    scores = dict(
        collect_checked_rows(
            classifier.classify(documents(spark, list(enumerate(texts))), model),
            "doc_id",
            "score",
        )
    )
    assert scores[0] > 0.9 and max(scores[1], scores[2]) < 0.1
    for doc_id, text in enumerate(texts):
        expected = reference_score(
            text, reference_familiarity(text, corpus, prose[600:]), model.weights
        )
        assert scores[doc_id] == pytest.approx(expected, rel=1e-4)


def test_risk_and_gradient_match_reference():
    rng = np.random.default_rng(0)
    features = rng.normal(size=(30, 4))
    weights = rng.normal(size=4) / 4
    prior = 0.4
    positives = features[:10]
    unlabelled = features[10:]

    def reference_risk(coefs):
        def loss(rows, label):
            return sum(
                math.log(1 + math.exp(-label * (row @ coefs))) for row in rows
            ) / len(rows)

        return prior * loss(positives, 1) + max(
            0, loss(unlabelled, -1) - prior * loss(positives, -1)
        )

    pos_weights = np.repeat([prior / 10, 0], [10, 20])
    risk, gradient = classifier.risk_and_gradient(
        features, weights, pos_weights, np.repeat([0, 1 / 20], [10, 20]) - pos_weights
    )
    finite_diffs = [
        (reference_risk(weights + step) - reference_risk(weights - step)) / 2e-6
        for step in 1e-6 * np.eye(4)
    ]
    assert risk == pytest.approx(reference_risk(weights)) and gradient == pytest.approx(
        finite_diffs, abs=1e-8
    )


def test_negative_class_risk_stays_non_negative():
    features = np.array([[1.0, 1, 0], [1, 0, 1]])
    pos_weights = np.array([0.9, 0])
    neg_weights = np.array([0.7 - 0.9, 0.3])
    margin = features @ classifier.minimise_risk(
        features, pos_weights, neg_weights, penalty=1e-4
    )
    assert neg_weights @ np.logaddexp(0, margin) > -0.01


@pytest.mark.parametrize(
    "rows", [[], [(1, "some text")]], ids=["no documents", "no positives"]
)
def test_keeps_all_documents_without_training_data(spark, rows):
    docs = documents(spark, rows)
    model = classifier.fit_on_trusted_ids(
        docs, spark.createDataFrame([], "doc_id bigint")
    )
    assert collect_checked_rows(
        classifier.classify(docs, model), "score", "predicted"
    ) == [(0.5, 1)] * len(rows)
