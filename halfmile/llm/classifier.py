"""A text quality classifier trained with positive-unlabelled (PU) learning, without negative labels.

Spark first counts hashed character trigrams in the trusted positives and in the whole corpus. Each trigram
is weighted by its log-likelihood ratio between the two, and a text's `familiarity` is its mean trigram
weight. This and a few surface signals are binned to assign each text to a cell of a fixed grid. Spark then
counts the positive and unlabelled texts per cell. These counts, at most `CELLS` per fold, are sufficient
statistics for the risk, so it is minimised exactly on them.
"""

import math
import string
import zlib
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from halfmile.llm.arrays import Words, combine_hashes
from halfmile.llm.rows import pack_columns, unpack_columns
from halfmile.operators.skew import sparse_lookup_join
from halfmile.runtime import materialize, release_materialized, repartition_if_small

# Bin edges for each signal. A signal's level is its bin index.
SIGNALS = {
    "words": (1, 10, 40),
    "mean_word_bytes": (3, 8),
    "short_word_share": (0.05, 0.15),
    "repeated_pair_share": (0.2, 0.4, 0.6, 0.8),
    "symbol_share": (0.01, 0.03, 0.06),
    "punctuation_share": (0.005, 0.15),
    "capital_share": (0.15, 0.3),
    "digit_share": (0.2,),
    "familiarity": tuple(step / 8 for step in range(-20, 1)),
}
_LEVELS = tuple(len(edges) + 1 for edges in SIGNALS.values())
CELLS = math.prod(_LEVELS)

_PUNCTUATION = ".,;:!?'\"()-"
_BYTE_CLASSES = {
    "symbol_share": "".join(sorted(set(string.punctuation) - set(_PUNCTUATION))),
    "punctuation_share": _PUNCTUATION,
    "capital_share": string.ascii_uppercase,
    "digit_share": string.digits,
}
_TRAINING_STEPS = 1_500

TRIGRAM_BUCKETS = 1 << 16
# The minimum trigram weight, given to trigrams that are absent from the positives.
_UNFAMILIAR_LOG_RATIO = -3.0
# A sample this small may miss a whole language, so its trigram counts are shrunk halfway toward the corpus.
_FEW_POSITIVES = 50
# Familiarity weights are non-negative, and at least 1 for bin edges below -1. This stops out-of-distribution
# text, which resembles neither the positives nor the corpus, from passing on surface signals alone.
_WEIGHT_LOWER_BOUNDS = np.array(
    [
        -np.inf,
        *(
            edge < -1 if name == "familiarity" else -np.inf
            for name in SIGNALS
            for edge in SIGNALS[name]
        ),
    ]
)


@dataclass(frozen=True)
class QualityModel:
    """A logistic model (a bias, then one weight per bin edge in `SIGNALS`) and the estimated positive class prior.

    `trigrams` holds the float32 bucket weights for each of two folds. They are cross-fitted: each text is
    scored with weights from the other fold, so a trusted text's own trigrams do not leak into its score.
    """

    weights: tuple[float, ...]
    prior: float
    trigrams: bytes = field(repr=False)

    def score(self, text: Column) -> Column:
        """Score text from 0 to 1 by similarity to the positives. Null and blank texts are scored as empty."""

        @F.arrow_udf("double")
        def quality_score(texts: pa.Array) -> pa.Array:
            # Avoid a matrix product, whose floating-point rounding depends on a row's position in the batch.
            return pa.array(
                _sigmoid(
                    (
                        _design_matrix(compute_signal_levels(texts, self.trigrams)[1:])
                        * self.weights
                    ).sum(1)
                )
            )

        # Mark the UDF nondeterministic so Spark does not evaluate it twice when it is both filtered on and selected.
        return quality_score.asNondeterministic()(text)


def fit_quality_model(unlabelled: DataFrame, positives: DataFrame) -> QualityModel:
    """Fit a model on the `text` of every row of a corpus and of trusted positives, which may overlap with it.

    Estimates the positive class prior in the corpus, then minimises the non-negative unbiased risk for
    that prior (Kiryo, Niu, du Plessis and Sugiyama, 2017). Rows are not deduplicated.
    If either input is empty, the model scores every text 0.5.
    """
    trigrams = _trigram_weights(repartition_if_small(unlabelled), positives)
    cells = (
        _union_with_labels(repartition_if_small(unlabelled), positives)
        .select(_signal_cell_column(trigrams), "trusted")
        .groupBy("cell")
    )
    counts = cells.agg(
        F.count_if("trusted").alias("positive"),
        F.expr("count_if(NOT trusted) AS unlabelled"),
    )
    return _fit(counts, trigrams)


def fit_on_trusted_ids(docs: DataFrame, trusted: DataFrame) -> QualityModel:
    """Run `fit_quality_model` using the documents whose `doc_id` is in `trusted` as positives.

    Null and unmatched ids are ignored, and duplicate ids count once.
    """
    ids = materialize(trusted.select("doc_id"))
    model = fit_quality_model(
        docs,
        sparse_lookup_join(docs.select("doc_id", "text"), ids, ["doc_id"], "left_semi"),
    )
    release_materialized(ids)
    return model


def classify(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add `score` and `predicted` (1 if the score is at least 0.5, else 0), replacing columns with those names.

    Scores depend only on the full, untruncated text, so identical texts get identical scores.
    Empty input produces empty output.
    """
    scored = pack_columns(repartition_if_small(docs), score=model.score(F.col("text")))
    return unpack_columns(
        scored, score=F.col("score"), predicted=(F.col("score") >= 0.5).cast("int")
    )


def drop_low_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Keep the rows for which `classify` predicts 1, preserving the input schema."""
    return repartition_if_small(docs).filter(model.score(F.col("text")) >= 0.5)


def compute_signal_levels(texts: pa.Array, trigrams: bytes) -> np.ndarray:
    """Return one column per text: its fold, then its bin index for each signal (interpolated for `familiarity`)."""
    levels = np.zeros((1 + len(SIGNALS), len(texts)))
    for start, words in Words.slabs(texts):
        fold, buckets = _hash_trigrams(words)
        weight_sums = np.add.reduceat(
            np.frombuffer(trigrams, np.float32)[buckets],
            words.offsets[:-1] - 1,
            dtype=float,
        )
        familiarity = np.where(
            words.counts > 0,
            weight_sums / np.diff(words.offsets),
            _UNFAMILIAR_LOG_RATIO,
        )
        signals = _compute_signals(words) | {"familiarity": familiarity}
        bins = [
            np.searchsorted(edges, signals[name], side="right")
            for name, edges in SIGNALS.items()
        ]
        bins[-1] = np.interp(
            signals["familiarity"],
            (_UNFAMILIAR_LOG_RATIO, *SIGNALS["familiarity"]),
            range(_LEVELS[-1]),
        )
        levels[:, start : start + len(fold)] = [fold, *bins]
    return levels


def estimate_prior(
    design: np.ndarray, positive: np.ndarray, unlabelled: np.ndarray, fold: np.ndarray
) -> float:
    """Estimate the fraction of positives in the unlabelled data by best-bin estimation (Garg et al., 2021).

    Cells are ranked by a positive-vs-unlabelled classifier fitted on the other fold. The top-ranked cells
    are assumed to contain only positives, so the prior is their fraction of the unlabelled data divided by
    their fraction of the positives. The threshold minimises an upper confidence bound on that ratio.
    """
    scores = np.zeros(len(design))
    for holdout in (fold == 0, fold == 1):
        sample_weights = (
            counts[~holdout] / max(counts[~holdout].sum(), 1)
            for counts in (positive, unlabelled)
        )
        scores[holdout] = design[holdout] @ minimise_risk(
            design[~holdout], *sample_weights, _penalty(positive)
        )
    _, ranks = np.unique(-scores, return_inverse=True)
    positive_cdf, unlabelled_cdf = (
        np.cumsum(np.bincount(ranks, counts)) / counts.sum()
        for counts in (positive, unlabelled)
    )
    error_bound = sum(
        math.sqrt(math.log(4 / 0.1) / (2 * counts.sum()))
        for counts in (positive, unlabelled)
    )
    best_cutoff = np.argmax(positive_cdf / (unlabelled_cdf + error_bound))
    return float(min(1, unlabelled_cdf[best_cutoff] / positive_cdf[best_cutoff]))


def risk_and_gradient(
    design: np.ndarray, weights: np.ndarray, pos_mass: np.ndarray, neg_mass: np.ndarray
) -> tuple[float, np.ndarray]:
    """Return the logistic risk `pos_mass . loss(+) + max(0, neg_mass . loss(-))` and the training gradient.

    `neg_mass` may contain negative values. If they push the negative-class risk below zero, the negated
    gradient of that term is returned instead, so a descent step increases it.
    """
    logits = design @ weights
    probs = _sigmoid(logits)
    neg_risk = neg_mass @ np.logaddexp(0, logits)
    logit_grads = (
        -neg_mass * probs if neg_risk < 0 else neg_mass * probs - pos_mass * (1 - probs)
    )
    return (
        pos_mass @ np.logaddexp(0, -logits) + max(neg_risk, 0),
        design.T @ logit_grads,
    )


def minimise_risk(
    design: np.ndarray,
    pos_mass: np.ndarray,
    neg_mass: np.ndarray,
    penalty: float,
    lower_bounds: np.ndarray | float = -np.inf,
) -> np.ndarray:
    """Fit weights with Adam, subject to `lower_bounds`. The L2 `penalty` applies to all but the bias."""
    weights, first_moment, second_moment = np.zeros((3, design.shape[1]))
    for step in range(1, _TRAINING_STEPS + 1):
        _, gradient = risk_and_gradient(design, weights, pos_mass, neg_mass)
        gradient[1:] += penalty * weights[1:]
        first_moment = 0.9 * first_moment + 0.1 * gradient
        second_moment = 0.99 * second_moment + 0.01 * gradient**2
        weights = np.maximum(
            weights
            - 0.1
            * (1 - step / _TRAINING_STEPS)
            * first_moment
            / (np.sqrt(second_moment) + 1e-9),
            lower_bounds,
        )
    return weights


def _union_with_labels(unlabelled: DataFrame, positives: DataFrame) -> DataFrame:
    return unlabelled.selectExpr("text", "false AS trusted").union(
        positives.selectExpr("text", "true")
    )


def _hash_trigrams(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's fold and its trigram buckets in that fold, one per byte including the trailing space."""
    fold = np.array([zlib.crc32(text) & 1 for text in words.texts], np.uint32)
    trigrams = (
        np.ndarray(words.offsets[-1] - 1, "<u4", words.data, strides=(1,)) & 0xFFFFFF
    )
    # Truncate each text's last trigram so it does not include a byte of the next text.
    trigrams[words.offsets[1:] - 2] &= 0xFFFF
    return fold, (trigrams * 0x9E3779B1 >> 16) + np.repeat(
        fold * TRIGRAM_BUCKETS, np.diff(words.offsets)
    )


def _trigram_weights(unlabelled: DataFrame, positives: DataFrame) -> bytes:
    """Compute each bucket's out-of-fold log ratio of its count in the positives to that expected from the corpus."""

    def count_trigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # One row each for the corpus and the positives: bucket counts for both folds, then the number of texts.
        counts = np.zeros((2, n_slots + 1), np.int64)
        for batch in batches:
            for label in (0, 1):
                texts = batch["text"].filter(
                    batch["trusted"].to_numpy(zero_copy_only=False) == label
                )
                counts[label, -1] += len(texts)
                for _, words in Words.slabs(texts):
                    counts[label, :-1] += np.bincount(
                        _hash_trigrams(words)[1], minlength=n_slots
                    )
        yield pa.record_batch(
            {"slot": np.flatnonzero(counts), "count": counts[counts > 0]}
        )

    n_slots = 2 * TRIGRAM_BUCKETS
    slot_counts = (
        _union_with_labels(unlabelled, positives)
        .mapInArrow(count_trigrams, "slot bigint, count bigint")
        .groupBy("slot")
        .sum("count")
    )
    totals = np.bincount(
        *(column.to_numpy() for column in slot_counts.toArrow().columns),
        2 * (n_slots + 1),
    ).reshape(2, -1)
    corpus_counts, positive_counts = totals[:, :-1].reshape(2, 2, TRIGRAM_BUCKETS)
    expected = (
        corpus_counts
        * positive_counts.sum(1, keepdims=True)
        / np.maximum(corpus_counts.sum(1, keepdims=True), 1)
    )
    shrinkage = 1 / (1 + (totals[1, -1] / _FEW_POSITIVES) ** 2)
    weights = np.log(
        (
            positive_counts
            + shrinkage * (expected - positive_counts)
            + math.exp(_UNFAMILIAR_LOG_RATIO)
        )
        / (expected + 1)
    )
    return np.maximum(weights, _UNFAMILIAR_LOG_RATIO)[::-1].astype(np.float32).tobytes()


def _signal_cell_column(trigrams: bytes) -> Column:
    @F.arrow_udf("bigint")
    def signal_cell(texts: pa.Array) -> pa.Array:
        return pa.array(
            np.ravel_multi_index(
                np.rint(compute_signal_levels(texts, trigrams)).astype(np.int64),
                (2, *_LEVELS),
            )
        )

    return signal_cell("text").alias("cell")


def _fit(counts: DataFrame, trigrams: bytes) -> QualityModel:
    table = counts.toArrow().sort_by("cell")
    cell, positive, unlabelled = (
        table[name].to_numpy() for name in ("cell", "positive", "unlabelled")
    )
    fold, *levels = np.unravel_index(cell, (2, *_LEVELS))
    design = _design_matrix(levels)
    if not positive.any() or not unlabelled.any():
        return QualityModel((0.0,) * design.shape[1], 1.0, trigrams)
    prior = estimate_prior(design, positive, unlabelled, fold)
    pos_mass = prior * positive / positive.sum()
    weights = minimise_risk(
        design,
        pos_mass,
        unlabelled / unlabelled.sum() - pos_mass,
        _penalty(positive),
        _WEIGHT_LOWER_BOUNDS,
    )
    return QualityModel(tuple(weights.tolist()), prior, trigrams)


def _penalty(positive: np.ndarray) -> float:
    return 1e-4 + 0.1 / positive.sum()


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def _design_matrix(levels: np.ndarray | list[np.ndarray]) -> np.ndarray:
    """Build one feature row per text or cell.

    The bias and each surface-signal bin edge reached are encoded as 1, and each familiarity edge not reached as -1.
    """
    surface_features = [
        level > edge
        for level, n_levels in zip(levels[:-1], _LEVELS)
        for edge in range(n_levels - 1)
    ]
    familiarity_features = [
        np.clip(levels[-1] - edge, -1, 0) for edge in range(1, _LEVELS[-1])
    ]
    return np.column_stack(
        [np.ones(len(levels[0])), *surface_features, *familiarity_features]
    )


def _compute_signals(words: Words) -> dict[str, np.ndarray]:
    def sum_per_text(weights: np.ndarray) -> np.ndarray:
        return np.bincount(words.text_of, weights, len(words.texts))

    def count_bytes(charset: str) -> np.ndarray:
        mask = words.data.translate(bytes(chr(byte) in charset for byte in range(256)))
        return np.diff(
            np.searchsorted(np.flatnonzero(np.frombuffer(mask, bool)), words.offsets)
        )

    lengths = words.ends - words.starts
    n_words = np.maximum(words.counts, 1)
    n_bytes = np.maximum(sum_per_text(lengths), 1)
    # Put the text index in the high bits so a single sort groups duplicate bigrams within each text.
    bigrams = (words.text_of.astype(np.uint64) << 40) | (
        combine_hashes(words.hashes, np.roll(words.hashes, -1)) >> 24
    )
    bigrams = np.sort(bigrams[words.remaining > 1])
    n_repeats = np.bincount(
        (bigrams[1:][bigrams[1:] == bigrams[:-1]] >> 40).astype(np.int64),
        minlength=len(words.texts),
    )
    return {
        "words": words.counts,
        "mean_word_bytes": n_bytes / n_words,
        "short_word_share": sum_per_text((lengths == 2) | (lengths == 3)) / n_words,
        "repeated_pair_share": n_repeats / np.maximum(words.counts - 1, 1),
        **{
            name: count_bytes(charset) / n_bytes
            for name, charset in _BYTE_CLASSES.items()
        },
    }
