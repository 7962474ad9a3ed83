"""A Bradley-Terry quality classifier trained on pairwise preferences.

Each text has a strength, and text A is preferred to text B with probability
sigmoid(strength(A) - strength(B)). Strength is linear in the text's features, so fitting reduces to
logistic regression on feature differences. Preferences only determine relative strength, so the
acceptance threshold is a quantile of the strengths across the whole corpus.
"""

from __future__ import annotations

import logging
import string
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, exp, expr, struct, xxhash64

from hourbridge.llm.arrays import build_list_array, counts_to_offsets
from hourbridge.llm.corpus import map_texts, named, repartition_if_small, materialize
from hourbridge.llm.texts import (
    TextBatch,
    compute_shingle_hashes,
    count_values_per_list,
)
from hourbridge.operators.joins import narrow_to, skew_join

# The fraction of a text's bytes in each of these classes is a feature.
BYTE_CLASSES = (
    string.ascii_lowercase.encode() + bytes(range(128, 256)),
    string.ascii_uppercase.encode(),
    string.digits.encode(),
    b" ",
    b"\n",
    b".",
    b",;:",
    b"!?",
    b"#$%&*+=@^_~",
    b"|/\\<>[]{}",
    b"\"'()-",
)
BYTE_CLASS_MATRIX = np.array(
    [[byte in byte_class for byte_class in BYTE_CLASSES] for byte in range(256)], float
)
FEATURE_COUNT = len(BYTE_CLASSES) + 10
RAMPS_PER_FEATURE = 6

# Strengths are quantised so that their exact histogram has a bounded size.
STRENGTH_STEP = 2.0**-8
MAX_STRENGTH = 128.0


def extract_text_features(texts: TextBatch) -> np.ndarray:
    """Return one row of language-agnostic features per full text: character mix, word shape and repetition."""
    bounds = zip(texts.offsets[:-1].tolist(), texts.offsets[1:].tolist())
    byte_freqs = np.array(
        [np.bincount(texts.data[start:end], minlength=256) for start, end in bounds]
    )
    byte_freqs = byte_freqs / np.maximum(texts.lengths, 1)[:, None]
    entropy = -(byte_freqs * np.log2(np.maximum(byte_freqs, 1e-12))).sum(axis=1)

    words = texts.words()
    lines = texts.words(texts.data != ord("\n"))
    hashes, counts = words.hashes(), words.counts
    _, distinct_words, word_freqs = count_values_per_list(hashes, counts)
    max_word_freq = np.zeros(len(texts))
    max_word_freq[counts > 0] = np.maximum.reduceat(
        word_freqs, counts_to_offsets(distinct_words)[:-1][counts > 0]
    )
    trigrams, trigram_counts = compute_shingle_hashes(hashes, counts, 3)

    def mean_per_word(values: np.ndarray) -> np.ndarray:
        return np.diff(counts_to_offsets(values)[words.offsets]) / np.maximum(counts, 1)

    def duplicate_ratio(distinct: np.ndarray, total: np.ndarray) -> np.ndarray:
        return (total - distinct) / np.maximum(total, 1)

    features = (
        entropy,
        np.log1p(counts),
        np.log1p(mean_per_word(words.lengths)),
        mean_per_word(words.lengths <= 3),
        mean_per_word(words.lengths > 20),
        max_word_freq / np.maximum(counts, 1),
        np.log1p(counts / np.maximum(lines.counts, 1)),
        duplicate_ratio(distinct_words, counts),
        duplicate_ratio(
            count_values_per_list(trigrams, trigram_counts)[1], trigram_counts
        ),
        duplicate_ratio(
            count_values_per_list(lines.hashes(), lines.counts)[1], lines.counts
        ),
    )
    return np.column_stack(
        (np.sqrt(np.einsum("tb,bk->tk", byte_freqs, BYTE_CLASS_MATRIX)), *features)
    )


@dataclass(frozen=True)
class Ranker:
    """A fitted model. Each feature's range is split into weighted ramps, making its effect piecewise linear."""

    lowest: np.ndarray
    highest: np.ndarray
    weights: np.ndarray

    def ramps(self, features: np.ndarray) -> np.ndarray:
        scaled = (
            (features - self.lowest)
            / np.maximum(self.highest - self.lowest, 0.1)
            * RAMPS_PER_FEATURE
        )
        return np.clip(scaled[:, :, None] - np.arange(RAMPS_PER_FEATURE), 0, 1).reshape(
            -1, len(self.weights)
        )

    def strengths(self, texts: TextBatch) -> np.ndarray:
        """Return the strength of each text. Texts without words get the minimum possible strength."""
        features = extract_text_features(texts)
        strengths = (
            np.round((self.ramps(features) * self.weights).sum(axis=1) / STRENGTH_STEP)
            * STRENGTH_STEP
        )
        has_words = features[:, len(BYTE_CLASSES) + 1] > 0
        return np.where(
            has_words, np.clip(strengths, 1 - MAX_STRENGTH, MAX_STRENGTH), -MAX_STRENGTH
        )


def preferences_from_labels(
    docs: DataFrame,
    labels: DataFrame,
    max_per_label: int = 4_000,
    pairs_per_doc: int = 8,
) -> DataFrame:
    """Build pairs of a ``winner`` (label 1) and a ``loser`` (label 0) from doc_id and ``label``.

    Uses a deterministic sample of at most ``max_per_label`` of the ``docs`` per label, each appearing in at
    least ``pairs_per_doc`` pairs. Other label values, null labels and labels for unknown documents are ignored.
    """
    labels = (
        labels.filter("label IN (0, 1)")
        .select(col("doc_id").cast("bigint"), "label")
        .distinct()
    )
    labels = materialize(
        labels.join(_select_doc_ids(docs).distinct(), "doc_id", "left_semi")
    )

    def sample_ids(label: int) -> np.ndarray:
        ids = labels.filter(col("label") == label).select("doc_id")
        return (
            ids.orderBy(xxhash64("doc_id"), "doc_id")
            .limit(max_per_label)
            .toArrow()["doc_id"]
            .to_numpy()
        )

    pos_ids, neg_ids = sample_ids(1), sample_ids(0)
    indices = np.arange(
        max(len(pos_ids), len(neg_ids)) if len(pos_ids) and len(neg_ids) else 0
    )
    shifted = (indices + np.arange(pairs_per_doc)[:, None]).ravel()
    pairs = {
        "winner": pos_ids[np.tile(indices, pairs_per_doc) % max(len(pos_ids), 1)],
        "loser": neg_ids[shifted % max(len(neg_ids), 1)],
    }
    return labels.sparkSession.createDataFrame(
        pa.table(pairs), "winner bigint, loser bigint"
    )


def fit_ranker(
    docs: DataFrame, preferences: DataFrame, max_pairs: int = 32_000, ridge: float = 1.0
) -> Ranker:
    """Fit on a deterministic sample of at most ``max_pairs`` preferences, given as ``winner`` and ``loser`` ids.

    Features come from the text only. Pairs referencing unknown documents are dropped before sampling, and one row
    is used per id. If no pairs remain, logs a warning and gives all texts with words the same strength.
    """
    pairs = (
        preferences.selectExpr("bigint(winner)", "bigint(loser)")
        .toDF("winner", "loser")
        .dropna()
    )
    referenced_ids = pairs.selectExpr("winner AS doc_id").union(pairs.select("loser"))
    existing_ids = materialize(
        narrow_to(_select_doc_ids(docs), referenced_ids).distinct()
    )
    for join_key, other_key in (("winner", "loser"), ("loser", "winner")):
        pairs = skew_join(
            pairs,
            existing_ids.toDF(join_key),
            join_key,
            "left_semi",
            spread_by=other_key,
        )
    pairs = (
        pairs.orderBy(xxhash64("winner", "loser"), "winner", "loser")
        .limit(max_pairs)
        .toArrow()
    )
    pairs = np.array([pairs["winner"].to_numpy(), pairs["loser"].to_numpy()])
    train_ids = docs.sparkSession.createDataFrame(
        pa.table({"doc_id": np.unique(pairs)}), "doc_id bigint"
    )

    def featurize(texts: TextBatch) -> list:
        return [
            build_list_array(
                np.full(len(texts), FEATURE_COUNT), extract_text_features(texts).ravel()
            )
        ]

    train_docs = repartition_if_small(
        docs.select("doc_id", "text").join(broadcast(train_ids), "doc_id", "left_semi")
    )
    doc_features = (
        map_texts(train_docs, featurize, "features array<double>")
        .groupBy("doc_id")
        .agg(F.min("features"))
    )
    ids, features = (
        column.combine_chunks()
        for column in doc_features.toArrow().sort_by("doc_id").columns
    )
    ids, features = ids.to_numpy(), features.flatten().to_numpy().reshape(
        len(ids), FEATURE_COUNT
    )

    winners, losers = np.searchsorted(ids, pairs)
    weights = np.zeros(FEATURE_COUNT * RAMPS_PER_FEATURE)
    if not len(winners):
        logging.getLogger(__name__).warning(
            "no preference is between two of the documents, so nothing was learned"
        )
        return Ranker(np.zeros(FEATURE_COUNT), np.ones(FEATURE_COUNT), weights)
    mins = features.min(axis=0)
    maxs = features.max(axis=0)
    ramps = Ranker(mins, maxs, weights).ramps(features)
    # Pairs reuse documents, so scale the penalty relative to the number of documents rather than pairs.
    return Ranker(
        mins,
        maxs,
        fit_bradley_terry(
            ramps[winners] - ramps[losers], ridge * len(winners) / len(ids)
        ),
    )


def fit_bradley_terry(differences: np.ndarray, ridge: float) -> np.ndarray:
    """Fit weights minimising L2-penalised logistic loss on winner-minus-loser features, using damped Newton steps."""

    def loss(weights: np.ndarray) -> float:
        return (
            np.logaddexp(0, -differences @ weights).sum()
            + ridge / 2 * weights @ weights
        )

    weights = np.zeros(differences.shape[1])
    for _ in range(50):
        error_prob = np.exp(-np.logaddexp(0, differences @ weights))
        hessian = (
            differences.T * (error_prob * (1 - error_prob))
        ) @ differences + ridge * np.eye(len(weights))
        step = np.linalg.solve(hessian, error_prob @ differences - ridge * weights)
        while np.abs(step).max() > 1e-4 and loss(weights + step) > loss(weights):
            step /= 2
        weights += step
        if np.abs(step).max() <= 1e-4:
            break
    return weights


def classify_documents(
    docs: DataFrame,
    ranker: Ranker,
    *,
    reject_share: float | None = None,
    labels: DataFrame | None = None,
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Score every row, regardless of id, and reject those below a quantile of all strengths.

    The quantile is either ``reject_share`` or the one that best agrees with ``labels`` (doc_id and ``label``).
    Tied rows get the same outcome, so a smaller fraction may be rejected. Returns the ``keep`` columns,
    ``strength``, ``score`` (the probability of being preferred to a text exactly at the threshold) and
    ``accepted`` (score of at least 0.5). Output columns replace ``keep`` columns of the same name.
    Null or wordless texts are always rejected. Texts are never truncated, and empty input gives empty output.
    """
    if (reject_share is None) == (labels is None):
        raise ValueError("give either reject_share or labels")
    output_cols = ["strength", "score", "accepted"]
    keep = [name for name in keep if name.lower() not in output_cols]
    row_struct = struct(*map(named, sorted({"doc_id", *keep} - {"text"}))).alias("row")
    packed = repartition_if_small(docs.select("doc_id", row_struct, "text"))
    passthrough_cols = ["doc_id", "row", *({"text"} & set(keep))]
    scored = materialize(
        map_texts(
            packed,
            lambda texts: [ranker.strengths(texts)],
            "strength double",
            passthrough_cols,
        )
    )

    histogram = _collect_histogram(scored.groupBy("strength").count())
    if reject_share is None:
        reject_share = _find_best_reject_share(histogram, scored, labels)
    margin = col("strength") - _quantile_threshold(histogram, reject_share)
    predictions = scored.select(
        "row.*",
        *passthrough_cols[2:],
        "strength",
        (1 / (1 + exp(-margin))).alias("score"),
    )
    return predictions.select(
        *map(named, keep), "strength", "score", (col("score") >= 0.5).alias("accepted")
    )


def _select_doc_ids(docs: DataFrame) -> DataFrame:
    return docs.select(col("doc_id").cast("bigint"))


def _collect_histogram(totals: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    strengths, totals = totals.toArrow().sort_by("strength").columns
    return strengths.to_numpy(), totals.to_numpy()


def _quantile_threshold(
    histogram: tuple[np.ndarray, np.ndarray], fraction: float
) -> float:
    """Return the highest threshold with at most ``fraction`` of the rows below it, midway between two strengths."""
    strengths, counts = histogram
    bins_below = int(
        np.searchsorted(
            np.cumsum(counts), fraction * counts.sum() * (1 + 1e-14), "right"
        )
    )
    wordless_bins = int((strengths == -MAX_STRENGTH).sum())
    if wordless_bins == len(strengths):
        return 0.0
    edges = np.concatenate(
        ([strengths[wordless_bins] - 1], strengths[wordless_bins:], [strengths[-1] + 1])
    )
    return float(edges[max(bins_below - wordless_bins, 0) :][:2].mean())


def _find_best_reject_share(
    histogram: tuple[np.ndarray, np.ndarray], scored: DataFrame, labels: DataFrame
) -> float:
    """Return the fraction of the corpus below the threshold that maximises accuracy on ``labels``."""
    votes = (
        labels.filter("label IN (0, 1)")
        .groupBy("doc_id")
        .agg(expr("sign(sum(1 - 2 * label)) AS bad"))
    )
    labelled_strengths, gains = _collect_histogram(
        scored.join(votes, "doc_id").groupBy("strength").agg(F.sum("bad"))
    )
    best_split = int(np.argmax(np.append(0, np.cumsum(gains))))
    if best_split == 0:
        return 0.0
    strengths, counts = histogram
    return (
        counts[
            strengths <= labelled_strengths[best_split - 1 : best_split + 1].mean()
        ].sum()
        / counts.sum()
    )


def drop_low_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Train on ``labels`` and return the accepted rows with all their columns. Null and wordless texts are dropped."""
    ranker = fit_ranker(docs, preferences_from_labels(docs, labels))
    other_cols = [name for name in docs.columns if name != "text"]
    packed = docs.select(
        "doc_id", "text", struct(*map(named, other_cols)).alias("others")
    )
    accepted = classify_documents(
        packed, ranker, labels=labels, keep=["text", "others"]
    ).filter("accepted")
    return accepted.select("text", "others.*").select(*map(named, docs.columns))
