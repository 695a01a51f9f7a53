"""A quality classifier trained with Bradley-Terry pairwise ranking.

A document's raw score is a weighted sum of its text features, and the probability that one document is preferred
to another is the sigmoid of the difference in raw scores. Documents below a corpus-wide quantile of the raw scores
are rejected.
"""

import math
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, exp, floor, lit, xxhash64

from meterworks.llm.batches import apply_text_udf, unique_column_name
from meterworks.llm.quality_features import FEATURES, measure_texts
from meterworks.runtime import materialise_to_parquet

MAX_TRAINING_ROWS = 50_000

_PAIRS_PER_ROW = 4
_RAW_SCORE_BINS = 1 << 16
_L2_PENALTY = 0.01
_MAX_NEWTON_STEPS = 200


@dataclass(frozen=True)
class QualityModel:
    """A linear model with one weight per entry in ``FEATURES``. ``threshold`` is the minimum accepted raw score."""

    weights: tuple[float, ...] = (0.0,) * len(FEATURES)
    threshold: float = -1.0


def train_on_labels(
    docs: DataFrame,
    labels: DataFrame,
    reject_share: float | None = None,
    max_rows: int = MAX_TRAINING_ROWS,
) -> QualityModel:
    """Train on ``labels`` (doc_id, quality), ranking documents labelled 1 above those labelled 0.

    Pairs are drawn from a hash-based sample of at most ``max_rows`` rows per class. The threshold is the
    ``reject_share`` quantile over all documents; it defaults to the fraction that would be labelled 0, estimated
    from the raw scores. Null labels, labels without a document and texts without words are ignored, and duplicate
    labelled texts count once. If either class is missing, the model accepts every text with at least one word.
    """
    features = _materialise_features(docs)
    valid_labels = (
        labels.select("doc_id", col("quality").cast("int"))
        .filter(col("quality").isin(0, 1))
        .distinct()
    )
    labelled = materialise_to_parquet(
        features.join(valid_labels, "doc_id").drop("doc_id").distinct()
    )
    class_counts = dict(labelled.groupBy("quality").count().collect())
    if len(class_counts) < 2:
        return QualityModel()
    negatives, positives = (
        _sample_features(
            labelled.filter(col("quality") == label), class_counts[label], max_rows
        )
        for label in (0, 1)
    )

    rng = np.random.default_rng(0)
    n_pairs = _PAIRS_PER_ROW * max(len(positives), len(negatives))
    winners, losers = (
        rows[rng.permutation(n_pairs) % len(rows)] for rows in (positives, negatives)
    )
    weights = _minimise_logistic_loss(winners - losers)

    raw_scores, counts = _raw_score_histogram(features, weights)
    if reject_share is None:
        slope, intercept = _calibrate(positives @ weights, negatives @ weights)
        intercept += math.log(
            class_counts[1] / len(positives) * len(negatives) / class_counts[0]
        )
        reject_share = np.average(
            _sigmoid(-(slope * raw_scores + intercept)), weights=counts
        )
    return QualityModel(
        tuple(weights.tolist()), _quantile(raw_scores, counts, reject_share)
    )


def train_on_preferences(
    docs: DataFrame,
    preferences: DataFrame,
    reject_share: float,
    max_rows: int = MAX_TRAINING_ROWS,
) -> QualityModel:
    """Train on a hash-based sample of at most ``max_rows`` preference pairs (winner_id, loser_id).

    The threshold is the ``reject_share`` quantile over all documents. Pairs that reference a missing document or
    one without words are ignored, and duplicate pairs count once. If no pairs remain, the model accepts every text
    with at least one word.
    """
    features = _materialise_features(docs)
    pairs = (
        preferences.select("winner_id", "loser_id")
        .join(features.alias("winner"), col("winner_id") == col("winner.doc_id"))
        .join(features.alias("loser"), col("loser_id") == col("loser.doc_id"))
        .select(
            *(
                (col(f"winner.{name}") - col(f"loser.{name}")).alias(name)
                for name in FEATURES
            )
        )
    )
    pairs = materialise_to_parquet(pairs.distinct())
    differences = _sample_features(pairs, pairs.count(), max_rows)
    if not len(differences):
        return QualityModel()
    weights = _minimise_logistic_loss(differences)
    return QualityModel(
        tuple(weights.tolist()),
        _quantile(*_raw_score_histogram(features, weights), reject_share),
    )


def score_quality(
    docs: DataFrame, model: QualityModel, pass_score: float = 0.3
) -> DataFrame:
    """Add ``score`` in [0, 1] and ``predicted``, which is 1 if ``score >= pass_score`` and 0 otherwise.

    The score is the sigmoid of the raw score, shifted so that the model's threshold maps to ``pass_score``. It
    depends only on the full ``text``, so identical texts get the same score. Null texts and texts without words
    score 0. The row count is unchanged, and existing columns with these two names are overwritten.
    """
    temp_col = unique_column_name(docs, "features")
    raw_score = _raw_score(
        [col(temp_col)[feature] for feature in FEATURES], model.weights
    )
    odds_against = exp(model.threshold - raw_score) * ((1 - pass_score) / pass_score)
    return (
        docs.withColumn(temp_col, _features_column())
        .withColumn("score", coalesce(1 / (1 + odds_against), lit(0.0)))
        .withColumn("predicted", (col("score") >= pass_score).cast("int"))
        .drop(temp_col)
    )


def _features_column() -> Column:
    return apply_text_udf(
        measure_texts, ", ".join(f"{name} double" for name in FEATURES)
    )


def _materialise_features(docs: DataFrame) -> DataFrame:
    features = docs.select("doc_id", _features_column().alias("features")).filter(
        col("features").isNotNull()
    )
    return materialise_to_parquet(features.select("doc_id", "features.*"))


def _raw_score(features: list[Column], weights) -> Column:
    return sum(
        feature * float(weight)
        for feature, weight in zip(features, weights, strict=True)
    )


def _sample_features(df: DataFrame, n_rows: int, max_rows: int) -> np.ndarray:
    """Sample the features of at most ``max_rows`` distinct rows by hash.

    The sample and its order are independent of ids and partitioning.
    """
    row_hash = xxhash64(*FEATURES)
    # Pre-filter by hash so that only likely candidates are shuffled to the task that applies the limit.
    candidates = df.select(*FEATURES).filter(
        row_hash / 2.0**64 + 0.5 <= (2 * max_rows + 100) / max(n_rows, 1)
    )
    sample = candidates.orderBy(row_hash).limit(max_rows).toArrow()
    return np.column_stack([sample[name].to_numpy() for name in FEATURES])


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -values))


def _minimise_logistic_loss(differences: np.ndarray) -> np.ndarray:
    """Fit L2-regularised logistic regression weights by damped Newton steps, treating every row as a positive."""

    def loss(weights: np.ndarray) -> float:
        return (
            np.logaddexp(0, -differences @ weights).sum()
            + _L2_PENALTY * weights @ weights / 2
        )

    weights = np.zeros(differences.shape[1])
    for _ in range(_MAX_NEWTON_STEPS):
        residuals = _sigmoid(-differences @ weights)
        gradient = _L2_PENALTY * weights - residuals @ differences
        hessian = (
            differences.T * (residuals * (1 - residuals))
        ) @ differences + _L2_PENALTY * np.eye(len(weights))
        step = np.linalg.solve(hessian, gradient)
        current_loss = loss(weights)
        if gradient @ step < 1e-10 * (1 + current_loss):
            return weights
        while loss(weights - step) > current_loss:
            step /= 2
        weights = weights - step
    raise ArithmeticError("The quality model did not converge")


def _calibrate(positive_scores: np.ndarray, negative_scores: np.ndarray) -> np.ndarray:
    """Fit the slope and intercept that map a raw score to the log odds of label 1."""
    signs = np.repeat([1.0, -1.0], [len(positive_scores), len(negative_scores)])
    return _minimise_logistic_loss(
        np.column_stack(
            [signs * np.concatenate([positive_scores, negative_scores]), signs]
        )
    )


def _raw_score_histogram(
    features: DataFrame, weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return raw score bin centres in ascending order, and the document count of each bin.

    Features are bounded, so the number of bins is bounded too.
    """
    bin_width = max(float(np.abs(weights).sum()), 1.0) / _RAW_SCORE_BINS
    bin_index = floor(_raw_score([col(name) for name in FEATURES], weights) / bin_width)
    counts = (
        features.groupBy(bin_index.alias("level")).count().toArrow().sort_by("level")
    )
    return (counts["level"].to_numpy() + 0.5) * bin_width, counts["count"].to_numpy()


def _quantile(raw_scores: np.ndarray, counts: np.ndarray, fraction: float) -> float:
    """Return the threshold, midway between raw scores, that comes closest to rejecting ``fraction`` of documents."""
    thresholds = np.concatenate(
        [
            raw_scores[:1] - 1,
            (raw_scores[:-1] + raw_scores[1:]) / 2,
            raw_scores[-1:] + 1,
        ]
    )
    cumulative_counts = np.concatenate([[0], np.cumsum(counts)])
    return float(
        thresholds[
            np.argmin(np.abs(cumulative_counts - fraction * cumulative_counts[-1]))
        ]
    )
