"""Quality classification by regularised quadratic discriminant analysis of text statistics.

Each class is modelled as a Gaussian. As in Friedman's regularised discriminant analysis (1989), its
covariance is shrunk towards the pooled covariance and then towards a diagonal matrix, which keeps
it invertible even for a class with a single document. Spark aggregates the moments of all labelled
documents, and only those aggregates are collected to the driver.
"""

import math
import warnings
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col

from dockhop.llm import batches
from dockhop.llm.frames import Lookup, pack_row, unpack_row
from dockhop.llm.text_statistics import STATISTICS, compute_statistics, text_statistics
from dockhop.runtime import materialize

DEFAULT_QUALITY_THRESHOLD = 0.7
_MIN_VARIANCE = 1e-4


@dataclass(frozen=True)
class Gaussian:
    """A class-conditional Gaussian: mean, inverse Cholesky factor of the covariance, log weight."""

    mean: np.ndarray
    whitening: np.ndarray
    log_weight: float

    @classmethod
    def of(cls, mean: np.ndarray, covariance: np.ndarray, prior: float) -> "Gaussian":
        factor = np.linalg.cholesky(covariance)
        return cls(
            mean,
            np.linalg.inv(factor),
            math.log(prior) - np.log(factor.diagonal()).sum(),
        )

    def log_density(self, features: np.ndarray) -> np.ndarray:
        """Return ``log(prior * density)``, up to a constant shared by all classes."""
        sq_mahalanobis = np.square((features - self.mean) @ self.whitening.T).sum(
            axis=1
        )
        return self.log_weight - sq_mahalanobis / 2


@dataclass(frozen=True)
class QualityModel:
    """A binary quality classifier. A class with no training examples is ``None``."""

    bad: Gaussian | None
    good: Gaussian | None

    def probability(self, features: np.ndarray) -> np.ndarray:
        """Return P(good) per row: 1 if there were no bad examples, else 0 if there were no good ones."""
        if self.bad is None or self.good is None:
            return np.full(len(features), float(self.bad is None))
        log_odds = self.good.log_density(features) - self.bad.log_density(features)
        return np.exp(-np.logaddexp(0, -log_odds))


def _compute_partial_moments(
    rows: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Sum ``outer((1, x), (1, x))`` per class, which gives the count, sums and cross products."""
    dim = len(STATISTICS) + 1
    sums = np.zeros((2, dim, dim))
    for batch in rows:
        features = batch["statistics"].flatten().to_numpy().reshape(-1, dim - 1)
        features = np.column_stack([np.ones(len(features)), features])
        for label in (0, 1):
            class_features = features[batch["quality"].to_numpy() == label]
            sums[label] += class_features.T @ class_features
    yield pa.record_batch({"cell": np.arange(sums.size), "total": sums.ravel()})


def _compute_moments(documents: DataFrame, labels: DataFrame) -> np.ndarray:
    valid_labels = labels.filter("doc_id IS NOT NULL AND quality IN (0, 1)")
    valid_labels = Lookup.of(
        valid_labels.select("doc_id", col("quality").cast("int")).distinct()
    )
    statistics = text_statistics(col("text")).alias("statistics")
    texts = documents.select("doc_id", "text")
    # Avoid shuffling the text: either broadcast the labels or compute statistics before the join.
    if valid_labels.is_broadcast:
        examples = valid_labels.joined_to(texts, ["doc_id"]).select(
            "quality", statistics
        )
    else:
        examples = valid_labels.joined_to(
            texts.select("doc_id", statistics), ["doc_id"]
        )
    partial_moments = materialize(examples).mapInArrow(
        _compute_partial_moments, "cell long, total double"
    )
    moments = np.zeros((2, len(STATISTICS) + 1, len(STATISTICS) + 1))
    for flat_idx, total in partial_moments.groupBy("cell").sum("total").collect():
        moments.flat[flat_idx] = total
    return moments


def fit_quality(
    documents: DataFrame,
    labels: DataFrame,
    pooling: float = 0.5,
    shrinkage: float = 0.1,
) -> QualityModel:
    """Fit a model on all ``documents`` (doc_id, text) with ``labels`` (doc_id, quality 0 or 1).

    ``pooling`` is the weight of the pooled covariance, and ``shrinkage`` that of the diagonal.
    Null and other label values are ignored, label rows are deduplicated, and a document with both
    labels is an example of both classes.

    Warns if a class has no examples, e.g. for an empty table. The model then accepts every text if
    there were no bad examples, and otherwise rejects every text.
    """
    if not (0 <= pooling <= 1 and 0 < shrinkage <= 1):
        raise ValueError("pooling must lie in [0, 1] and shrinkage in (0, 1]")
    moments = _compute_moments(documents, labels)
    n_bad, n_good = moments[:, 0, 0]
    if not (n_bad and n_good):
        label_summary = f"{n_good:.0f} good and {n_bad:.0f} bad documents have labels"
        warnings.warn(
            f"only {label_summary}, so all texts will score alike", stacklevel=2
        )
    n_examples = n_bad + n_good

    def compute_scatter(sums: np.ndarray) -> np.ndarray:
        return sums[1:, 1:] - np.outer(sums[0, 1:], sums[0, 1:]) / max(sums[0, 0], 1)

    def fit_gaussian(sums: np.ndarray) -> Gaussian | None:
        count = sums[0, 0]
        if not count:
            return None
        pooled = sum(map(compute_scatter, moments)) / n_examples
        diagonal = np.diag(
            compute_scatter(moments.sum(axis=0)).diagonal() / n_examples + _MIN_VARIANCE
        )
        covariance = (1 - pooling) * compute_scatter(sums) / count + pooling * pooled
        covariance = (1 - shrinkage) * covariance + shrinkage * diagonal
        return Gaussian.of(sums[0, 1:] / count, covariance, count / n_examples)

    return QualityModel(*map(fit_gaussian, moments))


def _pack_with_score(documents: DataFrame, model: QualityModel) -> DataFrame:
    @arrow_udf("double")
    def score_texts(text_batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches.iter_bounded_slices(text_batches):
            yield pa.array(model.probability(compute_statistics(texts)))

    return pack_row(documents, score=score_texts(col("text").cast("string")))


def score_quality(
    documents: DataFrame,
    model: QualityModel,
    threshold: float = DEFAULT_QUALITY_THRESHOLD,
) -> DataFrame:
    """Add ``score`` (0 to 1) and ``predicted`` (1 if ``score >= threshold``, else 0) to every row.

    Only ``text`` is used, and a null text is scored as an empty string. Existing columns with the
    output names are overwritten. No shuffle is needed. An empty table returns no rows.
    """
    predicted = (col("score") >= threshold).cast("int")
    scored = _pack_with_score(documents, model).withColumn("predicted", predicted)
    return unpack_row(scored, "score", "predicted")


def filter_by_quality(
    documents: DataFrame,
    model: QualityModel,
    threshold: float = DEFAULT_QUALITY_THRESHOLD,
) -> DataFrame:
    """Return the rows that score at least ``threshold``, with their columns unchanged."""
    return unpack_row(
        _pack_with_score(documents, model).filter(col("score") >= threshold)
    )
