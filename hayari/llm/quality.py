"""A quality classifier: regularised quadratic discriminant analysis over document statistics.

Good and bad documents are each modelled as a Gaussian, whose covariance is shrunk towards the
pooled covariance and towards the diagonal (Friedman, "Regularized discriminant analysis", 1989).
"""

import string
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, fields

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, avg, coalesce, col, lit

from hayari.llm.batches import (
    as_bytes,
    iter_document_chunks,
    run_starts,
    iter_text_chunks,
)
from hayari.llm.corpus import select_texts
from hayari.llm.model_tables import read_arrays, write_arrays
from hayari.llm.shingles import distinct, shingle_hashes, hash_words
from hayari.workspace import materialize_lookup_table

# Byte classes used for ratio features: uppercase letters, digits, prose punctuation, other symbols.
PROSE_MARKS = ".,;:?'\"()-"
SYMBOLS = "".join(char for char in string.punctuation if char not in PROSE_MARKS)
BYTE_CLASSES = np.array(
    [
        [chr(byte) in char_class for byte in range(256)]
        for char_class in (string.ascii_uppercase, string.digits, PROSE_MARKS, SYMBOLS)
    ],
    np.int64,
)
NUM_FEATURES = 13


def extract_text_features(text: bytes) -> np.ndarray:
    """Return a feature vector of log-scaled counts and arcsine-square-root-transformed ratios."""
    words = text.lower().split() or [b""]
    num_words = len(words)
    lengths = np.fromiter(map(len, words), np.int64, num_words)
    hashes = hash_words(words)
    trigrams = shingle_hashes(hashes, 3)
    word_counts = np.diff(run_starts(np.sort(hashes)), append=num_words)
    byte_class_counts = BYTE_CLASSES @ np.bincount(
        np.frombuffer(text, np.uint8), minlength=256
    )
    ratios = [
        *byte_class_counts / max(len(text), 1),
        1 / num_words,
        len(word_counts) / num_words,
        (word_counts.max() - 1) / num_words,
        np.count_nonzero(hashes[1:] == hashes[:-1]) / num_words,
        1 - len(distinct(trigrams)) / len(trigrams),
        np.count_nonzero(lengths == 1) / num_words,
        np.count_nonzero((lengths > 1) & (lengths < 4)) / num_words,
    ]
    return np.concatenate(
        [np.log1p([num_words, lengths.sum() / num_words]), np.arcsin(np.sqrt(ratios))]
    )


def _build_feature_matrix(texts: pa.Array) -> np.ndarray:
    rows = [
        extract_text_features(text)
        for chunk in iter_text_chunks(texts)
        for text in as_bytes(chunk)
    ]
    return np.reshape(rows, (-1, NUM_FEATURES))


@dataclass(frozen=True)
class Gaussian:
    """A class-conditional Gaussian, with its covariance stored as the inverse Cholesky factor."""

    mean: np.ndarray
    whitening: np.ndarray
    log_scale: float

    @classmethod
    def of(cls, prior: float, mean: np.ndarray, covariance: np.ndarray) -> "Gaussian":
        factor = np.linalg.cholesky(covariance)
        return cls(
            mean, np.linalg.inv(factor), np.log(prior) - np.log(np.diag(factor)).sum()
        )

    def log_density(self, features: np.ndarray) -> np.ndarray:
        """Return log(prior * density), up to a constant shared by all classes."""
        mahalanobis = np.square((features - self.mean) @ self.whitening.T).sum(axis=1)
        return self.log_scale - mahalanobis / 2


@dataclass(frozen=True)
class QualityModel:
    bad: Gaussian
    good: Gaussian

    @classmethod
    def read(cls, spark: SparkSession, path: str) -> "QualityModel":
        arrays = read_arrays(spark, path)
        return cls(*map(Gaussian, *(arrays[field.name] for field in fields(Gaussian))))

    def write(self, spark: SparkSession, path: str) -> None:
        """Save the model to a new path so that later corpora can be scored consistently."""
        bad, good = vars(self.bad), vars(self.good)
        write_arrays(spark, path, {name: [bad[name], good[name]] for name in bad})

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        log_odds = self.good.log_density(features) - self.bad.log_density(features)
        has_words = features[:, 1] > 0
        return np.exp(-np.logaddexp(0, -log_odds)) * has_words

    def score(self, text: Column) -> Column:
        """Return the probability that a document is good, based only on its full text.

        Null texts and texts without words score 0, as they are out of distribution for both
        classes. Identical texts get identical scores, and no shuffle is required.
        """

        @arrow_udf("double")
        def quality_score(texts: pa.Array) -> pa.Array:
            return pa.array(self.probabilities(_build_feature_matrix(texts)))

        # The UDF is deterministic. The flag only stops Spark from re-evaluating it per reference.
        return quality_score.asNondeterministic()(
            coalesce(text.cast("string"), lit(""))
        )


def fit_quality(
    docs: DataFrame, labels: DataFrame, pooling: float = 0.1, shrinkage: float = 0.1
) -> QualityModel:
    """Fit the classifier on all documents that have a `quality` of 0 or 1 in `labels`.

    Each class covariance is shrunk by `pooling` towards the pooled covariance, and then by
    `shrinkage` towards the feature variances. Tasks emit only sums of products, so no sampling is
    needed.

    Null and conflicting labels are ignored, and duplicate labels count once. Duplicate rows in
    `docs` each count, and other columns are ignored. If a class has no examples, every text with
    words scores the smoothed fraction of good labels, which is 0.5 when there are no labels.
    """
    valid_labels = (
        labels.filter(col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(avg("quality").alias("quality"))
        .filter(col("quality").isin(0, 1))
    )
    moments_df = (
        select_texts(docs)
        .join(materialize_lookup_table(valid_labels), "doc_id")
        .mapInArrow(_compute_partial_moments, "cell long, value double")
        .groupBy("cell")
        .sum("value")
    )
    moments = np.zeros((2, NUM_FEATURES + 1, NUM_FEATURES + 1))
    for flat_index, value in moments_df.collect():
        moments.flat[flat_index] = value
    return model_from_moments(moments, pooling, shrinkage)


def model_from_moments(
    moments: np.ndarray, pooling: float, shrinkage: float
) -> QualityModel:
    """Build a model from the per-class sums of outer products of (1, features)."""
    counts = moments[:, 0, 0]
    priors = (counts + 1) / (counts.sum() + 2)
    if not counts.all():
        return QualityModel(
            *(
                Gaussian.of(p, np.zeros(NUM_FEATURES), np.eye(NUM_FEATURES))
                for p in priors
            )
        )
    means, covariances = zip(*map(_mean_and_covariance, moments))
    pooled_cov = np.average(covariances, axis=0, weights=counts)
    variances = np.diag(np.diag(_mean_and_covariance(moments.sum(axis=0))[1]))
    # Without a floor, a feature that is constant in training would rule out any other value.
    variance_floor = 1e-4 * np.eye(NUM_FEATURES)
    gaussians = []
    for prior, mean, class_cov in zip(priors, means, covariances):
        blended_cov = (1 - pooling) * class_cov + pooling * pooled_cov
        shrunk_cov = (1 - shrinkage) * blended_cov + shrinkage * variances
        gaussians.append(Gaussian.of(prior, mean, shrunk_cov + variance_floor))
    return QualityModel(*gaussians)


def _mean_and_covariance(moments: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    scaled = moments / moments[0, 0]
    mean = scaled[0, 1:]
    return mean, scaled[1:, 1:] - np.outer(mean, mean)


def _compute_partial_moments(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    moments = np.zeros((2, NUM_FEATURES + 1, NUM_FEATURES + 1))
    for chunk in iter_document_chunks(batches):
        design_matrix = np.column_stack(
            [np.ones(len(chunk)), _build_feature_matrix(chunk["text"])]
        )
        for label in (0, 1):
            class_rows = design_matrix[chunk["quality"].to_numpy() == label]
            moments[label] += class_rows.T @ class_rows
    yield pa.record_batch(
        {"cell": np.arange(moments.size), "value": moments.reshape(-1)}
    )
