"""Document quality classifier using regularized quadratic discriminant analysis (Friedman, 1989).

High-quality text forms a tight cluster in feature space, while low-quality text deviates in many directions. Per-class
covariances can fit this closed decision boundary, unlike a linear model. Fitting needs only sums over labeled rows.
"""

import operator
import sys
import unicodedata
from dataclasses import dataclass
from functools import cache, cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillflow.llm.corpus import text_bytes
from tillflow.llm.tasks import configure_workers

# Unicode general category prefixes: uppercase letters, numbers, punctuation and symbols.
_UNICODE_CATEGORIES = ("Lu", "N", "P", "S")
_MAX_SHORT_WORD_LENGTH = 3
_NUM_FEATURES = 10
# Minimum variance in any direction. Keeps the covariance invertible for a class with few or identical rows.
_RIDGE = 1e-4


@dataclass(frozen=True)
class ClassGaussian:
    """Prior probability and Gaussian feature distribution for one class."""

    prior: float
    mean: np.ndarray
    covariance: np.ndarray

    @cached_property
    def cholesky(self) -> np.ndarray:
        return np.linalg.cholesky(self.covariance)

    def log_density(self, features: np.ndarray) -> np.ndarray:
        """Return log(prior * density) for each row, up to a constant shared by all classes."""
        mahalanobis = np.square(
            np.linalg.solve(self.cholesky, (features - self.mean).T)
        ).sum(axis=0)
        return (
            np.log(self.prior) - np.log(np.diag(self.cholesky)).sum() - mahalanobis / 2
        )


@dataclass(frozen=True)
class QualityModel:
    """A fitted binary quality classifier."""

    bad: ClassGaussian
    good: ClassGaussian

    def score(self, docs: DataFrame) -> DataFrame:
        """Add ``score``, the probability that ``text`` is high quality, to every row of ``docs`` in a single pass.

        The score depends only on the full text, so duplicate rows get the same score. Null text is treated as empty,
        and empty text is scored with all-zero features. An existing ``score`` column is overwritten.
        """

        def score_batch(texts: pa.Array) -> pa.Array:
            return pa.array(self.probabilities(extract_document_features(texts)))

        configure_workers(docs.sparkSession)
        return docs.withColumn(
            "score", F.arrow_udf(score_batch, "double")(text_bytes())
        )

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        log_odds = self.good.log_density(features) - self.bad.log_density(features)
        return np.exp(-np.logaddexp(0, -log_odds))


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    *,
    pooling: float = 0.25,
    shrinkage: float = 0.01
) -> QualityModel:
    """Fit the classifier on all ``docs`` whose ``doc_id`` has a ``quality`` of 0 or 1 in ``labels``.

    Each class covariance is shrunk toward the pooled covariance by ``pooling``, then toward its diagonal by
    ``shrinkage``. Rows with a null ID or any other label are ignored, and duplicates are not removed. A class
    with no rows uses the other's distribution, so scores depend only on the smoothed priors. With no training
    rows, all scores are 0.5.
    """

    def featurize_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            extract_document_features(texts).tolist(), pa.list_(pa.float64())
        )

    configure_workers(docs.sparkSession)
    features_df = docs.select(
        "doc_id", F.arrow_udf(featurize_batch, "array<double>")(text_bytes()).alias("x")
    )
    labeled_df = features_df.join(
        labels.filter(F.col("quality").isin(0, 1)).select("doc_id", "quality"), "doc_id"
    )
    # Prepend a constant term so one matrix holds the row count, feature sums and cross products.
    terms = [F.lit(1.0), *(F.col("x")[index] for index in range(_NUM_FEATURES))]
    rows, columns = np.triu_indices(len(terms))
    products = F.array(
        *(F.sum(terms[row] * terms[column]) for row, column in zip(rows, columns))
    )
    moments = np.zeros((2, len(terms), len(terms)))
    for quality, sums in (
        labeled_df.groupBy(F.col("quality").cast("int")).agg(products).collect()
    ):
        moments[quality, rows, columns] = moments[quality, columns, rows] = sums
    return build_model_from_moments(moments, pooling, shrinkage)


def build_model_from_moments(
    moments: np.ndarray, pooling: float, shrinkage: float
) -> QualityModel:
    """Build the model from each class's summed outer products of ``(1, *features)``."""
    counts = moments[:, 0, 0]
    priors = (counts + 1) / (counts.sum() + 2)
    averages = [
        sums / sums[0, 0] if sums[0, 0] else moments.sum(axis=0) / max(counts.sum(), 1)
        for sums in moments
    ]
    means = [average[0, 1:] for average in averages]
    covariances = [
        average[1:, 1:] - np.outer(mean, mean) for average, mean in zip(averages, means)
    ]
    pooled = np.average(covariances, axis=0, weights=priors)

    def regularize(covariance: np.ndarray) -> np.ndarray:
        blended = (1 - pooling) * covariance + pooling * pooled
        return (1 - shrinkage) * blended + np.diag(
            shrinkage * np.diag(blended) + _RIDGE
        )

    return QualityModel(
        *map(ClassGaussian, priors, means, map(regularize, covariances))
    )


def extract_document_features(texts: pa.Array) -> np.ndarray:
    """Return one row per UTF-8 text: log1p of the mean word length and the arcsine square roots of nine ratios.

    These variance-stabilizing transforms bring each class closer to a normal distribution.
    """
    raw = np.array(
        [_extract_raw_features(text.as_py().decode(errors="replace")) for text in texts]
    ).reshape(-1, _NUM_FEATURES)
    return np.column_stack([np.log1p(raw[:, 0]), np.arcsin(np.sqrt(raw[:, 1:]))])


def _extract_raw_features(text: str) -> list[float]:
    words = text.split()
    if not words:
        return [0.0] * _NUM_FEATURES
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    categories = _build_category_table()[
        np.frombuffer(text.encode("utf-32-le"), np.uint32)
    ]
    lines = [line for line in text.split("\n") if line.strip()]
    return [
        lengths.mean(),
        *np.bincount(categories, minlength=len(_UNICODE_CATEGORIES) + 1)[1:]
        / lengths.sum(),
        np.mean(lengths <= _MAX_SHORT_WORD_LENGTH),
        sum(map(str.isalpha, words)) / len(words),
        sum(map(operator.eq, words, words[1:])) / len(words),
        (len(words) - 1 - len(set(pairwise(words)))) / len(words),
        1 - len(set(lines)) / len(lines),
    ]


@cache
def _build_category_table() -> np.ndarray:
    """Build a lookup table from code point to its 1-based index in ``_UNICODE_CATEGORIES``, or 0 if unlisted."""
    category_ids = {
        category: index for index, category in enumerate(_UNICODE_CATEGORIES, 1)
    }
    categories = map(unicodedata.category, map(chr, range(sys.maxunicode + 1)))
    return np.fromiter(
        (category_ids.get(name) or category_ids.get(name[0], 0) for name in categories),
        np.uint8,
    )
