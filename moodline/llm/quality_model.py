"""Document quality by a regularised quadratic discriminant.

Each class of labelled documents is a normal distribution over transformed
text statistics.  Class covariances are shrunk towards the pooled covariance
and its diagonal, so that a small class still has a usable one.  The score is
the logistic of the difference of the two log densities, each a Mahalanobis
distance by the class's Cholesky factor, which is computed once.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodline.llm.text_arrays import add_columns
from moodline.llm.text_stats import text_counts


def features(texts: pa.Array) -> np.ndarray:
    """A row of transformed statistics for each text.

    Square roots and logarithms bring them near a bell shape.  The constants in
    the denominators keep a single mark in a very short text from counting much.
    """
    n = {name: values.astype(float) for name, values in text_counts(texts).items()}
    words, chars, letters, lines = n["n_words"] + 10, n["word_chars"] + 50, n["n_letters"] + 50, n["n_lines"] + 3
    return np.stack(
        [
            np.log(words),
            np.log(chars / words),
            np.sqrt(n["n_symbols"] / words),
            np.sqrt(n["n_marks"] / chars),
            np.sqrt(n["n_upper"] / letters),
            np.sqrt(n["n_digits"] / chars),
            np.sqrt(n["n_repeat_words"] / words),
            np.sqrt(n["n_twins"] / words),
            np.sqrt(n["n_dup_lines"] / lines),
            np.log((n["n_distinct_words"] + 10) / words),
        ],
        axis=1,
    )


@dataclass(frozen=True)
class ClassDensity:
    """Mean, inverse Cholesky factor of the covariance, and log share minus half its log determinant."""

    mean: np.ndarray
    whiten: np.ndarray
    offset: float

    def log_density(self, rows: np.ndarray) -> np.ndarray:
        return self.offset - 0.5 * (((rows - self.mean) @ self.whiten.T) ** 2).sum(axis=1)


@dataclass(frozen=True)
class QualityModel:
    bad: ClassDensity | None
    good: ClassDensity | None
    #: Share of good documents, which is every document's score where a class has no example.
    good_share: float = 0.5

    def score(self, texts: pa.Array) -> np.ndarray:
        """From 0 to 1; higher values mean that label 1 is likelier."""
        if self.good is None or self.bad is None:
            return np.full(len(texts), self.good_share)
        rows = features(texts)
        odds = self.good.log_density(rows) - self.bad.log_density(rows)
        return 1 / (1 + np.exp(-np.clip(odds, -500, 500)))


def _moments(labelled: DataFrame) -> dict[int, tuple[float, np.ndarray, np.ndarray]]:
    """Count, sum and sum of outer products of the features of each label, added up on the executors."""
    size = features(pa.array([""])).shape[1]

    def add(batches):
        total = {0: np.zeros((size + 1, size + 1)), 1: np.zeros((size + 1, size + 1))}
        for batch in batches:
            rows = np.array(batch.column("row").to_pylist(), dtype=float).reshape(-1, size)
            label = batch.column("label").to_numpy(zero_copy_only=False)
            rows = np.concatenate([np.ones((len(rows), 1)), rows], axis=1)
            for kind, sums in total.items():
                sums += rows[label == kind].T @ rows[label == kind]
        yield pa.RecordBatch.from_pydict(
            {"label": pa.array(list(total), pa.int32()), "sums": pa.array([s.ravel().tolist() for s in total.values()], pa.list_(pa.float64()))}
        )

    sums = labelled.mapInArrow(add, "label int, sums array<double>")
    cells = sums.select("label", F.posexplode("sums").alias("cell", "value")).groupBy("label", "cell").agg(F.sum("value").alias("value"))
    out = {0: np.zeros((size + 1) ** 2), 1: np.zeros((size + 1) ** 2)}
    for label, cell, value in cells.collect():
        out[label][cell] = value
    full = {label: cells.reshape(size + 1, size + 1) for label, cells in out.items()}
    return {label: (m[0, 0], m[0, 1:], m[1:, 1:]) for label, m in full.items()}


def fit_quality(docs: DataFrame, labels: DataFrame, shrink: float = 0.1, ridge: float = 0.01) -> QualityModel:
    """Learn from all documents with a label.

    ``docs``: doc_id, text.  ``labels``: doc_id, label (1 good, 0 bad; others
    are left out).  ``shrink``: weight of the pooled covariance in each class's;
    ``ridge``: weight of the diagonal.  Where a class has no labelled document,
    the model gives every text the share of good ones, counting one more of each class.
    """

    def measure(batch: pa.RecordBatch) -> dict:
        return {"row": pa.array(features(batch.column("text")).tolist(), pa.list_(pa.float64()))}

    rows = add_columns(docs.select("doc_id", "text"), measure, "row array<double>").drop("text")
    wanted = labels.where(F.col("label").isin(0, 1)).select("doc_id", F.col("label").cast("int").alias("label"))
    moments = _moments(rows.join(wanted, "doc_id").select("label", "row"))
    total = sum(n for n, _, _ in moments.values())
    share = (moments[1][0] + 1) / (total + 2)
    if min(n for n, _, _ in moments.values()) < 1:
        return QualityModel(None, None, float(share))
    spread = {k: second / n - np.outer(first / n, first / n) for k, (n, first, second) in moments.items()}
    pooled = sum(moments[k][0] / total * spread[k] for k in spread)
    densities = []
    for label in (0, 1):
        count, first, _ = moments[label]
        covariance = (1 - shrink) * spread[label] + shrink * pooled
        covariance = (1 - ridge) * covariance + ridge * np.diag(np.diag(pooled) + 1e-6)
        factor = np.linalg.cholesky(covariance)
        offset = np.log(count / total) - np.log(np.diag(factor)).sum()
        densities.append(ClassDensity(first / count, np.linalg.inv(factor), float(offset)))
    return QualityModel(*densities, float(share))


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """``docs`` with ``quality_score`` (0 to 1); null and empty texts are scored as texts without words."""
    return add_columns(docs, lambda batch: {"quality_score": pa.array(model.score(batch.column("text")))}, "quality_score double")
