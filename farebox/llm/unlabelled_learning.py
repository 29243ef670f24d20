"""A quality classifier learned from trusted good documents and unlabelled text.

The risk of a classifier is written with the trusted positives, all text as the unlabelled part, and the share of
positives in it: the loss on negatives is the loss of all text taken as negative, less that of its positives.  This
difference cannot be below zero for any true distribution, so it is cut off there and a model gains nothing from
pushing it further: a step that would cross zero is shortened.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.llm.encoding import slices
from farebox.llm.files import stored
from farebox.llm.measures import quality_features


def document_features(documents: DataFrame) -> DataFrame:
    """doc_id and the features of every whole text, stored for the passes of the training."""
    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in slices(batch["text"]):
                rows = quality_features(batch["text"][a:b])
                at = pa.array(np.arange(b - a + 1, dtype=np.int32) * rows.shape[1])
                yield pa.RecordBatch.from_arrays([batch["doc_id"][a:b], pa.ListArray.from_arrays(at, pa.array(rows.ravel()))],
                                                 ["doc_id", "features"])

    return documents.select("doc_id", "text").mapInArrow(compute, "doc_id long, features array<float>")


def _matrix(column: pa.Array) -> np.ndarray:
    flat = column.flatten().to_numpy().astype(np.float64)
    return np.clip(flat.reshape(len(column), -1), -10, 10) if len(column) else np.empty((0, 0))


def _sums(rows: DataFrame, weights: np.ndarray) -> dict[bool, np.ndarray]:
    """For positives and for all text: rows, losses as positive and as negative, their gradients, and the curvature.

    Each task returns one vector per class, so what reaches the driver depends on the number of tasks.
    """
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[bool, np.ndarray] = {}
        for batch in batches:
            x = _matrix(batch["features"])
            if not len(x):
                continue
            x, positive = np.hstack((x, np.ones((len(x), 1)))), batch["positive"].to_numpy(zero_copy_only=False)
            for kind, part in ((True, x[positive]), (False, x)):
                w = weights if len(weights) else np.zeros(x.shape[1])
                z = part @ w
                p = 1 / (1 + np.exp(-z))
                sums = np.concatenate(([len(part), np.logaddexp(0, -z).sum(), np.logaddexp(0, z).sum()],
                                       part.T @ (p - 1), part.T @ p, ((part * (p * (1 - p))[:, None]).T @ part).ravel()))
                total[kind] = total.get(kind, 0) + sums
        if total:
            yield pa.RecordBatch.from_pydict({"positive": list(total), "sums": [v.tolist() for v in total.values()]})

    found: dict[bool, np.ndarray] = {}
    for row in rows.mapInArrow(add, "positive boolean, sums array<double>").collect():
        found[row.positive] = found.get(row.positive, 0) + np.array(row.sums)
    return found


def fit(rows: DataFrame, prior: float, steps: int = 12, ridge: float = 1e-3) -> np.ndarray:
    """Weights that minimise the non-negative risk over all ``rows`` (features, positive), by Newton steps.

    ``prior`` is the share of positives in all text.  The last weight is the intercept.  Without any positive
    row the weights are those of the prior alone.  At the weights returned the loss on negatives is not below zero.
    """
    weights = kept = step = np.empty(0)
    for _ in range(steps):
        sums = _sums(rows, weights)
        if not sums or not sums[True][0]:
            return np.array([np.log((prior + 1e-6) / (1 - prior + 1e-6))])
        d = _width(len(sums[True]))
        if not len(weights):
            weights = kept = np.zeros(d)
        (_, _, bad_loss), good, bad, _ = _parts(sums[True], d)
        (_, _, all_loss), _, everything, curve = _parts(sums[False], d)
        if all_loss < prior * bad_loss:
            step = step / 2  # beyond zero only chance differences are left to fit
        else:
            kept, gradient = weights, prior * (good - bad) + everything
            step = np.linalg.solve(curve + ridge * np.eye(d), gradient + ridge * weights)
        if np.abs(step).max() < 1e-3:
            break
        weights = kept - step
    return kept


def _width(length: int) -> int:
    """d such that 3 + 2 d + d * d is the length of a vector of sums."""
    return int(round(np.sqrt(length - 2))) - 1


def _parts(sums: np.ndarray, d: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    mean = sums / max(sums[0], 1)
    return mean[:3], mean[3:3 + d], mean[3 + d:3 + 2 * d], mean[3 + 2 * d:].reshape(d, d)


def score(rows: DataFrame, weights: np.ndarray) -> DataFrame:
    """Adds ``score``, the probability that a document is good, to rows with features."""
    terms = F.zip_with("features", F.array(*map(F.lit, weights[:-1].tolist())),
                       lambda x, w: F.greatest(F.lit(-10.0), F.least(F.lit(10.0), x.cast("double"))) * w)
    total = F.aggregate(terms, F.lit(float(weights[-1])), lambda a, b: a + b) if len(weights) > 1 else F.lit(float(weights[0]))
    return rows.withColumn("score", 1 / (1 + F.exp(-total)))


def train(documents: DataFrame, labels: DataFrame) -> tuple[DataFrame, np.ndarray]:
    """The features of all documents, stored, and the weights learned from them.

    ``labels`` (doc_id, quality) holds the rows to learn from: those of quality 1 are the trusted positives, and
    their share among the labelled ones of ``documents`` estimates the share of positives in all.  Pass the whole
    corpus: what a filter left of it may hold too few bad texts to learn from.  A null doc_id matches no label, and a
    document labelled both ways counts as good.
    """
    rated = labels.where("doc_id is not null and quality is not null").groupBy("doc_id").agg(F.max("quality").alias("quality"))
    features = stored(document_features(documents), "features")
    rows = stored(features.join(rated, "doc_id", "left").withColumn("positive", F.coalesce(F.col("quality") == 1, F.lit(False))),
                  "features")
    prior = rows.agg(F.avg((F.col("quality") == 1).cast("double"))).collect()[0][0]
    return rows, fit(rows, min(max(prior if prior is not None else 0.5, 0.001), 0.999))


def classify(documents: DataFrame, labels: DataFrame, threshold: float = 0.7) -> DataFrame:
    """doc_id, score and predicted (1 from the threshold on) for every document; a null text is scored as an empty one."""
    rows, weights = train(documents, labels)
    return score(rows, weights).select("doc_id", "score", (F.col("score") >= threshold).cast("int").alias("predicted"))


def keep_good(documents: DataFrame, weights: np.ndarray, threshold: float = 0.7) -> DataFrame:
    """The rows, with all their columns, whose text scores at least the threshold."""
    def select(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in slices(batch["text"]):
                x = np.clip(quality_features(batch["text"][a:b]), -10, 10)
                z = x @ weights[:-1] + weights[-1] if len(weights) > 1 else np.full(b - a, weights[0])
                yield batch.slice(a, b - a).filter(pa.array(1 / (1 + np.exp(-z)) >= threshold))

    return documents.mapInArrow(select, documents.schema)
