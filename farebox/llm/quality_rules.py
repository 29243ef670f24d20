"""Quality rules: fixed limits on counts, and a calibrated n-gram model trained on labelled documents."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.llm.encoding import slices
from farebox.llm.measures import base_counts
from farebox.llm.terms import Words, mix, words_of

BUCKETS = 1 << 17
MIN_WORDS, MAX_REPEATED_PERCENT = 10, 20
MIN_PROBABILITY = 0.05  # a document goes only if the model is 95 % sure that it is bad


class HashedGrams:
    """Hashed words, word pairs and three-character runs inside words, as means over a text's words.

    A word's own features are looked up once per distinct word.
    """

    def __init__(self, words: Words):
        self.words, self.n = words, np.maximum(words.per_doc(), 1)
        hashes = words.hashes()
        self.word = (hashes % np.uint64(BUCKETS)).astype(np.int64)
        spelled = " ".join(["", *words.dictionary.to_pylist(), ""]) if len(words.dictionary) else ""
        points = np.frombuffer(spelled.encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
        space = points == 32
        owner = np.cumsum(space) - 1
        with np.errstate(over="ignore"):
            runs = mix((points[:-2] * np.uint64(0x110000) + points[1:-1]) * np.uint64(0x110000) + points[2:])
        inside = ~space[1:-1]
        self.gram_word = owner[1:-1][inside]
        self.gram = (runs[inside] % np.uint64(BUCKETS)).astype(np.int64)
        follows = np.flatnonzero(words.doc[1:] == words.doc[:-1])
        self.pair_doc = words.doc[follows]
        with np.errstate(over="ignore"):
            pairs = mix(hashes[words.codes[follows]] * np.uint64(3) + hashes[words.codes[follows + 1]])
        self.pair = (pairs % np.uint64(BUCKETS)).astype(np.int64)

    def dot(self, weights: np.ndarray) -> np.ndarray:
        """Each text's features times the weights."""
        size = len(self.word)
        each = weights[self.word] + np.bincount(self.gram_word, weights[self.gram], size)[:size]
        return (self.words.per_doc(each[self.words.codes])
                + np.bincount(self.pair_doc, weights[self.pair], self.words.n_docs)) / self.n

    def back(self, by_doc: np.ndarray) -> np.ndarray:
        """Sum of each text's features times its value: the gradient of ``dot``."""
        share = by_doc / self.n
        each = np.bincount(self.words.codes, share[self.words.doc], len(self.word))
        return (np.bincount(self.word, each, BUCKETS) + np.bincount(self.gram, each[self.gram_word], BUCKETS)
                + np.bincount(self.pair, share[self.pair_doc], BUCKETS))


@dataclass
class QualityModel:
    """P(good) = sigmoid(slope * (features . weights) + intercept)."""

    weights: np.ndarray
    slope: float
    intercept: float

    def probability(self, words: Words) -> np.ndarray:
        return _sigmoid(self.slope * HashedGrams(words).dot(self.weights) + self.intercept)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def train(texts: pa.Array, good: np.ndarray, share_good: float, steps: int = 80, rate: float = 0.1) -> QualityModel:
    """Fit on three quarters of the texts with classes in balance; calibrate on the rest for the true share.

    Texts must come in random order.  With one class only, every text gets that class's share.
    """
    cut = len(good) * 3 // 4
    if len(set(good[:cut].tolist())) < 2 or len(set(good[cut:].tolist())) < 2:
        odds = np.log((share_good + 1e-3) / (1 - share_good + 1e-3))
        return QualityModel(np.zeros(BUCKETS), 0.0, float(odds))
    grams, y = HashedGrams(words_of(texts[:cut])), good[:cut].astype(float)
    balance = np.where(y > 0, 0.5 / y.sum(), 0.5 / (1 - y).sum())
    weights, first, second = np.zeros((3, BUCKETS + 1))
    for step in range(1, steps + 1):
        error = balance * (_sigmoid(grams.dot(weights[:-1]) + weights[-1]) - y)
        gradient = np.append(grams.back(error), error.sum()) + 1e-6 * weights
        first, second = 0.9 * first + 0.1 * gradient, 0.99 * second + 0.01 * gradient ** 2
        weights -= rate * first / (1 - 0.9 ** step) / (np.sqrt(second / (1 - 0.99 ** step)) + 1e-8)
    y, x = good[cut:].astype(float), HashedGrams(words_of(texts[cut:])).dot(weights[:-1]) + weights[-1]
    balance = np.where(y > 0, share_good / y.sum(), (1 - share_good) / (1 - y).sum())
    design, line = np.stack((x, np.ones(len(x))), 1), np.array([1.0, 0.0])
    prior = np.diag([1e-3, 1e-4])  # keeps the slope finite where the classes are apart
    for _ in range(50):
        p = _sigmoid(design @ line)
        slope = design.T @ (balance * (p - y)) + prior @ (line - [1.0, 0.0])
        line -= np.linalg.solve((design * (balance * p * (1 - p))[:, None]).T @ design + prior, slope)
    return QualityModel(weights[:-1], float(line[0]), float(line[1] + line[0] * weights[-1]))


def labelled_sample(documents: DataFrame, labels: DataFrame, per_class: int) -> tuple[pa.Array, np.ndarray, float]:
    """Up to ``per_class`` texts of each label in a fixed random order, their labels, and the share of good ones."""
    labels = labels.where("doc_id is not null and quality in (0, 1)").select("doc_id", "quality")
    counts = dict(labels.groupBy("quality").count().collect())
    chosen = [labels.where(F.col("quality") == q).orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_class) for q in (0, 1)]
    rows = documents.select("doc_id", "text").join(F.broadcast(chosen[0].union(chosen[1])), "doc_id")
    # Another hash than the one that chose the rows: by that one, the rarer class would come last.
    table = rows.select(F.xxhash64(F.lit("order"), "doc_id").alias("at"), "doc_id", "text", "quality").toArrow().sort_by([("at", "ascending"), ("doc_id", "ascending")])
    good = table["quality"].to_numpy() == 1
    text = table["text"].combine_chunks() if table.num_rows else pa.array([], pa.string())
    return text, good, counts.get(1, 0) / max(1, sum(counts.values()))


def fit(documents: DataFrame, labels: DataFrame, per_class: int = 1500) -> QualityModel:
    """Train on at most ``per_class`` labelled documents of each class; all other work covers every row."""
    return train(*labelled_sample(documents, labels, per_class))


def apply_rules(documents: DataFrame, model: QualityModel) -> DataFrame:
    """Every row with its counts, ``base_failed``, ``quality_probability`` and ``kept``.

    A null text has no words and fails.  A column of the input that has one of these names is replaced.
    """
    added = {"n_words": "long", "word_chars": "long", "n_symbols": "long", "n_dup_lines": "long", "n_repeat_words": "long",
             "base_failed": "boolean", "quality_probability": "double", "kept": "boolean"}
    fields = [f for f in documents.schema.fields if f.name.lower() not in added]
    names = [f.name for f in fields]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in slices(batch["text"]):
                part = batch.slice(a, b - a)
                texts = pc.cast(part["text"], pa.large_string()).fill_null("")
                words = words_of(texts)
                counts = base_counts(texts, words)
                failed = (counts["n_words"] < MIN_WORDS) | (100 * counts["n_repeat_words"] > MAX_REPEATED_PERCENT * counts["n_words"])
                probability = model.probability(words)
                columns = [*counts.values(), failed, probability, ~failed & (probability >= MIN_PROBABILITY)]
                yield pa.RecordBatch.from_arrays([*(part[n] for n in names), *map(pa.array, columns)], [*names, *added])

    schema = ", ".join([f"`{f.name}` {f.dataType.simpleString()}" for f in fields] + [f"{n} {t}" for n, t in added.items()])
    return documents.select(*(F.col(f"`{n}`") for n in names)).mapInArrow(score, schema)
