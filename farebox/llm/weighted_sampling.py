"""Document fingerprints by consistent weighted sampling of words.

For every sample each word draws two gamma variables and an offset that depend on the word and the sample only.
They give a value whose minimum falls on a word, at a level of its weight, so that two documents agree with a
probability equal to their generalised Jaccard similarity: sum of the smaller word counts over sum of the larger.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farebox.llm.encoding import slices
from farebox.llm.terms import mix, words_of

_HALF = np.uint64(32)


def _uniform(bits: np.ndarray) -> np.ndarray:
    """Numbers in (0, 1) from the low 32 bits."""
    return ((bits & np.uint64(0xFFFFFFFF)).astype(np.float32) + np.float32(0.5)) * np.float32(2 ** -32) + np.float32(1e-12)


def signatures(texts: pa.Array, samples: int) -> np.ndarray:
    """One row of ``samples`` 16-bit codes per text.  Texts without words share one signature of their own."""
    words = words_of(texts)
    size = len(words.dictionary) + 1
    pairs, counts = np.unique(words.doc * size + words.codes, return_counts=True)
    # A text without words gets one word that no text can have.
    bare = np.flatnonzero(words.per_doc() == 0)
    pairs, counts = np.concatenate((pairs, bare * size + size - 1)), np.concatenate((counts, np.ones(len(bare), np.int64)))
    order = np.argsort(pairs, kind="stable")
    doc, code = np.divmod(pairs[order], size)
    starts = np.searchsorted(doc, np.arange(len(texts)))
    # Draws are made once for each distinct word and count.
    most = int(counts.max(initial=1)) + 1
    known, row = np.unique(code * most + counts[order], return_inverse=True)
    word, weight = np.append(words.hashes(), np.uint64(0))[known // most], np.log((known % most).astype(np.float32))
    out = np.empty((len(texts), samples), np.uint16)
    for j in range(samples):
        first = mix(word ^ mix(np.array([j], np.uint64)))
        second = mix(first)
        third = mix(second)
        r = -np.log(_uniform(first) * _uniform(first >> _HALF))
        c = -np.log(_uniform(second) * _uniform(second >> _HALF))
        beta = _uniform(third)
        level = np.floor(weight / r + beta)
        value = (np.log(c) - r * (level - beta) - r).astype(np.float32)
        # Floats in an order-preserving integer form, then the sampled word and level: ties have one outcome.
        bits = value.view(np.uint32)
        ordered = np.where(bits >> 31, ~bits, bits | np.uint32(1 << 31)).astype(np.uint64)
        sampled = mix(word ^ mix(level.astype(np.int64).view(np.uint64))) >> _HALF
        out[:, j] = np.minimum.reduceat((ordered << _HALF | sampled)[row], starts).astype(np.uint16)
    return out


def add_fingerprints(df: DataFrame, columns: dict[str, str], samples: int = 64) -> DataFrame:
    """Add a fingerprint column for each text column: ``{text column: new column}``; the text columns go.

    A fingerprint is text of four hexadecimal digits per sample.  Null texts count as empty.  A column that has the name
    of a new one is replaced.
    """
    kept = [f for f in df.schema.fields if f.name not in columns and f.name not in columns.values()]

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in slices(batch[next(iter(columns))], 4 << 20):
                part = batch.slice(a, b - a)
                texts = pa.concat_arrays([part[c] for c in columns])
                codes = signatures(texts, samples).astype(">u2").tobytes().hex()
                prints = [codes[i:i + 4 * samples] for i in range(0, len(codes), 4 * samples)]
                n = part.num_rows
                yield pa.RecordBatch.from_arrays(
                    [part[f.name] for f in kept] + [pa.array(prints[i * n:(i + 1) * n]) for i in range(len(columns))],
                    [f.name for f in kept] + list(columns.values()))

    schema = ", ".join([f"`{f.name}` {f.dataType.simpleString()}" for f in kept] + [f"`{c}` string" for c in columns.values()])
    return df.mapInArrow(compute, schema)


def likeness(a: str, b: str, samples: int = 64) -> Column:
    """Share of equal samples in two fingerprint columns, an estimate of the generalised Jaccard similarity."""
    same = F.filter(F.sequence(F.lit(0), F.lit(samples - 1)),
                    lambda i: F.col(a).substr(4 * i + 1, F.lit(4)) == F.col(b).substr(4 * i + 1, F.lit(4)))
    return F.when(F.col(a) == F.col(b), 1.0).otherwise(F.size(same) / samples)
