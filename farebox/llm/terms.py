"""Words of many texts as arrays of codes."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

_GOLDEN = np.uint64(0x9E3779B97F4A7C15)


@dataclass
class Words:
    """``codes`` of all texts' words in order, each word's text number ``doc``, and the words they stand for."""

    codes: np.ndarray
    doc: np.ndarray
    dictionary: pa.Array
    n_docs: int

    def hashes(self) -> np.ndarray:
        """A 64-bit hash per dictionary entry that depends on the word alone."""
        return np.fromiter((xxhash.xxh3_64_intdigest(w) for w in self.dictionary.to_pylist()), np.uint64, len(self.dictionary))

    def per_doc(self, weights: np.ndarray | None = None) -> np.ndarray:
        """Number of words, or sum of their weights, in each text."""
        return np.bincount(self.doc, weights, self.n_docs)


def words_of(texts: pa.Array, lower: bool = False) -> Words:
    """Split texts at ASCII white space; ``lower`` turns A-Z into a-z first.  A null text has no words."""
    texts = pc.cast(texts, pa.large_string()).fill_null("")
    lists = pc.ascii_split_whitespace(texts)
    coded = (pc.ascii_lower(lists.values) if lower else lists.values).dictionary_encode()
    codes = coded.indices.to_numpy().astype(np.int64)
    doc = np.repeat(np.arange(len(texts)), np.diff(lists.offsets.to_numpy()))
    # White space at the ends of a text leaves empty words.
    empty = pc.index(coded.dictionary, "").as_py()
    kept = codes != empty
    return Words(codes[kept], doc[kept], coded.dictionary, len(texts))


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers so that every input bit reaches every output bit (SplitMix64)."""
    with np.errstate(over="ignore"):
        x = (x + _GOLDEN).astype(np.uint64)
        x = (x ^ x >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
        x = (x ^ x >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return x ^ x >> np.uint64(31)
