"""Near-duplicate documents by SimHash fingerprints that differ in few bits.

Two 64-bit fingerprints at most three bits apart agree in at least five of their eight bytes.  An inverted index
over byte positions finds such pairs.  Lists of one byte would each hold 1/256 of all fingerprints, so the index
intersects them four at a time: among the 14 sets of four positions whose numbers XOR to zero, any five agreeing
positions contain one.  The agreeing bytes of each candidate are counted, pairs with five or more are kept, and
their bits are compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farebox.llm.components import connected_components
from farebox.llm.files import stored

POSITION_SETS = [s for s in combinations(range(8), 4) if not s[0] ^ s[1] ^ s[2] ^ s[3]]
_SHORT = 32  # index lists up to this length are compared pair by pair
_LOW_BIT_OF_BYTES = np.uint64(0x0101010101010101)


def simhash(text: str | None, words: int = 3) -> int:
    """SimHash of a text: bit i is set if it is set in over half of its word shingles' XXH64 (seed 42).

    A-Z are lower-cased and words are split at ASCII white space.  A text of fewer words is one shingle; without
    words the fingerprint is 0.
    """
    split = (text or "").encode().lower().split()
    if not split:
        return 0
    shingles = zip(*(split[i:] for i in range(words))) if len(split) >= words else [split]
    hashes = np.fromiter((xxhash.xxh64_intdigest(b" ".join(s), 42) for s in shingles), "<u8")
    ones = sum(np.unpackbits(hashes[i:i + 65536].view(np.uint8), bitorder="little").reshape(-1, 64).sum(0, np.int64)
               for i in range(0, len(hashes), 65536))
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(documents: DataFrame, words: int = 3) -> DataFrame:
    """(doc_id, fingerprint) per row; the fingerprint's 64 bits are a signed long."""
    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = np.fromiter((simhash(t.as_py(), words) for t in batch["text"]), np.uint64, batch.num_rows)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(values.view(np.int64))], ["doc_id", "fingerprint"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(compute, "doc_id long, fingerprint long")


def _list_keys(value: Column) -> Column:
    """The index lists of a fingerprint: the set of positions and the four bytes there."""
    def key(number: int, positions: tuple[int, ...]) -> Column:
        parts = [F.shiftleft(F.shiftright(value, 8 * p).bitwiseAND(255), 8 * i) for i, p in enumerate(positions)]
        return parts[0].bitwiseOR(parts[1]).bitwiseOR(parts[2]).bitwiseOR(parts[3]).bitwiseOR(F.lit(number << 32))

    return F.array(*(key(i, p) for i, p in enumerate(POSITION_SETS)))


def _agreeing_bytes(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    x = a ^ b
    for step in (4, 2, 1):
        x = x | x >> np.uint64(step)
    return 8 - np.bitwise_count(x & _LOW_BIT_OF_BYTES)


def _short_lists(keys: np.ndarray, values: np.ndarray, bits: int) -> Iterator[np.ndarray]:
    """Links in sorted lists, comparing each row with the one ``lag`` further on."""
    for lag in range(1, len(keys)):
        at = np.flatnonzero(keys[lag:] == keys[:-lag])
        if not at.size:
            return
        at = at[_agreeing_bytes(values[at], values[at + lag]) >= 8 - bits]
        at = at[np.bitwise_count(values[at] ^ values[at + lag]) <= bits]
        yield np.stack((values[at], values[at + lag]))


def _long_list(values: np.ndarray, free: list[int], bits: int) -> Iterator[np.ndarray]:
    """Links that connect one list's values as all its pairs would, at most one new value each.

    ``free`` are the bits in which the values may differ.  A long list is split by a quarter of them at a time: a
    pair with at most three differing bits agrees in one quarter.
    """
    if len(values) > 4096 and len(free) > 12:
        for part in (free[i::4] for i in range(4)):
            mask = np.uint64(sum(1 << b for b in part))
            order = np.argsort(values & mask, kind="stable")
            cuts = np.flatnonzero(np.diff((values & mask)[order])) + 1
            for piece in np.split(values[order], cuts):
                if len(piece) > 1:
                    yield from _long_list(piece, [b for b in free if b not in part], bits)
        return
    while len(values) > 1:
        reached, values = values[:1], values[1:]
        while len(reached) and len(values):
            some, reached = reached[:256], reached[256:]
            near = np.bitwise_count(some[:, None] ^ values) <= bits
            hit = near.any(0)
            yield np.stack((some[near.argmax(0)[hit]], values[hit]))
            reached, values = np.concatenate((reached, values[hit])), values[~hit]


def _links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links among rows (key, fingerprint) that arrive sorted; a list may go on in the next batch."""
    keys, values = np.empty(0, np.int64), np.empty(0, np.uint64)

    def flush(keys: np.ndarray, values: np.ndarray) -> Iterator[pa.RecordBatch]:
        starts = np.flatnonzero(np.diff(keys, prepend=keys[:1] - 1))
        lengths = np.diff(starts, append=len(keys))
        long = lengths > _SHORT
        short = np.repeat(~long, lengths)
        found = list(_short_lists(keys[short], values[short], 3))
        for start, length in zip(starts[long].tolist(), lengths[long].tolist()):
            inside = {8 * p + b for p in POSITION_SETS[int(keys[start]) >> 32] for b in range(8)}
            found += _long_list(values[start:start + length], [b for b in range(64) if b not in inside], 3)
        if found:
            a, b = np.concatenate(found, axis=1).view(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])

    for batch in batches:
        keys = np.concatenate((keys, batch["key"].to_numpy()))
        values = np.concatenate((values, batch["fingerprint"].to_numpy().view(np.uint64)))
        if len(keys):
            last = int(np.searchsorted(keys, keys[-1]))
            yield from flush(keys[:last], values[:last])
            keys, values = keys[last:], values[last:]
    if len(keys):
        yield from flush(keys, values)


def link_fingerprints(values: DataFrame) -> DataFrame:
    """Links (a, b) between distinct fingerprints at most three bits apart, enough to connect all that are."""
    distinct = values.select("fingerprint").distinct()
    lists = distinct.select(F.explode(_list_keys(F.col("fingerprint"))).alias("key"), "fingerprint")
    parts = int(values.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return lists.repartition(parts, "key").sortWithinPartitions("key").mapInArrow(_links, "a long, b long")


def near_duplicates(documents: DataFrame, words: int = 3, bits: int = 3) -> DataFrame:
    """doc_id, fingerprint and component_id, the smallest doc_id that links of at most ``bits`` bits reach.

    Null texts count as empty.  A row with a null doc_id keeps its fingerprint and its group, which it never names.
    Equal texts share a group.  Only distances of three bits are indexed.
    """
    if bits != 3:
        raise ValueError("the index finds fingerprints that differ in at most 3 bits")
    docs = stored(fingerprints(documents, words), "fingerprints")
    group = connected_components(link_fingerprints(docs))
    least = docs.groupBy("fingerprint").agg(F.min("doc_id").alias("least"))
    named = least.join(group, least["fingerprint"] == group["node"], "left").select(
        "fingerprint", "least", F.coalesce("component", "fingerprint").alias("root"))
    roots = named.groupBy("root").agg(F.min("least").alias("component_id"))
    return docs.join(named.join(roots, "root").select("fingerprint", "component_id"), "fingerprint").select(
        "doc_id", "fingerprint", "component_id")
