"""Near-duplicate vectors by the order in which they see a few reference points.

A vector is described by its nearest pivots.  Vectors with a high cosine share most of them, so candidates are those
that meet in an inverted pivot list and share enough pivots; their cosine is then computed.  Two sets of six pivots that
share two also share one among the first five of each, so five lists per vector suffice, and a pair is looked at in the
list of its first shared pivot only.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.llm.components import connected_components
from farebox.llm.files import stored
from farebox.llm.runs import join_by_size, runs

BLOCK = 4096  # rows of a list that are compared at once


def _units(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Vectors of length one as rows; a shorter vector goes on with zeros."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    lengths = np.asarray(column.value_lengths().to_numpy(zero_copy_only=False), np.int64)
    out = np.zeros((len(column), int(lengths.max(initial=0))))
    out[np.arange(out.shape[1]) < lengths[:, None]] = column.flatten().to_numpy(zero_copy_only=False)
    out /= np.abs(out).max(axis=1, keepdims=True)  # so that squares neither overflow nor vanish
    return out / np.linalg.norm(out, axis=1, keepdims=True)


def _same_width(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    width = min(a.shape[1], b.shape[1])
    return a[:, :width], b[:, :width]


def choose_pivots(vectors: DataFrame, threshold: float, pivots: int) -> np.ndarray:
    """Up to ``pivots`` distinct vectors of which no two link, from a sample of four times as many.

    The sample takes the vector with the smallest hash of each bucket of hashes, so copies don't crowd it.
    """
    code = F.xxhash64("vector")
    sample = vectors.groupBy(F.pmod(code, F.lit(4 * pivots)).alias("bucket")).agg(F.min(F.struct(code.alias("code"), "vector")).alias("least"))
    rows = [r.vector for r in sample.select("least.code", "least.vector").orderBy("code").collect()]
    if not rows:
        return np.zeros((0, 1))
    units = _units(pa.array(rows, pa.list_(pa.float64())))
    kept: list[int] = []
    for i in range(len(units)):
        if len(kept) < pivots and (not kept or (units[kept] @ units[i]).max() < threshold):
            kept.append(i)
    return units[kept]


def _describe(vectors: DataFrame, pivots: np.ndarray, nearest: int) -> DataFrame:
    """Adds ``near``, the numbers of the nearest pivots in ascending order."""
    kind = vectors.schema["vector"].dataType.simpleString()

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                mine, theirs = _same_width(_units(batch["vector"]), pivots)
                order = np.argsort(-(mine @ theirs.T), axis=1, kind="stable")[:, :nearest]
                near = np.sort(order, axis=1).astype(np.int32)
                at = pa.array(np.arange(len(near) + 1, dtype=np.int32) * near.shape[1])
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.ListArray.from_arrays(at, pa.array(near.ravel()))],
                                                 [*batch.schema.names, "near"])

    return vectors.mapInArrow(describe, f"node long, copies long, vector {kind}, near array<int>")


def _hits(a: pa.Table, b: pa.Table, pivot: int, n_pivots: int, shared: int, threshold: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs (row of a, row of b) that share enough pivots, this one first, and whose cosine reaches the threshold."""
    def membership(rows: pa.Table) -> np.ndarray:
        near = rows["near"].combine_chunks()
        out = np.zeros((len(rows), n_pivots), np.float32)
        out[np.repeat(np.arange(len(rows)), near.value_lengths()), near.flatten()] = 1
        return out

    # A shared pivot before this one makes the count larger than any number of pivots.
    weight = np.where(np.arange(n_pivots) < pivot, n_pivots + 1, 1).astype(np.float32)
    sets, others = membership(a), (membership(b) * weight).T
    left, right = _same_width(_units(a["vector"]), _units(b["vector"]))
    for at in range(0, len(a), 512):
        count = sets[at:at + 512] @ others
        i, j = np.nonzero((count >= shared) & (count <= n_pivots) & (left[at:at + 512] @ right.T >= threshold))
        yield i + at, j


def _smallest_reached(n: int, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """For each of n rows the smallest row that links (i, j) reach."""
    label = np.arange(n)
    while True:
        low = label.copy()
        np.minimum.at(low, i, label[j])
        np.minimum.at(low, j, label[i])
        low = low[low]
        if (low == label).all():
            return label
        label = low


def _compare(lists: DataFrame, n_pivots: int, shared: int, threshold: float) -> DataFrame:
    """(node, links, least) per part of a list: what a node links to there, copies included, and a node it reaches."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in runs(batches, ["pivot", "a", "b"]):
            pivot, a, b = (rows[c][0].as_py() for c in ("pivot", "a", "b"))
            inside = rows["block"].to_numpy()
            rows = rows.take(pa.array(np.argsort(inside, kind="stable")))
            cut = len(rows) if a == b else int((inside == a).sum())
            first, second = rows.slice(0, cut), rows if a == b else rows.slice(cut)
            if not len(first) or not len(second):
                continue
            found = list(_hits(first, second, pivot, n_pivots, shared, threshold))
            i, j = np.concatenate([f[0] for f in found]), np.concatenate([f[1] for f in found]) + (0 if a == b else cut)
            if a == b:
                i, j = i[i < j], j[i < j]
            copies, node = rows["copies"].to_numpy(), rows["node"].to_numpy()
            links = np.bincount(i, copies[j], len(rows)) + np.bincount(j, copies[i], len(rows))
            some = np.flatnonzero(links)
            least = node[_smallest_reached(len(rows), i, j)[some]]
            yield pa.RecordBatch.from_arrays([pa.array(node[some]), pa.array(links[some].astype(np.int64)), pa.array(least)],
                                             ["node", "links", "least"])

    return lists.repartition("pivot", "a", "b").sortWithinPartitions("pivot", "a", "b").mapInArrow(
        compare, "node long, links long, least long")


def near_duplicate_vectors(embeddings: DataFrame, threshold: float = 0.9, pivots: int = 256, nearest: int = 6, shared: int = 2) -> DataFrame:
    """vec_id, n_links, component_id and kept for every row of (vec_id, embedding).

    Two vectors link if their cosine, in double precision, is at least ``threshold`` and they share ``shared`` of their
    ``nearest`` pivots; linked ones rarely share fewer.  ``n_links`` counts the other rows a row links to, copies
    included; ``component_id`` is the smallest vec_id that links reach, itself included, and ``kept`` marks its row.

    Vectors that are null, empty or zero, or have a null or non-finite component, link with nothing.  A shorter vector
    counts as going on with zeros.  A null vec_id never names a component other than its own.

    Equal vectors are compared once.  A list is cut into blocks, and each pair of blocks is compared apart, so a long
    list is spread over many tasks.  Lists grow with the rows: raise ``pivots`` for more of them.
    """
    usable = F.col("embedding").isNotNull() & F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) \
        & F.exists("embedding", lambda x: x != 0)
    rows = stored(embeddings.select(F.col("vec_id").cast("long"), F.when(F.coalesce(usable, F.lit(False)), F.col("embedding")).alias("vector"))
                  .withColumn("code", F.when(F.col("vector").isNotNull(), F.unhex(F.md5(F.to_json("vector"))))), "vectors")
    valid = rows.where("code is not null")
    points = choose_pivots(valid, threshold, pivots)
    classes = stored(valid.groupBy("code").agg(F.count(F.lit(1)).alias("copies"), F.min("vec_id").alias("least_id"), F.first("vector").alias("vector"))
                     .withColumn("node", F.monotonically_increasing_id()), "vectors")
    described = stored(_describe(classes.select("node", "copies", "vector"), points, nearest), "vectors")

    entries = described.select("*", F.explode(F.slice("near", 1, max(1, nearest - shared + 1))).alias("pivot"))
    # At most one row per pivot comes to the driver.
    blocks = {r.pivot: -(-r["count"] // BLOCK) for r in entries.groupBy("pivot").count().collect()}
    n_blocks = F.get(F.array(*[F.lit(blocks.get(p, 1)) for p in range(max(len(points), 1))]), F.col("pivot"))
    dealt = entries.withColumn("n", n_blocks).withColumn("block", F.pmod(F.xxhash64("node"), F.col("n")).cast("int")).select(
        "*", F.explode(F.sequence(F.lit(0), (F.col("n") - 1).cast("int"))).alias("other")).select(
        "node", "copies", "vector", "near", "pivot", "block", F.least("block", "other").alias("a"), F.greatest("block", "other").alias("b"))
    found = stored(_compare(dealt, max(len(points), 1), min(shared, len(points)), threshold), "vectors")

    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    group = connected_components(found.select(F.col("node").alias("a"), F.col("least").alias("b")))
    named = stored(classes.drop("vector").join(links, "node", "left").join(group, "node", "left").select(
        "code", "copies", "least_id", F.coalesce("component", "node").alias("component"),
        (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links")), "vectors")
    least = named.groupBy("component").agg(F.min("least_id").alias("component_id"))
    result = stored(named.join(least, "component").select("code", "copies", "n_links", "component_id"), "vectors")
    linked = join_by_size(valid.select("vec_id", "code"), result, "code", "copies", rows.count()).select("vec_id", "n_links", "component_id")
    alone = rows.where("code is null").select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    return linked.unionByName(alone).withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(False)))
