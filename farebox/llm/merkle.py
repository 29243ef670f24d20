"""A Merkle manifest of a dataset: one root over all rows, and a witness that ties every row to it.

Rows form one tree for each value of a column, and the roots of these trees form another.  Nodes are appended in
order.  Sixteen siblings make a parent; when they are complete, the witness of every leaf below them grows by the
siblings of the node it hangs on.  Aligned blocks of 4,096 nodes are built in parallel.  Each leaves a partial witness
for its rows and one root, and these roots are appended to the next layer in the same way.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farebox.llm.files import stored
from farebox.llm.runs import runs

FANOUT = 16
LEVELS = 3  # of a block
BLOCK = FANOUT ** LEVELS
ADDED = ["leaf", "witness", "subroot", "root"]
_WITNESS = "array<struct<before: string, after: string>>"
_SIDES = pa.list_(pa.struct([("before", pa.string()), ("after", pa.string())]))


def row_digest(*columns: Column | str) -> Column:
    """SHA-256 of a row: each column's text as UTF-8 length, colon and text, or ``-`` for null, joined."""
    texts = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    parts = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*parts), 256)


def fold(leaf: Column | str, witness: Column | str) -> Column:
    """The root that a leaf and a witness give: the manifest's root if neither was changed."""
    return F.aggregate(witness, F.col(leaf) if isinstance(leaf, str) else leaf,
                       lambda node, sides: F.sha2(F.concat(sides["before"], node, sides["after"]), 256))


def witness_digest(witness: Column | str) -> Column:
    """SHA-256 of all siblings in a witness, from the leaf up and from left to right."""
    return F.sha2(F.array_join(F.transform(witness, lambda s: F.concat(s["before"], s["after"])), ""), 256)


class OpenTree:
    """A tree under construction: nodes are appended in order, complete runs of siblings become parents."""

    def __init__(self) -> None:
        self.runs: list[list[tuple[str, list[list]]]] = [[]]

    def append(self, node: str, witness: list | None = None) -> None:
        """Add a leaf; ``witness`` is extended in place by (siblings before, siblings after) of each level above."""
        self.runs[0].append((node, [] if witness is None else [witness]))
        level = 0
        while len(self.runs[level]) == FANOUT:
            self._close(level)
            level += 1

    def _close(self, level: int) -> None:
        run, self.runs[level] = self.runs[level], []
        text, below = "".join(node for node, _ in run), []
        for i, (node, witnesses) in enumerate(run):
            sides = text[:i * len(node)], text[(i + 1) * len(node):]
            for witness in witnesses:
                witness.append(sides)
            below += witnesses
        if level + 1 == len(self.runs):
            self.runs.append([])
        self.runs[level + 1].append((hashlib.sha256(text.encode()).hexdigest(), below))

    def finish(self, levels: int = 0) -> str:
        """Close what is open until one node is left, at the given level or above; returns that node."""
        level = 0
        while level < levels or sum(map(len, self.runs)) > 1:
            if self.runs[level]:
                self._close(level)
            level += 1
        return next(run[0][0] for run in self.runs if run)


def _numbered(rows: DataFrame) -> DataFrame:
    """Adds each row's position, from 0, among those of its ``tree`` by ascending ``key``; nulls come first."""
    order = [F.col("tree").asc_nulls_first(), F.col("key").asc_nulls_first(), F.col("node")]

    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, last, at = TaskContext.get().partitionId(), None, 0
        for batch in batches:
            ranks = []
            for tree in batch["tree"].to_pylist():
                at = at + 1 if tree == last and (ranks or at) else 1
                last = tree
                ranks.append(at - 1)
            columns = [batch[c] for c in ("tree", "node", "row")]
            yield pa.RecordBatch.from_arrays([*columns, pa.array([part] * len(ranks), pa.int32()), pa.array(ranks, pa.int64())],
                                             ["tree", "node", "row", "part", "rank"])

    kind = rows.schema["row"].dataType.simpleString()
    ranked = stored(rows.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(
        rank, f"tree string, node string, row {kind}, part int, rank long"), "manifest")
    earlier = Window.partitionBy("tree").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    counts = ranked.groupBy("tree", "part").agg(F.count(F.lit(1)).alias("n")).select(
        F.col("tree").alias("t"), F.col("part").alias("p"), F.sum("n").over(earlier).alias("before"))
    # Only the first tree of a part can have begun in an earlier one, so this holds at most one row per part.
    carried = F.broadcast(counts.where("before > 0"))
    return ranked.join(carried, F.col("tree").eqNullSafe(F.col("t")) & (F.col("part") == F.col("p")), "left").select(
        "tree", (F.col("rank") + F.coalesce("before", F.lit(0))).alias("position"), "node", "row")


def _in_blocks(nodes: DataFrame) -> DataFrame:
    keys = ["tree", "block", "position"]
    return nodes.repartition("tree", "block").sortWithinPartitions(*keys)


def _block_roots(nodes: DataFrame) -> DataFrame:
    """The next layer: one node for each block, at the block's number."""
    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in runs(batches, ["tree", "block"]):
            tree, number = OpenTree(), block["block"][0].as_py()
            for node in block["node"].to_pylist():
                tree.append(node)
            yield pa.RecordBatch.from_pydict(
                {"tree": pa.array([block["tree"][0].as_py()], pa.string()), "position": [number], "node": [tree.finish(LEVELS if number else 0)]})

    numbered = nodes.select("tree", F.expr(f"position div {BLOCK}").alias("block"), "position", "node")
    return _in_blocks(numbered).mapInArrow(build, "tree string, position long, node string")


def _climb(nodes: DataFrame) -> list[DataFrame]:
    """The layers of all trees, from the leaves to the one in which each tree has a single node."""
    layers = [nodes]
    while len(layers) == 1 or not layers[-1].where("position > 0").isEmpty():
        layers.append(stored(_block_roots(layers[-1]), "manifest"))
    return layers


def _extend(nodes: DataFrame, above: DataFrame) -> DataFrame:
    """Nodes with their witnesses; ``above`` has those of their blocks' roots, at the block's number."""
    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in runs(batches, ["tree", "block"]):
            # The block's own row comes first.
            rest = [(s["before"], s["after"]) for s in block["witness"][0].as_py()]
            number, subroot, root = (block[c][0].as_py() for c in ("block", "subroot", "root"))
            block, tree = block.slice(1), OpenTree()
            witnesses: list[list] = [[] for _ in range(len(block))]
            for node, witness in zip(block["node"].to_pylist(), witnesses):
                tree.append(node, witness)
            tree.finish(LEVELS if number else 0)
            for at in range(0, len(block), 1024):
                part = block.slice(at, 1024).combine_chunks()
                sides = [[{"before": b, "after": a} for b, a in (*w, *rest)] for w in witnesses[at:at + 1024]]
                columns = {c: part[c].combine_chunks() for c in ("tree", "position", "node", "row")}
                columns |= {"witness": pa.array(sides, _SIDES), "subroot": pa.array([subroot] * len(part), pa.string()),
                            "root": pa.array([root] * len(part), pa.string())}
                yield pa.RecordBatch.from_pydict({k: v.chunk(0) if isinstance(v, pa.ChunkedArray) else v for k, v in columns.items()})

    if "row" not in nodes.columns:
        nodes = nodes.withColumn("row", F.lit(None).cast("struct<tree: string>"))
    kind = nodes.schema["row"].dataType.simpleString()
    leaves = nodes.select("tree", F.expr(f"position div {BLOCK}").alias("block"), "position", "node", "row")
    tops = above.select("tree", F.col("position").alias("block"), F.lit(-1).cast("long").alias("position"), "witness", "subroot", "root")
    return _in_blocks(leaves.unionByName(tops, allowMissingColumns=True)).mapInArrow(
        build, f"tree string, position long, node string, row {kind}, witness {_WITNESS}, subroot string, root string")


def _descend(layers: list[DataFrame], above: DataFrame) -> DataFrame:
    for layer in reversed(layers[:-1]):
        above = _extend(layer, above)
    return above


def manifest(rows: DataFrame, tree: str, key: str, digest: Column | str) -> DataFrame:
    """The rows with ``leaf`` (their digest), ``witness``, ``subroot`` (of their tree) and ``root`` (of all).

    Rows with an equal ``tree`` column form a tree by ascending ``key``; trees are ordered by their UTF-8 bytes.  Nulls
    come first in both.  Rows with equal keys are ordered by their digests.  Other columns stay, so pass narrow rows;
    columns named like the new ones are replaced.  An empty table gives an empty manifest.
    """
    digest = F.col(digest) if isinstance(digest, str) else digest
    leaves = _climb(_numbered(rows.select(F.col(tree).cast("string").alias("tree"), F.col(key).alias("key"), digest.alias("node"),
                                          F.struct(*[F.col(f"`{c}`") for c in rows.columns]).alias("row"))))
    tops = leaves[-1].select(F.lit(None).cast("string").alias("tree"), F.col("tree").alias("key"), "node", F.struct("tree").alias("row"))
    trees = _climb(_numbered(tops))
    top = trees[-1].select("tree", "position", F.expr(f"cast(array() as {_WITNESS})").alias("witness"),
                           F.lit(None).cast("string").alias("subroot"), F.col("node").alias("root"))
    above = _descend(trees, top).select(F.col("row.tree").alias("tree"), F.lit(0).cast("long").alias("position"), "witness",
                                        F.col("node").alias("subroot"), "root")
    kept = [F.col(f"row.`{c}`") for c in rows.columns if c not in ADDED]
    return _descend(leaves, above).select(*kept, F.col("node").alias("leaf"), *ADDED[1:])
