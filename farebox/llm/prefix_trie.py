"""The trie of everything that conversations have in common from their first turn on.

Identical conversations collapse into one weighted sequence with the list of those that end there.  A sequence that is
a proper prefix of another one is no leaf; an anti-join drops it.  The weights of the sequences, added up per prefix,
give the nodes.  Turns travel as digests, so no text is shuffled.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.llm.files import stored
from farebox.llm.runs import join_by_size, runs

_NODES = "array<struct<prefix: binary, parent: binary, bytes: long, rest: long>>"
_PATHS = pa.schema([("conv_id", pa.int64()), ("end", pa.binary()), ("nodes", pa.list_(pa.struct(
    [("prefix", pa.binary()), ("parent", pa.binary()), ("bytes", pa.int64()), ("rest", pa.int64())])))])
_IDS = 50_000  # conversation ids in one row of an end list
NOWHERE = hashlib.sha256().hexdigest()


def _paths(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """(conv_id, end, nodes): the digest of every prefix of a conversation, with its parent's, the bytes of its last text
    and those from there to the end."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    message = F.unhex(F.md5(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text)))
    rows = turns.select(F.col("conv_id").cast("long"), F.lit(1).alias("kind"), "turn", message.alias("message"),
                        F.octet_length(text).cast("long").alias("bytes"))
    heads = conversations.select(F.col("conv_id").cast("long"), F.lit(0).alias("kind"))

    def chain(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, size = [], 0
        for turns in runs(batches, ["conv_id"]):
            kinds, messages, lengths = (turns[c].to_pylist() for c in ("kind", "message", "bytes"))
            prefix, rest = bytes(16), sum(n or 0 for n in lengths)
            nodes = [{"prefix": prefix, "parent": None, "bytes": 0, "rest": rest}]
            for kind, message, length in zip(kinds, messages, lengths):
                if kind:
                    parent, prefix = prefix, hashlib.blake2b(prefix + message, digest_size=16).digest()
                    nodes.append({"prefix": prefix, "parent": parent, "bytes": length, "rest": rest})
                    rest -= length
            found.append({"conv_id": turns["conv_id"][0].as_py(), "end": prefix, "nodes": nodes})
            size += len(nodes)
            if size > 20_000:
                yield pa.RecordBatch.from_pylist(found, _PATHS)
                found, size = [], 0
        if found:
            yield pa.RecordBatch.from_pylist(found, _PATHS)

    every = rows.unionByName(heads, allowMissingColumns=True).where("conv_id is not null")
    return every.repartition("conv_id").sortWithinPartitions("conv_id", "kind", "turn", "message").mapInArrow(
        chain, f"conv_id long, end binary, nodes {_NODES}")


def end_lists(ends: DataFrame) -> DataFrame:
    """(end, first, ids): the ids that end at a prefix, ascending and joined by commas, in rows of at most 50,000 ids.

    The rows of one prefix follow each other by their ``first`` id.
    """
    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = [run.slice(at, _IDS) for run in runs(iter([batch]), ["end"]) for at in range(0, len(run), _IDS)]
            yield pa.RecordBatch.from_arrays(
                [pa.array([p["end"][0].as_py() for p in parts], pa.binary()), pa.array([p["conv_id"][0].as_py() for p in parts], pa.int64()),
                 pa.array([",".join(map(str, p["conv_id"].to_pylist())) for p in parts], pa.string())], ["end", "first", "ids"])

    return ends.repartitionByRange("end", "conv_id").sortWithinPartitions("end", "conv_id").mapInArrow(
        join, "end binary, first long, ids string")


def _end_digests(lists: DataFrame) -> DataFrame:
    """(end, ends_sha256) of whole end lists."""
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, state = None, hashlib.sha256()
        for batch in batches:
            done = []
            for end, ids in zip(batch["end"].to_pylist(), batch["ids"].to_pylist()):
                if end == last:
                    state.update(b",")
                else:
                    done += [(last, state.hexdigest())] * (last is not None)
                    last, state = end, hashlib.sha256()
                state.update(ids.encode())
            yield _pairs(done)
        if last is not None:
            yield _pairs([(last, state.hexdigest())])

    return lists.repartition("end").sortWithinPartitions("end", "first").mapInArrow(digest, "end binary, ends_sha256 string")


def _pairs(rows: list[tuple[bytes, str]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([r[0] for r in rows], pa.binary()), pa.array([r[1] for r in rows], pa.string())],
                                      ["end", "ends_sha256"])


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row for each distinct sequence of first turns (role, text), from the root without turns.

    ``turns`` has conv_id, turn, role and text; ``conversations`` names all conv_ids once, if some have no turns.  Turns
    are ordered by ``turn``, null first, equal ones by a digest of their content.  Null roles and texts are empty;
    turns without a conv_id belong nowhere.  Without conversations there is no root either.

    Per node: conv_id, the smallest that starts with it; depth; parent_conv_id; n_convs; n_children; n_leaves, the
    childless nodes in its subtree; saved_tokens, the bytes of text that the subtree spares by storing each node's
    last text once; ends_sha256, a digest of the ids that end there.
    """
    if conversations is None:
        conversations = turns.select("conv_id").distinct()
    paths = stored(_paths(turns, conversations), "trie")
    weights = paths.groupBy("end").agg(F.count(F.lit(1)).alias("weight"), F.min("conv_id").alias("conv_id"))
    sequences = stored(weights.join(paths.drop("end"), "conv_id"), "trie")
    prefixes = sequences.select("conv_id", "weight", F.posexplode("nodes").alias("depth", "node")).select("*", "node.*")
    nodes = stored(prefixes.groupBy("prefix", "parent", "depth", "bytes").agg(
        F.sum("weight").alias("n_convs"), F.min("conv_id").alias("conv_id")), "trie")

    children = nodes.where("parent is not null").groupBy(F.col("parent").alias("prefix")).agg(F.count(F.lit(1)).alias("n_children"))
    leaves = sequences.join(children, F.col("end") == F.col("prefix"), "left_anti")
    # A node counts once in its subtrees: for the sequence whose id it bears.  That one bears all its nodes below, too.
    own = nodes.groupBy("conv_id").agg(F.min("depth").alias("own"))
    spared = sequences.join(own, "conv_id", "left").select(
        "weight", F.coalesce(F.get("nodes", F.col("own"))["rest"], F.lit(0)).alias("once"), F.explode("nodes").alias("node"))
    zero = F.lit(0).cast("long")
    sums = (leaves.select(F.explode("nodes").alias("node")).select("node.prefix", F.lit(1).cast("long").alias("n_leaves"),
                                                                  zero.alias("saved_tokens"), zero.alias("n_children"))
            .unionByName(spared.select("node.prefix", zero.alias("n_leaves"),
                                       (F.col("weight") * F.col("node.rest") - F.least("node.rest", "once")).alias("saved_tokens"), zero.alias("n_children")))
            .unionByName(children.select("prefix", zero.alias("n_leaves"), zero.alias("saved_tokens"), "n_children"))
            .groupBy("prefix").agg(*(F.sum(c).alias(c) for c in ("n_leaves", "saved_tokens", "n_children"))))
    ends = _end_digests(end_lists(paths.select("end", "conv_id"))).withColumnRenamed("end", "prefix")
    trie = stored(nodes.drop("bytes").join(sums, "prefix").join(ends, "prefix", "left")
                  .withColumn("ends_sha256", F.coalesce("ends_sha256", F.lit(NOWHERE))), "trie")

    parents = trie.where("n_children > 0").select(F.col("prefix").alias("parent"), F.col("conv_id").alias("parent_conv_id"),
                                                  F.col("n_children").alias("_size"))
    below = join_by_size(trie.where("parent is not null"), parents, "parent", "_size", trie.count())
    return below.unionByName(trie.where("parent is null"), allowMissingColumns=True).select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256")
