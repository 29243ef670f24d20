"""Best-fit packing of tokenized documents into fixed-length training sequences.

Bulk-synchronous best fit: pieces and gaps are kept sorted by size; a sweep gives every piece the smallest gap
that holds it, ranks settle which of equal pieces gets which of equal gaps, the gaps shrink, and the next sweep
places what is left.  Sizes are whole numbers up to the capacity, so the sorted tables are runs of equal sizes
with a count, at most ``capacity`` of them for any number of documents.  The sweeps work on these runs; each
piece then finds its place from its rank among pieces of its length, which Spark computes in parallel.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.llm.encoding import offsets_of, shared_encoder

PIECES = "part int, piece_id long, doc_id long, piece int, start long, length long, rank long, ids binary"


def cut_documents(documents: DataFrame, tokenizer: str, capacity: int, end_id: int) -> DataFrame:
    """Encode every text, add ``end_id`` and cut only what is longer than ``capacity`` into full pieces.

    The first piece takes the remainder.  ``ids`` are little-endian unsigned 32-bit integers, ``rank`` counts the
    earlier pieces of equal length in the same ``part``.  A null text has just the end id.  Store the result
    before use: part and piece_id belong to one run.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, made = shared_encoder(tokenizer), TaskContext.get().partitionId(), 0
        seen = np.zeros(capacity + 1, np.int64)
        for batch in batches:
            for a, b, ids, offsets in encoder.encode_slices(batch["text"]):
                ended, sizes = np.insert(ids, offsets[1:], end_id), np.diff(offsets) + 1
                pieces = -(-sizes // capacity)
                first = offsets_of(pieces)
                doc = np.repeat(np.arange(len(sizes)), pieces)
                piece = np.arange(first[-1]) - first[doc]
                head = sizes - (pieces - 1) * capacity
                length = np.where(piece == 0, head[doc], capacity)
                start = np.where(piece == 0, 0, head[doc] + (piece - 1) * capacity)
                order = np.argsort(length, kind="stable")
                runs = np.flatnonzero(np.diff(length[order], prepend=-1))
                rank = np.empty(len(length), np.int64)
                rank[order] = np.arange(len(length)) - np.repeat(runs, np.diff(runs, append=len(length)))
                rank += seen[length]
                seen += np.bincount(length, minlength=capacity + 1)
                at = pa.py_buffer((4 * offsets_of(length)).astype(np.int32))
                yield pa.RecordBatch.from_arrays([
                    pa.array(np.full(len(doc), part, np.int32)), pa.array((part << 40) + made + np.arange(len(doc))),
                    batch["doc_id"][a:b].take(pa.array(doc)), pa.array(piece.astype(np.int32)), pa.array(start),
                    pa.array(length), pa.array(rank),
                    pa.Array.from_buffers(pa.binary(), len(doc), [None, at, pa.py_buffer(ended.astype("<u4"))])],
                    ["part", "piece_id", "doc_id", "piece", "start", "length", "rank", "ids"])
                made += len(doc)

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(cut, PIECES)


def sweep(counts: dict[int, int], capacity: int) -> list[tuple[int, ...]]:
    """Place runs of equal lengths: rows of (length, first rank, pieces, pieces per sequence, first sequence, offset).

    Every sweep goes through lengths and gaps from large to small.  The gap on top of the stack is then the
    smallest that holds the current length.  A length opens new sequences only if no gap is left that could hold it.
    """
    left, ranks, gaps, placed, opened = dict(counts), dict.fromkeys(counts, 0), [], [], 0
    while left:
        gaps.sort(reverse=True)
        stack, changed, at = [], [], 0
        for length in sorted(left, reverse=True):
            while at < len(gaps) and gaps[at][0] >= length:
                stack.append(gaps[at])
                at += 1
            while left[length]:
                if stack:
                    size, first, n = stack.pop()
                elif max((g[0] for g in changed), default=0) < length:
                    size, first, n = capacity, opened, -(-left[length] // (capacity // length))
                    opened += n
                else:
                    break
                each = size // length
                taken = min(left[length], n * each)
                placed.append((length, ranks[length], taken, each, first, capacity - size))
                left[length] -= taken
                ranks[length] += taken
                full, rest = divmod(taken, each)
                used = full + bool(rest)
                changed += [(size - each * length, first, full)] * bool(full)
                changed += [(size - rest * length, first + full, 1)] * bool(rest)
                if used < n:
                    stack.append((size, first + used, n - used))
        left = {k: n for k, n in left.items() if n}
        gaps = [g for g in [*stack, *changed, *gaps[at:]] if g[0]]
    return placed


def place_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Sequence and offset of every stored piece: its columns but for ids, part and rank, then sequence_id and offset."""
    narrow = pieces.drop("ids")
    carried = [f for f in pieces.schema.fields if f.name not in ("ids", "part", "rank")]
    # At most parts x capacity rows; the ranks of a part go on where those of the parts before it end.
    before = narrow.groupBy("length", "part").count().selectExpr(
        "length", "part", "count", "sum(count) over (partition by length order by part) - count as before")
    counts = {r.length: r.n for r in narrow.groupBy("length").agg(F.count("*").alias("n")).collect()}
    runs = np.array(sorted(sweep(counts, capacity)) or np.empty((0, 6)), np.int64)
    # Runs of one length cover its ranks without a gap, so length and rank sort them together.
    length, first_rank, _, each, first, offset = runs.T
    base = offsets_of(np.bincount(list(counts), list(counts.values()), capacity + 1).astype(np.int64) if counts else np.zeros(1))
    begins = base[length] + first_rank

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            size, rank = batch["length"].to_numpy(), batch["rank"].to_numpy()
            run = np.searchsorted(begins, base[size] + rank, side="right") - 1
            sequence, place = np.divmod(rank - first_rank[run], each[run])
            yield pa.RecordBatch.from_arrays(
                [*(batch[f.name] for f in carried), pa.array(first[run] + sequence), pa.array(offset[run] + place * size)],
                [*(f.name for f in carried), "sequence_id", "offset"])

    ranked = narrow.join(before.drop("count"), ["length", "part"]).withColumn("rank", F.col("rank") + F.col("before"))
    kept = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in carried)
    return ranked.select(*(f"`{f.name}`" for f in carried), "rank").mapInArrow(find, f"{kept}, sequence_id long, offset long")


def sequences(pieces: DataFrame, places: DataFrame) -> DataFrame:
    """The packed sequences themselves: sequence_id and ids, at most the capacity of them."""
    rows = places.join(pieces.select("piece_id", "ids"), "piece_id").groupBy("sequence_id")
    parts = F.array_sort(F.collect_list(F.struct("offset", F.hex("ids").alias("ids"))))
    return rows.agg(F.unhex(F.array_join(parts["ids"], "")).alias("ids"))
