"""Rows with equal keys in sorted partitions, and joins on keys that many rows share."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HEAVY_KEYS = 10_000


def runs(batches: Iterator[pa.RecordBatch], keys: Sequence[str]) -> Iterator[pa.Table]:
    """One table for each run of rows with equal keys (null equals null); a run may go on in the next batch."""
    held: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        new = np.zeros(batch.num_rows, bool)
        for key in keys:
            codes = batch[key].dictionary_encode().indices.fill_null(-1).to_numpy(zero_copy_only=False)
            new[1:] |= codes[1:] != codes[:-1]
        if held and [batch[k][0].as_py() for k in keys] != last:
            yield pa.Table.from_batches(held)
            held = []
        starts = np.concatenate(([0], np.flatnonzero(new), [batch.num_rows])).tolist()
        for a, b in zip(starts, starts[1:]):
            if a:
                yield pa.Table.from_batches(held)
                held = []
            held.append(batch.slice(a, b - a))
        last = [batch[k][batch.num_rows - 1].as_py() for k in keys]
    if held:
        yield pa.Table.from_batches(held)


def join_by_size(rows: DataFrame, table: DataFrame, key: str, size: str, total: int) -> DataFrame:
    """Inner join of ``rows`` with ``table``, which holds every key once and in ``size`` how many rows have it.

    Keys of more than a 10,000th of all ``total`` rows number fewer than 10,000, so they are broadcast and their
    rows stay where they are.  No other key can fill a task of the shuffled join.  ``rows`` is read twice.
    """
    heavy = F.col(size) * HEAVY_KEYS > total
    few = F.broadcast(table.where(heavy))
    rest = rows.join(F.broadcast(table.where(heavy).select(key)), key, "left_anti")
    return rows.join(few, key).unionByName(rest.join(table.where(~heavy), key))
