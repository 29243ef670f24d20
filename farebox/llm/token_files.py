"""Token-id files: the ids of many documents in one array, with Elias-Fano coded document boundaries.

A file holds the documents of one key range: their ids (2 bytes each if the vocabulary allows it, else 4),
then two Elias-Fano sequences, the document keys and the boundaries, then a footer.  A boundary is read by a
select on the sequence, at about 2 + log2(ids per document) bits for each document instead of 64.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.llm.eliasfano import EliasFano
from farebox.llm.encoding import offsets_of, shared_encoder
from farebox.llm.files import new_file, read_buffer
from farebox.llm.ordering import default_blocks, in_blocks

MAGIC = b"IDSEF001"
_FOOTER = "<QII8s"  # where the boundaries begin, bytes per id, null keys, magic


def write_token_files(documents: DataFrame, folder: str, tokenizer: str, end_id: int = 0,
                      key: str = "doc_id", text: str = "text") -> DataFrame:
    """Encode every document and write its ids, closed by ``end_id``, in ascending key order.

    Returns one row per file: block, path, n_docs, n_ids and base, the ids in all files before it.  The list is
    also stored under ``folder``/index; only files in it are valid.  A null text has no ids but the end; null
    keys come first.  Keys are whole numbers and may repeat; other columns are not read.
    """
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, out, block = shared_encoder(tokenizer), None, 0
        keys: list[np.ndarray] = []
        lengths: list[np.ndarray] = []
        nulls = 0
        for batch in batches:
            if not batch.num_rows:
                continue
            if out is None:
                block = batch["block"][0].as_py()
                path, out = new_file(folder, f"ids-{block:06d}")
            nulls += batch["key"].null_count
            keys.append(batch["key"].drop_null().to_numpy())
            for _, _, ids, offsets in encoder.encode_slices(batch["text"]):
                ended = np.insert(ids, offsets[1:], end_id)
                out.write(ended.astype("<u2" if encoder.narrow else "<u4").tobytes())
                lengths.append(np.diff(offsets) + 1)
        if out is None:
            return
        width, offsets, all_keys = 2 if encoder.narrow else 4, offsets_of(np.concatenate(lengths)), np.concatenate(keys)
        out.write(bytes(-offsets[-1] * width % 8))
        at = out.tell()
        least = int(all_keys[0]) if len(all_keys) else 0
        out.write(struct.pack("<q", least))
        out.write(EliasFano.encode((all_keys - least).astype(np.uint64)).to_bytes())
        out.write(EliasFano.encode(offsets.astype(np.uint64)).to_bytes())
        out.write(struct.pack(_FOOTER, at, width, nulls, MAGIC))
        out.close()
        yield pa.RecordBatch.from_pydict({"block": [block], "path": [path], "n_docs": [len(offsets) - 1],
                                          "n_ids": [int(offsets[-1])]})

    rows = in_blocks(documents.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text")),
                     "key", default_blocks(documents)).select("key", "text", F.col("_block").alias("block"))
    written = rows.mapInArrow(write, "block long, path string, n_docs long, n_ids long")
    written.write.parquet(f"{folder}/index")
    return read_index(documents.sparkSession, folder)


def read_index(spark, folder: str) -> DataFrame:
    """The files of a folder in order, each with the number of ids before it.  One row per file."""
    return spark.read.parquet(f"{folder}/index").selectExpr(
        "*", "sum(n_ids) over (order by block rows between unbounded preceding and current row) - n_ids as base")


class TokenFile:
    """Random access to one file's documents."""

    def __init__(self, path: str):
        self.buffer = read_buffer(path)
        at, width, self.nulls, magic = struct.unpack(_FOOTER, self.buffer[-struct.calcsize(_FOOTER):])
        if magic != MAGIC:
            raise ValueError(f"{path} is not a token file")
        (self.least,) = struct.unpack_from("<q", self.buffer, at)
        self.keys, at_boundaries = EliasFano.from_buffer(self.buffer, at + 8)
        self.boundaries, _ = EliasFano.from_buffer(self.buffer, at_boundaries)
        self.ids = np.frombuffer(self.buffer, f"<u{width}", int(self.boundaries.select(np.array([len(self.boundaries) - 1]))[0]))

    def __len__(self) -> int:
        return len(self.boundaries) - 1

    def bounds(self, start: int, stop: int) -> np.ndarray:
        """Where documents start to stop begin, and where the last one ends."""
        return self.boundaries.select(np.arange(start, stop + 1)).astype(np.int64)

    def key(self, start: int, stop: int) -> list[int | None]:
        known = self.keys.select(np.arange(max(start, self.nulls), max(stop, self.nulls)) - self.nulls)
        return [None] * (min(stop, self.nulls) - min(start, self.nulls)) + (known.astype(np.int64) + self.least).tolist()


def read_token_files(index: DataFrame, block: int = 8192) -> DataFrame:
    """Every document of the files: key, start (ids of all documents before it), n_tokens and ids_crc32.

    The checksum is over the ids as little-endian unsigned 32-bit integers.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, base in zip(batch["path"].to_pylist(), batch["base"].to_pylist()):
                file = TokenFile(path)
                for first in range(0, len(file), block):
                    last = min(first + block, len(file))
                    at = file.bounds(first, last)
                    checks = [zlib.crc32(file.ids[a:b].astype("<u4")) for a, b in zip(at[:-1].tolist(), at[1:].tolist())]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(file.key(first, last), pa.int64()), pa.array(at[:-1] + base), pa.array(np.diff(at)),
                         pa.array(checks, pa.int64())], ["key", "start", "n_tokens", "ids_crc32"])

    return index.repartition(default_blocks(index)).mapInArrow(
        read, "key long, start long, n_tokens long, ids_crc32 long")
