"""Byte-pair encoding and decoding with a vocabulary file of the tokenizers library's byte-level form."""

from __future__ import annotations

import functools
import heapq
import json
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.llm.encoding import Encoded, PieceEncoder, offsets_of, ragged_take

_WHITE = r"\t-\r\x20\x85\p{Z}"
_WORD = rf"'s|'t|'re|'ve|'m|'ll|'d| ?\p{{L}}+| ?\p{{N}}+| ?[^{_WHITE}\p{{L}}\p{{N}}]+|[{_WHITE}]+(?![^{_WHITE}])|[{_WHITE}]+"


def byte_characters() -> list[str]:
    """The character that stands for each byte in the vocabulary: itself if it is visible, else one from 256 on."""
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = iter(range(256, 512))
    return [chr(b if b in visible else next(hidden)) for b in range(256)]


class BytePairCodec:
    """Encodes words by their merges in order of rank, and decodes ids by joining their bytes."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            data = json.load(f)
        vocabulary = data["model"]["vocab"]
        self.special = {t["content"]: t["id"] for t in data["added_tokens"]}
        characters = byte_characters()
        self.byte_ids = [vocabulary[c] for c in characters]
        self.merges: dict[tuple[int, int], tuple[int, int]] = {}
        for rank, pair in enumerate(data["model"]["merges"]):
            left, right = pair if isinstance(pair, list) else pair.split(" ")
            self.merges[vocabulary[left], vocabulary[right]] = rank, vocabulary[left + right]
        to_byte = {c: b for b, c in enumerate(characters)}
        strings = [b""] * (1 + max([*vocabulary.values(), *self.special.values()]))
        for token, i in vocabulary.items():
            strings[i] = bytes(map(to_byte.__getitem__, token))
        for token, i in self.special.items():
            strings[i] = token.encode()
        self.lengths = np.fromiter(map(len, strings), np.int64)
        self.starts, self.bytes = offsets_of(self.lengths)[:-1], np.frombuffer(b"".join(strings), np.uint8)
        self.word = regex.compile(_WORD)
        self.specials = regex.compile("(" + "|".join(map(regex.escape, sorted(self.special, key=len, reverse=True))) + ")") \
            if self.special else None
        self.pieces = PieceEncoder(self.encode_strings, limit=500_000)

    def merge(self, word: str) -> list[int]:
        """Ids of one word.

        Symbols form a doubly linked list.  A queue holds possible merges by rank, then place; an entry is stale,
        and skipped, if one of its symbols has changed since.
        """
        ids = [self.byte_ids[b] for b in word.encode("utf-8", "surrogatepass")]
        end, merges = len(ids), self.merges
        before, after = list(range(-1, end - 1)), list(range(1, end + 1))
        queue = [(*found, i, pair) for i, pair in enumerate(zip(ids, ids[1:])) if (found := merges.get(pair))]
        heapq.heapify(queue)
        while queue:
            _, merged, i, (left, right) = heapq.heappop(queue)
            j = after[i]
            if ids[i] != left or j >= end or ids[j] != right:
                continue
            ids[i], ids[j] = merged, -1
            after[i] = k = after[j]
            if k < end:
                before[k] = i
                if found := merges.get((merged, ids[k])):
                    heapq.heappush(queue, (*found, i, (merged, ids[k])))
            if (h := before[i]) >= 0 and (found := merges.get((ids[h], merged))):
                heapq.heappush(queue, (*found, h, (ids[h], merged)))
        return [i for i in ids if i >= 0]

    def encode(self, text: str) -> list[int]:
        parts = self.specials.split(text) if self.specials else [text]
        out: list[int] = []
        for part in parts:
            if part in self.special:
                out.append(self.special[part])
            else:
                for word in self.word.findall(part):
                    out += self.merge(word)
        return out

    def encode_strings(self, strings: list[str]) -> Encoded:
        ids = [self.encode(s) for s in strings]
        return np.fromiter((i for x in ids for i in x), np.uint32), np.fromiter(map(len, ids), np.int64, len(ids))

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> list[str]:
        """The text of each run of ids; bytes that are not UTF-8 become U+FFFD."""
        flat = ragged_take(self.bytes, self.starts[ids], self.lengths[ids]).tobytes()
        at = offsets_of(self.lengths[ids])[offsets].tolist()
        return [flat[a:b].decode("utf-8", "replace") for a, b in zip(at, at[1:])]


@functools.cache
def shared_codec(path: str) -> BytePairCodec:
    """The process's codec for a file, kept between the tasks of a worker."""
    return BytePairCodec(path)


def encode_and_decode(documents: DataFrame, tokenizer: str) -> DataFrame:
    """doc_id, n_tokens, ids (little-endian unsigned 32-bit integers) and the text decoded from them.

    Special tokens' strings in a text become their ids.  A null text is empty; rows and their order stay.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = shared_codec(tokenizer)
        for batch in batches:
            for a, b, ids, offsets in codec.pieces.encode_slices(batch["text"]):
                at = pa.py_buffer((4 * offsets).astype(np.int32))
                yield pa.RecordBatch.from_arrays([
                    batch["doc_id"][a:b], pa.array(np.diff(offsets)),
                    pa.Array.from_buffers(pa.binary(), b - a, [None, at, pa.py_buffer(ids.astype("<u4"))]),
                    pa.array(codec.decode(ids, offsets), pa.string())], ["doc_id", "n_tokens", "ids", "decoded"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, "doc_id long, n_tokens long, ids binary, decoded string")
