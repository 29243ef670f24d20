"""Chat training examples: one formatted text per conversation, its token ids, and the tokens that count for the loss.

Template, per turn: ``<|turn|>`` role ``<|says|>`` text ``<|end|>``.  The three marks are tokens of their own, so no
token reaches across a turn's edge.  Control strings of this and other common templates inside a role or text get a
backslash after their first character; ``unescape`` takes it away again.
"""

from __future__ import annotations

import functools
import re
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer, processors

from farebox.llm.ordering import default_blocks

TURN, SAYS, END = "<|turn|>", "<|says|>", "<|end|>"
_CONTROL = r"(\||/?s>|/?INST\]|/?SYS\]|</?SYS>>)"
OUTPUT = "conv_id long, text string, ids array<int>, loss array<boolean>"


def escape(text: str) -> str:
    return re.sub(rf"([<\[])(\\*){_CONTROL}", r"\1\\\2\3", text)


def unescape(text: str) -> str:
    return re.sub(rf"([<\[])\\(\\*){_CONTROL}", r"\1\2\3", text)


def render(turns: list[tuple[str | None, str | None]]) -> tuple[str, list[tuple[int, int]]]:
    """A conversation's text and the sorted character spans of its assistant texts."""
    parts, spans, at = [], [], 0
    for role, text in turns:
        head, body = f"{TURN}{escape(role or '')}{SAYS}", escape(text or "")
        if role == "assistant" and body:
            spans.append((at + len(head), at + len(head) + len(body)))
        parts += head, body, END
        at += len(head) + len(body) + len(END)
    return "".join(parts), spans


def parse(text: str) -> list[tuple[str, str]]:
    """The turns (role, text) of a formatted conversation."""
    turns = (turn.split(SAYS) for turn in text.replace(TURN, "").split(END)[:-1])
    return [(unescape(role), unescape(said)) for role, said in turns]


@functools.cache
def chat_tokenizer(path: str) -> Tokenizer:
    """The tokenizer with the three marks added; offsets cover the spaces before words too."""
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    tokenizer.post_processor = processors.ByteLevel(trim_offsets=False)
    tokenizer.add_special_tokens([TURN, SAYS, END])
    return tokenizer


def loss_mask(offsets: list[tuple[int, int]], spans: list[tuple[int, int]]) -> np.ndarray:
    """Which tokens lie in a span, by binary search of the sorted spans' ends among the sorted tokens."""
    tokens, edges = np.array(offsets, np.int64).reshape(-1, 2), np.array(spans, np.int64).reshape(-1, 2)
    first = np.searchsorted(tokens[:, 1], edges[:, 0], side="right")
    last = np.searchsorted(tokens[:, 0], edges[:, 1], side="left")
    change = np.bincount(first, minlength=len(tokens) + 1) - np.bincount(last, minlength=len(tokens) + 1)
    return np.cumsum(change[:len(tokens)]) > 0


def format_conversations(conversations: DataFrame, tokenizer: str) -> DataFrame:
    """One row per conv_id: the formatted text, its ids and the loss mask over them.

    Turns are ordered by ``turn``, nulls first, then by role and text.  A null role or text is empty.  Rows with a
    null conv_id form one conversation.  Other columns are not read.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = chat_tokenizer(tokenizer)
        rows = (row for batch in batches for row in zip(*(batch[c].to_pylist() for c in ("conv_id", "role", "text"))))
        for conv_id, turns in groupby(rows, key=lambda r: r[0]):
            text, spans = render([t[1:] for t in turns])
            encoded = encoder.encode(text, add_special_tokens=False)
            yield pa.RecordBatch.from_arrays([
                pa.array([conv_id], pa.int64()), pa.array([text]), pa.array([encoded.ids], pa.list_(pa.int32())),
                pa.array([loss_mask(encoded.offsets, spans).tolist()], pa.list_(pa.bool_()))],
                ["conv_id", "text", "ids", "loss"])

    rows = conversations.select(F.col("conv_id").cast("long"), "turn", "role", "text")
    dealt = rows.repartition(default_blocks(rows), "conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
    return dealt.select("conv_id", "role", "text").mapInArrow(run, OUTPUT)


def read_back(formatted: DataFrame, tokenizer: str) -> DataFrame:
    """conv_id, its turns (role, text), and the text that the masked ids decode to, one string per run of tokens."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decoder = chat_tokenizer(tokenizer)
        turn = pa.struct([("role", pa.string()), ("text", pa.string())])
        for batch in batches:
            turns, learned = [], []
            for text, ids, loss in zip(*(batch[c] for c in ("text", "ids", "loss"))):
                turns.append([{"role": r, "text": t} for r, t in parse(text.as_py())])
                ids, mask = ids.values.to_numpy(), loss.values.to_numpy(zero_copy_only=False)
                edges = np.flatnonzero(np.diff(np.concatenate(([False], mask, [False])).astype(np.int8))).tolist()
                learned.append([unescape(decoder.decode(ids[a:b].tolist(), skip_special_tokens=False))
                                for a, b in zip(edges[::2], edges[1::2])])
            yield pa.RecordBatch.from_arrays([
                batch["conv_id"], pa.array(turns, pa.list_(turn)), pa.array(learned, pa.list_(pa.string())),
                pa.array([len(t) for t in batch["text"].to_pylist()], pa.int64())],
                ["conv_id", "turns", "learned", "formatted_chars"])

    return formatted.mapInArrow(
        run, "conv_id long, turns array<struct<role string, text string>>, learned array<string>, formatted_chars long")
