"""Encode many texts to token ids by encoding each distinct piece of text once.

Byte-level BPE never merges across a space that follows a visible character, so
a text can be cut there and its pieces encoded apart.  Natural text repeats
its pieces: each distinct one is encoded once per worker and the ids of a
text are put together with array operations.
"""

from __future__ import annotations

import functools
import json
from collections.abc import Callable, Iterator
from itertools import chain, compress, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

# White space right before a space: only there may a token reach across a cut.
_UNSAFE_SPACE = r"[\s\p{Z}\p{C}] "
_TIGHT = r"(?s)^[^\s\p{Z}\p{C}](.*[^\s\p{Z}\p{C}])?$"
_SPACE = "\u0120"  # how byte-level vocabularies write a leading space

Encoded = tuple[np.ndarray, np.ndarray]


def ragged_take(pool: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``pool[starts[i] : starts[i] + lengths[i]]`` for every i."""
    ends = np.cumsum(lengths)
    shift = np.repeat(starts - (ends - lengths), lengths)
    return pool[shift + np.arange(len(shift))]


def offsets_of(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def slices(column: pa.Array, max_bytes: int = 2 << 20) -> Iterator[tuple[int, int]]:
    """Row ranges (start, stop) of a text column that hold about ``max_bytes`` each, one row at least."""
    ends = np.cumsum(pc.binary_length(column).fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64))
    start = 0
    while start < len(column):
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + max_bytes, side="right")))
        yield start, stop
        start = stop


class PieceEncoder:
    """Encodes text columns; ``encode_strings`` turns strings into (flat ids, ids per string).

    ``encode_words`` does the same for strings that each start with their only space and have no white
    space at their ends.  At most ``limit`` distinct pieces, and what one call adds, are remembered
    between calls; beyond it the memory starts anew, which costs time, not results.
    """

    def __init__(self, encode_strings: Callable[[list[str]], Encoded],
                 encode_words: Callable[[list[str]], Encoded] | None = None, limit: int = 500_000,
                 narrow: bool = False):
        self.narrow = narrow  # whether every id fits two bytes
        self.encode_strings, self.encode_words, self.limit = encode_strings, encode_words or encode_strings, limit
        self._forget()

    def _forget(self) -> None:
        self.slots: dict[str, int] = {}
        self.pool, self.lengths = np.empty(0, np.uint32), np.empty(0, np.int64)

    def _learn(self, new: list[str]) -> None:
        tight = pc.match_substring_regex(pa.array(new, pa.large_string()), _TIGHT).to_numpy(zero_copy_only=False)
        for encode, part in ((self.encode_words, list(compress(new, tight))),
                             (self.encode_strings, list(compress(new, ~tight)))):
            if part:
                ids, lengths = encode([" " + w for w in part])
                self.slots.update(zip(part, range(len(self.slots), len(self.slots) + len(part))))
                self.pool = np.concatenate((self.pool, ids))
                self.lengths = np.concatenate((self.lengths, lengths))

    def encode(self, texts: pa.Array) -> Encoded:
        """Ids of all texts in a row, and each text's offsets in them; a null text is empty."""
        parts = [part for _, _, *part in self.encode_slices(texts, max(1, texts.nbytes), max(1, texts.nbytes))]
        return parts[0] if parts else (np.empty(0, np.uint32), np.zeros(1, np.int64))

    def encode_slices(self, texts: pa.Array, learn_bytes: int = 8 << 20, max_bytes: int = 2 << 20) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
        """(start, stop, ids, offsets) for row ranges of about ``max_bytes`` of text each.

        New pieces are looked for in ``learn_bytes`` at a time: the more text, the less often each piece is looked up.
        Ids, which take more room than text, are put together for one range only.
        """
        for begin, end in slices(texts, learn_bytes):
            some = pc.cast(texts[begin:end], pa.large_string()).fill_null("")
            heads, slot, pool, starts, lengths = self._slots_of(some)
            for a, b in slices(some, max_bytes):
                first, last = heads[a], heads[b] if b < len(heads) else len(slot)
                mine = slot[first:last]
                taken = lengths[mine]
                yield begin + a, begin + b, ragged_take(pool, starts[mine], taken), offsets_of(np.add.reduceat(taken, heads[a:b] - first))

    def _slots_of(self, texts: pa.Array) -> tuple[np.ndarray, ...]:
        """Where each text's pieces begin, each piece's slot, and the ids of all slots: pool, starts and lengths."""
        whole = pc.match_substring_regex(texts, _UNSAFE_SPACE)
        pieces = pc.split_pattern(pc.if_else(whole, "", texts), " ")
        heads = pieces.offsets.to_numpy()[:-1].astype(np.int64)
        # The first piece of a text has no space before it; a text with unsafe spaces is one piece.
        ids, lengths = self.encode_strings(pc.if_else(whole, texts, pieces.values.take(pa.array(heads))).to_pylist())
        coded = pieces.values.dictionary_encode()
        if len(self.slots) > self.limit:
            self._forget()
        words = coded.dictionary.to_pylist()
        slot_of_code = np.fromiter(map(self.slots.get, words, repeat(-1)), np.int32, len(words))
        if (missing := np.flatnonzero(slot_of_code < 0)).size:
            new = [words[i] for i in missing]
            self._learn(new)
            slot_of_code[missing] = np.fromiter(map(self.slots.__getitem__, new), np.int32, len(new))
        slot = slot_of_code[coded.indices.to_numpy()]
        slot[heads] = len(self.slots) + np.arange(len(heads), dtype=np.int32)
        all_lengths = np.concatenate((self.lengths, lengths))
        return heads, slot, np.concatenate((self.pool, ids)), offsets_of(all_lengths), all_lengths


def library_encoder(path: str) -> PieceEncoder:
    """A piece encoder over a byte-level BPE file of the tokenizers library."""
    with open(path, encoding="utf-8") as f:
        tokenizer = Tokenizer.from_str(_plain(f.read()))
    spaced = np.zeros(tokenizer.get_vocab_size(), bool)
    spaced[[i for token, i in tokenizer.get_vocab().items() if token.startswith(_SPACE)]] = True

    def encode_strings(strings: list[str]) -> Encoded:
        encoded = [e.ids for e in tokenizer.encode_batch_fast(strings, add_special_tokens=False)]
        lengths = np.fromiter(map(len, encoded), np.int64, len(encoded))
        return np.fromiter(chain.from_iterable(encoded), np.uint32, int(lengths.sum())), lengths

    def encode_words(words: list[str]) -> Encoded:
        # Many words go through the library as one string; a token that starts with a space starts a word.
        ids, _ = encode_strings(["".join(words[i:i + 2000]) for i in range(0, len(words), 2000)])
        starts = np.flatnonzero(spaced[ids])
        return ids, np.diff(starts, append=len(ids))

    return PieceEncoder(encode_strings, encode_words, narrow=len(spaced) <= 1 << 16)


def _plain(text: str) -> str:
    """The tokenizer file without truncation and padding."""
    return json.dumps(json.loads(text) | {"truncation": None, "padding": None})


@functools.cache
def shared_encoder(path: str) -> PieceEncoder:
    """The process's encoder for a file, kept between the tasks of a worker."""
    return library_encoder(path)
