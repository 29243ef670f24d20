"""Language-model scores from a trie of words, pairs and triples in memory-mapped Elias-Fano levels.

Words are known by a 64-bit hash and numbered in hash order.  Level one holds the sorted hashes and the running sums of
the counts.  Level two holds each word's successors and level three each pair's, sorted within their context; monotone
pointers say where a context's successors lie, and quantised logarithms stand beside them.  Levels are cut into files by
the hash of the first word, or of the second where the first is so common that its pairs would fill one file.  A file is
mapped, not loaded, and only the pages that a search touches are read.

P(w | h) = max(c(h w) - D, 0) / c(h) + b(h) P(w | h without its first word), where b(h) is what the discounts D leave
over, and P(w) = (c(w) + 1) / (N + V + 1).  The mark that ends a text also precedes its first word.
"""

from __future__ import annotations

import functools
import itertools
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.llm.eliasfano import EliasFano
from farebox.llm.encoding import slices
from farebox.llm.files import new_file, read_buffer, stored
from farebox.llm.ordering import default_blocks
from farebox.llm.terms import words_of

DISCOUNT = 0.75
STEPS = 4096  # quantised logarithms are whole multiples of 1 / STEPS
_HELD = 2 << 20  # distinct keys that a task holds before it passes their counts on
COMMON = 1000  # a word is common if it makes up more than this fraction of all tokens
_SLICE = 4 << 20  # bytes of text per step: every step looks up its distinct words anew


@dataclass
class Tokens:
    """Lower-cased words of texts, each text closed by an end mark, as codes of sorted word hashes."""

    codes: np.ndarray
    doc: np.ndarray
    hashes: np.ndarray
    before: np.ndarray  # the code before each token: the end mark, whose code is 0, for a text's first

    def pairs(self) -> tuple[np.ndarray, np.ndarray]:
        """The distinct pairs, as code before * number of codes + code, and the place in them of every token's pair."""
        return np.unique(self.before * len(self.hashes) + self.codes, return_inverse=True)


def tokens_of(texts: pa.Array) -> Tokens:
    words = words_of(texts, lower=True)
    hashes, order = np.unique(np.append(words.hashes(), np.uint64(0)), return_inverse=True)
    ends = np.cumsum(words.per_doc())
    codes = np.insert(order[words.codes], ends, order[-1])
    doc = np.insert(words.doc, ends, np.arange(len(texts)))
    before = np.concatenate((order[-1:], codes))[:len(codes)]
    return Tokens(codes, doc, hashes, before)


def _quantised(logarithm: np.ndarray) -> np.ndarray:
    return np.minimum(np.round(-logarithm * STEPS), 65535).astype("<u2")


def _merged(keys: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct sorted keys and their summed counts."""
    key, count = np.concatenate(keys), np.concatenate(counts)
    order = np.argsort(key, kind="stable")
    key = key[order]
    starts = np.flatnonzero(np.concatenate(([True], key[1:] != key[:-1]))) if len(key) else np.empty(0, np.int64)
    return key[starts], np.add.reduceat(count[order], starts) if len(key) else count


def _count_words(documents: DataFrame, shards: int) -> DataFrame:
    """Count word hashes over all texts: (shard, keys, counts), packed per task and hash range."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def packed() -> Iterator[pa.RecordBatch]:
            key, count = _merged(keys, counts)
            cuts = np.searchsorted(shard_of_hash(key, shards), np.arange(shards + 1))
            yield from _rows(("shard", "keys", "counts"), (
                (s, EliasFano.encode(key[a:b]).to_bytes(), count[a:b].astype("<u4").tobytes())
                for s, (a, b) in enumerate(zip(cuts.tolist(), cuts[1:].tolist())) if a < b))

        keys, counts, held = [], [], 0
        for batch in batches:
            for a, b in slices(batch["text"], _SLICE):
                t = tokens_of(batch["text"][a:b])
                count = np.bincount(t.codes, minlength=len(t.hashes))
                keys.append(t.hashes[count > 0])  # the dictionary may hold an empty word that no token has
                counts.append(count[count > 0])
                held += len(keys[-1])
                if held > _HELD:
                    yield from packed()
                    keys, counts, held = [], [], 0
        if keys:
            yield from packed()

    return documents.select("text").mapInArrow(run, "shard long, keys binary, counts binary")


def _rows(names: tuple[str, ...], rows: Iterable[tuple]) -> Iterator[pa.RecordBatch]:
    rows = iter(rows)
    while some := list(itertools.islice(rows, 64)):
        yield pa.RecordBatch.from_pydict(dict(zip(names, zip(*some))))


def _grouped(pairs: np.ndarray, after: np.ndarray, counts: np.ndarray, kinds: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct sorted pairs, distinct sorted ``place of the pair * kinds + after``, and the summed counts of these."""
    distinct, at = np.unique(pairs, return_inverse=True)
    return distinct, *_merged([(at * kinds + after).astype(np.uint64)], [counts])


def _count_triples(documents: DataFrame, words: Vocabulary) -> DataFrame:
    """Count every token with the one before and the one after it: (shard, pairs, triples, counts), packed per task.

    What follows a text's end mark is 0, any other word its number plus one, so each token counts for one pair.
    """
    v = words.size

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def packed() -> Iterator[pa.RecordBatch]:
            shard, pair, after, count = (np.concatenate(c) for c in zip(*held))
            order = np.argsort(shard, kind="stable")
            cuts = np.searchsorted(shard[order], np.arange(words.shards + 1)).tolist()

            def rows() -> Iterator[tuple]:
                for s, (a, b) in enumerate(zip(cuts, cuts[1:])):
                    if a < b:
                        at = order[a:b]
                        pairs, triples, counts = _grouped(pair[at], after[at], count[at], v + 1)
                        yield (s, EliasFano.encode(pairs).to_bytes(), EliasFano.encode(triples).to_bytes(),
                               counts.astype("<u4").tobytes())

            yield from _rows(("shard", "pairs", "triples", "counts"), rows())

        held, size = [], 0
        for batch in batches:
            for a, b in slices(batch["text"], _SLICE):
                t = tokens_of(batch["text"][a:b])
                kinds, number = len(t.hashes) + 1, words.numbers(t.hashes)
                pair, at = t.pairs()
                after = np.where(t.codes == 0, 0, np.append(t.codes[1:], 0) + 1)
                triple, count = np.unique(at * kinds + after, return_counts=True)
                at, after = np.divmod(triple, kinds)
                first, second = np.divmod(pair, len(t.hashes))
                held.append((words.pair_shards(t.hashes, number, first, second)[at],
                             (number[first] * v + number[second]).astype(np.uint64)[at],
                             np.concatenate(([0], number + 1))[after], count))
                size += len(triple)
                if size > _HELD:
                    yield from packed()
                    held, size = [], 0
        if size:
            yield from packed()

    return documents.select("text").mapInArrow(run, "shard long, pairs binary, triples binary, counts binary")


def _build(packed: DataFrame, shards: int, write_shard, schema: str) -> DataFrame:
    """Hand all packed rows of each shard to ``write_shard``, which returns one row."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, list] = {}
        for batch in batches:
            for shard, *parts in zip(*(c.to_pylist() for c in batch.columns)):
                held.setdefault(shard, []).append(parts)
        for shard in list(held):
            row = write_shard(shard, held.pop(shard))
            yield pa.RecordBatch.from_pydict({k: [v] for k, v in row.items()})

    return packed.repartitionById(shards, F.col("shard").cast("int")).mapInArrow(run, schema)


def _values(packed: bytes) -> np.ndarray:
    sequence, _ = EliasFano.from_buffer(packed)
    return sequence.select(np.arange(len(sequence)))


def _counts(packed: bytes) -> np.ndarray:
    return np.frombuffer(packed, "<u4").astype(np.int64)


class Level:
    """One file: Elias-Fano sequences, then an array of quantised logarithms."""

    def __init__(self, path: str, sequences: int):
        buffer, at, self.sequences = read_buffer(path), 0, []
        for _ in range(sequences):
            sequence, at = EliasFano.from_buffer(buffer, at)
            self.sequences.append(sequence)
        self.values = np.frombuffer(buffer, "<u2", offset=at)

    @staticmethod
    def write(folder: str, name: str, sequences: list[np.ndarray], values: np.ndarray) -> str:
        path, out = new_file(folder, name)
        for sequence in sequences:
            out.write(EliasFano.encode(sequence).to_bytes())
        out.write(values.tobytes())
        out.close()
        return path


@functools.lru_cache(maxsize=4096)
def _level(path: str, sequences: int) -> Level:
    return Level(path, sequences)


@dataclass
class Vocabulary:
    """Level one: for each hash range its file, the number of its first word, and its size."""

    shards: int
    paths: dict[int, str]
    first: np.ndarray  # number of the first word of each shard, and the number of all words
    tokens: int
    common: np.ndarray  # sorted numbers of the common words, fewer than COMMON

    @property
    def size(self) -> int:
        return max(int(self.first[-1]), 1)

    def shard(self, hashes: np.ndarray) -> np.ndarray:
        return shard_of_hash(hashes, self.shards)

    def pair_shards(self, hashes: np.ndarray, numbers: np.ndarray, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        """The shard of each pair of places in ``hashes``: that of its first word, or of its second if the first is common."""
        return self.shard(hashes)[np.where(np.isin(numbers, self.common)[first], second, first)]

    def numbers(self, hashes: np.ndarray) -> np.ndarray:
        """Word numbers of sorted hashes; -1 for a word that training did not have."""
        out = np.full(len(hashes), -1, np.int64)
        cuts = np.searchsorted(self.shard(hashes), np.arange(self.shards + 1))
        for s, path in self.paths.items():
            a, b = cuts[s], cuts[s + 1]
            if a < b:
                known = _level(path, 2).sequences[0]
                at = known.successor(hashes[a:b])
                hit = known.select(np.minimum(at, len(known) - 1)) == hashes[a:b]
                out[a:b] = np.where(hit & (at < len(known)), at + self.first[s], -1)
        return out

    def counts(self, numbers: np.ndarray) -> np.ndarray:
        """Training counts of sorted word numbers; 0 for -1."""
        out = np.zeros(len(numbers), np.int64)
        cuts = np.searchsorted(numbers, self.first)
        for s, path in self.paths.items():
            a, b = cuts[s], cuts[s + 1]
            if a < b:
                sums, at = _level(path, 2).sequences[1], numbers[a:b] - self.first[s]
                out[a:b] = (sums.select(at + 1) - sums.select(at)).astype(np.int64)
        return out

    def log_probability(self, counts: np.ndarray) -> np.ndarray:
        return np.log10((counts + 1) / (self.tokens + self.first[-1] + 1))


def shard_of_hash(hashes: np.ndarray, shards: int) -> np.ndarray:
    return ((hashes >> np.uint64(32)) * np.uint64(shards) >> np.uint64(32)).astype(np.int64)


@dataclass
class Contexts:
    """Levels two and three: a file per shard, and the back-off logarithms of the common words, which lie in many."""

    paths: dict[int, str]
    common_back_off: np.ndarray


def _back_off(kinds: np.ndarray, total: np.ndarray) -> np.ndarray:
    """log10 of the share that discounts leave to shorter contexts; all of it where nothing ever followed."""
    return np.log10(np.where(total > 0, DISCOUNT * kinds / np.maximum(total, 1), 1.0))


def train(documents: DataFrame, folder: str) -> tuple[Vocabulary, Contexts]:
    """Count all words, pairs and triples of ``documents`` and write the levels, whose files the result lists.

    Pairs are numbered in 64 bits, which is enough for 4 billion distinct words; more raise an error.
    """
    shards = default_blocks(documents)

    def write_words(shard: int, parts: list) -> dict:
        hashes, counts = _merged([_values(k) for k, _ in parts], [_counts(c) for _, c in parts])
        path = Level.write(folder, f"words-{shard}", [hashes, np.concatenate(([0], np.cumsum(counts)))], np.empty(0, "<u2"))
        often = np.flatnonzero(counts * COMMON > counts.sum())
        return {"shard": shard, "path": path, "words": len(hashes), "tokens": int(counts.sum()),
                "places": often.tolist(), "counts": counts[often].tolist()}

    files = stored(_build(_count_words(documents, shards), shards, write_words, "shard long, path string, words long, "
                          "tokens long, places array<long>, counts array<long>"), "words")
    listed = files.drop("places", "counts").collect()
    sizes, tokens = np.zeros(shards, np.int64), sum(f.tokens for f in listed)
    sizes[[f.shard for f in listed]] = [f.words for f in listed]
    first = np.concatenate(([0], np.cumsum(sizes)))
    if first[-1] >= 1 << 32:
        raise ValueError(f"{first[-1]} distinct words are too many to number their pairs in 64 bits")
    often = files.select("shard", F.explode(F.arrays_zip("places", "counts")).alias("word")).where(F.col("word.counts") * COMMON > tokens)
    common = np.array(sorted(int(first[r.shard]) + r.places for r in often.select("shard", "word.places").collect()), np.int64)
    words = Vocabulary(shards, {f.shard: f.path for f in listed}, first, tokens, common)
    v = words.size

    def write_contexts(shard: int, parts: list) -> dict:
        pairs = [_values(p) for p, _, _ in parts]
        starts = np.cumsum([0, *map(len, pairs)])
        place, after = np.divmod(np.concatenate([_values(t) for _, t, _ in parts]).astype(np.int64), v + 1)
        place += np.repeat(starts[:-1], [len(c) // 4 for _, _, c in parts])
        pair, triple, counts = _grouped(np.concatenate(pairs)[place], after, np.concatenate([_counts(c) for *_, c in parts]), v + 1)
        at, after = np.divmod(triple.astype(np.int64), v + 1)
        word, second = np.divmod(pair.astype(np.int64), v)
        context, word_at, kinds = np.unique(word, return_inverse=True, return_counts=True)
        total, pair_count = words.counts(context), np.bincount(at, counts, len(pair))
        followed = after > 0
        at, after, counts = at[followed], after[followed] - 1, counts[followed]
        next_total, next_kinds = np.bincount(at, counts, len(pair)), np.bincount(at, minlength=len(pair))
        path = Level.write(folder, f"contexts-{shard}", [
            context, np.concatenate(([0], np.cumsum(kinds))), word_at * v + second,
            np.concatenate(([0], np.cumsum(next_kinds))), at * v + after,
        ], _quantised(np.concatenate((
            _back_off(kinds, total), np.log10((pair_count - DISCOUNT) / total[word_at]),
            _back_off(next_kinds, next_total), np.log10((counts - DISCOUNT) / next_total[at])))))
        shared = np.isin(context, common)
        return {"shard": shard, "path": path, "words": context[shared].tolist(), "kinds": kinds[shared].tolist()}

    files = stored(_build(_count_triples(documents, words), shards, write_contexts,
                          "shard long, path string, words array<long>, kinds array<long>"), "contexts")
    found = files.select(F.explode(F.arrays_zip("words", "kinds")).alias("word"))
    kinds = dict(found.groupBy("word.words").agg(F.sum("word.kinds")).collect())
    back_off = _back_off(np.array([kinds[w] for w in common.tolist()], np.int64), words.counts(common))
    return words, Contexts({f.shard: f.path for f in files.select("shard", "path").collect()}, back_off)


def _find(sequence: EliasFano, targets: np.ndarray, start: np.ndarray | int = 0, stop: np.ndarray | None = None) -> np.ndarray:
    """Index of each target within its own range of the sequence; -1 where it is missing."""
    at = sequence.successor(targets, start, stop)
    inside = np.flatnonzero(at < (len(sequence) if stop is None else stop))
    out = np.full(len(targets), -1, np.int64)
    hit = inside[sequence.select(at[inside]) == targets[inside].astype(np.uint64)]
    out[hit] = at[hit]
    return out


def _powers(level: Level, first: int, places: np.ndarray) -> np.ndarray:
    return 10 ** (level.values[first + places] / -STEPS)


def probabilities(t: Tokens, words: Vocabulary, contexts: Contexts, number: np.ndarray, alone: np.ndarray) -> np.ndarray:
    """P(token | the two before it) of all tokens.  ``number`` and ``alone``, P(word), go with the distinct words."""
    v, kinds = words.size, len(t.hashes)
    pair, pair_at = t.pairs()
    # A text's first token has only the end mark before it; its triple is marked by a pair that does not exist.
    context = np.where(t.before == 0, len(pair), np.concatenate(([0], pair_at[:-1]))[:len(pair_at)])
    triple, triple_at = np.unique(context * kinds + t.codes, return_inverse=True)
    first, second = np.divmod(pair, kinds)
    shard = words.pair_shards(t.hashes, number, first, second)
    order = np.argsort(shard, kind="stable")
    cuts = np.searchsorted(shard[order], np.arange(words.shards + 1))
    context, word = np.divmod(triple, kinds)
    triple_order = np.argsort(np.append(shard, words.shards)[context], kind="stable")
    triple_cuts = np.searchsorted(np.append(shard, words.shards)[context[triple_order]], np.arange(words.shards + 1))
    seen, left = np.zeros(len(pair)), np.ones(len(pair))  # the discounted share of a pair, and its first word's back-off
    seen_next, left_next = np.zeros(len(triple)), np.ones(len(pair) + 1)
    found = np.full(len(pair), -1, np.int64)
    for s, path in contexts.paths.items():
        at = order[cuts[s]:cuts[s + 1]]
        at = at[number[first[at]] >= 0]
        if not len(at):
            continue
        level = _level(path, 5)
        known, pointers, pairs, next_pointers, triples = level.sequences
        # Pairs are sorted by their first word, so each of these is looked up once.
        heads, head_at = np.unique(number[first[at]], return_inverse=True)
        place = _find(known, heads)[head_at]
        at, place = at[place >= 0], place[place >= 0]
        left[at] = _powers(level, 0, place)
        at, place = at[number[second[at]] >= 0], place[number[second[at]] >= 0]
        index = _find(pairs, place * v + number[second[at]], pointers.select(place).astype(np.int64),
                      pointers.select(place + 1).astype(np.int64))
        at, index = at[index >= 0], index[index >= 0]
        found[at] = index
        seen[at] = _powers(level, len(known), index)
        left_next[at] = _powers(level, len(known) + len(pairs), index)
        at = triple_order[triple_cuts[s]:triple_cuts[s + 1]]
        at = at[(found[context[at]] >= 0) & (number[word[at]] >= 0)]
        index = found[context[at]]
        place = _find(triples, index * v + number[word[at]], next_pointers.select(index).astype(np.int64),
                      next_pointers.select(index + 1).astype(np.int64))
        seen_next[at[place >= 0]] = _powers(level, len(known) + 2 * len(pairs), place[place >= 0])
    shared = np.flatnonzero(np.isin(number, words.common)[first])
    left[shared] = 10 ** contexts.common_back_off[np.searchsorted(words.common, number[first[shared]])]
    by_pair = seen + left * alone[second]
    return seen_next[triple_at] + left_next[context][triple_at] * by_pair[pair_at]


def score(documents: DataFrame, words: Vocabulary, contexts: Contexts) -> DataFrame:
    """doc_id, n_tokens, n_known, train_tokens, base_score (words alone) and score (words in context), in log10.

    A null text is empty: its only token is the end mark.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in slices(batch["text"], _SLICE):
                t, n = tokens_of(batch["text"][a:b]), b - a
                number = words.numbers(t.hashes)
                order = np.argsort(number, kind="stable")
                counts = np.empty(len(number), np.int64)
                counts[order] = words.counts(number[order])
                alone = words.log_probability(counts)
                value = np.log10(probabilities(t, words, contexts, number, 10 ** alone))
                columns = [np.bincount(t.doc, minlength=n), np.bincount(t.doc, counts[t.codes] > 0, n).astype(np.int64),
                           np.full(n, words.tokens), np.bincount(t.doc, alone[t.codes], n), np.bincount(t.doc, value, n)]
                yield pa.RecordBatch.from_arrays([batch["doc_id"][a:b], *map(pa.array, columns)],
                                                 ["doc_id", "n_tokens", "n_known", "train_tokens", "base_score", "score"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, "doc_id long, n_tokens long, n_known long, train_tokens long, base_score double, score double")
