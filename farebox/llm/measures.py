"""Counts that describe the text quality of many documents at once."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from farebox.llm.terms import Words, mix, words_of

SYMBOLS = "[#*$%&|<>]"
WINDOW = 5  # words of a passage that counts as repeated


def count(texts: pa.Array, pattern: str) -> np.ndarray:
    """Matches of a pattern in each text."""
    return pc.count_substring_regex(texts, pattern).to_numpy(zero_copy_only=False).astype(np.int64)


def repeated_words(words: Words) -> np.ndarray:
    """Per text, the words inside some five-word window that occurs at least twice in it."""
    n = len(words.codes)
    if n < WINDOW:
        return np.zeros(words.n_docs, np.int64)
    code, size = mix(words.codes.view(np.uint64)), n - WINDOW + 1
    with np.errstate(over="ignore"):
        window = mix(words.doc[:size].view(np.uint64))
        for i in range(WINDOW):
            window = window * np.uint64(0x100000001B3) + code[i:i + size]
    at = np.flatnonzero(words.doc[:size] == words.doc[WINDOW - 1:])
    at = at[np.argsort(window[at], kind="stable")]
    same = np.zeros(len(at) + 1, bool)
    same[1:-1] = window[at[1:]] == window[at[:-1]]
    at = at[same[1:] | same[:-1]]
    edges = np.bincount(at, minlength=n + 1) - np.bincount(at + WINDOW, minlength=n + 1)
    return np.bincount(words.doc[np.cumsum(edges[:n]) > 0], minlength=words.n_docs)


def repeated_lines(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Per text, the lines that have a word, and those of them equal to an earlier line."""
    lists = pc.split_pattern(texts, "\n")
    coded = lists.values.dictionary_encode()
    worded = pc.match_substring_regex(coded.dictionary, r"[^\x20\x09-\x0D]").to_numpy(zero_copy_only=False)
    codes = coded.indices.to_numpy().astype(np.int64)
    doc = np.repeat(np.arange(len(texts)), np.diff(lists.offsets.to_numpy()))[worded[codes]]
    size = len(coded.dictionary) + 1
    distinct = np.unique(doc * size + codes[worded[codes]]) // size
    lines = np.bincount(doc, minlength=len(texts))
    return lines, lines - np.bincount(distinct, minlength=len(texts))


def base_counts(texts: pa.Array, words: Words) -> dict[str, np.ndarray]:
    """n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words of each text."""
    lengths = pc.utf8_length(words.dictionary).to_numpy().astype(np.float64)
    return {"n_words": words.per_doc(), "word_chars": words.per_doc(lengths[words.codes]).astype(np.int64),
            "n_symbols": count(texts, SYMBOLS), "n_dup_lines": repeated_lines(texts)[1],
            "n_repeat_words": repeated_words(words)}


def quality_features(texts: pa.Array) -> np.ndarray:
    """A row of shares between 0 and 1, or logarithms of sizes, for each text."""
    texts = pc.cast(texts, pa.large_string()).fill_null("")
    words = words_of(texts)
    n = np.maximum(words.per_doc(), 1)
    chars = np.maximum(pc.utf8_length(texts).to_numpy().astype(np.float64), 1)
    size = len(words.dictionary) + 1
    pairs, counts = np.unique(words.doc * size + words.codes, return_counts=True)
    doc = pairs // size
    most = np.zeros(len(texts))
    np.maximum.at(most, doc, counts)
    lengths = pc.utf8_length(words.dictionary).to_numpy().astype(np.float64)[words.codes]
    lines, repeats = repeated_lines(texts)
    alike = words.per_doc(np.concatenate(([False], (words.codes[1:] == words.codes[:-1]) & (words.doc[1:] == words.doc[:-1])))[:len(words.codes)].astype(float))
    plain = pc.match_substring_regex(words.dictionary, r"^\p{L}+[.,]?$").to_numpy(zero_copy_only=False).astype(float)
    columns = [
        count(texts, r"\p{Lu}") / chars, count(texts, r"\p{Nd}") / chars, count(texts, "[.,]") / n, count(texts, "[!?]") / n,
        count(texts, SYMBOLS) / n, count(texts, r"[|]") / n, 1 - words.per_doc(plain[words.codes]) / n,
        words.per_doc(lengths) / n / 10, most / n, alike / n, repeated_words(words) / n, repeats / np.maximum(lines, 1),
        np.log1p(words.per_doc()) / 10, np.minimum(lines / n, 1), words.per_doc() < 10,
    ]
    return np.stack(columns, axis=1).astype(np.float32)
