"""Encoders against the tokenizers library, token files, packing."""

from __future__ import annotations

import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from farebox.llm import bpe, packing, token_files
from farebox.llm.eliasfano import EliasFano
from farebox.llm.encoding import shared_encoder
from farebox.llm.files import stored
from tests.llm.conftest import TEXTS

ODD_TEXT = st.text(st.one_of(st.sampled_from(" \n\t.,'stré漢a1🙂 \x85"), st.characters(codec="utf-8")), max_size=40)


@settings(max_examples=60, deadline=None)
@given(texts=st.lists(st.one_of(st.none(), ODD_TEXT), max_size=5))
def test_encoders_agree_with_the_library(vocabulary, tokenizer, texts):
    want = [tokenizer.encode(t or "", add_special_tokens=False).ids for t in texts]
    codec = bpe.shared_codec(vocabulary)
    for encoder in (shared_encoder(vocabulary), codec.pieces):
        ids, offsets = encoder.encode(pa.array(texts, pa.string()))
        assert [ids[a:b].tolist() for a, b in zip(offsets, offsets[1:])] == want
    assert codec.decode(ids, offsets) == [tokenizer.decode(w, skip_special_tokens=False) for w in want]


def test_decoding_bytes_that_are_no_text(vocabulary, tokenizer):
    ids = np.array([tokenizer.encode("é").ids[0], 200, 201, 5])
    for i in range(4):
        got = bpe.shared_codec(vocabulary).decode(ids[i:], np.array([0, 4 - i]))
        assert got == [tokenizer.decode(ids[i:].tolist(), skip_special_tokens=False)]


@settings(max_examples=60, deadline=None)
@given(values=st.lists(st.integers(0, 2 ** 63), max_size=80), targets=st.lists(st.integers(0, 2 ** 63), min_size=1, max_size=9))
def test_elias_fano_selects_and_finds_successors(values, targets):
    values = np.sort(np.array(values, np.uint64))
    sequence, _ = EliasFano.from_buffer(memoryview(EliasFano.encode(values).to_bytes()))
    assert (sequence.select(np.arange(len(values))) == values).all()
    assert (sequence.successor(np.array(targets, np.uint64)) == np.searchsorted(values, np.array(targets, np.uint64))).all()


def test_token_files_give_back_every_document(spark, documents, vocabulary, tokenizer, tmp_dir):
    got = token_files.read_token_files(token_files.write_token_files(documents, tmp_dir, vocabulary)).collect()
    rows = sorted(((r.doc_id, r.text) for r in documents.collect()), key=lambda r: (r[0] is not None, r[0] or 0))
    ids = {(k, t): tokenizer.encode(t or "", add_special_tokens=False).ids + [0] for k, t in rows}
    want = sorted((-1 if k is None else k, len(v), zlib.crc32(np.array(v, "<u4").tobytes())) for (k, t), v in ids.items())
    assert sorted((-1 if r.key is None else r.key, r.n_tokens, r.ids_crc32) for r in got) == want
    starts = sorted((r.start, r.n_tokens) for r in got)
    assert all(a + n == b for (a, n), (b, _) in zip(starts, starts[1:])) and starts[0][0] == 0


def test_empty_tables(spark, documents, vocabulary, tmp_dir):
    none = documents.limit(0)
    assert token_files.read_token_files(token_files.write_token_files(none, tmp_dir, vocabulary)).count() == 0
    assert packing.place_pieces(stored(packing.cut_documents(none, vocabulary, 16, 2), "pieces"), 16).count() == 0


def test_packing_keeps_every_piece_and_joins_sequences(spark, documents, vocabulary, tokenizer):
    pieces = stored(packing.cut_documents(documents, vocabulary, 16, end_id=2), "pieces")
    places = packing.place_pieces(pieces, 16)
    by = defaultdict(list)
    for r in places.collect():
        by[r.sequence_id].append((r.offset, r.length))
    for parts in by.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= 16
    total = sum(len(tokenizer.encode(t or "", add_special_tokens=False).ids) + 1 for t in [*TEXTS, "no id", "id used twice"])
    assert sum(len(r.ids) // 4 for r in packing.sequences(pieces, places).collect()) == total


@pytest.mark.parametrize("seed", range(4))
def test_sweeps_pack_as_well_as_one_by_one_best_fit(seed):
    rng = np.random.default_rng(seed)
    lengths = np.sort(rng.integers(1, (1025, 300, 40, 700)[seed], 3000))[::-1]
    gaps: list[int] = []
    bins = 0
    for length in lengths.tolist():
        fit = min((g for g in gaps if g >= length), default=None)
        if fit is None:
            bins, fit = bins + 1, 1024
        else:
            gaps.remove(fit)
        gaps.append(fit - length)
    placed = packing.sweep(dict(zip(*(x.tolist() for x in np.unique(lengths, return_counts=True)))), 1024)
    used = max(first + -(-n // each) for _, _, n, each, first, _ in placed)
    assert sum(p[2] for p in placed) == 3000 and used <= bins * 1.01 + 1
