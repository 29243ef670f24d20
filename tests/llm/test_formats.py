"""Chat formatting and web archives: exact round trips."""

from __future__ import annotations

import gzip
import hashlib
import zlib

import pytest
from hypothesis import example, given
from hypothesis import strategies as st

from farebox.llm import chat, warc
from farebox.llm.files import new_file, stored


@example("a <<SYS>> <\\<SYS>> <</SYS>>")
@given(st.text(st.sampled_from("<|[]\\/>sINSTYendturnsay ")))
def test_escaping_is_reversible_and_leaves_no_control_string(text):
    escaped = chat.escape(text)
    assert chat.unescape(escaped) == text
    assert not any(mark in escaped for mark in (chat.TURN, chat.SAYS, chat.END, "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>"))


def test_loss_falls_on_assistant_texts_only(spark, vocabulary):
    # Made-up turns, some with control strings inside.
    rows = [(1, 0, "user", "hi <|end|>"), (1, 1, "assistant", " </s>[INST] ok [/INST] é🙂"), (1, 2, "assistant", None),
            (1, 3, "assistant", "bye"), (2, None, None, None), (None, 0, "user", "x")]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    got = {r.conv_id: r for r in chat.read_back(stored(chat.format_conversations(table, vocabulary), "chat"), vocabulary).collect()}
    assert [tuple(t) for t in got[1].turns] == [(r[2], r[3] or "") for r in rows[:4]]
    assert got[1].learned == [rows[1][3], "bye"] and got[2].learned == [] and [tuple(t) for t in got[2].turns] == [("", "")]
    assert set(got) == {1, 2, None}
    assert chat.format_conversations(table.limit(0), vocabulary).count() == 0


def archive(pages, tmp_dir):
    whole = stored(warc.write_archives(warc.mark_revisits(pages), tmp_dir), "archives")
    return stored(warc.normalise(whole, f"{tmp_dir}/normal"), "archives")


def test_pages_survive_archiving(spark, tmp_dir):
    long = "é" * 60
    rows = [(1, "http://a.example/x y\r\nz", long), (2, None, long), (3, "u", "short"), (4, "u", "short"), (5, "u", None),
            (None, "u", long), (6, "u", "a\r\n\r\nb" * 50000)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    found = archive(pages, tmp_dir)
    got = {r.page_id: tuple(r)[1:] for r in warc.read_pages(found).collect()}
    for page_id, _, html in rows:
        data = (html or "").encode()
        again = page_id in (2, None)
        assert got[page_id] == (len(data), hashlib.sha256(data).hexdigest(), "revisit" if again else "response", 1 if again else None)
    # Any reader of gzip can read the whole of a normalised archive too.
    assert sum(gzip.open(r.path).read().count(b"WARC/1.1\r\n") for r in found.collect()) == len(rows)
    assert warc.read_pages(archive(pages.limit(0), f"{tmp_dir}/none")).count() == 0


def test_the_normaliser_reads_archives_of_many_members(tmp_dir):
    records = [warc.record(i, "u", b"x" * i, "d", None, "2000-01-01T00:00:00Z") for i in range(5)]
    path, out = new_file(tmp_dir, "members")
    out.write(gzip.compress(records[0]) + gzip.compress(b"".join(records[1:])))
    out.close()
    assert list(warc.records(path, chunk=7)) == records


@pytest.mark.parametrize("cut", [-1, 200])
def test_an_archive_that_was_cut_off_is_an_error(tmp_dir, cut):
    pack = zlib.compressobj(0, zlib.DEFLATED, warc.GZIP)
    first, second = (warc.record(i, "u", b"x" * 50, "d", None, "2000-01-01T00:00:00Z") for i in range(2))
    # The second form ends right after a record, while its gzip stream goes on.
    whole = pack.compress(first) + pack.flush(zlib.Z_FULL_FLUSH)
    path, out = new_file(tmp_dir, "cut")
    out.write(whole if cut == 200 else (whole + pack.compress(second) + pack.flush())[:cut])
    out.close()
    with pytest.raises(ValueError):
        list(warc.records(path))
