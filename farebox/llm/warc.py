"""Web archives: write pages as WARC files, normalise whole-file gzip, and read records through an offset index.

Many tools compress an archive as one gzip stream, which can only be read from its start.  The normaliser inflates
such a stream once, writes every record as a gzip member of its own, and puts each member's place in an index file
beside the archive.
"""

from __future__ import annotations

import hashlib
import re
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.llm.files import new_file, open_input
from farebox.llm.ordering import default_blocks

GZIP = 31  # zlib's window setting for gzip members
HTTP = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def mark_revisits(pages: DataFrame, least_bytes: int = 100) -> DataFrame:
    """page_id, url, payload, digest and refers_to of every page.

    Pages with equal payloads of at least ``least_bytes`` refer to the one with the smallest page_id.  A null html
    is an empty payload.  A page with a null page_id refers to another but is never referred to.
    """
    rows = pages.select(F.col("page_id").cast("long"), "url", F.coalesce("html", F.lit("")).cast("binary").alias("payload")) \
        .withColumn("digest", F.sha2("payload", 256))
    first = rows.where(F.octet_length("payload") >= least_bytes).groupBy("digest").agg(
        F.min("page_id").alias("first"), F.count("*").alias("n")).where("n > 1")
    return rows.join(first.drop("n"), "digest", "left").select(
        "page_id", "url", "payload", "digest", F.when(~F.col("page_id").eqNullSafe(F.col("first")), F.col("first")).alias("refers_to"))


def record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None, date: str) -> bytes:
    """One WARC record; a revisit keeps the payload's digest and length but not the payload."""
    kind = "response" if refers_to is None else "revisit"
    body = HTTP + (payload if refers_to is None else b"")
    fields = {"WARC-Type": kind, "WARC-Record-ID": f"<urn:page:{'' if page_id is None else page_id}>", "WARC-Date": date,
              "WARC-Target-URI": re.sub(r"\s", "%20", url or "about:blank"), "WARC-Payload-Digest": f"sha256:{digest}",
              "WARC-Payload-Length": len(payload), "Content-Type": "application/http;msgtype=response",
              "Content-Length": len(body)}
    if refers_to is not None:
        fields |= {"WARC-Refers-To": f"<urn:page:{refers_to}>", "WARC-Profile": REVISIT_PROFILE}
    head = "".join(f"{k}: {v}\r\n" for k, v in fields.items())
    return b"WARC/1.1\r\n" + head.encode() + b"\r\n" + body + b"\r\n\r\n"


def parse_record(data: bytes) -> tuple[dict[str, str], bytes]:
    """Header fields, with names in lower case, and the block."""
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode("utf-8", "replace").split("\r\n")[1:])
    fields = {k.lower(): v for k, v in fields.items()}
    return fields, rest[:int(fields["content-length"])]


def write_archives(marked: DataFrame, folder: str, date: str = "2000-01-01T00:00:00Z") -> DataFrame:
    """Write the rows of ``mark_revisits`` as archives of one gzip stream each; returns their paths."""
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path, out, pack = None, None, zlib.compressobj(6, zlib.DEFLATED, GZIP)
        for batch in batches:
            for row in zip(*(batch[c] for c in ("page_id", "url", "payload", "digest", "refers_to"))):
                if out is None:
                    path, out = new_file(folder, "pages.warc.gz")
                out.write(pack.compress(record(*(v.as_py() for v in row), date)))
        if out is not None:
            out.write(pack.flush())
            out.close()
            yield pa.RecordBatch.from_pydict({"path": [path]})

    return marked.mapInArrow(write, "path string")


def records(path: str, chunk: int = 1 << 20) -> Iterator[bytes]:
    """The whole records of an archive, inflated in one pass.  Several gzip members may follow each other."""
    held, need, within = bytearray(), None, False  # within: a gzip member has begun and not ended
    unpack = zlib.decompressobj(GZIP)
    with open_input(path) as source:
        while data := source.read(chunk):
            while data:
                held += unpack.decompress(data)
                data, within = unpack.unused_data, not unpack.eof
                if unpack.eof:
                    unpack = zlib.decompressobj(GZIP)
            while True:
                if need is None:
                    end = held.find(b"\r\n\r\n")
                    length = re.search(rb"(?i)\r\ncontent-length:\s*(\d+)", held[:end + 2]) if end >= 0 else None
                    if end >= 0 and not length:
                        raise ValueError(f"{path} has a record without Content-Length")
                    need = end + 8 + int(length[1]) if length else None
                if need is None or len(held) < need:
                    break
                yield bytes(held[:need])
                del held[:need]
                need = None
    if held or need or within:
        raise ValueError(f"{path} is cut off")


def normalise(archives: DataFrame, folder: str) -> DataFrame:
    """Rewrite archives record by record; returns path and index path of each new archive.

    An index line holds a member's offset, its length and the record's id.
    """
    def rewrite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for old in batch["path"].to_pylist():
                path, out = new_file(folder, "pages.warc.gz")
                lines, at = [], 0
                for data in records(old):
                    pack = zlib.compressobj(6, zlib.DEFLATED, GZIP)
                    member = pack.compress(data) + pack.flush()
                    out.write(member)
                    lines.append(f"{at} {len(member)} {parse_record(data)[0]['warc-record-id']}\n")
                    at += len(member)
                out.close()
                index, beside = new_file(folder, "pages.index")
                beside.write("".join(lines).encode())
                beside.close()
                yield pa.RecordBatch.from_pydict({"path": [path], "index": [index]})

    return archives.repartition(default_blocks(archives)).mapInArrow(rewrite, "path string, index string")


def read_pages(archives: DataFrame) -> DataFrame:
    """Every record, each read by its index entry: page_id, payload_bytes, payload_digest, record_type, refers_to.

    A response's length and digest are those of the payload found; a revisit's are those its header states.
    """
    def page(value: str | None) -> int | None:
        return int(value[len("<urn:page:"):-1]) if value and value != "<urn:page:>" else None

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, index in zip(batch["path"].to_pylist(), batch["index"].to_pylist()):
                with open_input(index) as f:
                    places = [line.split(b" ", 2)[:2] for line in f.read().splitlines()]
                rows = []
                with open_input(path) as f:
                    for at, length in places:
                        fields, block = parse_record(zlib.decompress(f.read_at(int(length), int(at)), GZIP))
                        size, digest = int(fields["warc-payload-length"]), fields["warc-payload-digest"].removeprefix("sha256:")
                        if fields["warc-type"] == "response":
                            payload = block.partition(b"\r\n\r\n")[2]
                            size, digest = len(payload), hashlib.sha256(payload).hexdigest()
                        rows.append((page(fields["warc-record-id"]), size, digest, fields["warc-type"], page(fields.get("warc-refers-to"))))
                kinds = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64()]
                yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], k) for i, k in enumerate(kinds)],
                                                 ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"])

    return archives.repartition(default_blocks(archives)).mapInArrow(
        read, "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long")
