"""Write web captures to WARC archives and read them back in byte ranges.

Every record is one gzip member, as the WARC standard asks. An archive of any size is read by
many tasks: each takes a byte range, looks for the gzip magic number, inflates the start of
every candidate and accepts it only if a WARC header follows. A task owns the records that
start inside its range and reads on past its end to finish the last one.
"""

from __future__ import annotations

import base64
import datetime as dt
import hashlib
import re
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.session import stage

MAGIC = b"\x1f\x8b\x08"
RANGE_BYTES = 32 << 20
# Rows returned to Spark at once, counted in payload bytes.
BATCH_BYTES = 16 << 20

READ_SCHEMA = (
    "record_id string, record_type string, target_uri string, refers_to string, "
    "payload_bytes long, payload_digest string, payload binary"
)


def mark_revisits(captures: DataFrame, min_bytes: int = 1000) -> DataFrame:
    """Adds ``refers_to`` to captures (``capture_id`` long, ``url``, ``payload`` binary).

    Of captures with equal payloads of at least ``min_bytes``, the one with the largest id
    holds the payload and the others refer to it. Smaller payloads, captures without an id
    and repeated rows of the largest id refer to nothing. Null payloads count as empty.

    Payloads are compared by digest over ids only, so a page captured a billion times moves
    a billion short rows, which adaptive execution splits; payloads themselves are shuffled
    only when there are too many revisits to broadcast. Other columns are passed through, whatever
    their names, but for one named ``refers_to``.
    """
    columns = [c for c in captures.columns if c != "refers_to"]
    # Packed, so that their names can't clash with those of the digests.
    packed = F.struct(F.lit(0), *(F.col(f"`{c}`") for c in columns if c not in ("capture_id", "payload"))).alias("row")
    captures = captures.select("capture_id", F.coalesce("payload", F.lit(b"")).alias("payload"), packed)
    captures = captures.withColumn("digest", F.sha1("payload"))
    large = captures.where(F.octet_length("payload") >= min_bytes).select("capture_id", "digest")
    holders = stage(
        large.groupBy("digest").agg(F.max("capture_id").alias("refers_to"), F.count("*").alias("n")).where("n > 1").drop("n"),
        "payload-holders",
    )
    revisits = stage(
        large.join(holders, "digest").where("capture_id <> refers_to").distinct(), "revisits"
    )
    marked = captures.join(revisits, ["capture_id", "digest"], "left")
    return marked.select(*(F.col(c if c in ("capture_id", "payload") else f"row.`{c}`") for c in columns), "refers_to")


def _header_value(text: str) -> str:
    """Header lines end at a line break, so control characters are percent-encoded."""
    return re.sub(r"[\x00-\x1f\x7f]", lambda m: f"%{ord(m[0]):02X}", text)


def _record(capture_id, url, payload: bytes, refers_to, date: str) -> bytes:
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    head = [
        "WARC/1.1",
        f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: <urn:capture:{'' if capture_id is None else capture_id}>",
        f"WARC-Date: {date}",
        f"WARC-Payload-Digest: sha1:{digest}",
        "Content-Type: application/http;msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    if url is not None:
        head.append(f"WARC-Target-URI: {_header_value(url)}")
    if refers_to is not None:
        head.append("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")
        head.append(f"WARC-Refers-To: <urn:capture:{refers_to}>")
    pack = zlib.compressobj(level=3, wbits=31)
    return pack.compress("\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n") + pack.flush()


def write_archives(captures: DataFrame, path: str, date: dt.datetime | None = None) -> None:
    """Writes one WARC record per capture (see :func:`mark_revisits`) to archives under ``path``.

    The archives go through Spark's own file writer, so they can lie in any store that Spark
    reaches and a lost or repeated task leaves no half-written archive. That writer ends each
    row with a separator: here a zero byte, which is also the last byte of every gzip member
    under 16 MiB and is left out of those rows. After a longer member it is padding, which
    gzip readers skip.
    """
    stamp = (date or dt.datetime.now(dt.timezone.utc)).strftime("%Y-%m-%dT%H:%M:%SZ")

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                part = batch.slice(start, 500)
                members = [_record(*row, stamp) for row in zip(*(c.to_pylist() for c in part.columns))]
                yield pa.record_batch([pa.array([m.removesuffix(b"\0") for m in members], pa.binary())], ["member"])

    (
        captures.select("capture_id", "url", "payload", "refers_to")
        .mapInArrow(records, "member binary")
        .select(F.col("member").cast("string"))
        .write.option("lineSep", "\0")
        .text(path)
    )


def _inflate(data: memoryview, more) -> tuple[bytes, int] | None:
    """One WARC record from the gzip member at the start of ``data`` and the bytes it took.

    ``more(n)`` gives what follows the first ``n`` bytes. None if no WARC record starts here.
    """
    unpack = zlib.decompressobj(wbits=31)
    # Near the end of a range there may be too little to tell a record by.
    first = data[:4096] if len(data) >= 4096 else bytes(data) + more(len(data))
    try:
        out = [unpack.decompress(first, 16)]
        if not out[0].startswith(b"WARC/"):
            return None
        out.append(unpack.decompress(unpack.unconsumed_tail))
        taken = len(first)
        while not unpack.eof:
            piece = data[taken : taken + (1 << 20)] or more(taken)
            if not piece:
                return None
            taken += len(piece)
            out.append(unpack.decompress(piece))
    except zlib.error:
        return None
    return b"".join(out), taken - len(unpack.unused_data)


def _parse(record: bytes, with_payload: bool) -> tuple | None:
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = {}
    for line in head.decode("utf-8", "replace").split("\r\n")[1:]:
        name, _, value = line.partition(":")
        fields[name.strip().lower()] = value.strip()
    block = rest[: int(fields.get("content-length", len(rest)))]
    kind = fields.get("warc-type")
    http, payload = b"", block
    if fields.get("content-type", "").startswith("application/http"):
        http, _, payload = block.partition(b"\r\n\r\n")
    if kind == "revisit":
        length = re.search(rb"(?im)^content-length:\s*(\d+)", http)
        size, payload = int(length[1]) if length else None, None
        digest = fields.get("warc-payload-digest", "").removeprefix("sha1:")
        digest = base64.b32decode(digest).hex() if digest else None
    else:
        size, digest = len(payload), hashlib.sha1(payload).hexdigest()
    return (
        fields.get("warc-record-id"), kind, fields.get("warc-target-uri"), fields.get("warc-refers-to"),
        size, digest, payload if with_payload else None,
    )


def read_archives(spark: SparkSession, path: str, with_payload: bool = True, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """All records of the WARC archives under ``path``, one row each.

    ``payload_digest`` is the SHA-1 of the payload in hexadecimal. It is computed from the
    payload, and for revisits, which have none, taken from their header, as is their length.
    Ranges are read with the file systems of Arrow (local and mounted folders, HDFS, S3, GCS).
    Bytes that belong to no WARC record are skipped. An archive that is itself stored inside
    a record without compression can be mistaken for records when a range starts within it.
    """
    files = spark.read.format("binaryFile").load(path).select("path", "length").where("length > 0")
    ranges = files.select("path", "length", F.explode(F.sequence(F.lit(0), F.col("length") - 1, F.lit(range_bytes))).alias("start"))
    schema = pa.schema([
        ("record_id", pa.string()), ("record_type", pa.string()), ("target_uri", pa.string()), ("refers_to", pa.string()),
        ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("payload", pa.binary()),
    ])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, held = [], 0
        for batch in batches:
            for name, length, start in zip(*(c.to_pylist() for c in batch.columns)):
                system, inner = fs.FileSystem.from_uri(re.sub(r"^file:/+", "file:///", name))
                with system.open_input_file(inner) as archive:
                    # Two bytes more: the magic number may lie across the end of the range.
                    data = memoryview(archive.read_at(min(range_bytes + 2, length - start), start))
                    raw, at = data.obj, 0
                    while 0 <= (at := raw.find(MAGIC, at)) < range_bytes:
                        found = _inflate(data[at:], lambda n: archive.read_at(1 << 20, start + at + n))
                        if found is None:
                            at += 1
                            continue
                        rows.append(_parse(found[0], with_payload))
                        at += found[1]
                        held += len(found[0]) if with_payload else 500
                        if held >= BATCH_BYTES:
                            yield pa.record_batch([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)
                            rows, held = [], 0
        if rows:
            yield pa.record_batch([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)

    # Ranges are tiny rows for much work: an explicit count keeps Spark from merging them.
    return ranges.repartition(max(1, ranges.count())).mapInArrow(scan, READ_SCHEMA)
