"""Drop lines that many documents repeat, such as menus, notices and boilerplate.

Lines become hashes dealt out by range of hash, document and position, so even a line that a
third of all documents contain is spread over many tasks. Each task reads its range in order
and finds the runs of equal hashes. What comes back is a compressed bitmap per document that
says which lines stay; texts are only touched when a caller applies it.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tillroll.llm.stored_rows import stored
from tillroll.session import stage

# Rows of one run of equal lines that a task holds before it passes them on.
RUN_ROWS = 50_000
# Bytes of line bitmaps that are broadcast at once, with what a row takes besides its bitmap.
BROADCAST_BYTES = 32 << 20
ROW_BYTES = 64
LINE = "high long, low long, doc long, text_hash long, position int, n_lines int"
KEY = ["high", "low"]
ORDER = ["high", "low", "doc", "text_hash", "position"]


def line_key(line: bytes) -> bytes:
    """What makes lines equal: ASCII white space at both ends and the case of A-Z don't count."""
    return line.strip().lower()


# Rows are told apart by id and text, as ids may repeat; a null id is the least.
IDENTITY = {"doc": lambda: F.coalesce("doc_id", F.lit(-(2**63))), "text_hash": lambda: F.xxhash64("text")}


def _hash_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        digests, owner, position, count = [], [], [], []
        for i, text in enumerate(batch.column(2)):
            lines = (text.as_py() or "").encode().split(b"\n")
            for p, line in enumerate(lines):
                if key := line_key(line):
                    digests.append(xxhash.xxh3_128_digest(key))
                    owner.append(i)
                    position.append(p)
                    count.append(len(lines))
        pair = np.frombuffer(b"".join(digests), np.int64).reshape(-1, 2)
        doc, text_hash = (batch.column(c).take(pa.array(owner, pa.int32())) for c in (0, 1))
        yield pa.record_batch(
            [pa.array(pair[:, 0]), pa.array(pair[:, 1]), doc, text_hash, pa.array(position, pa.int32()), pa.array(count, pa.int32())],
            ["high", "low", "doc", "text_hash", "position", "n_lines"],
        )


def _repeated(min_documents: int):
    """Reads lines in order and returns those of runs over enough documents.

    Adds ``first`` (the run's first line) and ``cut``. The first and last run of a range may go
    on in the neighbouring ranges, and a very long one is passed on before its end: all their
    lines are returned with ``cut``, for a decision over all ranges.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        carry, opening, going = None, True, None
        for batch in batches:
            table = batch.to_pandas()
            carry = table if carry is None else pd.concat([carry, table], ignore_index=True)
            same = (carry[KEY] == carry[KEY].iloc[-1]).all(axis=1).to_numpy()
            done = len(carry) - int(same.sum())
            out, carry = carry.iloc[:done], carry.iloc[done:]
            if len(out):
                yield decide(out, opening, going)
                opening = False
            if len(carry) > RUN_ROWS:
                going = tuple(carry[KEY].iloc[0])
                yield flagged(carry, first=False, cut=True)
                carry = None
        if carry is not None and len(carry):
            yield flagged(carry, first=False, cut=True)

    def decide(rows: pd.DataFrame, opening: bool, going) -> pa.RecordBatch:
        starts = (rows[KEY] != rows[KEY].shift()).any(axis=1).to_numpy()
        number = np.cumsum(starts) - 1
        new_doc = starts | (rows["doc"] != rows["doc"].shift()).to_numpy()
        documents = np.bincount(number, weights=new_doc)
        cut = np.zeros(len(documents), bool)
        cut[0] = opening or going == tuple(rows[KEY].iloc[0])
        keep = (cut | (documents >= min_documents))[number]
        return flagged(rows[keep], first=starts[keep], cut=cut[number][keep])

    def flagged(rows: pd.DataFrame, first, cut) -> pa.RecordBatch:
        return pa.RecordBatch.from_pandas(rows.assign(first=first, cut=cut), preserve_index=False)

    return run


def _bitmaps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        maps = []
        for count, dropped in zip(batch.column(2).to_pylist(), batch.column(3)):
            keep = np.ones(count, bool)
            keep[dropped.values.to_numpy()] = False
            maps.append(zlib.compress(np.packbits(keep).tobytes()))
        yield pa.record_batch(
            [batch.column(0), batch.column(1), pa.array([len(d) for d in batch.column(3)], pa.int32()), pa.array(maps, pa.binary())],
            ["doc", "text_hash", "n_dropped", "keep"],
        )


def keep_bitmaps(documents: DataFrame, min_documents: int = 10, keep_first: bool = False) -> DataFrame:
    """Which lines of ``documents`` (``doc_id``, ``text``) stay, for documents that lose some.

    A line found in at least ``min_documents`` documents is dropped wherever it stands; with
    ``keep_first``, its first occurrence by ``doc_id`` and position stays. Empty lines always
    stay. Rows that repeat a ``doc_id`` count as one document.

    Returns ``doc`` (the id, the least long for null), ``text_hash``, ``n_dropped`` and
    ``keep``: a zlib-compressed bitmap, highest bit first, 1 for lines that stay.
    """
    lines = documents.select(*(of().alias(name) for name, of in IDENTITY.items()), "text").mapInArrow(_hash_lines, LINE)
    lines = stage(lines, "lines")
    spread = int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = lines.repartitionByRange(spread, *ORDER).sortWithinPartitions(*ORDER)
    runs = stage(ranged.mapInArrow(_repeated(min_documents), f"{LINE}, first boolean, cut boolean"), "repeated-lines")
    # At most two runs per range and one per RUN_ROWS lines are cut.
    cut = F.broadcast(runs.where("cut").select(*KEY).distinct())
    whole = runs.join(cut, KEY, "left_semi").groupBy(*KEY, "doc").agg(
        F.min(F.struct("text_hash", "position")).alias("at")
    ).groupBy(*KEY).agg(F.count("*").alias("documents"), F.min(F.struct("doc", "at.text_hash", "at.position")).alias("start"))
    here = F.struct("doc", "text_hash", "position")
    dropped = runs.join(F.broadcast(whole), KEY, "left").where(F.coalesce("documents", F.lit(min_documents)) >= min_documents)
    if keep_first:
        dropped = dropped.where(~F.coalesce(here == F.col("start"), F.col("first")))
    positions = dropped.groupBy("doc", "text_hash").agg(F.first("n_lines").alias("n_lines"), F.collect_set("position").alias("dropped"))
    return positions.mapInArrow(_bitmaps, "doc long, text_hash long, n_dropped int, keep binary")


@F.pandas_udf(StringType())
def _kept_text(text: pd.Series, keep: pd.Series) -> pd.Series:
    def kept(text, keep):
        if keep is None:
            return text
        lines = (text or "").split("\n")
        bits = np.unpackbits(np.frombuffer(zlib.decompress(keep), np.uint8), count=len(lines))
        return "\n".join(line for line, bit in zip(lines, bits) if bit)

    return pd.Series([kept(*pair) for pair in zip(text, keep)], dtype=object)


def _by_files(documents: DataFrame, maps: DataFrame, broadcast_bytes: int) -> list[tuple[DataFrame, DataFrame]]:
    """Deals ``documents`` into groups of whole files, each with the bitmaps of its rows.

    Bitmaps are marked for broadcast, so that no text is shuffled, unless those of a single group of
    files are far too many.
    """
    size = F.coalesce(F.sum(F.length("keep") + ROW_BYTES), F.lit(0)).alias("size")
    groups = -(-maps.agg(size).first()[0] // broadcast_bytes) or 1
    if groups == 1:
        return [(documents, F.broadcast(maps))]
    documents = stored(documents)
    group = F.pmod(F.xxhash64(documents.metadataColumn("_metadata")["file_path"]), F.lit(groups))
    places = documents.select(*(of().alias(name) for name, of in IDENTITY.items()), group.alias("group")).distinct()
    placed = stage(maps.join(places, list(IDENTITY)), "placed-bitmaps")
    sizes = {r["group"]: r["size"] for r in placed.groupBy("group").agg(size).collect()}
    parts = []
    for n in range(groups):
        mine = placed.where(F.col("group") == n).drop("group")
        parts.append((documents.where(group == n), F.broadcast(mine) if sizes.get(n, 0) <= 8 * broadcast_bytes else mine))
    return parts


def drop_repeated_lines(
    documents: DataFrame, min_documents: int = 10, keep_first: bool = False, broadcast_bytes: int = BROADCAST_BYTES
) -> DataFrame:
    """``documents`` without the lines that :func:`keep_bitmaps` drops, and ``n_dropped``.

    The lines that stay are joined by line feeds; a document that loses all of its lines stays
    with an empty text. A null text stays null. Other columns are passed through, whatever their
    names, but for one named ``n_dropped``.
    """
    maps = stage(keep_bitmaps(documents, min_documents, keep_first), "keep-bitmaps")
    others = [c for c in documents.columns if c not in ("text", "n_dropped")]
    # Packed, so that their names can't clash with those of the bitmaps.
    packed = F.struct(F.lit(0), *(F.col(f"`{c}`") for c in others)).alias("row")
    joined = None
    for rows, mine in _by_files(documents, maps, broadcast_bytes):
        part = rows.select(packed, "text", *(of().alias(name) for name, of in IDENTITY.items())).join(mine, list(IDENTITY), "left")
        joined = part if joined is None else joined.union(part)
    return joined.select(
        *(_kept_text("text", "keep").alias("text") if c == "text" else F.col(f"row.`{c}`") for c in documents.columns if c != "n_dropped"),
        F.coalesce("n_dropped", F.lit(0)).cast("long").alias("n_dropped"),
    )
