"""Jobs over winnowed document fingerprints."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.winnowing import K, WINDOW, fingerprint, likeness

OUTPUT_ROWS = 2000


def document_fingerprints(documents: DataFrame, k: int = K, window: int = WINDOW) -> DataFrame:
    """``doc_id``, ``hashes`` and byte ``positions`` of every document (``doc_id``, ``text``).

    Null and empty texts have no hashes; see :func:`tillroll.llm.winnowing.fingerprint`.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, OUTPUT_ROWS):
                part = batch.slice(start, OUTPUT_ROWS)
                kept = [fingerprint((t.as_py() or "").encode(), k, window) for t in part.column(1)]
                yield pa.record_batch(
                    [part.column(0).cast(pa.int64()), pa.array([h.astype(np.int64) for h, _ in kept], pa.list_(pa.int64())),
                     pa.array([p for _, p in kept], pa.list_(pa.int64()))],
                    ["doc_id", "hashes", "positions"],
                )

    return documents.select("doc_id", "text").mapInArrow(run, "doc_id long, hashes array<long>, positions array<long>")


def _in_ranges(documents: DataFrame, rows_per_range: int) -> DataFrame:
    """Documents in ranges of ascending ids, sorted, each range followed by the next one's first.

    Adds ``range`` and ``guest`` (true for that copy; the very first document follows the last
    range). Texts are shuffled once; the driver sees one id per range.
    """
    # Documents without an id come first.
    rows = documents.select(F.coalesce("doc_id", F.lit(-(2**63))).alias("place"), "doc_id", "text")
    count = -(-rows.count() // rows_per_range) or 1
    cuts = rows.select("place").repartitionByRange(count, "place").groupBy(F.spark_partition_id()).agg(F.min("place"))
    starts = np.array(sorted(r[1] for r in cuts.collect()), np.int64)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            place = batch.column(0).to_numpy()
            into = np.searchsorted(starts, place, "right") - 1
            first = np.flatnonzero(starts[into] == place)
            for rows, ranges, guest in ((batch, into, False), (batch.take(pa.array(first)), (into[first] - 1) % len(starts), True)):
                yield pa.record_batch(
                    [pa.array(ranges.astype(np.int32)), pa.array(np.full(len(ranges), guest)), *rows.columns],
                    ["range", "guest", "place", "doc_id", "text"],
                )

    dealt = rows.mapInArrow(deal, "range int, guest boolean, place long, doc_id long, text string")
    # Each range has a task of its own; dealt out by hash, some tasks would get several.
    return dealt.repartitionById(len(starts) or 1, "range").sortWithinPartitions("range", "guest", "place", "text")


def compare_with_next(documents: DataFrame, k: int = K, window: int = WINDOW, rows_per_range: int = 5000) -> DataFrame:
    """Fingerprints that show how well they tell an edited text from another one.

    Each document (``doc_id``, ``text``; null text: empty) is compared with a copy whose last
    quarter is replaced by the start of the next document by ascending id, and with that next
    document. The last document is followed by the first, documents without an id come first,
    and those of equal ids are ordered by text. Returns one row per document: ``doc_id``,
    ``n_chars``, ``edited`` (the changed text), ``hashes`` and ``edited_hashes`` (binary, four
    bytes for each kept hash), ``near_edited`` and ``near_next`` (likeness from 0 to 1).
    """
    schema = "doc_id long, n_chars long, edited string, hashes binary, edited_hashes binary, near_edited double, near_next double"
    names = [part.split()[0] for part in schema.split(", ")]
    packed = lambda hashes: hashes.astype(">u4").tobytes()

    def row(doc_id, text: str, own: np.ndarray, after: str, following: np.ndarray) -> tuple:
        quarter = len(text) // 4
        edited = text[: len(text) - quarter] + after[:quarter]
        changed, _ = fingerprint(edited.encode(), k, window)
        return doc_id, len(text), edited, packed(own), packed(changed), likeness(own, changed), likeness(own, following)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, rows, held = None, [], 0
        for batch in batches:
            for place, guest, doc_id, text in zip(*(batch.column(i) for i in range(4))):
                text = text.as_py() or ""
                if guest.as_py() and waiting is None:
                    continue
                own, _ = fingerprint(text.encode(), k, window)
                if waiting is not None:
                    rows.append(row(*waiting, text, own))
                    held += len(text)
                waiting = None if guest.as_py() else (doc_id.as_py(), text, own)
                if held > 4 << 20:
                    yield pa.record_batch([pa.array(c) for c in zip(*rows)], names)
                    rows, held = [], 0
        if rows:
            yield pa.record_batch([pa.array(c) for c in zip(*rows)], names)

    return _in_ranges(documents, rows_per_range).select("range", "guest", "doc_id", "text").mapInArrow(run, schema)
