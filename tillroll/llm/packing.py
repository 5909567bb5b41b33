"""Pack tokenized documents into training sequences of a fixed length, with little padding.

Only lengths matter, and there are no more of them than a sequence has tokens. The driver
plans over the count of each length: gaps are filled exactly by one, two or three further
lengths while such pieces are available, and what is left goes where it fits best. Pieces then
find their places by their rank among those of equal length, without meeting in one task.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm.word_tokens import word_tokenizer
from tillroll.session import stage

OUTPUT_DOCUMENTS = 1000
PIECE = "doc_id long, piece int, start long, length long, ids_crc32 long, part int, nth long"


def tokenized_pieces(documents: DataFrame, tokenizer_path: str, capacity: int = 2048, end_id: int = 0, with_ids: bool = False) -> DataFrame:
    """Documents (``doc_id``, ``text``) as token ids, cut where longer than ``capacity``.

    Every document ends with ``end_id``; a null or empty text has no other token. Returns a row
    per piece: ``doc_id``, ``piece`` (from 0), ``start`` (tokens of the document before it),
    ``length``, ``ids_crc32`` (of the ids as little-endian 32-bit numbers), with ``with_ids``
    the ids in that form, and ``part`` and ``nth``, which number the pieces of equal length.
    """
    end = np.array([end_id], "<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, seen = word_tokenizer(tokenizer_path).encode, Counter()
        part = TaskContext.get().partitionId()
        parts = (batch.slice(i, OUTPUT_DOCUMENTS) for batch in batches for i in range(0, batch.num_rows, OUTPUT_DOCUMENTS))
        for documents in parts:
            rows = []
            for doc_id, text in zip(*documents.columns):
                ids = encode(text.as_py() or "") + end
                for number, at in enumerate(range(0, len(ids), 4 * capacity)):
                    piece = ids[at : at + 4 * capacity]
                    length = len(piece) // 4
                    rows.append((doc_id.as_py(), number, at // 4, length, zlib.crc32(piece), part, seen[length]) + (piece,) * with_ids)
                    seen[length] += 1
            if rows:
                yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

    schema = PIECE + ", ids binary" * with_ids
    names = [field.split()[0] for field in schema.split(", ")]
    types = [{"long": pa.int64(), "int": pa.int32(), "binary": pa.binary()}[field.split()[1]] for field in schema.split(", ")]
    return documents.select("doc_id", "text").mapInArrow(run, schema)


def _complement(left: np.ndarray, gap: int) -> Counter | None:
    """One, two or three available lengths that sum to the gap; large ones first."""
    if left[gap]:
        return Counter([gap])
    first = np.arange(gap // 2 + 1)
    fits = (left[first] > 0) & (left[gap - first] > (gap - first == first))
    fits[0] = False
    if fits.any():
        small = int(first[fits][0])
        return Counter([small, gap - small])
    for most in np.flatnonzero(left[: gap - 1])[::-1].tolist():
        if 3 * most < gap:
            return None
        rest = gap - most
        small = np.arange(max(1, rest - most), rest // 2 + 1)
        large = rest - small
        taken = lambda x: (x == most).astype(int)
        fits = (left[small] > taken(small)) & (left[large] > taken(large) + (small == large))
        fits &= (small != most) | (large != most) | (left[most] >= 3)
        if fits.any():
            a = int(small[fits][0])
            return Counter([most, a, rest - a])
    return None


def plan_sequences(counts: dict[int, int], capacity: int) -> list[tuple[int, Counter]]:
    """How to fill sequences: pairs of how many sequences hold which lengths, and how often.

    ``counts`` says how many pieces have each length from 1 to ``capacity``. Every step uses up
    one length or one kind of open sequence, so the plan is as short for a billion pieces as
    for a thousand.
    """
    left = np.zeros(capacity + 1, np.int64)
    for length, count in counts.items():
        left[length] = count
    plan = [(int(left[capacity]), Counter([capacity]))] if left[capacity] else []
    left[capacity] = 0
    for length in range(capacity - 1, 0, -1):
        while left[length]:
            left[length] -= 1
            others = _complement(left, capacity - length)
            left[length] += 1
            if others is None:
                break
            held = others + Counter([length])
            times = min(int(left[n]) // k for n, k in held.items())
            for n, k in held.items():
                left[n] -= k * times
            plan.append((times, held))
    # Best fit: the longest remaining pieces first, each into the smallest gap that takes it.
    open_: dict[int, list[tuple[int, Counter]]] = {}
    for length in range(capacity - 1, 0, -1):
        count = int(left[length])
        while count:
            gap = min((g for g in open_ if g >= length), default=None)
            if gap is None:
                each = min(capacity // length, count)
                times, held, gap = count // each, Counter({length: each}), capacity - each * length
                count -= times * each
            else:
                number, old = open_[gap].pop()
                each = min(gap // length, count)
                times = min(number, count // each)
                if number > times:
                    open_[gap].append((number - times, old))
                if not open_[gap]:
                    del open_[gap]
                held, gap = old + Counter({length: each}), gap - each * length
                count -= times * each
            open_.setdefault(gap, []).append((times, held))
    return plan + [kind for kinds in open_.values() for kind in kinds]


def pack(pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """Adds ``sequence_id`` (from 0) and ``offset`` to pieces with ``length``, ``part``, ``nth``.

    ``part`` and ``nth`` together number the pieces of each length, in any way without repeats,
    as :func:`tokenized_pieces` does. Places are gapless from 0 in every sequence. An empty
    table stays empty. ``pieces`` is read twice, so it should be a stored table.
    """
    counts = stage(pieces.groupBy("length", "part").agg(F.count("*").alias("n")), "length-counts")
    totals = {r.length: r.n for r in counts.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    slots, used, sequence = [], Counter(), 0
    for times, held in plan_sequences(totals, capacity):
        offset = 0
        for length, each in sorted(held.items(), reverse=True):
            slots.append((length, used[length], each, sequence, offset))
            used[length] += times * each
            offset += length * each
        sequence += times
    slots = np.array(sorted(slots) or np.zeros((0, 5)), np.int64)

    @F.pandas_udf("struct<sequence_id: long, offset: long>")
    def place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        at = np.zeros(len(length), np.int64)
        for n in length.unique():
            low, high = np.searchsorted(slots[:, 0], [n, n + 1])
            mine = (length == n).to_numpy()
            at[mine] = low + np.searchsorted(slots[low:high, 1], rank[mine], "right") - 1
        _, first, each, base, offset = slots[at].T
        turn = rank.to_numpy() - first
        return pd.DataFrame({"sequence_id": base + turn // each, "offset": offset + turn % each * length.to_numpy()})

    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    ranks = counts.select("length", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    placed = pieces.join(ranks, ["length", "part"]).withColumn("place", place("length", F.col("before") + F.col("nth")))
    return placed.select(*(F.col(f"`{c}`") for c in pieces.columns if c not in ("part", "nth")), "place.sequence_id", "place.offset")


def pack_documents(documents: DataFrame, tokenizer_path: str, capacity: int = 2048, end_id: int = 0, with_ids: bool = False) -> DataFrame:
    """Tokenizes and packs ``documents``; see :func:`tokenized_pieces` and :func:`pack`."""
    return pack(stage(tokenized_pieces(documents, tokenizer_path, capacity, end_id, with_ids), "pieces"), capacity)
