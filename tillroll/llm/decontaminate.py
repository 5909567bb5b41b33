"""Find passages of benchmark items in documents by winnowed fingerprints.

A passage that is shared word for word is found for certain if it has as many words as a
window. Both sides keep the smallest hash of every run of neighbouring k-grams, so each shared
window has a fingerprint in common; hits are then extended word by word over the shared run.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.stored_rows import stored, with_place

# On lower-cased UTF-8: digits, a to z and everything outside ASCII make up words.
WORD = re.compile(rb"[0-9a-z\x80-\xff]+")
# Benchmark text that is broadcast at once; larger benchmarks take several passes.
BLOCK_BYTES = 64 << 20
# Shared fingerprints that are extended at once.
PAIRS = 1 << 18
NONE = np.uint64(2**64 - 1)

SPANS = "n_words long, spans array<struct<start:int,end:int>>, item_ids array<string>"


def words_of(text: str | None) -> list[bytes]:
    """Words in order: A-Z lower-cased, split at every other ASCII character but digits."""
    return WORD.findall((text or "").encode().lower())


def _kgrams(words: np.ndarray, k: int) -> np.ndarray:
    """A hash for the k words from each position on; the largest value where one is unknown."""
    n = max(0, len(words) - k + 1)
    out, known = np.zeros(n, np.uint64), np.ones(n, bool)
    for i in range(k):
        out = (out ^ words[i : i + n].astype(np.uint64)) * np.uint64(0x9E3779B97F4A7C15)
        out ^= out >> np.uint64(29)
        known &= words[i : i + n] > 0
    return np.where(known, out, NONE)


def _winnow(words: np.ndarray, size: int) -> tuple[int, np.ndarray, np.ndarray]:
    """Fingerprints for windows of ``size`` words: k, their hashes and their positions.

    In each window the smallest k-gram hash counts, the rightmost of equal ones. Windows with
    an unknown word (0) can't be shared and are left out.
    """
    k = (size + 1) // 2
    span = size - k + 1
    grams = _kgrams(words, k)
    count = len(grams) - span + 1
    if count <= 0:
        return k, np.zeros(0, np.uint64), np.zeros(0, np.int64)
    unknown = np.concatenate(([0], np.cumsum(grams == NONE)))
    at = np.flatnonzero(unknown[span:] == unknown[:-span])
    window = grams[at[:, None] + np.arange(span)[::-1]]
    at = np.unique(at + span - 1 - window.argmin(axis=1))
    return k, grams[at], at


def _surroundings(words: np.ndarray, at: np.ndarray, size: int, k: int) -> np.ndarray:
    """A hash of all words that a window of ``size`` words around the k-gram at each place can hold."""
    reach = size - k
    padded = np.concatenate([np.zeros(reach, np.uint64), words.astype(np.uint64), np.zeros(reach, np.uint64)])
    out = np.zeros(len(at), np.uint64)
    for i in range(k + 2 * reach):
        out = (out ^ padded[at + i]) * np.uint64(0x9E3779B97F4A7C15)
        out ^= out >> np.uint64(29)
    return out


class _Index:
    """Fingerprints of one block of items, for windows of one size.

    Places with equal surroundings extend to equal hits. An item has one entry for all of them, and
    a document looks them up once, so words that repeat over and over cost no more than others.
    """

    def __init__(self, items: list[np.ndarray], numbers: list[int], size: int):
        gap = np.zeros(size, np.int64)
        self.size = size
        self.words = np.concatenate([x for words in items for x in (gap, words)] + [gap])
        item = np.concatenate([np.full(size + len(w), i) for w, i in zip(items, numbers)] + [gap])
        self.k, hashes, at = _winnow(self.words, size)
        around = _surroundings(self.words, at, size, self.k).view(np.int64)
        _, one = np.unique(np.column_stack([item[at], around]), axis=0, return_index=True)
        one = one[np.argsort(hashes[one], kind="stable")]
        self.hashes, self.at, self.item = hashes[one], at[one], item[at[one]]

    def hits(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start and end of every run of shared words that holds a window, and the items hit."""
        _, hashes, at = _winnow(words, self.size)
        low, high = np.searchsorted(self.hashes, hashes, "left"), np.searchsorted(self.hashes, hashes, "right")
        at, low, high = (x[high > low] for x in (at, low, high))
        _, one, each = np.unique(_surroundings(words, at, self.size, self.k), return_index=True, return_inverse=True)
        before, after, items = np.full(len(one), -1), np.zeros(len(one), np.int64), [np.zeros(0, np.int64)]
        padded = np.append(words, [0, 0])  # also for places just outside
        pairs = np.cumsum(high[one] - low[one])
        for start, end in _slices(pairs, PAIRS):
            n = (high - low)[one[start:end]]
            place = np.repeat(np.arange(start, end), n)
            here = at[one[place]]
            entry = np.repeat(low[one[start:end]] - np.cumsum(n) + n, n) + np.arange(n.sum())
            shift = self.at[entry] - here
            same = lambda i: (i >= 0) & (i < len(words)) & (padded[i] > 0) & (padded[i] == self.words[np.clip(i + shift, 0, len(self.words) - 1)])
            left, right = np.zeros(len(here), np.int64), np.zeros(len(here), np.int64)
            for step in range(self.size - self.k):
                left += (left == step) & same(here - left - 1)
                right += (right == step) & same(here + self.k + right)
            long = left + self.k + right >= self.size
            np.maximum.at(before, place[long], left[long])
            np.maximum.at(after, place[long], right[long])
            items.append(np.unique(self.item[entry[long]]))
        hit = before[each] >= 0
        at, each = at[hit], each[hit]
        return at - before[each], at + self.k + after[each], np.unique(np.concatenate(items))


def _slices(sums: np.ndarray, most: int) -> Iterator[tuple[int, int]]:
    """Cuts rows with the running ``sums`` into ranges that add up to ``most``, or hold one row."""
    start = 0
    while start < len(sums):
        done = sums[start - 1] if start else 0
        end = max(start + 1, int(np.searchsorted(sums, done + most, "right")))
        yield start, end
        start = end


def _match(shared: Broadcast, window: int):
    """A function that finds the broadcast items, pairs of their id and words, in batches of documents."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items = sorted(((i, w) for i, w in shared.value if w), key=lambda x: (x[0] is None, x[0] or ""))
        names = list(dict.fromkeys(i for i, _ in items))
        number = {name: i for i, name in enumerate(names)}
        vocabulary: dict[bytes, int] = {}
        for _, words in items:
            for word in words:
                vocabulary.setdefault(word, len(vocabulary) + 1)
        by_size: dict[int, list] = {}
        for name, words in items:
            by_size.setdefault(min(window, len(words)), []).append((np.array([vocabulary[w] for w in words]), number[name]))
        indexes = [_Index(*map(list, zip(*of)), size) for size, of in sorted(by_size.items())]
        known = vocabulary.get
        kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
        for batch in batches:
            counts, spans, found = [], [], []
            for text in batch.column(1):
                words = words_of(text.as_py())
                ids = np.array([known(w, 0) for w in words], np.int64)
                counts.append(len(words))
                edge, which = np.zeros(len(words) + 1, np.int64), set()
                if ids.any():
                    for index in indexes:
                        start, end, item = index.hits(ids)
                        np.add.at(edge, start, 1)
                        np.add.at(edge, end, -1)
                        which.update(item.tolist())
                turns = np.flatnonzero(np.diff(np.concatenate(([0], np.cumsum(edge) > 0)).astype(np.int8)))
                spans.append([{"start": int(a), "end": int(b)} for a, b in zip(turns[::2], turns[1::2])])
                found.append([names[i] for i in sorted(which) if names[i] is not None])
            yield pa.record_batch(
                [batch.column(0), pa.array(counts, pa.int64()), pa.array(spans, kind), pa.array(found, pa.list_(pa.string()))],
                ["doc_id", "n_words", "spans", "item_ids"],
            )

    return run


def benchmark_hits(documents: DataFrame, benchmark: DataFrame, window: int = 10, block_bytes: int = BLOCK_BYTES, short_items: bool = True) -> DataFrame:
    """Where ``documents`` (``doc_id`` of any type, ``text``) repeat ``window`` words of a ``benchmark`` item.

    An item (``item_id``, ``text``) shorter than that must occur whole, or is left out without
    ``short_items``; one without words never occurs. Returns one row per row of ``documents``:
    ``doc_id``, ``n_words``, ``spans`` (hit words from ``start`` up to ``end``, merged and in order)
    and ``item_ids`` (sorted as text, each once; items without an id are found but not named). Null
    texts have no words. Time and memory grow with a text's length, also where its words repeat.

    Documents are never shuffled. The benchmark is broadcast in blocks of a bounded size. One of
    several blocks takes as many passes, whose findings are put together by the rows' places in
    their files.
    """
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), F.coalesce("text", F.lit("")).alias("text"))
    total = items.agg(F.sum(F.octet_length("text") + 64)).first()[0] or 0
    blocks = -(-total // block_bytes) or 1
    rows = documents.select("doc_id", "text")
    if blocks > 1:
        rows = with_place(stored(rows)).select(F.struct("doc_id", "place").alias("doc_id"), "text")
    schema, parts = f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, {SPANS}", []
    for block in range(blocks):
        mine = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).toLocalIterator()
        worded = [(r.item_id, words) for r in mine if len(words := words_of(r.text)) >= (1 if short_items else window)]
        # Broadcasts are kept outside this process, which holds one block at a time.
        parts.append(rows.mapInArrow(_match(documents.sparkSession.sparkContext.broadcast(worded), window), schema))
    return parts[0] if blocks == 1 else _merged(parts).withColumn("doc_id", F.col("doc_id.doc_id"))


def _merged(parts: list[DataFrame]) -> DataFrame:
    """One row per document from the rows of several passes over the same documents."""
    union = parts[0]
    for part in parts[1:]:
        union = union.unionByName(part)
    spans = F.array_sort(F.flatten(F.collect_set("spans")))
    grouped = union.groupBy("doc_id", "n_words").agg(
        spans.alias("spans"), F.array_sort(F.array_distinct(F.flatten(F.collect_set("item_ids")))).alias("item_ids")
    )
    # Overlapping and touching spans of different passes become one.
    join = (
        "aggregate(spans, cast(array() as array<struct<start:int,end:int>>), (done, s) -> "
        "if(size(done) > 0 and element_at(done, -1).end >= s.start, "
        "concat(slice(done, 1, size(done) - 1), array(struct(element_at(done, -1).start as start, "
        "greatest(element_at(done, -1).end, s.end) as end))), concat(done, array(s))))"
    )
    return grouped.withColumn("spans", F.expr(join))
