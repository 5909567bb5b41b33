"""Group near-duplicate documents by the Hamming distance of their SimHash fingerprints.

Equal fingerprints collapse first, so copies cost nothing further. Two fingerprints within a
distance of d agree in all but d of the blocks that they are cut into; each choice of
agreeing blocks deals the fingerprints into groups, and a group is joined with itself by
walking pairs of nodes of its binary trie, dropping a pair once too many bits differ.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators.components import connected_components
from tillroll.session import stage

BITS = 64
SEED = 42
# Fingerprints whose tries are walked together; one group is never cut.
WALK_ROWS = 100_000


def fingerprint(text: str | None, shingle_words: int = 3) -> int:
    """The SimHash of a text: a bit is set if it is in over half of the shingles' XXH64 hashes.

    A-Z are lower-cased and words are parted by ASCII white space. A text of fewer words than
    a shingle is one shingle; one without words has fingerprint 0.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    shingles = list(map(b" ".join, zip(*(words[i:] for i in range(shingle_words))))) or [b" ".join(words)]
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), "<u8", len(shingles))
    ones = np.zeros(BITS, np.int64)
    for start in range(0, len(hashes), 1 << 16):
        bits = np.unpackbits(hashes[start : start + (1 << 16)].view(np.uint8), bitorder="little").reshape(-1, BITS)
        ones += bits.sum(axis=0, dtype=np.uint32)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(documents: DataFrame, shingle_words: int = 3) -> DataFrame:
    """``doc_id``, of any type, and ``fingerprint`` (the 64 bits as a signed long) of every document."""
    kind = documents.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = np.array([fingerprint(t.as_py(), shingle_words) for t in batch.column(1)], np.uint64)
            yield pa.record_batch([batch.column(0), pa.array(values.view(np.int64))], ["doc_id", "fingerprint"])

    return documents.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, fingerprint long")


def _forest(label: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Labels after joining the components of a[i] and b[i]: the smallest member's position."""
    while True:
        low = np.minimum(label[a], label[b])
        if (label[a] == low).all() and (label[b] == low).all():
            return label
        np.minimum.at(label, label[a], low)
        np.minimum.at(label, label[b], low)
        while (label != label[label]).any():
            label = label[label]


def link_close(group: np.ndarray, value: np.ndarray, distance: int) -> np.ndarray:
    """For each of the unsigned ``value``, the first position linked to it within its group.

    Both arrays are sorted by group, then value; values are distinct within a group. The tries
    of all groups are walked level by level. A node is a range of positions that agree in the
    bits read so far. The walk is repeated for each distance up to the given one, and skips
    pairs of nodes that smaller distances have already linked throughout, so a dense cluster
    doesn't cost all of its pairs.
    """
    n = len(value)
    label = np.arange(n)
    starts = np.flatnonzero(np.concatenate(([True], group[1:] != group[:-1]))) if n else np.zeros(0, np.int64)
    ends = np.append(starts[1:], n)
    for budget in range(1, distance + 1):
        several = ends - starts > 1
        a0 = b0 = starts[several]
        a1 = b1 = ends[several]
        spent = np.zeros(len(a0), np.int64)
        turns = np.concatenate(([0], np.cumsum(label[1:] != label[:-1]), [0]))
        for bit in range(BITS - 1, -1, -1):
            zeros = np.concatenate(([0], np.cumsum((value >> np.uint64(bit)) & np.uint64(1) == 0)))
            am, bm = a0 + zeros[a1] - zeros[a0], b0 + zeros[b1] - zeros[b0]
            other = (a0 != b0) | (a1 != b1)
            pairs = [
                (a0, am, b0, bm, spent),
                (am, a1, bm, b1, spent),
                (a0, am, bm, b1, spent + 1),
                tuple(x[other] for x in (am, a1, b0, bm, spent + 1)),
            ]
            a0, a1, b0, b1, spent = map(np.concatenate, zip(*pairs))
            keep = (a1 > a0) & (b1 > b0) & (spent <= budget) & ((a0 != b0) | (a1 - a0 > 1))
            a0, a1, b0, b1, spent = (x[keep] for x in (a0, a1, b0, b1, spent))
            linked = (label[a0] == label[b0]) & (turns[a1 - 1] == turns[a0]) & (turns[b1 - 1] == turns[b0])
            a0, a1, b0, b1, spent = (x[~linked] for x in (a0, a1, b0, b1, spent))
        label = _forest(label, a0, b0)
    return label


def _groups(distance: int, blocks: int) -> list[int]:
    """Masks of the bits that must agree: every choice of all but ``distance`` blocks."""
    edges = [BITS * i // blocks for i in range(blocks + 1)]
    masks = [(1 << high) - (1 << low) for low, high in zip(edges, edges[1:])]
    return [sum(some) for some in combinations(masks, blocks - distance)]


def close_pairs(values: DataFrame, distance: int = 3, blocks: int | None = None) -> DataFrame:
    """Links ``a``, ``b`` that connect all ``fingerprint`` values within ``distance`` bits.

    ``values`` holds distinct fingerprints. A link joins two fingerprints of one connected
    group, which needn't be within the distance themselves; as many links are returned as
    connect the group, not all of its pairs. More ``blocks`` make smaller groups and more
    copies of each fingerprint.
    """
    masks = _groups(distance, blocks or distance + 2)
    keyed = values.select("fingerprint", F.posexplode(F.array(*(F.lit(m - (1 << 64) if m >> 63 else m) for m in masks))))
    keyed = keyed.select(F.xxhash64("pos", F.col("fingerprint").bitwiseAND(F.col("col"))).alias("key"), "fingerprint")

    def links(key: np.ndarray, value: np.ndarray) -> pa.RecordBatch:
        order = np.lexsort((value.view(np.uint64), key))
        key, value = key[order], value[order]
        first = link_close(key, value.view(np.uint64), distance)
        far = first != np.arange(len(first))
        return pa.record_batch([pa.array(value[far]), pa.array(value[first[far]])], ["a", "b"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, rows = [], 0
        for batch in batches:
            held.append([c.to_numpy(zero_copy_only=False) for c in batch.columns])
            rows += batch.num_rows
            if rows >= WALK_ROWS:
                key, value = map(np.concatenate, zip(*held))
                cut = np.searchsorted(key, key[-1])  # the last group may go on
                if cut:
                    yield links(key[:cut], value[:cut])
                held, rows = [[key[cut:], value[cut:]]], len(key) - cut
        if rows:
            yield links(*map(np.concatenate, zip(*held)))

    return keyed.repartition("key").sortWithinPartitions("key").mapInArrow(run, "a long, b long").distinct()


def near_duplicates(documents: DataFrame, shingle_words: int = 3, distance: int = 3, blocks: int | None = None) -> DataFrame:
    """Groups of ``documents`` (``doc_id``, ``text``) linked by close fingerprints.

    Fingerprints of at most ``distance`` differing bits link their documents. Returns one row
    per input row: ``doc_id``, ``fingerprint`` (signed long) and ``component_id``, the smallest
    ``doc_id`` reachable over links, itself included. Null and empty texts share fingerprint 0
    and are linked like others. A null ``doc_id`` is never the smallest of several.
    """
    own = stage(fingerprints(documents, shingle_words), "fingerprints")
    first = stage(own.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "distinct-fingerprints")
    linked = connected_components(close_pairs(first.select("fingerprint"), distance, blocks)).withColumnRenamed("node", "fingerprint")
    group = F.coalesce("component", "fingerprint")
    member = stage(first.join(linked, "fingerprint", "left").select("fingerprint", "first_id", group.alias("component")), "members")
    least = stage(member.groupBy("component").agg(F.min("first_id").alias("component_id")), "component-ids")
    ids = stage(member.join(least, "component").select("fingerprint", "component_id"), "fingerprint-components")
    return own.join(ids, "fingerprint").select("doc_id", "fingerprint", "component_id")
