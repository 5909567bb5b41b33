"""Near duplicates, repeated lines and benchmark passages against brute force."""

import random
import re
import zlib

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from tillroll.llm.decontaminate import benchmark_hits
from tillroll.llm.line_dedup import drop_repeated_lines, keep_bitmaps
from tillroll.llm.simhash import fingerprint, link_close, near_duplicates
from tillroll.operators.components import connected_components
from tillroll.session import with_setting

DOC = "doc_id long, text string, fingerprint string, position int, doc string, text_hash int, keep string, row string, place string"


def documents(spark, texts):
    """Documents with columns named like those that the operators use themselves."""
    return spark.createDataFrame([(i, t, "x", 7, "doc", 8, "keep", "row", "place") for i, t in texts], DOC)


def components_of(nodes, linked):
    """Smallest member of each node's component, by repeated spreading."""
    label = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a in nodes:
            for b in nodes:
                if label[b] < label[a] and linked(a, b):
                    label[a], changed = label[b], True
    return label


def test_fingerprint_follows_its_definition():
    text = "A b\tC d\x0b e É"
    shingles = ["a b c", "b c d", "c d e", "d e É"]
    hashes = [xxhash.xxh64_intdigest(s.encode(), seed=42) for s in shingles]
    assert fingerprint(text) == sum(1 << k for k in range(64) if sum(h >> k & 1 for h in hashes) > 2)
    assert fingerprint("Only TWO") == xxhash.xxh64_intdigest(b"only two", seed=42)
    assert fingerprint(None) == fingerprint(" \n") == 0


@pytest.mark.parametrize("distance", [1, 3])
def test_trie_walk_finds_every_component(distance):
    chance = random.Random(5)
    centres = [chance.getrandbits(64) for _ in range(6)] + [0, 2**64 - 1]
    values = {c ^ sum(1 << b for b in chance.sample(range(64), chance.randrange(7))) for c in centres for _ in range(25)}
    rows = sorted((v % 2, v) for v in values)
    group, value = np.array([g for g, _ in rows]), np.array([v for _, v in rows], np.uint64)
    expected = components_of(range(len(rows)), lambda a, b: rows[a][0] == rows[b][0] and (rows[a][1] ^ rows[b][1]).bit_count() <= distance)
    assert link_close(group, value, distance).tolist() == [expected[i] for i in range(len(rows))]


def test_components_of_a_chain_a_star_and_odd_links(spark):
    edges = [(i, i + 1) for i in range(10, 20)] + [(5, i) for i in range(30, 40)] + [(1, 1), (None, 3), (5, 30), (30, 5)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {i: 10 for i in range(11, 21)} | {i: 5 for i in range(30, 40)}


def test_near_duplicates_match_brute_force(spark):
    chance = random.Random(1)
    words = [f"w{i}" for i in range(300)]
    texts = [(0, None), (1, ""), (2, " \n "), (3, "short"), (3, "short"), (None, "short")]
    for i in range(12):
        base = chance.choices(words, k=400)
        for j in range(4):
            copy = list(base)
            copy[chance.randrange(400)] = "changed" if j else copy[0]
            texts.append((10 * i + j + 10, " ".join(copy)))
    prints = {i: fingerprint(t) for i, t in texts if i is not None}
    expected = components_of(sorted(prints), lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 3)
    rows = near_duplicates(documents(spark, texts)).collect()
    assert len(rows) == len(texts)
    assert {r.doc_id: r.component_id for r in rows if r.doc_id is not None} == expected
    assert [r.component_id for r in rows if r.doc_id is None] == [3]
    assert near_duplicates(documents(spark, [])).count() == 0


LINES = [(i, f"Menu\n own line {i}\n\n  MENU\t\nrare") for i in range(12)] + [(12, "rare"), (13, None), (14, ""), (15, "menu"), (None, "menu\nx")]


def test_repeated_lines_go_everywhere(spark):
    rows = drop_repeated_lines(documents(spark, LINES), min_documents=13).collect()
    found = {r.doc_id: (r.text, r.n_dropped) for r in rows}
    # "rare" is in 13 documents and "menu" in 14; the empty line always stays.
    assert found == {i: (f" own line {i}\n", 3) for i in range(12)} | {12: ("", 1), 13: (None, 0), 14: ("", 0), 15: ("", 1), None: ("x", 1)}
    assert {tuple(r)[2:-1] for r in rows} == {("x", 7, "doc", 8, "keep", "row", "place")}
    assert drop_repeated_lines(documents(spark, [])).count() == 0


def test_the_first_of_repeated_lines_can_stay(spark):
    rows = drop_repeated_lines(documents(spark, LINES[:-1]), min_documents=13, keep_first=True).collect()
    assert {r.doc_id: r.text for r in rows if r.doc_id in (0, 1, 12)} == {0: "Menu\n own line 0\n\nrare", 1: " own line 1\n", 12: ""}


def test_lines_on_the_edges_of_ranges_are_counted_whole(spark):
    """One line in all documents is dealt over all ranges; hot and rare lines keep their counts."""
    chance = random.Random(3)
    texts = [(i, "\n".join(["everywhere"] + [f"l{chance.randrange(60)}" for _ in range(6)])) for i in range(400)]
    maps = {r.doc: r for r in keep_bitmaps(documents(spark, texts), min_documents=40).collect()}
    holders = {}
    for i, t in texts:
        for line in set(t.split("\n")):
            holders.setdefault(line, set()).add(i)
    for i, t in texts:
        keep = np.unpackbits(np.frombuffer(zlib.decompress(maps[i].keep), np.uint8), count=7)
        assert keep.tolist() == [len(holders[line]) < 40 for line in t.split("\n")]


def brute_hits(text, items, window=10):
    words = re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    hit, found = set(), set()
    for name, item in items:
        own = re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", re.sub("[A-Z]", lambda m: m[0].lower(), item or ""))
        n = min(window, len(own))
        grams = {tuple(own[i : i + n]) for i in range(len(own) - n + 1)} if own else set()
        for i in range(len(words) - n + 1):
            if tuple(words[i : i + n]) in grams:
                hit |= set(range(i, i + n))
                found.add(str(name))
    return len(words), hit, sorted(found)


@pytest.mark.parametrize("block_bytes", [1 << 26, 400])
def test_benchmark_passages_match_brute_force(spark, block_bytes):
    chance = random.Random(2)
    vocabulary = list("abcdefg") + ["É", "日本"]
    items = [(i, " ".join(chance.choices(vocabulary, k=chance.choice([1, 3, 9, 10, 11, 30])))) for i in range(2, 14)]
    items += [(20, None), (21, "!!"), (2, items[0][1])]
    texts = [(i, ", ".join(chance.choices(vocabulary + ["z"] * 3, k=60))) for i in range(30)]
    texts += [(100 + i, f"zz {chance.choice(items[:12])[1].upper()} zz " * 2) for i in range(10)] + [(200, None), (201, "")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    rows = {r.doc_id: r for r in benchmark_hits(documents(spark, texts), benchmark, block_bytes=block_bytes).collect()}
    for i, text in texts:
        n, hit, found = brute_hits(text, items)
        assert (rows[i].n_words, {p for s in rows[i].spans for p in range(s.start, s.end)}, rows[i].item_ids) == (n, hit, found)
    assert benchmark_hits(documents(spark, texts), benchmark.limit(0)).where("size(spans) > 0").count() == 0


@pytest.mark.parametrize("block_bytes", [1 << 26, 60_000])
def test_words_that_repeat_over_and_over(spark, block_bytes):
    """A long row of equal words costs no more than other texts, and rows of one id stay apart."""
    long = "zero " * 1_000_000
    items = [(1, "zero " * 10_000), (2, "zero " * 9 + "one"), (3, "zero one " * 6), (4, "two " * 30)]
    texts = [(1, long), (1, long), (1, "zero " * 10 + "three"), (1, "three " + "zero one " * 5), (None, "one " + "zero " * 9 + "one")]
    rows = benchmark_hits(documents(spark, texts), spark.createDataFrame(items, "item_id long, text string"), block_bytes=block_bytes).collect()
    found = sorted((r.n_words, [tuple(s) for s in r.spans], r.item_ids) for r in rows)
    assert found == [
        (11, [(0, 10)], ["1"]), (11, [(1, 11)], ["2"]), (11, [(1, 11)], ["3"]),
        (1_000_000, [(0, 1_000_000)], ["1"]), (1_000_000, [(0, 1_000_000)], ["1"]),
    ]


def test_texts_are_not_shuffled_for_their_bitmaps(spark, scratch_dir):
    """Made-up documents in several files lose a line that they share, with one or many groups of bitmaps."""
    made = spark.range(60).select(F.col("id").alias("doc_id"), F.concat(F.lit("own "), "id", F.lit("\nMenu\nend "), "id").alias("text"))
    made.repartition(6).write.mode("overwrite").parquet(scratch_dir)
    stored = spark.read.parquet(scratch_dir)
    with with_setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        for size in (1 << 20, 1000):
            kept = drop_repeated_lines(stored, broadcast_bytes=size)
            assert "SortMergeJoin" not in kept._jdf.queryExecution().executedPlan().toString()
            assert {tuple(r) for r in kept.collect()} == {(n, f"own {n}\nend {n}", 1) for n in range(60)} and kept.count() == 60
