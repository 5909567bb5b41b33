"""The named corpus jobs on small tables with odd rows, against plain versions of what they return."""

import hashlib
import os
import re
import zlib
from collections import defaultdict

import numpy as np
import pytest
import sentencepiece
import xxhash
from tokenizers import Tokenizer

from tillroll.llm import queries

FOLDER = os.environ["TOKENIZER_DIR"]
SPACE = " \t\n\x0b\x0c\r"
ITEM = "one two three four five six seven eight nine ten eleven twelve"
# Invented texts with repeated rows and lines, missing and empty ones, and letters of several bytes.
TEXTS = [None, "", " \n\t", "Menu", "½ ² ①", f"Read: {ITEM.upper()}!", "short item", "é" * 50, "日本 語 " * 900]
TEXTS += [f"Menu \nown line {i} of a text that is like no other {i * i}\n\n MENU" for i in range(12)] + ["copy of a copy\nMenu"] * 3
DOCUMENTS = [(i * 3, t, "en" if i % 4 else None) for i, t in enumerate(TEXTS)]
PAGES = [
    (1, "https://A.b.Net/x?y", "<p>" + "é" * 600), (2, "http://example.net/en/a", "<p>" + "é" * 600), (3, "http://example.com/de/#x", "<p>" + "é" * 600),
    (4, "ftp://x.ORG/fr/", "small"), (5, "net", "small"), (6, None, None), (7, "http://notexample.com/de/?", ""), (8, "http://example.com?/de/", "x" * 1000),
]


@pytest.fixture(scope="module", params=["odd rows", "no rows"])
def tables(request, spark, tmp_path_factory):
    """The folder of the tables, its documents and its pages."""
    some = request.param == "odd rows"
    folder = str(tmp_path_factory.mktemp("tables"))
    rows = {
        "documents": (DOCUMENTS, "doc_id long, text string, lang string"), "pages": (PAGES, "page_id long, url string, html string"),
        "benchmark": ([(7, ITEM), (10, "Short Item"), (11, None), (12, "!"), (2, ITEM)], "item_id long, text string"),
    }
    for name, (of, schema) in rows.items():
        spark.createDataFrame(of if some else [], schema).repartition(3).write.parquet(f"{folder}/{name}.parquet")
    return folder, DOCUMENTS if some else [], PAGES if some else []


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def results(job, spark, folder, width):
    return sorted(tuple(r)[:width] for r in job(spark, folder).collect())


def test_archived_pages(spark, tables):
    folder, _, pages = tables
    payload = {i: (html or "").encode() for i, _, html in pages}
    want = []
    for i, data in payload.items():
        last = max(j for j, other in payload.items() if other == data) if len(data) >= 1000 else i
        want.append((i, len(data), hashlib.sha1(data).hexdigest(), "response" if last == i else "revisit", None if last == i else last))
    assert results(queries.archived_pages, spark, folder, 5) == want


def test_benchmark_overlap(spark, tables):
    folder, documents, _ = tables
    want = []
    for i, text, _ in documents:
        words = re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", lower(text))
        hit, items = {5: (12, "2,7"), 6: (2, "10")}.get(i // 3, (0, ""))
        want.append((i, len(words), hit, len(items.split(",")) if items else 0, sha256(items), hit > 0))
    assert results(queries.benchmark_overlap, spark, folder, 6) == want


def test_near_duplicate_groups(spark, tables):
    folder, documents, _ = tables

    def fingerprint(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", lower(text))
        shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    prints = {i: fingerprint(text) for i, text, _ in documents}
    least = {i: i for i in prints}
    for _ in prints:
        least = {i: min(least[j] for j in prints if (prints[i] ^ prints[j]).bit_count() <= 3) for i in prints}
    assert results(queries.near_duplicate_groups, spark, folder, 3) == [(i, f"{p:016x}", least[i]) for i, p in prints.items()]


def test_edit_fingerprints(spark, tables):
    folder, documents, _ = tables
    rows = {r.doc_id: r for r in queries.edit_fingerprints(spark, folder).collect()}
    texts = [text or "" for _, text, _ in documents]
    assert list(sorted(rows)) == [i for i, _, _ in documents]
    prints = defaultdict(set)
    for (i, _, _), text, after in zip(documents, texts, texts[1:] + texts[:1]):
        n = len(text) // 4
        edited = text[: len(text) - n] + after[:n]
        assert (rows[i].n_chars, rows[i].edited_sha256) == (len(text), sha256(edited))
        assert 0 <= rows[i].near_edited <= 1 and 0 <= rows[i].near_next <= 1
        assert text != edited or rows[i].near_edited == 1
        assert text != after or rows[i].near_next == 1
        prints[text].add(rows[i].fingerprint)
        prints[edited].add(rows[i].edited_fingerprint)
    assert all(len(p) == 1 for p in prints.values())


def test_repeated_line_removal(spark, tables):
    folder, documents, _ = tables
    holders = defaultdict(set)
    key = lambda line: lower(line.strip(SPACE))
    for i, text, _ in documents:
        for line in (text or "").split("\n"):
            holders[key(line)].add(i)
    want = []
    for i, text, _ in documents:
        lines = (text or "").split("\n")
        kept = [line for line in lines if not key(line) or len(holders[key(line)]) < 10]
        want.append((i, len(lines), len(lines) - len(kept), sha256("\n".join(kept))))
    assert results(queries.repeated_line_removal, spark, folder, 4) == want


def test_packed_sequences(spark, tables):
    folder, documents, _ = tables
    encode, want, total = Tokenizer.from_file(f"{FOLDER}/word_bpe_49k.json").encode, [], 0
    for i, text, _ in documents:
        ids = np.array([*encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        want += [(i, n, n * 2048, len(p), zlib.crc32(p.tobytes())) for n, p in enumerate(np.split(ids, range(2048, len(ids), 2048)))]
        total += len(ids)
    rows = queries.packed_sequences(spark, folder).collect()
    assert sorted(tuple(r)[:5] for r in rows) == want
    ends = defaultdict(int)
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends[r.sequence_id]
        ends[r.sequence_id] += r.length
    assert max(ends.values(), default=0) <= 2048 and len(ends) == -(-total // 2048)


def test_token_budget(spark, tables):
    folder, documents, _ = tables
    model = sentencepiece.SentencePieceProcessor(model_file=f"{FOLDER}/piece_bpe_32k.model")
    count = lambda text: len(model.encode(text or ""))
    assert results(queries.token_budget, spark, folder, 4) == [(i, len((t or "").encode()), count(t), count(t) > 4096) for i, t, _ in documents]


def test_document_languages(spark, tables):
    folder, documents, _ = tables
    rows = {r.doc_id: r for r in queries.document_languages(spark, folder).collect()}
    assert sorted(rows) == [i for i, _, _ in documents]
    for i, text, _ in documents:
        assert rows[i].held_out == (zlib.crc32(str(i).encode()) % 4 == 2) and 0 <= rows[i].score <= 1
        assert rows[i].lang_pred == ("en" if any(c.isalpha() for c in text or "") else "und")


def test_page_verdicts(spark, tables):
    folder, _, pages = tables
    want = [
        (1, "a.b.net", "/x", "net/", "block"), (2, "example.net", "/en/a", "example.net/en/", "allow"), (3, "example.com", "/de/", "example.com/de/", "block"),
        (4, "x.org", "/fr/", "org/fr/", "allow"), (5, "", "", None, None), (6, "", "", None, None), (7, "notexample.com", "/de/", None, None), (8, "example.com", "", None, None),
    ]
    found = [r if r[3] else (*r[:4], None) for r in results(queries.page_verdicts, spark, folder, 5)]
    assert found == want[: len(pages)]
