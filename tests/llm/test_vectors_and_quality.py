"""Whitening, clustering and quality rules against plain versions of what they compute."""

import hashlib
import math
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tillroll.llm import boosted_trees, centroids, quality, queries, spectral, whitening

VECTORS = "vec_id long, embedding array<float>, whitened string, cluster string"


def made_up_vectors(count=60, dimension=64, seed=1):
    """Rows of a table of vectors, with copies, a missing id and vectors that can't be used."""
    chance = np.random.default_rng(seed)
    rows = [(i, chance.normal(0, 0.3, dimension).astype("f4").tolist()) for i in range(count)]
    rows += [(count, rows[0][1]), (count + 1, rows[0][1]), (None, rows[1][1]), (7, rows[2][1])]
    bad = [None, [], [None] * dimension, [math.nan] + [0.0] * (dimension - 1), [math.inf] * dimension, [0.5] * (dimension - 1)]
    return rows + [(1000 + i, vector) for i, vector in enumerate(bad)]


def table(spark, folder, name, rows, schema):
    width = len(schema.split(","))
    spark.createDataFrame([(*row, *["x"] * (width - len(row))) for row in rows], schema).repartition(3).write.parquet(f"{folder}/{name}.parquet")


@pytest.mark.parametrize("matrix", [
    np.cov(np.random.default_rng(2).normal(size=(90, 20)).T),
    np.diag([3.0, 3.0, 1.0, 0.0, 2.0]),
    np.full((6, 6), 0.25),
    np.eye(4),
    np.zeros((3, 3)),
    np.array([[2.0]]),
])
def test_eigenvectors_of_symmetric_matrices(matrix):
    values, vectors = spectral.eigenvectors(matrix)
    assert np.allclose(values, np.linalg.eigvalsh(matrix)[::-1], atol=1e-13)
    assert np.allclose(vectors.T @ vectors, np.eye(len(matrix)), atol=1e-13)
    assert np.allclose(matrix @ vectors, vectors * values, atol=1e-13)


def test_whitened_embeddings(spark, scratch_dir):
    rows = made_up_vectors(count=200)
    table(spark, scratch_dir, "embeddings", rows, VECTORS)
    got = queries.whitened_embeddings(spark, scratch_dir).toPandas()
    used = [(i, v) for i, v in rows[:204]]
    x = np.floor(64 * np.array([v for _, v in used], float)).astype(int) + 1_000_000
    n, sums = len(x), x.sum(axis=0)
    centred = (n * x - sums) / n
    values, vectors = np.linalg.eigh(centred.T @ centred / n)
    want = centred @ vectors[:, ::-1][:, :32] / np.sqrt(values[::-1][:32])
    assert set(got.n) == {n} and len(got) == 32 * n
    assert 0 <= got.identity_error.max() < 1e-10
    assert sorted(got.deviation) == sorted(np.repeat(((n * x - sums) ** 2).sum(axis=1), 32))
    one = got.dropna(subset="vec_id").drop_duplicates(["vec_id", "component"]).pivot(index="vec_id", columns="component", values="whitened").loc[range(100)].to_numpy()
    assert np.allclose(np.abs(one), np.abs(want[:100]), atol=1e-9)
    assert np.allclose(got.groupby("component").explained.first(), values[::-1][:32] / values.sum())


def test_whitening_without_variance_or_vectors(spark):
    rows = spark.createDataFrame([(1, [1.0, 2.0, 3.0]), (2, [1.0, 4.0, 3.0]), (3, [1e30, 0.0]), (4, None)], "id long, vector array<double>")
    found = whitening.fit(rows)
    got = {r.id: r.whitened for r in whitening.whiten(rows, found).collect()}
    assert found.explained == [1.0, 0.0, 0.0] and found.identity_error < 1e-12
    assert got[1][0] == pytest.approx(-got[2][0]) and abs(got[1][0]) == pytest.approx(1) and got[1][1:] == [0.0, 0.0]
    assert set(got) == {1, 2}
    nothing = rows.where("vector is null")
    assert whitening.fit(nothing) is None and whitening.whiten(nothing, None).count() == 0


def test_embedding_clusters(spark, scratch_dir):
    rows = made_up_vectors()
    table(spark, scratch_dir, "embeddings", rows, VECTORS)
    got = queries.embedding_clusters(spark, scratch_dir)
    used = [(i, np.floor(1024 * np.array(v, float)).astype(int)) for i, v in rows[:64]]
    named = sorted((hashlib.sha256(f"3:{i}".encode()).hexdigest(), v.tolist()) for i, v in used if i is not None)
    x, centres = np.array([v for _, v in used]), np.array([v for _, v in named[:8]])
    squares = lambda: ((x[:, None] - centres) ** 2).sum(axis=2)
    for _ in range(10):
        best = squares().argmin(axis=1)
        centres = np.array([x[best == c].sum(axis=0) // (best == c).sum() if (best == c).any() else centres[c] for c in range(8)])
    best, near = squares().argmin(axis=1), squares().min(axis=1)
    digest = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centres.tolist()]
    want = [(i, int(b), int(d), int(near[best == b].sum()), int(near.sum()), digest[b]) for (i, _), b, d in zip(used, best, near)]
    order = lambda r: (r[0] is None, r)
    assert sorted(map(tuple, got.collect()), key=order) == sorted(want, key=order)


def test_few_and_no_vectors_to_cluster(spark):
    rows = spark.createDataFrame([(1, [0.0, 1.0]), (2, [0.0, 1.0]), (3, [1e30, -5.0]), (4, None)], "id long, vector array<float>")
    got = {r.id: (r.distance, r.inertia) for r in centroids.cluster(rows, dimension=2).collect()}
    assert got == {1: (0, 0), 2: (0, 0), 3: (0, 0)}
    assert centroids.cluster(rows.where("id = 4"), dimension=2).count() == 0


def counted(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    lines = [line for line in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    windows = Counter(tuple(words[i : i + 5]) for i in range(len(words) - 4))
    repeated = {i + j for i in range(len(words) - 4) if windows[tuple(words[i : i + 5])] > 1 for j in range(5)}
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeated)


def test_document_quality_counts(spark, scratch_dir):
    chance = np.random.default_rng(3)
    texts = [" ".join(chance.choice(["é", "b#", "日本", " ", "a\n", "\n\n", "x y\n"], 40)) for _ in range(60)]
    texts += [None, "", " \n\t", "a b c d e", "a b c d e a b c d e", "a b c d e\nf", "b c d e a b", "a b c d e " * 3000, texts[0]]
    table(spark, scratch_dir, "documents", [(i, t) for i, t in enumerate(texts)], "doc_id long, text string, n_words string, kept string")
    table(spark, scratch_dir, "labels", [(1, 1)], "doc_id long, quality int, toxic string")
    got = {r.doc_id: r for r in queries.document_quality(spark, scratch_dir).collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        want = counted(text)
        assert tuple(got[i])[1:6] == want
        assert got[i].base_failed == (want[0] < 10 or 100 * want[4] > 20 * want[0])
        assert not (got[i].kept and got[i].base_failed)


def test_quality_of_held_out_documents(spark, data_dir):
    documents, labels = (spark.read.parquet(f"{data_dir}/sf0.01/{t}.parquet") for t in ("documents", "labels"))
    held_out = F.col("doc_id") % 3 == 0
    judged = quality.judge(documents, labels.where(~held_out)).join(labels.where(held_out), "doc_id").where("not base_failed")
    right = judged.agg(F.avg((F.col("kept") == (F.col("quality") == 1)).cast("int"))).first()[0]
    assert right > 0.95


def test_no_documents_or_labels(spark):
    documents = spark.createDataFrame([(1, "one two three four five six seven eight nine ten")], "doc_id long, text string")
    labels = spark.createDataFrame([(None, 1), (1, None), (5, 0)], "doc_id long, quality int")
    assert quality.judge(documents, labels).first().kept
    assert quality.judge(documents.limit(0), labels).count() == 0


def test_trees_follow_directions():
    chance = np.random.default_rng(5)
    x = chance.uniform(size=(3000, 3))
    y = (x[:, 0] + 0.2 * np.sin(9 * x[:, 0]) - x[:, 1] + chance.normal(0, 0.2, 3000) > 0).astype(float)
    trees = boosted_trees.fit_trees(x, y, [1, -1, 0])
    assert ((trees.chance(x) > 0.5) == (y > 0)).mean() > 0.85
    line = np.linspace(0, 1, 200)
    for row in x[:50]:
        for feature, way in ((0, 1), (1, -1)):
            rows = np.tile(row, (200, 1))
            rows[:, feature] = line
            assert (way * np.diff(trees.chance(rows)) >= -1e-12).all()
