"""What the stages of the corpus pipeline keep and drop, and rows dropped from stored tables."""

import os

import numpy as np
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from tillroll.llm.stored_rows import stored, with_place, without_places
from tillroll.session import shared_dir

PROSE = "the quick brown fox jumps over a lazy dog while seven wizards mix bold potions in old stone jars near the quiet harbour"
OTHER = "every spring our neighbours plant tall sunflowers along their fence and children count bees until supper is ready at home"
# Columns named like those that the stages use themselves.
DOC = "doc_id long, text string, lang string, number int, place string, _file string, file string, _metadata int"


def documents(spark, texts):
    return spark.createDataFrame([(i, t, "en", k, "here", "f", "g", k) for k, (i, t) in enumerate(texts)], DOC)


def numbers(rows):
    assert all(tuple(r)[4:7] == ("here", "f", "g") and r[7] == r.number for r in rows.collect())
    return sorted(r.number for r in rows.collect())


def test_dropped_rows_leave_the_others_in_place(spark, scratch_dir):
    documents(spark, [(k % 50, "x") for k in range(70_000)]).repartition(3).write.parquet(f"{scratch_dir}/rows")
    rows = spark.read.parquet(f"{scratch_dir}/rows")
    assert stored(rows) is rows and with_place(rows).select("place").distinct().count() == 70_000
    dropped = with_place(rows).where("number % 7 < 3").select("place")
    for broadcast_bitmaps in (100, 2):
        kept = without_places(rows, dropped.union(dropped), broadcast_bitmaps)
        assert kept.schema == rows.schema and numbers(kept) == [k for k in range(70_000) if k % 7 >= 3]
        assert "Exchange hashpartitioning" not in kept._jdf.queryExecution().executedPlan().toString()
    assert without_places(rows, dropped.limit(0)).count() == 70_000


def test_rejected_rows_go_alone(spark, data_dir):
    corpus = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet").where("lang = 'en' and doc_id < 400")
    known = corpus.orderBy("doc_id").first()
    # Made-up rows without letters: one without an id, one that shares the id of a clean document.
    odd = corpus.limit(1).select(*(F.lit(None).cast(t).alias(c) for c, t in corpus.dtypes)).withColumn("text", F.lit("12 _ !"))
    kept = corpus_pipeline.keep_known_languages(spark, corpus.union(odd).union(odd.withColumn("doc_id", F.lit(known.doc_id))), "")
    assert kept.where("text = '12 _ !'").count() == 0
    assert kept.where(F.col("doc_id") == known.doc_id).count() == 1


def test_one_row_of_each_group_stays(spark):
    docs = documents(spark, [(None, PROSE), (5, PROSE), (3, PROSE), (3, PROSE), (None, OTHER), (None, OTHER)])
    kept = numbers(corpus_pipeline.drop_near_duplicates(spark, docs, ""))
    assert len(kept) == 2 and kept[0] in (2, 3) and kept[1] in (4, 5)


def test_repeated_lines_keep_their_first(spark):
    docs = documents(spark, [(k, f"own line {k}\nMenu") for k in range(12)] + [(None, None)])
    kept = {r.doc_id: r.text for r in corpus_pipeline.drop_boilerplate(spark, docs, "").collect()}
    assert kept == {0: "own line 0\nMenu", None: None} | {k: f"own line {k}" for k in range(1, 12)}


def test_leaking_rows_go_alone(spark, scratch_dir):
    spark.createDataFrame([("a", PROSE)], "item_id string, text string").write.parquet(f"{scratch_dir}/benchmark.parquet")
    docs = documents(spark, [(None, PROSE), (1, PROSE), (1, OTHER), (None, OTHER)])
    assert numbers(corpus_pipeline.drop_benchmark_leaks(spark, docs, scratch_dir)) == [2, 3]


def test_short_benchmark_items_drop_nothing(spark, scratch_dir):
    items = [("a", PROSE), ("b", "bees"), ("c", "until supper is ready"), ("d", "!")]
    spark.createDataFrame(items, "item_id string, text string").write.parquet(f"{scratch_dir}/benchmark.parquet")
    docs = documents(spark, [(1, OTHER), (2, "bees bees bees bees bees bees bees bees bees bees bees"), (3, f"{OTHER} {PROSE}")])
    assert numbers(corpus_pipeline.drop_benchmark_leaks(spark, docs, scratch_dir)) == [0, 1]


def test_the_whole_pipeline(spark, scratch_dir):
    """Clean documents come out as the tokens of their texts; tables stored on the way are gone."""
    chance = np.random.default_rng(4)
    vocabulary = [w + e for w in PROSE.split() + OTHER.split() for e in ("", "s", "ing")]
    clean = [(i, " ".join(chance.choice(vocabulary, 60))) for i in range(30)]
    bad = [(100, clean[0][1]), (101, PROSE), (102, None), (103, ""), (104, "?! 12"), (None, clean[1][1])]
    documents(spark, clean + bad).write.parquet(f"{scratch_dir}/documents.parquet")
    spark.createDataFrame([("a", PROSE)], "item_id string, text string").write.parquet(f"{scratch_dir}/benchmark.parquet")
    staging = f"{shared_dir(spark).removeprefix('file:')}/tillroll-staging"
    tables = lambda: {f"{a}/{b}" for a in (os.listdir(staging) if os.path.isdir(staging) else []) for b in os.listdir(f"{staging}/{a}")}
    before = tables()
    pieces = corpus_pipeline.run(spark, scratch_dir)
    assert {t.split("/")[1] for t in tables() - before} == {"best-fit-packing"}
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    got = {r.doc_id: np.frombuffer(r.ids, "<u4").tolist() for r in pieces.collect()}
    assert got == {i: [*tokenizer.encode(t, add_special_tokens=False).ids, 0] for i, t in clean}


def test_empty_tables_stay_empty(spark, scratch_dir):
    documents(spark, []).write.parquet(f"{scratch_dir}/documents.parquet")
    spark.createDataFrame([], "item_id string, text string").write.parquet(f"{scratch_dir}/benchmark.parquet")
    assert corpus_pipeline.run(spark, scratch_dir).count() == 0
