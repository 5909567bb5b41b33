"""From raw documents to packed training sequences, one stored stage after another.

Every stage takes documents as Spark reads them from Parquet files (others are stored first) and
decides about each row by its place in them, so ids may be missing or repeated. Null texts count
as empty, further columns are passed on whatever their names, and an empty table stays empty.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm import decontaminate, language_id, line_dedup, packing, simhash
from tillroll.llm.stored_rows import stored, with_place, without_places
from tillroll.session import stage_in_turn


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that fit none of the languages of the corpus, or have no letters."""
    docs = stored(docs)
    found = language_id.identify(with_place(docs).select(F.col("place").alias("doc_id"), "text"), language_id.learn(docs))
    return without_places(docs, found.where("not accepted").select(F.col("doc_id").alias("place")))


def drop_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps only the first of every line that ten or more documents share."""
    kept = line_dedup.drop_repeated_lines(docs, min_documents=10, keep_first=True)
    return kept.withColumn("n_chars", F.length("text").cast("long")).select(*(F.col(f"`{c}`") for c in docs.columns))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each near-duplicate group: the one with the smallest id.

    A row without an id stays only if no row of its group has one. Of rows with the same id, one stays.
    """
    docs = stored(docs)
    rank = F.struct(F.col("doc_id").isNull().alias("unnamed"), F.coalesce("doc_id", F.lit(0)).alias("id"), "place")
    groups = simhash.near_duplicates(with_place(docs).select(rank.alias("doc_id"), "text"), shingle_words=3, distance=3)
    return without_places(docs, groups.where("doc_id <> component_id").select("doc_id.place"))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that repeat ten words in a row of a benchmark item.

    Shorter items, such as "yes" or "42", stand in many documents that never saw the benchmark.
    """
    docs = stored(docs)
    rows = with_place(docs).select(F.col("place").alias("doc_id"), "text")
    hits = decontaminate.benchmark_hits(rows, spark.read.parquet(f"{sf_dir}/benchmark.parquet"), window=10, short_items=False)
    return without_places(docs, hits.where(F.size("spans") > 0).select(F.col("doc_id").alias("place")))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Packs the documents' tokens into sequences of 2048, one row per piece with its ids."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return packing.pack_documents(docs, tokenizer, capacity=2048, with_ids=True)


STAGES = [
    ("language ID", keep_known_languages),
    ("line dedup", drop_boilerplate),
    ("SimHash near-dedup", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the documents under ``sf_dir``; returns the last one's stored table."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    steps = [(name.replace(" ", "-"), lambda rows, of=function: of(spark, rows, sf_dir)) for name, function in STAGES]
    return stage_in_turn(docs, steps)
