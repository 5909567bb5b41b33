"""Named corpus jobs: each reads its whole table under ``input_dir`` and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm import (
    centroids,
    decontaminate,
    fingerprints,
    language_id,
    license_scan,
    line_dedup,
    packing,
    quality,
    simhash,
    token_counts,
    url_filter,
    warc,
    whitening,
)
from tillroll.session import scratch_path

# The operators' list for judging pages.
URL_RULES = [
    url_filter.Rule("net", "/", "block"),
    url_filter.Rule("example.net", "/en/", "allow"),
    url_filter.Rule("example.com", "/de/", "block"),
    url_filter.Rule("org", "/fr/", "allow"),
]


def _read(spark: SparkSession, input_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{input_dir}/{name}.parquet")


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def archived_pages(spark: SparkSession, input_dir: str) -> DataFrame:
    """Archives every page as a WARC record and reads the archives back, one row per page."""
    captures = _read(spark, input_dir, "pages").select(
        F.col("page_id").alias("capture_id"), "url", F.encode(F.coalesce("html", F.lit("")), "UTF-8").alias("payload")
    )
    path = scratch_path(spark, "archives")
    warc.write_archives(warc.mark_revisits(captures, min_bytes=1000), path)
    number = lambda name: F.regexp_extract(name, r"^<urn:capture:(-?\d+)>$", 1).try_cast("long")
    return warc.read_archives(spark, path, with_payload=False).select(
        number("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", number("refers_to").alias("refers_to"), "target_uri"
    )


def license_notices(spark: SparkSession, input_dir: str) -> DataFrame:
    """Licence notices in documents, with the passage that comes nearest to each licence."""
    return license_scan.find_licenses(_read(spark, input_dir, "documents"))


def benchmark_overlap(spark: SparkSession, input_dir: str) -> DataFrame:
    """How many words of each document repeat ten words in a row of a benchmark item."""
    hits = decontaminate.benchmark_hits(_read(spark, input_dir, "documents"), _read(spark, input_dir, "benchmark"), window=10)
    n_hit = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return hits.select(
        "doc_id", "n_words", n_hit.alias("n_hit"), F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"), (F.size("spans") > 0).alias("contaminated"),
    )


def near_duplicate_groups(spark: SparkSession, input_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    groups = simhash.near_duplicates(_read(spark, input_dir, "documents"), shingle_words=3, distance=3)
    return groups.withColumn("fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0"))


def edit_fingerprints(spark: SparkSession, input_dir: str) -> DataFrame:
    """Winnowed fingerprints of documents, against an edited copy and against the next document."""
    compared = fingerprints.compare_with_next(_read(spark, input_dir, "documents"))
    return compared.select(
        "doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"), F.lower(F.hex("hashes")).alias("fingerprint"),
        F.lower(F.hex("edited_hashes")).alias("edited_fingerprint"), "near_edited", "near_next",
    )


def repeated_line_removal(spark: SparkSession, input_dir: str) -> DataFrame:
    """What is left of each document without the lines that ten or more documents share."""
    documents = _read(spark, input_dir, "documents").select("doc_id", "text", F.size(F.split(F.coalesce("text", F.lit("")), "\n")).cast("long").alias("n_lines"))
    kept = line_dedup.drop_repeated_lines(documents, min_documents=10)
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))


def packed_sequences(spark: SparkSession, input_dir: str) -> DataFrame:
    """Where each tokenized document lies in training sequences of 2048 tokens."""
    return packing.pack_documents(_read(spark, input_dir, "documents"), _tokenizer("word_bpe_49k.json"), capacity=2048)


def token_budget(spark: SparkSession, input_dir: str) -> DataFrame:
    """Tokens of each document, and how much of it fits into 4096 tokens."""
    counted = token_counts.count_tokens(_read(spark, input_dir, "documents"), _tokenizer("piece_bpe_32k.model"), budget=4096)
    return counted.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > 4096).alias("over_limit"), "n_chars_within")


def document_languages(spark: SparkSession, input_dir: str) -> DataFrame:
    """Predicted language of each document; a quarter of the documents is held out of learning."""
    documents = _read(spark, input_dir, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    models = language_id.learn(documents.where(~held_out))
    found = language_id.identify(documents, models)
    return found.select("doc_id", held_out.alias("held_out"), F.col("language").alias("lang_pred"), "score", "accepted")


def page_verdicts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Whether to allow or block the URL of each page."""
    judged = url_filter.judge(_read(spark, input_dir, "pages").select("page_id", "url"), URL_RULES)
    return judged.select("page_id", "host", "path", "rule", "verdict", "risk")


def whitened_embeddings(spark: SparkSession, input_dir: str) -> DataFrame:
    """The first 32 whitened components of every embedding, one row each."""
    vectors = _read(spark, input_dir, "embeddings").select(F.col("vec_id").alias("id"), F.col("embedding").alias("vector"))
    found = whitening.fit(vectors, components=32)
    count, explained, error = (found.centre.count, found.explained, found.identity_error) if found else (0, [], 0.0)
    rows = whitening.whiten(vectors, found).select("id", "deviation", F.posexplode("whitened").alias("place", "whitened"))
    return rows.select(
        F.col("id").alias("vec_id"), (F.col("place") + 1).alias("component"), F.lit(count).cast("long").alias("n"), "deviation", "whitened",
        F.get(F.lit(explained).cast("array<double>"), "place").alias("explained"), F.lit(error).alias("identity_error"),
    )


def document_quality(spark: SparkSession, input_dir: str) -> DataFrame:
    """Which documents are good enough to keep, and the counts that speak for or against them."""
    judged = quality.judge(_read(spark, input_dir, "documents"), _read(spark, input_dir, "labels"))
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "goodness"
    )


def embedding_clusters(spark: SparkSession, input_dir: str) -> DataFrame:
    """The nearest of eight centroids for every embedding, after ten rounds of moving them."""
    vectors = _read(spark, input_dir, "embeddings").select(F.col("vec_id").alias("id"), F.col("embedding").alias("vector"))
    return centroids.cluster(vectors, clusters=8, rounds=10, dimension=64).withColumnRenamed("id", "vec_id")
