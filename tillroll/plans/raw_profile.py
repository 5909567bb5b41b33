"""A profile of raw extracts that grows with every delivery, without reading earlier ones again.

Stored are the digests of all values seen so far, by extract and column, and a log of what each
delivery held. A delivery is profiled alone; only its distinct values meet the stored ones. Its log
entry is written last and makes its values count, so a stop midway leaves the profile as it was.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.session import stage, staged_for_job
from tillroll.sources.tables import table_exists

LOG_SCHEMA = (
    "position int, delivery string, source string, column_name string, rows long, null_count long, "
    "distinct_values long, new_values long, known_values long"
)
VALUES_SCHEMA = "column_name string, digest binary"
# Bytes kept of a SHA-256 digest: enough to tell all values apart, and short to shuffle.
DIGEST_BYTES = 12


def _log(spark: SparkSession, root: str) -> DataFrame:
    path = f"{root}/log"
    return spark.read.schema(LOG_SCHEMA).parquet(path) if table_exists(spark, path) else spark.createDataFrame([], LOG_SCHEMA)


def read_profile(spark: SparkSession, root: str) -> DataFrame:
    """One row per delivery and column, in order of delivery."""
    return _log(spark, root).orderBy("position", "column_name").drop("position")


def add_delivery(rows: DataFrame, source: str, delivery: str, root: str) -> None:
    """Profiles ``rows``, a delivery of the extract ``source``, and merges it with the profile at ``root``.

    Values are compared exactly, by their SHA-256 digests, so no personal data is stored in clear.
    A delivery that the log names for this extract is left alone. One writer at a time.
    """
    spark = rows.sparkSession
    log = _log(spark, root)
    mine = log.where(F.col("source") == source)
    if not mine.where(F.col("delivery") == delivery).isEmpty():
        return
    position = (log.agg(F.max("position")).first()[0] or 0) + 1
    earlier = [f"{root}/short-digests/delivery={r[0]}" for r in mine.select("position").distinct().collect()]
    with staged_for_job(spark):
        pairs = F.array(*(F.struct(F.lit(c).alias("column_name"), F.col(f"`{c}`").cast("string").alias("value")) for c in rows.columns))
        # Repeated values are summed up before the shuffle; digests are only made of distinct ones.
        values = rows.select(F.inline(pairs)).groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
        # The digest covers the column's name, so that values are looked up by it alone.
        digest = F.substring(F.unhex(F.sha2(F.concat("column_name", F.lit(":"), "value"), 256)), 1, DIGEST_BYTES)
        found = stage(values.select("column_name", digest.alias("digest"), "n"), "delivered-values")
        known = spark.read.schema(VALUES_SCHEMA).parquet(*earlier) if earlier else spark.createDataFrame([], VALUES_SCHEMA)
        new = found.where("digest is not null").join(known.select("digest"), "digest", "left_anti").select("column_name", "digest")
        new.write.mode("overwrite").parquet(f"{root}/short-digests/delivery={position}")

        here = found.groupBy("column_name").agg(
            F.sum("n").alias("rows"), F.coalesce(F.sum(F.when(F.col("digest").isNull(), F.col("n"))), F.lit(0)).alias("null_count"),
            F.count("digest").alias("distinct_values"))
        added = spark.read.schema(VALUES_SCHEMA).parquet(f"{root}/short-digests/delivery={position}").groupBy("column_name").agg(F.count(F.lit(1)).alias("new_values"))
        before = mine.groupBy("column_name").agg(F.sum("new_values").alias("before"))
        new_values, before_values = F.coalesce("new_values", F.lit(0)), F.coalesce("before", F.lit(0))
        entry = here.join(added, "column_name", "left").join(before, "column_name", "left").select(
            F.lit(position).alias("position"), F.lit(delivery).alias("delivery"), F.lit(source).alias("source"), "column_name",
            "rows", "null_count", "distinct_values", new_values.alias("new_values"), (new_values + before_values).alias("known_values"))
        entry.coalesce(1).write.mode("append").parquet(f"{root}/log")
