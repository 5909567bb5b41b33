"""Running count of raw rows that do not reach the clean fact, per reason, while extracts stream in.

Spark's state store keeps, per transaction, the rank of its winning attempt, whether that one's
quantity is bad, and how many attempts there were. Each batch writes these for the transactions it
touches, so its work grows with the batch and not with the history. The counts are added up when they
are read, from what was last written of each transaction.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.functions.text import case_blind_equals
from tillroll.operators.cleaning import SUCCESS_STATUS, source_rank
from tillroll.session import COMPRESSION
from tillroll.streaming.upsert import _read_or_empty, extract_stream

REASONS = ("not_winner", "invalid_quantity")
# By how many rows each transaction adds to the two counts, as of a batch.
REMOVED = T.StructType([
    T.StructField("transaction_id", T.LongType()), *(T.StructField(reason, T.LongType()) for reason in REASONS),
    T.StructField("batch_id", T.LongType()),
])


def removed_per_transaction(attempts: DataFrame) -> DataFrame:
    """Per transaction id (null included), how many of its rows are removed for each reason."""
    ranked = F.struct(
        (~case_blind_equals("payment_status", SUCCESS_STATUS)).alias("not_success"),
        source_rank().alias("source_rank"),
        "row_no",
        (~F.coalesce(F.col("quantity") > 0, F.lit(False))).alias("bad_quantity"),
    )
    seen = attempts.groupBy("transaction_id").agg(F.count(F.lit(1)).alias("rows"), F.min(ranked).alias("winner"))
    return seen.select("transaction_id", (F.col("rows") - 1).alias("not_winner"), F.col("winner.bad_quantity").cast("long").alias("invalid_quantity"))


def stream_removed_rows(spark: SparkSession, folders: dict[str, str], root: str, files_per_trigger: int | None = 1) -> None:
    """Counts everything available now, then stops; called again, it goes on with new files only."""

    def write(changed: DataFrame, batch_id: int) -> None:
        changed.write.mode("overwrite").parquet(f"{root}/removed/batch_id={batch_id}", compression=COMPRESSION)

    query = (
        removed_per_transaction(extract_stream(spark, folders, files_per_trigger))
        .writeStream.outputMode("update")
        .option("checkpointLocation", f"{root}/_checkpoint")
        .foreachBatch(write)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def read_removed_rows(spark: SparkSession, root: str) -> DataFrame:
    """The counts after the last batch, one row per reason; 0 where no row was removed."""
    written = _read_or_empty(spark, f"{root}/removed", REMOVED)
    last = written.groupBy("transaction_id").agg(F.max(F.struct("batch_id", *REASONS)).alias("last"))
    sums = last.agg(*[F.coalesce(F.sum(f"last.{reason}"), F.lit(0)).alias(reason) for reason in REASONS])
    return sums.unpivot([], list(REASONS), "reason", "rows")
