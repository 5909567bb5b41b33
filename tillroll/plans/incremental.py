"""Refresh only the month partitions of a published fact that a new load can change."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.operators.cleaning import dedup_transactions, filter_valid_quantities
from tillroll.operators.enrich import ProductCatalog, as_catalog
from tillroll.operators.kpis import money_sum
from tillroll.operators.validation import enforce_all
from tillroll.plans.jobs import fact_rows
from tillroll.schema import EXTRACTS
from tillroll.session import stage, staged_for_job
from tillroll.sources.writers import FACT_PARTITION


def refresh_touched_months(raw: DataFrame, catalog: ProductCatalog | DataFrame, new_load: Column, table_path: str) -> DataFrame:
    """Work out the transactions of a new load anew and rewrite only the months they touch.

    ``raw`` holds every extract row received so far and ``new_load`` marks the rows of the
    newest load; ``table_path`` holds the fact published before that load, partitioned by
    ``transaction_month``. A month is touched when an id (null included) with a row in the
    new load sits in it before or after the load; no other month can change, because a
    transaction's row depends only on that id's attempts. Touched months get their stored rows
    of other ids and the new rows of these; a month left without rows is emptied, and all other
    partitions stay as they are. Raises a ``GateError``, before anything is overwritten, when
    the fact as it will be fails a gate, be it by a fault in an untouched month that the new load
    has not mended.

    Returns one row per touched month present after the load: ``transaction_month``,
    ``rows`` and ``revenue``.
    """
    spark = raw.sparkSession
    cat = as_catalog(catalog)
    with staged_for_job(spark):
        new_ids = stage(raw.where(new_load).select(F.col("transaction_id").alias("_new_id")).distinct(), "new-ids")

        def joined(df: DataFrame, how: str) -> DataFrame:
            return df.join(new_ids, F.col("transaction_id").eqNullSafe(F.col("_new_id")), how)

        attempts = dedup_transactions(joined(raw, "left_semi"))
        rebuilt = stage(fact_rows(filter_valid_quantities(attempts), cat), "rebuilt")
        stored = spark.read.schema(rebuilt.schema).parquet(table_path).select(*rebuilt.columns)
        months = joined(stored, "left_semi").select(FACT_PARTITION).union(rebuilt.select(FACT_PARTITION))
        touched = [r[0] for r in months.distinct().collect()]
        others = joined(stored.where(F.col(FACT_PARTITION).isin(touched)), "left_anti")
        changed = stage(others.unionByName(rebuilt), "changed-months")
        after = stored.where(~F.col(FACT_PARTITION).isin(touched)).unionByName(changed)
        enforce_all(after, after.where(F.col("source").isin(list(EXTRACTS))))

        (changed.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(FACT_PARTITION).parquet(table_path))
        summary = changed.groupBy(FACT_PARTITION).agg(F.count(F.lit(1)).alias("rows"), money_sum().cast("double").alias("revenue"))
        filled = summary.collect()
        # Dynamic overwrite replaces only partitions that get rows.
        for month in set(touched) - {r[0] for r in filled}:
            changed.drop(FACT_PARTITION).limit(0).write.mode("overwrite").parquet(f"{table_path}/{FACT_PARTITION}={month}")
        return spark.createDataFrame(filled, summary.schema).orderBy(FACT_PARTITION)
