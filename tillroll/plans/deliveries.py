"""The clean fact kept in storage over many separate deliveries of extract rows.

Stored is the winning attempt of every transaction, cleaned and enriched. Winners with a bad
quantity are stored too, as they keep their transaction out of the fact; readers do not see them.

The stored rows lie in a few folders, oldest first, and a newer folder's row of a transaction
replaces an older one's. A delivery writes one new folder with the rows that it changes. It takes in
the folders before it that hold at most ``GROWTH`` times as many rows, which drops replaced rows.
So the folders' sizes fall steeply: their number grows with the logarithm of the table's size, and
the bulk of a large table is written anew only once much of it has changed.

To learn what its transactions had before, a delivery looks them up. Every folder is written in
order of the ids within each file, with Bloom filters, so that few ids read few row groups.

The log entry written last names the folders that count from then on. A stop before that entry
leaves the stored fact as it was, and the delivery is applied again from the start; one in the log
is never applied twice. Folders that neither of the last two entries names are written over.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import count

from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.operators.cleaning import attempt_order, dedup_transactions, filter_valid_quantities
from tillroll.operators.enrich import ProductCatalog, as_catalog
from tillroll.plans.jobs import fact_rows
from tillroll.session import with_setting
from tillroll.sources.tables import table_exists
from tillroll.sources.writers import write_counted

LOG_SCHEMA = (
    "position int, delivery string, folders array<struct<name string, rows long>>, "
    "rows_received long, inserted long, replaced long, removed long, fact_rows long"
)
# A delivery takes in earlier folders with at most so many times its own rows.
GROWTH = 4
# Up to so many ids are looked up one by one; more are joined with the stored rows.
LOOKUP_IDS = 1000
# What decides which version of a transaction counts. Of rows that stay where they are, no more is read.
RANKED = ("transaction_id", "payment_status", "source", "row_no", "quantity")
BLOOM_FILTERS = {"parquet.bloom.filter.enabled#transaction_id": "true", "parquet.bloom.filter.adaptive.enabled": "true"}


def delivery_log(spark: SparkSession, root: str) -> DataFrame:
    """One row per delivery applied, in order: what it held, what it changed and the folders that count since."""
    path = f"{root}/log"
    log = spark.read.schema(LOG_SCHEMA).parquet(path) if table_exists(spark, path) else spark.createDataFrame([], LOG_SCHEMA)
    return log.orderBy("position")


def read_stored_fact(spark: SparkSession, root: str) -> DataFrame:
    """The fact after the last delivery in the log."""
    last = delivery_log(spark, root).orderBy(F.desc("position")).first()
    if last is None:
        raise ValueError(f"No delivery has been applied under {root}")
    *older, current = [spark.read.parquet(f"{root}/{folder.name}") for folder in last.folders]
    for rows in reversed(older):
        current = rows.join(*_same_ids(rows, current), "left_anti").unionByName(current, allowMissingColumns=True)
    return filter_valid_quantities(current)


def _same_ids(rows: DataFrame, others: DataFrame):
    """What to join ``rows`` with, and on what, to find those whose id ``others`` hold; null is an id."""
    ids = others.select(F.col("transaction_id").alias("_id"))
    return ids, F.col("transaction_id").eqNullSafe(F.col("_id"))


def rows_of(stored: DataFrame, changed: DataFrame, few: bool) -> DataFrame:
    """The stored rows of all transactions in ``changed``; if these are ``few``, by their ids' values."""
    if not few:
        return stored.join(*_same_ids(stored, changed), "left_semi")
    ids = {r[0] for r in changed.select("transaction_id").collect()}
    found = F.col("transaction_id").isin(sorted(ids - {None}))
    return stored.where(found | F.col("transaction_id").isNull() if None in ids else found)


def _free_folder(entries: Sequence[Row]) -> str:
    """A folder that no entry names, so that readers of the last states are not disturbed."""
    taken = {folder.name for entry in entries for folder in entry.folders}
    return next(name for name in (f"rows-{n}" for n in count()) if name not in taken)


def apply_delivery(rows: DataFrame, catalog: ProductCatalog | DataFrame, root: str, delivery: str) -> None:
    """Merges the raw ``rows`` of one delivery into the fact under ``root`` and logs what changed.

    ``delivery`` names it; one that the log already names is left alone. One writer at a time.
    """
    spark = rows.sparkSession
    log = delivery_log(spark, root)
    if not log.where(F.col("delivery") == delivery).isEmpty():
        return
    entries = log.orderBy(F.desc("position")).limit(2).collect()
    last = entries[0] if entries else None
    arrived = fact_rows(dedup_transactions(rows), as_catalog(catalog)).persist()
    try:
        size = arrived.count()
        few, kept = size <= LOOKUP_IDS, list(last.folders) if last else []
        versions = arrived.withColumns({"_stored": F.lit(False), "_written": F.lit(True)})
        while kept and kept[-1].rows <= GROWTH * size:
            size += kept[-1].rows
            versions = _with_stored(versions, spark.read.parquet(f"{root}/{kept.pop().name}"), written=True)
        for folder in kept:
            known = rows_of(spark.read.parquet(f"{root}/{folder.name}").select(*RANKED), arrived, few)
            versions = _with_stored(versions, known, written=False)
        name = _free_folder(entries)
        # Beyond the threshold, Spark would look for all ids between the smallest and the largest.
        with with_setting(spark, "spark.sql.parquet.pushdown.inFilterThreshold", str(LOOKUP_IDS)):
            written, inserted, replaced, removed = write_counted(
                _winners(versions), f"{root}/{name}", ["_written", "_inserted", "_replaced", "_removed"], BLOOM_FILTERS)
    finally:
        arrived.unpersist()
    folders = [*map(tuple, kept), (name, written)]
    fact_size = (last.fact_rows if last else 0) + inserted - removed
    entry = (last.position + 1 if last else 1, delivery, folders, rows.count(), inserted, replaced, removed, fact_size)
    spark.createDataFrame([entry], LOG_SCHEMA).coalesce(1).write.mode("append").parquet(f"{root}/log")


def _with_stored(versions: DataFrame, stored: DataFrame, written: bool) -> DataFrame:
    marked = stored.withColumns({"_stored": F.lit(True), "_written": F.lit(written)})
    return versions.unionByName(marked, allowMissingColumns=True)


def _winners(versions: DataFrame) -> DataFrame:
    """The best version of each transaction, if it is to be written, marked with what it changes.

    A stored version was the best attempt when it was written, so newer versions rank before older ones.
    """
    ranked = Window.partitionBy("transaction_id").orderBy(*attempt_order(), F.desc("_stored"))
    everywhere = ranked.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    in_fact = F.coalesce(F.col("quantity") > 0, F.lit(False))
    was_in = F.first(F.when(F.col("_stored"), in_fact), ignorenulls=True).over(everywhere)
    new = ~F.col("_stored")
    return (
        versions.withColumn("_was_in", F.coalesce(was_in, F.lit(False)))
        .withColumn("_attempt", F.row_number().over(ranked))
        .where("_attempt = 1 and _written")
        .withColumns({
            "_inserted": new & in_fact & ~F.col("_was_in"),
            "_replaced": new & in_fact & F.col("_was_in"),
            "_removed": new & ~in_fact & F.col("_was_in"),
        })
    )
