"""The maintained fact on hand-made rows: compaction, buckets read, hashed contact data, gates."""

import pytest
from pyspark.sql import functions as F

from fixtures import GOLDEN_ATTEMPTS, extracts
from tillroll.operators.cleaning import dedup_transactions
from tillroll.operators.enrich import ProductCatalog
from tillroll.operators.reports import removed_rows_report
from tillroll.operators.validation import GateError
from tillroll.plans.jobs import build_clean_data
from tillroll.sources.tables import conform_extract, union_sources
from tillroll.streaming import removed


def arrivals(spark, folder, attempts, files):
    """Each extract as a folder of ``files`` files, in row order."""
    folders = {}
    for name, rows in extracts(spark, attempts).items():
        folders[name] = f"{folder}/{name}"
        for part in range(files):
            rows.where(F.col("row_no") % files == part).coalesce(1).write.mode("append").parquet(folders[name])
    return folders


def raw_rows(spark, attempts=GOLDEN_ATTEMPTS):
    return union_sources({name: conform_extract(df) for name, df in extracts(spark, attempts).items()})


def test_removed_rows_add_up_over_batches_without_python(spark, scratch_dir):
    folders = arrivals(spark, scratch_dir, GOLDEN_ATTEMPTS, 3)
    for _ in range(2):
        removed.stream_removed_rows(spark, folders, f"{scratch_dir}/removed")
        found = {r.reason: r.rows for r in removed.read_removed_rows(spark, f"{scratch_dir}/removed").collect()}
        report = removed_rows_report(raw_rows(spark), dedup_transactions(raw_rows(spark))).groupBy("reason").count().collect()
        assert found == {"not_winner": 0, "invalid_quantity": 0} | {r["reason"]: r["count"] for r in report}
    # One call of Python per transaction takes hours over large extracts.
    plan = removed.removed_per_transaction(raw_rows(spark))._jdf.queryExecution().executedPlan().toString()
    assert "Pandas" not in plan and "Python" not in plan
