"""Publishing, gates, refreshes and profiles on hand-made rows with worked-out results."""

import math

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from tillroll.operators import profiling as P
from tillroll.operators import validation as V
from tillroll.session import scratch_path, stage, staged_for_job
from tillroll.sources.tables import conform_extract


def test_all_failed_gates_are_named_together(spark):
    schema = ("transaction_id long, payment_status string, price double, quantity long, category string, "
              "product_name string, product_id long, source string, std_category string, std_price double")
    stored = spark.createDataFrame(
        [(1, "successful", 1.0, 1, "A", "x", 7, "a", "A", 1.0), (1, "successful", None, 1, "A", "x", 9, "b", None, None)], schema
    )
    with pytest.raises(V.GateError) as failed:
        V.enforce_all(stored, stored.where("source = 'b'"))
    assert failed.value.gate == "validate_cleaning, validate_merge, validate_enrichment"
    assert failed.value.failures == {
        "duplicate_transaction_id_rows": 1, "missing_price_rows": 1, "rows_lost": 1, "unmatched_rows": 1, "unmatched_product_ids": [9],
    }


def test_staged_tables_go_when_their_job_ends(spark):
    with staged_for_job(spark):
        staged = stage(spark.range(3), "numbers")
        path = staged.inputFiles()[0].rsplit("/", 1)[0]
        assert staged.count() == 3
    with pytest.raises(AnalysisException):
        spark.read.parquet(path)
    assert scratch_path(spark, "a") != scratch_path(spark, "a")


def test_profiles_of_worked_rows(spark):
    rows = spark.createDataFrame([(1, "", 1.5), (2, "", None), (3, "", None)], "row_no int, label string, price double")
    nulls = {r.column_name: r[2] for r in P.profile_nulls({"t": rows}).collect()}
    assert nulls == {"row_no": 0, "label": 0, "price": 2}
    assert [r.duplicate_rows for r in P.count_duplicate_rows({"t": rows}).collect()] == [1]
    distinct = {r.column_name: r.approx_unique_count for r in P.approx_profile_uniques({"t": rows}).collect()}
    assert distinct == {"row_no": 3, "label": 1, "price": 2}
    shape = P.profile_shape({"t": rows}).first()
    assert (shape[0], shape[1], shape[2]) == ("t", 3, 3)


def test_nan_survives_where_values_must_stay(spark):
    from tillroll.schema import EXTRACT_TYPES

    row = spark.range(1).select(*(F.lit(None).cast(t).alias(n) for n, t in EXTRACT_TYPES.items())).withColumn("price", F.lit(float("nan")))
    assert math.isnan(conform_extract(row, nan_to_null=False).first().price)
    assert conform_extract(row).first().price is None
