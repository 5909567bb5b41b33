"""Profiles shuffle and store short keys of values instead of the values."""

from tillroll.operators.profiling import profile_uniques
from tillroll.plans import raw_profile


def test_distinct_values_are_counted_by_short_keys(spark):
    rows = spark.createDataFrame([("a", 0.0), ("A", -0.0), (None, None), ("a", 1.5)], "x string, y double")
    found = profile_uniques({"t": rows, "none": rows.limit(0)})
    assert [tuple(r) for r in found.collect()] == [("t", "x", "string", 3), ("t", "y", "double", 3), ("none", "x", "string", 0), ("none", "y", "double", 0)]
    assert "Expand" not in found._jdf.queryExecution().optimizedPlan().toString()


def test_delivered_values_are_stored_as_short_digests(spark, scratch_dir):
    rows = spark.createDataFrame([("a", "a"), ("b", None)], "x string, y string")
    raw_profile.add_delivery(rows, "s", "first", scratch_dir)
    stored = spark.read.parquet(f"{scratch_dir}/short-digests/delivery=1").collect()
    assert len({bytes(r.digest) for r in stored}) == 3 and {len(r.digest) for r in stored} == {12}
