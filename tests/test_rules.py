"""Row-level rules: digests, rounding, categories, dedup ranking, quantity filter."""

import hashlib

from pyspark.sql import Row
from pyspark.sql import functions as F

from tillroll.functions.numbers import round_half_even
from tillroll.functions.text import WHITESPACE, normalize_text, sha256_hex
from tillroll.operators.cleaning import dedup_transactions, filter_valid_quantities, standardize_categories
from tillroll.sources.tables import conform_extract, union_sources

from fixtures import extracts


def test_whitespace_set_matches_python():
    assert WHITESPACE == "".join(c for c in map(chr, range(0x110000)) if c.isspace())
    assert " " in WHITESPACE and " " in WHITESPACE and "\x1c" in WHITESPACE


def test_digest_of_padded_mixed_case_email(spark):
    # Made-up address for the test.
    df = spark.createDataFrame([("\tA@X.com\t",), (None,), ("",), ("a b ",)], "e string")
    got = [r[0] for r in df.select(sha256_hex("e")).collect()]
    assert got[0].startswith("478abec743056916")
    assert got[0] == hashlib.sha256(b"a@x.com").hexdigest()
    assert got[1] is None
    assert got[2] == hashlib.sha256(b"").hexdigest()
    assert got[3] == hashlib.sha256(b"a b").hexdigest()


def test_normalize_text(spark):
    df = spark.createDataFrame([("　 Home Appliances ",)], "c string")
    assert df.select(normalize_text("c")).first()[0] == "home appliances"


def test_round_half_even(spark):
    df = spark.createDataFrame([(0.125,), (0.545,), (1.015,), (-0.125,), (None,)], "x double")
    got = [r[0] for r in df.select(round_half_even(F.col("x"), 2)).collect()]
    assert got == [0.12, 0.55, 1.01, -0.12, None]


def test_categories(spark):
    values = ["ELEC", " electronics\t", "Cloth", "FURN", "home", "Home Appliances", "home  appliances", "toys", None,
              " furniture "]
    df = spark.createDataFrame([(v,) for v in values], "category string")
    got = [r[0] for r in standardize_categories(df).collect()]
    assert got == ["Electronics", "Electronics", "Clothing", "Furniture", "Home Appliances", "Home Appliances",
                   None, None, None, "Furniture"]


def test_dedup_prefers_success_then_extract_order(spark):
    raw = union_sources({n: conform_extract(df) for n, df in extracts(spark).items()})
    winners = {r["transaction_id"]: (r["source"], r["row_no"]) for r in dedup_transactions(raw).collect()}
    assert winners[1] == ("retail_data1", 2)
    assert winners[5] == ("retail_data1", 6)
    assert len(winners) == 8


def test_dedup_null_ids_and_status_ranking(spark):
    rows = [
        Row(source="retail_data1", row_no=1, transaction_id=None, payment_status="failed", quantity=1),
        Row(source="retail_data2", row_no=1, transaction_id=None, payment_status="successful", quantity=1),
        Row(source="retail_data1", row_no=2, transaction_id=9, payment_status=" successful", quantity=1),
        Row(source="retail_data2", row_no=0, transaction_id=9, payment_status="SUCCESSFUL", quantity=1),
        Row(source="retail_data1", row_no=3, transaction_id=10, payment_status=None, quantity=1),
        Row(source="retail_data1", row_no=4, transaction_id=10, payment_status="pending", quantity=1),
    ]
    df = spark.createDataFrame(rows, "source string, row_no long, transaction_id long, payment_status string, quantity long")
    got = sorted((r["transaction_id"] or -1, r["source"], r["row_no"]) for r in dedup_transactions(df).collect())
    assert got == [(-1, "retail_data2", 1), (9, "retail_data2", 0), (10, "retail_data1", 3)]


def test_dedup_does_not_depend_on_partitioning(spark, data_dir):
    raw = union_sources({n: conform_extract(spark.read.parquet(f"{data_dir}/odd/{n}.parquet"))
                         for n in ("retail_data1", "retail_data2")})
    a = dedup_transactions(raw).select("source", "row_no")
    b = dedup_transactions(raw.repartition(13, "row_no")).select("source", "row_no")
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    assert a.count() == raw.select(F.struct("transaction_id")).distinct().count()


def test_quantity_filter_drops_null_zero_negative(spark):
    df = spark.createDataFrame([(1,), (0,), (-3,), (None,), (5,)], "quantity long")
    assert [r[0] for r in filter_valid_quantities(df).collect()] == [1, 5]
