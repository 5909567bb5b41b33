"""Publications, quarantine, erasure, growing profiles and reports on hand-made rows with worked-out results."""

import datetime as dt
import os
import threading

import pytest
from pyspark import inheritable_thread_target
from pyspark.sql import functions as F

from fixtures import GOLDEN_ATTEMPTS, attempt, catalog, extracts, write_inputs
from tillroll.functions.text import sha256_hex
from tillroll.operators import kpis as K
from tillroll.operators import profiling as P
from tillroll.plans import jobs, queries, raw_profile, releases
from tillroll.sources import publications
from tillroll.sources.tables import conform_extract, union_sources


def raw_rows(spark, attempts=GOLDEN_ATTEMPTS):
    return union_sources({name: conform_extract(df) for name, df in extracts(spark, attempts).items()})


def test_publishers_at_the_same_time_do_not_disturb_readers(spark, scratch_dir):
    """Two slow publishers run while a reader looks on; each gets a number of its own."""
    def writer(size):
        def write(folder):
            spark.range(size).write.parquet(f"{folder}/a")
            meet.wait()
            spark.range(size).write.parquet(f"{folder}/b")
            return ["a", "b"]
        return write

    def count(table, number=None):
        return publications.read_published(spark, scratch_dir, table, number).count()

    meet = threading.Barrier(1)
    assert publications.publish(spark, scratch_dir, writer(1)) == 1
    meet, numbers = threading.Barrier(3), []
    run = inheritable_thread_target(spark)(lambda size: numbers.append(publications.publish(spark, scratch_dir, writer(size))))
    threads = [threading.Thread(target=run, args=(size,)) for size in (2, 3)]
    for thread in threads:
        thread.start()
    while meet.n_waiting < 2:
        assert (count("a"), count("b")) == (1, 1)
    meet.wait()
    for thread in threads:
        thread.join()
    assert sorted(numbers) == [2, 3] and sorted(count("a", n) for n in numbers) == [2, 3]
    assert all(count("a", n) == count("b", n) for n in (1, 2, 3))
    assert len(publications.superseded_folders(spark, scratch_dir)) == 2


def test_a_failure_midway_leaves_the_earlier_tables(spark, scratch_dir, monkeypatch):
    inputs, out = write_inputs(spark, f"{scratch_dir}/in"), f"{scratch_dir}/out"
    jobs.publish_clean_retail(spark, inputs, out)
    before = os.listdir(out)
    with monkeypatch.context() as patched:
        def stopped(fact, kpis, folder):
            fact.limit(1).write.parquet(f"{folder}/clean_data")
            raise OSError("stopped midway")
        patched.setattr(jobs, "export_tables", stopped)
        with pytest.raises(OSError):
            jobs.publish_clean_retail(spark, inputs, out)
    assert publications.read_published(spark, out, "clean_data").count() == 6
    assert os.listdir(out) == before
    # A manifest whose writer has not finished is not read, and its number is not given out again.
    open(f"{out}/_published/2", "w").close()
    assert list(publications.publications(spark, out)) == [1]
    assert releases.publish_release(raw_rows(spark), catalog(spark), out) == 3


def test_published_kpis_equal_single_ones(spark, data_dir):
    _, raw, products = jobs.read_inputs(spark, f"{data_dir}/sf0.001")
    fact = jobs.build_clean_data(raw, products).fact
    single = {
        "kpi_total_revenue": K.kpi_total_revenue, "kpi_revenue_by_category": K.kpi_revenue_by_category, "kpi_revenue_by_city": K.kpi_revenue_by_city,
        "kpi_monthly_trend": K.kpi_monthly_trend, "kpi_top_five_products": K.kpi_top_products, "kpi_by_payment_method": K.kpi_by_payment_method,
        "kpi_online_vs_offline": K.kpi_online_vs_offline, "kpi_avg_order_value": K.kpi_avg_order_value,
    }
    for rows in (fact, fact.limit(0)):
        published = K.all_kpis(rows)
        assert list(published) == list(single)
        for name, table in published.items():
            want = single[name](rows)
            assert table.dtypes == want.dtypes, name
            assert table.collect() == want.collect(), name


def test_defective_rows_are_set_aside(spark, scratch_dir):
    rows = GOLDEN_ATTEMPTS + [
        attempt(2, 8, 98, 999, None, "toys", None, 1, 7.0, "2024-12-24", "str", "Delhi", "UPI", "FAILED", "online"),
        attempt(2, 9, None, 101, "x", "elec", 1.0, 1, 0.5, "2024-01-01", "str", "Delhi", "UPI", "successful", "online"),
    ]
    found = {r.row_no if r.source == "retail_data2" else -r.row_no: (r.reasons, r.revenue) for r in jobs.publish_with_quarantine(raw_rows(spark, rows), catalog(spark), scratch_dir).collect()}
    assert found == {
        2: (["discount_missing"], None),
        3: (["date_missing"], 12000.0),
        8: (["date_after_load", "discount_out_of_range", "failed_payment", "missing_category", "missing_price", "missing_product_name", "unmatched_product"], None),
    }
    good = publications.read_published(spark, scratch_dir, "clean_data")
    assert sorted(r.transaction_id or 0 for r in good.collect()) == [0, 1, 2, 4, 8]
    total = publications.read_published(spark, scratch_dir, "kpi_total_revenue").first().value
    assert total == good.agg(F.sum("revenue")).first()[0]


def purchases(spark):
    """Made-up sales: customers 1 (linked in a chain), 5 and 6, one without contact data and one without ids."""
    day, later = dt.date(2024, 1, 5), dt.date(2024, 2, 5)
    rows = [
        (1, 1, "a", "1", "Lamp", day, 2, 10.0), (2, 2, "b", "1", "Lamp", day, 2, 11.0), (3, 3, "b", None, "Lamp", day, 2, None),
        (4, 4, "b", None, "Sofa", day, 2, 5.0), (5, 5, "c", None, "Sofa", day, 1, 5.0), (6, 6, "d", "4", "Lamp", day, 2, 5.0),
        (7, 7, "d", None, "Sofa", day, 1, 5.0), (8, 8, "d", None, "Sofa", later, 1, 5.0), (9, 9, None, None, "Lamp", day, 2, 1.0),
        (10, None, "e", "5", "Lamp", day, 2, 1.0), (11, None, "f", "5", "Zip", day, 2, 1.0), (12, 12, "d", None, "Lamp", None, 2, 5.0),
    ]
    made = spark.createDataFrame(rows, "row_no long, transaction_id long, email string, phone string, product_name string, transaction_date date, quantity long, revenue double")
    return made.withColumns({
        "source": F.lit("s"), "email": sha256_hex("email"), "phone": sha256_hex("phone"), "customer_name": F.concat(F.lit("Test Person "), "row_no"),
        "product_id": F.length("product_name").cast("long") + F.ascii("product_name"), "transaction_month": F.coalesce(F.date_format("transaction_date", "yyyy-MM"), F.lit("NaT")),
    })


def test_customer_reports_store_sales_columns_only(spark, data_dir):
    sales = queries._sales(spark, f"{data_dir}/sf0.001")
    assert not {"customer_name", "city", "payment_method", "purchase_location", "loaded_at", "promo_code"} & set(sales.columns)
    fact = queries.build_clean_data(spark, f"{data_dir}/sf0.001").select(*sales.columns)
    assert sales.exceptAll(fact).isEmpty() and fact.exceptAll(sales).isEmpty()


def test_growing_profile_equals_a_full_one(spark, scratch_dir):
    rows = spark.createDataFrame([(1, "a", None), (2, "A", 1.5), (3, "a", 1.5), (4, None, 2.0), (5, "b ", 1.5), (6, "b", None)], "row_no long, label string, price double")
    for name, part in (("x", rows.where("row_no < 4")), ("x", rows), ("y", rows.where("row_no >= 4"))):
        raw_profile.add_delivery(part, "s", name, scratch_dir)
    raw_profile.add_delivery(rows, "other", "x", scratch_dir)
    found = {(r.source, r.delivery, r.column_name): tuple(r)[3:] for r in raw_profile.read_profile(spark, scratch_dir).collect()}
    assert found[("s", "x", "label")] == (3, 0, 2, 2, 2) and found[("s", "y", "label")] == (3, 1, 2, 2, 4)
    assert found[("s", "x", "price")] == (3, 1, 1, 1, 1) and found[("s", "y", "price")] == (3, 1, 2, 1, 2)
    assert found[("other", "x", "label")] == (6, 1, 4, 4, 4) and len(found) == 9


def test_rows_that_share_a_hash_are_told_apart(spark, monkeypatch):
    rows = spark.createDataFrame([(1, "a", None), (2, "a", None), (3, None, "a"), (4, "b", "c"), (5, "a", None)], "row_no int, x string, y string")
    assert P.count_duplicate_rows({"t": rows}).first().duplicate_rows == 2
    monkeypatch.setattr(P, "row_hash", lambda columns: F.lit(7))
    assert P.count_duplicate_rows({"t": rows, "none": rows.limit(0)}).collect() == [("t", 2), ("none", 0)]


def test_repeated_rows_are_counted_without_shuffling_them(spark):
    rows = spark.createDataFrame([(1, "ab", "c", 0.0), (2, "a", "bc", 0.0), (3, "ab", "c", -0.0), (4, "1:a", None, None), (5, None, "1:a", None)],
                                 "row_no int, x string, y string, z double")
    report = P.count_duplicate_rows({"t": rows})
    assert report.first().duplicate_rows == 1
    assert "Join" not in report._jdf.queryExecution().optimizedPlan().toString()


def test_previews_and_counts(spark, scratch_dir):
    inputs = write_inputs(spark, scratch_dir)
    shown = queries.preview_raw_tables(spark, inputs).collect()
    assert [(r.table_name, r.position, r.row_no or r.product_id) for r in shown] == [
        *(("retail_data1", i, i) for i in range(1, 6)), *(("retail_data2", i, i) for i in range(1, 5)), *(("product_details", i, 100 + i) for i in range(1, 6))]
    assert not {"customer_name", "email", "phone"} & set(shown[0].asDict()) and shown[1].category == "ELEC"
    assert [tuple(r) for r in queries.cleaned_category_counts(spark, inputs).collect()] == [("Electronics", 3), ("Clothing", 1), ("Furniture", 1), ("Home Appliances", 1)]
