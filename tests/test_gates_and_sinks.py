"""Failure cases of every gate, and the publishing job's outputs."""

import pytest
from pyspark.sql import functions as F

from tillroll.operators.cleaning import dedup_transactions, filter_valid_quantities
from tillroll.operators.enrich import DuplicateProductIdError, ProductCatalog
from tillroll.operators.validation import GateError
from tillroll.plans import jobs as J
from tillroll.sources.publications import read_published
from tillroll.sources.tables import MissingTablesError, check_required_tables, conform_extract, union_sources

from fixtures import GOLDEN_ATTEMPTS, PRODUCTS, attempt, catalog, extracts, write_inputs


def raw_of(spark, attempts=GOLDEN_ATTEMPTS):
    return union_sources({n: conform_extract(df) for n, df in extracts(spark, attempts).items()})


def test_missing_tables_named_sorted(spark, scratch_dir):
    catalog(spark).write.parquet(f"{scratch_dir}/product_details.parquet")
    with pytest.raises(MissingTablesError) as err:
        check_required_tables(spark, scratch_dir)
    assert err.value.missing == ["retail_data1", "retail_data2"]
    assert "['retail_data1', 'retail_data2']" in str(err.value)


def test_repeated_product_id_raises_before_any_join(spark):
    with pytest.raises(DuplicateProductIdError):
        ProductCatalog.verify(catalog(spark, PRODUCTS + [(101, "Laptop 2", "Electronics", 1.0)]))


def test_catalog_broadcast_only_under_limit(spark):
    assert ProductCatalog.verify(catalog(spark)).broadcast
    assert not ProductCatalog.verify(catalog(spark), broadcast_limit_bytes=10).broadcast


def test_only_failed_attempts_trip_the_cleaning_gate(spark):
    rows = GOLDEN_ATTEMPTS + [attempt(2, 9, 99, 101, "x", "elec", 1.0, 1, 0.0, "2024-01-01", "str", "Delhi", "UPI",
                                      "failed", "online")]
    with pytest.raises(GateError) as err:
        J.build_clean_data(raw_of(spark, rows), catalog(spark))
    assert err.value.gate == "validate_cleaning" and err.value.failures == {"failed_payment_rows": 1}


def test_unknown_category_trips_the_cleaning_gate(spark):
    rows = GOLDEN_ATTEMPTS + [attempt(2, 9, 99, 101, "x", "toys", 1.0, 1, 0.0, "2024-01-01", "str", "Delhi", "UPI",
                                      "successful", "online")]
    with pytest.raises(GateError) as err:
        J.build_clean_data(raw_of(spark, rows), catalog(spark))
    assert err.value.failures == {"missing_category_rows": 1}


def test_catalog_null_attribute_trips_the_enrichment_gate(spark):
    products = [p if p[0] != 106 else (106, "Dining Table", None, 15000.0) for p in PRODUCTS]
    with pytest.raises(GateError) as err:
        J.build_clean_data(raw_of(spark), catalog(spark, products))
    assert err.value.gate == "validate_enrichment"
    assert err.value.failures["unmatched_product_ids"] == [106]


def test_publish_writes_everything_and_reads_back(spark, scratch_dir):
    inputs = write_inputs(spark, f"{scratch_dir}/in")
    out = f"{scratch_dir}/out"
    fact = J.publish_clean_retail(spark, inputs, out)
    assert fact.count() == 6
    back = read_published(spark, out, "clean_data")
    assert back.select("transaction_month").distinct().count() == 3
    total = read_published(spark, out, "kpi_total_revenue").first()
    assert total["value"] == 133400.0
    months = read_published(spark, out, "kpi_monthly_trend").collect()
    assert [r["transaction_month"] for r in months] == ["2024-01", "2024-02", "NaT"]
    assert read_published(spark, out, "profiles/raw_quality_report").count() == 1
    again = J.publish_clean_retail(spark, inputs, out)
    assert again.count() == 6 and read_published(spark, out, "kpi_revenue_by_city").count() == 3


def test_failed_gate_writes_nothing(spark, scratch_dir):
    rows = GOLDEN_ATTEMPTS + [attempt(2, 9, 99, 101, "x", "toys", 1.0, 1, 0.0, "2024-01-01", "str", "Delhi", "UPI",
                                      "successful", "online")]
    inputs = write_inputs(spark, f"{scratch_dir}/in", rows)
    out = f"{scratch_dir}/out"
    with pytest.raises(GateError):
        J.publish_clean_retail(spark, inputs, out)
    from tillroll.sources.tables import table_exists
    assert not table_exists(spark, out)


def test_odd_tables_stop_at_a_gate(spark, data_dir):
    _, raw, cat = J.read_inputs(spark, f"{data_dir}/odd")
    with pytest.raises(GateError):
        J.build_clean_data(raw, cat)


def test_kpis_add_up_on_real_tables(spark, data_dir):
    from tillroll.operators import kpis as K
    _, raw, cat = J.read_inputs(spark, f"{data_dir}/sf0.01")
    fact = J.build_clean_data(raw, cat).fact
    total = K.kpi_total_revenue(fact).first()["value"]
    by_cat = K.kpi_revenue_by_category(fact).agg(F.sum("revenue")).first()[0]
    by_month = K.kpi_monthly_trend(fact).agg(F.sum("revenue")).first()[0]
    assert round(by_cat, 2) == round(total, 2) == round(by_month, 2)
    assert fact.count() == fact.select("transaction_id").distinct().count()


def test_a_large_catalog_gives_the_same_fact(spark, data_dir):
    _, raw, products = J.read_inputs(spark, f"{data_dir}/sf0.001")
    attempts = filter_valid_quantities(dedup_transactions(raw))
    large = J.fact_rows(attempts, ProductCatalog.verify(products, broadcast_limit_bytes=10))
    small = J.fact_rows(attempts, ProductCatalog.verify(products))
    assert large.columns == small.columns and large.count() == small.count()
    assert large.exceptAll(small).isEmpty() and small.exceptAll(large).isEmpty()
