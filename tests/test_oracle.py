"""Spark queries against DuckDB statements of the same results, over the sf0.01 tables."""

import math

import duckdb
import pytest

from tillroll.plans import queries as q
from tillroll.plans import queries_sql as sql

CASES = {
    "union_sources": sql.UNION_SOURCES_SQL,
    "filter_valid_quantities": sql.FILTER_VALID_QUANTITIES_SQL,
    "standardize_categories": sql.STANDARDIZE_CATEGORIES_SQL,
    "mask_pii": sql.MASK_PII_SQL,
    "add_revenue": sql.ADD_REVENUE_SQL,
    "fill_missing_prices": sql.FILL_MISSING_PRICES_SQL,
    "standardize_product_names": sql.STANDARDIZE_PRODUCT_NAMES_SQL,
    "enrich_products": sql.ENRICH_PRODUCTS_SQL,
    "dedup_transactions": sql.DEDUP_TRANSACTIONS_SQL,
    "entry_revenue_by_category": sql.ENTRY_REVENUE_BY_CATEGORY_SQL,
    "kpi_revenue_by_category": sql.KPI_REVENUE_BY_CATEGORY_SQL,
    "kpi_revenue_by_city": sql.KPI_REVENUE_BY_CITY_SQL,
    "kpi_by_payment_method": sql.KPI_BY_PAYMENT_METHOD_SQL,
    "kpi_online_vs_offline": sql.KPI_ONLINE_VS_OFFLINE_SQL,
    "kpi_revenue_by_source": sql.KPI_REVENUE_BY_SOURCE_SQL,
    "kpi_top_five_products": sql.KPI_TOP_FIVE_PRODUCTS_SQL,
    "count_duplicate_keys": sql.COUNT_DUPLICATE_KEYS_SQL,
    "profile_date_kinds": sql.PROFILE_DATE_KINDS_SQL,
    "raw_value_counts": sql.RAW_VALUE_COUNTS_SQL,
    "profile_label_variants": sql.PROFILE_LABEL_VARIANTS_SQL,
    "check_dimension_keys": sql.CHECK_DIMENSION_KEYS_SQL,
    "lost_transactions_report": sql.LOST_TRANSACTIONS_REPORT_SQL,
    "removed_rows_report": sql.REMOVED_ROWS_REPORT_SQL,
}


def normalise(value):
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, 6)
    if hasattr(value, "tzinfo") and getattr(value, "tzinfo", None) is not None:
        return value.replace(tzinfo=None)
    return value


def as_rows(records):
    return sorted((tuple(normalise(v) for v in r) for r in records), key=repr)


@pytest.fixture(scope="module")
def duck(data_dir):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in ("retail_data1", "retail_data2", "product_details"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/sf0.01/{t}.parquet')")
    return con


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_duckdb(spark, duck, data_dir, name):
    got = getattr(q, name)(spark, f"{data_dir}/sf0.01")
    expected = duck.execute(CASES[name]).fetchall()
    assert as_rows(got.collect()) == as_rows(expected)
