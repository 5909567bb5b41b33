"""Named queries: each takes ``(spark, input_dir)`` and returns a DataFrame.

``input_dir`` holds ``retail_data1``, ``retail_data2`` and ``product_details`` as Parquet.
Queries that publish write under :func:`tillroll.session.output_root`. The operators
behind them live in :mod:`tillroll.operators` and :mod:`tillroll.plans.jobs`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.dates import month_label, with_normalized_date
from tillroll.operators import cleaning as C
from tillroll.operators import enrich as E
from tillroll.operators import kpis as K
from tillroll.operators import profiling as P
from tillroll.operators import reports as R
from tillroll.operators import validation as V
from tillroll.plans import development as D
from tillroll.plans import jobs as J
from tillroll.plans import workbook_fact as W
from tillroll.schema import EXTRACTS, RAW_UNION
from tillroll.session import output_root, staged_for_job
from tillroll.sources import tables as S
from tillroll.sources.workbooks import read_workbook_cells, workbook_extracts
from tillroll.sources.publications import publish


def _raw(spark: SparkSession, input_dir: str) -> DataFrame:
    tables = S.read_tables(spark, input_dir, EXTRACTS)
    return S.union_sources({n: S.conform_extract(tables[n]) for n in EXTRACTS})


def _placed(spark: SparkSession, input_dir: str) -> DataFrame:
    return S.placed_extracts(S.read_tables(spark, input_dir, EXTRACTS))


def _catalog(spark: SparkSession, input_dir: str) -> DataFrame:
    return S.conform_catalog(S.read_table(spark, input_dir, "product_details"))


def _fact(spark: SparkSession, input_dir: str) -> DataFrame:
    return J.build_clean_data(_placed(spark, input_dir), _catalog(spark, input_dir)).fact


# What the rules and gates of the fact read, and what tells who bought what, when and for how much.
SALES_COLUMNS = (
    "source", "row_no", "transaction_id", "product_id", "product_name", "category", "price", "quantity", "discount",
    "transaction_date", "transaction_date_kind", "payment_status", "email", "phone",
)


def _sales(spark: SparkSession, input_dir: str) -> DataFrame:
    """The gated fact with the columns of sales only, so that no others are stored."""
    raw = _placed(spark, input_dir).select(*SALES_COLUMNS, S.PLACE)
    return J.build_clean_data(raw, _catalog(spark, input_dir)).fact


def _keyed(df: DataFrame, *cols) -> DataFrame:
    return df.select("source", "row_no", *cols)


# --- sources -----------------------------------------------------------------------------

def union_sources(spark: SparkSession, input_dir: str) -> DataFrame:
    tables = S.read_tables(spark, input_dir, EXTRACTS)
    return S.union_sources({n: S.conform_extract(tables[n], nan_to_null=False) for n in EXTRACTS})


def ingest_retail_tables(spark: SparkSession, input_dir: str) -> DataFrame:
    raw, _ = S.ingest_retail_tables(spark, input_dir)
    return raw


def ingest_workbooks(spark: SparkSession, input_dir: str) -> DataFrame:
    """The extract rows of every spreadsheet file in the table ``workbooks``."""
    return workbook_extracts(read_workbook_cells(S.read_table(spark, input_dir, "workbooks"), EXTRACTS))


def clean_workbooks(spark: SparkSession, input_dir: str) -> DataFrame:
    """The clean fact over the transactions that are in the table ``workbooks`` alone."""
    return W.clean_workbooks(S.read_table(spark, input_dir, "workbooks"), _raw(spark, input_dir))


def check_required_tables(spark: SparkSession, input_dir: str) -> DataFrame:
    return S.check_required_tables(spark, input_dir)


# --- row-level cleaning rules over the raw union --------------------------------------

def dedup_transactions(spark: SparkSession, input_dir: str) -> DataFrame:
    return C.dedup_transactions(_raw(spark, input_dir))


def normalize_dates(spark: SparkSession, input_dir: str) -> DataFrame:
    return _keyed(with_normalized_date(_raw(spark, input_dir)), "transaction_date")


def fill_missing_prices(spark: SparkSession, input_dir: str) -> DataFrame:
    return _keyed(E.fill_missing_prices(_raw(spark, input_dir), _catalog(spark, input_dir)), "price")


def filter_valid_quantities(spark: SparkSession, input_dir: str) -> DataFrame:
    return C.filter_valid_quantities(_raw(spark, input_dir))


def standardize_categories(spark: SparkSession, input_dir: str) -> DataFrame:
    return _keyed(C.standardize_categories(_raw(spark, input_dir)), "category")


def standardize_product_names(spark: SparkSession, input_dir: str) -> DataFrame:
    return _keyed(E.standardize_product_names(_raw(spark, input_dir), _catalog(spark, input_dir)), "product_name")


def mask_pii(spark: SparkSession, input_dir: str) -> DataFrame:
    return _keyed(C.mask_pii(_raw(spark, input_dir)), "email", "phone")


def add_revenue(spark: SparkSession, input_dir: str) -> DataFrame:
    return _keyed(C.add_revenue(_raw(spark, input_dir)), "revenue")


def add_month(spark: SparkSession, input_dir: str) -> DataFrame:
    parsed = with_normalized_date(_raw(spark, input_dir), out="_parsed_date")
    return _keyed(parsed, month_label("_parsed_date").alias("transaction_month"))


def enrich_products(spark: SparkSession, input_dir: str) -> DataFrame:
    out = E.enrich_products(_raw(spark, input_dir), _catalog(spark, input_dir))
    return _keyed(out, "product_id", "std_category", "std_price")


# --- composed cleaning ------------------------------------------------------------------

def clean_transactions(spark: SparkSession, input_dir: str) -> DataFrame:
    return J.clean_transactions(_raw(spark, input_dir), _catalog(spark, input_dir))


def split_by_source(spark: SparkSession, input_dir: str) -> DataFrame:
    return C.split_by_source(clean_transactions(spark, input_dir), "retail_data2")


def merge_sources(spark: SparkSession, input_dir: str) -> DataFrame:
    cleaned = clean_transactions(spark, input_dir)
    return C.merge_sources({s: C.split_by_source(cleaned, s) for s in EXTRACTS})


def build_clean_data(spark: SparkSession, input_dir: str) -> DataFrame:
    return _fact(spark, input_dir)


def entry_revenue_by_category(spark: SparkSession, input_dir: str) -> DataFrame:
    return J.revenue_by_category_slice(_raw(spark, input_dir), _catalog(spark, input_dir))


# --- gates -----------------------------------------------------------------------------

def check_dimension_keys(spark: SparkSession, input_dir: str) -> DataFrame:
    report = E.dimension_key_report(_catalog(spark, input_dir))
    return V.as_frame(report, V.enforce_dimension_keys(report))


def validate_cleaning(spark: SparkSession, input_dir: str) -> DataFrame:
    report = V.cleaning_report(clean_transactions(spark, input_dir))
    return V.as_frame(report, V.enforce_cleaning(report))


def validate_merge(spark: SparkSession, input_dir: str) -> DataFrame:
    cleaned = clean_transactions(spark, input_dir)
    merged = C.merge_sources({s: C.split_by_source(cleaned, s) for s in EXTRACTS})
    report = V.merge_report(cleaned, merged)
    return V.as_frame(report, V.enforce_merge(report))


def validate_enrichment(spark: SparkSession, input_dir: str) -> DataFrame:
    catalog = E.ProductCatalog.verify(_catalog(spark, input_dir))
    merged = merge_sources(spark, input_dir)
    report = V.enrichment_report(E.enrich_products(merged, catalog))
    return V.as_frame(report, V.enforce_enrichment(report))


# --- profiles ------------------------------------------------------------------------

def _stored(spark: SparkSession, input_dir: str) -> dict[str, DataFrame]:
    return S.read_tables(spark, input_dir)


def profile_shape(spark: SparkSession, input_dir: str) -> DataFrame:
    shapes = _stored(spark, input_dir)
    shapes[RAW_UNION] = _raw(spark, input_dir)
    return P.profile_shape(shapes)


def profile_nulls(spark: SparkSession, input_dir: str) -> DataFrame:
    return P.profile_nulls(_stored(spark, input_dir))


def profile_uniques(spark: SparkSession, input_dir: str) -> DataFrame:
    return P.profile_uniques(_stored(spark, input_dir))


def approx_profile_uniques(spark: SparkSession, input_dir: str) -> DataFrame:
    return P.approx_profile_uniques(_stored(spark, input_dir))


def count_duplicate_rows(spark: SparkSession, input_dir: str) -> DataFrame:
    return P.count_duplicate_rows(_stored(spark, input_dir))


def count_duplicate_keys(spark: SparkSession, input_dir: str) -> DataFrame:
    return P.count_duplicate_keys(_raw(spark, input_dir))


def raw_value_counts(spark: SparkSession, input_dir: str) -> DataFrame:
    return P.raw_value_counts(_raw(spark, input_dir))


def profile_date_kinds(spark: SparkSession, input_dir: str) -> DataFrame:
    return P.profile_date_kinds(_raw(spark, input_dir))


def count_unparseable_dates(spark: SparkSession, input_dir: str) -> DataFrame:
    return P.count_unparseable_dates(_raw(spark, input_dir))


def profile_label_variants(spark: SparkSession, input_dir: str) -> DataFrame:
    return P.profile_label_variants(_raw(spark, input_dir))


def raw_quality_report(spark: SparkSession, input_dir: str) -> DataFrame:
    return P.raw_quality_report(_raw(spark, input_dir))


def cleaning_audit(spark: SparkSession, input_dir: str) -> DataFrame:
    return J.audit_cleaning(_raw(spark, input_dir), _catalog(spark, input_dir))


def check_hash_lengths(spark: SparkSession, input_dir: str) -> DataFrame:
    return P.check_hash_lengths(clean_transactions(spark, input_dir))


def preview_raw_tables(spark: SparkSession, input_dir: str) -> DataFrame:
    order = {"retail_data1": "row_no", "retail_data2": "row_no", "product_details": "product_id"}
    return P.preview_raw_tables(S.read_tables(spark, input_dir, order), order)


def cleaned_category_counts(spark: SparkSession, input_dir: str) -> DataFrame:
    return P.category_counts(clean_transactions(spark, input_dir))


def preview_rows(spark: SparkSession, input_dir: str) -> DataFrame:
    return P.preview_rows(_fact(spark, input_dir))


# --- KPIs ----------------------------------------------------------------------------

def kpi_total_revenue(spark: SparkSession, input_dir: str) -> DataFrame:
    return K.kpi_total_revenue(_fact(spark, input_dir))


def kpi_revenue_by_category(spark: SparkSession, input_dir: str) -> DataFrame:
    return K.kpi_revenue_by_category(_fact(spark, input_dir))


def kpi_revenue_by_city(spark: SparkSession, input_dir: str) -> DataFrame:
    return K.kpi_revenue_by_city(_fact(spark, input_dir))


def kpi_revenue_by_city_category(spark: SparkSession, input_dir: str) -> DataFrame:
    return K.kpi_revenue_by_city_category(_fact(spark, input_dir))


def kpi_monthly_trend(spark: SparkSession, input_dir: str) -> DataFrame:
    return K.kpi_monthly_trend(_fact(spark, input_dir))


def kpi_top_five_products(spark: SparkSession, input_dir: str) -> DataFrame:
    return K.kpi_top_products(_fact(spark, input_dir), 5)


def kpi_by_payment_method(spark: SparkSession, input_dir: str) -> DataFrame:
    return K.kpi_by_payment_method(_fact(spark, input_dir))


def kpi_online_vs_offline(spark: SparkSession, input_dir: str) -> DataFrame:
    return K.kpi_online_vs_offline(_fact(spark, input_dir))


def kpi_avg_order_value(spark: SparkSession, input_dir: str) -> DataFrame:
    return K.kpi_avg_order_value(_fact(spark, input_dir))


def kpi_all_groupings(spark: SparkSession, input_dir: str) -> DataFrame:
    return K.kpi_all_groupings(_fact(spark, input_dir))


def revenue_by_category_month(spark: SparkSession, input_dir: str) -> DataFrame:
    return K.revenue_by_category_month(_fact(spark, input_dir))


def approx_transactions_by_city(spark: SparkSession, input_dir: str) -> DataFrame:
    return K.approx_transactions_by_city(_fact(spark, input_dir))


def kpi_revenue_by_source(spark: SparkSession, input_dir: str) -> DataFrame:
    return K.kpi_revenue_by_source(_fact(spark, input_dir))


# --- reports -------------------------------------------------------------------------

def lost_transactions_report(spark: SparkSession, input_dir: str) -> DataFrame:
    raw = _raw(spark, input_dir)
    return R.lost_transactions_report(raw, C.dedup_transactions(raw))


def removed_rows_report(spark: SparkSession, input_dir: str) -> DataFrame:
    raw = _raw(spark, input_dir)
    return R.removed_rows_report(raw, C.dedup_transactions(raw))


def category_mismatch_report(spark: SparkSession, input_dir: str) -> DataFrame:
    return R.category_mismatch_report(_fact(spark, input_dir))


def price_deviation_report(spark: SparkSession, input_dir: str) -> DataFrame:
    return R.price_deviation_report(_fact(spark, input_dir))


def extract_conflicts_report(spark: SparkSession, input_dir: str) -> DataFrame:
    raw, catalog = _raw(spark, input_dir), E.ProductCatalog.verify(_catalog(spark, input_dir))
    versions = [J.clean_attempts(C.dedup_transactions(raw.where(F.col("source") == name)), catalog) for name in EXTRACTS]
    return R.extract_conflicts_report(*versions)


def ungated_defects_report(spark: SparkSession, input_dir: str) -> DataFrame:
    return R.ungated_defects_report(_fact(spark, input_dir))


def monthly_revenue_development(spark: SparkSession, input_dir: str) -> DataFrame:
    return D.monthly_revenue_development(_raw(spark, input_dir), _catalog(spark, input_dir))


# --- customers -----------------------------------------------------------------------


# --- publishing ----------------------------------------------------------------------

def publish_clean_retail(spark: SparkSession, input_dir: str) -> DataFrame:
    return J.publish_clean_retail(spark, input_dir, f"{output_root(spark)}/publish_clean_retail")


def publish_with_quarantine(spark: SparkSession, input_dir: str) -> DataFrame:
    """The rows set aside for their defects; all others are published with their KPI tables."""
    return J.publish_with_quarantine(_raw(spark, input_dir), _catalog(spark, input_dir), f"{output_root(spark)}/publish_with_quarantine")


def _counts(spark: SparkSession, paths: dict[str, str]) -> DataFrame:
    rows = [(name, spark.read.parquet(p).count()) for name, p in paths.items()]
    return spark.createDataFrame(rows, "table_name string, rows bigint")
