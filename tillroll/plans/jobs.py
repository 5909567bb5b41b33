"""Composed batch jobs: the cleaning chain, the validated reporting fact and publishing.

Transforms stay lazy; only gates, staging and sinks run Spark jobs. The fact is staged
once as Parquet in the shared folder, so the gates and every KPI read that one
materialisation (with column pruning) instead of repeating the deduplication shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.operators import kpis as K
from tillroll.operators import profiling as P
from tillroll.operators.cleaning import (
    add_month,
    add_revenue,
    dedup_stored_transactions,
    dedup_transactions,
    filter_valid_quantities,
    mask_pii,
    normalize_dates,
    standardize_categories,
)
from tillroll.operators.enrich import ProductCatalog, as_catalog, clean_lookup, lookup
from tillroll.operators.reports import with_reasons
from tillroll.operators.validation import enforce_all
from tillroll.schema import CLEAN_COLUMNS, EXTRACTS, FACT_COLUMNS, RAW_UNION
from tillroll.session import stage, staged_for_job
from tillroll.sources.tables import (
    PLACE,
    check_required_tables,
    conform_catalog,
    conform_extract,
    ingest_retail_tables,
    placed_extracts,
    read_tables,
    union_sources,
)
from tillroll.sources.publications import publish, read_published, table_folder
from tillroll.sources.writers import FACT_TABLE, export_tables, write_reports, write_table


# Where rows with defects are published, with their reasons.
QUARANTINE_TABLE = "quarantine"


def _keep(df: DataFrame, leading: Sequence[str]) -> DataFrame:
    """``leading`` columns in order, then any pass-through columns the input carried."""
    lead = [c for c in leading if c in df.columns]
    rest = [c for c in df.columns if c not in set(leading) and not c.startswith("_")]
    return df.select(*lead, *rest)


def clean_attempts(
    attempts: DataFrame, catalog: ProductCatalog | DataFrame, enrich: bool = False, masked: bool = False
) -> DataFrame:
    """The cleaning rules that work on one row at a time; no row is dropped.

    ``enrich`` adds the catalog's category and price from the same join. ``masked`` says that
    the contact data are digests already.
    """
    out = standardize_categories(clean_lookup(normalize_dates(attempts), catalog, enrich))
    return _keep(out if masked else mask_pii(out), CLEAN_COLUMNS)


def clean_transactions(raw: DataFrame, catalog: ProductCatalog | DataFrame) -> DataFrame:
    """The seven cleaning rules in order, lazily: one row per surviving transaction id.

    Deduplicate, normalise dates, fill prices, drop bad quantities, standardise categories,
    standardise product names, mask email and phone. The two catalog lookups share one
    join (it neither adds nor drops rows, so its place in the chain does not matter).
    """
    return clean_attempts(filter_valid_quantities(dedup_transactions(raw)), catalog)


def fact_rows(attempts: DataFrame, catalog: ProductCatalog | DataFrame, masked: bool = False) -> DataFrame:
    """Winning attempts as rows of the fact: cleaned, enriched, with revenue and month; no row is dropped."""
    return _keep(add_month(add_revenue(clean_attempts(attempts, catalog, enrich=True, masked=masked))), FACT_COLUMNS)


# What the fact has besides the cleaned columns.
DERIVED_COLUMNS = ("std_category", "std_price", "revenue", "transaction_month")


@dataclass(frozen=True)
class CleanFact:
    """The validated reporting fact and the three gate reports that passed on it."""

    fact: DataFrame
    cleaned: DataFrame
    cleaning: Row
    merge: Row
    enrichment: Row


def build_clean_data(
    raw: DataFrame, catalog: ProductCatalog | DataFrame, sources: Sequence[str] = EXTRACTS, place: Sequence[str] = ("row_no",),
    interim: bool = False,
) -> CleanFact:
    """Clean, gate, split and merge, enrich and derive revenue: the reporting fact.

    ``place`` ranks equal attempts of one source (see ``dedup_transactions``). ``interim`` says
    that more rows are to come: faults that these can mend, such as a failed payment, then pass.
    Rows with the column ``PLACE`` are deduplicated where they are stored, without a shuffle of whole rows.
    Raises a ``GateError`` when the cleaning, merge or enrichment gate fails, and a
    ``DuplicateProductIdError`` when the catalog repeats a product id.
    """
    cat = as_catalog(catalog)
    # Splitting by source and stacking again keeps exactly the rows of the named sources, so the
    # finished fact is stored once and every later read is a single scan without a join.
    winners = dedup_stored_transactions(raw) if PLACE in raw.columns else dedup_transactions(raw, place=place)
    stored = stage(fact_rows(filter_valid_quantities(winners), cat), "fact")
    fact = stored.where(F.col("source").isin(list(sources)))
    cleaning, merge, enrichment = enforce_all(stored, fact, interim)
    cleaned = stored.drop(*DERIVED_COLUMNS)
    return CleanFact(fact=fact, cleaned=cleaned, cleaning=cleaning, merge=merge, enrichment=enrichment)


def revenue_by_category_slice(raw: DataFrame, catalog: ProductCatalog | DataFrame) -> DataFrame:
    """Revenue by cleaned category straight from the dirty extracts, with no gates.

    Union, deduplicate, fill prices, drop bad quantities, standardise categories, add
    revenue, then group as the category KPI does.
    """
    out = dedup_transactions(raw)
    out = lookup(out, catalog, {"price": "_catalog_price"}).withColumn(
        "price", F.coalesce(F.col("price"), F.col("_catalog_price")))
    out = standardize_categories(filter_valid_quantities(out))
    return K.kpi_revenue_by_category(add_revenue(out))


def catalog_lookup_for_audit(catalog: ProductCatalog | DataFrame):
    def add(df: DataFrame) -> DataFrame:
        return lookup(df, catalog, {"price": "_catalog_price", "product_name": "_catalog_name"})

    return add


def audit_cleaning(raw: DataFrame, catalog: ProductCatalog | DataFrame) -> DataFrame:
    """The per-step cleaning audit over the raw rows."""
    cat = as_catalog(catalog)
    return P.cleaning_audit(raw, dedup_transactions(raw), catalog_lookup_for_audit(cat))


def profile_reports(tables: dict[str, DataFrame], raw: DataFrame) -> dict[str, DataFrame]:
    """The raw-input profiles, by report name (all lazy)."""
    shapes = dict(tables)
    shapes[RAW_UNION] = raw
    return {
        "profile_shape": P.profile_shape(shapes),
        "profile_nulls": P.profile_nulls(tables),
        "profile_uniques": P.profile_uniques(tables),
        "count_duplicate_rows": P.count_duplicate_rows(tables),
        "count_duplicate_keys": P.count_duplicate_keys(raw),
        "raw_value_counts": P.raw_value_counts(raw),
        "profile_date_kinds": P.profile_date_kinds(raw),
        "raw_quality_report": P.raw_quality_report(raw),
    }


def read_inputs(spark: SparkSession, input_dir: str) -> tuple[dict[str, DataFrame], DataFrame, DataFrame]:
    """The three input tables as stored, the typed raw union and the typed catalog."""
    tables = read_tables(spark, input_dir)
    raw = union_sources({n: conform_extract(tables[n]) for n in EXTRACTS})
    return tables, raw, conform_catalog(tables["product_details"])


def publish_clean_retail(spark: SparkSession, input_dir: str, output_dir: str) -> DataFrame:
    """The whole batch job; returns the published fact.

    Checks the input tables, profiles the raw inputs, builds the gated fact and computes
    the eight KPIs. Only when the catalog check and all three gates have passed does it
    write anything: the profiles, ``clean_data`` partitioned by month and the KPI tables.
    They become visible together, in place of those published before;
    :func:`tillroll.sources.publications.read_published` reads them.
    """
    check_required_tables(spark, input_dir)
    tables, raw, catalog = read_inputs(spark, input_dir)
    cat = ProductCatalog.verify(catalog)
    with staged_for_job(spark):
        built = build_clean_data(placed_extracts(tables), cat)
        reports = profile_reports(tables, raw)
        kpis = K.all_kpis(built.fact)

        def write(folder: str) -> list[str]:
            write_reports(reports, f"{folder}/profiles")
            export_tables(built.fact, kpis, folder)
            return [FACT_TABLE, *kpis, *(f"profiles/{name}" for name in reports)]

        number = publish(spark, output_dir, write)
    return read_fact(spark, table_folder(spark, output_dir, FACT_TABLE, number), built.fact.schema)


def publish_with_quarantine(raw: DataFrame, catalog: ProductCatalog | DataFrame, output_dir: str) -> DataFrame:
    """Publishes the fact and its KPIs without defective rows, which go to the table ``quarantine``.

    No defect of a row stops the job; a catalog that repeats a product id does. All tables become
    visible together, in place of those published before. Returns the quarantine: ``source``,
    ``row_no``, ``transaction_id``, ``reasons`` (names of the row's defects, in order) and ``revenue``.
    """
    spark = raw.sparkSession
    with staged_for_job(spark):
        rows = stage(with_reasons(fact_rows(filter_valid_quantities(dedup_transactions(raw)), as_catalog(catalog))), "judged-rows")
        good = rows.where(F.size("reasons") == 0).drop("reasons")
        kpis = K.all_kpis(good)
        set_aside = rows.where(F.size("reasons") > 0).select("source", "row_no", "transaction_id", "reasons", "revenue")

        def write(folder: str) -> list[str]:
            export_tables(good, kpis, folder)
            write_table(set_aside, f"{folder}/{QUARANTINE_TABLE}")
            return [FACT_TABLE, *kpis, QUARANTINE_TABLE]

        number = publish(spark, output_dir, write)
    return read_published(spark, output_dir, QUARANTINE_TABLE, number)


def read_fact(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """A fact written by month, with the columns and types that it had before."""
    return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())


__all__ = [
    "CleanFact",
    "audit_cleaning",
    "build_clean_data",
    "clean_transactions",
    "fact_rows",
    "ingest_retail_tables",
    "profile_reports",
    "publish_clean_retail",
    "read_inputs",
    "revenue_by_category_slice",
]
