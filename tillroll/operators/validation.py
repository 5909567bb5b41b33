"""Validation gates. Each gate is a one-row report plus a check that raises on a violation.

Reports are lazy DataFrames; ``enforce`` runs one job, collects the single row and raises
:class:`GateError` naming every failed check. Gates raise real exceptions rather than
using ``assert``, so they hold under ``python -O``. Inside the fact job the three gates
share one aggregation (:func:`enforce_all`).
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from tillroll.functions.text import case_blind_equals
from tillroll.operators.cleaning import FAILED_STATUS

CLEANING_ZERO_COUNTS = (
    "duplicate_transaction_id_rows",
    "failed_payment_rows",
    "missing_price_rows",
    "quantity_lte_zero_rows",
    "missing_category_rows",
    "missing_product_name_rows",
)
# Counts that no later attempt at a transaction can mend. All others can still become zero, such as
# failed payments that are tried again.
LASTING_FAULTS = ("duplicate_transaction_id_rows", "quantity_lte_zero_rows", "rows_lost", "source_null_rows")
# Unmatched product ids that a failed gate names, the smallest first.
NAMED_PRODUCT_IDS = 100
MERGE_ZERO_COUNTS = ("rows_lost", "source_null_rows")

CLEANING_COLUMNS = ("final_rows", *CLEANING_ZERO_COUNTS)
MERGE_COLUMNS = ("expected_rows", "actual_rows", "rows_lost", "source_null_rows", "source_values")
ENRICHMENT_COLUMNS = ("rows", "unmatched_rows", "unmatched_product_ids", "std_category_null_rows", "std_price_null_rows")


class GateError(ValueError):
    """A validation gate failed; ``failures`` names the failed checks."""

    def __init__(self, gate: str, failures: Mapping[str, object]):
        self.gate = gate
        self.failures = dict(failures)
        detail = ", ".join(f"{k}={v}" for k, v in self.failures.items())
        super().__init__(f"{gate} failed: {detail}")


def duplicate_key_rows(key: str) -> Column:
    """Rows minus distinct key values, null counted as one value (an aggregate expression)."""
    return (F.count(F.lit(1)) - F.count_distinct(F.struct(F.col(key)))).cast("long")


def cleaning_report(clean: DataFrame) -> DataFrame:
    """Report on the cleaned rows: ``final_rows`` and six counts that must all be zero."""
    return clean.agg(
        F.count(F.lit(1)).alias("final_rows"),
        duplicate_key_rows("transaction_id").alias("duplicate_transaction_id_rows"),
        F.count_if(case_blind_equals("payment_status", FAILED_STATUS)).alias("failed_payment_rows"),
        F.count_if(F.col("price").isNull()).alias("missing_price_rows"),
        F.count_if(F.col("quantity") <= 0).alias("quantity_lte_zero_rows"),
        F.count_if(F.col("category").isNull()).alias("missing_category_rows"),
        F.count_if(F.col("product_name").isNull()).alias("missing_product_name_rows"),
    )


def merge_report(cleaned: DataFrame, merged: DataFrame) -> DataFrame:
    """Report comparing the merged rows with the cleaned rows they came from.

    ``expected_rows``, ``actual_rows``, ``rows_lost``, ``source_null_rows`` and
    ``source_values`` (row count per non-null source). One aggregation over both inputs
    stacked, so no join is needed.
    """
    sides = cleaned.select(F.lit(False).alias("_merged"), F.lit(None).cast("string").alias("source")).unionByName(
        merged.select(F.lit(True).alias("_merged"), F.col("source")))
    per_source = sides.groupBy("_merged", "source").agg(F.count(F.lit(1)).alias("n"))
    m = F.col("_merged")
    return per_source.agg(
        _total("n", ~m).alias("expected_rows"),
        _total("n", m).alias("actual_rows"),
        _total("n", m & F.col("source").isNull()).alias("source_null_rows"),
        _source_map(m, "n").alias("source_values"),
    ).select(
        "expected_rows", "actual_rows", (F.col("expected_rows") - F.col("actual_rows")).alias("rows_lost"),
        "source_null_rows", "source_values",
    )


def enrichment_report(enriched: DataFrame) -> DataFrame:
    """Report on catalog enrichment: rows, unmatched rows (either ``std_`` column null),
    their distinct non-null product ids in ascending order, and the null count of each."""
    unmatched = F.col("std_category").isNull() | F.col("std_price").isNull()
    return enriched.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(unmatched).alias("unmatched_rows"),
        F.sort_array(F.collect_set(F.when(unmatched, F.col("product_id")))).alias("unmatched_product_ids"),
        F.count_if(F.col("std_category").isNull()).alias("std_category_null_rows"),
        F.count_if(F.col("std_price").isNull()).alias("std_price_null_rows"),
    )


def _total(col: str, where: Column) -> Column:
    return F.coalesce(F.sum(F.when(where, F.col(col))), F.lit(0)).cast("long")


def _source_map(where: Column, count_col: str) -> Column:
    entry = F.when(where & F.col("source").isNotNull(), F.struct("source", F.col(count_col).alias("n")))
    return F.map_from_entries(F.array_sort(F.collect_list(entry)))


def cleaning_report_by_id(cleaned: DataFrame) -> DataFrame:
    """The cleaning report computed through one aggregation keyed by ``transaction_id``.

    Partial aggregation collapses each id before the shuffle, so repeated or hot ids cost
    one row per map task; the duplicate count falls out as rows minus groups.
    """
    per_id = cleaned.groupBy("transaction_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(case_blind_equals("payment_status", FAILED_STATUS)).alias("failed"),
        F.count_if(F.col("price").isNull()).alias("price_null"),
        F.count_if(F.col("quantity") <= 0).alias("qty_bad"),
        F.count_if(F.col("category").isNull()).alias("category_null"),
        F.count_if(F.col("product_name").isNull()).alias("name_null"),
    )
    every = F.lit(True)
    return per_id.agg(
        _total("n", every).alias("final_rows"),
        (_total("n", every) - F.count(F.lit(1))).cast("long").alias("duplicate_transaction_id_rows"),
        _total("failed", every).alias("failed_payment_rows"),
        _total("price_null", every).alias("missing_price_rows"),
        _total("qty_bad", every).alias("quantity_lte_zero_rows"),
        _total("category_null", every).alias("missing_category_rows"),
        _total("name_null", every).alias("missing_product_name_rows"),
    )


def _enrichment_by_source(enriched: DataFrame) -> DataFrame:
    """Merge and enrichment counters per source (a handful of groups)."""
    unmatched = F.col("std_category").isNull() | F.col("std_price").isNull()
    return enriched.groupBy("source").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(unmatched).alias("unmatched"),
        F.count_if(F.col("std_category").isNull()).alias("std_category_null"),
        F.count_if(F.col("std_price").isNull()).alias("std_price_null"),
    )


def _unmatched_products(enriched: DataFrame) -> tuple[list[int], int]:
    """The smallest product ids without a match, and how many there are."""
    unmatched = F.col("std_category").isNull() | F.col("std_price").isNull()
    ids = enriched.where(unmatched & F.col("product_id").isNotNull()).select("product_id").distinct()
    first = [r[0] for r in ids.orderBy("product_id").limit(NAMED_PRODUCT_IDS).collect()]
    return first, len(first) if len(first) < NAMED_PRODUCT_IDS else ids.count()


def gate_rows(cleaned: DataFrame, enriched: DataFrame) -> tuple[Row, Row, Row]:
    """The cleaning, merge and enrichment report rows, from two small aggregation jobs.

    Product ids are fetched only if some have no match, and no more than
    ``NAMED_PRODUCT_IDS`` of them; ``unmatched_products`` counts them all.
    """
    cleaning = cleaning_report_by_id(cleaned).first()
    groups = _enrichment_by_source(enriched).collect()
    actual = sum(g["rows"] for g in groups)
    merge = Row(
        expected_rows=cleaning["final_rows"],
        actual_rows=actual,
        rows_lost=cleaning["final_rows"] - actual,
        source_null_rows=sum(g["rows"] for g in groups if g["source"] is None),
        source_values={g["source"]: g["rows"] for g in sorted(groups, key=lambda g: str(g["source"]))
                       if g["source"] is not None},
    )
    unmatched = sum(g["unmatched"] for g in groups)
    ids, products = _unmatched_products(enriched) if unmatched else ([], 0)
    enrichment = Row(
        rows=actual,
        unmatched_rows=unmatched,
        unmatched_product_ids=ids,
        unmatched_products=products,
        std_category_null_rows=sum(g["std_category_null"] for g in groups),
        std_price_null_rows=sum(g["std_price_null"] for g in groups),
    )
    return cleaning, merge, enrichment


def check(
    gate: str,
    row: Row,
    checks: Mapping[str, Callable[[Row], bool]],
    details: Callable[[Row], Mapping[str, object]] | None = None,
) -> Row:
    """Raise :class:`GateError` naming every failed check of a collected report row."""
    failures = {name: row[name] for name, ok in checks.items() if not ok(row)}
    if failures:
        if details is not None:
            failures.update(details(row))
        raise GateError(gate, failures)
    return row


def enforce(
    gate: str,
    report: DataFrame,
    checks: Mapping[str, Callable[[Row], bool]],
    details: Callable[[Row], Mapping[str, object]] | None = None,
) -> Row:
    """Collect the one-row report and raise :class:`GateError` if any check fails."""
    row = report.first()
    if row is None:
        raise GateError(gate, {"report": "empty"})
    return check(gate, row, checks, details)


def _zero(name: str) -> Callable[[Row], bool]:
    return lambda r: r[name] == 0


def _unmatched_ids(r: Row) -> Mapping[str, object]:
    ids = list(r["unmatched_product_ids"])
    more = r["unmatched_products"] - len(ids) if "unmatched_products" in r else 0
    return {"unmatched_product_ids": ids} | ({"further_unmatched_product_ids": more} if more else {})


def enforce_cleaning(report: DataFrame) -> Row:
    return enforce("validate_cleaning", report, {c: _zero(c) for c in CLEANING_ZERO_COUNTS})


def enforce_merge(report: DataFrame) -> Row:
    return enforce("validate_merge", report, {c: _zero(c) for c in MERGE_ZERO_COUNTS})


def enforce_enrichment(report: DataFrame) -> Row:
    return enforce("validate_enrichment", report, {"unmatched_rows": _zero("unmatched_rows")}, _unmatched_ids)


def enforce_dimension_keys(report: DataFrame) -> Row:
    return enforce("check_dimension_keys", report, {"duplicate_product_id_rows": _zero("duplicate_product_id_rows")})


def enforce_all(cleaned: DataFrame, enriched: DataFrame, interim: bool = False) -> tuple[Row, Row, Row]:
    """Run the cleaning, merge and enrichment gates; returns the three report rows.

    Raises one :class:`GateError` that names every failed check of every gate. With ``interim``,
    more attempts are to come, so that only ``LASTING_FAULTS`` raise.
    """
    cleaning, merge, enrichment = gate_rows(cleaned, enriched)
    gates = (
        ("validate_cleaning", cleaning, {c: _zero(c) for c in CLEANING_ZERO_COUNTS}, None),
        ("validate_merge", merge, {c: _zero(c) for c in MERGE_ZERO_COUNTS}, None),
        ("validate_enrichment", enrichment, {"unmatched_rows": _zero("unmatched_rows")}, _unmatched_ids),
    )
    failed = []
    for gate in gates:
        name, row, checks, details = gate
        if interim:
            checks, details = {c: ok for c, ok in checks.items() if c in LASTING_FAULTS}, None
        try:
            check(name, row, checks, details)
        except GateError as error:
            failed.append(error)
    if failed:
        raise GateError(", ".join(e.gate for e in failed), {k: v for e in failed for k, v in e.failures.items()})
    return cleaning, merge, enrichment


def as_frame(report: DataFrame, row: Row) -> DataFrame:
    """The collected report row as a DataFrame, so it is not computed a second time."""
    return report.sparkSession.createDataFrame([row], report.schema)
