"""Profiles, gates and reports over the ten made-up attempts, against results worked out by hand."""

import pytest

from fixtures import GOLDEN_ATTEMPTS, attempt, write_inputs
from tillroll.operators.validation import GateError
from tillroll.plans import queries


@pytest.fixture(scope="module")
def inputs(spark, tmp_path_factory):
    return write_inputs(spark, str(tmp_path_factory.mktemp("inputs")))


def rows(of, spark, inputs):
    return [tuple(r) for r in of(spark, inputs).collect()]


def test_split_and_merged_extracts(spark, inputs):
    second = queries.split_by_source(spark, inputs)
    assert "source" not in second.columns and sorted(r.transaction_id for r in second.collect()) == [6, 7, 8]
    merged = queries.merge_sources(spark, inputs).collect()
    assert sorted((r.source, r.transaction_id) for r in merged) == [(f"retail_data{1 + (i > 4)}", i) for i in (1, 2, 4, 6, 7, 8)]


def test_raw_findings(spark, inputs):
    assert rows(queries.count_unparseable_dates, spark, inputs) == [(10, 1)]
    assert queries.raw_quality_report(spark, inputs).first().asDict() == {
        "retail_data1_null_prices": 1, "retail_data2_null_prices": 0, "combined_null_prices": 1,
        # Transaction 1 was tried twice; 5 is in both extracts.
        "retail_data1_duplicate_transaction_rows": 1, "retail_data2_duplicate_transaction_rows": 0, "combined_duplicate_transaction_rows": 2,
        "retail_data1_negative_quantity_rows": 1, "retail_data1_zero_quantity_rows": 1,
        "retail_data2_negative_quantity_rows": 0, "retail_data2_zero_quantity_rows": 0, "combined_quantity_lte_zero_rows": 2,
        "category_raw_unique_values": 8, "category_normalized_unique_values": 6,
        "product_name_raw_unique_values": 8, "product_name_normalized_unique_values": 6, "unparseable_transaction_dates": 1,
    }


def test_cleaning_audit(spark, inputs):
    found = {tuple(r)[:2]: r[2] for r in queries.cleaning_audit(spark, inputs).collect()}
    want = {
        ("dedup", "rows_before"): 10, ("dedup", "rows_after"): 8, ("dedup", "rows_removed"): 2, ("dedup", "duplicate_rows_before"): 2,
        ("dedup", "duplicate_rows_after"): 0, ("dedup", "failed_rows_before"): 1, ("dedup", "failed_rows_after"): 0,
        ("dates", "unparseable_after"): 1, ("prices", "missing_before"): 1, ("prices", "missing_after"): 0,
        # Sale 3 has no units, and the winning attempt of sale 5 a negative number of them.
        ("quantities", "rows_before"): 8, ("quantities", "rows_after"): 6,
    }
    assert want.items() <= found.items()


def test_digests_and_preview(spark, inputs):
    assert rows(queries.check_hash_lengths, spark, inputs) == [("email", [64]), ("phone", [64])]
    preview = queries.preview_rows(spark, inputs)
    assert [r.transaction_id for r in preview.collect()] == [1, 2, 4, 6, 7]
    assert not {"customer_name", "email", "phone"} & set(preview.columns)


def test_deviations_from_the_catalog(spark, inputs):
    assert rows(queries.category_mismatch_report, spark, inputs) == [("Electronics", "Furniture", 1, 12000.0)]
    assert rows(queries.price_deviation_report, spark, inputs) == [(104, 25000.0, 1, 24000.0, 24000.0, 36000.0)]


def test_revenue_by_category_and_month(spark, inputs):
    assert rows(queries.revenue_by_category_month, spark, inputs) == [
        ("Electronics", "2024-01", 45000.0, 1, 1), ("Clothing", "2024-01", 2400.0, 3, 1),
        ("Electronics", "2024-02", 38000.0, 2, 1), ("Home Appliances", "2024-02", 36000.0, 2, 1), ("Furniture", "2024-02", 0.0, 1, 1),
        ("Electronics", "NaT", 12000.0, 1, 1),
    ]


def test_gates_report_what_they_counted(spark, inputs, scratch_dir):
    assert rows(queries.validate_cleaning, spark, inputs) == [(6, 0, 0, 0, 0, 0, 0)]
    assert rows(queries.validate_merge, spark, inputs) == [(6, 6, 0, 0, {"retail_data1": 3, "retail_data2": 3})]
    assert rows(queries.validate_enrichment, spark, inputs) == [(6, 0, [], 0, 0)]
    bad = attempt(2, 9, 99, 999, "x", "toys", None, 1, 0.0, "2024-01-01", "str", "Delhi", "UPI", "failed", "online")
    faulty = write_inputs(spark, scratch_dir, [*GOLDEN_ATTEMPTS, bad])
    with pytest.raises(GateError) as failed:
        queries.validate_cleaning(spark, faulty)
    assert failed.value.failures == {"failed_payment_rows": 1, "missing_price_rows": 1, "missing_category_rows": 1, "missing_product_name_rows": 1}
    with pytest.raises(GateError) as failed:
        queries.validate_enrichment(spark, faulty)
    assert failed.value.failures == {"unmatched_rows": 1, "unmatched_product_ids": [999]}
