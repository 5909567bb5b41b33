"""Ten hand-worked attempts pin every KPI, order included."""

import pytest

from tillroll.operators import kpis as K
from tillroll.plans import jobs as J
from tillroll.sources.tables import conform_extract, union_sources

from fixtures import catalog, extracts


@pytest.fixture(scope="module")
def fact(spark):
    raw = union_sources({n: conform_extract(df) for n, df in extracts(spark).items()})
    return J.build_clean_data(raw, catalog(spark)).fact


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_clean_fact_rows(fact):
    got = {r["transaction_id"]: r for r in fact.collect()}
    assert sorted(got) == [1, 2, 4, 6, 7, 8]
    assert got[1]["revenue"] == 45000.0 and got[1]["payment_method"] == "Card"
    assert got[2]["price"] == 800.0 and got[2]["revenue"] == 2400.0
    assert got[6]["revenue"] is None
    assert got[7]["transaction_month"] == "NaT" and got[7]["category"] == "Electronics"
    assert str(got[8]["transaction_date"]) == "2024-02-01"
    assert got[4]["price"] == 24000.0 and got[4]["std_price"] == 25000.0


def test_kpis(fact):
    assert rows(K.kpi_total_revenue(fact)) == [("Total Revenue", 133400.0, "$133,400.00")]
    assert rows(K.kpi_revenue_by_category(fact)) == [
        ("Electronics", 95000.0, 4, 3), ("Home Appliances", 36000.0, 2, 1),
        ("Clothing", 2400.0, 3, 1), ("Furniture", 0.0, 1, 1)]
    assert rows(K.kpi_revenue_by_city(fact)) == [
        ("Chennai", 83000.0, 3, 2), ("Hyderabad", 12000.0, 1, 1), ("Delhi", 2400.0, 4, 2)]
    assert rows(K.kpi_monthly_trend(fact)) == [("2024-01", 47400.0, 2), ("2024-02", 74000.0, 3), ("NaT", 12000.0, 1)]
    assert rows(K.kpi_top_products(fact)) == [
        ("Laptop", 45000.0, 1, 0.1), ("Phone", 38000.0, 2, 0.05), ("Refrigerator", 36000.0, 2, 0.25),
        ("Dining Table", 12000.0, 1, 0.2), ("Shirt", 2400.0, 3, 0.0)]
    assert rows(K.kpi_by_payment_method(fact)) == [("Card", 119000.0, 3), ("UPI", 12000.0, 2), ("Cash", 2400.0, 1)]
    assert rows(K.kpi_online_vs_offline(fact)) == [("online", 95000.0, 4), ("offline", 38400.0, 2)]
    assert rows(K.kpi_avg_order_value(fact)) == [("Average Order Value", 133400.0, 6, 22233.33, "$22,233.33")]


def test_all_groupings_match_single_kpis(fact):
    long = {(r["dimension"], r["value"]): (r["revenue"], r["transactions"]) for r in K.kpi_all_groupings(fact).collect()}
    for r in K.kpi_revenue_by_city(fact).collect():
        assert long[("city", r["city"])] == (r["revenue"], r["transactions"])
    for r in K.kpi_monthly_trend(fact).collect():
        assert long[("transaction_month", r["transaction_month"])] == (r["revenue"], r["transactions"])
