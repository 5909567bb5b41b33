"""Sketched distinct counts: exact below 100 distinct values, within 5% above."""

from tillroll.operators import profiling as P
from tillroll.plans import jobs as J
from tillroll.operators import kpis as K


def within(estimate, exact):
    return estimate == exact if exact < 100 else abs(estimate - exact) <= 0.05 * exact


def test_approx_uniques_against_exact(spark, data_dir):
    tables, _, _ = J.read_inputs(spark, f"{data_dir}/odd")
    exact = {(r["table_name"], r["column_name"]): r["unique_count"] for r in P.profile_uniques(tables).collect()}
    approx = {(r["table_name"], r["column_name"]): r["approx_unique_count"]
              for r in P.approx_profile_uniques(tables).collect()}
    assert approx.keys() == exact.keys()
    assert [k for k in exact if not within(approx[k], exact[k])] == []


def test_approx_transactions_by_city_against_exact(spark, data_dir):
    _, raw, cat = J.read_inputs(spark, f"{data_dir}/sf0.01")
    fact = J.build_clean_data(raw, cat).fact
    exact = {r["city"]: r["transactions"] for r in K.kpi_revenue_by_city(fact).collect()}
    approx = {r["city"]: r["approx_transactions"] for r in K.approx_transactions_by_city(fact).collect()}
    assert approx.keys() == exact.keys()
    assert [c for c in exact if not within(approx[c], exact[c])] == []
