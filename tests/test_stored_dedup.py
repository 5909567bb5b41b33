"""Deduplication of stored extracts by the places of their rows."""

from fixtures import GOLDEN_ATTEMPTS, attempt, write_inputs
from tillroll.operators.cleaning import dedup_stored_transactions, dedup_transactions
from tillroll.sources.tables import PLACE, placed_extracts, read_tables


def test_same_winners_without_moving_whole_rows(spark, scratch_dir):
    """Made-up attempts, among them several without an id and a row that is stored twice."""
    more = [attempt(2, n, None, 101, "x", "elec", 1.0, n, 0.5, "2024-01-01", "str", "Delhi", "UPI", "successful", "online") for n in (8, 9, 9)]
    tables = read_tables(spark, write_inputs(spark, f"{scratch_dir}/in", GOLDEN_ATTEMPTS + more))
    raw = placed_extracts(tables)
    found = dedup_stored_transactions(raw)
    plain = dedup_transactions(raw.drop(PLACE))
    assert found.columns == plain.columns
    assert found.count() == plain.count() == 9
    assert found.exceptAll(plain).isEmpty()
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan and "Sort" not in plan
