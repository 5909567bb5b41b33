"""Plan shape: one shuffle for deduplication with a partial top-1, broadcast catalog, no Python."""

from pyspark.sql import functions as F

from tillroll.operators import enrich
from tillroll.operators.cleaning import dedup_transactions, filter_valid_quantities
from tillroll.plans import jobs as J


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_dedup_has_one_exchange_and_partial_limit(spark, data_dir):
    _, raw, _ = J.read_inputs(spark, f"{data_dir}/sf0.01")
    plan = plan_of(dedup_transactions(raw))
    assert plan.count("Exchange hashpartitioning(transaction_id") == 1
    assert "WindowGroupLimit" in plan


def test_cleaning_plan_broadcasts_catalog_and_stays_in_jvm(spark, data_dir):
    _, raw, cat = J.read_inputs(spark, f"{data_dir}/sf0.01")
    plan = plan_of(J.clean_transactions(raw, cat))
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan
    assert "SortMergeJoin" not in plan
    assert "Python" not in plan


def test_scan_prunes_columns(spark, data_dir):
    from tillroll.plans import queries as q
    plan = plan_of(q.profile_date_kinds(spark, f"{data_dir}/sf0.01"))
    assert "ReadSchema: struct<transaction_date_kind:string>" in plan


def test_fact_rows_are_compiled_and_join_the_catalog_once(spark, data_dir):
    _, raw, cat = J.read_inputs(spark, f"{data_dir}/sf0.01")
    fact = J.fact_rows(filter_valid_quantities(dedup_transactions(raw)), cat)
    assert plan_of(fact).count("BroadcastHashJoin") == 1
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = fact.select("*")._jdf.queryExecution().executedPlan()
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")
    stages = spark._jvm.org.apache.spark.sql.execution.debug.package.codegenStringSeq(plan)
    # The JVM leaves methods of 8000 bytes and more uncompiled.
    assert max(stages.apply(i)._3().maxMethodCodeSize() for i in range(stages.size())) < 8000


def test_kpis_scan_the_stored_fact_once_without_a_join(spark, data_dir):
    from tillroll.plans import queries as q
    plan = plan_of(q.kpi_revenue_by_category(spark, f"{data_dir}/sf0.001"))
    assert plan.count("FileScan") == 1 and "Join" not in plan


def test_a_hot_product_stays_spread_beside_a_large_catalog(spark, monkeypatch):
    monkeypatch.setattr(enrich, "HOT_PRODUCTS", 3)
    # A tenth of the rows has product 1, a third has no product id and a tenth a product that nobody lists.
    share = F.col("row_no") % 30
    product = F.when(share < 3, 1).when(share < 13, None).when(share < 16, -1).otherwise(F.col("row_no") % 1000 + 2)
    rows = spark.range(30_000).withColumnRenamed("id", "row_no").repartition(8, "row_no").withColumn("product_id", product.cast("long"))
    products = spark.range(1, 1500).selectExpr("id product_id", "concat('p', id) product_name", "'Clothing' category", "id * 1.5D price")
    whole = enrich.ProductCatalog.verify(products)
    large = enrich.ProductCatalog.verify(products, broadcast_limit_bytes=10)
    assert whole.broadcast and not large.broadcast
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        found = enrich.enrich_products(rows, large)
        assert plan_of(found).count("SortMergeJoin") == 1
        expected = enrich.enrich_products(rows, whole)
        assert found.count() == 30_000
        assert found.exceptAll(expected).isEmpty() and expected.exceptAll(found).isEmpty()
        tasks = found.where("product_id = 1").groupBy(F.spark_partition_id().alias("task")).count().collect()
        assert len(tasks) == 8 and max(r["count"] for r in tasks) < 600
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
