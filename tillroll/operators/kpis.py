"""Revenue KPIs over the clean fact.

Money is summed exactly: each row's revenue (already at cents) is cast to a decimal, so
totals are the same whatever the partitioning, and only the final value is a double.
``transactions`` counts non-null ``transaction_id``; the clean fact holds one row per id
(deduplication guarantees it and the cleaning gate checks it), so a plain count equals
the distinct count without the second shuffle a distinct aggregate needs. Pass
``ids_unique=False`` for inputs that may repeat ids.

Group keys are taken verbatim, null keys are left out of grouped KPIs (their rows still
count in the totals), and ties in revenue are broken by the key, ascending.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.functions.numbers import MONEY, currency_text, exact_cents
from tillroll.session import stage

# Single-key breakdowns, in report order.
GROUPING_DIMENSIONS = ("category", "city", "transaction_month", "payment_method", "purchase_location")

# Size of the distinct-count sketches: 2**14 buckets, about 0.8% relative standard error.
SKETCH_LG_K = 14


def money_sum(c: Column | str = "revenue") -> Column:
    """Exact sum of a cents column as a decimal; nulls skipped, 0 when there is nothing to add."""
    c = F.col(c) if isinstance(c, str) else c
    return F.coalesce(F.sum(exact_cents(c)), F.lit(0).cast(MONEY))


def transactions_count(ids_unique: bool = True) -> Column:
    tid = F.col("transaction_id")
    return F.count(tid) if ids_unique else F.count_distinct(tid)


def _grouped(fact: DataFrame, keys: Sequence[str], quantity: bool, ids_unique: bool) -> DataFrame:
    aggs = [money_sum().alias("revenue")]
    if quantity:
        aggs.append(F.sum("quantity").cast("long").alias("quantity"))
    aggs.append(transactions_count(ids_unique).alias("transactions"))
    kept = fact
    for k in keys:
        kept = kept.where(F.col(k).isNotNull())
    out = kept.groupBy(*keys).agg(*aggs)
    return out.withColumn("revenue", F.col("revenue").cast("double"))


def kpi_total_revenue(fact: DataFrame) -> DataFrame:
    """One row: 'Total Revenue', the exact total and its currency text."""
    return _total_row(fact.agg(money_sum().alias("total")))


def _total_row(total: DataFrame) -> DataFrame:
    return total.select(
        F.lit("Total Revenue").alias("metric"),
        F.col("total").cast("double").alias("value"),
        currency_text(F.col("total")).alias("formatted_value"),
    )


def kpi_revenue_by_category(fact: DataFrame, ids_unique: bool = True) -> DataFrame:
    """Revenue, units and transactions per cleaned category, revenue descending."""
    out = _grouped(fact, ["category"], True, ids_unique)
    return out.orderBy(F.desc("revenue"), F.asc("category"))


def kpi_revenue_by_city(fact: DataFrame, ids_unique: bool = True) -> DataFrame:
    """Revenue, units and transactions per raw city value, revenue descending."""
    out = _grouped(fact, ["city"], True, ids_unique)
    return out.orderBy(F.desc("revenue"), F.asc("city"))


def kpi_revenue_by_city_category(fact: DataFrame, ids_unique: bool = True) -> DataFrame:
    """Revenue, units and transactions per raw city and cleaned category, revenue descending."""
    out = _grouped(fact, ["city", "category"], True, ids_unique)
    return out.orderBy(F.desc("revenue"), F.asc("city"), F.asc("category"))


def kpi_monthly_trend(fact: DataFrame, ids_unique: bool = True) -> DataFrame:
    """Revenue and transactions per month label, in month order ('NaT' last)."""
    out = _grouped(fact, ["transaction_month"], False, ids_unique)
    return out.orderBy(F.asc("transaction_month"))


def kpi_top_products(fact: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` product names with the highest revenue, with units and mean discount.

    Product ids sharing a name are pooled. ``avg_discount`` is the exact mean of the
    non-null discounts rounded half to even to 4 places. Ties at the cut are not kept.
    """
    discount = F.col("discount").cast(T.DecimalType(20, 10))
    out = (
        fact.where(F.col("product_name").isNotNull())
        .groupBy("product_name")
        .agg(
            money_sum().alias("revenue"),
            F.sum("quantity").cast("long").alias("quantity"),
            F.sum(discount).alias("discount"),
            F.count(discount).alias("discounts"),
        )
    )
    return _top_products(out, k)


def _top_products(sums: DataFrame, k: int) -> DataFrame:
    mean = F.try_divide(F.col("discount"), F.col("discounts").cast(T.DecimalType(20, 0)))
    return (
        sums.select(
            "product_name",
            F.col("revenue").cast("double").alias("revenue"),
            "quantity",
            F.bround(mean, 4).cast("double").alias("avg_discount"),
        )
        .orderBy(F.desc("revenue"), F.asc("product_name"))
        .limit(k)
    )


def kpi_by_payment_method(fact: DataFrame, ids_unique: bool = True) -> DataFrame:
    """Revenue and transactions per raw payment method, revenue descending."""
    out = _grouped(fact, ["payment_method"], False, ids_unique)
    return out.orderBy(F.desc("revenue"), F.asc("payment_method"))


def kpi_online_vs_offline(fact: DataFrame, ids_unique: bool = True) -> DataFrame:
    """Revenue and transactions per raw purchase location, revenue descending."""
    out = _grouped(fact, ["purchase_location"], False, ids_unique)
    return out.orderBy(F.desc("revenue"), F.asc("purchase_location"))


def kpi_avg_order_value(fact: DataFrame, ids_unique: bool = True) -> DataFrame:
    """One row: total revenue over distinct transactions, rounded half to even to cents.

    The division is exact decimal arithmetic; the value is null when there are no ids.
    """
    return _average_row(fact.agg(money_sum().alias("total"), transactions_count(ids_unique).alias("n")))


def _average_row(totals: DataFrame) -> DataFrame:
    value = F.bround(
        F.try_divide(F.col("total").cast(T.DecimalType(30, 2)), F.col("n").cast(T.DecimalType(20, 0))), 2
    )
    return totals.select(
        F.lit("Average Order Value").alias("metric"),
        F.col("total").cast("double").alias("total_revenue"),
        F.col("n").cast("long").alias("transaction_count"),
        value.cast("double").alias("value"),
        currency_text(value).alias("formatted_value"),
    )


def kpi_all_groupings(
    fact: DataFrame, dimensions: Sequence[str] = GROUPING_DIMENSIONS, ids_unique: bool = True
) -> DataFrame:
    """Every single-key breakdown in one long table ``(dimension, value, ...)``.

    One scan and one shuffle: each fact row is expanded into one row per dimension and a
    single aggregation (partial before the exchange) groups them all.
    """
    slim = fact.select(
        exact_cents(F.col("revenue")).alias("_cents"),
        "quantity",
        "transaction_id",
        *[F.col(d).cast("string").alias(d) for d in dimensions],
    )
    long = slim.unpivot(["_cents", "quantity", "transaction_id"], list(dimensions), "dimension", "value")
    out = (
        long.where(F.col("value").isNotNull())
        .groupBy("dimension", "value")
        .agg(
            F.coalesce(F.sum("_cents"), F.lit(0).cast(MONEY)).cast("double").alias("revenue"),
            F.sum("quantity").cast("long").alias("quantity"),
            transactions_count(ids_unique).alias("transactions"),
        )
    )
    order = F.array_position(F.array(*[F.lit(d) for d in dimensions]), F.col("dimension"))
    return out.orderBy(order, F.desc("revenue"), F.asc("value"))


def revenue_by_category_month(fact: DataFrame, ids_unique: bool = True) -> DataFrame:
    """Revenue, units and transactions per (cleaned category, month label)."""
    out = _grouped(fact, ["category", "transaction_month"], True, ids_unique)
    return out.select("category", "transaction_month", "revenue", "quantity", "transactions").orderBy(
        F.asc("transaction_month"), F.desc("revenue"), F.asc("category")
    )


def approx_transactions_by_city(fact: DataFrame, lg_k: int = SKETCH_LG_K) -> DataFrame:
    """Revenue and units per city with a sketched distinct count of transaction ids.

    Uses a mergeable HyperLogLog sketch per city (fixed memory per group whatever the number
    of ids), so it also holds for inputs that repeat ids; small cardinalities are counted
    exactly by the sketch's coupon mode.
    """
    out = (
        fact.where(F.col("city").isNotNull())
        .groupBy("city")
        .agg(
            money_sum().alias("revenue"),
            F.sum("quantity").cast("long").alias("quantity"),
            F.hll_sketch_estimate(F.hll_sketch_agg("transaction_id", lg_k)).alias("approx_transactions"),
        )
    )
    return out.select(
        "city", F.col("revenue").cast("double").alias("revenue"), "quantity",
        F.col("approx_transactions").cast("long").alias("approx_transactions"),
    ).orderBy(F.desc("revenue"), F.asc("city"))


def kpi_revenue_by_source(fact: DataFrame, ids_unique: bool = True) -> DataFrame:
    """Revenue, units and transactions per source extract of the clean fact, revenue descending.

    Shows how much each extract contributes once attempts are deduplicated across both.
    """
    out = _grouped(fact, ["source"], True, ids_unique)
    return out.orderBy(F.desc("revenue"), F.asc("source"))


# Everything that the published KPI tables break revenue down by; null stands for no breakdown.
PUBLISHED_DIMENSIONS = ("category", "city", "transaction_month", "product_name", "payment_method", "purchase_location")


def kpi_sums(fact: DataFrame) -> DataFrame:
    """Exact sums per ``dimension`` and ``value``, and over all rows under a null dimension.

    One scan and one shuffle answer all published KPIs. Every row counts once for each of its
    values; they are summed up before the shuffle, so it carries a row per value and task.
    """
    pairs = [F.struct(F.lit(d).alias("dimension"), F.col(d).alias("value")) for d in PUBLISHED_DIMENSIONS]
    everything = F.struct(F.lit(None).cast("string").alias("dimension"), F.lit("all").alias("value"))
    discount = F.col("discount").cast(T.DecimalType(20, 10))
    rows = fact.select(exact_cents(F.col("revenue")).alias("cents"), "quantity", "transaction_id", discount.alias("discount"),
                       F.inline(F.array(everything, *pairs)))
    return rows.where("value is not null").groupBy("dimension", "value").agg(
        F.coalesce(F.sum("cents"), F.lit(0).cast(MONEY)).cast(MONEY).alias("revenue"),
        F.sum("quantity").cast("long").alias("quantity"),
        F.count("transaction_id").alias("transaction_id"),
        F.sum("discount").alias("discount"),
        F.count("discount").alias("discounts"),
    )


# The eight published KPI tables, by their published names.
def all_kpis(fact: DataFrame) -> dict[str, DataFrame]:
    """All of them from one stored aggregate of ``fact``, which is read once."""
    sums = stage(kpi_sums(fact), "kpi-sums")

    def by(dimension: str, quantity: bool, order: Callable[[str], list[Column]] = lambda key: [F.desc("revenue"), F.asc(key)]) -> DataFrame:
        units = ["quantity"] * quantity
        return sums.where(F.col("dimension") == dimension).select(
            F.col("value").alias(dimension), F.col("revenue").cast("double").alias("revenue"), *units, F.col("transaction_id").alias("transactions"),
        ).orderBy(*order(dimension))

    # Without any row of the fact there is no sum over all of them, but still a total of 0.
    total = sums.where("dimension is null").agg(
        F.coalesce(F.sum("revenue"), F.lit(0)).cast(MONEY).alias("total"), F.coalesce(F.sum("transaction_id"), F.lit(0)).alias("n"))
    return {
        "kpi_total_revenue": _total_row(total),
        "kpi_revenue_by_category": by("category", True),
        "kpi_revenue_by_city": by("city", True),
        "kpi_monthly_trend": by("transaction_month", False, lambda key: [F.asc(key)]),
        "kpi_top_five_products": _top_products(
            sums.where("dimension = 'product_name'").select(F.col("value").alias("product_name"), "revenue", "quantity", "discount", "discounts"), 5),
        "kpi_by_payment_method": by("payment_method", False),
        "kpi_online_vs_offline": by("purchase_location", False),
        "kpi_avg_order_value": _average_row(total),
    }
