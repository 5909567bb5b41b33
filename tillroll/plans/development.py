"""How each month's revenue grew and was restated as late rows and retries arrived."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.dates import utc_date
from tillroll.functions.numbers import MONEY, exact_cents
from tillroll.functions.text import case_blind_equals
from tillroll.operators.cleaning import FAILED_STATUS, add_month, add_revenue, filter_valid_quantities, ranked_attempt
from tillroll.operators.enrich import ProductCatalog
from tillroll.plans.jobs import clean_attempts


def _winner_spells(raw: DataFrame) -> DataFrame:
    """The attempts that ever won their transaction, with the months (``_since``, ``_until``)
    in which they took over and were replaced (null: they still win).

    Attempts are reduced to one per transaction and load month before the shuffle.
    """
    best = raw.groupBy("transaction_id", F.date_format(utc_date("loaded_at"), "yyyy-MM").alias("_since")).agg(
        F.min(ranked_attempt(raw.columns)).alias("_best"))
    by_month = Window.partitionBy("transaction_id").orderBy("_since")
    earlier = F.min("_best").over(by_month.rowsBetween(Window.unboundedPreceding, -1))
    took_over = best.withColumn("_earlier", earlier).where("_earlier is null or _best < _earlier")
    return took_over.withColumn("_until", F.lead("_since").over(by_month)).select(
        *[F.col(f"_best.{c}").alias(c) for c in raw.columns], "_since", "_until")


def monthly_revenue_development(raw: DataFrame, catalog: ProductCatalog | DataFrame) -> DataFrame:
    """Revenue and transactions per transaction month, as known at the end of each load month.

    Works through all months at once: each winning attempt adds to its transaction month when it
    takes over and subtracts when it is replaced, and the changes are then summed up over time.
    Transactions whose winning attempt failed are left out.
    """
    # As many values as calendar months.
    known = sorted(r[0] for r in raw.select(F.date_format(utc_date("loaded_at"), "yyyy-MM")).distinct().collect())
    spells = filter_valid_quantities(_winner_spells(raw)).where(~case_blind_equals("payment_status", FAILED_STATUS))
    rows = add_month(add_revenue(clean_attempts(spells.withColumnsRenamed({"_since": "since", "_until": "until"}), catalog)))
    steps = F.array(F.struct(F.col("since").alias("month"), F.lit(1).alias("sign")),
                    F.struct(F.col("until").alias("month"), F.lit(-1).alias("sign")))
    changes = rows.select("transaction_month", "transaction_id", "revenue", F.inline(steps)).where("month is not null")
    per_month = changes.groupBy("transaction_month", "month").agg(
        F.sum(exact_cents(F.col("revenue")) * F.col("sign")).alias("revenue"),
        F.sum(F.when(F.col("transaction_id").isNotNull(), F.col("sign"))).alias("transactions"),
        F.sum("sign").alias("rows"),
    )
    later = F.filter(F.lit(known) if known else F.array().cast("array<string>"), lambda m: m >= F.col("month"))
    return (
        per_month.withColumn("known_month", F.explode(later))
        .groupBy("known_month", "transaction_month")
        .agg(F.coalesce(F.sum("revenue"), F.lit(0)).cast(MONEY).cast("double").alias("revenue"),
             F.coalesce(F.sum("transactions"), F.lit(0)).alias("transactions"), F.sum("rows").alias("rows"))
        .where("rows > 0").drop("rows")
        .orderBy("known_month", "transaction_month")
    )
