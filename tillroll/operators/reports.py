"""Reports explaining where rows and revenue go between the raw extracts and the clean fact."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.dates import utc_date
from tillroll.functions.text import case_blind_equals
from tillroll.operators.cleaning import FAILED_STATUS
from tillroll.operators.kpis import money_sum

# What the two versions of a transaction that both extracts hold are compared on.
COMPARED_COLUMNS = (
    "product_id", "category", "price", "quantity", "discount", "transaction_date", "city", "payment_method",
    "payment_status", "purchase_location", "customer_name", "email", "phone",
)


def _bad_quantity():
    return ~F.coalesce(F.col("quantity") > 0, F.lit(False))


def lost_transactions_report(raw: DataFrame, winners: DataFrame) -> DataFrame:
    """Ids whose winning attempt has a bad quantity although another attempt was valid.

    ``winners`` is the deduplicated raw rows. Valid attempts are counted per id with a
    partial aggregation (a hot id costs one row per map task); only the few losing
    winners are joined to those counts.
    """
    lost_winners = winners.where(F.col("transaction_id").isNotNull() & _bad_quantity()).select(
        "transaction_id",
        F.col("source").alias("winner_source"),
        F.col("row_no").alias("winner_row_no"),
        F.col("quantity").alias("winner_quantity"),
    )
    valid = (
        raw.where(F.col("transaction_id").isNotNull() & (F.col("quantity") > 0))
        .groupBy("transaction_id")
        .agg(F.count(F.lit(1)).alias("valid_attempts"))
    )
    return lost_winners.join(valid, "transaction_id", "inner").orderBy("transaction_id")


def removed_rows_report(raw: DataFrame, winners: DataFrame) -> DataFrame:
    """Every raw row missing from the clean fact, with the reason.

    'not_winner' for attempts that lose deduplication (exact repeats of the winner
    included), 'invalid_quantity' for winners whose quantity is null or not above zero.
    Rows are matched on their unique position ``(source, row_no)``, which spreads evenly
    over the shuffle even when one transaction id is very hot.
    """
    marks = winners.select("source", "row_no", _bad_quantity().alias("_winner_bad"))
    joined = raw.select("source", "row_no", "transaction_id").join(marks, ["source", "row_no"], "left")
    reason = F.when(F.col("_winner_bad").isNull(), F.lit("not_winner")).when(
        F.col("_winner_bad"), F.lit("invalid_quantity"))
    return joined.select("source", "row_no", "transaction_id", reason.alias("reason")).where(
        F.col("reason").isNotNull())


def category_mismatch_report(fact: DataFrame) -> DataFrame:
    """Clean rows whose own category differs from their product's catalog category, per pair."""
    differing = fact.where(
        F.col("category").isNotNull() & F.col("std_category").isNotNull()
        & (F.col("category") != F.col("std_category"))
    )
    out = differing.groupBy("category", "std_category").agg(
        F.count(F.lit(1)).alias("rows"), money_sum().alias("revenue"))
    return out.select("category", "std_category", "rows", F.col("revenue").cast("double").alias("revenue")).orderBy(
        F.desc("rows"), F.asc("category"), F.asc("std_category"))


def price_deviation_report(fact: DataFrame) -> DataFrame:
    """Products charged at a price other than the catalog price, with the range charged.

    Aggregated per product with partial aggregation, so a product holding a large share
    of the rows is reduced before the shuffle.
    """
    differing = fact.where(
        F.col("price").isNotNull() & F.col("std_price").isNotNull() & (F.col("price") != F.col("std_price")))
    out = differing.groupBy("product_id").agg(
        F.max("std_price").alias("std_price"),
        F.count(F.lit(1)).alias("rows"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
        money_sum().alias("revenue"),
    )
    return out.select(
        "product_id", "std_price", "rows", "min_price", "max_price",
        F.col("revenue").cast("double").alias("revenue"),
    ).orderBy(F.desc("rows"), F.asc("product_id"))


def extract_conflicts_report(first: DataFrame, second: DataFrame) -> DataFrame:
    """Per column, how many transactions that both extracts hold differ in it.

    ``first`` and ``second`` hold each extract's own winning attempts, cleaned but with bad
    quantities kept. Values are compared exactly; null equals null. ``compared`` is the number
    of transactions in both and is the same on every row.
    """
    def version(df: DataFrame, name: str) -> DataFrame:
        return df.where("transaction_id is not null").select("transaction_id", F.struct(*COMPARED_COLUMNS).alias(name))

    both = version(first, "a").join(version(second, "b"), "transaction_id")
    counts = both.agg(F.count(F.lit(1)).alias("compared"), *[
        F.count_if(~F.col(f"a.{c}").eqNullSafe(F.col(f"b.{c}"))).alias(c) for c in COMPARED_COLUMNS])
    rows = F.array(*[F.struct(F.lit(c).alias("column_name"), "compared", F.col(c).alias("differing")) for c in COMPARED_COLUMNS])
    return counts.select(F.inline(rows))


def ungated_defects() -> dict[str, Column]:
    """Conditions on rows of the fact that no gate checks, by name."""
    return {
        "discount_missing": F.col("discount").isNull(),
        "discount_out_of_range": ~F.col("discount").between(0, 1),
        "date_missing": F.col("transaction_date").isNull(),
        "date_after_load": F.col("transaction_date") > utc_date("loaded_at"),
    }


def gated_defects() -> dict[str, Column]:
    """Conditions on single rows of the fact for which the gates stop a job, by name."""
    return {
        "failed_payment": case_blind_equals("payment_status", FAILED_STATUS),
        "missing_price": F.col("price").isNull(),
        "missing_category": F.col("category").isNull(),
        "missing_product_name": F.col("product_name").isNull(),
        "unmatched_product": F.col("std_category").isNull() | F.col("std_price").isNull(),
    }


def with_reasons(fact: DataFrame) -> DataFrame:
    """Adds ``reasons``: the names of a row's defects in alphabetical order, none for a good row."""
    defects = gated_defects() | ungated_defects()
    found = F.array(*(F.when(defects[name], F.lit(name)) for name in sorted(defects)))
    return fact.withColumn("reasons", F.array_compact(found))


def ungated_defects_report(fact: DataFrame) -> DataFrame:
    """Clean rows with date or discount defects that no gate stops, and their revenue.

    A sale dated after its row was loaded usually has day and month swapped; a discount outside
    0 to 1 is usually a percentage. A row with several defects counts under each.
    """
    defects = ungated_defects()
    sums = fact.agg(*[F.struct(
        F.lit(name).alias("defect"),
        F.count_if(found).alias("rows"),
        money_sum(F.when(found, F.col("revenue"))).cast("double").alias("revenue"),
    ).alias(name) for name, found in defects.items()])
    return sums.select(F.inline(F.array(*defects)))
