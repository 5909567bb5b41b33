"""The cleaning rules, each a lazy ``DataFrame -> DataFrame`` transform.

They run in this order in the cleaning job: deduplicate attempts, normalise dates, fill
prices, drop bad quantities, standardise categories, standardise product names, mask
personal data. Deduplication must come before the quantity filter: a transaction whose
winning attempt has a bad quantity is dropped even when another attempt was valid, and
Catalyst keeps the filter above the ranking window.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.bitmaps import BROADCAST_BITMAPS, bucket_of_row, in_bitmap, row_bitmaps
from tillroll.functions.dates import month_label, with_normalized_date
from tillroll.functions.numbers import round_half_even
from tillroll.functions.text import case_blind_equals, normalize_text, sha256_hex
from tillroll.schema import EXTRACTS, MASKED_COLUMNS
from tillroll.session import stage
from tillroll.sources.tables import PLACE, union_sources

# Normalised raw category spellings and the standard category each one stands for.
CATEGORY_MAP = {
    "elec": "Electronics",
    "electronics": "Electronics",
    "cloth": "Clothing",
    "clothing": "Clothing",
    "furn": "Furniture",
    "furniture": "Furniture",
    "home": "Home Appliances",
    "home appliances": "Home Appliances",
}

# Payment status (lower-cased, not trimmed) that makes an attempt win deduplication.
SUCCESS_STATUS = "successful"
# Payment status (lower-cased, not trimmed) counted as a failed attempt.
FAILED_STATUS = "failed"


def source_rank(sources: Sequence[str] = EXTRACTS) -> Column:
    """Position of the row's source in ``sources`` (1-based); unknown sources rank last."""
    position = F.array_position(F.array(*[F.lit(s) for s in sources]), F.col("source"))
    return F.when(position > 0, position).otherwise(F.lit(len(sources) + 1))


def attempt_order(sources: Sequence[str] = EXTRACTS, place: Sequence[str] = ("row_no",)) -> list[Column]:
    """Ranking of attempts within a transaction: successful first, then by source and ``place`` in it."""
    return [
        case_blind_equals("payment_status", SUCCESS_STATUS).desc(),
        source_rank(sources).asc(),
        *[F.col(c).asc() for c in place],
    ]


def ranked_attempt(columns: Sequence[str]) -> Column:
    """``columns`` of an attempt behind its rank, so that the smallest value is the winning attempt.

    Gives the same winner as ``dedup_transactions`` where attempts come in parts.
    """
    return F.struct(
        (~case_blind_equals("payment_status", SUCCESS_STATUS)).alias("_not_success"),
        source_rank().alias("_source_rank"),
        F.col("row_no").alias("_row_no"),
        *[F.col(c) for c in columns],
    )


def dedup_transactions(raw: DataFrame, sources: Sequence[str] = EXTRACTS, place: Sequence[str] = ("row_no",)) -> DataFrame:
    """Keep one attempt per ``transaction_id``: a successful one if any, then the earliest.

    Rows whose status lower-cases to exactly 'successful' win; padded, pending, failed and
    null statuses rank equal below them. Ties go to the first extract, then the smallest
    ``place`` (columns that tell a source's rows apart, in order). All null ids form one group. Nothing else is filtered: a lone failed
    attempt survives.

    Plan: one shuffle on ``transaction_id``. Spark runs a partial top-1 per key
    (``WindowGroupLimit``) before the exchange, so a hot id sends at most one row per map
    task instead of all its copies.
    """
    w = Window.partitionBy("transaction_id").orderBy(*attempt_order(sources, place))
    return raw.withColumn("_attempt", F.row_number().over(w)).where(F.col("_attempt") == 1).drop("_attempt")


def dedup_stored_transactions(raw: DataFrame) -> DataFrame:
    """``dedup_transactions`` for rows that carry their place in the stored files (``placed_extracts``).

    Only ids, ranks and places are shuffled. The winners' places become bitmaps, a bit for each row,
    that are applied while the extracts are read again, so whole rows are neither moved nor sorted.
    """
    winners = raw.groupBy("transaction_id").agg(F.min(ranked_attempt([PLACE])).alias("_first"))
    bitmaps = stage(row_bitmaps(winners.select(F.col("_first")[PLACE].alias("place"))), "winning-rows")
    few = bitmaps.count() <= BROADCAST_BITMAPS
    place = F.col(PLACE)
    placed = raw.withColumns({"_file": place["file"], "_row": place["row"], "_bucket": bucket_of_row(place["row"])})
    found = placed.join(F.broadcast(bitmaps) if few else bitmaps, ["_file", "_bucket"]).where(in_bitmap())
    return found.select(*(F.col(f"`{c}`") for c in raw.columns if c != PLACE))


def normalize_dates(df: DataFrame, keep_kind: bool = False) -> DataFrame:
    """Turn the raw ``transaction_date`` text into a date (see ``with_normalized_date``).

    Unreadable values become null; no row is dropped. The cell-type tag is dropped unless
    ``keep_kind``.
    """
    out = with_normalized_date(df)
    return out if keep_kind else out.drop("transaction_date_kind")


def filter_valid_quantities(df: DataFrame) -> DataFrame:
    """Keep rows with ``quantity > 0``; zero, negative and null quantities are removed."""
    return df.where(F.col("quantity") > 0)


def category_expr(c: Column | str = "category", mapping: Mapping[str, str] = CATEGORY_MAP) -> Column:
    """Standard category of a raw spelling: strip, lower-case, look up; null when unknown."""
    pairs: list[Column] = []
    for raw, standard in mapping.items():
        pairs += [F.lit(raw), F.lit(standard)]
    return F.try_element_at(F.create_map(*pairs), normalize_text(c))


def standardize_categories(df: DataFrame, mapping: Mapping[str, str] = CATEGORY_MAP) -> DataFrame:
    """Replace ``category`` with its standard name; unknown spellings and null become null."""
    return df.withColumn("category", category_expr("category", mapping))


def mask_pii(df: DataFrame, columns: Iterable[str] = MASKED_COLUMNS) -> DataFrame:
    """Replace each column with the SHA-256 hex digest of its stripped, lower-cased text.

    The digest is unsalted, so this is pseudonymisation: short values such as phone
    numbers can be recovered by enumeration. Null stays null.
    """
    for c in columns:
        df = df.withColumn(c, sha256_hex(c))
    return df


def revenue_expr() -> Column:
    """quantity x price x (1 - discount), in double precision in that order, to cents."""
    return round_half_even(F.col("quantity") * F.col("price") * (F.lit(1) - F.col("discount")), 2)


def add_revenue(df: DataFrame) -> DataFrame:
    """Add ``revenue``; null when quantity, price or discount is null. Nothing is rejected."""
    return df.withColumn("revenue", revenue_expr())


def add_month(df: DataFrame) -> DataFrame:
    """Add ``transaction_month`` (yyyy-MM of the parsed date, or 'NaT' when it is null)."""
    return df.withColumn("transaction_month", month_label("transaction_date"))


def split_by_source(df: DataFrame, source: str) -> DataFrame:
    """Rows of one source extract, without the ``source`` column."""
    return df.where(F.col("source") == F.lit(source)).drop("source")


def merge_sources(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Stack per-source tables by column name, setting ``source`` to each table's name."""
    return union_sources(tables)
