"""Sets of rows of stored files as bitmaps: a bit for each row, in pieces of 32,768 rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Rows that one bitmap covers, as Spark's own bitmap functions have it.
BITMAP_ROWS = 32_768
# Bitmaps that are broadcast at once, for half a billion rows.
BROADCAST_BITMAPS = 16_384


def bucket_of_row(row: Column) -> Column:
    """Which bitmap of its file covers a row."""
    return (row / BITMAP_ROWS).cast("long")


def row_bitmaps(places: DataFrame) -> DataFrame:
    """``_file``, ``_bucket`` and ``_bits`` for the rows in the column ``place`` (``file``, ``row``); nulls are left out."""
    row = F.col("place.row")
    found = places.where("place is not null").select(F.col("place.file").alias("_file"), bucket_of_row(row).alias("_bucket"), row.alias("_row"))
    return found.groupBy("_file", "_bucket").agg(F.bitmap_construct_agg(F.pmod("_row", F.lit(BITMAP_ROWS))).alias("_bits"))


def in_bitmap() -> Column:
    """Whether the bit of ``_row`` is set in ``_bits``; false where there is no bitmap."""
    byte = F.expr(f"cast(conv(hex(substring(_bits, cast(pmod(_row, {BITMAP_ROWS}) div 8 as int) + 1, 1)), 16, 10) as int)")
    return F.coalesce(F.getbit(byte, F.pmod("_row", F.lit(8)).cast("int")), F.lit(0)) == 1
