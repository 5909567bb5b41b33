"""Tell the rows of a stored table apart, and drop some of them without moving the others.

A row's place is its file and its position there, which stay the same however often the table is
read. Rows to be dropped become bitmaps, a bit for each row of a file, that are applied while the
table is read. Texts are never shuffled, whatever share of them goes.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.bitmaps import BROADCAST_BITMAPS, bucket_of_row, in_bitmap, row_bitmaps
from tillroll.session import stage


def with_place(rows: DataFrame) -> DataFrame:
    """``rows`` with a further column ``place``: a struct of ``file`` (a hash of its name) and ``row``.

    ``rows`` come straight from Parquet files; see :func:`stored`.
    """
    source = rows.metadataColumn("_metadata")
    place = F.struct(F.xxhash64(source["file_path"]).alias("file"), source["row_index"].alias("row"))
    return rows.select(*(F.col(f"`{c}`") for c in rows.columns if c != "place"), place.alias("place"))


def stored(rows: DataFrame) -> DataFrame:
    """``rows`` as they are if Spark reads them from Parquet files, else a stored copy of them."""
    try:
        with_place(rows).schema
        return rows
    except AnalysisException:
        return stage(rows, "rows")


def without_places(rows: DataFrame, dropped: DataFrame, broadcast_bitmaps: int = BROADCAST_BITMAPS) -> DataFrame:
    """``rows``, as :func:`stored` gives them, less those whose places are in the column ``place`` of ``dropped``.

    Where there are more bitmaps than are broadcast at once, the files are dealt into groups, and
    each group is read with its own bitmaps.
    """
    bitmaps = stage(row_bitmaps(dropped), "dropped-rows")
    groups = -(-bitmaps.count() // broadcast_bitmaps) or 1
    source = rows.metadataColumn("_metadata")
    file = F.xxhash64(source["file_path"])
    # The row is packed, so that its columns can't clash with those of the bitmaps.
    packed = F.struct(*(F.col(f"`{c}`") for c in rows.columns)).alias("_values")
    parts = []
    for group in range(groups):
        some = rows.where(F.pmod(file, F.lit(groups)) == group) if groups > 1 else rows
        mine = bitmaps.where(F.pmod("_file", F.lit(groups)) == group) if groups > 1 else bitmaps
        placed = some.select(packed, file.alias("_file"), source["row_index"].alias("_row")).withColumn("_bucket", bucket_of_row(F.col("_row")))
        parts.append(placed.join(F.broadcast(mine), ["_file", "_bucket"], "left").where(~in_bitmap()).select("_values.*"))
    kept = parts[0]
    for part in parts[1:]:
        kept = kept.union(part)
    return kept
