"""Product catalog checks and lookups.

The catalog is the job's dimension table. It is checked for repeated ``product_id``
before any lookup, because a repeated key would silently multiply transaction rows (and
revenue) in a join. The same check measures the catalog, and the lookup is broadcast only
when that measured size is under a limit. Beyond it, only the products with the most rows are
broadcast, so that their rows stay where they are; the rows of all others are shuffled.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.sources.tables import conform_catalog

# Largest catalog, in estimated in-memory bytes, that lookups broadcast to every executor.
DEFAULT_BROADCAST_LIMIT_BYTES = 256 * 1024 * 1024
# Session setting overriding that limit.
BROADCAST_LIMIT_CONF = "spark.tillroll.catalog.broadcastLimitBytes"

# So many products with the most rows are broadcast from a catalog that is too large itself. No
# other product can have more than one row in so many.
HOT_PRODUCTS = 100

_LOOKUP_COLUMNS = ("product_id", "product_name", "category", "price")


class DuplicateProductIdError(ValueError):
    """Raised when the catalog repeats a product_id."""


def dimension_key_report(catalog: DataFrame) -> DataFrame:
    """One row: ``rows``, ``distinct_product_ids`` (non-null), ``duplicate_product_id_rows``
    (rows minus distinct ids, null counted as a value) and ``null_product_id_rows``."""
    pid = F.col("product_id")
    nulls = F.count_if(pid.isNull())
    distinct = F.count_distinct(pid)
    return catalog.agg(
        F.count(F.lit(1)).alias("rows"),
        distinct.alias("distinct_product_ids"),
        (F.count(F.lit(1)) - distinct - F.when(nulls > 0, 1).otherwise(0)).cast("long").alias("duplicate_product_id_rows"),
        nulls.alias("null_product_id_rows"),
    )


@dataclass(frozen=True)
class ProductCatalog:
    """A catalog whose keys were checked unique, with the join strategy its size allows.

    Products are looked up by ``keys``: by id, or also by what the catalog holds for each of
    several groups of transactions.
    """

    table: DataFrame
    rows: int
    estimated_bytes: int
    broadcast: bool
    keys: tuple[str, ...] = ("product_id",)

    @classmethod
    def verify(
        cls, catalog: DataFrame, broadcast_limit_bytes: int | None = None, keys: tuple[str, ...] = ("product_id",)
    ) -> "ProductCatalog":
        """Check that no two products share ``keys`` (raise otherwise) and measure the catalog, in one pass."""
        typed = conform_catalog(catalog).select(*[k for k in keys if k not in _LOOKUP_COLUMNS], *_LOOKUP_COLUMNS)
        text_bytes = F.coalesce(F.length("product_name"), F.lit(0)) + F.coalesce(F.length("category"), F.lit(0))
        stats = typed.agg(
            F.count(F.lit(1)).alias("rows"),
            # In a struct, null counts as a value.
            F.count_distinct(F.struct(*keys)).alias("distinct_keys"),
            F.sum(text_bytes).alias("text_bytes"),
        ).first()
        rows = stats["rows"]
        duplicates = rows - stats["distinct_keys"]
        if duplicates:
            raise DuplicateProductIdError(
                f"check_dimension_keys failed: product_details repeats product_id on {duplicates} rows; lookups would multiply transactions"
            )
        estimated = rows * 64 + int(stats["text_bytes"] or 0)
        if broadcast_limit_bytes is None:
            spark = catalog.sparkSession
            broadcast_limit_bytes = int(spark.conf.get(BROADCAST_LIMIT_CONF, str(DEFAULT_BROADCAST_LIMIT_BYTES)))
        small = estimated <= broadcast_limit_bytes
        table = F.broadcast(typed) if small else typed
        return cls(table=table, rows=rows, estimated_bytes=estimated, broadcast=small, keys=keys)


def as_catalog(catalog: "ProductCatalog | DataFrame") -> ProductCatalog:
    return catalog if isinstance(catalog, ProductCatalog) else ProductCatalog.verify(catalog)


def lookup(df: DataFrame, catalog: "ProductCatalog | DataFrame", columns: dict[str, str]) -> DataFrame:
    """Left-join catalog columns (``{catalog column: new name}``) on the catalog's keys.

    Every input row is kept exactly once; a null or unknown ``product_id`` gets nulls.
    """
    cat = as_catalog(catalog)
    right = cat.table.select(
        *[F.col(k).alias(f"_lookup_{k}") for k in cat.keys],
        *[F.col(src).alias(dst) for src, dst in columns.items()],
    )
    if cat.broadcast:
        return _joined(df, F.broadcast(right), cat.keys)
    # Null counts as a product here, as rows without an id can be many too.
    hot_keys = [f"_hot_{k}" for k in cat.keys]
    counts = df.groupBy(*[F.col(k).alias(h) for k, h in zip(cat.keys, hot_keys)]).count()
    # Ordered by the keys too, so that every use of the list has the same products.
    hot = F.broadcast(counts.orderBy(F.desc("count"), *hot_keys).limit(HOT_PRODUCTS).select(*hot_keys))
    is_hot = reduce(and_, [F.col(k).eqNullSafe(F.col(f"_hot_{k}")) for k in cat.keys])
    in_catalog = [F.col(f"_lookup_{k}") == F.col(f"_hot_{k}") for k in cat.keys]
    hot_rows = _joined(df.join(hot, is_hot, "left_semi"), F.broadcast(right.join(hot, in_catalog, "left_semi")), cat.keys)
    return hot_rows.unionByName(_joined(df.join(hot, is_hot, "left_anti"), right, cat.keys))


def _joined(df: DataFrame, products: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    joined = df.join(products, [df[k] == products[f"_lookup_{k}"] for k in keys], "left")
    return joined.drop(*[f"_lookup_{k}" for k in keys])


def fill_missing_prices(df: DataFrame, catalog: "ProductCatalog | DataFrame") -> DataFrame:
    """Fill a null ``price`` with the catalog price of its product; present prices never change."""
    out = lookup(df, catalog, {"price": "_catalog_price"})
    return out.withColumn("price", F.coalesce(F.col("price"), F.col("_catalog_price"))).drop("_catalog_price")


def standardize_product_names(df: DataFrame, catalog: "ProductCatalog | DataFrame") -> DataFrame:
    """Overwrite ``product_name`` with the catalog's name for the row's product (null if none)."""
    out = lookup(df.drop("product_name"), catalog, {"product_name": "product_name"})
    return out.select(*df.columns)


def enrich_products(df: DataFrame, catalog: "ProductCatalog | DataFrame") -> DataFrame:
    """Append the catalog's ``category`` and ``price`` as ``std_category`` and ``std_price``."""
    return lookup(df, catalog, {"category": "std_category", "price": "std_price"})


def clean_lookup(df: DataFrame, catalog: "ProductCatalog | DataFrame", enrich: bool = False) -> DataFrame:
    """Price fill and name standardisation from a single catalog join (same rows as doing both).

    With ``enrich``, the same join appends ``std_category`` and ``std_price`` as well.
    """
    out = lookup(df.withColumnRenamed("product_name", "_raw_product_name"), catalog,
                 {"price": "std_price", "product_name": "product_name", "category": "std_category"})
    out = out.withColumn("price", F.coalesce(F.col("price"), F.col("std_price")))
    return out.select(*df.columns, *(["std_category", "std_price"] if enrich else []))


__all__ = [
    "DuplicateProductIdError",
    "ProductCatalog",
    "as_catalog",
    "clean_lookup",
    "dimension_key_report",
    "enrich_products",
    "fill_missing_prices",
    "lookup",
    "standardize_product_names",
]
