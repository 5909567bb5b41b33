"""Small hand-made inputs. Every name, address and amount here is invented for the tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from tillroll.schema import CATALOG_TYPES, EXTRACT_TYPES
from pyspark.sql import types as T

EXTRACT_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in EXTRACT_TYPES.items()])
CATALOG_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in CATALOG_TYPES.items()])

PRODUCTS = [
    (101, "Laptop", "Electronics", 50000.0),
    (102, "Shirt", "Clothing", 800.0),
    (103, "Sofa", "Furniture", 30000.0),
    (104, "Refrigerator", "Home Appliances", 25000.0),
    (105, "Phone", "Electronics", 20000.0),
    (106, "Dining Table", "Furniture", 15000.0),
]

LOADED = dt.datetime(2024, 3, 1, 12, 0, 0)


def attempt(source, row_no, tid, pid, name, cat, price, qty, disc, date, kind, city, method, status, location):
    """One raw attempt row (made-up person data)."""
    return source, dict(
        row_no=row_no, transaction_id=tid, product_id=pid, product_name=name, category=cat, price=price,
        quantity=qty, discount=disc, transaction_date=date, transaction_date_kind=kind, city=city,
        payment_method=method, payment_status=status, purchase_location=location,
        customer_name=f"Test Person {row_no}", email=f" person{row_no}@example.test ", phone=f"000000{row_no:04d}",
        loaded_at=LOADED, promo_code=None,
    )


GOLDEN_ATTEMPTS = [
    attempt(1, 1, 1, 101, "laptop", "ELEC", 50000.0, 1, 0.10, "45292", "int", "Chennai", "UPI", "failed", "online"),
    attempt(1, 2, 1, 101, "laptop", "ELEC", 50000.0, 1, 0.10, "45292", "int", "Chennai", "Card", "Successful", "online"),
    attempt(1, 3, 2, 102, "SHIRT", "cloth", None, 3, 0.00, "01-15-2024", "str", "Delhi", "Cash", "successful", "offline"),
    attempt(1, 4, 3, 103, "Sofa", "FURN", 30000.0, 0, 0.05, "2024-01-20", "str", "Delhi", "Card", "successful", "online"),
    attempt(1, 5, 4, 104, "Fridge", "HOME", 24000.0, 2, 0.25, "2024-02-10 13:45:00", "datetime", None, "Card",
            "successful", "offline"),
    attempt(1, 6, 5, 105, "Phone", "Electronics", 20000.0, -1, 0.00, "2024-02-11", "str", "Delhi", "UPI",
            "successful", "online"),
    attempt(2, 1, 5, 105, "Phone", "Electronics", 20000.0, 1, 0.00, "2024-02-11", "str", "Delhi", "UPI",
            "successful", "online"),
    attempt(2, 2, 6, 103, "sofa", "furniture", 30000.0, 1, None, "2024-02-29", "str", "Delhi", "UPI",
            "successful", "online"),
    attempt(2, 3, 7, 106, "dining table", "elec", 15000.0, 1, 0.20, "junk", "str", "Hyderabad", "UPI", "pending",
            "online"),
    attempt(2, 4, 8, 105, "PHONE", "electronics", 20000.0, 2, 0.05, "45323.75", "float", "Chennai", "Card",
            "successful", "online"),
]


def extracts(spark: SparkSession, attempts=GOLDEN_ATTEMPTS) -> dict[str, DataFrame]:
    """The attempts as the two raw extracts, keyed by extract name."""
    out = {}
    for source in (1, 2):
        rows = [tuple(r[n] for n in EXTRACT_TYPES) for s, r in attempts if s == source]
        out[f"retail_data{source}"] = spark.createDataFrame(rows, EXTRACT_SCHEMA)
    return out


def catalog(spark: SparkSession, products=PRODUCTS) -> DataFrame:
    return spark.createDataFrame(products, CATALOG_SCHEMA)


def write_inputs(spark: SparkSession, folder: str, attempts=GOLDEN_ATTEMPTS, products=PRODUCTS) -> str:
    """Write the three input tables as Parquet datasets under ``folder``."""
    for name, df in extracts(spark, attempts).items():
        df.write.parquet(f"{folder}/{name}.parquet")
    catalog(spark, products).write.parquet(f"{folder}/product_details.parquet")
    return folder
