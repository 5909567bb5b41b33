"""Table names, column names and the declared types of the columns the jobs use."""

from __future__ import annotations

from pyspark.sql import types as T

# Input tables of the job, in the order the extracts rank during deduplication.
EXTRACTS = ("retail_data1", "retail_data2")
CATALOG = "product_details"
REQUIRED_TABLES = (CATALOG, "retail_data1", "retail_data2")
RAW_UNION = "retail_all_raw"

# Declared types of the extract columns the jobs name; any other column passes through.
EXTRACT_TYPES: dict[str, T.DataType] = {
    "row_no": T.LongType(),
    "transaction_id": T.LongType(),
    "product_id": T.LongType(),
    "product_name": T.StringType(),
    "category": T.StringType(),
    "price": T.DoubleType(),
    "quantity": T.LongType(),
    "discount": T.DoubleType(),
    "transaction_date": T.StringType(),
    "transaction_date_kind": T.StringType(),
    "city": T.StringType(),
    "payment_method": T.StringType(),
    "payment_status": T.StringType(),
    "purchase_location": T.StringType(),
    "customer_name": T.StringType(),
    "email": T.StringType(),
    "phone": T.StringType(),
    "loaded_at": T.TimestampType(),
    "promo_code": T.StringType(),
}

# Extract columns that every extract must carry; the others are filled with null when absent.
OPTIONAL_EXTRACT_COLUMNS = ("promo_code",)

CATALOG_TYPES: dict[str, T.DataType] = {
    "product_id": T.LongType(),
    "product_name": T.StringType(),
    "category": T.StringType(),
    "price": T.DoubleType(),
}

# Column order of the stacked raw extracts.
RAW_COLUMNS = ["source", *EXTRACT_TYPES]

# Column order of the cleaned rows: the date is parsed and its cell-type tag dropped.
CLEAN_COLUMNS = [c for c in RAW_COLUMNS if c != "transaction_date_kind"]

# Column order of the reporting fact.
FACT_COLUMNS = [*CLEAN_COLUMNS, "std_category", "std_price", "revenue", "transaction_month"]

# Columns holding personal data; hidden from previews.
PERSONAL_COLUMNS = ("customer_name", "email", "phone")

# Columns replaced by a digest when masking.
MASKED_COLUMNS = ("email", "phone")
