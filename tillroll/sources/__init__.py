"""Reading, checking and stacking the input tables, and writing the outputs."""

from tillroll.sources.tables import (
    MissingTablesError,
    check_required_tables,
    conform_catalog,
    conform_extract,
    ingest_retail_tables,
    read_table,
    read_tables,
    table_exists,
    union_sources,
)

__all__ = [
    "MissingTablesError",
    "check_required_tables",
    "conform_catalog",
    "conform_extract",
    "ingest_retail_tables",
    "read_table",
    "read_tables",
    "table_exists",
    "union_sources",
]
