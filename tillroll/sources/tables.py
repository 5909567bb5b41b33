"""Input tables: existence checks, typed reads and the stacked raw extracts.

An input folder holds one dataset per table, named ``<table>.parquet`` (a file or a
folder of part files). Reads declare the types of the columns the jobs use and pass
every other column through unchanged.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.schema import (
    CATALOG_TYPES,
    EXTRACT_TYPES,
    EXTRACTS,
    OPTIONAL_EXTRACT_COLUMNS,
    REQUIRED_TABLES,
)


# Column that says where a row is stored: a hash of its file's name, and its position there.
PLACE = "_place"


class MissingTablesError(ValueError):
    """Raised when required input tables are absent; the message lists them sorted."""

    def __init__(self, missing: Iterable[str]):
        self.missing = sorted(missing)
        super().__init__(f"Missing required input tables: {self.missing}")


def table_path(input_dir: str, name: str, fmt: str = "parquet") -> str:
    return f"{input_dir.rstrip('/')}/{name}.{fmt}"


def table_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists on its file system (local, HDFS, object store)."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hadoop_path))


def check_required_tables(
    spark: SparkSession,
    input_dir: str,
    required: Iterable[str] = REQUIRED_TABLES,
    fmt: str = "parquet",
    raise_on_missing: bool = True,
) -> DataFrame:
    """One row per required table: ``table_name`` and ``present``.

    Extra tables in the folder are ignored. Raises :class:`MissingTablesError` naming the
    missing tables in ascending order unless ``raise_on_missing`` is false.
    """
    names = sorted(set(required))
    present = {n: table_exists(spark, table_path(input_dir, n, fmt)) for n in names}
    missing = [n for n in names if not present[n]]
    if missing and raise_on_missing:
        raise MissingTablesError(missing)
    schema = T.StructType([
        T.StructField("table_name", T.StringType(), False),
        T.StructField("present", T.BooleanType(), False),
    ])
    return spark.createDataFrame([(n, present[n]) for n in names], schema)


def read_table(spark: SparkSession, input_dir: str, name: str, fmt: str = "parquet") -> DataFrame:
    """One table as stored, every column included."""
    return spark.read.format(fmt).load(table_path(input_dir, name, fmt))


def read_tables(
    spark: SparkSession,
    input_dir: str,
    names: Iterable[str] = REQUIRED_TABLES,
    fmt: str = "parquet",
) -> dict[str, DataFrame]:
    """Tables by name, as stored; raises :class:`MissingTablesError` when any is absent."""
    names = list(names)
    check_required_tables(spark, input_dir, names, fmt)
    return {n: read_table(spark, input_dir, n, fmt) for n in names}


def _conform(df: DataFrame, types: Mapping[str, T.DataType], optional: Iterable[str], nan_to_null: bool = True) -> DataFrame:
    present = set(df.columns)
    missing = [c for c in types if c not in present and c not in set(optional)]
    if missing:
        raise ValueError(f"Input is missing required columns: {sorted(missing)}")
    cols: list[Column] = []
    for name, dtype in types.items():
        if name in present:
            c = F.col(name).cast(dtype)
            if nan_to_null and isinstance(dtype, (T.DoubleType, T.FloatType)):
                # Floating NaN means "missing"; Spark would otherwise treat it as a value.
                c = F.nanvl(c, F.lit(None).cast(dtype))
            cols.append(c.alias(name))
        else:
            cols.append(F.lit(None).cast(dtype).alias(name))
    extra = [F.col(c) for c in df.columns if c not in types]
    return df.select(*cols, *extra)


def conform_extract(df: DataFrame, nan_to_null: bool = True) -> DataFrame:
    """Cast an extract's named columns to their declared types, NaN to null, add absent optional ones."""
    return _conform(df, EXTRACT_TYPES, OPTIONAL_EXTRACT_COLUMNS, nan_to_null)


def conform_catalog(df: DataFrame) -> DataFrame:
    """Cast the product catalog's named columns to their declared types, NaN to null."""
    return _conform(df, CATALOG_TYPES, ())


def union_sources(extracts: Mapping[str, DataFrame]) -> DataFrame:
    """Stack extracts by column name and tag each row with ``source`` (the extract's name).

    A column missing from one extract is null on its rows. Rows keep their values; the
    extract order (first extract first, then ``row_no``) is carried by ``source`` and
    ``row_no`` rather than by physical order.
    """
    stacked: DataFrame | None = None
    for name, df in extracts.items():
        tagged = df.select(F.lit(name).alias("source"), *[F.col(c) for c in df.columns])
        stacked = tagged if stacked is None else stacked.unionByName(tagged, allowMissingColumns=True)
    if stacked is None:
        raise ValueError("union_sources needs at least one extract")
    return stacked


def placed_extracts(tables: Mapping[str, DataFrame], names: Iterable[str] = EXTRACTS) -> DataFrame:
    """The stacked, typed extracts with the further column ``PLACE``; ``tables`` come straight from Parquet files."""
    def placed(df: DataFrame) -> DataFrame:
        source = df.metadataColumn("_metadata")
        place = F.struct(F.xxhash64(source["file_path"]).alias("file"), source["row_index"].alias("row"))
        return df.select("*", place.alias(PLACE))

    return union_sources({n: conform_extract(placed(tables[n])) for n in names})


def ingest_retail_tables(
    spark: SparkSession,
    input_dir: str,
    extracts: Iterable[str] = EXTRACTS,
    fmt: str = "parquet",
) -> tuple[DataFrame, DataFrame]:
    """Read the extracts and the catalog with declared types.

    Returns ``(raw, catalog)``: the stacked, source-tagged raw extract rows and the typed
    catalog. Raises :class:`MissingTablesError` naming any absent input table.
    """
    extracts = list(extracts)
    tables = read_tables(spark, input_dir, [*extracts, "product_details"], fmt)
    raw = union_sources({n: conform_extract(tables[n]) for n in extracts})
    return raw, conform_catalog(tables["product_details"])
