"""Data-quality profiles of the raw inputs and of each cleaning step.

Every profile is a DataFrame computed by a single aggregation per table (never one job
per column) and only the small result reaches the driver. Exact distinct counts expand
the input once per column; ``approx_profile_uniques`` is the fixed-memory alternative for
wide or very large tables.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.functions.dates import with_normalized_date
from tillroll.functions.text import case_blind_equals, normalize_text
from tillroll.operators.cleaning import FAILED_STATUS, category_expr
from tillroll.schema import EXTRACTS, PERSONAL_COLUMNS, RAW_UNION

VALUE_COUNT_COLUMNS = ("category", "city", "payment_method", "payment_status")
LABEL_COLUMNS = ("category", "product_name")
POSITION_COLUMNS = ("row_no",)


def _union_all(frames: Sequence[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def _per_column(df: DataFrame, table: str, measures: dict[str, Column], keep: dict[str, Column] | None = None) -> DataFrame:
    """Aggregate one measure per column in a single pass, then turn it into rows.

    ``keep`` adds table-wide aggregates (such as the row count) as columns on every row.
    """
    names = list(measures)
    keep = keep or {}
    wide = df.agg(*[m.alias(f"_m{i}") for i, m in enumerate(measures.values())],
                  *[c.alias(k) for k, c in keep.items()])
    entries = F.array(*[F.struct(F.lit(n).alias("column_name"), F.col(f"_m{i}").alias("value"))
                        for i, n in enumerate(names)])
    return wide.select(F.lit(table).alias("table_name"), F.inline(entries), *keep)


def profile_shape(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Per table: row count, column count and column names in the table's own order."""
    frames = [
        df.agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("table_name"),
            "rows",
            F.lit(len(df.columns)).cast("int").alias("columns"),
            F.array(*[F.lit(c) for c in df.columns]).cast(T.ArrayType(T.StringType())).alias("column_names"),
        )
        for name, df in tables.items()
    ]
    return _union_all(frames)


def profile_nulls(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Per (table, column): ``null_count`` and ``null_pct`` (0-100, half-even to 2 places)."""
    frames = []
    for name, df in tables.items():
        counts = _per_column(df, name, {c: F.count_if(F.col(c).isNull()) for c in df.columns},
                             keep={"_rows": F.count(F.lit(1))})
        frames.append(counts.withColumnRenamed("value", "null_count"))
    out = _union_all(frames)
    pct = F.try_divide(F.col("null_count").cast(T.DecimalType(20, 0)) * F.lit(100), F.col("_rows").cast(T.DecimalType(20, 0)))
    return out.select(
        "table_name", "column_name", F.col("null_count").cast("long").alias("null_count"),
        F.bround(pct, 2).cast("double").alias("null_pct"),
    )


def _value_key(name: str, dtype: T.DataType) -> Column:
    """Two hashes of a value, 128 bits that tell all values of a column apart; null has none."""
    c = F.col(f"`{name}`")
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        c = c + F.lit(0).cast(dtype)  # zero has one sign only
    return F.struct(F.when(c.isNotNull(), F.xxhash64(c)).alias("a"), F.when(c.isNotNull(), F.xxhash64(F.lit(1), c)).alias("b"))


def profile_uniques(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Per (table, column): type name and exact distinct count, null counted as a value.

    Values are counted by short keys of one length, so long texts are neither held nor shuffled.
    """
    frames = []
    for name, df in tables.items():
        keys = F.array(*[F.struct(F.lit(i).alias("i"), _value_key(f.name, f.dataType).alias("key")) for i, f in enumerate(df.schema.fields)])
        distinct = df.select(F.inline(keys)).select("i", "key.a", "key.b").distinct()
        counts = _per_column(distinct, name, {c: F.count_if(F.col("i") == i) for i, c in enumerate(df.columns)})
        types = {f.name: f.dataType.simpleString() for f in df.schema.fields}
        dtype = F.create_map(*[x for c, t in types.items() for x in (F.lit(c), F.lit(t))])
        frames.append(counts.select(
            "table_name", "column_name", dtype[F.col("column_name")].alias("dtype"),
            F.col("value").cast("long").alias("unique_count"),
        ))
    return _union_all(frames)


def _sketchable(c: Column, dtype: T.DataType) -> Column:
    if isinstance(dtype, (T.IntegerType, T.LongType, T.StringType, T.BinaryType)):
        return c
    if isinstance(dtype, (T.ByteType, T.ShortType)):
        return c.cast("int")
    return c.cast("string")


def approx_profile_uniques(tables: Mapping[str, DataFrame], lg_k: int = 14) -> DataFrame:
    """Per (table, column): sketched distinct count, plus one when the column has a null.

    HyperLogLog sketches keep fixed memory per column however many values there are;
    small cardinalities are counted exactly by the sketch's coupon mode.
    """
    frames = []
    for name, df in tables.items():
        measures = {}
        for f in df.schema.fields:
            c = F.col(f.name)
            sketch = F.hll_sketch_estimate(F.hll_sketch_agg(_sketchable(c, f.dataType), lg_k))
            # Sketches skip empty strings.
            unseen = [c.isNull()] + ([F.octet_length(c) == 0] if isinstance(f.dataType, (T.StringType, T.BinaryType)) else [])
            measures[f.name] = F.coalesce(sketch, F.lit(0))
            for missing in unseen:
                measures[f.name] += F.when(F.count_if(missing) > 0, 1).otherwise(0)
        frames.append(_per_column(df, name, measures).select(
            "table_name", "column_name", F.col("value").cast("long").alias("approx_unique_count")))
    return _union_all(frames)


def count_duplicate_rows(tables: Mapping[str, DataFrame], ignore: Sequence[str] = POSITION_COLUMNS) -> DataFrame:
    """Per table: rows that repeat an earlier row in every column except ``ignore``.

    Counts only the extra copies. Rows are compared by a hash and half a SHA-256 digest of their
    values, 24 bytes that are all that is shuffled of them; a heavily repeated row costs one pair per map task.
    """
    frames = []
    for name, df in tables.items():
        content = [c for c in df.columns if c not in set(ignore)]
        groups = df.groupBy(row_hash(content).alias("hash"), F.substring(row_digest(df, content), 1, 16).alias("digest")).agg(F.count(F.lit(1)).alias("n"))
        frames.append(groups.agg(F.coalesce(F.sum(F.col("n") - 1), F.lit(0)).cast("long").alias("duplicate_rows"))
                      .select(F.lit(name).alias("table_name"), "duplicate_rows"))
    return _union_all(frames)


def row_hash(columns: Sequence[str]) -> Column:
    """A hash of the given columns; nulls in different columns change it."""
    return F.xxhash64(*(x for c in columns for x in (F.col(f"`{c}`"), F.col(f"`{c}`").isNull())))


def row_digest(df: DataFrame, columns: Sequence[str]) -> Column:
    """The SHA-256 digest of the given columns, the same only for rows that Spark groups together."""
    def text(name: str) -> Column:
        c, dtype = F.col(f"`{name}`"), df.schema[name].dataType
        if isinstance(dtype, (T.DoubleType, T.FloatType)):
            c = c + F.lit(0).cast(dtype)  # zero has one sign only
        elif isinstance(dtype, T.TimestampType):
            c = F.unix_micros(c)  # an hour that clocks repeat has the same text twice
        c = c.cast("string")
        # With its length before it, no value can pass for parts of two.
        return F.coalesce(F.concat(F.length(c).cast("string"), F.lit(":"), c), F.lit("-"))

    return F.unhex(F.sha2(F.concat(F.lit(""), *(text(c) for c in columns)), 256))


def _per_id_counts(raw: DataFrame, sources: Sequence[str]) -> DataFrame:
    """Rows per transaction id, per source: one aggregation, pre-aggregated before its shuffle."""
    return raw.groupBy("transaction_id").agg(
        F.count(F.lit(1)).alias("_all"),
        *[F.count_if(F.col("source") == F.lit(s)).alias(f"_n{i}") for i, s in enumerate(sources)],
    )


def _duplicate_key_measures(sources: Sequence[str]) -> dict[str, Column]:
    out = {}
    for i, s in enumerate(sources):
        n = F.col(f"_n{i}")
        out[s] = (F.coalesce(F.sum(n), F.lit(0)) - F.count_if(n > 0)).cast("long")
    out["combined"] = (F.coalesce(F.sum("_all"), F.lit(0)) - F.count(F.lit(1))).cast("long")
    return out


def count_duplicate_keys(raw: DataFrame, sources: Sequence[str] = EXTRACTS, union_name: str = RAW_UNION) -> DataFrame:
    """Rows repeating an earlier ``transaction_id`` (null counted as one value), per extract
    and over all extracts together; the combined count also catches ids shared by extracts."""
    measures = _duplicate_key_measures(sources)
    per_id = _per_id_counts(raw, sources)
    labels = {**{s: s for s in sources}, "combined": union_name}
    long = _per_column(per_id, "", measures)
    names = F.create_map(*[x for k, v in labels.items() for x in (F.lit(k), F.lit(v))])
    return long.select(names[F.col("column_name")].alias("table_name"), F.col("value").alias("duplicate_key_rows"))


def raw_value_counts(raw: DataFrame, columns: Sequence[str] = VALUE_COUNT_COLUMNS) -> DataFrame:
    """Frequency of every raw value (verbatim; null is its own value) of each column."""
    long = raw.select(*[F.col(c).cast("string").alias(c) for c in columns]).unpivot(
        [], list(columns), "column_name", "value")
    counts = long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("rows"))
    return counts.orderBy(F.asc("column_name"), F.desc("rows"), F.asc_nulls_last("value"))


def profile_date_kinds(raw: DataFrame) -> DataFrame:
    """Raw date cells per cell type (null for empty cells), most frequent first."""
    counts = raw.groupBy("transaction_date_kind").agg(F.count(F.lit(1)).alias("rows"))
    return counts.orderBy(F.desc("rows"), F.asc_nulls_last("transaction_date_kind"))


def count_unparseable_dates(raw: DataFrame) -> DataFrame:
    """Rows, and rows whose date the cleaning rule leaves null (empty cells included)."""
    parsed = with_normalized_date(raw.select("transaction_date", "transaction_date_kind"), out="_parsed_date")
    return parsed.agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(F.col("_parsed_date").isNull()).alias("unparseable_dates"))


def profile_label_variants(raw: DataFrame, columns: Sequence[str] = LABEL_COLUMNS) -> DataFrame:
    """Per column: distinct raw spellings (null counts) against distinct normalised ones."""
    long = raw.select(*[F.col(c).cast("string").alias(c) for c in columns]).unpivot(
        [], list(columns), "column_name", "value")
    spellings = long.distinct()
    out = spellings.groupBy("column_name").agg(
        F.count(F.lit(1)).alias("raw_unique_values"),
        F.count_distinct(normalize_text("value")).alias("normalized_unique_values"),
    )
    order = F.array_position(F.array(*[F.lit(c) for c in columns]), F.col("column_name"))
    return out.orderBy(order)


RAW_QUALITY_METRICS = (
    "retail_data1_null_prices",
    "retail_data2_null_prices",
    "combined_null_prices",
    "retail_data1_duplicate_transaction_rows",
    "retail_data2_duplicate_transaction_rows",
    "combined_duplicate_transaction_rows",
    "retail_data1_negative_quantity_rows",
    "retail_data1_zero_quantity_rows",
    "retail_data2_negative_quantity_rows",
    "retail_data2_zero_quantity_rows",
    "combined_quantity_lte_zero_rows",
    "category_raw_unique_values",
    "category_normalized_unique_values",
    "product_name_raw_unique_values",
    "product_name_normalized_unique_values",
    "unparseable_transaction_dates",
)


def row_findings(sources: Sequence[str] = EXTRACTS) -> dict[str, Column]:
    """The findings that are plain counts of rows, over rows with their date in ``_parsed_date``."""
    qty, price, src = F.col("quantity"), F.col("price"), F.col("source")
    found: dict[str, Column] = {}
    for s in sources:
        found[f"{s}_null_prices"] = F.count_if((src == s) & price.isNull())
        found[f"{s}_negative_quantity_rows"] = F.count_if((src == s) & (qty < 0))
        found[f"{s}_zero_quantity_rows"] = F.count_if((src == s) & (qty == 0))
    found["combined_null_prices"] = F.count_if(price.isNull())
    found["combined_quantity_lte_zero_rows"] = F.count_if(qty <= 0)
    found["unparseable_transaction_dates"] = F.count_if(F.col("_parsed_date").isNull())
    return found


def raw_quality_report(raw: DataFrame, sources: Sequence[str] = EXTRACTS) -> DataFrame:
    """The sixteen raw findings, per extract and combined, as one row.

    Two aggregations: one keyed by ``transaction_id`` that also carries every per-row
    counter, and one over the distinct label spellings. Their results are stacked as
    ``(metric, value)`` rows and pivoted into the single report row.
    """
    src = F.col("source")
    raw = with_normalized_date(raw, out="_parsed_date")
    row_counters = row_findings(sources)

    per_id = raw.groupBy("transaction_id").agg(
        F.count(F.lit(1)).alias("_all"),
        *[F.count_if(src == F.lit(s)).alias(f"_n{i}") for i, s in enumerate(sources)],
        *[c.alias(f"_c_{k}") for k, c in row_counters.items()],
    )
    measures: dict[str, Column] = {}
    for k in row_counters:
        measures[k] = F.coalesce(F.sum(f"_c_{k}"), F.lit(0)).cast("long")
    for s, c in _duplicate_key_measures(sources).items():
        measures[f"{s}_duplicate_transaction_rows"] = c
    id_part = _per_column(per_id, "", measures).select(F.col("column_name").alias("metric"), "value")

    variants = profile_label_variants(raw)
    label_part = variants.select(
        F.inline(F.array(
            F.struct(F.concat("column_name", F.lit("_raw_unique_values")).alias("metric"),
                     F.col("raw_unique_values").alias("value")),
            F.struct(F.concat("column_name", F.lit("_normalized_unique_values")).alias("metric"),
                     F.col("normalized_unique_values").alias("value")),
        ))
    )
    long = id_part.unionByName(label_part)
    metrics = [m for m in RAW_QUALITY_METRICS if not m.startswith("retail_data")] + [
        f"{s}_{suffix}" for s in sources for suffix in
        ("null_prices", "duplicate_transaction_rows", "negative_quantity_rows", "zero_quantity_rows")]
    wide = long.groupBy().pivot("metric", metrics).agg(F.first("value"))
    ordered = [m for m in RAW_QUALITY_METRICS if m in metrics] + [m for m in metrics if m not in RAW_QUALITY_METRICS]
    return wide.select(*[F.coalesce(F.col(m), F.lit(0)).cast("long").alias(m) for m in ordered])


def check_hash_lengths(df: DataFrame, columns: Sequence[str] = ("email", "phone")) -> DataFrame:
    """Per column: ascending distinct lengths of the non-null values (``[64]`` when masked)."""
    wide = df.agg(*[F.sort_array(F.collect_set(F.length(c))).alias(f"_l{i}") for i, c in enumerate(columns)])
    return wide.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"_l{i}").cast(T.ArrayType(T.IntegerType())).alias("lengths"))
        for i, c in enumerate(columns)
    ])))


def preview_raw_tables(tables: Mapping[str, DataFrame], order: Mapping[str, str], rows: int = 5) -> DataFrame:
    """The first ``rows`` of each table as stored, in the given column's order, without personal columns.

    A column that a table lacks is null in its rows.
    """
    frames = []
    for name, df in tables.items():
        first = df.drop(*PERSONAL_COLUMNS).orderBy(order[name]).limit(rows)
        position = F.row_number().over(Window.orderBy(order[name]))  # over these few rows only
        frames.append(first.select(F.lit(name).alias("table_name"), position.alias("position"), *first.columns))
    stacked = frames[0]
    for frame in frames[1:]:
        stacked = stacked.unionByName(frame, allowMissingColumns=True)
    return stacked


def category_counts(cleaned: DataFrame) -> DataFrame:
    """Rows of each standard category, most frequent first; rows without one are left out."""
    counts = cleaned.where("category is not null").groupBy("category").agg(F.count(F.lit(1)).alias("rows"))
    return counts.orderBy(F.desc("rows"), "category")


def preview_rows(fact: DataFrame, n: int = 5, hidden: Sequence[str] = PERSONAL_COLUMNS) -> DataFrame:
    """The first ``n`` rows by source then transaction id (null last), personal columns removed."""
    top = fact.orderBy(F.asc("source"), F.asc_nulls_last("transaction_id")).limit(n)
    return top.drop(*[c for c in hidden if c in fact.columns])


# ---------------------------------------------------------------------------------------
# Cleaning audit

AUDIT_STEPS = ("dedup", "dates", "prices", "quantities", "categories", "product_names", "masking")


def _failed(c: str) -> Column:
    return case_blind_equals(c, FAILED_STATUS)


def cleaning_audit(raw: DataFrame, winners: DataFrame, catalog_lookup) -> DataFrame:
    """Rows before and after each cleaning step plus that step's counters, as
    ``(step, metric, value)`` rows in step order.

    ``winners`` is the deduplicated raw rows and ``catalog_lookup`` a function adding the
    catalog's price (``_catalog_price``) and name (``_catalog_name``) to them. Every later
    step keeps or drops whole winner rows, so its counters are conditional aggregates over
    the winners: the audit is one aggregation over the raw rows and one over the winners,
    and the two one-row results are stacked and combined without a join.
    """
    raw_part = raw.agg(
        F.count(F.lit(1)).alias("raw_rows"),
        F.count_if(_failed("payment_status")).alias("raw_failed"),
    )
    w = with_normalized_date(catalog_lookup(winners), out="_parsed_date")
    qty = F.col("quantity")
    valid = qty > 0
    price_filled = F.coalesce(F.col("price"), F.col("_catalog_price"))
    std_category = category_expr("category")
    date_null = F.col("_parsed_date").isNull()
    win_part = w.agg(
        F.count(F.lit(1)).alias("w_rows"),
        F.count_distinct(F.struct(F.col("transaction_id"))).alias("w_ids"),
        F.count_if(_failed("payment_status")).alias("w_failed"),
        F.count_if(date_null).alias("w_date_null"),
        F.count_if(F.col("price").isNull()).alias("w_price_null"),
        F.count_if(price_filled.isNull()).alias("w_filled_null"),
        F.count_if(valid).alias("v_rows"),
        F.count_if(qty <= 0).alias("w_invalid"),
        F.count_if(valid & (qty <= 0)).alias("v_invalid"),
        F.count_if(qty < 0).alias("w_negative"),
        F.count_if(qty == 0).alias("w_zero"),
        F.count_distinct(F.when(valid, F.struct(F.col("category")))).alias("v_cat_before"),
        F.count_distinct(F.when(valid, F.struct(std_category.alias("c")))).alias("v_cat_after"),
        F.count_if(valid & std_category.isNull()).alias("v_cat_null"),
        F.count_distinct(F.when(valid, F.struct(F.col("product_name")))).alias("v_name_before"),
        F.count_distinct(F.when(valid, F.struct(F.col("_catalog_name").alias("n")))).alias("v_name_after"),
        F.count_if(valid & F.col("_catalog_name").isNull()).alias("v_name_null"),
    )
    names = ["raw_rows", "raw_failed", "w_rows", "w_ids", "w_failed", "w_date_null", "w_price_null",
             "w_filled_null", "v_rows", "v_invalid", "w_invalid", "w_negative", "w_zero", "v_cat_before", "v_cat_after",
             "v_cat_null", "v_name_before", "v_name_after", "v_name_null"]
    stacked = raw_part.select(
        *[F.col(n) if n in raw_part.columns else F.lit(None).cast("long").alias(n) for n in names]
    ).unionByName(win_part.select(
        *[F.col(n) if n in win_part.columns else F.lit(None).cast("long").alias(n) for n in names]
    ))
    c = {n: F.first(n, ignorenulls=True) for n in names}
    combined = stacked.agg(*[v.alias(n) for n, v in c.items()])
    x = {n: F.col(n) for n in names}
    entries = [
        ("dedup", "rows_before", x["raw_rows"]),
        ("dedup", "rows_after", x["w_rows"]),
        ("dedup", "rows_removed", x["raw_rows"] - x["w_rows"]),
        ("dedup", "duplicate_rows_before", x["raw_rows"] - x["w_rows"]),
        ("dedup", "duplicate_rows_after", x["w_rows"] - x["w_ids"]),
        ("dedup", "failed_rows_before", x["raw_failed"]),
        ("dedup", "failed_rows_after", x["w_failed"]),
        ("dates", "rows_before", x["w_rows"]),
        ("dates", "rows_after", x["w_rows"]),
        ("dates", "unparseable_after", x["w_date_null"]),
        ("prices", "rows_before", x["w_rows"]),
        ("prices", "rows_after", x["w_rows"]),
        ("prices", "missing_before", x["w_price_null"]),
        ("prices", "missing_after", x["w_filled_null"]),
        ("quantities", "rows_before", x["w_rows"]),
        ("quantities", "rows_after", x["v_rows"]),
        ("quantities", "rows_removed", x["w_rows"] - x["v_rows"]),
        ("quantities", "invalid_before", x["w_invalid"]),
        ("quantities", "negative_before", x["w_negative"]),
        ("quantities", "zero_before", x["w_zero"]),
        ("quantities", "invalid_after", x["v_invalid"]),
        ("categories", "rows_before", x["v_rows"]),
        ("categories", "rows_after", x["v_rows"]),
        ("categories", "distinct_before", x["v_cat_before"]),
        ("categories", "distinct_after", x["v_cat_after"]),
        ("categories", "unmapped_after", x["v_cat_null"]),
        ("product_names", "rows_before", x["v_rows"]),
        ("product_names", "rows_after", x["v_rows"]),
        ("product_names", "distinct_before", x["v_name_before"]),
        ("product_names", "distinct_after", x["v_name_after"]),
        ("product_names", "missing_after", x["v_name_null"]),
        ("masking", "rows_before", x["v_rows"]),
        ("masking", "rows_after", x["v_rows"]),
    ]
    return combined.select(F.inline(F.array(*[
        F.struct(F.lit(step).alias("step"), F.lit(metric).alias("metric"), value.cast("long").alias("value"))
        for step, metric, value in entries
    ])))
