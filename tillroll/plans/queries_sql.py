"""DuckDB statements stating what several named queries return, over views named after the
input tables (``retail_data1``, ``retail_data2``, ``product_details``). The tests run them
against the Spark queries; the date rule has no statement here (it is checked against a
plain-Python version instead)."""

# White space stripped from labels and contact details: the code points of Python's
# str.isspace (Unicode white space plus U+001C..U+001F), as a DuckDB trim set.
WHITESPACE_CODE_POINTS = (
    9, 10, 11, 12, 13, 28, 29, 30, 31, 32, 133, 160, 5760, 8192, 8193, 8194, 8195, 8196, 8197,
    8198, 8199, 8200, 8201, 8202, 8232, 8233, 8239, 8287, 12288,
)
_WS = "||".join(f"chr({c})" for c in WHITESPACE_CODE_POINTS)


def _norm(col: str) -> str:
    return f"lower(trim({col}, {_WS}))"


RAW_UNION_SQL = """
SELECT 'retail_data1' AS source, row_no, transaction_id, product_id, product_name, category, price, quantity,
       discount, transaction_date, transaction_date_kind, city, payment_method, payment_status,
       purchase_location, customer_name, email, phone, loaded_at, CAST(NULL AS VARCHAR) AS promo_code
FROM retail_data1
UNION ALL
SELECT 'retail_data2' AS source, row_no, transaction_id, product_id, product_name, category, price, quantity,
       discount, transaction_date, transaction_date_kind, city, payment_method, payment_status,
       purchase_location, customer_name, email, phone, loaded_at, promo_code
FROM retail_data2
"""

UNION_SOURCES_SQL = RAW_UNION_SQL

FILTER_VALID_QUANTITIES_SQL = f"SELECT * FROM ({RAW_UNION_SQL}) WHERE quantity > 0"

_CATEGORY = f"""CASE {_norm('category')}
    WHEN 'elec' THEN 'Electronics' WHEN 'electronics' THEN 'Electronics'
    WHEN 'cloth' THEN 'Clothing' WHEN 'clothing' THEN 'Clothing'
    WHEN 'furn' THEN 'Furniture' WHEN 'furniture' THEN 'Furniture'
    WHEN 'home' THEN 'Home Appliances' WHEN 'home appliances' THEN 'Home Appliances' END"""

STANDARDIZE_CATEGORIES_SQL = f"SELECT source, row_no, {_CATEGORY} AS category FROM ({RAW_UNION_SQL})"

MASK_PII_SQL = f"""
SELECT source, row_no, sha256({_norm('email')}) AS email, sha256({_norm('phone')}) AS phone
FROM ({RAW_UNION_SQL})
"""

ADD_REVENUE_SQL = f"""
SELECT source, row_no, round_even(quantity * price * (1 - discount) * 100, 0) / 100 AS revenue
FROM ({RAW_UNION_SQL})
"""

FILL_MISSING_PRICES_SQL = f"""
SELECT u.source, u.row_no, coalesce(u.price, p.price) AS price
FROM ({RAW_UNION_SQL}) u LEFT JOIN product_details p ON u.product_id = p.product_id
"""

STANDARDIZE_PRODUCT_NAMES_SQL = f"""
SELECT u.source, u.row_no, p.product_name
FROM ({RAW_UNION_SQL}) u LEFT JOIN product_details p ON u.product_id = p.product_id
"""

ENRICH_PRODUCTS_SQL = f"""
SELECT u.source, u.row_no, u.product_id, p.category AS std_category, p.price AS std_price
FROM ({RAW_UNION_SQL}) u LEFT JOIN product_details p ON u.product_id = p.product_id
"""

_RANKED = f"""
SELECT *, row_number() OVER (
    PARTITION BY transaction_id
    ORDER BY coalesce(lower(payment_status) = 'successful', false) DESC, source, row_no) AS attempt
FROM ({RAW_UNION_SQL})
"""

DEDUP_TRANSACTIONS_SQL = f"SELECT * EXCLUDE (attempt) FROM ({_RANKED}) WHERE attempt = 1"

# The clean fact without dates: dates change no column used by these statements.
_CLEAN_NO_DATES = f"""
SELECT w.source, w.transaction_id, w.quantity, w.discount, w.city, w.payment_method, w.purchase_location,
       {_CATEGORY.replace('category', 'w.category')} AS category, p.product_name,
       round_even(w.quantity * coalesce(w.price, p.price) * (1 - w.discount) * 100, 0) / 100 AS revenue
FROM ({DEDUP_TRANSACTIONS_SQL}) w LEFT JOIN product_details p ON w.product_id = p.product_id
WHERE w.quantity > 0
"""


def _by(key: str, quantity: bool) -> str:
    units = "CAST(sum(quantity) AS BIGINT) AS quantity," if quantity else ""
    return f"""
SELECT {key}, CAST(coalesce(sum(CAST(revenue AS DECIMAL(38, 2))), 0) AS DOUBLE) AS revenue, {units}
       CAST(count(DISTINCT transaction_id) AS BIGINT) AS transactions
FROM ({_CLEAN_NO_DATES}) WHERE {key} IS NOT NULL GROUP BY {key}
"""


KPI_REVENUE_BY_CATEGORY_SQL = _by("category", True)
KPI_REVENUE_BY_CITY_SQL = _by("city", True)
KPI_BY_PAYMENT_METHOD_SQL = _by("payment_method", False)
KPI_ONLINE_VS_OFFLINE_SQL = _by("purchase_location", False)
KPI_REVENUE_BY_SOURCE_SQL = _by("source", True)

KPI_TOTAL_REVENUE_SQL = f"""
SELECT 'Total Revenue' AS metric, CAST(coalesce(sum(CAST(revenue AS DECIMAL(38, 2))), 0) AS DOUBLE) AS value
FROM ({_CLEAN_NO_DATES})
"""

KPI_TOP_FIVE_PRODUCTS_SQL = f"""
SELECT product_name, CAST(coalesce(sum(CAST(revenue AS DECIMAL(38, 2))), 0) AS DOUBLE) AS revenue,
       CAST(sum(quantity) AS BIGINT) AS quantity,
       CAST(round_even(avg(CAST(discount AS DECIMAL(20, 10))), 4) AS DOUBLE) AS avg_discount
FROM ({_CLEAN_NO_DATES}) WHERE product_name IS NOT NULL
GROUP BY product_name ORDER BY revenue DESC, product_name LIMIT 5
"""

ENTRY_REVENUE_BY_CATEGORY_SQL = KPI_REVENUE_BY_CATEGORY_SQL

COUNT_DUPLICATE_KEYS_SQL = f"""
SELECT 'retail_data1' AS table_name, CAST(count(*) - count(DISTINCT {{'k': transaction_id}}) AS BIGINT) AS duplicate_key_rows
FROM retail_data1
UNION ALL
SELECT 'retail_data2', CAST(count(*) - count(DISTINCT {{'k': transaction_id}}) AS BIGINT) FROM retail_data2
UNION ALL
SELECT 'retail_all_raw', CAST(count(*) - count(DISTINCT {{'k': transaction_id}}) AS BIGINT) FROM ({RAW_UNION_SQL})
"""

PROFILE_DATE_KINDS_SQL = f"""
SELECT transaction_date_kind, CAST(count(*) AS BIGINT) AS rows FROM ({RAW_UNION_SQL}) GROUP BY 1
"""

RAW_VALUE_COUNTS_SQL = f"""
SELECT column_name, value, CAST(count(*) AS BIGINT) AS rows FROM (
    SELECT 'category' AS column_name, category AS value FROM ({RAW_UNION_SQL})
    UNION ALL SELECT 'city', city FROM ({RAW_UNION_SQL})
    UNION ALL SELECT 'payment_method', payment_method FROM ({RAW_UNION_SQL})
    UNION ALL SELECT 'payment_status', payment_status FROM ({RAW_UNION_SQL})
) GROUP BY column_name, value
"""

PROFILE_LABEL_VARIANTS_SQL = f"""
SELECT 'category' AS column_name, CAST(count(DISTINCT {{'v': category}}) AS BIGINT) AS raw_unique_values,
       CAST(count(DISTINCT {_norm('category')}) AS BIGINT) AS normalized_unique_values
FROM ({RAW_UNION_SQL})
UNION ALL
SELECT 'product_name', CAST(count(DISTINCT {{'v': product_name}}) AS BIGINT),
       CAST(count(DISTINCT {_norm('product_name')}) AS BIGINT)
FROM ({RAW_UNION_SQL})
"""

CHECK_DIMENSION_KEYS_SQL = """
SELECT CAST(count(*) AS BIGINT) AS rows, CAST(count(DISTINCT product_id) AS BIGINT) AS distinct_product_ids,
       CAST(count(*) - count(DISTINCT {'k': product_id}) AS BIGINT) AS duplicate_product_id_rows,
       CAST(count(*) FILTER (WHERE product_id IS NULL) AS BIGINT) AS null_product_id_rows
FROM product_details
"""

LOST_TRANSACTIONS_REPORT_SQL = f"""
SELECT r.transaction_id, r.source AS winner_source, r.row_no AS winner_row_no, r.quantity AS winner_quantity,
       CAST(v.valid_attempts AS BIGINT) AS valid_attempts
FROM ({_RANKED}) r
JOIN (SELECT transaction_id, count(*) AS valid_attempts FROM ({RAW_UNION_SQL})
      WHERE quantity > 0 AND transaction_id IS NOT NULL GROUP BY transaction_id) v
  ON r.transaction_id = v.transaction_id
WHERE r.attempt = 1 AND NOT coalesce(r.quantity > 0, false)
"""

REMOVED_ROWS_REPORT_SQL = f"""
SELECT source, row_no, transaction_id,
       CASE WHEN attempt > 1 THEN 'not_winner' ELSE 'invalid_quantity' END AS reason
FROM ({_RANKED}) WHERE attempt > 1 OR NOT coalesce(quantity > 0, false)
"""
