"""The date rule against a plain-Python version of it, over every raw cell of the test tables."""

import datetime as dt
import math
import re

import pytest
from pyspark.sql import functions as F

from tillroll.functions.dates import with_normalized_date

MONTHS = ["january", "february", "march", "april", "may", "june", "july", "august",
          "september", "october", "november", "december"]
LOW, HIGH = dt.date(1677, 9, 22), dt.date(2262, 4, 11)
TIME = r"(?:[ T](?:[01]?\d|2[0-3]):[0-5]?\d(?::[0-5]?\d(?:\.\d+)?)?)?"


def month_number(name):
    name = name.lower()
    for i, full in enumerate(MONTHS, 1):
        if name in (full, full[:3]):
            return i
    return None


def real(y, m, d):
    try:
        return dt.date(y, m, d)
    except (TypeError, ValueError):
        return None


def python_date(text, kind):
    if text is None or kind is None:
        return None
    if kind in ("int", "float"):
        try:
            v = float(text.strip())
        except ValueError:
            return None
        if math.isnan(v) or math.isinf(v):
            return None
        days = math.floor(v)
        if not (LOW - dt.date(1899, 12, 30)).days <= days <= (HIGH - dt.date(1899, 12, 30)).days:
            return None
        out = dt.date(1899, 12, 30) + dt.timedelta(days=days)
    elif kind in ("datetime", "str"):
        core = re.fullmatch("(.*?)" + TIME, text.strip(), re.S).group(1)
        out = None
        if m := re.fullmatch(r"(\d{4})([-/])(\d{1,2})\2(\d{1,2})", core):
            out = real(int(m[1]), int(m[3]), int(m[4]))
        elif m := re.fullmatch(r"(\d{1,2})([-/])(\d{1,2})\2(\d{4})", core):
            out = real(int(m[4]), int(m[1]), int(m[3])) or real(int(m[4]), int(m[3]), int(m[1]))
        elif m := re.fullmatch(r"(\d{1,2}) ([A-Za-z]+) (\d{4})", core):
            out = real(int(m[3]), month_number(m[2]), int(m[1]))
        elif m := re.fullmatch(r"([A-Za-z]+) (\d{1,2}), (\d{4})", core):
            out = real(int(m[3]), month_number(m[1]), int(m[2]))
    else:
        return None
    return out if out is not None and LOW <= out <= HIGH else None


EDGE_CELLS = [
    ("03/04/2024", "str", dt.date(2024, 3, 4)),
    ("25/04/2024", "str", dt.date(2024, 4, 25)),
    ("2024-02-30", "str", None),
    ("45292", "str", None),
    ("45292", "int", dt.date(2024, 1, 1)),
    ("45323.75", "float", dt.date(2024, 2, 1)),
    ("2024-02-10 13:45:00", "datetime", dt.date(2024, 2, 10)),
    ("2024-02-10T13:45:00.123456", "str", dt.date(2024, 2, 10)),
    ("  7 mar 2023\t", "str", dt.date(2023, 3, 7)),
    ("MARCH 7, 2023", "str", dt.date(2023, 3, 7)),
    ("Sep 31, 2023", "str", None),
    ("2024-01-01 25:00", "str", None),
    ("N/A", "str", None),
    ("", "str", None),
    ("TRUE", "bool", None),
    ("2024-01-01", None, None),
    (None, "str", None),
    ("1600-01-01", "str", None),
    ("-1e9", "int", None),
    ("nan", "float", None),
]


def test_edge_cells(spark):
    df = spark.createDataFrame([(t, k) for t, k, _ in EDGE_CELLS], "transaction_date string, transaction_date_kind string")
    got = [r["d"] for r in with_normalized_date(df, out="d").collect()]
    assert got == [e for _, _, e in EDGE_CELLS]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_every_raw_cell_matches_python(spark, data_dir, folder):
    cells = None
    for name in ("retail_data1", "retail_data2"):
        df = spark.read.parquet(f"{data_dir}/{folder}/{name}.parquet").select("transaction_date", "transaction_date_kind")
        cells = df if cells is None else cells.unionByName(df)
    distinct = cells.distinct()
    got = with_normalized_date(distinct, out="d").collect()
    assert got
    bad = [(r[0], r[1], r["d"], python_date(r[0], r[1])) for r in got if r["d"] != python_date(r[0], r[1])]
    assert bad == []


def test_no_python_in_plan(spark):
    df = spark.createDataFrame([("2024-01-01", "str")], "transaction_date string, transaction_date_kind string")
    plan = with_normalized_date(df, out="d").select(F.col("d"))._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan
