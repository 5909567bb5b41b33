"""Date expressions: one calendar date from a raw spreadsheet cell, and month labels.

A raw cell arrives as text plus a tag naming the cell's type (``datetime``, ``int``,
``float``, ``str``, ``bool`` or null for an empty cell). Numbers are spreadsheet serial
days; date cells and text are matched against a fixed list of layouts. Everything is a
built-in Spark expression (regular expressions, arithmetic, ``try_cast``), so the parse
runs inside whole-stage code generation and never throws on bad input.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.text import strip_whitespace

# Day zero of spreadsheet serial numbers.
SERIAL_EPOCH = dt.date(1899, 12, 30)
# Earliest and latest representable dates; anything outside becomes null.
MIN_DATE = dt.date(1677, 9, 22)
MAX_DATE = dt.date(2262, 4, 11)
MIN_SERIAL = (MIN_DATE - SERIAL_EPOCH).days
MAX_SERIAL = (MAX_DATE - SERIAL_EPOCH).days

# English month names; the first three letters are the short form.
MONTH_NAMES = (
    "january", "february", "march", "april", "may", "june",
    "july", "august", "september", "october", "november", "december",
)

# Optional time of day after a space or 'T' (H:m, H:m:s or H:m:s.fraction); it is discarded.
_TIME = r"(?:[ T](?:[01]?\d|2[0-3]):[0-5]?\d(?::[0-5]?\d(?:\.\d+)?)?)?"
# Date layouts, tested on the text with the time removed:
#   yyyy-M-d and yyyy/M/d
_YEAR_FIRST = r"^\d{4}([-/])\d{1,2}\1\d{1,2}$"
#   M-d-yyyy and M/d/yyyy, then d-M-yyyy and d/M/yyyy when the month is impossible
_YEAR_LAST = r"^\d{1,2}([-/])\d{1,2}\1\d{4}$"
#   d MMM yyyy and d MMMM yyyy
_DAY_MONTH_NAME = r"^\d{1,2} [A-Za-z]+ \d{4}$"
#   MMM d, yyyy and MMMM d, yyyy
_MONTH_NAME_DAY = r"^[A-Za-z]+ \d{1,2}, \d{4}$"


def _month_lookup() -> Column:
    names: dict[str, str] = {}
    for number, name in enumerate(MONTH_NAMES, start=1):
        names[name] = str(number)
        names[name[:3]] = str(number)
    pairs = []
    for name, number in names.items():
        pairs += [F.lit(name), F.lit(number)]
    return F.create_map(*pairs)


def _text_date(year: Column, month: Column, day: Column) -> Column:
    """The date of three texts, null if one is null or the calendar has no such day."""
    return F.concat(year, F.lit("-"), month, F.lit("-"), day).try_cast("date")


def _parse_serial(text: Column) -> Column:
    value = strip_whitespace(text).try_cast("double")
    in_range = (value >= F.lit(float(MIN_SERIAL))) & (value < F.lit(float(MAX_SERIAL + 1)))
    return F.when(in_range, F.date_add(F.lit(SERIAL_EPOCH), F.floor(value).cast("int")))


def with_normalized_date(
    df: DataFrame,
    text: str = "transaction_date",
    kind: str = "transaction_date_kind",
    out: str = "transaction_date",
) -> DataFrame:
    """Add (or replace) ``out``: one date from a raw cell's text and its type tag.

    * ``int`` / ``float``: the text is a serial number v; the date is 1899-12-30 + floor(v) days.
    * ``datetime`` / ``str``: the first layout that reads the whole text as a real calendar
      date wins: yyyy-M-d, yyyy/M/d, M-d-yyyy, M/d/yyyy, d-M-yyyy, d/M/yyyy, d MMM yyyy,
      d MMMM yyyy, MMM d, yyyy, MMMM d, yyyy; each may carry a time, which is dropped.
      Month names are English, in any case. Digits-only text is not a serial number.
    * ``bool``, a null tag or null text: null.

    Dates outside 1677-09-22 .. 2262-04-11 become null. The parse is split over a few
    projections so that each regular expression runs once per row; Spark keeps the
    projections apart because their outputs are used more than once.
    """
    k, t = F.col(kind), F.col(text)
    is_text = k.isin("datetime", "str")
    staged = df.withColumn(
        "_date_core",
        F.when(is_text, F.when(F.instr(t, ":") > 0, F.regexp_extract(strip_whitespace(t), r"^(.*?)" + _TIME + "$", 1))
               .otherwise(strip_whitespace(t))),
    )
    core = F.col("_date_core")
    staged = staged.withColumn(
        "_date_shape",
        F.when(core.rlike(_YEAR_FIRST), 1).when(core.rlike(_YEAR_LAST), 2)
        .when(core.rlike(_DAY_MONTH_NAME), 3).when(core.rlike(_MONTH_NAME_DAY), 4),
    ).withColumn("_date_parts", F.when(F.col("_date_shape").isNotNull(), F.split(core, r"[-/ ,]+")))
    parts, shape = F.col("_date_parts"), F.col("_date_shape")
    first, second, third = (F.element_at(parts, i) for i in (1, 2, 3))
    months = _month_lookup()
    year = F.when(shape == 1, first).otherwise(third)
    month = (F.when(shape == 1, second).when(shape == 2, first)
             .otherwise(F.try_element_at(months, F.lower(F.when(shape == 3, second).otherwise(first)))))
    day = F.when(shape == 1, third).when(shape == 3, first).otherwise(second)
    # Of M-d and d-M, the month-first reading wins when the calendar has it.
    text_date = F.coalesce(_text_date(year, month, day), F.when(shape == 2, _text_date(third, second, first)))
    staged = staged.withColumn("_date_parsed", F.when(k.isin("int", "float"), _parse_serial(t)).when(is_text, text_date))
    final = F.when(F.col("_date_parsed").between(F.lit(MIN_DATE), F.lit(MAX_DATE)), F.col("_date_parsed"))
    return staged.withColumn(out, final).drop(
        "_date_core", "_date_shape", "_date_parts", "_date_parsed")


def month_label(date: Column | str) -> Column:
    """``yyyy-MM`` of a date, or the text ``NaT`` when the date is null."""
    date = F.col(date) if isinstance(date, str) else date
    return F.coalesce(F.date_format(date, "yyyy-MM"), F.lit("NaT"))


def utc_date(c: Column | str) -> Column:
    """The UTC calendar date of a timestamp, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(c) / 86400).cast("int"))
