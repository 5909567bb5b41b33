"""Spreadsheet workbooks as raw tables: one sheet per input table, first row as header.

A workbook (``.xlsx``) is a zip archive of XML parts. Each is read whole by one task, row by row,
into one Spark row per sheet row with its cells by column name, each with its text and kind. The
declared types of the raw tables are then given by ordinary expressions.
"""

from __future__ import annotations

import datetime as dt
import io
import posixpath
import re
import zipfile
from collections.abc import Iterator
from xml.etree import ElementTree

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.schema import CATALOG, CATALOG_TYPES, EXTRACT_TYPES, EXTRACTS, RAW_COLUMNS
from tillroll.sources.tables import conform_catalog, conform_extract

CELLS_SCHEMA = (
    "workbook_id long, file_name string, sheet string, row_no long, "
    "cells map<string, struct<value: string, kind: string>>"
)
# Sheet rows handed to Spark at a time.
BATCH_ROWS = 5000
# Numbers of the built-in formats that show a date or a time.
DATE_FORMATS = {*range(14, 23), *range(45, 48)}
RELATION_ID = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}id"


class MissingSheetsError(ValueError):
    """Workbooks lack sheets; ``workbooks`` holds the id, file name and missing sheets of each."""

    def __init__(self, workbooks: list[tuple[int, str, list[str]]]):
        self.workbooks = workbooks
        named = "; ".join(f"{name} ({number}): {', '.join(sheets)}" for number, name, sheets in workbooks)
        super().__init__(f"Workbooks lack required sheets: {named}")


def _children(parent: ElementTree.Element, name: str) -> list[ElementTree.Element]:
    return parent.findall(f"{{*}}{name}")


def _text(item: ElementTree.Element) -> str:
    """The text of a shared or inline string; formatted parts are joined, reading aids left out."""
    parts = _children(item, "t") + [t for run in _children(item, "r") for t in _children(run, "t")]
    return "".join(part.text or "" for part in parts)


def _date_styles(book: zipfile.ZipFile) -> set[int]:
    """Positions of the cell styles that show a number as a date."""
    if "xl/styles.xml" not in book.namelist():
        return set()
    styles = ElementTree.fromstring(book.read("xl/styles.xml"))
    dates = set(DATE_FORMATS)
    for item in styles.iterfind("{*}numFmts/{*}numFmt"):
        # Quoted text, escaped characters and bracketed colours are not part of the pattern.
        pattern = re.sub(r'"[^"]*"|\\.|\[[^\]]*\]', "", item.get("formatCode", ""))
        if re.search("[dmyhs]", pattern, re.IGNORECASE):
            dates.add(int(item.get("numFmtId")))
    return {i for i, style in enumerate(styles.iterfind("{*}cellXfs/{*}xf")) if int(style.get("numFmtId", 0)) in dates}


def _cell(cell: ElementTree.Element, strings: list[str], date_styles: set[int], epoch: dt.datetime) -> tuple[str, str] | None:
    """A cell's text and kind (``str``, ``bool``, ``datetime``, ``int`` or ``float``); None if empty."""
    kind = cell.get("t", "n")
    if kind == "inlineStr":
        return _text(cell.find("{*}is")), "str"
    value = cell.findtext("{*}v")
    if value is None:
        return None
    if kind == "s":
        return strings[int(value)], "str"
    if kind == "b":
        return str(value == "1"), "bool"
    if kind != "n":
        return value, "str"
    if int(cell.get("s", 0)) in date_styles:
        seconds = round(float(value) * 86400)
        return f"{epoch + dt.timedelta(seconds=seconds):%Y-%m-%d %H:%M:%S}", "datetime"
    return value, "float" if re.search("[.eE]", value) else "int"


def _sheet_rows(part: io.BufferedIOBase, *context) -> Iterator[tuple[int, dict]]:
    """Row number and cells by column name of each row below the header; rows are freed once read."""
    header = None
    for _, row in ElementTree.iterparse(part):
        if row.tag.rpartition("}")[2] != "row":
            continue
        cells = {re.match("[A-Z]+", c.get("r")).group(): _cell(c, *context) for c in _children(row, "c")}
        if header is None:
            header = {column: found[0] for column, found in cells.items() if found}
        else:
            yield int(row.get("r")), {header[column]: found for column, found in cells.items() if found and column in header}
        row.clear()


def _workbook_rows(content: bytes, sheets: set[str]) -> Iterator[tuple[str | None, int, dict | None]]:
    """The rows of each sheet. One without cells says that the workbook is there, another that the sheet is."""
    yield None, 0, None
    with zipfile.ZipFile(io.BytesIO(content)) as book:
        strings = []
        if "xl/sharedStrings.xml" in book.namelist():
            strings = [_text(item) for item in _children(ElementTree.fromstring(book.read("xl/sharedStrings.xml")), "si")]
        outline = ElementTree.fromstring(book.read("xl/workbook.xml"))
        settings = outline.find("{*}workbookPr")
        from_1904 = settings is not None and settings.get("date1904") in ("1", "true")
        epoch = dt.datetime(1904, 1, 1) if from_1904 else dt.datetime(1899, 12, 30)
        parts = {r.get("Id"): r.get("Target") for r in ElementTree.fromstring(book.read("xl/_rels/workbook.xml.rels"))}
        styles = _date_styles(book)
        for sheet in outline.iterfind("{*}sheets/{*}sheet"):
            if sheet.get("name") in sheets:
                yield sheet.get("name"), 0, None
                with book.open(posixpath.join("/xl", parts[sheet.get(RELATION_ID)])[1:]) as part:
                    for number, cells in _sheet_rows(part, strings, styles, epoch):
                        yield sheet.get("name"), number, cells


def read_workbook_cells(workbooks: DataFrame, sheets: tuple[str, ...] = (*EXTRACTS, CATALOG)) -> DataFrame:
    """Every row below the header of the named sheets, of ``workbooks`` (workbook_id, file_name, content).

    ``row_no`` is the row's number in its sheet. Each workbook and each sheet also has a
    row 0 without ``cells``, so that empty sheets can be told from missing ones. Other sheets are skipped; a file that is not
    a workbook stops the job.
    """
    wanted = set(sheets)

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        columns = ["workbook_id", "file_name", "sheet", "row_no", "cells"]
        for batch in batches:
            for book in batch.itertuples(index=False):
                rows = []
                for sheet, number, cells in _workbook_rows(book.content, wanted):
                    named = cells and {name: {"value": value, "kind": kind} for name, (value, kind) in cells.items()}
                    rows.append((book.workbook_id, book.file_name, sheet, number, named))
                    if len(rows) == BATCH_ROWS:
                        yield pd.DataFrame(rows, columns=columns)
                        rows = []
                yield pd.DataFrame(rows, columns=columns)

    # Files differ much in size, and few of them fill a whole input split.
    spread = workbooks.select("workbook_id", "file_name", "content").repartition("workbook_id")
    return spread.mapInPandas(read, CELLS_SCHEMA)


def _typed(name: str, types: dict) -> Column:
    value = F.col("cells")[name]["value"]
    if types[name].typeName() == "long":
        # Whole numbers may be stored as 3.0.
        return F.coalesce(value.try_cast("long"), value.try_cast("double").try_cast("long")).alias(name)
    if types[name].typeName() == "timestamp":
        # Date cells hold UTC.
        seconds = F.unix_seconds(F.concat(value, F.lit("+00:00")).try_cast("timestamp"))
        return F.timestamp_seconds(seconds).alias(name)
    return value.try_cast(types[name]).alias(name)


def check_sheets(cells: DataFrame, sheets: tuple[str, ...] = (*EXTRACTS, CATALOG)) -> None:
    """Raises :class:`MissingSheetsError` if a workbook lacks one of ``sheets``; empty ones are fine."""
    found = cells.where(F.col("cells").isNull()).groupBy("workbook_id", "file_name").agg(F.collect_set("sheet").alias("found"))
    lacking = found.select("workbook_id", "file_name", F.array_except(F.lit(list(sheets)), "found").alias("missing"))
    faulty = lacking.where(F.size("missing") > 0).orderBy("workbook_id").collect()
    if faulty:
        raise MissingSheetsError([(r.workbook_id, r.file_name, r.missing) for r in faulty])


def workbook_extracts(cells: DataFrame) -> DataFrame:
    """The extract sheets of all workbooks in the shape of the stacked raw extracts.

    ``row_no`` is the sheet row and ``transaction_date_kind`` the cell's kind; ``workbook_id`` and
    ``file_name`` tell where a row comes from.
    """
    from_cells = [c for c in EXTRACT_TYPES if c not in ("row_no", "transaction_date_kind")]
    columns = [_typed(c, EXTRACT_TYPES) for c in from_cells]
    kind = F.col("cells")["transaction_date"]["kind"].alias("transaction_date_kind")
    typed = cells.where(F.col("sheet").isin(*EXTRACTS) & F.col("cells").isNotNull()).select(
        F.col("sheet").alias("source"), "row_no", kind, *columns, "workbook_id", "file_name")
    return conform_extract(typed).select(*RAW_COLUMNS, "workbook_id", "file_name")


def workbook_catalog(cells: DataFrame) -> DataFrame:
    """The products that each workbook lists, with its ``workbook_id``."""
    listed = cells.where((F.col("sheet") == CATALOG) & F.col("cells").isNotNull())
    return conform_catalog(listed.select(*[_typed(c, CATALOG_TYPES) for c in CATALOG_TYPES], "workbook_id"))
