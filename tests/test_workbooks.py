"""Workbooks made up here: shared and inline text, both date systems, and cells of every kind."""

import datetime as dt
import io
import zipfile

import pytest

from tillroll.operators.enrich import DuplicateProductIdError
from tillroll.operators.validation import GateError
from tillroll.plans.workbook_fact import clean_workbooks
from tillroll.schema import FACT_COLUMNS
from tillroll.sources.workbooks import MissingSheetsError, read_workbook_cells, workbook_catalog, workbook_extracts

MAIN = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
RELATIONS = 'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships"'
NUMERIC = ("transaction_id", "product_id", "price", "quantity", "discount")
TEXT = ("product_name", "category", "city", "payment_method", "payment_status", "purchase_location", "customer_name", "email", "phone")


def text(value, shared):
    if shared is None:
        return f't="inlineStr"><is><t xml:space="preserve">{value}</t></is>'
    shared.append(value)
    return f't="s"><v>{len(shared) - 1}</v>'


def sheet(rows, shared):
    """Each value is text, or a tuple of the cell's attributes and its stored value; None is no cell."""
    out = []
    for number, row in enumerate(rows, 1):
        cells = []
        for column, value in zip("ABCDEFGHIJKLMNOPQRS", row):
            if value is not None:
                body = text(value, shared) if isinstance(value, str) else f"{value[0]}><v>{value[1]}</v>"
                cells.append(f'<c r="{column}{number}" {body}</c>')
        out.append(f'<row r="{number}">{"".join(cells)}</row>')
    return f'<worksheet {MAIN}><sheetData>{"".join(out)}</sheetData></worksheet>'


def workbook(sheets, shared, from_1904):
    names = "".join(f'<sheet name="{name}" sheetId="{i}" r:id="rId{i}"/>' for i, name in enumerate(sheets, 1))
    links = "".join(f'<Relationship Id="rId{i}" Type="worksheet" Target="worksheets/sheet{i}.xml"/>' for i in range(1, len(sheets) + 1))
    parts = {f"xl/worksheets/sheet{i}.xml": sheet(rows, shared) for i, rows in enumerate(sheets.values(), 1)}
    parts["xl/workbook.xml"] = f'<workbook {MAIN} {RELATIONS}><workbookPr date1904="{int(from_1904)}"/><sheets>{names}</sheets></workbook>'
    parts["xl/_rels/workbook.xml.rels"] = f"<Relationships>{links}</Relationships>"
    parts["xl/styles.xml"] = (f'<styleSheet {MAIN}><numFmts><numFmt numFmtId="170" formatCode="yyyy\\-mm\\-dd"/></numFmts>'
                              '<cellXfs><xf numFmtId="0"/><xf numFmtId="170"/></cellXfs></styleSheet>')
    if shared is not None:
        parts["xl/sharedStrings.xml"] = f'<sst {MAIN}>{"".join(f"<si><t>{value}</t></si>" for value in shared)}</sst>'
    packed = io.BytesIO()
    with zipfile.ZipFile(packed, "w") as book:
        for name, part in parts.items():
            book.writestr(name, part)
    return bytearray(packed.getvalue())


def test_cells_keep_their_type_in_both_date_systems(spark):
    header = ["transaction_date", "loaded_at", *NUMERIC, *TEXT]
    numbers = [("", "7"), ("", "101"), ("", "2.5"), ("", "3"), None]
    dates = [("s=\"1\"", "{day}.5"), ("", "45292"), ("", "45292.25"), ("t=\"b\"", "1"), " 2024-01-02", None]
    books = []
    for number, (shared, from_1904) in enumerate([([], False), (None, True)], 1):
        day = 45292 - (1462 if from_1904 else 0)
        rows = [[cell and (cell if isinstance(cell, str) else (cell[0], cell[1].format(day=day))), ("s=\"1\"", f"{day}.25"), *numbers,
                 *[f"{name} &lt;{number}&gt;" for name in TEXT]] for cell in dates]
        products = [["product_id", "product_name", "category", "price"], [("", "101"), "Lamp", "Furniture", ("", "40")]]
        sheets = {"notes": [["nothing"]], "retail_data2": [header, *rows], "product_details": products, "retail_data1": [header]}
        books.append((number, f"book{number}.xlsx", workbook(sheets, shared, from_1904)))
    cells = read_workbook_cells(spark.createDataFrame(books, "workbook_id long, file_name string, content binary"))
    found = workbook_extracts(cells).orderBy("workbook_id", "row_no").collect()
    expected = [("2024-01-01 12:00:00", "datetime"), ("45292", "int"), ("45292.25", "float"), ("True", "bool"), (" 2024-01-02", "str"), (None, None)]
    assert [(r.transaction_date, r.transaction_date_kind) for r in found] == expected * 2
    assert {(r.source, r.transaction_id, r.product_id, r.price, r.quantity, r.discount, r.promo_code) for r in found} == {
        ("retail_data2", 7, 101, 2.5, 3, None, None)}
    assert {r.loaded_at for r in found} == {dt.datetime(2024, 1, 1, 6)}
    assert [r.row_no for r in found] == [2, 3, 4, 5, 6, 7] * 2
    assert {r.city for r in found} == {"city <1>", "city <2>"}
    assert sorted(tuple(r) for r in workbook_catalog(cells).collect()) == [(101, "Lamp", "Furniture", 40.0, n) for n in (1, 2)]


COLUMNS = ["transaction_id", "product_id", "price", "quantity", "discount", "transaction_date", "category", "payment_status", "email"]
PRODUCTS = [["product_id", "product_name", "category", "price"]]


def sale(number, product="101", price="5", quantity="2", date="2024-02-01", status="successful"):
    cell = lambda value: value and ("", value)
    return [cell(number), cell(product), cell(price), cell(quantity), ("", "0.5"), date, "elec", status, " A@example.test"]


def books(spark, *sheets):
    rows = [(i, f"book{i}.xlsx", workbook(s, [], False)) for i, s in enumerate(sheets, 1)]
    return spark.createDataFrame(rows, "workbook_id long, file_name string, content binary").repartition(3)


def product(name, price, number="101"):
    return [("", number), name, "Electronics", ("", price)]


def test_workbook_fact_holds_new_transactions_priced_by_their_own_workbook(spark):
    known = spark.createDataFrame([(1,), (1,), (None,), (99,)], "transaction_id long")
    first = {
        "retail_data2": [COLUMNS, sale("1"), sale("2", price=None), sale("4", status="failed"), sale("5")],
        "retail_data1": [COLUMNS, sale("3", quantity="0"), sale(None)],
        "product_details": [*PRODUCTS, product("Lamp", "40")],
    }
    second = {
        "product_details": [*PRODUCTS, product("Torch", "7")],
        "retail_data1": [COLUMNS],
        "retail_data2": [COLUMNS[::-1], sale("3")[::-1], sale("4", price=None, date=("", "45292"))[::-1], sale("5")[::-1], sale(None)[::-1]],
    }
    fact = clean_workbooks(books(spark, first, second), known)
    assert fact.columns == ["workbook_id", *FACT_COLUMNS]
    found = {r.transaction_id: (r.workbook_id, r.source, r.row_no, r.product_name, r.price, r.std_price, r.revenue, r.transaction_month) for r in fact.collect()}
    # 1 is known, and the winning attempt of 3 has no quantity.
    assert found == {
        2: (1, "retail_data2", 3, "Lamp", 40.0, 40.0, 40.0, "2024-02"),
        4: (2, "retail_data2", 3, "Torch", 7.0, 7.0, 7.0, "2024-01"),
        5: (1, "retail_data2", 5, "Lamp", 5.0, 40.0, 5.0, "2024-02"),
        None: (1, "retail_data1", 3, "Lamp", 5.0, 40.0, 5.0, "2024-02"),
    }


def test_workbook_fact_names_faulty_workbooks(spark):
    known = spark.createDataFrame([], "transaction_id long")
    whole = {"retail_data1": [COLUMNS, sale("1")], "retail_data2": [], "product_details": [*PRODUCTS, product("Lamp", "40")]}
    assert clean_workbooks(books(spark, whole), known).count() == 1
    without = {name: rows for name, rows in whole.items() if name != "retail_data2"}
    with pytest.raises(MissingSheetsError, match=r"book2.xlsx \(2\): retail_data2; book3.xlsx \(3\): retail_data1, retail_data2, product_details"):
        clean_workbooks(books(spark, whole, without, {"notes": []}), known)
    with pytest.raises(DuplicateProductIdError):
        clean_workbooks(books(spark, whole | {"product_details": [*PRODUCTS, product("Lamp", "40"), product("Lamp", "40")]}), known)
    with pytest.raises(GateError, match="validate_enrichment"):
        clean_workbooks(books(spark, whole | {"product_details": PRODUCTS}), known)
