"""The reporting fact over transactions that only spreadsheet workbooks hold."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tillroll.operators.enrich import ProductCatalog
from tillroll.plans.jobs import build_clean_data
from tillroll.schema import FACT_COLUMNS
from tillroll.session import stage_in_turn
from tillroll.sources.workbooks import check_sheets, read_workbook_cells, workbook_catalog, workbook_extracts


def clean_workbooks(workbooks: DataFrame, known: DataFrame) -> DataFrame:
    """``build_clean_data`` over the workbooks' attempts whose ``transaction_id`` isn't in ``known``.

    Columns are ``workbook_id`` and those of the fact; ``source`` is the sheet's name and ``row_no``
    the sheet row. Each row is priced and named by its own workbook's catalog. Attempts of one
    transaction may lie in several workbooks: of equal ones the first by source, workbook and row
    wins. Attempts without an id are never known and form one group.

    Raises ``MissingSheetsError`` naming the workbooks that lack a sheet, ``DuplicateProductIdError``
    when a workbook's catalog repeats a product, and ``GateError`` when a gate fails.
    """

    def fact(cells: DataFrame) -> DataFrame:
        check_sheets(cells)
        attempts = workbook_extracts(cells).drop("file_name")
        # Looking the known ids up among the attempts leaves few of them, so that the larger
        # table is shuffled at most by its ids, and not at all where the attempts' ids are small.
        held = known.select("transaction_id").join(attempts, "transaction_id", "left_semi")
        catalog = ProductCatalog.verify(workbook_catalog(cells), keys=("workbook_id", "product_id"))
        new = attempts.join(held, "transaction_id", "left_anti")
        return build_clean_data(new, catalog, place=("workbook_id", "row_no")).fact.select("workbook_id", *FACT_COLUMNS)

    # The cells are read more than once and hold personal data; only the fact stays.
    return stage_in_turn(workbooks, [("workbook-cells", read_workbook_cells), ("workbook-fact", fact)])
