"""Releases: the clean fact and its KPI tables, published so that readers see all or none.

Releases are numbered from 1, and every one stays readable; see :mod:`tillroll.sources.publications`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators import kpis as K
from tillroll.operators.enrich import ProductCatalog
from tillroll.plans.jobs import build_clean_data
from tillroll.session import staged_for_job
from tillroll.sources.publications import publications, publish, read_published
from tillroll.sources.writers import FACT_TABLE, export_tables


def visible_releases(spark: SparkSession, root: str) -> list[int]:
    """Numbers of the releases that readers can see, oldest first; the last one is current."""
    return list(publications(spark, root))


def read_release(spark: SparkSession, root: str, table: str, release: int | None = None) -> DataFrame:
    """A table of one release, by default of the current one."""
    return read_published(spark, root, table, release)


def publish_release(raw: DataFrame, catalog: ProductCatalog | DataFrame, root: str) -> int:
    """Publishes the fact over ``raw`` and its eight KPI tables as the next release; returns its number.

    Raises before anything is visible when a gate fails or a table reads back wrong. Jobs that
    publish at the same time get different numbers, in the order in which they finish.
    """
    spark = raw.sparkSession
    with staged_for_job(spark):
        fact = build_clean_data(raw, catalog).fact
        kpis = K.all_kpis(fact)

        def write(folder: str) -> list[str]:
            export_tables(fact, kpis, folder)
            return [FACT_TABLE, *kpis]

        return publish(spark, root, write)
