"""Publications: several tables that readers see together or not at all.

Every attempt writes its tables into a new folder. One manifest that names the folder and its
tables is written last and makes them visible. An attempt that fails or stops midway therefore
changes nothing for readers, nor do others that run at the same time. Earlier publications stay
readable; :func:`superseded_folders` lists what may be deleted once nobody reads them any more.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession

MANIFESTS = "_published"


@dataclass(frozen=True)
class Publication:
    folder: str
    tables: list[str]


def _file_system(spark: SparkSession, path: str):
    """The Hadoop path object for ``path`` and its file system."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path, hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def _manifests(spark: SparkSession, root: str) -> dict[int, str]:
    """The text of every manifest by number, oldest first; a writer may not have finished the last ones."""
    folder, files = _file_system(spark, f"{root}/{MANIFESTS}")
    if not files.exists(folder):
        return {}
    paths = {int(status.getPath().getName()): status.getPath() for status in files.listStatus(folder)}
    io = spark.sparkContext._jvm.org.apache.commons.io.IOUtils
    texts = {}
    for number, path in sorted(paths.items()):
        stream = files.open(path)
        texts[number] = io.toString(stream, "UTF-8")
        stream.close()
    return texts


def publications(spark: SparkSession, root: str) -> dict[int, Publication]:
    """What readers can see under ``root``, by number; the last one is current."""
    return {n: Publication(**json.loads(text)) for n, text in _manifests(spark, root).items() if text.endswith("\n")}


def publish(spark: SparkSession, root: str, write: Callable[[str], Sequence[str]]) -> int:
    """Lets ``write`` fill a new folder and makes the tables that it names visible; returns their number.

    If it fails, its folder is removed and the error raised.
    """
    name = f"tables-{uuid.uuid4().hex}"
    try:
        tables = list(write(f"{root}/{name}"))
    except BaseException:
        folder, files = _file_system(spark, f"{root}/{name}")
        files.delete(folder, True)
        raise
    text = json.dumps({"folder": name, "tables": tables}) + "\n"
    while True:
        number = max(_manifests(spark, root), default=0) + 1
        path, files = _file_system(spark, f"{root}/{MANIFESTS}/{number}")
        try:
            stream = files.create(path, False)
        except Py4JJavaError:
            if not files.exists(path):
                raise
            continue  # another publisher took the number
        stream.write(text.encode())
        stream.close()
        return number


def table_folder(spark: SparkSession, root: str, table: str, number: int | None = None) -> str:
    """Where a table of one publication lies, by default of the current one."""
    visible = publications(spark, root)
    number = number if number is not None else max(visible, default=None)
    if number not in visible or table not in visible[number].tables:
        raise ValueError(f"Not published under {root}: {table}, number {number}")
    return f"{root}/{visible[number].folder}/{table}"


def read_published(spark: SparkSession, root: str, table: str, number: int | None = None) -> DataFrame:
    """A table of one publication, by default of the current one."""
    return spark.read.parquet(table_folder(spark, root, table, number))


def superseded_folders(spark: SparkSession, root: str) -> list[str]:
    """Folders of all publications but the current one."""
    return [f"{root}/{p.folder}" for p in list(publications(spark, root).values())[:-1]]
