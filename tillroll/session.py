"""Session helpers: the shared working folder, output locations and staged tables."""

from __future__ import annotations

import tempfile
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
import uuid

from pyspark.sql import DataFrame, SparkSession

# Session setting naming where published outputs go when a job is not given a folder.
OUTPUT_DIR_CONF = "spark.tillroll.outputDir"
# For stored tables: the digests in them hardly shrink with Spark's default codec.
COMPRESSION = "zstd"


def shared_dir(spark: SparkSession) -> str:
    """The folder the cluster shares for checkpoints (``spark.checkpoint.dir``).

    Staged tables, streaming checkpoints and default outputs live under it, so they survive
    the loss of any executor. In local mode, where no folder is configured, a fresh
    temporary folder is made and registered; on a cluster the setting is required.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if current:
        return current.rstrip("/")
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="tillroll-"))
        return sc.getCheckpointDir().rstrip("/")
    raise RuntimeError(
        "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
    )


def output_root(spark: SparkSession) -> str:
    """Where jobs publish when no folder is passed: the session setting, else the shared folder."""
    configured = spark.conf.get(OUTPUT_DIR_CONF, None)
    return configured.rstrip("/") if configured else f"{shared_dir(spark)}/tillroll-output"


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unique path under the shared folder for one staged table."""
    return f"{shared_dir(spark)}/tillroll-staging/{uuid.uuid4().hex}/{name}"


@contextmanager
def with_setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Sets a session setting inside the block and puts back what it was before."""
    before = spark.conf.get(name, None)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.unset(name) if before is None else spark.conf.set(name, before)


# Folders written by ``stage`` in this process that still exist.
_staged: list[str] = []


@contextmanager
def staged_for_job(spark: SparkSession) -> Iterator[None]:
    """Removes the tables staged inside the block once it ends, with or without an error.

    For jobs that write their results: nothing lazy that reads a staged table may leave the
    block.
    """
    before = len(_staged)
    try:
        yield
    finally:
        _remove_staged(spark, _staged[before:])


def _remove_staged(spark: SparkSession, paths: list[str]) -> None:
    for path in paths:
        folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)
        _staged.remove(path)


def stage_in_turn(df: DataFrame, steps: Iterable[tuple[str, Callable[[DataFrame], DataFrame]]]) -> DataFrame:
    """Applies named steps to ``df``, each stored and read by the next one.

    Once a step's table is stored, all that it was made from is removed, but for what was there
    before: only the last table stays.
    """
    spark, last = df.sparkSession, []
    for name, step in steps:
        path = scratch_path(spark, name)
        with staged_for_job(spark):
            step(df).write.mode("errorifexists").parquet(path, compression=COMPRESSION)
        _staged.append(path)
        _remove_staged(spark, last)
        df, last = spark.read.parquet(path), [path]
    return df


def stage(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once as Parquet in the shared folder and read it back.

    Cuts the lineage (a lost executor re-reads the files instead of redoing the shuffle
    that produced them), lets several consumers share one computation, and keeps column
    pruning and filter push-down for every later read, which a plain checkpoint loses.
    """
    spark = df.sparkSession
    path = scratch_path(spark, name)
    df.write.mode("errorifexists").parquet(path, compression=COMPRESSION)
    _staged.append(path)
    return spark.read.parquet(path)
