"""Intermediate results, kept as Parquet in the shared folder that ``spark.checkpoint.dir`` names.

A staged table outlives any executor, cuts the lineage, lets each reader prune columns, and tells the
optimiser its true size. Only folders that were created here are ever removed.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from tremorlake.sources.files import resolve_hadoop_path

_staged_in_scope: ContextVar[list[str]] = ContextVar("staged_in_scope")
_staged_paths: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def shared_folder(spark: SparkSession) -> str:
    """Return the directory shared by all executors. It must be configured unless running in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    return f"file:{tempfile.gettempdir()}"


def create_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Create an empty directory that is deleted on application exit, and return its fully qualified path."""
    file_system, hadoop_path = resolve_hadoop_path(
        spark, f"{shared_folder(spark)}/tremorlake-{purpose}-{uuid.uuid4().hex}"
    )
    file_system.mkdirs(hadoop_path)
    file_system.deleteOnExit(hadoop_path)
    return file_system.makeQualified(hadoop_path).toString()


def stage(rows: DataFrame) -> DataFrame:
    """Materialise ``rows`` and read it back. Files are kept until the current scope, or else the application, exits."""
    staging_path = create_scratch_folder(rows.sparkSession, "stage")
    _staged_in_scope.get([]).append(staging_path)
    rows.write.mode("append").parquet(staging_path)
    staged_df = rows.sparkSession.read.schema(rows.schema).parquet(staging_path)
    _staged_paths[staged_df] = staging_path
    return staged_df


def stage_result(spark: SparkSession, compute: Callable[[], DataFrame]) -> DataFrame:
    """Stage the result of ``compute`` and delete any intermediate tables it staged."""
    with staging_scope(spark):
        staged_df = stage(compute())
        staging_path = _staged_in_scope.get().pop()
    _staged_in_scope.get([]).append(staging_path)
    return staged_df


def restage(previous_df: DataFrame, rows: DataFrame) -> DataFrame:
    """Stage the next iteration's ``rows``, then :func:`release` the ``previous_df`` they were computed from."""
    staged_df = stage(rows)
    release(previous_df)
    return staged_df


def release(staged_df: DataFrame) -> None:
    """Delete the files backing a DataFrame returned by :func:`stage`. It must not be read afterwards."""
    _delete_folder(staged_df.sparkSession, _staged_paths.pop(staged_df))


@contextmanager
def staging_scope(spark: SparkSession) -> Iterator[None]:
    """Delete everything staged inside the block when it exits."""
    staging_paths: list[str] = []
    token = _staged_in_scope.set(staging_paths)
    try:
        yield
    finally:
        _staged_in_scope.reset(token)
        for staging_path in staging_paths:
            _delete_folder(spark, staging_path)


@contextmanager
def staged(rows: DataFrame) -> Iterator[DataFrame]:
    """Open a :func:`staging_scope` and stage ``rows`` in it."""
    with staging_scope(rows.sparkSession):
        yield stage(rows)


def _delete_folder(spark: SparkSession, own_folder: str) -> None:
    file_system, hadoop_path = resolve_hadoop_path(spark, own_folder)
    file_system.delete(hadoop_path, True)
    file_system.cancelDeleteOnExit(hadoop_path)
