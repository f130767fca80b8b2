"""Intermediate tables in the cluster's shared checkpoint folder.

Results that are reused or feed an iterative computation are materialized under
``spark.checkpoint.dir``. They then survive executor loss, and the optimizer plans downstream joins
from their actual size instead of an estimate.

Each process writes to its own uniquely named subfolder. Nothing outside these is ever deleted.
"""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from tallybook.sources.folders import locate

_process_folders: dict[str, str] = {}
_table_paths: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()
_scope_folder: ContextVar[str | None] = ContextVar("scope_folder", default=None)


def _shared_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tallybook-"))
    return sc.getCheckpointDir()


def _get_process_folder(spark: SparkSession) -> str:
    root = _shared_root(spark)
    if root not in _process_folders:
        folder = f"{root.rstrip('/')}/tallybook-{uuid.uuid4().hex}"
        file_system, location = locate(spark, folder)
        file_system.mkdirs(location)
        file_system.deleteOnExit(location)
        _process_folders[root] = folder
    return _process_folders[root]


def scratch_path(spark: SparkSession) -> str:
    """Return a unique shared path that is cleaned up when the process or scratch scope exits."""
    return f"{_scope_folder.get() or _get_process_folder(spark)}/{uuid.uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete intermediate tables created in the block on exit. Required for streaming jobs."""
    folder = scratch_path(spark)
    token = _scope_folder.set(folder)
    try:
        yield
    finally:
        _scope_folder.reset(token)
        _delete_scratch_path(spark, folder)


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly write ``rows`` to scratch storage and read them back, truncating their lineage."""
    return _write_scratch_table(rows, scratch_path(rows.sparkSession))


def materialize_and_cleanup(
    spark: SparkSession, build: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``build`` and delete the intermediate tables it created."""
    path = scratch_path(spark)
    with scratch_scope(spark):
        return _write_scratch_table(build(), path)


def materialize_with_metrics(
    rows: DataFrame, /, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize ``rows`` and collect table-level aggregate ``metrics`` in the same pass."""
    observation = Observation()
    metric_cols = [metric.alias(name) for name, metric in metrics.items()]
    return materialize(rows.observe(observation, *metric_cols)), observation.get


def release(df: DataFrame) -> None:
    """Delete a materialized table, which must not be read again. No-op for other DataFrames."""
    if path := _table_paths.pop(df, None):
        _delete_scratch_path(df.sparkSession, path)


def _write_scratch_table(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path)
    materialized = rows.sparkSession.read.schema(rows.schema).parquet(path)
    _table_paths[materialized] = path
    return materialized


def _delete_scratch_path(spark: SparkSession, path: str) -> None:
    file_system, location = locate(spark, path)
    file_system.delete(location, True)
