"""SparkSession setup for the CLI, and the settings the jobs are tuned for."""

import math
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from pathlib import Path

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Split skewed join partitions even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Use a shuffled hash join to avoid sorting when every partition of one side is small.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Parquet data expands in memory, so use conservative size estimates for broadcast joins.
    "spark.sql.sources.fileCompressionFactor": "4",
    # Iterative and streaming jobs reuse more generated classes than the default cache holds.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Capturing expression call sites and full query plans slows down jobs with many steps.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.ui.explainMode": "simple",
}


def local_settings(cores: int) -> dict[str, str]:
    """Return settings for local mode, where Spark's cluster-sized defaults only add overhead."""
    return {
        "spark.master": f"local[{cores}]",
        # Let executors import this package regardless of the working directory.
        "spark.executorEnv.PYTHONPATH": str(Path(__file__).resolve().parents[1]),
        "spark.driver.defaultJavaOptions": "-XX:+UseParallelGC -XX:+UseTransparentHugePages",
        "spark.sql.shuffle.partitions": str(cores),
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(cores),
        "spark.sql.files.openCostInBytes": str(256 * 2**10),
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }


def build_session(
    app_name: str = "tallybook", extra: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session; master, memory and parallelism come from ``spark-submit``."""
    settings = {**SETTINGS, **(extra or {})}
    return SparkSession.builder.appName(app_name).config(map=settings).getOrCreate()


def shuffle_tasks(spark: SparkSession) -> int:
    """Return the session's initial number of shuffle partitions."""
    initial_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial_partitions or spark.conf.get("spark.sql.shuffle.partitions"))


def choose_task_count(
    spark: SparkSession, row_count: int, min_rows_per_task: int
) -> int:
    """Choose a task count for ``row_count`` rows, capped at the number of shuffle partitions.

    Uses at least two tasks, subject to that cap, so small inputs get the same plan as large ones.
    """
    return min(shuffle_tasks(spark), max(row_count // min_rows_per_task, 2))


def choose_min_task_count(
    spark: SparkSession, row_count: int, min_rows_per_task: int, max_rows_per_task: int
) -> int:
    """Choose up to one task per core, adding more only to stay within ``max_rows_per_task``."""
    cores = max(spark.sparkContext.defaultParallelism, 2)
    return max(
        min(choose_task_count(spark, row_count, min_rows_per_task), cores),
        math.ceil(row_count / max_rows_per_task),
    )


def clone_session(spark: SparkSession, settings: Mapping[str, str]) -> SparkSession:
    """Clone ``spark`` with ``settings`` as overrides, leaving the original session unchanged."""
    new_session = spark.newSession()
    inherited_settings = new_session.conf.getAll
    for key, value in {**spark.conf.getAll, **settings}.items():
        if inherited_settings.get(key) != value:
            new_session.conf.set(key, value)
    return new_session


@contextmanager
def temporary_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Apply ``settings`` to the session and restore the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
