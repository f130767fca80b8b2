"""File system utilities that resolve paths through Spark's Hadoop configuration."""

import re
from contextlib import closing

from py4j.java_gateway import JavaObject
from pyarrow.fs import FileSystem
from pyspark.sql import SparkSession


def locate(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` for ``path``."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    file_system, hadoop_path = locate(spark, path)
    return file_system.exists(hadoop_path)


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Return a directory's sorted entry names, or an empty list if it does not exist."""
    file_system, hadoop_path = locate(spark, path)
    if not file_system.exists(hadoop_path):
        return []
    return sorted(
        entry.getPath().getName() for entry in file_system.listStatus(hadoop_path)
    )


def write_text(
    spark: SparkSession, path: str, text: str, overwrite: bool = False
) -> None:
    """Write a small text file. Fails if the file exists, unless ``overwrite`` is set."""
    file_system, hadoop_path = locate(spark, path)
    with closing(file_system.create(hadoop_path, overwrite)) as stream:
        stream.write(text.encode())


def move(spark: SparkSession, source: str, target: str) -> None:
    """Move a file written by the job to ``target``, overwriting any existing file."""
    (file_system, source_path), (_, target_path) = locate(spark, source), locate(
        spark, target
    )
    file_system.mkdirs(target_path.getParent())
    # Fall back to a copy, since some file systems cannot rename onto an existing file.
    if not file_system.rename(source_path, target_path):
        copy = spark._jvm.org.apache.hadoop.fs.FileUtil.copy
        copy(
            file_system,
            source_path,
            file_system,
            target_path,
            False,
            True,
            file_system.getConf(),
        )


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small text file into a string."""
    file_system, hadoop_path = locate(spark, path)
    with closing(file_system.open(hadoop_path)) as stream:
        return stream.readAllBytes().decode()


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` with its scheme and authority, so it resolves identically on every node."""
    file_system, hadoop_path = locate(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def absolute_uri(spark: SparkSession, path: str) -> str:
    """Like :func:`qualify_path`, but percent-encoded for libraries that expect a strict URI."""
    file_system, hadoop_path = locate(spark, path)
    return file_system.makeQualified(hadoop_path).toUri().toASCIIString()


def open_uri(uri: str) -> tuple[FileSystem, str]:
    """Return the Arrow file system and path for an :func:`absolute_uri`, for use on executors."""
    return FileSystem.from_uri(re.sub(r"^s3[an]:", "s3:", uri))


def absolute_path(spark: SparkSession, path: str) -> str:
    """Return the absolute form of ``path``, without scheme or authority."""
    file_system, hadoop_path = locate(spark, path)
    return file_system.makeQualified(hadoop_path).toUri().getPath()
