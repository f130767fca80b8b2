"""Write output with stable file names so that consumers can read it without this library.

Spark writes to a hidden staging directory, and the completed part files then replace the existing
ones as ``part-00000``, ``part-00001`` and so on. Other files in the output directory are untouched,
and stale part files are emptied rather than deleted.
"""

import re
import uuid
from collections.abc import Callable, Iterator

from pyspark.sql import SparkSession

from tallybook.sources import folders


def replace_files(
    spark: SparkSession,
    path: str,
    write_func: Callable[[str], None],
    suffix: str,
    empty_content: str = "",
    dynamic_overwrite: bool = False,
) -> None:
    """Call ``write_func`` on a staging directory, then replace the part files under ``path``.

    ``empty_content`` is the content of a part file with no rows. With ``dynamic_overwrite``,
    ``column=value`` partitions that received no new files are left unchanged.
    """
    staging_dir = f"{path}/_draft-{uuid.uuid4().hex}"
    try:
        write_func(staging_dir)
        staged_files = dict(_list_part_files(spark, staging_dir, r"part-.*"))
        existing_files = dict(
            _list_part_files(spark, path, rf"part-\d{{5,}}\.{suffix}")
        )
        for partition_dir in (
            staged_files.keys()
            if dynamic_overwrite
            else staged_files.keys() | existing_files.keys()
        ):
            part_files = staged_files.get(partition_dir, [])
            target_names = [
                f"part-{index:05d}.{suffix}" for index in range(len(part_files))
            ]
            for part_file, name in zip(part_files, target_names):
                folders.move(
                    spark,
                    f"{staging_dir}{partition_dir}/{part_file}",
                    f"{path}{partition_dir}/{name}",
                )
            for name in set(existing_files.get(partition_dir, [])) - set(target_names):
                folders.write_text(
                    spark,
                    f"{path}{partition_dir}/{name}",
                    empty_content,
                    overwrite=True,
                )
    finally:
        file_system, staging_hadoop_path = folders.locate(spark, staging_dir)
        file_system.delete(staging_hadoop_path, True)


def _list_part_files(
    spark: SparkSession, root: str, pattern: str, partition_dir: str = ""
) -> Iterator[tuple[str, list[str]]]:
    """Yield ``(partition_dir, file_names)`` for each partition of ``root`` with matching files."""
    names = folders.list_names(spark, root + partition_dir)
    if matching_names := [name for name in names if re.fullmatch(pattern, name)]:
        yield partition_dir, matching_names
    for name in names:
        if "=" in name:
            yield from _list_part_files(spark, root, pattern, f"{partition_dir}/{name}")
