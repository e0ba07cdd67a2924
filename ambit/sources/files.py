"""Hadoop file system operations that Spark's readers and writers do not provide."""

import bisect
import itertools
from collections.abc import Iterable

from pyspark.sql import SparkSession


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def get_qualified_uri(spark: SparkSession, path: str) -> str:
    """Return ``path`` as a fully qualified URI that resolves to the same location outside Spark."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def count_sequential_paths(spark: SparkSession, prefix: str) -> int:
    """Count the existing paths ``{prefix}0``, ``{prefix}1``, ..., assuming there are no gaps.

    Uses exponential search, so it needs only O(log n) existence checks.
    """

    def is_missing(index: int) -> bool:
        return not exists(spark, f"{prefix}{index}")

    upper_bound = next(
        2**exponent for exponent in itertools.count() if is_missing(2**exponent)
    )
    return bisect.bisect_left(range(upper_bound), True, key=is_missing)


def publish_folder(spark: SparkSession, staging_dir: str, target_dir: str) -> None:
    """Rename a fully written staging directory to ``target_dir``, which must not already exist."""
    fs, source = _get_fs_and_path(spark, staging_dir)
    _, target = _get_fs_and_path(spark, target_dir)
    if fs.exists(target):
        raise FileExistsError(target_dir)
    if not fs.rename(source, target):
        raise OSError(f"could not rename {staging_dir} to {target_dir}")


def write_text(spark: SparkSession, path: str, lines: Iterable[str]) -> None:
    """Write a small UTF-8 text file. ``path`` must not already exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write("".join(f"{line}\n" for line in lines).encode())
    finally:
        stream.close()
