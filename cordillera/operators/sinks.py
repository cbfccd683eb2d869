"""Table sinks that never delete: every write publishes a new numbered version folder.

A table at `root` is the set of folders `root/v=<n>`; the current table is the highest version with a
`_SUCCESS` marker. Replacing a table writes the next version beside the one being read, so a running
plan never loses its input, a failed write leaves the current version untouched, and nothing under
`root` is ever removed by the library (old versions are left for an operator's retention policy).
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession

VERSION_DIR = re.compile(r"^v=(\d+)$")


def _fs(spark: SparkSession, root: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(root)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def _version_numbers(spark: SparkSession, root: str, committed_only: bool) -> list[int]:
    fs, path = _fs(spark, root)
    if not fs.exists(path):
        return []
    found = []
    for status in fs.listStatus(path):
        m = VERSION_DIR.match(status.getPath().getName())
        if not m:
            continue
        if committed_only and not fs.exists(spark._jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
            continue
        found.append(int(m.group(1)))
    return sorted(found)


def list_versions(spark: SparkSession, root: str) -> list[int]:
    """Committed version numbers under `root` (a version is committed once its _SUCCESS file exists)."""
    return _version_numbers(spark, root, committed_only=True)


def version_path(root: str, version: int) -> str:
    return f"{root.rstrip('/')}/v={version}"


def latest_version(spark: SparkSession, root: str) -> int | None:
    versions = list_versions(spark, root)
    return versions[-1] if versions else None


def current_path(spark: SparkSession, root: str) -> str:
    """Path of the current (latest committed) version of the table at `root`."""
    last = latest_version(spark, root)
    if last is None:
        raise FileNotFoundError(f"no committed version under {root}")
    return version_path(root, last)


def write_version(df: DataFrame, root: str, partition_by: list[str] | None = None) -> str:
    """Write `df` as the next version under `root` and return its path.

    The number is one above every version folder present, committed or not, and the write fails
    rather than overwrite if the folder appears meanwhile.
    """
    spark = df.sparkSession
    existing = _version_numbers(spark, root, committed_only=False)
    path = version_path(root, (existing[-1] + 1) if existing else 0)
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def replace_table(df: DataFrame, root: str, partition_by: list[str] | None = None) -> str:
    """Replace the table at `root`: publish `df` as its new current version; return that version's path."""
    return write_version(df, root, partition_by)
