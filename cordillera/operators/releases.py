"""Releases: many tables published together under stable names.

A table's rows of release n lie in `root/<table>/release=n`. They stay unseen until `make_current` adds n to the small
table `root/releases`, which is one file and so one step: readers see all tables of the old release or all of the
new one. `define_tables` gives the tables names in the session's catalog. The definitions always read the newest
release, so they are made once; with a persistent catalog (a metastore) every session then knows the names, and with
the default one a session calls `define_tables` itself. Older releases stay for readers that still use them.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

RELEASES = "releases"


def _entries(spark: SparkSession, pattern: str) -> list[str]:
    """Last two parts of the paths that match a glob pattern."""
    path = spark._jvm.org.apache.hadoop.fs.Path(pattern)
    found = path.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(path) or []
    return [f"{s.getPath().getParent().getName()}/{s.getPath().getName()}" for s in found]


def next_release(spark: SparkSession, root: str) -> int:
    """A number above every release that was ever begun, finished or not."""
    begun = [int(e.rpartition("=")[2]) for e in _entries(spark, f"{root}/*/release=*")]
    return max(begun, default=0) + 1


def write_tables(tables: dict[str, DataFrame], root: str, release: int, parallelism: int = 4) -> dict[str, DataFrame]:
    """Write tables of a release, several at a time, and return them as read back. They are not visible yet."""
    def write(name: str, table: DataFrame) -> DataFrame:
        path = f"{root}/{name}/release={release}"
        table.write.mode("errorifexists").parquet(path)
        return table.sparkSession.read.schema(table.schema).parquet(path)
    with ThreadPoolExecutor(parallelism) as pool:
        return dict(zip(tables, pool.map(write, tables, tables.values())))


def make_current(spark: SparkSession, root: str, release: int) -> None:
    """Let every reader see `release` from now on, all its tables at once."""
    spark.range(1, numPartitions=1).select(F.lit(release).alias("number"), F.current_timestamp().alias("published")).write.mode(
        "append").parquet(f"{root}/{RELEASES}")


def define_tables(spark: SparkSession, root: str, database: str | None = None) -> list[str]:
    """Name every table of the current release in the session's catalog; returns the names."""
    current = spark.read.parquet(f"{root}/{RELEASES}").agg(F.max("number")).first()[0]
    names = sorted(e.partition("/")[0] for e in _entries(spark, f"{root}/*/release={current}"))
    if database:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    for name in names:
        columns = ", ".join(f"`{c}`" for c in spark.read.parquet(f"{root}/{name}/release={current}").columns)
        spark.sql(f"""CREATE OR REPLACE VIEW {f'`{database}`.' if database else ''}`{name}` AS
            SELECT {columns} FROM parquet.`{root}/{name}`
            WHERE release = (SELECT max(number) FROM parquet.`{root}/{RELEASES}`)""")
    return names
