"""Reading the raw tables by name from a folder of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cordillera.session import scratch_path

RAW_TABLES = (
    "envelope_log",
    "dump_lines",
    "sheet_rows",
    "company_ranking",
    "company_directory",
    "school_register_lines",
    "enrolment_sheet",
)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read `<folder>/<name>.parquet`; column pruning and filters push into the scan."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def written(df: DataFrame, name: str) -> DataFrame:
    """Write `df` to a fresh folder under the shared checkpoint folder and read it back.

    Work done so far then survives the loss of executors, and Spark knows the table's size when it plans joins.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
