"""Whole-table values (latest extraction, grand totals) attached to every row of a result."""

from __future__ import annotations

from pyspark.sql import DataFrame


def attach_row(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Add each column of a one-row global aggregate to every row of `df`.

    Each value becomes an uncorrelated scalar subquery: Spark computes the aggregate once and
    inlines the value into the projection, so no join is planned at all.
    """
    out = df
    for name in one_row.columns:
        out = out.withColumn(name, one_row.select(name).scalar())
    return out
