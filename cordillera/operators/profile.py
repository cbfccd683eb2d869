"""Shape and NULL profile of a table, one row per column."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def null_profile(df: DataFrame) -> DataFrame:
    """columna, filas, nulos and pct_nulos (2 decimals, half away from zero; NULL on an empty table).

    One aggregation pass computes every column's NULL count; the single result row is then unpivoted.
    """
    columns = df.columns
    counts = df.agg(
        F.count(F.lit(1)).alias("__filas"),
        *[F.count_if(F.col(f"`{c}`").isNull()).alias(f"__n{i}") for i, c in enumerate(columns)],
    )
    pairs = ", ".join(f"'{c.replace(chr(39), chr(39) * 2)}', __n{i}" for i, c in enumerate(columns))
    long = counts.selectExpr("__filas AS filas", f"stack({len(columns)}, {pairs}) AS (columna, nulos)")
    pct = F.round(F.try_divide(F.col("nulos").cast("decimal(20,0)") * 100, F.col("filas").cast("decimal(20,0)")), 2)
    return long.select(
        F.col("columna").cast("string"),
        F.col("filas").cast("bigint"),
        F.col("nulos").cast("bigint"),
        F.when(F.col("filas") > 0, pct).cast("decimal(5,2)").alias("pct_nulos"),
    )
