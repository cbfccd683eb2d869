"""Cell access for sheet rows (`source_file`, `sheet`, `row_no`, `cells`).

Workbooks and small CSV files arrive as one row per file row, titles, blank rows and
footnotes included. Cleaners address cells by position, 1 being the first.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cordillera.functions.text import blank_to_null


def cell(i: int | Column, cells: str = "cells") -> Column:
    """Cell i (1 = first), trimmed; a missing or empty cell is NULL."""
    index = F.lit(i) if isinstance(i, int) else i
    return F.when(index > 0, blank_to_null(F.try_element_at(F.col(cells), index)))


def file_rows(sheet_rows: DataFrame, source_file: str) -> DataFrame:
    """Rows of one file, each sheet row once; the filter is pushed into the Parquet scan.

    Rows repeated with the same (source_file, row_no) are copies of one sheet row and count once.
    """
    return sheet_rows.filter(F.col("source_file") == source_file).dropDuplicates(["source_file", "row_no"])


def header_positions(sheet_rows: DataFrame, header_row: int, names: dict[str, str]) -> DataFrame:
    """Per source_file, the 1-based position of each header name (0 when absent).

    One row per file, so the result is as small as the number of files and is safe to broadcast.
    """
    header = sheet_rows.filter(F.col("row_no") == header_row).select(
        "source_file", F.transform("cells", lambda x: blank_to_null(x)).alias("__hdr")
    )
    return header.select(
        "source_file",
        *[F.array_position(F.col("__hdr"), name).cast("int").alias(alias) for alias, name in names.items()],
    )
