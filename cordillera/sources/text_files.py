"""Delivered text files: lines with exact line numbers, and CSV records whose fields may span lines.

Spark splits large files, and a split does not know how many lines came before it. Lines are therefore landed once
with the split they came from and their place in it; counts per split and running sums over a file's splits then give
every line its number, without sorting any file. CSV records are found the same way: only lines with an odd number of
double quotes open or close a record that spans lines, and those are numbered within their file and paired.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cordillera.tables import written

SPLIT = ["path", "split"]
# Quotes inside quoted fields are doubled; everything else in a field is kept as written.
CSV_OPTIONS = {"sep": ",", "quote": '"', "escape": '"', "multiLine": "true", "mode": "PERMISSIVE",
               "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def _numbered(rows: DataFrame, place: Column, name: str) -> DataFrame:
    """Add `name`, the place of each row in its file from 1 on; `place` counts from 1 within (path, split).

    Only one count per split is ordered within a file, and that small table is written, so that Spark knows
    its size when it joins it back.
    """
    counts = rows.groupBy(*SPLIT).agg(F.count("*").alias("n"))
    earlier = Window.partitionBy("path").orderBy("split").rowsBetween(Window.unboundedPreceding, -1)
    before = written(counts.select(*SPLIT, F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before")), "splits")
    return rows.join(before, SPLIT).withColumn(name, F.col("before") + place).drop("before")


def _landed_lines(spark: SparkSession, folder: str, line_end: str | None) -> DataFrame:
    """path, split, source_file, line_no and line of every text file under `folder`."""
    reader = spark.read.option("recursiveFileLookup", "true")
    text = (reader.option("lineSep", line_end) if line_end else reader).text(folder)
    rows = text.select(
        F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_block_start").alias("split"),
        F.url_decode(F.replace("_metadata.file_name", F.lit("+"), F.lit("%2B"))).alias("source_file"),
        F.monotonically_increasing_id().alias("row"), F.col("value").alias("line"))
    rows = written(rows, "lines")
    first = written(rows.groupBy(*SPLIT).agg(F.min("row").alias("first")), "first-rows")
    return _numbered(rows.join(first, SPLIT), F.col("row") - F.col("first") + 1, "line_no").drop("row", "first")


def read_lines(spark: SparkSession, folder: str) -> DataFrame:
    """One row per line of every text file under `folder`: source_file (its name), line_no (from 1) and line.

    Lines end with a line feed, a carriage return, or both together; the end is not part of `line`. Blank lines count.
    Files are UTF-8; a byte-order mark at their start is dropped, all else stays. Names starting with `_` or `.` are
    left out, as Spark does everywhere.
    """
    return _landed_lines(spark, folder, None).select("source_file", "line_no", "line")


def _records(lines: DataFrame) -> DataFrame:
    """Lines joined to CSV records: path, line_no (of the first line) and record.

    A quote that is still open at the end of a file ends with its line.
    """
    quotes = F.length("line") - F.length(F.replace("line", F.lit('"')))
    odd = lines.filter(quotes % 2 == 1).select(*SPLIT, "line_no")
    within = F.row_number().over(Window.partitionBy(*SPLIT).orderBy("line_no"))
    pairs = _numbered(odd.withColumn("place", within), F.col("place"), "k").groupBy("path", F.ceil(F.col("k") / 2).alias("pair"))
    spans = pairs.agg(F.min("line_no").alias("first"), F.max("line_no").alias("last"))
    parts = written(spans.select("path", "first", F.explode(F.sequence("first", "last")).alias("line_no")), "spanning")
    marked = lines.join(parts, ["path", "line_no"], "left")
    whole = marked.filter("first IS NULL").select("path", "line_no", F.col("line").alias("record"))
    joined = marked.filter("first IS NOT NULL").groupBy("path", F.col("first").alias("line_no")).agg(
        F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("line_no", "line"))), lambda p: p["line"]), "\n").alias("record"))
    # A line feed ended the record; what is left of a longer line end is not part of the last field.
    return whole.union(joined).withColumn("record", F.regexp_replace("record", r"\r\z", ""))


def _header_name(name: Column) -> Column:
    return F.lower(F.btrim(name))


def read_csv_records(spark: SparkSession, folder: str, columns: Sequence[str]) -> DataFrame:
    """One row per record of every CSV file under `folder`, with `columns` found by each file's own header.

    Fields are text exactly as written, line breaks in quoted fields included; an empty field is NULL, and so is a
    column that a file lacks. Header names match in any case and order; of two alike the first counts. The header is the
    first record. Blank lines between records are no records; repeated records stay. Files are split like any
    text, so one very large file is read by many tasks.
    """
    records = _records(_landed_lines(spark, folder, "\n")).filter("record <> ''")
    header = written(records.filter("line_no = 1").select("path", F.col("record").alias("header")), "headers")
    width = header.agg(F.max(F.size(F.split("header", ",")))).first()[0] or 1
    schema = ", ".join(f"c{i} string" for i in range(width))

    def fields(record: str) -> Column:
        parsed = F.from_csv(record, schema, CSV_OPTIONS)
        return F.array(*[parsed[f"c{i}"] for i in range(width)])

    named = written(header.select("path", F.transform(fields("header"), _header_name).alias("names")), "names")
    data = records.filter("line_no > 1").select("path", fields("record").alias("values")).join(named, "path")
    return data.select(*[F.nullif(F.try_element_at("values", F.nullif(F.array_position("names", c.lower()).cast("int"), F.lit(0))),
                                  F.lit("")).alias(c) for c in columns])
