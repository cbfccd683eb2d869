"""Spreadsheet workbooks (.xlsx) read in parallel: one file per task, rows of one sheet.

A workbook too large for one file is delivered in parts, `name.part-1.xlsx`, `name.part-2.xlsx` and so on, whose
rows keep the numbers they have in the whole sheet. Its parts are read side by side under the workbook's own name.

No Excel reader is needed: an .xlsx file is a zip of XML parts. Each task opens its workbook with
`zipfile`, resolves the requested sheet through the workbook relationships, reads shared strings,
and streams the sheet's rows out as (source_file, sheet, row_no, cells) batches through Arrow.
Cell values are returned as their stored text: shared and inline strings as written, numbers as
stored (dates stay serial numbers), booleans as 0/1. Columns skipped in a row come back as NULL.
"""

from __future__ import annotations

import io
import posixpath
import re
import sys
import zipfile
from collections.abc import Iterator
from itertools import islice, takewhile
from xml.etree import ElementTree as ET

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Executors may not have this package installed; the task functions travel with their code.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

MAIN_NS = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
REL_NS = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}"
PKG_REL_NS = "{http://schemas.openxmlformats.org/package/2006/relationships}"
ROWS_SCHEMA = "source_file string, sheet string, row_no int, cells array<string>"
CELL_REF = re.compile(r"^([A-Z]+)(\d+)$")
PART = re.compile(r"\.part-\d+(?=\.xlsx$)")
BATCH_ROWS = 10000


def _column_index(letters: str) -> int:
    index = 0
    for ch in letters:
        index = index * 26 + (ord(ch) - 64)
    return index - 1


def _shared_strings(book: zipfile.ZipFile) -> list[str]:
    if "xl/sharedStrings.xml" not in book.namelist():
        return []
    root = ET.fromstring(book.read("xl/sharedStrings.xml"))
    return ["".join(t.text or "" for t in si.iter(f"{MAIN_NS}t")) for si in root.iter(f"{MAIN_NS}si")]


def _sheet_part(book: zipfile.ZipFile, sheet: str | None) -> tuple[str, str]:
    """(sheet name, zip member) of the named sheet, or of the first sheet when no name is given."""
    workbook = ET.fromstring(book.read("xl/workbook.xml"))
    rels = ET.fromstring(book.read("xl/_rels/workbook.xml.rels"))
    targets = {r.get("Id"): r.get("Target") for r in rels.iter(f"{PKG_REL_NS}Relationship")}
    for s in workbook.iter(f"{MAIN_NS}sheet"):
        if sheet is None or s.get("name") == sheet:
            target = targets[s.get(f"{REL_NS}id")]
            member = target.lstrip("/") if target.startswith("/") else posixpath.normpath(posixpath.join("xl", target))
            return s.get("name"), member
    raise KeyError(f"sheet {sheet!r} not found")


def _cell_text(cell: ET.Element, shared: list[str]) -> str | None:
    kind = cell.get("t")
    if kind == "inlineStr":
        node = cell.find(f"{MAIN_NS}is")
        return "".join(t.text or "" for t in node.iter(f"{MAIN_NS}t")) if node is not None else ""
    value = cell.find(f"{MAIN_NS}v")
    if value is None or value.text is None:
        return None
    if kind == "s":
        return shared[int(value.text)]
    return value.text


def workbook_rows(path: str, content: bytes, sheet: str | None) -> Iterator[tuple[str, str, int, list]]:
    """Rows of one sheet of one workbook, 0-based row numbers, cells in column order."""
    name = PART.sub("", posixpath.basename(path))
    with zipfile.ZipFile(io.BytesIO(content)) as book:
        shared = _shared_strings(book)
        sheet_name, member = _sheet_part(book, sheet)
        with book.open(member) as xml:
            for _, element in ET.iterparse(xml):
                if element.tag != f"{MAIN_NS}row":
                    continue
                cells: list[str | None] = []
                for c in element.iter(f"{MAIN_NS}c"):
                    ref = CELL_REF.match(c.get("r") or "")
                    position = _column_index(ref.group(1)) if ref else len(cells)
                    cells.extend([None] * (position - len(cells)))
                    cells.append(_cell_text(c, shared))
                yield name, sheet_name, int(element.get("r")) - 1, cells
                element.clear()


def _extract(sheet: str | None, last_row: int | None = None):
    """Task function: rows of each file, up to `last_row` if given."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for files in batches:
            for path, content in zip(files["path"], files["content"]):
                found = workbook_rows(path, content, sheet)
                if last_row is not None:
                    found = takewhile(lambda row: row[2] <= last_row, found)
                while rows := list(islice(found, BATCH_ROWS)):
                    yield pd.DataFrame(rows, columns=["source_file", "sheet", "row_no", "cells"])
    return run


def read_workbooks(spark: SparkSession, folder: str, sheet: str | None = None,
                   header_row: int | dict[str, int] | None = None) -> DataFrame:
    """Rows of one sheet of every .xlsx under `folder`, read in parallel (a file per task).

    With `header_row`, only rows after it are returned, each with its workbook's header cells (`header`), so
    cleaners can pick columns by name. It is one number for all workbooks, or one for each workbook name; those
    not named have their header in row 0. `header` is NULL where a workbook ends before its header row. Without
    `header_row`, every row is returned.
    """
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.xlsx").load(folder)
    per_file = files.select("path", "content").repartition(F.col("path"))
    rows = per_file.mapInPandas(_extract(sheet), ROWS_SCHEMA)
    if header_row is None:
        return rows
    at, last = F.lit(header_row), header_row
    if isinstance(header_row, dict):
        at, last = F.lit(0), max(header_row.values(), default=0)
        for name, row in header_row.items():
            at = F.when(F.col("source_file") == name, row).otherwise(at)
    # Reading for the headers stops at the last header row, so the sheets are parsed once.
    top = per_file.mapInPandas(_extract(sheet, last), ROWS_SCHEMA).filter(F.col("row_no") == at)
    header = top.select("source_file", F.col("cells").alias("header")).dropDuplicates(["source_file"])
    return rows.filter(F.col("row_no") > at).join(header, "source_file", "left")
