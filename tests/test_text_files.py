"""Text files read in many splits, and CSV records that span lines, against what was written."""

import csv
import io
import random
from collections import Counter

import pytest

from cordillera.sources.text_files import read_csv_records, read_lines


@pytest.fixture
def small_splits(spark):
    """Splits of some 3 kB, so that small files are read by many tasks."""
    settings = {"spark.sql.files.maxPartitionBytes": "3000", "spark.sql.files.openCostInBytes": "1"}
    before = {k: spark.conf.get(k) for k in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    yield spark
    for key, value in before.items():
        spark.conf.set(key, value)


def test_lines_are_numbered_across_splits(small_splits, tmp_path):
    dice = random.Random(1)
    expected = []
    for name, ends in (("año 1+2%.sql", ["\n"]), ("mixed.txt", ["\n", "\r\n", "\r"]), ("empty.txt", [])):
        # Made-up lines; one is longer than many splits.
        lines = [dice.choice(["", "  x ", "\\\"q\"\t", "ñandú" * dice.randint(1, 9)]) for _ in range(300)] if ends else []
        if lines:
            lines[150] = "long " * 500
        folder = tmp_path / ("a" if name == "mixed.txt" else "b")
        folder.mkdir(exist_ok=True)
        mark = "﻿" if name == "mixed.txt" else ""
        text = "".join(line + (dice.choice(ends[:2]) if not line or i % 5 else ends[-1]) for i, line in enumerate(lines))
        if name == "mixed.txt":  # a lone carriage return before a blank line's line feed would join with it
            text = "".join(line + ("\r" if i % 5 == 0 and lines[i + 1:i + 2] != [""] else "\r\n") for i, line in enumerate(lines))
        (folder / name).write_bytes((mark + text).encode())
        expected += [(name, i, line) for i, line in enumerate(lines, 1)]
    found = read_lines(small_splits, str(tmp_path))
    assert found.dtypes == [("source_file", "string"), ("line_no", "bigint"), ("line", "string")]
    assert sorted(map(tuple, found.collect())) == sorted(expected)


def test_csv_records_keep_every_field(small_splits, tmp_path):
    dice = random.Random(2)
    parts = ["a", " ", ",", '"', "\n", "\r\n", "\r", "\\", "é", "0", "'", "\n\n", '""', "#"]
    names, expected = ["uno", "dos", "tres"], Counter()
    for k, header in enumerate((["Uno", "dos ", "TRES", "otra"], ["tres", "uno"])):
        # Made-up fields with every kind of mark in them.
        rows = [["".join(dice.choices(parts, k=dice.randint(0, 6))) for _ in header] for _ in range(400)]
        rows[7][0] = "very long\n" * 300
        rows += rows[:3]
        out = io.StringIO(newline="")
        csv.writer(out, lineterminator="\r\n" if k else "\n", quoting=csv.QUOTE_ALL if k else csv.QUOTE_MINIMAL).writerows([header] + rows)
        (tmp_path / f"{k}.csv").write_bytes(("﻿" + out.getvalue()).encode())
        at = {h.strip().lower(): i for i, h in enumerate(header)}
        expected.update(tuple((row[at[n]] or None) if n in at else None for n in names) for row in rows)
    assert Counter(map(tuple, read_csv_records(small_splits, str(tmp_path), names).collect())) == expected


def test_csv_quote_left_open_and_no_records(spark, tmp_path):
    (tmp_path / "a.csv").write_text('a,b\n1,"open\n2,3\n\n4\n')
    (tmp_path / "b.csv").write_text("b,a\n")
    found = {tuple(r) for r in read_csv_records(spark, str(tmp_path), ["a", "b", "c"]).collect()}
    assert ("2", "3", None) in found and ("4", None, None) in found and len(found) == 3
