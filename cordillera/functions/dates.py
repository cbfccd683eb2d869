"""Date parsing for agency files and export dumps."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spanish three-letter month abbreviations, January to December.
SPANISH_MONTHS = ["ene", "feb", "mar", "abr", "may", "jun", "jul", "ago", "sep", "oct", "nov", "dic"]


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_calendar_date(c: Column | str) -> Column:
    """`YYYY-MM-DD`, `YYYY-MM-DD HH:MM:SS` (date part) or `DD/MM/YYYY`; other text or impossible dates give NULL."""
    v = _col(c)
    return (
        F.when(v.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.try_to_date(v, "yyyy-MM-dd"))
        .when(v.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"),
              F.try_to_date(F.substring(v, 1, 10), "yyyy-MM-dd"))
        .when(v.rlike(r"^[0-9]{2}/[0-9]{2}/[0-9]{4}$"), F.try_to_date(v, "dd/MM/yyyy"))
    )


def safe_make_date(year: Column, month: Column, day: Column) -> Column:
    """make_date that gives NULL instead of failing on an impossible date."""
    ok = year.between(1, 9999) & month.between(1, 12) & day.between(1, 31)
    built = F.try_to_date(
        F.format_string("%04d-%02d-%02d", year.cast("int"), month.cast("int"), day.cast("int")),
        "yyyy-MM-dd",
    )
    return F.when(ok, built)


def spanish_month_period(c: Column | str) -> Column:
    """`dic-07` gives 2007-12-01: a Spanish month abbreviation, then after the last `-` a year of one or two
    digits y meaning 20y when y <= 30 and 19y otherwise. Anything else gives NULL."""
    v = F.lower(_col(c))
    month = F.array_position(F.array(*[F.lit(m) for m in SPANISH_MONTHS]), F.substring(v, 1, 3))
    y_text = F.substring_index(v, "-", -1)
    y = F.when(y_text.rlike(r"^[0-9]{1,2}$"), y_text.cast("int"))
    year = F.when(y <= 30, y + 2000).otherwise(y + 1900)
    return F.when((month > 0) & y.isNotNull(), safe_make_date(year, month.cast("int"), F.lit(1)))


def two_digit_year_date(c: Column | str) -> Column:
    """`DD/MM/RR` with RR 00-49 in the 2000s and 50-99 in the 1900s; other text gives NULL."""
    v = _col(c)
    m = v.rlike(r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{2}$")
    parts = F.split(v, "/")
    rr = parts.getItem(2).try_cast("int")
    year = F.when(rr <= 49, rr + 2000).otherwise(rr + 1900)
    return F.when(m, safe_make_date(year, parts.getItem(1).try_cast("int"), parts.getItem(0).try_cast("int")))
