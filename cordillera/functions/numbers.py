"""Numeric parsing of untidy text.

A number is text of optional sign, digits, optional point and digits, optional exponent
(`-12`, `3.5`, `1.2345E+05`). Anything else is NULL, never an error, so ANSI mode is safe.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cordillera.functions.text import strip

NUMBER_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_number_text(c: Column | str) -> Column:
    """True when the trimmed text is a plain decimal or scientific number."""
    return strip(_col(c)).rlike(NUMBER_PATTERN)


def to_number(c: Column | str) -> Column:
    """Trimmed text to double; NULL for empty, sentinel or malformed text."""
    t = strip(_col(c))
    return F.when(t.rlike(NUMBER_PATTERN), t.try_cast("double"))


def decimal_comma_number(c: Column | str) -> Column:
    """Decimal-comma text: every comma becomes a point first, so `1,5` is 1.5 and `1.234,5` is NULL."""
    return to_number(F.regexp_replace(_col(c), ",", "."))


def exact_number(c: Column | str) -> Column:
    """Trimmed text to a decimal with 20 digits before the point and 18 after it: every 64-bit integer keeps
    all its digits, which a double would not. NULL for empty, sentinel or malformed text."""
    t = strip(_col(c))
    return F.when(t.rlike(NUMBER_PATTERN), t.try_cast("decimal(38,18)"))


def integral_number(c: Column | str, type_name: str = "bigint") -> Column:
    """A number that is integral (`2019.0` gives 2019) as an integer type, else NULL, also beyond its range."""
    v = exact_number(c)
    return F.when(v == F.floor(v), v.try_cast(type_name))


def truncated_count(c: Column | str) -> Column:
    """A count truncated toward zero (`12.9` gives 12); 0 when NULL, not numeric or beyond 32 bits."""
    v = exact_number(c)
    toward_zero = F.when(v < 0, F.ceil(v)).otherwise(F.floor(v))
    return F.coalesce(toward_zero.try_cast("int"), F.lit(0))


def round_half_up(c: Column, scale: int, precision: int) -> Column:
    """Round half away from zero in exact decimal arithmetic and type as decimal(precision, scale).

    Text or doubles are taken as decimals of their shortest written form, so 2.675 rounds to 2.68
    as it is written, not as the nearest binary double. They are rounded once. Overflow gives NULL.
    """
    return c.try_cast(f"decimal({precision},{scale})")
