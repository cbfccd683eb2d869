"""Column expressions shared by the jobs. All are native Spark expressions (no Python UDFs)."""

from cordillera.functions.dates import parse_calendar_date, spanish_month_period, two_digit_year_date
from cordillera.functions.numbers import (
    decimal_comma_number,
    integral_number,
    is_number_text,
    round_half_up,
    to_number,
    truncated_count,
)
from cordillera.functions.text import (
    blank_to_null,
    fold_accents,
    pad_code,
    strip,
    title_case,
)

__all__ = [
    "blank_to_null",
    "decimal_comma_number",
    "fold_accents",
    "integral_number",
    "is_number_text",
    "pad_code",
    "parse_calendar_date",
    "round_half_up",
    "spanish_month_period",
    "strip",
    "title_case",
    "to_number",
    "truncated_count",
    "two_digit_year_date",
]
