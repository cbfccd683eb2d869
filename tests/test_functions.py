import datetime as dt
import unicodedata

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cordillera.functions import (
    decimal_comma_number, fold_accents, integral_number, pad_code, parse_calendar_date, spanish_month_period,
    title_case, to_number, truncated_count, two_digit_year_date,
)


def one(spark, expr, value, type_name="string"):
    return spark.createDataFrame([(value,)], f"v {type_name}").select(expr(F.col("v")).alias("r")).first()["r"]


def many(spark, expr, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    return [r["r"] for r in df.select("i", expr(F.col("v")).alias("r")).orderBy("i").collect()]


def test_title_case_matches_python_examples(spark):
    samples = ["cía-ltda s.a.", "  el oro ", "MANABÍ", "santo domingo de los tsáchilas", "3rd o'neil", "", "ñandú-ñu"]
    assert many(spark, title_case, samples) == [s.title() for s in samples]
    assert one(spark, title_case, None) is None


@settings(max_examples=25, deadline=None)
@given(st.lists(st.text(alphabet="abcñáéíóúüABCÑÁÉ .-'3", max_size=12), min_size=1, max_size=8))
def test_title_case_property(spark, samples):
    assert many(spark, title_case, samples) == [s.title() for s in samples]


def python_fold(s):
    s = s.strip().upper()
    return "".join(c for c in unicodedata.normalize("NFD", s) if unicodedata.category(c) != "Mn")


def test_fold_accents(spark):
    samples = [" Manabí ", "CAÑAR", "sucumbíos", "Los Ríos", "galápagos", "Zona en estudio", "ñandu"]
    assert many(spark, fold_accents, samples) == [python_fold(s) for s in samples]


def test_pad_code(spark):
    assert many(spark, lambda c: pad_code(c, 2), ["9", "09", "9.0", "123", "", None]) == ["09", "09", "9.0", "123", "00", None]


def test_numbers(spark):
    assert many(spark, to_number, ["1.5", " -2 ", "1.2345E+05", "-", "", "abc", None, "1,5"]) == [
        1.5, -2.0, 123450.0, None, None, None, None, None]
    assert many(spark, decimal_comma_number, ["1,5", "1.234,5", "53,34", "7"]) == [1.5, None, 53.34, 7.0]
    assert many(spark, lambda c: integral_number(c, "bigint"), ["2019.0", "2019", "2019.5", "x"]) == [2019, 2019, None, None]
    assert many(spark, truncated_count, ["12.9", "-3.7", "x", None, "12.0"]) == [12, -3, 0, 0, 12]


def test_dates(spark):
    assert many(spark, parse_calendar_date, ["2024-03-01", "2024-03-01 10:00:00", "31/12/2000", "2023-02-30", "x"]) == [
        dt.date(2024, 3, 1), dt.date(2024, 3, 1), dt.date(2000, 12, 31), None, None]
    assert many(spark, spanish_month_period, ["dic-07", "ene-30", "ene-31", "Mar-2", "xyz-07", "sep"]) == [
        dt.date(2007, 12, 1), dt.date(2030, 1, 1), dt.date(1931, 1, 1), dt.date(2002, 3, 1), None, None]
    assert many(spark, two_digit_year_date, ["01/02/49", "01/02/50", "28/11/25", "31/02/25"]) == [
        dt.date(2049, 2, 1), dt.date(1950, 2, 1), dt.date(2025, 11, 28), None]


@settings(max_examples=25, deadline=None)
@given(st.lists(st.text(alphabet="aeiounc ÁÉÍÓÚÜÑáéíóúüñçÇŠšŽžĆćŁ-", max_size=10), min_size=1, max_size=8))
def test_fold_accents_property(spark, samples):
    assert many(spark, fold_accents, samples) == [python_fold(s) for s in samples]
