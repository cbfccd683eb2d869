"""Sizes and shapes that parsers must not trip over: long fields, empty first fields, large numbers."""

import pytest
from pyspark.sql import functions as F

from cordillera.functions.dates import spanish_month_period
from cordillera.functions.numbers import integral_number, round_half_up, truncated_count
from cordillera.operators.merge import is_valid_json
from cordillera.sources.dump import dump_to_envelope
from cordillera.sources.register import split_fields


def values(spark, texts, expression):
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    return [r.v for r in rows.select("i", expression(F.col("t")).alias("v")).orderBy("i").collect()]


def test_register_fields(spark):
    long = "x" * 200_000
    assert values(spark, [";A1;B;C", f'a;"{long};""q""";c', "", '"a;b";'], split_fields) == [
        ["", "A1", "B", "C"], ["a", f'{long};"q"', "c"], [""], ["a;b", ""]]


def test_insert_with_an_empty_first_value(spark):
    line = ("insert into tab_consolidado (ID) values (, 'PIB_REAL_PER_CAPITA', to_date('01/02/25','DD/MM/RR'), 'COMPLETO', 0, null, "
            "'{\"anio\": 2020}', '2020', 'h');")
    found = dump_to_envelope(spark.createDataFrame([("f", 1, line)], "source_file string, line_no bigint, line string")).collect()
    assert [(r.indicador, r.dato_clave) for r in found] == [("PIB_REAL_PER_CAPITA", "2020")]


def test_numbers_keep_their_digits(spark):
    assert values(spark, ["9007199254740993", "9223372036854775807", "2019.0", "1.2E+03", "12.7", "9223372036854775808", "1e999"],
                  integral_number) == [9007199254740993, 9223372036854775807, 2019, 1200, None, None, None]
    assert values(spark, ["2147483647", "12.9", "-3.5", "x", None, "2147483648"], truncated_count) == [2147483647, 12, -3, 0, 0, 0]
    rounded = values(spark, ["0.0049999999999995", "2.675", "-2.675"], lambda c: round_half_up(c, 2, 10))
    assert [str(v) for v in rounded] == ["0.00", "2.68", "-2.68"]


def test_survey_years_have_at_most_two_digits(spark):
    assert [str(v) for v in values(spark, ["dic-07", "dic-2007", "dic-7"], spanish_month_period)] == ["2007-12-01", "None", "2007-12-01"]


@pytest.mark.parametrize("text,valid", [
    ('{"a": 1}', True), ('{"a": 1, "a": 2}', True), ('[1, {"b": null}]', True), ('"x"', True), ("12", True), ('{"a": "\\t"}', True),
    ("{'a': 1}", False), ('{"a": "\t"}', False), ('{"a": "x\ny"}', False), ('{"a": 1}}', False), ('{"a": ', False), ("", False)])
def test_json_is_strict(spark, text, valid):  # made-up payloads
    assert values(spark, [text], is_valid_json) == [valid]
