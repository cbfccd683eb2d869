"""Database export files of one-line `INSERT` statements, parsed into envelope records.

Every line is handled on its own, so parsing is a map over the lines with no shuffle. A line is an
insert when, trimmed, it starts with `insert into tab_consolidado` in any case. Its values are split
with one regular expression that honours single-quoted strings (commas and doubled quotes inside),
after `to_date('DD/MM/RR','DD/MM/RR')` calls, which contain a comma, are rewritten to quoted dates.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cordillera.functions.dates import two_digit_year_date
from cordillera.operators.merge import is_valid_json

INSERT_PREFIX = "insert into tab_consolidado"
# Possessive quantifiers keep matching linear and stack-free on payloads of any length.
VALUE_PATTERN = r",\s*+('(?:[^']++|'')*+'|[^,']*+)"
DATE_CALL_PATTERN = r"(?i)to_date\(\s*'([^']*)'\s*,\s*'[^']*'\s*\)"
VALUES_PATTERN = r"(?is)\bvalues\s*\((.*)\)\s*;?\s*$"
FIELDS = ["id", "indicador", "fecha_extraccion", "estado", "necesita_respaldo", "detalle_error", "datos_json",
          "dato_clave", "hash_contenido"]


WHITE = " \t\r\n"


def _unquote(v: Column) -> Column:
    """Quoted text loses its quotes and a doubled quote becomes one; bare `null` (any case) is NULL."""
    t = F.btrim(v, F.lit(WHITE))
    quoted = t.startswith("'") & t.endswith("'") & (F.length(t) >= 2)
    inner = F.replace(F.substring(t, 2, F.greatest(F.length(t) - 2, F.lit(0))), F.lit("''"), F.lit("'"))
    return F.when(quoted, inner).when(F.lower(t) == "null", F.lit(None).cast("string")).otherwise(t)


def _unwrap_json(v: Column) -> Column:
    """Drop one outer pair of double quotes and turn \\" into \"."""
    wrapped = v.startswith('"') & v.endswith('"') & (F.length(v) >= 2)
    body = F.when(wrapped, F.substring(v, 2, F.greatest(F.length(v) - 2, F.lit(0)))).otherwise(v)
    return F.replace(body, F.lit('\\"'), F.lit('"'))


def parse_inserts(lines: DataFrame) -> DataFrame:
    """Insert lines with their unquoted values and a rejection reason (NULL when the insert lands)."""
    head = F.lower(F.substring(F.regexp_replace("line", r"^\s+", ""), 1, len(INSERT_PREFIX)))
    # Rows repeated with the same (source_file, line_no) are copies of one line and count once.
    inserts = lines.filter(head == INSERT_PREFIX).dropDuplicates(["source_file", "line_no"])
    values_text = F.regexp_extract(F.col("line"), VALUES_PATTERN, 1)
    dated = F.regexp_replace(values_text, DATE_CALL_PATTERN, "'$1'")
    raw = F.regexp_extract_all(F.concat(F.lit(","), dated), F.lit(VALUE_PATTERN), 1)
    parsed = inserts.select("source_file", "line_no", F.transform(raw, _unquote).alias("__v"))
    field = {name: F.try_element_at(F.col("__v"), F.lit(i + 1)) for i, name in enumerate(FIELDS)}
    payload = _unwrap_json(field["datos_json"])
    reason = (F.when(F.size("__v") < len(FIELDS), F.lit("field_count"))
              .when(~F.coalesce(is_valid_json(payload), F.lit(False)), F.lit("invalid_json")))
    return parsed.select(
        "source_file", "line_no",
        field["indicador"].alias("indicador"),
        F.coalesce(two_digit_year_date(field["fecha_extraccion"]).cast("timestamp_ntz"),
                   F.try_to_timestamp(field["fecha_extraccion"]).cast("timestamp_ntz")).alias("fecha_extraccion"),
        F.coalesce(field["estado"], F.lit("COMPLETO")).alias("estado"),
        F.coalesce(F.btrim(field["necesita_respaldo"], F.lit(WHITE)).try_cast("smallint"), F.lit(0).cast("smallint")).alias(
            "necesita_respaldo"),
        field["detalle_error"].alias("detalle_error"),
        payload.alias("datos_json"),
        field["dato_clave"].alias("dato_clave"),
        F.coalesce(field["hash_contenido"], F.lit("")).alias("hash_contenido"),
        reason.alias("reason"),
    )


def dump_to_envelope(lines: DataFrame) -> DataFrame:
    """Accepted inserts as typed envelope records keyed by file and line; the export id is dropped."""
    parsed = parse_inserts(lines)
    return parsed.filter(F.col("reason").isNull()).drop("reason")


def dump_reject_report(lines: DataFrame) -> DataFrame:
    """Every insert that cannot land, with `field_count` or `invalid_json` as the reason."""
    parsed = parse_inserts(lines)
    return parsed.filter(F.col("reason").isNotNull()).select("source_file", "line_no", "reason")
