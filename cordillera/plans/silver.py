"""Agency-file cleaners: GDP, value added, oil and risk, expectations, labour survey and census.

Each cleaner takes the sheet rows (`source_file`, `sheet`, `row_no`, `cells`) and returns one
typed silver table. Every step is a column expression over a file filter, so the only shuffles
are the date alignment of the oil series and the first-row-per-date choice of the expectations.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cordillera.functions.dates import parse_calendar_date, spanish_month_period
from cordillera.functions.numbers import decimal_comma_number, to_number
from cordillera.functions.text import pad_code, title_case
from cordillera.operators.profile import null_profile
from cordillera.sources.sheets import cell, file_rows, header_positions
from cordillera.tables import read_table

REAL_GDP_FILE = "pib_per_capita.xlsx"
NOMINAL_GDP_FILE = "pib_nominal.csv"
VALUE_ADDED_FILE = "vab_provincial.xlsx"
WTI_FILE = "wti_diario.csv"
CRUDE_FILE = "crudo_ecu_mensual.csv"
RISK_FILE = "riesgo_pais.csv"
EXPECTATIONS_FILE = "iee.xlsx"
LABOUR_FILE = "enemdu_tasas.xlsx"
CENSUS_FILE = "censo_2022_actividad.csv"


def _as_of_date(as_of: dt.date | str | None) -> Column:
    """A pinned reporting date, or today's date when none is given."""
    if as_of is None:
        return F.current_date()
    return F.lit(as_of).cast("date")


def clean_real_gdp(sheet_rows: DataFrame, source_file: str = REAL_GDP_FILE, header_row: int = 9) -> DataFrame:
    """One typed row per year row after the header; `2024 (p)` counts as 2024, footnotes drop."""
    rows = file_rows(sheet_rows, source_file).filter(F.col("row_no") > header_row)
    year_text = cell(1)
    return rows.filter(year_text.rlike(r"^[0-9]{4}(\s*\(p\))?$")).select(
        F.substring(year_text, 1, 4).cast("int").alias("anio"),
        to_number(cell(2)).alias("pib_musd"),
        to_number(cell(3)).alias("poblacion"),
        to_number(cell(4)).alias("pib_percapita"),
        to_number(cell(5)).alias("variacion_pct"),
    )


def clean_nominal_gdp(sheet_rows: DataFrame, source_file: str = NOMINAL_GDP_FILE) -> DataFrame:
    """Dated per-capita values with decimal commas; rows lacking a date or a value drop."""
    rows = file_rows(sheet_rows, source_file).filter(F.col("row_no") >= 1)
    typed = rows.select(
        parse_calendar_date(cell(1)).alias("fecha"),
        decimal_comma_number(cell(2)).alias("pib_percapita_nominal_usd"),
    ).filter(F.col("fecha").isNotNull() & F.col("pib_percapita_nominal_usd").isNotNull())
    return typed.select("fecha", F.year("fecha").alias("anio"), "pib_percapita_nominal_usd")


def clean_value_added(sheet_rows: DataFrame, source_file: str = VALUE_ADDED_FILE, header_row: int = 8) -> DataFrame:
    """Province rows of a years-as-columns sheet, unpivoted to one row per province and year.

    The header row gives each column's year label; it is joined by file (one row per file,
    broadcast) and the data cells are exploded with their positions, so the sheet may have any
    number of year columns.
    """
    rows = file_rows(sheet_rows, source_file)
    header = rows.filter(F.col("row_no") == header_row).select(
        "source_file", F.col("cells").alias("__hdr")
    )
    data = rows.filter(F.col("row_no") > header_row)
    code = F.regexp_replace(cell(1), r"\.0$", "")
    provinces = data.select(
        "source_file",
        code.alias("__code"),
        title_case(cell(2)).alias("provincia"),
        F.posexplode("cells").alias("__pos", "__raw"),
    ).filter(F.col("__code").rlike(r"^[0-9]+$") & (F.col("__pos") >= 2))
    joined = provinces.join(F.broadcast(header), "source_file")
    # Only columns under a header cell are year columns; cells past the header's end are ignored.
    joined = joined.filter(F.col("__pos") < F.size("__hdr"))
    label = F.try_element_at(F.col("__hdr"), (F.col("__pos") + 1).cast("int"))
    year = F.regexp_extract(label, r"([0-9]{4})", 1)
    out = joined.select(
        F.when(year != "", year.cast("int")).alias("anio"),
        pad_code(F.col("__code"), 2).alias("cod_provincia"),
        "provincia",
        to_number(F.col("__raw")).alias("vab_miles_usd"),
    )
    return out.filter(F.col("vab_miles_usd").isNotNull())


def _dated_series(sheet_rows: DataFrame, source_file: str, name: str, as_of: Column,
                  non_negative: bool = False) -> DataFrame:
    rows = file_rows(sheet_rows, source_file).filter(F.col("row_no") >= 1)
    typed = rows.select(
        parse_calendar_date(cell(1)).alias("fecha"),
        decimal_comma_number(cell(2)).alias(name),
    ).filter(F.col("fecha").isNotNull() & F.col(name).isNotNull())
    if non_negative:
        typed = typed.withColumn(name, F.when(F.col(name) >= 0, F.col(name)))
    # Dropping future dates before the outer joins is equivalent to dropping them after,
    # and keeps the join inputs small.
    return typed.filter(F.col("fecha") <= as_of)


def clean_oil_risk(sheet_rows: DataFrame, as_of: dt.date | str | None = None) -> DataFrame:
    """Daily WTI price, monthly Ecuadorian crude price and daily country risk on one date axis.

    The series are full-outer-joined on fecha without filling: a date repeated k and m times in two
    series gives k*m rows, as the source files are aligned as they are. A negative spread becomes NULL.
    """
    limit = _as_of_date(as_of)
    wti = _dated_series(sheet_rows, WTI_FILE, "precio_petroleo_wti", limit)
    crude = _dated_series(sheet_rows, CRUDE_FILE, "precio_crudo_ecu", limit)
    risk = _dated_series(sheet_rows, RISK_FILE, "riesgo_pais_pb", limit, non_negative=True)
    aligned = wti.join(crude, "fecha", "full").join(risk, "fecha", "full")
    return aligned.select("fecha", "precio_petroleo_wti", "precio_crudo_ecu", "riesgo_pais_pb")


INDEX_COLUMNS = ["iee_global", "iee_comercio", "iee_construccion", "iee_manufactura", "iee_servicios"]


def clean_expectations(sheet_rows: DataFrame, source_file: str = EXPECTATIONS_FILE, header_row: int = 7) -> DataFrame:
    """One row per date with five indices; values outside [0, 200] become NULL; the first row of a date wins."""
    rows = file_rows(sheet_rows, source_file).filter(F.col("row_no") > header_row)
    indices = [to_number(cell(i + 2)) for i in range(len(INDEX_COLUMNS))]
    typed = rows.select(
        "row_no",
        parse_calendar_date(cell(1)).alias("fecha"),
        *[F.when(v.between(0, 200), v).alias(name) for v, name in zip(indices, INDEX_COLUMNS)],
    ).filter(F.col("fecha").isNotNull())
    # Partial aggregation keeps this skew-proof: each task reduces its rows per date first.
    first = typed.groupBy("fecha").agg(F.min_by(F.struct(*INDEX_COLUMNS), F.col("row_no")).alias("__r"))
    return first.select("fecha", *[F.col(f"__r.{c}").alias(c) for c in INDEX_COLUMNS])


def clean_labour_survey(sheet_rows: DataFrame, source_file: str = LABOUR_FILE, header_rows: int = 2) -> DataFrame:
    """Rates per period and indicator; `dic-07` periods become dates, other periods give NULL and stay."""
    rows = file_rows(sheet_rows, source_file).filter(F.col("row_no") >= header_rows)
    typed = rows.select(
        cell(1).alias("encuesta"),
        cell(2).alias("periodo"),
        cell(3).alias("indicador"),
        to_number(cell(4)).alias("total_nacional"),
        to_number(cell(5)).alias("total_urbana"),
        to_number(cell(6)).alias("total_rural"),
    ).filter(F.col("indicador").isNotNull())
    fecha = spanish_month_period(F.col("periodo"))
    return typed.select(
        fecha.alias("fecha"),
        F.year(fecha).alias("anio"),
        "encuesta", "periodo", "indicador", "total_nacional", "total_urbana", "total_rural",
    )


CENSUS_HEADERS = {
    "provincia": "provincia",
    "canton": "canton",
    "ciiu": "rama_actividad",
    "sexo": "sexo",
    "personas": "total_personas",
}


def clean_census(sheet_rows: DataFrame, source_file: str = CENSUS_FILE, header_row: int = 0) -> DataFrame:
    """Employed persons per canton, activity and sex, columns found by header name; no row dropped."""
    rows = file_rows(sheet_rows, source_file)
    positions = header_positions(rows, header_row, CENSUS_HEADERS)
    data = rows.filter(F.col("row_no") > header_row).join(F.broadcast(positions), "source_file")
    any_found = F.greatest(*[F.col(a) for a in CENSUS_HEADERS]) > 0
    return data.filter(any_found).select(
        title_case(cell(F.col("provincia"))).alias("provincia"),
        title_case(cell(F.col("canton"))).alias("canton"),
        title_case(cell(F.col("ciiu"))).alias("ciiu"),
        cell(F.col("sexo")).alias("sexo"),
        to_number(cell(F.col("personas"))).alias("personas"),
        F.lit(2022).cast("int").alias("anio_censo"),
    )


def sheet_null_profile(sheet_rows: DataFrame, as_of: dt.date | str | None = None) -> DataFrame:
    """NULL profile of the cleaned oil-and-risk table."""
    return null_profile(clean_oil_risk(sheet_rows, as_of))


# Folder-level entry points: (spark, folder) -> DataFrame.

def clean_real_gdp_at(spark: SparkSession, folder: str) -> DataFrame:
    return clean_real_gdp(read_table(spark, folder, "sheet_rows"))


def clean_nominal_gdp_at(spark: SparkSession, folder: str) -> DataFrame:
    return clean_nominal_gdp(read_table(spark, folder, "sheet_rows"))


def clean_value_added_at(spark: SparkSession, folder: str) -> DataFrame:
    return clean_value_added(read_table(spark, folder, "sheet_rows"))


def clean_oil_risk_at(spark: SparkSession, folder: str) -> DataFrame:
    return clean_oil_risk(read_table(spark, folder, "sheet_rows"))


def clean_expectations_at(spark: SparkSession, folder: str) -> DataFrame:
    return clean_expectations(read_table(spark, folder, "sheet_rows"))


def clean_labour_survey_at(spark: SparkSession, folder: str) -> DataFrame:
    return clean_labour_survey(read_table(spark, folder, "sheet_rows"))


def clean_census_at(spark: SparkSession, folder: str) -> DataFrame:
    return clean_census(read_table(spark, folder, "sheet_rows"))


def sheet_null_profile_at(spark: SparkSession, folder: str) -> DataFrame:
    return sheet_null_profile(read_table(spark, folder, "sheet_rows"))


# Expected-result SQL (DuckDB dialect, raw tables registered as views by name) for comparison tests.
def _cell_sql(i: int) -> str:
    return f"nullif(trim(cells[{i}]), '')"


def _number_sql(text: str) -> str:
    return f"CASE WHEN regexp_full_match({text}, '[+-]?[0-9]+(\\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN CAST({text} AS DOUBLE) END"


def _date_sql(text: str) -> str:
    return (f"CASE WHEN regexp_full_match({text}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
            f"THEN CAST(try_strptime({text}, '%Y-%m-%d') AS DATE) "
            f"WHEN regexp_full_match({text}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}') "
            f"THEN CAST(try_strptime(substr({text}, 1, 10), '%Y-%m-%d') AS DATE) "
            f"WHEN regexp_full_match({text}, '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}}') "
            f"THEN CAST(try_strptime({text}, '%d/%m/%Y') AS DATE) END")


CLEAN_REAL_GDP_SQL = f"""
SELECT CAST(substr(c1, 1, 4) AS INTEGER) AS anio, {_number_sql('c2')} AS pib_musd, {_number_sql('c3')} AS poblacion,
       {_number_sql('c4')} AS pib_percapita, {_number_sql('c5')} AS variacion_pct
FROM (SELECT {_cell_sql(1)} AS c1, {_cell_sql(2)} AS c2, {_cell_sql(3)} AS c3, {_cell_sql(4)} AS c4, {_cell_sql(5)} AS c5
      FROM sheet_rows WHERE source_file = 'pib_per_capita.xlsx' AND row_no > 9)
WHERE regexp_full_match(c1, '[0-9]{{4}}(\\s*\\(p\\))?')
"""

CLEAN_NOMINAL_GDP_SQL = f"""
SELECT fecha, CAST(year(fecha) AS INTEGER) AS anio, v AS pib_percapita_nominal_usd
FROM (SELECT {_date_sql(_cell_sql(1))} AS fecha, {_number_sql(f"replace({_cell_sql(2)}, ',', '.')")} AS v
      FROM sheet_rows WHERE source_file = 'pib_nominal.csv' AND row_no >= 1)
WHERE fecha IS NOT NULL AND v IS NOT NULL
"""

CLEAN_EXPECTATIONS_SQL = f"""
SELECT fecha, iee_global, iee_comercio, iee_construccion, iee_manufactura, iee_servicios
FROM (
    SELECT {_date_sql(_cell_sql(1))} AS fecha,
           {', '.join(f"CASE WHEN {_number_sql(_cell_sql(i + 2))} BETWEEN 0 AND 200 THEN {_number_sql(_cell_sql(i + 2))} END AS {c}"
                      for i, c in enumerate(INDEX_COLUMNS))},
           row_number() OVER (PARTITION BY {_date_sql(_cell_sql(1))} ORDER BY row_no) AS n
    FROM sheet_rows WHERE source_file = 'iee.xlsx' AND row_no > 7)
WHERE fecha IS NOT NULL AND n = 1
"""

CLEAN_LABOUR_SURVEY_SQL = f"""
SELECT fecha, CAST(year(fecha) AS INTEGER) AS anio, encuesta, periodo, indicador, total_nacional, total_urbana, total_rural
FROM (
    SELECT *, CASE WHEN m > 0 AND regexp_full_match(y, '[0-9]{{1,4}}')
                   THEN make_date(CAST(y AS INTEGER) + CASE WHEN CAST(y AS INTEGER) <= 30 THEN 2000 ELSE 1900 END, m, 1)
              END AS fecha
    FROM (
        SELECT {_cell_sql(1)} AS encuesta, {_cell_sql(2)} AS periodo, {_cell_sql(3)} AS indicador,
               {_number_sql(_cell_sql(4))} AS total_nacional, {_number_sql(_cell_sql(5))} AS total_urbana,
               {_number_sql(_cell_sql(6))} AS total_rural,
               list_position(['ene', 'feb', 'mar', 'abr', 'may', 'jun', 'jul', 'ago', 'sep', 'oct', 'nov', 'dic'],
                             lower(substr({_cell_sql(2)}, 1, 3))) AS m,
               string_split(lower({_cell_sql(2)}), '-')[-1] AS y
        FROM sheet_rows WHERE source_file = 'enemdu_tasas.xlsx' AND row_no >= 2))
WHERE indicador IS NOT NULL
"""
