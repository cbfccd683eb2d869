"""Expanders: current envelope records of each indicator turned into typed fact rows.

Each expander filters the current envelope to its indicators, parses the payload once with
`from_json` against a schema of just the keys it reads (absent and JSON-null keys alike become
NULL), validates kinds, and sets rejected records aside with a reason. Accepted records are then
reduced to one row per fact key: "the first record in dato_clave order sets a column" is a `min_by`,
"the last sets it" a `max_by`, both of which combine map-side, so a key repeated many times never
gathers its records in one task.

Internal builders return extra `__`-prefixed geography columns that the dimension builders use;
the public functions select the published columns.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from cordillera.functions.dates import parse_calendar_date, safe_make_date
from cordillera.functions.numbers import NUMBER_PATTERN, round_half_up
from cordillera.functions.text import fold_accents, pad_code, strip, title_case
from cordillera.plans.envelope import current_envelope, written_envelope
from cordillera.tables import read_table

# Province name (as folded upper-case text) to two-digit province code; unknown names map to 90.
DEFAULT_PROVINCE_CODES = {
    "AZUAY": "01", "BOLIVAR": "02", "CAÑAR": "03", "CARCHI": "04", "COTOPAXI": "05", "CHIMBORAZO": "06",
    "EL ORO": "07", "ESMERALDAS": "08", "GUAYAS": "09", "IMBABURA": "10", "LOJA": "11", "LOS RIOS": "12",
    "MANABI": "13", "MORONA SANTIAGO": "14", "NAPO": "15", "PASTAZA": "16", "PICHINCHA": "17",
    "TUNGURAHUA": "18", "SUCUMBIOS": "19", "GALAPAGOS": "20", "ORELLANA": "21", "ZAMORA CHINCHIPE": "22",
    "SANTO DOMINGO DE LOS TSACHILAS": "23", "SANTA ELENA": "24", "ZONA EN ESTUDIO": "90",
}
UNKNOWN_PROVINCE = "90"

GDP_INDICATORS = ["PIB_REAL_PER_CAPITA", "PIB_NOMINAL_PER_CAPITA"]
GEOGRAPHIC_INDICATORS = ["VAB_CANTONAL_CIIU", "CENSO_RAMA_ACTIVIDAD", "CENSO_GRUPO_OCUPACION", "MINEDUC_AMIE_COSTA", "SUPERCIAS_DIRECTORIO"]

INTEGER_PATTERN = r"^-?[0-9]+$"
ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


# ---------------------------------------------------------------- payload helpers

def _text_paths(schema: StructType, prefix: str = "") -> list[str]:
    paths = []
    for field in schema.fields:
        if isinstance(field.dataType, StructType):
            paths += _text_paths(field.dataType, f"{prefix}{field.name}.")
        elif isinstance(field.dataType, StringType):
            paths.append(prefix + field.name)
    return paths


def _records(current: DataFrame, indicators: list[str], schema: str, objects: tuple[str, ...] = ()) -> DataFrame:
    """Parsed payloads `j` of the indicators. `__kind` says what is wrong where the payload, or a value present
    at one of the paths `objects`, is not a JSON object, or where a single value is an object or a list.

    An object under a text field is read as its JSON text. A text may look the same, so the few values that begin with a
    bracket are looked up again as VARIANT, which remembers the kind."""
    # As the output of a generator, a payload is parsed once; filters on a plain column would each parse it again.
    rows = current.filter(F.col("indicador").isin(*indicators)).select(
        "indicador", "dato_clave", "fecha_extraccion", "datos_json", F.explode(F.array(F.from_json("datos_json", schema))).alias("j"))
    payload = F.try_parse_json("datos_json")
    values = F.array(*[F.struct(F.lit(f"$.{path}").alias("path"), F.substring(f"j.{path}", 1, 1).alias("head"))
                       for path in _text_paths(StructType.fromDDL(schema))])
    nested = F.get(F.filter(values, lambda v: F.when(v["head"].isin("{", "["), F.schema_of_variant(
        F.try_variant_get(payload, v["path"], "variant")).rlike("^(OBJECT|ARRAY)"))), 0)["path"]
    kind = _reason(
        (~F.regexp_replace("datos_json", r"^\s+", "").startswith("{"), "datos_json no es objeto"),
        *[(F.col(f"j.{path}").isNull() & F.get_json_object("datos_json", f"$.{path}").isNotNull(), f"{path} no es objeto")
          for path in objects])
    return rows.withColumn("__kind", F.coalesce(kind, F.concat(F.substring(nested, 3, 1000), F.lit(" no es valor simple")))).drop("datos_json")


def _text(c: Column) -> Column:
    return strip(c)


def _bad_number(c: Column) -> Column:
    """Present but not a number or numeric text."""
    return c.isNotNull() & ~_text(c).rlike(NUMBER_PATTERN)


def _bad_integer(c: Column) -> Column:
    return c.isNotNull() & ~_text(c).rlike(INTEGER_PATTERN)


def _int(c: Column) -> Column:
    return F.when(_text(c).rlike(INTEGER_PATTERN), _text(c).try_cast("bigint"))


def _rounded(c: Column, scale: int, precision: int) -> Column:
    return round_half_up(_text(c), scale, precision)


def _reason(*checks: tuple[Column, str]) -> Column:
    """The first failing check's reason, or NULL when the record is accepted."""
    return F.coalesce(*[F.when(bad, F.lit(reason)) for bad, reason in checks])


def _split(df: DataFrame, reason: Column) -> tuple[DataFrame, DataFrame]:
    tagged = df.withColumn("__motivo", F.coalesce("__kind", reason)).drop("__kind")
    accepted = tagged.filter(F.col("__motivo").isNull()).drop("__motivo")
    rejected = tagged.filter(F.col("__motivo").isNotNull()).select(
        "indicador", "dato_clave", F.col("__motivo").alias("motivo"))
    return accepted, rejected


def _entries(values: Column) -> Column:
    """The entries of a parsed JSON object that are not null."""
    return F.map_filter(values, lambda _, v: v.isNotNull())


def lookup_province(df: DataFrame, raw: Column, out: str, table: Mapping[str, str] | None = None) -> DataFrame:
    """Add `out`: the code of the folded raw name; NULL or unmatched names give 90.

    The table is a small parameter, so its folded names and its codes become part of the expression: no join, no shuffle.
    """
    table = DEFAULT_PROVINCE_CODES if table is None else table
    names, codes = F.array(*[fold_accents(F.lit(name)) for name in table]), F.array(*map(F.lit, table.values()))
    place = F.array_position(names, fold_accents(F.coalesce(raw, F.lit("")))).cast("int")
    return df.withColumn(out, F.coalesce(F.get(codes, place - 1), F.lit(UNKNOWN_PROVINCE)))


def _first_last(df: DataFrame, key: list[str], first: list[str], last: list[str]) -> DataFrame:
    """Per fact key: `first` columns from the smallest dato_clave, `last` from the largest."""
    aggs = []
    if first:
        aggs.append(F.min_by(F.struct(*first), "dato_clave").alias("__f"))
    if last:
        aggs.append(F.max_by(F.struct(*last), "dato_clave").alias("__l"))
    reduced = df.groupBy(*key).agg(*aggs)
    return reduced.select(*key, *[F.col(f"__f.{c}").alias(c) for c in first], *[F.col(f"__l.{c}").alias(c) for c in last])


# ---------------------------------------------------------------- oil price and country risk

OIL_INDICATORS = ["PRECIO_PETROLEO_WTI", "RIESGO_PAIS"]


def oil_records(current: DataFrame) -> tuple[DataFrame, DataFrame]:
    rec = _records(current, OIL_INDICATORS, "fecha_fiscal string, valor string")
    fecha_text = _text(F.col("j.fecha_fiscal"))
    fecha = F.when(fecha_text.rlike(ISO_DATE_PATTERN), F.try_to_date(fecha_text, "yyyy-MM-dd"))
    typed = rec.select("indicador", "dato_clave", "fecha_extraccion", "__kind", fecha.alias("fecha"),
                       F.col("j.fecha_fiscal").alias("__fecha_raw"), F.col("j.valor").alias("__valor"))
    reason = _reason(
        (F.col("__fecha_raw").isNull(), "fecha_fiscal ausente"),
        (F.col("fecha").isNull(), "fecha_fiscal no es fecha ISO"),
        (_bad_number(F.col("__valor")), "valor no numerico"),
    )
    return _split(typed, reason)


def expand_oil_risk(current: DataFrame) -> DataFrame:
    """One row per date: last WTI price (4 decimals) and last spread (truncated) by dato_clave."""
    accepted, _ = oil_records(current)
    value = F.coalesce(_text(F.col("__valor")).try_cast("decimal(38,12)"), F.lit(0).cast("decimal(38,12)"))
    is_wti = F.col("indicador") == "PRECIO_PETROLEO_WTI"
    per_date = accepted.groupBy("fecha").agg(
        F.max_by(F.round(value, 4), F.when(is_wti, F.col("dato_clave"))).alias("precio_wti"),
        F.max_by(value.try_cast("int"), F.when(~is_wti, F.col("dato_clave"))).alias("riesgo_pais_pb"),
        F.max_by("fecha_extraccion", F.struct("indicador", "dato_clave")).alias("fecha_extraccion"),
    )
    return per_date.select(
        "fecha", F.col("precio_wti").try_cast("decimal(10,4)").alias("precio_wti"),
        F.col("riesgo_pais_pb").cast("int"), "fecha_extraccion",
    )


def oil_risk_rejects(current: DataFrame) -> DataFrame:
    return oil_records(current)[1]


# ---------------------------------------------------------------- business expectations

IEE_METRICS = {"iee_global": "iee_global", "iee_comercio": "comercio", "iee_construccion": "construccion",
               "iee_manufactura": "manufactura", "iee_servicios": "servicios"}


def expectation_records(current: DataFrame) -> tuple[DataFrame, DataFrame]:
    schema = ("periodo_fiscal string, fecha_publicacion string, metricas struct<"
              + ", ".join(f"{k} string" for k in IEE_METRICS.values()) + ">")
    rec = _records(current, ["BCE_IEE_GLOBAL"], schema, ("metricas",))
    periodo = F.col("j.periodo_fiscal")
    source = F.when(periodo.isNull() | (periodo == ""), F.col("j.fecha_publicacion")).otherwise(periodo)
    typed = rec.select(
        "indicador", "dato_clave", "fecha_extraccion", "__kind", source.alias("__fecha_raw"),
        parse_calendar_date(_text(source)).alias("fecha"),
        *[F.col(f"j.metricas.{src}").alias(f"__{dst}") for dst, src in IEE_METRICS.items()],
    )
    reason = _reason(
        (F.col("__fecha_raw").isNull() | (F.col("__fecha_raw") == ""), "sin periodo_fiscal ni fecha_publicacion"),
        (F.col("fecha").isNull(), "fecha no reconocible"),
        *[(_bad_number(F.col(f"__{dst}")), f"metricas.{src} no numerico") for dst, src in IEE_METRICS.items()],
    )
    return _split(typed, reason)


def expand_expectations(current: DataFrame) -> DataFrame:
    """One row per month; the last record of a date sets every index (2 decimals)."""
    accepted, _ = expectation_records(current)
    typed = accepted.select("fecha", "dato_clave", "fecha_extraccion",
                            *[_rounded(F.col(f"__{dst}"), 2, 6).alias(dst) for dst in IEE_METRICS])
    return _first_last(typed, ["fecha"], [], [*IEE_METRICS, "fecha_extraccion"])


# ---------------------------------------------------------------- GDP

def _year_of(*candidates: Column, default: int = 2000) -> tuple[Column, Column]:
    """(year, bad) from the first present candidate; it must be an integer or digits-only text."""
    raw = F.coalesce(*candidates)
    bad = raw.isNotNull() & ~_text(raw).rlike(r"^[0-9]+$")
    year = F.coalesce(_int(raw), F.lit(default).cast("bigint"))
    return year, bad


def gdp_records(current: DataFrame, indicator: str, measures: dict[str, str]) -> tuple[DataFrame, DataFrame]:
    schema = "anio_fiscal string, anio string, " + ", ".join(f"{src} string" for src in measures.values())
    rec = _records(current, [indicator], schema)
    year, bad_year = _year_of(F.col("j.anio_fiscal"), F.col("j.anio"))
    typed = rec.select(
        "indicador", "dato_clave", "fecha_extraccion", "__kind", bad_year.alias("__bad_year"),
        safe_make_date(year, F.lit(1), F.lit(1)).alias("fecha"),
        *[F.col(f"j.{src}").alias(f"__{dst}") for dst, src in measures.items()],
    )
    reason = _reason(
        (F.col("__bad_year"), "anio no entero"),
        (F.col("fecha").isNull(), "anio fuera de rango"),
        *[(_bad_number(F.col(f"__{dst}")), f"{src} no numerico") for dst, src in measures.items()],
    )
    return _split(typed, reason)


REAL_GDP_MEASURES = {"pib_musd": "pib_real_millones", "poblacion": "poblacion_total",
                     "pib_percapita": "pib_pc_real_usd", "variacion_pct": "tasa_variacion_anual"}
NOMINAL_GDP_MEASURES = {"pib_percapita_nominal_usd": "pib_pc_nominal_usd"}
REAL_GDP_TYPES = {"pib_musd": (4, 14), "poblacion": (4, 14), "pib_percapita": (4, 12), "variacion_pct": (4, 8)}


def expand_gdp_real(current: DataFrame) -> DataFrame:
    """One row per year of real GDP; the last record of a year sets every column."""
    accepted, _ = gdp_records(current, "PIB_REAL_PER_CAPITA", REAL_GDP_MEASURES)
    typed = accepted.select("fecha", "dato_clave", "fecha_extraccion",
                            *[_rounded(F.col(f"__{c}"), s, p).alias(c) for c, (s, p) in REAL_GDP_TYPES.items()])
    return _first_last(typed, ["fecha"], [], [*REAL_GDP_MEASURES, "fecha_extraccion"])


def expand_gdp_nominal(current: DataFrame) -> DataFrame:
    """One row per year of nominal per-capita GDP (2 decimals)."""
    accepted, _ = gdp_records(current, "PIB_NOMINAL_PER_CAPITA", NOMINAL_GDP_MEASURES)
    typed = accepted.select("fecha", "dato_clave", "fecha_extraccion",
                            _rounded(F.col("__pib_percapita_nominal_usd"), 2, 12).alias("pib_percapita_nominal_usd"))
    return _first_last(typed, ["fecha"], [], ["pib_percapita_nominal_usd", "fecha_extraccion"])


# ---------------------------------------------------------------- labour survey

LABOUR_METRICS = ["nacional_total", "area_urbana", "area_rural", "sexo_hombre", "sexo_mujer"]


def labour_records(current: DataFrame) -> tuple[DataFrame, DataFrame]:
    schema = ("anio_fiscal string, mes_fiscal string, periodo_original string, nombre_indicador string, "
              "metricas struct<" + ", ".join(f"{m} string" for m in LABOUR_METRICS) + ">")
    rec = _records(current, ["INEC_ENEMDU_POBLACIONES"], schema, ("metricas",))
    year = F.coalesce(_int(F.col("j.anio_fiscal")), F.lit(2000).cast("bigint"))
    month = F.coalesce(_int(F.col("j.mes_fiscal")), F.lit(1).cast("bigint"))
    typed = rec.select(
        "indicador", "dato_clave", "fecha_extraccion", "__kind",
        _bad_integer(F.col("j.anio_fiscal")).alias("__bad_year"),
        _bad_integer(F.col("j.mes_fiscal")).alias("__bad_month"),
        safe_make_date(year, month, F.lit(1)).alias("fecha"),
        F.col("j.periodo_original").alias("periodo_original"),
        F.col("j.nombre_indicador").alias("nombre_indicador"),
        *[F.col(f"j.metricas.{m}").alias(f"__{m}") for m in LABOUR_METRICS],
    )
    reason = _reason(
        (F.col("__bad_year"), "anio_fiscal no entero"),
        (F.col("__bad_month"), "mes_fiscal no entero"),
        (F.col("fecha").isNull(), "anio_fiscal y mes_fiscal no forman fecha"),
        (F.col("nombre_indicador").isNull(), "nombre_indicador ausente"),
        *[(_bad_number(F.col(f"__{m}")), f"metricas.{m} no numerico") for m in LABOUR_METRICS],
    )
    return _split(typed, reason)


def expand_labour_survey(current: DataFrame) -> DataFrame:
    """One row per (month, indicator name); the first record sets the period label and by-sex values."""
    accepted, _ = labour_records(current)
    typed = accepted.select("fecha", "nombre_indicador", "dato_clave", "fecha_extraccion", "periodo_original",
                            *[_rounded(F.col(f"__{m}"), 2, 14).alias(m) for m in LABOUR_METRICS])
    out = _first_last(typed, ["fecha", "nombre_indicador"], ["periodo_original", "sexo_hombre", "sexo_mujer"],
                      ["nacional_total", "area_urbana", "area_rural", "fecha_extraccion"])
    return out.select("fecha", "nombre_indicador", "periodo_original", *LABOUR_METRICS, "fecha_extraccion")


# ---------------------------------------------------------------- canton value added

def value_added_records(current: DataFrame) -> tuple[DataFrame, DataFrame]:
    schema = ("anio string, provincia string, codigo_provincia string, canton string, codigo_canton string, "
              "sectores map<string,string>")
    rec = _records(current, ["VAB_CANTONAL_CIIU"], schema, ("sectores",))
    sectors = _entries(F.col("j.sectores"))
    typed = rec.select(
        "indicador", "dato_clave", "fecha_extraccion", "__kind",
        _bad_integer(F.col("j.anio")).alias("__bad_year"),
        F.when(F.col("j.anio").isNotNull(), safe_make_date(_int(F.col("j.anio")), F.lit(1), F.lit(1))).alias("fecha"),
        F.col("j.anio").alias("__anio"),
        pad_code(F.coalesce(F.col("j.codigo_provincia"), F.lit("00")), 2).alias("cod_provincia"),
        F.when(F.col("j.codigo_canton").isNotNull(), pad_code(F.col("j.codigo_canton"), 4)).alias("cod_canton"),
        F.col("j.provincia").alias("__prov_raw"),
        F.col("j.canton").alias("__canton_raw"),
        sectors.alias("__sectores"),
    )
    reason = _reason(
        (F.col("__bad_year"), "anio no entero"),
        (F.col("__anio").isNotNull() & F.col("fecha").isNull(), "anio fuera de rango"),
        (F.coalesce(F.exists(F.map_values("__sectores"), lambda v: _bad_number(v)), F.lit(False)),
         "sectores con valor no numerico"),
    )
    return _split(typed, reason)


def value_added_rows(current: DataFrame) -> DataFrame:
    accepted, _ = value_added_records(current)
    exploded = accepted.select(
        "fecha", "cod_provincia", "cod_canton", "dato_clave", "fecha_extraccion", "__prov_raw", "__canton_raw",
        F.explode(F.coalesce(F.col("__sectores"), F.create_map().cast("map<string,string>"))).alias("sector", "__v"),
    )
    typed = exploded.withColumn("vab_miles_usd", _rounded(F.col("__v"), 4, 16))
    return _first_last(
        typed, ["fecha", "cod_provincia", "cod_canton", "sector"], [],
        ["vab_miles_usd", "fecha_extraccion", "__prov_raw", "__canton_raw"],
    )


def expand_value_added(current: DataFrame) -> DataFrame:
    """One row per (year, province, canton, sector); NULL year and canton code match NULL."""
    return value_added_rows(current).select(
        "fecha", "cod_provincia", "cod_canton", "sector", "vab_miles_usd", "fecha_extraccion")


# ---------------------------------------------------------------- employment matrix

def employment_records(current: DataFrame) -> tuple[DataFrame, DataFrame]:
    schema = "anio string, codigo_cie string, seccion string, industria string, valor string, unidad string"
    rec = _records(current, ["MATRIZ_EMPLEO_VAB", "MATRIZ_EMPLEO_TOTAL"], schema)
    digits = F.regexp_replace(F.coalesce(F.col("j.anio"), F.lit("")), "[^0-9]", "")
    year = F.when(digits == "", F.lit(2000).cast("bigint")).otherwise(digits.try_cast("bigint"))
    typed = rec.select(
        "indicador", "dato_clave", "fecha_extraccion", "__kind",
        safe_make_date(year, F.lit(1), F.lit(1)).alias("fecha"),
        F.col("j.codigo_cie").alias("codigo_cie"),
        F.when(F.col("indicador") == "MATRIZ_EMPLEO_VAB", F.lit("VAB")).otherwise(F.lit("EMPLEO_TOTAL")).alias("tipo"),
        F.col("j.seccion").alias("seccion"),
        F.col("j.industria").alias("industria"),
        F.col("j.valor").alias("__valor"),
        F.col("j.unidad").alias("unidad"),
    )
    reason = _reason(
        (F.col("fecha").isNull(), "anio fuera de rango"),
        (F.col("codigo_cie").isNull(), "codigo_cie ausente"),
        (_bad_number(F.col("__valor")), "valor no numerico"),
    )
    return _split(typed, reason)


def expand_employment_matrix(current: DataFrame) -> DataFrame:
    """One row per (year, industry code, measure type); first record sets labels, last the value."""
    accepted, _ = employment_records(current)
    typed = accepted.withColumn("valor", _rounded(F.col("__valor"), 2, 16))
    out = _first_last(typed, ["fecha", "codigo_cie", "tipo"], ["seccion", "industria", "unidad"],
                      ["valor", "fecha_extraccion"])
    return out.select("fecha", "codigo_cie", "tipo", "seccion", "industria", "valor", "unidad", "fecha_extraccion")


# ---------------------------------------------------------------- census

def census_records(current: DataFrame, indicator: str, entries_key: str) -> tuple[DataFrame, DataFrame]:
    schema = (f"provincia string, codigo_provincia string, canton string, sexo string, rango_edad string, "
              f"{entries_key} map<string,string>")
    rec = _records(current, [indicator], schema, (entries_key,))
    typed = rec.select(
        "indicador", "dato_clave", "fecha_extraccion", "__kind",
        F.col("j.provincia").alias("__prov_raw"),
        F.col("j.codigo_provincia").alias("__cod_raw"),
        F.col("j.canton").alias("__canton_raw"),
        fold_accents(F.col("j.canton")).alias("canton"),
        F.col("j.sexo").alias("sexo"),
        F.col("j.rango_edad").alias("rango_edad"),
        _entries(F.col(f"j.{entries_key}")).alias("__entries"),
    )
    reason = _reason(
        (F.coalesce(F.exists(F.map_values("__entries"), lambda v: _int(v).try_cast("int").isNull()), F.lit(False)),
         f"{entries_key} con conteo no entero"),
    )
    accepted, rejected = _split(typed, reason)
    with_code = lookup_province(accepted, F.col("__prov_raw"), "__cod_lookup")
    accepted = with_code.withColumn(
        "cod_provincia",
        F.when(F.col("__cod_raw").isNotNull(), pad_code(F.col("__cod_raw"), 2)).otherwise(F.col("__cod_lookup")),
    ).drop("__cod_lookup")
    return accepted, rejected


def census_rows(current: DataFrame, indicator: str, entries_key: str, name: str, count: str) -> DataFrame:
    accepted, _ = census_records(current, indicator, entries_key)
    exploded = accepted.select(
        "cod_provincia", "canton", "sexo", "rango_edad", "dato_clave", "fecha_extraccion", "__prov_raw",
        "__canton_raw",
        F.explode(F.coalesce(F.col("__entries"), F.create_map().cast("map<string,string>"))).alias(name, "__v"),
    )
    typed = exploded.withColumn(count, _int(F.col("__v")).try_cast("int"))
    out = _first_last(typed, ["cod_provincia", "canton", "sexo", "rango_edad", name], [],
                      [count, "fecha_extraccion", "__prov_raw", "__canton_raw"])
    return out.withColumn("anio_censo", F.lit(2022).cast("int"))


def expand_census_activity(current: DataFrame) -> DataFrame:
    """One row per (province, canton, sex, age band, activity) of the 2022 census."""
    out = census_rows(current, "CENSO_RAMA_ACTIVIDAD", "ramas_actividad", "rama_actividad", "personas_ocupadas")
    return out.select("cod_provincia", "canton", "sexo", "rango_edad", "rama_actividad", "personas_ocupadas",
                      "anio_censo", "fecha_extraccion")


def expand_census_occupation(current: DataFrame) -> DataFrame:
    """One row per (province, canton, sex, age band, occupation group) of the 2022 census."""
    out = census_rows(current, "CENSO_GRUPO_OCUPACION", "grupos_ocupacion", "grupo_ocupacion", "personas")
    return out.select("cod_provincia", "canton", "sexo", "rango_edad", "grupo_ocupacion", "personas",
                      "anio_censo", "fecha_extraccion")


# ---------------------------------------------------------------- schools

SCHOOL_FIELDS = ["amie", "nombre", "zona", "provincia", "cod_provincia", "canton", "cod_canton", "parroquia",
                 "nivel_educacion", "sostenimiento"]


def _inst(field: str) -> Column:
    return F.col(f"j.institucion.{field}")


def _nonzero_int(c: Column) -> Column:
    return F.when(c != 0, c).try_cast("int")


def school_records(current: DataFrame) -> tuple[DataFrame, DataFrame]:
    schema = ("periodo_lectivo string, anio_base string, institucion struct<"
              + ", ".join(f"{f} string" for f in SCHOOL_FIELDS)
              + ">, estudiantes_resumen struct<total_estudiantes string>, "
              "estudiantes_detallado struct<bachillerato_3er_ano struct<h string, m string>>")
    rec = _records(current, ["MINEDUC_AMIE_COSTA"], schema, (
        "institucion", "estudiantes_resumen", "estudiantes_detallado", "estudiantes_detallado.bachillerato_3er_ano"))
    h = F.col("j.estudiantes_detallado.bachillerato_3er_ano.h")
    m = F.col("j.estudiantes_detallado.bachillerato_3er_ano.m")
    total = F.col("j.estudiantes_resumen.total_estudiantes")
    typed = rec.select(
        "indicador", "dato_clave", "fecha_extraccion", "__kind",
        _inst("amie").alias("amie"),
        F.col("j.periodo_lectivo").alias("periodo_lectivo"),
        F.col("j.anio_base").alias("__anio_base"),
        pad_code(F.coalesce(_inst("cod_provincia"), F.lit("00")), 2).alias("cod_provincia"),
        F.when(_inst("cod_canton").isNotNull() & (_inst("cod_canton") != ""), pad_code(_inst("cod_canton"), 4)).alias("cod_canton"),
        _inst("provincia").alias("provincia"),
        _inst("canton").alias("canton"),
        _inst("nombre").alias("nombre_institucion"),
        _inst("zona").alias("zona"),
        _inst("parroquia").alias("parroquia"),
        _inst("nivel_educacion").alias("nivel_educacion"),
        _inst("sostenimiento").alias("sostenimiento"),
        total.alias("__total"), h.alias("__h"), m.alias("__m"),
    )
    reason = _reason(
        (F.col("amie").isNull(), "institucion.amie ausente"),
        (F.col("periodo_lectivo").isNull(), "periodo_lectivo ausente"),
        (_bad_integer(F.col("__anio_base")), "anio_base no entero"),
        (_bad_integer(F.col("__total")), "total_estudiantes no entero"),
        (_bad_integer(F.col("__h")), "bachillerato_3er_ano.h no entero"),
        (_bad_integer(F.col("__m")), "bachillerato_3er_ano.m no entero"),
    )
    return _split(typed, reason)


def school_rows(current: DataFrame) -> DataFrame:
    accepted, _ = school_records(current)
    h = F.coalesce(_int(F.col("__h")), F.lit(0).cast("bigint"))
    m = F.coalesce(_int(F.col("__m")), F.lit(0).cast("bigint"))
    typed = accepted.select(
        "amie", "periodo_lectivo", "dato_clave", "fecha_extraccion",
        _int(F.col("__anio_base")).try_cast("int").alias("anio_base"),
        "cod_provincia", "cod_canton", "provincia", "canton", "nombre_institucion", "zona", "parroquia",
        "nivel_educacion", "sostenimiento",
        _int(F.col("__total")).try_cast("int").alias("total_estudiantes"),
        _nonzero_int(h + m).alias("bach3_total"), _nonzero_int(m).alias("bach3_femenino"), _nonzero_int(h).alias("bach3_masculino"),
    )
    first = ["anio_base", "cod_provincia", "cod_canton", "provincia", "canton", "nombre_institucion", "zona",
             "parroquia", "nivel_educacion", "sostenimiento"]
    last = ["total_estudiantes", "bach3_total", "bach3_femenino", "bach3_masculino", "fecha_extraccion"]
    return _first_last(typed, ["amie", "periodo_lectivo"], first, last)


def expand_schools(current: DataFrame) -> DataFrame:
    """One row per (school, school year) with enrolment and final-year secondary counts by sex."""
    return school_rows(current).select(
        "amie", "periodo_lectivo", "anio_base", "cod_provincia", "cod_canton", "provincia", "canton",
        "nombre_institucion", "zona", "parroquia", "nivel_educacion", "sostenimiento", "total_estudiantes",
        "bach3_total", "bach3_femenino", "bach3_masculino", "fecha_extraccion",
    )


# ---------------------------------------------------------------- companies

def company_records(current: DataFrame, table: Mapping[str, str] | None = None) -> tuple[DataFrame, DataFrame]:
    schema = ("periodo_reporte string, "
              "empresa_metadata struct<expediente string, ruc string, nombre string, situacion_legal string, "
              "tipo_compania string>, ubicacion struct<provincia string, canton string>, "
              "financiero_ciiu struct<ciiu_nivel1 string, ciiu_nivel6 string, capital_suscrito string, "
              "ultimo_balance_anio string>")
    rec = _records(current, ["SUPERCIAS_DIRECTORIO"], schema, ("empresa_metadata", "ubicacion", "financiero_ciiu"))
    expediente = F.col("j.empresa_metadata.expediente")
    balance = _text(F.col("j.financiero_ciiu.ultimo_balance_anio"))
    provincia = F.col("j.ubicacion.provincia")
    nombre = F.col("j.empresa_metadata.nombre")
    typed = rec.select(
        "indicador", "dato_clave", "fecha_extraccion", "__kind",
        F.coalesce(_int(expediente), F.when(expediente.isNull(), F.lit(0).cast("bigint"))).alias("expediente"),
        F.col("j.periodo_reporte").alias("periodo_reporte"),
        provincia.alias("__prov_raw"),
        F.when(provincia.isNull() | (provincia == ""), F.lit("Sin Dato")).otherwise(title_case(provincia)).alias("provincia"),
        F.col("j.ubicacion.canton").alias("__canton_raw"),
        title_case(F.col("j.ubicacion.canton")).alias("canton"),
        F.col("j.empresa_metadata.ruc").alias("ruc"),
        F.when(nombre != "", title_case(nombre)).alias("nombre"),
        F.col("j.empresa_metadata.situacion_legal").alias("situacion_legal"),
        F.col("j.empresa_metadata.tipo_compania").alias("tipo_compania"),
        F.col("j.financiero_ciiu.ciiu_nivel1").alias("ciiu_nivel1"),
        F.col("j.financiero_ciiu.ciiu_nivel6").alias("ciiu_nivel6"),
        F.col("j.financiero_ciiu.capital_suscrito").alias("__capital"),
        F.when(balance.rlike(r"^[0-9]+$"), balance.try_cast("int")).alias("ultimo_balance_anio"),
    )
    reason = _reason(
        (F.col("expediente").isNull(), "empresa_metadata.expediente no entero"),
        (F.col("periodo_reporte").isNull(), "periodo_reporte ausente"),
        (_bad_number(F.col("__capital")), "capital_suscrito no numerico"),
    )
    accepted, rejected = _split(typed, reason)
    return lookup_province(accepted, F.col("__prov_raw"), "cod_provincia", table), rejected


def company_rows(current: DataFrame, table: Mapping[str, str] | None = None) -> DataFrame:
    accepted, _ = company_records(current, table)
    typed = accepted.withColumn("capital_suscrito", _rounded(F.col("__capital"), 2, 16))
    first = ["ruc", "nombre", "tipo_compania", "ciiu_nivel1", "ciiu_nivel6", "capital_suscrito", "ultimo_balance_anio"]
    last = ["cod_provincia", "provincia", "canton", "situacion_legal", "fecha_extraccion", "__prov_raw", "__canton_raw"]
    return _first_last(typed, ["expediente", "periodo_reporte"], first, last)


def expand_companies(current: DataFrame, table: Mapping[str, str] | None = None) -> DataFrame:
    """One row per (company file number, report period) with province code, status and capital."""
    return company_rows(current, table).select(
        "expediente", "periodo_reporte", "cod_provincia", "provincia", "canton", "ruc", "nombre", "situacion_legal",
        "tipo_compania", "ciiu_nivel1", "ciiu_nivel6", "capital_suscrito", "ultimo_balance_anio", "fecha_extraccion",
    )


# ---------------------------------------------------------------- rejects and the province lookup

def payload_rejects(current: DataFrame) -> DataFrame:
    """Current records of the eleven non-price indicators that their expander rejects, with a reason."""
    parts = [
        expectation_records(current)[1],
        gdp_records(current, "PIB_REAL_PER_CAPITA", REAL_GDP_MEASURES)[1],
        gdp_records(current, "PIB_NOMINAL_PER_CAPITA", NOMINAL_GDP_MEASURES)[1],
        labour_records(current)[1],
        value_added_records(current)[1],
        employment_records(current)[1],
        census_records(current, "CENSO_RAMA_ACTIVIDAD", "ramas_actividad")[1],
        census_records(current, "CENSO_GRUPO_OCUPACION", "grupos_ocupacion")[1],
        school_records(current)[1],
        company_records(current)[1],
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def province_code_lookup(current: DataFrame, directory: DataFrame,
                         table: Mapping[str, str] | None = None) -> DataFrame:
    """Every raw province spelling in company payloads and the company register, with its code."""
    payload = _records(current, ["SUPERCIAS_DIRECTORIO"], "ubicacion struct<provincia string>").select(
        F.coalesce(F.col("j.ubicacion.provincia"), F.lit("")).alias("provincia_raw"))
    register = directory.select(F.coalesce(F.col("provincia"), F.lit("")).alias("provincia_raw"))
    spellings = payload.unionByName(register).distinct()
    coded = lookup_province(spellings, F.col("provincia_raw"), "cod_provincia", table)
    return coded.select("provincia_raw", fold_accents("provincia_raw").alias("provincia_folded"), "cod_provincia")


# ---------------------------------------------------------------- folder-level entry points

def _current(spark: SparkSession, folder: str) -> DataFrame:
    return current_envelope(read_table(spark, folder, "envelope_log"))


def expand_oil_risk_at(spark: SparkSession, folder: str) -> DataFrame:
    return expand_oil_risk(_current(spark, folder))


def expand_expectations_at(spark: SparkSession, folder: str) -> DataFrame:
    return expand_expectations(_current(spark, folder))


def expand_gdp_real_at(spark: SparkSession, folder: str) -> DataFrame:
    return expand_gdp_real(_current(spark, folder))


def expand_gdp_nominal_at(spark: SparkSession, folder: str) -> DataFrame:
    return expand_gdp_nominal(_current(spark, folder))


def expand_labour_survey_at(spark: SparkSession, folder: str) -> DataFrame:
    return expand_labour_survey(_current(spark, folder))


def expand_value_added_at(spark: SparkSession, folder: str) -> DataFrame:
    return expand_value_added(_current(spark, folder))


def expand_employment_matrix_at(spark: SparkSession, folder: str) -> DataFrame:
    return expand_employment_matrix(_current(spark, folder))


def expand_census_activity_at(spark: SparkSession, folder: str) -> DataFrame:
    return expand_census_activity(_current(spark, folder))


def expand_census_occupation_at(spark: SparkSession, folder: str) -> DataFrame:
    return expand_census_occupation(_current(spark, folder))


def expand_schools_at(spark: SparkSession, folder: str) -> DataFrame:
    return expand_schools(_current(spark, folder))


def expand_companies_at(spark: SparkSession, folder: str) -> DataFrame:
    return expand_companies(_current(spark, folder))


def payload_rejects_at(spark: SparkSession, folder: str) -> DataFrame:
    return payload_rejects(written_envelope(read_table(spark, folder, "envelope_log")))


def province_code_lookup_at(spark: SparkSession, folder: str) -> DataFrame:
    return province_code_lookup(_current(spark, folder), read_table(spark, folder, "company_directory"))


def rejects_by_reason(current: DataFrame) -> DataFrame:
    """Rejected current records per indicator and reason, with their share of the indicator's records.

    A monitoring view of payload quality: which malformed values the extraction robot delivers, and
    how often, across all eleven fact-feeding indicators and the price and spread series.
    """
    rejects = payload_rejects(current).unionByName(oil_risk_rejects(current))
    counted = rejects.groupBy("indicador", "motivo").agg(F.count(F.lit(1)).cast("bigint").alias("registros"))
    totals = current.groupBy("indicador").agg(F.count(F.lit(1)).alias("__total"))
    share = F.round(F.try_divide(F.col("registros").cast("decimal(20,0)") * 100, F.col("__total").cast("decimal(20,0)")), 2)
    return counted.join(totals, "indicador").select(
        "indicador", "motivo", "registros", share.cast("decimal(5,2)").alias("pct_indicador"))


def rejects_by_reason_at(spark: SparkSession, folder: str) -> DataFrame:
    return rejects_by_reason(written_envelope(read_table(spark, folder, "envelope_log")))
