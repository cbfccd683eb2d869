"""Dashboard (gold) tables over the envelope facts, and fact-level reports.

The gold tables are small by construction: national series (one row per year, month or day of a
trailing window) or per-province summaries. Windows without a partition are used only after the data
has been reduced to that grain; the large inputs are reduced by aggregations that combine map-side.
Whole-table freshness stamps are one-row aggregates attached by broadcast.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cordillera.operators.stamps import attach_row
from cordillera.plans import facts
from cordillera.plans.dimensions import dim_geography, geographic_facts, geography_contributions
from cordillera.plans.envelope import current_envelope, written_envelope
from cordillera.tables import read_table


def _as_of(as_of: dt.date | str | None) -> Column:
    return F.current_date() if as_of is None else F.lit(as_of).cast("date")


def _pct(numerator: Column, denominator: Column, scale: int = 2, precision: int = 20) -> Column:
    """Rounded half away from zero in decimal arithmetic; NULL on a zero or NULL denominator."""
    return F.round(F.try_divide(numerator, denominator), scale).try_cast(f"decimal({precision},{scale})")


def cycle_label(growth: Column) -> Column:
    """Business-cycle band of an annual growth rate, first match wins."""
    return (F.when(growth.isNull(), F.lit(None).cast("string"))
            .when(growth > 2, "Crecimiento fuerte")
            .when(growth > 0, "Crecimiento moderado")
            .when(growth == 0, "Estancamiento")
            .otherwise("Contracción"))


def sentiment_label(index: Column) -> Column:
    """Business-sentiment band of a rounded expectations index, first match wins."""
    return (F.when(index.isNull(), "Sin dato IEE")
            .when(index > 55, "Optimismo alto")
            .when(index > 50, "Optimismo moderado")
            .when(index == 50, "Equilibrio")
            .when(index > 45, "Pesimismo moderado")
            .otherwise("Pesimismo alto"))


def concentration_label(share: Column) -> Column:
    """Concentration band of an unrounded national share, first match wins (NULL is the lowest band)."""
    return (F.when(share > 0.20, "Alta concentración (>20%)")
            .when(share > 0.10, "Concentración media (10-20%)")
            .when(share > 0.05, "Concentración baja (5-10%)")
            .otherwise("Concentración mínima (<5%)"))


def gold_gdp_trend(real: DataFrame, nominal: DataFrame, as_of: dt.date | str | None = None) -> DataFrame:
    """Real GDP of the last twenty years beside nominal per-capita GDP, a cycle label and yearly change."""
    stamps_real = real.agg(F.max("fecha_extraccion").alias("ultima_extraccion_pib"))
    stamps_nominal = nominal.agg(F.max("fecha_extraccion").alias("ultima_extraccion_nominal"))
    recent = real.withColumn("anio", F.year("fecha")).filter(F.col("anio") >= F.year(_as_of(as_of)) - 20)
    joined = recent.join(nominal.select("fecha", "pib_percapita_nominal_usd"), "fecha", "left")
    by_year = Window.orderBy("anio", "fecha")
    nominal_value = F.col("pib_percapita_nominal_usd")
    out = joined.select(
        "anio", "fecha", "pib_musd", "pib_percapita", "variacion_pct", "pib_percapita_nominal_usd",
        cycle_label(F.col("variacion_pct")).alias("clasificacion_ciclo"),
        (nominal_value - F.lag(nominal_value).over(by_year)).cast("decimal(13,2)").alias("var_percapita_usd"),
        F.max("anio").over(Window.partitionBy()).alias("ultimo_anio"),
    )
    return attach_row(attach_row(out, stamps_real), stamps_nominal).orderBy("anio")


def gold_oil_moving_avg(oil: DataFrame, as_of: dt.date | str | None = None, window_rows: int = 30,
                        days: int = 365) -> DataFrame:
    """The trailing year of oil price and country risk with 30-row means and daily price change."""
    stamps = oil.agg(F.max("fecha_extraccion").alias("ultima_extraccion"))
    recent = oil.filter((F.col("fecha") >= F.date_sub(_as_of(as_of), days))
                        & (F.col("precio_wti").isNotNull() | F.col("riesgo_pais_pb").isNotNull()))
    ordered = Window.orderBy("fecha")
    trailing = ordered.rowsBetween(-(window_rows - 1), 0)
    prev = F.lag("precio_wti").over(ordered)
    out = recent.select(
        "fecha", F.year("fecha").alias("anio"), F.month("fecha").alias("mes"), "precio_wti", "riesgo_pais_pb",
        F.avg(F.col("precio_wti").cast("double")).over(trailing).alias("wti_promedio_30d"),
        F.avg(F.col("riesgo_pais_pb").cast("double")).over(trailing).alias("riesgo_promedio_30d"),
        _pct((F.col("precio_wti") - prev) * 100, prev).alias("var_wti_pct_diario"),
    )
    return attach_row(out, stamps).orderBy("fecha")


def gold_employment_trend(labour: DataFrame) -> DataFrame:
    """Every labour-survey value in long form, with a quarter label and a latest-period flag per indicator."""
    stamps = labour.agg(F.max("fecha_extraccion").alias("ultima_extraccion"))
    per_indicator = Window.partitionBy("nombre_indicador")
    out = labour.select(
        "fecha", F.year("fecha").alias("anio"), F.month("fecha").alias("mes"), F.quarter("fecha").alias("trimestre"),
        "periodo_original", "nombre_indicador", "nacional_total", "area_urbana", "area_rural", "sexo_hombre",
        "sexo_mujer",
        F.concat(F.year("fecha").cast("string"), F.lit("-T"), F.quarter("fecha").cast("string")).alias("periodo_label"),
        F.coalesce(F.col("fecha") == F.max("fecha").over(per_indicator), F.lit(False)).alias("es_ultimo_dato"),
    )
    return attach_row(out, stamps)


def _province_names(geo: DataFrame, contributions: DataFrame, indicators: list[str]) -> DataFrame:
    keys = contributions.filter(F.col("indicador").isin(*indicators)).select("cod_provincia", "canton_key").distinct()
    return geo.join(keys, ["cod_provincia", "canton_key"]).groupBy("cod_provincia").agg(
        F.min("provincia").alias("provincia"))


def gold_graduates_vs_companies(schools: DataFrame, companies: DataFrame, geo: DataFrame,
                                contributions: DataFrame) -> DataFrame:
    """Per province: final-year students, students and schools against active companies, with national totals."""
    stamps = schools.agg(F.max("fecha_extraccion").alias("ultima_ext_mineduc"))
    stamps_c = companies.agg(F.max("fecha_extraccion").alias("ultima_ext_supercias"))
    school_side = schools.groupBy("cod_provincia").agg(
        F.sum("bach3_total").alias("__bach3"), F.sum("total_estudiantes").alias("__est"),
        F.count_distinct("amie").alias("__inst"), F.max("periodo_lectivo").alias("periodo_lectivo"))
    active = companies.filter((F.col("situacion_legal") == "ACTIVA") | F.col("situacion_legal").isNull())
    company_side = active.groupBy("cod_provincia").agg(
        F.count_distinct("expediente").alias("__emp"), F.max("periodo_reporte").alias("periodo_reporte"))
    names_s = _province_names(geo, contributions, ["MINEDUC_AMIE_COSTA"]).withColumnRenamed("provincia", "__ps")
    names_c = _province_names(geo, contributions, ["SUPERCIAS_DIRECTORIO"]).withColumnRenamed("provincia", "__pc")
    both = school_side.join(company_side, "cod_provincia", "full").join(names_s, "cod_provincia", "left").join(
        names_c, "cod_provincia", "left")
    empresas = F.coalesce(F.col("__emp"), F.lit(0)).cast("bigint")
    bach3 = F.coalesce(F.col("__bach3"), F.lit(0)).cast("bigint")
    out = both.select(
        "cod_provincia",
        F.coalesce("__ps", "__pc").alias("provincia"),
        bach3.alias("total_bachilleres_3ro"),
        F.coalesce(F.col("__est"), F.lit(0)).cast("bigint").alias("total_estudiantes"),
        F.coalesce(F.col("__inst"), F.lit(0)).cast("bigint").alias("num_instituciones"),
        empresas.alias("total_empresas_activas"),
        "periodo_lectivo", "periodo_reporte",
        _pct(bach3.cast("decimal(20,0)"), F.when(empresas > 0, empresas.cast("decimal(20,0)"))).alias(
            "ratio_bachilleres_por_empresa"),
    )
    everything = Window.partitionBy()
    out = out.withColumn("total_nacional_bachilleres", F.sum("total_bachilleres_3ro").over(everything).cast("bigint"))
    out = out.withColumn("total_nacional_empresas", F.sum("total_empresas_activas").over(everything).cast("bigint"))
    return attach_row(attach_row(out, stamps), stamps_c).orderBy("cod_provincia")


IEE_AVERAGES = ["iee_global", "iee_comercio", "iee_manufactura", "iee_construccion", "iee_servicios"]


def gold_expectations_vs_gdp(real: DataFrame, expectations: DataFrame) -> DataFrame:
    """Per GDP year: annual means of the expectation indices, GDP growth, last year's index and a sentiment label."""
    stamps_iee = expectations.agg(F.max("fecha_extraccion").alias("ultima_extraccion_iee"))
    stamps_pib = real.agg(F.max("fecha_extraccion").alias("ultima_extraccion_pib"))
    yearly = expectations.groupBy(F.year("fecha").alias("anio")).agg(
        *[F.round(F.avg(c), 2).cast("decimal(8,2)").alias(f"{c}_promedio") for c in IEE_AVERAGES],
        F.count(F.lit(1)).cast("bigint").alias("meses_con_dato"),
    )
    years = real.select(F.year("fecha").alias("anio"), "pib_musd", F.col("variacion_pct").alias("variacion_pib_pct"),
                        "pib_percapita")
    joined = years.join(yearly, "anio", "left")
    out = joined.select(
        "anio", "pib_musd", "variacion_pib_pct", "pib_percapita", *[f"{c}_promedio" for c in IEE_AVERAGES],
        "meses_con_dato",
        F.lag("iee_global_promedio").over(Window.orderBy("anio")).alias("iee_anio_anterior"),
        sentiment_label(F.col("iee_global_promedio")).alias("sentimiento_empresarial"),
    )
    return attach_row(attach_row(out, stamps_iee), stamps_pib).orderBy("anio")


def gold_value_added_by_sector(value_added: DataFrame, geo: DataFrame) -> DataFrame:
    """Per year, province and sector: value added, national and within-sector shares, province rank and change."""
    named = value_added.filter(F.col("fecha").isNotNull()).join(geo.select("id_geo", "provincia"), "id_geo", "left")
    grouped = named.groupBy(F.year("fecha").alias("anio"), "provincia", "cod_provincia", "sector").agg(
        F.sum("vab_miles_usd").alias("v"))
    per_year = Window.partitionBy("anio")
    per_sector = Window.partitionBy("anio", "sector")
    per_province = Window.partitionBy("anio", "provincia")
    with_totals = grouped.select(
        "*",
        F.sum("v").over(per_year).alias("n"),
        F.sum("v").over(per_sector).alias("s"),
        F.sum("v").over(per_province).alias("p_total"),
    )
    # Two codes may share a name, so the previous row can be of the same year; of the year before, the highest code counts.
    earlier = Window.partitionBy("provincia", "sector").orderBy("anio").rangeBetween(Window.unboundedPreceding, -1)
    prev = F.max(F.struct("anio", "cod_provincia", "v")).over(earlier)["v"]
    ranked = with_totals.select(
        "anio", "provincia", "cod_provincia", "sector",
        F.round("v", 2).cast("decimal(28,2)").alias("vab_miles_usd"),
        F.round("n", 2).cast("decimal(28,2)").alias("vab_nacional_anio"),
        _pct(F.col("v") * 100, F.when(F.col("n") != 0, F.col("n"))).alias("participacion_sector_pct"),
        _pct(F.col("v") * 100, F.when(F.col("s") != 0, F.col("s"))).alias("participacion_prov_en_sector_pct"),
        F.rank().over(Window.partitionBy("anio").orderBy(F.col("p_total").desc_nulls_last())).cast("int").alias(
            "ranking_provincia"),
        _pct((F.col("v") - prev) * 100, F.when(prev != 0, prev)).alias("variacion_anual_pct"),
        concentration_label(F.try_divide(F.col("v"), F.col("n"))).alias("nivel_concentracion"),
    )
    return ranked.orderBy("anio", "ranking_provincia", "provincia", "sector")


# ---------------------------------------------------------------- reports over facts

def companies_by_province_status(companies: DataFrame) -> DataFrame:
    """Distinct companies per province code and legal status (newest report wins), with each status's share."""
    latest = companies.groupBy("expediente").agg(
        F.max_by(F.struct("cod_provincia", "situacion_legal"), "periodo_reporte").alias("__r"))
    counts = latest.groupBy(F.col("__r.cod_provincia").alias("cod_provincia"),
                            F.col("__r.situacion_legal").alias("situacion_legal")).agg(
        F.count(F.lit(1)).cast("bigint").alias("empresas"))
    province_total = F.sum("empresas").over(Window.partitionBy("cod_provincia"))
    return counts.select(
        "cod_provincia", "situacion_legal", "empresas",
        _pct(F.col("empresas").cast("decimal(20,0)") * 100, province_total.cast("decimal(20,0)"), 2, 5).alias(
            "pct_provincia"),
    )


def census_activity_hierarchy(census: DataFrame) -> DataFrame:
    """Employed persons per activity at canton, province and national level, with the share of the level above."""
    canton = census.groupBy("cod_provincia", "canton", "rama_actividad").agg(
        F.sum("personas_ocupadas").cast("bigint").alias("personas"))
    province = canton.groupBy("cod_provincia", "rama_actividad").agg(F.sum("personas").cast("bigint").alias("personas"))
    nation = province.groupBy("rama_actividad").agg(F.sum("personas").cast("bigint").alias("personas"))

    def share(part: Column, whole: Column) -> Column:
        return _pct(part.cast("decimal(20,0)") * 100, F.when(whole != 0, whole.cast("decimal(20,0)")), 2, 5)

    c = canton.alias("c").join(province.alias("p"), ["cod_provincia", "rama_actividad"]).select(
        F.lit("canton").alias("nivel"), "cod_provincia", F.col("c.canton").alias("canton"), "rama_actividad",
        F.col("c.personas").alias("personas"), share(F.col("c.personas"), F.col("p.personas")).alias("pct_superior"))
    p = province.alias("p").join(nation.alias("n"), "rama_actividad").select(
        F.lit("provincia").alias("nivel"), "cod_provincia", F.lit(None).cast("string").alias("canton"),
        "rama_actividad", F.col("p.personas").alias("personas"),
        share(F.col("p.personas"), F.col("n.personas")).alias("pct_superior"))
    n = nation.select(
        F.lit("nacional").alias("nivel"), F.lit(None).cast("string").alias("cod_provincia"),
        F.lit(None).cast("string").alias("canton"), "rama_actividad", "personas",
        F.lit(None).cast("decimal(5,2)").alias("pct_superior"))
    return c.unionByName(p).unionByName(n)


def labour_productivity_by_industry(matrix: DataFrame) -> DataFrame:
    """Per year and industry code: value added per employed person from the employment matrix."""
    is_vab = F.col("tipo") == "VAB"
    is_emp = F.col("tipo") == "EMPLEO_TOTAL"
    pivot = matrix.groupBy("fecha", "codigo_cie").agg(
        F.max_by("valor", F.when(is_vab, F.lit(1))).alias("vab"),
        F.max_by("valor", F.when(is_emp, F.lit(1))).alias("empleo"),
        F.max_by("seccion", F.when(is_vab, F.lit(2)).otherwise(F.lit(1))).alias("seccion"),
    )
    return pivot.select(
        F.year("fecha").alias("anio"), "fecha", "codigo_cie", "seccion",
        F.col("vab").cast("decimal(16,2)"), F.col("empleo").cast("decimal(16,2)"),
        _pct(F.col("vab"), F.when(F.col("empleo") != 0, F.col("empleo")), 4, 24).alias("vab_por_empleo"),
    )


def approx_active_companies_by_province(companies: DataFrame, lg_k: int = 14) -> DataFrame:
    """Estimated distinct active companies per province, from sketches that tasks build and merge.

    Up to a hundred companies the sketch still lists its entries, so the count is exact. Beyond that the
    estimate comes from HyperLogLog++ registers (relative standard error 1%), which merge by maximum. Both
    depend only on the set of companies, not on partitioning or order.
    """
    active = companies.filter((F.col("situacion_legal") == "ACTIVA") | F.col("situacion_legal").isNull())
    counted = active.groupBy("cod_provincia").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("expediente", lg_k)).alias("__few"),
        F.approx_count_distinct("expediente", 0.01).alias("__many"))
    return counted.select("cod_provincia", F.when(F.col("__few") <= 100, F.col("__few")).otherwise(
        F.col("__many")).cast("double").alias("empresas_activas_aprox"))


# ---------------------------------------------------------------- folder-level entry points

def _current(spark: SparkSession, folder: str) -> DataFrame:
    return current_envelope(read_table(spark, folder, "envelope_log"))


def gold_gdp_trend_at(spark: SparkSession, folder: str) -> DataFrame:
    cur = written_envelope(read_table(spark, folder, "envelope_log"), facts.GDP_INDICATORS)
    return gold_gdp_trend(facts.expand_gdp_real(cur), facts.expand_gdp_nominal(cur))


def gold_oil_moving_avg_at(spark: SparkSession, folder: str) -> DataFrame:
    return gold_oil_moving_avg(facts.expand_oil_risk(_current(spark, folder)))


def gold_employment_trend_at(spark: SparkSession, folder: str) -> DataFrame:
    return gold_employment_trend(facts.expand_labour_survey(_current(spark, folder)))


def gold_graduates_vs_companies_at(spark: SparkSession, folder: str) -> DataFrame:
    cur = written_envelope(read_table(spark, folder, "envelope_log"), facts.GEOGRAPHIC_INDICATORS)
    contributions = geography_contributions(cur)
    return gold_graduates_vs_companies(facts.expand_schools(cur), facts.expand_companies(cur),
                                       dim_geography(contributions), contributions)


def gold_expectations_vs_gdp_at(spark: SparkSession, folder: str) -> DataFrame:
    cur = written_envelope(read_table(spark, folder, "envelope_log"), [*facts.GDP_INDICATORS[:1], "BCE_IEE_GLOBAL"])
    return gold_expectations_vs_gdp(facts.expand_gdp_real(cur), facts.expand_expectations(cur))


def gold_value_added_by_sector_at(spark: SparkSession, folder: str) -> DataFrame:
    cur = written_envelope(read_table(spark, folder, "envelope_log"), facts.GEOGRAPHIC_INDICATORS)
    return gold_value_added_by_sector(geographic_facts(cur)["vab_cantonal"], dim_geography(geography_contributions(cur)))


def companies_by_province_status_at(spark: SparkSession, folder: str) -> DataFrame:
    return companies_by_province_status(facts.expand_companies(_current(spark, folder)))


def census_activity_hierarchy_at(spark: SparkSession, folder: str) -> DataFrame:
    return census_activity_hierarchy(facts.expand_census_activity(_current(spark, folder)))


def labour_productivity_by_industry_at(spark: SparkSession, folder: str) -> DataFrame:
    return labour_productivity_by_industry(facts.expand_employment_matrix(_current(spark, folder)))


def approx_active_companies_by_province_at(spark: SparkSession, folder: str) -> DataFrame:
    return approx_active_companies_by_province(facts.expand_companies(_current(spark, folder)))
