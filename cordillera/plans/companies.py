"""Company ranking and company register: cleaning and company reports.

The ranking and the register grow with the number of companies. Every report here is an
aggregation with partial (map-side) combination; the one join, ranking to register, goes
through a per-company reduction of the register first, so register duplicates never multiply rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cordillera.functions.numbers import integral_number, to_number
from cordillera.functions.text import blank_to_null, pad_code, title_case
from cordillera.sources.text_files import read_csv_records
from cordillera.tables import read_table

RANKING_COLUMNS = ["anio", "expediente", "nombre", "tamanio", "ciiu_n1", "ciiu_n6", "provincia", "ingresos_ventas", "activos",
                   "patrimonio", "utilidad_an_imp", "n_empleados", "total_gastos", "impuesto_renta"]
RANKING_MEASURES = ["ingresos_ventas", "activos", "patrimonio", "utilidad_an_imp", "n_empleados"]


def read_company_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """The delivered ranking files (CSV) under `folder` as text rows, ready for cleaning."""
    return read_csv_records(spark, folder, RANKING_COLUMNS)


def clean_company_ranking(ranking: DataFrame) -> DataFrame:
    """Typed ranking rows; rows with neither revenue nor assets drop (a `-` is not missing here)."""
    t = {c: blank_to_null(c) for c in ranking.columns}
    kept = ranking.filter(t["ingresos_ventas"].isNotNull() | t["activos"].isNotNull())
    return kept.select(
        integral_number(t["anio"], "int").alias("anio"),
        integral_number(t["expediente"], "bigint").alias("expediente"),
        t["nombre"].alias("nombre"),
        t["tamanio"].alias("tamanio"),
        F.upper(t["ciiu_n1"]).alias("ciiu_n1"),
        F.upper(t["ciiu_n6"]).alias("ciiu_n6"),
        t["provincia"].alias("provincia"),
        t["total_gastos"].alias("total_gastos"),
        t["impuesto_renta"].alias("impuesto_renta"),
        *[to_number(t[m]).alias(m) for m in RANKING_MEASURES],
    )


def _directory_checks(directory: DataFrame) -> DataFrame:
    t = {c: blank_to_null(c) for c in directory.columns}
    return directory.select(
        integral_number(t["expediente"], "bigint").alias("expediente"),
        t["ruc"].alias("ruc"),
        t["nombre"].alias("nombre"),
        t["tipo"].alias("tipo"),
        t["pro_codigo"].alias("pro_codigo"),
        t["provincia"].alias("provincia"),
    ).withColumn("__ruc_ok", F.coalesce(F.col("ruc").rlike(r"^[0-9]{13}$"), F.lit(False)))


def clean_company_directory(directory: DataFrame) -> DataFrame:
    """Register rows with an integral file number and a 13-digit tax id; codes padded, names title-cased."""
    checked = _directory_checks(directory)
    kept = checked.filter(F.col("expediente").isNotNull() & F.col("__ruc_ok"))
    return kept.select(
        "expediente",
        "ruc",
        title_case("nombre").alias("nombre"),
        "tipo",
        pad_code("pro_codigo", 2).alias("pro_codigo"),
        title_case("provincia").alias("provincia"),
    )


def company_directory_profile(directory: DataFrame) -> DataFrame:
    """One row: input rows, clean rows, distinct companies and provinces, and rows lost per check."""
    checked = _directory_checks(directory)
    has_id = F.col("expediente").isNotNull()
    clean = has_id & F.col("__ruc_ok")
    return checked.agg(
        F.count(F.lit(1)).alias("filas_entrada"),
        F.count_if(clean).alias("filas"),
        F.count_distinct(F.when(clean, F.col("expediente"))).alias("empresas"),
        F.count_distinct(F.when(clean, title_case("provincia"))).alias("provincias"),
        F.count_if(~has_id).alias("sin_expediente"),
        F.count_if(has_id & ~F.col("__ruc_ok")).alias("ruc_invalido"),
    ).select(*[F.col(c).cast("bigint") for c in
               ["filas_entrada", "filas", "empresas", "provincias", "sin_expediente", "ruc_invalido"]])


def company_ranking_latest(clean_ranking: DataFrame) -> DataFrame:
    """Each company's newest ranking row; within a year the largest revenue, then assets, NULL lowest."""
    rows = clean_ranking.filter(F.col("expediente").isNotNull() & F.col("anio").isNotNull())
    # Newest year, then revenue, then assets (NULL lowest); the remaining columns only make ties
    # between otherwise equal rows deterministic.
    order = F.struct(
        F.col("anio"),
        *[part for c in [*RANKING_MEASURES[:2], *RANKING_MEASURES[2:], "ciiu_n1"]
          for part in (F.col(c).isNotNull(), F.col(c))],
    )
    payload = F.struct("anio", "ciiu_n1", *RANKING_MEASURES)
    latest = rows.groupBy("expediente").agg(F.max_by(payload, order).alias("__r"))
    return latest.select("expediente", *[F.col(f"__r.{c}").alias(c) for c in ["anio", "ciiu_n1", *RANKING_MEASURES]])


def revenue_by_sector_year(clean_ranking: DataFrame) -> DataFrame:
    """Per year and top-level industry section: companies, revenue, assets and staff."""
    return clean_ranking.groupBy("anio", "ciiu_n1").agg(
        F.count_distinct("expediente").cast("bigint").alias("empresas"),
        F.sum("ingresos_ventas").alias("ingresos_total"),
        F.sum("activos").alias("activos_total"),
        F.sum("n_empleados").alias("empleados_total"),
    )


def revenue_by_province(clean_ranking: DataFrame, clean_directory: DataFrame) -> DataFrame:
    """Per year and register province code: ranked companies, revenue and assets.

    The register is first reduced to one code per company (the smallest), then left-joined; AQE
    broadcasts it when its measured size allows and falls back to a shuffle join otherwise.
    """
    codes = clean_directory.groupBy("expediente").agg(F.min("pro_codigo").alias("pro_codigo"))
    rows = clean_ranking.filter(F.col("expediente").isNotNull() & F.col("anio").isNotNull())
    placed = rows.join(codes, "expediente", "left")
    return placed.groupBy("anio", "pro_codigo").agg(
        F.count_distinct("expediente").cast("bigint").alias("empresas"),
        F.sum("ingresos_ventas").alias("ingresos_total"),
        F.sum("activos").alias("activos_total"),
    )


def company_revenue_growth(clean_ranking: DataFrame) -> DataFrame:
    """Year-over-year revenue and asset growth per company, from each company's largest row per year.

    A company's years are few, so the per-company window is small; duplicated ranking rows of a year
    collapse to the row with the largest revenue (then assets) before the comparison.
    """
    rows = clean_ranking.filter(F.col("expediente").isNotNull() & F.col("anio").isNotNull())
    order = F.struct(F.col("ingresos_ventas").isNotNull(), F.col("ingresos_ventas"),
                     F.col("activos").isNotNull(), F.col("activos"))
    yearly = rows.groupBy("expediente", "anio").agg(
        F.max_by(F.struct("ciiu_n1", "ingresos_ventas", "activos"), order).alias("__r")
    ).select("expediente", "anio", "__r.ciiu_n1", "__r.ingresos_ventas", "__r.activos")
    history = Window.partitionBy("expediente").orderBy("anio")

    def growth(c: str):
        prev = F.lag(c).over(history)
        return F.when(prev != 0, F.round((F.col(c) - prev) / F.abs(prev) * 100, 2))

    return yearly.select(
        "expediente", "anio", "ciiu_n1", "ingresos_ventas", "activos",
        F.lag("anio").over(history).alias("anio_anterior"),
        growth("ingresos_ventas").alias("crecimiento_ingresos_pct"),
        growth("activos").alias("crecimiento_activos_pct"),
    )


def company_revenue_growth_at(spark: SparkSession, folder: str) -> DataFrame:
    return company_revenue_growth(clean_company_ranking_at(spark, folder))


def clean_company_ranking_at(spark: SparkSession, folder: str) -> DataFrame:
    return clean_company_ranking(read_table(spark, folder, "company_ranking"))


def clean_company_directory_at(spark: SparkSession, folder: str) -> DataFrame:
    return clean_company_directory(read_table(spark, folder, "company_directory"))


def company_directory_profile_at(spark: SparkSession, folder: str) -> DataFrame:
    return company_directory_profile(read_table(spark, folder, "company_directory"))


def company_ranking_latest_at(spark: SparkSession, folder: str) -> DataFrame:
    return company_ranking_latest(clean_company_ranking_at(spark, folder))


def revenue_by_sector_year_at(spark: SparkSession, folder: str) -> DataFrame:
    return revenue_by_sector_year(clean_company_ranking_at(spark, folder))


def revenue_by_province_at(spark: SparkSession, folder: str) -> DataFrame:
    return revenue_by_province(clean_company_ranking_at(spark, folder), clean_company_directory_at(spark, folder))


# Expected-result SQL (DuckDB dialect, raw tables registered as views by name) for comparison tests.
_NUMBER = "'[+-]?[0-9]+(\\.[0-9]+)?([eE][+-]?[0-9]+)?'"


def _number_sql(column: str) -> str:
    text = f"nullif(trim({column}), '')"
    return f"CASE WHEN regexp_full_match({text}, {_NUMBER}) THEN CAST({text} AS DOUBLE) END"


def _integral_sql(column: str, type_name: str) -> str:
    v = _number_sql(column)
    return f"CASE WHEN {v} = floor({v}) THEN CAST({v} AS {type_name}) END"


REVENUE_BY_SECTOR_YEAR_SQL = f"""
SELECT anio, ciiu_n1, count(DISTINCT expediente) AS empresas, sum(ingresos_ventas) AS ingresos_total,
       sum(activos) AS activos_total, sum(n_empleados) AS empleados_total
FROM (
    SELECT {_integral_sql('anio', 'INTEGER')} AS anio, {_integral_sql('expediente', 'BIGINT')} AS expediente,
           upper(nullif(trim(ciiu_n1), '')) AS ciiu_n1, {_number_sql('ingresos_ventas')} AS ingresos_ventas,
           {_number_sql('activos')} AS activos, {_number_sql('n_empleados')} AS n_empleados
    FROM company_ranking
    WHERE nullif(trim(ingresos_ventas), '') IS NOT NULL OR nullif(trim(activos), '') IS NOT NULL)
GROUP BY anio, ciiu_n1
"""

COMPANY_DIRECTORY_PROFILE_SQL = f"""
WITH checked AS (
    SELECT {_integral_sql('expediente', 'BIGINT')} AS expediente,
           coalesce(regexp_full_match(nullif(trim(ruc), ''), '[0-9]{{13}}'), false) AS ruc_ok,
           lower(nullif(trim(provincia), '')) AS provincia
    FROM company_directory)
SELECT count(*) AS filas_entrada,
       count(*) FILTER (WHERE expediente IS NOT NULL AND ruc_ok) AS filas,
       count(DISTINCT expediente) FILTER (WHERE expediente IS NOT NULL AND ruc_ok) AS empresas,
       count(DISTINCT provincia) FILTER (WHERE expediente IS NOT NULL AND ruc_ok) AS provincias,
       count(*) FILTER (WHERE expediente IS NULL) AS sin_expediente,
       count(*) FILTER (WHERE expediente IS NOT NULL AND NOT ruc_ok) AS ruc_invalido
FROM checked
"""

CLEAN_RANKING_SQL = f"""
SELECT {_integral_sql('anio', 'INTEGER')} AS anio, {_integral_sql('expediente', 'BIGINT')} AS expediente,
       nullif(trim(nombre), '') AS nombre, nullif(trim(tamanio), '') AS tamanio,
       upper(nullif(trim(ciiu_n1), '')) AS ciiu_n1, upper(nullif(trim(ciiu_n6), '')) AS ciiu_n6,
       nullif(trim(provincia), '') AS provincia, nullif(trim(total_gastos), '') AS total_gastos,
       nullif(trim(impuesto_renta), '') AS impuesto_renta, {_number_sql('ingresos_ventas')} AS ingresos_ventas,
       {_number_sql('activos')} AS activos, {_number_sql('patrimonio')} AS patrimonio,
       {_number_sql('utilidad_an_imp')} AS utilidad_an_imp, {_number_sql('n_empleados')} AS n_empleados
FROM company_ranking
WHERE nullif(trim(ingresos_ventas), '') IS NOT NULL OR nullif(trim(activos), '') IS NOT NULL
"""

CLEAN_COMPANY_RANKING_SQL = CLEAN_RANKING_SQL

COMPANY_RANKING_LATEST_SQL = f"""
SELECT expediente, anio, ciiu_n1, ingresos_ventas, activos, patrimonio, utilidad_an_imp, n_empleados
FROM (
    SELECT *, row_number() OVER (PARTITION BY expediente
                                 ORDER BY anio DESC, ingresos_ventas DESC NULLS LAST, activos DESC NULLS LAST,
                                          patrimonio DESC NULLS LAST, utilidad_an_imp DESC NULLS LAST,
                                          n_empleados DESC NULLS LAST, ciiu_n1 DESC NULLS LAST) AS n
    FROM ({CLEAN_RANKING_SQL}) WHERE expediente IS NOT NULL AND anio IS NOT NULL)
WHERE n = 1
"""

REVENUE_BY_PROVINCE_SQL = f"""
WITH directory AS (
    SELECT {_integral_sql('expediente', 'BIGINT')} AS expediente,
           CASE WHEN length(nullif(trim(pro_codigo), '')) >= 2 THEN nullif(trim(pro_codigo), '')
                ELSE lpad(nullif(trim(pro_codigo), ''), 2, '0') END AS pro_codigo
    FROM company_directory
    WHERE regexp_full_match(nullif(trim(ruc), ''), '[0-9]{{13}}')
), codes AS (
    SELECT expediente, min(pro_codigo) AS pro_codigo FROM directory WHERE expediente IS NOT NULL GROUP BY expediente
)
SELECT r.anio, c.pro_codigo, count(DISTINCT r.expediente) AS empresas, sum(r.ingresos_ventas) AS ingresos_total,
       sum(r.activos) AS activos_total
FROM ({CLEAN_RANKING_SQL}) r LEFT JOIN codes c USING (expediente)
WHERE r.expediente IS NOT NULL AND r.anio IS NOT NULL
GROUP BY r.anio, c.pro_codigo
"""
