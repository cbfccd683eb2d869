"""Whole jobs: each reads raw tables, builds every table of its flow and writes them.

Jobs write under an output folder given by the caller (on a cluster, a shared location). Each
intermediate that several tables reuse (the current envelope, the clean workbook rows) is written
once and read back, which cuts the lineage so a lost executor recomputes from that table rather
than from the raw input.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cordillera.operators.profile import null_profile
from cordillera.operators.sinks import replace_table, write_version
from cordillera.plans import companies, enrolment, facts, schools, silver
from cordillera.plans.dimensions import dim_geography, dim_time_build, geographic_facts, geography_contributions, time_key
from cordillera.plans.envelope import current_envelope
from cordillera.session import scratch_path
from cordillera.tables import read_table


def _row_counts(spark: SparkSession, paths: dict[str, str]) -> DataFrame:
    """One row per written table: its name and row count, read back from storage."""
    parts = [spark.read.parquet(p).agg(F.count(F.lit(1)).alias("filas")).select(
        F.lit(name).alias("tabla"), F.col("filas").cast("bigint")) for name, p in paths.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def write_tables(tables: dict[str, DataFrame], out_root: str, parallelism: int = 4) -> dict[str, str]:
    """Publish each table as a new version under `out_root/<name>`, several Spark jobs at a time.

    The tables are independent, so their jobs can share the cluster; small tables no longer wait
    behind large ones.
    """
    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        futures = {name: pool.submit(replace_table, df, f"{out_root}/{name}") for name, df in tables.items()}
        return {name: f.result() for name, f in futures.items()}


def _with_time_key(df: DataFrame) -> DataFrame:
    return df.withColumn("id_tiempo", time_key(F.col("fecha")))


def fact_tables(current: DataFrame) -> dict[str, DataFrame]:
    """The two dimensions and eleven fact tables of the envelope."""
    return {"dim_tiempo": dim_time_build(current), **expanded_tables(current)}


def expanded_tables(current: DataFrame) -> dict[str, DataFrame]:
    """The geography and eleven fact tables; the dates they hold make up the other dimension."""
    contributions, placed = geography_contributions(current), geographic_facts(current)
    return {
        "dim_geografia": dim_geography(contributions),
        "pib_real": _with_time_key(facts.expand_gdp_real(current)),
        "pib_nominal": _with_time_key(facts.expand_gdp_nominal(current)),
        "petroleo_riesgo": _with_time_key(facts.expand_oil_risk(current)),
        "iee": _with_time_key(facts.expand_expectations(current)),
        "enemdu": _with_time_key(facts.expand_labour_survey(current)),
        "vab_cantonal": _with_time_key(placed.pop("vab_cantonal")),
        "matriz_empleo": _with_time_key(facts.expand_employment_matrix(current)),
        **placed,
    }


def rejected_records(current: DataFrame) -> DataFrame:
    """Every record of the envelope that gives no fact row, with the reason."""
    return facts.payload_rejects(current).unionByName(facts.oil_risk_rejects(current))


def envelope_to_facts(spark: SparkSession, log: DataFrame, out_root: str) -> DataFrame:
    """Merge the landed records into a new envelope version, expand it and write every table."""
    # Partitioned by indicator, so each fact table reads only its own indicators' files.
    envelope_path = write_version(current_envelope(log), f"{out_root}/envelope", partition_by=["indicador"])
    current = spark.read.parquet(envelope_path)
    paths = write_tables({**fact_tables(current), "rechazos": rejected_records(current)}, out_root)
    return _row_counts(spark, {"envelope": envelope_path, **paths})


SILVER_CLEANERS: dict[str, tuple[str, Callable[[DataFrame], DataFrame]]] = {
    "silver_pib_real": ("sheet_rows", silver.clean_real_gdp),
    "silver_pib_nominal": ("sheet_rows", silver.clean_nominal_gdp),
    "silver_vab_provincial": ("sheet_rows", silver.clean_value_added),
    "silver_petroleo_riesgo": ("sheet_rows", silver.clean_oil_risk),
    "silver_iee": ("sheet_rows", silver.clean_expectations),
    "silver_enemdu": ("sheet_rows", silver.clean_labour_survey),
    "silver_censo": ("sheet_rows", silver.clean_census),
    "silver_supercias_ranking": ("company_ranking", companies.clean_company_ranking),
    "silver_supercias_directorio": ("company_directory", companies.clean_company_directory),
    "silver_mineduc": ("school_register_lines", lambda lines: schools.clean_school_register(
        schools.school_register_scan(lines))),
}


def files_to_silver(spark: SparkSession, folder: str, out_root: str) -> DataFrame:
    """Clean every agency file into its silver table, replace each, and profile each written table."""
    cleaned = {name: cleaner(read_table(spark, folder, source)) for name, (source, cleaner) in SILVER_CLEANERS.items()}
    paths = write_tables(cleaned, out_root)
    profiles = [null_profile(spark.read.parquet(path)).select(F.lit(name).alias("tabla"), "*")
                for name, path in paths.items()]
    out = profiles[0]
    for p in profiles[1:]:
        out = out.unionByName(p)
    return out


def enrolment_snowflake_load(spark: SparkSession, sheet: DataFrame, out_root: str) -> DataFrame:
    """Clean the workbook rows once, build location, institution and enrolment tables, write and audit them."""
    clean = spark.read.parquet(replace_table(enrolment.enrolment_clean_rows(sheet), f"{out_root}/_clean_rows"))
    paths = {"dim_ubicacion": replace_table(enrolment.dim_location(clean), f"{out_root}/dim_ubicacion")}
    locations = spark.read.parquet(paths["dim_ubicacion"])
    paths["dim_institucion"] = replace_table(enrolment.dim_institution(clean, locations), f"{out_root}/dim_institucion")
    institutions = spark.read.parquet(paths["dim_institucion"])
    paths["fact_matricula"] = replace_table(enrolment.fact_enrolment(clean), f"{out_root}/fact_matricula")
    fact = spark.read.parquet(paths["fact_matricula"])
    audit_path = replace_table(enrolment.enrolment_constraint_audit(locations, institutions, fact), f"{out_root}/auditoria")
    audit = spark.read.parquet(audit_path).select(F.concat(F.lit("regla:"), "regla").alias("tabla"), "filas")
    return _row_counts(spark, paths).unionByName(audit)


def envelope_to_facts_at(spark: SparkSession, folder: str) -> DataFrame:
    return envelope_to_facts(spark, read_table(spark, folder, "envelope_log"), scratch_path(spark, "envelope-facts"))


def files_to_silver_at(spark: SparkSession, folder: str) -> DataFrame:
    return files_to_silver(spark, folder, scratch_path(spark, "silver"))


def enrolment_snowflake_load_at(spark: SparkSession, folder: str) -> DataFrame:
    return enrolment_snowflake_load(spark, read_table(spark, folder, "enrolment_sheet"), scratch_path(spark, "snowflake"))
