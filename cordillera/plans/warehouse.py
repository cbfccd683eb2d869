"""The whole warehouse, rebuilt from the raw tables and published as one release.

Raw tables give silver tables, the current envelope, its dimensions and facts, and the school snowflake. The dashboard
tables are built from the facts of the same release. Nothing is visible before all tables are written.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cordillera.operators.releases import define_tables, make_current, next_release, write_tables
from cordillera.plans import companies, enrolment, facts, gold, schools, silver
from cordillera.plans.dimensions import dim_geography_build, dim_time, geographic_facts, time_key
from cordillera.plans.envelope import extraction_status, written_envelope
from cordillera.session import scratch_path
from cordillera.tables import read_table, written

REJECTS = "payload_rejects"


def silver_tables(spark: SparkSession, folder: str, as_of: dt.date) -> dict[str, DataFrame]:
    """The ten cleaned agency tables."""
    sheets = read_table(spark, folder, "sheet_rows")
    return {
        "clean_real_gdp": silver.clean_real_gdp(sheets), "clean_nominal_gdp": silver.clean_nominal_gdp(sheets),
        "clean_value_added": silver.clean_value_added(sheets), "clean_oil_risk": silver.clean_oil_risk(sheets, as_of),
        "clean_expectations": silver.clean_expectations(sheets), "clean_labour_survey": silver.clean_labour_survey(sheets),
        "clean_census": silver.clean_census(sheets),
        "clean_company_ranking": companies.clean_company_ranking(read_table(spark, folder, "company_ranking")),
        "clean_company_directory": companies.clean_company_directory(read_table(spark, folder, "company_directory")),
        "clean_school_register": schools.clean_school_register(
            schools.school_register_scan(read_table(spark, folder, "school_register_lines"))),
    }


def envelope_tables(current: DataFrame) -> dict[str, DataFrame]:
    """Facts of the current envelope with their date and place keys, the geography, status and rejected records."""
    placed = geographic_facts(current)
    tables = {
        "expand_oil_risk": facts.expand_oil_risk(current), "expand_expectations": facts.expand_expectations(current),
        "expand_gdp_real": facts.expand_gdp_real(current), "expand_gdp_nominal": facts.expand_gdp_nominal(current),
        "expand_labour_survey": facts.expand_labour_survey(current), "expand_value_added": placed["vab_cantonal"],
        "expand_employment_matrix": facts.expand_employment_matrix(current),
    }
    dated = {name: table.withColumn("id_tiempo", time_key(F.col("fecha"))) for name, table in tables.items()}
    return dated | {
        "expand_census_activity": placed["censo_actividad"], "expand_census_occupation": placed["censo_ocupacion"],
        "expand_schools": placed["mineduc_amie"], "expand_companies": placed["supercias_directorio"],
        "dim_geography_build": dim_geography_build(current), "extraction_status": extraction_status(current),
        REJECTS: facts.payload_rejects(current).unionByName(facts.oil_risk_rejects(current)),
    }


def enrolment_tables(sheet: DataFrame) -> dict[str, DataFrame]:
    """The school snowflake; its location ids hold within one release."""
    clean = written(enrolment.enrolment_clean_rows(sheet), "enrolment-rows")
    locations = written(enrolment.dim_location(clean), "locations")
    return {"dim_location": locations, "dim_institution": enrolment.dim_institution(clean, locations),
            "fact_enrolment": enrolment.fact_enrolment(clean)}


def dashboard_tables(published: dict[str, DataFrame], as_of: dt.date) -> dict[str, DataFrame]:
    """The dashboard tables, from facts and geography with their keys."""
    geo, real, iee = published["dim_geography_build"], published["expand_gdp_real"], published["expand_expectations"]
    school, company = published["expand_schools"], published["expand_companies"]
    places = school.select(F.lit("MINEDUC_AMIE_COSTA").alias("indicador"), "id_geo").union(
        company.select(F.lit("SUPERCIAS_DIRECTORIO"), "id_geo")).distinct().join(geo, "id_geo")
    return {
        "gold_gdp_trend": gold.gold_gdp_trend(real, published["expand_gdp_nominal"], as_of),
        "gold_oil_moving_avg": gold.gold_oil_moving_avg(published["expand_oil_risk"], as_of),
        "gold_employment_trend": gold.gold_employment_trend(published["expand_labour_survey"]),
        "gold_graduates_vs_companies": gold.gold_graduates_vs_companies(school, company, geo, places),
        "gold_expectations_vs_gdp": gold.gold_expectations_vs_gdp(real, iee),
        "gold_value_added_by_sector": gold.gold_value_added_by_sector(published["expand_value_added"], geo),
    }


def _published(spark: SparkSession, root: str, release: int, names: list[str]) -> DataFrame:
    """Make the release current, name its tables, and count the rows of `names` through those names."""
    make_current(spark, root, release)
    define_tables(spark, root)
    counts = " UNION ALL ".join(f"SELECT '{name}' AS tabla, count(*) AS filas FROM `{name}`" for name in names)
    return spark.sql(counts)


def _envelope_flow(spark: SparkSession, log: DataFrame, root: str, release: int, as_of: dt.date) -> list[str]:
    """Write facts and dimensions of the log, then the dashboard tables from what was written."""
    tables = write_tables(envelope_tables(written_envelope(log)), root, release)
    dated = [t for t in tables.values() if "id_tiempo" in t.columns]
    tables |= write_tables({"dim_time_build": dim_time(dated)}, root, release)
    tables |= write_tables(dashboard_tables(tables, as_of), root, release)
    return [name for name in tables if name != REJECTS]


def _day(spark: SparkSession, as_of: dt.date | None) -> dt.date:
    return as_of or spark.sql("SELECT current_date()").first()[0]


def publish_warehouse(spark: SparkSession, folder: str, root: str, as_of: dt.date | None = None) -> DataFrame:
    """Rebuild every table from the raw tables in `folder` and publish them together under `root`.

    One row per table: its name, its row count as read back, and `as_of`, the day (default: today) that limits dated
    series. Records that no fact accepts are published as `payload_rejects`, with key and reason. Each run adds a
    release, which replaces the one before it for every reader.
    """
    as_of, release = _day(spark, as_of), next_release(spark, root)
    names = list(write_tables(silver_tables(spark, folder, as_of), root, release))
    names += write_tables(enrolment_tables(read_table(spark, folder, "enrolment_sheet")), root, release)
    names += _envelope_flow(spark, read_table(spark, folder, "envelope_log"), root, release, as_of)
    return _published(spark, root, release, names).withColumn("as_of", F.lit(as_of))


def publish_dashboards(spark: SparkSession, log: DataFrame, root: str, as_of: dt.date | None = None) -> DataFrame:
    """Refresh the seven dashboard tables under `root` from the facts of the landed records, all in one release."""
    as_of, release = _day(spark, as_of), next_release(spark, root)
    names = _envelope_flow(spark, log, root, release, as_of)
    shown = [n for n in names if n.startswith("gold_") or n == "extraction_status"]
    return _published(spark, root, release, shown).withColumnRenamed("tabla", "vista")


def warehouse_publish_at(spark: SparkSession, folder: str) -> DataFrame:
    return publish_warehouse(spark, folder, scratch_path(spark, "warehouse"))


def gold_refresh_at(spark: SparkSession, folder: str) -> DataFrame:
    return publish_dashboards(spark, read_table(spark, folder, "envelope_log"), scratch_path(spark, "dashboards"))
