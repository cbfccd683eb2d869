"""Comparisons of value added: between its two publications, and with employment."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cordillera.functions.text import fold_accents
from cordillera.plans import facts, silver


def value_added_canton_vs_province(cantons: DataFrame, provinces: DataFrame) -> DataFrame:
    """Canton value added summed per year and province, beside the provincial sheet, with the differences.

    Each side is reduced to one row per (year, province) and the two are grouped, which also matches NULL years.
    """
    by_canton = cantons.filter(F.col("fecha").isNotNull()).groupBy(F.year("fecha").alias("anio"), "cod_provincia").agg(
        F.count_distinct("cod_canton").alias("cantones"), F.sum("vab_miles_usd").cast("decimal(28,4)").alias("vab_cantones"))
    by_province = provinces.groupBy("anio", "cod_provincia").agg(F.sum("vab_miles_usd").alias("vab_provincia"))
    both = by_canton.unionByName(by_province, allowMissingColumns=True).groupBy("anio", "cod_provincia").agg(
        F.coalesce(F.max("cantones"), F.lit(0)).cast("bigint").alias("cantones"),
        F.max("vab_cantones").alias("vab_cantones"), F.max("vab_provincia").alias("vab_provincia"))
    difference = F.col("vab_cantones").cast("double") - F.col("vab_provincia")
    return both.withColumn("diferencia", difference).withColumn(
        "diferencia_pct", F.try_divide(100 * F.col("diferencia"), F.col("vab_provincia")))


def value_added_vs_employment(value_added: DataFrame, census: DataFrame, year: int = 2022) -> DataFrame:
    """Per province (folded name): value added of the census year beside employed persons, shares and ranks."""
    name = fold_accents("provincia").alias("provincia")
    produced = value_added.filter((F.col("anio") == year) & F.col("provincia").isNotNull()).groupBy(name).agg(
        F.sum("vab_miles_usd").alias("vab_miles_usd"))
    employed = census.filter(F.col("provincia").isNotNull()).groupBy(name).agg(F.sum("personas").alias("personas"))
    both = produced.join(employed, "provincia", "full")
    whole = Window.partitionBy()  # one row per province

    def share(c: str) -> Column:
        return F.try_divide(100 * F.col(c), F.sum(c).over(whole))

    def place(c: str) -> Column:
        return F.when(F.col(c).isNotNull(), F.rank().over(Window.orderBy(F.desc_nulls_last(c))))

    return both.select(
        "provincia", "vab_miles_usd", "personas", share("vab_miles_usd").alias("pct_vab"), share("personas").alias("pct_personas"),
        place("vab_miles_usd").alias("puesto_vab"), place("personas").alias("puesto_personas"),
        F.try_divide("vab_miles_usd", "personas").alias("vab_por_persona"))


def value_added_canton_vs_province_at(spark: SparkSession, folder: str) -> DataFrame:
    return value_added_canton_vs_province(facts.expand_value_added_at(spark, folder), silver.clean_value_added_at(spark, folder))


def value_added_vs_employment_at(spark: SparkSession, folder: str) -> DataFrame:
    return value_added_vs_employment(silver.clean_value_added_at(spark, folder), silver.clean_census_at(spark, folder))
