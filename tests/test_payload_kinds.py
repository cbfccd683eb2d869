"""Payloads whose values are of the wrong kind are rejected with a reason and add nothing; null entries are absent."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from cordillera.functions.text import fold_accents
from cordillera.plans import facts
from cordillera.plans.gold import approx_active_companies_by_province

COLUMNS = "indicador string, dato_clave string, fecha_extraccion timestamp_ntz, datos_json string"


def envelope(spark, *records):
    """Made-up current records (indicador, payload)."""
    return spark.createDataFrame([(ind, f"k{i}", dt.datetime(2025, 1, 1), p if isinstance(p, str) else json.dumps(p))
                                  for i, (ind, p) in enumerate(records)], COLUMNS)


COMPANY = {"periodo_reporte": "2024", "empresa_metadata": {"expediente": 12}}


def test_absent_and_null_objects_are_accepted(spark):
    current = envelope(spark, ("SUPERCIAS_DIRECTORIO", {**COMPANY, "ubicacion": None}),
                       ("BCE_IEE_GLOBAL", {"periodo_fiscal": "2024-01-01"}))
    assert facts.payload_rejects(current).count() == 0
    assert [(r.expediente, r.cod_provincia) for r in facts.expand_companies(current).collect()] == [(12, "90")]


def test_texts_that_look_like_objects_are_texts(spark):
    current = envelope(spark, ("INEC_ENEMDU_POBLACIONES", {"nombre_indicador": '{"a": 1}', "periodo_original": "[x"}))
    assert facts.payload_rejects(current).count() == 0
    assert [r.nombre_indicador for r in facts.expand_labour_survey(current).collect()] == ['{"a": 1}']


def test_null_entries_give_no_rows(spark):
    current = envelope(spark, ("VAB_CANTONAL_CIIU", {"anio": 2020, "sectores": {"a": None, "b": 2}}),
                       ("CENSO_RAMA_ACTIVIDAD", {"provincia": "LOJA", "ramas_actividad": {"a": None, "b": 3}}))
    assert [(r.sector, float(r.vab_miles_usd)) for r in facts.expand_value_added(current).collect()] == [("b", 2.0)]
    assert [(r.rama_actividad, r.personas_ocupadas) for r in facts.expand_census_activity(current).collect()] == [("b", 3)]


def test_company_estimate_does_not_depend_on_partitioning(spark):
    sizes = {"01": 60_000, "02": 100, "03": 1_000}
    rows = spark.range(60_000).select(F.col("id").alias("expediente"), F.lit("ACTIVA").alias("situacion_legal"), F.explode(
        F.array(*[F.when(F.col("id") < n, F.lit(p)) for p, n in sizes.items()])).alias("cod_provincia")).dropna()
    one, many = ({r.cod_provincia: r.empresas_activas_aprox for r in approx_active_companies_by_province(
        rows.repartition(n)).collect()} for n in (1, 8))
    assert one == many and one["02"] == 100
    assert all(abs(one[p] - n) <= 0.05 * n for p, n in sizes.items())


def test_every_accented_capital_is_folded(spark):
    assert spark.range(1).select(fold_accents(F.lit(" Șțơ Ǎ ñandú "))).first()[0] == "STO A NANDU"
