"""Expanders on made-up envelope records: first/last rules, defaults, rejects and dimensions."""

import datetime as dt
import json
from decimal import Decimal

from cordillera.plans import facts
from cordillera.plans.gold import (
    approx_active_companies_by_province, companies_by_province_status,
    concentration_label, cycle_label, sentiment_label,
)

ENVELOPE = ("indicador string, dato_clave string, fecha_extraccion timestamp_ntz, estado string, "
            "necesita_respaldo smallint, detalle_error string, datos_json string, hash_contenido string, "
            "last_arrival_id bigint")


def env(spark, records):
    rows = []
    for i, (ind, key, payload) in enumerate(records):
        text = payload if isinstance(payload, str) else json.dumps(payload, ensure_ascii=False)
        rows.append((ind, key, dt.datetime(2025, 1, 1, 0, i), "COMPLETO", 0, None, text, "h", i))
    return spark.createDataFrame(rows, ENVELOPE)


def test_oil_risk(spark):
    cur = env(spark, [
        ("PRECIO_PETROLEO_WTI", "2024-01-02", {"fecha_fiscal": "2024-01-02", "valor": 70.123456}),
        ("PRECIO_PETROLEO_WTI", "2024-01-02b", {"fecha_fiscal": "2024-01-02", "valor": "71.5"}),
        ("RIESGO_PAIS", "2024-01-02", {"fecha_fiscal": "2024-01-02", "valor": 1234.9}),
        ("RIESGO_PAIS", "2024-01-03", {"fecha_fiscal": "2024-01-03"}),
        ("RIESGO_PAIS", "2024-01-04", {"fecha_fiscal": "2024-01-04", "valor": "n/d"}),
        ("RIESGO_PAIS", "bad", {"valor": 3}),
    ])
    got = {r.fecha: r for r in facts.expand_oil_risk(cur).collect()}
    assert set(got) == {dt.date(2024, 1, 2), dt.date(2024, 1, 3)}
    day = got[dt.date(2024, 1, 2)]
    assert day.precio_wti == Decimal("71.5000") and day.riesgo_pais_pb == 1234
    assert day.fecha_extraccion == dt.datetime(2025, 1, 1, 0, 2)      # the spread record sorts last
    assert got[dt.date(2024, 1, 3)].riesgo_pais_pb == 0 and got[dt.date(2024, 1, 3)].precio_wti is None
    assert {r.dato_clave for r in facts.oil_risk_rejects(cur).collect()} == {"2024-01-04", "bad"}


def test_gdp_and_expectations(spark):
    cur = env(spark, [
        ("PIB_REAL_PER_CAPITA", "2020", {"anio_fiscal": 2020, "pib_real_millones": 1.23455, "tasa_variacion_anual": None}),
        ("PIB_REAL_PER_CAPITA", "2020b", {"anio": "2020", "pib_real_millones": 2}),
        ("PIB_REAL_PER_CAPITA", "x", {"anio": "2024P"}),
        ("PIB_REAL_PER_CAPITA", "y", {}),
        ("PIB_NOMINAL_PER_CAPITA", "2021", {"anio_fiscal": "2021", "pib_pc_nominal_usd": 5000.005}),
        ("BCE_IEE_GLOBAL", "a", {"periodo_fiscal": "", "fecha_publicacion": "2020-02-10", "metricas": {"iee_global": 50.005}}),
        ("BCE_IEE_GLOBAL", "b", {"metricas": {}}),
    ])
    real = {r.fecha: r for r in facts.expand_gdp_real(cur).collect()}
    assert real[dt.date(2020, 1, 1)].pib_musd == Decimal("2.0000")
    assert real[dt.date(2000, 1, 1)].pib_musd is None                  # no year: 2000
    nominal = facts.expand_gdp_nominal(cur).first()
    assert nominal.pib_percapita_nominal_usd == Decimal("5000.01")     # half away from zero, as written
    iee = facts.expand_expectations(cur).collect()
    assert [(r.fecha, r.iee_global) for r in iee] == [(dt.date(2020, 2, 10), Decimal("50.01"))]
    rejects = {(r.indicador, r.dato_clave) for r in facts.payload_rejects(cur).collect()}
    assert rejects == {("PIB_REAL_PER_CAPITA", "x"), ("BCE_IEE_GLOBAL", "b")}


def test_bands(spark):
    df = spark.createDataFrame([(v,) for v in [2.01, 2.0, 0.0, None, -0.1]], "v double")
    assert [r[0] for r in df.select(cycle_label(df.v)).collect()] == [
        "Crecimiento fuerte", "Crecimiento moderado", "Estancamiento", None, "Contracción"]
    df = spark.createDataFrame([(v,) for v in [55.01, 55.0, 50.0, 45.01, 45.0, None]], "v double")
    assert [r[0] for r in df.select(sentiment_label(df.v)).collect()] == [
        "Optimismo alto", "Optimismo moderado", "Equilibrio", "Pesimismo moderado", "Pesimismo alto", "Sin dato IEE"]
    df = spark.createDataFrame([(v,) for v in [0.21, 0.20, 0.10, 0.05, None]], "v double")
    assert [r[0] for r in df.select(concentration_label(df.v)).collect()] == [
        "Alta concentración (>20%)", "Concentración media (10-20%)", "Concentración baja (5-10%)",
        "Concentración mínima (<5%)", "Concentración mínima (<5%)"]


def test_rejects_by_reason(spark):
    cur = env(spark, [
        ("PIB_REAL_PER_CAPITA", "a", {"anio_fiscal": "2024P"}),
        ("PIB_REAL_PER_CAPITA", "b", {"anio_fiscal": "2023P"}),
        ("PIB_REAL_PER_CAPITA", "c", {"anio_fiscal": 2023}),
        ("PIB_REAL_PER_CAPITA", "d", {"anio_fiscal": 2022}),
        ("RIESGO_PAIS", "e", {"valor": 1}),
    ])
    got = {(r.indicador, r.motivo): (r.registros, r.pct_indicador) for r in facts.rejects_by_reason(cur).collect()}
    assert got == {("PIB_REAL_PER_CAPITA", "anio no entero"): (2, Decimal("50.00")),
                   ("RIESGO_PAIS", "fecha_fiscal ausente"): (1, Decimal("100.00"))}


def test_payloads_are_parsed_once(spark):
    current = spark.createDataFrame([], "indicador string, dato_clave string, fecha_extraccion timestamp_ntz, datos_json string")
    for expand in (facts.expand_companies, facts.expand_schools, facts.expand_value_added, facts.expand_labour_survey,
                   facts.expand_census_activity, facts.expand_oil_risk):
        plan = expand(current.repartition(2))._jdf.queryExecution().optimizedPlan().toString()
        assert plan.count("from_json(") <= 1, expand.__name__
