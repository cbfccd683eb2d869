"""Identities the reports must satisfy on the real tables, and sketch accuracy against exact counts."""

import os

from pyspark.sql import functions as F

from cordillera.plans import companies, envelope, facts, gold


def test_census_hierarchy_sums(spark, data_root):
    rows = gold.census_activity_hierarchy_at(spark, os.path.join(data_root, "sf0.01"))
    canton = rows.filter(F.col("nivel") == "canton").groupBy("cod_provincia", "rama_actividad").agg(F.sum("personas").alias("s"))
    province = rows.filter(F.col("nivel") == "provincia").select("cod_provincia", "rama_actividad", "personas")
    assert canton.join(province, ["cod_provincia", "rama_actividad"]).filter(F.col("s") != F.col("personas")).count() == 0
    assert canton.count() == province.count()
    by_province = province.groupBy("rama_actividad").agg(F.sum("personas").alias("s"))
    nation = rows.filter(F.col("nivel") == "nacional").select("rama_actividad", "personas")
    assert by_province.join(nation, "rama_actividad").filter(F.col("s") != F.col("personas")).count() == 0


def test_status_counts_sum_to_companies(spark, data_root):
    cur = envelope.envelope_hash_upsert_at(spark, os.path.join(data_root, "sf0.01"))
    status = gold.companies_by_province_status(facts.expand_companies(cur))
    assert status.agg(F.sum("empresas")).first()[0] == facts.expand_companies(cur).select("expediente").distinct().count()


def test_reconciliation_identity(spark, data_root):
    folder = os.path.join(data_root, "odd")
    rows = envelope.load_reconciliation_at(spark, folder).collect()
    current = envelope.envelope_hash_upsert_at(spark, folder).groupBy("indicador").count().collect()
    keys = {r.indicador: r["count"] for r in current}
    for r in rows:
        assert r.leidos == r.rechazados + r.insertados + r.actualizados + r.sin_cambio
        assert r.insertados == keys.get(r.indicador, 0)


def test_directory_profile_identity(spark, data_root):
    p = companies.company_directory_profile_at(spark, os.path.join(data_root, "odd")).first()
    assert p.filas_entrada == p.filas + p.sin_expediente + p.ruc_invalido


def test_sketch_accuracy_against_exact(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    cur = envelope.envelope_hash_upsert_at(spark, folder)
    comp = facts.expand_companies(cur)
    approx = {r.cod_provincia: r.empresas_activas_aprox for r in gold.approx_active_companies_by_province(comp).collect()}
    active = comp.filter((F.col("situacion_legal") == "ACTIVA") | F.col("situacion_legal").isNull())
    exact = {r.cod_provincia: r.n for r in active.groupBy("cod_provincia").agg(F.count_distinct("expediente").alias("n")).collect()}
    assert set(approx) == set(exact)
    errors = [abs(approx[k] - v) / v for k, v in exact.items()]
    assert all(e <= 0.10 for e in errors)
    assert sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)
    assert all(approx[k] == v for k, v in exact.items() if v <= 100)
