"""Expanders against plain-Python versions of their rules, over the current envelope of the odd tables."""

import datetime as dt
import json
import os
import re
import unicodedata
from decimal import ROUND_HALF_UP, Decimal

import pytest

from cordillera.operators.merge import hash_gated_upsert
from cordillera.plans import facts

NUMBER = re.compile(r"[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?")


def text(v):
    """A JSON value as the text the expanders read."""
    if v is None:
        return None
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, (dict, list)):
        return json.dumps(v)
    return str(v)


def rounded(v, places):
    return Decimal(text(v).strip()).quantize(Decimal(1).scaleb(-places), rounding=ROUND_HALF_UP)


def fold(s):
    s = (s or "").strip().upper()
    return "".join(c for c in unicodedata.normalize("NFD", s) if unicodedata.category(c) != "Mn")


CODES = {fold(k): v for k, v in facts.DEFAULT_PROVINCE_CODES.items()}


@pytest.fixture(scope="module")
def current(spark, data_root):
    log = spark.read.parquet(os.path.join(data_root, "odd", "envelope_log.parquet"))
    return hash_gated_upsert(log).cache()


def records(current, *indicators):
    rows = current.filter(current.indicador.isin(*indicators)).collect()
    return sorted(((r.indicador, r.dato_clave, r.fecha_extraccion, json.loads(r.datos_json)) for r in rows),
                  key=lambda r: (r[0], r[1]))


def test_companies(current):
    expected = {}
    for _, key, when, d in records(current, "SUPERCIAS_DIRECTORIO"):
        meta, loc, fin = d.get("empresa_metadata") or {}, d.get("ubicacion") or {}, d.get("financiero_ciiu") or {}
        exp = meta.get("expediente")
        exp = 0 if exp is None else (int(exp) if NUMBER.fullmatch(str(exp).strip()) and float(exp) == int(float(exp)) else None)
        if exp is None or d.get("periodo_reporte") is None:
            continue
        cap = fin.get("capital_suscrito")
        if cap is not None and not NUMBER.fullmatch(text(cap).strip()):
            continue
        prov = loc.get("provincia")
        balance = fin.get("ultimo_balance_anio")
        first = {"ruc": meta.get("ruc"), "nombre": meta.get("nombre").title() if meta.get("nombre") else None,
                 "capital_suscrito": None if cap is None else rounded(cap, 2),
                 "ultimo_balance_anio": int(text(balance).strip()) if balance is not None and text(balance).strip().isdigit() else None}
        last = {"cod_provincia": CODES.get(fold(prov), "90"), "provincia": prov.title() if prov else "Sin Dato",
                "canton": loc.get("canton").title() if loc.get("canton") is not None else None,
                "situacion_legal": meta.get("situacion_legal"), "fecha_extraccion": when}
        k = (exp, d["periodo_reporte"])
        expected[k] = {**(expected[k] if k in expected else first), **last}
    got = {(r.expediente, r.periodo_reporte): r for r in facts.expand_companies(current).collect()}
    assert set(got) == set(expected)
    for k, v in expected.items():
        assert {c: getattr(got[k], c) for c in v} == v, k


def test_schools(current):
    expected = {}
    for _, key, when, d in records(current, "MINEDUC_AMIE_COSTA"):
        inst = d.get("institucion") or {}
        bach = (d.get("estudiantes_detallado") or {}).get("bachillerato_3er_ano") or {}
        h, m = bach.get("h") or 0, bach.get("m") or 0
        if inst.get("amie") is None or d.get("periodo_lectivo") is None:
            continue
        first = {"cod_provincia": str(inst.get("cod_provincia") or "00").zfill(2),
                 "cod_canton": str(inst["cod_canton"]).zfill(4) if inst.get("cod_canton") else None,
                 "nombre_institucion": inst.get("nombre"), "anio_base": d.get("anio_base")}
        last = {"total_estudiantes": (d.get("estudiantes_resumen") or {}).get("total_estudiantes"),
                "bach3_total": (h + m) or None, "bach3_femenino": m or None, "bach3_masculino": h or None,
                "fecha_extraccion": when}
        k = (inst["amie"], d["periodo_lectivo"])
        expected[k] = {**(expected[k] if k in expected else first), **last}
    got = {(r.amie, r.periodo_lectivo): r for r in facts.expand_schools(current).collect()}
    assert set(got) == set(expected)
    for k, v in expected.items():
        assert {c: getattr(got[k], c) for c in v} == v, k


def test_oil_risk(current):
    expected = {}
    for ind, key, when, d in records(current, "PRECIO_PETROLEO_WTI", "RIESGO_PAIS"):
        f = d.get("fecha_fiscal")
        if not isinstance(f, str) or not re.fullmatch(r"\d{4}-\d{2}-\d{2}", f.strip()):
            continue
        v = d.get("valor")
        if v is not None and not NUMBER.fullmatch(text(v).strip()):
            continue
        value = Decimal(text(v).strip()) if v is not None else Decimal(0)
        row = expected.setdefault(dt.date.fromisoformat(f.strip()), {"precio_wti": None, "riesgo_pais_pb": None})
        if ind == "PRECIO_PETROLEO_WTI":
            row["precio_wti"] = value.quantize(Decimal("0.0001"), rounding=ROUND_HALF_UP)
        else:
            row["riesgo_pais_pb"] = int(value)
        row["fecha_extraccion"] = when
    got = {r.fecha: r for r in facts.expand_oil_risk(current).collect()}
    assert set(got) == set(expected)
    for k, v in expected.items():
        assert {c: getattr(got[k], c) for c in v} == v, k


def test_value_added(current):
    expected = {}
    for _, key, when, d in records(current, "VAB_CANTONAL_CIIU"):
        anio = d.get("anio")
        if anio is not None and not re.fullmatch(r"-?\d+", text(anio).strip()):
            continue
        sectors = d.get("sectores") or {}
        if any(v is not None and not NUMBER.fullmatch(text(v).strip()) for v in sectors.values()):
            continue
        fecha = dt.date(int(anio), 1, 1) if anio is not None else None
        prov = str(d.get("codigo_provincia") if d.get("codigo_provincia") is not None else "00").zfill(2)
        canton = str(d["codigo_canton"]).zfill(4) if d.get("codigo_canton") is not None else None
        for sector, v in sectors.items():
            expected[(fecha, prov, canton, sector)] = (None if v is None else rounded(v, 4), when)
    got = {(r.fecha, r.cod_provincia, r.cod_canton, r.sector): (r.vab_miles_usd, r.fecha_extraccion)
           for r in facts.expand_value_added(current).collect()}
    assert got == expected


def test_labour_survey(current):
    expected = {}
    for _, key, when, d in records(current, "INEC_ENEMDU_POBLACIONES"):
        year, month, name = d.get("anio_fiscal"), d.get("mes_fiscal"), d.get("nombre_indicador")
        if any(v is not None and not re.fullmatch(r"-?\d+", text(v).strip()) for v in (year, month)) or name is None:
            continue
        try:
            fecha = dt.date(int(year) if year is not None else 2000, int(month) if month is not None else 1, 1)
        except ValueError:
            continue
        m = d.get("metricas") or {}
        if any(m.get(k) is not None and not NUMBER.fullmatch(text(m[k]).strip()) for k in facts.LABOUR_METRICS):
            continue
        vals = {k: None if m.get(k) is None else rounded(m[k], 2) for k in facts.LABOUR_METRICS}
        first = {"periodo_original": d.get("periodo_original"), "sexo_hombre": vals["sexo_hombre"], "sexo_mujer": vals["sexo_mujer"]}
        last = {k: vals[k] for k in ("nacional_total", "area_urbana", "area_rural")}
        k = (fecha, name)
        expected[k] = {**(expected[k] if k in expected else first), **last, "fecha_extraccion": when}
    got = {(r.fecha, r.nombre_indicador): r for r in facts.expand_labour_survey(current).collect()}
    assert set(got) == set(expected)
    for k, v in expected.items():
        assert {c: getattr(got[k], c) for c in v} == v, k


def test_employment_matrix(current):
    expected = {}
    for ind, key, when, d in records(current, "MATRIZ_EMPLEO_VAB", "MATRIZ_EMPLEO_TOTAL"):
        digits = re.sub(r"[^0-9]", "", text(d.get("anio")) or "")
        fecha = dt.date(int(digits) if digits else 2000, 1, 1)
        v = d.get("valor")
        if d.get("codigo_cie") is None or (v is not None and not NUMBER.fullmatch(text(v).strip())):
            continue
        tipo = "VAB" if ind == "MATRIZ_EMPLEO_VAB" else "EMPLEO_TOTAL"
        first = {"seccion": d.get("seccion"), "industria": d.get("industria"), "unidad": d.get("unidad")}
        k = (fecha, d["codigo_cie"], tipo)
        expected[k] = {**(expected[k] if k in expected else first),
                       "valor": None if v is None else rounded(v, 2), "fecha_extraccion": when}
    got = {(r.fecha, r.codigo_cie, r.tipo): r for r in facts.expand_employment_matrix(current).collect()}
    assert set(got) == set(expected)
    for k, v in expected.items():
        assert {c: getattr(got[k], c) for c in v} == v, k


def test_census_activity(current):
    expected = {}
    for _, key, when, d in records(current, "CENSO_RAMA_ACTIVIDAD"):
        entries = d.get("ramas_actividad") or {}
        if any(v is not None and not re.fullmatch(r"-?\d+", text(v).strip()) for v in entries.values()):
            continue
        code = d.get("codigo_provincia")
        prov = str(code).zfill(2) if code is not None else CODES.get(fold(d.get("provincia")), "90")
        canton = fold(d.get("canton")) if d.get("canton") is not None else None
        for rama, n in entries.items():
            expected[(prov, canton, d.get("sexo"), d.get("rango_edad"), rama)] = (
                None if n is None else int(text(n).strip()), when)
    got = {(r.cod_provincia, r.canton, r.sexo, r.rango_edad, r.rama_actividad): (r.personas_ocupadas, r.fecha_extraccion)
           for r in facts.expand_census_activity(current).collect()}
    assert got == expected
