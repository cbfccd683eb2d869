"""Dashboard tables on made-up fact rows with a pinned reporting date."""

import datetime as dt
from decimal import Decimal

from cordillera.plans import gold

STAMP = dt.datetime(2026, 1, 1)


def test_oil_moving_average_uses_rows_not_days(spark):
    start = dt.date(2025, 1, 1)
    rows = []
    for i in range(40):
        day = start + dt.timedelta(days=3 * i)  # gaps between dates
        price = None if i % 7 == 3 else Decimal(i)  # some missing prices; day 0 has a price of 0
        rows.append((day, price, 100 + i if i % 5 else None, STAMP + dt.timedelta(minutes=i)))
    rows.append((dt.date(2020, 1, 1), Decimal(5), 1, STAMP + dt.timedelta(days=9)))  # outside the year, still stamps
    rows.append((start + dt.timedelta(days=200), None, None, STAMP))                 # both NULL: left out
    oil = spark.createDataFrame(rows, "fecha date, precio_wti decimal(10,4), riesgo_pais_pb int, fecha_extraccion timestamp_ntz")
    out = gold.gold_oil_moving_avg(oil, as_of="2025-12-31").collect()
    kept = [r for r in rows[:40] if r[0] >= dt.date(2024, 12, 31) and (r[1] is not None or r[2] is not None)]
    assert [r.fecha for r in out] == [r[0] for r in kept]
    for n, r in enumerate(out):
        window = [k[1] for k in kept[max(0, n - 29):n + 1] if k[1] is not None]
        expected = float(sum(window) / len(window)) if window else None
        assert (r.wti_promedio_30d is None and expected is None) or abs(r.wti_promedio_30d - expected) < 1e-9
    assert out[0].var_wti_pct_diario is None and out[1].var_wti_pct_diario is None  # first row; base price 0
    assert out[2].var_wti_pct_diario == Decimal("100.00")
    assert all(r.ultima_extraccion == STAMP + dt.timedelta(days=9) for r in out)


def test_gdp_trend(spark):
    real = spark.createDataFrame([
        (dt.date(y, 1, 1), Decimal(y), Decimal(1), Decimal(g) if g is not None else None, STAMP)
        for y, g in [(2004, "1"), (2005, "2.5"), (2006, "0"), (2007, None), (2008, "-1")]
    ], "fecha date, pib_musd decimal(14,4), pib_percapita decimal(12,4), variacion_pct decimal(8,4), fecha_extraccion timestamp_ntz")
    nominal = spark.createDataFrame([(dt.date(2005, 1, 1), Decimal("10.50"), STAMP), (dt.date(2006, 1, 1), Decimal("12.00"), STAMP),
                                     (dt.date(2008, 1, 1), Decimal("13.00"), STAMP)],
                                    "fecha date, pib_percapita_nominal_usd decimal(12,2), fecha_extraccion timestamp_ntz")
    out = {r.anio: r for r in gold.gold_gdp_trend(real, nominal, as_of="2025-06-30").collect()}
    assert sorted(out) == [2005, 2006, 2007, 2008]
    assert [out[y].clasificacion_ciclo for y in (2005, 2006, 2007, 2008)] == [
        "Crecimiento fuerte", "Estancamiento", None, "Contracción"]
    assert out[2005].var_percapita_usd is None and out[2006].var_percapita_usd == Decimal("1.50")
    assert out[2008].var_percapita_usd is None and out[2008].ultimo_anio == 2008


def test_value_added_ranking_with_ties(spark):
    geo = spark.createDataFrame([(1, "Azuay"), (2, "Bolívar"), (3, "Cañar")], "id_geo bigint, provincia string")
    rows = [
        (dt.date(2020, 1, 1), "01", 1, "A", Decimal(60)), (dt.date(2020, 1, 1), "02", 2, "A", Decimal(30)),
        (dt.date(2020, 1, 1), "02", 2, "B", Decimal(30)), (dt.date(2020, 1, 1), "03", 3, "B", Decimal(10)),
        (dt.date(2021, 1, 1), "01", 1, "A", Decimal(90)), (None, "01", 1, "A", Decimal(1)),
    ]
    va = spark.createDataFrame(rows, "fecha date, cod_provincia string, id_geo bigint, sector string, vab_miles_usd decimal(16,4)")
    out = {(r.anio, r.provincia, r.sector): r for r in gold.gold_value_added_by_sector(va, geo).collect()}
    assert len(out) == 5
    a20 = out[(2020, "Azuay", "A")]
    assert a20.ranking_provincia == 1 and out[(2020, "Bolívar", "A")].ranking_provincia == 1   # tied totals
    assert out[(2020, "Cañar", "B")].ranking_provincia == 4   # three rows have a larger province total
    assert a20.participacion_sector_pct == Decimal("46.15") and a20.participacion_prov_en_sector_pct == Decimal("66.67")
    assert a20.nivel_concentracion == "Alta concentración (>20%)"
    assert out[(2021, "Azuay", "A")].variacion_anual_pct == Decimal("50.00")


def test_graduates_vs_companies(spark):
    schools = spark.createDataFrame([("A", "2022-2023", "09", None, 10, STAMP), ("B", "2023-2024", "09", 5, 20, STAMP)],
                                    "amie string, periodo_lectivo string, cod_provincia string, bach3_total int, "
                                    "total_estudiantes int, fecha_extraccion timestamp_ntz")
    companies = spark.createDataFrame([(1, "2024", "09", "ACTIVA", STAMP), (2, "2024", "09", None, STAMP),
                                       (3, "2024", "09", "INACTIVA", STAMP), (4, "2025", "17", "ACTIVA", STAMP)],
                                      "expediente bigint, periodo_reporte string, cod_provincia string, "
                                      "situacion_legal string, fecha_extraccion timestamp_ntz")
    geo = spark.createDataFrame([("09", "0901", "Guayas"), ("09", "0000", "Aaa"), ("17", "0000", "Pichincha")],
                                "cod_provincia string, canton_key string, provincia string")
    contributions = spark.createDataFrame([("MINEDUC_AMIE_COSTA", "09", "0901"), ("SUPERCIAS_DIRECTORIO", "09", "0000"),
                                           ("SUPERCIAS_DIRECTORIO", "17", "0000")],
                                          "indicador string, cod_provincia string, canton_key string")
    out = {r.cod_provincia: r for r in gold.gold_graduates_vs_companies(schools, companies, geo, contributions).collect()}
    assert out["09"].provincia == "Guayas" and out["17"].provincia == "Pichincha"
    assert (out["09"].total_bachilleres_3ro, out["09"].total_empresas_activas, out["09"].num_instituciones) == (5, 2, 2)
    assert out["09"].ratio_bachilleres_por_empresa == Decimal("2.50")
    assert out["17"].total_bachilleres_3ro == 0 and out["17"].periodo_lectivo is None
    assert out["17"].ratio_bachilleres_por_empresa == Decimal("0.00")
    assert out["09"].total_nacional_empresas == 3 and out["09"].total_nacional_bachilleres == 5
