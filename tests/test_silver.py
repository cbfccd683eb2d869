"""Agency-file cleaners on small made-up sheets with the dirt the files carry."""

import datetime as dt

from cordillera.plans import silver
from cordillera.plans.companies import clean_company_directory, clean_company_ranking, company_directory_profile
from cordillera.operators.profile import null_profile

SHEET = "source_file string, sheet string, row_no int, cells array<string>"


def sheet(spark, rows):
    return spark.createDataFrame(rows, SHEET)


def test_real_gdp_keeps_year_rows(spark):
    rows = [("pib_per_capita.xlsx", "s", 9, ["Año", "PIB"])] + [
        ("pib_per_capita.xlsx", "s", 10, ["2023", "1.5", "10", "2", ""]),
        ("pib_per_capita.xlsx", "s", 11, ["2024 (p)", "2", "-", "3", "0.5"]),
        ("pib_per_capita.xlsx", "s", 12, ["2022P", "2", "1", "3", "0.5"]),
        ("pib_per_capita.xlsx", "s", 13, ["Fuente: nota", None]),
        ("pib_per_capita.xlsx", "s", 14, ["2024", "2"]),
    ]
    got = [tuple(r) for r in silver.clean_real_gdp(sheet(spark, rows)).orderBy("anio", "pib_musd").collect()]
    assert got == [(2023, 1.5, 10.0, 2.0, None), (2024, 2.0, None, 3.0, 0.5), (2024, 2.0, None, None, None)]


def test_oil_risk_alignment(spark):
    rows = [
        ("wti_diario.csv", None, 0, ["﻿fecha", "precio"]),
        ("wti_diario.csv", None, 1, ["2020-01-02", "55,5"]),
        ("wti_diario.csv", None, 2, ["2020-01-02", "56"]),
        ("wti_diario.csv", None, 3, ["2020-01-03", "1.234,5"]),
        ("riesgo_pais.csv", None, 1, ["2020-01-02", "-5"]),
        ("riesgo_pais.csv", None, 2, ["2020-01-02", "700"]),
        ("riesgo_pais.csv", None, 3, ["2030-01-01", "700"]),
        ("crudo_ecu_mensual.csv", None, 1, ["01/01/2020", "50,1"]),
    ]
    got = silver.clean_oil_risk(sheet(spark, rows), as_of="2025-01-01")
    out = sorted(((r.fecha, r.precio_petroleo_wti, r.precio_crudo_ecu, r.riesgo_pais_pb) for r in got.collect()), key=str)
    day = dt.date(2020, 1, 2)
    assert out == sorted([(dt.date(2020, 1, 1), None, 50.1, None), (day, 55.5, None, None), (day, 55.5, None, 700.0),
                          (day, 56.0, None, None), (day, 56.0, None, 700.0)], key=str)
    profile = {r.columna: r for r in null_profile(got).collect()}
    assert profile["precio_crudo_ecu"].nulos == 4 and str(profile["precio_crudo_ecu"].pct_nulos) == "80.00"


def test_expectations_first_row_per_date_and_range(spark):
    rows = [
        ("iee.xlsx", "h", 7, ["fecha"]),
        ("iee.xlsx", "h", 8, ["2020-01-01 00:00:00", "201", "0", "200", "-1", "50"]),
        ("iee.xlsx", "h", 9, ["2020-01-01", "1", "1", "1", "1", "1"]),
        ("iee.xlsx", "h", 10, ["Nota al pie"]),
    ]
    got = silver.clean_expectations(sheet(spark, rows)).collect()
    assert [tuple(r) for r in got] == [(dt.date(2020, 1, 1), None, 0.0, 200.0, None, 50.0)]


def test_value_added_unpivot(spark):
    rows = [
        ("vab_provincial.xlsx", "v", 8, ["COD.", "Provincia", "2022", "2023 (p)"]),
        ("vab_provincial.xlsx", "v", 9, ["9.0", "  el oro ", "10", ""]),
        ("vab_provincial.xlsx", "v", 10, ["Total", "x", "10", "1"]),
    ]
    got = [tuple(r) for r in silver.clean_value_added(sheet(spark, rows)).collect()]
    assert got == [(2022, "09", "El Oro", 10.0)]  # cells are trimmed before title case


def test_labour_survey_periods(spark):
    rows = [
        ("enemdu_tasas.xlsx", "t", 0, ["Encuesta"]), ("enemdu_tasas.xlsx", "t", 1, ["", ""]),
        ("enemdu_tasas.xlsx", "t", 2, ["ENEMDU", "dic-07", "Tasa", "1", "2", "3", "9", "9"]),
        ("enemdu_tasas.xlsx", "t", 3, ["ENEMDU", "Promedio 2008", "Tasa", "1", "2", "x"]),
        ("enemdu_tasas.xlsx", "t", 4, ["ENEMDU", "dic-07", "", "1"]),
    ]
    got = sorted(silver.clean_labour_survey(sheet(spark, rows)).collect(), key=lambda r: r.periodo)
    assert [(r.fecha, r.anio, r.total_rural) for r in got] == [(None, None, None), (dt.date(2007, 12, 1), 2007, 3.0)]


def test_census_by_header_name(spark):
    rows = [
        ("censo_2022_actividad.csv", None, 0, ["sexo", "canton", "provincia", "total_personas", "rama_actividad"]),
        ("censo_2022_actividad.csv", None, 1, ["Mujer", "san josé", "AZUAY", "12", "agricultura y pesca"]),
        ("censo_2022_actividad.csv", None, 2, []),
    ]
    got = [tuple(r) for r in silver.clean_census(sheet(spark, rows)).collect()]
    assert sorted(got, key=str) == sorted([("Azuay", "San José", "Agricultura Y Pesca", "Mujer", 12.0, 2022),
                                           (None, None, None, None, None, 2022)], key=str)


def test_company_files(spark):
    ranking = spark.createDataFrame([
        ("2019.0", "100", "A", "G", "c", "c1", "P", "1,0", "2", " 1.2345E+05 ", "-", "", "3", "4"),
        ("2019", "101", "B", "G", "c", "c1", "P", "", "", "", "", "1", "1", "1"),
        ("2019", "x", "C", "G", "c", "c1", "P", "", "", "-", None, None, None, None),
    ], "anio string, expediente string, nombre string, tamanio string, ciiu_n1 string, ciiu_n6 string, "
       "provincia string, total_gastos string, impuesto_renta string, ingresos_ventas string, activos string, "
       "patrimonio string, utilidad_an_imp string, n_empleados string")
    clean = clean_company_ranking(ranking).orderBy("nombre").collect()
    assert [(r.anio, r.expediente, r.ciiu_n1, r.ingresos_ventas, r.activos) for r in clean] == [
        (2019, 100, "C", 123450.0, None), (2019, None, "C", None, None)]
    directory = spark.createDataFrame([
        ("1", "0912345678001", "cía-ltda s.a.", "A", "9", "  guayas"),
        ("1", "0912345678001", "cía-ltda s.a.", "A", "9", "  guayas"),
        ("2", "912345678001", "x", "A", "9.0", "Guayas"),
        (None, "0912345678001", "y", "A", "17", "PICHINCHA"),
        ("3", "1712345678001", "z", "A", "9.0", None),
    ], "expediente string, ruc string, nombre string, tipo string, pro_codigo string, provincia string")
    clean = clean_company_directory(directory).orderBy("expediente").collect()
    assert [(r.expediente, r.nombre, r.pro_codigo, r.provincia) for r in clean] == [
        (1, "Cía-Ltda S.A.", "09", "Guayas"), (1, "Cía-Ltda S.A.", "09", "Guayas"), (3, "Z", "9.0", None)]
    profile = company_directory_profile(directory).first().asDict()
    assert profile == {"filas_entrada": 5, "filas": 3, "empresas": 2, "provincias": 1, "sin_expediente": 1,
                       "ruc_invalido": 1}


def test_company_revenue_growth(spark):
    from cordillera.plans.companies import company_revenue_growth
    rows = spark.createDataFrame([
        (2020, 1, "G", 100.0, 10.0), (2020, 1, "G", 50.0, 10.0), (2021, 1, "G", 150.0, None),
        (2023, 1, "G", None, 5.0), (2021, 2, "C", 0.0, 1.0), (2022, 2, "C", 10.0, 2.0), (2022, None, "C", 1.0, 1.0),
    ], "anio int, expediente bigint, ciiu_n1 string, ingresos_ventas double, activos double")
    got = {(r.expediente, r.anio): (r.anio_anterior, r.crecimiento_ingresos_pct, r.crecimiento_activos_pct)
           for r in company_revenue_growth(rows).collect()}
    assert got == {(1, 2020): (None, None, None), (1, 2021): (2020, 50.0, None), (1, 2023): (2021, None, None),
                   (2, 2021): (None, None, None), (2, 2022): (2021, None, 100.0)}


def test_copied_sheet_rows_count_once(spark):
    rows = [
        ("vab_provincial.xlsx", "v", 8, ["COD.", "Provincia", "2022"]),
        ("vab_provincial.xlsx", "v", 9, ["01", "Azuay", "10"]),
    ]
    once = silver.clean_value_added(sheet(spark, rows)).count()
    assert silver.clean_value_added(sheet(spark, rows + rows)).count() == once == 1
