"""School-history snowflake: dedup, rounding rules, dimension numbering and reports."""
from cordillera.plans.schools import clean_school_register, register_required_columns, school_register_scan, top_provinces_by_graduates

SHEET = ("row_no bigint, clave_primaria string, periodo string, zona string, provincia string, cod_provincia string, "
         "canton string, cod_canton string, parroquia string, cod_parroquia string, nombre_institucion string, "
         "codigo_institucion string, tipo_educacion string, sostenimiento string, area string, regimen_escolar string, "
         "modallidad string, jornada string, docentes_femenino string, docentes_masculino string, total_docentes string, "
         "estudiantes_femenino string, estudiantes_masculino string, total_estudiantes string, nivel_educativo string")


def school(row_no, amie, periodo, total_doc, total_est, f="20", m="29", parroquia="P1", nivel="Inicial", prov="LOJA"):
    return (row_no, "k", periodo, "Z", prov, "11", "C", "1101", parroquia, "110150", "Escuela", amie, "T", "Fiscal",
            "Urbana", "Sierra", "Presencial", "Matutina", "1", "1", total_doc, f, m, total_est, nivel)


# Made-up workbook rows: repeated (school, year), `x` and `12.0` counts, a NULL parish, a newer level.
ROWS = [
    school(1, "A1", "2022-2023  Inicio", "40", "49"),
    school(2, "A1", "2022-2023 Inicio", "1", "1"),
    school(3, "A1", "2021-2022 Inicio", "8", "17", f="10", m="7"),
    school(4, "B2", "2022-2023 Inicio", "x", "12.9", f="6", m="6", parroquia=None, nivel="Bachillerato"),
    school(5, "B2", "2023-2024 Inicio", "0", "5", f="x", m="5", parroquia=None, nivel="EGB"),
]


# Made-up register lines: preamble, a header missing one column, quoted names holding `;`.
HEADER = ("Año_Lectivo;AMIE;Nombre Institución;Zona  ;Provincia;Cod_Provincia;Cantón;Cod_Cantón;Parroquia;"
          "Tipo Educación;Nivel Educación;Sostenimiento;Total_Docentes;Total_Estudiantes;Estudiantes_Femenino;"
          "Estudiantes_Masculino;EstudiantesFemeninoTercerAñoBACH;EstudiantesMasculinoTercerAñoBACH")


def register_lines(spark):
    lines = [("r.csv", i, "﻿Titulo" if i == 1 else "preambulo") for i in range(1, 11)]
    lines.append(("r.csv", 11, HEADER))
    lines.append(("r.csv", 12, '2022-2023 Inicio;A1;"Escuela ""La; Paz""";Z1;  loja ;11.0;c;101;p;T;Bachillerato;F;2;10;5;5;-;3'))
    lines.append(("r.csv", 13, "   "))
    lines.append(("r.csv", 14, "2022-2023 Inicio;A2;E;Z1;GUAYAS;9;c;901;p;T;Inicial;F;1;4;2;2;1;1"))
    return spark.createDataFrame(lines, "source_file string, line_no bigint, line string")


def test_register_scan_and_clean(spark):
    lines = register_lines(spark)
    scan = {r.line_no: r for r in school_register_scan(lines).collect()}
    assert set(scan) == {12, 14}
    assert scan[12].nombre_institucion == 'Escuela "La; Paz"' and scan[12].provincia == "  loja "
    assert scan[12].bach3_fem_promovidos is None
    clean = {r.line_no: r for r in clean_school_register(school_register_scan(lines)).collect()}
    assert (clean[12].provincia, clean[12].cod_provincia, clean[12].cod_canton) == ("Loja", "11", "0101")
    assert clean[12].bach3_total == 3.0 and clean[14].bach3_total == 2.0
    top = top_provinces_by_graduates(clean_school_register(school_register_scan(lines))).collect()
    assert [(r.posicion, r.provincia) for r in top] == [(1, "Loja"), (2, "Guayas")]
    req = {r.columna: r for r in register_required_columns(lines).collect()}
    assert len(req) == 24
    assert req["bach3_fem_promovidos"].presente is False and req["bach3_fem_promovidos"].llenas == 0
    assert req["bach3_femenino"].filas == 2 and req["bach3_femenino"].llenas == 1


def test_copied_register_lines_count_once(spark):
    lines = register_lines(spark)
    doubled = lines.unionByName(lines)  # every line delivered twice, as copies
    once = school_register_scan(lines)
    twice = school_register_scan(doubled)
    assert twice.count() == once.count() and twice.exceptAll(once).count() == 0
    req = {r.columna: r.filas for r in register_required_columns(doubled).collect()}
    assert req["amie"] == 2
