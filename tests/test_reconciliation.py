"""The workbook-versus-register comparison on made-up rows."""

from cordillera.plans.schools import enrolment_vs_register


def test_null_provinces_of_both_sources_meet(spark):
    fact = spark.createDataFrame([("A", "2020-2021", 10), ("B", "2020-2021", 5)], "cod_amie string, anio_lectivo string, total_estudiantes int")
    institutions = spark.createDataFrame([("A", 1), ("B", 2)], "cod_amie string, id_ubicacion int")
    locations = spark.createDataFrame([(1, None), (2, "Loja")], "id_ubicacion int, provincia string")
    register = spark.createDataFrame([("A", None, "2020-2021", 7), ("C", "AZUAY", "2020-2021", 3)],
                                     "amie string, provincia string, anio_lectivo string, total_estudiantes int")
    got = {r.provincia: (r.estudiantes_libro, r.estudiantes_registro, r.dif_estudiantes)
           for r in enrolment_vs_register(fact, institutions, locations, register).collect()}
    assert got == {None: (10, 7, 3), "LOJA": (5, None, None), "AZUAY": (None, 3, None)}
