"""The dump load on made-up export lines, and places of facts on the odd tables."""

import datetime as dt
import os
import tempfile

import pytest

from cordillera.operators.sinks import current_path
from cordillera.plans import facts
from cordillera.plans.loads import dump_envelope_load

NOW = dt.datetime(2025, 1, 1)
ENVELOPE = ("indicador string, dato_clave string, fecha_extraccion timestamp_ntz, estado string, necesita_respaldo smallint, "
            "detalle_error string, datos_json string, hash_contenido string, last_arrival_id bigint")


def insert(key, digest, payload='{"v":1}', date="to_date('02/03/25','DD/MM/RR')"):
    return ("Insert into TAB_CONSOLIDADO (ID,INDICADOR,FECHA_EXTRACCION,ESTADO,NECESITA_RESPALDO,DETALLE_ERROR,DATOS_JSON,DATO_CLAVE,"
            f"HASH_CONTENIDO) values (1,'A',{date},'INCOMPLETO',0,null,'{payload}','{key}','{digest}');")


def test_dump_load_merges_and_accounts(spark):
    current = spark.createDataFrame([("A", "k", NOW, "COMPLETO", 0, None, "{}", "h1", 70), ("A", "s", NOW, "COMPLETO", 0, None, "{}", "h1", 90)],
                                    ENVELOPE)
    lines = spark.createDataFrame([
        ("b.sql", 1, insert("k", "h3")), ("a.sql", 9, insert("k", "h2")), ("a.sql", 10, insert("s", "h1")), ("a.sql", 11, insert("n", "h5")),
        ("a.sql", 12, insert("n", "h5")), ("b.sql", 2, insert("x", "h", "{")), ("b.sql", 3, insert("x", "h", date="null")),
        ("b.sql", 4, "COMMIT;")], "source_file string, line_no bigint, line string")
    out = tempfile.mkdtemp(prefix="load-")
    first = dump_envelope_load(lines, current, out)
    got = {r.dato_clave: (r.estado, r.hash_contenido, r.source_file, r.line_no) for r in first.collect()}
    assert got == {"k": ("COMPLETO", "h3", "b.sql", 1), "s": ("COMPLETO", "h1", None, None), "n": ("INCOMPLETO", "h5", "a.sql", 11)}
    report = spark.read.parquet(current_path(spark, f"{out}/report")).first()
    assert tuple(report) == (7, 2, 1, 2, 2)
    rejected = spark.read.parquet(current_path(spark, f"{out}/inserts")).filter("reason IS NOT NULL")
    assert {(r.source_file, r.line_no, r.reason) for r in rejected.collect()} == {("b.sql", 2, "invalid_json"), ("b.sql", 3, "missing_key")}
