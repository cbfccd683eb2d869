"""Export-dump parsing against a plain-Python character-level tokenizer."""

import json
import os
import re

from cordillera.sources.dump import dump_reject_report, dump_to_envelope, parse_inserts


def tokenize(values):
    """Split on commas outside single quotes; a doubled quote inside is one quote; bare null is None."""
    out, cur, quoted, in_q, i = [], "", False, False, 0
    while i < len(values):
        c = values[i]
        if in_q:
            if c == "'" and values[i + 1:i + 2] == "'":
                cur += "'"
                i += 2
                continue
            if c == "'":
                in_q = False
            else:
                cur += c
        elif c == "'":
            in_q, quoted, cur = True, True, ""
        elif c == ",":
            out.append(cur if quoted else (None if cur.strip().lower() == "null" else cur.strip()))
            cur, quoted = "", False
        elif not quoted:
            cur += c
        i += 1
    out.append(cur if quoted else (None if cur.strip().lower() == "null" else cur.strip()))
    return out


def expected(lines):
    result = {}
    for source, line_no, line in lines:
        if not line.strip().lower().startswith("insert into tab_consolidado"):
            continue
        body = re.search(r"(?is)\bvalues\s*\((.*)\)\s*;?\s*$", line).group(1)
        body = re.sub(r"(?i)to_date\(\s*'([^']*)'\s*,\s*'[^']*'\s*\)", r"'\1'", body)
        v = tokenize(body)
        if len(v) < 9:
            result[(source, line_no)] = "field_count"
            continue
        payload = v[6] or ""
        if len(payload) >= 2 and payload[0] == payload[-1] == '"':
            payload = payload[1:-1]
        payload = payload.replace('\\"', '"')
        try:
            json.loads(payload)
        except ValueError:
            result[(source, line_no)] = "invalid_json"
            continue
        result[(source, line_no)] = (v[1], v[3] or "COMPLETO", v[5], payload, v[7], v[8] or "")
    return result


# Made-up export lines covering the dump rules.
HAND_LINES = [
    ("f.sql", 1, "-- comentario"),
    ("f.sql", 2, "SET DEFINE OFF;"),
    ("f.sql", 3, "Insert into TAB_CONSOLIDADO (ID,INDICADOR,FECHA_EXTRACCION,ESTADO,NECESITA_RESPALDO,DETALLE_ERROR,"
                 "DATOS_JSON,DATO_CLAVE,HASH_CONTENIDO) values ('1','RIESGO_PAIS',to_date('28/11/25','DD/MM/RR'),"
                 "null,null,'it''s, fine','\"{\\\"fecha_fiscal\\\": \\\"2024-01-02\\\", \\\"valor\\\": 5}\"','2024-01-02',null);"),
    ("f.sql", 4, "INSERT INTO tab_consolidado (ID,INDICADOR,FECHA_EXTRACCION,ESTADO,NECESITA_RESPALDO,DETALLE_ERROR,"
                 "DATOS_JSON,DATO_CLAVE,HASH_CONTENIDO) values ('2','RIESGO_PAIS',to_date('01/02/75','DD/MM/RR'),"
                 "'COMPLETO','1',null,'{\"a\": \"x,y\"}','k','abc');"),
    ("f.sql", 5, "insert into tab_consolidado (ID) values ('3','RIESGO_PAIS',to_date('01/02/75','DD/MM/RR'),'C','1',null,'{}','k');"),
    ("f.sql", 6, "insert into tab_consolidado (ID) values ('4','X',to_date('01/02/75','DD/MM/RR'),'C','1',null,'{\"roto\": ','k','h');"),
    ("f.sql", 7, "insert into otra_tabla (ID) values ('5');"),
    ("f.sql", 8, "COMMIT;"),
]


def test_hand_lines(spark):
    lines = spark.createDataFrame(HAND_LINES, "source_file string, line_no bigint, line string")
    exp = expected(HAND_LINES)
    landed = {(r.source_file, r.line_no): r for r in dump_to_envelope(lines).collect()}
    rejects = {(r.source_file, r.line_no): r.reason for r in dump_reject_report(lines).collect()}
    assert rejects == {k: v for k, v in exp.items() if isinstance(v, str)}
    assert set(landed) == {k for k, v in exp.items() if not isinstance(v, str)}
    first = landed[("f.sql", 3)]
    assert first.detalle_error == "it's, fine"
    assert json.loads(first.datos_json) == {"fecha_fiscal": "2024-01-02", "valor": 5}
    assert first.estado == "COMPLETO" and first.necesita_respaldo == 0 and first.hash_contenido == ""
    assert str(first.fecha_extraccion) == "2025-11-28 00:00:00"
    assert str(landed[("f.sql", 4)].fecha_extraccion) == "1975-02-01 00:00:00"


def test_odd_dump_matches_plain_tokenizer(spark, data_root):
    lines = spark.read.parquet(os.path.join(data_root, "odd", "dump_lines.parquet"))
    exp = expected([(r.source_file, r.line_no, r.line) for r in lines.collect()])
    got = {}
    for r in parse_inserts(lines).collect():
        got[(r.source_file, r.line_no)] = r.reason or (
            r.indicador, r.estado, r.detalle_error, r.datos_json, r.dato_clave, r.hash_contenido)
    assert got == exp


def test_copied_lines_count_once(spark):
    lines = spark.createDataFrame(HAND_LINES, "source_file string, line_no bigint, line string")
    doubled = lines.unionByName(lines)  # every line delivered twice, as copies
    assert dump_to_envelope(doubled).count() == dump_to_envelope(lines).count()
    assert dump_reject_report(doubled).count() == dump_reject_report(lines).count()
