"""Version history and quarantine on made-up log rows."""

import os
import tempfile

from cordillera.plans.history import envelope_quarantine, envelope_version_history

LOG = "arrival_id bigint, load_batch bigint, indicador string, dato_clave string, fecha_extraccion timestamp_ntz, datos_json string, hash_contenido string"


def log_of(spark, rows):
    return spark.createDataFrame([(i, 1, "A", key, None, text, digest) for i, key, text, digest in rows], LOG)


def test_versions_across_buckets(spark):
    log = log_of(spark, [
        (1, "k", "{}", "h1"), (2, "k", "{}", "h1"), (5, "k", "{}", "h1"), (6, "k", "{}", "h2"), (7, "k", "{", "h9"),
        (9, "k", "{}", "h2"), (13, "k", "{}", "h1"), (14, None, "{}", None), (15, None, "{}", None), (17, None, "{}", "h")])
    expected = {("k", 1, 1, 6), ("k", 2, 6, 13), ("k", 3, 13, None), (None, 1, 14, 17), (None, 2, 17, None)}
    for width in (1, 2, 4, 100):
        out = envelope_version_history(log, os.path.join(tempfile.mkdtemp(), "versions"), width)
        assert {(r.dato_clave, r.version, r.arrival_id, r.reemplazada_por) for r in out.collect()} == expected


def test_quarantine_tells_repaired_from_missing(spark):
    log = log_of(spark, [(1, "a", "{", "h"), (2, "a", "{}", "h"), (3, "a", "{'x':1}", "h"), (4, "b", None, "h"), (5, None, "[", "h"),
                         (6, None, "[]", "h")])
    out = envelope_quarantine(log, os.path.join(tempfile.mkdtemp(), "quarantine"))
    assert {(r.arrival_id, r.reparada, r.sin_registro) for r in out.collect()} == {
        (1, True, False), (3, False, False), (4, False, True), (5, True, False)}
