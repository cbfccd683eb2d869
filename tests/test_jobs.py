"""Whole jobs: written tables match their plans, and rewriting publishes a new version beside the old."""

import os
import tempfile

from cordillera.operators.sinks import current_path, list_versions
from cordillera.plans import facts, jobs
from cordillera.plans.envelope import current_envelope


def test_envelope_to_facts_versions(spark, data_root):
    log = spark.read.parquet(os.path.join(data_root, "odd", "envelope_log.parquet"))
    out = tempfile.mkdtemp(prefix="facts-")
    first = {r.tabla: r.filas for r in jobs.envelope_to_facts(spark, log, out).collect()}
    second = {r.tabla: r.filas for r in jobs.envelope_to_facts(spark, log, out).collect()}
    assert first == second
    assert list_versions(spark, os.path.join(out, "supercias_directorio")) == [0, 1]
    assert first["supercias_directorio"] == facts.expand_companies(current_envelope(log)).count()
    written = spark.read.parquet(current_path(spark, os.path.join(out, "envelope")))
    assert written.count() == first["envelope"] and "indicador" in written.columns
