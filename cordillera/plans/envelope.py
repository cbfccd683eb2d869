"""The envelope: landed records of the extraction robot merged into one current row per key.

`envelope_log` holds every delivered record in arrival order. The current envelope is the
hash-gated merge of it (see `cordillera.operators.merge`); the reports here read either the log
(constraint audit, merge outcomes) or the current envelope (status, complete-record scans).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cordillera.operators.merge import hash_gated_upsert, is_valid_json, merge_outcomes
from cordillera.session import scratch_path
from cordillera.tables import read_table

STATUSES = ("COMPLETO", "INCOMPLETO")


def current_envelope(log: DataFrame) -> DataFrame:
    """One row per (indicador, dato_clave): first status, last changed payload."""
    return hash_gated_upsert(log)


def written_envelope(log: DataFrame, indicators: Sequence[str] | None = None) -> DataFrame:
    """The current envelope as a written table partitioned by indicator, for queries that expand several
    indicators: the log is merged once, and each expander reads only its own indicators' files. Only the records
    of `indicators` are merged, or all; the indicator is part of the merge key, so others make no difference."""
    if indicators is not None:
        log = log.filter(F.col("indicador").isin(*indicators))
    current, path = current_envelope(log), scratch_path(log.sparkSession, "envelope")
    current.write.partitionBy("indicador").parquet(path)
    return log.sparkSession.read.schema(current.schema).parquet(path)


def envelope_scan_complete(current: DataFrame, indicador: str | None = None) -> DataFrame:
    """Current records whose extraction completed, of one indicator or of all."""
    rows = current.filter(F.col("estado") == "COMPLETO")
    if indicador is not None:
        rows = rows.filter(F.col("indicador") == indicador)
    return rows


def extraction_status(current: DataFrame) -> DataFrame:
    """Per indicator: latest extraction and complete / incomplete record counts."""
    status = current.groupBy("indicador").agg(
        F.max("fecha_extraccion").alias("ultima_extraccion"),
        F.count(F.lit(1)).cast("bigint").alias("total_registros"),
        F.count_if(F.col("estado") == "COMPLETO").cast("bigint").alias("registros_ok"),
        F.count_if(F.col("estado") == "INCOMPLETO").cast("bigint").alias("registros_error"),
    )
    return status.orderBy("indicador")


def load_reconciliation(log: DataFrame) -> DataFrame:
    """Per indicator: how landed rows fared in the merge (rejected, inserted, updated, unchanged)."""
    return merge_outcomes(log)


# Declared limits of the envelope table, in characters.
LENGTH_LIMITS = {"indicador": 50, "estado": 15, "detalle_error": 4000, "dato_clave": 200, "hash_contenido": 32}
REQUIRED = ["indicador", "fecha_extraccion", "estado", "necesita_respaldo", "datos_json", "dato_clave", "hash_contenido"]


def envelope_constraint_audit(log: DataFrame) -> DataFrame:
    """Landed rows breaking each declared rule of the envelope table, one row per rule (all six)."""
    checks = log.agg(
        F.count_if(~F.coalesce(F.col("estado").isin(*STATUSES), F.lit(False))).alias("estado_invalido"),
        F.count_if(F.greatest(*[F.col(c).isNull() for c in REQUIRED])).alias("requerido_nulo"),
        F.count_if(F.greatest(*[F.coalesce(F.char_length(c) > n, F.lit(False)) for c, n in LENGTH_LIMITS.items()])
                   ).alias("longitud_excedida"),
        F.count_if(~F.coalesce(is_valid_json(F.col("datos_json")), F.lit(False))).alias("json_invalido"),
        F.count_if(~F.coalesce(F.col("necesita_respaldo").isin(0, 1), F.lit(False))).alias("respaldo_invalido"),
    )
    # Every row after the first of its key repeats it; counting per key combines map-side.
    repeats = log.groupBy("indicador", "dato_clave").count().agg(
        F.coalesce(F.sum(F.col("count") - 1), F.lit(0)).alias("clave_repetida"))
    rules = ["estado_invalido", "requerido_nulo", "longitud_excedida", "json_invalido", "respaldo_invalido"]
    pairs = ", ".join(f"'{r}', CAST(`{r}` AS BIGINT)" for r in rules)
    per_row = checks.selectExpr(f"stack({len(rules)}, {pairs}) AS (regla, filas)")
    per_key = repeats.select(F.lit("clave_repetida").alias("regla"), F.col("clave_repetida").cast("bigint").alias("filas"))
    return per_row.unionByName(per_key)


def envelope_hash_upsert_at(spark: SparkSession, folder: str) -> DataFrame:
    return current_envelope(read_table(spark, folder, "envelope_log"))


def envelope_scan_complete_at(spark: SparkSession, folder: str) -> DataFrame:
    return envelope_scan_complete(envelope_hash_upsert_at(spark, folder))


def extraction_status_at(spark: SparkSession, folder: str) -> DataFrame:
    return extraction_status(envelope_hash_upsert_at(spark, folder))


def load_reconciliation_at(spark: SparkSession, folder: str) -> DataFrame:
    return load_reconciliation(read_table(spark, folder, "envelope_log"))


def envelope_constraint_audit_at(spark: SparkSession, folder: str) -> DataFrame:
    return envelope_constraint_audit(read_table(spark, folder, "envelope_log"))


def dump_to_envelope_at(spark: SparkSession, folder: str) -> DataFrame:
    from cordillera.sources.dump import dump_to_envelope
    return dump_to_envelope(read_table(spark, folder, "dump_lines"))


def dump_reject_report_at(spark: SparkSession, folder: str) -> DataFrame:
    from cordillera.sources.dump import dump_reject_report
    return dump_reject_report(read_table(spark, folder, "dump_lines"))


# Expected-result SQL (DuckDB dialect, raw tables registered as views by name) for comparison tests.
# The current envelope: a row changes its key when its hash differs from the previous valid row's.
CURRENT_ENVELOPE_SQL = """
WITH valid AS (
    SELECT * FROM envelope_log WHERE json_valid(datos_json)
), ordered AS (
    SELECT *, lag(hash_contenido) OVER w AS prev_hash, row_number() OVER w AS n
    FROM valid WINDOW w AS (PARTITION BY indicador, dato_clave ORDER BY arrival_id)
), changes AS (
    SELECT * FROM ordered WHERE n = 1 OR prev_hash IS DISTINCT FROM hash_contenido
)
SELECT indicador, dato_clave,
       last(fecha_extraccion ORDER BY arrival_id) AS fecha_extraccion,
       first(estado ORDER BY arrival_id) AS estado,
       first(necesita_respaldo ORDER BY arrival_id) AS necesita_respaldo,
       first(detalle_error ORDER BY arrival_id) AS detalle_error,
       last(datos_json ORDER BY arrival_id) AS datos_json,
       last(hash_contenido ORDER BY arrival_id) AS hash_contenido,
       max(arrival_id) AS last_arrival_id
FROM changes GROUP BY indicador, dato_clave
"""

EXTRACTION_STATUS_SQL = f"""
SELECT indicador, max(fecha_extraccion) AS ultima_extraccion, count(*) AS total_registros,
       count(*) FILTER (WHERE estado = 'COMPLETO') AS registros_ok,
       count(*) FILTER (WHERE estado = 'INCOMPLETO') AS registros_error
FROM ({CURRENT_ENVELOPE_SQL}) GROUP BY indicador ORDER BY indicador
"""

LOAD_RECONCILIATION_SQL = """
WITH flagged AS (
    SELECT indicador, dato_clave, arrival_id, hash_contenido, json_valid(datos_json) AS ok FROM envelope_log
), ordered AS (
    SELECT *, lag(hash_contenido) OVER w AS prev_hash, row_number() OVER w AS n
    FROM flagged WHERE ok WINDOW w AS (PARTITION BY indicador, dato_clave ORDER BY arrival_id)
), outcomes AS (
    SELECT indicador, CASE WHEN n = 1 THEN 'insert' WHEN prev_hash IS DISTINCT FROM hash_contenido THEN 'update'
                           ELSE 'same' END AS outcome FROM ordered
    UNION ALL SELECT indicador, 'reject' FROM flagged WHERE NOT ok
)
SELECT indicador, count(*) AS leidos, count(*) FILTER (WHERE outcome = 'reject') AS rechazados,
       count(*) FILTER (WHERE outcome = 'insert') AS insertados,
       count(*) FILTER (WHERE outcome = 'update') AS actualizados,
       count(*) FILTER (WHERE outcome = 'same') AS sin_cambio
FROM outcomes GROUP BY indicador
"""

ENVELOPE_CONSTRAINT_AUDIT_SQL = """
SELECT 'estado_invalido' AS regla, count(*) FILTER (WHERE coalesce(estado NOT IN ('COMPLETO', 'INCOMPLETO'), true)) AS filas
FROM envelope_log
UNION ALL SELECT 'requerido_nulo', count(*) FILTER (WHERE indicador IS NULL OR fecha_extraccion IS NULL OR estado IS NULL
    OR necesita_respaldo IS NULL OR datos_json IS NULL OR dato_clave IS NULL OR hash_contenido IS NULL) FROM envelope_log
UNION ALL SELECT 'longitud_excedida', count(*) FILTER (WHERE coalesce(length(indicador) > 50, false)
    OR coalesce(length(estado) > 15, false) OR coalesce(length(detalle_error) > 4000, false)
    OR coalesce(length(dato_clave) > 200, false) OR coalesce(length(hash_contenido) > 32, false)) FROM envelope_log
UNION ALL SELECT 'json_invalido', count(*) FILTER (WHERE NOT coalesce(json_valid(datos_json), false)) FROM envelope_log
UNION ALL SELECT 'clave_repetida', CAST(coalesce(sum(c - 1), 0) AS BIGINT) FROM (
    SELECT count(*) AS c FROM envelope_log GROUP BY indicador, dato_clave)
UNION ALL SELECT 'respaldo_invalido', count(*) FILTER (WHERE coalesce(necesita_respaldo NOT IN (0, 1), true))
FROM envelope_log
"""

ENVELOPE_HASH_UPSERT_SQL = CURRENT_ENVELOPE_SQL
