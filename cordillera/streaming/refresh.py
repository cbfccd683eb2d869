"""Incremental envelope refresh as a Structured Streaming job.

Landed envelope records arrive as files; a file stream feeds micro-batches to `foreachBatch`,
which merges each batch into the current envelope and rewrites the facts of the indicators the
batch touched. The state lives in a shared folder:

- `batches/<batch id>/<attempt>/envelope/__part=<indicador>`: the envelope rows of each indicator the
  batch touched, with a `seen_arrival_id` column (the highest arrival id seen per key); an indicator's
  current rows are in the newest committed batch that wrote it, so a batch rewrites only the
  indicators it touches, and each attempt writes its own folder (nothing is written over a version
  being read, nothing is deleted);
- `batches/<batch id>/<attempt>/landed`: the batch's valid rows, kept so that keys receiving rows
  older than what they have already seen can be recomputed exactly from their history;
- `batches/<batch id>/<attempt>/facts/<table>`: refreshed fact tables;
- `_commits/<batch id>-<attempt>`: written last; it names the attempt whose outputs count, and a
  batch with a commit marker is skipped when replayed;
- `_checkpoint`: the stream's own offsets, so a restart resumes after the last committed batch.

In the usual case, batches arrive in arrival order and each key is merged with just its stored row
(O(batch) work, see `apply_batch`); only out-of-order keys read their history.
"""

from __future__ import annotations

import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cordillera.operators.merge import ENVELOPE_COLUMNS, KEY, apply_batch, hash_gated_upsert, is_valid_json
from cordillera.plans.dimensions import dim_time
from cordillera.plans.facts import GEOGRAPHIC_INDICATORS
from cordillera.plans.jobs import expanded_tables

DATED_INDICATORS = {"PRECIO_PETROLEO_WTI", "RIESGO_PAIS", "BCE_IEE_GLOBAL", "PIB_REAL_PER_CAPITA",
                    "PIB_NOMINAL_PER_CAPITA", "INEC_ENEMDU_POBLACIONES", "VAB_CANTONAL_CIIU", "MATRIZ_EMPLEO_VAB",
                    "MATRIZ_EMPLEO_TOTAL"}
PARALLEL_WRITES = 4  # fact tables written at a time
# Tables built from the envelope and the indicators that feed them.
TABLE_SOURCES = {
    "dim_tiempo": DATED_INDICATORS,
    "dim_geografia": set(GEOGRAPHIC_INDICATORS),
    "petroleo_riesgo": {"PRECIO_PETROLEO_WTI", "RIESGO_PAIS"},
    "iee": {"BCE_IEE_GLOBAL"},
    "pib_real": {"PIB_REAL_PER_CAPITA"},
    "pib_nominal": {"PIB_NOMINAL_PER_CAPITA"},
    "enemdu": {"INEC_ENEMDU_POBLACIONES"},
    "vab_cantonal": {"VAB_CANTONAL_CIIU"},
    "matriz_empleo": {"MATRIZ_EMPLEO_VAB", "MATRIZ_EMPLEO_TOTAL"},
    "censo_actividad": {"CENSO_RAMA_ACTIVIDAD"},
    "censo_ocupacion": {"CENSO_GRUPO_OCUPACION"},
    "mineduc_amie": {"MINEDUC_AMIE_COSTA"},
    "supercias_directorio": {"SUPERCIAS_DIRECTORIO"},
}
DATED_TABLES = [table for table, sources in TABLE_SOURCES.items() if table != "dim_tiempo" and sources <= DATED_INDICATORS]
ENVELOPE_TYPES = {
    "indicador": "string", "dato_clave": "string", "fecha_extraccion": "timestamp_ntz", "estado": "string",
    "necesita_respaldo": "smallint", "detalle_error": "string", "datos_json": "string", "hash_contenido": "string",
    "last_arrival_id": "bigint",
}


def _hadoop_path(spark: SparkSession, path: str):
    p = spark._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark._jsc.hadoopConfiguration()), p


def _exists(spark: SparkSession, path: str) -> bool:
    fs, p = _hadoop_path(spark, path)
    return fs.exists(p)


def _commits(spark: SparkSession, state_root: str) -> dict[int, str]:
    """Committed batch ids and the attempt each one kept."""
    fs, p = _hadoop_path(spark, f"{state_root}/_commits")
    if not fs.exists(p):
        return {}
    out = {}
    for status in fs.listStatus(p):
        batch, _, attempt = status.getPath().getName().partition("-")
        if batch.isdigit() and attempt:
            out[int(batch)] = attempt
    return out


def _batch_root(state_root: str, batch_id: int, attempt: str) -> str:
    return f"{state_root}/batches/{batch_id}/{attempt}"


def _mark_committed(spark: SparkSession, state_root: str, batch_id: int, attempt: str) -> None:
    fs, p = _hadoop_path(spark, f"{state_root}/_commits/{batch_id}-{attempt}")
    fs.create(p, False).close()


def _empty_state(spark: SparkSession, landed: DataFrame) -> DataFrame:
    schema = hash_gated_upsert(landed.limit(0)).withColumn("seen_arrival_id", F.lit(None).cast("bigint")).schema
    return spark.createDataFrame([], schema)


def _late_keys(state: DataFrame, landed: DataFrame) -> DataFrame:
    """Keys that receive a row older than the newest one they have seen."""
    oldest = landed.groupBy(*KEY).agg(F.min("arrival_id").alias("__min"))
    return oldest.join(state.select(*KEY, "seen_arrival_id"), KEY).filter(F.col("__min") <= F.col("seen_arrival_id")).select(*KEY)


def merge_batch(state: DataFrame, landed: DataFrame, history: DataFrame) -> DataFrame:
    """New envelope state after applying the valid rows `landed` of one batch.

    Keys whose batch rows all follow what the key has seen are merged with their stored row only;
    keys that receive older rows are recomputed from `history`, which holds every valid row landed for them.
    Rows without news are dealt out again: left where they were read, they would gather in few files, and so in few
    tasks, as batches add up.
    """
    batch_keys = landed.groupBy(*KEY).agg(F.min("arrival_id").alias("__min"), F.max("arrival_id").alias("__max"))
    seen = state.select(*KEY, "seen_arrival_id")
    keys = batch_keys.join(seen, KEY, "left").withColumn(
        "__in_order", F.col("seen_arrival_id").isNull() | (F.col("__min") > F.col("seen_arrival_id")))

    in_order_keys = keys.filter("__in_order").select(*KEY)
    late_keys = keys.filter(~F.col("__in_order")).select(*KEY)
    fast = apply_batch(state.join(in_order_keys, KEY, "left_semi"), landed.join(in_order_keys, KEY, "left_semi"), checked=True)
    slow = hash_gated_upsert(history.join(late_keys, KEY, "left_semi"), checked=True)
    untouched = state.join(batch_keys.select(*KEY), KEY, "left_anti").repartition(*KEY)

    merged = fast.unionByName(slow).join(
        keys.select(*KEY, F.greatest(F.col("__max"), F.col("seen_arrival_id")).alias("seen_arrival_id")), KEY)
    return untouched.unionByName(merged.select(*ENVELOPE_COLUMNS, "seen_arrival_id"))


def _indicator_parts(spark: SparkSession, state_root: str, commits: dict[int, str],
                     before: int) -> dict[str, str]:
    """Per indicator, the folder of its current envelope rows among batches committed before `before`."""
    parts: dict[str, str] = {}
    for b in sorted((b for b in commits if b < before), reverse=True):
        fs, p = _hadoop_path(spark, f"{_batch_root(state_root, b, commits[b])}/envelope")
        if not fs.exists(p):
            continue
        for status in fs.listStatus(p):
            name = status.getPath().getName()
            if name.startswith("__part="):
                parts.setdefault(name[len("__part="):], status.getPath().toString())
    return parts


def refresh_batch(spark: SparkSession, batch: DataFrame, batch_id: int, state_root: str) -> None:
    """foreachBatch body: merge one micro-batch, publish the touched indicators' envelope rows and facts."""
    commits = _commits(spark, state_root)
    if batch_id in commits:
        return  # a replayed batch that was already applied
    attempt = uuid.uuid4().hex[:12]
    out = _batch_root(state_root, batch_id, attempt)
    earlier = sorted(b for b in commits if b < batch_id)

    landed_path = f"{out}/landed"
    batch.filter(is_valid_json(F.col("datos_json"))).write.mode("errorifexists").parquet(landed_path)
    landed = spark.read.parquet(landed_path)
    # The set of indicators is small and fixed (13 source codes).
    touched = {r[0] for r in landed.select("indicador").distinct().collect()}
    parts = _indicator_parts(spark, state_root, commits, batch_id)
    touched_parts = [parts[i] for i in sorted(touched) if i in parts]
    state = spark.read.parquet(*touched_parts) if touched_parts else _empty_state(spark, landed)
    history = landed
    if not _late_keys(state, landed).isEmpty():  # only then is anything read that earlier batches landed
        history = spark.read.parquet(*[f"{_batch_root(state_root, b, commits[b])}/landed" for b in earlier], landed_path)
        history = history.filter(F.col("indicador").isin(*touched))
    merged = merge_batch(state, landed, history)
    # One folder per touched indicator; the rows keep their indicador column.
    merged.withColumn("__part", F.col("indicador")).write.mode("errorifexists").partitionBy("__part").parquet(
        f"{out}/envelope")
    parts.update(_indicator_parts(spark, state_root, {**commits, batch_id: attempt}, batch_id + 1))
    envelope = (spark.read.parquet(*parts.values()) if parts else _empty_state(spark, landed)).drop("seen_arrival_id")

    tables = {table: rows for table, rows in expanded_tables(envelope).items() if touched & TABLE_SOURCES.get(table, set())}
    with ThreadPoolExecutor(PARALLEL_WRITES) as pool:
        list(pool.map(lambda t: tables[t].write.mode("errorifexists").parquet(f"{out}/facts/{t}"), tables))
    if touched & DATED_INDICATORS:  # the dates are read from the facts, not from the payloads again
        known = {**{b: commits[b] for b in earlier}, batch_id: attempt}
        paths = [_fact_path(spark, state_root, known, table) for table in DATED_TABLES]
        dim_time([spark.read.parquet(p) for p in paths if p]).write.mode("errorifexists").parquet(f"{out}/facts/dim_tiempo")
    _mark_committed(spark, state_root, batch_id, attempt)


def start_envelope_refresh(spark: SparkSession, landed_stream: DataFrame, state_root: str,
                           available_now: bool = True) -> StreamingQuery:
    """Start the refresh over a streaming DataFrame of landed envelope rows."""
    writer = landed_stream.writeStream.foreachBatch(
        lambda df, batch_id: refresh_batch(spark, df, batch_id, state_root)
    ).option("checkpointLocation", f"{state_root}/_checkpoint")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def current_envelope_from_state(spark: SparkSession, state_root: str) -> DataFrame:
    """The envelope after the last committed batch: each indicator's newest committed rows."""
    commits = _commits(spark, state_root)
    if not commits:
        raise ValueError(f"no committed batch under {state_root}")
    parts = _indicator_parts(spark, state_root, commits, max(commits) + 1)
    if not parts:
        schema = ", ".join(f"{c} {t}" for c, t in ENVELOPE_TYPES.items())
        return spark.createDataFrame([], schema)
    return spark.read.parquet(*parts.values()).select(*ENVELOPE_COLUMNS)


def _fact_path(spark: SparkSession, state_root: str, commits: dict[int, str], table: str) -> str | None:
    """The folder of the newest version of a fact table among `commits`."""
    paths = (f"{_batch_root(state_root, b, commits[b])}/facts/{table}" for b in sorted(commits, reverse=True))
    return next((path for path in paths if _exists(spark, f"{path}/_SUCCESS")), None)


def latest_fact_table(spark: SparkSession, state_root: str, table: str) -> DataFrame:
    """The newest committed version of a refreshed fact table."""
    path = _fact_path(spark, state_root, _commits(spark, state_root), table)
    if path is None:
        raise ValueError(f"no version of {table} under {state_root}")
    return spark.read.parquet(path)
