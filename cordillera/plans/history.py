"""What became of landed envelope records: every version a key has had, and the rows that could not land.

Both follow the rules of the hash-gated merge. One key may hold a large share of all rows, so versions are
numbered within buckets of consecutive arrival ids first, and the buckets of a key are linked afterwards.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cordillera.operators.merge import DEFAULT_BUCKET_WIDTH, KEY, PAYLOAD_FIELDS, is_valid_json
from cordillera.operators.sinks import replace_table
from cordillera.session import scratch_path
from cordillera.tables import read_table


def _same_key(left: DataFrame, right: DataFrame, names: list[str]):
    """Join condition on `names`, NULLs included; `right` carries them with a leading underscore."""
    condition = F.lit(True)
    for name in names:
        condition = condition & left[name].eqNullSafe(right[f"_{name}"])
    return condition


def envelope_version_history(log: DataFrame, out_root: str, bucket_width: int = DEFAULT_BUCKET_WIDTH) -> DataFrame:
    """Every version of every key: its first valid row and each later one that changes the key's hash.

    Rows that may be versions are written once under `out_root`: the first of each bucket and those that differ
    from the row before. Only a bucket's first row depends on earlier buckets, whose summaries decide about it.
    """
    rows = log.select("arrival_id", *KEY, *PAYLOAD_FIELDS, F.floor(F.col("arrival_id") / bucket_width).alias("bucket")).filter(
        is_valid_json(F.col("datos_json")))
    in_bucket = Window.partitionBy(*KEY, "bucket").orderBy("arrival_id")
    marked = rows.withColumns({
        "opens": F.row_number().over(in_bucket) == 1,
        "differs": ~F.col("hash_contenido").eqNullSafe(F.lag("hash_contenido").over(in_bucket))})
    marked = marked.filter("opens OR differs").withColumns({
        "n": F.row_number().over(in_bucket), "next_id": F.lead("arrival_id").over(in_bucket)}).drop("opens", "differs")
    found = log.sparkSession.read.parquet(replace_table(marked, out_root))

    buckets = found.groupBy(*KEY, "bucket").agg(
        F.min_by(F.struct("arrival_id", "next_id", "hash_contenido"), "arrival_id").alias("head"),
        F.max_by(F.struct("hash_contenido"), "arrival_id").alias("tail"), F.count("*").alias("rows"))
    by_key = Window.partitionBy(*KEY).orderBy("bucket")
    before = F.lag("tail").over(by_key)
    repeats = before.isNotNull() & before["hash_contenido"].eqNullSafe(F.col("head.hash_contenido"))
    linked = buckets.withColumn("repeats", repeats.cast("int")).withColumn(
        "first_id", F.when(F.col("repeats") == 0, F.col("head.arrival_id")).otherwise(F.col("head.next_id")))
    linked = linked.select(
        *[F.col(c).alias(f"_{c}") for c in (*KEY, "bucket")], "repeats",
        (F.coalesce(F.sum(F.col("rows") - F.col("repeats")).over(by_key.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
         - F.col("repeats")).alias("offset"),
        F.first("first_id", ignorenulls=True).over(by_key.rowsBetween(1, Window.unboundedFollowing)).alias("later_id"))
    placed = found.join(linked, _same_key(found, linked, [*KEY, "bucket"])).filter("n > repeats")
    return placed.select(
        *KEY, (F.col("n") + F.col("offset")).cast("int").alias("version"), "arrival_id", *PAYLOAD_FIELDS,
        F.coalesce("next_id", "later_id").alias("reemplazada_por"))


def envelope_quarantine(log: DataFrame, out_root: str) -> DataFrame:
    """Write the landed rows with invalid JSON to the quarantine table at `out_root` and return it.

    `reparada` tells that a later delivery of the key was valid, `sin_registro` that none ever was.
    """
    valid = is_valid_json(F.col("datos_json"))
    broken = log.filter(~valid).select("arrival_id", "load_batch", *KEY, "fecha_extraccion", "datos_json")
    landed = log.filter(valid).groupBy(*[F.col(c).alias(f"_{c}") for c in KEY]).agg(F.max("arrival_id").alias("last_valid"))
    joined = broken.join(landed, _same_key(broken, landed, KEY), "left")
    out = joined.select(*broken.columns, F.coalesce(F.col("last_valid") > F.col("arrival_id"), F.lit(False)).alias("reparada"),
                        F.col("last_valid").isNull().alias("sin_registro"))
    return log.sparkSession.read.parquet(replace_table(out, out_root))


def envelope_version_history_at(spark: SparkSession, folder: str) -> DataFrame:
    return envelope_version_history(read_table(spark, folder, "envelope_log"), scratch_path(spark, "versions"))


def envelope_quarantine_at(spark: SparkSession, folder: str) -> DataFrame:
    return envelope_quarantine(read_table(spark, folder, "envelope_log"), scratch_path(spark, "quarantine"))


# Expected-result SQL (DuckDB dialect, raw tables registered as views by name) for comparison tests.
ENVELOPE_VERSION_HISTORY_SQL = """
WITH ordered AS (
    SELECT *, lag(hash_contenido) OVER w AS prev_hash, row_number() OVER w AS n
    FROM envelope_log WHERE json_valid(datos_json) WINDOW w AS (PARTITION BY indicador, dato_clave ORDER BY arrival_id)
)
SELECT indicador, dato_clave, CAST(row_number() OVER v AS INTEGER) AS version, arrival_id, fecha_extraccion, datos_json,
       hash_contenido, lead(arrival_id) OVER v AS reemplazada_por
FROM ordered WHERE n = 1 OR prev_hash IS DISTINCT FROM hash_contenido
WINDOW v AS (PARTITION BY indicador, dato_clave ORDER BY arrival_id)
"""

ENVELOPE_QUARANTINE_SQL = """
WITH flagged AS (
    SELECT *, max(arrival_id) FILTER (WHERE coalesce(json_valid(datos_json), false))
        OVER (PARTITION BY indicador, dato_clave) AS last_valid FROM envelope_log
)
SELECT arrival_id, load_batch, indicador, dato_clave, fecha_extraccion, datos_json,
       coalesce(last_valid > arrival_id, false) AS reparada, last_valid IS NULL AS sin_registro
FROM flagged WHERE NOT coalesce(json_valid(datos_json), false)
"""
