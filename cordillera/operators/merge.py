"""Hash-gated merge of landed envelope records into the current envelope.

Landed rows apply one at a time in arrival order per key (indicador, dato_clave). The first row of a
key inserts it; a later row replaces the payload, extraction time and hash only when its hash differs
from the key's current hash. The current hash after any row is that row's hash, so a row changes the
key exactly when its hash differs from the previous valid row's hash. The merge is therefore:

1. mark every row that differs from its predecessor (a lag per key in arrival order), and
2. keep, per key, the insert row's status fields and the last changing row's payload.

One key may hold a large share of all rows (a series re-scraped on every run). A plain window per key
would put all of that key's rows in one task, so rows are cut into buckets of `bucket_width` consecutive
arrival ids. Each (key, bucket) is reduced to one summary row, and a second, much smaller window over the
summaries decides whether a bucket's first valid row changes the key. The log is read once, and no step
ever gathers more than one bucket of a key in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

KEY = ["indicador", "dato_clave"]
STATUS_FIELDS = ["estado", "necesita_respaldo", "detalle_error"]
PAYLOAD_FIELDS = ["fecha_extraccion", "datos_json", "hash_contenido"]
ENVELOPE_COLUMNS = [
    "indicador", "dato_clave", "fecha_extraccion", "estado", "necesita_respaldo", "detalle_error",
    "datos_json", "hash_contenido", "last_arrival_id",
]
DEFAULT_BUCKET_WIDTH = 1 << 16


# Strict JSON, with the reader's size limits out of the way; objects nested more than 1,000 deep are refused.
JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false", "maxNestingDepth": "1000000",
                "maxNumLen": "100000000", "maxStringLen": "2000000000"}


def is_valid_json(c: Column) -> Column:
    """True when the whole text is exactly one JSON value.

    The text is parsed once, as the first of two elements of an array. The second is the text's own hash: it only
    comes out as the second element if the text before it is one whole value, whatever brackets it holds.
    """
    text = F.btrim(c, F.lit(" \t\n\r"))
    end = F.xxhash64(text).cast("string")
    both = F.from_json(F.concat(F.lit("["), text, F.lit(","), end, F.lit("]")), "array<string>", JSON_OPTIONS)
    return F.coalesce((F.size(both) == 2) & (F.try_element_at(both, F.lit(2)) == end), F.lit(False))


def _bucket_summaries(log: DataFrame, bucket_width: int, checked: bool = False) -> DataFrame:
    """One row per key and bucket: its first valid row, the payload of its last row that differs from the valid
    row before it in the bucket, its last hash, and counts. The log is read and parsed once."""
    rows = log.select(
        "arrival_id", *KEY, *STATUS_FIELDS, *PAYLOAD_FIELDS, (F.lit(True) if checked else is_valid_json(F.col("datos_json"))).alias("__valid"),
        F.floor(F.col("arrival_id") / F.lit(bucket_width)).alias("__bucket")).repartition(*KEY, "__bucket")
    in_bucket = Window.partitionBy(*KEY, "__bucket", "__valid").orderBy("arrival_id")
    opens = F.row_number().over(in_bucket) == 1
    differs = ~F.col("hash_contenido").eqNullSafe(F.lag("hash_contenido").over(in_bucket))
    marked = rows.withColumn("__changes", F.col("__valid") & ~opens & differs)
    payload = F.struct(F.col("arrival_id").alias("last_arrival_id"), *PAYLOAD_FIELDS)
    valid_id = F.when(F.col("__valid"), F.col("arrival_id"))
    return marked.groupBy(*KEY, "__bucket").agg(
        F.min_by(F.struct(*STATUS_FIELDS), valid_id).alias("__status"),
        F.min_by(payload, valid_id).alias("__opening"),
        F.max_by(payload, F.when(F.col("__changes"), F.col("arrival_id"))).alias("__changed"),
        F.max_by(F.struct("hash_contenido"), valid_id).alias("__last"),
        F.count(F.lit(1)).alias("__read"), F.count_if("__valid").alias("__n_valid"),
        F.count_if("__changes").alias("__n_changed"),
    )


def _linked_buckets(log: DataFrame, bucket_width: int, checked: bool = False) -> DataFrame:
    """Bucket summaries with `__inserts` (the bucket holds the key's first valid row) and `__updates` (its
    first valid row differs from the last valid row of the buckets before)."""
    earlier = Window.partitionBy(*KEY).orderBy("__bucket").rowsBetween(Window.unboundedPreceding, -1)
    linked = _bucket_summaries(log, bucket_width, checked).withColumn("__before", F.last("__last", ignorenulls=True).over(earlier))
    present, known = F.col("__n_valid") > 0, F.col("__before").isNotNull()
    same = F.col("__opening.hash_contenido").eqNullSafe(F.col("__before.hash_contenido"))
    return linked.withColumns({"__inserts": present & ~known, "__updates": present & known & ~same})


def hash_gated_upsert(log: DataFrame, bucket_width: int = DEFAULT_BUCKET_WIDTH, checked: bool = False) -> DataFrame:
    """The current envelope: one row per (indicador, dato_clave) after applying every landed row.

    Rows without valid JSON are left out; `checked` says that there are none, which saves parsing every payload.
    """
    opening = F.when(F.col("__inserts") | F.col("__updates"), F.col("__opening"))
    latest = F.coalesce("__changed", opening)
    current = _linked_buckets(log, bucket_width, checked).groupBy(*KEY).agg(
        F.max_by("__status", F.when(F.col("__inserts"), F.col("__bucket"))).alias("__first"),
        F.max_by(latest, F.when(latest.isNotNull(), F.col("__bucket"))).alias("__last"),
    ).filter(F.col("__last").isNotNull())
    return current.select(
        *KEY,
        F.col("__last.fecha_extraccion").alias("fecha_extraccion"),
        *[F.col(f"__first.{c}").alias(c) for c in STATUS_FIELDS],
        F.col("__last.datos_json").alias("datos_json"),
        F.col("__last.hash_contenido").alias("hash_contenido"),
        F.col("__last.last_arrival_id").cast("bigint").alias("last_arrival_id"),
    )


def merge_outcomes(log: DataFrame, bucket_width: int = DEFAULT_BUCKET_WIDTH) -> DataFrame:
    """Per indicador: rows read, rejected (invalid JSON), inserted, updated and left unchanged."""
    inserted, updated = F.col("__inserts").cast("bigint"), F.col("__n_changed") + F.col("__updates").cast("bigint")
    return _linked_buckets(log, bucket_width).groupBy("indicador").agg(
        F.sum("__read").alias("leidos"),
        F.sum(F.col("__read") - F.col("__n_valid")).alias("rechazados"),
        F.sum(inserted).alias("insertados"),
        F.sum(updated).alias("actualizados"),
        F.sum(F.col("__n_valid") - inserted - updated).alias("sin_cambio"),
    )


def apply_batch(current: DataFrame, batch: DataFrame, bucket_width: int = DEFAULT_BUCKET_WIDTH, checked: bool = False) -> DataFrame:
    """Apply a batch of later landed rows to a current envelope.

    Each stored row stands first in its key's sequence, carrying its status fields and current hash,
    so the batch is classified exactly as if the whole history were replayed. Stored rows take the
    arrival id of their kept payload, which is below every batch row's arrival id. `checked` as in `hash_gated_upsert`.
    """
    stored = current.select(
        F.col("last_arrival_id").alias("arrival_id"), *KEY, *PAYLOAD_FIELDS, *STATUS_FIELDS,
    )
    landed = batch.select("arrival_id", *KEY, *PAYLOAD_FIELDS, *STATUS_FIELDS)
    return hash_gated_upsert(stored.unionByName(landed), bucket_width, checked)
