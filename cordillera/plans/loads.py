"""Load database export files into the envelope: every insert is landed or rejected, and accounted for."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cordillera.operators.merge import apply_batch, merge_outcomes
from cordillera.operators.sinks import replace_table
from cordillera.plans.envelope import written_envelope
from cordillera.session import scratch_path
from cordillera.sources.dump import parse_inserts
from cordillera.tables import read_table

# A record's place in the load is one number: the file's rank above, the line below.
LINE_BITS = 40


def dump_envelope_load(lines: DataFrame, current: DataFrame, out_root: str) -> DataFrame:
    """Merge the inserts of export files (source_file, line_no, line) into the `current` envelope.

    Records apply by file name, then line. Written under `out_root`: `inserts` (all of them, `landed` true or
    false with the reason), `envelope` (a new version, which is returned) and `report` (inserts read, rejected,
    inserted, updated and unchanged). source_file and line_no name the record whose payload a key holds; they
    are NULL where the load did not change it.
    """
    spark = lines.sparkSession
    missing = F.greatest(*[F.col(c).isNull() for c in ("indicador", "fecha_extraccion", "dato_clave")])
    parsed = parse_inserts(lines).withColumn("reason", F.coalesce("reason", F.when(missing, F.lit("missing_key"))))
    parsed = parsed.withColumn("landed", F.col("reason").isNull())
    inserts = spark.read.schema(parsed.schema).parquet(replace_table(parsed, f"{out_root}/inserts", ["landed"]))

    landed = inserts.filter("landed")
    files = landed.select("source_file").distinct().withColumn("rank", F.row_number().over(Window.orderBy("source_file")).cast("bigint"))
    batch = landed.join(files, "source_file").withColumn("arrival_id", F.shiftleft("rank", LINE_BITS) + F.col("line_no"))
    stored = current.withColumn("last_arrival_id", F.lit(0).cast("bigint"))  # before every record of the load
    merged = apply_batch(stored, batch)
    place = F.col("last_arrival_id")
    named = merged.withColumn("rank", F.shiftright(place, LINE_BITS)).join(files, "rank", "left").select(
        "indicador", "dato_clave", "fecha_extraccion", "estado", "necesita_respaldo", "detalle_error", "datos_json", "hash_contenido",
        "source_file", F.when(place > 0, place.bitwiseAND(F.lit((1 << LINE_BITS) - 1))).alias("line_no"))
    envelope = spark.read.parquet(replace_table(named, f"{out_root}/envelope"))

    # Each stored row is the first of its key, so it counts as inserted once.
    log = stored.withColumnRenamed("last_arrival_id", "arrival_id").unionByName(batch.select(
        *[c for c in stored.columns if c != "last_arrival_id"], "arrival_id"))
    merges = merge_outcomes(log).agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("insertados", "actualizados", "sin_cambio")])
    read = inserts.agg(F.count("*").alias("leidos"), F.count_if(~F.col("landed")).alias("rechazados"))
    report = read.join(merges).join(stored.agg(F.count("*").alias("before"))).select(  # one row each
        "leidos", "rechazados", (F.col("insertados") - F.col("before")).alias("insertados"), "actualizados", "sin_cambio")
    replace_table(report, f"{out_root}/report")
    return envelope


def dump_envelope_load_at(spark: SparkSession, folder: str) -> DataFrame:
    return dump_envelope_load(read_table(spark, folder, "dump_lines"), written_envelope(read_table(spark, folder, "envelope_log")),
                              scratch_path(spark, "dump-load"))
