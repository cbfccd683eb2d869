"""Session settings the jobs rely on, and the shared folder for lineage cuts."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession

# Settings every job assumes: AQE for runtime re-planning and skewed joins, UTC wall clock,
# and no timestamp zone shifts on the zone-less timestamps of the envelope.
JOB_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.timestampType": "TIMESTAMP_NTZ",
}


def sized_conf(input_bytes: int, target_partition_bytes: int = 256 << 20) -> dict[str, str]:
    """Shuffle and scan settings sized to the data: about `target_partition_bytes` per task.

    The envelope's rows carry kilobytes of JSON, so tasks are sized by bytes, not rows. AQE then
    coalesces small shuffle partitions and splits skewed ones around the same advisory size.
    """
    partitions = max(200, -(-input_bytes // target_partition_bytes))
    return {
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.files.maxPartitionBytes": str(target_partition_bytes),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(target_partition_bytes),
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": str(partitions),
    }


def build_session(master: str | None = None, app_name: str = "cordillera",
                  extra: dict[str, str] | None = None, input_bytes: int | None = None) -> SparkSession:
    """Create or reuse a session with the job settings applied (sized to `input_bytes` when given)."""
    builder = SparkSession.builder.appName(app_name).config("spark.ui.enabled", "false")
    if master:
        builder = builder.master(master)
    sized = sized_conf(input_bytes) if input_bytes else {}
    for key, value in {**JOB_CONF, **sized, **(extra or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by spark.checkpoint.dir.

    On a cluster this must be a location every executor can reach; the session is asked
    first and a scratch folder is only chosen when nothing is configured (local runs and tests).
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder that every executor can reach")
    folder = os.path.join(os.environ.get("TMPDIR", "/tmp"), f"cordillera-ckpt-{uuid.uuid4().hex[:12]}")
    spark.conf.set("spark.checkpoint.dir", folder)
    spark.sparkContext.setCheckpointDir(folder)
    return folder


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique path under the shared checkpoint folder for one run's tables."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"
