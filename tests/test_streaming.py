"""The streaming refresh equals the batch merge, whatever the batch boundaries, restarts and replays."""

import os
import tempfile

from pyspark.sql import functions as F

from cordillera.operators.merge import hash_gated_upsert
from cordillera.plans.jobs import fact_tables
from cordillera.streaming.refresh import (
    TABLE_SOURCES, current_envelope_from_state, latest_fact_table, refresh_batch, start_envelope_refresh,
)


def same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_stream_restart_and_replay(spark, data_root):
    log = spark.read.parquet(os.path.join(data_root, "odd", "envelope_log.parquet"))
    root = tempfile.mkdtemp(prefix="refresh-")
    landing, state = os.path.join(root, "landing"), os.path.join(root, "state")
    bounds = [0, 2000, 5000, 1 << 40]
    # First run sees two landed files; the rest lands after a stop.
    for i in range(2):
        log.filter((F.col("arrival_id") >= bounds[i]) & (F.col("arrival_id") < bounds[i + 1])).coalesce(1).write.parquet(
            os.path.join(landing, f"part{i}"))
    stream = spark.readStream.schema(log.schema).option("maxFilesPerTrigger", 1).option(
        "recursiveFileLookup", "true").parquet(landing)
    start_envelope_refresh(spark, stream, state).awaitTermination()
    log.filter(F.col("arrival_id") >= bounds[2]).coalesce(1).write.parquet(os.path.join(landing, "part2"))
    start_envelope_refresh(spark, stream, state).awaitTermination()

    hash_gated_upsert(log).write.parquet(os.path.join(root, "expected"))
    expected = spark.read.parquet(os.path.join(root, "expected"))
    assert same(current_envelope_from_state(spark, state), expected)
    # Replaying an applied batch changes nothing.
    refresh_batch(spark, log.filter(F.col("arrival_id") < bounds[1]), 0, state)
    assert same(current_envelope_from_state(spark, state), expected)
    # Every table equals that of a batch run, its date and place keys included.
    tables = fact_tables(expected)
    assert set(TABLE_SOURCES) == set(tables)
    for name in TABLE_SOURCES:
        assert same(latest_fact_table(spark, state, name), tables[name]), name


def test_out_of_order_batches(spark, data_root):
    log = spark.read.parquet(os.path.join(data_root, "odd", "envelope_log.parquet"))
    state = tempfile.mkdtemp(prefix="refresh-ooo-")
    late_first = [log.filter(F.col("arrival_id") >= 4000), log.filter(F.col("arrival_id") < 4000)]
    for batch_id, batch in enumerate(late_first):
        refresh_batch(spark, batch, batch_id, state)
    assert same(current_envelope_from_state(spark, state), hash_gated_upsert(log))
