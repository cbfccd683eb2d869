"""Publishing the warehouse: one step for all tables, a failed run changes nothing, other processes know the names."""

import os
import subprocess
import sys

from pyspark.sql import functions as F

from cordillera.operators import releases
from cordillera.plans import gold, warehouse

READER = """
import sys
from cordillera.operators.releases import define_tables
from cordillera.session import build_session
spark = build_session("local[1]", extra={"spark.sql.shuffle.partitions": "2"})
define_tables(spark, sys.argv[1])
for name in sys.argv[2:]:
    print("rows", name, spark.table(name).count())
"""


def test_tables_change_together(spark, tmp_path):
    root = str(tmp_path)

    def publish(n, names=("left_side", "right_side")):
        release = releases.next_release(spark, root)
        releases.write_tables({name: spark.range(n).withColumn("n", F.lit(n)) for name in names}, root, release)
        return release

    releases.make_current(spark, root, publish(3))
    assert releases.define_tables(spark, root) == ["left_side", "right_side"]
    stopped = publish(5, ["left_side"])  # a run that ended half-way
    assert (spark.table("left_side").count(), spark.table("right_side").count()) == (3, 3)
    last = publish(7)
    assert last > stopped and spark.table("left_side").count() == 3
    releases.make_current(spark, root, last)  # the old definitions follow
    assert (spark.table("left_side").count(), spark.table("right_side").count()) == (7, 7)
    assert spark.table("left_side").columns == ["id", "n"]


def test_whole_warehouse(spark, data_root, tmp_path):
    folder, root = os.path.join(data_root, "odd"), str(tmp_path)
    first = {r.tabla: r for r in warehouse.publish_warehouse(spark, folder, root).collect()}
    assert len(first) == 33 and len({r.as_of for r in first.values()}) == 1
    second = {r.tabla: r for r in warehouse.publish_warehouse(spark, folder, root).collect()}
    assert first == second
    assert "motivo" in spark.table("payload_rejects").columns
    assert {"id_tiempo", "id_geo"} <= set(spark.table("expand_value_added").columns)
    for name in ("gold_graduates_vs_companies", "gold_value_added_by_sector"):
        alone = getattr(gold, f"{name}_at")(spark, folder)
        assert sorted(map(str, alone.collect())) == sorted(map(str, spark.table(name).select(alone.columns).collect()))
    shown = [n for n in first if n.startswith("gold_")] + ["extraction_status"]
    found = subprocess.run([sys.executable, "-c", READER, root, *shown], capture_output=True, text=True, check=True,
                           cwd=os.path.dirname(os.path.dirname(os.path.abspath(__file__)))).stdout
    assert [line for line in found.splitlines() if line.startswith("rows")] == [f"rows {n} {first[n].filas}" for n in shown]
