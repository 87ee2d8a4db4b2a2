"""Jobs over wide text rows write them once: nothing is spilled, and only what must be compared is shuffled."""

from __future__ import annotations

import json
import os
import subprocess
import sys
import tempfile

import pytest

ROWS = 2000


def run(job: str, folder: str) -> None:
    """Run a job in a session whose sorts spill after 100 rows, over rows made up for the test."""
    from pyspark.sql import SparkSession
    from pyspark.sql import functions as F

    from farebox.catalog import jobs
    from farebox.schemas import RAW_SCHEMAS

    os.mkdir(f"{folder}/events")
    conf = {"spark.ui.enabled": "false", "spark.eventLog.enabled": "true", "spark.eventLog.dir": f"file://{folder}/events",
            "spark.eventLog.compress": "false", "spark.eventLog.rolling.enabled": "false", "spark.sql.shuffle.partitions": "4",
            "spark.checkpoint.dir": f"{folder}/kept", "spark.shuffle.spill.numElementsForceSpillThreshold": "100"}
    spark = SparkSession.builder.master("local[2]").config(map=conf).getOrCreate()
    month = F.format_string("2024-%02d", F.col("id") % 12 + 1)
    values = {"transit_timestamp": F.concat(month, F.lit("-01T08:00:00.000")), "date": month, "collection_date": month,
              "station_complex_id": F.col("id").cast("string"), "bus_route": F.col("id").cast("string"), "run_date": F.lit("2025-01-02"),
              "ridership": F.when(F.col("id") % 2 == 0, "1").otherwise("x" if job == "quarantine_bad_hourly_rows" else "2")}
    for table in ("raw_subway_hourly", "raw_subway_hourly_2023", "raw_bus_hourly", "raw_daily_ridership", "raw_bridges_tunnels"):
        columns = [values.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in RAW_SCHEMAS[table]]
        spark.range(0, ROWS, 1, 1).select(*columns).write.parquet(f"{folder}/tables/{table}.parquet")
    jobs()[job](spark, f"{folder}/tables").write.parquet(f"{folder}/result")
    spark.stop()


@pytest.mark.parametrize("job", ["quarantine_bad_hourly_rows", "late_landing_report", "publish_raw_versions"])
def test_rows_are_neither_spilled_nor_shuffled_whole(job):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    subprocess.run([sys.executable, __file__, job, folder], check=True, env=os.environ | {"PYTHONPATH": root})
    log, = os.scandir(f"{folder}/events")
    with open(log.path) as lines:
        tasks = [e["Task Metrics"] for e in map(json.loads, lines) if e["Event"] == "SparkListenerTaskEnd"]
    assert sum(t["Input Metrics"]["Records Read"] for t in tasks) >= ROWS
    assert sum(t["Disk Bytes Spilled"] for t in tasks) == 0
    assert sum(t["Shuffle Write Metrics"]["Shuffle Records Written"] for t in tasks) < ROWS / 4


if __name__ == "__main__":
    run(*sys.argv[1:])
