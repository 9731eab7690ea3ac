"""Parse an event log that a real local Spark job writes, and check its counters."""

import glob
import os
import subprocess
import sys
import textwrap

import pytest
from pyspark.sql import functions as F

from sparktally.operators.counters import task_counters
from sparktally.sources.eventlog import app_run_source, read_event_logs, task_event_source

JOB = textwrap.dedent(
    """
    import sys
    from pyspark.sql import SparkSession
    logs, out, compress, rolling = sys.argv[1], sys.argv[2], sys.argv[3], sys.argv[4]
    spark = (SparkSession.builder.master("local[2]").appName("logged")
             .config("spark.ui.enabled", "false")
             .config("spark.eventLog.enabled", "true")
             .config("spark.eventLog.dir", logs)
             .config("spark.eventLog.rolling.enabled", rolling)
             .config("spark.eventLog.compress", compress)
             .getOrCreate())
    spark.range(0, 5000, 1, 4).selectExpr("id", "id % 7 AS k").write.parquet(out)
    spark.stop()
    """
)


@pytest.mark.parametrize("compress,rolling", [("false", "true"), ("true", "true"), ("true", "false")])
def test_counters_from_a_real_event_log(spark, scratch, compress, rolling):
    logs, out = f"{scratch}/logs", f"{scratch}/out"
    os.makedirs(logs)
    subprocess.run([sys.executable, "-c", JOB, logs, out, compress, rolling], check=True, timeout=300,
                   capture_output=True)
    if rolling == "true":
        assert glob.glob(f"{logs}/eventlog_v2_*/events_*")
        lines = read_event_logs(spark, f"{logs}/eventlog_v2_*/*")
    else:
        lines = read_event_logs(spark, f"{logs}/*")
    events = task_event_source(lines)
    assert events.count() >= 4
    written = task_counters(events).where(F.col("key").startswith("Task_output_recordsWritten.")) \
        .agg(F.sum("value")).first()[0]
    assert written == 5000
    run = app_run_source(lines).first()
    assert run.start_ms is not None and run.end_ms is not None and run.end_ms >= run.start_ms
    assert run.driver_host
    assert run.app_id.startswith("local-") and "." not in run.app_id
