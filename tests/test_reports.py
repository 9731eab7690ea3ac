"""Report checks that have no SQL statement of their own."""

import pytest
from pyspark.sql import functions as F

from sparktally.operators import reports
from sparktally.operators.counters import fold_counters
from tests.conftest import tables


def test_inconsistent_counters_fail_the_job(spark, monkeypatch):
    events = spark.read.parquet(f"{tables('sf0.001')}/task_events.parquet")

    def skewed_counters(columns, *families):
        # One extra exception-message count makes its application inconsistent.
        extra = fold_counters(columns, *families).where(F.col("key").startswith("TaskStatus_ExceptionFailureMsg.")).limit(1)
        return fold_counters(columns, *families).unionByName(extra)

    monkeypatch.setattr(reports, "fold_counters", skewed_counters)
    with pytest.raises(Exception, match="inconsistent task counters"):
        reports.counter_consistency(events).collect()
    rows = reports.counter_consistency(events, fail=False).where(~F.col("consistent")).count()
    assert rows == 1


def test_consistent_counters_pass(spark):
    events = spark.read.parquet(f"{tables('odd')}/task_events.parquet")
    rows = reports.counter_consistency(events).collect()
    assert rows and all(r.consistent for r in rows)


def test_task_durations_round_down(spark):
    rows = [("h.a", "Success", 1, 1_500), ("h.b", "TaskKilled", 2, -1_500), ("h.a", None, 3, 9_000)]
    df = spark.createDataFrame(rows, "host string, reason string, task_id bigint, us bigint").selectExpr(
        "'a' as app_id", "task_id", "host", "reason", "timestamp_ntz '2026-11-01' as launch_time",
        "timestamp_ntz '2026-11-01' + make_dt_interval(0, 0, 0, us / 1000000) as finish_time",
    )
    assert [tuple(r) for r in reports.task_duration_quantiles(df).collect()] == [("h", 2, -2, 1)]
