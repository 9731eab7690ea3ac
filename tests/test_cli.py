"""The command line runs a job over a folder of tables."""

from sparktally.__main__ import available_jobs, main
from tests.conftest import tables


def test_every_job_is_listed():
    jobs = available_jobs()
    assert {"task_counters", "task_success_by_host", "job_failure_streaks", "eventlog_task_counters"} <= set(jobs)


def test_writes_output(spark, scratch):
    main(["app_elapsed", tables("sf0.001"), "--output", f"{scratch}/out"])
    assert spark.read.parquet(f"{scratch}/out").columns == ["app_id", "key", "value"]
