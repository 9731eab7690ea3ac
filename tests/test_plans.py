"""Physical-plan properties the jobs rely on for large inputs."""

import pytest

from sparktally.plans import eventlogs, landing, telemetry
from tests.conftest import tables


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "job",
    [telemetry.task_counters, telemetry.valid_task_events, telemetry.host_failure_summary,
     telemetry.app_io_totals, telemetry.counter_consistency, eventlogs.task_event_source,
     eventlogs.app_run_source],
    ids=lambda j: j.__name__,
)
def test_event_sized_aggregations_are_hash_based(spark, job):
    plan = _plan(job(spark, tables("sf0.01")))
    assert "SortAggregate" not in plan
    assert "Python" not in plan


@pytest.mark.parametrize("job", [eventlogs.task_event_source, eventlogs.app_run_source, landing.json_source],
                         ids=lambda j: j.__name__)
def test_each_text_is_parsed_once(spark, job):
    assert _plan(job(spark, tables("sf0.01"))).count("from_json(") == 1


def test_filters_and_columns_reach_the_scan(spark):
    plan = _plan(telemetry.bytes_read_by_host(spark, tables("sf0.01")))
    assert "PushedFilters: [IsNotNull(bytes_read), IsNotNull(reason)]" in plan
    assert "ReadSchema: struct<app_id:string,task_id:bigint,host:string,reason:string,bytes_read:bigint>" in plan
