"""Each job equals its SQL statement run in DuckDB, on regular and odd tables."""

import pytest

from sparktally.plans import eventlogs, history, ingest, landing, telemetry
from tests.conftest import tables
from tests.oracle import assert_same_rows, connect

CASES = [
    (telemetry.task_counters, telemetry.TASK_COUNTERS_SQL),
    (telemetry.task_success_by_host, telemetry.FAMILY_SQL["TaskStatus_Success"]),
    (telemetry.task_exceptions_by_host, telemetry.FAMILY_SQL["TaskStatus_ExceptionFailure"]),
    (telemetry.task_exceptions_by_message, telemetry.FAMILY_SQL["TaskStatus_ExceptionFailureMsg"]),
    (telemetry.task_failures_by_host, telemetry.FAMILY_SQL["TaskStatus_TaskFailedReason"]),
    (telemetry.task_failures_by_message, telemetry.FAMILY_SQL["TaskStatus_TaskFailedReasonMsg"]),
    (telemetry.bytes_written_by_host, telemetry.FAMILY_SQL["Task_output_bytesWritten"]),
    (telemetry.records_written_by_host, telemetry.FAMILY_SQL["Task_output_recordsWritten"]),
    (telemetry.records_read_by_host, telemetry.FAMILY_SQL["Task_input_recordsRead"]),
    (telemetry.bytes_read_by_host, telemetry.FAMILY_SQL["Task_input_bytesRead"]),
    (telemetry.app_elapsed, telemetry.APP_ELAPSED_SQL),
    (telemetry.publish_metrics, telemetry.PUBLISH_METRICS_SQL),
    (telemetry.valid_task_events, telemetry.VALID_TASK_EVENTS_SQL),
    (telemetry.task_outcome, telemetry.TASK_OUTCOME_SQL),
    (telemetry.host_tag, telemetry.HOST_TAG_SQL),
    (telemetry.failure_message, telemetry.FAILURE_MESSAGE_SQL),
    (telemetry.error_tag, telemetry.ERROR_TAG_SQL),
    (telemetry.events_without_reason, telemetry.EVENTS_WITHOUT_REASON_SQL),
    (telemetry.redelivered_events, telemetry.REDELIVERED_EVENTS_SQL),
    (telemetry.orphan_task_events, telemetry.ORPHAN_TASK_EVENTS_SQL),
    (telemetry.unfinished_apps, telemetry.UNFINISHED_APPS_SQL),
    (telemetry.app_io_totals, telemetry.APP_IO_TOTALS_SQL),
    (telemetry.host_failure_summary, telemetry.HOST_FAILURE_SUMMARY_SQL),
    (telemetry.top_failure_messages, telemetry.TOP_FAILURE_MESSAGES_SQL),
    (telemetry.counter_totals_across_apps, telemetry.COUNTER_TOTALS_ACROSS_APPS_SQL),
    (telemetry.counter_consistency, telemetry.COUNTER_CONSISTENCY_SQL),
    (telemetry.host_tag_collisions, telemetry.HOST_TAG_COLLISIONS_SQL),
    (telemetry.message_tag_collisions, telemetry.MESSAGE_TAG_COLLISIONS_SQL),
    (telemetry.app_run_report, telemetry.APP_RUN_REPORT_SQL),
    (telemetry.app_task_concurrency, telemetry.APP_TASK_CONCURRENCY_SQL),
    (telemetry.stage_stragglers, telemetry.STAGE_STRAGGLERS_SQL),
    (telemetry.host_failures_vs_expected, telemetry.HOST_FAILURES_VS_EXPECTED_SQL),
    (history.ingest_volume_check, history.INGEST_VOLUME_CHECK_SQL),
    (eventlogs.task_event_source, eventlogs.TASK_EVENT_SOURCE_SQL),
    (eventlogs.app_run_source, eventlogs.APP_RUN_SOURCE_SQL),
    (eventlogs.eventlog_app_elapsed, eventlogs.EVENTLOG_APP_ELAPSED_SQL),
    (eventlogs.eventlog_bad_lines, eventlogs.EVENTLOG_BAD_LINES_SQL),
    (eventlogs.eventlog_task_counters, eventlogs.EVENTLOG_TASK_COUNTERS_SQL),
    (eventlogs.eventlog_publish_metrics, eventlogs.EVENTLOG_PUBLISH_METRICS_SQL),
    (history.run_history_summary, history.RUN_HISTORY_SUMMARY_SQL),
    (history.last_successful_run, history.LAST_SUCCESSFUL_RUN_SQL),
    (history.job_failure_streaks, history.JOB_FAILURE_STREAKS_SQL),
    (history.run_error_tags, history.RUN_ERROR_TAGS_SQL),
    (landing.path_source, landing.PATH_SOURCE_SQL),
    (landing.apply_schema, landing.APPLY_SCHEMA_SQL),
    (landing.json_source, landing.JSON_SOURCE_SQL),
    (landing.landing_malformed_payloads, landing.LANDING_MALFORMED_PAYLOADS_SQL),
    (landing.preview_sink, landing.PREVIEW_SINK_SQL),
    (ingest.count_records_job, ingest.COUNT_RECORDS_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[job.__name__ for job, _ in CASES])
def test_job_matches_sql(spark, scale, job, sql):
    tables_dir = tables(scale)
    assert_same_rows(job(spark, tables_dir), connect(tables_dir), sql)
