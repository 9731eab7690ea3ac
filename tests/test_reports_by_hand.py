"""Reports over a few events whose results were worked out by hand."""

from datetime import datetime

import pytest

from sparktally.operators import events, history, reports

EVENTS = (
    "app_id string, task_id long, host string, reason string, has_exception boolean, message string, has_cause boolean, cause_message string,"
    " error_string string, bytes_read long, records_read long, bytes_written long, records_written long, launch_time timestamp_ntz, received_at timestamp_ntz"
)
LAUNCH, RECEIVED = datetime(2026, 11, 3, 8), datetime(2026, 11, 3, 9)
NO_METRICS = None, None, None, None
NO_ERROR = False, None, False, None, None
# Made-up events: a success stored twice, failures by message, by cause and without either, and an event without a reason.
ROWS = [
    ("a", 1, "n1.x", "Success", *NO_ERROR, 10, 1, 20, 2),
    ("a", 1, "n1.x", "Success", *NO_ERROR, 10, 1, 20, 2),
    ("a", 2, "n1.y", "ExceptionFailure", True, "disk full.", False, None, None, *NO_METRICS),
    ("a", 3, None, "ExceptionFailure", True, "outer", True, "disk full.", None, 5, 1, 0, 0),
    ("a", 4, "n2", None, *NO_ERROR, *NO_METRICS),
    ("b", 1, "n1.x", "TaskKilled", False, None, False, None, "killed.", 7, 2, 0, 0),
    ("b", 2, "n2", "ExceptionFailure", *NO_ERROR, *NO_METRICS),
    ("b", 3, "n3", "ExceptionFailure", True, "disk full_", False, None, None, *NO_METRICS),
    ("c", 1, "n2", "Success", *NO_ERROR, *NO_METRICS),
]
RUNS = [("a", "load", "u", 1000, 4000), ("b", "load", "u", None, 5), ("d", "sum", None, None, None), ("e", "sum", "v", 1, None)]


@pytest.fixture(scope="module")
def task_events(spark):
    return spark.createDataFrame([(*row, LAUNCH, RECEIVED) for row in ROWS], EVENTS)


@pytest.fixture(scope="module")
def app_runs(spark):
    return spark.createDataFrame(RUNS, "app_id string, app_name string, user_name string, start_ms long, end_ms long")


def rows(df, columns):
    return {tuple(row) for row in df.select(*columns.split()).collect()}


def test_incomplete_deliveries(task_events, app_runs):
    assert rows(events.events_without_reason(task_events), "app_id dropped total") == {("a", 1, 4)}
    again = events.redelivered_events(task_events)
    assert rows(again, "app_id task_id copies first_received last_received") == {("a", 1, 2, RECEIVED, RECEIVED)}
    assert rows(events.orphan_task_events(task_events, app_runs), "app_id events first_launch") == {("c", 1, LAUNCH)}
    assert rows(reports.unfinished_apps(app_runs), "app_id missing") == {("b", "start"), ("d", "both"), ("e", "end")}


def test_totals_of_applications(task_events, app_runs):
    totals = reports.app_io_totals(task_events)
    assert rows(totals, "app_id events bytes_read records_read bytes_written records_written") == {
        ("a", 3, 15, 2, 20, 2),
        ("b", 3, 7, 2, 0, 0),
        ("c", 1, *NO_METRICS),
    }
    report = reports.app_run_report(app_runs, task_events)
    assert rows(report, "app_id app_name user_name elapsed_ms events successes failures bytes_read bytes_written") == {
        ("a", "load", "u", 3000, 3, 1, 2, 15, 20),
        ("b", "load", "u", None, 3, 0, 3, 7, 0),
        ("d", "sum", None, None, 0, 0, 0, None, None),
        ("e", "sum", "v", None, 0, 0, 0, None, None),
    }


def test_failures_by_host_and_message(task_events):
    summary = reports.host_failure_summary(task_events)
    assert rows(summary, "app_id host_tag events successes exceptions other_failures failure_share") == {
        ("a", "n1", 2, 1, 1, 0, 0.5),
        ("a", "", 1, 0, 1, 0, 1.0),
        ("b", "n1", 1, 0, 0, 1, 1.0),
        ("b", "n2", 1, 0, 1, 0, 1.0),
        ("b", "n3", 1, 0, 1, 0, 1.0),
        ("c", "n2", 1, 1, 0, 0, 0.0),
    }
    top = "rank message_tag events apps"
    assert rows(reports.top_failure_messages(task_events), top) == {(1, "disk full_", 3, 2), (2, "UNKNOWN", 1, 1)}
    assert rows(reports.top_failure_messages(task_events, 1), top) == {(1, "disk full_", 3, 2)}


def test_shared_tags(task_events):
    assert rows(reports.host_tag_collisions(task_events), "host_tag hosts example_host events") == {("n1", 2, "n1.x", 3)}
    assert rows(reports.message_tag_collisions(task_events), "message_tag messages events") == {("disk full_", 2, 3)}


def test_counters_over_all_applications(task_events):
    assert rows(reports.counter_totals_across_apps(task_events), "key value apps") == {
        ("TaskStatus_Success.n1", 1, 1),
        ("TaskStatus_Success.n2", 1, 1),
        ("TaskStatus_ExceptionFailure.", 1, 1),
        ("TaskStatus_ExceptionFailure.n1", 1, 1),
        ("TaskStatus_ExceptionFailure.n2", 1, 1),
        ("TaskStatus_ExceptionFailure.n3", 1, 1),
        ("TaskStatus_ExceptionFailureMsg.disk full_", 3, 2),
        ("TaskStatus_ExceptionFailureMsg.UNKNOWN", 1, 1),
        ("TaskStatus_TaskFailedReason.n1", 1, 1),
        ("TaskStatus_TaskFailedReasonMsg.killed_", 1, 1),
        ("Task_output_bytesWritten.n1", 20, 2),
        ("Task_output_bytesWritten.", 0, 1),
        ("Task_output_recordsWritten.n1", 2, 2),
        ("Task_output_recordsWritten.", 0, 1),
        ("Task_input_recordsRead.n1", 3, 2),
        ("Task_input_recordsRead.", 1, 1),
        ("Task_input_bytesRead.n1", 17, 2),
        ("Task_input_bytesRead.", 5, 1),
    }


def test_errors_of_failed_runs(spark):
    later = datetime(2026, 11, 4)
    runs = [("j", "failed", "x.y", LAUNCH), ("k", "failed", "x_y", later), ("k", "failed", None, LAUNCH), ("k", "succeeded", None, later)]
    found = history.run_error_tags(spark.createDataFrame(runs, "job string, status string, error string, started_at timestamp_ntz"))
    assert rows(found, "error_tag runs jobs last_failure") == {("x_y", 2, 2, later), ("", 1, 1, LAUNCH)}
