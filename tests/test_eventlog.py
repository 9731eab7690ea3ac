"""Event-log parsing on hand-written log lines."""

import json

from sparktally.operators.counters import app_elapsed, task_counters
from sparktally.sources.eventlog import app_run_source, bad_lines, read_event_logs, task_event_source

PATH = "eventlog_v2_app-0/events_1_app-0"

# A made-up, trimmed event log of one application.
LOG = [
    {"Event": "SparkListenerEnvironmentUpdate", "Spark Properties": {"spark.driver.host": "driver-0.example.com"}},
    {"Event": "SparkListenerApplicationStart", "App Name": "demo", "App ID": "app-0", "Timestamp": 1700000000000},
    {"Event": "SparkListenerTaskEnd", "Task End Reason": {"Reason": "Success"},
     "Task Info": {"Task ID": 1, "Host": "w1.example.com"},
     "Task Metrics": {"Input Metrics": {"Bytes Read": 200, "Records Read": 20},
                      "Output Metrics": {"Bytes Written": 100, "Records Written": 10}}},
    {"Event": "SparkListenerTaskEnd",
     "Task End Reason": {"Reason": "ExceptionFailure", "Description": "outer",
                         "Full Stack Trace": "java.lang.RuntimeException: outer\nCaused by: java.io.IOException: "
                                             "disk.full\nCaused by: java.lang.Error: deeper\n"},
     "Task Info": {"Task ID": 2, "Host": "w2"},
     "Task Metrics": {"Input Metrics": {"Bytes Read": 30, "Records Read": 3},
                      "Output Metrics": {"Bytes Written": 0, "Records Written": 0}}},
    {"Event": "SparkListenerTaskEnd",
     "Task End Reason": {"Reason": "ExecutorLostFailure", "Executor ID": "3", "Exit Caused By App": True},
     "Task Info": {"Task ID": 3, "Host": "w3"}},
    {"Event": "SparkListenerApplicationEnd", "Timestamp": 1700000004500},
]


def _lines(spark, extra=()):
    rows = [(PATH, i + 1, json.dumps(e)) for i, e in enumerate(LOG)]
    rows += [(PATH, len(rows) + i + 1, line) for i, line in enumerate(extra)]
    return spark.createDataFrame(rows, "file_path string, line_no bigint, line string")


def test_task_ends_flatten(spark):
    rows = {r.task_id: r for r in task_event_source(_lines(spark)).collect()}
    assert set(rows) == {1, 2, 3}
    assert rows[1].app_id == "app-0" and rows[1].bytes_read == 200 and rows[1].records_written == 10
    assert rows[2].has_exception and rows[2].has_cause and rows[2].cause_message == "disk.full"
    assert rows[2].message == "outer"
    assert rows[3].bytes_read is None and rows[3].records_written is None
    assert rows[3].error_string == "ExecutorLostFailure (executor 3 exited"


def test_repeated_and_broken_lines(spark):
    # Made-up damage: a verbatim repeat, an empty line, a truncated object and trailing text.
    repeat = json.dumps(LOG[2])
    extra = [repeat, "", repeat[:40], json.dumps(LOG[3]) + " trailing", "  " + json.dumps(LOG[4]) + "  ",
             json.dumps(LOG[2]) + json.dumps(LOG[5])]
    lines = _lines(spark, extra)
    assert task_event_source(lines).count() == 3
    bad = sorted(r.line_no for r in bad_lines(lines).collect())
    assert bad == [8, 9, 10, 12]


def test_app_run_and_gauge(spark):
    runs = app_run_source(_lines(spark)).collect()
    assert [tuple(r) for r in runs] == [("app-0", "driver-0.example.com", 1700000000000, 1700000004500)]
    gauge = app_elapsed(app_run_source(_lines(spark))).collect()
    assert [tuple(r) for r in gauge] == [("app-0", "applicationElapsedTimeInSecs.driver-0", 4500)]


def test_counters_from_log(spark):
    got = {r.key: r.value for r in task_counters(task_event_source(_lines(spark))).collect()}
    assert got["TaskStatus_ExceptionFailureMsg.disk_full"] == 1
    assert got["TaskStatus_TaskFailedReasonMsg.ExecutorLostFailure (executor "] == 1
    assert "Task_input_bytesRead.w3" not in got


def test_reads_log_files_from_disk(spark, scratch):
    folder = f"{scratch}/eventlog_v2_app-0"
    import os

    os.makedirs(folder)
    with open(f"{folder}/events_1_app-0", "w") as out:
        out.write("\n".join(json.dumps(e) for e in LOG) + "\n")
    lines = read_event_logs(spark, f"{scratch}/eventlog_v2_*/*")
    assert sorted(r.task_id for r in task_event_source(lines).collect()) == [1, 2, 3]


def test_ingested_tables_feed_the_batch_jobs(spark, scratch):
    from sparktally.plans.eventlogs import ingest_event_logs
    from tests.conftest import tables

    lines = spark.read.parquet(f"{tables('sf0.01')}/event_log_lines.parquet")
    reports = ingest_event_logs(spark, lines, f"{scratch}/tables", history_path=f"{scratch}/history")
    assert [(r.job, r.status) for r in reports] == [("task_events", "succeeded"), ("app_runs", "succeeded")]
    task_events = spark.read.parquet(f"{scratch}/tables/task_events")
    assert reports[0].records == task_events.count() == task_event_source(lines).count()
    assert sorted(map(tuple, task_counters(task_events).collect())) == sorted(
        map(tuple, task_counters(task_event_source(lines)).collect()))
    assert spark.read.parquet(f"{scratch}/history").count() == 2


def test_cause_without_message_gives_an_empty_tag(spark):
    # A made-up exception whose direct cause carries no message.
    end = {"Event": "SparkListenerTaskEnd",
           "Task End Reason": {"Reason": "ExceptionFailure", "Description": "outer",
                               "Full Stack Trace": "java.lang.RuntimeException: outer\n"
                                                   "Caused by: java.lang.NullPointerException\n"
                                                   "Caused by: java.io.IOException: deeper\n"},
           "Task Info": {"Task ID": 9, "Host": "w9.example.com"}}
    lines = spark.createDataFrame([(PATH, 1, json.dumps(end))], "file_path string, line_no bigint, line string")
    row = task_event_source(lines).first()
    assert row.has_cause and row.cause_message is None
    keys = {r.key for r in task_counters(task_event_source(lines)).collect()}
    assert "TaskStatus_ExceptionFailureMsg." in keys


def test_gauges_need_only_the_named_lines(spark):
    from tests.conftest import tables

    for scale in ("sf0.01", "odd"):
        lines = spark.read.parquet(f"{tables(scale)}/event_log_lines.parquet")
        full = app_elapsed(app_run_source(lines)).collect()
        named = app_elapsed(app_run_source(lines, every_app=False)).collect()
        assert sorted(map(tuple, full)) == sorted(map(tuple, named))


def test_a_field_of_the_wrong_type_is_null_and_its_event_stays(spark):
    # Made-up log lines.
    task = '{"Event":"SparkListenerTaskEnd","Task End Reason":{"Reason":"Success"},"Task Info":{"Task ID":7,"Host":"h"},' \
           '"Task Metrics":{"Input Metrics":{"Bytes Read":"many","Records Read":3}}}'
    start = '{"Event":"SparkListenerApplicationStart","Timestamp":"soon"}'
    lines = spark.createDataFrame([("eventlog_v2_a/events_1_a", task), ("eventlog_v2_b/events_1_b", start)], "file_path string, line string")
    (event,) = task_event_source(lines).collect()
    assert (event.task_id, event.host, event.bytes_read, event.records_read) == (7, "h", None, 3)
    assert {(r.app_id, r.start_ms) for r in app_run_source(lines).collect()} == {("a", None), ("b", None)}
    assert bad_lines(lines).count() == 0
