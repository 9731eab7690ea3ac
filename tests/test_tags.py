"""Tag rules and the nine counter families on hand-made task events."""

import pytest

from sparktally.functions import failure_message, host_tag, metric_tag, task_outcome
from sparktally.operators.counters import app_elapsed, family_counters, task_counters

EVENT_COLUMNS = (
    "app_id string, task_id bigint, host string, reason string, has_exception boolean, message string, "
    "has_cause boolean, cause_message string, error_string string, bytes_read bigint, records_read bigint, "
    "bytes_written bigint, records_written bigint"
)

# Made-up task-end events covering every branch of the counter rules.
EDGE_EVENTS = [
    ("app-0", 1, "w1.a.example.com", "Success", False, None, False, None, None, 200, 20, 100, 10),
    ("app-0", 2, "w1.b.example.com", "Success", False, None, False, None, None, 50, 5, 0, 0),
    ("app-0", 3, "10.0.0.5", "ExceptionFailure", True, "outer", True, "disk.full", None, 30, 3, 0, 0),
    ("app-0", 4, "10.0.0.6", "ExceptionFailure", True, "outer", True, None, None, 0, 0, 0, 0),
    ("app-0", 5, "w2", "ExceptionFailure", False, None, False, None, None, 0, 0, 0, 0),
    ("app-0", 6, "w2", "ExceptionFailure", True, "java.io.IOException: No space left on device", False, None,
     None, 10, 1, 0, 0),
    ("app-0", 7, "w3.example.com", "ExecutorLostFailure", False, None, False, None,
     "ExecutorLostFailure (executor 3 exited)", None, None, None, None),
    ("app-0", 8, "w1", "TaskKilled", False, None, False, None, "TaskKilled (another attempt succeeded)",
     20, 2, 0, 0),
    ("app-0", 9, "w9", None, False, None, False, None, None, 7, 7, 7, 7),
    ("app-0", 10, "executor-with-a-very-long-host-name-01.example.com", "Success", False, None, False, None,
     None, 1, 1, 1, 1),
]

EXPECTED_COUNTERS = {
    "TaskStatus_Success.w1": 2,
    "TaskStatus_Success.executor-with-a-very-long-host": 1,
    "TaskStatus_ExceptionFailure.10": 2,
    "TaskStatus_ExceptionFailure.w2": 2,
    "TaskStatus_ExceptionFailureMsg.": 1,
    "TaskStatus_ExceptionFailureMsg.UNKNOWN": 1,
    "TaskStatus_ExceptionFailureMsg.disk_full": 1,
    "TaskStatus_ExceptionFailureMsg.java_io_IOException: No space ": 1,
    "TaskStatus_TaskFailedReason.w1": 1,
    "TaskStatus_TaskFailedReason.w3": 1,
    "TaskStatus_TaskFailedReasonMsg.ExecutorLostFailure (executor ": 1,
    "TaskStatus_TaskFailedReasonMsg.TaskKilled (another attempt su": 1,
    "Task_input_bytesRead.w1": 270,
    "Task_input_bytesRead.w2": 10,
    "Task_input_bytesRead.10": 30,
    "Task_input_bytesRead.executor-with-a-very-long-host": 1,
    "Task_input_recordsRead.w1": 27,
    "Task_input_recordsRead.w2": 1,
    "Task_input_recordsRead.10": 3,
    "Task_input_recordsRead.executor-with-a-very-long-host": 1,
    "Task_output_bytesWritten.w1": 100,
    "Task_output_bytesWritten.w2": 0,
    "Task_output_bytesWritten.10": 0,
    "Task_output_bytesWritten.executor-with-a-very-long-host": 1,
    "Task_output_recordsWritten.w1": 10,
    "Task_output_recordsWritten.w2": 0,
    "Task_output_recordsWritten.10": 0,
    "Task_output_recordsWritten.executor-with-a-very-long-host": 1,
}


@pytest.fixture
def edge_events(spark):
    return spark.createDataFrame(EDGE_EVENTS, EVENT_COLUMNS)


def test_all_families_on_edge_events(edge_events):
    got = {r.key: r.value for r in task_counters(edge_events).collect()}
    assert got == EXPECTED_COUNTERS


def test_redelivered_copies_count_once(edge_events):
    doubled = edge_events.unionByName(edge_events.where("task_id in (1, 3, 7)"))
    got = {r.key: r.value for r in task_counters(doubled).collect()}
    assert got == EXPECTED_COUNTERS


def test_each_family_is_a_slice_of_all(edge_events):
    from sparktally.operators.counters import FAMILIES

    for fam in FAMILIES:
        got = {r.key: r.value for r in family_counters(edge_events, fam.name).collect()}
        want = {k: v for k, v in EXPECTED_COUNTERS.items() if k.split(".", 1)[0] == fam.name}
        assert got == want, fam.name


def test_host_tag_edges(spark):
    # Made-up host names covering each rule.
    hosts = [
        (None, ""),
        ("", ""),
        (".leading", ""),
        ("...", ""),
        ("localhost", "localhost"),
        ("10.20.0.3", "10"),
        ("WK-0950.DC1.EXAMPLE.NET", "WK-0950"),
        ("x" * 40 + ".example.net", "x" * 30),
        ("😀" * 31, "😀" * 30),
    ]
    df = spark.createDataFrame([(h,) for h, _ in hosts], "host string")
    got = [r[0] for r in df.select(host_tag("host")).collect()]
    assert got == [t for _, t in hosts]


def test_metric_tag_keeps_blanks_and_cuts_code_points(spark):
    texts = [(None, ""), ("a.b.c", "a_b_c"), ("  padded  ", "  padded  "), ("é" * 35, "é" * 30),
             ("line\nbreak.x", "line\nbreak_x")]
    df = spark.createDataFrame([(t,) for t, _ in texts], "t string")
    assert [r[0] for r in df.select(metric_tag("t")).collect()] == [w for _, w in texts]


def test_failure_message_does_not_fall_back_from_a_null_cause(spark):
    rows = [(False, False, None, "m", "UNKNOWN"), (True, True, None, "m", None),
            (True, True, "c", "m", "c"), (True, False, "c", "m", "m"), (True, False, None, None, None)]
    df = spark.createDataFrame(rows, "has_exception boolean, has_cause boolean, cause_message string, "
                                     "message string, want string")
    got = df.select(failure_message().alias("got"), "want").collect()
    assert all(r.got == r.want for r in got)


def test_task_outcome_is_exact(spark):
    df = spark.createDataFrame([("Success",), ("success",), ("ExceptionFailure",), (" Success",),
                                ("FetchFailed",)], "reason string")
    assert [r[0] for r in df.select(task_outcome()).collect()] == [
        "Success", "TaskFailedReason", "ExceptionFailure", "TaskFailedReason", "TaskFailedReason"]


def test_app_elapsed_gauge(spark):
    runs = spark.createDataFrame(
        [("a", "drv-1.dc1.example.net", 1000, 4500), ("b", None, 10, 5), ("c", "short", 5, None),
         ("d", "", 1, 2), ("e", "10.1.2.3", None, 9)],
        "app_id string, driver_host string, start_ms bigint, end_ms bigint",
    )
    got = sorted(tuple(r) for r in app_elapsed(runs).collect())
    assert got == [
        ("a", "applicationElapsedTimeInSecs.drv-1", 3500),
        ("b", "applicationElapsedTimeInSecs.UNKNOWN", -5),
        ("d", "applicationElapsedTimeInSecs.", 1),
    ]


def test_counters_plan_has_three_shuffles_and_no_python(edge_events):
    plan = task_counters(edge_events)._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan
    assert plan.count("Exchange") <= 3
