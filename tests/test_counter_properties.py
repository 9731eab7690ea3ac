"""Counters equal a plain-Python fold of the rules on random, made-up event tables."""

from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from sparktally.operators.counters import task_counters

COLUMNS = (
    "app_id string, task_id bigint, host string, reason string, has_exception boolean, message string, "
    "has_cause boolean, cause_message string, error_string string, bytes_read bigint, records_read bigint, "
    "bytes_written bigint, records_written bigint"
)

# Made-up values chosen to hit every tag rule.
HOSTS = [None, "", ".lead", "10.0.0.5", "10.0.0.6", "w1.a.example", "W1.A.EXAMPLE", "x" * 45 + ".y", "é😀.z"]
REASONS = [None, "Success", "Success", "ExceptionFailure", "TaskKilled", "FetchFailed", "success"]
TEXTS = [None, "", "  padded ", "java.io.IOException: disk", "a.b.c." * 8, "line\nbreak", "😀" * 40]


def _event(draw_task):
    return st.tuples(
        st.sampled_from(["app-1", "app-2"]),
        draw_task,
        st.sampled_from(HOSTS),
        st.sampled_from(REASONS),
        st.booleans(),
        st.sampled_from(TEXTS),
        st.booleans(),
        st.sampled_from(TEXTS),
        st.sampled_from(TEXTS),
        st.one_of(st.none(), st.integers(0, 1000)),
        st.one_of(st.none(), st.integers(0, 50)),
        st.one_of(st.none(), st.integers(0, 1000)),
        st.one_of(st.none(), st.integers(0, 50)),
    )


def _host_tag(host):
    return (host or "").split(".")[0][:30]


def _text_tag(text):
    return (text or "")[:30].replace(".", "_")


def expected(rows):
    events = {(r[0], r[1]): r for r in rows}
    out = Counter()
    present = set()
    for (app, _), (_, _, host, reason, has_exc, msg, has_cause, cause, err, br, rr, bw, rw) in events.items():
        if reason is None:
            continue
        h = _host_tag(host)
        if reason == "Success":
            out[(app, "TaskStatus_Success." + h)] += 1
        elif reason == "ExceptionFailure":
            out[(app, "TaskStatus_ExceptionFailure." + h)] += 1
            name = "UNKNOWN" if not has_exc else (cause if has_cause else msg)
            out[(app, "TaskStatus_ExceptionFailureMsg." + _text_tag(name))] += 1
        else:
            out[(app, "TaskStatus_TaskFailedReason." + h)] += 1
            out[(app, "TaskStatus_TaskFailedReasonMsg." + _text_tag(err))] += 1
        for family, value in [("Task_output_bytesWritten", bw), ("Task_output_recordsWritten", rw),
                              ("Task_input_recordsRead", rr), ("Task_input_bytesRead", br)]:
            if value is not None:
                out[(app, f"{family}.{h}")] += value
                present.add((app, f"{family}.{h}"))
    return {k: v for k, v in out.items() if v or k in present}


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(
    rows=st.lists(_event(st.integers(0, 40)), min_size=0, max_size=60, unique_by=lambda r: (r[0], r[1])),
    copies=st.lists(st.integers(0, 59), max_size=10),
    partitions=st.integers(1, 6),
)
def test_counters_match_python_fold(spark, rows, copies, partitions):
    with_copies = rows + [rows[i] for i in copies if i < len(rows)]
    df = spark.createDataFrame(with_copies, COLUMNS).repartition(partitions)
    got = {(r.app_id, r.key): r.value for r in task_counters(df).collect()}
    assert got == expected(with_copies)
    # Every failure is counted once per host and once per message.
    for app in {"app-1", "app-2"}:
        def total(prefix):
            return sum(v for (a, k), v in got.items() if a == app and k.startswith(prefix))
        assert total("TaskStatus_ExceptionFailure.") == total("TaskStatus_ExceptionFailureMsg.")
        assert total("TaskStatus_TaskFailedReason.") == total("TaskStatus_TaskFailedReasonMsg.")
