"""Logs that grow between readings give the counters of the whole logs."""

import json
import os

from sparktally.operators.counters import task_counters
from sparktally.sources.eventlog import task_event_source
from sparktally.streaming.counters import current_counters
from sparktally.streaming.logs import collect_new_lines, running_collected_log_counters
from tests.conftest import tables


def _count(spark, scratch):
    query = running_collected_log_counters(spark, f"{scratch}/lines", f"{scratch}/ck", f"{scratch}/out", available_now=True)
    query.awaitTermination()
    assert query.exception() is None
    return sorted(map(tuple, current_counters(spark, f"{scratch}/out").collect()))


def test_no_line_of_a_growing_log_is_lost(spark, scratch):
    table = spark.read.parquet(f"{tables('sf0.001')}/event_log_lines.parquet")
    files = {}
    for row in table.orderBy("file_path", "line_no").collect():
        files[row.file_path] = files.get(row.file_path, b"") + row.line.encode() + b"\n"
    # The cuts fall within lines and within files.
    for share in (0.31, 0.31, 0.77, 1):
        for path, content in files.items():
            os.makedirs(os.path.dirname(f"{scratch}/logs/{path}"), exist_ok=True)
            with open(f"{scratch}/logs/{path}", "wb") as file:
                file.write(content[: int(len(content) * share)])
        collect_new_lines(spark, f"{scratch}/logs", f"{scratch}/lines")
        found = _count(spark, scratch)
    assert found == sorted(map(tuple, task_counters(task_event_source(table)).collect())) and found
    assert spark.read.parquet(f"{scratch}/lines/lines").count() == table.count()
    assert collect_new_lines(spark, f"{scratch}/logs", f"{scratch}/lines") == 0


def test_a_line_counts_once_it_is_complete(spark, scratch):
    # Made-up log of tasks on one host; the first reading ends right behind a closing brace.
    ends = [{"Event": "SparkListenerTaskEnd", "Task End Reason": {"Reason": "Success"}, "Task Info": {"Task ID": i, "Host": "w1"}} for i in range(3)]
    first, second, third = map(json.dumps, ends)
    os.makedirs(f"{scratch}/logs")
    steps = [(f"{first}\n{second}", 1), ("\nnot json\n", 2), (f"{first}\n{third}", 2), (" and more\n", 2), (f"{third}\n", 3)]
    for added, expected in steps:
        with open(f"{scratch}/logs/local-1", "a") as file:
            file.write(added)
        collect_new_lines(spark, f"{scratch}/logs", f"{scratch}/lines")
        assert _count(spark, scratch) == [("local-1", "TaskStatus_Success.w1", expected)]
