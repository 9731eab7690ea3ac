"""Task reports on made-up events with expected rows, in one slice and in many."""

import datetime
import re

import pytest

from sparktally.operators import history, tasks

EVENTS = (
    "app_id string, task_id long, stage_id int, host string, reason string, "
    "launch_time timestamp_ntz, finish_time timestamp_ntz, bytes_read long"
)


def _at(ms):
    return datetime.datetime(2026, 3, 29, 0, 59, 59) + datetime.timedelta(milliseconds=ms)


def _event(task, start, end, app="a", stage=1, host="h", reason="Success", read=None):
    return app, task, stage, host, reason, _at(start), _at(end), read


@pytest.mark.parametrize("slice_tasks", [1, 500_000])
def test_touching_tasks_do_not_overlap(spark, monkeypatch, slice_tasks):
    monkeypatch.setattr(tasks, "SLICE_TASKS", slice_tasks)
    rows = [_event(1, 0, 10), _event(2, 10, 20), _event(3, 5, 10), _event(4, 30, 5000), _event(5, 40, 45), _event(5, 40, 45)]
    rows += [_event(6, 7, 7), _event(7, 9, 3), _event(8, 0, 99, reason=None), _event(1, 3, 3, app="b"), _event(2, 1, 3, app="c", reason="TaskKilled")]
    got = tasks.task_concurrency(spark.createDataFrame(rows, EVENTS)).collect()
    assert sorted(map(tuple, got)) == [("a", 2, _at(5), 4990, 5000 / 4990), ("c", 1, _at(1), 2, 1.0)]


def test_more_events_are_sorted_in_more_partitions(spark, monkeypatch, capsys):
    monkeypatch.setattr(tasks, "PARTITION_EVENTS", 10)
    for events in 20, 500:
        rows = [_event(i, 10 * i, 10 * i + 15) for i in range(events)]
        report = tasks.task_concurrency(spark.createDataFrame(rows, EVENTS))
        assert [tuple(row) for row in report.collect()] == [("a", 2, _at(10), 10 * events + 5, 15 * events / (10 * events + 5))]
        report.explain()
        assert re.search(rf"hashpartitioning\(app_id#\d+, slice#\d+L?, {8 + events // 10}\)", capsys.readouterr().out)


def test_stragglers_with_ties_and_missing_bytes(spark):
    rows = [_event(i, 0, ms, read=r) for i, ms, r in [(1, 4, None), (2, 9, 7), (3, 9, 5), (4, 0, 5), (4, 0, 5), (5, 2, 1)]]
    rows += [_event(6, 0, 99, reason="TaskKilled"), _event(1, 0, 0, stage=2, host=None), _event(2, 0, 0, stage=2)]
    got = tasks.stage_stragglers(spark.createDataFrame(rows, EVENTS)).collect()
    assert sorted(map(tuple, got)) == [("a", 1, 5, 4, 9, 2.25, 2, "h", 7, 5), ("a", 2, 2, 0, 0, None, 1, None, None, None)]


def test_expected_failures_follow_the_applications(spark):
    rows = [_event(i, 0, 1, host="x" if i < 3 else "", reason="Success" if i % 2 else "TaskKilled") for i in range(4)]
    rows += [_event(9, 0, 1, app="b", host="x"), _event(8, 0, 1, host=None, reason="TaskKilled"), rows[0]]
    got = tasks.host_failures_vs_expected(spark.createDataFrame(rows, EVENTS)).collect()
    assert sorted(map(tuple, got)) == [("", 1, 0, 1, 0.5, 0.0), ("x", 4, 2, 2, 1.5, 2 / 1.5)]


@pytest.mark.parametrize("block", [8, 100_000])
def test_volumes_are_compared_with_the_seven_runs_before(spark, monkeypatch, block):
    monkeypatch.setattr(history, "BLOCK_RUNS", block)
    runs = [(i, "j", "succeeded", 10 * (i % 5), _at(i // 3 * 50_000_000)) for i in range(40)]
    runs += [(50, "j", "failed", 9, _at(1)), (51, "j", "succeeded", None, _at(1)), (52, "J", "succeeded", 3, _at(1))]
    got = history.volume_check(spark.createDataFrame(runs, "run_id long, job string, status string, records long, started_at timestamp_ntz"))
    got = {r.run_id: (r.baseline, r.ratio) for r in got.collect()}
    assert set(got) == {*range(40), 52} and got[0] == got[52] == (None, None)
    for i in range(1, 40):
        seen = sorted(10 * (k % 5) for k in range(max(0, i - 7), i))
        middle = (seen[(len(seen) - 1) // 2] + seen[len(seen) // 2]) / 2
        assert got[i] == (middle, 10 * (i % 5) / middle if middle else None)
