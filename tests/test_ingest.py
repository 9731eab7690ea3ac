"""Counted ingestion: counts, round trips, hook order and failure reports."""

import os
import re

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from sparktally.operators.counting import count_records, observed_records
from sparktally.operators.sinks import path_sink
from sparktally.plans.ingest import (
    FAILED,
    RunLog,
    SUCCEEDED,
    HISTORY_SCHEMA,
    append_run_report,
    default_hooks,
    ingest_tables,
    parquet_ingestion,
    logging_hook,
    run_ingestion,
)
from tests.conftest import tables

NESTED = "id bigint, d decimal(12,2), a array<float>, m map<string,int>, s struct<x:int>"


class Trace:
    def __init__(self, fail=None):
        self.steps, self.fail = [], fail

    def hook(self, name):
        def run(_spark):
            self.steps.append(name)
            if name == self.fail:
                raise RuntimeError(f"{name} failed")
        return run

    def hooks(self):
        return dict(on_start=[self.hook("start")], on_success=[self.hook("success")],
                    on_error=[self.hook("error 1"), self.hook("error 2")])


def _source(trace, df, fail=False):
    def read(_spark):
        trace.steps.append("read")
        if fail:
            raise RuntimeError("read failed")
        return df
    return read


def _sink(trace, path, fail=False):
    def write(df):
        trace.steps.append("write")
        if fail:
            raise RuntimeError("write failed")
        path_sink(path)(df)
    return write


@pytest.fixture
def nested(spark):
    # Made-up rows with nulls at every nesting level.
    rows = [(1, None, None, None, None), (2, -1.5, [1.0, None], {}, (None,)), (2, -1.5, [1.0, None], {}, (None,)),
            (None, 3.25, [], {"k": None}, (7,))]
    from decimal import Decimal
    rows = [(i, Decimal(str(d)) if d is not None else None, a, m, s) for i, d, a, m, s in rows]
    return spark.createDataFrame(rows, NESTED)


def test_clean_run_counts_and_round_trips(spark, scratch, nested):
    trace = Trace()
    report = run_ingestion(spark, "demo", _source(trace, nested), _sink(trace, f"{scratch}/out"), **trace.hooks())
    assert trace.steps == ["start", "read", "write", "success"]
    assert (report.status, report.records, report.error) == (SUCCEEDED, 4, None)
    assert report.elapsed_ms >= 0
    back = spark.read.parquet(f"{scratch}/out")
    assert back.schema.simpleString() == nested.schema.simpleString()
    assert sorted(map(str, back.collect())) == sorted(map(str, nested.collect()))


def test_empty_table_counts_zero(spark, scratch):
    empty = spark.createDataFrame([], NESTED)
    report = run_ingestion(spark, "empty", lambda s: empty, path_sink(f"{scratch}/out"))
    assert report.records == 0 and report.status == SUCCEEDED


@pytest.mark.parametrize(
    "fail,steps,records",
    [
        ("start", ["start", "error 1", "error 2"], None),
        ("read", ["start", "read", "error 1", "error 2"], None),
        ("write", ["start", "read", "write", "error 1", "error 2"], None),
        ("success", ["start", "read", "write", "success", "error 1", "error 2"], 4),
        ("error 1", ["start", "read", "write", "error 1", "error 2"], None),
    ],
)
def test_failure_paths(spark, scratch, nested, fail, steps, records):
    trace = Trace(fail=fail if fail in ("start", "success", "error 1") else None)
    write_fails = fail in ("write", "error 1")
    reports = []
    with pytest.raises(Exception) as raised:
        run_ingestion(spark, "demo", _source(trace, nested, fail == "read"),
                      _sink(trace, f"{scratch}/out", write_fails), report_to=reports.append, **trace.hooks())
    assert trace.steps == steps
    assert raised.value.report.status == FAILED
    assert raised.value.report.records == records
    assert reports == [raised.value.report]
    # The first error wins, also when an error hook raises afterwards.
    first = {"start": "start failed", "read": "read failed", "write": "write failed",
             "success": "success failed", "error 1": "write failed"}[fail]
    assert first in raised.value.report.error


def test_existing_target_is_left_unchanged(spark, scratch):
    target = f"{scratch}/existing"
    spark.range(3).write.parquet(target)
    report = parquet_ingestion(spark, "runs", os.path.join(tables("sf0.001"), "run_history.parquet"), target,
                               raise_on_error=False)
    assert report.status == FAILED and report.records is None and report.error
    assert spark.read.parquet(target).count() == 3


def test_count_is_taken_once_during_the_write(spark, scratch):
    df = spark.read.parquet(os.path.join(tables("sf0.01"), "lineitem.parquet"))
    counted, obs = count_records(df)
    counted.write.parquet(f"{scratch}/a")
    counted.write.format("noop").mode("overwrite").save()
    assert observed_records(obs) == 60000


def test_sink_without_action_times_out(spark):
    counted, obs = count_records(spark.range(5))
    with pytest.raises(TimeoutError):
        observed_records(obs, timeout_s=1)


def test_many_tables_continue_after_failure_and_append_history(spark, scratch):
    history = f"{scratch}/history"
    reports = ingest_tables(spark, tables("sf0.001"), ["app_runs", "no_such_table", "run_history"],
                            f"{scratch}/targets", history_path=history)
    assert [(r.job, r.status) for r in reports] == [
        ("app_runs", SUCCEEDED), ("no_such_table", FAILED), ("run_history", SUCCEEDED)]
    assert reports[1].records is None
    stored = spark.read.schema(HISTORY_SCHEMA).parquet(history).orderBy("run_id").collect()
    assert [r.run_id for r in stored] == [1, 2, 3]
    assert [r.job for r in stored] == ["app_runs", "no_such_table", "run_history"]


def test_append_keeps_earlier_rows(spark, scratch):
    history = f"{scratch}/history"
    spark.read.parquet(os.path.join(tables("sf0.001"), "run_history.parquet")).write.parquet(history)
    before = spark.read.parquet(history)
    top = before.agg(F.max("run_id")).first()[0]
    report = run_ingestion(spark, "tiny", lambda s: s.range(2), path_sink(f"{scratch}/t"))
    append_run_report(spark, history, report)
    append_run_report(spark, history, report)
    after = spark.read.schema(HISTORY_SCHEMA).parquet(history)
    assert after.count() == before.count() + 2
    assert before.exceptAll(after.select(*before.columns)).count() == 0
    new = after.where(F.col("run_id") > top).orderBy("run_id").collect()
    assert [r.run_id for r in new] == [top + 1, top + 2]
    assert all(r.job == "tiny" and r.records == 2 and r.status == SUCCEEDED for r in new)


def test_lineitem_round_trip_is_the_same_multiset(spark, scratch):
    source = os.path.join(tables("sf0.01"), "lineitem.parquet")
    report = parquet_ingestion(spark, "lineitem", source, f"{scratch}/lineitem")
    original, back = spark.read.parquet(source), spark.read.parquet(f"{scratch}/lineitem")
    assert report.records == original.count() == back.count()
    assert back.schema == original.schema
    assert original.exceptAll(back).count() == 0 and back.exceptAll(original).count() == 0


def test_source_may_be_a_dataframe(spark, scratch):
    report = run_ingestion(spark, "direct", spark.range(7), path_sink(f"{scratch}/out"))
    assert (report.status, report.records) == (SUCCEEDED, 7)


def test_the_first_error_itself_is_raised(spark, scratch, caplog):
    def broken_report(report):
        raise ValueError("no place to report to")

    with pytest.raises(AnalysisException) as raised:
        parquet_ingestion(spark, "gone", f"{scratch}/nothing-here", f"{scratch}/out", report_to=broken_report)
    assert raised.value.report.status == FAILED
    assert "could not be reported" in caplog.text
    assert [r.name for r in caplog.records if "processing failed after" in r.message] == ["sparktally.plans.ingest.gone"]


def test_runs_log_their_outcome(spark, scratch, caplog):
    def broken_hook(session):
        raise ValueError("hook broke")

    with caplog.at_level("INFO"):
        run_ingestion(spark, "fine", lambda s: s.range(7), path_sink(f"{scratch}/fine"), on_start=[logging_hook("started")])
        run_ingestion(spark, "bad", lambda s: s.range(7), path_sink(f"{scratch}/fine"), on_error=[broken_hook], raise_on_error=False)
    logged = {(r.name.rsplit(".", 1)[-1], r.levelname, r.message.split(" after ")[0]) for r in caplog.records}
    assert ("fine", "INFO", "Spark processing 7 records succeeded") in logged and ": started" in caplog.text
    assert ("bad", "ERROR", "an error hook failed: hook broke") in logged and ("bad", "ERROR", "Spark processing failed") in logged


def test_a_finished_write_always_reports_its_records(spark, scratch):
    # This sink writes an equal table instead of the one it is given, so no count arrives.
    report = run_ingestion(spark, "late", lambda s: s.range(7), lambda df: spark.range(7).write.parquet(f"{scratch}/late"), count_timeout_s=0.5)
    assert report.status == "succeeded" and report.records == 7


def test_the_log_of_runs_as_a_table(spark, scratch):
    def notify(session):
        raise ValueError("notify failed")

    hooks, log = default_hooks("daily"), RunLog("daily")
    with log:
        run_ingestion(spark, "daily", spark.range(7), path_sink(f"{scratch}/out"), **hooks)
    with pytest.raises(AnalysisException), log:
        run_ingestion(spark, "daily", spark.range(7), path_sink(f"{scratch}/out"), **{**hooks, "on_error": [*hooks["on_error"], notify]})
    rows = [tuple(r) for r in log.to_df(spark).orderBy("run", "line").collect()]
    assert [(r[:3], r[4]) for r in rows] == [
        ((1, 1, "INFO"), None), ((1, 2, "INFO"), None), ((1, 3, "INFO"), 7),
        ((2, 1, "INFO"), None), ((2, 2, "INFO"), None), ((2, 3, "ERROR"), None), ((2, 4, "ERROR"), None),
    ]
    assert [r[3] for r in rows[:2] + rows[3:5]] == ["on start listener", "on success listener", "on start listener", "on error listener"]
    assert re.fullmatch(r"Spark processing 7 records succeeded after \d+ ms", rows[2][3]) and "notify failed" in rows[5][3]
    assert re.match(r"Spark processing failed after \d+ ms due to .*PATH_ALREADY_EXISTS", rows[6][3])
