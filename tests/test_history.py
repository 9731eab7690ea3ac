"""Run-history analytics checked against straightforward Python on made-up runs."""

import datetime as dt
import random

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from sparktally.operators.history import failure_streaks, last_successful_run, run_history_summary

COLUMNS = ("run_id bigint, job string, status string, records bigint, elapsed_ms bigint, error string, "
           "started_at timestamp_ntz, driver_host string")


def _made_up_history(seed=7, hot_runs=3000):
    """Made-up runs: one hot job with most rows, small jobs, ties on start time, all-failed and
    all-succeeded jobs."""
    rng = random.Random(seed)
    base = dt.datetime(2026, 11, 1)
    rows, rid = [], 0
    plan = [("hot", hot_runs, 0.4), ("small", 30, 0.5), ("never-ok", 12, 1.0), ("always-ok", 9, 0.0),
            ("single", 1, 1.0)]
    for job, n, p_fail in plan:
        for i in range(n):
            rid += 1
            failed = rng.random() < p_fail
            started = base + dt.timedelta(minutes=i // 2)  # pairs share a start time
            rows.append((rid * 7 % 100003, job, "failed" if failed else "succeeded",
                         None if failed else rng.randint(0, 50), rng.randint(1, 9999),
                         f"err {i}" if failed else None, started, "h"))
    rng.shuffle(rows)
    return rows


def _expected_streaks(rows):
    by_job = {}
    for r in rows:
        by_job.setdefault(r[1], []).append(r)
    out = {}
    for job, runs in by_job.items():
        runs.sort(key=lambda r: (r[6], r[0]))
        longest = current = 0
        for r in runs:
            current = current + 1 if r[2] == "failed" else 0
            longest = max(longest, current)
        last = runs[-1]
        out[job] = (current, longest, last[5] if last[2] == "failed" else None)
    return out


def test_failure_streaks_match_brute_force(spark):
    rows = _made_up_history()
    df = spark.createDataFrame(rows, COLUMNS)
    got = {r.job: (r.current_streak, r.longest_streak, r.last_error)
           for r in failure_streaks(df).collect()}
    assert got == _expected_streaks(rows)


def test_failure_streaks_do_not_depend_on_shuffle_reuse(spark):
    # Made-up runs: every 293rd run of a job that holds most of them succeeds.
    runs = spark.range(300_000).selectExpr(
        "id as run_id", "if(id % 10 = 0, 'small', 'large') as job", "if(id % 293 = 0, 'succeeded', 'failed') as status",
        "'e' as error", "timestamp_ntz '2026-11-01' + make_interval(0, 0, 0, 0, 0, 0, cast(id as int)) as started_at",
    )
    answers = []
    for reuse in ("true", "false"):
        spark.conf.set("spark.sql.exchange.reuse", reuse)
        answers.append(sorted(map(tuple, failure_streaks(runs.repartition(7)).collect())))
    spark.conf.unset("spark.sql.exchange.reuse")
    expected = []
    for job, ids in (("large", [i for i in range(300_000) if i % 10]), ("small", range(0, 300_000, 10))):
        longest = current = 0
        for i in ids:
            current = 0 if i % 293 == 0 else current + 1
            longest = max(longest, current)
        expected.append((job, current, longest, "e"))
    assert answers == [expected, expected]


def test_latest_status_and_last_success(spark):
    rows = _made_up_history(seed=3, hot_runs=200)
    df = spark.createDataFrame(rows, COLUMNS)
    summary = {r.job: r for r in run_history_summary(df).collect()}
    last_ok = {r.job: r for r in last_successful_run(df).collect()}
    for job in {r[1] for r in rows}:
        runs = sorted((r for r in rows if r[1] == job), key=lambda r: (r[6], r[0]))
        assert summary[job].runs == len(runs)
        assert summary[job].last_status == runs[-1][2]
        ok = [r for r in runs if r[2] == "succeeded"]
        if ok:
            assert last_ok[job].run_id == ok[-1][0]
        else:
            assert job not in last_ok


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(
    runs=st.lists(
        st.tuples(st.sampled_from(["a", "b", "c"]), st.integers(0, 30), st.booleans()),
        min_size=1, max_size=80,
    ),
)
def test_failure_streaks_on_random_histories(spark, runs):
    base = dt.datetime(2026, 11, 1)
    # Made-up runs: (job, minute offset, failed); offsets repeat so ties fall back to run_id.
    rows = [(i + 1, job, "failed" if failed else "succeeded", None, 1, f"e{i}" if failed else None,
             base + dt.timedelta(minutes=m), "h") for i, (job, m, failed) in enumerate(runs)]
    df = spark.createDataFrame(rows, COLUMNS)
    got = {r.job: (r.current_streak, r.longest_streak, r.last_error)
           for r in failure_streaks(df).collect()}
    assert got == _expected_streaks(rows)
