"""Approximate answers stay within their stated error against exact DuckDB answers."""

import math

import pytest

from sparktally.plans import history, telemetry
from tests.conftest import tables
from tests.oracle import connect


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_distinct_hosts_estimate(spark, scale):
    con = connect(tables(scale))
    exact = dict(con.execute(
        "SELECT app_id, count(DISTINCT host) FROM task_events GROUP BY app_id").fetchall())
    rows = telemetry.approx_distinct_hosts_per_app(spark, tables(scale)).collect()
    errors = [abs(r.hosts_estimate - exact[r.app_id]) / max(exact[r.app_id], 1) for r in rows]
    assert len(rows) == len(exact)
    assert max(errors) <= 0.10
    assert sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_distinct_failure_messages_estimate(spark, scale):
    con = connect(tables(scale))
    msg = "coalesce(CASE WHEN NOT has_exception THEN 'UNKNOWN' WHEN has_cause THEN cause_message ELSE message END, '')"
    exact = {a: (m, e) for a, m, e in con.execute(
        f"SELECT app_id, count(DISTINCT {msg}), count(*) FROM (SELECT DISTINCT * FROM task_events "
        "WHERE reason = 'ExceptionFailure') GROUP BY app_id").fetchall()}
    rows = telemetry.approx_distinct_failure_messages(spark, tables(scale)).collect()
    assert {r.app_id for r in rows} == set(exact)
    for r in rows:
        m, e = exact[r.app_id]
        assert r.exceptions == e
        assert abs(r.messages_estimate - m) <= 0.10 * m


def _rank_ok(values, v, q):
    n = len(values)
    target = math.ceil(q * n)
    tol = max(1, 0.01 * n)
    ranks = [i + 1 for i, x in enumerate(values) if x == v]
    return any(abs(rank - target) <= tol for rank in ranks)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_bytes_read_quantiles(spark, scale):
    con = connect(tables(scale))
    groups = {}
    for tag, b in con.execute(
        "SELECT left(coalesce(split_part(host, '.', 1), ''), 30), bytes_read FROM "
        "(SELECT DISTINCT * FROM task_events WHERE reason IS NOT NULL AND bytes_read IS NOT NULL)"
    ).fetchall():
        groups.setdefault(tag, []).append(b)
    rows = telemetry.approx_bytes_read_quantiles(spark, tables(scale)).collect()
    assert {r.host_tag for r in rows} == set(groups)
    for r in rows:
        values = sorted(groups[r.host_tag])
        assert r.tasks == len(values)
        assert _rank_ok(values, r.p50_bytes, 0.5) and _rank_ok(values, r.p99_bytes, 0.99)


def test_run_elapsed_quantiles(spark):
    con = connect(tables("sf0.01"))
    groups = {}
    for job, ms in con.execute("SELECT job, elapsed_ms FROM run_history").fetchall():
        groups.setdefault(job, []).append(ms)
    rows = history.approx_run_elapsed_quantiles(spark, tables("sf0.01")).collect()
    assert {r.job for r in rows} == set(groups)
    for r in rows:
        values = sorted(groups[r.job])
        assert r.runs == len(values)
        assert _rank_ok(values, r.p50_ms, 0.5) and _rank_ok(values, r.p95_ms, 0.95)
