"""Aggregated reports over task events and application runs.

Each report first reduces the events to the narrow, de-duplicated columns it
needs, then aggregates with Spark's hash aggregate (partial sums on the map
side), so a host or application that holds a large share of the events adds
work to many tasks rather than to one. Joins happen only after aggregation,
between tables with one row per application.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sparktally.functions.tags import (
    EXCEPTION_FAILURE,
    SUCCESS,
    TASK_FAILED_REASON,
    failure_message,
    host_tag,
    metric_tag,
    task_outcome,
)
from sparktally.operators.counters import FAMILY_BY_NAME, IO_COLUMNS, distinct_counter_columns, fold_counters, task_counters
from sparktally.operators.events import EVENT_KEY

# Relative standard deviation asked of HyperLogLog++ for distinct estimates;
# 1% keeps nearly every estimate within a few percent of the exact count.
DISTINCT_RSD = 0.01

# Accuracy of percentile_approx: the rank error is at most 1/accuracy of the
# group size (0.1%, ten times inside a 1% tolerance). Summary memory per group
# grows with the accuracy, which matters when there are many groups.
PERCENTILE_ACCURACY = 1_000


def _valid(task_events: DataFrame, *columns) -> DataFrame:
    """Distinct valid events projected to ``app_id, task_id`` and ``columns``."""
    return (
        task_events.where(F.col("reason").isNotNull())
        .select(*EVENT_KEY, *columns)
        .distinct()
    )


def app_io_totals(task_events: DataFrame) -> DataFrame:
    """Per application: number of valid events and the four I/O sums (nulls skipped)."""
    return (
        _valid(task_events, *IO_COLUMNS)
        .groupBy("app_id")
        .agg(F.count(F.lit(1)).alias("events"), *[F.sum(c).alias(c) for c in IO_COLUMNS])
    )


def host_failure_summary(task_events: DataFrame) -> DataFrame:
    """Per application and host tag: outcome counts and the share of failures."""
    outcome = F.col("outcome")
    return (
        _valid(
            task_events,
            host_tag(F.col("host")).alias("host_tag"),
            task_outcome(F.col("reason")).alias("outcome"),
        )
        .groupBy("app_id", "host_tag")
        .agg(
            F.count(F.lit(1)).alias("events"),
            F.count(F.when(outcome == SUCCESS, 1)).alias("successes"),
            F.count(F.when(outcome == EXCEPTION_FAILURE, 1)).alias("exceptions"),
            F.count(F.when(outcome == TASK_FAILED_REASON, 1)).alias("other_failures"),
        )
        .withColumn(
            "failure_share",
            ((F.col("exceptions") + F.col("other_failures")) / F.col("events")).cast("double"),
        )
    )


def _exception_messages(task_events: DataFrame, narrow: Callable[[Column], Column]) -> DataFrame:
    """Distinct valid exception failures, with what ``narrow`` makes of the message (null as '').

    Messages are narrowed before the rows are compared, so long texts stay in the scan.
    """
    return (
        task_events.where(F.col("reason") == EXCEPTION_FAILURE)
        .select(*EVENT_KEY, narrow(F.coalesce(failure_message(), F.lit(""))).alias("message"))
        .distinct()
    )


def top_failure_messages(task_events: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` most frequent exception message tags over all applications.

    Ordered by events descending, then tag; the limit is a top-k, planned as
    ``TakeOrderedAndProject`` over one row per tag.
    """
    top = (
        _exception_messages(task_events, metric_tag)
        .groupBy(F.col("message").alias("message_tag"))
        .agg(F.count(F.lit(1)).alias("events"), F.countDistinct("app_id").alias("apps"))
        .orderBy(F.col("events").desc(), F.col("message_tag").asc())
        .limit(n)
    )
    # At most n rows remain, so a global window is cheap here.
    rank = F.row_number().over(Window.orderBy(F.col("events").desc(), F.col("message_tag").asc()))
    return top.select(rank.cast("int").alias("rank"), "message_tag", "events", "apps")


def counter_totals_across_apps(task_events: DataFrame) -> DataFrame:
    """Each counter key summed over applications, with the number of applications."""
    return (
        task_counters(task_events)
        .groupBy("key")
        .agg(F.sum("value").alias("value"), F.count(F.lit(1)).alias("apps"))
    )


def counter_consistency(task_events: DataFrame, fail: bool = True) -> DataFrame:
    """Cross-check the counters of each application against its outcome counts.

    Outcome counts must add up to the valid events, and the two message
    families must total the exception and other-failure counts. With
    ``fail=True`` an inconsistent application makes the job raise when the
    result is computed (through ``assert_true``).

    Both sides come from the same de-duplicated events and are summed in one
    aggregation over their union, so the de-duplicating shuffle runs once and
    is reused, and no join is needed.
    """
    families = tuple(FAMILY_BY_NAME[name] for name in ("TaskStatus_ExceptionFailureMsg", "TaskStatus_TaskFailedReasonMsg"))
    events = distinct_counter_columns(task_events, families=families)
    outcome, key, zero = F.col("outcome"), F.col("key"), F.lit(0).cast("bigint")

    def flag(cond):
        return F.when(cond, 1).otherwise(0).cast("bigint")

    per_event = events.select(
        "app_id",
        F.lit(1).cast("bigint").alias("valid_events"),
        flag(outcome == SUCCESS).alias("successes"),
        flag(outcome == EXCEPTION_FAILURE).alias("exceptions"),
        flag(outcome == TASK_FAILED_REASON).alias("other_failures"),
        zero.alias("exception_msg_total"),
        zero.alias("failure_msg_total"),
    )
    per_counter = fold_counters(events, families).select(
        "app_id",
        zero.alias("valid_events"),
        zero.alias("successes"),
        zero.alias("exceptions"),
        zero.alias("other_failures"),
        F.when(key.startswith("TaskStatus_ExceptionFailureMsg."), F.col("value")).otherwise(0).alias(
            "exception_msg_total"
        ),
        F.when(key.startswith("TaskStatus_TaskFailedReasonMsg."), F.col("value")).otherwise(0).alias(
            "failure_msg_total"
        ),
    )
    measures = ["valid_events", "successes", "exceptions", "other_failures", "exception_msg_total", "failure_msg_total"]
    totals = per_event.unionByName(per_counter).groupBy("app_id").agg(
        *[F.sum(m).cast("bigint").alias(m) for m in measures]
    )
    consistent = (
        (F.col("successes") + F.col("exceptions") + F.col("other_failures") == F.col("valid_events"))
        & (F.col("exception_msg_total") == F.col("exceptions"))
        & (F.col("failure_msg_total") == F.col("other_failures"))
    )
    result = totals.withColumn("consistent", consistent)
    if fail:
        check = F.assert_true(
            F.col("consistent"), F.concat(F.lit("inconsistent task counters for "), F.col("app_id"))
        )
        result = result.where(check.isNull())
    return result


def host_tag_collisions(task_events: DataFrame) -> DataFrame:
    """Host tags that two or more distinct hosts map to.

    Events per tag are counted with a hash aggregate; the smallest host name
    (a text minimum, which Spark aggregates by sorting) is taken over the
    distinct hosts only, which are far fewer than events.
    """
    with_host = task_events.where(F.col("host").isNotNull())
    hosts = (
        with_host.select("host")
        .distinct()
        .groupBy(host_tag(F.col("host")).alias("host_tag"))
        .agg(F.count(F.lit(1)).alias("hosts"), F.min("host").alias("example_host"))
        .where(F.col("hosts") >= 2)
    )
    events = (
        with_host.select(*EVENT_KEY, "host")
        .distinct()
        .groupBy(host_tag(F.col("host")).alias("host_tag"))
        .agg(F.count(F.lit(1)).alias("events"))
    )
    return hosts.join(events, "host_tag").select("host_tag", "hosts", "example_host", "events")


def message_tag_collisions(task_events: DataFrame) -> DataFrame:
    """Exception message tags reached by two or more different full messages."""
    return (
        _exception_messages(task_events.where(F.col("reason").isNotNull()), lambda message: message)
        .groupBy(metric_tag(F.col("message")).alias("message_tag"))
        .agg(F.countDistinct("message").alias("messages"), F.count(F.lit(1)).alias("events"))
        .where(F.col("messages") >= 2)
    )


def approx_distinct_hosts_per_app(task_events: DataFrame) -> DataFrame:
    """Estimated distinct hosts per application (HyperLogLog++), with exact row count."""
    return task_events.groupBy("app_id").agg(
        F.approx_count_distinct("host", DISTINCT_RSD).alias("hosts_estimate"),
        F.count(F.lit(1)).alias("events"),
    )


def approx_distinct_failure_messages(task_events: DataFrame) -> DataFrame:
    """Estimated distinct exception messages per application, with exact event count."""
    return (
        _exception_messages(task_events, F.xxhash64)
        .groupBy("app_id")
        .agg(
            F.approx_count_distinct("message", DISTINCT_RSD).alias("messages_estimate"),
            F.count(F.lit(1)).alias("exceptions"),
        )
    )


def approx_bytes_read_quantiles(task_events: DataFrame) -> DataFrame:
    """Approximate median and 99th percentile of task input bytes per host tag."""
    q = F.percentile_approx("bytes_read", [0.5, 0.99], PERCENTILE_ACCURACY)
    return (
        _valid(task_events.where(F.col("bytes_read").isNotNull()), "host", "bytes_read")
        .groupBy(host_tag(F.col("host")).alias("host_tag"))
        .agg(F.count(F.lit(1)).alias("tasks"), q.alias("q"))
        .select(
            "host_tag",
            "tasks",
            F.col("q")[0].cast("bigint").alias("p50_bytes"),
            F.col("q")[1].cast("bigint").alias("p99_bytes"),
        )
    )


def app_run_report(app_runs: DataFrame, task_events: DataFrame) -> DataFrame:
    """Per application run: name, user, duration, outcome counts and I/O totals.

    Events are aggregated to one row per application before the join, and
    applications without events report zero events.
    """
    per_app = (
        _valid(task_events, "reason", "bytes_read", "bytes_written")
        .groupBy("app_id")
        .agg(
            F.count(F.lit(1)).alias("events"),
            F.count(F.when(F.col("reason") == SUCCESS, 1)).alias("successes"),
            F.sum("bytes_read").alias("bytes_read"),
            F.sum("bytes_written").alias("bytes_written"),
        )
    )
    return app_runs.join(per_app, "app_id", "left").select(
        "app_id",
        "app_name",
        "user_name",
        (F.col("end_ms") - F.col("start_ms")).cast("bigint").alias("elapsed_ms"),
        F.coalesce("events", F.lit(0)).cast("bigint").alias("events"),
        F.coalesce("successes", F.lit(0)).cast("bigint").alias("successes"),
        (F.coalesce("events", F.lit(0)) - F.coalesce("successes", F.lit(0))).cast("bigint").alias("failures"),
        "bytes_read",
        "bytes_written",
    )


def unfinished_apps(app_runs: DataFrame) -> DataFrame:
    """Applications missing their start or end time, and which one is missing."""
    start, end = F.col("start_ms").isNull(), F.col("end_ms").isNull()
    missing = F.when(start & end, "both").when(start, "start").otherwise("end")
    return app_runs.where(start | end).select(
        "app_id", "app_name", "user_name", "start_ms", "end_ms", missing.alias("missing")
    )


def task_duration_quantiles(task_events: DataFrame) -> DataFrame:
    """Approximate median and 99th percentile of task duration in milliseconds, per host tag."""
    took = F.col("finish_time") - F.col("launch_time")
    part = {unit: F.extract(F.lit(unit), took) for unit in ("DAY", "HOUR", "MINUTE", "SECOND")}
    seconds = part["DAY"] * 86_400 + part["HOUR"] * 3_600 + part["MINUTE"] * 60 + part["SECOND"]
    q = F.percentile_approx("duration_ms", [0.5, 0.99], PERCENTILE_ACCURACY)
    return (
        _valid(task_events.withColumn("duration_ms", F.floor(seconds * 1000)), "host", "duration_ms")
        .groupBy(host_tag(F.col("host")).alias("host_tag"))
        .agg(F.count(F.lit(1)).alias("tasks"), q.alias("q"))
        .select("host_tag", "tasks", F.col("q")[0].cast("bigint").alias("p50_ms"), F.col("q")[1].cast("bigint").alias("p99_ms"))
    )
