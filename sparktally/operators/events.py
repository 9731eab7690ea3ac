"""Per-event views of task-end events: validity, outcome and tags.

Rows of ``task_events`` that share ``(app_id, task_id)`` are redelivered,
identical copies of one event. Every function projects the columns it needs
and then keeps distinct rows: with the key among the columns, that is one row
per event. ``distinct`` has grouping keys only and no aggregate buffers, so
Spark plans it as a hash aggregate with a map-side partial step; keeping the
first row per key instead (``dropDuplicates``) would need text buffers and
fall back to sorting both sides of the shuffle. Filters come before the
shuffle so Parquet can skip data at the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparktally.functions.tags import (
    EXCEPTION_FAILURE,
    SUCCESS,
    error_tag,
    failure_message,
    host_tag,
    metric_tag,
    task_outcome,
)

EVENT_KEY = ["app_id", "task_id"]


def distinct_events(task_events: DataFrame) -> DataFrame:
    """One row per event, dropping redelivered copies (identical rows once)."""
    return task_events.distinct()


def valid_task_events(task_events: DataFrame) -> DataFrame:
    """Events that carry an end reason, each once, with all input columns."""
    return distinct_events(task_events.where(F.col("reason").isNotNull()))


def task_outcomes(task_events: DataFrame) -> DataFrame:
    """``app_id, task_id, reason, outcome`` for each distinct valid event."""
    return (
        task_events.where(F.col("reason").isNotNull())
        .select("app_id", "task_id", "reason", task_outcome(F.col("reason")).alias("outcome"))
        .distinct()
    )


def host_tags(task_events: DataFrame) -> DataFrame:
    """``app_id, task_id, host, host_tag`` for every distinct event, whatever its reason."""
    return task_events.select(
        "app_id", "task_id", "host", host_tag(F.col("host")).alias("host_tag")
    ).distinct()


def failure_messages(task_events: DataFrame) -> DataFrame:
    """``app_id, task_id, failure_message, message_tag`` for each exception failure."""
    msg = failure_message()
    return (
        task_events.where(F.col("reason") == EXCEPTION_FAILURE)
        .select("app_id", "task_id", msg.alias("failure_message"), metric_tag(msg).alias("message_tag"))
        .distinct()
    )


def error_tags(task_events: DataFrame) -> DataFrame:
    """``app_id, task_id, reason, error_string, error_tag`` for each non-exception failure."""
    return (
        task_events.where(
            F.col("reason").isNotNull() & ~F.col("reason").isin(SUCCESS, EXCEPTION_FAILURE)
        )
        .select("app_id", "task_id", "reason", "error_string", error_tag().alias("error_tag"))
        .distinct()
    )


def events_without_reason(task_events: DataFrame) -> DataFrame:
    """Per application: distinct events dropped for a missing reason, and all distinct events.

    Only applications with at least one dropped event give a row.
    """
    return (
        task_events.select("app_id", "task_id", F.col("reason").isNull().alias("missing"))
        .distinct()
        .groupBy("app_id")
        .agg(
            F.count(F.when(F.col("missing"), F.lit(1))).alias("dropped"),
            F.count(F.lit(1)).alias("total"),
        )
        .where(F.col("dropped") > 0)
    )


def redelivered_events(task_events: DataFrame) -> DataFrame:
    """Events stored more than once, with the number of copies and arrival range."""
    return (
        task_events.groupBy(*EVENT_KEY)
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.min("received_at").alias("first_received"),
            F.max("received_at").alias("last_received"),
        )
        .where(F.col("copies") > 1)
    )


def orphan_task_events(task_events: DataFrame, app_runs: DataFrame) -> DataFrame:
    """Applications that have task events but no run record.

    Events are reduced to one row per application first, so the anti join
    only sees as many rows as there are applications.
    """
    per_app = (
        task_events.select("app_id", "task_id", "launch_time")
        .distinct()
        .groupBy("app_id")
        .agg(F.count(F.lit(1)).alias("events"), F.min("launch_time").alias("first_launch"))
    )
    return per_app.join(app_runs.select("app_id"), "app_id", "left_anti")


def latest_records(records: DataFrame, key: str, time: str) -> DataFrame:
    """One whole row for each ``key``: the latest by ``time``.

    Of rows that tie, the one with the fewest null columns stays, then the one whose
    JSON form comes last, so that the choice depends neither on the order of rows nor
    on the run. The aggregation keeps one row a key before it shuffles.
    """
    row = F.struct(*records.columns)
    nulls = sum((F.isnull(c).cast("int") for c in records.columns), F.lit(0))
    rank = F.struct(F.col(time), -nulls, F.to_json(row, {"ignoreNullFields": "false"}))
    return records.groupBy(F.col(key).alias("_key")).agg(F.max_by(row, rank).alias("_row")).select("_row.*")
