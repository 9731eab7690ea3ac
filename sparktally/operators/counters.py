"""Task counters and the application-duration gauge as DataFrame aggregations.

A task-end event yields five increments when it succeeded and six when it
failed: one status count per host tag, one message count for failures, and
four I/O sums per host tag. Each of the nine families is defined once in
:data:`FAMILIES`; :func:`task_counters` folds all of them in one pass and
:func:`family_counters` folds a single one.

Plan shape (batch): scan with ``reason IS NOT NULL`` pushed to Parquet, a
narrow projection of tags, one hash-aggregate shuffle of the narrow rows that
drops redelivered copies, then one aggregation per application and tag
(partial on the map side, a small final shuffle) that sums all families
sharing that tag as columns; the nine keys are built from the summed rows.
A hot host or application only adds rows to partial sums, never to one task.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sparktally.functions.tags import (
    EXCEPTION_FAILURE,
    SUCCESS,
    TASK_FAILED_REASON,
    elapsed_key,
    error_tag,
    failure_message,
    host_tag,
    metric_tag,
    task_outcome,
)

METRICS_SCHEMA = T.StructType(
    [
        T.StructField("app_id", T.StringType(), True),
        T.StructField("key", T.StringType(), True),
        T.StructField("value", T.LongType(), True),
    ]
)

IO_COLUMNS = ("bytes_read", "records_read", "bytes_written", "records_written")


@dataclass(frozen=True)
class Family:
    """One counter family: ``key = name + '.' + tag``, summed increments per key.

    ``tag`` names a column of :func:`counter_columns`. A counting family has an
    ``outcome`` and adds one per event of that outcome; an I/O family has a
    ``value`` column and adds it where it is not null. ``keep`` selects the raw
    events able to contribute, applied before de-duplication so that
    single-family jobs shuffle only those rows.
    """

    name: str
    tag: str
    outcome: str | None = None
    value: str | None = None

    def delta(self, weight: Column) -> Column:
        """Increment of one input row that stands for ``weight`` events (null: no increment)."""
        if self.outcome is not None:
            return F.when(F.col("outcome") == self.outcome, weight)
        return F.col(self.value)

    def keep(self) -> Column:
        """Events able to touch this family, stated on raw columns so Parquet can skip data."""
        reason = F.col("reason")
        if self.outcome == TASK_FAILED_REASON:
            return reason.isNotNull() & ~reason.isin(SUCCESS, EXCEPTION_FAILURE)
        if self.outcome is not None:
            return reason == self.outcome
        return F.col(self.value).isNotNull()


# The nine families, in the order an event contributes to them.
FAMILIES: tuple[Family, ...] = (
    Family("TaskStatus_Success", "host_tag", outcome=SUCCESS),
    Family("TaskStatus_ExceptionFailure", "host_tag", outcome=EXCEPTION_FAILURE),
    Family("TaskStatus_ExceptionFailureMsg", "message_tag", outcome=EXCEPTION_FAILURE),
    Family("TaskStatus_TaskFailedReason", "host_tag", outcome=TASK_FAILED_REASON),
    Family("TaskStatus_TaskFailedReasonMsg", "error_tag", outcome=TASK_FAILED_REASON),
    Family("Task_output_bytesWritten", "host_tag", value="bytes_written"),
    Family("Task_output_recordsWritten", "host_tag", value="records_written"),
    Family("Task_input_recordsRead", "host_tag", value="records_read"),
    Family("Task_input_bytesRead", "host_tag", value="bytes_read"),
)

FAMILY_BY_NAME = {f.name: f for f in FAMILIES}


def counter_columns(task_events: DataFrame, families: tuple[Family, ...] = FAMILIES) -> DataFrame:
    """Narrow per-event view: keys, outcome, and the tags and I/O values ``families`` use.

    Events without an end reason are dropped here. Message and error texts are
    cut to their 30-character tags before any shuffle, so long stack traces
    never leave the scan stage, and columns no family needs are not read.
    """
    outcome = task_outcome(F.col("reason"))
    tags = {f.tag for f in families}
    values = [c for c in IO_COLUMNS if any(f.value == c for f in families)]
    derived = {
        "host_tag": host_tag(F.col("host")),
        "message_tag": F.when(outcome == EXCEPTION_FAILURE, metric_tag(failure_message())),
        "error_tag": F.when(outcome == TASK_FAILED_REASON, error_tag(F.col("error_string"))),
    }
    return task_events.where(F.col("reason").isNotNull()).select(
        "app_id",
        "task_id",
        outcome.alias("outcome"),
        *[expr.alias(name) for name, expr in derived.items() if name in tags],
        *[F.col(c) for c in values],
    )


def distinct_counter_columns(
    task_events: DataFrame, keep: Column | None = None, families: tuple[Family, ...] = FAMILIES
) -> DataFrame:
    """:func:`counter_columns` with one row per ``(app_id, task_id)``.

    Rows sharing ``(app_id, task_id)`` are identical, redelivered copies, so
    distinct narrow rows are distinct events; this plans as a hash aggregate
    (see :mod:`sparktally.operators.events`).
    """
    events = task_events if keep is None else task_events.where(keep)
    return counter_columns(events, families).distinct()


_OUTCOME_COUNTS = {SUCCESS: "n_success", EXCEPTION_FAILURE: "n_exception", TASK_FAILED_REASON: "n_other"}


def _family_value(family: Family) -> Column:
    """A family's value on a summed row: its count (null when zero) or its I/O sum."""
    if family.outcome is not None:
        n = F.col(_OUTCOME_COUNTS[family.outcome])
        return F.when(n > 0, n)
    return F.col("sum_" + family.value)


def fold_counters(columns: DataFrame, families: tuple[Family, ...] = FAMILIES) -> DataFrame:
    """Sum the increments of ``families`` per ``(app_id, key)``.

    ``columns`` is the output of :func:`counter_columns`, already free of
    repeated events. Families that share a tag column are summed together:
    each event becomes one row per tag column it has (the host tag always,
    the message or error tag for failures), and one aggregation per
    ``(app_id, tag column, tag)`` yields the outcome counts and I/O sums as
    columns. Keys are built from those few summed rows only. The same plan
    is a single stateful aggregation on a stream.
    """
    kinds = list(dict.fromkeys(f.tag for f in families))
    io_needed = sorted({f.value for f in families if f.value is not None})
    outcomes_needed = [o for o in _OUTCOME_COUNTS if any(f.outcome == o for f in families)]
    null_long = F.lit(None).cast("bigint")
    per_kind = F.array(
        *[
            F.struct(
                F.lit(kind).alias("kind"),
                F.col(kind).alias("tag"),
                *[(F.col(c) if kind == "host_tag" else null_long).alias(c) for c in io_needed],
            )
            for kind in kinds
        ]
    )
    outcome = F.col("outcome")
    sums = (
        columns.select("app_id", "outcome", F.inline(per_kind))
        .where(F.col("tag").isNotNull())
        .groupBy("app_id", "kind", "tag")
        .agg(
            *[F.count(F.when(outcome == o, 1)).alias(_OUTCOME_COUNTS[o]) for o in outcomes_needed],
            *[F.sum(c).alias("sum_" + c) for c in io_needed],
        )
    )
    pairs = F.array(
        *[
            F.when(
                F.col("kind") == f.tag,
                F.struct(
                    F.concat(F.lit(f.name + "."), F.col("tag")).alias("key"),
                    _family_value(f).cast("bigint").alias("value"),
                ),
            )
            for f in families
        ]
    )
    return (
        sums.select("app_id", F.inline(F.filter(pairs, lambda p: p.isNotNull())))
        .where(F.col("value").isNotNull())
    )


def task_counters(task_events: DataFrame) -> DataFrame:
    """All nine counter families per application: ``app_id, key, value``."""
    return fold_counters(distinct_counter_columns(task_events))


def family_counters(task_events: DataFrame, family: str) -> DataFrame:
    """One counter family per application, reading only events that can touch it."""
    fam = FAMILY_BY_NAME[family]
    return fold_counters(distinct_counter_columns(task_events, fam.keep(), (fam,)), (fam,))


def app_elapsed(app_runs: DataFrame) -> DataFrame:
    """Duration gauge per finished application, in milliseconds.

    Only applications whose start and end times are both known report a
    value; an end before the start (clock skew) is reported as is.
    """
    return app_runs.where(F.col("start_ms").isNotNull() & F.col("end_ms").isNotNull()).select(
        "app_id",
        elapsed_key(F.col("driver_host")).alias("key"),
        (F.col("end_ms") - F.col("start_ms")).cast("bigint").alias("value"),
    )
