"""Task counters and duration gauges kept current by Structured Streaming.

Counters never expire, so their state is one row per ``(app_id, key)`` —
bounded by applications times tags, not by events. Removing redelivered
copies needs per-event state keyed by ``(app_id, task_id)``:

the keys are kept for good, which is exact whatever order events arrive in. The
state grows with the number of events, so these streams keep it in RocksDB (off
the JVM heap) unless told otherwise. Events are narrowed to their tags and values
first, so state and shuffles hold no message texts, and events without an end
reason take no state.

Updated counters are appended by ``foreachBatch`` to one folder per
micro-batch (``batch_id=<n>``). A batch replayed after a failure recomputes the
same rows from the same offsets and state, so an extra copy changes nothing:
:func:`current_counters` reads the latest value of each key, and nothing is
ever deleted. :func:`snapshot_counters` folds the batches so far into a
snapshot, after which reads skip the older batches.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping
from contextlib import contextmanager

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from sparktally.operators.counters import METRICS_SCHEMA, app_elapsed, counter_columns, fold_counters
from sparktally.sources.eventlog import task_end_events


def _current_totals(events: DataFrame) -> DataFrame:
    """The counters of a stream of task events, each ``(app_id, task_id)`` counted once."""
    return fold_counters(counter_columns(events).dropDuplicates(["app_id", "task_id"]))


# State kept per event can grow large; RocksDB keeps it off the JVM heap.
ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
_PARTITIONS_KEY = "spark.sql.shuffle.partitions"


@contextmanager
def _start_settings(spark: SparkSession, settings: dict[str, str]):
    """Apply ``settings`` while a stream starts, leaving the session as it was.

    The number of state partitions and the state-store provider are fixed
    when a query first starts and kept in its checkpoint, so they only need
    to hold for the start.
    """
    before = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in before.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def start_stream(
    spark: SparkSession,
    writer,
    available_now: bool,
    interval: str | None,
    partitions: int | None,
    state_store: str | None = None,
) -> StreamingQuery:
    """Start ``writer`` with its trigger, number of state partitions and state store."""
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime=interval or "1 minute"
    )
    settings = {}
    if partitions is not None:
        settings[_PARTITIONS_KEY] = str(partitions)
    if state_store is not None and not spark.conf.get(_PROVIDER_KEY, None):
        settings[_PROVIDER_KEY] = state_store
    with _start_settings(spark, settings):
        return writer.start()


def _versioned_writer(output_path: str):
    """foreachBatch function appending a micro-batch's rows to ``batch_id=<n>``."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("append").parquet(f"{output_path}/batch_id={batch_id}")

    return write


_VERSIONED_SCHEMA = T.StructType(list(METRICS_SCHEMA.fields) + [T.StructField("batch_id", T.LongType(), True)])
_SNAPSHOTS = "_snapshots"
_SNAPSHOTS_DONE = "_snapshots_done"
_DONE_SCHEMA = "upto bigint, snapshot string"


def _latest_snapshot(spark: SparkSession, output_path: str) -> tuple[int, str] | None:
    """Last batch id and name of the newest complete snapshot, or None.

    A snapshot is listed only once all of it is written, so one that broke off
    is never read.
    """
    try:
        done = spark.read.schema(_DONE_SCHEMA).parquet(f"{output_path}/{_SNAPSHOTS_DONE}")
        newest = done.agg(F.max(F.struct("upto", "snapshot")).alias("s")).first()["s"]
        return None if newest is None else (newest["upto"], newest["snapshot"])
    except AnalysisException as err:
        if err.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def _batches(spark: SparkSession, output_path: str) -> DataFrame:
    """All per-batch rows; empty before the stream's first batch."""
    try:
        return spark.read.schema(_VERSIONED_SCHEMA).parquet(output_path)
    except AnalysisException as err:
        if err.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], _VERSIONED_SCHEMA)


def _fold(spark: SparkSession, output_path: str, through: int | None = None) -> DataFrame:
    """Latest value per key from the newest snapshot and the batches after it."""
    newest = _latest_snapshot(spark, output_path)
    batches = _batches(spark, output_path)
    if through is not None:
        batches = batches.where(F.col("batch_id") <= through)
    if newest is not None:
        upto, name = newest
        snapshot = (
            spark.read.schema(METRICS_SCHEMA)
            .parquet(f"{output_path}/{_SNAPSHOTS}/{name}")
            .select("app_id", "key", "value", F.lit(upto).cast("bigint").alias("batch_id"))
        )
        batches = snapshot.unionByName(batches.where(F.col("batch_id") > upto))
    return batches.groupBy("app_id", "key").agg(F.max_by("value", "batch_id").alias("value"))


def current_counters(spark: SparkSession, output_path: str) -> DataFrame:
    """Latest value of each ``(app_id, key)`` written by a counter stream.

    Reads the newest snapshot (see :func:`snapshot_counters`) and only the
    batches after it; partition pruning on ``batch_id`` skips older ones.
    """
    return _fold(spark, output_path)


def snapshot_counters(spark: SparkSession, output_path: str) -> int | None:
    """Fold the current counters into a snapshot that later reads start from.

    Writes a new folder under ``<output_path>/_snapshots`` and then lists it as
    complete, up to ``n``, the newest batch written so far; nothing is deleted, older batches are simply no
    longer read. Batches that land meanwhile are newer than ``n`` and read
    after the snapshot; a batch replayed later with an id up to ``n`` repeats
    rows already folded in. Returns ``n`` (None when there is nothing yet).
    """
    newest = _batches(spark, output_path).agg(F.max("batch_id")).first()[0]
    last = _latest_snapshot(spark, output_path)
    if newest is None or (last is not None and newest == last[0]):
        return newest
    upto = int(newest)
    name = f"upto-{upto}-{uuid.uuid4().hex[:12]}"
    _fold(spark, output_path, through=upto).write.parquet(f"{output_path}/{_SNAPSHOTS}/{name}")
    done = spark.createDataFrame([(upto, name)], _DONE_SCHEMA)
    done.coalesce(1).write.mode("append").parquet(f"{output_path}/{_SNAPSHOTS_DONE}")
    return upto


def start_counter_stream(
    spark: SparkSession,
    events: DataFrame,
    checkpoint_path: str,
    output_path: str,
    available_now: bool = False,
    interval: str | None = None,
    state_partitions: int | None = None,
    state_store: str | None = ROCKSDB_PROVIDER,
) -> StreamingQuery:
    """Start a stream that keeps the nine counter families of streamed task ``events`` current."""
    writer = (
        _current_totals(events)
        .writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint_path)
        .foreachBatch(_versioned_writer(output_path))
    )
    return start_stream(spark, writer, available_now, interval, state_partitions, state_store)


def running_task_counters(
    spark: SparkSession,
    source_path: str,
    schema: T.StructType,
    checkpoint_path: str,
    output_path: str,
    available_now: bool = False,
    interval: str | None = None,
    source_options: Mapping[str, str] | None = None,
    state_partitions: int | None = None,
    state_store: str | None = ROCKSDB_PROVIDER,
) -> StreamingQuery:
    """Start a stream keeping the nine counter families current over task events.

    ``source_path`` is a folder of Parquet files with ``schema`` that
    collectors add to. Progress and state live under ``checkpoint_path``; a
    restart with the same checkpoint neither loses nor recounts events.
    State is kept in RocksDB unless the session names a state store or
    ``state_store`` names another provider (``None``: Spark's default).
    """
    raw = spark.readStream.schema(schema).options(**dict(source_options or {})).parquet(source_path)
    return start_counter_stream(
        spark, raw, checkpoint_path, output_path, available_now, interval, state_partitions, state_store
    )


def running_app_elapsed(
    spark: SparkSession,
    source_path: str,
    schema: T.StructType,
    checkpoint_path: str,
    output_path: str,
    available_now: bool = False,
    interval: str | None = None,
    source_options: Mapping[str, str] | None = None,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Start a stream publishing each application's duration gauge once it has ended.

    Run records arrive as Parquet files; a record with both times yields its
    gauge, appended exactly once to a Parquet folder (the file sink's log
    makes restarts safe). A run re-sent later is dropped by keyed state,
    which holds one entry per finished application.
    """
    runs = spark.readStream.schema(schema).options(**dict(source_options or {})).parquet(source_path)
    gauges = app_elapsed(runs).dropDuplicates(["app_id"])
    writer = (
        gauges.writeStream.outputMode("append")
        .format("parquet")
        .option("checkpointLocation", checkpoint_path)
        .option("path", output_path)
    )
    return start_stream(spark, writer, available_now, interval, state_partitions)


def running_eventlog_counters(
    spark: SparkSession,
    logs_path: str,
    checkpoint_path: str,
    output_path: str,
    available_now: bool = False,
    interval: str | None = None,
    max_files_per_trigger: int | None = None,
    state_partitions: int | None = None,
    state_store: str | None = ROCKSDB_PROVIDER,
) -> StreamingQuery:
    """Start a stream over finished event-log files, keeping counters per application.

    Every file under ``logs_path`` (searched recursively) is read once. A
    repeated task-end line, also one that spills into the next rolled file of
    the same log, is recognised by ``(app_id, task_id)``.

    A file is read once, when it is first seen, so ``logs_path`` must be a
    folder that logs are moved to when they are complete. Of a folder that
    applications write to directly, only single-file logs are safe: those are
    skipped while their name ends in ``.inprogress``. To follow logs that still
    grow, see :mod:`sparktally.streaming.logs`.
    """
    reader = spark.readStream.format("text").option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    # A log still being written is named *.inprogress and renamed when its
    # application ends; it is read once, under its final name.
    lines = (
        reader.load(logs_path)
        .select(
            F.col("_metadata.file_path").alias("file_path"),
            F.col("value").alias("line"),
        )
        .where(~F.col("file_path").endswith(".inprogress"))
    )
    return start_counter_stream(
        spark, task_end_events(lines), checkpoint_path, output_path, available_now, interval, state_partitions, state_store
    )
