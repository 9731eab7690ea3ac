"""Event logs of running applications, followed while they are still written.

A file stream reads each file once and would miss what is added later.
:func:`collect_new_lines` therefore looks for logs that have grown and appends their new
complete lines to a folder of Parquet files. That folder is a table of ``file_path`` and
``line`` like any other, and :func:`running_collected_log_counters` counts the tasks in
it as a stream.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sparktally.sources.eventlog import task_end_events
from sparktally.streaming.counters import ROCKSDB_PROVIDER, start_counter_stream

#: Files read at a time.
FILES = 10_000
_LINES = "file_path string, line string, ends_at bigint"
_PROGRESS = "file_path string, read_to bigint"


def _read_to(spark: SparkSession, collected_path: str) -> DataFrame:
    """How many bytes of each file have been read."""
    try:
        progress = spark.read.schema(_PROGRESS).parquet(f"{collected_path}/progress")
    except AnalysisException as err:
        if err.getCondition() != "PATH_NOT_FOUND":
            raise
        progress = spark.createDataFrame([], _PROGRESS)
    return progress.groupBy("file_path").agg(F.max("read_to").alias("read_to"))


def _complete_lines(spark: SparkSession, paths: list[str]) -> DataFrame:
    """``file_path, line, ends_at`` of the lines that end within the file as it was listed.

    ``ends_at`` is the position behind the line's end. A line without an end is still
    being written; its position would lie behind the end of the file.
    """
    lines = spark.read.option("lineSep", "\n").text(paths)
    where = F.col("_metadata.file_path"), F.col("_metadata.file_size"), F.col("_metadata.file_block_start").alias("block")
    lines = lines.select(*where, F.col("value").alias("line"), F.monotonically_increasing_id().alias("row"))
    so_far = Window.partitionBy("file_path").orderBy("block", "row").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    lines = lines.withColumn("ends_at", F.sum(F.octet_length("line") + 1).over(so_far))
    return lines.where(F.col("ends_at") <= F.col("file_size")).select("file_path", "line", "ends_at")


def collect_new_lines(spark: SparkSession, logs_path: str, collected_path: str) -> int:
    """Append the lines that logs under ``logs_path`` have gained since the last call; the number of files read.

    Call it again and again, from one process at a time. A line counts once it is complete.
    If a call breaks off, the next one may append some lines again, which the counters
    recognise as copies.

    A file that has grown is read from its start, so let applications roll their logs
    (``spark.eventLog.rolling.enabled``); finished files are not read again. Compressed
    logs are not supported, as their sizes say nothing about lines.
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(logs_path)
    files = files.select("path", F.col("_metadata.file_path").alias("file_path"), "length")
    known = _read_to(spark, collected_path)
    grown = files.join(known, "file_path", "left").where(F.col("length") > F.coalesce("read_to", F.lit(0)))
    total, after = 0, ""
    while True:
        paths = [r["path"] for r in grown.where(F.col("path") > after).select("path").orderBy("path").limit(FILES).collect()]
        if not paths:
            return total
        lines = _complete_lines(spark, paths).join(known, "file_path", "left")
        folder = f"{collected_path}/lines/call={uuid.uuid4().hex}"
        lines.where(F.col("ends_at") > F.coalesce("read_to", F.lit(0))).drop("read_to").write.parquet(folder)
        new = spark.read.schema(_LINES).parquet(folder).groupBy("file_path").agg(F.max("ends_at").alias("read_to"))
        new.write.mode("append").parquet(f"{collected_path}/progress")
        total, after = total + len(paths), paths[-1]


def running_collected_log_counters(
    spark: SparkSession,
    collected_path: str,
    checkpoint_path: str,
    output_path: str,
    available_now: bool = False,
    interval: str | None = None,
    state_partitions: int | None = None,
    state_store: str | None = ROCKSDB_PROVIDER,
) -> StreamingQuery:
    """Start a stream that counts the tasks in collected lines, each ``(app_id, task_id)`` once.

    Read the counters with :func:`sparktally.streaming.counters.current_counters`.
    """
    lines = spark.readStream.schema(_LINES).parquet(f"{collected_path}/lines")
    events = task_end_events(lines)
    return start_counter_stream(spark, events, checkpoint_path, output_path, available_now, interval, state_partitions, state_store)
