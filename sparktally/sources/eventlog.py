"""Task events and application runs parsed from Spark's JSON event logs.

An event log is a folder ``eventlog_v2_<app_id>/`` of rolled files, one JSON
object per line. The functions here take a DataFrame of lines (a table with
``file_path`` and ``line``, or ``spark.read.text`` / ``readStream.text`` with
the file path taken from ``_metadata.file_path``) and work on batch and
streaming input alike.

Lines are parsed with ``from_json`` against a declared schema; a line that is
not one JSON object (empty, truncated, bare text) is skipped. Only the fields
the telemetry needs are declared, and lines are pre-selected with a cheap
substring test before the parser runs, so the JSON parser only sees lines
that can matter.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sparktally.functions.tags import EXCEPTION_FAILURE, SUCCESS
from sparktally.sources.tables import STRICT_JSON

TASK_END = "SparkListenerTaskEnd"
APP_START = "SparkListenerApplicationStart"
APP_END = "SparkListenerApplicationEnd"
ENV_UPDATE = "SparkListenerEnvironmentUpdate"

_S, _L, _I = T.StringType(), T.LongType(), T.IntegerType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


# Fields of a task-end event that the telemetry reads.
TASK_END_SCHEMA = _struct(
    ("Event", _S),
    (
        "Task End Reason",
        _struct(
            ("Reason", _S),
            ("Description", _S),
            ("Full Stack Trace", _S),
            ("Kill Reason", _S),
            ("Executor ID", _S),
            ("Block Manager Address", _struct(("Executor ID", _S), ("Host", _S), ("Port", _I))),
        ),
    ),
    ("Task Info", _struct(("Task ID", _L), ("Host", _S), ("Launch Time", _L), ("Finish Time", _L))),
    (
        "Task Metrics",
        _struct(
            ("Input Metrics", _struct(("Bytes Read", _L), ("Records Read", _L))),
            ("Output Metrics", _struct(("Bytes Written", _L), ("Records Written", _L))),
        ),
    ),
)

# Fields of the application start, end and environment events.
APP_SCHEMA = _struct(
    ("Event", _S),
    ("Timestamp", _L),
    ("Spark Properties", T.MapType(_S, _S)),
)

# Enough of every line to tell whether it is one JSON object.
ANY_EVENT_SCHEMA = _struct(("Event", _S))

TASK_EVENT_COLUMNS = [
    "app_id",
    "task_id",
    "host",
    "reason",
    "has_exception",
    "message",
    "has_cause",
    "cause_message",
    "error_string",
    "bytes_read",
    "records_read",
    "bytes_written",
    "records_written",
]


def app_id_from_path(path: Column | str) -> Column:
    """The application id of an event-log file.

    Rolled logs live in a folder ``eventlog_v2_<app_id>/``; the id is the text
    between ``eventlog_v2_`` and the next ``/``. A single-file log is named
    ``<app_id>[.<codec>][.inprogress]``; the id is the file name without
    those suffixes.
    """
    p = F.col(path) if isinstance(path, str) else path
    rolled = r"eventlog_v2_([^/]+)"
    single = r"([^/]+?)(\.(lz4|lzf|snappy|zstd))?(\.inprogress)?$"
    return F.when(p.rlike(rolled), F.regexp_extract(p, rolled, 1)).otherwise(F.regexp_extract(p, single, 1))


def _parsed_lines(lines: DataFrame, line_column: str, schema: T.StructType, *keep: Column) -> DataFrame:
    """``keep`` columns plus ``ev``: the line's fields if it is one JSON object and nothing else, or null.

    The line is parsed as the first element of an array of two. Anything that is cut
    short, or follows the object, then breaks the array or changes its length. A field of
    an unexpected type is null and leaves the others as they are.

    The parse is produced by a generator over a one-element array: filters on
    ``ev`` then stay above it, where a plain projection would let the
    optimizer copy the whole parse into the pushed-down filter and parse
    every line twice.
    """
    pair = F.from_json(F.concat(F.lit("["), F.col(line_column), F.lit(",{}]")), T.ArrayType(schema), STRICT_JSON)
    parsed = lines.select(F.inline(F.array(F.struct(*keep, pair.alias("_pair")))))
    return parsed.withColumn("ev", F.when(F.size("_pair") == 2, F.col("_pair")[0])).drop("_pair")


def with_app_id(lines: DataFrame, path_column: str = "file_path") -> DataFrame:
    """Add ``app_id`` derived from the log file path."""
    return lines.withColumn("app_id", app_id_from_path(path_column))


def bad_lines(lines: DataFrame, path_column: str = "file_path", line_column: str = "line") -> DataFrame:
    """Input rows whose line is not exactly one JSON object, with their ``app_id``."""
    parsed = _parsed_lines(lines, line_column, ANY_EVENT_SCHEMA, *[F.col(c) for c in lines.columns])
    return parsed.where(F.col("ev").isNull()).select(app_id_from_path(path_column).alias("app_id"), *lines.columns)



def _error_string(reason: Column, r: Column) -> Column:
    """Error text of a non-exception task end, rebuilt from its logged fields.

    The log does not store the text itself. These are the leading words of
    Spark's own wording for each reason, which is all a 30-character counter
    key can hold; an unlisted reason gives its name.
    """
    bm = r["Block Manager Address"]
    return (
        F.when(reason.isNull() | reason.isin(SUCCESS, EXCEPTION_FAILURE), F.lit(None).cast("string"))
        .when(reason == "TaskKilled", F.coalesce(F.concat(F.lit("TaskKilled ("), r["Kill Reason"], F.lit(")")), reason))
        .when(
            reason == "ExecutorLostFailure",
            F.coalesce(F.concat(F.lit("ExecutorLostFailure (executor "), r["Executor ID"], F.lit(" exited")), reason),
        )
        .when(
            reason == "FetchFailed",
            F.coalesce(
                F.concat(
                    F.lit("FetchFailed(BlockManagerId("),
                    bm["Executor ID"],
                    F.lit(", "),
                    bm["Host"],
                    F.lit(", "),
                    bm["Port"].cast("string"),
                ),
                reason,
            ),
        )
        .when(reason == "TaskCommitDenied", F.lit("TaskCommitDenied (Driver denied task commit)"))
        .when(reason == "TaskResultLost", F.lit("TaskResultLost (result lost from block manager)"))
        .when(reason == "Resubmitted", F.lit("Resubmitted (resubmitted due to lost executor)"))
        .otherwise(reason)
    )


def task_end_events(
    lines: DataFrame,
    path_column: str = "file_path",
    line_column: str = "line",
    extra_columns: tuple[str, ...] = (),
) -> DataFrame:
    """Flatten task-end lines to the ``task_events`` columns, one row per line.

    Repeated lines are not removed here (see :func:`task_event_source`), so a
    stream can decide how to de-duplicate across micro-batches.
    ``extra_columns`` of the input are carried through unchanged.
    """
    line = F.col(line_column)
    candidates = lines.where(line.contains('"' + TASK_END + '"'))
    parsed = _parsed_lines(
        candidates,
        line_column,
        TASK_END_SCHEMA,
        app_id_from_path(path_column).alias("app_id"),
        *[F.col(c) for c in extra_columns],
    ).where(F.col("ev.Event") == TASK_END)

    r = F.col("ev")["Task End Reason"]
    reason = r["Reason"]
    trace = r["Full Stack Trace"]
    # Lines are separated by "\n"; the first one starting with "Caused by: " names the cause.
    has_cause = F.coalesce(trace.rlike(r"(^|\n)Caused by: "), F.lit(False))
    cause_line = F.regexp_extract(trace, r"(?:^|\n)Caused by: ([^\n]*)", 1)
    # Applied after the first projection, where has_cause and cause_line are columns.
    cause_message = F.when(
        F.col("has_cause") & (F.instr(F.col("cause_line"), ": ") > 0),
        F.expr("substr(cause_line, instr(cause_line, ': ') + 2)"),
    )
    inp = F.col("ev")["Task Metrics"]["Input Metrics"]
    out = F.col("ev")["Task Metrics"]["Output Metrics"]
    return parsed.select(
        "app_id",
        *extra_columns,
        F.col("ev")["Task Info"]["Task ID"].alias("task_id"),
        F.col("ev")["Task Info"]["Host"].alias("host"),
        reason.alias("reason"),
        F.coalesce(reason == EXCEPTION_FAILURE, F.lit(False)).alias("has_exception"),
        r["Description"].alias("message"),
        has_cause.alias("has_cause"),
        cause_line.alias("cause_line"),
        _error_string(reason, r).alias("error_string"),
        inp["Bytes Read"].alias("bytes_read"),
        inp["Records Read"].alias("records_read"),
        out["Bytes Written"].alias("bytes_written"),
        out["Records Written"].alias("records_written"),
    ).select(
        "app_id",
        *extra_columns,
        "task_id",
        "host",
        "reason",
        "has_exception",
        "message",
        "has_cause",
        cause_message.alias("cause_message"),
        "error_string",
        "bytes_read",
        "records_read",
        "bytes_written",
        "records_written",
    )


def task_event_source(lines: DataFrame, path_column: str = "file_path", line_column: str = "line") -> DataFrame:
    """One flat task-end row per ``(app_id, task_id)``; repeated lines count once.

    A repeated line parses to an identical row, so distinct rows (a hash
    aggregate) remove the repeats.
    """
    return task_end_events(lines, path_column, line_column).distinct()


def app_run_source(
    lines: DataFrame,
    path_column: str = "file_path",
    line_column: str = "line",
    every_app: bool = True,
) -> DataFrame:
    """One row per application with a readable line: driver host, start and end ms.

    Lines are parsed with a small schema (event name, timestamp and
    properties), and the three events of interest are folded per application
    with min/max, which repeated lines cannot change. With ``every_app`` every
    line is parsed, so that an application whose log has none of those events
    still gets a row; without it only lines naming one of the three events
    are parsed (enough for duration gauges, which need a start and an end).
    """
    if not every_app:
        line = F.col(line_column)
        named = line.contains('"' + ENV_UPDATE + '"') | line.contains('"' + APP_START + '"') | line.contains(
            '"' + APP_END + '"'
        )
        lines = lines.where(named)
    event = F.col("ev.Event")
    host = F.when(event == ENV_UPDATE, F.col("ev")["Spark Properties"]["spark.driver.host"])
    return (
        _parsed_lines(lines, line_column, APP_SCHEMA, app_id_from_path(path_column).alias("app_id"))
        .where(F.col("ev").isNotNull())
        .groupBy("app_id")
        .agg(
            # A set of the (usually one) hosts keeps the fold hash-based; text
            # buffers such as max(host) would make it sort every line.
            F.array_max(F.collect_set(host)).alias("driver_host"),
            F.min(F.when(event == APP_START, F.col("ev.Timestamp"))).alias("start_ms"),
            F.max(F.when(event == APP_END, F.col("ev.Timestamp"))).alias("end_ms"),
        )
    )


def read_event_logs(spark: SparkSession, path: str) -> DataFrame:
    """Lines of event-log files under ``path`` as ``file_path, line``.

    ``path`` may be a glob such as ``logs/eventlog_v2_*/*``; compressed rolled
    files are decompressed by the text reader.
    """
    return spark.read.format("text").load(path).select(
        F.col("_metadata.file_path").alias("file_path"), F.col("value").alias("line")
    )
