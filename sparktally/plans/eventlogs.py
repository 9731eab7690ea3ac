"""Telemetry jobs over raw Spark event-log lines (the ``event_log_lines`` table).

The table holds one row per log line with its file path; the same functions
apply to ``spark.read.text`` over real log folders
(:func:`sparktally.sources.eventlog.read_event_logs`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sparktally.operators import counters
from sparktally.operators.sinks import path_sink, read_metrics, write_metrics
from sparktally.plans.ingest import RunReport, append_run_report, reports_df, run_ingestion
from sparktally.plans.workspace import new_dir
from sparktally.sources import eventlog
from sparktally.sources.tables import read_table


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "event_log_lines")


def _log_counters(lines: DataFrame) -> DataFrame:
    """Counters over task-end lines; a repeated line parses to an identical row,
    which the counters' own de-duplication drops, so no separate pass is needed."""
    return counters.task_counters(eventlog.task_end_events(lines))


def task_event_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flat task-end rows parsed from event-log lines."""
    return eventlog.task_event_source(_lines(spark, tables_dir))


def app_run_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Application runs (driver host, start and end) parsed from event-log lines."""
    return eventlog.app_run_source(_lines(spark, tables_dir))


def eventlog_task_counters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nine counter families from event logs, written partitioned by application.

    Returns the metrics folder read back.
    """
    path = new_dir(spark, "eventlog-metrics")
    write_metrics(_log_counters(_lines(spark, tables_dir)), path)
    return read_metrics(spark, path)


def eventlog_publish_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counters and duration gauges from event logs, published to one metrics folder.

    The whole telemetry job over raw logs: both metric kinds land in a folder
    partitioned by application. Returns the folder read back.
    """
    lines = _lines(spark, tables_dir)
    path = new_dir(spark, "eventlog-published")
    metrics = _log_counters(lines).unionByName(
        counters.app_elapsed(eventlog.app_run_source(lines, every_app=False))
    )
    write_metrics(metrics, path)
    return read_metrics(spark, path)


def ingest_event_logs(
    spark: SparkSession, lines: DataFrame, target_root: str, history_path: str | None = None
) -> list[RunReport]:
    """Normalize event logs into ``task_events`` and ``app_runs`` folders by counted ingestion.

    Each table is one counted run (rows counted while written, reported, and
    appended to ``history_path`` when given); a failing table does not stop
    the other. The folders then feed every batch telemetry job.
    """
    reports = []
    for name, build in (("task_events", eventlog.task_event_source), ("app_runs", eventlog.app_run_source)):
        report = run_ingestion(
            spark,
            name,
            lambda _spark, build=build: build(lines),
            path_sink(f"{target_root}/{name}"),
            raise_on_error=False,
        )
        if history_path is not None:
            append_run_report(spark, history_path, report, spark.conf.get("spark.driver.host", None))
        reports.append(report)
    return reports


def eventlog_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counted ingestion of event-log lines into task-event and application-run tables.

    Returns one run report per table.
    """
    return reports_df(spark, ingest_event_logs(spark, _lines(spark, tables_dir), new_dir(spark, "eventlog-tables")))


def eventlog_app_elapsed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Duration gauges of applications whose log shows both start and end."""
    return counters.app_elapsed(eventlog.app_run_source(_lines(spark, tables_dir), every_app=False))


def eventlog_bad_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines that are not one JSON object, written to a quarantine folder and read back."""
    lines = _lines(spark, tables_dir)
    path = new_dir(spark, "eventlog-quarantine")
    bad = eventlog.bad_lines(lines)
    bad.write.parquet(path)
    return spark.read.schema(bad.schema).parquet(path)


# The same results in SQL ----------------------------------------------------------------

_VALID = "json_valid(line) AND left(ltrim(line), 1) = '{'"
_APP_ID = (
    "CASE WHEN regexp_matches(file_path, 'eventlog_v2_([^/]+)') "
    "THEN regexp_extract(file_path, 'eventlog_v2_([^/]+)', 1) "
    "ELSE regexp_extract(file_path, '([^/]+?)(\\.(lz4|lzf|snappy|zstd))?(\\.inprogress)?$', 1) END"
)


def _field(path: str) -> str:
    return f"json_extract_string(line, '{path}')"


_TASK_END_ROWS = f"""
lines AS (
  SELECT DISTINCT {_APP_ID} AS app_id, line FROM event_log_lines
  WHERE {_VALID} AND {_field('$.Event')} = 'SparkListenerTaskEnd'
),
raw AS (
  SELECT app_id,
         CAST({_field('$."Task Info"."Task ID"')} AS BIGINT) AS task_id,
         {_field('$."Task Info".Host')} AS host,
         {_field('$."Task End Reason".Reason')} AS reason,
         {_field('$."Task End Reason".Description')} AS message,
         {_field('$."Task End Reason"."Full Stack Trace"')} AS trace,
         {_field('$."Task End Reason"."Kill Reason"')} AS kill_reason,
         {_field('$."Task End Reason"."Executor ID"')} AS executor_id,
         {_field('$."Task End Reason"."Block Manager Address"."Executor ID"')} AS bm_executor,
         {_field('$."Task End Reason"."Block Manager Address".Host')} AS bm_host,
         {_field('$."Task End Reason"."Block Manager Address".Port')} AS bm_port,
         CAST({_field('$."Task Metrics"."Input Metrics"."Bytes Read"')} AS BIGINT) AS bytes_read,
         CAST({_field('$."Task Metrics"."Input Metrics"."Records Read"')} AS BIGINT) AS records_read,
         CAST({_field('$."Task Metrics"."Output Metrics"."Bytes Written"')} AS BIGINT) AS bytes_written,
         CAST({_field('$."Task Metrics"."Output Metrics"."Records Written"')} AS BIGINT) AS records_written
  FROM lines
),
caused AS (
  SELECT *, coalesce(regexp_matches(trace, '(^|\n)Caused by: '), false) AS has_cause,
         regexp_extract(trace, '(?:^|\n)Caused by: ([^\n]*)', 1) AS cause_line
  FROM raw
),
task_rows AS (
  SELECT app_id, task_id, host, reason,
         coalesce(reason = 'ExceptionFailure', false) AS has_exception,
         message, has_cause,
         CASE WHEN has_cause AND strpos(cause_line, ': ') > 0
              THEN substr(cause_line, strpos(cause_line, ': ') + 2) END AS cause_message,
         CASE WHEN reason IS NULL OR reason IN ('Success', 'ExceptionFailure') THEN NULL
              WHEN reason = 'TaskKilled' THEN coalesce('TaskKilled (' || kill_reason || ')', reason)
              WHEN reason = 'ExecutorLostFailure'
                THEN coalesce('ExecutorLostFailure (executor ' || executor_id || ' exited', reason)
              WHEN reason = 'FetchFailed'
                THEN coalesce('FetchFailed(BlockManagerId(' || bm_executor || ', ' || bm_host || ', ' || bm_port, reason)
              WHEN reason = 'TaskCommitDenied' THEN 'TaskCommitDenied (Driver denied task commit)'
              WHEN reason = 'TaskResultLost' THEN 'TaskResultLost (result lost from block manager)'
              WHEN reason = 'Resubmitted' THEN 'Resubmitted (resubmitted due to lost executor)'
              ELSE reason END AS error_string,
         bytes_read, records_read, bytes_written, records_written
  FROM caused
)"""

TASK_EVENT_SOURCE_SQL = f"WITH {_TASK_END_ROWS}\nSELECT * FROM task_rows"

APP_RUN_SOURCE_SQL = f"""
SELECT {_APP_ID} AS app_id,
       max(CASE WHEN {_field('$.Event')} = 'SparkListenerEnvironmentUpdate'
                THEN {_field('$."Spark Properties"."spark.driver.host"')} END) AS driver_host,
       min(CASE WHEN {_field('$.Event')} = 'SparkListenerApplicationStart'
                THEN CAST({_field('$.Timestamp')} AS BIGINT) END) AS start_ms,
       max(CASE WHEN {_field('$.Event')} = 'SparkListenerApplicationEnd'
                THEN CAST({_field('$.Timestamp')} AS BIGINT) END) AS end_ms
FROM event_log_lines WHERE {_VALID}
GROUP BY 1
"""

EVENTLOG_APP_ELAPSED_SQL = f"""
SELECT app_id,
       'applicationElapsedTimeInSecs.' || coalesce(split_part(driver_host, '.', 1), 'UNKNOWN') AS key,
       CAST(end_ms - start_ms AS BIGINT) AS value
FROM ({APP_RUN_SOURCE_SQL}) WHERE start_ms IS NOT NULL AND end_ms IS NOT NULL
"""

EVENTLOG_BAD_LINES_SQL = f"""
SELECT {_APP_ID} AS app_id, file_path, line_no, line FROM event_log_lines
WHERE line IS NULL OR NOT coalesce({_VALID}, false)
"""


def _eventlog_counters_sql() -> str:
    from sparktally.plans.telemetry import TASK_COUNTERS_SQL

    body = TASK_COUNTERS_SQL.replace("WITH ", "", 1).replace(
        "FROM (SELECT DISTINCT * FROM task_events WHERE reason IS NOT NULL)",
        "FROM (SELECT DISTINCT * FROM task_rows WHERE reason IS NOT NULL)",
    )
    return f"WITH {_TASK_END_ROWS},\n{body}"


EVENTLOG_TASK_COUNTERS_SQL = _eventlog_counters_sql()

EVENTLOG_PUBLISH_METRICS_SQL = f"({EVENTLOG_TASK_COUNTERS_SQL})\nUNION ALL\n({EVENTLOG_APP_ELAPSED_SQL})"
