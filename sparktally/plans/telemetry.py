"""Telemetry jobs over the ``task_events`` and ``app_runs`` tables.

Each job takes ``(spark, tables_dir)``, reads the tables it needs from
``<tables_dir>/<name>.parquet`` and returns a DataFrame. The ``*_SQL``
constants state the same results in plain SQL over tables of the same names;
tests run them in DuckDB as an independent check.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sparktally.operators import counters, events, reports, tasks
from sparktally.operators.sinks import read_metrics, write_metrics
from sparktally.plans.workspace import new_dir
from sparktally.sources.tables import read_table


def _events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "task_events")


def _runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "app_runs")


# Counters -------------------------------------------------------------------


def task_counters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All nine task counter families per application."""
    return counters.task_counters(_events(spark, tables_dir))


def _family_job(family: str):
    def job(spark: SparkSession, tables_dir: str) -> DataFrame:
        return counters.family_counters(_events(spark, tables_dir), family)

    job.__doc__ = f"The ``{family}`` counters per application."
    return job


task_success_by_host = _family_job("TaskStatus_Success")
task_exceptions_by_host = _family_job("TaskStatus_ExceptionFailure")
task_exceptions_by_message = _family_job("TaskStatus_ExceptionFailureMsg")
task_failures_by_host = _family_job("TaskStatus_TaskFailedReason")
task_failures_by_message = _family_job("TaskStatus_TaskFailedReasonMsg")
bytes_written_by_host = _family_job("Task_output_bytesWritten")
records_written_by_host = _family_job("Task_output_recordsWritten")
records_read_by_host = _family_job("Task_input_recordsRead")
bytes_read_by_host = _family_job("Task_input_bytesRead")


def app_elapsed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Duration gauge (milliseconds) per finished application."""
    return counters.app_elapsed(_runs(spark, tables_dir))


def publish_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write counters and duration gauges to a metrics folder partitioned by application.

    Returns the folder's rows read back.
    """
    path = new_dir(spark, "metrics")
    metrics = counters.task_counters(_events(spark, tables_dir)).unionByName(
        counters.app_elapsed(_runs(spark, tables_dir))
    )
    write_metrics(metrics, path)
    return read_metrics(spark, path)


# Per-event views ------------------------------------------------------------


def valid_task_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct task-end events that carry an end reason."""
    return events.valid_task_events(_events(spark, tables_dir))


def task_outcome(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Outcome class of each distinct valid event."""
    return events.task_outcomes(_events(spark, tables_dir))


def host_tag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Host tag of each distinct event."""
    return events.host_tags(_events(spark, tables_dir))


def failure_message(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Naming message and its tag for each exception failure."""
    return events.failure_messages(_events(spark, tables_dir))


def error_tag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Error-text tag of each non-exception failure."""
    return events.error_tags(_events(spark, tables_dir))


# Data quality ---------------------------------------------------------------


def events_without_reason(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per application, distinct events dropped for a missing end reason."""
    return events.events_without_reason(_events(spark, tables_dir))


def redelivered_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events stored more than once."""
    return events.redelivered_events(_events(spark, tables_dir))


def orphan_task_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Task events of applications without a run record."""
    return events.orphan_task_events(_events(spark, tables_dir), _runs(spark, tables_dir))


def unfinished_apps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Applications without a start or end time."""
    return reports.unfinished_apps(_runs(spark, tables_dir))


def counter_consistency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-application consistency of the counters; raises if one is inconsistent."""
    return reports.counter_consistency(_events(spark, tables_dir))


def host_tag_collisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Host tags shared by two or more hosts."""
    return reports.host_tag_collisions(_events(spark, tables_dir))


def message_tag_collisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exception message tags shared by two or more messages."""
    return reports.message_tag_collisions(_events(spark, tables_dir))


# Reports --------------------------------------------------------------------


def app_io_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per application: valid events and I/O totals."""
    return reports.app_io_totals(_events(spark, tables_dir))


def host_failure_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per application and host tag: outcome counts and failure share."""
    return reports.host_failure_summary(_events(spark, tables_dir))


def top_failure_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten most frequent exception message tags."""
    return reports.top_failure_messages(_events(spark, tables_dir))


def counter_totals_across_apps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each counter key summed over applications."""
    return reports.counter_totals_across_apps(_events(spark, tables_dir))


def app_run_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per application run: duration with task outcome and I/O totals."""
    return reports.app_run_report(_runs(spark, tables_dir), _events(spark, tables_dir))


def approx_distinct_hosts_per_app(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct hosts per application."""
    return reports.approx_distinct_hosts_per_app(_events(spark, tables_dir))


def approx_distinct_failure_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct exception messages per application."""
    return reports.approx_distinct_failure_messages(_events(spark, tables_dir))


def approx_bytes_read_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate input-bytes quantiles per host tag."""
    return reports.approx_bytes_read_quantiles(_events(spark, tables_dir))


def app_task_concurrency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Peak and average number of tasks that each application ran at the same time."""
    return tasks.task_concurrency(_events(spark, tables_dir))


def stage_stragglers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each stage's slowest task beside the stage's medians."""
    return tasks.stage_stragglers(_events(spark, tables_dir))


def host_failures_vs_expected(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Failures per host beside those expected from the applications that ran there."""
    return tasks.host_failures_vs_expected(_events(spark, tables_dir))


# The same results in SQL ----------------------------------------------------------------

# Tag rules in SQL: host tag, text tag, and the message naming an exception.
_HOST_TAG = "left(coalesce(split_part(host, '.', 1), ''), 30)"
_MESSAGE = (
    "CASE WHEN NOT has_exception THEN 'UNKNOWN' WHEN has_cause THEN cause_message ELSE message END"
)


def _text_tag(expr: str) -> str:
    return f"replace(left(coalesce({expr}, ''), 30), '.', '_')"


_TAGGED_EVENTS = f"""
tagged AS (
  SELECT app_id, task_id, reason,
         {_HOST_TAG} AS h,
         CASE WHEN reason = 'Success' THEN 'Success'
              WHEN reason = 'ExceptionFailure' THEN 'ExceptionFailure'
              ELSE 'TaskFailedReason' END AS outcome,
         {_text_tag(_MESSAGE)} AS m,
         {_text_tag('error_string')} AS e,
         bytes_read, records_read, bytes_written, records_written
  FROM (SELECT DISTINCT * FROM task_events WHERE reason IS NOT NULL)
)"""

# Family name, tag column of `tagged`, increment, condition.
_FAMILY_SQL = [
    ("TaskStatus_Success", "h", "1", "outcome = 'Success'"),
    ("TaskStatus_ExceptionFailure", "h", "1", "outcome = 'ExceptionFailure'"),
    ("TaskStatus_ExceptionFailureMsg", "m", "1", "outcome = 'ExceptionFailure'"),
    ("TaskStatus_TaskFailedReason", "h", "1", "outcome = 'TaskFailedReason'"),
    ("TaskStatus_TaskFailedReasonMsg", "e", "1", "outcome = 'TaskFailedReason'"),
    ("Task_output_bytesWritten", "h", "bytes_written", "bytes_written IS NOT NULL"),
    ("Task_output_recordsWritten", "h", "records_written", "records_written IS NOT NULL"),
    ("Task_input_recordsRead", "h", "records_read", "records_read IS NOT NULL"),
    ("Task_input_bytesRead", "h", "bytes_read", "bytes_read IS NOT NULL"),
]


def _counters_sql(families) -> str:
    parts = "\n  UNION ALL ".join(
        f"SELECT app_id, '{name}.' || {tag} AS key, {delta} AS d FROM tagged WHERE {cond}"
        for name, tag, delta, cond in families
    )
    return (
        f"WITH {_TAGGED_EVENTS},\nincrements AS (\n  {parts}\n)\n"
        "SELECT app_id, key, CAST(SUM(d) AS BIGINT) AS value FROM increments GROUP BY app_id, key"
    )


TASK_COUNTERS_SQL = _counters_sql(_FAMILY_SQL)
FAMILY_SQL = {row[0]: _counters_sql([row]) for row in _FAMILY_SQL}

APP_ELAPSED_SQL = """
SELECT app_id,
       'applicationElapsedTimeInSecs.' || coalesce(split_part(driver_host, '.', 1), 'UNKNOWN') AS key,
       CAST(end_ms - start_ms AS BIGINT) AS value
FROM app_runs WHERE start_ms IS NOT NULL AND end_ms IS NOT NULL
"""

PUBLISH_METRICS_SQL = f"({TASK_COUNTERS_SQL})\nUNION ALL\n({APP_ELAPSED_SQL})"

VALID_TASK_EVENTS_SQL = "SELECT DISTINCT * FROM task_events WHERE reason IS NOT NULL"

TASK_OUTCOME_SQL = """
SELECT DISTINCT app_id, task_id, reason,
       CASE WHEN reason = 'Success' THEN 'Success'
            WHEN reason = 'ExceptionFailure' THEN 'ExceptionFailure'
            ELSE 'TaskFailedReason' END AS outcome
FROM task_events WHERE reason IS NOT NULL
"""

HOST_TAG_SQL = f"SELECT DISTINCT app_id, task_id, host, {_HOST_TAG} AS host_tag FROM task_events"

FAILURE_MESSAGE_SQL = f"""
SELECT DISTINCT app_id, task_id, {_MESSAGE} AS failure_message, {_text_tag(_MESSAGE)} AS message_tag
FROM task_events WHERE reason = 'ExceptionFailure'
"""

ERROR_TAG_SQL = f"""
SELECT DISTINCT app_id, task_id, reason, error_string, {_text_tag('error_string')} AS error_tag
FROM task_events WHERE reason IS NOT NULL AND reason NOT IN ('Success', 'ExceptionFailure')
"""

EVENTS_WITHOUT_REASON_SQL = """
SELECT app_id, CAST(count(*) FILTER (WHERE reason IS NULL) AS BIGINT) AS dropped,
       CAST(count(*) AS BIGINT) AS total
FROM (SELECT DISTINCT * FROM task_events) GROUP BY app_id
HAVING count(*) FILTER (WHERE reason IS NULL) > 0
"""

REDELIVERED_EVENTS_SQL = """
SELECT app_id, task_id, CAST(count(*) AS BIGINT) AS copies,
       min(received_at) AS first_received, max(received_at) AS last_received
FROM task_events GROUP BY app_id, task_id HAVING count(*) > 1
"""

ORPHAN_TASK_EVENTS_SQL = """
SELECT app_id, CAST(count(*) AS BIGINT) AS events, min(launch_time) AS first_launch
FROM (SELECT DISTINCT * FROM task_events) e
WHERE NOT EXISTS (SELECT 1 FROM app_runs r WHERE r.app_id = e.app_id)
GROUP BY app_id
"""

UNFINISHED_APPS_SQL = """
SELECT app_id, app_name, user_name, start_ms, end_ms,
       CASE WHEN start_ms IS NULL AND end_ms IS NULL THEN 'both'
            WHEN start_ms IS NULL THEN 'start' ELSE 'end' END AS missing
FROM app_runs WHERE start_ms IS NULL OR end_ms IS NULL
"""

APP_IO_TOTALS_SQL = """
SELECT app_id, CAST(count(*) AS BIGINT) AS events,
       CAST(sum(bytes_read) AS BIGINT) AS bytes_read, CAST(sum(records_read) AS BIGINT) AS records_read,
       CAST(sum(bytes_written) AS BIGINT) AS bytes_written,
       CAST(sum(records_written) AS BIGINT) AS records_written
FROM (SELECT DISTINCT * FROM task_events WHERE reason IS NOT NULL) GROUP BY app_id
"""

HOST_FAILURE_SUMMARY_SQL = f"""
SELECT app_id, {_HOST_TAG} AS host_tag, CAST(count(*) AS BIGINT) AS events,
       CAST(count(*) FILTER (WHERE reason = 'Success') AS BIGINT) AS successes,
       CAST(count(*) FILTER (WHERE reason = 'ExceptionFailure') AS BIGINT) AS exceptions,
       CAST(count(*) FILTER (WHERE reason NOT IN ('Success', 'ExceptionFailure')) AS BIGINT) AS other_failures,
       CAST(count(*) FILTER (WHERE reason <> 'Success') AS DOUBLE) / count(*) AS failure_share
FROM (SELECT DISTINCT * FROM task_events WHERE reason IS NOT NULL) GROUP BY 1, 2
"""

TOP_FAILURE_MESSAGES_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY events DESC, message_tag) AS INTEGER) AS rank,
       message_tag, events, apps
FROM (
  SELECT {_text_tag(_MESSAGE)} AS message_tag, CAST(count(*) AS BIGINT) AS events,
         CAST(count(DISTINCT app_id) AS BIGINT) AS apps
  FROM (SELECT DISTINCT * FROM task_events WHERE reason = 'ExceptionFailure') GROUP BY 1
) ORDER BY events DESC, message_tag LIMIT 10
"""

COUNTER_TOTALS_ACROSS_APPS_SQL = f"""
SELECT key, CAST(sum(value) AS BIGINT) AS value, CAST(count(*) AS BIGINT) AS apps
FROM ({TASK_COUNTERS_SQL}) GROUP BY key
"""

COUNTER_CONSISTENCY_SQL = f"""
WITH c AS ({TASK_COUNTERS_SQL}),
o AS (
  SELECT app_id, CAST(count(*) AS BIGINT) AS valid_events,
         CAST(count(*) FILTER (WHERE reason = 'Success') AS BIGINT) AS successes,
         CAST(count(*) FILTER (WHERE reason = 'ExceptionFailure') AS BIGINT) AS exceptions,
         CAST(count(*) FILTER (WHERE reason NOT IN ('Success', 'ExceptionFailure')) AS BIGINT) AS other_failures
  FROM (SELECT DISTINCT * FROM task_events WHERE reason IS NOT NULL) GROUP BY app_id
),
m AS (
  SELECT app_id,
         CAST(coalesce(sum(value) FILTER (WHERE starts_with(key, 'TaskStatus_ExceptionFailureMsg.')), 0) AS BIGINT) AS exception_msg_total,
         CAST(coalesce(sum(value) FILTER (WHERE starts_with(key, 'TaskStatus_TaskFailedReasonMsg.')), 0) AS BIGINT) AS failure_msg_total
  FROM c GROUP BY app_id
)
SELECT o.*, m.exception_msg_total, m.failure_msg_total,
       (successes + exceptions + other_failures = valid_events
        AND exception_msg_total = exceptions AND failure_msg_total = other_failures) AS consistent
FROM o JOIN m USING (app_id)
"""

HOST_TAG_COLLISIONS_SQL = f"""
SELECT {_HOST_TAG} AS host_tag, CAST(count(DISTINCT host) AS BIGINT) AS hosts,
       min(host) AS example_host, CAST(count(*) AS BIGINT) AS events
FROM (SELECT DISTINCT * FROM task_events WHERE host IS NOT NULL) GROUP BY 1
HAVING count(DISTINCT host) >= 2
"""

MESSAGE_TAG_COLLISIONS_SQL = f"""
SELECT {_text_tag('msg')} AS message_tag, CAST(count(DISTINCT msg) AS BIGINT) AS messages,
       CAST(count(*) AS BIGINT) AS events
FROM (SELECT coalesce({_MESSAGE}, '') AS msg
      FROM (SELECT DISTINCT * FROM task_events WHERE reason = 'ExceptionFailure'))
GROUP BY 1 HAVING count(DISTINCT msg) >= 2
"""

APP_RUN_REPORT_SQL = """
SELECT r.app_id, r.app_name, r.user_name, CAST(r.end_ms - r.start_ms AS BIGINT) AS elapsed_ms,
       CAST(coalesce(e.events, 0) AS BIGINT) AS events,
       CAST(coalesce(e.successes, 0) AS BIGINT) AS successes,
       CAST(coalesce(e.events, 0) - coalesce(e.successes, 0) AS BIGINT) AS failures,
       CAST(e.bytes_read AS BIGINT) AS bytes_read, CAST(e.bytes_written AS BIGINT) AS bytes_written
FROM app_runs r LEFT JOIN (
  SELECT app_id, count(*) AS events, count(*) FILTER (WHERE reason = 'Success') AS successes,
         sum(bytes_read) AS bytes_read, sum(bytes_written) AS bytes_written
  FROM (SELECT DISTINCT * FROM task_events WHERE reason IS NOT NULL) GROUP BY app_id
) e USING (app_id)
"""


def task_duration_quantiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Approximate task duration quantiles per host tag, to spot slow machines."""
    return reports.task_duration_quantiles(read_table(spark, sf_dir, "task_events"))

APP_TASK_CONCURRENCY_SQL = """
WITH runs AS (
  SELECT DISTINCT app_id, task_id, launch_time AS a, finish_time AS b FROM task_events
  WHERE reason IS NOT NULL AND finish_time > launch_time
),
instants AS (
  SELECT app_id, t, sum(step) AS step
  FROM (SELECT app_id, a AS t, 1 AS step FROM runs UNION ALL SELECT app_id, b, -1 FROM runs) GROUP BY ALL
),
levels AS (
  SELECT app_id, t, sum(step) OVER w AS running, date_diff('microsecond', t, lead(t) OVER w) AS us
  FROM instants WINDOW w AS (PARTITION BY app_id ORDER BY t)
)
SELECT app_id, CAST(max(running) AS BIGINT) AS peak_tasks, arg_min(t, (-running, t)) AS peak_at,
       CAST(sum(us) FILTER (running > 0) AS BIGINT) // 1000 AS busy_ms,
       any_value(total) / sum(us) FILTER (running > 0) AS avg_tasks
FROM levels JOIN (SELECT app_id, sum(date_diff('microsecond', a, b)) AS total FROM runs GROUP BY app_id) USING (app_id)
GROUP BY app_id
"""

STAGE_STRAGGLERS_SQL = """
WITH done AS (
  SELECT *, CAST(floor(date_diff('microsecond', launch_time, finish_time) / 1000) AS BIGINT) AS ms
  FROM (SELECT DISTINCT * FROM task_events WHERE reason = 'Success')
)
SELECT app_id, stage_id, count(*) AS tasks, quantile_disc(ms, 0.5) AS median_ms, max(ms) AS max_ms,
       CASE WHEN quantile_disc(ms, 0.5) <> 0 THEN max(ms) / quantile_disc(ms, 0.5) END AS skew,
       arg_min(task_id, (-ms, task_id)) AS slowest_task_id,
       arg_min({'v': host}, (-ms, task_id)).v AS slowest_host,
       arg_min({'v': bytes_read}, (-ms, task_id)).v AS slowest_bytes_read,
       quantile_disc(bytes_read, 0.5) AS median_bytes_read
FROM done GROUP BY app_id, stage_id
"""

HOST_FAILURES_VS_EXPECTED_SQL = """
WITH valid AS (
  SELECT DISTINCT app_id, task_id, host, CAST(reason <> 'Success' AS INT) AS failed
  FROM task_events WHERE reason IS NOT NULL AND host IS NOT NULL
),
hosts AS (
  SELECT host, count(*) AS events, CAST(sum(failed) AS BIGINT) AS failures, count(DISTINCT app_id) AS apps,
         sum(share) AS expected_failures
  FROM valid JOIN (SELECT app_id, avg(failed) AS share FROM valid GROUP BY app_id) USING (app_id) GROUP BY host
)
SELECT *, CASE WHEN expected_failures <> 0 THEN failures / expected_failures END AS ratio FROM hosts
"""
