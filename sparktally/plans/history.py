"""Jobs over the run history that counted ingestion appends to (``run_history``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sparktally.operators import history
from sparktally.sources.tables import read_table


def _history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "run_history")


def run_history_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per job: runs, failures, rows written and the latest status."""
    return history.run_history_summary(_history(spark, tables_dir))


def last_successful_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The most recent successful run of each job."""
    return history.last_successful_run(_history(spark, tables_dir))


def job_failure_streaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trailing and longest failure streaks per job, with the last error."""
    return history.failure_streaks(_history(spark, tables_dir))


def run_error_tags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Failed runs grouped by the leading text of their error."""
    return history.run_error_tags(_history(spark, tables_dir))


def approx_run_elapsed_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median and 95th percentile of run duration per job."""
    return history.approx_run_elapsed_quantiles(_history(spark, tables_dir))


def ingest_volume_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records of each successful run beside what the job's runs before it wrote."""
    return history.volume_check(_history(spark, tables_dir))


# The same results in SQL ----------------------------------------------------------------

_LATEST_FIRST = "row_number() OVER (PARTITION BY job ORDER BY started_at DESC, run_id DESC)"

RUN_HISTORY_SUMMARY_SQL = f"""
SELECT job, CAST(count(*) AS BIGINT) AS runs,
       CAST(count(*) FILTER (WHERE status = 'failed') AS BIGINT) AS failed_runs,
       CAST(sum(records) FILTER (WHERE status = 'succeeded') AS BIGINT) AS records_written,
       max(started_at) AS last_started_at,
       max(CASE WHEN rn = 1 THEN status END) AS last_status
FROM (SELECT *, {_LATEST_FIRST} AS rn FROM run_history) GROUP BY job
"""

LAST_SUCCESSFUL_RUN_SQL = f"""
SELECT job, run_id, started_at, records, elapsed_ms
FROM (SELECT *, {_LATEST_FIRST} AS rn FROM run_history WHERE status = 'succeeded') WHERE rn = 1
"""

JOB_FAILURE_STREAKS_SQL = """
WITH ordered AS (
  SELECT job, status, error, started_at, run_id,
         sum(CASE WHEN status = 'succeeded' THEN 1 ELSE 0 END)
           OVER (PARTITION BY job ORDER BY started_at, run_id ROWS UNBOUNDED PRECEDING) AS st,
         row_number() OVER (PARTITION BY job ORDER BY started_at DESC, run_id DESC) AS rn
  FROM run_history
),
islands AS (
  SELECT job, st, count(*) FILTER (WHERE status = 'failed') AS fails FROM ordered GROUP BY job, st
)
SELECT i.job,
       CAST(max(fails) FILTER (WHERE i.st = top.st) AS BIGINT) AS current_streak,
       CAST(max(fails) AS BIGINT) AS longest_streak,
       max(CASE WHEN o.status = 'failed' THEN o.error END) AS last_error
FROM islands i
JOIN (SELECT job, max(st) AS st FROM ordered GROUP BY job) top USING (job)
JOIN (SELECT job, status, error FROM ordered WHERE rn = 1) o USING (job)
GROUP BY i.job
"""

RUN_ERROR_TAGS_SQL = """
SELECT replace(left(coalesce(error, ''), 30), '.', '_') AS error_tag,
       CAST(count(*) AS BIGINT) AS runs, CAST(count(DISTINCT job) AS BIGINT) AS jobs,
       max(started_at) AS last_failure
FROM run_history WHERE status = 'failed' GROUP BY 1
"""

INGEST_VOLUME_CHECK_SQL = """
SELECT *, CASE WHEN baseline <> 0 THEN records / baseline END AS ratio
FROM (
  SELECT job, run_id, started_at, records,
         median(records) OVER (PARTITION BY job ORDER BY started_at, run_id ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) AS baseline
  FROM run_history WHERE status = 'succeeded' AND records IS NOT NULL
)
"""
