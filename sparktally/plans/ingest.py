"""Counted ingestion: source to sink in one pass, with hooks and a run report.

A run fires its start hooks, reads the source, writes it through a sink while
counting rows in the same pass, fires its success hooks and reports itself as
one row ``job, status, records, elapsed_ms, error``. When a hook, the read or
the write raises, every error hook runs (even if one of them raises), the
failed run is reported, and the first error is raised to the caller with the
report attached as its ``report``. ``records`` is null unless the sink finished.
Every run logs its outcome, record count and duration.

Rows never enter Python: the count comes from ``DataFrame.observe`` on the
plan that the sink executes.
"""

from __future__ import annotations

import datetime
import logging
import time
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sparktally.operators.counting import count_records, observed_records
from sparktally.operators.sinks import Sink, path_sink
from sparktally.plans.workspace import new_dir
from sparktally.sources.tables import path_source, read_table

Hook = Callable[[SparkSession], None]
Source = Callable[[SparkSession], DataFrame]

SUCCEEDED = "succeeded"
FAILED = "failed"

REPORT_SCHEMA = T.StructType(
    [
        T.StructField("job", T.StringType(), True),
        T.StructField("status", T.StringType(), True),
        T.StructField("records", T.LongType(), True),
        T.StructField("elapsed_ms", T.LongType(), True),
        T.StructField("error", T.StringType(), True),
    ]
)

HISTORY_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.LongType(), True),
        T.StructField("job", T.StringType(), True),
        T.StructField("status", T.StringType(), True),
        T.StructField("records", T.LongType(), True),
        T.StructField("elapsed_ms", T.LongType(), True),
        T.StructField("error", T.StringType(), True),
        T.StructField("started_at", T.TimestampNTZType(), True),
        T.StructField("driver_host", T.StringType(), True),
    ]
)


@dataclass(frozen=True)
class RunReport:
    """Outcome of one counted ingestion run."""

    job: str
    status: str
    records: int | None
    elapsed_ms: int
    error: str | None
    started_at: object = None

    def as_row(self) -> tuple:
        return (self.job, self.status, self.records, self.elapsed_ms, self.error)

    def to_df(self, spark: SparkSession) -> DataFrame:
        return spark.createDataFrame([self.as_row()], REPORT_SCHEMA)


def job_log(job: str) -> logging.Logger:
    """The logger of one ingestion job."""
    return logging.getLogger(__name__).getChild(job)


def logging_hook(message: str) -> Hook:
    """A hook that logs one line: ``message`` and the application's name."""
    return lambda spark: logging.getLogger(__name__).info("%s: %s", spark.conf.get("spark.app.name", ""), message)


def default_hooks(job: str) -> dict[str, list[Hook]]:
    """Hooks that log one line when a run starts, succeeds or fails, by argument of :func:`run_ingestion`."""
    say = lambda event: [lambda _spark: job_log(job).info("on %s listener", event)]
    return {f"on_{event}": say(event) for event in ("start", "success", "error")}


class RunLog(logging.Handler):
    """Collects what a job's runs log, to keep it as a table.

    Use it as a context manager, once for each run; lines are numbered within it.
    """

    def __init__(self, job: str):
        super().__init__(logging.INFO)
        self.logger = job_log(job)
        self.runs: list[list[tuple]] = []

    def __enter__(self) -> RunLog:
        self.runs.append([])
        self.level_before = self.logger.level
        self.logger.setLevel(logging.INFO)
        self.logger.addHandler(self)
        return self

    def __exit__(self, *_error) -> None:
        self.logger.removeHandler(self)
        self.logger.setLevel(self.level_before)

    def emit(self, record: logging.LogRecord) -> None:
        lines = self.runs[-1]
        lines.append((len(self.runs), len(lines) + 1, record.levelname, record.getMessage(), getattr(record, "records", None)))

    def to_df(self, spark: SparkSession) -> DataFrame:
        """``run, line, level, message, records``; the record count stands beside a success."""
        lines = [line for run in self.runs for line in run]
        return spark.createDataFrame(lines, "run int, line int, level string, message string, records bigint")


def _error_text(err: BaseException) -> str:
    text = str(err).strip()
    return f"{type(err).__name__}: {text}" if text else type(err).__name__


def run_ingestion(
    spark: SparkSession,
    job: str,
    source: Source | DataFrame,
    sink: Sink,
    on_start: Sequence[Hook] = (),
    on_success: Sequence[Hook] = (),
    on_error: Sequence[Hook] = (),
    raise_on_error: bool = True,
    report_to: Callable[[RunReport], None] | None = None,
    count_timeout_s: float = 300.0,
) -> RunReport:
    """Run ``source`` into ``sink`` with counting and hooks, and report the run.

    ``source`` is a DataFrame or a callable that builds one from the session
    (called after the start hooks, so a failing read is reported as such).

    Order: start hooks, read, write (counted in the same pass), success
    hooks. Elapsed time runs from just before the start hooks to just after
    the success hooks. On failure the error hooks all run, the report is
    made (and handed to ``report_to``), then the first error itself is
    raised, with the report as its attribute ``report``, unless
    ``raise_on_error`` is false. Errors of error hooks, and of ``report_to``
    after a failed run, are logged and never hide the first one.

    A finished write always reports its records: should the count not arrive within
    ``count_timeout_s`` seconds, the source's rows are counted again.

    The run logs to the logger ``sparktally.plans.ingest.<job>``.
    """
    log = job_log(job)
    started_at = time.time()
    t0 = time.monotonic()
    records: int | None = None
    try:
        for hook in on_start:
            hook(spark)
        table = source if isinstance(source, DataFrame) else source(spark)
        counted, obs = count_records(table, f"{job}-records-{int(t0 * 1e6)}")
        sink(counted)
        try:
            records = observed_records(obs, count_timeout_s)
        except TimeoutError as late:
            log.warning("written, but not counted (%s); counting the source again", late)
            records = table.count()
        for hook in on_success:
            hook(spark)
    except Exception as first:
        for hook in on_error:
            try:
                hook(spark)
            except Exception as later:
                # Later error hooks still run and the first error wins.
                log.exception("an error hook failed: %s", later)
        report = RunReport(
            job, FAILED, records, int((time.monotonic() - t0) * 1000), _error_text(first), started_at
        )
        log.error("Spark processing failed after %d ms due to %s", report.elapsed_ms, report.error)
        if report_to is not None:
            try:
                report_to(report)
            except Exception:
                log.exception("the failed run could not be reported")
        if raise_on_error:
            first.report = report
            raise
        return report
    report = RunReport(job, SUCCEEDED, records, int((time.monotonic() - t0) * 1000), None, started_at)
    log.info("Spark processing %d records succeeded after %d ms", records, report.elapsed_ms, extra={"records": records})
    if report_to is not None:
        report_to(report)
    return report


def parquet_ingestion(
    spark: SparkSession,
    job: str,
    source_path: str,
    target_path: str,
    on_start: Sequence[Hook] = (),
    on_success: Sequence[Hook] = (),
    on_error: Sequence[Hook] = (),
    raise_on_error: bool = True,
    report_to: Callable[[RunReport], None] | None = None,
) -> RunReport:
    """Counted ingestion of a Parquet folder into a new Parquet folder.

    The target must not exist; an existing folder makes the write fail and
    leaves its content unchanged.
    """
    return run_ingestion(
        spark,
        job,
        lambda s: path_source(s, source_path),
        path_sink(target_path),
        on_start,
        on_success,
        on_error,
        raise_on_error,
        report_to,
    )


def next_run_id(spark: SparkSession, history_path: str) -> int:
    """One more than the largest ``run_id`` in a history folder (1 if it is empty).

    Reading the maximum is an aggregate over one column, answered largely
    from Parquet statistics. Concurrent appenders need their own coordination.
    """
    try:
        top = spark.read.schema(HISTORY_SCHEMA).parquet(history_path).agg(F.max("run_id")).first()[0]
    except AnalysisException as err:
        if err.getCondition() != "PATH_NOT_FOUND":
            raise
        top = None
    return int(top or 0) + 1


def append_run_report(
    spark: SparkSession,
    history_path: str,
    report: RunReport,
    driver_host: str | None = None,
    run_id: int | None = None,
) -> int:
    """Append one report row to a run-history folder; earlier rows are untouched.

    The row gets ``run_id`` (by default one more than any stored) and the
    run's start time. Appending the same report twice stores two rows.
    Returns the ``run_id`` written.
    """
    rid = next_run_id(spark, history_path) if run_id is None else run_id
    started = report.started_at
    if isinstance(started, (int, float)):
        started = datetime.datetime.fromtimestamp(started, datetime.timezone.utc).replace(tzinfo=None)
    row = (rid, report.job, report.status, report.records, report.elapsed_ms, report.error, started, driver_host)
    spark.createDataFrame([row], HISTORY_SCHEMA).coalesce(1).write.mode("append").parquet(history_path)
    return rid


def reports_df(spark: SparkSession, reports: Sequence[RunReport]) -> DataFrame:
    """Run reports as a DataFrame with the report columns."""
    return spark.createDataFrame([r.as_row() for r in reports], REPORT_SCHEMA)


def _driver_host(spark: SparkSession) -> str | None:
    return spark.conf.get("spark.driver.host", None)


def ingest_tables(
    spark: SparkSession,
    tables_dir: str,
    tables: Sequence[str],
    target_root: str,
    history_path: str | None = None,
) -> list[RunReport]:
    """Counted ingestion of several tables in turn, each into its own new folder.

    A failing table is reported and the next one still runs. Every report is
    appended to ``history_path`` when given.
    """
    reports = []
    for name in tables:
        report = parquet_ingestion(
            spark,
            name,
            f"{tables_dir.rstrip('/')}/{name}.parquet",
            f"{target_root}/{name}",
            raise_on_error=False,
        )
        if history_path is not None:
            append_run_report(spark, history_path, report, _driver_host(spark))
        reports.append(report)
    return reports


# Jobs over a folder of tables -------------------------------------------------


def counted_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counted ingestion of ``landing_records`` into a new Parquet folder; the run report."""
    report = parquet_ingestion(
        spark,
        "landing_records",
        f"{tables_dir.rstrip('/')}/landing_records.parquet",
        new_dir(spark, "landing_records"),
    )
    return report.to_df(spark)


def counted_ingest_lineitem(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counted ingestion of ``lineitem`` into a new Parquet folder; the run report."""
    report = parquet_ingestion(
        spark, "lineitem", f"{tables_dir.rstrip('/')}/lineitem.parquet", new_dir(spark, "lineitem")
    )
    return report.to_df(spark)


def counted_ingest_many(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counted ingestion of three tables in turn, each report appended to a run history."""
    root = new_dir(spark, "ingest-many")
    reports = ingest_tables(
        spark,
        tables_dir,
        ["landing_records", "run_history", "app_runs"],
        root,
        history_path=f"{root}/_run_history",
    )
    return reports_df(spark, reports)


def ingest_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows read back from a counted ingestion of ``landing_records``."""
    target = new_dir(spark, "roundtrip")
    parquet_ingestion(spark, "landing_records", f"{tables_dir.rstrip('/')}/landing_records.parquet", target)
    source_schema = read_table(spark, tables_dir, "landing_records").schema
    return spark.read.schema(source_schema).parquet(target)


def count_records_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows delivered to a sink from ``landing_records``, observed during the write."""
    target = new_dir(spark, "count-records")
    report = parquet_ingestion(
        spark, "landing_records", f"{tables_dir.rstrip('/')}/landing_records.parquet", target
    )
    return spark.createDataFrame([(report.records,)], "records bigint")


# The same results in SQL ------------------------------------------------------

INGEST_ROUNDTRIP_SQL = "SELECT * FROM landing_records"

COUNT_RECORDS_SQL = "SELECT CAST(count(*) AS BIGINT) AS records FROM landing_records"
