"""Analytics over the run history that counted ingestion appends to.

Per-job answers are aggregates (``max_by`` for "latest", percentile sketches
for durations), so a job with most of the runs is spread over many tasks.
Failure streaks need row order within a job; instead of a window partitioned
by job, which would put a whole hot job in one task, :func:`failure_streaks`
ranges the history over all partitions and turns the order into running
success counts (see there).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sparktally.functions.tags import metric_tag
from sparktally.operators.reports import PERCENTILE_ACCURACY

SUCCEEDED = "succeeded"
FAILED = "failed"


def _order_key():
    """Run order within a job: start time, then run id."""
    return F.struct(F.col("started_at"), F.col("run_id"))


def run_history_summary(history: DataFrame) -> DataFrame:
    """Per job: runs, failures, rows written by successful runs and the latest status."""
    status = F.col("status")
    return history.groupBy("job").agg(
        F.count(F.lit(1)).alias("runs"),
        F.count(F.when(status == FAILED, 1)).alias("failed_runs"),
        F.sum(F.when(status == SUCCEEDED, F.col("records"))).alias("records_written"),
        F.max("started_at").alias("last_started_at"),
        F.max_by("status", _order_key()).alias("last_status"),
    )


def last_successful_run(history: DataFrame) -> DataFrame:
    """The latest successful run of each job that ever succeeded."""
    latest = F.max_by(F.struct("run_id", "started_at", "records", "elapsed_ms"), _order_key())
    return (
        history.where(F.col("status") == SUCCEEDED)
        .groupBy("job")
        .agg(latest.alias("r"))
        .select("job", "r.run_id", "r.started_at", "r.records", "r.elapsed_ms")
    )


def run_error_tags(history: DataFrame) -> DataFrame:
    """Failed runs grouped by the first 30 characters of their error."""
    return (
        history.where(F.col("status") == FAILED)
        .groupBy(metric_tag(F.col("error")).alias("error_tag"))
        .agg(
            F.count(F.lit(1)).alias("runs"),
            F.countDistinct("job").alias("jobs"),
            F.max("started_at").alias("last_failure"),
        )
    )


def approx_run_elapsed_quantiles(history: DataFrame) -> DataFrame:
    """Approximate median and 95th percentile of run duration per job."""
    q = F.percentile_approx("elapsed_ms", [0.5, 0.95], PERCENTILE_ACCURACY)
    return (
        history.groupBy("job")
        .agg(F.count(F.lit(1)).alias("runs"), q.alias("q"))
        .select("job", "runs", F.col("q")[0].cast("bigint").alias("p50_ms"), F.col("q")[1].cast("bigint").alias("p95_ms"))
    )


def _successes_through(history: DataFrame) -> DataFrame:
    """Each run with ``st``: the number of its job's successes at or before it.

    Runs are counted within slices, one for each job and day, so a job with very
    many runs is spread over many tasks. The successes of a job's earlier days,
    of which there is one row a day, are added to that.
    """
    runs = history.select(
        "job",
        F.date_trunc("day", "started_at").alias("day"),
        "started_at",
        "run_id",
        (F.col("status") == FAILED).alias("failed"),
    ).withColumn("success", F.when(F.col("failed"), 0).otherwise(1))
    within = Window.partitionBy("job", "day").orderBy("started_at", "run_id").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    per_day = runs.groupBy("job", "day").agg(F.sum("success").alias("n"))
    earlier = F.sum("n").over(Window.partitionBy("job").orderBy("day")) - F.col("n")
    offsets = per_day.select("job", "day", earlier.alias("offset"))
    return (
        runs.withColumn("local_st", F.sum("success").over(within))
        .join(offsets, ["job", "day"])
        .select("job", "started_at", "run_id", "failed", (F.col("local_st") + F.col("offset")).alias("st"))
    )


def failure_streaks(history: DataFrame) -> DataFrame:
    """Per job: trailing and longest runs of consecutive failures, and the last error.

    Runs are ordered by ``started_at`` then ``run_id``. With ``st`` the running
    count of successes (inclusive), consecutive failures of a job share one
    ``st`` value, so a streak is a group ``(job, st)``. The streak after the
    last success is the group with the job's largest ``st``. Every step is an
    aggregation, so no job is ever gathered into one task.
    """
    islands = (
        _successes_through(history)
        .groupBy("job", "st")
        .agg(F.count(F.when(F.col("failed"), 1)).alias("fails"))
    )
    streaks = islands.groupBy("job").agg(
        F.max_by("fails", "st").cast("bigint").alias("current_streak"),
        F.max("fails").cast("bigint").alias("longest_streak"),
    )
    last = history.groupBy("job").agg(
        F.max_by(F.struct((F.col("status") == FAILED).alias("failed"), F.col("error")), _order_key()).alias(
            "last"
        )
    )
    return streaks.join(last, "job").select(
        "job",
        "current_streak",
        "longest_streak",
        F.when(F.col("last.failed"), F.col("last.error")).alias("last_error"),
    )


#: Earlier runs that a run is compared with, and runs of a job that are compared in one task.
BASELINE_RUNS, BLOCK_RUNS = 7, 100_000


def _numbered(runs: DataFrame) -> DataFrame:
    """``runs`` with ``place``: each run's number within its job by ``started_at``, then ``run_id``.

    Runs are numbered within days, and each day starts from the number of runs before it.
    """
    runs = runs.withColumn("day", F.date_trunc("day", "started_at"))
    days = runs.groupBy("job", "day").agg(F.count("*").alias("n"))
    days = days.select("job", "day", (F.sum("n").over(Window.partitionBy("job").orderBy("day")) - F.col("n")).alias("before"))
    in_day = Window.partitionBy("job", "day").orderBy("started_at", "run_id")
    place = F.row_number().over(in_day) + F.col("before") - 1
    return runs.join(days, ["job", "day"]).withColumn("place", place).drop("day", "before")


def volume_check(history: DataFrame) -> DataFrame:
    """Each successful run's records beside the median of the job's up to seven runs before.

    Runs that failed or have no count take no part. A job's first run has no baseline, and
    without one, or where it is 0, there is no ratio.
    """
    runs = history.where((F.col("status") == SUCCEEDED) & F.col("records").isNotNull())
    runs = _numbered(runs.select("job", "run_id", "started_at", "records"))
    # The last runs of a block are also seen by the next one, which needs them as a baseline.
    own, later = (F.floor((F.col("place") + ahead) / BLOCK_RUNS) for ahead in (0, BASELINE_RUNS))
    runs = runs.withColumn("own", own).withColumn("block", F.explode(F.array_distinct(F.array(own, later))))
    before = Window.partitionBy("job", "block").orderBy("place").rowsBetween(-BASELINE_RUNS, -1)
    runs = runs.withColumn("seen", F.sort_array(F.collect_list("records").over(before))).where("own = block")
    size = F.size("seen")
    middle = [F.try_element_at("seen", place.cast("int")) for place in (F.floor((size + 1) / 2), F.floor(size / 2) + 1)]
    runs = runs.withColumn("baseline", F.when(size > 0, (middle[0] + middle[1]) / 2))
    return runs.select("job", "run_id", "started_at", "records", "baseline", F.try_divide("records", "baseline").alias("ratio"))
