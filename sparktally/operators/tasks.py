"""Reports on how tasks ran: side by side, in their stage, and on their host.

Rows that share ``app_id, task_id`` are copies of one event and count once. An application
or stage may hold a large part of all events, so every sort runs within slices of one:
the slices are added up first, and each one then starts from the sum of those before.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sparktally.functions.tags import SUCCESS
from sparktally.operators.events import EVENT_KEY

#: Tasks in a slice of an application's time, on average.
SLICE_TASKS = 100_000
#: Events that one Spark task sorts, on average.
PARTITION_EVENTS = 250_000


def microseconds(start: Column, end: Column) -> Column:
    """From ``start`` to ``end``, independent of the session's time zone."""
    took = end - start
    part = {unit: F.extract(F.lit(unit), took) for unit in ("DAY", "HOUR", "MINUTE", "SECOND")}
    minutes = (part["DAY"] * 24 + part["HOUR"]) * 60 + part["MINUTE"]
    return minutes.cast("long") * 60_000_000 + (part["SECOND"] * 1_000_000).cast("long")


def task_concurrency(task_events: DataFrame) -> DataFrame:
    """Per application: most tasks at one time and when first, busy time and average tasks.

    A task runs from its launch up to, not including, its finish. Tasks that take no time
    are left out. ``avg_tasks`` is over the time in which at least one task ran.
    """
    # Narrow rows shrink so much in a shuffle that partitions sized by bytes would hold millions.
    partitions = 8 + task_events.count() // PARTITION_EVENTS
    valid = task_events.where(F.col("reason").isNotNull() & (F.col("finish_time") > F.col("launch_time")))
    tasks = valid.select(*EVENT_KEY, "launch_time", "finish_time").repartition(partitions, *EVENT_KEY).distinct()
    took = microseconds(F.col("launch_time"), F.col("finish_time"))
    apps = tasks.groupBy("app_id").agg(
        F.min("launch_time").alias("begin"), F.max("finish_time").alias("last"), F.count("*").alias("n"), F.sum(took).alias("task_us")
    )
    apps = apps.withColumn("width", F.ceil((microseconds(F.col("begin"), F.col("last")) + 1) / F.ceil(F.col("n") / SLICE_TASKS)))

    ends = F.array(F.struct(F.col("launch_time").alias("at"), F.lit(1).alias("step")), F.struct(F.col("finish_time").alias("at"), F.lit(-1).alias("step")))
    points = tasks.join(apps.select("app_id", "begin", "width"), "app_id").select("app_id", "begin", "width", F.inline(ends))
    number = F.floor(microseconds(F.col("begin"), F.col("at")) / F.col("width"))
    points = points.select("app_id", number.alias("slice"), "at", "step").repartition(partitions, "app_id", "slice")

    slices = points.groupBy("app_id", "slice").agg(F.sum("step").alias("total"), F.min("at").alias("from"))
    in_app = Window.partitionBy("app_id").orderBy("slice")
    before = F.coalesce(F.sum("total").over(in_app.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    slices = slices.select("app_id", "slice", before.alias("before"), F.lead("from").over(in_app).alias("next_slice"))

    # Steps at one instant share its level, and no time passes between them.
    in_slice = Window.partitionBy("app_id", "slice").orderBy("at")
    running = F.col("before") + F.sum("step").over(in_slice)
    until = F.coalesce(F.lead("at").over(in_slice), F.col("next_slice"))
    levels = points.join(slices, ["app_id", "slice"]).select("app_id", "at", running.alias("running"), until.alias("until"))
    busy = F.sum(F.when(F.col("running") > 0, microseconds(F.col("at"), F.col("until")))).alias("busy_us")
    peak = F.min(F.struct((-F.col("running")).alias("level"), "at")).alias("peak")
    return (
        levels.groupBy("app_id")
        .agg(peak, busy)
        .join(apps.select("app_id", "task_us"), "app_id")
        .select(
            "app_id",
            (-F.col("peak.level")).alias("peak_tasks"),
            F.col("peak.at").alias("peak_at"),
            F.floor(F.col("busy_us") / 1000).alias("busy_ms"),
            (F.col("task_us") / F.col("busy_us")).alias("avg_tasks"),
        )
    )


def lower_medians(rows: DataFrame, keys: list[str], value: str, name: str) -> DataFrame:
    """Exact median of ``value`` for each of ``keys``: the value at rank ceil(n / 2), nulls left out.

    Equal values are counted first. Ranges of values, whose width grows with the value, are
    then added up to find the one that holds the median, and only its values are put in order.
    """
    counts = rows.where(F.col(value).isNotNull()).groupBy(*keys, F.col(value).alias(name)).agg(F.count("*").alias("n"))
    part = F.floor(F.signum(name) * F.log1p(F.abs(name)) * 1000).alias("range")
    counts = counts.select(*keys, name, "n", part)
    in_key = Window.partitionBy(*keys)
    ranges = counts.groupBy(*keys, "range").agg(F.sum("n").alias("held"))
    ranges = ranges.withColumns({"upto": F.sum("held").over(in_key.orderBy("range")), "rank": F.ceil(F.sum("held").over(in_key) / 2)})
    ranges = ranges.where((F.col("upto") >= F.col("rank")) & (F.col("upto") - F.col("held") < F.col("rank")))
    inside = counts.join(ranges, [*keys, "range"])
    upto = F.col("upto") - F.col("held") + F.sum("n").over(Window.partitionBy(*keys).orderBy(name))
    return inside.withColumn("upto", upto).where("upto >= rank").groupBy(*keys).agg(F.min(name).alias(name))


def stage_stragglers(task_events: DataFrame) -> DataFrame:
    """Per stage: its successful tasks' median and longest duration, and the slowest task.

    Of several slowest tasks the one with the smallest ``task_id`` is named. ``skew`` is the
    longest duration over the median. The median of bytes read shows whether that task had
    more to read than others.
    """
    keys = ["app_id", "stage_id"]
    ms = F.floor(microseconds(F.col("launch_time"), F.col("finish_time")) / 1000).alias("ms")
    tasks = task_events.where(F.col("reason") == SUCCESS).select(*keys, "task_id", ms, "host", "bytes_read").distinct()
    slowest = F.max(F.struct("ms", (-F.col("task_id")).alias("order"), "host", "bytes_read")).alias("slowest")
    stages = tasks.groupBy(*keys).agg(F.count("*").alias("tasks"), slowest)
    stages = stages.join(lower_medians(tasks, keys, "ms", "median_ms"), keys)
    stages = stages.join(lower_medians(tasks, keys, "bytes_read", "median_bytes_read"), keys, "left")
    return stages.select(
        *keys,
        "tasks",
        "median_ms",
        F.col("slowest.ms").alias("max_ms"),
        F.try_divide(F.col("slowest.ms").cast("double"), "median_ms").alias("skew"),
        (-F.col("slowest.order")).alias("slowest_task_id"),
        F.col("slowest.host").alias("slowest_host"),
        F.col("slowest.bytes_read").alias("slowest_bytes_read"),
        "median_bytes_read",
    )


def host_failures_vs_expected(task_events: DataFrame) -> DataFrame:
    """Per host: failures, and how many its applications' own failure shares would make there.

    A ratio well above 1 points to the machine, not to what ran on it. Summed over all
    hosts, expected failures equal failures.
    """
    valid = task_events.where(F.col("reason").isNotNull() & F.col("host").isNotNull())
    failed = (F.col("reason") != SUCCESS).cast("long").alias("failed")
    pairs = valid.select(*EVENT_KEY, "host", failed).distinct().groupBy("app_id", "host")
    pairs = pairs.agg(F.count("*").alias("events"), F.sum("failed").alias("failures"))
    shares = pairs.groupBy("app_id").agg((F.sum("failures") / F.sum("events")).alias("share"))
    hosts = pairs.join(shares, "app_id").groupBy("host").agg(
        F.sum("events").alias("events"),
        F.sum("failures").alias("failures"),
        F.count("*").alias("apps"),
        F.sum(F.col("events") * F.col("share")).alias("expected_failures"),
    )
    return hosts.withColumn("ratio", F.try_divide("failures", "expected_failures"))
