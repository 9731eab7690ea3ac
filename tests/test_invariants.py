"""Invariants between the counter families on the given tables."""

import pytest
from pyspark.sql import functions as F

from sparktally.operators.counters import FAMILIES, family_counters, task_counters
from sparktally.operators.events import valid_task_events
from tests.conftest import tables


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_families_make_up_all_counters(spark, scale):
    events = spark.read.parquet(f"{tables(scale)}/task_events.parquet")
    union = None
    for fam in FAMILIES:
        part = family_counters(events, fam.name)
        union = part if union is None else union.unionByName(part)
    assert _rows(union) == _rows(task_counters(events))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_status_counts_add_up_to_valid_events(spark, scale):
    events = spark.read.parquet(f"{tables(scale)}/task_events.parquet")
    counters = task_counters(events)
    status = counters.where(
        F.col("key").rlike(r"^TaskStatus_(Success|ExceptionFailure|TaskFailedReason)\.")
    ).groupBy("app_id").agg(F.sum("value").alias("n"))
    valid = valid_task_events(events).groupBy("app_id").count()
    assert _rows(status) == _rows(valid)


def test_results_do_not_depend_on_partitioning(spark):
    events = spark.read.parquet(f"{tables('odd')}/task_events.parquet")
    one = _rows(task_counters(events.coalesce(1)))
    many = _rows(task_counters(events.repartition(13)))
    shuffled = _rows(task_counters(events.orderBy(F.rand(7))))
    assert one == many == shuffled
