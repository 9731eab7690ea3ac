"""Folder sources and sinks in several formats, with declared schemas and partitions."""

import pytest

from sparktally.operators.sinks import path_sink
from sparktally.plans.ingest import run_ingestion
from sparktally.sources.tables import path_source
from tests.conftest import tables


def test_partitioned_parquet_round_trip(spark, scratch):
    runs = spark.read.parquet(f"{tables('sf0.01')}/run_history.parquet")
    path_sink(f"{scratch}/by_status", partition_by=["status"])(runs)
    back = path_source(spark, f"{scratch}/by_status", schema=runs.schema).select(*runs.columns)
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, runs.collect()))


@pytest.mark.parametrize("fmt,options", [("json", {}), ("csv", {"header": "true"}), ("orc", {})])
def test_counted_ingestion_into_other_formats(spark, scratch, fmt, options):
    runs = spark.read.parquet(f"{tables('sf0.001')}/app_runs.parquet")
    report = run_ingestion(spark, fmt, lambda s: runs, path_sink(f"{scratch}/out", fmt=fmt, options=options))
    assert report.records == runs.count()
    back = path_source(spark, f"{scratch}/out", schema=runs.schema, fmt=fmt, options=options)
    assert sorted(map(str, back.collect())) == sorted(map(str, runs.collect()))


def test_append_mode_adds_rows(spark, scratch):
    rows = spark.range(3)
    path_sink(f"{scratch}/t")(rows)
    path_sink(f"{scratch}/t", mode="append")(rows)
    assert path_source(spark, f"{scratch}/t").count() == 6
