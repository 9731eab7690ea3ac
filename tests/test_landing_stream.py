"""The landing table holds the latest good version of each record, across restarts."""

import datetime

from pyspark.sql import functions as F

from sparktally.operators.events import latest_records
from sparktally.plans.landing import PAYLOAD_SCHEMA, split_payloads
from sparktally.streaming.landing import LandingTable
from tests.conftest import tables


def _drain(table, spark, source, scratch):
    query = table.start(spark, source, f"{scratch}/ck", available_now=True)
    query.awaitTermination()
    assert query.exception() is None


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_stream_equals_the_whole_table(spark, scratch):
    landing = spark.read.parquet(f"{tables('odd')}/landing_records.parquet")
    table = LandingTable(f"{scratch}/out", landing.schema, PAYLOAD_SCHEMA)
    assert table.current(spark).count() == 0 and table.fold(spark) is None
    # Later versions come first, so that older ones arrive late.
    late = F.col("received_at") < landing.agg(F.percentile_approx(F.col("received_at").cast("timestamp"), 0.4)).first()[0]
    for i, part in enumerate((landing.where(~late), landing.where(late), landing.limit(30))):
        part.coalesce(2).write.mode("append").parquet(f"{scratch}/in")
        _drain(table, spark, f"{scratch}/in", scratch)
        if i == 1:
            assert table.fold(spark) == 1 and table.fold(spark) is None
    good, _ = split_payloads(landing)
    assert _rows(table.current(spark)) == _rows(latest_records(good.select(table.columns), "record_id", "received_at"))
    again = landing.unionByName(landing.limit(30))
    bad = split_payloads(again)[1]
    assert _rows(table.quarantined(spark).select("record_id", "payload", "received_at")) == _rows(bad)
    counts = table.batches(spark).agg(F.count("*"), F.sum("records"), F.sum("quarantined")).first()
    assert tuple(counts) == (3, again.count(), bad.count())


def test_replays_and_broken_attempts_change_nothing(spark, scratch):
    # Made-up records: a correction, a late older version, and a bad payload.
    at = lambda day: datetime.datetime(2026, 11, day)
    rows = [(1, '{"k":1}', at(2)), (1, '{"k":2}', at(3)), (1, '{"k":9}', at(1)), (2, '{"k":"x"}', at(1)), (3, None, at(1))]
    batch = spark.createDataFrame(rows, "record_id long, payload string, received_at timestamp_ntz")
    table = LandingTable(scratch, batch.schema, PAYLOAD_SCHEMA)
    # Rows of an attempt that broke off before its batch was listed.
    stray = batch.withColumns({"k": F.lit(7).cast("long"), "src": F.lit("stray"), "v": F.lit(0.5), "outcome": F.lit("loaded")})
    stray.write.partitionBy("outcome").parquet(f"{scratch}/rows/batch_id=0/attempt=attempt-broken")
    table._loader()(batch, 0)
    table._loader()(batch, 0)
    assert _rows(table.current(spark).select("record_id", "k", "src")) == [(1, 2, None), (3, None, None)]
    assert _rows(table.quarantined(spark)) == [rows[3]]
    assert _rows(table.batches(spark)) == [(0, 5, 1)]
