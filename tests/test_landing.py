"""Declared-schema reads, JSON payloads, schema binding and the console preview."""

import pytest
from pyspark.sql import types as T

from sparktally.sources.tables import json_source
from sparktally.operators.events import latest_records
from sparktally.operators.schema import apply_schema, values_to_rows
from sparktally.operators.sinks import preview_rows, preview_sink
from sparktally.plans import landing
from sparktally.sources.tables import inline_source, json_source
from tests.conftest import tables


def test_demo_source_and_values_to_rows(spark, capsys):
    demo = inline_source(spark)
    assert [r.name for r in demo.collect()] == ["bob", "alice"]
    renamed = values_to_rows(spark.createDataFrame([("x",)], "v string"))
    assert renamed.columns == ["name"]


def test_json_payloads(spark):
    # Made-up payloads: good, extra field, wrong type, truncated, bare word, null, empty.
    rows = [(1, '{"k":1,"src":"web ","v":9.3}'), (2, '{"k":2,"src":"app","v":1,"x":{"y":1}}'),
            (3, '{"k":"3","src":"web","v":2.5}'), (4, '{"k":4,"src"'), (5, "brisk"), (6, None), (7, ""),
            (8, '{"k":8} trailing'), (9, '\t{"k":9}\n'), (10, '{"k":10}{"k":2}'),
            (11, '{"k":11,"src":"a} {b"}')]
    df = spark.createDataFrame(rows, "record_id bigint, payload string")
    got = {r.record_id: r for r in json_source(df, "payload", landing.PAYLOAD_SCHEMA, keep=["record_id"]).collect()}
    assert tuple(got[1])[1:] == (1, "web ", 9.3, None)
    assert tuple(got[2])[1:] == (2, "app", 1.0, None)
    assert tuple(got[3])[1:] == (None, "web", 2.5, '{"k":"3","src":"web","v":2.5}')
    assert tuple(got[4])[1:] == (None, None, None, '{"k":4,"src"')
    assert tuple(got[5])[1:] == (None, None, None, "brisk")
    assert tuple(got[6])[1:] == (None, None, None, None)
    assert tuple(got[7])[1:] == (None, None, None, "")
    assert tuple(got[8])[1:] == (None, None, None, '{"k":8} trailing')
    assert tuple(got[9])[1:] == (9, None, None, None)
    assert tuple(got[10])[1:] == (None, None, None, '{"k":10}{"k":2}')
    assert tuple(got[11])[1:] == (11, "a} {b", None, None)


def test_split_payloads_keeps_null_payloads_good(spark):
    df = spark.createDataFrame([(1, None, None), (2, "oops", None), (3, '{"k":1}', None)],
                               "record_id bigint, payload string, received_at timestamp_ntz")
    good, bad = landing.split_payloads(df)
    assert sorted(r.record_id for r in good.collect()) == [1, 3]
    assert [r.record_id for r in bad.collect()] == [2]


def test_apply_schema_binds_by_position_and_refuses_mismatch(spark):
    runs = spark.read.parquet(f"{tables('sf0.001')}/app_runs.parquet")
    bound = apply_schema(runs, landing.APP_RUN_BINDING)
    assert bound.columns == ["id", "name", "owner", "driver", "started", "ended"]
    assert bound.count() == runs.count()
    with pytest.raises(ValueError):
        apply_schema(runs.drop("end_ms"), landing.APP_RUN_BINDING)
    wrong = T.StructType(landing.APP_RUN_BINDING.fields[:-1] + [T.StructField("ended", T.StringType())])
    with pytest.raises(TypeError):
        apply_schema(runs, wrong)


def test_preview_cuts_cells_and_prints(spark, capsys):
    df = spark.createDataFrame([(2, "x" * 25, None), (1, "short", "2026-11-01 10:00:00.000000"), (3, "", "2026-11-01 10:00:00.5")],
                               "id bigint, text string, ts string").selectExpr(
        "id", "text", "cast(ts as timestamp_ntz) as ts")
    rows = preview_sink(df, ["id"]).collect()
    assert [tuple(r) for r in rows] == [("1", "short", "2026-11-01 10:00:00"),
                                        ("2", "x" * 17 + "...", None),
                                        ("3", "", "2026-11-01 10:00:...")]
    assert "xxxxxxxxxxxxxxxxx..." in capsys.readouterr().out


def test_preview_limits_to_twenty(spark):
    assert preview_rows(spark.range(100).withColumnRenamed("id", "run_id"), ["run_id"]).count() == 20


def test_path_source_round_trip(spark):
    df = landing.path_source(spark, tables("sf0.001"))
    assert df.count() == spark.read.parquet(f"{tables('sf0.001')}/run_history.parquet").count()


def test_json_files_keep_malformed_lines(spark, scratch):
    from sparktally.sources.tables import json_files

    # Made-up JSON lines, one of them cut short.
    with open(f"{scratch}/part.json", "w") as f:
        f.write('{"k": 1, "src": "web", "v": 2.5}\n{"k": 2, "src"\n{"k": 3}\n')
    rows = sorted(json_files(spark, scratch, landing.PAYLOAD_SCHEMA).collect(), key=lambda r: str(r.k))
    assert [(r.k, r.src, r.v) for r in rows] == [(1, "web", 2.5), (3, None, None), (None, None, None)]
    assert rows[2].corrupt_record == '{"k": 2, "src"'
    inferred = json_files(spark, f"{scratch}/part.json")
    assert {"k", "src", "v"} <= set(inferred.columns)


STRICT = [
    # text, k, src, v, whether the text is kept as corrupt
    ('{"k":5,"src":"a","v":1.5}', 5, "a", 1.5, False),
    ('{"k":5},{"k":6}', None, None, None, True),
    ('{"k":5} {"k":6}', None, None, None, True),
    ('{"k":5}],[{"k":6}', None, None, None, True),
    ("{'k':1}", None, None, None, True),
    ("NaN", None, None, None, True),
    ('{"k":5,"src":5}', 5, None, None, True),
    ('{"k":5,"src":null}', 5, None, None, False),
    ('{"k":5,"v":"NaN"}', 5, None, None, True),
    ('{"k":5,"more":{"a":{}}}', 5, None, None, False),
]


def test_json_is_read_strictly(spark):
    texts = spark.createDataFrame([(t,) for t, *_ in STRICT], "t string")
    got = json_source(texts, "t", "k bigint, src string, v double", keep=["t"]).collect()
    assert [tuple(r) for r in got] == [(t, k, src, v, t if bad else None) for t, k, src, v, bad in STRICT]


def test_latest_records_keep_whole_rows(spark):
    rows = [(1, "old", 5, 1), (1, None, 6, 2), (2, "a", None, 3), (2, "a", 1, 3), (3, "x", 1, 1), (3, "x", 1, 1), (4, "b", 1, 1), (4, "c", 1, 1)]
    df = spark.createDataFrame(rows, "id int, name string, n int, at int")
    latest = latest_records(df, "id", "at")
    assert sorted(map(tuple, latest.collect())) == [(1, None, 6, 2), (2, "a", 1, 3), (3, "x", 1, 1), (4, "c", 1, 1)]
    assert sorted(map(tuple, latest_records(latest, "id", "at").collect())) == sorted(map(tuple, latest.collect()))
