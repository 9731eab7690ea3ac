"""Publishing metrics replaces only the partitions of the applications written."""

from sparktally.operators.sinks import metric_sink, read_metrics


def test_only_written_applications_are_replaced(spark, scratch):
    # Made-up application ids and keys.
    path = f"{scratch}/metrics"
    cols = "app_id string, key string, value bigint"
    sink = metric_sink(path)
    sink(spark.createDataFrame([("a", "k1", 1), ("a", "k2", 2), ("b", "k1", 3)], cols))
    sink(spark.createDataFrame([("b", "k1", 30), ("c", "k9", 9)], cols))
    got = sorted(tuple(r) for r in read_metrics(spark, path).collect())
    assert got == [("a", "k1", 1), ("a", "k2", 2), ("b", "k1", 30), ("c", "k9", 9)]


def test_application_ids_stay_text(spark, scratch):
    path = f"{scratch}/metrics"
    metric_sink(path)(spark.createDataFrame([("0042", "k", 1), ("app one/two", "k", 2)],
                                            "app_id string, key string, value bigint"))
    got = sorted(tuple(r) for r in read_metrics(spark, path).collect())
    assert got == [("0042", "k", 1), ("app one/two", "k", 2)]


def test_counted_ingestion_into_metric_sink_counts_once(spark, scratch):
    from pyspark.sql import functions as F

    from sparktally.plans.ingest import run_ingestion

    # Made-up metrics: 1000 rows over 7 applications.
    metrics = spark.range(1000).select(
        F.concat(F.lit("app-"), (F.col("id") % 7).cast("string")).alias("app_id"),
        F.concat(F.lit("k."), F.col("id").cast("string")).alias("key"),
        F.col("id").alias("value"),
    )
    report = run_ingestion(spark, "metrics", lambda s: metrics, metric_sink(f"{scratch}/m"))
    assert report.records == 1000
    assert read_metrics(spark, f"{scratch}/m").count() == 1000
