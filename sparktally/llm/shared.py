"""Helpers the corpus operators share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparktally.plans.workspace import new_dir

#: A word is a run of characters other than ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"


#: Rows that Spark and a Python worker hand each other at a time. Whole texts are long, and
#: each batch stands in memory several times.
BATCH_ROWS = 1000
_BATCH_KEY = "spark.sql.execution.arrow.maxRecordsPerBatch"


def saved(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the shared working folder and read back.

    Later steps then start from files that every executor can read, so a lost
    executor costs only its running tasks.
    """
    path, conf = new_dir(df.sparkSession, name), df.sparkSession.conf
    before = conf.get(_BATCH_KEY)
    conf.set(_BATCH_KEY, str(BATCH_ROWS if int(before) <= 0 else min(BATCH_ROWS, int(before))))
    try:
        df.write.parquet(path)
    finally:
        conf.set(_BATCH_KEY, before)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def carried(docs: DataFrame, *columns: str) -> DataFrame:
    """``columns`` of ``docs``, and each whole row as ``row``, apart from columns that an operator adds."""
    return docs.select(*columns, F.struct(*docs.columns).alias("row"))


def text_or_empty() -> Column:
    return F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")
