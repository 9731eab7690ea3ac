"""Sinks: Parquet folders, partitioned metric folders and a console preview.

A sink is a callable that takes a DataFrame and runs exactly one Spark action
on it, without sorting or sampling it first; counted ingestion relies on that
to observe the row count in the same pass as the write.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparktally.operators.counters import METRICS_SCHEMA

Sink = Callable[[DataFrame], None]

# Console previews show this many rows and cut cells to this many characters.
PREVIEW_ROWS = 20
PREVIEW_WIDTH = 20


def path_sink(
    path: str,
    fmt: str = "parquet",
    mode: str = "errorifexists",
    partition_by: Sequence[str] = (),
    options: dict[str, str] | None = None,
) -> Sink:
    """A sink writing to ``path``; by default Parquet that refuses an existing folder."""

    def write(df: DataFrame) -> None:
        writer = df.write.format(fmt).mode(mode).options(**(options or {}))
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.save(path)

    return write


def write_metrics(metrics: DataFrame, path: str) -> None:
    """Write ``app_id, key, value`` rows partitioned by ``app_id``.

    Only the partitions of the applications present in ``metrics`` are
    replaced (dynamic partition overwrite); other applications' metrics stay.
    A ``rebalance`` by ``app_id`` gathers each application's rows into one
    file, and adaptive execution splits an application with very many keys
    over several tasks. Unlike a range partitioning it runs no sampling pass,
    so the write stays one pass over its input (counted ingestion relies on
    that).
    """
    (
        metrics.hint("rebalance", "app_id")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("app_id")
        .parquet(path)
    )


def metric_sink(path: str) -> Sink:
    """A sink publishing ``app_id, key, value`` metrics to a folder (see :func:`write_metrics`).

    It shuffles (to gather each application's rows), so as the sink of a
    counted ingestion its count is taken in a map stage: exact, unless that
    stage is re-run after shuffle output is lost. Use :func:`path_sink` where
    the count must survive such retries.
    """

    def write(metrics: DataFrame) -> None:
        write_metrics(metrics, path)

    return write


def read_metrics(spark: SparkSession, path: str) -> DataFrame:
    """Read a metrics folder back with ``app_id`` typed as text, in column order."""
    return spark.read.schema(METRICS_SCHEMA).parquet(path).select("app_id", "key", "value")


def _cell(c: Column, width: int) -> Column:
    text = c.cast("string")
    return F.when(F.char_length(text) > width, F.concat(F.substring(text, 1, width - 3), F.lit("..."))).otherwise(
        text
    )


def preview_rows(df: DataFrame, order_by: Sequence[str], n: int = PREVIEW_ROWS, width: int = PREVIEW_WIDTH) -> DataFrame:
    """The first ``n`` rows by ``order_by``, each cell as text cut to ``width`` characters.

    A longer cell keeps ``width - 3`` characters followed by ``...``; null
    cells stay null. Planned as a top-k (``TakeOrderedAndProject``).
    """
    top = df.orderBy(*order_by).limit(n)
    return top.select(*[_cell(F.col(name), width).alias(name) for name in df.columns])


def preview_sink(df: DataFrame, order_by: Sequence[str], n: int = PREVIEW_ROWS) -> DataFrame:
    """Print the first ``n`` rows as a grid and return them as text cells."""
    preview = preview_rows(df, order_by, n)
    preview.show(n, truncate=PREVIEW_WIDTH)
    return preview
