"""Counting rows while they pass to a sink, without a second scan."""

from __future__ import annotations

import threading
import uuid

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F


def count_records(df: DataFrame, name: str | None = None) -> tuple[DataFrame, Observation]:
    """Attach a row counter to ``df``; rows and schema are unchanged.

    The count is collected by the first action run on the returned
    DataFrame, from the same pass that feeds the sink, and later actions do
    not add to it. Results of retried tasks are counted once, because Spark
    merges the metrics of a result stage once per partition. The sink must
    therefore write the counted rows as they come: a global sort or range
    partitioning after this point scans twice (sampling), and a shuffle puts
    the count into a map stage whose retries count again. Any order or
    partitioning belongs in the source.
    """
    obs = Observation(name or f"records-{uuid.uuid4().hex[:8]}")
    return df.observe(obs, F.count(F.lit(1)).alias("records")), obs


def observed_records(obs: Observation, timeout_s: float | None = None) -> int:
    """The count collected by ``obs``.

    Call it only after the sink's action returned. The count arrives through
    Spark's listener bus, normally at once. A sink that ran no action never
    fills the observation; give ``timeout_s`` to stop waiting for one with a
    ``TimeoutError``.
    """
    result: dict = {}

    def fetch() -> None:
        try:
            result["value"] = obs.get["records"]
        except Exception as err:  # surfaced to the caller below
            result["error"] = err

    worker = threading.Thread(target=fetch, daemon=True)
    worker.start()
    worker.join(timeout_s)
    if "error" in result:
        raise result["error"]
    if "value" not in result:
        raise TimeoutError(f"no record count arrived within {timeout_s} s")
    return int(result["value"])
