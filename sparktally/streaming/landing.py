"""A table of current landing records, kept up to date by a stream.

Each micro-batch is parsed once and written in one pass: good rows with their payload's
fields in its place, bad rows unchanged in a folder of their own. The batch counts once it
is listed in ``batches``, after all its rows are written; a batch that is replayed after a
failure is written under a new name, so nothing is doubled, overwritten or deleted.

Readers see the latest version of each key, whatever order versions arrive in.
:meth:`LandingTable.fold` writes these versions down, and later reads start from there.
"""

from __future__ import annotations

import logging
import uuid
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from sparktally.operators.events import latest_records
from sparktally.sources.tables import as_struct, json_source

LOADED, QUARANTINED, FOLDED = "loaded", "quarantined", "folded"
_BATCHES = "batch_id bigint, attempt string, records bigint, quarantined bigint, folded boolean"

log = logging.getLogger(__name__)


def _read(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    """The rows at ``path``; none if it does not exist yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as err:
        if err.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


@dataclass(frozen=True)
class LandingTable:
    """Current records under ``path``, from landing rows of ``schema``.

    The text column ``payload`` holds JSON objects of ``payload_schema``. Of rows with one
    ``key`` the latest by ``time`` is current (ties: :func:`latest_records`). Rows with a
    null payload are good and have null fields.
    """

    path: str
    schema: T.StructType
    payload_schema: str
    payload: str = "payload"
    key: str = "record_id"
    time: str = "received_at"

    @property
    def columns(self) -> list[str]:
        """Columns of the current records: the payload's fields stand in its place."""
        fields = as_struct(self.payload_schema).names
        return [c for name in self.schema.names for c in (fields if name == self.payload else [name])]

    def start(
        self,
        spark: SparkSession,
        source_path: str,
        checkpoint_path: str,
        available_now: bool = False,
        interval: str = "1 minute",
        source_options: Mapping[str, str] | None = None,
    ) -> StreamingQuery:
        """Start loading the Parquet files that arrive in ``source_path``.

        A restart with the same ``checkpoint_path`` neither loses nor doubles rows.
        """
        rows = spark.readStream.schema(self.schema).options(**dict(source_options or {})).parquet(source_path)
        trigger = {"availableNow": True} if available_now else {"processingTime": interval}
        writer = rows.writeStream.option("checkpointLocation", checkpoint_path).foreachBatch(self._loader())
        return writer.trigger(**trigger).start()

    def _loader(self):
        started = False

        def load(batch: DataFrame, batch_id: int) -> None:
            nonlocal started
            # Only the first batch after a start can be a replay of one that is complete.
            if not started and not self.batches(batch.sparkSession).where(F.col("batch_id") == batch_id).isEmpty():
                started = True
                return
            started = True
            parsed = json_source(batch, self.payload, self.payload_schema, keep=batch.columns, corrupt_column="_corrupt")
            bad = F.col(self.payload).isNotNull() & F.col("_corrupt").isNotNull()
            parsed = parsed.withColumn("outcome", F.when(bad, QUARANTINED).otherwise(LOADED))
            # The text is kept for bad rows alone, and the fields for good ones.
            fields = {name: F.when(~bad, F.col(name)) for name in as_struct(self.payload_schema).names}
            parsed = parsed.withColumns({**fields, self.payload: F.when(bad, F.col(self.payload))}).drop("_corrupt")
            self._commit(parsed, batch_id, folded=False)

        return load

    def _commit(self, rows: DataFrame, batch_id: int, folded: bool) -> None:
        """Write ``rows`` under a new name, count them from the files and list the batch."""
        spark, attempt = rows.sparkSession, f"attempt-{uuid.uuid4().hex}"
        folder = f"{self.path}/rows/batch_id={batch_id}/attempt={attempt}"
        rows.write.partitionBy("outcome").parquet(folder)
        counts = dict(_read(spark, folder, f"{self.key} string, outcome string").groupBy("outcome").count().collect())
        bad = counts.get(QUARANTINED, 0)
        row = batch_id, attempt, sum(counts.values()), bad, folded
        spark.createDataFrame([row], _BATCHES).coalesce(1).write.mode("append").parquet(f"{self.path}/batches")
        log.info("batch %d: %d records, %d of them quarantined", batch_id, row[2], bad)

    def _written(self, spark: SparkSession) -> DataFrame:
        fields = [*self.schema.fields, *as_struct(self.payload_schema).fields]
        names = T.StructType.fromDDL("batch_id bigint, attempt string, outcome string")
        return _read(spark, f"{self.path}/rows", T.StructType([*fields, *names.fields]))

    def _listed(self, spark: SparkSession) -> DataFrame:
        return _read(spark, f"{self.path}/batches", _BATCHES)

    def batches(self, spark: SparkSession) -> DataFrame:
        """``batch_id, records, quarantined`` of each complete micro-batch."""
        return self._listed(spark).where("not folded").select("batch_id", "records", "quarantined")

    def current(self, spark: SparkSession) -> DataFrame:
        """The latest good version of each key."""
        listed, written = self._listed(spark), self._written(spark)
        fold = listed.where("folded").agg(F.max(F.struct("batch_id", "attempt")).alias("f")).first()["f"]
        rows = written.where(F.col("outcome") == LOADED)
        if fold is not None:
            rows = rows.where(F.col("batch_id") > fold["batch_id"])
        rows = rows.join(listed.where("not folded").select("batch_id", "attempt"), ["batch_id", "attempt"], "left_semi").select(self.columns)
        if fold is not None:
            is_fold = (F.col("batch_id") == fold["batch_id"]) & (F.col("attempt") == fold["attempt"])
            rows = rows.unionByName(written.where(is_fold).select(self.columns))
        return latest_records(rows, self.key, self.time)

    def quarantined(self, spark: SparkSession) -> DataFrame:
        """All bad rows as they arrived."""
        rows = self._written(spark).where(F.col("outcome") == QUARANTINED)
        return rows.join(self._listed(spark).select("batch_id", "attempt"), ["batch_id", "attempt"], "left_semi").select(self.schema.names)

    def fold(self, spark: SparkSession) -> int | None:
        """Write down the current records, so that later reads skip the batches so far.

        Call it between runs of the stream, or from the process that runs it. Returns the
        last batch that is covered, or None if there is nothing new.
        """
        newest = self._listed(spark).agg(F.max("batch_id").alias("n"), F.max(F.when(F.col("folded"), F.col("batch_id"))).alias("f")).first()
        if newest["n"] is None or newest["n"] == newest["f"]:
            return None
        rows = self.current(spark).withColumns({self.payload: F.lit(None).cast("string"), "outcome": F.lit(FOLDED)})
        self._commit(rows, newest["n"], folded=True)
        return newest["n"]
