"""A folder of token ids with compact document boundaries.

Documents are stored in ascending order of ``doc_id``, null first. The folder
holds Parquet files with a row for each block of documents:

- ``part``, ``block``: place of the block; blocks in this order hold all ids.
- ``before``: ids in earlier blocks of the same part.
- ``n_ids``, ``width``: number of ids, and bytes an id takes (2 or 4).
- ``ids``: the ids of all documents of the block, little-endian, end to end.
- ``boundaries``: where each document starts in ``ids``, and the end of the
  last one, in Elias-Fano form (see :mod:`sparktally.llm.elias_fano`).
- ``doc_ids``: the documents' ids.

A null text counts as empty, so its document holds the end id alone. Rows that
repeat a ``doc_id`` are kept, next to each other. An empty table gives a store
without rows.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparktally.llm.elias_fano import EliasFano
from sparktally.llm.shared import read_table, text_or_empty
from sparktally.llm.tokens import default_tokenizer, encoder, read_definition
from sparktally.plans.workspace import new_dir

#: A block is closed once it holds so many bytes of ids.
BLOCK_BYTES = 2 << 20
STORE = (
    "part int, block int, before long, n_ids long, width int, ids binary, boundaries binary, doc_ids array<long>"
)


def write_token_store(docs: DataFrame, path: str, tokenizer: str, end_id: int) -> None:
    """Write the ids of ``docs`` (doc_id, text), each followed by ``end_id``, to a new folder."""
    definition = docs.sparkSession.sparkContext.broadcast(read_definition(tokenizer))

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec, part = encoder(definition.value), TaskContext.get().partitionId()
        width = codec.dtype.itemsize
        end = np.array([end_id], codec.dtype).tobytes()
        ids, doc_ids, block, before = [], [], 0, 0

        def row() -> pa.RecordBatch:
            starts = np.cumsum([0, *map(len, ids)]) // width
            values = part, block, before, int(starts[-1]), width, b"".join(ids), EliasFano.of(starts).to_bytes(), doc_ids
            types = pa.int32(), pa.int32(), pa.int64(), pa.int64(), pa.int32(), pa.binary(), pa.binary(), pa.list_(pa.int64())
            names = [field.split()[0] for field in STORE.split(", ")]
            return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(values, types)], names)

        held = 0
        for batch in batches:
            for doc_id, found in zip(batch["doc_id"].to_pylist(), codec.encode(batch["text"])):
                ids.append(found + end)
                doc_ids.append(doc_id)
                held += len(ids[-1])
                if held >= BLOCK_BYTES:
                    yield row()
                    before += held // width
                    ids, doc_ids, block, held = [], [], block + 1, 0
        if ids:
            yield row()

    ordered = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text_or_empty())
    ordered = ordered.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(blocks, STORE).write.parquet(path)


def read_token_store(spark: SparkSession, path: str) -> DataFrame:
    """The blocks of a store, with ``start``: the number of ids in all blocks before."""
    blocks = spark.read.schema(STORE).parquet(path)
    # One row for each part, of which there are as many as the writing job had tasks.
    parts = blocks.groupBy("part").agg(F.sum("n_ids").alias("n"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("parts_before"))
    return blocks.join(F.broadcast(parts), "part").withColumn("start", F.col("parts_before") + F.col("before"))


def document_checksums(store: DataFrame) -> DataFrame:
    """Per stored document: doc_id, start, n_tokens and the crc32 of its ids as 32-bit integers."""

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                stored = EliasFano.from_bytes(row["boundaries"])
                bounds = np.array([stored[i] for i in range(stored.count)], np.int64)
                ids = np.frombuffer(row["ids"], f"<u{row['width']}").astype("<u4")
                sums = [zlib.crc32(ids[a:b]) for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist())]
                columns = row["doc_ids"], bounds[:-1] + row["start"], np.diff(bounds), sums
                names = ["doc_id", "start", "n_tokens", "ids_crc32"]
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names)

    columns = store.select("start", "width", "ids", "boundaries", "doc_ids")
    return columns.mapInArrow(documents, "doc_id long, start long, n_tokens long, ids_crc32 long")


def stored_token_ids(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all documents to a token store and describe each one as read back from it."""
    path = new_dir(spark, "token-ids")
    write_token_store(read_table(spark, sf_dir, "documents"), path, default_tokenizer(), end_id=1)
    return document_checksums(read_token_store(spark, path))
