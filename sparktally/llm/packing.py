"""Packing documents into training sequences of a fixed length.

Documents longer than a sequence are cut into full pieces and a rest. Pieces are
dealt into groups of bounded size by a hash, and each group is packed best-fit
decreasing: longest piece first, into the open sequence that it fills most. A
segment tree over the possible remaining capacities finds that sequence in a
number of steps that is logarithmic in the capacity. A group leaves at most a
few sequences partly filled, out of thousands.

A null or empty text is a document of the end id alone. Rows that repeat a
``doc_id`` are packed once each. An empty table gives no sequences.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparktally.llm.shared import read_table, saved, text_or_empty
from sparktally.llm.tokens import default_tokenizer, encoder, read_definition

#: Pieces packed together, on average.
GROUP_PIECES = 16_384
PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


class OpenBins:
    """Open bins by remaining capacity, with a segment tree over the capacities in use."""

    def __init__(self, capacity: int):
        self.size = 1 << capacity.bit_length()
        self.used = bytearray(2 * self.size)
        self.bins: list[list[int]] = [[] for _ in range(capacity + 1)]

    def _mark(self, room: int, used: bool) -> None:
        node = room + self.size
        self.used[node] = used
        while node > 1:
            node >>= 1
            either = self.used[2 * node] | self.used[2 * node + 1]
            if self.used[node] == either:
                break
            self.used[node] = either

    def add(self, room: int, number: int) -> None:
        self.bins[room].append(number)
        if len(self.bins[room]) == 1:
            self._mark(room, True)

    def take(self, length: int) -> tuple[int, int] | None:
        """Remove and return (room, bin) for the least room of at least ``length``."""
        node = length + self.size
        if not self.used[node]:
            while node > 1 and (node & 1 or not self.used[node + 1]):
                node >>= 1
            if node <= 1:
                return None
            node += 1
            while node < self.size:
                node = 2 * node + (not self.used[2 * node])
        room = node - self.size
        number = self.bins[room].pop()
        if not self.bins[room]:
            self._mark(room, False)
        return room, number


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """For each length, the number of its bin and its offset there."""
    bins, offsets = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    free, opened = OpenBins(capacity), 0
    for i in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[i])
        room, number = free.take(length) or (capacity, opened)
        opened += number == opened
        bins[i], offsets[i] = number, capacity - room
        if room > length:
            free.add(room - length, number)
    return bins, offsets


def token_pieces(docs: DataFrame, tokenizer: str, end_id: int, capacity: int) -> DataFrame:
    """The pieces of at most ``capacity`` tokens that each document (doc_id, text) is cut into."""
    definition = docs.sparkSession.sparkContext.broadcast(read_definition(tokenizer))

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = encoder(definition.value)
        end = np.array([end_id], codec.dtype).tobytes()
        for batch in batches:
            rows = []
            for doc_id, found in zip(batch["doc_id"].to_pylist(), codec.encode(batch["text"])):
                ids = np.frombuffer(found + end, codec.dtype).astype("<u4")
                for k, start in enumerate(range(0, len(ids), capacity)):
                    part = ids[start : start + capacity]
                    rows.append((doc_id, k, start, len(part), zlib.crc32(part)))
            types = pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()
            names = [field.split()[0] for field in PIECES.split(", ")]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows) if rows else [()] * 5, types)], names)

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), text_or_empty()).mapInArrow(pieces, PIECES)


def pack(pieces: DataFrame, capacity: int) -> DataFrame:
    """``pieces`` with the sequence that each one lies in and its offset there."""
    pieces = saved(pieces, "pieces")
    groups = -(-pieces.count() // GROUP_PIECES) or 1

    def packed(group: pa.Table) -> pa.Table:
        group = group.sort_by([(c, "ascending") for c in ("doc_id", "piece", "length", "ids_crc32")])
        bins, offsets = best_fit_decreasing(group["length"].to_numpy(), capacity)
        bins += group["pack_group"].to_numpy() << 32
        group = group.drop_columns("pack_group")
        return group.append_column("sequence_id", pa.array(bins)).append_column("offset", pa.array(offsets))

    group = F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(groups))
    grouped = pieces.withColumn("pack_group", group).groupBy("pack_group")
    return grouped.applyInArrow(packed, f"{PIECES}, sequence_id long, offset long")


def packed_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pack all documents into sequences of 2048 tokens."""
    return pack_documents(spark, read_table(spark, sf_dir, "documents"), sf_dir)


def pack_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack ``docs`` into sequences of 2048 tokens."""
    return pack(token_pieces(docs, default_tokenizer(), end_id=0, capacity=2048), capacity=2048)
