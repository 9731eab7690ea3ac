"""Embeddings as whole numbers, and blocks of them compared with each other.

Inner products of whole numbers are exact, so that scores can be equal and ranks
are the same on every run.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from sparktally.llm.shared import saved

#: A component is multiplied by this before it is rounded down.
SCALE = 256
#: Components beyond this, in either direction, could make sums inexact.
LARGEST = 4096.0
#: Numbers in a block of vectors, at most, on average.
BLOCK_NUMBERS = 4 << 20
#: Vectors that are worth a block of their own while there are few blocks.
FEW_ROWS, FEW_BLOCKS = 1024, 32
#: Tasks that the pairs of blocks are spread over, at most.
MOST_TASKS = 50_000


def whole_vectors(embeddings: DataFrame, label: Column | None = None) -> DataFrame:
    """vec_id, codes (whole numbers), dims and label, once for each vec_id.

    Left out are rows without a vec_id, and vectors that are null or empty or hold a
    null, a non-finite component or one beyond ``LARGEST``. Of rows that share a
    vec_id, the one with the smallest codes, then the smallest label, stays.
    """
    fine = F.forall("embedding", lambda x: F.coalesce(F.abs(x) <= LARGEST, F.lit(False)))
    codes = F.transform("embedding", lambda x: F.floor(x.cast("double") * SCALE).cast("int"))
    label = F.lit(None).cast("string") if label is None else label.cast("string")
    rows = embeddings.where(F.col("vec_id").isNotNull() & (F.size("embedding") > 0) & fine)
    rows = rows.select(F.col("vec_id").cast("long").alias("vec_id"), F.struct(codes.alias("codes"), label.alias("label")).alias("row"))
    return rows.groupBy("vec_id").agg(F.min("row").alias("row")).select("vec_id", "row.*", F.size("row.codes").alias("dims"))


def as_matrix(codes: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """Vectors of equal length as rows of 64-bit floats, which hold their codes exactly."""
    if isinstance(codes, pa.ChunkedArray):
        codes = codes.combine_chunks()
    return codes.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(codes), -1)


def narrowed(*matrices: np.ndarray) -> list[np.ndarray]:
    """The matrices with 32-bit floats if these hold all inner products of their rows exactly, too."""
    largest = max((np.abs(m).max() for m in matrices if m.size), default=0)
    exact = largest**2 * max(m.shape[1] for m in matrices) < 1 << 24
    return [m.astype(np.float32) for m in matrices] if exact else list(matrices)


def best(scores: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and column of the ``k`` highest ``scores`` in each row, best first, ties by smaller id.

    ``ids`` names the columns, or every single score. Scores of minus infinity do not count.
    """
    least = np.full((len(scores), 1), -np.inf)
    if scores.shape[1] > k:
        least = np.partition(scores, -k, axis=1)[:, -k, None]
    row, column = np.nonzero((scores >= least) & (scores > -np.inf))
    named = ids[column] if ids.ndim == 1 else ids[row, column]
    order = np.lexsort((named, -scores[row, column], row))
    row, column = row[order], column[order]
    place = np.arange(len(row)) - np.searchsorted(row, row)
    return row[place < k], column[place < k]


def block_pairs(asking: DataFrame, asked: DataFrame) -> GroupedData:
    """Groups that hold one block of ``asking`` and one of ``asked`` each, told apart by ``asks``.

    Both have vec_id, codes, dims and ``space``. Within a space every block meets every
    other; a large space only has more blocks, so no group grows with the data.
    """

    def blocks(rows: DataFrame, name: str) -> DataFrame:
        # A small table is spread over tasks as well.
        spread = F.least(F.count("*") / FEW_ROWS, F.lit(FEW_BLOCKS))
        count = F.ceil(F.greatest(F.sum("dims") / BLOCK_NUMBERS, spread if name == "j" else F.lit(1.0)))
        return rows.groupBy("space").agg(count.cast("int").alias(f"{name}_blocks"))

    sizes = saved(blocks(asking, "i").join(blocks(asked, "j"), "space"), "sizes")
    groups = sizes.agg(F.sum(F.col("i_blocks").cast("long") * F.col("j_blocks"))).first()[0] or 1

    def dealt(rows: DataFrame, own: str, other: str) -> DataFrame:
        mine = F.pmod(F.xxhash64("vec_id"), F.col(f"{own}_blocks")).cast("int").alias(own)
        every = F.explode(F.sequence(F.lit(0), F.col(f"{other}_blocks") - 1)).alias(other)
        return rows.join(sizes, "space").select(*rows.columns, mine, every, F.lit(own == "i").alias("asks"))

    both = dealt(asking, "i", "j").unionByName(dealt(asked, "j", "i"), allowMissingColumns=True)
    # Groups are small in bytes and long to compare, so they must not be put together by size.
    return both.repartition(min(groups, MOST_TASKS), "space", "i", "j").groupBy("space", "i", "j")
