"""Mixing sources to target weights by balanced sampling.

Every source has a target number of words. All its documents get the same
expected number of copies, target / size of the source: a whole part that each
one is repeated, and a fraction that is the chance of one more copy. The cube
method decides on those chances: it moves them through the null space of the
balancing constraints, so that the expected words and documents of the source
stay as they are while one chance after another becomes 0 or 1. That runs in
blocks of bounded size; the few undecided documents of each block are balanced
among each other in the same way, until a source has one block left. Its last
one or two documents are the landing: of the ways to take or leave them, the one
that changes the source's words least is chosen. What is then still missing or too much
is made up by exchanging taken documents of the block for others of a fitting size.

Null texts and texts without words have size 0 and add nothing to any total.
Null is a source of its own, after all others. Rows that repeat a ``doc_id`` are
drawn independently. An empty table gives an empty mix.
"""

from __future__ import annotations

import itertools
import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparktally.llm.shared import WORD, carried, read_table, saved

#: Documents balanced together.
BLOCK_DOCS = 4096
#: A document is taken at most so many times.
MOST_COPIES = 3
_UNSURE = 1e-9


def word_count() -> Column:
    return F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame) -> DataFrame:
    """Per source: source, source_size and target.

    Sources in code-point order, null last, weigh 1, 2, 3, 1, 2, ... and share the
    total size. A target stops at ``MOST_COPIES`` times the source's size and what
    is left goes to the others by weight. The sources that stop are those with the
    least size for their weight, so one pass in that order finds them all.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    order = Window.orderBy(F.col("source").asc_nulls_last())
    sources = sources.withColumn("weight", (F.row_number().over(order) - 1) % 3 + 1)
    limit = F.col("source_size") * MOST_COPIES
    rank = Window.orderBy(F.col("source_size") / F.col("weight"), F.col("source").asc_nulls_last())
    everything = rank.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    earlier, later = (rank.rowsBetween(*x) for x in ((Window.unboundedPreceding, -1), (0, Window.unboundedFollowing)))
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum(limit).over(earlier), F.lit(0))
    sources = sources.withColumn("share", left / F.sum("weight").over(later))
    stops = F.col("share") * F.col("weight") > limit
    # The first source that does not stop fixes the share of all that follow.
    fixed = F.first(F.when(~stops, F.col("share")), ignorenulls=True).over(everything)
    return sources.select("source", "source_size", F.least(limit.cast("double"), fixed * F.col("weight")).alias("target"))


def flight(chances: np.ndarray, sizes: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Move ``chances`` until at most two lie strictly between 0 and 1.

    Their sum, and their sum weighted by ``sizes``, stay the same.
    """
    chances = chances.copy()
    draws = rng.random(len(chances))
    active: list[int] = []
    for i in np.flatnonzero((chances > _UNSURE) & (chances < 1 - _UNSURE)).tolist():
        active.append(i)
        if len(active) == 3:
            a, b, c = sizes[active].tolist()
            move = (b - c, c - a, a - b) if a != b or b != c else (1.0, -1.0, 0.0)
            active = _step(chances, active, move, draws[i])
    return chances


def land(chances: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Decide on what :func:`flight` left so that the sum by size changes least."""
    active = np.flatnonzero((chances > _UNSURE) & (chances < 1 - _UNSURE))
    landed = np.round(chances)
    ways = np.array(list(itertools.product((0.0, 1.0), repeat=len(active))))
    off = np.abs((ways - chances[active]) @ np.column_stack([sizes[active], np.ones(len(active))]))
    landed[active] = ways[np.lexsort((off[:, 1], off[:, 0]))[0]]
    return landed


def exchange(landed: np.ndarray, free: np.ndarray, sizes: np.ndarray, missing: float, most: int = 50) -> np.ndarray:
    """``landed`` with some of the ``free`` documents taken instead of others, so that ``missing`` words are made up.

    Each exchange is the one that comes closest; the last one is the last to come closer.
    A document of no words stands on either side, so that one can also be added or left.
    """
    landed, sizes = np.append(landed, [1.0, 0.0]), np.append(sizes, [0.0, 0.0])
    free = np.append(free, [len(sizes) - 2, len(sizes) - 1])
    free = free[np.argsort(sizes[free], kind="stable")]
    for _ in range(most):
        out, into = free[landed[free] == 1], free[landed[free] == 0]
        after = np.searchsorted(sizes[into], sizes[out] + missing)
        partners = np.stack([into[np.clip(after - 1, 0, len(into) - 1)], into[np.clip(after, 0, len(into) - 1)]])
        left = missing - (sizes[partners] - sizes[out])
        side, i = np.unravel_index(np.abs(left).argmin(), left.shape)
        if abs(left[side, i]) >= abs(missing) - _UNSURE:
            break
        landed[out[i]], landed[partners[side, i]], missing = 0.0, 1.0, left[side, i]
    return landed[:-2]


def _step(chances: np.ndarray, active: list[int], move: tuple[float, ...], draw: float) -> list[int]:
    """Go along ``move`` or against it to where a chance is decided; the undecided ones."""
    now = chances[active].tolist()
    ahead = min((1 - p) / m if m > 0 else -p / m for p, m in zip(now, move) if m)
    back = min(p / m if m > 0 else (p - 1) / m for p, m in zip(now, move) if m)
    by = ahead if draw * (ahead + back) < back else -back
    left = []
    for i, p, m in zip(active, now, move):
        p += by * m
        chances[i] = 0.0 if p < _UNSURE else 1.0 if p > 1 - _UNSURE else p
        if _UNSURE <= p <= 1 - _UNSURE:
            left.append(i)
    return left


def mix(docs: DataFrame, seed: int = 7) -> DataFrame:
    """For each of ``docs`` (doc_id, source, text) the words that the mix takes of it.

    Returns doc_id, source, size, source_size, target, taken and copies. ``taken`` is
    ``copies`` times ``size``.
    """
    sizes = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("source").cast("string").alias("source"), word_count().alias("size"))
    sizes = saved(sizes, "sizes")
    targets = source_targets(sizes).withColumn("source_key", F.xxhash64(F.coalesce("source", F.lit("")), F.col("source").isNull()))
    rows = sizes.join(targets, sizes["source"].eqNullSafe(targets["source"])).drop(targets["source"])
    copies = F.when(F.col("source_size") > 0, F.least(F.col("target") / F.col("source_size"), F.lit(float(MOST_COPIES)))).otherwise(0.0)
    rows = rows.withColumns({"copies": F.floor(copies), "chance": copies - F.floor(copies)})

    most = sizes.groupBy("source").count().agg(F.max("count")).first()[0] or 0
    blocks, level, decided = -(-most // BLOCK_DOCS), 0, []
    while True:
        last = blocks <= 1
        rows = saved(_balanced(rows, max(blocks, 1), level, last, seed), "balanced")
        unsure = (F.col("chance") > 0) & (F.col("chance") < 1)
        decided.append(rows.where(~unsure))
        if last:
            break
        # A block leaves two documents at most.
        rows, blocks, level = rows.where(unsure), -(-2 * blocks // BLOCK_DOCS), level + 1
    result = decided[0]
    for more in decided[1:]:
        result = result.unionByName(more)
    copies = F.col("copies") + F.col("chance").cast("long")
    taken = (copies * F.col("size")).alias("taken")
    return result.select("doc_id", "source", "size", "source_size", "target", taken, copies.alias("copies"))


def _balanced(rows: DataFrame, blocks: int, level: int, last: bool, seed: int) -> DataFrame:
    def balance(group: pa.Table) -> pa.Table:
        group = group.sort_by([("doc_id", "ascending"), ("size", "ascending")])
        key = f"{seed} {level} {group['source_key'][0]} {group['block'][0]}"
        rng = np.random.default_rng(zlib.crc32(key.encode()))
        sizes = group["size"].to_numpy().astype(float)
        before = group["chance"].to_numpy()
        chances = flight(before, sizes, rng)
        if last:
            chances = land(chances, sizes)
            free = np.flatnonzero((before > _UNSURE) & (before < 1 - _UNSURE))
            chances = exchange(chances, free, sizes, float((before - chances) @ sizes))
        group = group.drop_columns("block")
        return group.set_column(group.schema.get_field_index("chance"), "chance", pa.array(chances, pa.float64()))

    block = F.pmod(F.xxhash64("doc_id", "size", F.lit(level)), F.lit(blocks))
    return rows.withColumn("block", block).groupBy("source_key", "block").applyInArrow(balance, rows.schema)


def mixed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Words that a mix of all sources takes of each document."""
    return mix(read_table(spark, sf_dir, "documents"))


def mix_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """``docs`` as often as the mix takes them, 0 to 3 times.

    Rows that share doc_id, source and size all take the rounded mean of their draws.
    """
    key = F.xxhash64("doc_id", F.isnull("doc_id"), "source", F.isnull("source"), "size").alias("mix_key")
    drawn = mix(docs).groupBy(key).agg(F.round(F.avg("copies")).cast("int").alias("mix_copies"))
    sized = carried(docs, "doc_id", "source", "text").withColumn("mix_size", word_count())
    own = F.xxhash64(F.col("doc_id").cast("long"), F.isnull("doc_id"), F.col("source").cast("string"), F.isnull("source"), "mix_size")
    mixed = sized.withColumn("mix_key", own).join(saved(drawn, "copies"), "mix_key")
    return mixed.withColumn("mix_copy", F.explode(F.array_repeat(F.lit(1), F.col("mix_copies")))).select("row.*")
