"""Hard negatives for contrastive training: near an anchor, but of another label.

An anchor's positives are the rows of its own label that score highest with it. A
negative is hard for a positive if its score lies between two shares of the
positive's score, so the positives of an anchor ask for overlapping windows of one list.

The upper limits of these windows cut the scores into disjoint slots. Each block of rows
sends only its best few negatives of every slot, and these are combined to the best few
of all. A window then holds its own slot and all lower ones, so merging the slots from
the lowest up answers every window, and each score is worked out once for all of them.

Rows take no part if their label, vec_id or vector is null, the vector is empty or
holds a null or non-finite component (see :func:`sparktally.llm.vectors.whole_vectors`,
also on repeated ids). Vectors of different length are not compared. An anchor without
positives, or a positive without negatives, gives no rows, and so does an empty table.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparktally.llm.shared import read_table, saved
from sparktally.llm.vectors import as_matrix, best, block_pairs, narrowed, whole_vectors

#: Scores that a task works out at a time.
SLICE_SCORES = 4 << 20


def best_of_each_slot(scores: np.ndarray, ids: np.ndarray, limits: np.ndarray, least: np.ndarray, k: int) -> list[tuple]:
    """(rows, slot, columns) of the ``k`` best scores in each slot of each row.

    ``limits`` holds each row's upper limits in ascending order, filled up with infinity.
    A score is in the slot of the lowest limit that it does not exceed; below ``least``
    it is in none.
    """
    slots = (scores[:, :, None] > limits[:, None, :]).sum(2, dtype=np.int8) if limits.shape[1] else np.zeros(scores.shape, np.int8)
    slots[scores < least[:, None]] = -1
    found = []
    for slot in range(limits.shape[1]):
        real = np.isfinite(limits[:, slot])
        rows, columns = best(np.where((slots == slot) & real[:, None], scores, -np.inf), ids, k)
        found.append((rows, slot, columns))
    return found


def _slices(asking: int, asked: int) -> list[slice]:
    step = max(1, SLICE_SCORES // max(asked, 1))
    return [slice(i, i + step) for i in range(0, asking, step)]


def _positives(rows: DataFrame, anchors: DataFrame, count: int) -> DataFrame:
    """anchor_id, positive_id and positive_score of the best rows of each anchor's own label."""

    def compare(group: pa.Table) -> pa.Table:
        asks = group["asks"].to_numpy()
        left, right = group.filter(pa.array(asks)), group.filter(pa.array(~asks))
        a, b, ids, others = *narrowed(as_matrix(left["codes"]), as_matrix(right["codes"])), left["vec_id"].to_numpy(), right["vec_id"].to_numpy()
        found = [np.zeros((3, 0), np.int64)]
        for part in _slices(len(a), len(b)):
            scores = a[part] @ b.T
            scores[ids[part, None] == others] = -np.inf
            x, y = best(scores, others, count)
            found.append(np.stack([ids[part][x], others[y], scores[x, y].astype(np.int64)]))
        return pa.table(dict(zip(("anchor_id", "positive_id", "positive_score"), np.concatenate(found, 1))))

    space = F.concat_ws(" ", "dims", "label").alias("space")
    pairs = block_pairs(*(side.select("vec_id", "codes", "dims", space) for side in (anchors, rows)))
    found = pairs.applyInArrow(compare, "anchor_id long, positive_id long, positive_score long")
    order = Window.partitionBy("anchor_id").orderBy(F.desc("positive_score"), "positive_id")
    return found.withColumn("place", F.row_number().over(order)).where(F.col("place") <= count).drop("place")


def _slot_bests(rows: DataFrame, anchors: DataFrame, windows: DataFrame, count: int) -> DataFrame:
    """anchor_id, upper and ``found``: the best negatives of the slot below ``upper``, as (-score, id)."""

    def compare(group: pa.Table) -> pa.Table:
        asks = group["asks"].to_numpy()
        left, right = group.filter(pa.array(asks)), group.filter(pa.array(~asks))
        a, b, ids, others = *narrowed(as_matrix(left["codes"]), as_matrix(right["codes"])), left["vec_id"].to_numpy(), right["vec_id"].to_numpy()
        codes = pa.chunked_array([*left["label"].chunks, *right["label"].chunks]).combine_chunks().dictionary_encode().indices.to_numpy()
        own, other = codes[: len(a)], codes[len(a) :]
        uppers = left["uppers"].to_pylist()
        limits = np.full((len(a), max(map(len, uppers), default=0)), np.inf)
        for i, row in enumerate(uppers):
            limits[i, : len(row)] = row
        least = left["least"].to_numpy()
        found = [np.zeros((4, 0), np.int64)]
        for part in _slices(len(a), len(b)):
            scores = a[part] @ b.T
            scores[own[part, None] == other] = -np.inf
            for x, slot, y in best_of_each_slot(scores, others, limits[part], least[part], count):
                found.append(np.stack([ids[part][x], limits[part][x, slot].astype(np.int64), others[y], scores[x, y].astype(np.int64)]))
        return pa.table(dict(zip(("anchor_id", "upper", "negative_id", "score"), np.concatenate(found, 1))))

    asked = windows.groupBy("anchor_id").agg(F.sort_array(F.collect_set("upper")).alias("uppers"), F.min("lower").alias("least"))
    space = F.col("dims").cast("string").alias("space")
    asking = anchors.join(asked, F.col("vec_id") == F.col("anchor_id")).select("vec_id", "codes", "dims", "label", space, "uppers", "least")
    pairs = block_pairs(asking, rows.select("vec_id", "codes", "dims", "label", space))
    found = pairs.applyInArrow(compare, "anchor_id long, upper long, negative_id long, score long")
    order = Window.partitionBy("anchor_id", "upper").orderBy(F.desc("score"), "negative_id")
    found = found.withColumn("place", F.row_number().over(order)).where(F.col("place") <= count)
    return found.groupBy("anchor_id", "upper").agg(F.collect_list(F.struct((-F.col("score")).alias("order"), "negative_id")).alias("found"))


def hard_negatives(
    embeddings: DataFrame, anchor: Column, positives: int = 5, negatives: int = 3, low_percent: int = 50, high_percent: int = 95
) -> DataFrame:
    """The best ``negatives`` for each anchor and each of its ``positives``.

    ``embeddings`` has vec_id, embedding and label; ``anchor`` says of a vec_id whether it
    is an anchor. Scores are inner products of whole numbers. A negative scores from
    ``low_percent`` to ``high_percent`` of what the positive does. Returns anchor_id,
    positive_id, rank, negative_id, positive_score and negative_score.
    """
    rows = saved(whole_vectors(embeddings.where("label is not null"), F.col("label")), "vectors")
    anchors = rows.where(anchor)
    score = F.col("positive_score")
    upper, lower = F.floor(score * high_percent / 100), F.ceil(score * low_percent / 100)
    windows = saved(_positives(rows, anchors, positives).withColumns({"upper": upper, "lower": lower}).where("lower <= upper"), "windows")

    slots = _slot_bests(rows, anchors, windows, negatives)
    # A window's own slot and all lower ones: at most one slot for each positive.
    below = Window.partitionBy("anchor_id").orderBy("upper").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    merged = F.slice(F.array_sort(F.flatten(F.collect_set("found").over(below))), 1, negatives)
    answered = windows.join(slots, ["anchor_id", "upper"], "left").withColumn("found", merged)
    high_enough = F.filter("found", lambda x: -x["order"] >= F.col("lower"))
    answered = answered.select("anchor_id", "positive_id", "positive_score", F.posexplode(high_enough).alias("place", "negative"))
    negative = F.col("negative.negative_id"), (-F.col("negative.order")).alias("negative_score")
    return answered.select("anchor_id", "positive_id", (F.col("place") + 1).alias("rank"), negative[0], "positive_score", negative[1])


def mined_negatives(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Hard negatives for every fiftieth embedding.

    Every seventh row counts under the label after its own, as if it had been mislabelled.
    """
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return hard_negatives(read_table(spark, sf_dir, "embeddings").withColumn("label", label), F.col("vec_id") % 50 == 0)
