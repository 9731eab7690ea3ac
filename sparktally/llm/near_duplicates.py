"""Near-duplicate documents by MinHash with tensored bands, confirmed on full sets.

A document is the set of its distinct windows of five words. Two small collections
of bands are computed, each band a few minimum hashes. A table key joins one band of
the first collection with one of the second, so ``m`` bands a side give ``m * m``
keys from ``2 * m`` bands: the square root of what separate keys would cost.

1. Documents with equal sets are one class, which its smallest ``doc_id`` stands for.
2. Classes that share a band on both sides get their keys. Each one is compared with
   the smallest class under the same key, on the full sets. Those that this leaves
   outside the largest group under a key are then compared with one more class in it.
3. Where a key still holds classes that these links leave apart, those are compared
   with each other as well, if their rarest windows allow it. No pair that shares a
   key and could join two groups is left out. Large groups of copies, joined in step
   2, cost no pairs, and neither do loose variants of one text.

A pair at the least similarity misses all keys with a chance below ``MISSED``; more
similar pairs practically never do.

Null texts and texts without words have an empty set and are linked with nothing;
shorter texts than five words are one window. Rows with a null ``doc_id`` stay apart;
rows that share a ``doc_id`` share its component. An empty table gives no rows.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparktally.llm.components import connected_components
from sparktally.llm.shared import read_table, saved, text_or_empty

#: Words in a shingle.
SHINGLE = 5
#: Minimum hashes in a band; a key has two bands.
BAND = 4
#: Chance that a pair at the least similarity shares no key.
MISSED = 5e-4
#: Times that classes are compared with the largest group under their keys.
ROUNDS = 2
_PRIME = np.uint64(0x9E3779B97F4A7C15)
_SLICE_ROWS = 500


def bands_a_side(similarity: float) -> int:
    """Bands in each collection so that a pair at ``similarity`` is missed with a chance below ``MISSED``."""
    return math.ceil(math.log(MISSED / 2) / math.log(1 - similarity**BAND))


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * _PRIME
    return x ^ (x >> np.uint64(29))


def shingle_sets(texts: pa.Array) -> Iterator[np.ndarray]:
    """The sorted distinct 64-bit shingles of each text."""
    lower = pc.ascii_lower(texts)
    spaced = pc.replace_substring_regex(lower, r"[\x09-\x0D]", " ")
    lists = pc.split_pattern(spaced, " ")
    coded = lists.flatten().dictionary_encode()
    distinct = coded.dictionary.to_numpy(zero_copy_only=False)
    hashes = pd.util.hash_array(distinct, categorize=False) if len(distinct) else np.zeros(0, np.uint64)
    real = np.array([w != "" for w in distinct], bool)
    codes = coded.indices.to_numpy()
    bounds = lists.offsets.to_numpy() - lists.offsets[0].as_py()
    for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        words = codes[a:b]
        words = hashes[words[real[words]]]
        size = min(SHINGLE, len(words))
        if not size:
            yield words
            continue
        windows = np.full(len(words) - size + 1, size, np.uint64)
        for i in range(size):
            windows = windows * _PRIME + words[i : len(words) - size + 1 + i]
        yield np.unique(_mixed(windows))


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows of ``batches``, few at a time, so that a worker holds few sets at once."""
    for batch in batches:
        yield from (batch.slice(first, _SLICE_ROWS) for first in range(0, len(batch), _SLICE_ROWS))


def sketches(docs: DataFrame, bands: int) -> DataFrame:
    """Per document: doc_id, n_shingles, set_id (null for an empty set) and the bands of both sides."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        factors = np.random.default_rng(11).integers(1, 1 << 63, 2 * bands * BAND, np.uint64) | np.uint64(1)
        for part in _slices(batches):
            sets = list(shingle_sets(part["text"]))
            sizes = np.array(list(map(len, sets)), np.int64)
            full = np.flatnonzero(sizes)
            both = [None] * len(sets)
            if len(full):
                flat, starts = np.concatenate(sets), (np.cumsum(sizes) - sizes)[full]
                least = np.stack([np.minimum.reduceat(flat * f, starts) for f in factors], 1).reshape(len(full), 2 * bands, BAND)
                band = np.zeros(least.shape[:2], np.uint64)
                for i in range(BAND):
                    band = _mixed(band * _PRIME + least[:, :, i])
                for row, values in zip(full.tolist(), band.view(np.int64)):
                    both[row] = values
            ids = list(map(_set_id, sets))
            columns = [part["doc_id"], pa.array(sizes), pa.array(ids, pa.binary()), pa.array(both, pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_shingles", "set_id", "bands"])

    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text_or_empty())
    return docs.mapInArrow(sketch, "doc_id long, n_shingles long, set_id binary, bands array<long>")


def _keys(classes: DataFrame, bands: int) -> DataFrame:
    """(key, node) for classes that share a band on both sides.

    A band goes by the smallest class that has it, and bands of one side with the same
    smallest class count as one. Near copies of one text mostly have the same few, so
    each gets a few keys, not one for every two of its bands. Classes that share a band
    on both sides still share a key. Copies in pairs are left with a single one.
    """
    numbered = classes.select("node", F.posexplode("bands").alias("i", "band"))
    # Most bands belong to one class alone; they go before anything else is worked out.
    several = numbered.groupBy("i", "band").agg(F.min("node").alias("first"), F.max("node").alias("last")).where("first <> last").drop("last")
    numbered = saved(numbered.join(several, ["i", "band"]), "bands")
    left, right = F.when(F.col("i") < bands, F.col("first")), F.when(F.col("i") >= bands, F.col("first"))
    sides = numbered.groupBy("node").agg(F.collect_set(left).alias("left"), F.collect_set(right).alias("right"))
    pairs = sides.select("node", F.explode("left").alias("l"), "right").select("node", "l", F.explode("right").alias("r"))
    return pairs.select(F.xxhash64("l", "r").alias("key"), "node")


def _set_id(shingles: np.ndarray) -> bytes | None:
    return hashlib.md5(shingles.tobytes()).digest() if len(shingles) else None


def _full_sets(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """(id, shingles) of the classes ``wanted`` (node, doc_id, set_id), from the text that has the class's set."""

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slices(batches):
            found = list(shingle_sets(batch["text"]))
            own = pa.array([_set_id(s) == set_id for s, set_id in zip(found, batch["set_id"].to_pylist())], pa.bool_())
            columns = [batch["node"], pa.array([s.view(np.int64) for s in found], pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays(columns, ["id", "shingles"]).filter(own)

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text_or_empty()).join(wanted, "doc_id")
    found = texts.select("node", "set_id", "text").mapInArrow(sets, "id long, shingles array<long>")
    return found if texts.groupBy("node").count().where("count > 1").isEmpty() else found.dropDuplicates(["id"])


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Those of ``pairs`` (a, b) whose full ``sets`` are similar enough."""

    def similar(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slices(batches):
            keep = []
            for x, y in zip(batch["x"], batch["y"]):
                x, y = x.values.to_numpy(), y.values.to_numpy()
                common = len(np.intersect1d(x, y, assume_unique=True))
                keep.append(100 * common >= percent * (len(x) + len(y) - common))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    both = pairs.join(sets.select(F.col("id").alias("a"), F.col("shingles").alias("x")), "a")
    both = both.join(sets.select(F.col("id").alias("b"), F.col("shingles").alias("y")), "b").select("a", "b", "x", "y")
    return both.mapInArrow(similar, "a long, b long")


def _with_largest_group(placed: DataFrame) -> DataFrame:
    """Pairs (a, b) of a class outside the largest group under its key and one in that group, from ``placed`` (key, node, group).

    Of groups of one size, that with the smallest name counts as the largest. So where
    each class is a group of its own, all meet the smallest one.
    """
    # Each key picks its own class of the group, so that a class with several keys meets several.
    one = F.min_by("node", F.xxhash64("key", "node")).alias("one")
    largest = placed.groupBy("key", "group").agg(F.count("*").alias("n"), one).groupBy("key")
    largest = largest.agg(F.max_by(F.struct("group", "one"), F.struct("n", F.bitwise_not("group"))).alias("l"), F.count("*").alias("groups")).where("groups > 1")
    pairs = placed.join(largest.select("key", F.col("l.group").alias("largest"), F.col("l.one").alias("one")), "key").where("group <> largest")
    return pairs.select(F.least("node", "one").alias("a"), F.greatest("node", "one").alias("b")).distinct()


def _apart(members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) of ``members`` (node, group) in different groups that can be similar enough.

    Put the shingles of every set in one order, the rarest first. If the first one that
    two sets share stands too far back in either, too few are left to share. So each
    set is looked up by its first shingles only, and edited copies of one text, whose
    own edits come first, do not meet unless they are close.
    """
    rows = members.join(sets.withColumnRenamed("id", "node"), "node")
    rows = rows.select("node", "group", F.size("shingles").alias("n"), F.explode("shingles").alias("shingle"))
    common = rows.groupBy("shingle").agg(F.count("*").alias("docs")).where("docs > 1")
    rows = rows.join(common, "shingle")
    mine = Window.partitionBy("node")
    # Shingles that no other set has come first; they were dropped by the join.
    place = F.col("n") - F.count("*").over(mine) + F.row_number().over(mine.orderBy("docs", "shingle"))
    rows = rows.withColumn("place", place).where(100 * (F.col("n") - F.col("place") + 1) >= percent * F.col("n"))
    rows = saved(rows.select("shingle", "node", "group", "n", "place"), "prefixes")

    # The largest group under a shingle needs no comparison within itself.
    largest = rows.groupBy("shingle", "group").count().groupBy("shingle")
    largest = largest.agg(F.max_by("group", F.struct("count", "group")).alias("largest"), F.count("*").alias("groups")).where("groups > 1")
    one = rows.join(largest, "shingle").where("group <> largest").select("shingle", F.col("node").alias("x"), F.col("group").alias("g"), "n", F.col("place").alias("i"))
    other = rows.toDF("shingle", "y", "h", "m", "j")
    shared = 1 + F.least(F.col("n") - F.col("i"), F.col("m") - F.col("j"))
    near = (100 + percent) * shared >= percent * (F.col("n") + F.col("m"))
    pairs = one.join(other, (one["shingle"] == other["shingle"]) & (F.col("g") != F.col("h")) & near)
    return pairs.select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")).distinct()


def _size_allows(percent: int) -> Column:
    """Sets of too different sizes cannot be similar enough."""
    return 100 * F.least("n", "m") >= percent * F.greatest("n", "m")


def near_duplicate_groups(docs: DataFrame, percent: int = 80) -> DataFrame:
    """For each of ``docs`` (doc_id, text): doc_id, n_shingles, component_id and kept.

    Documents are linked if they share at least ``percent`` of the windows that either
    has. ``component_id`` is the smallest doc_id reachable by links; ``kept`` marks it.
    """
    bands = bands_a_side(percent / 100)
    found = saved(sketches(docs, bands), "sketches")
    # Of each class the smallest doc_id stands for all.
    classes = found.where("set_id is not null and doc_id is not null").groupBy("set_id")
    classes = saved(classes.agg(F.min(F.struct("doc_id", "n_shingles", "bands")).alias("c")).select("set_id", "c.*"), "classes")
    # A doc_id with several texts can stand for several classes; only numbers tell them apart then.
    numbered = not classes.groupBy("doc_id").count().where("count > 1").isEmpty()
    if numbered:
        classes = saved(classes.withColumn("node", F.monotonically_increasing_id()), "classes")
    else:
        classes = classes.withColumn("node", F.col("doc_id"))
    keys = saved(_keys(classes, bands), "keys")
    sizes = classes.select("node", F.col("n_shingles").alias("n"))

    shared = keys.groupBy("key").agg(F.min("node").alias("a"), F.max("node").alias("b")).where("a <> b").select("key")
    placed = saved(keys.join(shared, "key").withColumn("group", F.col("node")), "placed")
    members = saved(placed.select("node").distinct(), "members")
    sets = saved(_full_sets(docs, classes.select("node", "doc_id", "set_id").join(members, "node")), "shingles")
    tried = links = None
    for _ in range(ROUNDS):
        pairs = _of_like_size(_with_largest_group(placed), sizes, percent)
        pairs = saved(pairs if tried is None else pairs.join(tried, ["a", "b"], "left_anti"), "pairs")
        near = saved(_confirmed(pairs, sets, percent), "links")
        tried, links = (pairs, near) if tried is None else (tried.unionByName(pairs), links.unionByName(near))
        placed = placed.drop("group").join(connected_components(links), "node", "left")
        placed = saved(placed.select("key", "node", F.coalesce("component", "node").alias("group")), "placed")
    split = placed.groupBy("key").agg(F.min("group").alias("x"), F.max("group").alias("y")).where("x <> y").select("key")
    members = placed.join(split, "key").select("node", "group").distinct()
    apart = _apart(members, sets, percent).join(tried, ["a", "b"], "left_anti")
    more = _confirmed(saved(apart, "pairs"), sets, percent)

    # Classes that hold texts of one doc_id belong together.
    same = found.where("set_id is not null and doc_id is not null").join(classes.select("set_id", F.col("node").alias("b")), "set_id")
    several = same.groupBy("doc_id").agg(F.min("b").alias("a"), F.max("b").alias("last")).where("a <> last").drop("last")
    repeated = same.select("doc_id", "b").join(saved(several, "several"), "doc_id").where("a <> b").select("a", "b")
    groups = connected_components(links.unionByName(more).unionByName(repeated))
    of_class = classes.join(groups, "node", "left").select("set_id", "doc_id", F.coalesce("component", "node").alias("component_id"))
    if numbered:
        of_class = saved(of_class, "groups")
        names = of_class.groupBy("component_id").agg(F.min("doc_id").alias("name"))
        of_class = of_class.join(names, "component_id").select("set_id", F.col("name").alias("component_id"))
    of_class = saved(of_class.select("set_id", "component_id"), "groups")
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id"))
    result = found.select("doc_id", "n_shingles", "set_id").join(of_class, "set_id", "left")
    result = result.select("doc_id", "n_shingles", component.alias("component_id"))
    return result.withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))


def _of_like_size(pairs: DataFrame, sizes: DataFrame, percent: int) -> DataFrame:
    pairs = pairs.join(sizes.select(F.col("node").alias("a"), "n"), "a")
    return pairs.join(sizes.select(F.col("node").alias("b"), F.col("n").alias("m")), "b").where(_size_allows(percent)).select("a", "b")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """``docs`` with one document of each group of near duplicates: that of the smallest doc_id.

    Where rows share that doc_id, each of their different texts stays once, in the row
    whose JSON form comes first. Rows with a null doc_id all stay.
    """
    groups = near_duplicate_groups(docs)
    gone = groups.where(~F.col("kept")).select(F.col("doc_id").alias("gone")).distinct()
    kept = docs.join(gone, docs["doc_id"] == gone["gone"], "left_anti")
    repeated = docs.groupBy("doc_id").count().where("doc_id is not null and count > 1").select(F.col("doc_id").alias("again"))
    if repeated.isEmpty():
        return kept
    row = F.struct(*docs.columns)
    once = kept.join(repeated, kept["doc_id"] == repeated["again"], "left_semi").groupBy(F.col("doc_id").alias("_id"), F.col("text").alias("_text"))
    once = once.agg(F.min_by(row, F.to_json(row, {"ignoreNullFields": "false"})).alias("row")).select("row.*")
    return kept.join(repeated, kept["doc_id"] == repeated["again"], "left_anti").unionByName(once)


def grouped_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of documents that share at least 85% of their windows of words."""
    return near_duplicate_groups(read_table(spark, sf_dir, "documents"), percent=85)
