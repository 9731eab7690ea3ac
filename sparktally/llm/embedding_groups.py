"""Near-duplicate embeddings, compared within the cells of spherical k-means.

Vectors are compared only under the same label. Each label's vectors are spread over
cells around directions that k-means finds on a bounded sample. A vector is at home in
the cell of the nearest direction, and a guest in every other cell whose home vectors
could be similar enough: if its cosines with the two directions a and b differ by more
than the longest distance of a link times |a - b|, no link can cross. Each home vector
therefore meets all its links in its own cell, and none is missed. Cells are
compared as products of blocks of bounded size, spread over tasks.

Vectors with a null label, that are null or empty, all zero, or hold null or
non-finite components are linked with nothing. Vectors of different length are not
compared. Equal vectors are compared once for all of them. Rows with a null ``vec_id``
are linked with nothing; a repeated ``vec_id`` counts as often as it occurs. An empty
table gives no rows.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparktally.llm.components import connected_components
from sparktally.llm.shared import read_table, saved

#: Vectors that the directions are fitted on, at most.
TRAINING_VECTORS = 20_000
#: Vectors a cell should hold, and cells over all labels, at most.
CELL_VECTORS, MOST_CELLS = 1024, 4096
#: Vectors in a block that one task compares with another, and those that it compares at once.
BLOCK, SLICE = 4096, 1024


def directions(vectors: np.ndarray, count: int, rounds: int = 12) -> np.ndarray:
    """``count`` unit vectors that the unit ``vectors`` gather around."""
    centres = vectors[np.random.default_rng(5).choice(len(vectors), count, replace=False)]
    for _ in range(rounds):
        nearest = (vectors @ centres.T).argmax(1)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, vectors)
        length = np.linalg.norm(sums, axis=1, keepdims=True)
        centres = np.where(length > 0, sums / np.maximum(length, 1e-300), centres)
    return centres


def visited_cells(vectors: np.ndarray, centres: np.ndarray, similarity: float) -> tuple[np.ndarray, np.ndarray]:
    """Home cell of each unit vector, and a table of the cells that it is in."""
    cosines = vectors @ centres.T
    home = cosines.argmax(1)
    apart = np.sqrt(np.maximum(2 - 2 * centres @ centres.T, 0))
    reach = math.sqrt(2 - 2 * similarity) * apart[home] + 1e-9
    return home, cosines[np.arange(len(home)), home][:, None] - cosines <= reach


def _unit_vectors(embeddings: DataFrame) -> DataFrame:
    """vec_id, space (label and length), class_id and unit vector as doubles; nulls where not comparable."""

    def units(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for vec_id, label, value in zip(*(batch[c].to_pylist() for c in ("vec_id", "label", "embedding"))):
                unit = None
                if vec_id is not None and label is not None and value and None not in value:
                    raw = np.array(value, np.float64)
                    if np.isfinite(raw).all() and raw.any():
                        unit = raw / np.abs(raw).max()
                        unit = (unit / np.linalg.norm(unit)).tobytes()
                space = None if unit is None else f"{len(unit) // 8} {label}"
                class_id = None if unit is None else hashlib.md5(space.encode() + unit).digest()
                rows.append((vec_id, space, class_id, unit))
            types = pa.int64(), pa.string(), pa.binary(), pa.binary()
            columns = [pa.array(c, t) for c, t in zip(zip(*rows) if rows else [()] * 4, types)]
            yield pa.RecordBatch.from_arrays(columns, ["vec_id", "space", "class_id", "unit"])

    columns = F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("string").alias("label"), F.col("embedding").cast("array<double>").alias("embedding")
    return embeddings.select(*columns).mapInArrow(units, "vec_id long, space string, class_id binary, unit binary")


def _as_matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    values = column.to_pylist()
    return np.frombuffer(b"".join(values), np.float64).reshape(len(values), -1)


def fit_cells(classes: DataFrame) -> dict[str, np.ndarray]:
    """Directions for each space that is too large for one cell."""
    total = classes.count()
    cell = max(CELL_VECTORS, -(-total // MOST_CELLS))
    large = {r["space"]: r["count"] for r in classes.groupBy("space").count().where(F.col("count") > cell).collect()}
    sample = classes.select("space", "unit", "node").where(F.col("space").isin(*large)) if large else classes.limit(0)
    sample = sample.orderBy(F.xxhash64("node"), "node").limit(TRAINING_VECTORS).select("space", "unit").toArrow()
    spaces, fitted = np.array(sample["space"].to_pylist()), {}
    for space, count in large.items():
        vectors = sample.filter(pa.array(spaces == space))["unit"]
        if len(vectors) > 1:
            fitted[space] = directions(_as_matrix(vectors), min(-(-count // cell), len(vectors)))
    return fitted


def _placed(classes: DataFrame, cells: dict[str, np.ndarray], similarity: float) -> DataFrame:
    """``classes`` once for each cell that they are in."""

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spaces = np.array(batch["space"].to_pylist(), object)
            for space in dict.fromkeys(spaces.tolist()):
                part = batch.filter(pa.array(spaces == space))
                rows, cell = np.arange(len(part)), np.zeros(len(part), np.int64)
                home = cell
                if space in cells:
                    home, table = visited_cells(_as_matrix(part["unit"]), cells[space], similarity)
                    rows, cell = np.nonzero(table)
                part = part.take(pa.array(rows))
                columns = [*part.columns, pa.array(cell.astype(np.int32)), pa.array(home[rows] == cell)]
                yield pa.RecordBatch.from_arrays(columns, ["space", "node", "copies", "unit", "cell", "home"])

    schema = "space string, node long, copies long, unit binary, cell int, home boolean"
    return classes.select("space", "node", "copies", "unit").mapInArrow(place, schema)


def block_links(left: np.ndarray, right: np.ndarray, a: np.ndarray, b: np.ndarray, copies: np.ndarray, similarity: float) -> tuple[np.ndarray, np.ndarray]:
    """Links of each vector of ``left`` (nodes ``a``) in ``right`` (nodes ``b``), and edges that join the linked nodes."""
    linked = (left @ right.T >= similarity) & (a[:, None] != b[None, :])
    counts = linked @ copies
    x, y = np.nonzero(linked)
    nodes, place = np.unique(np.concatenate([a[x], b[y]]), return_inverse=True)
    x, y = place[: len(x)], place[len(x) :]
    names = np.arange(len(nodes))
    while True:
        least = np.minimum(names[x], names[y])
        new = names.copy()
        np.minimum.at(new, x, least)
        np.minimum.at(new, y, least)
        new = new[new]
        if (new == names).all():
            return counts, np.column_stack([nodes, nodes[names]])
        names = new


def similar_groups(embeddings: DataFrame, similarity: float = 0.98) -> DataFrame:
    """For each of ``embeddings`` (vec_id, embedding, label): vec_id, n_links, component_id and kept.

    Vectors are linked if their cosine is at least ``similarity``.
    """
    vectors = saved(_unit_vectors(embeddings), "vectors")
    grouped = vectors.where("class_id is not null").groupBy("class_id")
    classes = grouped.agg(F.min("vec_id").alias("node"), F.count("*").alias("copies"), F.first("space").alias("space"), F.first("unit").alias("unit"))
    classes = saved(classes, "classes")
    placed = saved(_placed(classes, fit_cells(classes), similarity), "cells")

    # A cell's home vectors and all vectors in it are dealt into blocks of their own, as guests
    # can far outnumber those at home; each home block meets each block of the cell.
    sizes = {"home_blocks": F.count_if("home"), "blocks": F.count("*")}
    blocks = placed.groupBy("space", "cell").agg(*[F.ceil(n / BLOCK).cast("int").alias(name) for name, n in sizes.items()])
    dealt = placed.join(blocks.where("home_blocks > 0"), ["space", "cell"])

    def deal(rows: DataFrame, own: str, own_blocks: str, other: str, other_blocks: str) -> DataFrame:
        rows = rows.withColumn(own, F.pmod(F.xxhash64("node"), own_blocks).cast("int"))
        return rows.withColumn(other, F.explode(F.sequence(F.lit(0), F.col(other_blocks) - 1)))

    homes = deal(dealt.where("home"), "i", "home_blocks", "j", "blocks").withColumn("asks", F.lit(True))
    present = deal(dealt, "j", "blocks", "i", "home_blocks").withColumn("asks", F.lit(False))

    def compare(group: pa.Table) -> pa.Table:
        asks = group["asks"].to_numpy()
        left, right = group.filter(pa.array(asks)), group.filter(pa.array(~asks))
        nodes, counts, edges = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros((0, 2), np.int64)
        if len(left) and len(right):
            nodes = left["node"].to_numpy()
            a, b = _as_matrix(left["unit"]), _as_matrix(right["unit"])
            rest = right["node"].to_numpy(), right["copies"].to_numpy()
            slices = [slice(i, i + SLICE) for i in range(0, len(a), SLICE)]
            found = [block_links(a[s], b, nodes[s], *rest, similarity) for s in slices]
            counts, edges = map(np.concatenate, zip(*found))
        none = np.zeros(len(edges), np.int64)
        columns = np.concatenate([nodes, edges[:, 0]]), np.concatenate([nodes, edges[:, 1]]), np.concatenate([counts, none])
        return pa.table(dict(zip(("a", "b", "n"), map(pa.array, columns))))

    shape = ["space", "cell", "i", "j", "asks", "node", "copies", "unit"]
    both = homes.select(shape).unionByName(present.select(shape))
    found = saved(both.groupBy("space", "cell", "i", "j").applyInArrow(compare, "a long, b long, n long"), "links")

    counts = found.groupBy(F.col("a").alias("node")).agg(F.sum("n").alias("n"))
    groups = connected_components(found).withColumnRenamed("node", "member")
    of_class = classes.join(counts, "node", "left").join(groups, F.col("node") == F.col("member"), "left")
    links, component = F.coalesce("n", F.lit(0)) + F.col("copies") - 1, F.coalesce("component", "node")
    of_class = saved(of_class.select("class_id", links.alias("n_links"), component.alias("component_id")), "groups")
    result = vectors.select("vec_id", "class_id").join(of_class, "class_id", "left")
    result = result.select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"))
    return result.withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True)))


def grouped_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Links and groups of near-duplicate embeddings under each label."""
    return similar_groups(read_table(spark, sf_dir, "embeddings"))
