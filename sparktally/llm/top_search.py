"""Exact search for the highest inner products, by cover trees over queries and rows.

The upper levels of one tree are built from a bounded sample; every query and every row
then belongs to the cell of its nearest centre, and each cell's radii are measured over
all of them. Queries are first compared within their own cell. That gives each group of
queries a worst k-th score, and the group visits only those other cells whose centre and
radius allow a higher one. Where a cell's queries and rows meet, both are put into trees
and searched together in the same way (see :mod:`sparktally.llm.cover_tree`).

Vectors without any structure form a single cell, and every query is compared with every
row, in blocks of bounded size. The result is exact either way.

Rows take no part if their vec_id or vector is null, or the vector is empty or holds a null
or non-finite component (see :func:`sparktally.llm.vectors.whole_vectors`, also on repeated
ids). Vectors of different length are not compared. An empty table gives no rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparktally.llm.cover_tree import Node, Search, cover_tree, highest_products
from sparktally.llm.shared import read_table, saved
from sparktally.llm.vectors import as_matrix, block_pairs, narrowed, whole_vectors

#: Rows that the upper levels are built from, at most.
SAMPLE = 20_000
#: Rows that a cell should hold at least.
CELL_ROWS = 4096


def _cut(node: Node, least: float) -> list[np.ndarray]:
    """Centres of the nodes that are leaves or hold fewer than ``least`` rows."""
    if not node.children or len(node.rows) < least:
        return [node.centre]
    return [centre for child in node.children for centre in _cut(child, least)]


def cell_centres(rows: DataFrame) -> dict[int, np.ndarray]:
    """Centres of the cells for each length of vector; at most one for eight rows of the sample."""
    total = rows.count()
    sample = rows.select("dims", "codes").orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE).toArrow()
    least = CELL_ROWS * min(1, len(sample) / max(total, 1))
    centres = {}
    for dims in sample["dims"].unique().to_pylist():
        points = as_matrix(sample.filter(pa.compute.equal(sample["dims"], dims))["codes"])
        centres[dims] = np.stack(_cut(cover_tree(points), least))
    return centres


def _in_cells(rows: DataFrame, centres: dict[int, np.ndarray]) -> DataFrame:
    """``rows`` with their cell and their distance from its centre."""

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cells, distances = np.zeros(len(batch), np.int32), np.zeros(len(batch))
            dims = batch["dims"].to_numpy()
            for size in np.unique(dims):
                own = np.flatnonzero(dims == size)
                points = as_matrix(batch["codes"].take(pa.array(own)))
                # Vectors of a length that the sample lacks have one cell, around zero.
                middle = centres.get(int(size), np.zeros((1, size)))
                cells[own] = (np.square(middle).sum(1) - 2 * points @ middle.T).argmin(1)
                distances[own] = np.sqrt(np.square(points - middle[cells[own]]).sum(1))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(cells), pa.array(distances)], [*batch.schema.names, "cell", "distance"])

    columns = "vec_id long, codes array<int>, dims int, asks boolean, cell int, distance double"
    return rows.select("vec_id", "codes", "dims", "asks").mapInArrow(place, columns)


def _searched(asking: DataFrame, asked: DataFrame, k: int) -> DataFrame:
    """query_id, vec_id and score of the best rows in each pair of blocks; ``least`` is what a query must reach."""

    def search(group: pa.Table) -> pa.Table:
        asks = group["asks"].to_numpy()
        left, right = group.filter(pa.array(asks)), group.filter(pa.array(~asks))
        a, b = narrowed(as_matrix(left["codes"]), as_matrix(right["codes"]))
        found = Search(a, left["vec_id"].to_numpy(), b, right["vec_id"].to_numpy(), k, left["least"].to_numpy())
        found.run()
        x, y = np.nonzero(found.scores > -np.inf)
        columns = found.a_ids[x], found.ids[x, y], found.scores[x, y].astype(np.int64)
        return pa.table(dict(zip(("query_id", "vec_id", "score"), columns)))

    return block_pairs(asking, asked).applyInArrow(search, "query_id long, vec_id long, score long")


def _visits(queries: DataFrame, cells: DataFrame, centres: dict[int, np.ndarray]) -> DataFrame:
    """``queries`` once for each other cell that could hold a better row than their group's worst."""
    groups = queries.groupBy("dims", "cell").agg(F.max("distance").alias("reach"), F.min("least").alias("worst"))
    # One row for each cell.
    groups, found = groups.toPandas(), cells.toPandas()
    allowed = {}
    for dims, middle in centres.items():
        own, other = groups[groups.dims == dims], found[found.dims == dims]
        bounds = highest_products(middle[own.cell], own.reach.to_numpy(), middle[other.cell], other.radius.to_numpy())
        visits = (bounds >= own.worst.to_numpy()[:, None]) & (own.cell.to_numpy()[:, None] != other.cell.to_numpy())
        for cell, row in zip(own.cell, visits):
            allowed[dims, cell] = other.cell.to_numpy()[row].astype(np.int32)

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            visited = [allowed.get(key, []) for key in zip(batch["dims"].to_pylist(), batch["cell"].to_pylist())]
            rows = np.repeat(np.arange(len(batch)), list(map(len, visited)))
            batch = batch.drop_columns("cell").take(pa.array(rows))
            cells = pa.array(np.concatenate([np.zeros(0, np.int32), *visited]), pa.int32())
            yield pa.RecordBatch.from_arrays([*batch.columns, cells], [*batch.schema.names, "cell"])

    schema = "vec_id long, codes array<int>, dims int, least double, cell int"
    return queries.select("vec_id", "codes", "dims", "least", "cell").mapInArrow(spread, schema)


def top_scores(embeddings: DataFrame, query: Column, k: int = 5) -> DataFrame:
    """The ``k`` best rows for each query: query_id, rank, vec_id and score.

    ``embeddings`` has vec_id and embedding; ``query`` says of a vec_id whether it is a
    query. Its own row is no candidate. Scores are inner products of whole numbers.
    """
    rows = saved(whole_vectors(embeddings).withColumn("asks", query), "vectors")
    centres = cell_centres(rows)
    rows = saved(_in_cells(rows, centres), "cells").withColumn("space", F.concat_ws(" ", "dims", "cell"))
    queries = rows.where("asks").drop("asks")
    asked = rows.select("vec_id", "codes", "dims", "space")

    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")

    def ranked(found: DataFrame) -> DataFrame:
        return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)

    nothing = F.lit(float("-inf"))
    at_home = queries.withColumn("least", nothing).select("vec_id", "codes", "dims", "space", "least")
    found = saved(ranked(_searched(at_home, asked, k)), "home")
    if max(map(len, centres.values()), default=0) > 1:
        kth = found.where(F.col("rank") == k).select(F.col("query_id").alias("vec_id"), F.col("score").cast("double").alias("least"))
        queries = queries.join(kth, "vec_id", "left").withColumn("least", F.coalesce("least", nothing))
        queries = saved(queries.select("vec_id", "codes", "dims", "cell", "distance", "least"), "queries")
        away = _visits(queries, rows.groupBy("dims", "cell").agg(F.max("distance").alias("radius")), centres)
        away = away.withColumn("space", F.concat_ws(" ", "dims", "cell")).drop("cell")
        found = ranked(found.drop("rank").unionByName(_searched(away, asked, k)))
    return found.select("query_id", "rank", "vec_id", "score")


def searched_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The five best rows for every fiftieth embedding."""
    return top_scores(read_table(spark, sf_dir, "embeddings"), F.col("vec_id") % 50 == 0)
