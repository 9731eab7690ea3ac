"""Exact search and hard negatives against plain versions."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from sparktally.llm import hard_negatives, top_search, vectors
from sparktally.llm.cover_tree import Search, cover_tree

SCHEMA = "vec_id long, embedding array<float>, label int, score int, dims string"


def _table(kind: str) -> list[tuple]:
    """Made-up vectors: without any structure, or in tight groups with many equal scores."""
    rng = np.random.default_rng(3)
    points = rng.normal(size=(900, 8)) / 3
    if kind == "groups":
        points = np.round(points[rng.integers(0, 12, 900)] * 4 + rng.integers(0, 2, (900, 8)) / 256, 4)
    rows = [(i, p, i * i % 5) for i, p in enumerate(points.astype(np.float32).tolist())]
    rows += [(1000, None, 1), (1050, [], 1), (1100, [None] * 8, 1), (1150, [float("nan")] * 8, 1), (1200, [float("inf")] * 8, 1)]
    rows += [(None, rows[0][1], 0), (1250, rows[0][1], None), (1300, [1.0, 2.0], 3), (1350, [2.0, 1.0], 3), rows[0]]
    return [(*row, 1, "x") for row in rows]


def _scores(rows: list[tuple]) -> dict[int, tuple[np.ndarray, int]]:
    good = [r for r in rows if r[0] is not None and r[1] and all(x is not None and np.isfinite(x) for x in r[1])]
    return {r[0]: (np.floor(np.array(r[1], np.float32).astype(float) * 256).astype(int), r[2]) for r in good}


def _order(codes, own, among):
    """(-score, id) of ``among``, best first."""
    return sorted((-int(codes[own][0] @ codes[i][0]), i) for i in among if i != own and len(codes[i][0]) == len(codes[own][0]))


@pytest.fixture(params=["none", "groups"])
def kind(request):
    return request.param


def test_top_scores_equal_a_full_comparison(spark, kind, monkeypatch):
    monkeypatch.setattr(top_search, "CELL_ROWS", 100)
    monkeypatch.setattr(vectors, "BLOCK_NUMBERS", 2000)
    rows = _table(kind)
    df = spark.createDataFrame(rows, SCHEMA)
    codes = _scores(rows)
    expected = {(q, n + 1, i, -s) for q in codes if q % 50 == 0 for n, (s, i) in enumerate(_order(codes, q, codes)[:5])}
    assert {tuple(r) for r in top_search.top_scores(df, F.col("vec_id") % 50 == 0).collect()} == expected
    if kind == "groups":
        assert len(top_search.cell_centres(vectors.whole_vectors(df))[8]) > 5


def test_hard_negatives_equal_a_full_comparison(spark, kind, monkeypatch):
    monkeypatch.setattr(vectors, "BLOCK_NUMBERS", 2000)
    rows = _table(kind)
    codes = {i: c for i, c in _scores(rows).items() if c[1] is not None}
    expected = set()
    for a in (i for i in codes if i % 50 == 0):
        for s, p in _order(codes, a, [i for i in codes if codes[i][1] == codes[a][1]])[:5]:
            others = _order(codes, a, [i for i in codes if codes[i][1] != codes[a][1]])
            fitting = [(-n, i) for n, i in others if 50 * -s <= 100 * -n <= 95 * -s]
            expected |= {(a, p, k + 1, i, -s, n) for k, (n, i) in enumerate(fitting[:3])}
    got = hard_negatives.hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 50 == 0)
    assert {tuple(r) for r in got.collect()} == expected and len(expected) > 50


def test_empty_tables_give_no_rows(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert top_search.top_scores(none, F.lit(True)).collect() == []
    assert hard_negatives.hard_negatives(none, F.lit(True)).collect() == []


def test_trees_spare_comparisons():
    rng = np.random.default_rng(1)
    centres = rng.integers(-90, 90, (40, 16))
    points = (centres[rng.integers(0, 40, 4000)] + rng.integers(-2, 3, (4000, 16))).astype(float)
    ids = np.arange(4000)
    tree = cover_tree(points)
    assert sorted(np.concatenate([c.rows for c in tree.children])) == ids.tolist()
    search = Search(points[:400], ids[:400], points, ids, 5, np.full(400, -np.inf))
    search.run()
    scores = points[:400] @ points.T
    scores[ids[:400], ids[:400]] = -np.inf
    assert (search.scores == -np.sort(-scores, 1)[:, :5]).all()
    assert search.compared < scores.size / 4
