"""Quality rules over document statistics, weighed by boosted trees.

Every document gets counts of words, symbols, repeated lines and repeated windows
of words. Two fixed limits reject documents that are very short or mostly repeat
themselves. The others are judged by gradient-boosted trees over these statistics,
trained on labelled documents. More symbols, repeated lines or repeated words can
never raise a score, whatever the labels say.

Null and empty texts have no words and fail the first limit. Rows that repeat a
``doc_id`` are judged one by one. Without labels of both classes the trees keep
everything.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparktally.llm import boosted_trees
from sparktally.llm.shared import WORD, read_table, text_or_empty

STATISTICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
SYMBOLS = "#*$%&|<>"
#: Words in a window that counts as repeated.
WINDOW = 5
#: How the score may change with each feature of :func:`features`.
MONOTONE = np.array([0, 0, -1, -1, -1])
#: Labelled documents that the trees are trained on, at most.
TRAINING_DOCS = 20_000
#: Documents with a lower probability of being good go.
LEAST_SCORE = 0.5
_words = re.compile(WORD).findall
_has_word = re.compile(WORD).search


def repeated_words(words: list[str]) -> int:
    """Words that lie in a window of five that occurs twice or more."""
    if len(words) <= WINDOW:
        return 0
    numbers: dict[str, int] = {}
    codes = np.array([numbers.setdefault(w, len(numbers)) for w in words], np.int64)
    windows, size = codes, len(numbers)
    for i in range(1, WINDOW):
        # Pairs of a window so far and its next word, numbered anew so that they stay exact.
        windows = windows[:-1] * len(numbers) + codes[i:]
        size *= len(numbers)
        if size > 1 << 31:
            found, windows = np.unique(windows, return_inverse=True)
            size = len(found)
    _, number, count = np.unique(windows, return_inverse=True, return_counts=True)
    starts = np.flatnonzero(count[number] > 1)
    if not len(starts):
        return 0
    edges = np.zeros(len(words) + 1, np.int64)
    np.add.at(edges, starts, 1)
    np.add.at(edges, starts + WINDOW, -1)
    return int((edges.cumsum() > 0).sum())


def statistics(text: str) -> tuple[int, ...]:
    """The values of ``STATISTICS`` for a text."""
    words = _words(text)
    lines = [line for line in text.split("\n") if _has_word(line)]
    symbols = sum(map(text.count, SYMBOLS))
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), repeated_words(words)


def features(counts: np.ndarray) -> np.ndarray:
    """What the trees see: log of the length, mean word length, and rates of symbols and repetition."""
    words = np.maximum(counts[:, 0], 1)
    return np.column_stack([np.log1p(counts[:, 0]), counts[:, 1] / words, counts[:, 2] / words, counts[:, 3] / words, counts[:, 4] / words])


def base_failed(counts: np.ndarray) -> np.ndarray:
    return (counts[:, 0] < 10) | (100 * counts[:, 4] > 20 * counts[:, 0])


def document_statistics(docs: DataFrame, trees: boosted_trees.Trees | None = None) -> DataFrame:
    """Per document: doc_id and ``STATISTICS``; with ``trees`` also base_failed, kept and score."""
    schema = "doc_id long, " + ", ".join(f"{name} long" for name in STATISTICS)
    if trees is not None:
        schema += ", base_failed boolean, kept boolean, score double"

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = np.array([statistics(text.as_py()) for text in batch["text"]], np.int64).reshape(-1, len(STATISTICS))
            columns = [batch["doc_id"], *map(pa.array, counts.T)]
            if trees is not None:
                failed, score = base_failed(counts), trees.score(features(counts))
                columns += map(pa.array, (failed, ~failed & (score >= LEAST_SCORE), score))
            yield pa.RecordBatch.from_arrays(columns, [field.split()[0] for field in schema.split(", ")])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), text_or_empty()).mapInArrow(count, schema)


def train(docs: DataFrame, labels: DataFrame, most: int = TRAINING_DOCS) -> boosted_trees.Trees:
    """Trees for ``labels`` (doc_id, quality 0 or 1), from ``most`` labelled documents, picked by a hash."""
    known = labels.where("doc_id is not null and quality is not null").select("doc_id", "quality")
    # Bounded by ``most`` rows of two numbers.
    known = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(most).dropDuplicates(["doc_id"])
    chosen = docs.select("doc_id", "text").join(F.broadcast(known.select("doc_id")), "doc_id", "left_semi")
    rows = document_statistics(chosen).join(F.broadcast(known), "doc_id").orderBy("doc_id").limit(most).toArrow()
    counts = np.column_stack([rows[name].to_numpy() for name in STATISTICS]).reshape(-1, len(STATISTICS))
    return boosted_trees.fit(features(counts), rows["quality"].to_numpy().astype(float), MONOTONE)


def judged_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Statistics of every document and whether it is good enough to train on."""
    docs = read_table(spark, sf_dir, "documents")
    return document_statistics(docs, train(docs, read_table(spark, sf_dir, "labels")))
