"""What each filter removes, and what it would have removed, in every order of the filters.

Which filters a document fails does not depend on their order. Documents are therefore
counted once by the set of filters that they fail, and the orders are worked out on these
few counts. A document goes at the first filter of the order that it fails: the minimum,
over the filters, of the filter's place in the order plus nothing where the document fails
it and infinity where it passes. This min-plus product of the table of sets with the table
of places gives the removal step of every set in every order, and the counts are then
added up at these steps.

Null texts count as empty, and a null ``part`` as an empty string. A copy is a document
whose text an earlier one has, by ``doc_id``, in the whole table. Documents with a null
``doc_id`` are neither copies nor earlier; of rows that share a doc_id and a text, all but
one count as copies. Documents without a label are neither good nor toxic; if labels
repeat a doc_id, any of them counts. An empty table gives no rows.
"""

from __future__ import annotations

import itertools
import string
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparktally.llm.shared import read_table, text_or_empty

_NEVER = 1 << 20
_COUNTS = ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley")
AUDIT = "part string, filter_order string, step int, " + ", ".join(f"{name} long" for name in _COUNTS)


def text_failures() -> dict[str, Column]:
    """Whether a document fails each filter that looks at its ``text`` and ``words`` alone."""
    capitals = F.length("text") - F.length(F.translate("text", string.ascii_uppercase, ""))
    return {
        "A": F.size("words") < 100,
        "B": 100 * F.size(F.array_distinct("words")) < 80 * F.size("words"),
        "C": 100 * capitals > 10 * F.length("text"),
        "D": F.col("text").rlike("[#$%&*|]"),
    }


def failure_counts(docs: DataFrame, labels: DataFrame, failures: Mapping[str, Column], copies: str = "E") -> DataFrame:
    """Documents, good ones and toxic ones by ``part`` and ``failed``, the set of filters that they fail.

    ``failed`` has a bit for each of ``failures`` in turn, and the last one for ``copies``.
    """
    words = F.filter(F.split("text", r"[\x20\x09-\x0D]+"), lambda word: word != "")
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("part", F.lit("")).alias("part"), text_or_empty())
    bits = [F.when(fails, 1 << i).otherwise(0) for i, fails in enumerate(failures.values())]
    failed = sum(bits[1:], bits[0]).alias("failed")
    texts = texts.withColumn("words", words).select("doc_id", "part", F.unhex(F.md5("text")).alias("digest"), failed)
    marked = labels.where("doc_id is not null").groupBy(F.col("doc_id").cast("long").alias("doc_id"))
    marked = marked.agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    known = texts.join(marked, "doc_id", "left")

    # Equal texts come down to a row for each part and label before they are looked at together.
    good, toxic = (F.coalesce(c, F.lit(False)).alias(c) for c in ("good", "toxic"))
    alike = known.groupBy("digest", "part", "failed", good, toxic, F.isnull("doc_id").alias("unnamed"))
    alike = alike.agg(F.count("*").alias("n"), F.min("doc_id").alias("first"))
    earliest = F.row_number().over(Window.partitionBy("digest").orderBy(F.col("first").asc_nulls_last())) == 1
    alike = alike.withColumn("own", F.when(F.col("unnamed"), F.col("n")).otherwise(earliest.cast("long")))
    cases = F.array(
        F.struct(F.col("failed"), F.col("own").alias("n")),
        F.struct((F.col("failed") + (1 << len(failures))).alias("failed"), (F.col("n") - F.col("own")).alias("n")),
    )
    cases = alike.select("part", "good", "toxic", F.inline(cases)).where("n > 0")
    of = lambda mark: F.sum(F.when(F.col(mark), F.col("n")).otherwise(0)).alias(mark)
    return cases.groupBy("part", "failed").agg(F.sum("n").alias("n"), of("good"), of("toxic"))


def removal_steps(sets: np.ndarray, orders: np.ndarray) -> np.ndarray:
    """Step at which each set of failed filters goes in each order, or ``_NEVER``.

    ``orders`` holds the filter at each step; its inverse holds each filter's step.
    """
    count = orders.shape[1]
    places = np.argsort(orders, axis=1)
    mask = np.where(sets[:, None] >> np.arange(count) & 1, 0, _NEVER)
    steps = np.full((len(sets), len(orders)), _NEVER)
    for i in range(count):
        np.minimum(steps, mask[:, i, None] + places[None, :, i], out=steps)
    return steps


def audit(sets: np.ndarray, counts: np.ndarray, orders: np.ndarray) -> np.ndarray:
    """The counts of ``_COUNTS`` for each order and step, from ``counts`` (all, good, toxic) of each set."""
    n_orders, n_filters = orders.shape
    steps = removal_steps(sets, orders)
    gone = np.zeros((3, n_orders, n_filters), np.int64)
    which, order = np.nonzero(steps < _NEVER)
    for total, weights in zip(gone, counts.T):
        np.add.at(total, (order, steps[which, order]), weights[which])
    removed, good, toxic = gone
    fails = (sets[:, None] >> np.arange(n_filters) & 1).T @ counts[:, 0]
    only = np.array([counts[sets == 1 << i, 0].sum() for i in range(n_filters)])
    by_filter = np.zeros(n_filters, np.int64)
    np.add.at(by_filter, orders, removed)
    kept = counts[:, 0].sum() - np.cumsum(removed, axis=1)
    return np.stack([kept, removed, fails[orders] - removed, only[orders], good, toxic, by_filter[orders]], 2)


def audit_filters(docs: DataFrame, labels: DataFrame, failures: Mapping[str, Column] | None = None, copies: str = "E") -> DataFrame:
    """For each part of ``docs`` (doc_id, text, part), order of the filters and step, what the step's filter does.

    Returns the documents ``kept`` after the step; those ``removed`` by it; ``redundant``
    ones, which fail its filter but went before; ``unique_fails``, which fail no other;
    ``good_lost`` and ``toxic_lost`` among the removed; and ``shapley``, the filter's
    removals summed over all orders. A further filter, ``copies``, fails copies.
    """
    failures = text_failures() if failures is None else failures
    names = [*failures, copies]
    orders = np.array(list(itertools.permutations(range(len(names)))))
    texts = ["".join(names[i] for i in order) for order in orders]

    def steps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                found = np.array([[s["failed"], s["n"], s["good"], s["toxic"]] for s in row["sets"]])
                table = audit(found[:, 0], found[:, 1:], orders).reshape(-1, len(_COUNTS))
                n = len(names)
                columns = [[row["part"]] * len(table), np.repeat(texts, n), np.tile(np.arange(1, n + 1, dtype=np.int32), len(texts)), *table.T]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], [f.split()[0] for f in AUDIT.split(", ")])

    # A part has at most one count for each set of filters.
    counts = failure_counts(docs, labels, failures, copies).groupBy("part")
    return counts.agg(F.collect_list(F.struct("failed", "n", "good", "toxic")).alias("sets")).mapInArrow(steps, AUDIT)


def audited_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How five filters of documents act on each language, in every order."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text", F.col("lang").alias("part"))
    return audit_filters(docs, read_table(spark, sf_dir, "labels"))
