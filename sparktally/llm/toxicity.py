"""Severity grades of toxic texts by ordinal regression.

The model is a cumulative-link one: a text's score is the sum of weights of the
telling words that it holds, and the chance of a grade above k is the logistic
function of the score less the k-th threshold. All thresholds share the weights.
The expected severity is the sum of these chances.

Labels say only whether a text is toxic. Its severity is graded by how many of the
words that tell toxic from clean texts it holds: grade 1 for the lower third of the
toxic texts, 2 for the middle and 3 for the upper third.

Null and empty texts hold no words and score like any text without telling words.
Rows that repeat a ``doc_id`` are graded one by one. Without labels of both classes
nothing is toxic. An empty table gives no rows.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparktally.llm.shared import carried, read_table, text_or_empty

GRADES = 3
#: Labelled documents that the model is trained on, at most.
TRAINING_DOCS = 20_000
#: Log-likelihood ratio (G squared) from which a word tells the classes apart; about 1 in
#: 100,000 words without a meaning reaches it.
CLEAR = 20.0
#: A word; texts are split by this both where words are learned and where they are looked up.
LETTERS = r"\p{L}+"
_letters = regex.compile(LETTERS).findall


@dataclass
class Severity:
    """Weight of each telling word, and the threshold below each grade."""

    weights: dict[str, float]
    thresholds: np.ndarray

    def chances(self, scores: np.ndarray) -> np.ndarray:
        """Chance of at least grade 1, 2, ... for each score."""
        return 1 / (1 + np.exp(self.thresholds - np.asarray(scores, float)[:, None]))

    def score(self, text: str) -> float:
        return sum(self.weights[w] for w in self.weights.keys() & _letters(text.lower()))


def telling_words(words: DataFrame, least_docs: int = 3) -> list[str]:
    """Words of ``words`` (doc_id, toxic, word) that toxic texts hold clearly more or less often."""
    totals = words.groupBy("toxic").agg(F.countDistinct("doc_id").alias("n")).collect()
    n = {row["toxic"]: row["n"] for row in totals}
    toxic, clean = n.get(1, 0), n.get(0, 0)
    if not toxic or not clean:
        return []
    counted = words.groupBy("word").agg(F.sum("toxic").alias("a"), F.count("*").alias("n")).where(F.col("n") >= least_docs)
    a, n, total = F.col("a"), F.col("n"), toxic + clean

    def term(seen: Column, all_with: Column, group: int) -> Column:
        return F.when(seen > 0, seen * F.log(seen * total / (all_with * group))).otherwise(0.0)

    cells = term(a, n, toxic) + term(n - a, n, clean) + term(toxic - a, total - n, toxic) + term(clean - n + a, total - n, clean)
    rows = counted.select("word", (2 * cells).alias("clear")).where(F.col("clear") >= CLEAR)
    # At most the words that several of the bounded number of training documents share.
    return [row["word"] for row in rows.orderBy(F.desc("clear"), "word").collect()]


def fit(held: np.ndarray, grades: np.ndarray, steps: int = 1000) -> tuple[np.ndarray, np.ndarray]:
    """:func:`fit_words` for a table of 0 and 1 with a row for each text and a column for each word."""
    return fit_words(*np.nonzero(held), held.shape[1], grades, steps)


def fit_words(
    row: np.ndarray, word: np.ndarray, words: int, grades: np.ndarray, steps: int = 1000, rate: float = 0.5, decay: float = 1e-5
) -> tuple[np.ndarray, np.ndarray]:
    """Weights of ``words`` words and ascending thresholds for texts and their grades, by gradient descent.

    Text ``row[i]`` holds word ``word[i]``, so that memory follows the words held and not
    their number times that of the texts. Each threshold gives a yes-or-no question, whether
    the grade is above it, and the weights answer all of them together. Equal texts are
    counted, not repeated.
    """
    # One bit for each word, then the grade.
    texts = np.zeros((len(grades), -(-words // 8) + 1), np.uint8)
    np.bitwise_or.at(texts, (row, word >> 3), (128 >> (word & 7)).astype(np.uint8))
    texts[:, -1] = grades
    _, first, counts = np.unique(texts.view(f"V{texts.shape[1]}").ravel(), return_index=True, return_counts=True)
    place = np.full(len(grades), -1)
    place[first] = np.arange(len(first))
    row, word = place[row], word[place[row] >= 0]
    row = row[row >= 0]
    order = np.lexsort((word, row))
    row, word, grades, share = row[order], word[order], grades[first], counts / counts.sum()
    weights, thresholds = np.zeros(words), np.arange(1.0, GRADES + 1)
    above = grades[:, None] > np.arange(GRADES)
    speed_w, speed_t = np.zeros_like(weights), np.zeros_like(thresholds)
    for _ in range(steps):
        scores = np.bincount(row, weights[word], len(grades))
        off = (1 / (1 + np.exp(thresholds - scores[:, None])) - above) * share[:, None]
        speed_w = 0.9 * speed_w - rate * (np.bincount(word, off.sum(1)[row], len(weights)) + decay * weights)
        speed_t = 0.9 * speed_t + rate * off.sum(0)
        weights, thresholds = weights + speed_w, np.maximum.accumulate(thresholds + speed_t)
    return weights, thresholds


def train(docs: DataFrame, labels: DataFrame, most: int = TRAINING_DOCS) -> Severity:
    """A model for ``labels`` (doc_id, toxic 0 or 1), from ``most`` labelled documents, picked by a hash."""
    known = labels.where("doc_id is not null and toxic is not null").select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    # Bounded by ``most`` rows of two numbers.
    known = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(most).dropDuplicates(["doc_id"])
    chosen = docs.select("doc_id", text_or_empty()).join(F.broadcast(known), "doc_id").dropDuplicates(["doc_id"])
    distinct = F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(LETTERS), 0))
    words = chosen.select("doc_id", "toxic", F.explode(distinct).alias("word"))
    telling = telling_words(words)
    if not telling:
        return Severity({}, np.full(GRADES, np.inf))
    held = F.array_intersect(distinct, F.split(F.lit(" ".join(telling)), " "))
    rows = chosen.select("doc_id", "toxic", held.alias("held")).orderBy("doc_id").toArrow()
    lists, toxic = rows["held"].combine_chunks(), rows["toxic"].to_numpy() == 1
    row = np.repeat(np.arange(len(lists)), pc.list_value_length(lists).to_numpy())
    word = pc.index_in(lists.flatten(), value_set=pa.array(telling, lists.type.value_type)).to_numpy()
    del rows, lists
    of_toxic = toxic[row]
    shares = [np.bincount(word[of], minlength=len(telling)) / n for of, n in ((of_toxic, toxic.sum()), (~of_toxic, (~toxic).sum()))]
    strength = np.bincount(row[(shares[0] > shares[1])[word]], minlength=len(toxic))
    bounds = np.quantile(strength[toxic], np.arange(1, GRADES) / GRADES)
    grades = np.where(toxic, 1 + np.searchsorted(bounds, strength, side="left"), 0)
    weights, thresholds = fit_words(row, word, len(telling), grades)
    return Severity(dict(zip(telling, weights.tolist())), thresholds)


def grade(docs: DataFrame, model: Severity) -> DataFrame:
    """``docs`` with toxic_score, severity (expected grade) and toxic (grade 1 or more is likelier than not)."""

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return texts.map(model.score).astype("float64")

    chances = [1 / (1 + F.exp(F.lit(float(t)) - F.col("toxic_score"))) for t in model.thresholds]
    return docs.withColumn("toxic_score", score(text_or_empty())).withColumns({"severity": sum(chances[1:], chances[0]), "toxic": chances[0] >= 0.5})


def graded_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Expected severity of every document, and whether it is clean enough to keep."""
    docs = read_table(spark, sf_dir, "documents")
    graded = grade(docs.select("doc_id", "text"), train(docs, read_table(spark, sf_dir, "labels")))
    return graded.select("doc_id", "severity", "toxic", (~F.col("toxic")).alias("kept"))


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """``docs`` without those that are likely toxic."""
    graded = grade(carried(docs, "text"), train(docs, read_table(spark, sf_dir, "labels")))
    return graded.where(~F.col("toxic")).select("row.*")
