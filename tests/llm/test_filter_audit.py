"""The filter audit against filters that are applied one after the other."""

import itertools
import re

from sparktally.llm.filter_audit import audit_filters
from tests.conftest import tables


def _one_by_one(docs, labels):
    """Every count, by running each order of the filters over all documents."""
    first = {}
    for doc_id, text, _ in docs:
        if doc_id is not None:
            first[text or ""] = min(doc_id, first.get(text or "", doc_id))
    rows = []
    for doc_id, text, part in docs:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        fails = {
            "A": len(words) < 100,
            "B": 100 * len(set(words)) < 80 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 10 * len(text),
            "D": bool(re.search("[#$%&*|]", text)),
            "E": doc_id is not None and first[text] < doc_id,
        }
        rows.append((part or "", {f for f in fails if fails[f]}, *labels.get(doc_id, (0, 0))))
    found = {}
    for part in {r[0] for r in rows}:
        shapley = dict.fromkeys("ABCDE", 0)
        for order in itertools.permutations("ABCDE"):
            left = [r for r in rows if r[0] == part]
            for step, name in enumerate(order, 1):
                gone = [r for r in left if name in r[1]]
                left = [r for r in left if name not in r[1]]
                failing = [r for r in rows if r[0] == part and name in r[1]]
                shapley[name] += len(gone)
                counts = len(left), len(gone), len(failing) - len(gone), sum(r[1] == {name} for r in failing)
                found[part, "".join(order), step] = *counts, sum(r[2] == 1 for r in gone), sum(r[3] == 1 for r in gone)
        for key in [k for k in found if k[0] == part]:
            found[key] += (shapley[key[1][key[2] - 1]],)
    return {(*key, *counts) for key, counts in found.items()}


def test_audit_equals_filters_applied_in_turn(spark):
    folder = tables("odd")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    got = audit_filters(docs.withColumn("part", docs["lang"]), labels).collect()
    plain = [(r.doc_id, r.text, r.lang) for r in docs.collect()]
    assert {tuple(r) for r in got} == _one_by_one(plain, {r.doc_id: (r.quality, r.toxic) for r in labels.collect()})


def test_odd_rows(spark):
    long = " ".join(f"w{i}" for i in range(30000))
    rows = [(3, long, "en"), (1, long, "fr"), (3, None, None), (None, "", ""), (2, "", "en"), (5, "A|B", "en"), (None, "A|B", "en")]
    labels = [(3, 1, None), (None, 1, 1), (5, 0, 1)]
    # Columns that the audit uses for its own.
    docs = spark.createDataFrame([(*r, 1, "x") for r in rows], "doc_id long, text string, part string, failed int, words string")
    marks = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    assert {tuple(r) for r in audit_filters(docs, marks).collect()} == _one_by_one(rows, {i: (q, t) for i, q, t in labels if i})
    assert audit_filters(docs.limit(0), marks).count() == 0 and audit_filters(docs, marks.limit(0)).count() == 3 * 600
