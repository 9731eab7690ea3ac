"""Corpus operators against plain Python versions, on tables with nulls and repeated rows."""

import hashlib
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from sparktally.llm import embedding_groups, mixing, near_duplicates, packing, personal_data, quality, secret_scan, toxicity, url_filter
from sparktally.llm.tokens import default_tokenizer, read_definition
from tests.conftest import tables

WORD = re.compile(r"[^\x20\x09-\x0D]+")


@pytest.fixture(scope="module")
def documents(spark):
    return spark.read.parquet(f"{tables('odd')}/documents.parquet").collect()


def by_text(rows):
    return sorted(map(tuple, rows), key=repr)


def test_near_duplicate_groups(spark, documents):
    def shingles(text):
        lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        words = WORD.findall(lower)
        return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()

    sets = [(d.doc_id, shingles(d.text)) for d in documents]
    name = {doc_id: doc_id for doc_id, _ in sets}
    known = [(doc_id, s) for doc_id, s in sets if doc_id is not None and s]
    links = 0
    for i, (a, x) in enumerate(known):
        for b, y in known[:i]:
            if a != b and 100 * min(len(x), len(y)) >= 85 * max(len(x), len(y)) and 100 * len(x & y) >= 85 * len(x | y):
                links += 1
                least, other = sorted((name[a], name[b]))
                name = {k: least if v == other else v for k, v in name.items()}
    expected = [(doc_id, len(s), name[doc_id], doc_id is None or name[doc_id] == doc_id) for doc_id, s in sets]
    got = near_duplicates.grouped_documents(spark, tables("odd")).select("doc_id", "n_shingles", "component_id", "kept")
    assert links and by_text(got.collect()) == by_text(expected)


def test_judged_addresses(spark):
    def judged(url):
        _, found, rest = (url or "").partition("://")
        host = re.split("[/?#]", rest)[0] if found else ""
        path = re.split("[?#]", rest[len(host) :])[0] if found else ""
        host = host.lower()
        fitting = []
        for rule in url_filter.SITE_RULES:
            site, _, start = rule.text.partition("/")
            if (host == site or host.endswith("." + site)) and path.startswith("/" + start):
                fitting.append((len(rule.text), rule.text, rule.verdict))
        if fitting:
            return host, path, *max(fitting)[1:]
        for rule in url_filter.PHRASE_RULES:
            place = (host if rule.host_only else host + path).lower()
            if re.search(f"(?<![a-z0-9]){re.escape(rule.text)}(?![a-z0-9])", place):
                return host, path, None, "block"
        return host, path, None, "allow"

    pages = spark.read.parquet(f"{tables('sf0.01')}/pages.parquet").unionByName(spark.read.parquet(f"{tables('odd')}/pages.parquet"))
    got = url_filter.filter_urls(pages, url_filter.SITE_RULES + url_filter.PHRASE_RULES)
    expected = [(p.page_id, *judged(p.url)) for p in pages.select("page_id", "url").collect()]
    assert by_text(got.select("page_id", "host", "path", "rule", "verdict").collect()) == by_text(expected)
    assert {row[4] for row in expected if row[3] is None} == {"allow", "block"}


def digest(spans):
    return hashlib.sha256(",".join(f"{kind}:{a}:{b}" for kind, a, b in spans).encode()).hexdigest()


def test_known_forms_of_personal_data(spark, documents):
    def digits(match):
        return [int(c) for c in match if c in "0123456789"]

    def luhn(match):
        number = digits(match)[::-1]
        return 16 <= len(number) <= 19 and (sum(number[::2]) + sum(sum(divmod(2 * d, 10)) for d in number[1::2])) % 10 == 0

    forms = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: max(map(int, m.split("."))) <= 255),
        "card": (r"[0-9]([\x20-]?[0-9])+", luhn),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 8 <= len(digits(m)) <= 15),
    }
    expected = []
    for d in documents:
        spans = [(kind, *m.span()) for kind, (form, valid) in forms.items() for m in re.finditer(form, d.text or "") if valid(m[0])]
        counts = Counter(kind for kind, *_ in spans)
        expected.append((d.doc_id, *(counts[kind] for kind in forms), digest(spans)))
    got = personal_data.personal_data_in_documents(spark, tables("odd"))
    assert by_text(got.select("doc_id", "n_email", "n_ip", "n_card", "n_phone", "base_sha256").collect()) == by_text(expected)
    assert all(sum(row[i] for row in expected) for i in range(1, 5))


def test_known_forms_of_secrets(spark, documents):
    assign = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
    forms = {"assign": (assign, 2, 6), "access": (re.compile("AKIA[A-Z0-9]+"), 0, 20), "hex": (re.compile("[0-9a-f]+"), 0, 24)}
    expected = []
    for d in documents:
        found = [(kind, *m.span()) for kind, (form, group, least) in forms.items() for m in form.finditer(d.text or "") if len(m[group]) >= least]
        counts = Counter(kind for kind, *_ in found)
        expected.append((d.doc_id, *(counts[kind] for kind in forms), digest(sorted(found, key=lambda s: (s[1], list(forms).index(s[0]))))))
    got = secret_scan.secrets_in_documents(spark, tables("odd"))
    assert by_text(got.select("doc_id", "n_assign", "n_access", "n_hex", "base_sha256").collect()) == by_text(expected)
    assert sum(sum(row[1:4]) for row in expected)


def test_document_statistics(spark, documents):
    expected = []
    for d in documents:
        text = d.text or ""
        words = WORD.findall(text)
        windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
        often = Counter(windows)
        repeated = len({i + k for i, window in enumerate(windows) if often[window] > 1 for k in range(5)})
        lines = [line for line in text.split("\n") if WORD.search(line)]
        symbols = len(re.findall(r"[#*$%&|<>]", text))
        failed = len(words) < 10 or 100 * repeated > 20 * len(words)
        expected.append((d.doc_id, len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), repeated, failed))
    got = quality.judged_documents(spark, tables("odd"))
    columns = "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"
    assert by_text(got.select(*columns).collect()) == by_text(expected)
    assert got.where("base_failed and kept").count() == 0


def test_packed_pieces(spark, documents):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(read_definition(default_tokenizer()))
    expected = []
    for d in documents:
        ids = np.array([*tokenizer.encode(d.text or "", add_special_tokens=False).ids, 0], "<u4")
        for piece, start in enumerate(range(0, len(ids), 2048)):
            part = ids[start : start + 2048]
            expected.append((d.doc_id, piece, start, len(part), zlib.crc32(part)))
    rows = packing.packed_sequences(spark, tables("odd")).collect()
    assert by_text((r.doc_id, r.piece, r.start, r.length, r.ids_crc32) for r in rows) == by_text(expected)
    sequences = {}
    for r in sorted(rows, key=lambda r: r.offset):
        assert r.offset == sequences.get(r.sequence_id, 0)
        sequences[r.sequence_id] = r.offset + r.length
    assert max(sequences.values()) <= 2048


def test_similar_embeddings_over_several_cells_and_blocks(spark, monkeypatch):
    monkeypatch.setattr(embedding_groups, "CELL_VECTORS", 60)
    monkeypatch.setattr(embedding_groups, "BLOCK", 50)
    rng = np.random.default_rng(9)
    centres = rng.normal(size=(8, 12))
    vectors = centres[rng.integers(0, 8, 700)] + rng.normal(scale=0.12, size=(700, 12))
    vectors[650:] = vectors[:50]
    labels = np.where(np.arange(700) % 9, 1, 2)
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    linked = (unit @ unit.T >= 0.98) & (labels[:, None] == labels)
    name = np.arange(700)
    while (least := np.where(linked, name, 700).min(1)).tolist() != name.tolist():
        name = least
    docs = spark.createDataFrame([(i, v.tolist(), int(label)) for i, (v, label) in enumerate(zip(vectors, labels))], "vec_id long, embedding array<double>, label int")
    expected = [(i, int(linked[i].sum()) - 1, int(name[i]), bool(name[i] == i)) for i in range(700)]
    assert 700 < linked.sum() - 700 and len(set(name.tolist())) > 8
    assert by_text(embedding_groups.similar_groups(docs).collect()) == by_text(expected)
    assert embedding_groups.similar_groups(docs.limit(0)).count() == 0


def test_targets_of_a_mix(spark, documents):
    sizes = Counter()
    for d in documents:
        sizes[d.source] += len(WORD.findall(d.text or ""))
    weights = {source: 1 + i % 3 for i, source in enumerate(sorted(sizes, key=lambda s: (s is None, s or "")))}
    targets, left, excess = {}, dict(weights), True
    while excess:
        rest = sum(sizes.values()) - sum(targets.values())
        shares = {source: rest * weight / sum(left.values()) for source, weight in left.items()}
        excess = {source: 3.0 * sizes[source] for source, share in shares.items() if share > 3 * sizes[source]}
        targets |= excess or shares
        left = {source: weight for source, weight in left.items() if source not in excess}
    rows = mixing.mixed_documents(spark, tables("odd")).collect()
    assert by_text((r.doc_id, r.size) for r in rows) == by_text((d.doc_id, len(WORD.findall(d.text or ""))) for d in documents)
    assert {r.source for r in rows} == set(sizes)
    for r in rows:
        assert r.source_size == sizes[r.source] and r.target == pytest.approx(targets[r.source]) and 0 <= r.taken <= 3 * r.size


def test_toxicity_of_documents_held_out(spark):
    docs, labels = (spark.read.parquet(f"{tables('sf0.1')}/{name}.parquet") for name in ("documents", "labels"))
    half = F.pmod(F.xxhash64("doc_id", F.lit("half")), F.lit(2))
    model = toxicity.train(docs, labels.where(half == 0))
    unseen = docs.select("doc_id", "text").join(labels.where(half == 1).select("doc_id", F.col("toxic").alias("label")), "doc_id")
    counts = {(r.label, r.toxic): r["count"] for r in toxicity.grade(unseen, model).groupBy("label", "toxic").count().collect()}
    assert counts[1, True] >= 0.75 * (counts[1, True] + counts.get((1, False), 0))
    assert counts.get((0, True), 0) <= 0.01 * counts[0, False]
