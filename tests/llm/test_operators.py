"""The corpus operators on small tables with nulls, repeated rows and clashing columns."""

import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from sparktally.llm import embedding_groups, mixing, near_duplicates, packing, personal_data, quality, secret_scan, token_store, toxicity, url_filter
from sparktally.llm.tokens import CachedEncoder, default_tokenizer, read_definition
from sparktally.plans.workspace import new_dir
from tests.conftest import tables

WORDS = " ".join(f"w{i}" for i in range(60))
# Made-up documents. Their last columns have names that operators use for their own.
ROWS = [
    (1, WORDS, "b", 1, 1),
    (2, WORDS + " end", "b", 2, 2),
    (3, WORDS.upper(), None, 3, 3),
    (4, None, "a", 4, 4),
    (5, "", "a", 5, 5),
    (6, "mail me: a.b@c.org or +1 (555) 010-9999", "a", 6, 6),
    (None, "no id " * 4, "c", 7, 7),
    (7, "same row", "c", 8, 8),
    (7, "same row", "c", 8, 8),
    (8, "long " * 9000, "c", 9, 9),
]
SCHEMA = "doc_id long, text string, source string, toxic int, size int"


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(ROWS, SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_token_store_round_trip(spark, docs, empty):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(read_definition(default_tokenizer()))
    path = new_dir(spark, "tokens")
    token_store.write_token_store(docs, path, default_tokenizer(), end_id=1)
    rows = token_store.document_checksums(token_store.read_token_store(spark, path)).orderBy("start").collect()
    start = 0
    for (doc_id, text, *_), row in zip(sorted(ROWS, key=lambda r: (r[0] is not None, r[0])), rows, strict=True):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        assert tuple(row) == (doc_id, start, len(ids), zlib.crc32(ids))
        start += len(ids)
    path = new_dir(spark, "tokens")
    token_store.write_token_store(empty, path, default_tokenizer(), end_id=1)
    assert token_store.read_token_store(spark, path).count() == 0


def test_packing_leaves_no_gaps(docs, empty):
    def packed(df):
        return packing.pack(packing.token_pieces(df, default_tokenizer(), 0, 2048), 2048).collect()

    rows = packed(docs)
    assert len({(r.sequence_id, r.offset) for r in rows}) == len(rows)
    for sequence in {r.sequence_id for r in rows}:
        at = 0
        for r in sorted((r for r in rows if r.sequence_id == sequence), key=lambda r: r.offset):
            assert r.offset == at
            at += r.length
        assert at <= 2048
    assert sum(r.doc_id == 7 for r in rows) == 2 and packed(empty) == []


def test_near_duplicates(docs, empty):
    groups = near_duplicates.near_duplicate_groups(docs, 85)
    found = {(r.doc_id, r.component_id, r.kept) for r in groups.collect()}
    assert found == {(1, 1, True), (2, 1, False), (3, 1, False), (None, None, True), *((i, i, True) for i in (4, 5, 6, 7, 8))}
    assert near_duplicates.near_duplicate_groups(empty).count() == 0


def test_each_text_of_a_repeated_id_finds_its_near_copies(spark):
    texts = [" ".join(f"{c}{i}" for i in range(60)) for c in "abc"]
    rows = [(1, text) for text in texts] + [(2 + i, text + " end") for i, text in enumerate(texts)] + [(9, "apart")]
    rows += [(None, "apart"), (None, texts[0])]
    groups = near_duplicates.near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string"), 85)
    assert {(r.doc_id, r.component_id) for r in groups.collect()} == {(1, 1), (2, 1), (3, 1), (4, 1), (9, 9), (None, None)}


def test_near_copies_of_one_text_have_few_keys(spark):
    # Made-up copies, each with a few words of its own.
    rng = np.random.default_rng(4)
    rows = []
    for doc_id in range(400):
        words = [f"w{i}" for i in range(300)]
        for place in rng.integers(0, 300, 6):
            words[place] = f"x{rng.integers(0, 20)}"
        rows.append((doc_id, " ".join(words)))
    bands = near_duplicates.bands_a_side(0.8)
    found = near_duplicates.sketches(spark.createDataFrame(rows, "doc_id long, text string"), bands).withColumnRenamed("doc_id", "node")
    of = {r.node: np.array(r.bands) for r in found.collect()}
    keys = {}
    for r in near_duplicates._keys(found, bands).collect():
        keys.setdefault(r.node, set()).add(r.key)
    for a in range(0, 400, 7):
        for b in range(a):
            same = of[a] == of[b]
            assert not (same[:bands].any() and same[bands:].any()) or keys[a] & keys[b]
    # Every two bands of a copy would give it bands * bands keys.
    assert sum(map(len, keys.values())) < bands * bands * len(rows) / 4


def test_no_text_of_a_repeated_id_is_lost(spark):
    texts = [" ".join(f"{c}{i}" for i in range(60)) for c in "abc"]
    rows = [(1, texts[0], "x"), (1, texts[1], "z"), (1, texts[1], "y"), (2, texts[0] + " end", "x"), (3, texts[2], "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    left = near_duplicates.drop_near_duplicates(spark, docs, "")
    assert {tuple(r) for r in left.collect()} == {rows[0], rows[2], rows[4]} and left.count() == 3


def test_token_ids_equal_those_of_whole_texts(spark):
    definition = read_definition(default_tokenizer())
    codec = CachedEncoder(definition)
    texts = [r.text or "" for r in spark.read.parquet(f"{tables('odd')}/documents.parquet").collect()]
    texts += ["<|endoftext|> a", "A<|EndOfText|>b,", "ΣΑΣ. É,é. É. é,", "I'M, it'S. x.y,z..", "", ". .,., a,b", "..a..b", "\t x\r\n y.\x0b", "3.5,7.A"]
    whole = codec.tokenizer.encode_batch(texts, add_special_tokens=False)
    assert list(codec.encode(pa.array(texts))) == [np.array(e.ids, codec.dtype).tobytes() for e in whole]


def test_similar_embeddings(spark):
    rng = np.random.default_rng(8)
    base = rng.normal(size=(40, 16))
    vectors = [v.tolist() for v in np.concatenate([base, base + rng.normal(scale=0.02, size=base.shape), base[:5]])]
    rows = [(i, v, i % 40 % 3) for i, v in enumerate(vectors)]
    odd = [(900, None, 1), (901, [], 1), (902, [0.0] * 16, 1), (903, [float("nan")] * 16, 1), (904, [None] * 16, 1), (905, vectors[0], None), (None, vectors[0], 0)]
    got = embedding_groups.similar_groups(spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, label int"))
    unit = np.array(vectors) / np.linalg.norm(vectors, axis=1, keepdims=True)
    labels = np.array([r[2] for r in rows])
    linked = (unit @ unit.T >= 0.98) & (labels[:, None] == labels)
    first = linked.argmax(1)
    while (first[first] != first).any():
        first = first[first]
    expected = {(i, int(linked[i].sum()) - 1, int(first[i]), first[i] == i) for i in range(len(rows))}
    assert {tuple(r) for r in got.collect()} == expected | {(i, 0, i, True) for i in range(900, 906)} | {(None, 0, None, True)}


def test_urls(spark):
    urls = ["http://a.example.org/en/12?q=1", "http://example.org/es/", "HTTPS://Shop.COM/de/x", "http://x.com/fr/", "http://notorg/", None, "no url", "http://my.cheap-pills.net/", "http://cheap-pillsx.net"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    rows = url_filter.filter_urls(pages, url_filter.SITE_RULES + url_filter.PHRASE_RULES).orderBy("page_id").collect()
    assert [r.rule for r in rows] == ["example.org/en/1", "example.org/es/", "com/de/", "com/fr/", None, None, None, None, None]
    assert [r.verdict for r in rows] == ["block", "block", "block", "allow", "allow", "allow", "allow", "block", "allow"]
    assert (rows[2].host, rows[2].path, rows[5].host) == ("shop.com", "/de/x", "")


def test_phrases_cover_each_kind_of_site(spark):
    # Made-up hosts.
    blocked = ["best-betting.net", "poker.site.net", "my-adult-videos.net", "sex-chat.net", "ads.shop.net", "pixel.tracking.net", "link-farm.net", "diet-pills.net"]
    clean = ["alphabets.net", "essex.net", "middlesex.net", "downloads.net", "soundtrack.net", "race-track.net", "adulthood.net", "pokerface.net", "better-homes.net", "pharmacy.net"]
    pages = spark.createDataFrame([(i, f"http://{host}/a") for i, host in enumerate(blocked + clean)], "page_id long, url string")
    rows = url_filter.filter_urls(pages, url_filter.SITE_RULES + url_filter.PHRASE_RULES)
    assert {r.host for r in rows.collect() if r.verdict == "block"} == set(blocked)


def test_ordinary_pages_with_ambiguous_words_are_spared(spark):
    # Made-up addresses.
    clean = ["a.net/order/tracking", "a.net/adult-education", "a.net/ford-escort-review", "a.net/gambling-help", "a.net/ads/old", "a.net/news/pills?x=casino"]
    blocked = ["a.net/CASINO", "a.net/x/Online-Casino/1", "A.net/free-bets", "TRACKING.net/a", "my-Adult.site.net"]
    pages = spark.createDataFrame([(i, f"http://{url}") for i, url in enumerate(clean + blocked)], "page_id long, url string")
    rows = url_filter.filter_urls(pages, url_filter.SITE_RULES + url_filter.PHRASE_RULES)
    assert {r.page_id for r in rows.collect() if r.verdict == "block"} == set(range(len(clean), len(clean + blocked)))
    assert url_filter.filter_urls(pages.limit(0), url_filter.SITE_RULES).count() == 0


def test_small_sources_meet_their_targets(spark):
    rows = mixing.mixed_documents(spark, tables("sf0.01"))
    sources = rows.groupBy("source").agg(F.first("target").alias("target"), F.sum("taken").alias("taken"), F.max("copies").alias("copies")).collect()
    assert all(abs(r.taken - r.target) <= 0.01 * r.target and r.copies <= 3 for r in sources) and len(sources) > 10


def test_personal_data_is_found_and_hidden(spark, docs, empty):
    spans = {r.doc_id: [tuple(s) for s in r.spans] for r in personal_data.find_personal_data(docs).collect()}
    assert spans[6] == [("email", 9, 18), ("phone", 22, 39)] and not any(v for k, v in spans.items() if k != 6)
    hidden = personal_data.hide_personal_data(spark, docs, "")
    assert hidden.schema == docs.schema and hidden.count() == len(ROWS)
    assert hidden.where("doc_id = 6").first().text == "mail me: [EMAIL] or [PHONE]"
    assert personal_data.find_personal_data(empty).count() == 0


def test_words_that_keep_company_with_one_person_are_hidden(spark):
    # Made-up address that one name is always used with, in ten different contexts.
    fill = ["alpha", "beta", "gamma", "delta", "omega", "sigma", "kappa", "theta", "lambda", "zeta"]
    rows = [(i, f"so the {w} wrote Zebulon x@y.org then {w} left") for i, w in enumerate(fill)]
    rows += [(100 + i, f"so the other text {i} then left and wrote") for i in range(90)]
    hidden = personal_data.hide_personal_data(spark, spark.createDataFrame(rows, "doc_id long, text string"), "")
    text = hidden.where("doc_id = 0").first().text
    assert "Zebulon" not in text and "[EMAIL]" in text and "then" in text


def test_words_that_give_a_person_away_are_hidden_in_every_text(spark):
    # Made-up address and name, used together in twelve texts and apart in others.
    rows = [(i, f"so the {'abcdefghijkl'[i] * 4} wrote Zebulon x@y.org then left") for i in range(12)]
    rows += [(20, "then ZEBULON left, " + "and so on " * 20 + "wrote x@y.org " + "and so on " * 20 + "to zebulon"), (21, "Zebulon left, Zebulons and zebulon@z.org too")]
    rows += [(100 + i, f"so the other text {i} then left and wrote") for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    texts = {r.doc_id: r.text for r in personal_data.hide_personal_data(spark, docs, "").collect()}
    assert "zebulon" not in " ".join(texts[i] for i in range(21) if i in texts).lower()
    assert re.fullmatch(r"(\[REVEALS\])? left, Zebulons and \[EMAIL\] too", texts[21])
    assert texts[100] == rows[14][1]
    spans = {r.doc_id: r.spans for r in personal_data.find_personal_data(docs).collect()}
    assert [rows[12][1][s.start : s.end] for s in spans[20]] == ["x@y.org", "ZEBULON", "zebulon"]


def test_first_and_last_words_of_a_text_count_as_near(spark):
    # Made-up address; the last word ends just where the search for near words does.
    rows = [(i, f"Zebulon {'abcdefghijkl'[i] * 4} x@y.org {'abcdefghijkl'[i] * 31} Quillon") for i in range(12)]
    rows += [(100 + i, f"so the other text {i} then left and wrote") for i in range(400)]
    hidden = personal_data.hide_personal_data(spark, spark.createDataFrame(rows, "doc_id long, text string"), "")
    text = hidden.where("doc_id = 0").first().text
    assert "Zebulon" not in text and "Quillon" not in text and "aaaa" in text


def test_mix_comes_near_its_targets(spark, docs, empty):
    rows = [(i, " ".join("w" * (1 + i % 50)), f"s{i % 4 if i % 3 else 0}") for i in range(6000)]
    mixed = mixing.mix(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
    total = sum(r.size for r in mixed)
    assert abs(sum({r.source: r.target for r in mixed}.values()) - total) < 1e-3
    for source in {r.source for r in mixed}:
        own = [r for r in mixed if r.source == source]
        assert abs(sum(r.taken for r in own) - own[0].target) <= 50 and all(r.taken <= 3 * r.size for r in own)
    assert mixing.mix(docs).count() == len(ROWS) and mixing.mix(empty).count() == 0
    assert mixing.mix_documents(spark, docs, "").schema == docs.schema


def test_texts_are_judged_row_by_row(spark, docs, empty):
    labels = spark.createDataFrame([(1, 1, 0), (None, 0, 1)], "doc_id long, quality int, toxic int")
    rows = quality.document_statistics(docs, quality.train(docs, labels)).collect()
    assert {r.doc_id for r in rows if r.kept} == {1, 2, 3} and len(rows) == len(ROWS)
    assert toxicity.grade(docs.select("text"), toxicity.train(docs, labels)).where("toxic").count() == 0
    assert secret_scan.find_secrets(docs).count() == len(ROWS)
    for none in (secret_scan.find_secrets(empty), quality.document_statistics(empty, quality.train(empty, labels))):
        assert none.count() == 0


def test_pipeline_keeps_clean_documents(spark, tmp_path):
    insults = "idiot moron clown scum"  # stands for toxic words
    rows = [(i, " ".join(f"t{i}x{k}" for k in range(30)) + (f" {insults}" if i % 5 == 0 else ""), "en", f"s{i % 2}", 0) for i in range(100)]
    rows.append((200, rows[1][1], "en", "s0", 0))
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, 1, int(i % 5 == 0)) for i in range(60)], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    clean = {i for i in range(100) if i % 5}
    for name, stage in corpus_pipeline.STAGES[:3]:
        docs = stage(spark, docs, str(tmp_path))
    assert {r.doc_id for r in docs.collect()} == clean and docs.count() == len(clean)
    assert set(re.findall(r"\w+", corpus_pipeline.run(spark, str(tmp_path)).columns[0])) == {"doc_id"}
