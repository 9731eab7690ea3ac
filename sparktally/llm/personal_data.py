"""Finding and hiding personal data, by form and by what it is mentioned with.

Four kinds have a known form: ``email``, ``ip``, ``card`` (payment cards) and
``phone``. Each distinct value found is a protected entity. Words that keep being
used next to one of them can give it away as well, so the corpus is asked how much:
the pointwise mutual information of word and entity, as a share of the information
that the entity itself carries. A word used near an entity in at least three
different contexts makes a span of kind

- ``reveals`` from a share of 0.8: it is generalised to a placeholder;
- ``identifies`` from a share of 0.95: it is removed.

As the share holds for the whole corpus, so do the spans: the word is found wherever
it stands, also far from the entity and in texts that do not hold it. A word that
gives several entities away counts by its largest share.

Copies of a text repeat their contexts and so count once as such.

Offsets are in code points, ends exclusive. Null and empty texts have no spans.
Rows that repeat a ``doc_id`` are treated one by one. Everything runs as DataFrame
operations. Texts are shuffled only where those with revealing words are too many to
broadcast a list of them.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparktally.llm.shared import carried, read_table, saved
from sparktally.llm.spans import SPANS, span_digest

KINDS = ("email", "ip", "card", "phone")
#: A match can only start where the run of characters before it starts, or right after
#: the match before; the possessive quantifiers then keep the search linear.
EMAIL = r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?:(?<![0-9])|\G)[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"[0-9](?:[ -]?[0-9])++"
PHONE = r"\+[0-9][ ().0-9-]+[0-9]"
WORDS = r"\p{L}{3,}+"
#: At most 255, leading zeros allowed.
_BYTE = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
#: Characters on each side of an entity in which words count as used with it.
NEAR = 40
LEAST_CONTEXTS = 3
REVEALS, IDENTIFIES = 0.8, 0.95
_FOUND = "array<struct<start:int, end:int, match:string>>"


def _digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


#: By kind: what a text with a match must hold, the pattern, and whether a match is valid.
FORMS: dict[str, tuple[str, str, Callable[[Column], Column]]] = {
    "email": ("@", EMAIL, lambda m: F.lit(True)),
    "ip": (".", IP, lambda m: m.rlike(rf"^{_BYTE}(?:\.{_BYTE}){{3}}$")),
    "card": ("", CARD, lambda m: F.length(_digits(m)).between(16, 19) & F.call_function("luhn_check", _digits(m))),
    "phone": ("+", PHONE, lambda m: F.length(_digits(m)).between(8, 15)),
}


def _located(text: Column, pattern: str, found: Column, valid: Callable[[Column], Column]) -> Column:
    """Where the matches ``found`` of ``pattern`` lie, from the lengths of what is between them."""
    between = F.slice(F.split(text, pattern, -1), 1, F.size(found))
    steps = F.zip_with(between, found, lambda gap, m: F.struct(F.length(gap).alias("gap"), m.alias("match")))
    start = F.struct(F.lit(0).alias("at"), F.lit(None).cast(_FOUND).alias("found"))
    start = start.withField("found", F.array().cast(_FOUND))

    def step(so_far: Column, x: Column) -> Column:
        begin = so_far["at"] + x["gap"]
        end = begin + F.length(x["match"])
        one = F.array(F.struct(begin.alias("start"), end.alias("end"), x["match"].alias("match")))
        kept = F.when(valid(x["match"]), F.concat(so_far["found"], one)).otherwise(so_far["found"])
        return F.struct(end.alias("at"), kept.alias("found"))

    return F.when(F.size(found) > 0, F.aggregate(steps, start, step, lambda x: x["found"])).otherwise(F.array().cast(_FOUND))


def with_entities(docs: DataFrame) -> DataFrame:
    """``docs`` with ``entities``: kind, start, end and match of each known form in ``text``."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    matches = {
        f"_{kind}": F.when(text.contains(must), F.regexp_extract_all(text, F.lit(pattern), 0)).otherwise(F.array().cast("array<string>"))
        for kind, (must, pattern, _) in FORMS.items()
    }
    docs = docs.withColumns(matches)
    located = {f"_{kind}": _located(text, pattern, F.col(f"_{kind}"), valid) for kind, (_, pattern, valid) in FORMS.items()}
    docs = docs.withColumns(located)

    def named(kind: str) -> Column:
        return F.transform(f"_{kind}", lambda x: F.struct(F.lit(kind).alias("kind"), x["start"], x["end"], x["match"]))

    return docs.withColumn("entities", F.concat(*map(named, KINDS))).drop(*matches)


def _mentions(text: Column, entities: Column) -> Column:
    """Per entity its hash, that of its context, and the words near it that are no part of one."""

    def words(first: Column, size: Column) -> Column:
        part = F.substring(text, first + 1, size)
        found = _located(part, WORDS, F.regexp_extract_all(part, F.lit(WORDS), 0), lambda m: F.lit(True))
        # A word at the outer edge may be cut, unless the text begins or ends there.
        begins = lambda w: (w["start"] > 0) | (first == 0)
        ends = lambda w: (w["end"] < size) | (w["end"] + first == F.length(text))
        whole = F.filter(found, lambda w: begins(w) & ends(w))
        return F.transform(
            whole, lambda w: F.struct(F.lower(w["match"]).alias("word"), (w["start"] + first).alias("start"), (w["end"] + first).alias("end"))
        )

    def mention(e: Column) -> Column:
        first = F.greatest(e["start"] - NEAR, F.lit(0))
        near = F.concat(words(first, e["start"] - first + 1), words(e["end"] - 1, F.lit(NEAR + 1)))
        apart = F.filter(near, lambda w: ~F.exists(entities, lambda o: (o["start"] < w["end"]) & (w["start"] < o["end"])))
        context = F.xxhash64(F.transform(apart, lambda w: w["word"]))
        return F.struct(F.xxhash64(e["kind"], F.lower(e["match"])).alias("entity"), context.alias("context"), apart.alias("words"))

    return F.transform(entities, mention)


def _row_key() -> Column:
    return F.xxhash64(F.col("doc_id").cast("string"), F.col("text").cast("string")).alias("row_key")


def _words(text: Column) -> Column:
    """The distinct words of ``text`` in lower case."""
    return F.array_distinct(F.transform(F.regexp_extract_all(text, F.lit(WORDS), F.lit(0)), lambda w: F.lower(w)))


def revealing_words(docs: DataFrame, mentions: DataFrame) -> DataFrame | None:
    """Per row_key of ``docs`` the words in it that give an entity away, with their kind; None if there are none.

    ``mentions`` has row_key, and entity, context and words of each mention.
    """
    near = mentions.select("row_key", "entity", "context", F.explode("words.word").alias("word"))
    contexts = near.groupBy("entity", "word", "context").agg(F.count_distinct("row_key").alias("n"))
    pairs = contexts.groupBy("entity", "word").agg(F.sum("n").alias("together"), F.count("*").alias("contexts"))
    pairs = saved(pairs.where(F.col("contexts") >= LEAST_CONTEXTS), "pairs")
    if pairs.isEmpty():
        return None
    # Counted before the join, which then sees each word once and not once for each text.
    words = docs.select(F.explode(_words(F.col("text"))).alias("word")).groupBy("word").agg(F.count("*").alias("with_word"))
    entities = mentions.groupBy("entity").agg(F.count_distinct("row_key").alias("with_entity"))
    total = F.lit(docs.count())
    known = F.log(total / F.col("with_entity"))
    shared = F.log(total * F.least("together", "with_word", "with_entity") / (F.col("with_word") * F.col("with_entity")))
    told = pairs.join(words, "word").join(entities, "entity").where(known > 0).withColumn("share", shared / known)
    kind = F.when(F.max("share") >= IDENTIFIES, "identifies").otherwise("reveals").alias("kind")
    told = saved(told.where(F.col("share") >= REVEALS).groupBy("word").agg(kind), "revealing")
    if told.isEmpty():
        return None
    held = docs.select(_row_key(), F.explode(_words(F.col("text"))).alias("word")).join(told, "word")
    return saved(held.groupBy("row_key").agg(F.collect_set(F.struct("word", "kind")).alias("told")), "held")


def _with_spans(docs: DataFrame, told: DataFrame | None) -> DataFrame:
    """``docs`` with ``spans``: entities by kind and start, then revealing words that are no part of one."""
    found = with_entities(docs)
    spans = F.transform("entities", lambda e: F.struct(e["kind"], e["start"], e["end"]))
    if told is None:
        return found.withColumn("spans", spans)
    found = found.withColumn("row_key", _row_key()).join(told, "row_key", "left")
    text = F.col("text").cast("string")
    is_told = lambda m: F.array_contains("told.word", F.lower(m))
    places = _located(text, WORDS, F.regexp_extract_all(text, F.lit(WORDS), F.lit(0)), is_told)
    apart = F.filter(places, lambda w: ~F.exists("entities", lambda e: (e["start"] < w["end"]) & (w["start"] < e["end"])))
    kind = lambda w: F.element_at(F.map_from_entries("told"), F.lower(w["match"]))
    more = F.transform(apart, lambda w: F.struct(kind(w).alias("kind"), w["start"], w["end"]))
    more = F.when(F.col("told").isNotNull(), more).otherwise(F.array().cast(SPANS))
    return found.withColumn("spans", F.concat(spans, more)).drop("told")


def _saved_mentions(docs: DataFrame) -> DataFrame:
    """The mentions of entities in ``docs``, one a row, with the row_key of their text."""
    found = with_entities(docs.select("doc_id", "text"))
    mentions = F.explode(_mentions(F.col("text"), F.col("entities"))).alias("m")
    return saved(found.select(_row_key(), mentions).select("row_key", "m.*"), "mentions")


def find_personal_data(docs: DataFrame) -> DataFrame:
    """For each of ``docs`` (doc_id, text): doc_id and spans."""
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return _with_spans(docs, revealing_words(docs, _saved_mentions(docs))).select("doc_id", "spans")


def hidden(text: Column, spans: Column) -> Column:
    """``text`` with each span replaced by its kind, or removed if it identifies; overlapping spans once."""
    ordered = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"], s["end"], s["kind"])))
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts"))

    def step(so_far: Column, s: Column) -> Column:
        name = F.when(s["kind"] == "identifies", "").otherwise(F.concat(F.lit("["), F.upper(s["kind"]), F.lit("]")))
        new = F.array(F.substring(text, so_far["at"] + 1, s["start"] - so_far["at"]), name)
        parts = F.when(s["start"] >= so_far["at"], F.concat(so_far["parts"], new)).otherwise(so_far["parts"])
        return F.struct(F.greatest(so_far["at"], s["end"]).alias("at"), parts.alias("parts"))

    finish = lambda x: F.concat(F.array_join(x["parts"], ""), F.substring(text, x["at"] + 1, F.length(text)))
    return F.when(F.size(spans) > 0, F.aggregate(ordered, start, step, finish)).otherwise(text)


def hide_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """``docs`` with personal data, and words that give it away, hidden in ``text``.

    A column ``n_chars`` follows the new text.
    """
    told = revealing_words(docs, _saved_mentions(docs))
    found = _with_spans(carried(docs, "doc_id", "text"), told)
    found = found.withColumn("text", hidden(F.col("text"), F.col("spans")))
    row = F.col("row").withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        row = row.withField("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return found.select(row.alias("row")).select("row.*")


def personal_data_in_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Personal data in every document: counts, a digest of the known forms, and all spans."""
    return span_digest(find_personal_data(read_table(spark, sf_dir, "documents")), KINDS)
