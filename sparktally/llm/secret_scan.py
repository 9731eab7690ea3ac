"""Scanning texts for credentials.

Three kinds have a known form: ``assign`` (a value given to a name such as
``password``), ``access`` (cloud access keys) and ``hex`` (long hexadecimal
strings). Others give themselves away by looking random: over each run of
characters that keys are made of, a window slides along and the Shannon entropy of
its characters is kept up to date by counts, one character in and one out. Spans of
known forms and parts that an allow-list knows as harmless are cut out of the run
first. In what remains, windows above the limit for its character class make an
``entropy`` span.

Offsets are in code points, ends exclusive. Null and empty texts have no spans;
rows that repeat a ``doc_id`` are scanned one by one.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparktally.llm.shared import read_table, text_or_empty
from sparktally.llm.spans import SPANS, span_digest

KINDS = ("assign", "access", "hex")
ASSIGN = re.compile(r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
#: Runs that can be keys: long, of the usual characters.
CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{20,}")
WINDOW = 20
#: Bits a character that a window must exceed, by the narrowest class that holds the run.
#: Long compound words reach about 3.7; random letters of both cases mostly exceed 3.9.
CLASSES = (
    (re.compile(r"[0-9]+"), math.inf),
    (re.compile(r"[0-9a-fA-F]+"), 3.0),
    (re.compile(r"[A-Za-z_=-]+"), 3.75),
    (re.compile(r"[A-Za-z0-9]+"), 3.75),
    (re.compile(r"[A-Za-z0-9+/_=-]+"), 3.9),
)
#: Letters in the case of words: one letter, capitals, or words of at most 20 letters that may be
#: joined in camel case. Random letters of both cases hardly ever pass.
_SHORT = "(?:An|As|At|Be|By|Do|Id|If|In|Is|It|My|No|Of|On|Or|To|Up)(?![a-z])"
_WORDS = rf"(?:[A-Za-z]|[A-Z]{{2,19}}|(?:[a-z](?=[A-Z]))?(?:{_SHORT}|[A-Z]*[a-z]{{2,20}}(?![a-z]))+[A-Z]*)(?![A-Za-z])"
#: Random-looking runs of words and numbers, such as dates, slugs and names in code.
SLUG = re.compile(rf"[-_/=]*({_WORDS}|[0-9]+)([-_/=]+({_WORDS}|[0-9]+))*[-_/=]*")
#: Parts of runs that are no secrets: UUIDs, digests named as such, published sample keys, and
#: placeholders, each with the value that it names.
ALLOWED = re.compile(
    r"(?<![0-9a-fA-F])[0-9a-fA-F]{8}(?:-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}(?![0-9a-fA-F])"
    r"|(?<![A-Za-z0-9])(?i:sha\d*|md5)[-_=](?:[0-9a-fA-F]{32,128}(?![A-Za-z0-9+])|[A-Za-z0-9+/]{1,86}=*)"
    r"|(?<![A-Za-z0-9+/])[A-Za-z0-9+/]{30}EXAMPLEKEY"
    r"|(?<![A-Za-z0-9])(?=[A-Za-z0-9]*?(?i:example|placeholder|changeme|dummy|xxxx))[A-Za-z0-9]+(?:[-_=]+[A-Za-z0-9]+)?"
)
_PLOGP = [0.0] + [n * math.log2(n) for n in range(1, WINDOW + 1)]


def high_entropy(run: str, limit: float) -> Iterator[tuple[int, int]]:
    """Stretches of ``run`` covered by windows with more than ``limit`` bits a character."""
    counts: dict[str, int] = {}
    total, start, end = 0.0, None, 0
    for i, char in enumerate(run):
        n = counts.get(char, 0)
        counts[char] = n + 1
        total += _PLOGP[n + 1] - _PLOGP[n] if n < WINDOW else 0.0
        if i + 1 >= WINDOW:
            first = i + 1 - WINDOW
            if math.log2(WINDOW) - total / WINDOW > limit:
                if start is not None and first > end:
                    yield start, end
                    start = None
                start, end = first if start is None else start, i + 1
            n = counts[run[first]]
            counts[run[first]] = n - 1
            total += _PLOGP[n - 1] - _PLOGP[n]
    if start is not None:
        yield start, end


def remaining(start: int, end: int, taken: list[tuple[int, int]]) -> Iterator[tuple[int, int]]:
    """The parts of ``start`` to ``end`` outside all ``taken`` that are long enough for a window."""
    for a, b in sorted(taken):
        if a - start >= WINDOW:
            yield start, min(a, end)
        start = max(start, b)
        if end - start < WINDOW:
            return
    yield start, end


def secret_spans(text: str) -> list[tuple[str, int, int]]:
    """(kind, start, end) of the secrets in ``text``, by start, then kind."""
    found = []
    if "=" in text or ":" in text:
        found += [("assign", *m.span()) for m in ASSIGN.finditer(text) if m.end(1) - m.start(1) >= 6]
    if "AKIA" in text:
        found += [("access", *m.span()) for m in ACCESS.finditer(text)]
    found += [("hex", *m.span()) for m in HEX.finditer(text)]
    known = [(a, b) for _, a, b in found]
    for m in CANDIDATE.finditer(text):
        taken = [(a, b) for a, b in known if a < m.end() and m.start() < b]
        taken += [(m.start() + x.start(), m.start() + x.end()) for x in ALLOWED.finditer(m[0])]
        for start, end in remaining(*m.span(), taken):
            part = text[start:end]
            limit = next(limit for kind, limit in CLASSES if kind.fullmatch(part))
            if limit < math.inf and not SLUG.fullmatch(part):
                found += [("entropy", start + a, start + b) for a, b in high_entropy(part, limit)]
    order = {kind: i for i, kind in enumerate((*KINDS, "entropy"))}
    return sorted(found, key=lambda s: (s[1], order[s[0]]))


def find_secrets(docs: DataFrame) -> DataFrame:
    """For each of ``docs`` (doc_id, text): doc_id and spans."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        span = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])
        for batch in batches:
            spans = [[dict(zip(("kind", "start", "end"), s)) for s in secret_spans(text.as_py())] for text in batch["text"]]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(spans, pa.list_(span))], ["doc_id", "spans"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), text_or_empty()).mapInArrow(scan, f"doc_id long, spans {SPANS}")


def secrets_in_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Secrets in every document: counts, a digest of the known forms, and all spans."""
    return span_digest(find_secrets(read_table(spark, sf_dir, "documents")), KINDS)
