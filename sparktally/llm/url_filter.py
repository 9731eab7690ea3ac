"""URL filtering by pattern rules, looked up by their rarest literal token.

A rule is one of two kinds:

- a site rule such as ``example.org/es/`` fits its host and all subdomains where
  the path starts with the rule's path; it allows or blocks, and the longest wins;
- a phrase rule such as ``online-casino`` blocks an address that no site rule fits, if
  the phrase stands between separators in it, in capitals or not. Words that say what a
  site is, but in a path only what a page is about, such as ``adult``, must stand in the
  host.

Every URL that a rule fits holds all complete tokens of the rule. The rule is
therefore filed under the one of them that the fewest URLs hold, and its regular
expression runs only on URLs with that token. Rules without a complete token run
on every URL. Tokens are looked up without regard to case. The index is a hash table in a constant, so that the whole lookup is
a projection: nothing is joined or shuffled.

A null URL, or one without ``://``, has an empty host and path; no rule fits it
and it is allowed. Repeated rows are judged alike.
"""

from __future__ import annotations

import json
import re
import zlib
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparktally.llm.shared import read_table

_SEPARATORS = "[^A-Za-z0-9]+"
_ENTRY = "struct<token:string, site:boolean, size:int, rule:string, verdict:string, pattern:string>"


@dataclass(frozen=True)
class Rule:
    text: str
    verdict: str = "block"
    site: bool = True
    host_only: bool = False

    @property
    def pattern(self) -> str:
        quoted = re.sub(r"([^A-Za-z0-9])", r"\\\1", self.text)
        if self.site:
            return rf"^([^/]*\.)?{quoted}"
        before = "^([^/]*[^/A-Za-z0-9])?" if self.host_only else "(^|[^A-Za-z0-9])"
        return rf"(?i){before}{quoted}([^A-Za-z0-9]|$)"

    @property
    def tokens(self) -> set[str]:
        """Tokens that stand whole in every address the rule fits."""
        found = re.split(_SEPARATORS, self.text.lower())
        return set(found[:-1] if self.site else found) - {""}


#: Site rules of the crawl.
SITE_RULES = (
    Rule("org/", "allow"),
    Rule("example.org/es/"),
    Rule("example.org/en/1"),
    Rule("com/fr/", "allow"),
    Rule("com/de/"),
)
#: Phrases that mark an address as one of a kind of site wherever they stand.
PHRASES = {
    "link farms and fraud": "link-farm link-exchange buy-links buy-backlinks payday-loan payday-loans quick-cash get-rich-quick free-money"
    " free-iphone make-money-fast replica-watches",
    "medicine shops": "diet-pills viagra cialis levitra kamagra buy-tramadol buy-xanax cheap-meds buy-meds",
    "gambling": "free-casino online-casino casino casinos sportsbet sportsbook sportsbooks bookmaker bookmakers bet365 slot-machines online-slots"
    " sports-bet free-bet free-bets online-bet live-bet bet-online",
    "adult sites": "porn porno pornos pornography xxx adults-only sexcam sexcams sex-cam sex-cams sex-chat sexchat hentai milf milfs nsfw camgirl"
    " camgirls cam-girls webcam-girls live-cams striptease onlyfans hardcore-sex",
    "advertising and tracking": "adserver adservers ad-server adservice adservices ad-service adclick adclicks ad-click adnetwork ad-network"
    " adsystem doubleclick popads popunder popunders pop-under banner-ads clicktrack clicktracker clicktracking click-track click-tracker"
    " click-tracking tracking-pixel pixel-track web-beacon",
}
#: Words that clean sites use in their paths as well; they count in the host alone. "track",
#: "bet" and "pharmacy" are common even there.
HOST_WORDS = (
    "spam backlinks pills tramadol xanax online-pharmacy bets betting gamble gambling poker roulette blackjack baccarat jackpot jackpots"
    " slot-machine wager wagers wagering adult sex sexy nude nudes erotic erotica escort escorts ads adtech adsense adwords tracker"
    " trackers tracking"
)
PHRASE_RULES = tuple(Rule(phrase, site=False) for phrases in PHRASES.values() for phrase in phrases.split())
PHRASE_RULES += tuple(Rule(word, site=False, host_only=True) for word in HOST_WORDS.split())


def with_host_and_path(pages: DataFrame) -> DataFrame:
    """``pages`` as page_id, host (A-Z lower-cased) and path."""
    part = lambda i: F.coalesce(F.regexp_extract("url", r"(?s)://([^/?#]*)([^?#]*)", i), F.lit(""))
    host = F.translate(part(1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return pages.select("page_id", host.alias("host"), part(2).alias("path"))


def _tokens(address: Column) -> Column:
    return F.array_distinct(F.split(F.lower(address), _SEPARATORS))


def rule_index(addresses: DataFrame, rules: tuple[Rule, ...]) -> tuple[Column, Column]:
    """The rules as a hash table of their rarest tokens, and those without a token."""
    wanted = sorted(set().union(*(rule.tokens for rule in rules)))
    known = F.array_intersect(_tokens(F.concat("host", "path")), F.array(*map(F.lit, wanted)).cast("array<string>"))
    # At most one row for each token of a rule.
    counts = dict(addresses.select(F.explode(known).alias("token")).groupBy("token").count().collect())
    table: list[list[dict]] = [[] for _ in range(2 * len(rules) + 1)]
    everywhere = []
    for rule in rules:
        token = min(rule.tokens, key=lambda t: (counts.get(t, 0), t), default=None)
        entry = dict(token=token, site=rule.site, size=len(rule.text), rule=rule.text, verdict=rule.verdict, pattern=rule.pattern)
        (everywhere if token is None else table[zlib.crc32(token.encode()) % len(table)]).append(entry)
    constant = lambda value, kind: F.from_json(F.lit(json.dumps(value)), kind)
    return constant(table, f"array<array<{_ENTRY}>>"), constant(everywhere, f"array<{_ENTRY}>")


def filter_urls(pages: DataFrame, rules: tuple[Rule, ...]) -> DataFrame:
    """Judge ``pages`` (page_id, url): page_id, host, path, rule, verdict and phrase.

    ``rule`` is the site rule that decided, ``phrase`` a phrase rule that fits.
    """
    addresses = with_host_and_path(pages)
    table, everywhere = rule_index(addresses, rules)
    address = F.concat("host", "path")

    def filed(token: Column) -> Column:
        slot = F.element_at(table, (F.crc32(token.cast("binary")) % F.size(table) + 1).cast("int"))
        return F.filter(slot, lambda entry: entry["token"] == token)

    candidates = F.concat(everywhere, F.flatten(F.transform(_tokens(address), filed)))
    fitting = F.filter(candidates, lambda entry: F.rlike(address, entry["pattern"]))
    longest = lambda site: F.array_max(
        F.transform(F.filter("fitting", lambda x: x["site"] == site), lambda x: F.struct(x["size"], x["rule"], x["verdict"]))
    )
    judged = addresses.withColumn("fitting", fitting).withColumns({"by_site": longest(True), "by_phrase": longest(False)})
    verdict = F.coalesce("by_site.verdict", "by_phrase.verdict", F.lit("allow"))
    return judged.select(
        "page_id", "host", "path", F.col("by_site.rule").alias("rule"), verdict.alias("verdict"), F.col("by_phrase.rule").alias("phrase")
    )


def judged_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Allow or block every crawled page by its address."""
    return filter_urls(read_table(spark, sf_dir, "pages"), SITE_RULES + PHRASE_RULES)
