"""Allow and block URLs by pattern rules, running only the few regular expressions that could match.

Each rule names words that every URL it fits contains whole, or parts that it
contains anywhere. The rule is filed under the one of them that is rarest among
the URLs at hand. A URL looks up its own words and parts and tests only the rules
filed there. A rule without any is filed under the empty word, which every URL has.
"""

from __future__ import annotations

import itertools
import re
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
WORD = re.compile(r"[a-z0-9]+")


class Rule(NamedTuple):
    """``verdict`` for addresses (host and path) that ``pattern`` finds; of several, the highest ``level``, then the longest ``name`` wins."""

    name: str
    verdict: str
    level: int
    words: list[str]
    pattern: str
    parts: list[str] = []


def site_rule(verdict: str, site: str) -> Rule:
    """A rule for a host and all its subdomains, and for paths that start with the given one: ``example.org/news/``."""
    host, slash, rest = site.partition("/")
    whole = host + slash + rest[: len(rest) - len(re.search(r"[A-Za-z0-9]*$", rest)[0])]  # a path may go on after its last word
    return Rule(site, verdict, 1, WORD.findall(whole.lower()), rf"^([^/]*\.)?{_quoted(site)}")


def word_rule(verdict: str, words: str) -> Rule:
    """A rule for addresses with these whole words in a row, whatever stands between them: ``cheap pills``."""
    parts = WORD.findall(words.lower())
    return Rule(words, verdict, 0, parts, rf"(?i)(?<![a-z0-9]){'[^a-z0-9]+'.join(parts)}(?![a-z0-9])")


def _quoted(text: str) -> str:
    return "".join(c if c.isalnum() or c == "/" else f"\\{c}" for c in text)


def part_rule(verdict: str, part: str) -> Rule:
    """A rule for addresses with these letters anywhere, also inside a word: ``casino`` in ``bestcasinos``."""
    return Rule(part, verdict, 0, [], f"(?i){part}", [part])


def folder_rule(verdict: str, folder: str) -> Rule:
    """A rule for paths with this folder or file name, whatever its extension: ``/adclick/``."""
    return Rule(f"/{folder}/", verdict, 0, WORD.findall(folder), rf"(?i)^[^/]*/(.*/)?{_quoted(folder)}(\.[a-z0-9]+)?(/|$)")


def phrase_rules(verdict: str, words: str) -> list[Rule]:
    """Rules for these words in a row, the last one also as a plural, apart or spelled as one: ``free-bet``, ``freebets``."""
    *first, last = words.split()
    plural = last[:-1] + "ies" if re.search("[^aeiou]y$", last) else last + ("es" if re.search("(s|x|ch|sh)$", last) else "s")
    spellings = {mark.join([*first, x]) for x in (last, plural) for mark in (" ", "")}
    return [word_rule(verdict, x)._replace(name=words) for x in sorted(spellings)]


class Category(NamedTuple):
    """Unwanted sites: ``parts`` found anywhere, whole ``words``, phrases of one of ``firsts`` and one of ``seconds``, and ``folders`` of paths."""

    parts: str
    words: str
    firsts: str
    seconds: str
    folders: str = ""


#: Parts are letters that hardly any harmless word contains; words that others contain ("specialist", "alphabet") must stand alone.
CATEGORIES = {
    "gambling": Category(
        "casino roulette blackjack sportsbet baccarat bookmaker", "poker jackpot betting gambling bingo",
        "free online sport bonus mega lucky", "bet betting slot poker lottery jackpot wager spin", "betting",
    ),
    "pharmacy": Category(
        "viagra tramadol levitra kamagra sildenafil tadalafil", "cialis xanax valium phentermine",
        "cheap buy discount online generic order diet", "pill med drug pharmacy steroid",
    ),
    "adult": Category(
        "porn hentai xvideo sexcam camgirl", "xxx escort milf nsfw",
        "adult sex nude erotic", "x xxx video cam chat film movie dating girl pic tube", "xxx",
    ),
    "advertising": Category(
        "doubleclick adserver adservice popunder clickbank", "adclick adsystem adnetwork",
        "ad ads banner click popup", "track tracker tracking server exchange farm network click", "ads adclick adserver banners popup",
    ),
    "link spam": Category(
        "linkfarm spamfarm", "",
        "spam link seo backlink traffic", "farm exchange blast booster",
    ),
    "piracy": Category(
        "warez keygen", "torrent crackz",
        "free full cracked pirate", "torrent crack serial warez keygen", "torrents",
    ),
    "quick money": Category(
        "paydayloan", "",
        "payday instant easy fast quick", "loan cash money",
    ),
}


def category_rules(verdict: str = "block", categories: dict[str, Category] = CATEGORIES) -> list[Rule]:
    """The rules of all categories."""
    rules = []
    for c in categories.values():
        rules += [part_rule(verdict, x) for x in c.parts.split()] + [folder_rule(verdict, x) for x in c.folders.split()]
        phrases = [*c.words.split(), *map(" ".join, itertools.product(c.firsts.split(), c.seconds.split()))]
        rules += itertools.chain.from_iterable(phrase_rules(verdict, x) for x in phrases)
    return list({(r.name, r.pattern): r for r in rules}.values())


def address(url: Column) -> tuple[Column, Column]:
    """Host (A to Z in lower case) and path of a URL; both empty without ``://``."""
    parts = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    host, path = (F.coalesce(F.regexp_extract(url, parts, k), F.lit("")) for k in (1, 2))
    return F.translate(host, UPPER, LOWER), path


def judge_urls(pages: DataFrame, rules: list[Rule], otherwise: str = "allow", id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """Return id, ``host``, ``path``, ``rule`` (the winning rule's name, else null), ``level`` and ``verdict`` for every row.

    URLs that no rule fits, and null or empty ones, get ``otherwise``. If two
    winning rules are alike but for their verdicts, ``block`` beats ``allow``.
    """
    spark = pages.sparkSession
    host, path = address(F.col(url_col))
    pages = pages.select(F.col(id_col).alias("page_id"), host.alias("host"), path.alias("path"))
    whole = F.lower(F.concat("host", F.lit("/"), "path", F.lit("/")))
    words = F.split(whole, "[^a-z0-9]+")  # ends in an empty word
    parts = sorted({p for r in rules for p in r.parts})
    if parts:
        words = F.concat(words, F.filter(F.array(*map(F.lit, parts)), lambda p: F.contains(whole, p)))
    words = F.array_distinct(words)
    found = pages.select("host", "path").distinct().select("host", "path", F.explode(words).alias("word"))

    rows = spark.createDataFrame(rules, "name string, verdict string, level int, words array<string>, pattern string, parts array<string>").withColumn("words", F.concat("words", "parts"))
    choices = rows.withColumn("word", F.explode(F.when(F.size("words") > 0, F.col("words")).otherwise(F.array(F.lit("")))))
    counts = found.join(choices.select("word").distinct(), "word", "left_semi").groupBy("word").agg(F.count("*").alias("n"))
    filed = choices.join(counts, "word", "left").groupBy("name", "verdict", "level", "pattern")
    filed = filed.agg(F.min_by("word", F.struct(F.coalesce("n", F.lit(0)), "word")).alias("word"))

    fitting = found.join(filed, "word").where(F.expr("concat(host, path) rlike pattern"))
    best = fitting.groupBy("host", "path").agg(F.max(F.struct("level", F.length("name").alias("length"), "verdict", "name")).alias("best"))
    judged = pages.join(best, ["host", "path"], "left")
    return judged.select("page_id", "host", "path", F.col("best.name").alias("rule"), F.col("best.level").alias("level"), F.coalesce("best.verdict", F.lit(otherwise)).alias("verdict"))
