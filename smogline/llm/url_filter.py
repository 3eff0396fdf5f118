"""Allows or blocks URLs by rules that a token index picks out.

A rule is a regular expression with the tokens that every URL it fits must hold.
Each rule is filed under the one of its tokens that is rarest among the URLs at
hand. A URL fetches the rules filed under its own tokens, and only those
expressions run, so the work per URL hardly grows with the number of rules.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from smogline.sources.tables import read_table

ALLOW, BLOCK = "allow", "block"


@dataclass(frozen=True)
class SiteRule:
    """A verdict for a host, its subdomains and all paths that start with ``path``."""

    verdict: str
    host: str
    path: str

    @property
    def name(self) -> str:
        return self.host + self.path

    @property
    def pattern(self) -> str:
        return rf"^([^/]*\.)?\Q{self.name}\E"

    @property
    def tokens(self) -> list[str]:
        # The last letters of a path may go on in the URL; all other tokens are whole.
        return re.findall(r"[a-z0-9]+(?=[^a-z0-9])", self.name.lower() + ("" if self.path else "/"))


@dataclass(frozen=True)
class PatternRule:
    """Blocks URLs whose lower-cased text fits ``pattern``, all of which hold ``tokens`` as whole words."""

    pattern: str
    tokens: tuple[str, ...]


SITE_RULES = (
    SiteRule(ALLOW, "com", "/"),
    SiteRule(BLOCK, "example.com", "/en/"),
    SiteRule(ALLOW, "www.example.com", "/en/"),
    SiteRule(BLOCK, "net", "/es/"),
    SiteRule(BLOCK, "net", "/fr/"),
)

#: Gambling, adult and scam sites that name what they are in the host or path.
PATTERN_RULES = (
    PatternRule(r"\bcasino\b", ("casino",)),
    PatternRule(r"\b(free|online|live)-bets\b", ("bets",)),
    PatternRule(r"\b(online|video|free)-poker\b", ("poker",)),
    PatternRule(r"://[^/]*\bslots\b", ("slots",)),
    PatternRule(r"://[^/]*\bporn\b", ("porn",)),
    PatternRule(r"://[^/]*\bxxx\b", ("xxx",)),
    PatternRule(r"\bcheap-(pills|meds)\b", ("cheap",)),
    PatternRule(r"\bpayday-loans?\b", ("payday",)),
    PatternRule(r"\bfree-(crypto|bitcoin)\b", ("free",)),
    PatternRule(r"\bfull-movie-(free|download)\b", ("full", "movie")),
)


def host_and_path(url: Column) -> tuple[Column, Column]:
    """What follows the first ``://``, up to the path and up to the query; empty if there is none."""
    has_host = F.coalesce(url.contains("://"), F.lit(False))
    rest = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", 1)
    path = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", 2)
    lowered = F.translate(rest, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.when(has_host, lowered).otherwise(""), F.when(has_host, path).otherwise("")


def rule_table(spark: SparkSession, sites: tuple[SiteRule, ...], patterns: tuple[PatternRule, ...]) -> DataFrame:
    """``(name, verdict, pattern, tokens)`` of all rules; a pattern rule has no name."""
    rows = [(r.name, r.verdict, r.pattern, list(r.tokens)) for r in sites]
    rows += [(None, BLOCK, r.pattern, list(r.tokens)) for r in patterns]
    if any(not tokens for *_, tokens in rows):
        raise ValueError("every rule needs a token to be filed under")
    return spark.createDataFrame(rows, "name string, verdict string, pattern string, tokens array<string>")


def rarest_token_index(rules: DataFrame, words: DataFrame) -> DataFrame:
    """The rules, each with the ``token`` of its tokens that is rarest in ``words(token)``."""
    filed = rules.withColumn("token", F.explode("tokens"))
    counts = words.join(filed.select("token").distinct(), "token").groupBy("token").agg(F.count("*").alias("uses"))
    return filed.join(counts, "token", "left").groupBy("name", "verdict", "pattern").agg(
        F.min_by("token", F.struct(F.coalesce("uses", F.lit(0)), "token")).alias("token"))


def judged_urls(pages: DataFrame, sites: tuple[SiteRule, ...] = SITE_RULES,
                patterns: tuple[PatternRule, ...] = PATTERN_RULES, id_column: str = "page_id",
                url_column: str = "url") -> DataFrame:
    """``(page_id, host, path, rule, verdict)`` of every row.

    The longest site rule that fits decides; without one, a URL that fits a pattern
    rule is blocked and any other allowed. A null URL, or one without ``://``, has an
    empty host and path. Rows that repeat an id or a URL are judged alike.
    """
    host, path = host_and_path(F.col("url"))
    urls = pages.select(F.col(url_column).alias("url")).where("url is not null").distinct()
    words = urls.select("url", F.explode(F.array_distinct(F.split(F.lower("url"), "[^a-z0-9]+"))).alias("token"))
    index = rarest_token_index(rule_table(pages.sparkSession, sites, patterns), words)
    # The index has a row per rule, and the rules came from the caller's memory.
    fetched = words.join(F.broadcast(index), "token").where(F.rlike(
        F.when(F.col("name").isNotNull(), F.concat(host, path)).otherwise(F.lower("url")), F.col("pattern")))
    best = F.max(F.when(F.col("name").isNotNull(), F.struct(F.length("name").alias("length"), "name", "verdict")))
    found = fetched.groupBy("url").agg(best.alias("site"))
    rows = pages.select(F.col(id_column).alias("page_id"), F.col(url_column).alias("url"))
    judged = rows.join(found.withColumn("fits", F.lit(True)), "url", "left")
    return judged.select(
        "page_id", host.alias("host"), path.alias("path"), F.col("site.name").alias("rule"),
        F.coalesce("site.verdict", F.when(F.col("fits"), BLOCK).otherwise(ALLOW)).alias("verdict"))


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Verdict on the URL of every row of ``pages``."""
    return judged_urls(read_table(spark, folder, "pages"))
