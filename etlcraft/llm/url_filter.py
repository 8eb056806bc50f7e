"""Allow or block pages by their url alone.

Explicit rules decide first.  For other urls, host names are split into words
(``cheappillsonline`` into cheap, pills, online) by the most likely sequence
under a unigram model, and multinomial naive Bayes weighs the words of host and
path.  Both models are trained here on short lists of example names.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from functools import lru_cache

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from etlcraft.sources.tables import read_table

#: (verdict, host, path prefix)
RULES = (
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
)

#: Example names of hosts and paths to block: gambling, pills, adult, spam, adverts and trackers, piracy and scams.
BLOCK_EXAMPLES = """
casino win; casino bonus; online casino; free bets; bet win; sports betting; poker jackpot; slots bonus; lottery winner; roulette;
cheap pills; buy viagra; cialis online; discount pharmacy; diet pills; weight loss pills; cheap meds; steroids;
adult x; adult video; xxx porn; porn tube; sex cams; hot escorts; nude girls; live sex;
spam farm; link farm; seo links; article spinner; free traffic; click farm;
ads track; ad server; ads; tracker; tracking pixel; banner ads; popup ads; click track; affiliate ads;
free download crack; keygen; warez; torrent crack; cheap replica watches; fake rolex;
payday loans; fast cash; get rich quick; free money; crypto giveaway; free gift card; miracle cure; malware; phishing
"""

#: Example names of ordinary hosts and paths.
ALLOW_EXAMPLES = """
news; daily news; world news; weather report; city library; public library; university press; school district; science journal;
travel guide; cooking recipes; garden tips; book review; music magazine; film archive; history museum; art gallery; health service;
blog; my blog; tech blog; photo blog; wiki; open source software; developer docs; help center; support forum; user manual;
local government; parliament; court records; bank; insurance; car repair; bike shop; book store; coffee shop; restaurant menu;
football club; chess club; video lectures; online course; free software; free library; win the match; farm and garden; link to the article;
about; contact; article; story; page; index; product; category; archive; shop; store; team; events; jobs
"""

#: Parts of urls that say nothing about their content.
_COMMON = frozenset("www m com net org info io co example en fr de es it html htm php".split())


class UrlModel:
    """A unigram word splitter and a naive Bayes classifier of words, from example names."""

    def __init__(self, block: Iterable[str], allow: Iterable[str], block_share: float = 0.2):
        self.counts = {"block": Counter(w for x in block for w in x.split()), "allow": Counter(w for x in allow for w in x.split())}
        self.words = self.counts["block"] + self.counts["allow"]
        self.total = sum(self.words.values())
        self.longest = max(map(len, self.words), default=0)
        self.prior = math.log(block_share / (1 - block_share))

    def _cost(self, word: str) -> float:
        if word in self.words:
            return -math.log(self.words[word] / (self.total + 1))
        return math.log(self.total + 1) + 3.0 * len(word)  # an unknown word: less likely with each letter

    def split(self, name: str) -> list[str]:
        """The most likely words of ``name``; letters that form no known word stay together."""
        best: list[tuple[float, int]] = [(0.0, 0)]
        unknown: tuple[float, int] = (0.0, 0)  # the best place for an unknown word to begin, by cost without its length
        for end in range(1, len(name) + 1):
            start = end - 1
            if best[start][0] - 3.0 * start < unknown[0] or not start:
                unknown = (best[start][0] - 3.0 * start, start)
            options = [(unknown[0] + 3.0 * end + math.log(self.total + 1), unknown[1])]
            for start in range(max(0, end - self.longest), end):
                if name[start:end] in self.words:
                    options.append((best[start][0] + self._cost(name[start:end]), start))
            best.append(min(options))
        out, end = [], len(name)
        while end:
            out.append(name[best[end][1]:end])
            end = best[end][1]
        return out[::-1]

    def log_odds(self, words: Iterable[str]) -> float:
        """How much likelier than not the words are to come from a url to block; unknown words count for neither side."""
        odds, size = self.prior, len(self.words)
        n = {k: sum(c.values()) for k, c in self.counts.items()}
        for word in words:
            if word in self.words:
                odds += math.log((self.counts["block"][word] + 0.5) / (n["block"] + 0.5 * size))
                odds -= math.log((self.counts["allow"][word] + 0.5) / (n["allow"] + 0.5 * size))
        return odds


def _names(text: str) -> list[str]:
    return [x.strip() for x in text.replace("\n", " ").split(";") if x.strip()]


def default_model() -> UrlModel:
    return UrlModel(_names(BLOCK_EXAMPLES), _names(ALLOW_EXAMPLES))


def url_parts(url: str = "url") -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a url; both empty if it is null or has no ``://``."""
    parts = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    host = F.translate(F.regexp_extract(url, parts, 1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.coalesce(host, F.lit("")), F.coalesce(F.regexp_extract(url, parts, 2), F.lit(""))


def judge_urls(pages: DataFrame, rules: Iterable[tuple[str, str, str]] = RULES, model: UrlModel | None = None) -> DataFrame:
    """All columns of ``pages`` (url, ...) with host, path, rule and verdict.

    A rule fits its host and all subdomains where the path starts with the
    rule's; the longest rule that fits decides, the first of equals.  ``rule``
    is null where none fits and the model decides.  An empty url has no words
    and is allowed.
    """
    trained = model or default_model()

    @F.pandas_udf("boolean")
    def looks_bad(hosts: pd.Series, paths: pd.Series) -> pd.Series:
        @lru_cache(maxsize=100_000)
        def host_words(host: str) -> list[str]:
            parts = [p for p in re.split(r"[^a-z]+", host) if p and p not in _COMMON]
            return [w for p in parts for w in trained.split(p)]

        def words(host: str, path: str) -> Iterator[str]:
            yield from host_words(host)
            for part in re.split(r"[^a-z]+", path.lower()):
                if part and part not in _COMMON:
                    yield from trained.split(part)

        return pd.Series([trained.log_odds(words(h, p)) > 0 for h, p in zip(hosts, paths, strict=True)], dtype=bool)

    host, path = url_parts()
    own = [c for c in pages.columns if c not in ("host", "path", "rule", "verdict")]
    out = pages.select(*own, host.alias("host"), path.alias("path"))
    rule, ruled = F.lit(None).cast("string"), F.lit(None).cast("string")
    for verdict, name, start in reversed(sorted(rules, key=lambda r: -len(r[1] + r[2]))):
        fits = ((F.col("host") == name) | F.col("host").endswith("." + name)) & F.col("path").startswith(start)
        rule, ruled = F.when(fits, name + start).otherwise(rule), F.when(fits, verdict).otherwise(ruled)
    judged = F.when(looks_bad("host", "path"), "block").otherwise("allow")
    return out.withColumn("rule", rule).withColumn("verdict", F.coalesce(ruled, judged))


def judged_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The verdict on every url of ``pages``."""
    return judge_urls(read_table(spark, tables_dir, "pages").select("page_id", "url")).select("page_id", "host", "path", "rule", "verdict")
