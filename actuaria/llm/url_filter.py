"""URL filter: host and path rules first, a weighted vocabulary for the rest.

The vocabulary has strict terms, one of which rejects a url, and soft terms, of which
several different ones must occur. An Aho-Corasick automaton finds all terms in one pass.
A term counts only where it stands as a word of its own: no letter or digit beside it.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import lru_cache

import ahocorasick
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Adult, gambling, spam and malware words that reject a url on their own.
STRICT_TERMS = ("adult", "porn", "porno", "xxx", "hentai", "camgirls", "escort", "escorts", "casino", "viagra", "cialis",
                "warez", "malware", "phishing", "spam", "torrents")
#: Words that are common on unwanted sites and elsewhere too.
SOFT_TERMS = ("ads", "bet", "bets", "betting", "bonus", "cams", "cheap", "clicks", "coins", "crack", "dating", "deals", "farm", "free",
              "hot", "jackpot", "keygen", "loans", "lottery", "nude", "pills", "poker", "promo", "sex", "sexy", "slots",
              "track", "tracker", "win", "winner")
SOFT_LIMIT = 2
#: (host with its subdomains, start of the path, verdict)
RULES = (("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"), ("org", "/fr/", "allow"))


@lru_cache(maxsize=4)
def automaton(strict: tuple[str, ...], soft: tuple[str, ...]) -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for term in {*strict, *soft}:
        found.add_word(term, (term, term in strict))
    found.make_automaton()
    return found


def term_hits(url: str, strict: tuple[str, ...], soft: tuple[str, ...]) -> tuple[int, int]:
    """How many different strict and soft terms stand in ``url`` as words of their own."""
    url = url.lower()
    hits = set()
    for end, (term, is_strict) in automaton(strict, soft).iter(url):
        before, after = end - len(term), end + 1
        if (before < 0 or not url[before].isalnum()) and (after == len(url) or not url[after].isalnum()):
            hits.add((term, is_strict))
    n_strict = sum(is_strict for _, is_strict in hits)
    return n_strict, len(hits) - n_strict


def vocabulary_hits(url: Column, strict: Sequence[str], soft: Sequence[str]) -> Column:
    """Struct of the different strict and soft terms found; none for a null url."""
    strict, soft = tuple(strict), tuple(soft)

    @F.pandas_udf("strict int, soft int")
    def hits(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for urls in batches:
            yield pd.DataFrame([term_hits(u or "", strict, soft) for u in urls], columns=["strict", "soft"], dtype="int32")

    return hits(url)


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a url; both empty without ``://``."""
    rest = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://(.*)$", 1)
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    path = F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), path


def judge_urls(pages: DataFrame, url: str = "url", rules: Sequence[tuple[str, str, str]] = RULES,
               strict: Sequence[str] = STRICT_TERMS, soft: Sequence[str] = SOFT_TERMS,
               soft_limit: int = SOFT_LIMIT) -> DataFrame:
    """All rows and columns of ``pages`` with host, path, rule, verdict, strict_terms and soft_terms.

    A rule fits its host and every subdomain when the path starts with the rule's path; of
    several that fit, the longest decides. Without a rule, ``soft_limit`` different soft
    terms or one strict term block the url. A null url, or one without ``://``, has an
    empty host and path and fits no rule; its text is still searched for terms. Columns
    that already have one of the new names are replaced.
    """
    host, path = host_and_path(F.col(url))
    names = ("host", "path", "rule", "verdict", "strict_terms", "soft_terms")
    kept = [c for c in pages.columns if c not in names]
    judged = pages.select(*[F.col(f"`{c}`") for c in kept], host.alias("host"), path.alias("path"),
                          vocabulary_hits(F.col(url), strict, soft).alias("strict_terms"))
    rule, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for rule_host, rule_path, outcome in sorted(rules, key=lambda r: (len(r[0] + r[1]), len(r[0]), r)):
        fits = F.concat(F.lit("."), "host").endswith(f".{rule_host}") & F.col("path").startswith(rule_path)
        rule = F.when(fits, F.lit(rule_host + rule_path)).otherwise(rule)
        verdict = F.when(fits, F.lit(outcome)).otherwise(verdict)
    strict_hits, soft_hits = F.col("strict_terms.strict"), F.col("strict_terms.soft")
    by_terms = F.when((strict_hits > 0) | (soft_hits >= soft_limit), "block").otherwise("allow")
    return judged.select(*[F.col(f"`{c}`") for c in kept], "host", "path", rule.alias("rule"),
                         F.coalesce(verdict, by_terms).alias("verdict"),
                         strict_hits.alias("strict_terms"), soft_hits.alias("soft_terms"))


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page's url may enter the corpus, and which rule or terms say so."""
    return judge_urls(spark.read.parquet(f"{data_dir}/pages.parquet").select("page_id", "url")).drop("url")
