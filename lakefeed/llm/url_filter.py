"""URL filters: rules indexed by a rare word, so that few regular expressions run.

Every rule names at least one word (a run of letters and digits) that a URL
must hold.  The rule is filed under the one that is rarest among the URLs to be
judged.  A URL's own words then fetch its candidate rules, and only those are
checked in full.  Each distinct URL is judged once.

Two kinds of rules exist.  A site rule is a host and the start of a path, such
as ``example.com/de/``; it holds for the host and its subdomains, and the
longest one that fits decides.  Where none fits, a URL is blocked if a pattern
fits: ``^`` stands for any character but letters and digits, or an end of the
URL, and ``*`` for anything.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SITES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}
PATTERNS = ["^ads^", "^adserver^", "^doubleclick^", "^tracker^", "^sponsored^"]
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
WORD = re.compile(r"[a-z0-9]+")


def host_of(url: Column) -> Column:
    """From after the first ``://`` up to a slash, question mark or hash sign; A-Z in lower case."""
    return F.coalesce(F.translate(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), UPPER, LOWER), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host, up to a question mark or hash sign."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _rules(sites: dict[str, str], patterns: list[str]) -> list[tuple]:
    """(rule, verdict, regular expression, words that it needs whole)"""
    rules = []
    for rule, verdict in sites.items():
        host, slash, path = rule.partition("/")
        whole = host + slash + path[: path.rfind("/") + 1]  # the last part may go on in a URL
        rules.append((rule, verdict, r"(?s)^(?:[^/]*\.)?" + re.escape(host) + re.escape(slash + path), WORD.findall(whole.lower())))
    parts = {"*": ".*", "^": "(?:^|$|[^a-zA-Z0-9])"}
    for rule in patterns:
        words = re.findall(r"(?<=[^*a-z0-9])[a-z0-9]+(?=[^*a-z0-9])", rule.lower())
        rules.append((rule, None, "(?is)" + "".join(parts.get(c, re.escape(c)) for c in rule), words))
    if bad := [r[0] for r in rules if not r[3]]:
        raise ValueError(f"rules without a whole word cannot be indexed: {bad}")
    return rules


def judge_urls(
    pages: DataFrame, url_col: str = "url", sites: dict[str, str] | None = None, patterns: list[str] | None = None
) -> DataFrame:
    """Add ``host``, ``path``, ``rule`` (the site rule that fits, or null) and ``verdict`` (allow or block).

    A URL that is null or has no ``://`` has an empty host and path; no site
    rule fits it.  Columns of these names are replaced, all others stay.
    """
    spark = pages.sparkSession
    rules = spark.createDataFrame(
        _rules(SITES if sites is None else sites, PATTERNS if patterns is None else patterns),
        "rule string, site_verdict string, fits string, words array<string>")
    urls = pages.select(F.col(url_col).alias("url")).where("url is not null").distinct()
    urls = urls.select("url", F.concat(host_of(F.col("url")), path_of(F.col("url"))).alias("site"))
    words = urls.select("url", "site", F.explode(F.array_distinct(F.split(F.lower("url"), "[^a-z0-9]+"))).alias("word"))

    needed = rules.select("rule", F.explode("words").alias("word"))
    counts = words.join(needed.select("word").distinct(), "word").groupBy("word").agg(F.count("*").alias("urls"))
    filed = needed.join(counts, "word", "left").groupBy("rule").agg(F.min(F.struct(F.coalesce("urls", F.lit(0)), "word")).alias("rarest"))
    index = rules.join(filed, "rule").select(F.col("rarest.word").alias("word"), "rule", "site_verdict", "fits")

    fitting = words.join(index, "word").where(F.expr("if(site_verdict is null, url, site) rlike fits"))
    site = F.col("site_verdict").isNotNull()
    found = fitting.groupBy("url").agg(
        F.max(F.when(site, F.struct(F.length("rule").alias("size"), "rule", "site_verdict"))).alias("best"))
    judged = pages.drop("host", "path", "rule", "verdict").join(
        found.select(F.col("url").alias("judged_url"), "best"), F.col(url_col) == F.col("judged_url"), "left")
    verdict = F.coalesce("best.site_verdict", F.when(F.col("judged_url").isNotNull(), "block").otherwise("allow"))
    return judged.select(
        *(c for c in pages.columns if c not in ("host", "path", "rule", "verdict")),
        host_of(F.col(url_col)).alias("host"), path_of(F.col(url_col)).alias("path"),
        F.col("best.rule").alias("rule"), verdict.alias("verdict"))
