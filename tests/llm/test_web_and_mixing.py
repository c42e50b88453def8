"""URL rules, archive revisits and source mixing on small made-up rows."""

import datetime as dt

import numpy as np
import pytest

from lakefeed.llm.mixing import mixed, rake
from lakefeed.llm.url_filter import judge_urls
from lakefeed.llm.warc import canonical_url, resolve_revisits
from pyspark.sql import functions as F

URLS = {
    "http://a.example.net/en/1": ("a.example.net", "/en/1", "example.net/en/", "allow"),
    "http://A.Example.NET/EN/1": ("a.example.net", "/EN/1", "net/", "block"),
    "https://example.com/de/?q=/x": ("example.com", "/de/", "example.com/de/", "block"),
    "https://badexample.com/de/": ("badexample.com", "/de/", None, "allow"),
    "http://x.org/fr/#t": ("x.org", "/fr/", "org/fr/", "allow"),
    "http://x.net": ("x.net", "", None, "allow"),
    "http://ads.example.org/en": ("ads.example.org", "/en", None, "block"),
    "http://roads.example.org/en": ("roads.example.org", "/en", None, "allow"),
    "no scheme": ("", "", None, "allow"),
    "": ("", "", None, "allow"),
    None: ("", "", None, "allow"),
}


def test_url_rules(spark):
    rows = [(i, u, "old") for i, u in enumerate(URLS)] + [(99, "http://x.org/fr/#t", "old")]
    pages = spark.createDataFrame(rows, "page_id long, url string, rule string")
    found = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in judge_urls(pages).collect()}
    assert found == {**dict(enumerate(URLS.values())), 99: URLS["http://x.org/fr/#t"]}
    assert judge_urls(pages.where("false")).count() == 0
    with pytest.raises(ValueError, match="whole word"):
        judge_urls(pages, patterns=["ad*"])


def test_revisits(spark):
    at = lambda hour: dt.datetime(2026, 5, 1, tzinfo=dt.timezone.utc) + dt.timedelta(hours=hour)
    old, new = {"etag": "1", "date": "a", "content-type": "text/html"}, {"etag": "2", "date": "b"}
    rows = [
        (1, "http://www.Example.org:80/x#top", at(0), 200, old), (2, "https://example.org/x", at(0.5), 304, {"etag": "1", "date": "c", "content-type": "no"}),
        (3, "http://example.org/x", at(50), 304, {"date": "d"}), (4, "http://example.org/x", at(60), 200, new),
        (5, "http://example.org/x", at(70), 304, {"etag": "1"}), (6, "http://example.org/y", at(1), 304, None),
        (7, None, at(1), 304, None), (8, "http://example.org/x", at(60), 304, {"etag": "2"}),
    ]
    found = {r.record_id: r for r in resolve_revisits(spark.createDataFrame(
        rows, "record_id long, url string, fetched_at timestamp, status int, headers map<string,string>")).collect()}
    assert {i: (r.refers_to, r.outcome) for i, r in found.items()} == {
        2: (1, "resolved"), 3: (1, "resolved"), 5: (None, "changed"), 6: (None, "missing"), 8: (4, "resolved")}
    assert found[2].headers == {"etag": "1", "date": "c", "content-type": "text/html"}
    assert spark.range(1).select(canonical_url(F.lit("HTTP://WWW.a.org?q=1"))).first()[0] == "a.org/?q=1"


def test_raking_meets_all_margins():
    words = np.random.default_rng(1).random((3, 4, 2)) + 0.1
    targets = [np.array(t) for t in ([0.5, 0.3, 0.2], [0.25] * 4, [0.9, 0.1])]
    table = rake(words.ravel(), [at.ravel() for at in np.indices(words.shape)], targets).reshape(words.shape)
    for axis, target in enumerate(targets):
        assert table.sum(axis=tuple(i for i in range(3) if i != axis)) == pytest.approx(target)


def test_mixture_reaches_its_shares(documents):
    rows = [(i, "some words " * 5, "en" if i % 3 else "de", "big" if i % 4 else "small") for i in range(3000)]
    docs = documents(*rows, (None, None, None, None), (9000, ""))
    found = mixed(docs, {"source": {"big": 0.6, "small": 0.4}}, evenness=0).toPandas()
    assert len(found) == len(rows) + 2 and found.id.eq("x").all()
    drawn = found[found.mix_drawn & (found.mix_words > 0)]
    assert (drawn.source == "small").mean() == pytest.approx(0.4, abs=0.03)
    assert (drawn.lang == "de").mean() == pytest.approx(1 / 3, abs=0.03)
    assert found[found.mix_words == 0].mix_drawn.all()
    assert mixed(docs.where("false")).count() == 0


def test_mixture_raises_a_rare_source_to_its_share(documents):
    rows = [(i, "some words " * 5, "en" if i % 3 else "de", "big" if i % 10 else "small") for i in range(6000)]
    found = mixed(documents(*rows), {"source": {"big": 0.6, "small": 0.4}}, evenness=0).toPandas()
    assert found[found.source == "small"].mix_weight.tolist() == pytest.approx([4.0] * 600)
    assert (found[found.mix_drawn].source == "small").mean() == pytest.approx(0.4, abs=0.03)


def test_each_of_many_sources_has_its_share(documents):
    rows = [(i, "some words " * (5 if i % 2 else 20), "en", f"site{i // 2 % 600}" if i else None) for i in range(2400)]
    found = mixed(documents(*rows), {"source": {f"site{k}": 1 / 600 for k in range(600)}}, evenness=0).toPandas()
    found["mixed"] = found.mix_words * found.mix_weight
    shares = found[found.source.notna()].groupby("source").mixed.sum() / found.mixed.sum()
    assert len(shares) == 600 and shares.to_numpy() == pytest.approx(1 / 600)


def test_targets_out_of_reach_are_refused(documents):
    docs = documents(*((i, "some words", "de" if i % 2 else "en", "x" if i % 2 else "y") for i in range(20)))
    with pytest.raises(ValueError, match="'x' can't have a share of 0.900"):
        mixed(docs, {"source": {"x": 0.9, "y": 0.1}, "lang": {"de": 0.1, "en": 0.9}})
    with pytest.raises(ValueError, match="'x' can't have a share of 0.500: it reaches 1.000"):
        mixed(docs, {"source": {"x": 0.5, "absent": 0.5}})
