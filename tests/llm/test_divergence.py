"""Source divergences against brute force over all terms."""

import re
from collections import Counter
from itertools import product

from lakefeed.llm.divergence import divergences

TERM = re.compile("[^\x00-\x40\x5b-\x60\x7b-\x7f]+")


def by_brute_force(docs, least, most):
    words = [(lang or "", source or "", TERM.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))) for text, lang, source in docs]
    out = set()
    for lang in {w[0] for w in words}:
        own = [(s, t) for l, s, t in words if l == lang]
        seen = Counter(x for _, t in own for x in set(t))
        kept = [t for t, n in seen.items() if n >= least]
        count = {s: Counter(x for o, t in own if s in (None, o) for x in t) for s in {None, *(s for s, _ in own)}}
        share = {s: {t: 1 + 10**9 * (c[t] + 1) // (sum(c[k] for k in kept) + len(kept)) for t in kept} for s, c in count.items()}
        gap = lambda p, q: (p - q) ** 2 // q
        for a in set(share) - {None}:
            pairs = [(-sum(gap(share[a][t], share[b][t]) for t in kept), b) for b in set(share) - {None, a}]
            terms = [(-gap(share[a][t], share[None][t]), t) for t in kept if count[a][t] and share[a][t] > share[None][t]]
            for part, found in (("pair", sorted(pairs)), ("term", sorted(terms, key=lambda x: (x[0], x[1].encode()))[:most])):
                out |= {(lang, a, part, item, -value, i + 1) for i, (value, item) in enumerate(found)}
    return out


def test_equals_brute_force(spark):
    # made-up texts with repeats, nulls, other scripts and a source without terms
    texts = ["Sun and moon, sun", "the MOON the moon", "día día noche", "снег и снег", None, "", "123 456", "the sun\nthe sun and_so", "𝒳 sun é"]
    docs = [(texts[(3 * i + j) % len(texts)], lang, source) for (i, lang), j, (k, source) in product(
        enumerate(["en", "es", None]), range(7), enumerate(["web", "books", None, "news"])) if (i + j + k) % 3]
    docs += [("the sun", "en", "web")] * 9 + [("!", "en", "empty"), ("alone", "xx", "only"), (None, "yy", "a"), (None, "yy", "b")]
    table = spark.createDataFrame([(*d, 1, "x") for d in docs], "text string, lang string, source string, term long, total string")
    for least, most in ((3, 200), (2, 2)):
        rows = divergences(table, least, most).collect()
        assert {tuple(r) for r in rows} == by_brute_force(docs, least, most) and len(rows) == len(set(rows))


def test_no_documents(spark):
    assert divergences(spark.createDataFrame([], "text string, lang string, source string")).collect() == []
