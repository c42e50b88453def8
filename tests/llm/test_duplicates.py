"""Near duplicates, repeated passages and near vectors against brute force on small made-up rows."""

import itertools
import random

import numpy as np
import pytest

from lakefeed.llm.components import components
from lakefeed.llm.minhash import near_duplicates, without_near_duplicates
from lakefeed.llm.substrings import without_repeats
from lakefeed.llm.vectors import near_vectors


def made_up_texts(seed=1, count=60):
    """Random word sequences with edited copies, exact copies and a passage that many share."""
    rng = random.Random(seed)
    words = [f"w{i}" for i in range(400)]
    shared = " ".join(rng.choices(words, k=20))
    texts = []
    for i in range(count):
        if i % 3 and texts:
            own = rng.choice(texts).split()
            for _ in range(rng.randint(0, 4)):
                own[rng.randrange(len(own))] = rng.choice(words)
        else:
            own = rng.choices(words, k=rng.randint(5, 120))
        texts.append(" ".join(own) + (f"\n{shared}" if i % 5 == 0 else ""))
    return texts


ODD = [(1000, None), (1001, ""), (1002, " \t\n"), (1003, "one"), (1004, "One"), (None, "no id here at all"), (7, None), (7, None)]


def test_near_duplicates_equal_all_pairs(documents):
    texts = dict(enumerate(made_up_texts()))
    texts[60] = "Some words THAT differ in case only"
    texts[61] = texts[60].lower()
    sets = {}
    for i, text in texts.items():
        w = text.lower().split()
        sets[i] = {tuple(w[k : k + 4]) for k in range(len(w) - 3)}
    low = {i: i for i in texts}
    for _ in texts:
        for a in texts:
            for b in texts:
                if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    low[a] = min(low[a], low[b])
    found = {r.doc_id: r for r in near_duplicates(documents(*texts.items(), *ODD[:5]), 4).collect()}
    assert {i: found[i].component_id for i in texts} == low
    assert {i: found[i].n_shingles for i in texts} == {i: len(s) for i, s in sets.items()}
    assert [found[i].n_shingles for i in range(1000, 1005)] == [0, 0, 0, 1, 1]
    assert [found[i].component_id for i in range(1000, 1005)] == [1000, 1001, 1002, 1003, 1003]
    assert all(r.kept == (r.doc_id == r.component_id) for r in found.values())


@pytest.mark.parametrize("passages", [14, 16])
def test_near_copies_meet_behind_unlike_texts(documents, passages):
    """Made-up texts: any five passages of the two near copies stand together in an unlike text with a smaller id."""
    rng = random.Random(passages)
    parts = [" ".join(f"w{rng.randrange(5000)}" for _ in range(12)) for _ in range(passages)]
    texts = [" x x x x ".join(["", *some, ""]) for some in itertools.combinations(parts, 5)]
    whole = " x x x x ".join(["", *parts, ""])
    found = {r.doc_id: r.component_id for r in near_duplicates(documents(*enumerate([*texts, whole, whole + " more"])), 4).collect()}
    assert found[len(texts)] == found[len(texts) + 1] == len(texts)


@pytest.mark.parametrize("count", [6000, 20000])
def test_near_copies_among_texts_of_frequent_passages(documents, count):
    """Made-up texts that all draw ten of the same sixty passages; copies differ in three words."""
    rng = random.Random(5)
    passages = [" ".join(f"w{rng.randrange(5000)}" for _ in range(20)) for _ in range(60)]
    texts = [" ".join(rng.sample(passages, 10)) for _ in range(count)]
    copied = range(count - 100, count)
    for i in copied:
        own = texts[i].split()
        for place in rng.sample(range(len(own)), 3):
            own[place] = "changed"
        texts.append(" ".join(own))
    found = {r.doc_id: r.component_id for r in near_duplicates(documents(*enumerate(texts)), 4).collect()}
    assert [i for i in copied if found[i] != found[i + 100]] == []


def test_one_document_of_each_group_stays(documents):
    text = " ".join(f"word{i}" for i in range(40))
    docs = documents((3, text), (2, text + " more"), (9, "quite another text"), *ODD)
    kept = without_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id or 0 for r in kept.collect()) == [0, 2, 7, 9, 1000, 1001, 1002, 1003]


def test_repeated_passages_equal_brute_force(documents):
    texts = made_up_texts(2)
    first = {}
    for i, text in enumerate(texts):
        w = text.split()
        for k in range(len(w) - 12):
            first.setdefault(tuple(w[k : k + 13]), i)
    found = {r.doc_id: r for r in without_repeats(documents(*enumerate(texts), *ODD[:5])).collect()}
    for i, text in enumerate(texts):
        w = text.split()
        gone = {k + j for k in range(len(w) - 12) if first[tuple(w[k : k + 13])] < i for j in range(13)}
        assert (found[i].words_before, found[i].words_removed) == (len(w), len(gone))
        assert found[i].text.split() == [x for k, x in enumerate(w) if k not in gone]
    assert found[1000].text is None and found[1002].text == " \t\n" and found[1003].id == "x"


def test_near_vectors_equal_all_pairs(spark):
    rng = np.random.default_rng(3)
    base = rng.standard_normal((40, 16))
    rows = np.concatenate([base, base[:20] + rng.normal(0, 0.08, (20, 16)), base[:5] * 2])
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [None, *[1.0] * 15]]
    table = spark.createDataFrame([(i, v) for i, v in enumerate([*rows.tolist(), *odd])], "vec_id long, embedding array<double>")
    unit = rows / np.linalg.norm(rows, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.95
    low = np.arange(len(rows))
    for _ in rows:
        low = np.array([low[n].min() for n in near])
    found = {r.vec_id: r for r in near_vectors(table).collect()}
    assert [found[i].n_links for i in range(len(rows))] == (near.sum(axis=1) - 1).tolist()
    assert [found[i].component_id for i in range(len(rows))] == low.tolist()
    assert all(found[i].n_links == 0 and found[i].kept for i in range(len(rows), len(rows) + len(odd)))


def test_components_follow_a_long_chain(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(1, 40)] + [(90, 80), (5, 5)], "a long, b long")
    found = {r.id: r.component for r in components(edges).collect()}
    assert found == {**{i: 1 for i in range(1, 41)}, 80: 80, 90: 80}


@pytest.mark.parametrize("apply", [near_duplicates, without_near_duplicates, without_repeats])
def test_empty_table(documents, spark, apply):
    assert apply(documents((1, "a")).where("false")).count() == 0


def test_empty_vectors(spark):
    assert near_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0
