"""Greatest inner products against a comparison of all pairs."""

import numpy as np
import pytest

from lakefeed.llm import products
from lakefeed.llm.products import greatest_products

SCHEMA = "vec_id long, embedding array<double>, query_id long, product string"


def table(spark, rows):
    return spark.createDataFrame([(i, v, 1, "x") for i, v in rows], SCHEMA)


def by_brute_force(rows, queries, k):
    out = set()
    for q, x in queries:
        scores = sorted((-float(np.dot(x, y)), i) for i, y in rows if i != q and len(y) == len(x))
        out |= {(q, rank + 1, i, -s) for rank, (s, i) in enumerate(scores[:k])}
    return out


@pytest.mark.parametrize("spread", [1, 30])
def test_equals_all_pairs(spark, monkeypatch, spread):
    monkeypatch.setattr(products, "PAGE", 8)
    monkeypatch.setattr(products, "FAN", 3)
    monkeypatch.setattr(products, "TREE_BYTES", 60 * 8 * 5)  # several cells and trees
    monkeypatch.setattr(products, "ASKED", 5)
    rng = np.random.default_rng(spread)
    # made-up clusters of whole-numbered vectors of unlike lengths, with ties; a third are copies of one
    x = np.rint(rng.standard_normal((600, 5)) * 4 + spread * rng.integers(-2, 3, (600, 1)))
    x[::3] = x[0]
    rows = [*enumerate(x.tolist()), (700, [0.0] * 5), (701, [1.0, 2.0]), (702, [3.0, 4.0])]
    odd = [(800, None), (801, []), (802, [1.0, None, 1.0, 1.0, 1.0]), (803, [float("nan")] * 5), (None, [1.0] * 5)]
    queries = [r for r in rows if r[0] % 7 == 0 or r[0] > 700]
    found = greatest_products(table(spark, rows + odd), table(spark, queries + odd), 6).collect()
    assert {tuple(r) for r in found} == by_brute_force(rows, queries, 6) and len(found) == len(set(found))


def test_few_rows(spark):
    assert greatest_products(table(spark, []), table(spark, [(1, [1.0])])).collect() == []
    assert greatest_products(table(spark, [(1, [1.0])]), table(spark, [(1, [1.0])])).collect() == []
    assert [tuple(r) for r in greatest_products(table(spark, [(2, [0.0]), (3, [0.0])]), table(spark, [(1, [1.0])])).collect()] == [
        (1, 1, 2, 0.0), (1, 2, 3, 0.0)]
