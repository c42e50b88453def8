"""Mixing a corpus to target shares of sources, languages and topics.

Documents are counted into cells of source, language and topic, weighted by
their words.  Iterative proportional fitting scales the cells until each
source, language and topic has its target share of the words.  A document is
then drawn with its cell's weight, scaled so that the most wanted cell is kept
whole.  The draw depends on the document's id alone, so it can be repeated.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakefeed.llm.components import row_id

OTHER = "other"
CELLS = 200_000  # most combinations of source, language and topic, which go to every task
MISSED = 0.001  # how far a share may end from a target
#: A text has the first topic of which it holds a term.
TOPICS = {
    "licences": ["Licensed under", "Copyright", "All rights reserved"],
    "contacts": ["@", "+1-", "phone"],
    "code": ["{", "();", "def "],
}


def topic_of(text: Column, topics: dict[str, list[str]] | None = None) -> Column:
    """The first topic whose terms the text holds, else ``other``."""
    found = F.lit(None).cast("string")
    for name, terms in reversed((TOPICS if topics is None else topics).items()):
        holds = F.lit(False)
        for term in terms:
            holds = holds | text.contains(term)
        found = F.when(holds, name).otherwise(found)
    return F.coalesce(found, F.lit(OTHER))


def words_in(text: Column) -> Column:
    """About the number of words: one more than there are blanks and line ends; 0 for null and empty."""
    blanks = F.length(text) - F.length(F.translate(text, " \n", ""))
    return F.when(F.coalesce(F.length(text), F.lit(0)) > 0, blanks + 1).otherwise(0).cast("long")


def rake(words: np.ndarray, values: list[np.ndarray], targets: list[np.ndarray], tolerance: float = 1e-9, rounds: int = 1000) -> np.ndarray:
    """Scale the word counts of cells until the shares by each column's values are the targets.

    ``values`` has each cell's value in every column, as a place in that column's targets.
    """
    table = words / words.sum()
    for _ in range(rounds):
        off = 0.0
        for value, target in zip(values, targets):
            have = np.bincount(value, table, len(target))
            off = max(off, float(np.abs(have - target).max()))
            table = table * np.divide(target, have, out=np.ones_like(target), where=have > 0)[value]
        if off < tolerance:
            break
    return table


def mixed(
    docs: DataFrame, targets: dict[str, dict[str, float]] | None = None, evenness: float = 0.3, topics: dict[str, list[str]] | None = None
) -> DataFrame:
    """Weigh documents towards target shares and draw a sample of them.

    ``targets`` maps ``source``, ``lang`` and ``topic`` to shares of words by
    value.  Values left out, and null, count as ``other``.  A column without
    targets gets its present shares to the power 1 - ``evenness``, so 0 keeps
    them and 1 makes them equal.

    Targets that the documents can't reach together, within a thousandth, raise
    a ``ValueError``, and so do more than ``CELLS`` combinations of values.
    Shares that follow from ``evenness`` are met as nearly as the documents allow.

    The higher the greatest weight, the fewer documents are drawn of all other cells.

    Returns all rows and columns of ``docs`` and adds ``mix_topic``,
    ``mix_words``, ``mix_weight`` (wanted share over present share),
    ``mix_probability`` and ``mix_drawn``.  Documents without words have weight
    1 and are drawn.
    """
    axes = ["source", "lang", "mix_topic"]
    rows = docs.withColumns({"mix_topic": topic_of(F.col("text"), topics), "mix_words": words_in(F.col("text"))})
    cells = rows.groupBy(*axes).agg(F.sum("mix_words").alias("words")).where("words > 0").checkpoint()
    if cells.count() > CELLS:
        raise ValueError(f"over {CELLS} combinations of source, language and topic; name them more coarsely")
    found = cells.toPandas()
    words = found["words"].to_numpy(float)
    weights = np.ones(len(found))
    if len(found):
        values, shares, given = [], [], []
        for axis in axes:
            own = (targets or {}).get(axis.removeprefix("mix_"))
            given.append(own)
            value = found[axis].where(found[axis].notna() if own is None else found[axis].isin(list(own)), OTHER)
            names, place = np.unique(value.to_numpy(object), return_inverse=True)
            have = np.bincount(place, words) / words.sum()
            if own is None:
                share = np.where(names == OTHER, have, have ** (1 - evenness))
                usual = names != OTHER
                share[usual] *= have[usual].sum() / max(share[usual].sum(), 1e-300)
            else:
                share = np.array([own.get(n, max(0.0, 1 - sum(own.values()))) for n in names])
            values.append((names, place))
            shares.append(share / share.sum() if share.sum() else have)
        mixed_words = rake(words, [place for _, place in values], shares)
        for axis, own, (names, place) in zip(axes, given, values):
            reached = dict(zip(names.tolist(), np.bincount(place, mixed_words)))
            for value, want in (own or {}).items():
                if abs(reached.get(value, 0.0) - want) > MISSED:
                    raise ValueError(f"{axis.removeprefix('mix_')} {value!r} can't have a share of {want:.3f}: it reaches {reached.get(value, 0.0):.3f}")
        weights = mixed_words * words.sum() / words
    top = weights.max(initial=0)
    known = docs.sparkSession.createDataFrame(
        [(*(None if v != v else v for v in cell), float(w), float(w / top)) for cell, w in zip(found[axes].itertuples(index=False), weights)],
        "mix_a string, mix_b string, mix_c string, mix_weight double, mix_probability double")  # at most CELLS rows
    cell = [F.col(a).eqNullSafe(F.col(c)) for a, c in zip(axes, ("mix_a", "mix_b", "mix_c"))]
    weighed = rows.drop("mix_weight", "mix_probability").join(F.broadcast(known), cell[0] & cell[1] & cell[2], "left")
    filled = F.col("mix_words") > 0
    weighed = weighed.withColumns({c: F.when(filled, F.coalesce(c, F.lit(1.0))).otherwise(1.0) for c in ("mix_weight", "mix_probability")})
    chance = F.pmod(F.xxhash64(row_id("doc_id", "text"), F.lit("mix")), F.lit(1 << 40)) / float(1 << 40)
    return weighed.withColumn("mix_drawn", chance < F.col("mix_probability")).drop("mix_a", "mix_b", "mix_c")
