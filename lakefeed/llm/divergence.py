"""How far the sources of each language differ in their use of words.

1. Equal texts of a language are collapsed into one with its number of copies
   per source, so every text is cut into terms once.
2. Terms are counted per language and source, copies included.  A language
   keeps the terms of enough documents.
3. Every source gives every kept term a smoothed share.  Two sources are
   compared term by term.  Terms that neither or only one of them uses follow
   from how often each count occurs, so only terms that both use are paired.

All arithmetic is on whole numbers, so results don't depend on the order of sums.
"""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakefeed.llm.words import text_slices

SCALE = 1_000_000_000  # shares are whole numbers of billionths
HELD = 1 << 19  # term counts a task gathers before it passes them on
#: Runs of ASCII letters and bytes of other characters, after lower-casing A-Z.
_TERM = re.compile(rb"[a-z\x80-\xff]+")
_LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))
FEW = 100_000  # groups of a language and source that are sent to all tasks
COUNTS = "lang string, source string, term string, n long, docs long"


def _counted(batches):
    """Terms of distinct texts, counted for each source as often as it holds the text."""
    held: dict[tuple[str, str], dict[bytes, list[int]]] = {}
    size = 0

    def passed_on():
        for (lang, source), terms in held.items():
            names = pa.array(list(terms), pa.binary()).view(pa.string())
            counts = np.array(list(terms.values()), np.int64).reshape(-1, 2)
            groups = (pa.array([name] * len(names), pa.string()) for name in (lang, source))
            yield pa.RecordBatch.from_arrays([*groups, names, *map(pa.array, counts.T.copy())], ["lang", "source", "term", "n", "docs"])

    for batch in batches:
        langs, holders = batch.column(0).to_pylist(), batch.column(2).to_pylist()
        for first, end, data, offsets in text_slices(batch.column(1)):
            for i in range(first, end):
                text = data[offsets[i - first] : offsets[i - first + 1]].tobytes()
                found = Counter(_TERM.findall(text.translate(_LOWER)))
                for source, copies in (h.values() for h in holders[i]):
                    terms = held.setdefault((langs[i], source), {})
                    size -= len(terms)
                    for term, n in found.items():
                        own = terms.get(term)
                        if own is None:
                            terms[term] = [n * copies, copies]
                        else:
                            own[0] += n * copies
                            own[1] += copies
                    size += len(terms)
                if size >= HELD:
                    yield from passed_on()
                    held.clear()
                    size = 0
    yield from passed_on()
    pa.default_memory_pool().release_unused()  # the worker lives on


def kept_terms(docs: DataFrame, least_docs: int) -> DataFrame:
    """Terms in enough documents of their ``lang``, with ``users``: each source that has them and how often."""
    rows = docs.where("text != ''").withColumn("digest", F.sha2("text", 256))
    texts = rows.groupBy("lang", "digest").agg(F.any_value("text").alias("text"))
    copies = rows.groupBy("lang", "digest", "source").count()
    holders = copies.groupBy("lang", "digest").agg(F.collect_list(F.struct("source", "count")).alias("holders"))
    found = texts.join(holders, ["lang", "digest"]).select("lang", "text", "holders").mapInArrow(_counted, COUNTS)
    # tasks have added up their counts, so both steps can follow one shuffle
    users = found.repartition("lang", "term").groupBy("lang", "term", "source").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
    terms = users.groupBy("lang", "term").agg(F.collect_list(F.struct("source", "n")).alias("users"), F.sum("n").alias("all"), F.sum("docs").alias("docs"))
    return terms.where(F.col("docs") >= least_docs).drop("docs")


def _share(count: str, total: str = "total") -> str:
    """A term's smoothed share, in billionths, of a group with ``total`` kept words, where ``kept`` terms occur."""
    exact = f"cast({SCALE} as decimal(10,0)) * cast({count} + 1 as decimal(19,0)) div cast({total} + kept as decimal(19,0))"
    return f"(1 + if({count} < {SCALE}, {SCALE}L * ({count} + 1) div ({total} + kept), {exact}))"  # 64 bits do for most counts


def _gap(p: str, q: str) -> str:
    return f"(({p} - {q}) * ({p} - {q}) div {q})"


def divergences(docs: DataFrame, least_docs: int = 3, most_terms: int = 200) -> DataFrame:
    """Compare the sources of each language by their terms.

    ``docs`` has ``text``, ``lang`` and ``source``; null counts as an empty text,
    and other columns are not read.  Terms are runs of letters and of characters
    beyond ASCII, A-Z lower-cased; a language keeps those in at least
    ``least_docs`` of its documents.

    Returns ``lang, source, part, item, value, rank``:

    * part ``pair``: how far the source is from each other source (``item``) of
      its language, 0 where the language keeps no term;
    * part ``term``: the ``most_terms`` terms that set the source apart most
      from its language as a whole.

    The value of a term with shares p and q is (p - q)^2 / q in billionths,
    rounded down; a pair's value is the sum over all kept terms.  Ranks start
    with the greatest value; equal values rank by item.  No documents give no rows.
    """
    rows = docs.select(*(F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("lang", "source", "text")))
    terms = kept_terms(rows, least_docs).checkpoint()
    langs = terms.groupBy("lang").agg(F.sum("all").alias("total"), F.count("*").alias("kept"))
    used = terms.select("lang", "term", "all", F.inline("users"))
    sizes = used.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    groups = (
        rows.select("lang", "source").distinct().join(sizes, ["lang", "source"], "left").join(langs.select("lang", "kept"), "lang", "left")
        .fillna(0, ["total", "kept"]).withColumn("none", F.expr(f"if(kept > 0, {_share('0')}, null)")).checkpoint())
    others = groups.select("lang", F.col("source").alias("item"), F.col("total").alias("others"), F.col("none").alias("other"))
    if groups.count() <= FEW:  # then terms and pairs of sources meet their groups without a shuffle
        groups, others = F.broadcast(groups), F.broadcast(others)

    neither = groups.join(others, "lang").where("source != item").select(
        "lang", "source", "item", F.expr(f"coalesce(kept * {_gap('none', 'other')}, 0)").alias("value"))
    alone = (
        used.groupBy("lang", "source", "n").count().join(groups, ["lang", "source"]).withColumn("p", F.expr(_share("n")))
        .join(others, "lang").where("source != item").groupBy("lang", "source", "item").agg(
            F.sum(F.expr(f"count * ({_gap('p', 'other')} - {_gap('none', 'other')})")).alias("there"),
            F.sum(F.expr(f"count * ({_gap('other', 'p')} - {_gap('other', 'none')})")).alias("back")))
    both = (
        terms.select("lang", "users", F.inline("users")).join(groups, ["lang", "source"]).withColumn("p", F.expr(_share("n")))
        .select("lang", "source", "p", "none", "kept", F.inline(F.expr("transform(filter(users, u -> u.source > source), u -> struct(u.source as item, u.n as m))")))
        .join(others, ["lang", "item"]).withColumn("q", F.expr(_share("m", "others"))).groupBy("lang", "source", "item").agg(
            F.sum(F.expr(f"{_gap('p', 'q')} - {_gap('p', 'other')} - {_gap('none', 'q')} + {_gap('none', 'other')}")).alias("there"),
            F.sum(F.expr(f"{_gap('q', 'p')} - {_gap('other', 'p')} - {_gap('q', 'none')} + {_gap('other', 'none')}")).alias("back")))
    ways = "stack(2, source, item, there, item, source, back) as (source, item, value)"  # one pass over the terms serves both
    pairs = (
        neither.unionAll(alone.unionAll(both).select("lang", F.expr(ways)))
        .groupBy("lang", "source", "item").agg(F.sum("value").alias("value")))

    usual = langs.select("lang", F.col("total").alias("whole"))
    marked = used.join(groups, ["lang", "source"]).join(usual, "lang").select(
        "lang", "source", F.col("term").alias("item"), F.expr(_share("n")).alias("p"), F.expr(_share("all", "whole")).alias("q")).where("p > q")
    order = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    ranked = pairs.withColumn("part", F.lit("pair")).withColumn("rank", order).unionByName(
        marked.select("lang", "source", "item", F.expr(_gap("p", "q")).alias("value"), F.lit("term").alias("part"))
        .withColumn("rank", order).where(F.col("rank") <= most_terms))
    return ranked.select("lang", "source", "part", "item", "value", "rank")
