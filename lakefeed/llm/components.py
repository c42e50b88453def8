"""Row identities and connected components, all as DataFrame operations."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def row_id(id_col: str, text_col: str) -> Column:
    """The row's id; a row without one gets a number above 2**62 made from its text."""
    own = F.lit(1 << 62) + F.xxhash64(text_col).bitwiseAND(F.lit((1 << 61) - 1))
    return F.coalesce(F.col(id_col).cast("long"), own)


def components(edges: DataFrame) -> DataFrame:
    """Connected components of an undirected graph.

    ``edges`` has two long columns.  Returns (id, component) for every id on an
    edge to another id; the component is the smallest id that can be reached.
    Alternates two steps that hang neighbours onto the smallest id around them,
    until each id hangs directly on its component's smallest.  Both steps take
    minima before they join, so a node with very many neighbours is never
    gathered in one place; each round is checkpointed.
    """
    a, b = edges.columns
    pairs = edges.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).where("u != v").distinct().checkpoint()
    seen = _state(pairs)
    while seen[0]:
        both = pairs.unionAll(pairs.select(F.col("v").alias("u"), F.col("u").alias("v")))
        low = both.groupBy("u").agg(F.min("v").alias("m")).withColumn("m", F.least("u", "m"))
        large = both.join(low, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        low = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(low, "u").where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        pairs = small.unionAll(low.select("u", F.col("m").alias("v"))).distinct().checkpoint()
        now = _state(pairs)
        if now == seen:
            break
        seen = now
    roots = pairs.select("v").distinct().select(F.col("v").alias("id"), F.col("v").alias("component"))
    return pairs.select(F.col("u").alias("id"), F.col("v").alias("component")).unionAll(roots)


def _state(pairs: DataFrame) -> tuple:
    return tuple(pairs.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first())
