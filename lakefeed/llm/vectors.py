"""Near-duplicate vectors by a subspace pigeonhole join.

Two unit vectors with a cosine of at least t lie at a squared distance of at
most 2 - 2t.  All vectors are turned by the same random rotation and cut into
blocks of coordinates.  If every block exceeded its proportional part of that
distance, the sum would too, so each linked pair is close in some block.

1. Equal vectors are folded into one that carries their number.
2. Per block, vectors are sorted by its first coordinate and cut into chunks of
   bounded size.  Two chunks meet only if their ranges come within the block's
   radius, and a vector only joins chunks within that radius of it.
3. Where two chunks meet, pairs within the block's budget are verified on the
   whole vectors.  A pair counts in the first block whose budget it keeps.
   What leaves a task is a number of links per vector and one row that ties it
   to its group, never the pairs themselves.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakefeed.llm.components import components

BLOCKS = 4
CHUNK = 16384
TILE = 1024


def _unit(column: pa.Array) -> np.ndarray:
    """Rotated unit vectors of equal length, in double precision."""
    flat = column.values if isinstance(column, pa.ListArray) else column.combine_chunks().values
    rows = flat.to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)  # keeps the squares of extreme values finite
    rows /= np.sqrt((rows * rows).sum(axis=1, keepdims=True))
    size = rows.shape[1]
    turn, _ = np.linalg.qr(np.random.default_rng(size).standard_normal((size, size)))
    return rows @ turn


def _blocks(size: int) -> list[tuple[int, int]]:
    cuts = [k * size // BLOCKS for k in range(BLOCKS + 1)]
    return [(a, b) for a, b in zip(cuts[:-1], cuts[1:]) if b > a]


def _leads(batches):
    """The first coordinate of every block, by which the chunks are cut."""
    for batch in batches:
        if batch.num_rows:
            unit = _unit(pa.ListArray.from_arrays(batch.column(0).offsets, batch.column(0).values))
            leads = unit[:, [a for a, _ in _blocks(unit.shape[1])]]
            ends = np.arange(len(leads) + 1, dtype=np.int32) * leads.shape[1]
            yield pa.RecordBatch.from_arrays([pa.ListArray.from_arrays(ends, leads.ravel())], ["leads"])


def _dealt(borders: list[list[float]], spread: float):
    """Send each vector to every meeting of its chunk with a chunk in reach."""

    def run(batches):
        for batch in batches:
            if not batch.num_rows:
                continue
            unit = _unit(batch.column(2))
            rows, meets, sides = [], [], []
            for k, (a, b) in enumerate(_blocks(unit.shape[1])):
                lead, radius, inner = unit[:, a], (spread * (b - a) / unit.shape[1]) ** 0.5, np.array(borders[k])
                own = np.searchsorted(inner, lead, "right")
                low, high = np.searchsorted(inner, lead - radius, "right"), np.searchsorted(inner, lead + radius, "right")
                for other in range(len(inner) + 1):
                    at = np.flatnonzero((low <= other) & (other <= high))
                    first, last = np.minimum(own[at], other), np.maximum(own[at], other)
                    rows.append(at)
                    meets.append((k * (len(inner) + 1) + first) * (len(inner) + 1) + last)
                    sides.append((own[at] == last) * 2 + (own[at] == first))
            rows = np.concatenate(rows)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate(meets)), pa.array(np.concatenate(sides).astype(np.int32)), *batch.take(pa.array(rows)).columns],
                ["meet", "side", "id", "copies", "vector"])

    return run


def _met(chunks: int, least: float, spread: float):
    """Verify the pairs of two chunks; per linked vector its links and one member of its group."""

    def run(table: pa.Table) -> pa.Table:
        ids, copies = table.column("id").to_numpy(), table.column("copies").to_numpy()
        side, unit = table.column("side").to_numpy(), _unit(table.column("vector"))
        blocks, block = _blocks(unit.shape[1]), table.column("meet")[0].as_py() // chunks**2
        budgets = [spread * (b - a) / unit.shape[1] for a, b in blocks]
        left, right = np.flatnonzero(side & 1), np.flatnonzero(side & 2)
        alone = bool((side == 3).any())  # a chunk that meets itself
        a, b = blocks[block]
        near = unit[:, a:b].astype(np.float32)
        halves = (near * near).sum(axis=1) / 2
        links, root = np.zeros(len(ids), np.int64), np.arange(len(ids))

        def top(x: int) -> int:
            while root[x] != x:
                root[x] = root[root[x]]
                x = root[x]
            return x

        for at in range(0, len(left), TILE):
            some = left[at : at + TILE]
            other = right[at:] if alone else right
            close = near[some] @ near[other].T >= (halves[some, None] + halves[other]) - np.float32(budgets[block] / 2 + 1e-5)
            x, y = np.nonzero(close)
            x, y = some[x], other[y]
            if alone:
                x, y = x[x < y], y[x < y]
            for k in range(0, len(x), 1 << 16):
                p, q = x[k : k + (1 << 16)], y[k : k + (1 << 16)]
                apart = (unit[p] - unit[q]) ** 2
                parts = [apart[:, c:d].sum(axis=1) <= budget for (c, d), budget in zip(blocks[: block + 1], budgets)]
                linked = parts[block] & ((unit[p] * unit[q]).sum(axis=1) >= least)
                for earlier in parts[:block]:
                    linked &= ~earlier
                p, q = p[linked], q[linked]
                np.add.at(links, p, copies[q])
                np.add.at(links, q, copies[p])
                for i, j in zip(p.tolist(), q.tolist()):
                    i, j = top(i), top(j)
                    if i != j:
                        root[max(i, j)] = min(i, j)
        some = np.flatnonzero(links)
        return pa.table({"id": ids[some], "links": links[some], "tied": ids[[top(i) for i in some.tolist()]].astype(np.int64)})

    return run


def near_vectors(
    vectors: DataFrame, cosine: float = 0.95, id_col: str = "vec_id", vector_col: str = "embedding"
) -> DataFrame:
    """Link vectors whose cosine, in double precision, is at least the given one.

    Returns one row per input row: the id column, ``n_links`` (other vectors
    linked directly), ``component_id`` (the smallest id that links reach, itself
    included) and ``kept`` (whether that is its own).  Vectors that are null,
    empty, zero or hold null or non-finite components are linked with nothing;
    vectors of another length than most are compared among themselves.  A row
    without an id is reported with 0 links and no component.
    """
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("vector"))
    sound = "id is not null and exists(vector, x -> x != 0) and forall(vector, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))"
    alike = rows.where(F.expr(f"coalesce({sound}, false)")).groupBy("vector").agg(
        F.min("id").alias("first"), F.count("*").alias("copies")).checkpoint()
    sizes = [(r[0], r[1]) for r in alike.groupBy(F.size("vector")).count().collect()]
    spread = (2 - 2 * cosine) * (1 + 1e-9) + 1e-12
    found = None
    for size, n in sizes:
        same = alike.where(F.size("vector") == size).select(F.col("first").alias("id"), "copies", "vector")
        chunks = -(-n // CHUNK)
        borders: list[list[float]] = [[] for _ in _blocks(size)]
        if chunks > 1:
            leads = same.select("vector").mapInArrow(_leads, "leads array<double>")
            cuts = [k / chunks for k in range(1, chunks)]
            borders = [list(x) for x in leads.agg(*(F.percentile_approx(F.col("leads")[k], cuts) for k in range(len(borders)))).first()]
        dealt = same.mapInArrow(_dealt(borders, spread), "meet long, side int, id long, copies long, vector array<double>")
        met = dealt.groupBy("meet").applyInArrow(_met(chunks, cosine, spread), "id long, links long, tied long")
        found = met if found is None else found.unionAll(met)
    own = rows.join(alike.select("vector", "first", "copies"), "vector", "left").select("id", "first", "copies")
    if found is None:
        linked = own.select("id", F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"))
    else:
        found = found.checkpoint()
        groups = components(found.select("id", "tied")).withColumnRenamed("id", "first")
        links = found.groupBy(F.col("id").alias("first")).agg(F.sum("links").alias("links"))
        linked = own.join(links, "first", "left").join(groups, "first", "left").select(
            "id", F.coalesce(F.col("copies") - 1 + F.coalesce("links", F.lit(0)), F.lit(0)).alias("n_links"),
            F.coalesce("component", "first", "id").alias("component_id"))
    return linked.select(F.col("id").alias(id_col), "n_links", "component_id",
                         F.coalesce(F.col("id") == F.col("component_id"), F.lit(True)).alias("kept"))
