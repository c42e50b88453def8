"""Exact search for the vectors with the greatest inner products, in M-trees.

One more coordinate gives all stored vectors the same length, and queries get 0
there.  A greater inner product then means a smaller distance, so a metric tree
finds it.

1. Stored vectors are dealt to cells around a bounded number of them.  A cell
   becomes one tree or, where it is large, several, each as big as a task holds.
2. A tree consists of pages.  Each has a routing vector, the radius around it
   that covers all below, and its distance from the routing vector above.  The
   last pages hold the vectors, with their distances from the routing vector.
3. A query is first answered by a tree of the cell it lies in.  Only cells that can
   hold something better are searched after that.
4. In a tree, the pages with the nearest possible vectors come first.  The triangle
   inequality rules out pages and vectors by the stored distances before any
   distance from the query is computed.

The search is exact: bounds leave room for rounding, and nothing else is skipped.
"""

from __future__ import annotations

import heapq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

CELLS = 1024
TREE_BYTES = 8 << 20  # of vectors in a tree
ASKED = 8192  # about the queries that a task answers from a tree
PAGE = 512
FAN = 64
SLACK = 1e-6  # room for rounding in distances, as a share of the longest vector's length
PAGES = ("cell int, tree int, page int, parent int, radius double, apart double, router array<double>, "
         "ids array<long>, vectors array<double>, gaps array<double>")


def _matrix(lists: pa.Array | pa.ChunkedArray, rows: int) -> np.ndarray:
    parts = lists.chunks if isinstance(lists, pa.ChunkedArray) else [lists]
    return np.concatenate([np.zeros(0), *(p.flatten().to_numpy() for p in parts)]).reshape(rows, -1)


def _lifted(vectors: np.ndarray, longest: float) -> np.ndarray:
    """Vectors with the coordinate that gives all of them the same length; ``longest`` is squared."""
    rest = np.sqrt(np.maximum(longest - (vectors * vectors).sum(axis=1), 0))
    return np.column_stack([vectors, rest])


def _apart(some: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Distances between all rows of one matrix and all of another."""
    squares = (some * some).sum(axis=1)[:, None] + (others * others).sum(axis=1) - 2 * some @ others.T
    return np.sqrt(np.maximum(squares, 0))


def _placed(routers: np.ndarray, longest: float, filled: np.ndarray | None = None):
    """Add to stored rows (id, vector) the cell of the nearest routing vector and its distance; to queries, the nearest ``filled`` cell."""

    def run(batches):
        for batch in batches:
            if not batch.num_rows:
                continue
            vectors = _matrix(batch.column(1), batch.num_rows)
            if filled is None:
                far = _apart(_lifted(vectors, longest), routers)
            else:
                far = np.where(filled, _apart(np.column_stack([vectors, np.zeros(len(vectors))]), routers), np.inf)
            cell = far.argmin(axis=1)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(cell.astype(np.int32)), pa.array(far[np.arange(len(far)), cell])], ["id", "vector", "cell", "far"])

    return run


def _tree(longest: float):
    """Build the pages of one tree from its rows (id, vector, cell, far, tree)."""

    def run(table: pa.Table) -> pa.Table:
        ids = table.column("id").to_numpy()
        points = _lifted(_matrix(table.column("vector"), len(ids)), longest)
        rng = np.random.default_rng(len(ids))
        pages, todo = [], [(np.arange(len(ids)), points[0], -1, 0.0)]
        while todo:
            rows, router, parent, apart = todo.pop()
            gaps = np.sqrt(((points[rows] - router) ** 2).sum(axis=1))
            page = (len(pages), parent, gaps.max(), apart, router)
            if len(rows) <= PAGE:
                pages.append((*page, ids[rows], points[rows, :-1].ravel(), gaps))
                continue
            pages.append((*page, ids[:0], points[:0, 0], gaps[:0]))
            heads = points[rng.choice(rows, min(FAN, -(-len(rows) // PAGE)), replace=False)]
            nearest = _apart(points[rows], heads).argmin(axis=1)
            if (nearest == nearest[0]).all():  # equal vectors, which any cut suits
                nearest = np.arange(len(rows)) * len(heads) // len(rows)
            for k, head in enumerate(heads):
                own = rows[nearest == k]
                if len(own):
                    todo.append((own, head, page[0], float(np.sqrt(((head - router) ** 2).sum()))))
        same = [pa.array([table.column(c)[0].as_py()] * len(pages), pa.int32()) for c in ("cell", "tree")]
        kinds = [pa.int32(), pa.int32(), pa.float64(), pa.float64(), *(pa.list_(t) for t in (pa.float64(), pa.int64(), pa.float64(), pa.float64()))]
        return pa.table([*same, *(pa.array(c, t) for c, t in zip(zip(*pages), kinds))],
                        ["cell", "tree", "page", "parent", "radius", "apart", "router", "ids", "vectors", "gaps"])

    return run


class _Pages:
    """The pages of one tree, ready to be searched."""

    def __init__(self, table: pa.Table, longest: float):
        table = table.sort_by("page")
        self.longest = longest
        self.routers = _matrix(table.column("router"), table.num_rows)
        self.radius, self.apart = (table.column(c).to_numpy() for c in ("radius", "apart"))
        parents = table.column("parent").to_numpy()
        self.below = [np.flatnonzero(parents == k) for k in range(table.num_rows)]
        self.ids, vectors, self.gaps = ([np.asarray(v.values) for v in table.column(c)] for c in ("ids", "vectors", "gaps"))
        self.vectors = [v.reshape(len(i), self.routers.shape[1] - 1) for v, i in zip(vectors, self.ids)]

    def best(self, own: int, query: np.ndarray, k: int, least: float) -> tuple[np.ndarray, np.ndarray]:
        """Ids and products of the k best vectors but the query's own, leaving out products below ``least``."""
        ids, products = np.zeros(0, np.int64), np.zeros(0)
        slack, size = SLACK * self.longest**0.5, query @ query
        place = np.append(query, 0.0)
        reach = lambda: max(size + self.longest - 2 * least, 0.0) ** 0.5 + slack
        within = reach()
        heap = [(0.0, 0, float(np.sqrt(((self.routers[0] - place) ** 2).sum())))]
        while heap:
            low, page, far = heapq.heappop(heap)
            if low > within:
                break
            below = self.below[page]
            if len(below):
                below = below[np.abs(far - self.apart[below]) - self.radius[below] <= within]
                away = np.sqrt(((self.routers[below] - place) ** 2).sum(axis=1))
                for low, child, distance in zip((away - self.radius[below]).tolist(), below.tolist(), away.tolist()):
                    if low <= within:
                        heapq.heappush(heap, (low, child, distance))
                continue
            near = np.abs(far - self.gaps[page]) <= within
            found = self.vectors[page][near] @ query
            good = found >= least
            some = self.ids[page][near][good]
            other = some != own
            if other.any():
                ids, products = np.concatenate([ids, some[other]]), np.concatenate([products, found[good][other]])
                if len(ids) >= k:
                    order = np.lexsort((ids, -products))[:k]
                    ids, products = ids[order], products[order]
                    least = products[-1]
                    within = reach()
        return ids, products


def _answered(k: int, longest: float):
    """Answer a tree's queries (id, vector, least) from its pages."""

    def run(pages: pa.Table, asked: pa.Table) -> pa.Table:
        found = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
        if pages.num_rows and asked.num_rows:
            tree = _Pages(pages, longest)
            vectors = _matrix(asked.column("vector"), asked.num_rows)
            for own, vector, least in zip(asked.column("id").to_pylist(), vectors, asked.column("least").to_pylist()):
                ids, products = tree.best(own, vector, k, least)
                found.append((np.full(len(ids), own), ids, products))
        return pa.table([np.concatenate(c) for c in zip(*found)], ["query", "id", "product"])

    return run


def _open_cells(routers: np.ndarray, radii: np.ndarray, longest: float):
    """Send each query (id, vector, home, least) to all cells that can hold a product of at least ``least``."""

    def run(batches):
        for batch in batches:
            if not batch.num_rows:
                continue
            vectors, least = _matrix(batch.column(1), batch.num_rows), batch.column(3).to_numpy()
            far = _apart(np.column_stack([vectors, np.zeros(len(vectors))]), routers)
            reach = np.sqrt(np.maximum((vectors * vectors).sum(axis=1) + longest - 2 * least, 0)) + 2 * SLACK * longest**0.5
            rows, cells = np.nonzero(far - radii <= reach[:, None])
            yield pa.RecordBatch.from_arrays([*batch.take(pa.array(rows)).columns, pa.array(cells.astype(np.int32))], ["id", "vector", "home", "least", "cell"])

    return run


def _sound(rows: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    found = rows.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("vector"))
    return found.where("id is not null and size(vector) > 0 and forall(vector, x -> x is not null and not isnan(x) and abs(x) < 1e150)")


def greatest_products(
    vectors: DataFrame, queries: DataFrame, k: int = 20, id_col: str = "vec_id", vector_col: str = "embedding"
) -> DataFrame:
    """The ``k`` vectors with the greatest inner product for each query, its own id left out.

    ``vectors`` and ``queries`` have an id and a vector column each; other columns
    are not read.  Returns ``query_id, rank, <id_col>, product``; ranks start
    with 1, and of equal products the smaller id comes first.  Products are exact
    if all entries are whole numbers and no squared length exceeds 2**53.

    Rows without an id, and vectors that are null, empty or hold null, non-finite
    or immense entries, take no part.  Queries meet vectors of their own length
    only.  Repeated rows are each found.  A query without candidates has no row.
    """
    spark = vectors.sparkSession
    stored, asked = (_sound(rows, id_col, vector_col).checkpoint() for rows in (vectors, queries))
    found = spark.createDataFrame([], "query long, id long, product double")
    lengths = stored.groupBy(F.size("vector").alias("size")).agg(
        F.count("*"), F.max(F.expr("aggregate(vector, 0D, (sum, x) -> sum + x * x)"))).collect()
    for size, n, longest in lengths:
        found = found.unionAll(_searched(stored.where(F.size("vector") == size), asked.where(F.size("vector") == size), size, n, longest, k))
    order = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("product"), "id"))
    return found.withColumn("rank", order).where(F.col("rank") <= k).select(
        F.col("query").alias("query_id"), "rank", F.col("id").alias(id_col), "product")


def _searched(stored: DataFrame, asked: DataFrame, size: int, n: int, longest: float, k: int) -> DataFrame:
    """Candidates for the queries, at least the best k of each, among n vectors of one length."""
    tree_rows = max(PAGE, TREE_BYTES // (8 * size))
    heads = stored.orderBy(F.xxhash64("id"), "id").limit(min(CELLS, -(-n // tree_rows))).toArrow()
    routers = _lifted(_matrix(heads.column("vector"), heads.num_rows), longest)
    row = "id long, vector array<double>, cell int, far double"
    placed = stored.mapInArrow(_placed(routers, longest), row).checkpoint()
    radii, trees = np.full(len(routers), -np.inf), np.zeros(len(routers), int)
    for cell, rows, far in placed.groupBy("cell").agg(F.count("*"), F.max("far")).collect():  # at most CELLS rows
        radii[cell], trees[cell] = far, -(-rows // tree_rows)
    count = F.array(*(F.lit(int(t)) for t in trees))[F.col("cell")]
    pages = placed.withColumn("tree", F.pmod(F.xxhash64("id"), count).cast("int")).groupBy("cell", "tree").applyInArrow(_tree(longest), PAGES).checkpoint()

    def answered(queries: DataFrame) -> DataFrame:
        many = {r[0]: -(-r[1] // (ASKED * int(trees[r[0]]))) for r in queries.groupBy("cell").count().collect()}
        parts = F.array(*(F.lit(max(1, many.get(c, 1))) for c in range(len(trees))))[F.col("cell")]
        split = queries.withColumn("part", F.pmod(F.xxhash64("id"), parts).cast("int"))
        copied = pages.withColumn("part", F.explode(F.sequence(F.lit(0), parts - 1)))
        keys = ["cell", "tree", "part"]
        return copied.groupBy(*keys).cogroup(split.groupBy(*keys)).applyInArrow(_answered(k, longest), "query long, id long, product double")

    tree = F.pmod(F.xxhash64("id"), count).cast("int")
    at_home = asked.mapInArrow(_placed(routers, longest, trees > 0), row)
    first = answered(at_home.select("id", "vector", "cell", tree.alias("tree"), F.lit(float("-inf")).alias("least"))).checkpoint()
    best = first.groupBy(F.col("query").alias("id")).agg(F.when(F.count("*") >= k, F.min("product")).alias("least"))
    bounded = at_home.join(best, "id", "left").select("id", "vector", F.col("cell").alias("home"), F.coalesce("least", F.lit(float("-inf"))).alias("least"))
    spread = bounded.mapInArrow(_open_cells(routers, radii, longest), "id long, vector array<double>, home int, least double, cell int").checkpoint()
    others = spread.withColumn("own", tree).withColumn("tree", F.explode(F.sequence(F.lit(0), count - 1))).where("cell != home or tree != own")
    return first.unionAll(answered(others.select("id", "vector", "cell", "tree", "least")))
