"""Near-duplicate documents by bottom-k sketches and exact Jaccard similarity.

A document is the set of its distinct word shingles, lower-cased (A-Z only).
One hash function gives each shingle a value; the document's sketch is its k
smallest values.

1. Documents with equal sets are folded into the one with the smallest id.
2. Inverted lists are kept for runs of neighbouring retained values, as long as
   similar documents surely share or all but surely.  Each list first offers its
   members one partner, the list's smallest id, so a list of near copies costs
   one row per member.
3. The smallest values of both sketches together estimate the overlap.
   Partners well below the wanted similarity are let go.  Where a list's smallest
   id was let go by a member, all other members are compared with one another, so
   an unlike document never keeps near copies apart.
4. What is left forms clusters, wider than the final groups.  Inside a cluster,
   exact similarities of whole shingle sets decide.

Lists and clusters with much data are cut into chunks that are compared pair by
pair, so no task holds more than two chunks.

Two large documents at a similarity of 0.8 have no list in common in about one
case in a million.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakefeed.llm.components import components, row_id
from lakefeed.llm.words import mix, phrase_hashes, text_slices, words_of

SKETCH = 64
RUN = 4  # retained values that an inverted list stands for, where similar sets share that many in a row
MARGIN = 0.3
CHUNK_BYTES = 4 << 20


def shingle_sets(texts: pa.Array, shingle: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle values of each text; one value for texts shorter than a shingle."""
    for _, _, data, offsets in text_slices(texts):
        words = words_of(data, offsets, fold_case=True)
        runs = phrase_hashes(words.hashes, shingle).view(np.int64)
        for a, b in zip(words.splits[:-1].tolist(), words.splits[1:].tolist()):
            if b - a >= shingle:
                yield np.unique(runs[a : b - shingle + 1])
            elif b > a:
                yield mix(phrase_hashes(words.hashes[a:b], b - a) + np.uint64(b - a)).view(np.int64)
            else:
                yield np.zeros(0, np.int64)


def _sketches(shingle: int):
    import hashlib

    def run(batches):
        for batch in batches:
            sizes, digests, kept = [], [], []
            for values in shingle_sets(batch.column(1), shingle):
                sizes.append(len(values))
                digests.append(hashlib.blake2b(values.tobytes(), digest_size=16).digest())
                kept.append(values[:SKETCH])
            ends = np.cumsum([0, *map(len, kept)]).astype(np.int32)
            flat = np.concatenate([*kept, np.zeros(0, np.int64)])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()), pa.ListArray.from_arrays(ends, flat)],
                ["id", "n_shingles", "digest", "sketch"],
            )

    return run


def run_lengths(percent: int) -> dict[int, int]:
    """Lengths of the runs to keep lists for, each with the largest sketch that needs it.

    Of the values of two similar sets, in order, at most 100 - percent in a hundred
    are not shared.  These cut the shared ones into runs, of which the longest has
    at least the mean length; in small sets that can be less than ``RUN``.
    """
    found = {RUN: SKETCH}
    for size in range(1, SKETCH + 1):
        apart = size * (100 - percent) // 100
        longest = -(-(size - apart) // (apart + 1))
        if apart and 0 < longest < RUN:
            found[longest] = size
    return found


def linked_in(sets: list[np.ndarray], percent: int, most: int | None = None) -> list[tuple[int, int]]:
    """A spanning forest, as pairs of list positions, of the links among some sets.

    Two sets are linked if 100 * intersection >= percent * union.  Each set is
    compared with all that no link has reached yet.  Sets of ``most`` values are
    the smallest of larger sets; two sets are compared as far as both reach.
    """
    sizes = np.array([len(s) for s in sets])
    values, codes = np.unique(np.concatenate(sets), return_inverse=True)
    ends = np.cumsum(sizes)
    parts = [codes[e - n : e] for e, n in zip(ends, sizes)]
    tops = np.array([p[-1] if len(p) == most else len(values) for p in parts])
    marked = np.zeros(len(values), np.int32)
    left, flat, begins = np.arange(len(sets)), codes, ends - sizes
    found, front = [], []
    while len(left):
        if not front:  # the next set starts a group of its own
            front, flat, left, begins = [left[0]], flat[sizes[left[0]] :], left[1:], begins[1:] - sizes[left[0]]
            continue
        at = front.pop()
        marked[parts[at]] = 1
        both = np.add.reduceat(marked[flat], begins)
        marked[parts[at]] = 0
        if most is None:
            either = sizes[left] + sizes[at] - both
        else:
            either = np.add.reduceat(flat <= tops[at], begins, dtype=np.int64) + np.searchsorted(parts[at], tops[left], "right") - both
        near = 100 * both >= percent * either
        if near.any():
            found += [(int(at), int(i)) for i in left[near]]
            front += left[near].tolist()
            flat, left = flat[np.repeat(~near, sizes[left])], left[~near]
            begins = np.cumsum(sizes[left]) - sizes[left]
    return found


def _sketch_sets(sketches: pa.Array) -> Iterator[np.ndarray]:
    ends = sketches.offsets.to_numpy()
    values = sketches.values.to_numpy()
    return (values[a:b] for a, b in zip(ends[:-1].tolist(), ends[1:].tolist()))


def _links(sets_of, percent: int, most: int | None = None):
    """Link the rows (group, id, data) of each group; ``sets_of`` gives the sets of a column of data."""

    def run(batches):
        def linked(ids, parts):
            ids = np.concatenate(ids)
            pairs = linked_in([s for p in parts for s in sets_of(p)], percent, most)
            a, b = (np.array([ids[p[k]] for p in pairs], np.int64) for k in (0, 1))
            return pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])

        group, ids, parts = None, [], []
        for batch in batches:  # sorted by group
            if not batch.num_rows:
                continue
            groups = batch.column(0).to_numpy(zero_copy_only=False)
            cuts = [0, *(np.flatnonzero(groups[1:] != groups[:-1]) + 1).tolist(), len(groups)]
            for a, b in zip(cuts[:-1], cuts[1:]):
                if groups[a] != group and ids:
                    yield linked(ids, parts)
                    ids, parts = [], []
                group = groups[a]
                ids.append(batch.column(1)[a:b].to_numpy(zero_copy_only=False))
                parts.append(batch.column(2)[a:b])
        if ids:
            yield linked(ids, parts)

    return run


def _dealt(rows: DataFrame, group: str, data: str, chunks: str) -> DataFrame:
    """Rows (group, id, data) such that any two rows of a group meet in one of the new groups."""
    own = rows.withColumn("chunks", F.expr(chunks)).withColumn("own", F.expr("cast(pmod(xxhash64(id), chunks) as int)"))
    each = own.select("id", data, group, "own", F.explode(F.expr("sequence(0, chunks - 1)")).alias("other"))
    met = each.select(F.xxhash64(group, F.least("own", "other"), F.greatest("own", "other")).alias("group"), "id", data)
    return met.repartition("group").sortWithinPartitions("group")


def near_duplicates(
    docs: DataFrame, shingle: int = 5, similarity: float = 0.8, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Group documents whose shingle sets have at least the given Jaccard similarity.

    Returns one row per input row: the id column, ``n_shingles`` (set size),
    ``component_id`` (the smallest id that links reach, itself included) and
    ``kept`` (whether that is the row's own id), plus ``row_id``, the id used
    for rows without one.  Texts that are null or hold no word have an empty
    set and are linked with nothing.  Other columns of ``docs`` are not read.
    """
    percent = round(100 * similarity)
    texts = docs.select(row_id(id_col, text_col).alias("id"), F.col(text_col).alias("text"))
    sets = texts.mapInArrow(_sketches(shingle), "id long, n_shingles long, digest binary, sketch array<long>").checkpoint()

    first = sets.where("n_shingles > 0").groupBy("digest").agg(F.min("id").alias("first"))
    own = sets.select("id", "n_shingles", "digest").join(first, "digest", "left").select(
        "id", "n_shingles", F.coalesce("first", "id").alias("first"))
    leaders = sets.join(first.select(F.col("first").alias("id")), "id", "left_semi").dropDuplicates(["id"]).select("id", "sketch")

    runs = [
        f"transform(slice(sketch, 1, if(size(sketch) between {run} and {most}, size(sketch) - {run - 1}, 0)), (v, i) -> xxhash64(slice(sketch, i + 1, {run})))"
        for run, most in run_lengths(percent).items()]
    lists = leaders.select("id", F.explode(F.expr(f"concat({', '.join(runs)})")).alias("list"))
    shared = lists.groupBy("list").agg(F.min("id").alias("partner"), F.count("*").alias("n"), F.bit_xor(F.xxhash64("id")).alias("members")).where("n > 1")
    shared = shared.groupBy("partner", "n", "members").agg(F.min("list").alias("list"))  # one of the lists with the same members
    entries = lists.join(shared.drop("members"), "list").where("id != partner").checkpoint()
    union = f"slice(array_sort(array_union(sketch, other)), 1, {SKETCH})"
    offered = (
        entries.select("id", "partner").distinct()
        .join(leaders, "id")
        .join(leaders.select(F.col("id").alias("partner"), F.col("sketch").alias("other")), "partner")
        .withColumn("union", F.expr(union))
        .select("id", "partner", F.expr(f"size(array_intersect(array_intersect(union, sketch), other)) >= {similarity - MARGIN} * size(union)").alias("near"))
        .checkpoint()
    )
    mixed = entries.where("n > 2").join(offered.where("not near"), ["id", "partner"]).select("list").distinct()
    rest = entries.join(mixed, "list").join(leaders, "id")
    met = _dealt(rest, "list", "sketch", f"cast(ceil(n * {8 * SKETCH} / {CHUNK_BYTES}) as int)").mapInArrow(
        _links(_sketch_sets, round(100 * (similarity - MARGIN)), SKETCH), "a long, b long")
    near = offered.where("near").select("id", "partner").unionAll(met)
    clusters = components(near).checkpoint()

    members = clusters.join(texts, "id")
    sizes = clusters.join(sets.select("id", "n_shingles"), "id").groupBy("component").agg(F.sum("n_shingles").alias("n"))
    links = _dealt(members.join(sizes, "component"), "component", "text", f"cast(ceil(n * 8 / {CHUNK_BYTES}) as int)").mapInArrow(
        _links(partial(shingle_sets, shingle=shingle), percent), "a long, b long")
    groups = components(links)

    found = own.join(groups.select(F.col("id").alias("first"), "component"), "first", "left").select(
        F.when(F.col("id") < (1 << 62), F.col("id")).alias(id_col), "n_shingles",
        F.coalesce("component", "first").alias("component_id"),
        F.col("id").alias("row_id"))
    return found.select(id_col, "n_shingles", "component_id", (F.col("row_id") == F.col("component_id")).alias("kept"), "row_id")


def without_near_duplicates(docs: DataFrame, shingle: int = 5, similarity: float = 0.8) -> DataFrame:
    """One document of each near-duplicate group, with all columns of ``docs``.

    The document with the smallest id stays; of repeated rows, one stays.
    """
    kept = near_duplicates(docs, shingle, similarity).where("kept").select(F.col("row_id").alias("near_duplicate_row")).distinct()
    rows = docs.withColumn("near_duplicate_row", row_id("doc_id", "text"))
    return rows.join(kept, "near_duplicate_row", "left_semi").dropDuplicates(["near_duplicate_row"]).drop("near_duplicate_row")
