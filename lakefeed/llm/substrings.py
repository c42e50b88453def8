"""Removal of passages that repeat across documents, by prefix-partitioned suffix trees.

A suffix is a text from one of its words on.  Only its first ``window`` words
matter, since a longer repeat is covered by the overlapping windows inside it,
so each tree ends at that depth and a leaf path is kept as one 64-bit label.

1. The suffixes of all documents are split by prefix into groups that fit in
   memory.  The borders are quantiles over the hashed leading words, so a
   prefix is one word long where words are rare and up to four where they are
   frequent.
2. Sorting a group's labels yields its tree.  Nodes at full depth with more
   than one leaf are the repeats; every leaf outside the node's first document
   is reported to its own document.
3. Each document drops the words that its reported windows cover.

A sample of the texts sets the borders.  It decides how even the groups are,
never what they find.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakefeed.llm.components import row_id
from lakefeed.llm.words import Words, in_parts, mix, phrase_hashes, text_slices, with_columns, words_of

GROUP_BYTES = 8 << 20  # of text whose suffixes make up a group
SAMPLE_BYTES = 16 << 20
BLOCK = 2048  # documents whose reports travel together
CHUNK = 1 << 19  # suffixes sorted at once on their way to the groups


def _windows(words: Words, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Word numbers at which a window starts inside one text, and the labels of those windows."""
    labels = phrase_hashes(words.hashes, window)
    ends = np.repeat(words.splits[1:], np.diff(words.splits))[: len(labels)]
    at = np.flatnonzero(np.arange(len(labels)) + window <= ends)
    return at, labels[at]


def _prefixes(words: Words, at: np.ndarray) -> np.ndarray:
    """The first four words of each suffix, 16 bits each, in an order-keeping number."""
    code = np.zeros(len(at), np.uint64)
    for k in range(4):
        code = code << np.uint64(16) | words.hashes[at + k] >> np.uint64(48)
    return code


def _sampled(window: int):
    def run(batches):
        for batch in batches:
            for _, _, data, offsets in text_slices(batch.column(0)):
                words = words_of(data, offsets)
                code = _prefixes(words, _windows(words, window)[0][::20])
                yield pa.RecordBatch.from_arrays([pa.array((code >> np.uint64(1)).view(np.int64))], ["code"])

    return run


PACKED = "key int, ids binary, counts binary, labels binary"


def _packed(keys: np.ndarray, ids: np.ndarray, labels: np.ndarray) -> pa.RecordBatch:
    """One row per key: its labels end to end, with runs of the documents they belong to."""
    order = np.argsort(keys, kind="stable")
    keys, ids, labels = keys[order], ids[order], labels[order]
    cuts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])) if len(keys) else keys
    rows = []
    for a, b in zip(cuts, np.append(cuts[1:], len(keys))):
        runs = np.flatnonzero(np.append(True, ids[a + 1 : b] != ids[a : b - 1]))
        counts = np.diff(np.append(runs, b - a))
        rows.append((int(keys[a]), ids[a:b][runs].tobytes(), counts.tobytes(), labels[a:b].tobytes()))
    columns = zip(*rows) if rows else ([], [], [], [])
    types = (pa.int32(), pa.binary(), pa.binary(), pa.binary())
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], ["key", "ids", "counts", "labels"])


def _unpacked(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """The labels of some packed rows, and the document of each."""
    joined = lambda name, kind: np.concatenate([np.frombuffer(x.as_buffer(), kind) for x in table.column(name)])
    return joined("labels", np.uint64), np.repeat(joined("ids", np.int64), joined("counts", np.int64))


def _suffixes(window: int, borders: list[int]):
    """Deal out the suffix labels of all documents to the groups of their prefixes."""
    bounds = np.array(borders, np.uint64) << np.uint64(1)

    def run(batches):
        pa.default_memory_pool().release_unused()  # what the worker's earlier tasks left
        held, size = ([], [], []), 0
        for batch in in_parts(batches, 4 << 20):
            row_ids = batch.column(0).to_numpy()
            for first, end, data, offsets in text_slices(batch.column(1)):
                words = words_of(data, offsets)
                at, labels = _windows(words, window)
                if not len(at):
                    continue
                docs = np.searchsorted(words.splits, at, "right") - 1
                groups = np.searchsorted(bounds, _prefixes(words, at), "right").astype(np.int32)
                for part, new in zip(held, (groups, row_ids[first:end][docs], labels)):
                    part.append(new)
                size += len(at)
                if size >= CHUNK:
                    yield _packed(*map(np.concatenate, held))
                    held, size = ([], [], []), 0
        if size:
            yield _packed(*map(np.concatenate, held))

    return run


def _repeats(blocks: int):
    """The leaves of a group's tree that lie outside their node's first document, by block of documents."""

    def found(table: pa.Table) -> pa.Table:
        labels, docs = _unpacked(table)
        order = np.argsort(labels)
        labels, docs = labels[order], docs[order]
        nodes = np.flatnonzero(np.append(True, labels[1:] != labels[:-1]))
        first = np.minimum.reduceat(docs, nodes)
        later = docs > np.repeat(first, np.diff(np.append(nodes, len(docs))))
        labels, docs = labels[later], docs[later]
        order = np.argsort(docs, kind="stable")
        labels, docs = labels[order], docs[order]
        keys = (mix(docs.view(np.uint64)) % np.uint64(blocks)).astype(np.int32)
        return pa.Table.from_batches([_packed(keys, docs, labels)])

    return found


def _gathered(table: pa.Table) -> pa.Table:
    """All reported labels of each document of a block."""
    labels, docs = _unpacked(table)
    order = np.argsort(docs, kind="stable")
    labels, docs = labels[order], docs[order]
    runs = np.flatnonzero(np.append(True, docs[1:] != docs[:-1]))
    ends = (np.append(runs, len(docs)) * 8).astype(np.int32)
    found = pa.Array.from_buffers(pa.binary(), len(runs), [None, pa.py_buffer(ends), pa.py_buffer(labels.tobytes())])
    return pa.table({"repeats_row": docs[runs], "repeats_found": found})


def _cut(window: int):
    """Remove from each text the words covered by its reported windows; count its words and the removed ones."""

    def cut(texts: pa.Array, reported: pa.Array) -> list[pa.Array]:
        counts, removed, parts = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], [pa.array([], pa.string())]
        for first, end, data, offsets in text_slices(texts):
            words = words_of(data, offsets)
            at, labels = _windows(words, window)
            cover = np.zeros(len(words.hashes) + 1, np.int64)
            where = np.searchsorted(at, words.splits)
            for row in np.flatnonzero(reported[first:end].is_valid().to_numpy(zero_copy_only=False)).tolist():
                known = np.frombuffer(reported[first + row].as_buffer(), np.uint64)
                a, b = where[row], where[row + 1]
                hit = at[a:b][np.isin(labels[a:b], known)]
                cover[hit] += 1
                cover[hit + window] -= 1
            gone = np.cumsum(cover[:-1]) > 0
            counts.append(np.diff(words.splits))
            removed.append(np.diff(np.append(0, np.cumsum(gone))[words.splits]))
            # a removed word takes the white space after it along
            stops = np.minimum(np.append(words.starts[1:], len(data)), np.repeat(offsets[1:], np.diff(words.splits)))
            edge = np.zeros(len(data) + 1, np.int32)
            edge[words.starts[gone]] += 1
            edge[stops[gone]] -= 1
            stays = np.cumsum(edge[:-1]) == 0
            ends = np.append(0, np.cumsum(stays))[offsets].astype(np.int32)
            parts.append(pa.Array.from_buffers(
                pa.string(), end - first, [None, pa.py_buffer(ends), pa.py_buffer(data[stays].tobytes())]))
        left = pc.if_else(texts.is_valid(), pa.concat_arrays(parts), pa.scalar(None, pa.string()))
        return [left, pa.array(np.concatenate(counts)), pa.array(np.concatenate(removed))]

    return cut


def without_repeats(docs: DataFrame, window: int = 13, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Cut passages out of texts that start in a document with a smaller id.

    Words are runs of characters other than ASCII white space, compared
    unchanged.  A word goes if it lies in ``window`` (at least 4) consecutive
    words of its document whose sequence also occurs in a document with a
    smaller id.  All windows are judged on the input.

    Returns all rows and columns of ``docs``, the text without those words
    (other white space stays, null stays null), and adds ``words_before`` and
    ``words_removed``, replacing columns of these names.  Rows that share an id
    count as one document; a row without one counts as the last.
    """
    texts = docs.select(row_id(id_col, text_col).alias("id"), F.col(text_col).alias("text"))
    size, rows = texts.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0)), F.count("*")).first()
    groups = 1 + size // GROUP_BYTES
    borders = []
    if groups > 1:
        codes = texts.select("text").sample(min(1.0, SAMPLE_BYTES / size), seed=13).mapInArrow(_sampled(window), "code long")
        borders = codes.agg(F.percentile_approx("code", [k / groups for k in range(1, groups)], 100 * groups)).first()[0] or []
    suffixes = texts.mapInArrow(_suffixes(window, borders), PACKED)
    found = suffixes.groupBy("key").applyInArrow(_repeats(1 + rows // BLOCK), PACKED)
    reported = found.groupBy("key").applyInArrow(_gathered, "repeats_row long, repeats_found binary")
    joined = docs.withColumn("repeats_row", row_id(id_col, text_col)).join(reported, "repeats_row", "left")
    cut = with_columns(joined, [text_col, "repeats_found"], f"`{text_col}` string, words_before long, words_removed long", _cut(window), most=4 << 20)
    own = [c for c in docs.columns if c not in ("words_before", "words_removed")]
    return cut.select(*own, "words_before", "words_removed")
