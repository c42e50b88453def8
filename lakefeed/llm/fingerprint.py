"""Document fingerprints by locally consistent parsing.

A text's bytes are cut into phrases of two to about a dozen symbols, the
phrases into longer ones, and so on up to one name for the whole text.  Where
a cut falls is decided by deterministic coin tossing: each symbol is replaced
by the position and value of the lowest bit in which it differs from its left
neighbour, until few distinct labels are left, and phrases start at the local
minima of those.  A cut so depends on a few neighbours only, and equal passages
are cut into equal phrases wherever they stand.

A fingerprint holds the whole text's name and, in ``BINS`` bins, the smallest
name among the phrases of the third level (some 25 bytes each).  The share of
equal bins tells how alike two texts are.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakefeed.llm.components import row_id
from lakefeed.llm.words import _LETTERS, _STEP, _power, mix, text_slices

BINS = 32
LEVEL = 3
PART_BYTES = 16 << 20
_NONE = np.uint64(2**64 - 1)


def _tossed(symbols: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Label symbols, of which no neighbours are equal, so that still none are."""
    one = symbols.dtype.type(1)
    differ = symbols.copy()
    differ[1:] ^= symbols[:-1]
    differ[first] = one
    low = np.bitwise_count((differ & (~differ + one)) - one)
    return (low << 1) | ((symbols >> low.astype(symbols.dtype)) & one).astype(np.uint8)


def _phrases(symbols: np.ndarray, names: np.ndarray, splits: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Names of the phrases of each text, and where each text's phrases begin."""
    first = np.zeros(len(symbols) + 1, bool)
    first[splits] = True
    runs = np.flatnonzero(np.append(True, symbols[1:] != symbols[:-1]) | first[:-1])
    lengths = np.diff(np.append(runs, len(symbols)))
    symbols, names, splits = symbols[runs], names[runs], np.searchsorted(runs, splits)
    longer = lengths > 1
    names[longer] = mix(names[longer] + lengths[longer].astype(np.uint64))
    starts = np.unique(splits[splits < len(symbols)])
    labels = symbols
    for _ in range(3 if symbols.dtype == np.uint8 else 4):  # down to six labels
        labels = _tossed(labels, starts)
    cut = np.ones(len(labels), bool)
    cut[1:] = labels[1:] < labels[:-1]
    ends = np.append(starts[1:], len(labels)) - 1
    rises = np.append(labels[1:] > labels[:-1], True)
    rises[ends] = True
    cut &= rises
    cut[starts[starts + 1 < len(cut)] + 1] = False  # a phrase has two symbols, but for the last
    cut[starts] = True
    begins = np.flatnonzero(cut)
    lengths = np.diff(np.append(begins, len(names)))
    place = np.arange(len(names)) - np.repeat(begins, lengths)
    sums = np.add.reduceat(names * _power(_STEP, 64)[place], begins)
    return np.where(lengths > 1, mix(sums), names[begins]), np.searchsorted(begins, splits)


def fingerprints(texts: pa.Array) -> np.ndarray:
    """One row per text: its whole name, then the bins."""
    out = np.full((len(texts), BINS + 1), _NONE, np.uint64)
    for first, end, data, splits in text_slices(texts):
        if not len(data):
            continue
        symbols, names, level = data, _LETTERS[data], 0
        while level < LEVEL or np.diff(splits).max() > 1:
            names, splits = _phrases(symbols, names, splits)
            symbols, level = names, level + 1
            if level == LEVEL:
                rows = np.repeat(np.arange(first, end), np.diff(splits))
                np.minimum.at(out, (rows, 1 + (names >> np.uint64(40)).astype(np.int64) % BINS), mix(names))
        filled = np.diff(splits) > 0
        out[first:end][filled, 0] = names[splits[:-1][filled]]
    return out


def likeness(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Share of equal bins among those filled on either side; 1 for two empty texts."""
    a, b = a[:, 1:], b[:, 1:]
    filled = ((a != _NONE) | (b != _NONE)).sum(axis=1)
    return np.where(filled > 0, ((a == b) & (a != _NONE)).sum(axis=1) / np.maximum(filled, 1), 1.0)


def _hex(prints: np.ndarray) -> pa.Array:
    """The whole name in 16 digits, then 4 of each bin."""
    digits = np.concatenate([prints[:, :1].astype(">u8").view(np.uint8), (prints[:, 1:] >> np.uint64(48)).astype(">u2").view(np.uint8)], axis=1)
    return pa.array([row.tobytes().hex() for row in digits])


def _compared(ids, texts: pa.Array, following: pa.Array) -> list:
    """The result columns of documents and the documents that follow them."""
    texts, following = texts.fill_null(""), following.fill_null("")
    lengths = pc.utf8_length(texts)
    edited = pa.array([t[: n - n // 2] + f[: n // 2] for t, f, n in zip(texts.to_pylist(), following.to_pylist(), lengths.to_pylist())], pa.string())
    whole = fingerprints(pa.concat_arrays([following[:1], texts])) if len(texts) else fingerprints(texts)
    own, after = whole[1:], whole[:-1]
    if len(texts) and following[1:] != texts[:-1]:
        after = fingerprints(following)
    changed = fingerprints(edited)
    return [ids, pc.cast(lengths, pa.int64()), pa.array([hashlib.sha256(t.encode()).hexdigest() for t in edited.to_pylist()]),
            _hex(own), _hex(changed), pa.array(likeness(own, changed)), pa.array(likeness(own, after))]


_RESULT = "id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"
_NAMES = [x.split()[0] for x in _RESULT.split(", ")]


def _in_order(batches):
    """Compare sorted documents with the ones before them; hand out both ends of the partition."""
    before, end = None, None

    def edges(ids, texts, kind):
        empty = [pa.nulls(len(ids), t) for t in (pa.int64(), pa.string(), pa.string(), pa.string(), pa.float64(), pa.float64())]
        return pa.RecordBatch.from_arrays([ids, *empty, texts, pa.array([kind] * len(ids))], [*_NAMES, "text", "edge"])

    for batch in batches:
        ids, texts = batch.column(0), batch.column(1)
        for at in range(0, len(ids), 2000):
            some, own = ids[at : at + 2000], texts[at : at + 2000]
            if before is None:
                yield edges(some[:1], own[:1], "first")
                following, some_own = own[:-1], own[1:]
                rows = _compared(some[1:], some_own, following)
            else:
                rows = _compared(some, own, pa.concat_arrays([before, own[:-1]]))
            before, end = own[-1:], some[-1:]
            yield pa.RecordBatch.from_arrays([*rows, pa.nulls(len(rows[0]), pa.string()), pa.nulls(len(rows[0]), pa.string())], [*_NAMES, "text", "edge"])
    if before is not None:
        yield edges(end, before, "last")


def _pairs(batches):
    for batch in batches:
        yield pa.RecordBatch.from_arrays(_compared(*batch.columns), _NAMES)


def compare_with_next(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Fingerprint each document and a copy whose second half comes from the next one.

    The next document is the one with the next smaller id; after the smallest
    comes the largest.  The copy has the last floor(n/2) of the document's n
    code points replaced by as many of the next document's first ones, or all
    it has.  Returns the id column, ``n_chars``, ``edited_sha256``, both
    fingerprints, and the likeness (0 to 1) of the document to its edited copy
    and to the next document.  A null text is read as empty.
    """
    texts = docs.select(row_id(id_col, text_col).alias("id"), F.col(text_col).alias("text"))
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    ordered = texts.repartitionByRange(1 + size // PART_BYTES, "id").sortWithinPartitions("id", "text")
    found = ordered.mapInArrow(_in_order, _RESULT + ", text string, edge string").checkpoint()

    # each partition's first document follows the last one of the partition before: two rows a partition
    edges = found.where("edge is not null").select("id", "edge", F.coalesce("text", F.lit("")).alias("text"))
    order = Window.orderBy("id", F.when(F.col("edge") == "first", 0).otherwise(1))
    ends = edges.select("id", "edge").withColumn("next", F.lag("id").over(order))
    ends = ends.where("edge = 'first'").select("id", "next")
    largest = edges.where("edge = 'last'").agg(F.max("id").alias("largest"))
    firsts = edges.where("edge = 'first'").join(ends, "id").crossJoin(largest).select("id", "text", F.coalesce("next", "largest").alias("next"))
    lasts = edges.where("edge = 'last'").select(F.col("id").alias("next"), F.col("text").alias("following"))
    joined = firsts.join(lasts, "next").select("id", "text", "following").mapInArrow(_pairs, _RESULT)
    every = found.where("edge is null").select(*_NAMES).unionAll(joined)
    return every.select(F.when(F.col("id") < (1 << 62), F.col("id")).alias(id_col), *_NAMES[1:])
