"""Word and phrase hashes of whole Arrow text columns, computed with numpy.

Words are runs of bytes other than ASCII white space (space, tab, line feed,
vertical tab, form feed, carriage return).  Every function works on slices of
a column, so memory follows the slice (or the longest text), not the batch.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

SLICE_BYTES = 1 << 20
_STEP = 0x9E3779B97F4A7C15 & ~7 | 5  # an odd multiplier that is 5 modulo 8
_SPACE = np.zeros(256, bool)
_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
_LETTERS = np.random.default_rng(20260901).integers(0, 2**64, 256, np.uint64, endpoint=False)
_FOLDED = _LETTERS.copy()
_FOLDED[65:91] = _LETTERS[97:123]
_powers: dict[int, np.ndarray] = {}


def _power(base: int, n: int) -> np.ndarray:
    """The first n powers of base, modulo 2**64."""
    if len(_powers.get(base, ())) < n:
        table = np.full(max(n, 2 * SLICE_BYTES), base, np.uint64)
        table[0] = 1
        _powers[base] = np.cumprod(table, dtype=np.uint64)
    return _powers[base][:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every bit depends on every other."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def text_slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """(first row, end row, UTF-8 bytes, offsets) of runs of rows; null is read as empty text.

    A run holds at most ``limit`` bytes, or one longer text.
    """
    texts = texts.fill_null("").cast(pa.large_string())
    if not len(texts):
        return
    _, where, data = texts.buffers()
    offsets = np.frombuffer(where, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        end = max(first + 1, int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1)
        yield first, end, data[offsets[first] : offsets[end]], offsets[first : end + 1] - offsets[first]
        first = end


@dataclass
class Words:
    """Words of some texts: those of text i are numbers splits[i] to splits[i + 1]."""

    hashes: np.ndarray
    splits: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the words of texts, given as one byte array with offsets, start and end."""
    n = len(data)
    if not n:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    inside = ~_SPACE[data]
    begins, stops = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    stops[:-1] &= ~inside[1:]
    edges = offsets[(offsets > 0) & (offsets < n)]
    begins[edges] = inside[edges]
    stops[edges - 1] = inside[edges - 1]
    return np.flatnonzero(begins), np.flatnonzero(stops) + 1


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, fold_case: bool = False) -> np.ndarray:
    """Hash of the bytes between each start and end."""
    n = len(data)
    if not n:
        return np.zeros(len(starts), np.uint64)
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum((_FOLDED if fold_case else _LETTERS)[data] * _power(_STEP, n), out=sums[1:])
    back = _power(pow(_STEP, -1, 2**64), n + 1)
    return mix((sums[ends] - sums[starts]) * back[starts] + (ends - starts).astype(np.uint64))


def words_of(data: np.ndarray, offsets: np.ndarray, fold_case: bool = False) -> Words:
    """Find and hash the words of texts given as one byte array with offsets."""
    starts, ends = word_spans(data, offsets)
    return Words(span_hashes(data, starts, ends, fold_case), np.searchsorted(starts, offsets), starts, ends)


def phrase_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash of each run of ``length`` consecutive words, whatever text they belong to."""
    n = len(hashes) - length + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    total = np.zeros(n, np.uint64)
    for k in range(length):
        total *= np.uint64(_STEP)
        total += hashes[k : k + n]
    return mix(total)


class Remembered:
    """Values worked out for hashes before, such as those of words that come again and again."""

    def __init__(self) -> None:
        self.hashes: np.ndarray = np.zeros(0, np.uint64)
        self.values: np.ndarray | None = None

    def rows(self, hashes: np.ndarray, make: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
        """One row of values for each of the sorted hashes; ``make`` gets the numbers of those not seen before."""
        place = np.searchsorted(self.hashes, hashes)
        new = np.flatnonzero(np.append(self.hashes, ~hashes[-1:])[place] != hashes)
        if len(new) or self.values is None:
            made = make(new)
            self.values = made if self.values is None else np.insert(self.values, place[new], made, axis=0)
            self.hashes = np.insert(self.hashes, place[new], hashes[new])
            place = np.searchsorted(self.hashes, hashes)
        return self.values[place]


def in_parts(batches: Iterator[pa.RecordBatch], most: int) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about so many bytes, or one larger row."""
    for batch in batches:
        rows = max(1, batch.num_rows * most // max(batch.nbytes, 1))
        yield from (batch.slice(at, rows) for at in range(0, batch.num_rows, rows))


def with_columns(docs: DataFrame, inputs: list[str], added: str, make: Callable[..., list[pa.Array]], most: int | None = None) -> DataFrame:
    """Add columns that ``make`` computes from Arrow arrays of the input columns.

    ``added`` is a schema text of comma-separated fields.  All other columns pass
    through; a column that has the name of an added one is replaced.  ``most``
    is about the bytes of rows that ``make`` gets at once; without it, a batch.
    """
    new = StructType.fromDDL(added)
    names = {f.name.lower() for f in new}
    kept = [f for f in docs.schema if f.name.lower() not in names]
    where = [i for i, f in enumerate(docs.schema) if f.name.lower() not in names]
    reads = [docs.columns.index(c) for c in inputs]
    titles = [f.name for f in [*kept, *new]]

    def run(batches):
        for batch in batches if most is None else in_parts(batches, most):
            made = make(*(batch.column(i) for i in reads))
            yield pa.RecordBatch.from_arrays([*(batch.column(i) for i in where), *made], titles)
        pa.default_memory_pool().release_unused()  # the worker lives on

    return docs.mapInArrow(run, StructType([*kept, *new]))
