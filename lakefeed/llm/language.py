"""Language identification by unigram piece models that sum over all segmentations.

Every language has its own probabilities for the pieces of one public
vocabulary.  A word's probability is the sum over all ways to cut it into
pieces, which the forward algorithm finds without listing them; a text's is the
product over its words.  The probabilities are learned by expectation
maximisation, which counts each piece by its share in all segmentations.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakefeed.llm.pieces import SPACE, Vocabulary, ragged, read_vocabulary, vocabulary_path
from lakefeed.llm.words import Remembered, span_hashes, text_slices, with_columns, words_of

SAMPLE = 250  # most documents of each language to learn from
ROUNDS = 3
REMEMBERED = 1 << 21  # words kept by a worker
STRAY = 1e-9  # probability of a byte that no piece covers
LETTER = r"\p{L}"


@dataclass
class Model:
    languages: list[str]
    hashes: np.ndarray  # of the pieces, in order
    lengths: list[int]  # bytes that pieces have
    logs: np.ndarray  # (pieces + 1, languages) log probabilities; the last row is that of a byte by itself
    known: Remembered = field(default_factory=Remembered)  # log probabilities of words seen so far


@dataclass
class Lattice:
    """All ways to cut words into pieces.

    Words are first parted where no piece reaches across; the sum over all ways
    is the product of the parts' sums.  A part of n bytes has n + 1 slots, and
    each piece found leads from one slot to a later one.
    """

    pieces: np.ndarray  # number of each piece found
    begins: np.ndarray  # the slots before and after it
    ends: np.ndarray
    part: np.ndarray  # the part it lies in
    firsts: np.ndarray  # first and last slot of each part
    lasts: np.ndarray
    words: np.ndarray  # first part of each word


def _pieces(vocabulary: Vocabulary) -> tuple[np.ndarray, list[int], np.ndarray]:
    """Hashes of the pieces in order, the lengths they have, and their probabilities whatever the language."""
    own = [(p.replace(SPACE, " ").encode(), s) for p, s in zip(vocabulary.pieces, vocabulary.log_probs) if s > -np.inf]
    own = [(p, s) for p, s in own if b" " not in p[1:]]  # a word has one space, at its beginning
    ends = np.cumsum([len(p) for p, _ in own])
    starts = np.append(0, ends[:-1])
    hashes = span_hashes(np.frombuffer(b"".join(p for p, _ in own), np.uint8), starts, ends)
    order = np.argsort(hashes)
    return hashes[order], sorted({len(p) for p, _ in own}), np.exp([own[i][1] for i in order])


def _spaced(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The words' bytes end to end, each after a space, and where the words begin."""
    flat, splits = ragged(data, starts, ends - starts)
    return np.insert(flat, splits[:-1], 32), splits + np.arange(len(splits))


def _found(hashes: np.ndarray, flat: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Number of the piece at each span; len(hashes) if there is none."""
    spans = span_hashes(flat, starts, ends)
    likely = np.zeros(1 << 20, bool)
    likely[hashes >> np.uint64(44)] = True
    some = np.flatnonzero(likely[spans >> np.uint64(44)])
    at = np.minimum(np.searchsorted(hashes, spans[some]), len(hashes) - 1)
    found = np.full(len(spans), len(hashes))
    found[some] = np.where(hashes[at] == spans[some], at, len(hashes))
    return found


def lattice(hashes: np.ndarray, lengths: list[int], flat: np.ndarray, splits: np.ndarray) -> Lattice:
    """Find every piece in words that lie end to end; each byte may also stand by itself."""
    here = np.arange(len(flat))
    left = np.repeat(splits[1:], np.diff(splits)) - here
    pieces, begins, ends = [np.full(len(flat), len(hashes))], [here], [here + 1]
    for length in lengths:
        at = np.flatnonzero(left >= length)
        found = _found(hashes, flat, at, at + length)
        hit = found < len(hashes)
        pieces.append(found[hit])
        begins.append(at[hit])
        ends.append(at[hit] + length)
    piece, begin, end = map(np.concatenate, (pieces, begins, ends))
    across = np.cumsum(np.bincount(begin + 1, minlength=len(flat) + 2) - np.bincount(end, minlength=len(flat) + 2))
    parts = np.flatnonzero(across[: len(flat)] == 0)
    part = np.searchsorted(parts, begin, "right") - 1
    number = np.arange(len(parts))
    return Lattice(
        piece, begin + part, end + part, part, parts + number, np.append(parts[1:], len(flat)) + number, np.searchsorted(parts, splits[:-1]))


def _summed(begins: np.ndarray, ends: np.ndarray, steps: np.ndarray, weights: np.ndarray, pieces: np.ndarray, slots: int) -> np.ndarray:
    """Log of the summed probability of all ways from a part's first slot to each slot.

    ``steps`` is how far each piece's end lies from that first slot.
    """
    order = np.lexsort((ends, steps))
    begins, ends, steps, pieces = begins[order], ends[order], steps[order], pieces[order]
    groups = np.flatnonzero(np.diff(ends, prepend=-1) | np.diff(steps, prepend=-1))  # pieces that end in one slot
    turns = np.flatnonzero(np.diff(steps[groups], prepend=-1))
    ahead = np.zeros((slots, weights.shape[1]))
    for a, b in zip(turns, np.append(turns[1:], len(groups))):
        low, high = groups[a], groups[b] if b < len(groups) else len(order)
        first = groups[a:b] - low
        ways = ahead[begins[low:high]] + weights[pieces[low:high]]
        top = np.maximum.reduceat(ways, first)
        ways -= np.repeat(top, np.diff(first, append=high - low), axis=0)
        ahead[ends[groups[a:b]]] = top + np.log(np.add.reduceat(np.exp(ways), first))
    return ahead


def word_logs(found: Lattice, weights: np.ndarray) -> np.ndarray:
    """Log probability of each word under each language, over all ways to cut it."""
    if not len(found.words):
        return np.zeros((0, weights.shape[1]))
    ahead = _summed(found.begins, found.ends, found.ends - found.firsts[found.part], weights, found.pieces, found.lasts[-1] + 1)
    return np.add.reduceat(ahead[found.lasts], found.words)


def expected_pieces(found: Lattice, weights: np.ndarray, count: np.ndarray) -> np.ndarray:
    """How often each piece is used on average, in words that occur ``count`` times, under one language."""
    slots = found.lasts[-1] + 1
    ahead = _summed(found.begins, found.ends, found.ends - found.firsts[found.part], weights, found.pieces, slots)[:, 0]
    behind = _summed(slots - 1 - found.ends, slots - 1 - found.begins, found.lasts[found.part] - found.begins, weights, found.pieces, slots)[::-1, 0]
    share = np.exp(ahead[found.begins] + weights[found.pieces, 0] + behind[found.ends] - ahead[found.lasts][found.part])
    times = np.repeat(count, np.diff(found.words, append=len(found.lasts)))[found.part]
    return np.bincount(found.pieces, share * times, len(weights))[:-1]


def fit(vocabulary: Vocabulary, texts: pa.Array, languages: list[str]) -> Model | None:
    """Learn piece probabilities from texts of known language; None without any."""
    names = sorted(set(languages))
    if not names:
        return None
    hashes, lengths, prior = _pieces(vocabulary)
    prior = prior / prior.sum()
    logs = np.full((len(prior) + 1, len(names)), np.log(STRAY))
    which = np.array([names.index(x) for x in languages])
    for k in range(len(names)):
        seen: dict[bytes, int] = {}
        for _, _, data, offsets in text_slices(texts.filter(pa.array(which == k)), 4 << 20):
            words = words_of(data, offsets)
            _, at, counts = np.unique(words.hashes, return_index=True, return_counts=True)
            raw = data.tobytes()
            for a, b, n in zip(words.starts[at].tolist(), words.ends[at].tolist(), counts.tolist()):
                seen[raw[a:b]] = seen.get(raw[a:b], 0) + n
        ends = np.cumsum([len(w) for w in seen], dtype=np.int64)
        flat, splits = _spaced(np.frombuffer(b"".join(seen), np.uint8), np.append(0, ends)[: len(ends)], ends)
        count = np.array(list(seen.values()), float)
        logs[:-1, k] = np.log(prior)
        found = lattice(hashes, lengths, flat, splits) if seen else None
        for _ in range(ROUNDS if seen else 0):
            used = expected_pieces(found, logs[:, k : k + 1], count)
            logs[:-1, k] = np.log((used + 10 * prior) / (used.sum() + 10))
    return Model(names, hashes, lengths, logs)


def _word_logs(model: Model, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Log probability of each word under each language."""
    logs = np.zeros((len(starts), len(model.languages)))
    for a in range(0, len(starts), 8192):
        found = lattice(model.hashes, model.lengths, *_spaced(data, starts[a : a + 8192], ends[a : a + 8192]))
        logs[a : a + 8192] = word_logs(found, model.logs)
    return logs


def guess(model: Model | None, texts: pa.Array) -> tuple[list[str], np.ndarray]:
    """The likeliest language of each text and its probability; ``und`` and 0 without letters."""
    if model is None:
        return ["und"] * len(texts), np.zeros(len(texts))
    logs = np.zeros((len(texts), len(model.languages)))
    for first, end, data, offsets in text_slices(texts, 2 << 20):
        words = words_of(data, offsets)
        if not len(words.hashes):
            continue
        hashes, at, number = np.unique(words.hashes, return_index=True, return_inverse=True)
        if len(model.known.hashes) > REMEMBERED:
            model.known = Remembered()
        known = model.known.rows(hashes, lambda new: _word_logs(model, data, words.starts[at[new]], words.ends[at[new]]))
        sums = np.concatenate([np.zeros((1, len(model.languages))), np.cumsum(known[number], axis=0)])
        logs[first:end] = sums[words.splits[1:]] - sums[words.splits[:-1]]
    odds = np.exp(logs - logs.max(axis=1, keepdims=True))
    best = odds.argmax(axis=1)
    lettered = pc.match_substring_regex(texts.fill_null(""), LETTER).to_numpy(zero_copy_only=False)
    return [model.languages[i] if there else "und" for i, there in zip(best, lettered)], np.where(lettered, 1 / odds.sum(axis=1), 0.0)


def train(docs: DataFrame, path: str | None = None) -> Model | None:
    """Learn from the text and non-null ``lang`` of at most ``SAMPLE`` documents per language.

    The sample is drawn by a hash of ``doc_id``; only it reaches the driver.
    """
    drawn = docs.where("lang is not null and doc_id is not null").select("doc_id", "lang").withColumn(
        "turn", F.row_number().over(Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id"))).where(F.col("turn") <= SAMPLE)
    rows = docs.where("text is not null").select("doc_id", "text").join(F.broadcast(drawn), "doc_id").select("text", "lang").toArrow()
    return fit(read_vocabulary(path or vocabulary_path()), rows.column("text").combine_chunks(), rows.column("lang").to_pylist())


def with_language(docs: DataFrame, model: Model | None) -> DataFrame:
    """Add ``lang_pred`` and its probability ``score``, judged by each whole ``text`` alone."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def judge(texts: pa.Array) -> list[pa.Array]:
        names, sure = guess(shared.value, texts)
        return [pa.array(names, pa.string()), pa.array(sure)]

    return with_columns(docs, ["text"], "lang_pred string, score double", judge)
