"""Toxicity scores from a small recurrent network over words and their letters.

A text is read in overlapping windows of words.  Each word enters as numbers
that say how much more often it, its beginnings and its endings occur in toxic
documents than in others; a bidirectional gated recurrent network reads the
window, attention pools its states, and the window's probability follows.  A
text is as toxic as its worst window.

The network is trained with numpy on a bounded sample of labelled documents.
Only whole documents are labelled, so a toxic one teaches by its worst window
and the others by their worst and a few more.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakefeed.llm.words import mix, span_hashes, text_slices, with_columns, word_spans

WINDOW = 16
LEARNED = 8  # a window starts at every word, but only every eighth is learned from
HIDDEN = 8
BUCKETS = 1 << 16
STARTS, ENDS = (3, 4, 5, 6, 7), (4, 6)  # lengths of word beginnings and endings, in bytes
PARTS = 1 + len(STARTS) + len(ENDS)
BATCH, LEAST_STEPS = 256, 60  # of a round
SAMPLE = {1: 1500, 0: 2500}  # most labelled documents of each kind to learn from
_MARK = np.zeros(256, bool)
_MARK[[i for i in range(33, 127) if not chr(i).isalnum()]] = True


@dataclass
class Model:
    odds: np.ndarray  # (PARTS, BUCKETS): evidence of each word part
    weights: dict[str, np.ndarray]


def _parts(texts: pa.Array):
    """Per slice: first and end row, word splits, the distinct words' buckets, and each word's distinct number."""
    for first, end, data, offsets in text_slices(texts, 2 << 20):
        starts, ends = word_spans(data, offsets)
        splits = np.searchsorted(starts, offsets)
        for _ in range(3):  # punctuation around a word
            starts = starts + (_MARK[data[np.minimum(starts, ends - 1)]] & (starts < ends - 1))
            ends = ends - (_MARK[data[ends - 1]] & (starts < ends - 1))
        words, at, number = np.unique(span_hashes(data, starts, ends, True), return_index=True, return_inverse=True)
        starts, ends = starts[at], ends[at]
        size = ends - starts
        cuts = [(starts, ends)]
        cuts += [(starts, starts + np.minimum(size, n)) for n in STARTS]
        cuts += [(ends - np.minimum(size, n), ends) for n in ENDS]
        low, high = np.concatenate([a for a, _ in cuts]), np.concatenate([b for _, b in cuts])
        buckets = (mix(span_hashes(data, low, high, True)) % np.uint64(BUCKETS)).astype(np.int32).reshape(PARTS, -1)
        yield first, end, splits, buckets, number


def _window_starts(splits: np.ndarray, step: int = 1) -> tuple[np.ndarray, np.ndarray]:
    """First word and text of each window; together they cover every word, and a short text has one."""
    counts = np.diff(splits)
    windows = np.where(counts > 0, np.maximum(0, -(-(counts - WINDOW) // step)) + 1, 0)
    text = np.repeat(np.arange(len(counts)), windows)
    turn = np.arange(len(text)) - np.repeat(np.cumsum(windows) - windows, windows)
    start = np.minimum(turn * step, np.maximum(counts[text] - WINDOW, 0))
    return splits[:-1][text] + start, text


def _inputs(x: np.ndarray, number: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Word evidence of some windows (time, PARTS, window), and which places hold a word of the text.

    ``number`` gives the column of ``x`` for each word, ``stops`` where the windows' texts end.
    """
    words = starts + np.arange(WINDOW)[:, None]
    there = words < stops
    return np.ascontiguousarray((x[:, number[np.where(there, words, 0)]] * there).transpose(1, 0, 2)), there


def _drives(w: dict, x: np.ndarray) -> np.ndarray:
    """What the inputs (time, PARTS, window) add to the gates of both directions at each step."""
    return np.stack([w["w"][0] @ x, w["w"][1] @ x[::-1]], axis=1) + w["c"]


def _sigmoid(x: np.ndarray) -> np.ndarray:
    e = np.exp(-x)  # an overflow to infinity gives 0, as it should
    e += 1
    return np.reciprocal(e, out=e)


def _forward(w: dict, drives: Iterable[np.ndarray], there: np.ndarray, keep: list | None = None) -> tuple:
    """Window logits for inputs as :func:`_drives` gives them, step by step; ``there`` tells words from filling."""
    steps, n = there.shape
    h = np.zeros((2, HIDDEN, n), np.float32)
    states = np.empty((steps, 2 * HIDDEN, n), np.float32)
    with np.errstate(over="ignore"):
        for t, outer in enumerate(drives):
            inner = w["u"] @ h
            zr = _sigmoid(outer[:, : 2 * HIDDEN] + inner[:, : 2 * HIDDEN])
            z, r, un = zr[:, :HIDDEN], zr[:, HIDDEN:], inner[:, 2 * HIDDEN :]
            new = np.tanh(outer[:, 2 * HIDDEN :] + r * un)
            if keep is not None:
                keep.append((h, z, r, un, new))
            h = new + z * (h - new)
            states[t, :HIDDEN], states[steps - 1 - t, HIDDEN:] = h[0], h[1]
    pull = w["a"] @ states
    pull[~there] = -30
    pull = np.exp(pull - pull.max(axis=0))
    pull /= pull.sum(axis=0)
    pooled = (pull[:, None] * states).sum(axis=0)
    return w["o"] @ pooled + w["b"], states, pull, pooled


def _gradients(w: dict, x: np.ndarray, there: np.ndarray, labels: np.ndarray) -> dict:
    keep: list = []
    logit, states, pull, pooled = _forward(w, _drives(w, x), there, keep)
    steps, n = pull.shape
    d = ((_sigmoid(logit) - labels) / n).astype(np.float32)
    grads = {"b": d.sum(), "o": pooled @ d}
    dpool = w["o"][:, None] * d
    dpull = (dpool * states).sum(axis=1)
    dpull = pull * (dpull - (pull * dpull).sum(axis=0))
    grads["a"] = (dpull[:, None] * states).sum(axis=(0, 2))
    dstates = pull[:, None] * dpool + dpull[:, None] * w["a"][:, None]
    grads |= {"u": np.zeros_like(w["u"]), "w": np.zeros_like(w["w"]), "c": np.zeros_like(w["c"])}
    dh = np.zeros((2, HIDDEN, n), np.float32)
    for t in reversed(range(steps)):
        h, z, r, un, new = keep[t]
        dh += np.stack([dstates[t, :HIDDEN], dstates[steps - 1 - t, HIDDEN:]])
        dnew = dh * (1 - z) * (1 - new * new)
        dz, dr = dh * (h - new) * z * (1 - z), dnew * un * r * (1 - r)
        outer, inner = np.concatenate([dz, dr, dnew], axis=1), np.concatenate([dz, dr, dnew * r], axis=1)
        grads["u"] += inner @ h.transpose(0, 2, 1)
        grads["w"] += outer @ np.stack([x[t], x[steps - 1 - t]]).transpose(0, 2, 1)
        grads["c"] += outer.sum(axis=2, keepdims=True)
        dh = dh * z + w["u"].transpose(0, 2, 1) @ inner
    return grads


def _evidence(toxic: np.ndarray, other: np.ndarray, n_toxic: int, n_other: int) -> np.ndarray:
    """Log odds of word parts seen in so many documents; near 0 for rare ones."""
    rate = n_toxic / n_other
    return np.log((toxic + rate) / (other + 1) / rate).astype(np.float32)


def fit(texts: pa.Array, toxic: np.ndarray, seed: int = 7, rounds: int = 6) -> Model | None:
    """Train on labelled texts; None if only one of the labels occurs."""
    toxic = np.asarray(toxic, bool)
    n_toxic, n_other = int(toxic.sum()), int((~toxic).sum())
    if not n_toxic or not n_other:
        return None
    seen, docs = np.zeros((2, PARTS, BUCKETS), np.float32), []
    for first, end, splits, buckets, number in _parts(texts):
        for k in range(end - first):
            own = number[splits[k] : splits[k + 1]]
            if len(own):
                docs.append((bool(toxic[first + k]), buckets[:, own]))
                for part in range(PARTS):
                    seen[int(docs[-1][0]), part, np.unique(docs[-1][1][part])] += 1
    splits = np.cumsum([0, *(own.shape[1] for _, own in docs)])
    x, labels = np.zeros((PARTS, splits[-1]), np.float32), np.array([label for label, _ in docs])
    for i, (label, own) in enumerate(docs):  # a document is no evidence about itself
        counts = [np.take_along_axis(seen[k], own, axis=1) - (k == label) for k in (0, 1)]
        x[:, splits[i] : splits[i + 1]] = _evidence(counts[1], counts[0], n_toxic, n_other)
    del docs
    starts, of = _window_starts(splits, LEARNED)
    y, words = labels[of], np.arange(x.shape[1])
    worst = np.zeros(len(starts))  # at first, by the strongest word
    for k in range(WINDOW):
        at = np.minimum(starts + k, splits[1:][of] - 1)
        worst = np.maximum(worst, x[:, at].sum(axis=0))
    rng = np.random.default_rng(seed)
    draw = lambda *shape: (rng.standard_normal(shape) / np.sqrt(shape[-1])).astype(np.float32)
    w = {"w": draw(2, 3 * HIDDEN, PARTS), "u": draw(2, 3 * HIDDEN, HIDDEN), "c": np.zeros((2, 3 * HIDDEN, 1), np.float32),
         "a": draw(2 * HIDDEN), "o": draw(2 * HIDDEN), "b": np.float32(0)}
    w["c"][:, :HIDDEN] = 1  # states start out lasting
    mean = {k: np.zeros_like(v) for k, v in w.items()}
    square = {k: np.zeros_like(v) for k, v in w.items()}
    step = 0
    for turn in range(rounds):
        order = np.lexsort((-worst, of))
        top = order[np.append(True, of[order][1:] != of[order][:-1])]
        others = np.flatnonzero(~y)
        rows = np.concatenate([top, rng.choice(others, min(len(others), 2 * len(top)), replace=False)])
        for _ in range(max(2, LEAST_STEPS * BATCH // len(rows))):
            rng.shuffle(rows)
            for at in range(0, len(rows), BATCH):
                some = rows[at : at + BATCH]
                grads = _gradients(w, *_inputs(x, words, starts[some], splits[1:][of[some]]), y[some])
                step += 1
                for k, g in grads.items():
                    mean[k] = 0.9 * mean[k] + 0.1 * g
                    square[k] = 0.99 * square[k] + 0.01 * g * g
                    rate = 0.01 / (1 + turn / 2) * np.sqrt(1 - 0.99**step) / (1 - 0.9**step)
                    w[k] = (w[k] - rate * mean[k] / (np.sqrt(square[k]) + 1e-7)).astype(np.float32)
        worst = np.zeros(len(starts))
        for a in range(0, len(starts), 2048):
            inputs, there = _inputs(x, words, starts[a : a + 2048], splits[1:][of[a : a + 2048]])
            worst[a : a + 2048] = _forward(w, _drives(w, inputs), there)[0]
    return Model(_evidence(seen[1], seen[0], n_toxic, n_other), w)


def scores(model: Model | None, texts: pa.Array) -> np.ndarray:
    """The worst window's probability of each text; 0 for texts without words or without a model.

    A window starts at every word.  Neighbouring windows share their words, so what
    the words add to the gates is worked out once.
    """
    out = np.zeros(len(texts))
    if model is None:
        return out
    w = model.weights
    for first, end, splits, buckets, number in _parts(texts):
        x = np.stack([model.odds[k][buckets[k]] for k in range(PARTS)])
        table, number = w["w"] @ x + w["c"], np.append(number, np.zeros(WINDOW, number.dtype))
        text = np.repeat(np.arange(end - first), np.diff(splits))
        worst = np.full(end - first, -np.inf)
        for at in range(0, len(text), 1024):
            starts = np.arange(at, min(at + 1024, len(text)))
            some = text[starts]
            whole = starts <= np.maximum(splits[1:][some] - WINDOW, splits[:-1][some])  # others run over the text's end
            there = starts + np.arange(WINDOW)[:, None] < splits[1:][some]
            own = table[:, :, number[at : at + len(starts) + WINDOW]]
            spans = [slice(t, t + len(starts)) for t in range(WINDOW)]
            drives = (np.stack([own[0][:, a], own[1][:, b]]) for a, b in zip(spans, reversed(spans)))
            if not there[:, whole].all():  # texts shorter than a window
                masks = np.stack([there, there[::-1]], axis=1)[:, :, None]
                drives = (np.where(mask, step, w["c"]) for mask, step in zip(masks, drives))
            np.maximum.at(worst, some[whole], _forward(w, drives, there)[0][whole])
        out[first:end] = np.where(np.isfinite(worst), _sigmoid(worst), 0)
    return out


def train(docs: DataFrame, labels: DataFrame) -> Model | None:
    """Fit on documents labelled 0 or 1 in ``labels.toxic``, at most ``SAMPLE`` of each.

    The sample is drawn by a hash of ``doc_id``; rows without text, id or label
    teach nothing.  The sample is the only data that reaches the driver.
    """
    known = labels.where("doc_id is not null").select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    some = None
    for label, most in SAMPLE.items():
        drawn = known.where(F.col("toxic") == label).orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
        some = drawn if some is None else some.unionAll(drawn)
    rows = docs.where("text is not null").select("doc_id", "text").join(F.broadcast(some), "doc_id").select("text", "toxic").toArrow()
    return fit(rows.column("text").combine_chunks(), rows.column("toxic").to_numpy())


def with_toxicity(docs: DataFrame, model: Model | None, column: str = "toxicity") -> DataFrame:
    """Add each whole text's toxicity, from 0 to 1.  Null and empty texts get 0."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return with_columns(docs, ["text"], f"`{column}` double", lambda texts: [pa.array(scores(shared.value, texts))])
