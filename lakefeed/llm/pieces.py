"""SentencePiece encoding and decoding with a public piece vocabulary.

An Aho-Corasick automaton over all pieces reads a text once.  At each position
it hands out every piece that ends there, along its output links, and each one
offers a better path to that position (Viterbi).  Characters that no piece
covers are spelled in bytes, so decoding gives back every text exactly.

No piece holds a space after another character, so a text can be cut before
each run of spaces without changing the best path, and a run of characters that
occurs again needs no second search.
"""

from __future__ import annotations

import math
import os
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from lakefeed.llm.words import Remembered, span_hashes, text_slices, with_columns

SPACE = "▁"  # how pieces write a space
REMEMBERED = 1 << 22  # encoded runs kept by a worker, some 40 bytes each


@dataclass
class Vocabulary:
    pieces: list[str]
    log_probs: list[float]  # -inf for pieces that stand for no text of their own
    byte_ids: list[int]  # the piece of each byte; empty if the vocabulary has none
    unknown: int
    encoder: Encoder | None = None  # made where it is used, not shipped


def vocabulary_path() -> str:
    """The piece model in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def read_vocabulary(path: str) -> Vocabulary:
    """Read a SentencePiece model file.

    Unigram models hold log probabilities.  Merge models hold negative ranks
    instead; these are taken as ranks under Zipf's law.
    """
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)
    ids = range(model.get_piece_size())
    pieces = [model.id_to_piece(i) for i in ids]
    own = [not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i)) for i in ids]
    scores = [model.get_score(i) for i in ids]
    ranked = all(s == int(s) for s in scores)
    scale = math.log(math.log(len(pieces)) + 0.5772)
    log_probs = [(-math.log(1 - s) - scale if ranked else s) if o else -math.inf for s, o in zip(scores, own)]
    byte_ids = [model.piece_to_id(f"<0x{b:02X}>") for b in range(256)] if any(map(model.is_byte, ids)) else []
    return Vocabulary(pieces, log_probs, byte_ids, model.unk_id())


class Encoder:
    """Best piece sequences of runs of characters."""

    def __init__(self, vocabulary: Vocabulary):
        import ahocorasick

        self.vocabulary = vocabulary
        self.automaton = ahocorasick.Automaton()
        for i, (piece, score) in enumerate(zip(vocabulary.pieces, vocabulary.log_probs)):
            if score > -math.inf:
                self.automaton.add_word(piece, (len(piece), score, i))
        self.automaton.make_automaton()
        self.spelled = min(s for s in vocabulary.log_probs if s > -math.inf) - 10  # of a byte
        self.forget()

    def forget(self) -> None:
        """Drop all remembered runs: their pieces, end to end in ``ids``, and where each one's are."""
        self.known, self.ids, self.used = Remembered(), np.zeros(1 << 20, np.int32), 0

    def best(self, run: str) -> list[int]:
        """Piece ids of a run of characters, in which spaces are plain spaces."""
        text = run.replace(SPACE, "\uffff").replace(" ", SPACE)  # a mark that was in the text isn't a space
        n = len(text)
        best, last = [0.0] + [-math.inf] * n, [(1, -1)] * (n + 1)
        spelled = 0
        for end, (size, score, piece) in self.automaton.iter(text):
            end += 1
            while spelled < end - 1:  # characters that no piece ends at are spelled in bytes
                spelled += 1
                if best[spelled] == -math.inf:
                    best[spelled] = best[spelled - 1] + self.spelled
            score += best[end - size]
            if score > best[end]:
                best[end], last[end] = score, (size, piece)
        found: list[int] = []
        while n:
            size, piece = last[n]
            if piece < 0:
                ids = self.vocabulary.byte_ids
                found += [ids[b] for b in reversed(run[n - 1].encode())] if ids else [self.vocabulary.unknown]
            else:
                found.append(piece)
            n -= size
        return found[::-1]

    def learn(self, runs: list[str]) -> np.ndarray:
        """Encode runs; where in ``ids`` the pieces of each begin, and how many they are."""
        found = [self.best(run) for run in runs]
        lengths = np.fromiter(map(len, found), np.int64, len(found))
        total = int(lengths.sum())
        while self.used + total > len(self.ids):
            self.ids = np.concatenate([self.ids, np.zeros_like(self.ids)])
        self.ids[self.used : self.used + total] = np.fromiter((i for ids in found for i in ids), np.int32, total)
        begins = self.used + np.cumsum(lengths) - lengths
        self.used += total
        return np.stack([begins, lengths], axis=1)

    def encode(self, texts: pa.Array) -> pa.Array:
        """Lists of piece ids; null stays null, an empty text has none."""
        sizes, parts = [], []
        for _, _, data, offsets in text_slices(texts):
            filled = offsets[:-1][np.diff(offsets) > 0]
            if not len(filled):
                sizes.append(np.zeros(len(offsets) - 1, np.int64))
                continue
            data = np.insert(data, filled, 32)  # every text starts with a space
            offsets = offsets + np.append(0, np.cumsum(np.diff(offsets) > 0))
            space = data == 32
            begins = space.copy()
            begins[1:] &= ~space[:-1]
            begins[offsets[offsets < len(data)]] = True
            starts = np.flatnonzero(begins)
            ends = np.append(starts[1:], len(data))
            hashes, at, number = np.unique(span_hashes(data, starts, ends), return_index=True, return_inverse=True)
            starts_at, ends_at, raw = starts[at], ends[at], data.tobytes()
            if len(self.known.hashes) > REMEMBERED:
                self.forget()
            place = self.known.rows(hashes, lambda new: self.learn(
                [raw[a:b].decode() for a, b in zip(starts_at[new].tolist(), ends_at[new].tolist())]))
            ids, splits = ragged(self.ids, place[number, 0], place[number, 1])
            parts.append(ids)
            sizes.append(np.diff(splits[np.searchsorted(starts, offsets)]))
        ends = np.cumsum(np.concatenate([[0], *sizes])).astype(np.int32)
        return pa.ListArray.from_arrays(ends, np.concatenate([np.zeros(0, np.int32), *parts]), mask=texts.is_null())


def ragged(flat: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The stretches of ``flat`` with these starts and lengths, end to end, and where each begins."""
    splits = np.append(0, np.cumsum(lengths))
    return flat[np.arange(splits[-1]) + np.repeat(starts - splits[:-1], lengths)], splits


def decode(vocabulary: Vocabulary, ids: pa.Array) -> pa.Array:
    """Texts of lists of piece ids.  Control pieces, null ids and numbers outside the vocabulary give nothing."""
    spelled = {i: bytes([b]) for b, i in enumerate(vocabulary.byte_ids)}
    words = [spelled.get(i, b"" if s == -math.inf else p.replace(SPACE, " ").encode())
             for i, (p, s) in enumerate(zip(vocabulary.pieces, vocabulary.log_probs))] + [b""]
    lengths = np.array([len(w) for w in words])
    flat = np.frombuffer(b"".join(words), np.uint8)
    begins = np.cumsum(lengths) - lengths
    none, texts = len(words) - 1, []
    for at in range(0, len(ids), 1000):
        some = ids[at : at + 1000]
        numbers = some.flatten().fill_null(none).to_numpy(zero_copy_only=False)
        numbers = np.where((numbers < 0) | (numbers > none), none, numbers)
        data, splits = ragged(flat, begins[numbers], lengths[numbers])
        counts = some.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
        cuts, data = splits[np.append(0, np.cumsum(counts))].tolist(), data.tobytes()
        for a, b, there in zip(cuts[:-1], cuts[1:], some.is_valid().to_pylist()):
            text = data[a:b].decode("utf-8", "replace")
            texts.append(text.removeprefix(" ") if there else None)
    return pa.array(texts, pa.string())


def encoded(docs: DataFrame, path: str | None = None, column: str = "token_ids") -> DataFrame:
    """Add the piece ids of each whole ``text``."""
    shared = docs.sparkSession.sparkContext.broadcast(read_vocabulary(path or vocabulary_path()))

    def encode(texts: pa.Array) -> list[pa.Array]:
        vocabulary = shared.value  # one object for all tasks of a worker
        vocabulary.encoder = vocabulary.encoder or Encoder(vocabulary)
        return [vocabulary.encoder.encode(texts)]

    return with_columns(docs, ["text"], f"`{column}` array<int>", encode)


def decoded(docs: DataFrame, path: str | None = None, column: str = "token_ids", to: str = "decoded") -> DataFrame:
    """Add the text that each list of piece ids stands for."""
    shared = docs.sparkSession.sparkContext.broadcast(read_vocabulary(path or vocabulary_path()))
    return with_columns(docs, [column], f"`{to}` string", lambda ids: [decode(shared.value, ids)])
