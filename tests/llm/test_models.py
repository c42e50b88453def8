"""Language, toxicity, pieces and fingerprints on small made-up texts."""

import hashlib

import numpy as np
import pyarrow as pa
import pytest

from lakefeed.llm import fingerprint, language, pieces, toxicity

ODD = [None, "", " ", "  two  spaces ", "▁ mark", "tab\tline\r\n", "é é 梦😀", "x" * 3000, "12 + 3 = 15"]


def sentences(words, count, seed, extra=()):
    """Random sentences, made up for the tests."""
    rng = np.random.default_rng(seed)
    return [" ".join(rng.permutation([*rng.choice(words, 30), *extra])) for _ in range(count)]


def test_pieces_restore_every_text(documents):
    docs = documents(*enumerate(ODD))
    rows = pieces.decoded(pieces.encoded(docs)).collect()
    assert [r.decoded for r in sorted(rows, key=lambda r: r.doc_id)] == ODD
    assert rows[0].id == "x"


def test_best_pieces_have_the_highest_sum():
    vocabulary = pieces.Vocabulary(["▁", "a", "b", "ab", "▁a", "bab"], [-3.0, -2.0, -2.0, -2.5, -4.0, -3.0], [], 0)
    assert [vocabulary.pieces[i] for i in pieces.Encoder(vocabulary).best(" abab")] == ["▁a", "bab"]


def test_forward_sums_all_segmentations():
    vocabulary = pieces.Vocabulary(["▁", "a", "b", "ab", "▁a"], [float(x) for x in np.log([0.1, 0.2, 0.3, 0.25, 0.15])], [], 0)
    hashes, lengths, probs = language._pieces(vocabulary)
    found = language.lattice(hashes, lengths, np.frombuffer(b" ab", np.uint8), np.array([0, 3]))
    total = language.word_logs(found, np.log(np.append(probs, language.STRAY))[:, None])
    assert np.exp(total[0, 0]) == pytest.approx(0.1 * 0.2 * 0.3 + 0.1 * 0.25 + 0.15 * 0.3, rel=1e-6)


def cuts(word, probs):
    """Every way to cut a word, as its pieces and their probability."""
    if not word:
        yield [], 1.0
    for n in range(1, len(word) + 1):
        for p in ([probs[word[:n]]] if word[:n] in probs else []) + ([language.STRAY] if n == 1 else []):
            for rest, q in cuts(word[n:], probs):
                yield [word[:n] if p != language.STRAY else None, *rest], p * q


def test_words_and_pieces_of_any_length_count_whole():
    probs = {" ": 0.1, "a": 0.1, "b": 0.05, "ab": 0.2, " a": 0.1, "ba": 0.05, "bab": 0.1, "abcabcabcabcabcabcabcd": 0.1, "q": 0.2}
    vocabulary = pieces.Vocabulary([p.replace(" ", "▁") for p in probs], [float(x) for x in np.log(list(probs.values()))], [], 0)
    hashes, lengths, own = language._pieces(vocabulary)
    weights = np.log(np.append(own, language.STRAY))[:, None]
    words = [" ababa", " q", " bqab", " zzab", " "]
    splits = np.cumsum([0, *map(len, words)])
    found = language.lattice(hashes, lengths, np.frombuffer("".join(words).encode(), np.uint8), splits)
    ways = [list(cuts(w, probs)) for w in words]
    sums = [sum(p for _, p in own) for own in ways]
    assert np.exp(language.word_logs(found, weights)[:, 0]) == pytest.approx(sums)
    used = language.expected_pieces(found, weights, np.arange(1.0, 6))
    for piece, p in probs.items():
        number = language._found(hashes, np.frombuffer(piece.encode(), np.uint8), np.array([0]), np.array([len(piece)]))[0]
        wanted = sum((i + 1) * sum(q * cut.count(piece) for cut, q in own) / total for i, (own, total) in enumerate(zip(ways, sums)))
        assert used[number] == pytest.approx(wanted, abs=1e-12)

    long = np.frombuffer(b" " + b"ab" * 5000 + b"abcabcabcabcabcabcabcd", np.uint8)
    total = language.word_logs(language.lattice(hashes, lengths, long, np.array([0, len(long)])), weights)[0, 0]
    ahead = [0.0]  # the same sum, position by position
    text = long.tobytes().decode()
    for e in range(1, len(text) + 1):
        here = [ahead[e - 1] + np.log(language.STRAY)] + [ahead[e - n] + np.log(probs[text[e - n : e]]) for n in lengths if n <= e and text[e - n : e] in probs]
        ahead.append(np.logaddexp.reduce(here))
    assert total == pytest.approx(ahead[-1]) and np.isfinite(total)


def test_language_of_held_out_texts(spark, documents):
    english, german = ["the", "house", "with", "water", "thing"], ["der", "haus", "mit", "wasser", "ding"]
    rows = [(i, t, lang, "web") for lang, words, at in (("en", english, 0), ("de", german, 100)) for i, t in enumerate(sentences(words, 20, at), at)]
    model = language.train(documents(*rows, (200, None), (201, "stray", None, "web")))
    names, sure = language.guess(model, pa.array(["water with the thing", "wasser mit dem ding", "123", None, ""]))
    assert names == ["en", "de", "und", "und", "und"] and sure[0] > 0.9 and sure[2] == 0
    assert language.guess(language.train(documents((1, "a")).where("false")), pa.array(["a"]))[0] == ["und"]


def test_toxicity_of_held_out_texts(spark, documents):
    words = [f"word{i}" for i in range(50)]
    clean, toxic = sentences(words, 80, 1), sentences(words, 80, 2, ["grubface", "slimeball"])  # invented insults
    docs = documents(*enumerate(clean + toxic), (500, None))
    labels = spark.createDataFrame([(i, int(i >= 80)) for i in range(160)] + [(None, 1), (3, None)], "doc_id long, toxic int")
    model = toxicity.train(docs, labels)
    new = sentences(words, 20, 3) + sentences(words, 20, 4, ["grubface", "slimeball"])
    found = toxicity.scores(model, pa.array([*new, None, ""]))
    assert ((found[:40] >= 0.5) == (np.arange(40) >= 20)).mean() >= 0.95
    assert found[40:].tolist() == [0, 0]
    assert toxicity.with_toxicity(docs.where("false"), model).count() == 0
    assert toxicity.train(docs, labels.where("toxic = 1")) is None


def test_gradients_match_differences():
    rng = np.random.default_rng(0)
    H, P = toxicity.HIDDEN, toxicity.PARTS
    w = {"w": rng.normal(0, 0.5, (2, 3 * H, P)), "u": rng.normal(0, 0.5, (2, 3 * H, H)), "c": rng.normal(0, 0.5, (2, 3 * H, 1)),
         "a": rng.normal(0, 0.5, 2 * H), "o": rng.normal(0, 0.5, 2 * H), "b": np.float64(0.1)}
    w = {k: v.astype(np.float32) for k, v in w.items()}
    x, there, y = rng.normal(0, 1, (5, P, 7)).astype(np.float32), np.ones((5, 7), bool), rng.random(7) < 0.5
    loss = lambda: float(np.mean(np.logaddexp(0, (z := toxicity._forward(w, toxicity._drives(w, x), there)[0].astype(float))) - y * z))
    grads = toxicity._gradients(w, x, there, y)
    for name in ("w", "u", "c", "a", "o"):
        flat, at = w[name].reshape(-1), int(rng.integers(w[name].size))
        was = flat[at]
        flat[at] = was + 1e-2
        up = loss()
        flat[at] = was - 1e-2
        down = loss()
        flat[at] = was
        assert (up - down) / 2e-2 == pytest.approx(float(np.reshape(grads[name], -1)[at]), abs=2e-3)


def test_fingerprints_of_edited_texts(documents):
    texts = [*sentences([f"word{i}" for i in range(300)], 12, 5), None, "", "a", "aaaa", "same", "same"]
    found = {r.doc_id: r for r in fingerprint.compare_with_next(documents(*enumerate(texts))).collect()}
    for i, text in enumerate(texts):
        own, after = text or "", texts[i - 1] or ""
        edited = own[: len(own) - len(own) // 2] + after[: len(own) // 2]
        assert (found[i].n_chars, found[i].edited_sha256) == (len(own), hashlib.sha256(edited.encode()).hexdigest())
        if edited == own:
            assert found[i].edited_fingerprint == found[i].fingerprint
    assert found[16].fingerprint == found[17].fingerprint and found[17].near_next == 1
    assert np.mean([found[i].near_edited - found[i].near_next for i in range(1, 12)]) > 0.1


def test_equal_passages_share_phrases_at_any_offset():
    passage = " ".join(sentences([f"word{i}" for i in range(300)], 20, 6))
    prints = fingerprint.fingerprints(pa.array([passage, "Another start. " + passage]))
    assert fingerprint.likeness(prints[:1], prints[1:])[0] > 0.8
