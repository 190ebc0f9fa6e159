"""Quality and toxicity models on small made-up texts with labels that the test assigns."""

from __future__ import annotations

import itertools
import zlib

import numpy as np
import pytest

from tidemark.llm import quality, toxicity

WORDS = "river stone bright window garden letter morning silver quiet mountain paper winter".split()


def made_up(spark, n=240, seed=3):
    """Prose from a short word list; every third text is junk, every fourth holds an insult."""
    rng = np.random.default_rng(seed)
    docs, labels = [], []
    for i in range(n):
        words = list(rng.choice(WORDS, 60))
        if i % 3 == 0:
            words = [w.upper() + "!!" for w in words]
        if i % 4 == 0:
            for at in rng.integers(0, 60, 3):
                words[at] = str(rng.choice(["idiot", "moron"]))
        docs.append((i, " ".join(words), 0.5))
        labels.append((i, int(i % 3 != 0), int(i % 4 == 0), "x"))
    docs += [(1000, None, 0.5), (1001, "", 0.5), (None, "river", 0.5), (5, docs[5][1], 0.5)]
    labels += [(1000, None, None, "x"), (None, 1, 1, "x"), (5, 1, 0, "x")]
    return (spark.createDataFrame(docs, "doc_id long, text string, score double"),
            spark.createDataFrame(labels, "doc_id long, quality int, toxic int, text string"))


def held_out(doc_id, parts, rest):
    return zlib.crc32(str(doc_id).encode()) % parts == rest


def test_quality_on_held_out_texts(spark):
    docs, labels = made_up(spark)
    train = labels.where("doc_id is null or " + "crc32(cast(doc_id as string)) % 5 != 0")
    network = quality.fit_quality(docs, train)
    rows = quality.score_quality(docs, network).collect()
    assert len(rows) == docs.count() and all(0 <= r.score <= 1 for r in rows)
    judged = [(r.score >= 0.5, r.doc_id % 3 != 0) for r in rows if r.doc_id is not None and r.doc_id < 1000 and held_out(r.doc_id, 5, 0)]
    assert len(judged) > 20 and np.mean([a == b for a, b in judged]) > 0.95


def test_filter_peaks_equal_a_plain_loop():
    rng = np.random.default_rng(0)
    network = quality.ByteNetwork(rng.normal(size=(6, 256, 3)).astype(np.float32), np.zeros(3, np.float32), np.zeros(7))
    for n in (1, 5, 256, 257, 700):
        text = rng.integers(0, 256, n).astype(np.uint8)
        padded = np.append(text, np.zeros(5, np.uint8))
        sums = np.array([sum(network.filters[k, padded[i + k]] for k in range(6)) for i in range(n)])
        want = np.array([sums[a:a + 256].max(0) for a in range(0, n, 256)])
        assert np.allclose(quality.half_chunk_peaks(network.pair_tables(), text), want, atol=1e-4)


def test_toxic_words_are_tagged(spark):
    docs, labels = made_up(spark)
    train = labels.where("doc_id is null or " + "crc32(cast(doc_id as string)) % 3 != 1")
    rows = toxicity.tag_toxic(docs, toxicity.fit_toxicity(docs, train)).collect()
    texts = {r.doc_id: (r.text or "").split() for r in docs.collect()}
    tested = [r for r in rows if r.doc_id is not None and r.doc_id < 1000 and held_out(r.doc_id, 3, 1)]
    assert len(tested) > 50
    for r in tested:
        assert (r.score >= 0.7) == (r.doc_id % 4 == 0)
        tagged = [i for s in r.spans for i in range(s.first, s.last + 1)]
        assert tagged == [i for i, w in enumerate(texts[r.doc_id]) if w.lower() in ("idiot", "moron")]


def test_chain_probabilities_equal_a_sum_over_all_paths():
    rng = np.random.default_rng(1)
    moves, pushes = rng.normal(size=(2, 2)), [rng.normal(size=n) for n in (1, 6, 4, 6)]
    lengths = np.array([len(p) for p in pushes])
    got = toxicity.odds(np.concatenate(pushes), np.cumsum(lengths) - lengths, lengths, moves)
    want = []
    for push in pushes:
        mass = np.zeros((len(push), 2))
        for path in itertools.product((0, 1), repeat=len(push)):
            weight = np.exp(sum(p for p, s in zip(push, path) if s) + sum(moves[a, b] for a, b in itertools.pairwise(path)))
            mass[np.arange(len(push)), path] += weight
        want += list(mass[:, 1] / mass[:, 0])
    assert np.allclose(got, want)


def test_blocks_of_a_long_text_agree_with_one_pass(monkeypatch):
    rng = np.random.default_rng(2)
    words = np.arange(50, dtype=np.uint64)
    chain = toxicity.WordChain(words, rng.normal(size=(51, 3)), np.array([-1.0]), np.array([[0, -2], [-1, 0.5]]), np.zeros(3))
    text = rng.integers(0, 60, 5000).astype(np.uint64)
    blocks = toxicity.toxic_odds(chain, [text])[0]
    monkeypatch.setattr(toxicity, "BLOCK_WORDS", 10_000)
    assert np.allclose(blocks, toxicity.toxic_odds(chain, [text])[0], rtol=1e-6)


@pytest.mark.parametrize("one_class", [True, False])
def test_without_both_classes_the_score_is_the_share(spark, one_class):
    docs, labels = made_up(spark, 12)
    labels = labels.where("quality = 1") if one_class else labels.limit(0)
    scores = {round(r.score, 6) for r in quality.score_quality(docs, quality.fit_quality(docs, labels)).collect()}
    assert len(scores) == 1
    assert toxicity.tag_toxic(docs.limit(0), toxicity.fit_toxicity(docs, labels.limit(0))).collect() == []
