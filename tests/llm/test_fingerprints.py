"""Fingerprints against a plain Python version of the edit, on made-up rows."""

from __future__ import annotations

import hashlib
import random

from tidemark.llm import fingerprints as P


def test_edits_and_likeness(spark):
    rng = random.Random(4)
    vocabulary = ["".join(rng.choices("abcdeé", k=5)) for _ in range(4000)]
    texts = [None, "", "x", "é!", "..."] + [" ".join(rng.choices(vocabulary, k=rng.choice([5, 80, 200]))) for _ in range(120)]
    rows = list(enumerate(texts, 10))
    docs = spark.createDataFrame([(*r, 1) for r in rows] + [(*rows[20], 1)], "doc_id long, text string, copy int").repartition(4)
    got = P.compare_with_edits(docs).collect()
    assert len(got) == len(rows) + 1
    by_id = {r.doc_id: r for r in got}
    ordered = sorted(rows, reverse=True)
    for k, (doc, text) in enumerate(ordered):
        text, following = text or "", ordered[(k + 1) % len(ordered)][1] or ""
        half = len(text) // 2
        edited = text[:len(text) - half] + following[:half]
        r = by_id[doc]
        assert (r.n_chars, r.edited_sha256) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        assert 0 <= r.near_edited <= 1 and 0 <= r.near_next <= 1
        assert edited != text or (r.near_edited == 1 and r.fingerprint == r.edited_fingerprint)
    long = [r for r in got if r.n_chars > 1000]
    assert sum(r.near_edited for r in long) > 3 * sum(r.near_next for r in long)


def test_equal_texts_have_equal_fingerprints(spark):
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(["a b c", "d e", "a b c", "", None, "e  d"])], "doc_id long, text string")
    f = {r.doc_id: r.fingerprint for r in P.compare_with_edits(docs).collect()}
    assert f[0] == f[2] and f[3] == f[4] and f[1] == f[5] and len(set(f.values())) == 3
    assert P.compare_with_edits(docs.limit(0)).collect() == []
    one = P.compare_with_edits(docs.limit(1)).collect()
    assert len(one) == 1


def test_every_term_of_the_band_is_in_a_lexicon(spark):
    terms = [f"w{i}" for i in range(3000)]
    texts = [" ".join(terms)] * 2 + ["everywhere"] * 2 + ["once"] + [""] * 95
    words = P.lexicon(spark.createDataFrame([(t,) for t in texts], "text string")).collect()
    assert len(words) == len(terms) + 1
    assert {w.subset for w in words} == set(range(P.SUBSETS))
