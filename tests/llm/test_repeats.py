"""Removal of repeated passages against a comparison of all windows, on made-up rows."""

from __future__ import annotations

import hashlib
import random
import re

import pytest

import corpus_pipeline
from tidemark.llm import repeats as R


def plain(rows):
    """(id, words, removed, checksum) by looking at every window of every document."""
    split = [(d, re.findall(r"[^\x20\x09-\x0D]+", t or "")) for d, t in rows]
    owner = {}
    for d, w in split:
        for i in range(len(w) - R.WINDOW + 1):
            key = tuple(w[i:i + R.WINDOW])
            owner[key] = min(owner.get(key, d), d) if d is not None else owner.get(key, 1 << 60)
    out = []
    for d, w in split:
        gone = set()
        for i in range(len(w) - R.WINDOW + 1):
            if d is not None and owner[tuple(w[i:i + R.WINDOW])] < d:
                gone.update(range(i, i + R.WINDOW))
        kept = " ".join(x for i, x in enumerate(w) if i not in gone)
        out.append((d, len(w), len(gone), hashlib.sha256(kept.encode()).hexdigest()))
    return sorted(out, key=str)


def test_every_pair_of_windows_shares_an_anchor():
    for shift in range(R.PERIOD):
        assert any((c + shift) % R.PERIOD in R.COVER for c in R.COVER)
    assert R.ANCHOR + R.PERIOD - 1 == R.WINDOW


@pytest.mark.parametrize("seed", range(2))
def test_removed_words_equal_those_of_all_windows(spark, seed):
    rng = random.Random(seed)
    word = lambda: "".join(rng.choices("abcdefgé,", k=4))
    passages = [[word() for _ in range(n)] for n in (48, 49, 50, 51, 60, 79, 80, 81, 120, 300)]
    texts = [None, "", " \t\n", "a " * 130, "a " * 49, "b " + "a " * 70]
    for _ in range(70):
        parts = []
        for _ in range(rng.randrange(1, 5)):
            p = rng.choice(passages)
            a = rng.choice([0, 0, rng.randrange(len(p) // 2)])
            parts += [[word() for _ in range(rng.randrange(40))], p[a:rng.choice([len(p), len(p) - 3])]]
        texts.append(rng.choice([" ", "\n", "  "]).join(w for x in parts for w in x))
    rows = list(enumerate(texts))
    rng.shuffle(rows)
    rows += [rows[3], (None, texts[10]), (5, texts[12]), (5, texts[13])]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, places int").repartition(5)
    got = R.without_repeats(docs).select("doc_id", "n_words", "n_removed", "kept_sha256").collect()
    assert sorted(map(tuple, got), key=str) == plain(rows)
    assert sum(r.n_removed for r in got) > 1000


def test_texts_are_rewritten_in_place(spark):
    rng = random.Random(9)
    body = " ".join(str(rng.random()) for _ in range(60))
    rows = [(1, body, 7, "x"), (2, f"One\ttwo\n{body}\nthree  four", 9, "y"), (3, body, None, "z"), (4, None, 0, None), (None, body, 1, "w")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_chars long, tag string")
    out = R.drop_repeats(docs)
    assert out.schema == docs.schema
    assert sorted(map(tuple, out.collect()), key=str) == sorted(
        [rows[0], (2, "One\ttwo three  four", 19, "y"), (3, "", 0, "z"), rows[3], rows[4]], key=str)
    assert R.drop_repeats(docs.limit(0)).collect() == []


def test_only_texts_that_lose_their_last_words_go(spark):
    body = " ".join(map(str, range(60)))
    rows = [(1, body), (2, body), (3, None), (4, ""), (5, " \n"), (6, "x " + body)]
    out = corpus_pipeline.cut_repeats(spark, spark.createDataFrame(rows, "doc_id long, text string"), "")
    assert sorted(map(tuple, out.collect())) == [rows[0], *rows[2:5], (6, "x")]
