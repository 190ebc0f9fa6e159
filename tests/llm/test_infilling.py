"""Fill-in-middle texts against a plain Python version, and the exact way back."""

from __future__ import annotations

import hashlib
import random
import re

from tidemark.llm import infilling as I


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def plain_version(doc_id, text, rearranged=100):
    text = text or ""
    units = re.findall(r"[^\n]*\n|[^\n]+", text)
    h = hashlib.sha256(f"7:{doc_id}".encode()).hexdigest()
    a, b, c, d = (int(h[i:i + 8], 16) for i in range(0, 32, 8))
    n = len(units)
    if not text or re.search("<[PSM]>", text) or c % 100 >= rearranged:
        return doc_id, n, "plain", None, None, text, text
    low, high = sorted((a % (n + 1), b % (n + 1)))
    prefix, middle, suffix = "".join(units[:low]), "".join(units[low:high]), "".join(units[high:])
    if d % 100 < 50:
        return doc_id, n, "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}", text
    return doc_id, n, "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}", text


def rows_with_odd_ones():
    rng = random.Random(6)
    texts = [None, "", "\n", "\n\n\n", "a", "a\r\n b\n", "x<P>\ny", "<S\n>", "é" * 200_000, "ß\n" * 70_000, "<\nP>\n<M"]
    texts += ["".join(rng.choices("abé𝄞 \n<>PSM", k=rng.randrange(80))) for _ in range(200)]
    rows = list(enumerate(texts, -3))
    return [*rows, rows[5], (5, "another text\nof the same id"), (None, "no id\n" * 3)]


def test_both_texts_match_the_plain_version(spark):
    rows = rows_with_odd_ones()
    docs = spark.createDataFrame([(*r, 1, "f") for r in rows], "doc_id long, text string, row int, form string").repartition(5)
    want = [plain_version(*r) for r in rows]
    got = [tuple(r) for r in I.digests(docs).collect()]
    assert sorted(got, key=str) == sorted(((*w[:5], sha(w[5]), sha(w[6])) for w in want), key=str)
    texts = I.rearranged_texts(docs)
    assert sorted((tuple(r) for r in texts.collect()), key=str) == sorted(((*w[:3], w[5]) for w in want), key=str)
    assert sorted((tuple(r) for r in I.original_texts(texts).collect()), key=str) == sorted(((w[0], w[6]) for w in want), key=str)


def test_a_share_of_the_texts_stays_plain(spark):
    rows = [(i, "one\ntwo\nthree\n") for i in range(300)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: r.form for r in I.digests(docs, rearranged=40).collect()}
    assert got == {i: plain_version(i, t, 40)[2] for i, t in rows}
    assert set(got.values()) == {"plain", "psm", "spm"}
    assert I.digests(docs.limit(0)).collect() == []
