"""Spelling variants against a plain Python version that compares every pair of words."""

from __future__ import annotations

import random
import re
from collections import Counter
from zlib import crc32

from tidemark.llm import spelling as S


def near(a, b):
    if abs(len(a) - len(b)) > 1 or a == b:
        return False
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    short, long = sorted((a, b), key=len)
    return any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def plain_variants(counts):
    forms, rows = {}, []
    for word, n in counts.items():
        others = [w for w in counts if near(word, w)]
        best = min(others, key=lambda w: (-counts[w], w), default=None)
        forms[word] = best if best and counts[best] >= 10 * n else None
        rows.append((word, n, len(others)))
    out = []
    for word, n, n_near in rows:
        root = word
        while forms[root]:
            root = forms[root]
        out.append((word, forms[word], root, n, n_near, counts.get(forms[word])))
    return sorted(out)


def test_variants_match_a_comparison_of_all_pairs(spark):
    rng = random.Random(7)
    counts = {"".join(rng.choices("aab", k=rng.randrange(3, 7))): rng.choice([2, 3, 20, 35, 400, 5000]) for _ in range(300)}
    counts |= {"": 3, "a": 50, "é": 500, "ÿ𝄞": 1, "chain": 1, "chains": 10, "chainss": 100, "chainsss": 1000, "chaiinsss": 10_000, "alone": 7}
    words = spark.createDataFrame([(*c, 0) for c in counts.items()] + [(None, 4, 0)], "word string, n long, near int").repartition(4)
    assert sorted((tuple(r) for r in S.spelling_variants(words).collect()), key=lambda r: r[0]) == plain_variants(counts)
    assert S.spelling_variants(words.limit(0)).collect() == []


def test_words_are_counted_and_damaged_as_stated(spark):
    rng = random.Random(8)
    vocabulary = ["Straßen", "überall", "letters", "LETTERS", "naïveté", "commonword", "ab", "tail÷s×x", "ﬁgureswide"]
    rows = [(i, " ".join(rng.choices(vocabulary, k=40)) + "9joined_lettersß.") for i in range(60)]
    rows += [(60, None), (61, ""), (62, "日本commonword"), (3, "letters"), (None, "commonword")]
    want = Counter()
    for doc_id, text in rows:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            run = "".join(c.lower() if c.isascii() else c for c in run)
            h = crc32(f"{doc_id}:{run}".encode())
            if doc_id is not None and h % 5 == 0:
                run = run[:h % len(run)] + run[h % len(run) + 1:]
            want[run] += len(run) >= 7
    docs = spark.createDataFrame([(*r, "w") for r in rows], "doc_id long, text string, word string").repartition(3)
    assert {r.word: r.n for r in S.word_counts(docs, damage=5).collect()} == {w: n for w, n in want.items() if n}
