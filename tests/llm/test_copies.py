"""Near-duplicate groups against a comparison of all pairs, on made-up rows."""

from __future__ import annotations

import itertools
import random
import re

import numpy as np
import pytest

from tidemark.llm import near_copies as N


def plain_set(text, size):
    words = re.findall(r"[^\x20\x09-\x0D]+", "".join(c.lower() if c.isascii() else c for c in text or ""))
    return {tuple(words[i:i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


def plain_groups(rows, size):
    sets = {}
    for d, t in rows:
        sets.setdefault(d, []).append(plain_set(t, size))
    group = {d: d for d in sets}

    def root(d):
        return d if group[d] == d else root(group[d])

    for a, b in itertools.combinations(sorted(sets), 2):
        if any(x and y and 100 * len(x & y) >= 80 * len(x | y) for x in sets[a] for y in sets[b]):
            low, high = sorted((root(a), root(b)))
            group[high] = low
    return sorted((d, len(plain_set(t, size)), root(d)) for d, t in rows)


@pytest.mark.parametrize("size", [2, 5])
def test_groups_equal_those_of_all_pairs(spark, size):
    rng = random.Random(size)
    word = lambda: "".join(rng.choices("abcdefghij", k=3))
    texts = [None, "", " \n", "One", "one", "one two", "Two one"]
    for _ in range(12):  # families with more and more edits, so that some links lead on from copy to copy
        base = [word() for _ in range(rng.randrange(30, 200))]
        for _ in range(rng.randrange(1, 12)):
            texts.append(" ".join(base))
            for _ in range(rng.randrange(4)):
                base[rng.randrange(len(base))] = word()
        texts.append(texts[-1])
    rng.shuffle(texts)
    rows = list(enumerate(texts, 100))
    docs = spark.createDataFrame([(*r, 1) for r in rows] + [(*rows[9], 1)], "doc_id long, text string, node int")
    got = sorted(tuple(r) for r in N.near_copies(docs, size=size).collect())
    assert got == plain_groups([*rows, rows[9]], size)


def test_signatures_estimate_similarity():
    rng = np.random.default_rng(5)
    numbers = N.circle_numbers(308)
    same = []
    for _ in range(60):
        runs = rng.integers(0, 1 << 63, 450).astype(np.uint64)
        same.append((N.signature(numbers, runs[:400]) == N.signature(numbers, runs[50:])).mean())
    assert abs(np.mean(same) - 350 / 450) < 0.02


def test_links_lead_along_chains(spark):
    chain = [(i, i + 1) for i in range(1, 40)] + [(50, 60), (60, 55), (7, 7)]
    got = {r.node: r.group for r in N.connected(spark.createDataFrame(chain, "a long, b long")).collect()}
    assert got == {i: 1 for i in range(1, 41)} | {50: 50, 55: 50, 60: 50}


def test_one_of_each_keeps_columns_and_odd_rows(spark):
    text = " ".join(map(str, range(60)))
    docs = spark.createDataFrame([(3, text, 1), (2, text + " x", 2), (None, text, 3), (5, None, 4), (6, "", 5), (6, "", 5)],
                                 "doc_id long, text string, bucket int")
    kept = N.one_of_each(docs)
    assert kept.columns == docs.columns
    assert sorted(kept.collect(), key=str) == sorted([(2, text + " x", 2), (None, text, 3), (5, None, 4), (6, "", 5)], key=str)
    assert N.one_of_each(docs.limit(0)).collect() == []


def test_texts_of_one_id_are_judged_each_on_its_own(spark):
    a, b, c = (" ".join(map(str, range(k, k + 60))) for k in (0, 100, 200))
    rows = [(1, a), (4, a), (4, b), (4, b), (4, c), (7, c + " x")]
    kept = N.one_of_each(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted(map(tuple, kept.collect())) == sorted([(1, a), (4, b), (4, c)])


@pytest.mark.parametrize("block", [4, 1024])
def test_groups_in_one_bucket_are_joined_where_texts_are_alike(spark, monkeypatch, block):
    monkeypatch.setattr(N, "BLOCK_TEXTS", block)
    rng = np.random.default_rng(1)
    sets = {i: sorted(rng.choice(30, rng.integers(5, 30), replace=False).tolist()) for i in range(40)}
    placed = [(i % 3, i, i // 4 * 4) for i in range(40)]
    got = {(r.a, r.b) for r in N.links_across(spark.createDataFrame(placed, "bucket long, node long, group long"),
                                              spark.createDataFrame(list(sets.items()), "node long, runs array<long>"), 60).collect()}
    alike = {(a, b) for a in sets for b in sets if a % 3 == b % 3 and a // 4 != b // 4
             and 100 * len({*sets[a]} & {*sets[b]}) >= 60 * len({*sets[a]} | {*sets[b]})}
    assert got <= alike and alike
    joined = N.connected(spark.createDataFrame([(a, b) for a, b in got], "a long, b long")).collect()
    wanted = N.connected(spark.createDataFrame([(a // 4 * 4 + 1000, b // 4 * 4 + 1000) for a, b in alike], "a long, b long")).collect()
    lead = {r.node: r.group for r in N.connected(spark.createDataFrame(
        [(a, b) for a, b in got] + [(i, i // 4 * 4) for i in range(40)], "a long, b long")).collect()}
    assert joined and {lead[r.node - 1000] == lead[r.group - 1000] for r in wanted} == {True}
