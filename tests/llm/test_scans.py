"""Test-passage, license and URL scans against plain Python versions, on made-up rows."""

from __future__ import annotations

import random
import re

import pytest

from tidemark.llm import contamination, licenses, urls

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall("".join(c.lower() if c.isascii() else c for c in text or ""))


def prose(rng, n):
    return " ".join("".join(rng.choices("abcdefgh", k=4)) for _ in range(n))


def test_passages_are_found_in_any_order(spark):
    rng = random.Random(1)
    items = [(k, prose(rng, 30)) for k in range(5)] + [(9, None), (10, "too short"), (11, "")]
    items.append((20, items[0][1]))
    cut = items[1][1].split()
    turned = " ".join(cut[20:] + ["and"] + cut[10:20] + ["or"] + cut[:10])
    half = " ".join(items[2][1].split()[:14])
    docs = [(1, prose(rng, 300) + ". " + items[0][1].upper() + "! " + prose(rng, 50)), (2, prose(rng, 40) + " " + turned),
            (3, half + " " + prose(rng, 90)), (4, prose(rng, 200)), (5, None), (6, ""), (7, "too short"), (2, turned)]
    docs = spark.createDataFrame([(*d, 1) for d in docs], "doc_id long, text string, item_id int")
    tests = spark.createDataFrame(items, "item_id long, text string")
    rows = contamination.contaminated(docs, tests).collect()
    assert sorted((r.doc_id, r.item_id) for r in rows) == [(1, 0), (2, 1), (2, 1), (7, 10)]
    assert {r.doc_id: (r.tiles, r.coverage) for r in rows} == {1: (1, 1.0), 2: (3, 1.0), 7: (1, 1.0)}
    assert next((r.first_word, r.last_word) for r in rows if r.doc_id == 1) == (300, 329)
    clean = contamination.without_contaminated(docs, tests)
    assert clean.columns == docs.columns and sorted(r.doc_id for r in clean.collect()) == [3, 4, 5, 6]
    assert contamination.contaminated(docs, tests.limit(0)).collect() == []
    assert contamination.contaminated(docs.limit(0), tests).collect() == []


def test_short_and_unspaced_passages_are_found():
    passages = ["Blue whale", "今天天气很好，我们去公园散步。", "東京", "วันนี้อากาศดีมาก", "blue, WHALE", "?!"]
    block = contamination.block_of([(k, t.encode()) for k, t in enumerate(passages)])
    find = lambda text: sorted(contamination.find(block, block.slots(), text.encode(), 0.6))
    assert find("A blue whale. Blue whale!") == [(0, 1.0, 1, 1, 2), (4, 1.0, 1, 1, 2)]
    assert find("他说今天天气很好我们去公园散步吧") == [(1, 1.0, 1, 2, 14)]
    assert find("昨日は東京にいた") == [(2, 1.0, 1, 3, 4)]
    assert [r[:2] for r in find("เขาบอกว่าวันนี้อากาศดีมากเลย")] == [(3, 1.0)]
    assert find("whale blue, 京東 and 今天天气不好") == []


def test_blocks_of_passages_give_the_same_result(spark):
    rng = random.Random(2)
    tests = spark.createDataFrame([(k, prose(rng, 12)) for k in range(20)], "item_id long, text string")
    blocks = list(contamination.passage_blocks(tests, block_bytes=300))
    assert len(blocks) > 2 and sorted(i for b in blocks for i in b.ids) == list(range(20))


def plain_tiling(passage, text, least=5):
    """Greedy string tiling as it is defined: in each round, mark the longest common unmarked stretches."""
    used_p, used_t = set(), set()
    while True:
        best = []
        for p in range(len(passage)):
            for t in range(len(text)):
                n = 0
                while p + n < len(passage) and t + n < len(text) and passage[p + n] == text[t + n] \
                        and p + n not in used_p and t + n not in used_t:
                    n += 1
                best.append((-n, p, t))
        n, p, t = min(best, default=(0, 0, 0))
        if -n < least:
            return len(used_p)
        used_p.update(range(p, p - n))
        used_t.update(range(t, t - n))


@pytest.mark.parametrize("at_once", [1, 7, 1 << 20])
def test_tiling_matches_its_definition(monkeypatch, at_once):
    monkeypatch.setattr(contamination, "PAIRS_AT_ONCE", at_once)
    rng = random.Random(7)
    for _ in range(60):
        passages = [rng.choices("ab", k=rng.randrange(5, 25)) for _ in range(3)]
        text = rng.choices("abc", k=20) + rng.choice(passages)[:12] + rng.choices("ab", k=15)
        block = contamination.block_of([(k, " ".join(p).encode()) for k, p in enumerate(passages)])
        found = contamination.find(block, block.slots(), " ".join(text).encode(), 1e-9)
        want = {k: plain_tiling(p, text) / len(p) for k, p in enumerate(passages)}
        assert {k: c for k, c, *_ in found} == {k: c for k, c in want.items() if c}


def test_a_million_equal_words_fit_in_bounded_memory():
    import tracemalloc
    block = contamination.block_of([(1, b"la " * 200)])
    text = b"la " * 1_000_000
    tracemalloc.start()
    assert contamination.find(block, block.slots(), text, 0.6) == [(0, 1.0, 1, 0, 199)]
    assert tracemalloc.get_traced_memory()[1] < 800_000_000
    tracemalloc.stop()


def test_several_blocks_find_what_one_does(spark, monkeypatch):
    rng = random.Random(8)
    passages = [(k, prose(rng, 12)) for k in range(20)]
    tests = spark.createDataFrame(passages, "item_id long, text string")
    docs = spark.createDataFrame([(k, prose(rng, 5) + " " + t if k % 2 else prose(rng, 20)) for k, t in passages], "doc_id long, text string")
    one = contamination.contaminated(docs, tests).collect()
    blocks = contamination.passage_blocks
    monkeypatch.setattr(contamination, "passage_blocks", lambda items: blocks(items, 300))
    assert sorted(contamination.contaminated(docs, tests).collect()) == sorted(one) and len(one) == 10
    assert sorted(r.doc_id for r in contamination.without_contaminated(docs, tests).collect()) == list(range(0, 20, 2))


def test_longest_matches_are_marked_first():
    marked, tiles = contamination.tile([(10, 0, 0), (14, 6, 100), (5, 0, 50)], 20)
    assert (marked, sorted(tiles)) == (20, [(0, 6), (100, 14)])


def test_exact_phrases_are_counted_at_every_place(spark):
    rng = random.Random(3)
    vocabulary = "cc by general public license all rights reserved nc é9 the".split()
    texts = [None, "", "All rights reserved. ALL RIGHTS RESERVED", "cc-by cc\nby", "É general public license", "Released under the MIT License."]
    texts += [" ".join(rng.choices(vocabulary, k=rng.randrange(60))) for _ in range(150)] + ["cc by"] * 2
    docs = spark.createDataFrame([(i // 2, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, label string")
    got = sorted(((r.doc_id, r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels) for r in licenses.scan_licenses(docs).collect()), key=str)
    want = []
    for i, text in enumerate(texts):
        w = words(text)
        places = [(p, label) for phrase, label in licenses.EXACT_PHRASES.items() for p in range(len(w))
                  if w[p:p + len(phrase.split())] == phrase.split()]
        starts = [p for p, _ in places]
        want.append((i // 2, len(w), len(places), min(starts, default=None), max(starts, default=None), ",".join(sorted({x for _, x in places}))))
    assert got == sorted(want, key=str)


def test_statements_may_have_gaps(spark):
    text = ("Permission is hereby granted, free of charge, to any person who is obtaining a copy of this software "
            "and associated documentation files. Some rights reserved")
    rows = licenses.scan_licenses(spark.createDataFrame([(1, text), (2, "permission is granted to the software")], "doc_id long, text string"))
    assert {r.doc_id: r.labels for r in rows.collect()} == {1: "mit", 2: ""}


def test_repeated_or_shuffled_fragments_are_no_statement(spark):
    statement = next(s for s in licenses.STATEMENTS if s.startswith("permission"))
    w = statement.split()
    cases = {"permission is hereby " * 20: "", "licensed under the " * 8: "", " ".join(w[15:] + w[8:15] + w[:8]): "",
             "permission is hereby " * 20 + statement: "mit", " ".join(w[:9] + w[12:]): "mit", " ".join(w[:9] + ["x", "y", "z"] + w[9:]): "mit",
             ("to any person obtaining a " * 400): ""}
    docs = spark.createDataFrame(list(enumerate(cases)), "doc_id long, text string")
    rows = {r.doc_id: r for r in licenses.scan_licenses(docs).collect()}
    assert [rows[i].labels for i in range(len(cases))] == list(cases.values())
    assert all(0 <= r.score <= 1 for r in rows.values()) and rows[0].score < 0.2


def test_covered_words_against_every_choice_of_runs():
    rng = random.Random(9)
    for _ in range(300):
        starts = sorted(rng.sample(range(6), rng.randrange(1, 4)))
        places = [sorted(rng.sample(range(8), rng.randrange(1, 4))) for _ in starts]
        runs = sorted((s + q, q) for s, qs in zip(starts, places) for q in qs)
        series = [[r for i, r in enumerate(runs) if k >> i & 1] for k in range(1 << len(runs))]
        series = [x for x in series if all(a[0] < b[0] and a[1] < b[1] for a, b in zip(x, x[1:]))]
        longest = max(map(len, series))
        sizes = {len({q + i for _, q in x for i in range(3)}) for x in series if len(x) == longest}
        assert licenses.covered_words(starts, places, 3) in sizes


def plain_verdict(url, rules):
    if url is None or "://" not in url:
        return "", "", None, "allow"
    rest = url.split("://", 1)[1]
    host = re.match("[^/?#]*", rest)[0]
    path = re.match("[^?#]*", rest[len(host):])[0]
    host = "".join(c.lower() if c.isascii() else c for c in host)
    fits = [(len(h + p), h + p, v) for h, p, v in rules if (host == h or host.endswith("." + h)) and path.startswith(p)]
    return host, path, *(max(fits)[1:] if fits else (None, "allow"))


def test_urls_are_judged_as_by_every_rule_in_turn(spark):
    rng = random.Random(4)
    fixed = [None, "", "no scheme", "http://NET", "http://net/", "http://a.Example.NET/en/1?q=/", "http://planet/x", "ftp://example.com/de",
             "http://example.com/de/#x", "http://x.org/fr/é", "://org/fr/", "http:///en/", "a://b://net/"]
    hosts, paths = ["net", "org", "example.net", "www.example.com", "Example.net", "m.x.org", "fr"], ["", "/", "/en/", "/en", "/de/x", "/fr/", "/fr/?/en/"]
    urls_ = fixed + [f"http://{rng.choice(hosts)}{rng.choice(paths)}" for _ in range(200)]
    pages = spark.createDataFrame([(i // 2, u, "h") for i, u in enumerate(urls_)], "page_id long, url string, host string")
    rules = spark.createDataFrame(urls.RULES, "host string, path string, verdict string")
    got = sorted((tuple(r) for r in urls.judge_urls(pages, rules).collect()), key=str)
    assert got == sorted(((i // 2, *plain_verdict(u, urls.RULES)) for i, u in enumerate(urls_)), key=str)


def test_long_hosts_have_few_candidates():
    host = b"a." * 100_000 + b"example.net"
    assert urls.candidates(host, b"/en/", [1], 11) == [b"example.net\x00/", b"net\x00/"]
    assert urls.candidates(b"net", b"/", [1], 3) == [b"net\x00/"] and urls.candidates(b"xnet", b"/", [1], 3) == []
    assert urls.candidates(b"a.net.", b"/", [0], 4) == [b"net.\x00", b"\x00"]


@pytest.mark.parametrize("entries", [0, 3000])
def test_the_filter_passes_every_listed_entry(spark, entries):
    listed = spark.createDataFrame([(f"h{i}.org", "/") for i in range(entries)], "host string, path string")
    bits = urls.build_filter(listed)
    assert bits.shape[0] == entries * 16 // 512 + 1
    pages = spark.createDataFrame([(i, f"http://h{i}.org/x") for i in range(5000)], "page_id long, url string")
    rows = urls.judge_urls(pages, listed.selectExpr("*", "'block' verdict")).where("verdict = 'block'").collect()
    assert sorted(r.page_id for r in rows) == list(range(entries))
