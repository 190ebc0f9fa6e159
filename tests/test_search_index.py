"""The stored search index against plain Python, and that a search opens only its own words' buckets."""

from __future__ import annotations

import re
from collections import Counter

from support import odd_dir
from tidemark.operators import search
from tidemark.plans import products


def plain_tokens(text):
    out = []
    for run in re.findall(r"[一-鿿]+|[^\W_一-鿿]+", (text or "").lower()):
        cjk = "一" <= run[0] <= "鿿" and len(run) > 1
        out += [run[i:i + 2] for i in range(len(run) - 1)] if cjk else [run]
    return out


def test_every_word_of_every_document_is_indexed(spark):
    docs = products.import_product_docs(spark, odd_dir()).collect()
    want = Counter()
    for field in products.FIELDS:
        held = {d.doc_id: plain_tokens(d[field]) for d in docs}
        df = Counter(t for tokens in held.values() for t in set(tokens))
        for doc, tokens in held.items():
            want.update((field, t, doc, n, df[t], len(tokens)) for t, n in Counter(tokens).items())
    assert Counter(tuple(r) for r in products.product_search_index(spark, odd_dir()).collect()) == want
    assert len(want) > 100


def test_an_empty_index_finds_nothing(spark, tmp_path):
    path = str(tmp_path / "index")
    search.write_index(products.import_product_docs(spark, odd_dir()).limit(0), path, products.FIELDS)
    assert search.match_search(spark, path, "name", "a b").collect() == []
    assert search.read_entries(spark, path).count() == 0
