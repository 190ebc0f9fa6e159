"""Packing and token shards against the tokenizer library itself, on small rows."""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tidemark.llm import grammar, packing
from tidemark.llm.tokens import Encoder, tokenizer_path

WORD, BYTE = tokenizer_path(packing.WORD_TOKENIZER), tokenizer_path(grammar.BYTE_TOKENIZER)
TEXTS = [None, "", " ", "The cat  sat.\n\nOn the\tmat ", "a b\nc", "a  b \n c", "end<|endoftext|> end", "It's 12 o'clock",
         "word " * 5000, "\n", "x\n y", "é café", "It's 12 o'clock"]
ENCODERS = {p: (Encoder(p, d), Tokenizer.from_file(p)) for p, d in ((WORD, True), (BYTE, False))}


@settings(max_examples=300, deadline=None)
@given(st.text(alphabet=st.sampled_from(list("aB'st.9!_ \n\t\r ́é<|\x1c\x85")) | st.characters(codec="utf-8"), max_size=40))
def test_ids_equal_the_library(text):
    for own, library in ENCODERS.values():
        assert own.ids(text.encode()).tolist() == library.encode(text, add_special_tokens=False).ids


def rows(spark, texts, first=5):
    return spark.createDataFrame([(first + i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, start int")


def expected(path, end):
    t = Tokenizer.from_file(path)
    return {5 + i: t.encode(x or "", add_special_tokens=False).ids + [end] for i, x in enumerate(TEXTS)}


def test_pieces_cover_documents_and_sequences_need_no_padding(spark):
    want, got, sequences = expected(WORD, 1), defaultdict(dict), defaultdict(dict)
    for r in packing.pack(rows(spark, TEXTS), WORD).collect():
        ids = np.frombuffer(r.ids, "<u4").tolist()
        assert len(ids) == r.length and r.doc_tokens == len(want[r.doc_id])
        got[r.doc_id][r.start] = ids
        sequences[r.sequence_id][r.offset] = len(ids)
    assert {d: [x for s in sorted(p) for x in p[s]] for d, p in got.items()} == want
    for pieces in sequences.values():
        end = 0
        for offset in sorted(pieces):
            assert offset == end
            end += pieces[offset]
        assert end <= 2048 and end & (end - 1) == 0


def test_longest_pieces_go_to_the_cheapest_sequence():
    held, rest = packing.fill([(k, 0, n, np.zeros(n)) for k, n in enumerate([3, 9, 5, 8, 4])], [16, 16])
    assert [[p[0] for p in h] for h in held] == [[1, 4], [3, 2, 0]] and not rest


@pytest.mark.parametrize("seed", range(4))
def test_grammar_round_trip_and_random_access(seed):
    rng = np.random.default_rng(seed)
    texts = [np.append(rng.integers(0, 1 + 3 * seed, rng.integers(0, 900)), 0) for _ in range(20)]
    ends = np.cumsum([len(t) for t in texts])
    ids = np.concatenate(texts)
    body, symbol_ends, rules, lengths = grammar.compress(ids, ends, 100, least=3)
    assert (grammar.expand(body, rules, 100) == ids).all() and len(body) < len(ids)
    assert all(len(grammar.expand(np.array([100 + k]), rules, 100)) == n for k, n in enumerate(lengths))
    shard = {"doc_symbols": np.diff(symbol_ends, prepend=0).astype("<i8").tobytes(), "body": body.astype("<u4").tobytes(),
             "width": 4, "rules": rules.astype("<u4").tobytes(), "terminals": 100,
             "lengths": lengths.astype("<i8").tobytes()}
    for k, text in enumerate(texts):
        assert (grammar.decode_document(shard, k) == text).all()
        for _ in range(5):
            start, stop = sorted(rng.integers(0, len(text) + 1, 2))
            assert np.array_equal(grammar.decode_slice(shard, k, start, stop), text[start:stop])


def test_pairs_are_replaced_until_none_is_frequent():
    rng = np.random.default_rng(5)
    equal = np.tile(np.append(rng.permutation(999) + 1, 0), 500)
    body, ends, rules, _ = grammar.compress(equal, np.arange(1000, 500_001, 1000), 1000)
    assert len(body) == len(ends) == 500 and (grammar.expand(body, rules, 1000) == equal).all()
    mixed = rng.integers(0, 30, 20_000)
    body, _, rules, _ = grammar.compress(mixed, np.array([20_000]), 30)
    assert np.unique(body[:-1] << 32 | body[1:], return_counts=True)[1].max() < 16
    assert (grammar.expand(body, rules, 30) == mixed).all()


def test_shards_hold_documents_in_id_order(spark, tmp_path):
    docs = rows(spark, TEXTS).unionByName(rows(spark, [None], -7))
    grammar.write_token_shards(docs, str(tmp_path / "t"), BYTE, shard_tokens=1000)
    got = {r.doc_id: r for r in grammar.read_token_shards(spark, str(tmp_path / "t")).collect()}
    want, start = {-7: [0]} | expected(BYTE, 0), 0
    assert set(got) == set(want)
    for doc in sorted(want):
        assert (got[doc].start, got[doc].n_tokens) == (start, len(want[doc]))
        assert np.frombuffer(got[doc].ids, "<u4").tolist() == want[doc]
        start += len(want[doc])


def test_empty_tables(spark, tmp_path):
    none = rows(spark, TEXTS).limit(0)
    assert packing.pack(none, WORD).collect() == []
    grammar.write_token_shards(none, str(tmp_path / "t"), BYTE)
    assert grammar.read_token_shards(spark, str(tmp_path / "t")).collect() == []
