"""The corpus queries on a small folder: held-out flags, predictions, checksums, and the whole pipeline.

All texts and labels are made up for the test.
"""

from __future__ import annotations

import hashlib
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tidemark.llm import grammar, languages, near_copies, packing, quality, repeats, toxicity
from tidemark.llm.tokens import tokenizer_path

PASSAGE = " ".join(f"shared{i}" for i in range(60))
QUESTION = " ".join(f"question{i}" for i in range(25))


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    rng = random.Random(31)
    vocabulary = ["".join(rng.choices("abcdefghij", k=6)) for _ in range(900)]
    path = str(tmp_path_factory.mktemp("corpus"))
    docs, labels = [], []
    for i in range(260):
        good, toxic = i % 5 > 0, i % 4 == 1
        words = rng.choices(vocabulary, k=90)
        if toxic:
            words[10:13] = ["idiot"] * 3
        text = " ".join(words) + "." if good else "$$ ## " * 100
        docs.append((i, text, "en", "s", len(text)))
        labels.append((i, int(good), int(toxic and good)))
    extra = {300: docs[1][1].replace(".", " end."), 301: " ".join(rng.choices(vocabulary, k=80)) + " " + PASSAGE,
             302: " ".join(rng.choices(vocabulary, k=80)) + " " + PASSAGE, 303: " ".join(rng.choices(vocabulary, k=50)) + " " + QUESTION}
    docs += [(i, t, "en", "s", len(t)) for i, t in extra.items()]
    spark.createDataFrame(docs, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    spark.createDataFrame([(1, QUESTION)], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def texts(spark, folder):
    return {r.doc_id: r.text for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}


@pytest.mark.parametrize("query,parts,rest,least", [(quality.judged_quality, 5, 0, 0.3), (toxicity.judged_toxicity, 3, 1, 0.7)])
def test_held_out_rows_and_predictions_are_as_stated(spark, folder, query, parts, rest, least):
    rows = query(spark, folder).collect()
    assert len(rows) == len(texts(spark, folder))
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % parts == rest) for r in rows)
    assert all(r.predicted == int(r.score >= least) for r in rows) and {r.predicted for r in rows} == {0, 1}


def test_language_rows_are_held_out_as_stated(spark, folder):
    rows = languages.identified_documents(spark, folder).collect()
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 4 == 2) for r in rows)
    assert {r.lang_pred for r in rows if r.doc_id % 5} == {"en"}


def checksum(ids):
    return zlib.crc32(np.array(ids, "<u4").tobytes())


def test_token_checksums_match_the_library(spark, folder):
    words, bytes_ = (Tokenizer.from_file(tokenizer_path(n)) for n in (packing.WORD_TOKENIZER, grammar.BYTE_TOKENIZER))
    known, start = texts(spark, folder), 0
    coded = {r.doc_id: r for r in grammar.encoded_documents(spark, folder).collect()}
    pieces: dict[int, list] = {}
    for r in packing.packed_documents(spark, folder).collect():
        pieces.setdefault(r.doc_id, []).append(r)
    for doc, text in sorted(known.items()):
        ids = [*bytes_.encode(text, add_special_tokens=False).ids, 0]
        assert (coded[doc].start, coded[doc].n_tokens, coded[doc].ids_crc32) == (start, len(ids), checksum(ids))
        start += len(ids)
        ids, at = [*words.encode(text, add_special_tokens=False).ids, 1], 0
        for p in sorted(pieces[doc], key=lambda p: p.start):
            assert (p.start, p.doc_tokens, p.ids_crc32) == (at, len(ids), checksum(ids[at:at + p.length]))
            at += p.length
        assert at == len(ids)


def test_repeats_and_copies_keep_their_checksums_and_groups(spark, folder):
    known = texts(spark, folder)
    cut = {r.doc_id: r for r in repeats.deduplicated_passages(spark, folder).collect()}
    assert cut[301].n_removed == 0 and cut[302].n_removed == 60
    kept = " ".join(known[302].split()[:80])
    assert cut[302].kept_sha256 == hashlib.sha256(kept.encode()).hexdigest()
    groups = {r.doc_id: r for r in near_copies.grouped_documents(spark, folder).collect()}
    assert (groups[300].component_id, groups[300].kept, groups[1].kept, groups[301].kept) == (1, False, True, True)


def test_every_stage_of_the_pipeline_takes_effect(spark, folder):
    rows = corpus_pipeline.run(spark, folder).collect()
    left = {r.doc_id for r in rows}
    good = {i for i in range(260) if i % 5}
    assert len(good & left) > 0.95 * len(good) and not any(i % 5 == 0 for i in left if i < 260)
    assert {300, 303} & left == set() and {301, 302} <= left
    tokens = {d: sum(r.length for r in rows if r.doc_id == d) for d in (301, 302)}
    assert tokens[302] < tokens[301] - 60
    columns = spark.read.parquet(f"{folder}/documents.parquet").columns
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs, folder).columns == columns
