"""Language identification: odd rows, and accuracy on held-out documents."""

from __future__ import annotations

import random

from support import sf_dir
from tidemark.llm import languages as L
from tidemark.llm.labelled import remainder

#: Made up for the test: small vocabularies that stand for two languages.
WORDS = {"aa": "tolo mirata sonno vedi caro bella notte", "bb": "wörtzen kraft strumpf über schnitt gurke"}


def test_odd_rows_have_defined_results(spark):
    rng = random.Random(5)
    known = [(i, " ".join(rng.choices(WORDS[k].split(), k=30)), k) for i, k in enumerate(["aa", "bb"] * 30)]
    odd = [(100, None, "aa"), (101, "", None), (102, "12 34 !", "aa"), (None, "strumpf", "bb"), (103, "SCHNITT", None), (103, "SCHNITT", None)]
    docs = spark.createDataFrame([(*r, 0.5) for r in known + odd], "doc_id long, text string, lang string, score double")
    model = L.fit_languages(docs, per_language=20)
    assert model.languages == ["aa", "bb"]
    rows = L.identify_languages(docs, model).collect()
    assert len(rows) == len(known) + len(odd) and all(0 <= r.score <= 1 for r in rows)
    got = {r.doc_id: r.lang_pred for r in rows}
    assert all(got[i] == lang for i, _, lang in known)
    assert [got[i] for i in (100, 101, 102, None, 103)] == ["und", "und", "und", "bb", "bb"]
    assert L.identify_languages(docs.limit(0), model).collect() == []
    nothing = L.fit_languages(docs.limit(0))
    assert {(r.lang_pred, r.score) for r in L.identify_languages(docs, nothing).collect()} == {("und", 0.0)}


def test_long_texts_are_read_to_their_end():
    model = L.LanguageModel(["aa", "bb"], L.np.log([0.5, 0.5]), L.np.zeros((L.BUCKETS + 1, 2), L.np.float32))
    for _, _, characters in L.blocks([b"zq"]):
        for g in L.grams(characters, L.BUCKETS):
            model.weights[g, 1] = 1
    model.weights[-1] = 0
    text = ("... " * L._BLOCK + "zq").encode()
    assert sum(len(c) for _, _, c in L.blocks([text])) > len(text)
    assert model.predict([text, b"", b"..."])[0] == ["bb", "und", "und"]


def test_held_out_documents_get_their_language(spark):
    folder = sf_dir("0.01")
    got = L.identified_documents(spark, folder)
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang", (remainder(4) == 2).alias("expected"))
    rows = got.join(docs, "doc_id").collect()
    assert len(rows) == docs.count() and all(r.held_out == r.expected for r in rows)
    judged = [r for r in rows if r.held_out and r.lang]
    assert len(judged) > 100
    assert sum(r.lang == r.lang_pred for r in judged) / len(judged) > 0.97
