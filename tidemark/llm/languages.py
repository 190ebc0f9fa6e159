"""Language of a text by multinomial naive Bayes over hashed character n-grams.

Letters are compared in lower case, and everything else counts as a space.
Each pair and each triple of neighbouring characters falls into one of a fixed
number of buckets. A language is the logarithm of how likely each bucket is in
it; a text's score for a language is the sum over the text's buckets. The
matrix of buckets and languages has a fixed greatest size and goes to every
task; texts are scored many at a time.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from tidemark.llm.common import pairs, read_table, utf8
from tidemark.llm.labelled import remainder

TRAINING_DOCS_PER_LANGUAGE = 1000
BUCKETS = 1 << 16
#: Greatest number of cells of the matrix, 64 MB; with very many languages there are fewer buckets.
MATRIX_CELLS = 1 << 24
UNKNOWN = "und"
_BLOCK = 1 << 19
_SPACE = 32


@cache
def _letters() -> np.ndarray:
    return np.fromiter(map(str.isalpha, map(chr, range(0x110000))), bool, 0x110000)


def blocks(texts: list[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Texts as characters: (text of each part, begin of each part, characters), a bounded number at a time.

    Two spaces stand before every part, so no n-gram belongs to two texts.
    Texts longer than a block are cut into parts.
    """
    of, parts, size = [], [], 0
    for i, text in enumerate(texts):
        characters = text.decode("utf-8", "replace").lower()
        for at in range(0, max(len(characters), 1), _BLOCK):
            of.append(i)
            parts.append(characters[at:at + _BLOCK])
            size += len(parts[-1]) + 2
            if size >= _BLOCK:
                yield _characters(of, parts)
                of, parts, size = [], [], 0
    if parts:
        yield _characters(of, parts)


def _characters(of: list[int], parts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    lengths = np.array([len(p) + 2 for p in parts])
    codes = np.frombuffer(("  " + "  ".join(parts) + "  ").encode("utf-32-le"), "<u4")
    return np.array(of), np.cumsum(lengths) - lengths, np.where(_letters()[codes], codes, _SPACE).astype(np.uint32)


def grams(characters: np.ndarray, buckets: int) -> Iterator[np.ndarray]:
    """Bucket of the pair and of the triple that begins at each character but the last two; ``buckets`` if without a letter."""
    a, b, c = characters[:-2], characters[1:-1], characters[2:]
    for h, blank in ((a * np.uint32(0x9E3779B1) + b, (a == _SPACE) & (b == _SPACE)),
                     ((a * np.uint32(0x9E3779B1) + b) * np.uint32(0x85EBCA77) + c, (a == _SPACE) & (b == _SPACE) & (c == _SPACE))):
        h = (h ^ (h >> np.uint32(15))) * np.uint32(0xC2B2AE3D)
        h = ((h ^ (h >> np.uint32(16))) & np.uint32(buckets - 1)).astype(np.int32)
        h[blank] = buckets
        yield h


@dataclass
class LanguageModel:
    """``languages``; ``prior``: logarithm of each one's share of the labelled documents;
    ``weights``: (buckets + 1, languages), the last row for n-grams without a letter."""

    languages: list[str]
    prior: np.ndarray
    weights: np.ndarray

    def predict(self, texts: list[bytes]) -> tuple[list[str], np.ndarray]:
        """The likeliest language of each text and its probability."""
        if not self.languages:
            return [UNKNOWN] * len(texts), np.zeros(len(texts))
        totals, letters = np.tile(self.prior, (len(texts), 1)), np.zeros(len(texts), np.int64)
        for of, begin, characters in blocks(texts):
            np.add.at(letters, of, np.add.reduceat(characters != _SPACE, begin, dtype=np.int64))
            for buckets in grams(characters, len(self.weights) - 1):
                np.add.at(totals, of, np.add.reduceat(self.weights.take(buckets, axis=0), begin, axis=0))
        best = totals.argmax(1)
        likely = 1 / np.exp(totals - totals.max(1, keepdims=True)).sum(1)
        return ([self.languages[b] if n else UNKNOWN for b, n in zip(best.tolist(), letters.tolist(), strict=True)],
                np.where(letters > 0, likely, 0.0))


def fit_languages(docs: DataFrame, per_language: int = TRAINING_DOCS_PER_LANGUAGE) -> LanguageModel:
    """Fit on the whole texts of at most ``per_language`` documents of every ``lang``.

    Documents are taken in the order of a hash of their ids. Rows without a
    language or an id are left out. Priors are counted over all labelled rows.
    """
    known = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "lang").where("lang is not null and doc_id is not null")
    rows = {r[0]: r[1] for r in known.groupBy("lang").count().collect()}
    languages = sorted(rows)
    if not languages:
        return LanguageModel([], np.zeros(0), np.zeros((2, 0)))
    buckets = BUCKETS
    while buckets > 256 and buckets * len(languages) > MATRIX_CELLS:
        buckets //= 2
    place = F.row_number().over(W.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id"))
    picked = known.withColumn("place", place).where(F.col("place") <= per_language).select("doc_id", "lang").distinct()
    sample = (docs.select(F.col("doc_id").cast("long").alias("doc_id"), "lang", utf8().alias("text"))
              .join(F.broadcast(picked), ["doc_id", "lang"]).dropDuplicates(["doc_id", "lang"]))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: dict[str, np.ndarray] = {}
        for batch in batches:
            for lang, text in pairs([batch]):
                total = seen.setdefault(lang, np.zeros(buckets + 1, np.int64))
                for _, _, characters in blocks([text]):
                    for g in grams(characters, buckets):
                        total += np.bincount(g, minlength=buckets + 1)
        yield pa.RecordBatch.from_arrays([pa.array(list(seen), pa.string()), pa.array([c.tobytes() for c in seen.values()], pa.binary())],
                                         ["lang", "counts"])

    found = sample.select("lang", "text").repartition("lang").mapInArrow(count, "lang string, counts binary").collect()
    counts = {r.lang: np.frombuffer(bytes(r.counts), np.int64)[:-1] + 0.5 for r in found}
    weights = np.column_stack([np.append(np.log(counts[x] / counts[x].sum()), 0) for x in languages])
    share = np.array([rows[x] for x in languages], float)
    return LanguageModel(languages, np.log(share / share.sum()), weights.astype(np.float32))


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """One row per document: doc_id, lang_pred and score (0 to 1), from its whole text.

    Null texts and texts without a letter are ``und`` with score 0, and so is every
    text if no language was learned. Repeated rows and rows without an id are
    judged like others.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, likely = shared.value.predict(batch.column(1).to_pylist())
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(names, pa.string()), pa.array(likely, pa.float64())],
                                             ["doc_id", "lang_pred", "score"])

    return (docs.select(F.col("doc_id").cast("long").alias("doc_id"), utf8().alias("text"))
            .mapInArrow(run, "doc_id long, lang_pred string, score double"))


def held_out() -> Column:
    """Documents whose language is never learned from: a quarter, by their ids' checksums."""
    return F.coalesce(remainder(4) == 2, F.lit(False))


def identified_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The language of all ``documents``, learned from those that aren't held out."""
    docs = read_table(spark, folder, "documents")
    model = fit_languages(docs.where(~held_out()))
    return identify_languages(docs, model).select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
