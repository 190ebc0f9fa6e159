"""Group spelling variants: rare words that are one letter away from a common one.

The dictionary is two tries, one of the words and one of the words reversed.
A node stands for a beginning or an ending and is numbered by a 64-bit hash of
it, so tasks number alike without asking each other. A word is written once
for every letter left out, as the pair (node before it, node after it), and
once for every gap between letters, as the pair of nodes that meet there. Words
that share a pair differ there and nowhere else: two with a letter left out
differ by that letter, and one with a gap lacks the other's letter. A pair holds
at most as many words as there are letters, so no group is large.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from zlib import crc32

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from tidemark.llm.common import id_and_text, pairs, read_table
from tidemark.llm.near_copies import stored

LEAST_LETTERS = 7
LEAST_COUNT = 2
#: A word is a variant of a near one that occurs this many times as often.
COMMONER = 10
#: One in so many (document, word) pairs loses a letter, which makes known misspellings.
DAMAGED = 31
WORDS_PER_TASK = 500_000

_ASCII_WORDS = bytes(c + 32 if 65 <= c <= 90 else c if 97 <= c <= 122 else 32 for c in range(256))
_LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))
_WORD = re.compile(b"(?:[a-z]+|\xc3[\x80-\xbf])+")  # the letters up to U+00FF in UTF-8


def latin_words(text: bytes) -> list[bytes]:
    """Runs of A-Z, a-z and U+00C0 to U+00FF, with A-Z in lower case."""
    return text.translate(_ASCII_WORDS).split() if text.isascii() else _WORD.findall(text.translate(_LOWER))


def damaged(word: bytes, checksum: int) -> bytes:
    """``word`` without the letter that ``checksum`` picks."""
    letters = word.decode()
    at = checksum % len(letters)
    return (letters[:at] + letters[at + 1:]).encode()


def word_counts(docs: DataFrame, damage: int | None = None, least_letters: int = LEAST_LETTERS) -> DataFrame:
    """(word, n) for every word of ``least_letters`` or more letters; null texts have none.

    With ``damage``, a word loses a letter in every document for which that
    number divides the checksum of ``<doc_id>:<word>``. Words of rows without
    an id stay as they are.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter[bytes] = Counter()

        def row() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(list(seen), pa.binary()).cast(pa.string()), pa.array(list(seen.values()), pa.int64())],
                                              ["word", "n"])

        for doc_id, text in pairs(batches):
            here = Counter([w for w in latin_words(text) if len(w) >= least_letters])
            if damage and doc_id is not None:
                start = crc32(b"%d:" % doc_id)
                for word in [w for w in here if crc32(w, start) % damage == 0]:
                    n = here.pop(word)
                    seen[damaged(word, crc32(word, start))] += n
            seen.update(here)
            if len(seen) >= WORDS_PER_TASK:
                yield row()
                seen.clear()
        if seen:
            yield row()

    found = id_and_text(docs).mapInArrow(run, "word string, n long")
    return found.where(F.length("word") >= least_letters).groupBy("word").agg(F.sum("n").alias("n"))


def near_words(words: DataFrame) -> DataFrame:
    """(word, n, n_near, best) for distinct words: how many others are one inserted, deleted or replaced letter
    away, and the commonest of them as (n negated, word), the smallest of equally common ones; null if none.

    A letter that can be deleted at several neighbouring places, as in ``ss``,
    counts at the first one.
    """
    letters = F.length("word")
    before = lambda i: F.xxhash64(F.substring("word", F.lit(1), i))
    after = lambda i: F.xxhash64(F.substring("word", i + 1, letters))
    same = lambda i: F.substring("word", i, F.lit(1)) == F.substring("word", i + 1, F.lit(1))
    places = F.sequence(F.lit(0), letters)
    gaps = F.transform(places, lambda i: F.struct(
        before(i).alias("head"), after(i).alias("tail"), F.lit(True).alias("gap"), F.lit(False).alias("whole")))
    skips = F.transform(F.slice(places, 1, letters), lambda i: F.struct(
        before(i).alias("head"), after(i + 1).alias("tail"), F.lit(False).alias("gap"), ((i == 0) | ~same(i)).alias("whole")))
    nodes = words.select("word", "n", F.inline(F.concat(gaps, skips)))

    pair = W.partitionBy("head", "tail")
    ranked = pair.orderBy("gap", F.desc("n"), "word").rowsBetween(W.unboundedPreceding, W.unboundedFollowing)
    entry = F.struct((-F.col("n")).alias("n"), "word")
    seen = nodes.select(
        "word", "n", "gap", "whole",
        F.count(F.when(~F.col("gap"), 1)).over(pair).alias("skipped"), F.count(F.when(F.col("whole"), 1)).over(pair).alias("insertable"),
        F.first(entry).over(ranked).alias("first"), F.nth_value(entry, 2).over(ranked).alias("second"),
        F.min(F.when(F.col("whole"), entry)).over(pair).alias("longer"), F.min(F.when(F.col("gap"), entry)).over(pair).alias("shorter"))
    replaced = F.when(F.col("skipped") > 1, F.when(F.col("first") == entry, F.col("second")).otherwise(F.col("first")))
    shorter = F.when(F.col("whole"), F.col("shorter"))
    return seen.select(
        "word", "n",
        F.when(F.col("gap"), F.col("insertable")).otherwise(F.col("skipped") - 1 + shorter.isNotNull().cast("int")).alias("near"),
        F.when(F.col("gap"), F.col("longer")).otherwise(F.least(replaced, shorter)).alias("best"),
    ).groupBy("word", "n").agg(F.sum("near").alias("n_near"), F.min("best").alias("best"))


def roots(forms: DataFrame, most: int) -> DataFrame:
    """(word, root) for words (word, form): the last word that is reached from form to form.

    Every form is ``COMMONER`` times as common as the word before it, so ``most``,
    the greatest count of all words, bounds the number of steps; each pass
    doubles the steps made.
    """
    reached, steps = forms.select("word", F.col("form").alias("root")), 1
    while COMMONER ** (steps + 1) <= most:
        onward = reached.select(F.col("word").alias("root"), F.col("root").alias("next"))
        reached = reached.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root"))
        steps *= 2
    return reached


def spelling_variants(counts: DataFrame) -> DataFrame:
    """One row per word of ``counts`` (word, n): word, form, root, n, n_near and form_n.

    ``form`` is the commonest word that is one letter away, if it occurs at least
    ``COMMONER`` times as often, and else null; ``root`` is the last form of the
    forms' forms, or the word itself. Null words are left out, and the counts of
    repeated ones are added up.
    """
    counts = stored(counts.where("word is not null").groupBy("word").agg(F.sum("n").alias("n")), "words")
    most = counts.agg(F.max("n")).first()[0] or 0
    common = -F.col("best.n") >= COMMONER * F.col("n")
    judged = stored(near_words(counts).select("word", F.when(common, F.col("best.word")).alias("form"), "n", "n_near",
                                              F.when(common, -F.col("best.n")).alias("form_n")), "near-words")
    return (judged.join(roots(judged.where("form is not null"), most), "word", "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"))


def grouped_spellings(spark: SparkSession, folder: str) -> DataFrame:
    """Group the words of all ``documents``, some of them damaged, that occur at least twice."""
    counts = word_counts(read_table(spark, folder, "documents"), DAMAGED)
    return spelling_variants(counts.where(F.col("n") >= LEAST_COUNT))
