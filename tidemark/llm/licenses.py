"""License statements in documents, by diagonal voting.

Short runs of words are looked up among the runs of known phrases. A run at
word ``p`` of a text that stands at word ``q`` of a phrase votes for the
diagonal ``p - q``, the place where the phrase would begin. A diagonal that
gets all votes of a phrase is an exact place. For longer statements,
neighbouring diagonals are merged, so that words added or left out don't
break a match. The merged span is then verified: a statement counts when
enough of its words stand there once, in their order. A fragment that a text
repeats covers no more of a statement than the fragment itself.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from tidemark.llm.common import gram_hashes, hash_words, id_and_text, plain_words, read_table

#: Phrases whose every exact place is counted, with their labels.
EXACT_PHRASES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}

#: Customary statements of public licenses, which need not be complete.
STATEMENTS = {
    "released under the mit license": "mit",
    "permission is hereby granted free of charge to any person obtaining a copy of this software and associated "
    "documentation files": "mit",
    "licensed under the apache license version 2 0": "apache",
    "you may not use this file except in compliance with the license": "apache",
    "redistribution and use in source and binary forms with or without modification are permitted provided that the "
    "following conditions are met": "bsd",
    "this program is free software you can redistribute it and or modify it under the terms of the gnu general public "
    "license as published by the free software foundation": "gpl",
    "this work is licensed under a creative commons attribution": "cc-by",
    "subject to the terms of the mozilla public license": "mpl",
}

RUN_WORDS = 3
#: How many words a statement may gain or lose on the way.
DRIFT_WORDS = 6
LEAST_COVERAGE = 0.7


def _templates() -> list[tuple[int, int, str, str, bool, int, int]]:
    """(run hash, run length, phrase, label, exact, position in the phrase, runs in the phrase) for every run."""
    rows = []
    for phrases, exact in ((EXACT_PHRASES, True), (STATEMENTS, False)):
        for phrase, label in phrases.items():
            words = plain_words(phrase.encode())
            k = min(RUN_WORDS, len(words))
            grams = gram_hashes(hash_words(words), k).astype(np.int64).tolist()
            rows += [(g, k, phrase, label, exact, q, len(grams)) for q, g in enumerate(grams)]
    return rows


def covered_words(starts: list[int], places: list[list[int]], run: int) -> int:
    """Words of a statement that a text has in the statement's order.

    ``places`` are the statement's positions at which runs of ``run`` words were
    found on each of the neighbouring diagonals ``starts``. Of all runs, the
    longest series counts that goes forward both in the text and in the statement.
    """
    found = sorted((s + q, -q) for s, qs in zip(starts, places, strict=True) for q in qs)
    ends: list[int] = []  # last place of the best series of each length
    last: list[int] = []  # which run that is
    before: list[int] = []
    for i, (_, q) in enumerate(found):
        k = bisect_left(ends, -q)
        before.append(last[k - 1] if k else -1)
        ends[k:k + 1], last[k:k + 1] = [-q], [i]
    covered, i = set(), last[-1] if last else -1
    while i >= 0:
        covered.update(range(-found[i][1], -found[i][1] + run))
        i = before[i]
    return len(covered)


def scan_licenses(docs: DataFrame) -> DataFrame:
    """One row per document: its word count, exact places, labels and a score.

    Words are runs of letters, digits and non-ASCII characters, A-Z in lower
    case. ``n_base``, ``first_word`` and ``last_word`` are the number of exact
    places and the smallest and largest word at which one begins (null without
    any); ``base_labels`` and ``labels`` are distinct, sorted and joined by
    commas; ``score`` is the largest share of any phrase that a text has in its order. Null and empty
    texts have no words and score 0. Repeated rows are kept.
    """
    templates = _templates()
    lengths = sorted({k for _, k, *_ in templates})
    known = {k: np.array(sorted({g for g, n, *_ in templates if n == k}), np.int64).view(np.uint64) for k in lengths}
    known = {k: np.sort(v) for k, v in known.items()}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("run", pa.int64()), ("k", pa.int32()), ("word", pa.int64())]))
        for batch in batches:
            counts, hits = [], []
            for text in batch.column(1).to_pylist():
                words = hash_words(plain_words(text))
                found = []
                for k in lengths:
                    grams = gram_hashes(words, k)
                    at = np.minimum(np.searchsorted(known[k], grams), len(known[k]) - 1)
                    found += [{"run": int(grams[p : p + 1].view(np.int64)[0]), "k": k, "word": int(p)}
                              for p in np.flatnonzero(known[k][at] == grams)]
                counts.append(len(words))
                hits.append(found)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(counts, pa.int64()), pa.array(hits, kind)],
                                             ["doc_id", "n_words", "hits"])

    schema = "doc_id long, n_words long, hits array<struct<run:long,k:int,word:long>>"
    phrases = docs.sparkSession.createDataFrame(
        templates, "run long, k int, phrase string, label string, exact boolean, place long, runs long")
    row = ["row", "doc_id", "n_words"]
    votes = (id_and_text(docs).mapInArrow(run, schema).withColumn("row", F.monotonically_increasing_id())
             .select(*row, F.inline_outer("hits")).join(F.broadcast(phrases), ["run", "k"], "left")
             .groupBy(*row, "phrase", "label", "exact", "runs", (F.col("word") - F.col("place")).alias("start"))
             .agg(F.count("place").alias("votes"), F.collect_set("place").alias("places")))
    # A diagonal has at most one run for each of the statement's positions, so what is merged is small.
    beside = W.partitionBy("row", "phrase").orderBy("start").rangeBetween(0, DRIFT_WORDS)
    size = F.col("runs") + RUN_WORDS - 1
    enough = ~F.col("exact") & (F.sum("votes").over(beside) + RUN_WORDS - 1 >= LEAST_COVERAGE * size)

    @F.pandas_udf("long")
    def verified(starts: pd.Series, places: pd.Series) -> pd.Series:
        return pd.Series([None if a is None else covered_words(a.tolist(), [p.tolist() for p in b], RUN_WORDS)
                          for a, b in zip(starts, places, strict=True)], dtype="Int64")

    span = lambda column: F.when(enough, F.collect_list(column).over(beside))
    places = (votes.withColumn("near_starts", span("start")).withColumn("near_places", span("places"))
              .withColumn("covered", F.when(F.col("exact"), F.col("votes") / F.col("runs"))
                          .otherwise(F.coalesce(verified("near_starts", "near_places"), F.least("votes", "runs") + RUN_WORDS - 1) / size)))
    base = F.col("exact") & (F.col("votes") == F.col("runs"))
    labelled = base | (~F.col("exact") & (F.col("covered") >= LEAST_COVERAGE))
    joined = lambda rule: F.array_join(F.sort_array(F.collect_set(F.when(rule, F.col("label")))), ",")
    return places.groupBy(*row).agg(
        F.count(F.when(base, 1)).alias("n_base"), F.min(F.when(base, F.col("start"))).alias("first_word"),
        F.max(F.when(base, F.col("start"))).alias("last_word"), joined(base).alias("base_labels"),
        joined(labelled).alias("labels"), F.coalesce(F.max("covered"), F.lit(0.0)).alias("score")).drop("row")


def license_statements(spark: SparkSession, folder: str) -> DataFrame:
    """License statements in all ``documents``."""
    return scan_licenses(read_table(spark, folder, "documents"))
