"""Bounded, repeatable samples of labelled documents for fitting small models.

Rows of each class are taken in the order of a hash of their id, so a sample
doesn't depend on how the tables are partitioned and never exceeds its bound.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.common import id_and_text


def remainder(parts: int) -> Column:
    """crc32 of the document id written as text, modulo ``parts``; null without an id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, per_class: int) -> tuple[DataFrame, float]:
    """Up to ``per_class`` documents of each class, and the share of class 1 among all labels.

    Labels other than 0 and 1 and rows without an id are left out. The share
    is counted with one row of each class added, so it is never 0 or 1.
    """
    known = labels.select(F.col("doc_id").cast("long").alias("doc_id"), F.col(label).cast("int").alias("label"))
    known = known.where("label in (0, 1) and doc_id is not null")
    ones, rows = known.agg(F.coalesce(F.sum("label"), F.lit(0)), F.count("*")).first()
    order = F.xxhash64("doc_id")
    picked = [known.where(F.col("label") == k).groupBy("doc_id").agg(F.max("label").alias("label"))
              .orderBy(order, "doc_id").limit(per_class) for k in (0, 1)]
    return id_and_text(docs).join(F.broadcast(picked[0].unionByName(picked[1])), "doc_id"), (ones + 1) / (rows + 2)


def prior_shift(labels: np.ndarray, share: float) -> float:
    """What to add to a log-odds fitted on ``labels`` so that it holds where class 1 has ``share``."""
    seen = (labels.sum() + 1) / (len(labels) + 2)
    return math.log(share / (1 - share)) - math.log(seen / (1 - seen))


class Adam:
    """Gradient steps with running means of slopes and of their squares."""

    def __init__(self, weights: list[np.ndarray], rate: float):
        self.weights, self.rate, self.steps = weights, rate, 0
        self.mean = [np.zeros_like(w) for w in weights]
        self.square = [np.zeros_like(w) for w in weights]

    def step(self, slopes: list[np.ndarray]) -> None:
        self.steps += 1
        for w, m, s, g in zip(self.weights, self.mean, self.square, slopes, strict=True):
            m += 0.1 * (g - m)
            s += 0.01 * (g * g - s)
            w -= self.rate * (m / (1 - 0.9 ** self.steps)) / (np.sqrt(s / (1 - 0.99 ** self.steps)) + 1e-8)


def sigmoid(x):
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))
