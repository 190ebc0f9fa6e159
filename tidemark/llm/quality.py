"""Document quality from a convolutional network over raw bytes.

Each filter looks at a few neighbouring bytes. Its strongest answer in every
chunk of the text is kept; chunks overlap by half and cover the whole text.
The chunks' answers are combined by their mean and their maximum into one
probability. Repetition shows as chunks in which few filters answer, junk as
filters that answer to it.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.common import id_and_text, keep_rows, pairs, read_table
from tidemark.llm.labelled import Adam, labelled_sample, prior_shift, remainder, sigmoid

FILTERS = 24
WIDTH = 6
HALF_CHUNK = 256
TRAINING_DOCS_PER_CLASS = 700
#: Chunks whose filter answers are held at once while fitting, about 50 kB each.
CHUNKS_AT_ONCE = 512
EPOCHS = 12
ACCEPTED = 0.3


@dataclass
class ByteNetwork:
    """``filters``: what each byte adds at each place of each filter, (width, 256, filters);
    ``bias``: (filters,); ``out``: weights of the mean and the maximum over chunks, then a constant."""

    filters: np.ndarray
    bias: np.ndarray
    out: np.ndarray

    def pair_tables(self) -> np.ndarray:
        """Sums for two neighbouring bytes at once, so that a filter takes half the look-ups."""
        a, b = self.filters[0::2], self.filters[1::2]
        return (a[:, :, None, :] + b[:, None, :, :]).reshape(len(a), 1 << 16, -1)


def half_chunk_peaks(tables: np.ndarray, text: np.ndarray) -> np.ndarray:
    """The largest answer of each filter in every stretch of HALF_CHUNK bytes, (stretches, filters)."""
    width = 2 * len(tables)
    padded = np.concatenate([text, np.zeros(width - 1, np.uint8)]).astype(np.int32)
    two = padded[:-1] << 8 | padded[1:]
    out = []
    for at in range(0, max(len(text), 1), HALF_CHUNK * 64):  # in blocks, so that memory stays bounded
        n = min(HALF_CHUNK * 64, max(len(text), 1) - at)
        sums = tables[0].take(two[at:at + n], axis=0)
        for k in range(1, len(tables)):
            sums += tables[k].take(two[at + 2 * k:at + 2 * k + n], axis=0)
        out.append(np.maximum.reduceat(sums, np.arange(0, n, HALF_CHUNK), axis=0))
    return np.concatenate(out)


def chunk_features(peaks: np.ndarray, bias: np.ndarray) -> np.ndarray:
    """Each chunk is two neighbouring stretches; a short text is one chunk."""
    chunks = np.maximum(peaks[:-1], peaks[1:]) if len(peaks) > 1 else peaks
    return np.maximum(chunks + bias, 0)


def score(network: ByteNetwork, tables: np.ndarray, text: bytes) -> float:
    """Probability that a text has label 1; an empty text is one byte of zero."""
    data = np.frombuffer(text or b"\x00", np.uint8)
    chunks = chunk_features(half_chunk_peaks(tables, data), network.bias)
    n = len(network.bias)
    z = chunks.mean(0) @ network.out[:n] + chunks.max(0) @ network.out[n:-1] + network.out[-1]
    return float(sigmoid(z))


def strongest(filters: np.ndarray, chunks: np.ndarray, length: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where in each chunk each filter answers most, and that answer; ``length`` is without padding."""
    size = chunks.shape[1] - WIDTH + 1
    sums = filters[0][chunks[:, :size]]
    for k in range(1, WIDTH):
        sums += filters[k][chunks[:, k:k + size]]
    sums[np.arange(size)[None] >= length[:, None]] = -1e9
    at = sums.argmax(1)
    return at, np.take_along_axis(sums, at[:, None], 1)[:, 0]


def fit(texts: list[bytes], labels: np.ndarray, share: float, epochs: int = EPOCHS, seed: int = 7) -> ByteNetwork:
    """Fit by gradient steps on small groups of texts; ``share`` is the share of label 1 among all documents."""
    rng = np.random.default_rng(seed)
    network = ByteNetwork(rng.normal(0, 0.3, (WIDTH, 256, FILTERS)).astype(np.float32), np.zeros(FILTERS, np.float32),
                          np.append(rng.normal(0, 0.1, 2 * FILTERS), 0).astype(np.float32))
    if len(set(labels.tolist())) < 2:
        network.out[:] = 0
        network.out[-1] = np.log(share / (1 - share))
        return network
    size = 2 * HALF_CHUNK
    parts = [[text[at:at + size] for at in range(0, len(text), size)] or [b"\x00"] for text in texts]
    length = np.array([len(p) for ps in parts for p in ps])
    chunks = np.frombuffer(b"".join(p.ljust(size + WIDTH - 1, b"\x00") for ps in parts for p in ps), np.uint8).reshape(len(length), -1)
    begin = np.append(0, np.cumsum([len(ps) for ps in parts]))
    steps = Adam([network.filters, network.bias, network.out], 0.01)
    for _ in range(epochs):
        for rows in np.array_split(rng.permutation(len(texts)), max(1, len(texts) // 32)):
            which = np.concatenate([np.arange(begin[r], begin[r + 1]) for r in rows])
            doc, x = np.repeat(np.arange(len(rows)), begin[rows + 1] - begin[rows]), chunks[which]
            found = [strongest(network.filters, x[a:a + CHUNKS_AT_ONCE], length[which[a:a + CHUNKS_AT_ONCE]])
                     for a in range(0, len(x), CHUNKS_AT_ONCE)]
            at, peak = (np.concatenate(c) for c in zip(*found, strict=True))
            peak = peak + network.bias
            h = np.maximum(peak, 0)
            count = np.bincount(doc, minlength=len(rows)).astype(np.float32)
            first = np.flatnonzero(np.diff(doc, prepend=-1))
            mean, top = np.add.reduceat(h, first) / count[:, None], np.maximum.reduceat(h, first)
            n = FILTERS
            z = mean @ network.out[:n] + top @ network.out[n:-1] + network.out[-1]
            g = (sigmoid(z) - labels[rows]) / len(rows)
            slope_out = np.concatenate([g @ mean, g @ top, [g.sum()]]) + 1e-4 * network.out
            slope_h = (g / count)[doc][:, None] * network.out[:n] + g[doc][:, None] * network.out[n:-1] * (h == top[doc])
            slope_h *= peak > 0
            slope_filters = np.zeros_like(network.filters)
            f = np.broadcast_to(np.arange(n), at.shape)
            for k in range(WIDTH):
                np.add.at(slope_filters[k], (np.take_along_axis(x, at + k, 1), f), slope_h)
            steps.step([slope_filters, slope_h.sum(0), slope_out.astype(np.float32)])
    network.out[-1] += prior_shift(labels, share)
    return network


def fit_quality(docs: DataFrame, labels: DataFrame, per_class: int = TRAINING_DOCS_PER_CLASS) -> ByteNetwork:
    """Fit on the whole texts of at most ``per_class`` documents of each class."""
    sample, share = labelled_sample(docs, labels, "quality", per_class)
    rows = sample.select("doc_id", "text", "label").collect()
    rows.sort(key=lambda r: (r.doc_id, bytes(r.text)))
    return fit([bytes(r.text) for r in rows], np.array([r.label for r in rows], np.float32), share)


def score_quality(docs: DataFrame, network: ByteNetwork) -> DataFrame:
    """One row per document: doc_id and score (0 to 1, higher for better texts), from its whole text.

    Null texts count as empty; repeated rows and rows without an id are scored like others.
    """
    shared = docs.sparkSession.sparkContext.broadcast(network)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables = shared.value.pair_tables()
        for batch in batches:
            scores = [score(shared.value, tables, text) for _, text in pairs([batch])]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores, pa.float64())], ["doc_id", "score"])

    return id_and_text(docs).mapInArrow(run, "doc_id long, score double")


def accepted(docs: DataFrame, network: ByteNetwork, least: float = ACCEPTED) -> DataFrame:
    """The rows of ``docs``, all columns included, whose texts score ``least`` or more."""
    shared = docs.sparkSession.sparkContext.broadcast(network)

    def judge():
        tables = shared.value.pair_tables()
        return lambda texts: [score(shared.value, tables, t) >= least for t in texts]

    return keep_rows(docs, judge)


def judged_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Score all ``documents``; labels of every fifth document, by its id's checksum, are held out."""
    docs, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    network = fit_quality(docs, labels.where(remainder(5) != 0))
    return score_quality(docs, network).select(
        "doc_id", (remainder(5) == 0).alias("held_out"), "score", (F.col("score") >= ACCEPTED).cast("int").alias("predicted"))
