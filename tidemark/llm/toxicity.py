"""Toxic passages from a linear-chain conditional random field over words.

Only documents are labelled, so words are labelled first: a word is taken as
toxic where it stands in a toxic document and is far more common among toxic
documents than among others. A chain with two states per word, clean and
toxic, learns these labels from the word, its neighbours and the state before
it. Over a whole text, the forward and backward passes give each word's
probability of being toxic; runs of probable words are the offending spans,
and the sum and the maximum of the probabilities make the document's score.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.common import gram_hashes, hash_words, id_and_text, mix, plain_words, read_table
from tidemark.llm.labelled import Adam, labelled_sample, prior_shift, remainder, sigmoid

TRAINING_DOCS_PER_CLASS = 2000
LEAST_EVIDENCE = 12.0
LEAST_RATIO = 8.0
WINDOW = 32
EPOCHS = 80
BLOCK_WORDS = 4096
#: Words read before and after a block; the chain has forgotten its start long before their end.
CONTEXT_WORDS = 64
FLAGGED = 0.7


@dataclass
class WordChain:
    """``words``: sorted hashes of the words with weights; ``weights``: (words + 1, 3), what a word adds
    to the toxic state of the next word, its own and the previous one, zero for other words;
    ``bias``; ``moves``: (2, 2) weights from state to state; ``out``: weights of the document's score."""

    words: np.ndarray
    weights: np.ndarray
    bias: np.ndarray
    moves: np.ndarray
    out: np.ndarray

    def known(self, hashes: np.ndarray) -> np.ndarray:
        """Row of ``weights`` for each word."""
        if not len(self.words):
            return np.zeros(len(hashes), np.int64)
        at = np.minimum(np.searchsorted(self.words, hashes), len(self.words) - 1)
        return np.where(self.words[at] == hashes, at, len(self.words))

    def push(self, known: np.ndarray) -> np.ndarray:
        """Log-odds that each word and its neighbours give to the toxic state; texts lie along the last axis."""
        own = self.weights[known]
        out = own[..., 1] + self.bias[0]
        out[..., 1:] += own[..., :-1, 0]
        out[..., :-1] += own[..., 1:, 2]
        return out


def odds(push: np.ndarray, starts: np.ndarray, lengths: np.ndarray, moves: np.ndarray) -> np.ndarray:
    """Odds of the toxic state for each word of texts that lie end to end in ``push``.

    All texts advance one word at a time together, the longest first, so that
    those still running are always the first ones.
    """
    x, a = np.exp(np.clip(push, -30, 30)), np.exp(moves)
    order = np.argsort(-lengths, kind="stable")
    starts, lengths = starts[order], lengths[order]
    running = len(lengths) - np.searchsorted(lengths[::-1], np.arange(lengths[0] if len(lengths) else 0), side="right")
    forward, backward = np.empty_like(x), np.ones_like(x)
    state = np.ones(len(starts))
    for t, m in enumerate(running):
        at = starts[:m] + t
        state = state[:m]
        state = x[at] * ((a[0, 1] + a[1, 1] * state) / (a[0, 0] + a[1, 0] * state) if t else 1)
        forward[at] = state
    later = np.ones(len(starts))
    for t in range(len(running) - 1, 0, -1):
        m = running[t]
        at = starts[:m] + t
        y = x[at] * later[:m]
        later[:m] = (a[1, 0] + a[1, 1] * y) / (a[0, 0] + a[0, 1] * y)
        backward[at - 1] = later[:m]
    return forward * backward


def toxic_odds(chain: WordChain, texts: list[np.ndarray]) -> list[np.ndarray]:
    """Each word's odds of being toxic, for texts given as word hashes; long texts run in blocks with context."""
    pushes = [chain.push(chain.known(t)) if len(t) else np.zeros(0) for t in texts]
    cuts = [(i, s, max(0, s - CONTEXT_WORDS), min(len(t), s + BLOCK_WORDS + CONTEXT_WORDS), min(len(t), s + BLOCK_WORDS))
            for i, t in enumerate(texts) for s in range(0, len(t), BLOCK_WORDS)]
    if not cuts:
        return pushes
    lengths = np.array([e - b for _, _, b, e, _ in cuts])
    starts = np.cumsum(lengths) - lengths
    all_odds = odds(np.concatenate([pushes[i][b:e] for i, _, b, e, _ in cuts]), starts, lengths, chain.moves)
    parts: list[list[np.ndarray]] = [[] for _ in texts]
    for (i, s, b, _, end), at in zip(cuts, starts, strict=True):
        parts[i].append(all_odds[at + s - b:at + end - b])
    return [np.concatenate(p) if p else np.zeros(0) for p in parts]


def summary(p: np.ndarray) -> tuple[float, float, float]:
    """What the document's score is made of: the probable number of toxic words, the most probable one, a constant."""
    return (np.log1p(p.sum()), p.max(), 1.0) if len(p) else (0.0, 0.0, 1.0)


def without_copies(texts: list[np.ndarray]) -> np.ndarray:
    """Positions of texts left when those with the same least word triples under four orders count once."""
    first: dict[tuple, int] = {}
    for i, text in enumerate(texts):
        grams = gram_hashes(text, min(3, max(1, len(text))))
        first.setdefault(tuple(int(mix(grams ^ np.uint64(salt)).min()) for salt in range(4)) if len(text) else (), i)
    return np.array(sorted(first.values()), np.int64)


def toxic_words(texts: list[np.ndarray], labels: np.ndarray) -> np.ndarray:
    """Hashes of the words that are far more common among toxic documents than among others."""
    if not any(map(len, texts)):
        return np.zeros(0, np.uint64)
    found, where = np.unique(np.concatenate([np.unique(t) for t in texts]), return_inverse=True)
    of = np.repeat(labels, [len(np.unique(t)) for t in texts])
    toxic, clean = np.bincount(where, of, len(found)), np.bincount(where, 1 - of, len(found))
    ratio = (toxic / max(1, labels.sum())) / ((clean + 0.5) / max(1, (1 - labels).sum()))
    return found[(ratio >= LEAST_RATIO) & (toxic * np.log(np.maximum(ratio, 1)) >= LEAST_EVIDENCE)]


def fit(texts: list[np.ndarray], labels: np.ndarray, share: float, epochs: int = EPOCHS) -> WordChain:
    """Fit the chain on word labels, then the score on document labels.

    ``share`` is the share of toxic documents among all labelled ones. Without
    both classes, every text gets that share as its score.
    """
    constant = np.log(share / (1 - share))
    chain = WordChain(np.zeros(0, np.uint64), np.zeros((1, 3)), np.array([-4.0]), np.zeros((2, 2)), np.array([0, 0, constant]))
    if len(set(labels.tolist())) < 2:
        return chain
    one_each = without_copies(texts)
    toxic = toxic_words([texts[i] for i in one_each], labels[one_each])
    if len(toxic):
        every = np.concatenate(texts)
        words, count = np.unique(every, return_counts=True)
        chain.words = words[(count >= 3) | np.isin(words, toxic)]
        chain.weights = np.zeros((len(chain.words) + 1, 3))
        # Each text fills whole windows; what it leaves of its last one holds no word.
        sizes = np.array([len(t) for t in texts])
        ends = np.cumsum(-(-sizes // WINDOW) * WINDOW)
        at = np.arange(len(every)) + np.repeat(ends - np.cumsum(sizes) - (-sizes % WINDOW), sizes)
        known, y, filled = np.full(ends[-1], len(chain.words)), np.zeros(ends[-1]), np.zeros(ends[-1])
        known[at], y[at], filled[at] = chain.known(every), np.isin(every, toxic) & (np.repeat(labels, sizes) > 0), 1
        known, y, filled = (x.reshape(-1, WINDOW) for x in (known, y, filled))
        n, starts = len(known), np.arange(len(known)) * WINDOW
        before = np.array([[((1 - y[:, :-1]) * (1 - y[:, 1:])).sum(), ((1 - y[:, :-1]) * y[:, 1:]).sum()],
                           [(y[:, :-1] * (1 - y[:, 1:])).sum(), (y[:, :-1] * y[:, 1:]).sum()]])
        chain.moves = np.log((before + 1) / (before + 1).sum(1, keepdims=True))  # the labels' own shares
        steps = Adam([chain.weights, chain.bias], 0.3)
        for _ in range(epochs):
            o = odds(chain.push(known).ravel(), starts, np.full(n, WINDOW), chain.moves).reshape(n, WINDOW)
            g = (o / (1 + o) - y) * filled
            slope = np.zeros_like(chain.weights)
            size = len(slope)
            slope[:, 1] = np.bincount(known.ravel(), g.ravel(), size)
            slope[:, 0] = np.bincount(known[:, :-1].ravel(), g[:, 1:].ravel(), size)
            slope[:, 2] = np.bincount(known[:, 1:].ravel(), g[:, :-1].ravel(), size)
            slope += np.array([2.0, 0.02, 2.0]) * chain.weights  # neighbours count only where many texts agree
            slope[-1] = 0
            steps.step([slope, np.array([g.sum()])])
    x = np.array([summary(o / (1 + o)) for o in toxic_odds(chain, texts)])[one_each]
    labels = labels[one_each]
    out = np.zeros(3)
    for _ in range(25):
        p = sigmoid(x @ out)
        out -= np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 0.5 * np.eye(3), x.T @ (p - labels) + 0.5 * out)
    out[-1] += prior_shift(labels, share)
    chain.out = out
    return chain


def fit_toxicity(docs: DataFrame, labels: DataFrame, per_class: int = TRAINING_DOCS_PER_CLASS) -> WordChain:
    """Fit on the whole texts of at most ``per_class`` documents of each class."""
    sample, share = labelled_sample(docs, labels, "toxic", per_class)

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [hash_words(plain_words(t)).tobytes() for t in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.binary()), batch.column(2)],
                                             ["doc_id", "words", "label"])

    rows = sample.select("doc_id", "text", "label").mapInArrow(split, "doc_id long, words binary, label int").collect()
    rows.sort(key=lambda r: (r.doc_id, bytes(r.words)))
    return fit([np.frombuffer(bytes(r.words), np.uint64) for r in rows], np.array([r.label for r in rows], float), share)


def spans(odds_: np.ndarray) -> list[dict[str, int]]:
    """First and last word of every run of words that are more likely toxic than not."""
    edge = np.flatnonzero(np.diff(np.concatenate([[0], (odds_ > 1).astype(np.int8), [0]])))
    return [{"first": int(a), "last": int(b) - 1} for a, b in zip(edge[::2], edge[1::2], strict=True)]


def tag_toxic(docs: DataFrame, chain: WordChain) -> DataFrame:
    """One row per document: doc_id, score (0 to 1) and its toxic spans as word positions from 0.

    Words are runs of letters, digits and non-ASCII characters. Null and empty
    texts have no spans and the score of a text without toxic words; repeated
    rows and rows without an id are scored like others.
    """
    shared = docs.sparkSession.sparkContext.broadcast(chain)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        kind = pa.list_(pa.struct([("first", pa.int32()), ("last", pa.int32())]))
        for batch in batches:
            found = toxic_odds(model, [hash_words(plain_words(t)) for t in batch.column(1).to_pylist()])
            x = np.array([summary(o / (1 + o)) for o in found]).reshape(-1, 3)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sigmoid(x @ model.out)), pa.array([spans(o) for o in found], kind)],
                ["doc_id", "score", "spans"])

    return id_and_text(docs).mapInArrow(run, "doc_id long, score double, spans array<struct<first:int,last:int>>")


def judged_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Score all ``documents``; labels of a third of them, by their ids' checksums, are held out."""
    docs, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    chain = fit_toxicity(docs, labels.where(remainder(3) != 1))
    return tag_toxic(docs, chain).select("doc_id", (remainder(3) == 1).alias("held_out"), "score",
                                         (F.col("score") >= FLAGGED).cast("int").alias("predicted"), "spans")
