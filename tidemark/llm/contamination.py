"""Find documents that hold test passages, also in another order: greedy string tiling.

A document and a test passage that share five words in a row share a seed.
Seeds that continue each other form a match. The longest match is marked
first; of the others, only what lies outside the marked words of both texts
counts, as long as it is five words or more. The share of the passage's words
that end up marked decides, so a passage cut into pieces and put together in
another order is found as well. A passage of fewer than five words is found
where all of it stands in a row.

Scripts that put no spaces between words are read by the character, or by the
consonant with its vowels and marks.

The test set is scanned in blocks of bounded size, each against all
documents. Documents are never shuffled.
"""

from __future__ import annotations

import heapq
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.common import gram_hashes, hash_words, id_and_text, keep_rows, pairs, plain_words, read_table, utf8
from tidemark.llm.near_copies import stored

SEED_WORDS = 5
LEAST_COVERAGE = 0.6
BLOCK_BYTES = 32_000_000
PAIRS_AT_ONCE = 1 << 20
_SLOTS = 1 << 22

#: Punctuation of East Asian texts, or (group 1) a unit of a script without spaces: Chinese and Japanese; Thai and Lao; Burmese and Khmer.
_UNSPACED = re.compile(
    "[\u3000-\u3003\u3008-\u3020\u30fb\uff01-\uff0f\uff1a-\uff20\uff3b-\uff40\uff5b-\uff65]|("
    "[\u3005-\u3007\u3021-\u30fa\u30fc-\u312f\u31a0-\u31ff\u3400-\u4dbf\u4e00-\u9fff\uf900-\ufaff\uff66-\uff9f\U00020000-\U0003ffff]|"
    "[\u0e40-\u0e44\u0ec0-\u0ec4]?[\u0e01-\u0e2e\u0e81-\u0eae][\u0e30-\u0e3a\u0e45\u0e47-\u0e4e\u0eb0-\u0ebc\u0ec8-\u0ece]*|"
    "[\u1000-\u102a\u1780-\u17b3][\u102b-\u103e\u17b4-\u17d3]*)")
_FIRST_BYTES = bytes([0xE0, 0xE1, *range(0xE3, 0xEA), 0xEF, 0xF0])  # of the characters above in UTF-8


@dataclass
class PassageBlock:
    """``seeds``: sorted seed hashes; ``item``, ``at``: the passage and the position of each; ``before``,
    ``after``: the seeds next to it in the passage; ``first``, ``last``: whether it has none there;
    ``ids``, ``sizes``: id and word count of each passage; ``short``: for each word count below a
    seed's, the passages by the hash of all their words."""

    seeds: np.ndarray
    item: np.ndarray
    at: np.ndarray
    before: np.ndarray
    after: np.ndarray
    first: np.ndarray
    last: np.ndarray
    ids: list[int | None]
    sizes: np.ndarray
    short: dict[int, dict[int, list[int]]]

    def slots(self) -> np.ndarray:
        """Which remainders of seed hashes occur, to rule out most of a document at once."""
        found = np.zeros(_SLOTS, bool)
        found[self.seeds & np.uint64(_SLOTS - 1)] = True
        return found


def units(text: bytes) -> list[bytes]:
    """Words as of ``plain_words``, and the units of scripts without spaces."""
    if not text.isascii() and len(text.translate(None, _FIRST_BYTES)) < len(text):
        text = _UNSPACED.sub(r" \1 ", text.decode(errors="surrogateescape")).encode(errors="surrogateescape")
    return plain_words(text)


def block_of(items: list[tuple[int | None, bytes]]) -> PassageBlock:
    """Index passages by their seeds, and those shorter than a seed by all their words."""
    texts = [hash_words(units(t)) for _, t in items]
    short: dict[int, dict[int, list[int]]] = {}
    for k, t in enumerate(texts):
        if 0 < len(t) < SEED_WORDS:
            short.setdefault(len(t), {}).setdefault(int(gram_hashes(t, len(t))[0]), []).append(k)
    grams = [gram_hashes(t, SEED_WORDS) for t in texts]
    seeds = np.concatenate([*grams, np.zeros(0, np.uint64)])
    order = np.argsort(seeds, kind="stable")
    item = np.repeat(np.arange(len(items)), [len(g) for g in grams])
    at = np.concatenate([*(np.arange(len(g)) for g in grams), np.zeros(0, np.int64)]).astype(np.int64)
    first = at == 0
    return PassageBlock(seeds[order], item[order], at[order], np.roll(seeds, 1)[order], np.roll(seeds, -1)[order], first[order],
                        np.roll(first, -1)[order], [i for i, _ in items], np.array([len(t) for t in texts], np.int64), short)


def longest_run(free: np.ndarray) -> int:
    edge = np.flatnonzero(np.diff(np.concatenate([[0], free.astype(np.int8), [0]])))
    return int((edge[1::2] - edge[::2]).max(initial=0))


def tile(matches: list[tuple[int, int, int]], size: int, least: int = SEED_WORDS) -> tuple[int, list[tuple[int, int]]]:
    """Mark matches (length, position in the passage, position in the document), longest first.

    Returns the number of marked words of the passage and the marked stretches
    of the document as (first word, length).
    """
    marked, taken, tiles = np.zeros(size, bool), {}, []
    queue = [(-n, p, d) for n, p, d in matches]
    heapq.heapify(queue)
    while queue:
        n, p, d = heapq.heappop(queue)
        n = -n
        free = [not marked[p + i] and (d + i) not in taken for i in range(n)]
        if all(free):
            marked[p:p + n] = True
            taken.update(dict.fromkeys(range(d, d + n)))
            tiles.append((d, n))
            if longest_run(~marked) < least:
                break  # nothing more can be marked
            continue
        edge = np.flatnonzero(np.diff(np.concatenate([[0], np.array(free, np.int8), [0]])))
        for a, b in zip(edge[::2].tolist(), edge[1::2].tolist(), strict=True):
            if b - a >= least:
                heapq.heappush(queue, (a - b, p + a, d + a))
    return int(marked.sum()), tiles


def matches(block: PassageBlock, grams: np.ndarray, here: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(passage, position there, position in the document, seeds) of every longest stretch of common seeds.

    A seed that both texts repeat makes very many pairs. They are looked at some
    at a time, and only those that begin or end a stretch are kept.
    """
    low, high = np.searchsorted(block.seeds, grams[here]), np.searchsorted(block.seeds, grams[here], side="right")
    here, low, count = here[high > low], low[high > low], (high - low)[high > low]
    total = np.cumsum(count)
    cuts = np.flatnonzero(np.diff(total // PAIRS_AT_ONCE, prepend=0)) + 1
    begins, ends = [np.zeros((3, 0), np.int64)], [np.zeros((3, 0), np.int64)]
    for part in np.split(np.arange(len(here)), cuts):
        n = count[part]
        where = np.repeat(here[part], n)
        entry = np.repeat(low[part] - np.cumsum(n) + n, n) + np.arange(n.sum())
        same = ~block.first[entry] & (where > 0) & (grams[where - 1] == block.before[entry])
        more = ~block.last[entry] & (where < len(grams) - 1) & (grams[np.minimum(where + 1, len(grams) - 1)] == block.after[entry])
        for kept, edge in ((begins, ~same), (ends, ~more)):
            kept.append(np.stack([block.item[entry[edge]], where[edge] - block.at[entry[edge]], where[edge]]))
    begin, end = (x[:, np.lexsort(x[::-1])] for x in (np.concatenate(begins, 1), np.concatenate(ends, 1)))
    return begin[0], begin[2] - begin[1], begin[2], end[2] - begin[2] + 1


def find_short(block: PassageBlock, words: np.ndarray) -> list[tuple[int, float, int, int, int]]:
    """As ``find``, for passages shorter than a seed: the first place where all of one stands."""
    found = []
    for size, known in block.short.items():
        grams = gram_hashes(words, size)
        first: dict[int, int] = {}
        for d in np.flatnonzero(np.isin(grams, np.fromiter(known, np.uint64, len(known)))).tolist():
            first.setdefault(int(grams[d]), d)
        found += [(k, 1.0, 1, d, d + size - 1) for g, d in first.items() for k in known[g]]
    return found


def find(block: PassageBlock, slots: np.ndarray, text: bytes, least: float) -> list[tuple[int, float, int, int, int]]:
    """(passage, coverage, tiles, first word, last word) for each passage that a text covers enough of."""
    words = hash_words(units(text))
    found, grams = find_short(block, words), gram_hashes(words, SEED_WORDS)
    here = np.flatnonzero(slots[grams & np.uint64(_SLOTS - 1)])
    if not len(here):
        return found
    runs: dict[int, list[tuple[int, int, int]]] = {}
    for k, p, d, n in zip(*(x.tolist() for x in matches(block, grams, here)), strict=True):
        runs.setdefault(k, []).append((n + SEED_WORDS - 1, p, d))
    for k, stretches in runs.items():
        size = int(block.sizes[k])
        reached = np.zeros(size + 1, np.int64)  # an upper bound of the coverage, before any tiling
        for n, p, _ in stretches:
            reached[p] += 1
            reached[p + n] -= 1
        if (np.cumsum(reached)[:-1] > 0).sum() < least * size:
            continue
        marked, tiles = tile(stretches, size)
        if marked >= least * size:
            found.append((k, marked / size, len(tiles), min(d for d, _ in tiles), max(d + n - 1 for d, n in tiles)))
    return found


def passage_blocks(items: DataFrame, block_bytes: int = BLOCK_BYTES) -> Iterator[PassageBlock]:
    """The distinct passages in blocks of about ``block_bytes`` of text, each small enough for every task."""
    distinct = items.select(F.col("item_id").cast("long").alias("item_id"), utf8().alias("text"))
    distinct = distinct.groupBy("text").agg(F.min("item_id").alias("item_id"))
    total = distinct.agg(F.coalesce(F.sum(F.length("text")), F.lit(0))).first()[0]
    blocks = total // block_bytes + 1
    for k in range(blocks):
        part = distinct if blocks == 1 else distinct.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == k)
        yield block_of([(r.item_id, bytes(r.text)) for r in part.orderBy("item_id", "text").collect()])


def contaminated(docs: DataFrame, items: DataFrame, least: float = LEAST_COVERAGE) -> DataFrame:
    """One row per document and test passage that it holds at least ``least`` of.

    Returns doc_id, item_id, coverage (0 to 1), tiles, first_word and last_word
    (positions of ``units`` from 0). Of passages with the same text, the smallest
    item_id stands for all. Texts and passages without words are never reported;
    repeated documents are, each time.
    """
    session, out = docs.sparkSession, []
    blocks = passage_blocks(items)
    block, following = next(blocks), next(blocks, None)
    while block:
        shared = session.sparkContext.broadcast(block)

        def run(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            block = shared.value
            slots = block.slots()
            for batch in batches:
                rows = [(doc, block.ids[k], *rest) for doc, text in pairs([batch]) for k, *rest in find(block, slots, text, least)]
                columns = list(zip(*rows, strict=True)) or [()] * 6
                kinds = [pa.int64(), pa.int64(), pa.float64(), pa.int64(), pa.int64(), pa.int64()]
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)],
                                                 ["doc_id", "item_id", "coverage", "tiles", "first_word", "last_word"])

        found = id_and_text(docs).mapInArrow(
            run, "doc_id long, item_id long, coverage double, tiles long, first_word long, last_word long")
        if following or out:  # of several blocks, only one is in memory at a time
            found = stored(found, "contaminated")
            shared.destroy()
        out.append(found)
        block, following = following, next(blocks, None)
    return reduce(DataFrame.unionByName, out)


def without_contaminated(docs: DataFrame, items: DataFrame, least: float = LEAST_COVERAGE) -> DataFrame:
    """The rows of ``docs``, all columns included, that hold less than ``least`` of every test passage."""
    blocks = passage_blocks(items)
    block, following, several = next(blocks), next(blocks, None), False
    while block:
        shared = docs.sparkSession.sparkContext.broadcast(block)

        def judge(shared=shared):
            slots = shared.value.slots()
            return lambda texts: [not find(shared.value, slots, t, least) for t in texts]

        docs = keep_rows(docs, judge)
        several = several or following is not None
        if several:
            docs = stored(docs, "uncontaminated")
            shared.destroy()
        block, following = following, next(blocks, None)
    return docs


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All ``documents`` that hold passages of ``benchmark``, with the passages they hold."""
    return contaminated(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
