"""Pack documents into training sequences of equal attention cost.

A piece of ``n`` tokens costs ``linear * n + quadratic * n**2``: the dense
layers see each token once, attention sees each pair of tokens. Each task
packs the documents it reads in blocks of bounded size, so nothing is
shuffled and a hot source is no different from any other. In a block:

1. A document longer than a sequence gives full sequences; its rest joins
   the other documents.
2. Going from the longest piece to the shortest, each goes to the cheapest
   sequence that still has room for it.
3. Pieces that fit nowhere are cut to fill the remaining gaps.

What is left over joins the next block. At the end of a task the last
tokens fill sequences whose lengths are powers of two, which need no padding.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.common import id_and_text, pairs, read_table
from tidemark.llm.tokens import encoder, tokenizer_path

SEQUENCE_TOKENS = 2048
BLOCK_TOKENS = 1_000_000
LINEAR_COST = 1.0
QUADRATIC_COST = 1.0 / 2048
WORD_TOKENIZER = "word_bpe_49k.json"
END_ID = 1

PIECE_SCHEMA = ("doc_id long, start long, length long, sequence_id long, offset long, "
                "doc_tokens long, ids binary")

Piece = tuple[int | None, int, int, np.ndarray]  # document, start in it, its tokens, this piece's ids


def fill(pieces: list[Piece], room: list[int], linear: float = LINEAR_COST,
         quadratic: float = QUADRATIC_COST) -> tuple[list[list[Piece]], list[Piece]]:
    """Put pieces into sequences with the given room; returns them and what didn't fit.

    Longest first, each into the cheapest sequence that holds it whole; ties
    go to the earlier sequence. The pieces for which none is left are then cut
    into the widest gaps.
    """
    free, cost = np.array(room, np.int64), np.zeros(len(room))
    held: list[list[Piece]] = [[] for _ in room]
    rest: list[Piece] = []

    def put(k: int, piece: Piece) -> None:
        n = len(piece[3])
        held[k].append(piece)
        free[k] -= n
        cost[k] += linear * n + quadratic * n * n

    for piece in sorted(pieces, key=lambda p: -len(p[3])):
        fits = free >= len(piece[3])
        if fits.any():
            put(int(np.where(fits, cost, np.inf).argmin()), piece)
        else:
            rest.append(piece)
    while rest and free.any():
        doc, start, total, ids = rest.pop()
        k = int(free.argmax())
        n = min(int(free[k]), len(ids))
        put(k, (doc, start, total, ids[:n]))
        if n < len(ids):
            rest.append((doc, start + n, total, ids[n:]))
    return held, rest


def powers_of_two(n: int) -> list[int]:
    """The powers of two that add up to ``n``, largest first."""
    return [1 << b for b in range(n.bit_length() - 1, -1, -1) if n >> b & 1]


def _record(sequence: int, pieces: list[Piece]) -> Iterator[tuple]:
    offset = 0
    for doc, start, total, ids in pieces:
        yield doc, start, len(ids), sequence, offset, total, ids.astype("<u4").tobytes()
        offset += len(ids)


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    kinds = [pa.int64()] * 6 + [pa.binary()]
    names = [f.split()[0] for f in PIECE_SCHEMA.split(", ")]
    columns = zip(*rows, strict=True) if rows else [[]] * len(names)
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names)


def pack(docs: DataFrame, tokenizer: str, sequence_tokens: int = SEQUENCE_TOKENS, end_id: int = END_ID,
         block_tokens: int = BLOCK_TOKENS, linear: float = LINEAR_COST,
         quadratic: float = QUADRATIC_COST) -> DataFrame:
    """One row per piece of a document: where it lies in which sequence, and its ids.

    ``docs`` needs ``doc_id`` and ``text``. A null or empty text is a document
    that holds only the end id. Repeated rows are packed once each; rows
    without doc_id are packed like others. An empty table gives no rows.
    ``ids`` are unsigned 32-bit little-endian integers.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer, drops_space=True)
        base, used = TaskContext.get().partitionId() << 33, 0
        pool: list[Piece] = []
        size = 0

        def flush(last: bool) -> Iterator[pa.RecordBatch]:
            nonlocal pool, size, used
            room = [sequence_tokens] * (size // sequence_tokens) + (powers_of_two(size % sequence_tokens) if last else [])
            held, pool = fill(pool, room, linear, quadratic)
            rows = [row for k, pieces in enumerate(held) for row in _record(base + used + k, pieces)]
            used += len(room)
            size = sum(len(p[3]) for p in pool)
            yield _batch(rows)

        for doc, text in pairs(batches):
            ids = np.append(encode.ids(text), encode.dtype.type(end_id))
            full = len(ids) // sequence_tokens * sequence_tokens
            rows = []
            for start in range(0, full, sequence_tokens):
                rows += _record(base + used, [(doc, start, len(ids), ids[start:start + sequence_tokens])])
                used += 1
            if rows:
                yield _batch(rows)
            if full < len(ids):
                pool.append((doc, full, len(ids), ids[full:]))
                size += len(ids) - full
            if size >= block_tokens:
                yield from flush(last=False)
        yield from flush(last=True)

    return id_and_text(docs).mapInArrow(run, PIECE_SCHEMA)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every piece of ``documents`` in sequences of at most 2048 tokens, with a checksum of its ids."""
    pieces = pack(read_table(spark, folder, "documents"), tokenizer_path(WORD_TOKENIZER))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset")
