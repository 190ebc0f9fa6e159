"""Token ids of a corpus as Re-Pair grammars: compact files with random access.

Documents are encoded in id order and gathered into shards of bounded size.
In a shard, the most frequent pairs of neighbouring ids become new symbols,
round after round, until no pair is frequent. A shard is one row of a Parquet
table:

- ``part``, ``shard``: their order is the documents' order;
- ``doc_ids``, ``doc_tokens``, ``doc_symbols``: each document's id, token
  count and symbol count, in order;
- ``terminals``: symbols below this number are token ids; symbol
  ``terminals + i`` stands for rule ``i``;
- ``rules``: pairs of symbols, each using only earlier ones;
- ``lengths``: the number of tokens that each rule expands to;
- ``body``: the symbols of all documents.

All arrays are little-endian; ``width`` is the number of bytes of a symbol.
No rule crosses the end of a document, so one document is decoded from its own
symbols, and the lengths tell where in a document a position lies without
expanding what comes before.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from tidemark.llm.common import id_and_text, pairs, read_table
from tidemark.llm.tokens import encoder, gather_runs, tokenizer_path
from tidemark.session import scratch_dir

BYTE_TOKENIZER = "byte_bpe_50k.json"
END_ID = 0
SHARD_TOKENS = 500_000
LEAST_COUNT = 16
NEW_SYMBOLS = 4096
NO_ID = -(1 << 63)

SHARD_SCHEMA = ("part long, shard long, tokens long, doc_ids binary, doc_tokens binary, doc_symbols binary, "
                "terminals long, rules binary, lengths binary, width int, body binary")


def _sorted_pairs(body: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The pairs that begin at ``at``, in ascending order, and where each begins."""
    pair = body[at] << 32 | body[at + 1]
    bits, places = int(body.max()).bit_length(), len(at).bit_length()
    if 2 * bits + places > 63:
        order = np.argsort(pair, kind="stable")
        return pair[order], at[order]
    key = np.sort((body[at] << bits | body[at + 1]) << places | np.arange(len(at)))  # far faster than argsort
    order = key & (1 << places) - 1
    return pair[order], at[order]


def compress(ids: np.ndarray, ends: np.ndarray, terminals: int, least: int = LEAST_COUNT,
             most: int = NEW_SYMBOLS) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Replace frequent pairs; returns (symbols, ends in symbols, rules, rule lengths).

    ``ends`` are the positions after each document. Each round makes a symbol of
    the ``most`` most frequent pairs that occur ``least`` times or more, and
    replaces them from left to right where they don't overlap. The last round
    leaves no pair that occurs so often.
    """
    body, last = ids.astype(np.int64), np.zeros(len(ids), bool)
    last[ends - 1] = True
    maybe = ~last  # where a frequent pair may begin: a pair of old symbols that is rare stays rare
    rules = np.zeros((0, 2), np.int64)
    while maybe.any():
        pair, at = _sorted_pairs(body, np.flatnonzero(maybe))
        start = np.flatnonzero(np.diff(pair, prepend=-1))
        count = np.diff(start, append=len(pair))
        frequent = count >= least
        if not frequent.any():
            break
        at, found, count = at[np.repeat(frequent, count)], pair[start[frequent]], count[frequent]
        keep = np.argsort(-count, kind="stable")[:most]
        symbol = np.full(len(found), -1)
        symbol[keep] = terminals + len(rules) + np.arange(len(keep))
        maybe[:] = False
        maybe[at] = True
        new = np.full(len(body), -1)
        new[at] = np.repeat(symbol, count)
        hit = np.flatnonzero(new >= 0)
        first = np.append(True, np.diff(hit) > 1)  # of a run of overlapping pairs, every other one is taken
        hit = hit[(hit - np.maximum.accumulate(np.where(first, hit, 0))) % 2 == 0]
        body[hit] = new[hit]
        last[hit] = last[hit + 1]
        maybe[hit] = ~last[hit]
        before = hit[hit > 0] - 1
        maybe[before] = ~last[before]
        stay = np.ones(len(body), bool)
        stay[hit + 1] = False
        body, last, maybe = body[stay], last[stay], maybe[stay]
        rules = np.vstack([rules, np.column_stack([found[keep] >> 32, found[keep] & 0xFFFFFFFF])])
    lengths: list[int] = []
    for a, b in rules.tolist():
        lengths.append((1 if a < terminals else lengths[a - terminals]) + (1 if b < terminals else lengths[b - terminals]))
    return body, np.flatnonzero(last) + 1, rules, np.array(lengths, np.int64)


def expand(symbols: np.ndarray, rules: np.ndarray, terminals: int) -> np.ndarray:
    """The token ids that symbols stand for."""
    texts: list[bytes] = []  # what each rule stands for
    for pair in rules.tolist():
        a, b = (s.to_bytes(4, "little") if s < terminals else texts[s - terminals] for s in pair)
        texts.append(a + b)
    plain = symbols < terminals
    which = np.where(plain, len(texts), symbols.astype(np.int64) - terminals)
    out, end = gather_runs(np.frombuffer(b"".join(texts) + bytes(4), "<u4"), np.array([len(t) // 4 for t in texts] + [1]), which)
    out[end[plain] - 1] = symbols[plain]
    return out


def _shards(tokenizer: str, end_id: int, shard_tokens: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer, drops_space=False)
        part, shard, size = TaskContext.get().partitionId(), 0, 0
        terminals = encode.library.get_vocab_size()
        docs: list[int | None] = []
        texts: list[np.ndarray] = []

        def row() -> pa.RecordBatch:
            ends = np.cumsum([len(x) for x in texts])
            body, symbol_ends, rules, lengths = compress(np.concatenate(texts), ends, terminals)
            width = 2 if terminals + len(rules) <= 1 << 16 else 4
            values = [part, shard, int(ends[-1]), np.array([NO_ID if d is None else d for d in docs], "<i8").tobytes(),
                      np.diff(ends, prepend=0).astype("<i8").tobytes(), np.diff(symbol_ends, prepend=0).astype("<i8").tobytes(),
                      terminals, rules.astype("<u4").tobytes(), lengths.astype("<i8").tobytes(), width,
                      body.astype(f"<u{width}").tobytes()]
            fields = [f.split() for f in SHARD_SCHEMA.split(", ")]
            kinds = {"long": pa.int64(), "int": pa.int32(), "binary": pa.binary()}
            return pa.RecordBatch.from_arrays([pa.array([v], kinds[k]) for v, (_, k) in zip(values, fields, strict=True)],
                                              [n for n, _ in fields])

        for doc, ids in encode.rows(pairs(batches)):
            docs.append(doc)
            texts.append(np.append(ids, encode.dtype.type(end_id)))
            size += len(texts[-1])
            if size >= shard_tokens:
                yield row()
                shard, size, docs, texts = shard + 1, 0, [], []
        if docs:
            yield row()

    return run


def write_token_shards(docs: DataFrame, path: str, tokenizer: str, end_id: int = END_ID,
                       shard_tokens: int = SHARD_TOKENS) -> None:
    """Encode ``docs`` (``doc_id``, ``text``) in ascending id order and write them to ``path``.

    A null or empty text is a document that holds only the end id. Rows with
    equal ids follow each other in the order of their texts' hashes; rows
    without an id come first and are stored as the lowest 64-bit number. An empty table writes a
    table without rows.
    """
    ordered = id_and_text(docs).withColumn("tie", F.xxhash64("text"))
    ordered = ordered.repartitionByRange("doc_id", "tie").sortWithinPartitions("doc_id", "tie").drop("tie")
    ordered.mapInArrow(_shards(tokenizer, end_id, shard_tokens), SHARD_SCHEMA).write.parquet(path)


def _with_starts(shards: DataFrame) -> DataFrame:
    """Each shard with the number of tokens before it, from one small row per shard."""
    sizes = shards.select("part", "shard", "tokens")
    parts = sizes.groupBy("part").agg(F.sum("tokens").alias("in_part"))
    before = parts.select("part", (F.sum("in_part").over(W.orderBy("part")) - F.col("in_part")).alias("before"))
    inside = F.sum("tokens").over(W.partitionBy("part").orderBy("shard")) - F.col("tokens")
    starts = sizes.withColumn("inside", inside).join(before, "part")
    return shards.join(starts.select("part", "shard", (F.col("before") + F.col("inside")).alias("start")), ["part", "shard"])


def read_token_shards(spark: SparkSession, path: str) -> DataFrame:
    """Decode the files under ``path``: doc_id, start (tokens before it), n_tokens and ids of each document."""
    fields = ["start", "doc_ids", "doc_tokens", "doc_symbols", "terminals", "rules", "width", "body"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for r in batch.to_pylist():
                doc_ids, tokens = np.frombuffer(r["doc_ids"], "<i8"), np.frombuffer(r["doc_tokens"], "<i8")
                rules = np.frombuffer(r["rules"], "<u4").reshape(-1, 2).astype(np.int64)
                ids = expand(np.frombuffer(r["body"], f"<u{r['width']}"), rules, r["terminals"]).astype("<u4")
                ends = np.cumsum(tokens)
                texts = [ids[e - n:e].tobytes() for e, n in zip(ends, tokens, strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(doc_ids, mask=doc_ids == NO_ID), pa.array(r["start"] + ends - tokens), pa.array(tokens),
                     pa.array(texts, pa.binary())], ["doc_id", "start", "n_tokens", "ids"])

    return _with_starts(spark.read.parquet(path)).select(fields).mapInArrow(
        run, "doc_id long, start long, n_tokens long, ids binary")


def decode_document(shard: dict, k: int) -> np.ndarray:
    """Token ids of the ``k``-th document of a shard, from its own symbols only."""
    symbols = np.frombuffer(shard["doc_symbols"], "<i8")
    at = int(symbols[:k].sum())
    body = np.frombuffer(shard["body"], f"<u{shard['width']}")[at:at + int(symbols[k])]
    return expand(body, np.frombuffer(shard["rules"], "<u4").reshape(-1, 2).astype(np.int64), shard["terminals"])


def decode_slice(shard: dict, k: int, start: int, stop: int) -> np.ndarray:
    """Tokens ``start`` to ``stop`` of the ``k``-th document of a shard; only symbols that reach into them are expanded."""
    symbols = np.frombuffer(shard["doc_symbols"], "<i8")
    at = int(symbols[:k].sum())
    body = np.frombuffer(shard["body"], f"<u{shard['width']}")[at:at + int(symbols[k])].astype(np.int64)
    lengths = np.append(np.frombuffer(shard["lengths"], "<i8"), 1)  # the last stands for a token
    ends = np.cumsum(lengths[np.where(body < shard["terminals"], -1, body - shard["terminals"])])
    first, last = np.searchsorted(ends, start, side="right"), np.searchsorted(ends, stop) + 1
    before = int(ends[first - 1]) if first else 0
    ids = expand(body[first:last], np.frombuffer(shard["rules"], "<u4").reshape(-1, 2).astype(np.int64), shard["terminals"])
    return ids[start - before:stop - before]


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Write all ``documents`` as token shards, read the files back and report each document's ids."""
    path = scratch_dir(spark, "token-shards")
    write_token_shards(read_table(spark, folder, "documents"), path, tokenizer_path(BYTE_TOKENIZER))
    return read_token_shards(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
