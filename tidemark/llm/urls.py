"""Judge URLs by a list of hosts and paths: a blocked Bloom filter, then an exact join.

A listed entry is a host and the beginning of a path; it covers the host, its
subdomains and every path that begins so. A URL has a few candidates: each
ending of its host at a dot with each beginning of its path whose length
occurs in the list. Candidates are looked up in a Bloom filter of the list.
Each entry sets all its bits in one block of 512, so a look-up touches one
cache line. The few candidates that pass are joined to the list itself, which
removes the filter's false positives; the longest entry decides.

The filter has a fixed greatest size, whatever the size of the list: beyond
it, more candidates pass and the join does more of the work.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.common import read_table, utf8

BITS_PER_ENTRY = 16
PROBES = 6
BLOCK_BITS = 512
MOST_BLOCKS = 1 << 19  # 32 MB

#: What is blocked or allowed, as (host, path, verdict).
RULES = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"), ("org", "/fr/", "allow")]

_UPPER = bytes(range(65, 91)), bytes(range(97, 123))
_LOWER = bytes.maketrans(*_UPPER)


def split_url(url: bytes) -> tuple[bytes, bytes]:
    """Host in lower case and path; both empty without ``://``."""
    _, found, rest = url.partition(b"://")
    if not found:
        return b"", b""
    host = re.match(rb"[^/?#]*", rest)[0]
    return host.translate(_LOWER), re.match(rb"[^?#]*", rest[len(host):])[0]


def candidates(host: bytes, path: bytes, lengths: list[int], longest: int) -> list[bytes]:
    """Host endings at a dot of at most ``longest`` bytes, each with the beginnings of the path that have a
    listed length in characters."""
    if not host:
        return []
    endings, dot = [host] if len(host) <= longest else [], host.find(b".", max(0, len(host) - longest - 1))
    while dot >= 0:
        endings.append(host[dot + 1:])
        dot = host.find(b".", dot + 1)
    text = path.decode("utf-8", "replace")
    starts = [text[:n].encode() for n in lengths if n <= len(text)]
    return [e + b"\x00" + s for e in endings for s in starts]


def probes(keys: list[bytes], blocks: int) -> tuple[np.ndarray, np.ndarray]:
    """Block of each key, and the bits that it sets there."""
    h = np.fromiter(map(xxhash.xxh3_64_intdigest, keys), np.uint64, len(keys))
    shifts = np.arange(PROBES, dtype=np.uint64) * np.uint64(9)
    return (h % np.uint64(blocks)).astype(np.int64), ((h * np.uint64(0x9E3779B97F4A7C15))[:, None] >> shifts) % np.uint64(BLOCK_BITS)


def build_filter(listed: DataFrame) -> np.ndarray:
    """Bloom filter of a list (host, path) as (blocks, 512) bits, joined from one part per task and block."""
    rows = listed.count()
    blocks = int(min(MOST_BLOCKS, max(1, rows * BITS_PER_ENTRY // BLOCK_BITS + 1)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = [h + b"\x00" + p for h, p in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True)]
            at, bits = probes(keys, blocks)
            used, where = np.unique(at, return_inverse=True)
            part = np.zeros((len(used), BLOCK_BITS), bool)
            part[where[:, None], bits.astype(np.int64)] = True
            words = np.packbits(part, axis=1).view(">i8").astype(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(used), *(pa.array(words[:, i]) for i in range(8))],
                                             ["block", *(f"w{i}" for i in range(8))])

    parts = listed.select(utf8("host"), utf8("path")).mapInArrow(run, "block long, " + ", ".join(f"w{i} long" for i in range(8)))
    bits = np.zeros((blocks, BLOCK_BITS), bool)
    for r in parts.groupBy("block").agg(*(F.bit_or(f"w{i}").alias(f"w{i}") for i in range(8))).collect():
        bits[r[0]] = np.unpackbits(np.array(r[1:], ">i8").view(np.uint8))
    return np.packbits(bits, axis=1)


def judge_urls(pages: DataFrame, listed: DataFrame, otherwise: str = "allow") -> DataFrame:
    """One row per page: page_id, host, path, the longest listed entry that covers its URL, and the verdict.

    ``listed`` has host, path and verdict; an entry repeated with both verdicts
    blocks. A URL that no entry covers gets ``otherwise``. A null URL or one
    without ``://`` has an empty host and path and is covered by nothing.
    Repeated pages are kept.
    """
    listed = listed.where("host is not null and path is not null").groupBy("host", "path").agg(F.max("verdict").alias("verdict"))
    lengths = sorted(r[0] for r in listed.select(F.length("path")).distinct().collect())  # at most a URL's length
    longest = listed.agg(F.coalesce(F.max(F.octet_length("host")), F.lit(0))).first()[0]
    shared = pages.sparkSession.sparkContext.broadcast(build_filter(listed))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = np.unpackbits(shared.value, axis=1)
        for batch in batches:
            split = [split_url(u) for u in batch.column(1).to_pylist()]
            keys = [candidates(h, p, lengths, longest) for h, p in split]
            flat = [k for ks in keys for k in ks]
            at, where = probes(flat, len(bits))
            passed = iter(bits[at[:, None], where.astype(np.int64)].all(1).tolist())
            hits = [[dict(zip(("host", "path"), (x.decode("utf-8", "replace") for x in k.split(b"\x00", 1)), strict=True))
                     for k in ks if next(passed)] for ks in keys]
            text = lambda part: pa.array([s[part].decode("utf-8", "replace") for s in split], pa.string())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), text(0), text(1), pa.array(hits, pa.list_(pa.struct([("host", pa.string()), ("path", pa.string())])))],
                ["page_id", "url_host", "url_path", "hits"])

    schema = "page_id long, url_host string, url_path string, hits array<struct<host:string,path:string>>"
    page = ["row", "page_id", "url_host", "url_path"]
    judged = (pages.select(F.col("page_id").cast("long").alias("page_id"), utf8("url").alias("url")).mapInArrow(run, schema)
              .withColumn("row", F.monotonically_increasing_id()).select(*page, F.inline_outer("hits"))
              .join(listed, ["host", "path"], "left").groupBy(*page)
              .agg(F.max(F.when(F.col("verdict").isNotNull(), F.struct(
                  F.length("host") + F.length("path"), F.length("host"), F.concat("host", "path").alias("rule"), "verdict"))).alias("best")))
    return judged.select("page_id", F.col("url_host").alias("host"), F.col("url_path").alias("path"),
                         F.col("best.rule").alias("rule"), F.coalesce("best.verdict", F.lit(otherwise)).alias("verdict"))


def judged_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Judge the URL of every one of ``pages`` by ``RULES``."""
    return judge_urls(read_table(spark, folder, "pages"), spark.createDataFrame(RULES, "host string, path string, verdict string"))
