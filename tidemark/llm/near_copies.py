"""Groups of near-duplicate documents: circulant MinHash, banding, exact confirmation.

1. A document becomes the set of hashes of its word runs. Documents with equal
   sets are one *text* from here on, named by its smallest id.
2. One permutation places each run on a circle; a second one numbers the
   places. Coordinate ``k`` of the signature is the least number among the
   runs' places shifted by ``k``, so all coordinates come from two
   permutations, and those of one run lie side by side in memory.
3. Coordinates are joined into bands. Texts that agree in a band share a
   bucket and may be similar.
4. Texts are confirmed on their full sets, in three steps, so that a large
   bucket never gives all its pairs: each text with the first text of one of
   its buckets; then with the first texts of its other buckets, where the two
   aren't connected yet; then texts of one bucket that still are in different
   groups. After the third step every two texts that share a bucket have been
   compared or are connected. That step compares inside tasks, and only links
   leave them.
5. Links are joined to groups by repeatedly pointing each text to the smallest
   text that its neighbours know.

Intermediate tables are written below ``spark.checkpoint.dir``.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.common import gram_hashes, hash_words, id_and_text, lower_words, mix, read_table, unused_name
from tidemark.session import scratch_dir

BANDS = 44
ROWS_PER_BAND = 7
CIRCLE = 1 << 20
BLOCK_TEXTS = 1024
SEED = np.uint64(0x51ED270B)


def shingles(text: bytes, size: int) -> np.ndarray:
    """Sorted distinct hashes of all runs of ``size`` words; a shorter text is one run."""
    words = hash_words(lower_words(text))
    return np.unique(gram_hashes(words, min(size, len(words)))) if len(words) else np.zeros(0, np.uint64)


def circle_numbers(coordinates: int) -> np.ndarray:
    """The numbers on the circle, continued past its end, one row of neighbours per place."""
    numbers = np.random.default_rng(11).permutation(CIRCLE).astype(np.uint32)
    return np.lib.stride_tricks.sliding_window_view(np.append(numbers, numbers[:coordinates - 1]), coordinates)


def signature(numbers: np.ndarray, runs: np.ndarray) -> np.ndarray:
    """For each shift, the least number among the places of ``runs``."""
    places = (mix(runs ^ SEED) >> np.uint64(44)).astype(np.int64)
    out = np.full(numbers.shape[1], np.iinfo(np.uint32).max, np.uint32)
    for at in range(0, len(places), 512):
        np.minimum(out, numbers[places[at:at + 512]].min(0), out=out)
    return out


def band_keys(signature_: np.ndarray, bands: int) -> np.ndarray:
    """One hash per band, different in each band."""
    rows = signature_.reshape(bands, -1).astype(np.uint64)
    out = np.arange(1, bands + 1, dtype=np.uint64)
    for k in range(rows.shape[1]):
        out = mix(out ^ rows[:, k])
    return out.astype(np.int64)


def sketches(docs: DataFrame, size: int, bands: int, rows: int) -> DataFrame:
    """doc_id, n_shingles, two hashes of the whole set, and the band keys (none for an empty set)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers = circle_numbers(bands * rows)
        for batch in batches:
            sets = [shingles(t, size) for t in batch.column(1).to_pylist()]
            keys = [band_keys(signature(numbers, s), bands) if len(s) else None for s in sets]
            both = np.array([(s.sum(dtype=np.uint64), mix(s).sum(dtype=np.uint64)) for s in sets], np.uint64).reshape(-1, 2)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([len(s) for s in sets], pa.int64()), pa.array(both[:, 0].view(np.int64).copy()),
                 pa.array(both[:, 1].copy().view(np.int64)), pa.array(keys, pa.list_(pa.int64()))],
                ["doc_id", "n_shingles", "h1", "h2", "bands"])

    return id_and_text(docs).mapInArrow(run, "doc_id long, n_shingles long, h1 long, h2 long, bands array<long>")


def with_sets(docs: DataFrame, size: int) -> DataFrame:
    """Each text's full set as an array."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [shingles(t, size).view(np.int64) for t in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sets, pa.list_(pa.int64()))], ["node", "runs"])

    return docs.select("doc_id", "text").mapInArrow(run, "node long, runs array<long>")


def stored(frame: DataFrame, label: str) -> DataFrame:
    """Write a table to shared storage and read it back: later steps start from the files."""
    path = scratch_dir(frame.sparkSession, label)
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def connected(links: DataFrame) -> DataFrame:
    """(node, group) for every node of ``links`` (a, b): group is the smallest node that can be reached.

    Links are replaced by links to ever smaller nodes until they form stars.
    Each pass needs only one number per node, however many links a node has.
    """
    stars = stored(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct(), "links")
    while True:
        both = stars.unionByName(stars.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        below = large.distinct()
        least = below.groupBy("a").agg(F.min("b").alias("m"))
        small = below.join(least, "a").select(F.when(F.col("b") == F.col("m"), F.col("a")).otherwise(F.col("b")).alias("a"), F.col("m").alias("b"))
        after = stored(small.where("a > b").distinct(), "links")
        if stars.exceptAll(after).isEmpty() and after.exceptAll(stars).isEmpty():
            nodes = after.select(F.col("a").alias("node"), F.col("b").alias("group"))
            return nodes.unionByName(after.select(F.col("b").alias("node"), F.col("b").alias("group")).distinct())
        stars = after


def confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose sets share at least ``percent`` of their union."""
    left, right = (sets.select(F.col("node").alias(c), F.col("runs").alias(f"{c}_runs")) for c in "ab")
    shared = F.size(F.array_intersect("a_runs", "b_runs"))
    return (pairs.join(left, "a").join(right, "b")
            .where(shared * 100 >= (F.size("a_runs") + F.size("b_runs") - shared) * percent).select("a", "b"))


def _across(nodes: np.ndarray, groups: np.ndarray, sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """For each text outside the largest group, one similar text in each other group, if there is one."""
    size = np.array([len(s) for s in sets])
    starts = np.cumsum(size) - size
    found, code = np.unique(np.concatenate(sets), return_inverse=True)
    names, member = np.unique(groups, return_inverse=True)
    here = np.zeros(len(found), bool)
    links = []
    for x in np.flatnonzero(member != np.bincount(member).argmax()):
        mine = code[starts[x]:starts[x] + size[x]]
        here[mine] = True
        shared = np.add.reduceat(here[code], starts, dtype=np.int64)
        here[mine] = False
        alike = np.flatnonzero((shared * 100 >= (size + size[x] - shared) * percent) & (member != member[x]))
        links += [(int(nodes[x]), int(nodes[y])) for y in alike[np.unique(member[alike], return_index=True)[1]]]
    return links


def links_across(placed: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) between texts of one bucket that are in different groups so far.

    ``placed`` has bucket, node and group. Buckets whose texts are all in one
    group are left out. Texts of a large bucket are dealt into blocks, and each
    two blocks meet in a task of their own; only links leave it, one for each
    text and other group, which is all that joining groups needs.
    """
    counted = placed.groupBy("bucket").agg(F.min("group").alias("low"), F.max("group").alias("high"), F.count("*").alias("size"))
    mixed = counted.where("low < high").select("bucket", F.ceil(F.col("size") / BLOCK_TEXTS).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    dealt = (placed.join(mixed, "bucket").withColumn("own", own)
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .select("bucket", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"), "node", "group"))
    met = dealt.join(sets, "node").select("bucket", "i", "j", "node", "group", "runs")
    cell = ["bucket", "i", "j"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def link(parts: list[pa.RecordBatch]) -> pa.RecordBatch:
            whole = pa.Table.from_batches(parts).combine_chunks()
            runs = [r.values.to_numpy() for r in whole["runs"]]
            pairs_ = _across(whole["node"].to_numpy(), whole["group"].to_numpy(), runs, percent)
            return pa.RecordBatch.from_arrays([pa.array([p[k] for p in pairs_], pa.int64()) for k in (0, 1)], ["a", "b"])

        held: list[pa.RecordBatch] = []
        for batch in batches:
            keys = np.column_stack([batch.column(k).to_numpy() for k in range(3)])
            cuts = [0, *(np.flatnonzero((keys[1:] != keys[:-1]).any(1)) + 1).tolist(), len(keys)]
            for a, b in zip(cuts[:-1], cuts[1:], strict=True):
                if held and any(held[-1].column(k)[0] != batch.column(k)[a] for k in range(3)):
                    yield link(held)
                    held = []
                if b > a:
                    held.append(batch.slice(a, b - a))
        if held:
            yield link(held)

    return met.repartition(*cell).sortWithinPartitions(*cell).mapInArrow(run, "a long, b long").distinct()


def near_copies(docs: DataFrame, size: int = 5, percent: int = 80, bands: int = BANDS, rows: int = ROWS_PER_BAND) -> DataFrame:
    """One row per document: doc_id, n_shingles and component_id, the smallest id that links lead to.

    Two documents are linked when their sets of ``size``-word runs (between ASCII
    white space, A-Z in lower case) share at least ``percent`` of their union.
    A text with fewer words is one run; null and blank texts have an empty set
    and are linked with nothing. Repeated rows give repeated results; rows that
    share an id but not a text count as one document for links. Rows without an
    id aren't linked and have no component.

    With the default bands, a pair exactly at 80 percent shares a bucket with
    probability 0.99997, a closer one with more.
    """
    sketched = stored(sketches(docs, size, bands, rows), "sketches")
    full = sketched.where("n_shingles > 0 and doc_id is not null")
    texts = full.groupBy("h1", "h2", "n_shingles").agg(F.min("doc_id").alias("node"))
    first = full.join(texts.select("node").distinct(), full.doc_id == F.col("node"), "left_semi")
    spots = first.select(F.col("doc_id").alias("node"), F.explode("bands").alias("bucket")).distinct()
    heads = spots.groupBy("bucket").agg(F.min("node").alias("b"), F.max("node").alias("last")).where("b < last").select("bucket", "b")
    spots = stored(spots.join(heads, "bucket"), "buckets")  # only buckets of several texts

    stars = stored(spots.where("node > b").select(F.col("node").alias("a"), "b").distinct(), "pairs")
    nodes = spots.select("node").distinct()
    mine = id_and_text(docs).join(nodes, F.col("doc_id") == F.col("node"), "left_semi").groupBy("doc_id").agg(F.min("text").alias("text"))
    sets = stored(with_sets(mine, size), "sets")

    nearest = stars.groupBy("a").agg(F.min("b").alias("b"))
    links = stored(confirmed(nearest, sets, percent), "confirmed")
    groups = stored(connected(links), "groups")

    def apart(pairs: DataFrame) -> DataFrame:
        """Pairs whose texts aren't in one group so far."""
        a, b = (groups.select(F.col("node").alias(c), F.col("group").alias(f"{c}_group")) for c in "ab")
        known = pairs.join(a, "a", "left").join(b, "b", "left")
        return known.where(F.coalesce("a_group", "a") != F.coalesce("b_group", "b")).select("a", "b")

    links = links.unionByName(stored(confirmed(apart(stars.join(nearest, ["a", "b"], "left_anti")), sets, percent), "confirmed"))
    groups = stored(connected(links), "groups")

    placed = spots.join(groups, "node", "left").select("bucket", "node", F.coalesce("group", "node").alias("group"))
    links = links.unionByName(stored(links_across(placed, sets, percent), "confirmed"))

    copies = full.join(texts, ["h1", "h2", "n_shingles"]).select(F.col("doc_id").alias("a"), F.col("node").alias("b")).where("a != b")
    groups = connected(links.unionByName(copies))
    return (sketched.join(groups.withColumnRenamed("node", "doc_id"), "doc_id", "left")
            .select("doc_id", "n_shingles", F.coalesce("group", "doc_id").alias("component_id")))


def grouped_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all ``documents`` by word pairs; the smallest id of each group is kept."""
    return near_copies(read_table(spark, folder, "documents"), size=2).withColumn(
        "kept", F.col("doc_id") == F.col("component_id"))


def one_of_each(docs: DataFrame) -> DataFrame:
    """The rows of ``docs``, all columns included, that no near copy with a smaller id makes superfluous.

    Rows without an id stay; of rows equal in id and text, one stays. Different
    texts of one id are judged each on its own.
    """
    row = unused_name(docs, "_row")
    named = docs.where("doc_id is not null").withColumn(row, F.xxhash64("doc_id", "text"))
    groups = near_copies(named.select(F.col(row).alias("doc_id"), "text")).select(F.col("doc_id").alias(row), "component_id").distinct()
    first = named.select("doc_id", row).join(groups, row).groupBy("component_id").agg(F.min(F.struct("doc_id", row)).alias("first"))
    kept = named.join(first.select(f"first.{row}"), row, "left_semi").dropDuplicates(["doc_id", row])
    return kept.select(*docs.columns).unionByName(docs.where("doc_id is null"))
