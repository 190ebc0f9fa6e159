"""Remove passages that an earlier document already has, by difference-cover anchors.

A window is ``WINDOW`` consecutive words. Comparing every window of a corpus
would move more data than the texts themselves, so short anchors are compared
first, and only at some positions: those whose remainder by ``PERIOD`` is in
``COVER``. Every number is a difference of two members of ``COVER``, so two equal
windows, wherever they begin, hold the same anchor at positions that both
documents hash. Then only windows around anchors that two documents share are
extended to their full length and compared.

Both comparisons work alike. Each task sorts out what its own documents tell
about each other and sends one entry per hash and task on, packed by bucket,
so a passage in a third of all documents is no hot spot. The receiving task
finds the owner of each hash, the smallest id, and answers with word positions,
again packed, by a second bucket that depends on the document. There, all
answers about a document become one row.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.common import gram_hashes, hash_words, id_and_text, mix, read_table, unused_name
from tidemark.llm.near_copies import stored

WINDOW = 50
PERIOD = 31
COVER = (1, 5, 11, 24, 25, 27)
ANCHOR = WINDOW - PERIOD + 1
ENTRIES_PER_TASK = 400_000
TEXTS_PER_BATCH = 10_000

_AT_COVER = np.isin(np.arange(PERIOD), COVER)
_PACKED = "bucket long, docs binary, tags binary, counts binary, places binary, hashes binary"
_ANSWER = "doc_id long, tag long, places binary"

Marks = Callable[[np.ndarray, bytes | None], tuple[np.ndarray, np.ndarray]]  # word hashes, answers -> positions, hashes


def anchors(words: np.ndarray, _: bytes | None) -> tuple[np.ndarray, np.ndarray]:
    """Positions in the cover and the hashes of the anchors there; only texts that hold a window have any."""
    grams = gram_hashes(words, ANCHOR) if len(words) >= WINDOW else np.zeros(0, np.uint64)
    at = np.flatnonzero(_AT_COVER[np.arange(len(grams)) % PERIOD])
    return at, grams[at]


def places_of(packed: bytes | None) -> np.ndarray:
    """Word positions from the answers about one document."""
    return np.frombuffer(packed or b"", "<i4").astype(np.int64)


def windows(words: np.ndarray, shared: bytes | None) -> tuple[np.ndarray, np.ndarray]:
    """Positions and hashes of the windows that hold one of the shared anchors."""
    grams = gram_hashes(words, WINDOW)
    near = places_of(shared)[:, None] - np.arange(PERIOD)
    inside = np.zeros(len(grams), bool)
    inside[near[(near >= 0) & (near < len(grams))]] = True
    at = np.flatnonzero(inside)
    return at, grams[at]


def _runs(sorted_values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Begin of each run of equal values, and the number of the run that each value is in."""
    new = np.append(True, sorted_values[1:] != sorted_values[:-1]) if len(sorted_values) else np.zeros(0, bool)
    return np.flatnonzero(new), np.cumsum(new) - 1


def owned_elsewhere(hashes: np.ndarray, docs: np.ndarray, earlier: bool) -> tuple[np.ndarray, np.ndarray]:
    """Whether each hash also is in another document (``earlier``: one with a smaller id), and
    which entries speak for these documents: one per hash, and with ``earlier`` all of its owner's."""
    order = np.lexsort((docs, hashes))
    begin, run = _runs(hashes[order])
    low = docs[order][begin][run] if len(begin) else docs
    found, speaks = np.zeros(len(hashes), bool), np.zeros(len(hashes), bool)
    if len(begin):
        high = docs[order][np.append(begin[1:], len(order)) - 1][run]
        found[order] = docs[order] > low if earlier else high > low
        speaks[order] = docs[order] == low
        if not earlier:
            speaks &= ~found
            speaks[order[begin]] = True
    return found, speaks


def _packed(to: np.ndarray, docs: np.ndarray, tags: np.ndarray, places: np.ndarray, hashes: np.ndarray | None) -> list[tuple]:
    """Entries as one row for each bucket in ``to``; of entries side by side that are of one text, the text is named once."""
    if not len(to):
        return []
    order, rows = np.argsort(to, kind="stable"), []
    begin, _ = _runs(to[order])
    for a, b in zip(begin, np.append(begin[1:], len(order)), strict=True):
        part = order[a:b]
        text = np.flatnonzero(np.append(True, (docs[part][1:] != docs[part][:-1]) | (tags[part][1:] != tags[part][:-1])))
        rows.append((int(to[part[0]]), docs[part][text].tobytes(), tags[part][text].tobytes(),
                     np.diff(np.append(text, len(part))).astype("<i8").tobytes(), places[part].astype("<i4").tobytes(),
                     None if hashes is None else hashes[part].tobytes()))
    return rows


def _unpacked(docs: bytes, tags: bytes, counts: bytes, places: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    times = np.frombuffer(counts, "<i8")
    return np.repeat(np.frombuffer(docs, np.int64), times), np.repeat(np.frombuffer(tags, np.int64), times), np.frombuffer(places, "<i4")


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    kinds = [pa.int64(), *[pa.binary()] * 5]
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)],
                                      [f.split()[0] for f in _PACKED.split(", ")])


def shared_places(texts: DataFrame, marks: Marks, entries: int, earlier: bool) -> DataFrame:
    """Word positions (doc_id, tag, places) at which documents have a hash that another one has too.

    ``texts`` has doc_id, tag, text and places (answers of the comparison before, or
    null); ``entries`` is about how many hashes there are in all.
    """
    buckets = max(12, entries // ENTRIES_PER_TASK + 1)
    home = lambda docs: (mix(docs.view(np.uint64)) % np.uint64(buckets)).astype(np.int64)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, tags, texts_, before = (c.to_pylist() for c in batch.columns)
            marked = [marks(hash_words(t.split()), b) for t, b in zip(texts_, before, strict=True)]
            counts = [len(h) for _, h in marked]
            if not sum(counts):
                continue
            places, hashes = (np.concatenate([m[k] for m in marked]) for k in (0, 1))
            docs, tags = np.repeat(np.array(ids, np.int64), counts), np.repeat(np.array(tags, np.int64), counts)
            found, speaks = owned_elsewhere(hashes, docs, earlier)
            bucket = (hashes >> np.uint64(40)).astype(np.int64) % buckets
            yield _batch(_packed(home(docs[found]), docs[found], tags[found], places[found], None)
                         + _packed(bucket[speaks], docs[speaks], tags[speaks], places[speaks], hashes[speaks]))

    def answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        asked = []
        for batch in batches:
            yield batch.filter(pc.is_null(batch.column(5)))  # answered by the task that had the text
            for _, *entries, hashes in zip(*(c.to_pylist() for c in batch.filter(pc.is_valid(batch.column(5))).columns), strict=True):
                asked.append((*_unpacked(*entries), np.frombuffer(hashes, np.uint64)))
        if asked:
            docs, tags, places, hashes = (np.concatenate(c) for c in zip(*asked, strict=True))
            found, _ = owned_elsewhere(hashes, docs, earlier)
            if found.any():
                order = np.flatnonzero(found)[np.lexsort((tags[found], docs[found]))]
                yield _batch(_packed(home(docs[order]), docs[order], tags[order], places[order], None))

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """One row for each text, with all its positions in order."""
        answers = [_unpacked(*entries) for batch in batches for entries in zip(*(c.to_pylist() for c in batch.columns[1:5]), strict=True)]
        if answers:
            docs, tags, places = (np.concatenate(c) for c in zip(*answers, strict=True))
            order = np.lexsort((places, tags, docs))
            docs, tags, places = docs[order], tags[order], places[order]
            new = np.append(True, (docs[1:] != docs[:-1]) | (tags[1:] != tags[:-1]))
            once = new | np.append(True, places[1:] != places[:-1])
            docs, tags, places, new = docs[once], tags[once], places[once], np.flatnonzero(new[once])
            for at in range(0, len(new), TEXTS_PER_BATCH):
                begin, end = new[at:at + TEXTS_PER_BATCH], np.append(new[1:], len(docs))[at:at + TEXTS_PER_BATCH]
                parts = [places[a:b].tobytes() for a, b in zip(begin, end, strict=True)]
                yield pa.RecordBatch.from_arrays([pa.array(docs[begin]), pa.array(tags[begin]), pa.array(parts, pa.binary())],
                                                 ["doc_id", "tag", "places"])

    packed = texts.where("doc_id is not null").select("doc_id", "tag", "text", "places").mapInArrow(pack, _PACKED)
    return (packed.repartition(buckets, "bucket").mapInArrow(answer, _PACKED)
            .repartition(buckets, "bucket").mapInArrow(gather, _ANSWER))


def cut(text: bytes, repeated: bytes | None) -> tuple[int, int, str, bytes | None]:
    """Word count, removed words, checksum of the kept words joined by spaces, and the new text.

    The new text has the stretches of kept words as they stood, joined by
    spaces; it is None where nothing is removed.
    """
    words = text.split()
    at = places_of(repeated)
    if not len(at):
        return len(words), 0, hashlib.sha256(b" ".join(words)).hexdigest(), None
    edge = np.zeros(len(words) + 1, np.int64)
    np.add.at(edge, at, 1)
    np.add.at(edge, np.minimum(at + WINDOW, len(words)), -1)
    keep = np.cumsum(edge[:-1]) == 0
    spans = [m.span() for m in re.finditer(rb"[^ \t-\r]+", text)]
    turn = np.flatnonzero(np.diff(np.concatenate([[0], keep.astype(np.int8), [0]]))).tolist()
    stretches = [text[spans[a][0]:spans[b - 1][1]] for a, b in zip(turn[::2], turn[1::2], strict=True)]
    kept = b" ".join(w for w, k in zip(words, keep.tolist(), strict=True) if k)
    return len(words), int((~keep).sum()), hashlib.sha256(kept).hexdigest(), b" ".join(stretches)


_RESULT = "doc_id long, tag long, n_words long, n_removed long, kept_sha256 string"


def without_repeats(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id, tag (hash of its text), n_words, n_removed, kept_sha256 and kept_text.

    A word goes if a window that covers it also starts in a document with a
    smaller id. Words lie between ASCII white space. All windows are judged on
    the given texts. ``kept_sha256`` is of the kept words joined by single
    spaces; ``kept_text`` is null where nothing is removed. Null texts have no
    words. Documents that share an id don't affect each other, and repeated
    rows give repeated results; rows without an id are left as they are.
    """
    texts = id_and_text(docs).withColumn("tag", F.xxhash64("text"))
    words = lambda frame: frame.agg(F.coalesce(F.sum(F.length("text")), F.lit(0))).first()[0] // 6  # about six bytes each
    shared = shared_places(texts.withColumn("places", F.lit(None).cast("binary")), anchors,
                           words(texts) * len(COVER) // PERIOD, earlier=False)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Finish texts without shared anchors, and keep the others' texts for the second comparison."""
        for batch in batches:
            _, _, texts_, places = columns = [c.to_pylist() for c in batch.columns]
            done = [cut(t, None)[:3] if p is None else (None, None, None) for t, p in zip(texts_, places, strict=True)]
            rest = [None if p is None else t for t, p in zip(texts_, places, strict=True)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), *(pa.array([d[k] for d in done], t) for k, t in enumerate((pa.int64(), pa.int64(), pa.string()))),
                 pa.array(rest, pa.binary()), pa.array(columns[3], pa.binary())],
                ["doc_id", "tag", "n_words", "n_removed", "kept_sha256", "text", "places"])

    judged = stored(texts.join(shared, ["doc_id", "tag"], "left").select("doc_id", "tag", "text", "places")
                    .mapInArrow(judge, _RESULT + ", text binary, places binary"), "shared-anchors")
    suspects = judged.where("places is not null").select("doc_id", "tag", "text", "places")
    repeated = shared_places(suspects, windows, words(suspects), earlier=True)

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [cut(t, r) for t, r in zip(batch.column(2).to_pylist(), batch.column(3).to_pylist(), strict=True)]
            kinds = pa.int64(), pa.int64(), pa.string(), pa.binary()
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), *(pa.array([r[k] for r in rows], t) for k, t in enumerate(kinds))],
                                             ["doc_id", "tag", "n_words", "n_removed", "kept_sha256", "kept_text"])

    compared = (suspects.drop("places").join(repeated, ["doc_id", "tag"], "left").select("doc_id", "tag", "text", "places")
                .mapInArrow(finish, _RESULT + ", kept_text binary"))
    clean = judged.where("places is null").drop("text", "places").withColumn("kept_text", F.lit(None).cast("binary"))
    return clean.unionByName(compared)


def drop_repeats(docs: DataFrame, drop_emptied: bool = False) -> DataFrame:
    """``docs`` with all its columns, its texts without repeated passages and, if present, ``n_chars`` to match.

    With ``drop_emptied``, rows whose last words are removed go; those that had none before stay.
    """
    doc, tag, new = (unused_name(docs, n) for n in ("_id", "_tag", "_text"))
    changed = without_repeats(docs).where("n_removed > 0").select(
        F.col("doc_id").alias(doc), F.col("tag").alias(tag), F.col("kept_text").cast("string").alias(new)).distinct()
    joined = docs.join(changed, (docs.doc_id == F.col(doc)) & (F.xxhash64(docs.text.cast("binary")) == F.col(tag)), "left")
    if drop_emptied:
        joined = joined.where(F.col(new).isNull() | (F.col(new) != ""))
    text = F.coalesce(new, docs.text)
    size = F.when(F.col(new).isNotNull(), F.length(new)).otherwise(docs.n_chars) if "n_chars" in docs.columns else None
    return joined.select(*(text.alias(c) if c == "text" else size.cast(docs.schema[c].dataType).alias(c) if c == "n_chars" else docs[c]
                           for c in docs.columns))


def deduplicated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every one of ``documents`` without passages that an earlier one has."""
    return without_repeats(read_table(spark, folder, "documents")).select("doc_id", "n_words", "n_removed", "kept_sha256")
