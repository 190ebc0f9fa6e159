"""Rearrange texts so that a model learns to fill in a missing middle.

A text is cut at two of its line ends into prefix, middle and suffix, and the
parts are put in another order with a marker before each. Lines travel in
pieces of bounded size, keyed by document and place in the output. One shuffle
brings a document's pieces together; sorted by that key, they stream past as
the new text, which is never held as a whole. Sorting the same pieces once
more, by the part that the marker before them names, gives the old text back.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.common import id_and_text, pairs, read_table

PREFIX, MIDDLE, SUFFIX = b"<P>", b"<M>", b"<S>"
MARKERS = {PREFIX: 0, MIDDLE: 1, SUFFIX: 2}
REARRANGED_PERCENT = 100
SUFFIX_FIRST_PERCENT = 50
SEED = 7
PIECE_BYTES = 1 << 16
BATCH_PIECES = 4096

_CONTINUED = bytes(range(0x80, 0xC0))
_PIECES = "row long, place long, doc_id long, n long, form string, piece binary"
_PLACED = "row long, part int, place long, doc_id long, n long, form string, prefix_chars long, middle_chars long, digest string, piece binary"


def line_ends(text: bytes) -> np.ndarray:
    """Position after each line; a last line needs no line feed."""
    ends = np.flatnonzero(np.frombuffer(text, np.uint8) == 10) + 1
    return ends if not text or text[-1] == 10 else np.append(ends, len(text))


def draws(doc_id: int | None, seed: int) -> list[int]:
    """Four numbers that depend only on the id and the seed."""
    digest = hashlib.sha256(f"{seed}:{doc_id}".encode()).digest()
    return [int.from_bytes(digest[i:i + 4], "big") for i in range(0, 16, 4)]


def arranged(doc_id: int | None, text: bytes, seed: int, rearranged: int, suffix_first: int) -> tuple[int, str, list[bytes]]:
    """Number of lines, form, and the output's parts in order, markers among them."""
    ends = line_ends(text)
    n = len(ends)
    a, b, c, d = draws(doc_id, seed)
    if not text or c % 100 >= rearranged or any(m in text for m in MARKERS):
        return n, "plain", [text]
    low, high = sorted((a % (n + 1), b % (n + 1)))
    low, high = (int(ends[k - 1]) if k else 0 for k in (low, high))
    prefix, middle, suffix = text[:low], text[low:high], text[high:]
    if d % 100 < suffix_first:
        return n, "spm", [SUFFIX, suffix, PREFIX, prefix, MIDDLE, middle]
    return n, "psm", [PREFIX, prefix, SUFFIX, suffix, MIDDLE, middle]


def _batch(rows: list[tuple], schema: str) -> pa.RecordBatch:
    kinds = {"long": pa.int64(), "int": pa.int32(), "string": pa.string(), "binary": pa.binary()}
    fields = [f.split() for f in schema.split(", ")]
    return pa.RecordBatch.from_arrays([pa.array(c, kinds[k]) for c, (_, k) in zip(zip(*rows, strict=True), fields, strict=True)],
                                      [name for name, _ in fields])


def _batches(rows: Iterator[tuple], schema: str) -> Iterator[pa.RecordBatch]:
    """Rows whose last value is a piece, in batches of bounded size."""
    held, size = [], 0
    for row in rows:
        held.append(row)
        size += len(row[-1] or b"")
        if len(held) >= BATCH_PIECES or size >= BATCH_PIECES << 11:
            yield _batch(held, schema)
            held, size = [], 0
    if held:
        yield _batch(held, schema)


def output_pieces(docs: DataFrame, seed: int = SEED, rearranged: int = REARRANGED_PERCENT,
                  suffix_first: int = SUFFIX_FIRST_PERCENT) -> DataFrame:
    """The new texts in pieces: row (a number per document), place, doc_id, n (lines), form and piece.

    Of a document's pieces, sorted by place, the first carries id, line count
    and form and no text; the others, joined, are the new text. ``form`` is
    ``psm`` or ``spm``, the order of the parts, or ``plain`` for a text left as
    it is: an empty or null one, one that holds a marker, or one not drawn
    (``rearranged`` percent are). The cuts depend on the seed and the id alone;
    rows without an id share theirs. Repeated rows are documents of their own.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows() -> Iterator[tuple]:
            for row, doc_id, text in ((r, d, t) for batch in batches for r, d, t in zip(*(c.to_pylist() for c in batch.columns), strict=True)):
                n, form, parts = arranged(doc_id, text, seed, rearranged, suffix_first)
                yield row, 0, doc_id, n, form, None
                place = 0
                for part in parts:
                    for at in range(0, len(part), PIECE_BYTES):
                        place += 1
                        yield row, place, None, None, None, part[at:at + PIECE_BYTES]

        yield from _batches(rows(), _PIECES)

    return (id_and_text(docs).select(F.monotonically_increasing_id().alias("row"), "doc_id", "text")
            .mapInArrow(cut, _PIECES))


def _sorted(pieces: DataFrame) -> DataFrame:
    return pieces.repartition("row").sortWithinPartitions("row", "place")


def rearranged_texts(docs: DataFrame, **options) -> DataFrame:
    """The new texts whole, one row per document: doc_id, n, form and text. Options are those of ``output_pieces``."""

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows() -> Iterator[tuple]:
            head, parts = None, []
            for batch in batches:
                for _, place, *values, piece in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                    if place == 0:
                        if head:
                            yield *head, b"".join(parts)
                        head, parts = values, []
                    else:
                        parts.append(piece)
            if head:
                yield *head, b"".join(parts)

        yield from _batches(rows(), "doc_id long, n long, form string, text binary")

    found = _sorted(output_pieces(docs, **options)).mapInArrow(join, "doc_id long, n long, form string, text binary")
    return found.withColumn("text", F.col("text").cast("string"))


def original_texts(rearranged: DataFrame) -> DataFrame:
    """Undo ``rearranged_texts``: doc_id and text, from the new text and its form alone."""

    def restore(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = []
            for form, text in pairs([batch.select([1, 2])]):
                if form != "plain":
                    first, second = (SUFFIX, PREFIX) if form == "spm" else (PREFIX, SUFFIX)
                    a, _, rest = text[len(first):].partition(second)
                    b, _, middle = rest.partition(MIDDLE)
                    text = b + middle + a if form == "spm" else a + middle + b
                texts.append(text)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.binary())], ["doc_id", "text"])

    found = rearranged.select("doc_id", "form", F.col("text").cast("binary").alias("text")).mapInArrow(restore, "doc_id long, text binary")
    return found.withColumn("text", F.col("text").cast("string"))


def digests(docs: DataFrame, **options) -> DataFrame:
    """One row per document, made from streams of pieces: doc_id, n, form, prefix_chars and middle_chars (code
    points; null if plain), output_sha256 of the new text and restored_sha256 of the text rebuilt from it."""

    def assemble(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Digest the new texts as they pass, and hand each piece on with the part that its marker names."""

        def rows() -> Iterator[tuple]:
            head, digest, chars, part = None, None, [0, 0, 0], 0

            def finished() -> tuple:
                row, doc_id, n, form = head
                return row, -1, 0, doc_id, n, form, *((None, None) if form == "plain" else chars[:2]), digest.hexdigest(), None

            for batch in batches:
                for row, place, doc_id, n, form, piece in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                    if place == 0:
                        if head:
                            yield finished()
                        head, digest, chars, part = (row, doc_id, n, form), hashlib.sha256(), [0, 0, 0], 0
                        continue
                    digest.update(piece)
                    if head[3] != "plain" and piece in MARKERS:
                        part = MARKERS[piece]
                        continue
                    chars[part] += len(piece) if piece.isascii() else len(piece.translate(None, _CONTINUED))
                    yield row, part, place, None, None, None, None, None, None, piece
            if head:
                yield finished()

        yield from _batches(rows(), _PLACED)

    def rebuild(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Digest the old texts; the first row of each document has the results so far."""
        schema = "doc_id long, n long, form string, prefix_chars long, middle_chars long, output_sha256 string, restored_sha256 string"
        head, digest = None, None
        for batch in batches:
            done = []
            for _, part, _, *values, piece in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if part < 0:
                    if head:
                        done.append((*head, digest.hexdigest()))
                    head, digest = values, hashlib.sha256()
                else:
                    digest.update(piece)
            if done:
                yield _batch(done, schema)
        if head:
            yield _batch([(*head, digest.hexdigest())], schema)

    placed = _sorted(output_pieces(docs, **options)).mapInArrow(assemble, _PLACED)
    return placed.sortWithinPartitions("row", "part", "place").mapInArrow(
        rebuild, "doc_id long, n long, form string, prefix_chars long, middle_chars long, output_sha256 string, restored_sha256 string")


def rearranged_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Cut and rearrange every one of ``documents``, restore it again and report the checksums of both texts."""
    return digests(read_table(spark, folder, "documents"))
