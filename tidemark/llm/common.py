"""What the corpus operators share: typed columns, batch helpers and word hashes.

Texts travel to Python tasks as UTF-8 bytes in Arrow batches. A word becomes
a 64-bit hash once per worker process and is then looked up, so the work per
word is one dictionary access; a run of words becomes one number by a
polynomial over those hashes.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.sources.tables import table_path

#: Words whose hashes a worker process remembers; about 80 MB. A cache starts anew when full.
HASHED_WORDS = 500_000

#: Words whose token ids a worker process remembers, which are dearer to find again; about 200 MB.
CACHED_WORDS = 1_200_000

#: Upper bound of one Arrow batch, so that very long documents travel in smaller groups.
BATCH_BYTES = "16m"

_ODD = 0x9E3779B97F4A7C15
_LETTERS_AND_DIGITS = bytes(
    c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c >= 128 else 32 for c in range(256))
_LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a table of a folder, with Arrow batches bounded in bytes."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)
    return spark.read.parquet(table_path(folder, name))


def utf8(column: str = "text") -> Column:
    """A text column as bytes; null counts as empty."""
    return F.coalesce(F.col(column).cast("binary"), F.lit(b""))


def id_and_text(docs: DataFrame) -> DataFrame:
    """The two columns that the operators read; whatever else a table holds is left aside."""
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), utf8().alias("text"))


def pairs(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[int | None, bytes]]:
    """(id, text) of every row of batches whose first two columns are these."""
    for batch in batches:
        yield from zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True)


def plain_words(text: bytes) -> list[bytes]:
    """Words of letters, digits and non-ASCII characters, with A-Z in lower case."""
    return text.translate(_LETTERS_AND_DIGITS).split()


def lower_words(text: bytes) -> list[bytes]:
    """Words between ASCII white space, with A-Z in lower case."""
    return text.translate(_LOWER).split()


class _WordHashes(dict):
    def __missing__(self, word: bytes) -> int:
        if len(self) >= HASHED_WORDS:
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value


_HASHES = _WordHashes()


def hash_words(words: list[bytes]) -> np.ndarray:
    """One 64-bit number per word, the same in every process."""
    return np.fromiter(map(_HASHES.__getitem__, words), np.uint64, len(words))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit numbers over all bits; one to one."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def gram_hashes(hashes: np.ndarray, k: int) -> np.ndarray:
    """Hash of every run of ``k`` consecutive words, by its first word's position."""
    n = len(hashes) - k + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    out = np.zeros(n, np.uint64)
    for i in range(k):
        out *= np.uint64(_ODD)
        out += hashes[i:i + n]
    return mix(out)


def unused_name(docs: DataFrame, name: str) -> str:
    """``name``, with underscores in front until no column is called so."""
    taken = {c.lower() for c in docs.columns}
    while name.lower() in taken:
        name = "_" + name
    return name


def keep_rows(docs: DataFrame, judge) -> DataFrame:
    """The rows of ``docs``, all columns included, for whose texts ``judge`` says yes.

    ``judge`` is made once per task: called without arguments it gives a
    function from a list of texts (bytes) to a list of booleans.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keep = judge()
        for batch in batches:
            texts = batch.column(batch.schema.get_field_index("text")).fill_null("").cast(pa.binary()).to_pylist()
            yield batch.filter(pa.array(keep(texts), pa.bool_()))

    return docs.mapInArrow(run, docs.schema)
