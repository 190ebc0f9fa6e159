"""From raw documents to packed training sequences.

Each stage takes (spark, docs, folder) and returns a DataFrame, which is
written to Parquet and read again as the next stage's documents:

1. drop documents that the quality model rejects;
2. keep one document of each group of near copies;
3. cut passages that an earlier document has;
4. drop documents that hold passages of the benchmark;
5. pack what is left into sequences.

All but the last keep the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.llm import contamination, near_copies, packing, quality, repeats
from tidemark.llm.common import read_table
from tidemark.llm.tokens import tokenizer_path


def drop_poor(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that a model fitted on the folder's labels accepts."""
    return quality.accepted(docs, quality.fit_quality(docs, read_table(spark, folder, "labels")))


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near copies."""
    return near_copies.one_of_each(docs)


def cut_repeats(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without the passages that an earlier one has; those that lose their last words go."""
    return repeats.drop_repeats(docs, drop_emptied=True)


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no benchmark passage."""
    return contamination.without_contaminated(docs, read_table(spark, folder, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pieces of documents in sequences, with their token ids."""
    return packing.pack(docs, tokenizer_path(packing.WORD_TOKENIZER))


STAGES = [("quality", drop_poor), ("near_copies", drop_near_copies), ("repeats", cut_repeats),
          ("contamination", drop_contaminated), ("packing", pack)]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the ``documents`` of a folder."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES[:-1]:
        docs = near_copies.stored(stage(spark, docs, folder), name)
    return STAGES[-1][1](spark, docs, folder)
