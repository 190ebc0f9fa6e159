"""A stored full-text index, and searches that read only the entries of their own words.

An index is a folder with three tables:

- ``documents/``: the indexed documents;
- ``entries/``: one row per field, term and document that holds it, with the
  term's count there (``tf``), the number of documents whose field holds it
  (``df``) and the length of the document's field in tokens. Entries are dealt
  into buckets by field and term and sorted by term, so a search opens the
  buckets of its words and skips the rest of their files by their statistics;
- ``fields/``: per field, the number of documents, their mean length, and the
  number of buckets.

Relevance is BM25.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions.text import analyze

#: Documents per bucket of the index, within the bounds.
DOCS_PER_BUCKET, FEWEST_BUCKETS, MOST_BUCKETS = 20_000, 8, 4096
ENTRY = ["field", "term", "doc_id", "tf", "df", "doc_length"]
_STORED = "field string, term string, doc_id string, tf bigint, df bigint, doc_length bigint, bucket int"


def index_entries(docs: DataFrame, fields: Sequence[str]) -> DataFrame:
    """The entries of ``fields`` for documents with unique ``doc_id``; texts without tokens have none."""
    tokens = docs.select("doc_id", F.explode(F.array(*(
        F.struct(F.lit(f).alias("field"), analyze(f).alias("tokens")) for f in fields))).alias("_f")).select(
        "doc_id", "_f.field", F.size("_f.tokens").cast("bigint").alias("doc_length"), F.explode("_f.tokens").alias("term"))
    counts = tokens.groupBy("field", "term", "doc_id").agg(F.count(F.lit(1)).alias("tf"), F.first("doc_length").alias("doc_length"))
    found_in = counts.groupBy("field", "term").agg(F.count(F.lit(1)).alias("df"))
    return counts.join(found_in, ["field", "term"]).select(*ENTRY)


def _bucket(buckets: int):
    return F.pmod(F.xxhash64("field", "term"), F.lit(buckets)).cast("int")


def write_index(docs: DataFrame, path: str, fields: Sequence[str]) -> None:
    """Write the index of ``docs`` to a new folder. Very common terms spread over several files."""
    docs.write.parquet(f"{path}/documents")
    docs = docs.sparkSession.read.parquet(f"{path}/documents")
    buckets = min(max(FEWEST_BUCKETS, docs.count() // DOCS_PER_BUCKET), MOST_BUCKETS)
    (index_entries(docs, fields).withColumn("bucket", _bucket(buckets))
     .hint("rebalance", "bucket").sortWithinPartitions("bucket", "field", "term", "doc_id").write.partitionBy("bucket").parquet(f"{path}/entries"))
    lengths = docs.sparkSession.read.schema(_STORED).parquet(f"{path}/entries").groupBy("field").agg(F.sum("tf").alias("tokens"))
    every = docs.agg(F.count(F.lit(1)).alias("documents")).select("documents", F.explode(F.array(*map(F.lit, fields))).alias("field"))
    mean = F.when(F.col("documents") > 0, F.coalesce("tokens", F.lit(0)) / F.col("documents"))
    (every.join(lengths, "field", "left").select("field", "documents", mean.alias("mean_length"), F.lit(buckets).alias("buckets"))
     .coalesce(1).write.parquet(f"{path}/fields"))


def read_entries(spark: SparkSession, path: str) -> DataFrame:
    """Every entry of a stored index."""
    return spark.read.schema(_STORED).parquet(f"{path}/entries").select(*ENTRY)


def entries_of(spark: SparkSession, path: str, field: str, terms: Sequence[str]) -> DataFrame:
    """The entries of some terms of a field, read from their buckets alone."""
    buckets = spark.read.parquet(f"{path}/fields").where(F.col("field") == field).first().buckets
    wanted = spark.createDataFrame([(field, t) for t in set(terms)], "field string, term string").select(_bucket(buckets)).distinct()
    return spark.read.schema(_STORED).parquet(f"{path}/entries").where(
        F.col("bucket").isin([r[0] for r in wanted.collect()]) & (F.col("field") == field) & F.col("term").isin(list(set(terms))))


def bm25_scores(spark: SparkSession, path: str, field: str, terms: Sequence[str], k1: float = 1.2,
                b: float = 0.75) -> DataFrame:
    """BM25 score of every document that holds one of ``terms``; a repeated term counts once."""
    stats = spark.read.parquet(f"{path}/fields").where(F.col("field") == field).first()
    idf = F.log(1 + (stats.documents - F.col("df") + 0.5) / (F.col("df") + 0.5))
    norm = F.col("tf") + k1 * (1 - b + b * F.col("doc_length") / (stats.mean_length or 1.0))
    return (entries_of(spark, path, field, terms).groupBy("doc_id")
            .agg(F.sum(idf * F.col("tf") * (k1 + 1) / norm).alias("score")))


def ranked_page(scores: DataFrame, offset: int = 0, size: int = 10) -> DataFrame:
    """Hits with a positive score by score (rounded to 6 places) then doc id."""
    s = scores.where(F.col("score") > 0).withColumn("score", F.round("score", 6))
    order = [F.desc("score"), F.asc("doc_id")]
    top = s.orderBy(*order).limit(offset + size)
    return (top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
            .where(F.col("rank") > offset).select("rank", "doc_id", "score"))


def text_terms(spark: SparkSession, text: str | None) -> list[str]:
    """The terms that a query text is analysed into."""
    found = spark.createDataFrame([(text,)], "q string").select(analyze("q")).first()[0]
    return list(dict.fromkeys(found or []))


def match_search(spark: SparkSession, path: str, field: str, text: str | None, offset: int = 0, size: int = 10) -> DataFrame:
    """Any word of ``text`` matches; ranked by BM25."""
    return ranked_page(bm25_scores(spark, path, field, text_terms(spark, text)), offset, size)


def term_search(spark: SparkSession, path: str, field: str, term: str | None, offset: int = 0, size: int = 10) -> DataFrame:
    """Documents whose field has the unanalysed term as one of its tokens."""
    return ranked_page(bm25_scores(spark, path, field, [] if term is None else [term]), offset, size)


def bool_search(spark: SparkSession, path: str, field: str, text: str | None, value: str, lo: float, hi: float,
                offset: int = 0, size: int = 10) -> DataFrame:
    """A text match scored on the whole corpus AND an inclusive numeric range."""
    scores = bm25_scores(spark, path, field, text_terms(spark, text))
    within = spark.read.parquet(f"{path}/documents").where(F.col(value).between(lo, hi)).select("doc_id")
    return ranked_page(scores.join(within, "doc_id", "left_semi"), offset, size)
