"""Jobs over the document corpus (``documents``) as lines of text."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.operators import text
from tidemark.sources.tables import read_table
from tidemark.sources.text import read_text_lines


def _lines(spark: SparkSession, folder: str) -> DataFrame:
    return text.document_lines(read_table(spark, folder, "documents"))


def word_count(spark: SparkSession, folder: str) -> DataFrame:
    """Occurrences of every word, lines split on single spaces."""
    return text.word_count(_lines(spark, folder))


def word_count_files(spark: SparkSession, input_path: str, output_path: str) -> None:
    """Stand-alone form: count words of text files and write the counts as Parquet."""
    lines = read_text_lines(spark, input_path).withColumnRenamed("value", "line")
    text.word_count(lines).write.mode("errorifexists").parquet(output_path)


# Tokens of a line: pieces between single spaces, trailing empty pieces dropped.
_WORDS = """
l AS (SELECT doc_id, unnest(string_split(text, chr(10))) AS line FROM documents WHERE text IS NOT NULL),
t AS (SELECT doc_id, rtrim(line, ' ') AS s FROM l),
w AS (SELECT doc_id, unnest(string_split(s, ' ')) AS word FROM t WHERE s <> '')
"""

WORD_COUNT_SQL = f"WITH {_WORDS} SELECT word, count(*) AS n FROM w GROUP BY 1"


def doc_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Every white-space separated token of each document with its position."""
    return text.doc_tokens(read_table(spark, folder, "documents"))


DOC_TOKENS_SQL = """
WITH s AS (SELECT doc_id, list_filter(regexp_split_to_array(text, '[ \\t\\n\\r\\f\\x0B]+'), lambda x: x <> '') AS t
           FROM documents WHERE text IS NOT NULL)
SELECT doc_id, (k - 1)::INTEGER AS pos, t[k] AS token FROM s, range(1, 100000) r(k) WHERE k <= len(t)
"""
