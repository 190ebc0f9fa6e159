"""Jobs over the product documents (``product_docs``): import and search."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.text import analyze
from tidemark.operators import documents, search
from tidemark.session import scratch_dir
from tidemark.sources.tables import read_table


def _index(spark: SparkSession, folder: str) -> DataFrame:
    return documents.import_documents(read_table(spark, folder, "product_docs"))[0]


def import_product_docs(spark: SparkSession, folder: str) -> DataFrame:
    """The typed product index with given or generated ids; misfits go to rejects."""
    return _index(spark, folder)


def import_product_docs_outputs(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    index, rejects = documents.import_documents(read_table(spark, folder, "product_docs"))
    return {"index": index, "rejects": rejects}


FIELDS = ("name", "desc")


def write_product_search_index(spark: SparkSession, folder: str, path: str) -> dict[str, int]:
    """Index the names and descriptions of the imported documents in a new folder; returns the number of entries."""
    search.write_index(_index(spark, folder), path, FIELDS)
    return {"entries": search.read_entries(spark, path).count()}


def _indexed(spark: SparkSession, folder: str, *fields: str) -> str:
    path = scratch_dir(spark, "product-index")
    search.write_index(_index(spark, folder), path, fields)
    return path


def product_search_index(spark: SparkSession, folder: str) -> DataFrame:
    """The stored index: which documents hold each word, how often, and what ranking needs."""
    return search.read_entries(spark, _indexed(spark, folder, *FIELDS))


def sample_query(spark: SparkSession, path: str) -> str | None:
    """The query text: the name of the earliest loaded document whose name has a token."""
    docs = spark.read.parquet(f"{path}/documents")
    return docs.where(F.size(F.coalesce(analyze("name"), F.array())) > 0).agg(F.min_by("name", "load_id")).first()[0]


def match_search_products(spark: SparkSession, folder: str) -> DataFrame:
    """BM25 full-text search of product names, first page of ten hits."""
    path = _indexed(spark, folder, "name")
    return search.match_search(spark, path, "name", sample_query(spark, path))


def term_search_products(spark: SparkSession, folder: str) -> DataFrame:
    """Exact term search on product names, first page of ten hits."""
    path = _indexed(spark, folder, "name")
    terms = search.text_terms(spark, sample_query(spark, path))
    return search.term_search(spark, path, "name", terms[0] if terms else None)


def bool_search_products(spark: SparkSession, folder: str) -> DataFrame:
    """Text match on descriptions combined with a price range of 50 to 500."""
    path = _indexed(spark, folder, "desc")
    return search.bool_search(spark, path, "desc", sample_query(spark, path), "price", 50.0, 500.0)


def read_product_json_array(spark: SparkSession, path: str) -> DataFrame:
    """Rows of a JSON array file of product documents, one per element."""
    return documents.read_json_array(spark, path)


IMPORT_PRODUCT_DOCS_SQL = """
WITH o AS (SELECT load_id, doc FROM product_docs WHERE json_valid(doc) AND json_type(doc) = 'OBJECT'),
t AS (SELECT load_id, doc, json_type(doc, '$.id') AS ti, json_type(doc, '$.name') AS tn,
             json_type(doc, '$.desc') AS td, json_type(doc, '$.num') AS tnum,
             json_type(doc, '$.price') AS tp, json_type(doc, '$.date') AS tdt FROM o),
v AS (SELECT *, CASE WHEN tdt = 'VARCHAR' THEN coalesce(
                  CASE WHEN regexp_full_match(json_extract_string(doc, '$.date'), '\\d{4}-\\d{2}-\\d{2} \\d{2}:\\d{2}:\\d{2}')
                       THEN try_strptime(json_extract_string(doc, '$.date'), '%Y-%m-%d %H:%M:%S')::TIMESTAMP END,
                  CASE WHEN regexp_full_match(json_extract_string(doc, '$.date'), '\\d{4}-\\d{2}-\\d{2}')
                       THEN try_strptime(json_extract_string(doc, '$.date'), '%Y-%m-%d')::TIMESTAMP END)
                WHEN tdt IN ('BIGINT', 'UBIGINT') THEN make_timestamp(json_extract(doc, '$.date')::BIGINT * 1000)
                END AS dt FROM t),
ok AS (SELECT * FROM v
       WHERE NOT (coalesce(ti, 'NULL') IN ('ARRAY', 'OBJECT'))
         AND coalesce(tn, 'NULL') IN ('NULL', 'VARCHAR') AND coalesce(td, 'NULL') IN ('NULL', 'VARCHAR')
         AND coalesce(tnum, 'NULL') IN ('NULL', 'BIGINT', 'UBIGINT')
         AND coalesce(tp, 'NULL') IN ('NULL', 'BIGINT', 'UBIGINT', 'DOUBLE')
         AND (coalesce(tdt, 'NULL') = 'NULL' OR dt IS NOT NULL)),
k AS (SELECT coalesce(CASE WHEN coalesce(ti, 'NULL') <> 'NULL' THEN json_extract_string(doc, '$.id') END,
                      'auto-' || load_id) AS doc_id, load_id,
             CASE WHEN tn = 'VARCHAR' THEN json_extract_string(doc, '$.name') END AS name,
             CASE WHEN td = 'VARCHAR' THEN json_extract_string(doc, '$.desc') END AS "desc",
             CASE WHEN tnum IN ('BIGINT', 'UBIGINT') THEN json_extract(doc, '$.num')::BIGINT END AS num,
             CASE WHEN tp IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN json_extract(doc, '$.price')::DOUBLE END AS price,
             dt AS date FROM ok)
SELECT doc_id, load_id, name, "desc", num, price, date FROM (
  SELECT *, row_number() OVER (PARTITION BY doc_id ORDER BY load_id DESC) AS r FROM k) WHERE r = 1
"""
