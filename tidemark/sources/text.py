"""Text lines in and out: folders of text files, one row per line."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """One row per line of every text file under ``path`` (column ``value``)."""
    return spark.read.text(path)


def string_schema(names: str | list[str]) -> T.StructType:
    """A schema of nullable string columns from names ("name age" or a list)."""
    cols = names.split() if isinstance(names, str) else list(names)
    return T.StructType([T.StructField(c, T.StringType(), True) for c in cols])


def read_delimited(spark: SparkSession, path: str, names: str | list[str], sep: str = ",") -> DataFrame:
    """Split each line on ``sep`` into the named string columns.

    The schema is built at run time from the names; a short line leaves
    its missing columns null and extra fields are ignored.
    """
    return (spark.read.schema(string_schema(names)).option("sep", sep).option("header", "false")
            .option("mode", "PERMISSIVE").csv(path))


def read_line_stream(spark: SparkSession, folder: str, max_files: int | None = None) -> DataFrame:
    """An unbounded stream of lines from text files arriving in ``folder``.

    A file source keeps the stream replayable from its checkpoint, which a
    socket source cannot.
    """
    reader = spark.readStream.format("text")
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.load(folder)


def write_text(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write a single string column as text, one file per partition."""
    df.write.mode(mode).text(path)


def first_line(spark: SparkSession, path: str) -> DataFrame:
    """A one-row table holding the first line of the files under ``path``.

    Files are taken in name order (the part files of a sorted write), and
    the first non-empty one supplies its first line. Each file is read
    whole by its own task; only the winning line reaches the result.
    """
    files = (spark.read.text(path, wholetext=True)
             .select("value", F.col("_metadata.file_path").alias("_file"))
             .where(F.length("value") > 0))
    return (files.orderBy("_file").limit(1)
            .select(F.substring_index("value", "\n", 1).alias("side")))


def with_side_value(df: DataFrame, side: DataFrame) -> DataFrame:
    """Attach the single value of a one-row side table to every row.

    The side table is one row by construction, so broadcasting it is safe.
    """
    return df.crossJoin(F.broadcast(side.limit(1)))
