"""Word counts over lines of text files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from pvflow.functions.words import words
from pvflow.plans import inputs
from pvflow.session import scratch_path


def count_words(lines: DataFrame, column: str = "value") -> DataFrame:
    """(word, n) over all lines; repeated lines count every time.

    Counts combine per task before the shuffle, so very frequent words cost
    one row per task, not one per occurrence.
    """
    pieces = lines.select(F.explode(words(column)).alias("word")).where(F.col("word") != "")
    return pieces.groupBy("word").agg(F.count(F.lit(1)).alias("n"))


def write_counts(counts: DataFrame, output_path: str) -> None:
    """One text line 'word n' per word in ``output_path``."""
    counts.select(F.concat_ws(" ", "word", F.col("n").cast("string")).alias("value")).write.mode(
        "errorifexists"
    ).text(output_path)


def word_count_files(spark: SparkSession, input_path: str, output_path: str) -> DataFrame:
    """Read text files line by line, count words, write 'word n' lines."""
    counts = count_words(spark.read.text(input_path))
    write_counts(counts, output_path)
    return counts


def word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word counts of text_lines, also written as text lines to a new folder."""
    counts = count_words(inputs.table(spark, data_dir, inputs.TEXT_LINES))
    out = scratch_path(spark, "word_count") + "/counts"
    write_counts(counts, out)
    return spark.read.text(out).select(
        F.split("value", " ").getItem(0).alias("word"),
        F.split("value", " ").getItem(1).cast("long").alias("n"),
    )


# DuckDB's lower() uses simple case mapping; full mapping lower-cases U+0130
# (capital I with dot) to 'i' followed by U+0307, which the replace restores.
WORD_COUNT_SQL = """
SELECT word, count(*) AS n FROM (
  SELECT unnest(regexp_split_to_array(lower(replace(value, chr(304), 'i' || chr(775))), '[^a-z0-9_]+')) AS word
  FROM text_lines)
WHERE word <> '' GROUP BY 1
"""


def top_words(counts: DataFrame, k: int = 20) -> DataFrame:
    """The k most frequent words (n desc, word asc) with rank 1..k."""
    top = counts.orderBy(F.col("n").desc(), F.col("word").asc()).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(F.col("n").desc(), F.col("word").asc())))


def word_count_topk(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty most frequent words of text_lines."""
    return top_words(count_words(inputs.table(spark, data_dir, inputs.TEXT_LINES)))


WORD_COUNT_TOPK_SQL = """
SELECT word, n, CAST(rank AS INTEGER) AS rank FROM (
  SELECT word, n, row_number() OVER (ORDER BY n DESC, word) AS rank FROM (""" + WORD_COUNT_SQL + """))
WHERE rank <= 20
"""
