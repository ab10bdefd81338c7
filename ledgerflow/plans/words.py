"""Word jobs over ``text_corpus``.

A token is a maximal run of characters other than space, tab, line feed,
carriage return and form feed; tokens compare exactly, so case, punctuation
and Unicode form are kept. Counting aggregates combine map-side, so a very
frequent word costs one counter per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerflow.functions.text import tokens
from ledgerflow.operators.groups import count_by_key
from ledgerflow.operators.records import tokenize
from ledgerflow.operators.sketches import distinct_estimate, frequent_items
from ledgerflow.sources.tables import read_table

TABLE = "text_corpus"


def _text(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, TABLE)


def word_count(lines: DataFrame) -> DataFrame:
    """Occurrences of every token over all lines. Columns: word, n."""
    return count_by_key(tokenize(lines.select("line")), ["word"])


def word_count_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return word_count(_text(spark, tables_dir))


def tokenize_lines(lines: DataFrame) -> DataFrame:
    """One row per token occurrence: src_file, byte_offset, pos (1-based), word."""
    return tokenize(lines.select("src_file", "byte_offset", "line"), with_position=True).select(
        "src_file", "byte_offset", "pos", "word"
    )


def tokenize_lines_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tokenize_lines(_text(spark, tables_dir))


def word_count_by_file(lines: DataFrame) -> DataFrame:
    """Occurrences of every token in each file. Columns: src_file, word, n."""
    return tokenize(lines.select("src_file", "line")).groupBy("src_file", "word").agg(F.count(F.lit(1)).alias("n"))


def word_count_by_file_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return word_count_by_file(_text(spark, tables_dir))


def top_words(lines: DataFrame, limit: int = 100) -> DataFrame:
    """The ``limit`` most frequent tokens, ties by word in code-point order.

    Columns: rank, word, n. The top-k is taken per task before a single merge.
    """
    top = word_count(lines).orderBy(F.col("n").desc(), F.col("word").asc()).limit(limit)
    # At most ``limit`` rows reach this window, so one partition holds them.
    whole = Window.partitionBy(F.lit(1)).orderBy(F.col("n").desc(), F.col("word").asc())
    ranked = top.withColumn("rank", F.row_number().over(whole))
    return ranked.select(F.col("rank").cast("int"), "word", "n")


def top_words_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return top_words(_text(spark, tables_dir))


def word_line_frequency(lines: DataFrame) -> DataFrame:
    """Per token: the lines containing it (repeated rows count each time) and the files.

    Two aggregation levels, (word, file) then word, both combining map-side.
    """
    per_line = lines.select("src_file", F.explode(F.array_distinct(tokens("line"))).alias("word"))
    per_file = per_line.groupBy("word", "src_file").agg(F.count(F.lit(1)).alias("__lines"))
    return per_file.groupBy("word").agg(
        F.sum("__lines").cast("bigint").alias("n_lines"), F.count(F.lit(1)).alias("n_files")
    )


def word_line_frequency_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return word_line_frequency(_text(spark, tables_dir))


def approx_heavy_words(lines: DataFrame, min_share: float = 0.001, error_share: float = 0.0005) -> DataFrame:
    """Tokens holding at least ``min_share`` of all token occurrences, with
    estimated counts, from a fixed-size frequent-items sketch. Columns: word, n_est."""
    return frequent_items(tokenize(lines.select("line")), "word", min_share, error_share)


def approx_heavy_words_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_heavy_words(_text(spark, tables_dir))


def approx_distinct_words(lines: DataFrame, relative_sd: float = 0.005) -> DataFrame:
    """Estimated distinct tokens and the exact number of token occurrences."""
    est = distinct_estimate(tokenize(lines.select("line")), "word", relative_sd)
    return est.select("n_distinct_est", F.col("n_rows").alias("n_tokens"))


def approx_distinct_words_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_distinct_words(_text(spark, tables_dir))
