"""Checks on landed files and the text formats of the batch jobs.

Landing tables name each line by (src_file, byte_offset); files listed twice
give exact repeated rows and re-sent files repeat lines under a new name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.functions.fields import first_field
from ledgerflow.session import new_work_path
from ledgerflow.sources.tables import read_table
from ledgerflow.sources.text_files import (
    read_lines,
    read_text_files,
    write_key_values,
    write_text_files,
)


def landed_file_summary(raw: DataFrame) -> DataFrame:
    """Per landed file: rows, distinct lines, repeats, size in bytes, arrival time, distinct cards.

    Rows are first reduced to one per (file, offset) - repeated rows are exact
    copies - so the per-file aggregate sees each line once. Only a line's card
    and its length leave the scan, never the line.
    """
    places = raw.groupBy("src_file", "byte_offset").agg(
        F.count(F.lit(1)).alias("__copies"),
        F.first(first_field("line")).alias("__card"),
        F.first(F.octet_length("line")).alias("__bytes"),
        F.max("landed_at").alias("landed_at"),
    )
    per_file = places.groupBy("src_file").agg(
        F.sum("__copies").cast("bigint").alias("n_rows"),
        F.count(F.lit(1)).alias("n_lines"),
        F.max(F.struct("byte_offset", F.col("__bytes").alias("b"))).alias("__last"),
        F.max("landed_at").alias("landed_at"),
        F.count_distinct("__card").alias("distinct_cards"),
    )
    return per_file.select(
        "src_file",
        "n_rows",
        "n_lines",
        (F.col("n_rows") - F.col("n_lines")).alias("n_repeats"),
        (F.col("__last.byte_offset") + F.col("__last.b") + F.lit(1)).cast("bigint").alias("n_bytes"),
        "landed_at",
        "distinct_cards",
    )


def landed_file_summary_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return landed_file_summary(read_table(spark, tables_dir, "credit_txn_log"))


def duplicate_txn_lines(raw: DataFrame) -> DataFrame:
    """Lines occurring in more than one row: rows, distinct places, distinct files.

    Nearly all lines occur once. Rows are first counted by a hash of their line,
    and only lines whose hash repeats go on to the exact counts. These have
    three aggregation levels - place, file, line - each combining map-side, so
    exact copies of one place collapse before any shuffle however many there
    are, and a line re-sent in many files is reduced to one row per file before
    it is grouped by line.
    """
    hashed = raw.withColumn("__hash", F.xxhash64("line"))
    repeated = hashed.groupBy("__hash").agg(F.count(F.lit(1)).alias("__rows")).where(F.col("__rows") > 1).select("__hash")
    places = hashed.join(repeated, "__hash", "left_semi").groupBy("line", "src_file", "byte_offset").agg(F.count(F.lit(1)).alias("__rows"))
    files = places.groupBy("line", "src_file").agg(F.sum("__rows").alias("__rows"), F.count(F.lit(1)).alias("__places"))
    lines = files.groupBy("line").agg(
        F.sum("__rows").cast("bigint").alias("n_rows"),
        F.sum("__places").cast("bigint").alias("n_places"),
        F.count(F.lit(1)).alias("n_files"),
    )
    return lines.where(F.col("n_rows") > 1)


def duplicate_txn_lines_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return duplicate_txn_lines(read_table(spark, tables_dir, "credit_txn_log"))


def store_and_scan_lines(spark: SparkSession, raw: DataFrame, path: str) -> DataFrame:
    """Write each distinct (src_file, byte_offset) line once, one text file per
    src_file in offset order, then scan the folder back: src_file, line_no, line."""
    write_text_files(raw, path, distinct_places=True)
    return read_text_files(spark, path)


def read_lines_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return store_and_scan_lines(spark, read_table(spark, tables_dir, "text_corpus"), new_work_path(spark, "text-files"))


def write_and_read_key_values(spark: SparkSession, raw: DataFrame, path: str) -> DataFrame:
    """Write every line as ``line<TAB>`` (an empty value) to the new folder ``path``
    and read the folder back as ``written`` lines."""
    write_key_values(raw.select("line"), path, "line", None)
    return read_lines(spark, path).select(F.col("line").alias("written"))


def write_key_values_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    feeds = read_table(spark, tables_dir, "feed_records")
    return write_and_read_key_values(spark, feeds, new_work_path(spark, "key-values"))
