"""Plain text in and out: the line and key-value formats of the batch jobs.

Writers refuse an existing folder (Spark's ``errorifexists`` mode), so an
earlier result is never overwritten. A global order, where a job needs one,
comes from a range-partitioned sort: part files follow each other in key order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.operators.card_order import sort_by_key
from ledgerflow.operators.ranking import sequence_rows


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, through the Hadoop file system that Spark uses."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hadoop_path)


def is_directory(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isDirectory()


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """One row per line of every file under ``path``, without the line feed. Carriage returns stay."""
    return spark.read.text(path, lineSep="\n").withColumnRenamed("value", "line")


def write_lines(lines: DataFrame, path: str, column: str = "line", order_by: Sequence[Column | str] | None = None) -> None:
    """Write one text line per row into the new folder ``path``.

    With ``order_by``, the folder's part files hold the lines in that global
    order, so reading the part files in name order gives sorted lines.
    """
    out = lines.select(F.col(column).alias("value"), *(list(order_by) if order_by else []))
    if order_by:
        out = sort_by_key(out, order_by)
    out.select("value").write.mode("errorifexists").text(path)


def key_value_line(key: Column | str, value: Column | str | None = None) -> Column:
    """``key<TAB>value``; an absent or null value is written as nothing, leaving the tab."""
    key = F.col(key) if isinstance(key, str) else key
    if value is None:
        value = F.lit("")
    elif isinstance(value, str):
        value = F.col(value)
    return F.concat(F.coalesce(key, F.lit("")), F.lit("\t"), F.coalesce(value, F.lit("")))


def write_key_values(
    rows: DataFrame,
    path: str,
    key: Column | str,
    value: Column | str | None = None,
    order_by: Sequence[Column | str] | None = None,
) -> None:
    """Write ``key<TAB>value`` lines into the new folder ``path``; fails if it exists."""
    write_lines(rows.withColumn("__kv", key_value_line(key, value)), path, "__kv", order_by)


def key_value_columns(df: DataFrame, line: str = "line") -> DataFrame:
    """Add ``key`` and ``value`` split at the first tab of ``line``; further tabs stay in value."""
    tab = F.instr(F.col(line), "\t")
    return df.withColumn("key", F.when(tab > 0, F.substring_index(F.col(line), "\t", 1)).otherwise(F.col(line))).withColumn(
        "value", F.when(tab > 0, F.substr(F.col(line), tab + F.lit(1)))
    )


def read_key_values(spark: SparkSession, path: str) -> DataFrame:
    """Read ``key<TAB>value`` text, as an earlier job stored it, into key and value."""
    return key_value_columns(read_lines(spark, path)).select("key", "value")


def write_text_files(
    lines: DataFrame,
    path: str,
    file_column: str = "src_file",
    order_column: str = "byte_offset",
    distinct_places: bool = False,
) -> None:
    """Write one UTF-8 text file per distinct ``file_column`` value into the new folder ``path``.

    Each file's lines are in ``order_column`` order and end with a line feed.
    Rows are distributed by file, so each file is written by exactly one task;
    with ``distinct_places`` a (file, order) pair is written once, reusing that
    same distribution.
    """
    by_file = lines.select(file_column, order_column, "line").repartition(file_column)
    if distinct_places:
        by_file = by_file.dropDuplicates([file_column, order_column])
    (
        by_file.sortWithinPartitions(file_column, order_column)
        .select(F.col("line").alias("value"), file_column)
        .write.mode("errorifexists")
        .partitionBy(file_column)
        .text(path)
    )


def read_text_files(spark: SparkSession, path: str, file_column: str = "src_file", hot_rows: int | None = None) -> DataFrame:
    """Read a folder written by :func:`write_text_files` back into
    ``(file_column, line_no, line)``, ``line_no`` counting from 1 in each file.

    A file may be split across several scan tasks; each line's place is the
    split's start plus its order inside the split, which the row numbering
    turns into consecutive line numbers per file.
    """
    scanned = (
        spark.read.option("basePath", path)
        .option("lineSep", "\n")
        .schema(f"value STRING, {file_column} STRING")
        .text(path)
        .select(
            F.col(file_column),
            F.col("value").alias("line"),
            F.col("_metadata.file_path").alias("__file_path"),
            F.col("_metadata.file_block_start").alias("__block_start"),
            F.monotonically_increasing_id().alias("__scan_pos"),
        )
    )
    kwargs = {} if hot_rows is None else {"hot_rows": hot_rows}
    numbered = sequence_rows(
        scanned,
        keys=[file_column],
        order=[F.col("__file_path"), F.col("__block_start"), F.col("__scan_pos")],
        name="line_no",
        values=["__file_path", "__block_start"],
        **kwargs,
    )
    return numbered.select(file_column, F.col("line_no").cast("bigint"), "line")
