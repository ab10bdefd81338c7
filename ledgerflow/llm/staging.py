"""Intermediate tables in the shared work folder, and totals in a global order."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.session import new_work_path


FILTER_BITS = 1 << 23


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` once to the shared work folder and read it back.

    Later steps start from the written files: nothing is computed twice, results
    of nondeterministic steps are fixed, and a lost executor costs no more than
    its running tasks.
    """
    path = new_work_path(df.sparkSession, label)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def mark_listed(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Add ``listed``: false only for rows whose ``doc_id`` is not in ``ids``, and for nearly all of those.

    The ids become a bitmap of fixed size, at most 2 MB, so it can be broadcast
    however many there are. Rows that it rules out need not be shuffled.
    """

    def bit(column: str) -> Column:
        return F.pmod(F.xxhash64(column), F.lit(FILTER_BITS))

    words = ids.select(bit("doc_id").alias("bit")).groupBy(F.floor(F.col("bit") / 64).alias("word"))
    bitmap = words.agg(F.bit_or(F.expr("shiftleft(1L, cast(bit % 64 as int))")).alias("bits"))
    placed = docs.withColumn("bit", bit("doc_id")).withColumn("word", F.floor(F.col("bit") / 64))
    listed = F.coalesce(F.expr("(shiftrightunsigned(bits, cast(bit % 64 as int)) & 1) = 1"), F.lit(False))
    return placed.join(F.broadcast(bitmap), "word", "left").withColumn("listed", listed).drop("word", "bit", "bits")


def read_documents(spark: SparkSession, tables_dir: str, name: str = "documents") -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def running_totals(df: DataFrame, order: list[Column], value: str, label: str) -> DataFrame:
    """Add ``before``: the sum of ``value`` over all rows that come earlier in ``order``.

    Two passes, no task sees all rows: range-sorted partitions take running sums
    of their own, and each partition is then shifted by the total of those
    before it. Only one number per partition reaches the driver.
    """
    spark = df.sparkSession
    ordered = df.repartitionByRange(*order).sortWithinPartitions(*order)
    ordered = ordered.withColumn("part", F.spark_partition_id()).withColumn("before", F.lit(0).cast("long"))

    def accumulate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            amounts = batch.column(value).to_numpy(zero_copy_only=False).astype(np.int64)
            sums = np.cumsum(amounts)
            before = pa.array(total + sums - amounts, pa.int64())
            total += int(sums[-1]) if len(sums) else 0
            yield batch.set_column(batch.schema.get_field_index("before"), "before", before)

    summed = stored(ordered.mapInArrow(accumulate, ordered.schema), label)
    return shift_by_part(spark, summed, summed.groupBy("part").agg(F.sum(value).alias("total")), "before").drop("part")


def shift_by_part(spark: SparkSession, df: DataFrame, totals: DataFrame, column: str) -> DataFrame:
    """Add to ``column`` the summed ``total`` of all lower ``part`` numbers (one row per task)."""
    rows = sorted((r["part"], r["total"]) for r in totals.collect())
    shifts, total = [], 0
    for part, amount in rows:
        shifts.append((part, total))
        total += amount
    offsets = spark.createDataFrame(shifts, "part int, shift long")
    return df.join(F.broadcast(offsets), "part").withColumn(column, F.col(column) + F.col("shift")).drop("shift")
