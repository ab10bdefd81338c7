"""Tables written one micro-batch at a time, idempotently.

Each batch writes its rows to ``<root>/batch_id=<n>`` with overwrite, so a
batch replayed after a restart replaces its own earlier attempt and nothing is
counted twice. Readers see the ``batch_id`` column through partition discovery.

Keyed tables keep every version of a key: the current rows of a key are those
of the latest batch that wrote the key. A batch writes a tombstone row
(``present`` false) for every key it touches, so the earlier rows of a key that
it empties stop counting.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.sources.text_files import path_exists


def batch_path(root: str, batch_id: int) -> str:
    return f"{root.rstrip('/')}/batch_id={batch_id}"


def write_batch(rows: DataFrame, root: str, batch_id: int) -> None:
    rows.write.mode("overwrite").parquet(batch_path(root, batch_id))


def read_batches(spark: SparkSession, root: str, schema: str, through: int | None = None) -> DataFrame:
    """All rows written so far (through batch ``through``, when given), with ``batch_id``."""
    if not path_exists(spark, root):
        return spark.createDataFrame([], f"{schema}, batch_id INT")
    rows = spark.read.schema(f"{schema}, batch_id INT").parquet(root)
    if through is not None:
        rows = rows.where(F.col("batch_id") <= through)
    return rows


def current_rows(versions: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows of each key's latest version, tombstones removed, without the bookkeeping columns."""
    latest = versions.groupBy(*keys).agg(F.max("batch_id").alias("batch_id"))
    current = versions.join(latest, [*keys, "batch_id"], "left_semi").select(*versions.columns)
    return current.where(F.col("present")).drop("batch_id", "present")


def with_tombstones(result: DataFrame, touched: DataFrame, keys: Sequence[str]) -> DataFrame:
    """``result`` marked present, plus one tombstone per touched key.

    A tombstone only says that the key has a new version; beside present rows it
    changes nothing, so ``result`` need not be computed again to tell which keys are empty.
    """
    tomb_cols = [F.col(k) if k in keys else F.lit(None).cast(result.schema[k].dataType).alias(k) for k in result.columns]
    tombstones = touched.select(*tomb_cols).withColumn("present", F.lit(False))
    return result.withColumn("present", F.lit(True)).unionByName(tombstones)


def is_complete(spark: SparkSession, root: str, batch_id: int) -> bool:
    """Whether the batch's folder was written to the end."""
    return path_exists(spark, f"{batch_path(root, batch_id)}/_SUCCESS")


# The place of compacted rows before every batch: a batch replayed after the switch comes later and counts.
COMPACTED = -1


def compact_versions(spark: SparkSession, root: str, new_root: str, schema: str, keys: Sequence[str]) -> None:
    """Write the current rows alone to the new folder ``new_root``; ``root`` stays as it is.

    The new folder is a versioned table too, with a single version, and holds
    nothing else: it can be read plainly. Run it between runs of the stream,
    then start the stream with the same checkpoint and row table and
    ``new_root`` as its target, and point readers there. Until the write has
    been committed, the old folder serves.
    """
    if path_exists(spark, new_root):
        raise FileExistsError(f"output folder already exists: {new_root}")
    current = current_rows(read_batches(spark, root, f"{schema}, present BOOLEAN"), keys)
    current.withColumn("present", F.lit(True)).write.parquet(batch_path(new_root, COMPACTED))
