"""Landing tables: one row per landed text line, stored as Parquet.

Every table holds ``line``, ``src_file`` and ``byte_offset``; the transaction
and feed tables also hold ``landed_at``. A table ``name`` lives in a folder as
``<name>.parquet`` (a file or a folder of files).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from ledgerflow.operators.ranking import HotKeySample, hot_sample_fraction, sample_for_hot_groups
from ledgerflow.sources.text_files import is_directory

_LINE = "line STRING, src_file STRING, byte_offset BIGINT"
_LANDED = _LINE + ", landed_at TIMESTAMP_NTZ"

LANDING_SCHEMAS = {
    "credit_txn_log": _LANDED,
    "transit_tap_log": _LANDED,
    "feed_records": _LANDED,
    "text_corpus": _LINE,
    "packed_history": _LINE,
}


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Batch scan of one table; Catalyst prunes the columns a job does not use."""
    return spark.read.parquet(table_path(tables_dir, name))


def stream_table(spark: SparkSession, tables_dir: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming scan of one table: new Parquet files are picked up as they land.

    The file source tracks the files it has read in its checkpoint, so a
    restarted query continues where it stopped.
    """
    reader = spark.readStream.schema(LANDING_SCHEMAS.get(name) or read_table(spark, tables_dir, name).schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    path = table_path(tables_dir, name)
    if is_directory(spark, path):
        return reader.parquet(path)
    # A table stored as a single file: watch its folder for that file name.
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(tables_dir)


# A stored row takes at least this much, however well its file is compressed: its transaction id is its own.
LEAST_ROW_BYTES = 8

# Tables with fewer files than this are sampled by rows, not by files.
MIN_FILES_FOR_FILE_SAMPLE = 64


def sample_table(spark: SparkSession, tables_dir: str, name: str, fraction: float) -> tuple[DataFrame, float] | None:
    """About ``fraction`` of a table's rows, read from a subset of its files,
    and the fraction of files read; None when the table has too few files.

    Landing files each hold a mix of keys, so a spread of whole files serves
    to estimate how many rows a key has while reading a fraction of the bytes.
    Only the file listing is used to choose; no data is read for it.
    """
    files = sorted(read_table(spark, tables_dir, name).inputFiles())
    if len(files) < MIN_FILES_FOR_FILE_SAMPLE or fraction >= 1.0:
        return None
    count = max(MIN_FILES_FOR_FILE_SAMPLE // 2, int(len(files) * fraction) + 1)
    if count >= len(files):
        return None
    step = len(files) / count
    picked = [files[int(i * step)] for i in range(count)]
    return spark.read.parquet(*picked), count / len(files)


def hot_key_sample(spark: SparkSession, tables_dir: str, name: str, hot_rows: int) -> HotKeySample:
    """Where, and above what size, to look for hot keys in a table's lines.

    A key is hot when it holds more than ``hot_rows`` rows, whatever the size of
    the table or the cluster: that many rows are one task's work. A table whose
    files are too small to hold that many rows needs no search at all, which the
    file listing tells; a larger one gets a file sample when it has many
    files, else a row sample.
    """
    table = read_table(spark, tables_dir, name)
    stored_bytes = int(str(table._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
    if stored_bytes < hot_rows * LEAST_ROW_BYTES:
        return HotKeySample(None, 1.0, hot_rows)
    files = sample_table(spark, tables_dir, name, hot_sample_fraction(hot_rows))
    if files is not None:
        return HotKeySample(files[0].select("line"), files[1], hot_rows)
    return sample_for_hot_groups(table.select("line"), hot_rows)
