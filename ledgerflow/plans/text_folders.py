"""Lenient payment jobs over folders of plain text, where dirty lines are found.

The text is scanned once. Lines that either the result or the report of dropped
lines needs are stored in the shared work folder; both are computed from there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.operators.filters import checked_amount, malformed_amount, qualifies_credit
from ledgerflow.operators.records import transaction_fields
from ledgerflow.plans import credit
from ledgerflow.session import new_work_path
from ledgerflow.sources.tables import read_table
from ledgerflow.sources.text_files import read_lines, write_text_files


def payments_and_faults(spark: SparkSession, text_dir: str) -> DataFrame:
    """Lines with an amount of at least 10, and lines whose amount is missing or unparsable."""
    rows = transaction_fields(read_lines(spark, text_dir))
    needed = malformed_amount() | qualifies_credit(record_length=None, amount=checked_amount("drop"))
    path = new_work_path(spark, "text-lines")
    rows.where(F.coalesce(needed, F.lit(False))).select("line").write.parquet(path)
    return spark.read.schema("line STRING").parquet(path)


def rank_text_folder_lenient(spark: SparkSession, text_dir: str) -> tuple[DataFrame, DataFrame]:
    """The lenient credit ranking of a folder of text files, and the lines it drops with their reasons."""
    lines = payments_and_faults(spark, text_dir)
    return credit.credit_terminal_rank(lines, on_malformed="drop"), credit.lenient_drops(lines)


def rank_text_folder_lenient_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lay the transit lines out as text files, then rank that folder."""
    folder = new_work_path(spark, "tap-files")
    write_text_files(read_table(spark, tables_dir, "transit_tap_log"), folder, distinct_places=True)
    return rank_text_folder_lenient(spark, folder)[0]
