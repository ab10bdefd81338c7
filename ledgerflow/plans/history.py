"""Stored card histories: ``<card><TAB><record>#<record>#...`` lines.

``packed_history`` holds last month's stored histories, one line per card and
stored batch. A packed line is one group: its records are unpacked, checked,
sorted and numbered inside the row with array functions, so sequencing stored
histories needs no shuffle at all.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.functions.fields import parse_amount, split_fields
from ledgerflow.functions.text import trimmed_length
from ledgerflow.operators.records import record_pieces, unpack_records
from ledgerflow.operators.filters import CREDIT_MIN_RECORD_LENGTH
from ledgerflow.plans.credit import card_history, qualifying_payments
from ledgerflow.session import new_work_path
from ledgerflow.sources.tables import read_table
from ledgerflow.sources.text_files import (
    key_value_columns,
    path_exists,
    read_lines,
    write_key_values,
)
from ledgerflow.operators.records import format_records

TABLE = "packed_history"
GATE_MORE_THAN = 3


def _packed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, TABLE)


def read_key_values_table(raw: DataFrame) -> DataFrame:
    """key before the first tab, value after it (null without a tab); src_file, byte_offset copied."""
    return key_value_columns(raw.select("line", "src_file", "byte_offset")).select("key", "value", "src_file", "byte_offset")


def read_key_values_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_key_values_table(_packed(spark, tables_dir))


def unpack_stored_records(raw: DataFrame) -> DataFrame:
    """One row per non-empty record of each stored line: src_file, byte_offset, piece_no, card_id, record."""
    kv = key_value_columns(raw.select("line", "src_file", "byte_offset")).select(
        "src_file", "byte_offset", F.col("key").alias("card_id"), "value"
    )
    return unpack_records(kv, "value", "#", "record").select("src_file", "byte_offset", "piece_no", "card_id", "record")


def unpack_records_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return unpack_stored_records(_packed(spark, tables_dir))


def _record_struct(record: Column) -> Column:
    fields = split_fields(record)
    return F.struct(record.alias("record"), fields.alias("f"))


def _sort_key(parsed: Column) -> Column:
    f = parsed["f"]
    amount = parse_amount(F.get(f, 2))
    # Ascending on these fields gives: terminal ascending, then amount
    # descending with NaN before numbers (as a descending Spark sort) and
    # unparsable amounts last.
    return F.struct(
        F.get(f, 3).alias("terminal_id"),
        amount.isNull().alias("no_amount"),
        (~F.isnan(amount)).alias("not_nan"),
        (-amount).alias("neg_amount"),
        F.get(f, 1).alias("txn_id"),
        parsed["record"].alias("record"),
        F.get(f, 0).alias("card_id"),
        amount.alias("amount"),
    )


def packed_card_sequence(rows: DataFrame, value: str = "value") -> DataFrame:
    """Number the records of each stored line (one group per row).

    Records of 10 or fewer characters (trimmed) are dropped; a line passes
    with more than three remaining records. Records are numbered by terminal
    ascending, then amount descending. Other columns of ``rows`` are carried.
    Adds txn_id, card_id, seq, terminal_id, amount.
    """
    carried = [c for c in rows.columns if c != value]
    kept = F.filter(record_pieces(value), lambda r: trimmed_length(r) > F.lit(CREDIT_MIN_RECORD_LENGTH))
    keyed = F.sort_array(F.transform(F.transform(kept, _record_struct), _sort_key))
    with_keys = rows.select(*carried, keyed.alias("__recs")).where(F.size("__recs") > GATE_MORE_THAN)
    exploded = with_keys.select(*carried, F.posexplode("__recs").alias("__pos0", "__r"))
    return exploded.select(
        *carried,
        F.col("__r.txn_id").alias("txn_id"),
        F.col("__r.card_id").alias("card_id"),
        (F.col("__pos0") + 1).cast("int").alias("seq"),
        F.col("__r.terminal_id").alias("terminal_id"),
        F.col("__r.amount").alias("amount"),
    )


def packed_card_sequence_table(raw: DataFrame) -> DataFrame:
    kv = key_value_columns(raw.select("line", "src_file", "byte_offset")).select("src_file", "byte_offset", "value")
    return packed_card_sequence(kv).select("src_file", "byte_offset", "txn_id", "card_id", "seq", "terminal_id", "amount")


def packed_card_sequence_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return packed_card_sequence_table(_packed(spark, tables_dir))


def sequence_record_line() -> Column:
    """``txn_id,card_id,seq``, the stored form of a sequenced record."""
    return format_records(["txn_id", "card_id", "seq"])


def write_sequenced(rows: DataFrame, path: str) -> None:
    """Write ``txn_id,card_id,seq<TAB>`` lines, ordered by the whole line, to the new folder ``path``."""
    out = rows.select(sequence_record_line().alias("__rec"))
    write_key_values(out, path, "__rec", None, order_by=["__rec"])


def packed_history_checks(raw: DataFrame) -> DataFrame:
    """Per stored line: record count, stray separators, short records, foreign cards, gate.

    Row-local array expressions; no shuffle.
    """
    kv = key_value_columns(raw.select("line", "src_file", "byte_offset"))
    pieces = record_pieces("value")
    value = F.coalesce(F.col("value"), F.lit(""))
    n_records = F.size(pieces).cast("bigint")
    n_hash = (F.length(value) - F.length(F.replace(value, F.lit("#"), F.lit("")))).cast("bigint")
    n_short = F.size(F.filter(pieces, lambda p: trimmed_length(p) <= F.lit(CREDIT_MIN_RECORD_LENGTH))).cast("bigint")
    n_foreign = F.size(F.filter(pieces, lambda p: F.substring_index(p, ",", 1) != F.col("key"))).cast("bigint")
    checked = kv.select(
        "src_file",
        "byte_offset",
        F.col("key").alias("card_id"),
        n_records.alias("n_records"),
        (n_hash - n_records).alias("n_extra_hash"),
        n_short.alias("n_short"),
        n_foreign.alias("n_foreign"),
    )
    return checked.withColumn("passes", (F.col("n_records") - F.col("n_short")) > GATE_MORE_THAN)


def packed_history_checks_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return packed_history_checks(_packed(spark, tables_dir))


def _history_records(packed_raw: DataFrame, credit_raw: DataFrame) -> DataFrame:
    """Old stored records and new qualifying lines, one row each, with ``__old`` 1 or 0."""
    kv = key_value_columns(packed_raw.select("line"))
    old = kv.select(
        F.col("key").alias("card_id"), F.explode(record_pieces("value")).alias("record"), F.lit(1).alias("__old")
    )
    new = qualifying_payments(credit_raw).select("card_id", F.col("line").alias("record"), F.lit(0).alias("__old"))
    return old.unionByName(new)


def merged_history_sizes(packed_raw: DataFrame, credit_raw: DataFrame) -> DataFrame:
    """Per card, the records and the UTF-8 bytes of its merged packed history, without building it."""
    return _history_records(packed_raw, credit_raw).groupBy("card_id").agg(
        F.count(F.lit(1)).alias("records"),
        F.sum(F.octet_length("record") + F.lit(1)).cast("bigint").alias("packed_bytes"),
    )


def upsert_card_history(packed_raw: DataFrame, credit_raw: DataFrame) -> DataFrame:
    """Merge stored histories with this month's qualifying payments, one row per card.

    Columns: card_id, records (sorted, repeats kept), n_old, n_new.
    """
    return (
        _history_records(packed_raw, credit_raw)
        .groupBy("card_id")
        .agg(
            F.sort_array(F.collect_list("record")).alias("records"),
            F.sum("__old").cast("bigint").alias("n_old"),
            F.sum(F.lit(1) - F.col("__old")).cast("bigint").alias("n_new"),
        )
    )


def upsert_card_history_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return upsert_card_history(_packed(spark, tables_dir), read_table(spark, tables_dir, "credit_txn_log"))


def write_merged_history(merged: DataFrame, path: str) -> None:
    """Write ``card_id<TAB>record#record#...`` lines to the new folder ``path``.

    The stored history that was read stays as it is; the merged one is a new
    folder, complete once the write commits.
    """
    packed = F.concat(F.array_join("records", "#"), F.lit("#"))
    write_key_values(merged.withColumn("__packed", packed), path, "card_id", "__packed", order_by=["card_id"])


def staged_card_sequence(spark: SparkSession, credit_raw: DataFrame, out: str) -> DataFrame:
    """Store card_history at ``out``, read it back and sequence every stored card into ``out + '_2'``.

    Stage 2 starts after stage 1 has been written. Both folders remain. Returns
    stage 2's rows: txn_id, card_id, seq, terminal_id, amount.
    """
    out2 = out + "_2"
    for path in (out, out2):
        if path_exists(spark, path):
            raise FileExistsError(f"output folder already exists: {path}")
    write_key_values(card_history(credit_raw), out, "card_id", "packed", order_by=["card_id"])
    stored = key_value_columns(read_lines(spark, out)).select("value")
    sequenced = packed_card_sequence(stored).select("txn_id", "card_id", "seq", "terminal_id", "amount")
    write_sequenced(sequenced, out2)
    return sequenced


def staged_card_sequence_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return staged_card_sequence(spark, read_table(spark, tables_dir, "credit_txn_log"), new_work_path(spark, "card-history"))

