"""Reconciliation of two mixed feeds in ``feed_records``.

Lines are ``<tag><key>[,<payload>]``: tag '1' is the bank feed, '2' the
ledger. A key should occur exactly twice across both feeds; the jobs here find
the keys that do not, and show the ones that do. A placeholder key recurring
in both feeds must not send its rows to one task: see :func:`unpaired_records`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.operators.filters import filter_source_tags
from ledgerflow.operators.groups import filter_unpaired
from ledgerflow.operators.ranking import DEFAULT_HOT_ROWS, HotKeySample, sample_for_hot_groups
from ledgerflow.operators.records import parse_tagged, tag_and_key
from ledgerflow.sources.tables import hot_key_sample, read_table

TABLE = "feed_records"
BANK, LEDGER = "1", "2"
EXPECTED_ROWS = 2


def _feeds(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, TABLE)


def parse_tagged_records(raw: DataFrame) -> DataFrame:
    """tag, key and payload of every non-empty line, with line, src_file and byte_offset."""
    return parse_tagged(raw.select("line", "src_file", "byte_offset")).select(
        "tag", "key", "payload", "line", "src_file", "byte_offset"
    )


def parse_tagged_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return parse_tagged_records(_feeds(spark, tables_dir))


def taking_part(raw: DataFrame) -> DataFrame:
    """Rows of the bank and ledger feeds, with tag and key."""
    return filter_source_tags(parse_tagged(raw.select("line")), (BANK, LEDGER))


def unpaired_records(
    raw: DataFrame, hot_rows: int = DEFAULT_HOT_ROWS, hot_sample: HotKeySample | None = None
) -> DataFrame:
    """Every bank or ledger row whose key does not occur exactly twice. Columns: tag, key, line.

    Keys recurring very often (a placeholder key, say) are counted by a
    map-side combined aggregate; all others by a window on the key. Such keys
    are looked for in ``hot_sample`` (feed lines), by default a row sample of
    ``raw``.
    """
    sample = hot_sample or sample_for_hot_groups(raw.select("line"), hot_rows)
    rows = taking_part(raw)
    parsed_rows = None if sample.rows is None else taking_part(sample.rows)
    parsed_sample = HotKeySample(parsed_rows, sample.fraction, sample.hot_rows)
    unpaired = filter_unpaired(rows, ["key"], EXPECTED_ROWS, hot_rows, parsed_sample)
    return unpaired.select("tag", "key", "line")


def unpaired_records_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    sample = hot_key_sample(spark, tables_dir, TABLE, DEFAULT_HOT_ROWS)
    return unpaired_records(_feeds(spark, tables_dir), hot_sample=sample)


def _per_key(raw: DataFrame) -> DataFrame:
    rows = taking_part(raw)
    return rows.groupBy("key").agg(
        F.count(F.lit(1)).alias("n_total"),
        F.sum((F.col("tag") == BANK).cast("bigint")).alias("n_bank"),
        F.sum((F.col("tag") == LEDGER).cast("bigint")).alias("n_ledger"),
        F.min("line").alias("__first"),
        F.max("line").alias("__last"),
    )


def paired_records(raw: DataFrame) -> DataFrame:
    """Keys with exactly two rows: feed counts, both lines, and whether their payloads agree.

    The two lines are the group's minimum and maximum, so the aggregate holds
    two strings per key however often a key recurs.
    """
    paired = _per_key(raw).where(F.col("n_total") == EXPECTED_ROWS)
    return paired.select(
        "key",
        "n_bank",
        "n_ledger",
        F.array("__first", "__last").alias("lines"),
        (F.substr("__first", F.lit(2)) == F.substr("__last", F.lit(2))).alias("same_payload"),
    )


def paired_records_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return paired_records(_feeds(spark, tables_dir))


def unpaired_key_summary(raw: DataFrame) -> DataFrame:
    """Per key that fails to pair: its bank, ledger and total row counts."""
    return _per_key(raw).where(F.col("n_total") != EXPECTED_ROWS).select("key", "n_bank", "n_ledger", "n_total")


def unpaired_key_summary_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return unpaired_key_summary(_feeds(spark, tables_dir))


def feed_tag_counts(raw: DataFrame) -> DataFrame:
    """Rows and distinct keys per leading tag character ('' for empty lines)."""
    tag, key, _ = tag_and_key("line")
    tagged = raw.select(tag.alias("tag"), key.alias("key"))
    per_key = tagged.groupBy("tag", "key").agg(F.count(F.lit(1)).alias("__rows"))
    return per_key.groupBy("tag").agg(F.sum("__rows").cast("bigint").alias("n"), F.count(F.lit(1)).alias("n_keys"))


def feed_tag_counts_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feed_tag_counts(_feeds(spark, tables_dir))


# An amount of money as both feeds write it: a plain decimal with at most two decimals.
MONEY_PATTERN = r"^-?[0-9]+(?:\.[0-9]{1,2})?\z"


def reconcile_amounts(raw: DataFrame) -> DataFrame:
    """Per key: records and exact totals in both feeds, and whether they agree.

    Copies of a landed line are one record. Both feeds are totalled in one
    aggregate that combines before its shuffle, so a placeholder key with any
    number of records reaches its task as one row per map task.
    """
    tag, key, payload = tag_and_key("line")
    text = F.substring_index(payload, ",", 1)
    records = raw.select(
        "src_file",
        "byte_offset",
        tag.alias("tag"),
        key.alias("key"),
        F.when(text.rlike(MONEY_PATTERN), text.try_cast("decimal(38,2)")).alias("amount"),
    )
    records = records.where(F.col("tag").isin(BANK, LEDGER)).distinct()

    def of(feed: str, value: F.Column) -> F.Column:
        return F.when(F.col("tag") == feed, value)

    per_key = records.groupBy("key").agg(
        F.count(of(BANK, F.lit(1))).alias("n_bank"),
        F.count(of(LEDGER, F.lit(1))).alias("n_ledger"),
        F.sum(of(BANK, F.col("amount"))).alias("bank_total"),
        F.sum(of(LEDGER, F.col("amount"))).alias("ledger_total"),
        F.count("amount").alias("__amounts"),
    )
    status = (
        F.when(F.col("n_bank") == 0, "ledger_only")
        .when(F.col("n_ledger") == 0, "bank_only")
        .when(F.col("__amounts") < F.col("n_bank") + F.col("n_ledger"), "no_amount")
        .when(F.col("bank_total") != F.col("ledger_total"), "differs")
        .otherwise("agrees")
    )
    return per_key.withColumn("status", status).drop("__amounts")


def reconcile_amounts_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reconcile_amounts(_feeds(spark, tables_dir))
