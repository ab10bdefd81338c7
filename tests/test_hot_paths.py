"""With a low hot-group threshold, the busiest cards (and the busiest
reconciliation keys) take the paths for large groups; results still equal the
SQL statements of the jobs."""

import pytest

from compare import diff, rows_of_duckdb, rows_of_spark
from ledgerflow.plans import credit
from ledgerflow.plans.result_sql import result_sql
from ledgerflow.sources.tables import read_table


def test_hot_cards_found_from_a_file_sample(spark, data_dir, scratch):
    from ledgerflow.operators.ranking import find_hot_groups
    from ledgerflow.sources.tables import MIN_FILES_FOR_FILE_SAMPLE, sample_table

    raw = read_table(spark, f"{data_dir}/sf0.01", "credit_txn_log")
    raw.repartition(2 * MIN_FILES_FOR_FILE_SAMPLE).write.parquet(f"{scratch}/credit_txn_log.parquet")
    sample = sample_table(spark, scratch, "credit_txn_log", 0.25)
    assert sample is not None
    rows, fraction = sample
    assert 0 < fraction < 1 and rows.inputFiles() and len(rows.inputFiles()) < 2 * MIN_FILES_FOR_FILE_SAMPLE
    from ledgerflow.functions.fields import first_field

    hot = find_hot_groups(rows.select(first_field("line").alias("card_id")), ["card_id"], 500, fraction)
    assert hot is not None and "6299000000000001" in [r.card_id for r in hot.collect()]
    stored = read_table(spark, scratch, "credit_txn_log")
    from ledgerflow.operators.ranking import HotKeySample

    routed = HotKeySample(rows.select("line"), fraction, 500)
    got = rows_of_spark(credit.card_sequence(stored, hot_rows=500, hot_sample=routed))
    assert got == rows_of_duckdb(f"{data_dir}/sf0.01", result_sql("card_sequence"))


def test_hot_threshold_is_the_same_for_every_table_size(spark, data_dir, scratch):
    from ledgerflow.sources.tables import MIN_FILES_FOR_FILE_SAMPLE, hot_key_sample

    single_file = hot_key_sample(spark, f"{data_dir}/sf0.01", "credit_txn_log", 10)
    assert single_file.rows is not None and single_file.hot_rows == 10
    raw = read_table(spark, f"{data_dir}/sf0.01", "credit_txn_log")
    raw.repartition(2 * MIN_FILES_FOR_FILE_SAMPLE).write.parquet(f"{scratch}/credit_txn_log.parquet")
    small = hot_key_sample(spark, scratch, "credit_txn_log", 1_500)
    assert small.hot_rows == 1_500
    assert small.rows is not None and small.fraction < 1.0
    large = hot_key_sample(spark, scratch, "credit_txn_log", 10**9)
    assert large.hot_rows == 10**9 and large.rows is None
    assert rows_of_spark(credit.card_sequence(read_table(spark, scratch, "credit_txn_log"), hot_sample=large)) == rows_of_duckdb(
        f"{data_dir}/sf0.01", result_sql("card_sequence")
    )


def test_offsets_of_many_groups_are_not_broadcast_regardless_of_size(spark):
    """One hot card with many terminals has as many offsets; above Spark's own size limit they are shuffled."""
    from pyspark.sql import functions as F

    from ledgerflow.operators.ranking import sequence_rows

    rows = spark.range(20_000).select(F.lit("c").alias("card"), (F.col("id") % 5_000).alias("terminal"), F.col("id").alias("txn"), F.lit(0).alias("tie"))
    hot = spark.createDataFrame([("c", 20_000)], "card string, __est_rows long")
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "1k")
    try:
        numbered = sequence_rows(rows, ["card", "terminal"], ["txn", "tie"], hot_rows=2_000, hot=hot, hot_keys=["card"], values=["txn"])
        numbered = numbered.where(F.col("card") == "c")
        wrong = numbered.where(F.col("seq") != F.floor(F.col("txn") / 5_000) + 1)
        assert numbered.count() == 20_000 and wrong.count() == 0
        plan = numbered._jdf.queryExecution().executedPlan().toString()
        assert "SortMergeJoin" in plan
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
