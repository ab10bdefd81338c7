"""The skew-aware numbering equals a plain window on both of its paths."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from compare import rows_of_spark
from ledgerflow.operators.groups import with_group_count
from ledgerflow.operators.ranking import sequence_rows


def _rows(seed):
    rng = random.Random(seed)
    out = []
    for i in range(3000):
        card = "hot" if rng.random() < 0.4 else rng.choice(["a", "b", None, "c", "d"])
        terminal = rng.choice(["T1", "T2", "t1", None, "T10"])
        out.append((card, terminal, rng.choice([1.0, 2.5, float("nan"), None, 10.0]), f"x{i}"))
    return out


@pytest.mark.parametrize("hot_rows", [10**9, 50, 1])
@pytest.mark.parametrize("keys", [["card"], ["card", "term"]])
def test_equals_row_number_window(spark, hot_rows, keys):
    df = spark.createDataFrame(_rows(hot_rows), "card string, term string, amount double, id string")
    order = [F.col("term").asc(), F.col("amount").desc(), F.col("id")]
    values = [column for column in ("term", "amount") if column not in keys]
    got = sequence_rows(df, keys, order[2 - len(values) :], hot_rows=hot_rows, values=values)
    want = df.withColumn("seq", F.row_number().over(Window.partitionBy(*keys).orderBy(*order)))
    assert rows_of_spark(got) == rows_of_spark(want)


def test_hot_groups_numbered_by_scan_position_without_python(spark):
    df = spark.createDataFrame(_rows(3), "card string, term string, amount double, id string")
    # A nondeterministic column in the input: the numbering must still agree with itself.
    df = df.withColumn("scan_pos", F.monotonically_increasing_id())
    got = sequence_rows(df, ["card"], [F.col("scan_pos")], hot_rows=10)
    want = df.withColumn("seq", F.row_number().over(Window.partitionBy("card").orderBy("scan_pos")))
    assert rows_of_spark(got) == rows_of_spark(want)
    plan = got._jdf.queryExecution().executedPlan().toString()
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan


@pytest.mark.parametrize("hot_rows", [10**9, 50])
def test_group_count_equals_count_window(spark, hot_rows):
    df = spark.createDataFrame(_rows(5), "card string, term string, amount double, id string")
    got = with_group_count(df, ["card"], "n", hot_rows=hot_rows)
    want = df.withColumn("n", F.count(F.lit(1)).over(Window.partitionBy("card")))
    assert rows_of_spark(got) == rows_of_spark(want)


def test_hot_cards_need_no_work_folder_and_no_job_but_the_sample(spark, monkeypatch):
    from ledgerflow import session
    from ledgerflow.plans import credit

    def refuse(_):
        raise AssertionError("a hot card must not need the shared work folder")

    monkeypatch.setattr(session, "checkpoint_dir", refuse)
    raw = spark.range(4000).selectExpr("concat('H,', 1000 + id, ',', 10 + id % 40, ',T0', id % 3) AS line")
    spark.sparkContext.setJobGroup("planning", "plans a ranking of a hot card")
    try:
        ranked = credit.credit_terminal_rank(raw, hot_rows=1000)
        jobs = spark.sparkContext.statusTracker().getJobIdsForGroup("planning")
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    # Adaptive execution runs the one sample query as up to three jobs: its two stages and the collect.
    assert len(jobs) <= 3
    per_terminal = ranked.groupBy("terminal_id").agg(F.max("seq").alias("last"), F.count_distinct("seq").alias("seqs"))
    assert sorted((r["last"], r["seqs"]) for r in per_terminal.collect()) == [(1333, 1333), (1333, 1333), (1334, 1334)]
