"""Properties that hold whatever the data: partitioning does not change
results, numbers run 1..n, counts add up, plans stay on the JVM with one shuffle."""

import pytest
from pyspark.sql import functions as F

from compare import rows_of_spark
from ledgerflow.operators.records import tokenize
from ledgerflow.plans import credit, history, words
from ledgerflow.sources.tables import read_table


@pytest.fixture(scope="module")
def credit_raw(spark, data_dir):
    return read_table(spark, f"{data_dir}/sf0.01", "credit_txn_log")


@pytest.mark.parametrize("job", [credit.card_sequence, credit.credit_terminal_rank, credit.card_history])
def test_repartitioning_does_not_change_results(credit_raw, job):
    assert rows_of_spark(job(credit_raw)) == rows_of_spark(job(credit_raw.repartition(13)))


@pytest.mark.parametrize(
    "job,keys", [(credit.card_sequence, ["card_id"]), (credit.credit_terminal_rank, ["card_id", "terminal_id"])]
)
def test_seq_runs_one_to_n(credit_raw, job, keys):
    per_group = job(credit_raw).groupBy(*keys).agg(
        F.min("seq").alias("lo"), F.max("seq").alias("hi"), F.count(F.lit(1)).alias("n"), F.count_distinct("seq").alias("d")
    )
    assert per_group.where("lo <> 1 OR hi <> n OR d <> n").count() == 0


def test_word_counts_add_up_to_tokens(spark, data_dir):
    text = read_table(spark, f"{data_dir}/sf0.01", "text_corpus")
    total = words.word_count(text).agg(F.sum("n")).first()[0]
    assert total == tokenize(text.select("line")).count()


def test_staged_equals_direct_sequence(spark, credit_raw, scratch):
    staged = history.staged_card_sequence(spark, credit_raw, f"{scratch}/history")
    assert rows_of_spark(staged) == rows_of_spark(credit.card_sequence(credit_raw))


@pytest.mark.parametrize(
    "job,table",
    [
        (credit.card_sequence, "credit_txn_log"),
        (credit.credit_terminal_rank, "credit_txn_log"),
        (credit.sort_within_card, "credit_txn_log"),
    ],
)
def test_ranking_plans_have_one_shuffle_one_sort_and_no_python(spark, data_dir, job, table):
    df = job(read_table(spark, f"{data_dir}/sf0.01", table))
    df.write.format("noop").mode("overwrite").save()
    plan = df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    assert plan.count("Exchange hashpartitioning") + plan.count("Exchange rangepartitioning") == 1
    assert plan.count("Sort [") == 1
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan


def test_scans_read_only_the_line(spark, data_dir):
    df = credit.credit_terminal_rank(read_table(spark, f"{data_dir}/sf0.01", "credit_txn_log"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<line:string>" in plan


def test_hot_path_reads_the_input_twice_more_for_hot_rows(spark, data_dir):
    raw = read_table(spark, f"{data_dir}/sf0.01", "credit_txn_log")
    df = credit.card_sequence(raw, hot_rows=100)
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    # Ordinary rows are read once; hot rows once to count their values and once to be numbered.
    assert plan.count("FileScan parquet") == 3
