"""Small inputs with outputs traced by hand from the job definitions."""

import pytest

from conftest import lines_df
from ledgerflow.plans import credit, reconcile, words
from ledgerflow.plans.history import sequence_record_line
from ledgerflow.operators.records import format_records


def _records(df, columns):
    return sorted(r[0] for r in df.select(format_records(columns)).collect())


def test_word_count_keeps_case_punctuation_and_vertical_tab(spark):
    # Text lines made up for the test.
    df = lines_df(spark, ["to be or\tnot to be", "  To be,  ", "", "a\fb\u000bc"])
    got = sorted((r.word, r.n) for r in words.word_count(df).collect())
    assert got == [("To", 1), ("a", 1), ("b\u000bc", 1), ("be", 2), ("be,", 1), ("not", 1), ("or", 1), ("to", 2)]


def test_tokenize_positions(spark):
    df = lines_df(spark, ["  x  y\t\tz ", "", " \f "])
    got = sorted((r.byte_offset, r.pos, r.word) for r in words.tokenize_lines(df).collect())
    assert got == [(0, 1, "x"), (0, 2, "y"), (0, 3, "z")]


def test_unpaired_records_counts_both_feeds_together(spark):
    # Feed lines made up for the test: tags 1 and 2 take part, 3 does not.
    df = lines_df(spark, ["1A,x", "2A,y", "1B,x", "3B,x", "2C,x", "1D,x", "1D,y", "1E,x", "1E,x", "2E,x", "1F", "2F,z"])
    got = sorted(r.line for r in reconcile.unpaired_records(df).collect())
    assert got == sorted(["1B,x", "2C,x", "1E,x", "1E,x", "2E,x"])


# Payment lines made up for the test, one card per checked rule.
TXNS = [
    "A,t01,30,T01", "A,t02,10,T01", "A,t03,100,T01", "A,t04,20,T02", "A,t05,9.99,T01",
    "B,t06,50,T01", "B,t07,60.5,_", "B,t08,70.5,_", "B,t09,80,T2",
    "C,t10,15,T01", "C,t11,5,T01",
    "D,t12,99,T01",
    "E,1,10,T01", "E,t14,11,T01", "E,t15,12,T01", "E,t16,13,T01",
]


@pytest.mark.parametrize("hot_rows", [1_000_000, 1])
def test_card_sequence(spark, hot_rows):
    got = _records(credit.card_sequence(lines_df(spark, TXNS), hot_rows=hot_rows), ["txn_id", "card_id", "seq"])
    assert got == sorted(["t01,A,2", "t02,A,3", "t03,A,1", "t04,A,4", "t06,B,1", "t07,B,4", "t08,B,3", "t09,B,2"])


@pytest.mark.parametrize("hot_rows", [1_000_000, 1])
def test_credit_terminal_rank(spark, hot_rows):
    got = _records(
        credit.credit_terminal_rank(lines_df(spark, TXNS), hot_rows=hot_rows), ["txn_id", "terminal_id", "card_id", "seq"]
    )
    assert got == sorted(["t02,T01,A,1", "t01,T01,A,2", "t03,T01,A,3", "t04,T02,A,1", "t06,T01,B,1"])


def test_card_history_packs_qualifying_lines(spark):
    got = sorted((r.card_id, r.packed, r.records) for r in credit.card_history(lines_df(spark, TXNS)).collect())
    assert got == [
        ("A", "A,t01,30,T01#A,t02,10,T01#A,t03,100,T01#A,t04,20,T02#", 4),
        ("B", "B,t06,50,T01#B,t07,60.5,_#B,t08,70.5,_#B,t09,80,T2#", 4),
        ("C", "C,t10,15,T01#", 1),
        ("D", "D,t12,99,T01#", 1),
        ("E", "E,1,10,T01#E,t14,11,T01#E,t15,12,T01#E,t16,13,T01#", 4),
    ]


# Dirty transit lines, made up for the test: a header, unparsable amounts, junk.
DIRTY = ["card,txn,amount,terminal", "F,t17,20,T01", "F,t18,n/a,T01", "F,t19,40,T01", "F,t20,n/a,_", "F,,,_", "", "garbage line"]


@pytest.mark.parametrize("job", [credit.card_history, credit.card_sequence, credit.credit_terminal_rank])
def test_credit_jobs_fail_on_unparsable_amount(spark, job):
    with pytest.raises(Exception, match="amount"):
        job(lines_df(spark, DIRTY)).collect()


def test_lenient_jobs_drop_instead(spark):
    df = lines_df(spark, DIRTY + TXNS)
    assert credit.card_sequence(df, on_malformed="drop").count() == 8
    assert credit.credit_terminal_rank(df, on_malformed="drop").count() == 5
    dropped = credit.dropped_payments(df).collect()
    assert sorted(r.line for r in dropped) == sorted(["card,txn,amount,terminal", "F,t18,n/a,T01", "F,t20,n/a,_", "", "garbage line", "F,,,_"])


def test_sequence_record_line_format(spark):
    df = spark.createDataFrame([("t1", "A", 3)], "txn_id string, card_id string, seq int")
    assert df.select(sequence_record_line()).first()[0] == "t1,A,3"
