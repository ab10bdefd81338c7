"""Settlement, review, journeys and the table by day on small inputs, with results worked out by hand.

All lines are made up for the tests.
"""

import datetime as dt
from decimal import Decimal

import pytest

from conftest import lines_df
from ledgerflow.operators.membership import keep_likely_members
from ledgerflow.plans import credit, journeys, reconcile


def _tuples(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_journeys_end_after_a_gap_of_more_than_two_hours(spark):
    taps = [
        "A,1,2.5,G02,2026-03-01 08:00:00", "A,2,1.5,G01,2026-03-01 08:00:00", "A,3,x,G09,2026-03-01 10:00:00",
        "A,3,x,G09,2026-03-01 10:00:00", "A,4,NaN,G03,2026-03-01 12:00:01", "A,5,3,G04, 2026-03-01 23:30:00 ",
        "A,6,4,G05,2026-03-02 00:15:00", "A,7,9,G0,2026-03-02 00:20:00", "A,8,9,G07,2026-02-30 00:20:00", "A,9,9,G08", "B,1,1",
    ]
    day = dt.datetime(2026, 3, 1)
    assert _tuples(journeys.transit_journeys(lines_df(spark, taps))) == [
        ("A", day.replace(hour=12, second=1), day.replace(hour=12, second=1), "G03", "G03", 1, 0.0),
        ("A", day.replace(hour=23, minute=30), dt.datetime(2026, 3, 2, 0, 15), "G04", "G05", 2, 7.0),
        ("A", day.replace(hour=8), day.replace(hour=10), "G01", "G09", 3, 4.0),
    ]


def test_a_card_that_taps_for_days_is_one_journey(spark):
    start = dt.datetime(2026, 3, 1)
    times = [start + dt.timedelta(minutes=7 * n) for n in range(900)]
    taps = lines_df(spark, [f"A,{n},1,G{n:03d},{time}" for n, time in enumerate(times)]).repartition(5)
    assert _tuples(journeys.transit_journeys(taps)) == [("A", start, times[-1], "G000", "G899", 900, 900.0)]


def test_no_task_sees_more_than_a_day_of_one_card(spark):
    plan = journeys.transit_journeys(lines_df(spark, []))._jdf.queryExecution().executedPlan().toString()
    first = [line for line in plan.splitlines() if "Window [" in line][-1]
    assert "card_id" in first and "__day" in first


def test_feeds_reconcile_by_exact_totals(spark):
    lines = ["1K,0.10,d", "2K,0.07", "2K,0.03", "1L,5", "2L,5.001", "1M,1", "2M,2", "1N,3", "2O,", "3K,9", "1", "", " K,1"]
    rows = lines_df(spark, lines).unionByName(lines_df(spark, lines))
    money = Decimal
    assert _tuples(reconcile.reconcile_amounts(rows)) == [
        ("", 1, 0, None, None, "bank_only"),
        ("K", 1, 2, money("0.10"), money("0.10"), "agrees"),
        ("L", 1, 1, money("5.00"), None, "no_amount"),
        ("M", 1, 1, money("1.00"), money("2.00"), "differs"),
        ("N", 1, 0, money("3.00"), None, "bank_only"),
        ("O", 0, 1, None, None, "ledger_only"),
    ]


def test_the_filter_keeps_every_member_and_few_others(spark):
    keys = spark.range(0, 2000, 2).selectExpr("cast(id as string) AS card")
    rows = spark.range(20000).selectExpr("cast(id as string) AS card")
    kept = {int(r.card) for r in keep_likely_members(rows, keys, "card", bits=1 << 14).collect()}
    assert set(range(0, 2000, 2)) <= kept
    assert len(kept) < 2000


def test_hot_cards_are_counted_exactly(spark):
    lines = ["H,1,bad,T1"] * 30 + ["H,2,5,_"] * 9 + ["H"] + [f"c{n},1,1,T1" for n in range(300)]
    counts = credit.hot_card_terminal_counts(lines_df(spark, lines))
    assert _tuples(counts) == [("H", "T1", 30), ("H", "_", 9), ("H", None, 1)]


def _landing(spark, rows):
    return spark.createDataFrame(rows, "line string, landed_at timestamp_ntz")
