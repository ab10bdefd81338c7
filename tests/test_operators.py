"""Each operator on small rows built here, odd rows included."""

import pytest
from pyspark.sql import functions as F

from conftest import lines_df
from ledgerflow.operators import card_order, filters, groups, records


def _txns(spark, lines):
    return records.parse_transactions(lines_df(spark, lines))


def test_parse_transactions_by_position(spark):
    # Transaction lines made up for the test, odd spellings included.
    lines = ["A,t,12,T1,extra", "A,t,12,", ",,,", "", "A,t, 1e1 ,T", "B,t,n/a,T", "C,t,-NaN,T", "D,t,1d,T", "E,t,.5,T"]
    got = {r.line: r for r in _txns(spark, lines).collect()}
    assert (got["A,t,12,T1,extra"].n_fields, got["A,t,12,T1,extra"].terminal_id) == (5, "T1")
    assert got["A,t,12,"].terminal_id is None and got["A,t,12,"].n_fields == 3
    assert got[",,,"].n_fields == 1 and got[",,,"].card_id == "" and got[",,,"].txn_id is None
    assert got[""].n_fields == 1 and got[""].amount_raw is None
    assert got["A,t, 1e1 ,T"].amount == 10.0 and got["A,t, 1e1 ,T"].amount_raw == " 1e1 "
    assert got["B,t,n/a,T"].amount is None
    assert got["C,t,-NaN,T"].amount != got["C,t,-NaN,T"].amount
    assert got["D,t,1d,T"].amount is None
    assert got["E,t,.5,T"].amount == 0.5


def test_parse_tagged(spark):
    rows = records.parse_tagged(lines_df(spark, ["1A,x,y", "2B", "", " 1C,z", "1,q"])).collect()
    got = sorted((r.tag, r.key, r.payload) for r in rows)
    assert got == [(" ", "1C", "z"), ("1", "", "q"), ("1", "A", "x,y"), ("2", "B", None)]


def test_tokenize_and_unpack(spark):
    df = lines_df(spark, ["a  b\x0bc d　e\tf"])
    assert [r.word for r in records.tokenize(df.select("line")).collect()] == ["a", "b\x0bc d　e", "f"]
    packed = spark.createDataFrame([("k", "r1##r2#")], "card_id string, value string")
    got = [(r.piece_no, r.record) for r in records.unpack_records(packed).collect()]
    assert got == [(1, "r1"), (2, "r2")]


def test_format_records_writes_null_as_nothing(spark):
    df = spark.createDataFrame([("t", None, 3)], "a string, b string, c int")
    assert df.select(records.format_records(["a", "b", "c"])).first()[0] == "t,,3"


def test_amount_filters(spark):
    # Amount texts made up for the test, with NaN, a comma-shifted and a missing amount.
    df = _txns(spark, ["A,t,10,T01", "A,t,9.99,T01", "A,t,NaN,T01", "A,t,10.00,_"])
    assert filters.filter_min_amount(df).count() == 2
    assert filters.filter_valid_terminal(df).count() == 3
    assert filters.filter_record_length(df, 10).count() == 3
    lenient = _txns(spark, ["A,t,n/a,_", "A,t,5,T01", "A,t,NaN,_", "A,t,NaN,T01", "A,t,10,T01"])
    assert sorted(r.line for r in filters.filter_lenient(lenient).collect()) == ["A,t,10,T01", "A,t,NaN,T01", "A,t,n/a,_"]
    assert [r.line for r in filters.malformed_amounts(lenient).collect()] == ["A,t,n/a,_"]
    with pytest.raises(Exception, match="unparsable amount in line: A,t,x,T"):
        filters.filter_min_amount(_txns(spark, ["A,t,x,T"])).collect()
    assert filters.filter_min_amount(_txns(spark, ["A,t,x,T", "A,t,11,T"]), on_malformed="drop").count() == 1


def test_source_tags(spark):
    df = records.parse_tagged(lines_df(spark, ["1A", "2A", "3A", "9B"]))
    assert filters.filter_source_tags(df).count() == 2


def test_group_operators(spark):
    df = spark.createDataFrame([("a", "x"), ("a", "y"), ("b", "z"), ("c", "u"), ("c", "u"), ("c", "v")], "k string, v string")
    assert sorted(tuple(r) for r in groups.count_by_key(df, ["k"]).collect()) == [("a", 2), ("b", 1), ("c", 3)]
    packed = {r.k: (r.packed, r.records) for r in groups.concat_by_key(df, ["k"], "v").collect()}
    assert packed == {"a": ("x#y#", 2), "b": ("z#", 1), "c": ("u#u#v#", 3)}
    assert sorted(r.k for r in groups.filter_group_size(df, ["k"], 1).collect()) == ["a", "a", "c", "c", "c"]
    assert sorted(r.v for r in groups.filter_unpaired(df, ["k"]).collect()) == ["u", "u", "v", "z"]


def test_card_orders(spark):
    df = _txns(spark, ["A,t1,5,T9", "A,t2,7,T10", "A,t3,NaN,T9", "A,t4,n/a,T9", "A,t5,9,T9"])
    within = {r.txn_id: r.seq for r in card_order.number_within_card(df).collect()}
    assert within == {"t2": 1, "t3": 2, "t5": 3, "t1": 4, "t4": 5}
    smallest = {r.txn_id: r.seq for r in card_order.rank_smallest_first(df).collect()}
    assert smallest == {"t1": 1, "t5": 2, "t3": 3, "t4": 4, "t2": 1}
    largest = {r.txn_id: r.seq for r in card_order.rank_largest_first(df).collect()}
    assert largest == {"t5": 1, "t1": 2, "t3": 3, "t4": 4, "t2": 1}
    pos = {r.txn_id: r.pos for r in card_order.position_within_card(df).collect()}
    assert pos == {"t2": 1, "t1": 2, "t5": 3, "t3": 4, "t4": 5}


def test_sort_by_key_orders_bytes(spark):
    df = spark.createDataFrame([("b",), ("B",), ("é",), ("a",)], "k string")
    assert [r.k for r in card_order.sort_by_key(df, ["k"]).collect()] == ["B", "a", "b", "é"]
