"""Stored card histories, on lines made up for the test: runs of '#', short
records, foreign records, NaN and unparsable amounts."""

from ledgerflow.plans import history

LINES = [
    "K1\tK1,t1,15.00,T02##K1,t2,20,T01#K1,t3,15,T02#x1,t4#K1,t5,NaN,T02#",
    "K2\tK2,t6,11,T01#K2,t7,12,T01#",
    "K3\tK3,t8,n/a,T01#K3,t9,5,T01#K3,t10,7,T01#K3,t11,9,T01#",
]


def _raw(spark):
    rows = [(line, "hist/part-0", 100 * i) for i, line in enumerate(LINES)]
    return spark.createDataFrame(rows, "line string, src_file string, byte_offset bigint")


def test_packed_card_sequence(spark):
    got = sorted(
        (r.byte_offset, r.seq, r.txn_id, r.terminal_id)
        for r in history.packed_card_sequence_table(_raw(spark)).collect()
    )
    # K1: 't4' is too short; T01 first, then T02 by amount from largest, NaN first.
    # K2: two records only, so it does not pass. K3: the unparsable amount comes last.
    assert got == [
        (0, 1, "t2", "T01"),
        (0, 2, "t5", "T02"),
        (0, 3, "t1", "T02"),
        (0, 4, "t3", "T02"),
        (200, 1, "t11", "T01"),
        (200, 2, "t10", "T01"),
        (200, 3, "t9", "T01"),
        (200, 4, "t8", "T01"),
    ]


def test_packed_history_checks(spark):
    got = {r.byte_offset: r for r in history.packed_history_checks(_raw(spark)).collect()}
    k1 = got[0]
    assert (k1.card_id, k1.n_records, k1.n_extra_hash, k1.n_short, k1.n_foreign, k1.passes) == ("K1", 5, 1, 1, 1, True)
    assert (got[100].n_records, got[100].passes) == (2, False)
    assert (got[200].n_records, got[200].n_short, got[200].passes) == (4, 0, True)


def test_unpack_and_read_key_values(spark):
    pieces = [(r.piece_no, r.record) for r in history.unpack_stored_records(_raw(spark)).collect() if r.byte_offset == 0]
    assert [p for p, _ in sorted(pieces)] == [1, 2, 3, 4, 5]
    assert sorted(pieces)[3][1] == "x1,t4"
    kv = {r.byte_offset: (r.key, r.value) for r in history.read_key_values_table(_raw(spark)).collect()}
    assert kv[100] == ("K2", "K2,t6,11,T01#K2,t7,12,T01#")


def test_upsert_merges_old_and_new(spark):
    from conftest import lines_df

    new = lines_df(spark, ["K2,t12,30,T01", "K9,t13,10,T01", "K9,t14,9,T01"])
    got = {r.card_id: r for r in history.upsert_card_history(_raw(spark), new).collect()}
    assert (got["K2"].n_old, got["K2"].n_new) == (2, 1)
    assert got["K2"].records == sorted(["K2,t6,11,T01", "K2,t7,12,T01", "K2,t12,30,T01"])
    assert (got["K9"].n_old, got["K9"].n_new, got["K9"].records) == (0, 1, ["K9,t13,10,T01"])
    assert got["K1"].n_new == 0 and got["K1"].n_old == 5


def test_merged_history_sizes(spark):
    from conftest import lines_df

    new = lines_df(spark, ["K2,t12,30,T01"])
    sizes = {r.card_id: r.packed_bytes for r in history.merged_history_sizes(_raw(spark), new).collect()}
    assert sizes["K2"] == len("K2,t6,11,T01#K2,t7,12,T01#K2,t12,30,T01#")
