"""Text outputs: key-value format, refusal of existing folders, global order, round trips."""

import glob
import os

import pytest

from conftest import lines_df
from ledgerflow.plans import catalog, history, landing
from ledgerflow.sources.text_files import read_key_values, read_text_files, write_key_values, write_text_files


def _folder_lines(path):
    out = []
    for part in sorted(glob.glob(os.path.join(path, "part-*"))):
        with open(part, encoding="utf-8") as fh:
            out.extend(fh.read().split("\n")[:-1])
    return out


def test_empty_value_leaves_a_trailing_tab(spark, scratch):
    df = lines_df(spark, ["1A,x", "2B,y"])
    path = os.path.join(scratch, "kv")
    write_key_values(df, path, "line", None)
    assert sorted(_folder_lines(path)) == ["1A,x\t", "2B,y\t"]
    with pytest.raises(Exception, match="already exists"):
        write_key_values(df, path, "line", None)
    assert sorted(_folder_lines(path)) == ["1A,x\t", "2B,y\t"]


def test_read_key_values_splits_at_first_tab(spark, scratch):
    path = os.path.join(scratch, "kv")
    os.makedirs(path)
    with open(os.path.join(path, "part-0"), "w", encoding="utf-8") as fh:
        fh.write("k1\ta\tb\nno tab\n\tv\n")
    got = sorted((r.key, r.value) for r in read_key_values(spark, path).collect())
    assert got == [("", "v"), ("k1", "a\tb"), ("no tab", None)]


def test_word_count_job_writes_in_byte_order(spark, data_dir, scratch):
    out = os.path.join(scratch, "wc")
    catalog.run_job(spark, "word_count", f"{data_dir}/sf0.001", out)
    lines = _folder_lines(out)
    words = [line.split("\t")[0] for line in lines]
    assert words == sorted(words, key=lambda w: w.encode("utf-8"))
    assert len(lines) > 100 and all(line.count("\t") >= 1 for line in lines)


def test_card_sequence_job_writes_sorted_records(spark, data_dir, scratch):
    out = os.path.join(scratch, "seq")
    catalog.run_job(spark, "card_sequence", f"{data_dir}/sf0.001", out)
    lines = _folder_lines(out)
    assert lines == sorted(lines, key=lambda s: s.encode("utf-8"))
    assert all(line.endswith("\t") and line.count(",") == 2 for line in lines)


def test_staged_card_sequence_keeps_both_folders_and_refuses_existing(spark, data_dir, scratch):
    from ledgerflow.plans.credit import card_sequence
    from ledgerflow.sources.tables import read_table
    from compare import rows_of_spark

    raw = read_table(spark, f"{data_dir}/sf0.001", "credit_txn_log")
    out = os.path.join(scratch, "hist")
    staged = history.staged_card_sequence(spark, raw, out)
    assert rows_of_spark(staged) == rows_of_spark(card_sequence(raw))
    assert os.path.isdir(out) and os.path.isdir(out + "_2")
    stored = _folder_lines(out)
    assert stored == sorted(stored) and all("\t" in s and s.endswith("#") for s in stored)
    with pytest.raises(FileExistsError):
        history.staged_card_sequence(spark, raw, out)


def test_read_lines_round_trip_keeps_every_character(spark, scratch):
    # Lines made up for the test, with tabs, form feeds and odd spaces.
    texts = ["  a\tb  ", "", "x\x0by\x0c", " z　", "last"]
    rows = [(t, "dir/one.txt", 10 * i) for i, t in enumerate(texts)] + [(t, "two.txt", i) for i, t in enumerate(texts[:2])]
    rows.append(rows[0])
    df = spark.createDataFrame(rows, "line string, src_file string, byte_offset bigint")
    got = sorted(tuple(r) for r in landing.store_and_scan_lines(spark, df, os.path.join(scratch, "text")).collect())
    want = sorted([("dir/one.txt", i + 1, t) for i, t in enumerate(texts)] + [("two.txt", i + 1, t) for i, t in enumerate(texts[:2])])
    assert got == want


def test_command_line_lists_and_runs_jobs(spark, data_dir, scratch, capsys):
    from ledgerflow.__main__ import main

    assert main(["--list"]) == 0
    listed = capsys.readouterr().out.split()
    assert "card_sequence" in listed and "staged_card_sequence" in listed and "unpaired_records" in listed
    out = os.path.join(scratch, "unpaired")
    assert main(["unpaired_records", f"{data_dir}/sf0.001", out, "--master", "local[2]"]) == 0
    lines = _folder_lines(out)
    assert lines and all(line.endswith("\t") for line in lines)
    keys = [line[1:].split(",")[0].rstrip("\t") for line in lines]
    assert keys == sorted(keys, key=lambda k: k.encode("utf-8"))


def test_jobs_run_over_plain_text_files(spark, scratch):
    from ledgerflow.__main__ import main

    folder = os.path.join(scratch, "in")
    os.makedirs(folder)
    # Payment lines made up for the test, split over two text files.
    with open(os.path.join(folder, "a.txt"), "w", encoding="utf-8") as fh:
        fh.write("A,t01,30,T01\nA,t02,10,T01\nA,t03,100,T01\n")
    with open(os.path.join(folder, "b.txt"), "w", encoding="utf-8") as fh:
        fh.write("A,t04,20,T02\nA,t05,9.99,T01\nB,t06,50,T01\n")
    out = os.path.join(scratch, "seq")
    assert main(["--text", "card_sequence", folder, out, "--master", "local[2]"]) == 0
    assert _folder_lines(out) == ["t01,A,2\t", "t02,A,3\t", "t03,A,1\t", "t04,A,4\t"]
    words_out = os.path.join(scratch, "wc")
    assert main(["--text", "word_count", folder, words_out, "--master", "local[2]"]) == 0
    assert len(_folder_lines(words_out)) == 6


def test_line_numbers_hold_across_file_splits(spark, scratch):

    folder = os.path.join(scratch, "split", "src_file=big.txt")
    os.makedirs(folder)
    # Numbered lines made up for the test, enough to span many scan splits.
    with open(os.path.join(folder, "part-0.txt"), "w", encoding="utf-8") as fh:
        fh.write("".join(f"line {i:06d} " + "x" * (i % 37) + "\n" for i in range(1, 20001)))
    previous = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", str(64 * 1024))
    try:
        scanned = read_text_files(spark, os.path.join(scratch, "split"), hot_rows=2000)
        got = [(r.line_no, r.line[5:11]) for r in scanned.orderBy("line_no").collect()]
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", previous)
    assert got == [(i, f"{i:06d}") for i in range(1, 20001)]


def test_carriage_returns_survive_stored_text(spark, scratch):
    # Lines made up for the test, with carriage returns inside and at the end.
    lines = ["a\rb,1", "c\r"]
    rows = spark.createDataFrame([(line, "f", n) for n, line in enumerate(lines)], "line string, src_file string, byte_offset bigint")
    write_text_files(rows, os.path.join(scratch, "lines"))
    back = read_text_files(spark, os.path.join(scratch, "lines")).orderBy("line_no").collect()
    assert [r.line for r in back] == lines
    write_key_values(rows, os.path.join(scratch, "pairs"), "src_file", "line")
    assert sorted(r.value for r in read_key_values(spark, os.path.join(scratch, "pairs")).collect()) == sorted(lines)


def test_lenient_jobs_run_over_dirty_text_files(spark, scratch):
    from ledgerflow.__main__ import main

    folder = os.path.join(scratch, "in")
    os.makedirs(folder)
    # Payment lines made up for the test, with a header, blank lines and faults.
    good = ["A,t01,30,T01", "A,t02,10,T01", "A,t03,100,T01", "A,t04,20,T02"]
    bad = ["card,txn,amount,terminal", "", "A,t05", "A,t06,ten,T01", "A,t0000007,50", "A,t08,60,_"]
    for name, lines in {"a.txt": [*bad, *good[:2]], "b.txt": good[2:]}.items():
        with open(os.path.join(folder, name), "w", encoding="utf-8") as fh:
            fh.write("".join(line + "\n" for line in lines))
    faults = [("", "missing_amount"), ("A,t05", "missing_amount"), ("A,t06,ten,T01", "bad_amount"), ("card,txn,amount,terminal", "bad_amount")]
    no_terminal = ("A,t0000007,50", "missing_terminal")

    def run(job):
        out = os.path.join(scratch, job)
        assert main(["--text", job, folder, out, "--master", "local[2]"]) == 0
        report = spark.read.parquet(out + "_report").select("line", "reason").collect()
        return _folder_lines(out), sorted(tuple(r) for r in report)

    ranked, dropped = run("credit_terminal_rank_lenient")
    assert ranked == ["t01,T01,A,2\t", "t02,T01,A,1\t", "t03,T01,A,3\t", "t04,T02,A,1\t"]
    assert dropped == sorted([*faults, no_terminal])
    sequence, dropped = run("card_sequence_lenient")
    assert len(sequence) == 4 and dropped == sorted([*faults, no_terminal])
    packed, dropped = run("card_history_lenient")
    assert packed == ["A\t" + "".join(line + "#" for line in sorted([*good, "A,t0000007,50", "A,t08,60,_"]))]
    assert dropped == sorted(faults)
