"""Spark parsing against plain-Python versions of the same rules, on many
random lines made up for the test (commas, blanks, control characters,
number spellings, separators of every kind)."""

import math
import random
import re

import pytest

from conftest import lines_df
from ledgerflow.operators import records

AMOUNT = re.compile(r"[\x00-\x20]*[+-]?(?:(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?|NaN)[\x00-\x20]*")
PIECES = ["A", "7", ",", ",", ",", " ", "\t", "\x0b", "\x0c", "\x00", "10", "9.99", "1e1", ".5", "5.", "NaN", "-NaN",
          "n/a", "-", "+3", "1d", "inf", "é", "🌿", "　", " ", "#", "T01", "_", "\n", "\r"]


def random_lines(seed: int, count: int) -> list[str]:
    rng = random.Random(seed)
    lines = ["", ",", ",,,", "a,b,c,", "a,,c", " , ,"]
    for _ in range(count):
        lines.append("".join(rng.choice(PIECES) for _ in range(rng.randint(0, 12))).replace("\n", " ").replace("\r", " "))
    return lines


def python_fields(line: str) -> list[str]:
    fields = line.split(",")
    while len(fields) > 1 and fields[-1] == "":
        fields.pop()
    return fields


def python_amount(raw):
    if raw is None or not AMOUNT.fullmatch(raw):
        return None
    return float(raw.strip("".join(chr(c) for c in range(0x21))))


def same(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return (math.isnan(a) and math.isnan(b)) or a == b
    return a == b


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_parse_transactions_matches_python(spark, seed):
    lines = random_lines(seed, 400)
    got = {r.byte_offset: r for r in records.parse_transactions(lines_df(spark, lines)).collect()}
    for i, line in enumerate(lines):
        fields = python_fields(line)
        row = got[i]
        want = [fields[k] if k < len(fields) else None for k in range(4)]
        assert [row.card_id, row.txn_id, row.amount_raw, row.terminal_id] == want, line
        assert row.n_fields == len(fields), line
        assert same(row.amount, python_amount(want[2])), (line, row.amount)


@pytest.mark.parametrize("seed", [4, 5])
def test_tokens_match_python(spark, seed):
    lines = random_lines(seed, 400)
    got = {}
    for r in records.tokenize(lines_df(spark, lines).select("byte_offset", "line"), with_position=True).collect():
        got.setdefault(r.byte_offset, []).append((r.pos, r.word))
    for i, line in enumerate(lines):
        want = [w for w in re.split(r"[ \t\n\r\f]+", line) if w]
        assert [w for _, w in sorted(got.get(i, []))] == want, repr(line)


@pytest.mark.parametrize("seed", [6])
def test_tags_and_keys_match_python(spark, seed):
    lines = random_lines(seed, 400)
    got = {r.byte_offset: r for r in records.parse_tagged(lines_df(spark, lines).select("byte_offset", "line")).collect()}
    for i, line in enumerate(lines):
        if line == "":
            assert i not in got
            continue
        rest = line[1:]
        key, comma, payload = rest.partition(",")
        assert (got[i].tag, got[i].key, got[i].payload) == (line[0], key, payload if comma else None), repr(line)
