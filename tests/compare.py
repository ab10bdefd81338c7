"""Result comparison helpers for the tests: multiset equality with float tolerance."""

from __future__ import annotations

import datetime
import math

import duckdb

TABLES = ["credit_txn_log", "transit_tap_log", "feed_records", "text_corpus", "packed_history"]


def normalise(value):
    if isinstance(value, float):
        if math.isnan(value):
            return "NaN"
        return round(value, 6)
    if isinstance(value, (list, tuple)):
        return tuple(normalise(v) for v in value)
    if isinstance(value, dict):
        return tuple(sorted((k, normalise(v)) for k, v in value.items()))
    if hasattr(value, "asDict"):
        return normalise(tuple(value))
    if isinstance(value, datetime.datetime):
        return value.replace(tzinfo=None).isoformat()
    return value


def rows_of_spark(df):
    return sorted((normalise(tuple(r)) for r in df.collect()), key=repr)


def rows_of_duckdb(tables_dir: str, sql: str):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return sorted((normalise(tuple(r)) for r in con.execute(sql).fetchall()), key=repr)


def diff(left, right, limit: int = 5) -> str:
    from collections import Counter

    lc, rc = Counter(left), Counter(right)
    only_left = list((lc - rc).elements())[:limit]
    only_right = list((rc - lc).elements())[:limit]
    return f"only in spark ({sum((lc - rc).values())}): {only_left}\nonly in sql ({sum((rc - lc).values())}): {only_right}"
