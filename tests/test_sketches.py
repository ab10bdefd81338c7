"""Approximate jobs stay within their stated error against exact counts."""

import math

import pytest

from ledgerflow.functions.fields import first_field
from ledgerflow.operators.records import tokenize
from ledgerflow.plans import credit, words
from ledgerflow.sources.tables import read_table


@pytest.fixture(scope="module", params=["sf0.001", "sf0.01"])
def tables(request, data_dir):
    return f"{data_dir}/{request.param}"


def test_heavy_words(spark, tables):
    text = read_table(spark, tables, "text_corpus")
    exact = {r.word: r.n for r in words.word_count(text).collect()}
    total = sum(exact.values())
    got = {r.word: r.n_est for r in words.approx_heavy_words(text).collect()}
    for word, n in exact.items():
        if n >= 0.001 * total:
            assert word in got
    for word, est in got.items():
        assert exact[word] >= 0.0005 * total
        assert abs(est - exact[word]) <= 0.0005 * total


def test_hot_cards(spark, tables):
    raw = read_table(spark, tables, "credit_txn_log")
    exact = {r[0]: r[1] for r in raw.groupBy(first_field("line")).count().collect()}
    total = sum(exact.values())
    got = {r.card_id: r.n_est for r in credit.approx_hot_cards(raw).collect()}
    assert "6299000000000001" in got
    for card, n in exact.items():
        if n >= 0.01 * total:
            assert card in got
    for card, est in got.items():
        assert exact[card] >= 0.005 * total
        assert abs(est - exact[card]) <= 0.005 * total


def test_distinct_words(spark, tables):
    text = read_table(spark, tables, "text_corpus")
    tok = tokenize(text.select("line"))
    exact_distinct = tok.select("word").distinct().count()
    row = words.approx_distinct_words(text).first()
    assert row.n_tokens == tok.count()
    assert abs(row.n_distinct_est - exact_distinct) <= 0.02 * exact_distinct


def test_an_empty_table_has_no_words(spark):
    from conftest import lines_df
    from ledgerflow.plans import words

    assert [float(v) for v in words.approx_distinct_words(lines_df(spark, [])).first()] == [0.0, 0.0]
