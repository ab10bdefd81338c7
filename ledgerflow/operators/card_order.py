"""The orders of the card jobs, as operators over typed transactions.

Each adds a 1-based counter that advances on every row (``row_number``, never
``rank``): rows equal in the ordering columns still get distinct numbers,
broken by ``txn_id`` and then the raw line so results are reproducible. Jobs
whose output leaves the line out break ties by ``txn_id`` alone (``ties=
("txn_id",)``): rows still tied are then alike in every output column, and
the line need not travel through the shuffle.
Terminal ids compare as text in code-point order ('T10' before 'T9').
All are built on :func:`ledgerflow.operators.ranking.sequence_rows`, which
splits very large cards over several tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.operators.ranking import _DETECT, DEFAULT_HOT_ROWS, sequence_rows

TIES = ("txn_id", "line")


def ties(columns: Sequence[str] = TIES) -> list[Column]:
    """Tie-breakers after the ordering columns: by default the transaction id, then the raw line."""
    return [F.col(c) for c in columns]


def ranked_amount() -> Column:
    """The amount for a largest-first order: NaN and unparsable amounts become null, which sorts last."""
    return F.nanvl(F.col("amount"), F.lit(None).cast("double"))


def within_card_order(tie: Sequence[str] = TIES) -> list[Column]:
    """Terminal ascending, then amount from largest (NaN first, unparsable last)."""
    return [F.col("terminal_id").asc(), F.col("amount").desc(), *ties(tie)]


def smallest_first_order(tie: Sequence[str] = TIES) -> list[Column]:
    """Amount ascending (NaN after numbers, unparsable last); used within a terminal."""
    return [F.col("amount").asc_nulls_last(), *ties(tie)]


RANKED_AMOUNT = "ranked_amount"


def with_ranked_amount(txns: DataFrame) -> DataFrame:
    """Add ``ranked_amount`` (amount, null for NaN or unparsable) once, so that every
    window ordering on it shares one sort."""
    return txns if RANKED_AMOUNT in txns.columns else txns.withColumn(RANKED_AMOUNT, ranked_amount())


def largest_first_order(tie: Sequence[str] = TIES) -> list[Column]:
    """``ranked_amount`` from largest, NaN and unparsable amounts last; used within a terminal.
    Needs the column from :func:`with_ranked_amount`."""
    return [F.col(RANKED_AMOUNT).desc_nulls_last(), *ties(tie)]


def position_order(tie: Sequence[str] = TIES) -> list[Column]:
    """Terminal ascending, then amount ascending (NaN after numbers, unparsable last)."""
    return [F.col("terminal_id").asc(), F.col("amount").asc_nulls_last(), *ties(tie)]


def per_terminal(order: list[Column]) -> list[Column]:
    """A within-terminal order as seen from the whole card: terminal first."""
    return [F.col("terminal_id").asc(), *order]


def number_within_card(
    txns: DataFrame, name: str = "seq", hot=_DETECT, hot_rows: int = DEFAULT_HOT_ROWS, tie: Sequence[str] = TIES
) -> DataFrame:
    """1..n per card, by terminal ascending, then amount from largest (NaN first, as the
    largest value; unparsable amounts last)."""
    order = within_card_order(tie)
    return sequence_rows(txns, ["card_id"], order, name, hot_rows=hot_rows, hot=hot, values=["terminal_id", "amount"])


def rank_smallest_first(
    txns: DataFrame, name: str = "seq", hot=_DETECT, hot_rows: int = DEFAULT_HOT_ROWS, tie: Sequence[str] = TIES
) -> DataFrame:
    """1..n per card and terminal, smallest amount first; NaN after numbers, unparsable amounts last."""
    return sequence_rows(
        txns,
        ["card_id", "terminal_id"],
        smallest_first_order(tie),
        name,
        hot_rows=hot_rows,
        hot=hot,
        hot_keys=["card_id"],
        values=["amount"],
    )


def rank_largest_first(
    txns: DataFrame, name: str = "seq", hot=_DETECT, hot_rows: int = DEFAULT_HOT_ROWS, tie: Sequence[str] = TIES
) -> DataFrame:
    """1..n per card and terminal, largest amount first; NaN and unparsable amounts last.
    Adds ``ranked_amount`` as well."""
    return sequence_rows(
        with_ranked_amount(txns),
        ["card_id", "terminal_id"],
        largest_first_order(tie),
        name,
        hot_rows=hot_rows,
        hot=hot,
        hot_keys=["card_id"],
        values=[RANKED_AMOUNT],
    )


def position_within_card(txns: DataFrame, name: str = "pos", hot=_DETECT, hot_rows: int = DEFAULT_HOT_ROWS) -> DataFrame:
    """1..n per card, by terminal ascending, then amount ascending (NaN after every number,
    unparsable amounts last)."""
    return sequence_rows(txns, ["card_id"], position_order(), name, hot_rows=hot_rows, hot=hot, values=["terminal_id", "amount"])


def sort_by_key(df: DataFrame, keys: Sequence[Column | str]) -> DataFrame:
    """A global order on ``keys`` (strings in byte order), for sinks that need
    sorted output. Range partitioning makes consecutive part files hold
    consecutive key ranges."""
    return df.orderBy(*keys)
