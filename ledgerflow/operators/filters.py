"""Row predicates of the card jobs, as columns and as thin filter wrappers.

The predicates are columns so that jobs can nest them inside one guarded CASE
(see :mod:`ledgerflow.functions.guards`).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions.guards import fail_if, fail_with
from ledgerflow.functions.text import trimmed_length

MIN_AMOUNT = 10.0
MIN_TERMINAL_LENGTH = 3
CREDIT_MIN_RECORD_LENGTH = 10
TRANSIT_MIN_RECORD_LENGTH = 5


def _as_col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def amount_at_least(minimum: float = MIN_AMOUNT, amount: Column | str = "amount") -> Column:
    """amount >= minimum; NaN does not pass; null when the amount is null.

    NaN is mapped below any minimum, which keeps a single reference to the
    amount in the expression: Catalyst inlines the parsing expression at every
    reference when it pushes a filter below the parse.
    """
    return F.nanvl(_as_col(amount), F.lit(float("-inf"))) >= F.lit(minimum)


def checked_amount(on_malformed: str = "fail") -> Column:
    """The parsed amount; a missing or unparsable one fails the job naming the line
    (``"fail"``) or stays null, so that no amount predicate passes (``"drop"``)."""
    if on_malformed == "drop":
        return F.col("amount")
    if on_malformed != "fail":
        raise ValueError("on_malformed must be 'fail' or 'drop'")
    return F.coalesce(F.col("amount"), fail_with(_malformed_message()).cast("double"))


def _malformed_message() -> Column:
    return F.when(amount_missing(), F.lit("missing amount field in line")).otherwise(F.lit("unparsable amount in line"))


def longer_than(length: int, line: str = "line") -> Column:
    """The line, trimmed of characters up to U+0020, has more than ``length`` characters."""
    return trimmed_length(line) > F.lit(length)


def valid_terminal(min_length: int = MIN_TERMINAL_LENGTH, terminal: str = "terminal_id") -> Column:
    """terminal_id has at least ``min_length`` characters ('_' and '' do not)."""
    return F.length(F.col(terminal)) >= F.lit(min_length)


def amount_missing() -> Column:
    """The line has no amount field (fewer than three fields)."""
    return F.col("amount_raw").isNull()


def amount_unparsable() -> Column:
    """The amount field is present but does not parse as a number."""
    return F.col("amount_raw").isNotNull() & F.col("amount").isNull()


def malformed_amount() -> Column:
    return F.col("amount").isNull()


def qualifies_credit(
    minimum: float = MIN_AMOUNT, record_length: int | None = CREDIT_MIN_RECORD_LENGTH, amount: Column | str = "amount"
) -> Column:
    """amount >= 10 (not NaN) and, if given, a trimmed line longer than ``record_length``.

    The amount test comes first, so a checked amount fails the job before the
    length test can exclude the row.
    """
    pred = amount_at_least(minimum, amount)
    if record_length is not None:
        pred = pred & longer_than(record_length)
    return pred


def guarded_amount(predicate: Column, on_malformed: str = "fail") -> Column:
    """``predicate`` for rows with a parsed amount.

    A missing or unparsable amount fails the job naming the line
    (``on_malformed="fail"``) or makes the row not pass (``"drop"``).
    """
    if on_malformed == "drop":
        return F.when(malformed_amount(), F.lit(False)).otherwise(predicate)
    if on_malformed != "fail":
        raise ValueError("on_malformed must be 'fail' or 'drop'")
    return fail_if(malformed_amount(), _malformed_message(), predicate)


def filter_min_amount(txns: DataFrame, minimum: float = MIN_AMOUNT, on_malformed: str = "fail") -> DataFrame:
    """Keep rows with amount >= minimum (NaN out); fail or drop on a malformed amount."""
    return txns.where(amount_at_least(minimum, checked_amount(on_malformed)))


def filter_record_length(df: DataFrame, longer_than_chars: int) -> DataFrame:
    """Keep rows whose trimmed line is longer than ``longer_than_chars``; the line stays untrimmed."""
    return df.where(longer_than(longer_than_chars))


def filter_source_tags(df: DataFrame, tags: Sequence[str] = ("1", "2")) -> DataFrame:
    """Keep records of the known feeds."""
    return df.where(F.col("tag").isin(*tags))


def filter_valid_terminal(txns: DataFrame, min_length: int = MIN_TERMINAL_LENGTH) -> DataFrame:
    """Drop rows whose terminal has fewer than ``min_length`` characters."""
    return txns.where(valid_terminal(min_length))


def transit_keeps(minimum: float = MIN_AMOUNT, min_length: int = MIN_TERMINAL_LENGTH) -> Column:
    """The lenient transit rule: an unparsable amount stays whatever its terminal;
    any other row needs a valid terminal and amount >= minimum, NaN passing."""
    a = F.col("amount")
    return a.isNull() | (valid_terminal(min_length) & ((a >= F.lit(minimum)) | F.isnan(a)))


def filter_lenient(txns: DataFrame, minimum: float = MIN_AMOUNT, min_length: int = MIN_TERMINAL_LENGTH) -> DataFrame:
    return txns.where(transit_keeps(minimum, min_length))


def malformed_amounts(txns: DataFrame) -> DataFrame:
    """Rows whose amount field is present but does not parse."""
    return txns.where(amount_unparsable())


__all__ = [
    "amount_at_least",
    "longer_than",
    "valid_terminal",
    "qualifies_credit",
    "guarded_amount",
    "checked_amount",
    "filter_min_amount",
    "filter_record_length",
    "filter_source_tags",
    "filter_valid_terminal",
    "transit_keeps",
    "filter_lenient",
    "malformed_amounts",
    "fail_if",
]
