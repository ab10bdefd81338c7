"""Positional fields of comma-separated records and the amount grammar."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerflow.functions.text import java_trim

# An amount: optional sign, then either digits with an optional point (or a
# point and digits) and an optional exponent, or NaN; characters up to U+0020
# may surround it.
AMOUNT_PATTERN = r"^[\x00-\x20]*[+-]?(?:(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?|NaN)[\x00-\x20]*\z"


# An event time as the sources write it; the cast then rejects days that do not exist.
TIME_PATTERN = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def split_fields(line: Column | str) -> Column:
    """Split at every comma, with no quoting, and drop trailing empty fields.

    An empty line, or a line of commas only, keeps a single empty field.
    """
    return F.split(F.rtrim(_col(line), F.lit(",")), ",", -1)


def field(fields: Column, index: int) -> Column:
    """Field ``index`` (0-based) of a split record, null when the record is shorter."""
    return F.get(fields, index)


def first_field(line: Column | str) -> Column:
    """Text before the first comma (the whole line when there is none)."""
    return F.substring_index(_col(line), ",", 1)


def parse_amount(raw: Column | str) -> Column:
    """The amount text as a double; NaN for 'NaN'; null when it does not parse.

    The pattern decides what parses; the cast only converts text it accepted.
    """
    raw = _col(raw)
    return F.when(raw.rlike(AMOUNT_PATTERN), java_trim(raw).try_cast("double"))


def event_time(raw: Column | str) -> Column:
    """The text of a time field, blanks around it ignored, as a timestamp; null when it is not a valid time."""
    text = java_trim(_col(raw))
    return F.when(text.rlike(TIME_PATTERN), text.try_cast("timestamp_ntz"))
