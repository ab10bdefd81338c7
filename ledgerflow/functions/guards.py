"""Failing a job from inside a lazy plan.

A guard raises while a row is evaluated. It must sit in the same expression
as the predicate or value that needs the checked field, so that neither column
pruning nor inferred null filters can drop it, and so that it runs only for
rows that reach that point of the plan (after a size gate, say).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def fail_with(message: Column | str, line: Column | str = "line") -> Column:
    """An expression that fails the job with ``<message>: <line>``."""
    text = F.lit(message) if isinstance(message, str) else message
    return F.raise_error(F.concat(text, F.lit(": "), _col(line)))


def fail_if(condition: Column, message: Column | str, otherwise: Column, line: Column | str = "line") -> Column:
    """``otherwise``, except that a row meeting ``condition`` fails the job naming its line."""
    return F.when(condition, fail_with(message, line)).otherwise(otherwise)
