"""Column expressions shared by the operators and jobs."""

from ledgerflow.functions.text import (
    CONTROL_AND_SPACE,
    TOKEN_SEPARATOR_CLASS,
    java_trim,
    trimmed_length,
    tokens,
)
from ledgerflow.functions.fields import (
    event_time,
    field,
    first_field,
    parse_amount,
    split_fields,
)
from ledgerflow.functions.guards import fail_if, fail_with

__all__ = [
    "event_time",
    "CONTROL_AND_SPACE",
    "TOKEN_SEPARATOR_CLASS",
    "java_trim",
    "trimmed_length",
    "tokens",
    "field",
    "first_field",
    "parse_amount",
    "split_fields",
    "fail_if",
    "fail_with",
]
