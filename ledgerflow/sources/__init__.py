"""Reading landing tables and plain text; writing key-value text."""

from ledgerflow.sources.tables import LANDING_SCHEMAS, hot_key_sample, read_table, sample_table, stream_table
from ledgerflow.sources.text_files import (
    read_key_values,
    read_lines,
    read_text_files,
    write_key_values,
    write_lines,
    write_text_files,
)

__all__ = [
    "LANDING_SCHEMAS",
    "hot_key_sample",
    "read_table",
    "sample_table",
    "stream_table",
    "read_key_values",
    "read_lines",
    "read_text_files",
    "write_key_values",
    "write_lines",
    "write_text_files",
]
