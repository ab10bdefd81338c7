"""Text expressions: trimming as the record sources define it, and tokens."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters removed by a record trim: every code point from U+0000 to U+0020.
CONTROL_AND_SPACE = "".join(chr(code) for code in range(0x21))

# Token separators of the word jobs: space, tab, line feed, carriage return and
# form feed. Vertical tab, U+00A0 and U+3000 are ordinary token characters.
TOKEN_SEPARATOR_CLASS = "[ \\t\\n\\r\\f]"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def java_trim(c: Column | str) -> Column:
    """Remove characters U+0000..U+0020 at both ends (not only spaces)."""
    return F.btrim(_col(c), F.lit(CONTROL_AND_SPACE))


def trimmed_length(c: Column | str) -> Column:
    """Length in characters of the trimmed text."""
    return F.length(java_trim(c))


# A token: a maximal run of characters other than the separators.
TOKEN_PATTERN = "[^ \\t\\n\\r\\f]+"


def tokens(c: Column | str) -> Column:
    """Array of the maximal runs of non-separator characters, in line order."""
    return F.regexp_extract_all(_col(c), F.lit(TOKEN_PATTERN), 0)
