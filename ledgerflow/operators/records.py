"""Parsing raw lines into typed columns, and the reverse.

Lines are split by position, the way the record sources write them: no
quoting, no escaping, no trimming. The raw line is always kept, since jobs
measure and emit it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions.fields import field, parse_amount, split_fields
from ledgerflow.functions.text import tokens

TRANSACTION_COLUMNS = ["card_id", "txn_id", "amount_raw", "amount", "terminal_id", "n_fields"]


def parse_transactions(df: DataFrame, line: str = "line") -> DataFrame:
    """Add the transaction fields of ``card,txn,amount,terminal[,...]`` lines.

    ``card_id``, ``txn_id``, ``amount_raw`` and ``terminal_id`` are fields 0 to 3
    as written, null when the line has fewer fields after trailing empty fields
    are dropped. ``amount`` is the parsed amount (NaN for 'NaN', null when the
    text does not parse). ``n_fields`` counts the fields. Never fails.

    The line is split once, and the typed row is produced by a one-row
    ``inline`` generator: filters on the parsed columns then stay above the
    parse, instead of being pushed below it with the split and the amount
    pattern copied into every reference.
    """
    carried = [c for c in df.columns if c not in TRANSACTION_COLUMNS]
    split = df.select(*carried, split_fields(line).alias("__fields"))
    fields = F.col("__fields")
    typed = F.struct(
        *[F.col(c) for c in carried],
        field(fields, 0).alias("card_id"),
        field(fields, 1).alias("txn_id"),
        field(fields, 2).alias("amount_raw"),
        parse_amount(field(fields, 2)).alias("amount"),
        field(fields, 3).alias("terminal_id"),
        F.size(fields).alias("n_fields"),
    )
    return split.select(F.inline(F.array(typed)))


def transaction_fields(df: DataFrame, line: str = "line", extra: Sequence[str] = ()) -> DataFrame:
    """Like :func:`parse_transactions`, selecting only the transaction columns,
    the line and ``extra`` columns."""
    return parse_transactions(df.select(line, *extra), line)


def tag_and_key(line: Column | str) -> tuple[Column, Column, Column]:
    """Tag (first character), key (up to the first comma) and payload (after it).

    The payload is null when the line has no comma after the tag.
    """
    line = F.col(line) if isinstance(line, str) else line
    rest = F.substr(line, F.lit(2))
    tag = F.substr(line, F.lit(1), F.lit(1))
    key = F.substring_index(rest, ",", 1)
    comma = F.instr(rest, ",")
    payload = F.when(comma > 0, F.substr(rest, comma + F.lit(1)))
    return tag, key, payload


def parse_tagged(df: DataFrame, line: str = "line", keep_empty: bool = False) -> DataFrame:
    """Add ``tag``, ``key`` and ``payload`` of ``<tag><key>[,<payload>]`` lines.

    Empty lines have no tag; they are dropped unless ``keep_empty`` (then their
    tag and key are '').
    """
    tag, key, payload = tag_and_key(line)
    out = df.withColumn("tag", tag).withColumn("key", key).withColumn("payload", payload)
    if not keep_empty:
        out = out.where(F.col(line) != "")
    return out


def tokenize(df: DataFrame, line: str = "line", with_position: bool = False) -> DataFrame:
    """One row per token occurrence, as ``word`` (and 1-based ``pos`` if asked).

    Other columns of ``df`` are carried along; the line itself is dropped.
    """
    carried = [c for c in df.columns if c != line]
    if with_position:
        exploded = df.select(*carried, F.posexplode(tokens(line)).alias("__pos0", "word"))
        return exploded.withColumn("pos", (F.col("__pos0") + 1).cast("int")).drop("__pos0")
    return df.select(*carried, F.explode(tokens(line)).alias("word"))


def record_pieces(value: Column | str, separator: str = "#") -> Column:
    """The non-empty pieces of a packed value split at ``separator``."""
    value = F.col(value) if isinstance(value, str) else value
    return F.filter(F.split(value, "\\Q" + separator + "\\E", -1), lambda p: p != F.lit(""))


def unpack_records(df: DataFrame, value: str = "value", separator: str = "#", name: str = "record") -> DataFrame:
    """One row per non-empty piece of ``value``, with its 1-based ``piece_no``."""
    carried = [c for c in df.columns if c != value]
    exploded = df.select(*carried, F.posexplode(record_pieces(value, separator)).alias("__pos0", name))
    return exploded.withColumn("piece_no", (F.col("__pos0") + 1).cast("int")).drop("__pos0")


def format_records(columns: Sequence[Column | str], sep: str = ",") -> Column:
    """Join fields into one output record; a null field is written as nothing."""
    cols = [F.col(c) if isinstance(c, str) else c for c in columns]
    return F.concat_ws(sep, *[F.coalesce(c.cast("string"), F.lit("")) for c in cols])
