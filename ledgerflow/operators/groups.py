"""Group-level steps: counts, packed concatenation, size gates and pairing.

Gates attach a group's size to its rows. Groups that are large (found from a
row sample, see :mod:`ledgerflow.operators.ranking`) are counted by an
aggregate that combines map-side and is broadcast back; all other groups are
bounded in size and counted with a window, one shuffle on the keys.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.operators.ranking import (
    DEFAULT_HOT_ROWS,
    HOT_FLAG,
    HotKeySample,
    find_hot_keys,
    sample_for_hot_groups,
    with_group_rows,
)


def count_by_key(df: DataFrame, keys: Sequence[str], name: str = "n") -> DataFrame:
    """Rows per key, counted in a partial and a final aggregation."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def concat_by_key(
    df: DataFrame, keys: Sequence[str], column: str = "line", terminator: str = "#", name: str = "packed"
) -> DataFrame:
    """Each group's values in code-point order, each followed by ``terminator``.

    Repeated values are kept. The group's values are held as one value, so a
    group must fit in a task's memory; see ``card_history_sizes`` to find
    groups too large to pack.
    """
    return df.groupBy(*keys).agg(
        F.concat(F.array_join(F.sort_array(F.collect_list(column)), terminator), F.lit(terminator)).alias(name),
        F.count(F.lit(1)).alias("records"),
    )


def with_group_count(
    df: DataFrame,
    keys: Sequence[str],
    name: str,
    hot_rows: int = DEFAULT_HOT_ROWS,
    hot_sample: HotKeySample | None = None,
) -> DataFrame:
    """Attach, to every row, the number of rows of its group.

    Large groups are looked for in ``hot_sample`` (rows shaped like ``df``), by
    default a row sample of ``df``.
    """
    hot = find_hot_keys(hot_sample or sample_for_hot_groups(df, hot_rows), keys)
    counted = with_group_rows(df, keys, name, hot)
    return counted.drop(HOT_FLAG) if HOT_FLAG in counted.columns else counted


def filter_group_size(df: DataFrame, keys: Sequence[str], more_than: int, hot_rows: int = DEFAULT_HOT_ROWS) -> DataFrame:
    """Keep every row of the groups with more than ``more_than`` rows."""
    return with_group_count(df, keys, "__n", hot_rows).where(F.col("__n") > more_than).drop("__n")


def filter_unpaired(
    df: DataFrame,
    keys: Sequence[str],
    expected: int = 2,
    hot_rows: int = DEFAULT_HOT_ROWS,
    hot_sample: HotKeySample | None = None,
) -> DataFrame:
    """Keep every row, repeats included, of the groups whose size is not ``expected``."""
    counted = with_group_count(df, keys, "__n", hot_rows, hot_sample)
    return counted.where(F.col("__n") != expected).drop("__n")
