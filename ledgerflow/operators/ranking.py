"""Row numbering and group counts within groups, safe for very large groups.

``row_number()`` over ``Window.partitionBy(keys)`` sends every row of a group
to one task. When one card holds a large share of all rows, that task sorts
the share alone. The operators here therefore route each group by its size:

* :func:`find_hot_groups` runs one aggregate over a row sample and keeps the
  groups whose share of the sample says they exceed ``hot_rows`` rows - at
  most ``max_groups`` of them, the largest - as a small table: its size is
  bounded, so it is broadcast. Routing only decides which path numbers a
  group; both paths are exact, so a sampling miss costs time, never rows.
* Other groups are bounded by ``hot_rows``: a window per group is fine, and
  counting and numbering windows on the same keys share one shuffle.
* Hot groups are split by the values they are ordered by: rows are counted per
  value, running sums over the values give each value the number of rows before
  it, and rows of one value are numbered among themselves. All of it is a plain
  plan: nothing is stored, and no job runs before the result is asked for.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import LongType

# Groups above this many rows are split over several tasks.
DEFAULT_HOT_ROWS = 1_000_000
# At most this many of the largest groups are treated as hot.
DEFAULT_MAX_HOT_GROUPS = 10_000
# Sampled rows expected from a group of ``hot_rows`` rows.
SAMPLED_ROWS_PER_HOT_GROUP = 1_000

_DETECT = "detect"
# Column marking rows of hot groups after with_group_rows (absent when none is hot).
HOT_FLAG = "__in_hot_group"


def _as_col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _key_condition(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> Column:
    condition = None
    for k in keys:
        term = left[k].eqNullSafe(right[f"__hot_{k}"])
        condition = term if condition is None else condition & term
    return condition


def _prefixed(hot: DataFrame, keys: Sequence[str]) -> DataFrame:
    return hot.select(*[F.col(k).alias(f"__hot_{k}") for k in keys], *[c for c in hot.columns if c not in keys])


def hot_sample_fraction(hot_rows: int) -> float:
    """Fraction of rows to sample so a group of ``hot_rows`` rows shows about
    ``SAMPLED_ROWS_PER_HOT_GROUP`` of them."""
    return min(1.0, SAMPLED_ROWS_PER_HOT_GROUP / max(hot_rows, 1))


def find_hot_groups(
    sample: DataFrame,
    keys: Sequence[str],
    hot_rows: int = DEFAULT_HOT_ROWS,
    fraction: float = 1.0,
    max_groups: int = DEFAULT_MAX_HOT_GROUPS,
) -> DataFrame | None:
    """The groups with more than ``hot_rows`` rows, as a table of keys with an
    estimate of their rows (``__est_rows``) and a lower bound of them
    (``__min_rows``, the rows seen in the sample), or None when there are none.
    Runs one job.

    ``sample`` holds about ``fraction`` of the rows (all of them by default).
    Below 1, a group counts as hot from half the sample expected of a group of
    ``hot_rows`` rows, so that true hot groups are not missed. The result holds
    at most ``max_groups`` rows (the largest groups), so it is safe to collect
    and broadcast. Groups beyond that stay on the window path, which is slower
    for them but still correct.
    """
    threshold = hot_rows * fraction / 2.0 if fraction < 1.0 else hot_rows
    sizes = sample.groupBy(*keys).agg(F.count(F.lit(1)).alias("__sampled_rows")).where(
        F.col("__sampled_rows") > threshold
    )
    top = sizes.orderBy(F.col("__sampled_rows").desc()).limit(max_groups)
    rows = top.select(
        *keys,
        (F.col("__sampled_rows") / F.lit(fraction)).cast("bigint").alias("__est_rows"),
        F.col("__sampled_rows").alias("__min_rows"),
    ).collect()
    if not rows:
        return None
    schema = sample.select(*keys).schema.add("__est_rows", LongType()).add("__min_rows", LongType())
    # A local table: reading it back runs no job.
    return sample.sparkSession.createDataFrame(pa.Table.from_pylist([r.asDict() for r in rows], schema=to_arrow_schema(schema)))


class HotKeySample(NamedTuple):
    """Where to look for hot groups: ``rows`` are about ``fraction`` of the
    input, and a group counts as hot above ``hot_rows`` rows. ``rows`` is None
    when the input is known to hold no group that large."""

    rows: DataFrame | None
    fraction: float
    hot_rows: int


def find_hot_keys(sample: HotKeySample, keys: Sequence[str], prepare=None) -> DataFrame | None:
    """:func:`find_hot_groups` over ``sample`` (its rows passed through ``prepare``
    first, when given); None without a job when the sample rules hot groups out."""
    if sample.rows is None:
        return None
    rows = prepare(sample.rows) if prepare is not None else sample.rows
    return find_hot_groups(rows, keys, sample.hot_rows, sample.fraction)


def sample_for_hot_groups(df: DataFrame, hot_rows: int = DEFAULT_HOT_ROWS, seed: int = 17) -> HotKeySample:
    """A row sample of ``df`` for :func:`find_hot_groups`."""
    fraction = hot_sample_fraction(hot_rows)
    if fraction >= 1.0:
        return HotKeySample(df, 1.0, hot_rows)
    return HotKeySample(df.sample(withReplacement=False, fraction=fraction, seed=seed), fraction, hot_rows)


def split_rows_by_hot(df: DataFrame, hot: DataFrame, route: Column, key: str) -> tuple[DataFrame, DataFrame]:
    """Rows of ordinary and of hot groups, routed by ``route`` (an expression of
    ``df`` equal to the hot table's ``key``) before anything else is computed,
    so each branch parses only its own rows. ``route`` must not be null."""
    small = F.broadcast(hot.select(F.col(key).alias("__route")))
    keyed = df.withColumn("__route", route)
    cold = keyed.join(small, "__route", "left_anti").drop("__route")
    hot_rows = keyed.join(small, "__route", "left_semi").drop("__route")
    return cold, hot_rows


def split_by_hot(df: DataFrame, hot: DataFrame | None, keys: Sequence[str]) -> tuple[DataFrame, DataFrame | None]:
    """Rows of ordinary groups, and rows of hot groups (None when there are none)."""
    if hot is None:
        return df, None
    small = F.broadcast(_prefixed(hot, keys))
    cold = df.join(small, _key_condition(df, small, keys), "left_anti")
    hot_rows = df.join(small, _key_condition(df, small, keys), "left_semi")
    return cold, hot_rows


def with_group_rows(
    df: DataFrame,
    keys: Sequence[str],
    name: str,
    hot: DataFrame | None,
    order: Sequence[Column | str] | None = None,
    at_least: int | None = None,
) -> DataFrame:
    """Attach each row's group size as ``name``; see :func:`count_split_groups`."""
    cold, hot_part = split_by_hot(df, hot, keys)
    return count_split_groups(cold, hot_part, keys, name, hot, order, at_least)


def count_split_groups(
    cold: DataFrame,
    hot_part: DataFrame | None,
    keys: Sequence[str],
    name: str,
    hot: DataFrame | None,
    order: Sequence[Column | str] | None = None,
    at_least: int | None = None,
) -> DataFrame:
    """Attach each row's group size as ``name``, given the rows of ordinary
    groups and those of hot groups.

    Ordinary groups count with a window (bounded groups). Given the ``order``
    that a later numbering window will use (after ``keys``), the count window
    sorts that way too, so the numbering needs neither a second shuffle nor a
    second sort.

    Hot groups are counted by an aggregate that combines map-side; its result
    has one row per hot group and is broadcast back. When the caller only
    compares the size with thresholds up to ``at_least`` and every hot group's
    sampled rows already exceed it, hot groups get that lower bound instead,
    which decides every such comparison and saves a pass over the rows.
    """
    spec = Window.partitionBy(*keys)
    if order:
        spec = spec.orderBy(*[_as_col(o) for o in order]).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    counted = cold.withColumn(name, F.count(F.lit(1)).over(spec))
    if hot_part is None:
        return counted
    # A constant flag per branch: a later split on it (see sequence_rows) is
    # folded by the optimizer, which prunes the other branch instead of
    # recomputing it.
    counted = counted.withColumn(HOT_FLAG, F.lit(False))
    sampled = [r[0] for r in hot.select("__min_rows").collect()] if at_least is not None and "__min_rows" in hot.columns else []
    if sampled and min(sampled) > at_least:
        sizes = hot.select(*keys, F.col("__min_rows").alias(name))
    else:
        sizes = hot_part.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))
    small = F.broadcast(_prefixed(sizes, keys))
    hot_counted = hot_part.join(small, _key_condition(hot_part, small, keys), "inner")
    hot_counted = hot_counted.drop(*[f"__hot_{k}" for k in keys]).withColumn(HOT_FLAG, F.lit(True))
    return counted.unionByName(hot_counted)


def sequence_rows(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    name: str = "seq",
    hot_rows: int = DEFAULT_HOT_ROWS,
    hot: DataFrame | None | str = _DETECT,
    hot_keys: Sequence[str] | None = None,
    values: Sequence[str] = (),
) -> DataFrame:
    """Add ``name``: 1..n within each ``keys`` group in ``order``, without gaps.

    ``values`` names the columns that ``order`` begins with, up to those that
    only break ties: a hot group is split where they change. Without them it
    stays in one piece, as do rows equal in all of them.

    ``hot`` is a table of hot groups from :func:`find_hot_groups`, keyed by
    ``hot_keys`` (a prefix of ``keys``, default all of them); by default it is
    found here. Rows equal in ``order`` are numbered among themselves in an
    unspecified order.
    """
    keys = list(keys)
    hot_keys = list(hot_keys) if hot_keys is not None else keys
    order = [_as_col(o) for o in order]
    original = [c for c in df.columns if c != HOT_FLAG]
    if isinstance(hot, str):
        hot = find_hot_keys(sample_for_hot_groups(df, hot_rows), hot_keys)
    if HOT_FLAG in df.columns:
        cold, hot_part = df.where(~F.col(HOT_FLAG)).drop(HOT_FLAG), df.where(F.col(HOT_FLAG)).drop(HOT_FLAG)
    else:
        cold, hot_part = split_by_hot(df, hot, hot_keys)
    numbered = cold.withColumn(name, F.row_number().over(Window.partitionBy(*keys).orderBy(*order)))
    if hot_part is None:
        return numbered
    hot_numbered = _number_by_value(hot_part.select(*original), keys, order, list(values), name)
    return numbered.select(*original, name).unionByName(hot_numbered.select(*original, name))


def _number_by_value(rows: DataFrame, keys: list[str], order: list[Column], values: list[str], name: str) -> DataFrame:
    """Number rows through the counts of their values; no task sorts a whole group."""
    split = [*keys, *values]
    number = F.row_number().over(Window.partitionBy(*split).orderBy(*order[len(values) :]))
    if not values:
        return rows.withColumn(name, number)
    earlier = Window.partitionBy(*keys).orderBy(*order[: len(values)]).rowsBetween(Window.unboundedPreceding, -1)
    counts = rows.groupBy(*split).agg(F.count(F.lit(1)).alias("__rows"))
    before = counts.withColumn("__before", F.coalesce(F.sum("__rows").over(earlier), F.lit(0))).drop("__rows")
    offsets = _prefixed(before, split)
    joined = rows.join(offsets, _key_condition(rows, offsets, split), "inner")
    return joined.withColumn(name, (F.col("__before") + number).cast("int"))
