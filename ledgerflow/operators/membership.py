"""A filter of fixed size for large key sets, to drop most rows before a join shuffles them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# 2 MB. More keys than a few million fill the filter and let more rows pass; results stay the same.
FILTER_BITS = 1 << 24


def _places(key: str, bits: int) -> list[Column]:
    return [F.pmod(F.xxhash64(F.col(key), F.lit(seed)), F.lit(bits)) for seed in (1, 2)]


def keep_likely_members(df: DataFrame, keys: DataFrame, key: str, bits: int = FILTER_BITS) -> DataFrame:
    """Rows of ``df`` whose ``key`` is among ``keys``, and a few others.

    A Bloom filter with two bits per key, built by aggregates as one row of
    ``bits / 64`` numbers and broadcast: its size does not depend on the number
    of keys. Follow it with an exact join.
    """
    words = keys.select(F.explode(F.array(*_places(key, bits))).alias("place"))
    words = words.groupBy(F.floor(F.col("place") / 64).alias("word")).agg(
        F.bit_or(F.expr("shiftleft(1L, cast(place % 64 as int))")).alias("set")
    )
    every = df.sparkSession.range(bits // 64).withColumnRenamed("id", "word").join(words, "word", "left")
    row = every.agg(F.sort_array(F.collect_list(F.struct("word", F.coalesce("set", F.lit(0)).alias("set")))).alias("all"))
    held = df.crossJoin(F.broadcast(row.select(F.col("all.set").alias("__filter"))))
    for place in _places(key, bits):
        word = F.get("__filter", F.floor(place / 64).cast("int"))
        held = held.where(F.getbit(word, (place % 64).cast("int")) == 1)
    return held.drop("__filter")
