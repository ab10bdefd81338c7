"""Journeys of transit cards: taps that follow each other closely.

A card's taps are cut at gaps of more than two hours. Taps are first totalled by
card and second, then joined into stretches within each day, so no task meets more
than a day's seconds of one card, however often it taps. A day's stretches are
few; where one begins soon after the last tap of the stretch before it, both are
the same journey.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerflow.functions.fields import event_time, field, split_fields
from ledgerflow.operators.filters import valid_terminal
from ledgerflow.operators.records import transaction_fields
from ledgerflow.sources.tables import read_table

GAP = "2 hours"


def _joined(parts: DataFrame, keys: list[str], gap: str) -> DataFrame:
    """Join the rows of each ``keys`` group that follow the row before them within ``gap``."""
    in_time = Window.partitionBy(*keys).orderBy("started_at")
    begins = F.col("started_at") > F.lag("ended_at").over(in_time) + F.expr(f"interval {gap}")
    numbered = parts.withColumn("__begins", F.coalesce(begins, F.lit(False)).cast("int"))
    numbered = numbered.withColumn("__journey", F.sum("__begins").over(in_time))
    return numbered.groupBy(*keys, "__journey").agg(*_totals()).drop("__journey")


def _totals() -> list[Column]:
    return [
        F.min("started_at").alias("started_at"),
        F.max("ended_at").alias("ended_at"),
        F.min_by("origin", "started_at").alias("origin"),
        F.max_by("destination", "ended_at").alias("destination"),
        F.sum("n_taps").alias("n_taps"),
        F.sum("fare").alias("fare"),
    ]


def transit_journeys(raw: DataFrame, gap: str = GAP) -> DataFrame:
    """Per journey: card, first and last tap time, where it began and ended, its taps and fare.

    Equal lines are one tap. Lines without a valid time or terminal are no taps;
    amounts that are missing, unparsable or NaN cost nothing.
    """
    time = event_time(field(split_fields("line"), 4)).alias("at")
    taps = transaction_fields(raw.select("line").distinct()).where(valid_terminal())
    timed = taps.select("card_id", "terminal_id", F.nanvl("amount", F.lit(0.0)).alias("amount"), time).where("at is not null")
    seconds = timed.groupBy("card_id", "at").agg(
        F.min("terminal_id").alias("origin"),
        F.max("terminal_id").alias("destination"),
        F.count(F.lit(1)).alias("n_taps"),
        F.coalesce(F.sum("amount"), F.lit(0.0)).alias("fare"),
    )
    moments = seconds.withColumns({"started_at": F.col("at"), "ended_at": F.col("at"), "__day": F.to_date("at")})
    stretches = _joined(moments.drop("at"), ["card_id", "__day"], gap)
    return _joined(stretches.drop("__day"), ["card_id"], gap).select(
        "card_id", "started_at", "ended_at", "origin", "destination", "n_taps", "fare"
    )


def transit_journeys_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return transit_journeys(read_table(spark, tables_dir, "transit_tap_log"))
