"""Mix sources to target weights by Pareto order sampling.

Each source gets a target share of all words. A source whose target exceeds its
size repeats all its documents a whole number of times; the rest is a
fixed-size sample without replacement: documents are ranked by random odds
divided by their inclusion odds, and taken in that order until the target is
reached. All steps are built-in Spark expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerflow.llm.staging import read_documents, running_totals

MAX_COPIES = 3
SEED = 17
FULL_WORDS = 100
WORD = r"[^\x20\x09-\x0D]+"


def source_targets(sizes: DataFrame, max_copies: int = MAX_COPIES) -> DataFrame:
    """``target`` words per source, from ``source, source_size``.

    Sources in code point order (null last) weigh 1, 2, 3, repeating, and share
    the total of all sizes. No target exceeds ``max_copies`` times its source;
    what is cut off is shared again by weight. All uncapped sources then have the
    same target per weight; it is found from running sums over the sources in the
    order in which they reach their caps. ``starts_at`` is the summed size of
    earlier sources.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    ranked = sizes.withColumns(
        {
            "place": F.row_number().over(by_name),
            "starts_at": F.sum("source_size").over(by_name.rowsBetween(Window.unboundedPreceding, -1)),
        }
    )
    weighted = ranked.withColumns(
        {
            "starts_at": F.coalesce("starts_at", F.lit(0)),
            "weight": (F.col("place") - 1) % 3 + 1,
            "cap": F.col("source_size") * max_copies,
        }
    )
    by_cap = Window.orderBy(F.col("cap") / F.col("weight"), "place")
    everything = Window.orderBy(F.lit(0)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    capped = F.coalesce(F.sum("cap").over(by_cap.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    left = F.sum("weight").over(by_cap.rowsBetween(0, Window.unboundedFollowing))
    levels = weighted.withColumn("level", (F.sum("source_size").over(everything) - capped) / left)
    reached = F.when(F.col("level") * F.col("weight") <= F.col("cap"), F.col("level"))
    level = F.coalesce(F.max(reached).over(everything), F.lit(float("inf")))
    return levels.withColumn("target", F.least(F.col("cap").cast("double"), F.col("weight") * level)).select(
        *sizes.columns, "place", "starts_at", "target"
    )


def full_length_preference() -> Column:
    """Chances rise with a document's size up to ``FULL_WORDS``, from half of those of longer ones: scraps teach little."""
    return 0.5 + F.least(F.col("size"), F.lit(FULL_WORDS)) / (2 * FULL_WORDS)


def mix_sources(docs: DataFrame, preference: Column | None = None) -> DataFrame:
    """Every document with ``size`` (words), its source's figures and the ``copies`` the mix takes.

    ``preference`` (of a row's columns and ``size``; default: :func:`full_length_preference`)
    multiplies a document's chance of being in the sampled part. Chances are
    scaled so that their words add up to what the source still needs, and stay
    below one. Null texts have size 0, null sources
    form a source of their own. Equal rows get equal chances and may differ in
    copies only where the cut falls between them. The same rows always give the
    same mix. An empty table gives no rows.
    """
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    sized = docs.withColumn("size", size).select(
        "doc_id",
        "source",
        "size",
        (full_length_preference() if preference is None else preference).cast("double").alias("preference"),
        F.xxhash64("doc_id", "text", F.lit(SEED)).alias("draw"),
    )
    preferred = F.sum(F.col("size") * F.col("preference")) / F.greatest(F.sum("size"), F.lit(1))
    sources = source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size"), preferred.alias("usual")))
    ratio = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    share = (F.col("ratio") - F.floor("ratio")) * F.col("preference") / F.greatest("usual", F.lit(1e-9))
    chance = F.least(F.greatest(share, F.lit(1e-9)), F.lit(1 - 1e-9))
    uniform = (F.shiftrightunsigned("draw", 11) + 0.5) / float(1 << 53)
    joined = (
        sized.withColumnRenamed("source", "own_source")
        .join(sources, F.col("own_source").eqNullSafe(F.col("source")))
        .withColumn("ratio", ratio)
        .withColumns({"chance": chance, "uniform": uniform})
        .withColumn("rank_key", F.col("uniform") / (1 - F.col("uniform")) * (1 - F.col("chance")) / F.col("chance"))
        .select("doc_id", "source", "size", "source_size", "target", "chance", "ratio", "starts_at", "place", "rank_key", "draw")
    )
    ordered = running_totals(joined, [F.col("place"), F.col("rank_key"), F.col("doc_id")], "size", "mix")
    rest = F.col("target") - F.floor("ratio") * F.col("source_size")
    taken = (F.col("before") - F.col("starts_at") + F.col("size") / 2 <= rest) & (F.col("ratio") > F.floor("ratio"))
    return ordered.withColumn("copies", F.floor("ratio") + taken.cast("long")).drop("place", "starts_at", "before", "ratio")


def repeat_to_mix(docs: DataFrame) -> DataFrame:
    """``docs`` with each row as often as the mix takes it, all columns unchanged.

    Rows equal in id and text share their copies evenly, rounded up.
    """
    copies = mix_sources(docs).groupBy("draw").agg(F.ceil(F.avg("copies")).cast("int").alias("copies")).filter("copies > 0")
    rows = docs.select(F.struct("*").alias("row"), F.xxhash64("doc_id", "text", F.lit(SEED)).alias("draw"))
    repeated = rows.join(copies, "draw").withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies"))))
    return repeated.select("row.*")


def mixed_documents_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, the words that the mix takes of it."""
    mixed = mix_sources(read_documents(spark, tables_dir))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "source")
