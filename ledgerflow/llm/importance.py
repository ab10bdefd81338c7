"""Quality classifier by importance resampling.

Two generative models over hashed n-grams are compared: one of good text, one of
all raw text. A document's importance is the ratio of its probabilities under
the two. Documents are sampled without replacement in proportion to importance, by
Gumbel top-k: each log importance gets Gumbel noise, and the largest are taken.
As many are taken as importances, each at most one, add up to. Over a whole text
the log ratio outweighs the noise, so chance decides only where the models hardly do.

The n-grams are byte 4-grams, and 3-grams of word shapes: capitals, closing
marks, and whether the word was used a moment before.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm.bytetext import Block, text_blocks, word_hashes, words_of
from ledgerflow.llm.staging import read_documents, running_totals, stored

BUCKETS = 1 << 13
SHAPES = 1 << 12  # 16 shapes to the power of 3
RECENT_WORDS = 4
TOLERANCE = 0.05
TARGET_DOCUMENTS = 20_000


def ngram_features(block: Block) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Bucket numbers of a block's n-grams and each row's bounds among them, per kind of n-gram."""
    data, bounds = block.data, block.bounds
    grams = np.zeros(max(len(data) - 3, 0), dtype=np.uint32)
    for place in range(4):
        grams |= data[place : place + len(grams)].astype(np.uint32) << np.uint32(8 * place)
    grams *= np.uint32(2654435761)
    grams >>= np.uint32(19)
    yield grams.astype(np.uint16), np.minimum(bounds, len(grams))
    del grams
    words = words_of(block)
    if not len(words.starts):
        yield np.zeros(0, np.int64), words.row_bounds
        return
    hashes = word_hashes(data, words)
    recent = np.zeros(len(hashes), dtype=bool)
    for lag in range(1, RECENT_WORDS + 1):
        recent[lag:] |= hashes[lag:] == hashes[:-lag]
    second = data[np.minimum(words.starts + 1, words.ends - 1)]
    last = data[words.ends - 1]
    capitals = (second >= 65) & (second <= 90)
    odd = np.isin(last, np.frombuffer(b"!#$%&*<>|=+~^", np.uint8))
    marks = np.isin(last, np.frombuffer(b".,;:?", np.uint8))
    shape = recent.astype(np.int64) | capitals.astype(np.int64) << 1 | odd.astype(np.int64) << 2 | marks.astype(np.int64) << 3
    grams = BUCKETS + (shape[:-2] | shape[1:-1] << 4 | shape[2:] << 8)
    yield grams, np.minimum(words.row_bounds, len(grams))


def ngram_counts(docs: DataFrame) -> np.ndarray:
    """How often each bucket occurs in all of ``docs``. Only one number per bucket leaves the tasks' sums."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(BUCKETS + SHAPES, dtype=np.int64)
        for batch in batches:
            for block in text_blocks(batch.column(0)):
                for grams, _ in ngram_features(block):
                    totals += np.bincount(grams, minlength=len(totals))
        seen = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(totals[seen])], names=["bucket", "n"])

    counts = np.zeros(BUCKETS + SHAPES)
    for row in docs.select("text").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        counts[row["bucket"]] = row["n"]
    return counts


def importance_model(target: DataFrame, raw: DataFrame, smoothing: float = 50.0) -> np.ndarray:
    """Log ratio of each bucket's probability in ``target`` and in ``raw``, each kind of n-gram by itself.

    ``smoothing`` n-grams are added to the count in the target and to the count
    expected there, so buckets with little evidence say little.
    """
    ratios = []
    counts = ngram_counts(target), ngram_counts(raw)
    for part in (slice(0, BUCKETS), slice(BUCKETS, None)):
        expected = counts[1][part] * counts[0][part].sum() / max(counts[1][part].sum(), 1)
        ratios.append(np.log((counts[0][part] + smoothing) / (expected + smoothing)))
    return np.concatenate(ratios)


def log_importance(block: Block, ratios: np.ndarray) -> np.ndarray:
    """Each row's log importance. Rows without n-grams get 0.

    ``TOLERANCE`` per byte is forgiven: that much arises when the labelled texts
    happen to hold less of a language or topic than the whole table.
    """
    total = TOLERANCE * np.diff(block.bounds)
    for (grams, bounds), weight in zip(ngram_features(block), (0.25, 1.0), strict=True):
        sums = np.zeros(len(grams) + 1)
        np.take(ratios, grams, out=sums[1:], mode="clip")
        np.cumsum(sums, out=sums)
        total += weight * np.diff(sums[bounds])
    return total


def scored_documents(docs: DataFrame, ratios: np.ndarray, seed: int = 5) -> DataFrame:
    """``doc_id``, ``log_importance`` and ``gumbel_key`` (that with noise drawn from the row itself)."""
    kind = docs.schema["doc_id"].dataType.simpleString()

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch.column(1)):
                ids = batch.column(0).slice(block.first_row, block.rows)
                draws = batch.column(2).slice(block.first_row, block.rows)
                values = log_importance(block, ratios)
                yield pa.RecordBatch.from_arrays([ids, pa.array(values), draws], names=["doc_id", "log_importance", "draw"])

    rows = docs.select("doc_id", "text", F.xxhash64("doc_id", "text", F.lit(seed)).alias("draw"))
    scored = rows.mapInArrow(score, f"doc_id {kind}, log_importance double, draw long")
    uniform = (F.shiftrightunsigned("draw", 11) + 0.5) / float(1 << 53)
    return scored.withColumn("gumbel_key", F.col("log_importance") - F.log(-F.log(uniform))).drop("draw")


def sampling_threshold(scored: DataFrame) -> float:
    """The Gumbel key of the last document taken: as many are taken as importances, each at most one, add up to."""
    wanted = scored.agg(F.round(F.sum(F.exp(F.least("log_importance", F.lit(0.0))))).alias("n")).first()["n"]
    if not wanted:
        return float("inf")
    keys = scored.select("gumbel_key", F.lit(1).cast("long").alias("one"))
    ranked = running_totals(keys, [F.col("gumbel_key").desc()], "one", "gumbel")
    return ranked.filter(F.col("before") == int(wanted) - 1).first()["gumbel_key"]


def good_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Documents whose label says good quality: the target text. Documents labelled twice count once.

    At most ``TARGET_DOCUMENTS`` are learned from, chosen by hash: their ids are
    few enough to be sent to every task, so no text moves.
    """
    good = labels.filter((F.col("quality") == 1) & F.col("doc_id").isNotNull()).select("doc_id").distinct()
    some = good.orderBy(F.xxhash64("doc_id"), "doc_id").limit(TARGET_DOCUMENTS)
    return docs.select("doc_id", "text").join(F.broadcast(some), "doc_id", "left_semi")


def resample(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that the resample takes, with all their columns.

    Null and empty texts have importance 1 and are drawn like others. Equal rows are taken or left together. Without labelled target
    text nothing is rejected.
    """
    target = good_documents(docs, labels)
    if target.isEmpty():
        return docs
    ratios = importance_model(target, docs)
    threshold = sampling_threshold(scored_documents(docs, ratios))
    uniform = (F.shiftrightunsigned(F.xxhash64("doc_id", "text", F.lit(5)), 11) + 0.5) / float(1 << 53)
    least = threshold + F.log(-F.log(uniform))  # the log importance that a row needs, given its noise
    place = len(docs.columns)

    def select(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            # Rows leave block by block, so that no second copy of the whole batch is held.
            for block in text_blocks(batch.column(batch.schema.get_field_index("text"))):
                rows = batch.slice(block.first_row, block.rows)
                kept = log_importance(block, ratios) >= rows.column(place).to_numpy(zero_copy_only=False) - 1e-9
                yield rows.select(range(place)).filter(pa.array(kept))

    return docs.select("*", least.alias("__least__")).mapInArrow(select, docs.schema)


def resampled_documents_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's log importance, and whether the resample takes it."""
    docs, labels = read_documents(spark, tables_dir), read_documents(spark, tables_dir, "labels")
    scored = stored(scored_documents(docs, importance_model(good_documents(docs, labels), docs)), "importance")
    kept = F.col("gumbel_key") >= sampling_threshold(scored)
    return scored.withColumn("kept", kept).drop("gumbel_key")
