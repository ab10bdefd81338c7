"""Quality rules: fixed limits, then robust multivariate outliers per language and source.

Each document gives a vector of transformed text statistics. Minimum covariance
determinant (MCD) estimates of the vectors' centre and spread, which outliers
cannot pull, are made per language and source (small groups use their language's,
or that of all documents); documents too far away in Mahalanobis distance are
rejected. Every document takes part in the estimates: a group is dealt into
blocks of about a thousand rows, each block gets an MCD fit of its own, and the
fits are averaged, so no task sees a whole large source.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm.bytetext import Block, RangeHashes, mix, text_blocks, words_of
from ledgerflow.llm.staging import read_documents, stored

MIN_WORDS = 50
BLOCK_ROWS = 1000
MIN_GROUP_ROWS = 60
# A squared distance that normal vectors exceed once in a thousand times: the chi-square quantile for six statistics.
CUTOFF = 22.458

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
OTHERS = ["n_upper", "n_marks", "n_lines"]
_SYMBOLS = np.isin(np.arange(256), np.frombuffer(b"#*$%&|<>", np.uint8))
_UPPER = np.isin(np.arange(256), np.arange(65, 91))
_MARKS = np.isin(np.arange(256), np.frombuffer(b"!?.,;:|", np.uint8))
# The least spread that a statistic is given: constant ones would reject any change.
_LEAST_SPREAD = np.array([0.08, 0.06, 0.08, 0.10, 0.10, 0.08])
DIMENSIONS = len(_LEAST_SPREAD)


def _repeated(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Flags of values found twice or more, and of all but one row of each value."""
    order = np.argsort(keys, kind="stable")
    ranked = keys[order]
    same = np.zeros(len(keys) + 1, dtype=bool)
    same[1:-1] = ranked[1:] == ranked[:-1]
    twice, later = np.zeros(len(keys), dtype=bool), np.zeros(len(keys), dtype=bool)
    twice[order] = same[1:] | same[:-1]
    later[order] = same[:-1]
    return twice, later


def text_statistics(block: Block) -> dict[str, np.ndarray]:
    """Counts per row: words, their characters, symbols, repeated lines and words, and others."""
    data, bounds, words = block.data, block.bounds, words_of(block)

    def per_row(flags: np.ndarray, edges: np.ndarray = bounds) -> np.ndarray:
        return np.diff(np.concatenate(([0], np.cumsum(flags, dtype=np.int64)))[edges])

    hashes = RangeHashes(data)
    solid = np.zeros(len(data) + 1, dtype=np.int64)
    np.add.at(solid, words.starts, 1)
    np.subtract.at(solid, words.ends, 1)
    in_word = np.cumsum(solid)[:-1] > 0

    breaks = np.flatnonzero(data == 10)
    starts = np.unique(np.concatenate((bounds[:-1], breaks + 1)))
    starts = starts[starts < len(data)]
    ends = np.append(starts[1:], len(data))
    ends = np.where((ends > starts) & (data[ends - 1] == 10), ends - 1, ends) if len(ends) else ends
    filled = np.searchsorted(words.starts, ends) > np.searchsorted(words.starts, starts)
    starts, ends = starts[filled], ends[filled]
    line_row = np.searchsorted(bounds, starts, side="right") - 1
    _, later = _repeated(mix(hashes.of(starts, ends) + line_row.astype(np.uint64)))
    row_lines = np.searchsorted(starts, bounds)

    own = hashes.of(words.starts, words.ends)
    word_row = np.searchsorted(bounds, words.starts, side="right") - 1
    covered = np.zeros(len(own), dtype=bool)
    if len(own) >= 3:
        step = np.uint64(0x9E3779B97F4A7C15)
        windows = mix((own[:-2] * step + own[1:-1]) * step + own[2:] + word_row[2:].astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93))
        inside = np.flatnonzero(word_row[2:] == word_row[:-2])
        hit = inside[_repeated(windows[inside])[0]]
        for place in range(3):
            covered[hit + place] = True
    return {
        "n_words": np.diff(words.row_bounds),
        "word_chars": per_row(in_word & ((data & 0xC0) != 0x80)),
        "n_symbols": per_row(_SYMBOLS[data]),
        "n_dup_lines": per_row(later, row_lines),
        "n_repeat_words": per_row(covered, words.row_bounds),
        "n_upper": per_row(_UPPER[data]),
        "n_marks": per_row(_MARKS[data]),
        "n_lines": np.diff(row_lines),
    }


def statistic_vectors(s: dict[str, np.ndarray]) -> np.ndarray:
    """Transformed statistics whose spread is about even over clean texts of any length."""
    words, chars = np.maximum(s["n_words"], 1), np.maximum(s["word_chars"], 1)

    def share(part: np.ndarray, whole: np.ndarray) -> np.ndarray:
        return np.arcsin(np.sqrt(np.clip(part / np.maximum(whole, 1), 0, 1)))

    return np.column_stack(
        [
            np.log(chars / words),
            share(s["n_symbols"], chars),
            share(s["n_upper"], chars),
            share(s["n_dup_lines"], s["n_lines"]),
            share(s["n_repeat_words"], words),
            share(s["n_marks"], chars),
        ]
    )


def document_statistics(docs: DataFrame) -> DataFrame:
    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, lang string, source string, " + ", ".join(f"{c} long" for c in COUNTS) + ", vector array<double>"

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch.column(3)):
                found = text_statistics(block)
                keys = [batch.column(i).slice(block.first_row, block.rows) for i in range(3)]
                vectors = pa.array(list(statistic_vectors(found)), pa.list_(pa.float64()))
                counts = [pa.array(found[c].astype(np.int64)) for c in COUNTS]
                yield pa.RecordBatch.from_arrays([*keys, *counts, vectors], names=["doc_id", "lang", "source", *COUNTS, "vector"])

    columns = ["doc_id", F.col("lang").cast("string"), F.col("source").cast("string"), "text"]
    return docs.select(*columns).mapInArrow(measure, schema)


def minimum_covariance_determinant(rows: np.ndarray, keep: float = 0.75, starts: int = 8, steps: int = 12) -> tuple[np.ndarray, np.ndarray]:
    """Centre and covariance of the ``keep`` share of rows with the smallest covariance determinant.

    Concentration steps from several starts: fit, keep the nearest rows, refit.
    The covariance is scaled to fit the middle of the distances, as for normal rows.
    """
    count, width = rows.shape
    wanted = max(int(keep * count), min(count, width + 1))
    floor = np.diag(_LEAST_SPREAD[:width] ** 2)
    random = np.random.default_rng(count)
    median = np.median(rows, axis=0)
    spread = np.median(np.abs(rows - median), axis=0) * 1.4826 + np.sqrt(np.diag(floor))
    first = [np.argsort((((rows - median) / spread) ** 2).sum(axis=1))[:wanted]]
    first += [random.choice(count, min(count, 2 * width + 2), replace=False) for _ in range(starts)]
    best = None
    for chosen in first:
        previous = np.inf
        for _ in range(steps):
            centre = rows[chosen].mean(axis=0)
            spread = np.cov(rows[chosen].T, bias=True) + floor
            distance = np.einsum("ij,jk,ik->i", rows - centre, np.linalg.inv(spread), rows - centre)
            chosen = np.argpartition(distance, wanted - 1)[:wanted]
            volume = np.linalg.slogdet(spread)[1]
            if volume >= previous - 1e-9:
                break
            previous = volume
        if best is None or volume < best[0]:
            best = volume, centre, spread, distance
    _, centre, spread, distance = best
    typical = width * (1 - 2 / (9 * width)) ** 3  # median of a chi-square variable
    return centre, spread * max(1.0, float(np.median(distance)) / typical)


def robust_fits(vectors: DataFrame) -> DataFrame:
    """``centre`` and inverse covariance ``precision`` (row by row) per ``group``, from ``doc_id, group, group_rows, vector``."""
    names = [f"m{i}" for i in range(DIMENSIONS)] + [f"v{i}" for i in range(DIMENSIONS**2)]
    blocks = F.greatest(F.lit(1), F.floor(F.col("group_rows") / BLOCK_ROWS))
    dealt = vectors.select("group", F.pmod(F.xxhash64("doc_id"), blocks).alias("block"), "vector")

    def fit(block: pd.DataFrame) -> pd.DataFrame:
        centre, spread = minimum_covariance_determinant(np.stack(block["vector"].to_numpy()))
        return pd.DataFrame([[block["group"].iloc[0], *centre, *spread.ravel()]], columns=["group", *names])

    def invert(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for fits in batches:
            spreads = fits[names[DIMENSIONS:]].to_numpy().reshape(-1, DIMENSIONS, DIMENSIONS)
            yield pd.DataFrame(
                {
                    "group": fits["group"],
                    "centre": list(fits[names[:DIMENSIONS]].to_numpy()),
                    "precision": list(np.linalg.inv(spreads).reshape(-1, DIMENSIONS**2)),
                }
            )

    fits = dealt.groupBy("group", "block").applyInPandas(fit, "group string, " + ", ".join(f"{n} double" for n in names))
    means = fits.groupBy("group").agg(*(F.avg(n).alias(n) for n in names))
    return means.mapInPandas(invert, "group string, centre array<double>, precision array<double>")


def fit_groups(usable: DataFrame) -> DataFrame:
    """Per ``own_group`` of language and source: ``fit_group``, whose estimate judges it, and the groups ``fed`` by its rows.

    Estimates of a language, or of all documents, are made from all their rows, but only where a small group needs them.
    """
    sizes = usable.groupBy("own_group", F.to_json(F.struct("lang")).alias("language")).agg(F.count("*").alias("own_rows"))
    languages = sizes.groupBy("language").agg(F.sum("own_rows").alias("language_rows"), F.min("own_rows").alias("least_rows"))
    total = languages.agg(F.sum("language_rows").alias("all_rows"), F.min("language_rows").alias("least_language_rows"))
    sizes = sizes.join(languages, "language").crossJoin(F.broadcast(total))

    def group(name: Column, rows: str) -> Column:
        return F.struct(name.alias("group"), F.col(rows).alias("group_rows"))

    own, language, everything = F.col("own_group"), F.concat(F.lit("language "), "language"), F.lit("all")
    enough, language_enough = F.col("own_rows") >= MIN_GROUP_ROWS, F.col("language_rows") >= MIN_GROUP_ROWS
    fed = F.array(
        F.when(enough, group(own, "own_rows")),
        F.when(language_enough & (F.col("least_rows") < MIN_GROUP_ROWS), group(language, "language_rows")),
        F.when((F.col("all_rows") >= MIN_GROUP_ROWS) & (F.col("least_language_rows") < MIN_GROUP_ROWS), group(everything, "all_rows")),
    )
    return sizes.select("own_group", F.when(enough, own).when(language_enough, language).otherwise(everything).alias("fit_group"), F.array_compact(fed).alias("fed"))


def judge_quality(docs: DataFrame) -> DataFrame:
    """Counts per document, ``base_failed``, squared ``distance`` from its group, and ``kept``.

    Documents under 50 words, or with more than half of their words in repeated
    three-word windows, fail outright and are not used in the estimates.
    Languages and sources may be null (a group of their own). Groups with fewer
    than 60 usable documents are judged by the estimate of their whole language,
    or of all documents if the language has fewer as well. Only if the whole table
    has fewer are documents kept unjudged, with a null distance. Null texts count
    as empty.
    """
    stats = stored(document_statistics(docs), "statistics")
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    judged = stats.withColumns({"base_failed": failed, "own_group": F.to_json(F.struct("lang", "source"))})
    grouped = judged.join(fit_groups(judged.filter(~F.col("base_failed"))), "own_group", "left").drop("own_group")
    usable = grouped.filter(~F.col("base_failed")).select("doc_id", "vector", F.inline("fed"))
    fits = robust_fits(usable)
    gaps = [F.col("vector")[i] - F.col("centre")[i] for i in range(DIMENSIONS)]
    distance = sum(gaps[i] * gaps[j] * F.col("precision")[i * DIMENSIONS + j] for i in range(DIMENSIONS) for j in range(DIMENSIONS))
    measured = grouped.join(fits, F.col("fit_group") == F.col("group"), "left").withColumn("distance", distance)
    kept = ~F.col("base_failed") & F.coalesce(F.col("distance") <= CUTOFF, F.lit(True))
    return measured.withColumn("kept", kept).select("doc_id", *COUNTS, "base_failed", "kept", "distance")


def judged_documents_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quality verdict on every document."""
    return judge_quality(read_documents(spark, tables_dir))
