"""Remove byte strings that repeat earlier text, keeping the first copy of each.

A byte goes if a string of ``length`` bytes over it also starts earlier, that is, if
the longest previous factor of that start has at least ``length`` bytes. The suffixes
of a whole corpus are never sorted at once; starts that can match meet in parts that
fit into a task:

1. Every ``length``-byte string holds one smallest hash of its short substrings,
   its anchor. Neighbouring strings mostly share it, so a text falls into runs of
   starts with one anchor each. Equal strings have equal anchors.
2. Runs whose bytes equal an earlier run's are removed whole.
3. Runs that share an anchor with different surroundings, the edges of repeated
   passages, meet in one task. It sorts their suffixes; the nearest suffixes on both
   sides that start earlier give each start's longest previous factor.
4. An anchor with more runs than a task takes is dealt over several. Each task removes
   what repeats within its share and passes on its first copies, under anchors of longer
   substrings, which tell more surroundings apart. They meet in the next round, until
   every group fits into one task. So no task ever sees all copies of a common passage.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerflow.llm.bytetext import BLOCK_BYTES, RangeHashes, mix, text_blocks
from ledgerflow.llm.staging import mark_listed, read_documents, stored

REPEAT_BYTES = 100
ANCHOR_BYTES = 24
SHARE_RUNS = 5000
_PLACE_BITS = np.uint64(23)


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of each ``width`` consecutive values."""
    reach = 1
    while reach * 2 <= width:
        values = np.minimum(values[:-reach], values[reach:])
        reach *= 2
    rest = width - reach
    return np.minimum(values[: len(values) - rest], values[rest:]) if rest else values


def anchored_runs(data: np.ndarray, bounds: np.ndarray, length: int, width: int = ANCHOR_BYTES, left_out: np.ndarray | None = None) -> tuple[np.ndarray, ...]:
    """``first`` and ``stop`` start of each run, its ``anchor`` hash and the hash of all its ``bytes``.

    Anchors are substrings of ``width`` bytes. Starts in ``left_out`` belong to no run.
    """
    empty = np.zeros(0, dtype=np.int64)
    if len(data) < length:
        return empty, empty, empty.astype(np.uint64), empty.astype(np.uint64)
    hashes = RangeHashes(data)
    places = np.arange(len(data) - width + 1)
    grams = hashes.of(places, places + width)
    ranked = (grams >> _PLACE_BITS << _PLACE_BITS) | places.astype(np.uint64)
    lowest = _sliding_minimum(ranked, length - width + 1)
    anchors = (lowest & np.uint64((1 << int(_PLACE_BITS)) - 1)).astype(np.int64)
    inside = np.zeros(len(data) + 1, dtype=np.int32)
    long_enough = np.diff(bounds) >= length
    np.add.at(inside, bounds[:-1][long_enough], 1)
    np.subtract.at(inside, bounds[1:][long_enough] - length + 1, 1)
    valid = np.cumsum(inside)[: len(anchors)] > 0
    if left_out is not None:
        valid[left_out] = False
    starts = np.flatnonzero(valid)
    if not len(starts):
        return empty, empty, empty.astype(np.uint64), empty.astype(np.uint64)
    changes = np.flatnonzero((np.diff(anchors[starts]) != 0) | (np.diff(starts) > 1)) + 1
    first = starts[np.concatenate(([0], changes))]
    stop = starts[np.concatenate((changes - 1, [len(starts) - 1]))] + 1
    return first, stop, grams[anchors[first]], hashes.of(first, stop + length - 1)


def _merge(rows: np.ndarray, first: np.ndarray, stop: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Join ranges that follow each other in the same row. Ranges come sorted by row and start."""
    if not len(rows):
        return rows, first, stop
    new = np.concatenate(([True], (rows[1:] != rows[:-1]) | (first[1:] > stop[:-1])))
    heads = np.flatnonzero(new)
    return rows[heads], first[heads], np.maximum.reduceat(stop, heads)


def text_runs(docs: DataFrame, length: int) -> DataFrame:
    """Runs of all texts. Later copies within a task's block are settled at once: their ``content`` is null."""
    kind = docs.schema["doc_id"].dataType.simpleString()

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch.column(1)):
                ids = batch.column(0).slice(block.first_row, block.rows)
                order = np.unique(ids.to_numpy(zero_copy_only=False), return_inverse=True)[1]
                for shift in range(0, max(len(block.data) - length + 1, 1), 2 * BLOCK_BYTES):
                    end = min(len(block.data), shift + 2 * BLOCK_BYTES + length - 1)
                    bounds = np.clip(block.bounds, shift, end) - shift
                    first, stop, anchor, content = anchored_runs(block.data[shift:end], bounds, length)
                    first, stop = first + shift, stop + shift
                    rows = np.searchsorted(block.bounds, first, side="right") - 1
                    first, stop = first - block.bounds[rows], stop - block.bounds[rows]
                    ranked = np.lexsort((first, order[rows], content, anchor))
                    same = np.zeros(len(ranked), dtype=bool)
                    a, c = anchor[ranked], content[ranked]
                    same[1:] = (a[1:] == a[:-1]) & (c[1:] == c[:-1])
                    heads = np.maximum.accumulate(np.where(same, 0, np.arange(len(same))))
                    lead = ranked[heads]
                    later = (order[rows[lead]] < order[rows[ranked]]) | (first[lead] < first[ranked])
                    copies = np.sort(ranked[same & later])
                    kept = np.sort(ranked[~same])
                    done_rows, done_first, done_stop = _merge(rows[copies], first[copies], stop[copies])
                    spread = mix((done_first + done_rows * 7919).astype(np.uint64))
                    none = pa.nulls(len(done_rows), pa.int64())
                    parts = [
                        (rows[kept], first[kept], stop[kept], anchor[kept], pa.array(content[kept].view(np.int64))),
                        (done_rows, done_first, done_stop, spread, none),
                    ]
                    for row, lo, hi, key, value in parts:
                        yield pa.RecordBatch.from_arrays(
                            [ids.take(pa.array(row)), pa.array(lo.astype(np.int32)), pa.array(hi.astype(np.int32)), pa.array(key.view(np.int64)), value],
                            names=["doc_id", "first", "stop", "anchor", "content"],
                        )

    return docs.select("doc_id", "text").mapInArrow(find, f"doc_id {kind}, first int, stop int, anchor long, content long")


def _nearest_smaller(values: np.ndarray, fresh: np.ndarray) -> np.ndarray:
    """Index of the nearest smaller value before each one, -1 if none since the last ``fresh`` mark.

    All places search at once. Where the value looked at is larger, whatever that
    value skipped is larger too, so its own pointer is the next place to look.
    """
    near = np.where(fresh, -1, np.arange(len(values)) - 1)
    open_ = np.flatnonzero(near >= 0)
    while len(open_):
        open_ = open_[values[near[open_]] > values[open_]]
        near[open_] = near[near[open_]]
        open_ = open_[near[open_] >= 0]
    return near


def previous_factors(data: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """The longest match of each start with an earlier one of ``starts``, which ascend; 0 where it is under ``length``.

    Matches are measured up to twice ``length``, the reach of the sorted suffixes.
    """
    factors = np.zeros(len(starts), dtype=np.int64)
    # Only strings whose hash occurs twice can have a match; the suffixes of all others need no sorting.
    hashes = RangeHashes(data).of(starts, starts + length)
    order = np.argsort(hashes)
    same = hashes[order[1:]] == hashes[order[:-1]]
    paired = np.zeros(len(starts), dtype=bool)
    paired[order[1:][same]] = paired[order[:-1][same]] = True
    places = np.flatnonzero(paired)
    if not len(places):
        return factors
    reach = 2 * length
    padded = np.concatenate((data, np.zeros(reach, dtype=np.uint8)))
    suffixes = np.lib.stride_tricks.sliding_window_view(padded, reach)[starts[places]]
    column = pa.FixedSizeBinaryArray.from_buffers(pa.binary(reach), len(places), [None, pa.py_buffer(suffixes)])
    order = pc.sort_indices(column).to_numpy().astype(np.int64)
    ranked = suffixes[order]
    # Suffixes that share ``length`` bytes are neighbours; no match crosses the end of such a stretch.
    fresh = np.concatenate(([True], (ranked[1:, :length] != ranked[:-1, :length]).any(axis=1)))
    before = _nearest_smaller(order, fresh)
    after = len(order) - 1 - _nearest_smaller(order[::-1], np.concatenate((fresh[1:], [True]))[::-1])[::-1]
    for near, found in ((before, before >= 0), (after, after < len(order))):
        here = np.flatnonzero(found)
        differs = ranked[here, length:] != ranked[near[here], length:]
        shared = length + np.where(differs.any(axis=1), differs.argmax(axis=1), reach - length)
        factors[places[order[here]]] = np.maximum(factors[places[order[here]]], shared)
    return factors


def _settle_share(runs: pd.DataFrame, length: int, width: int) -> pd.DataFrame:
    """Ranges of starts in ``runs`` whose strings also start earlier in them, and runs to pass on.

    Ranges have no ``anchor``. Runs of a group that other tasks share are passed on
    without those ranges, under anchors of ``width`` bytes.
    """
    runs = runs.sort_values(["doc_id", "first"], kind="stable").drop_duplicates(["doc_id", "first"])
    data = np.frombuffer(b"".join(runs["bytes"]), dtype=np.uint8)
    sizes = runs["bytes"].str.len().to_numpy()
    bounds = np.concatenate(([0], np.cumsum(sizes)))
    counts = sizes - length + 1
    owner = np.repeat(np.arange(len(runs)), counts)
    inner = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)
    starts = bounds[owner] + inner
    later = previous_factors(data, starts, length) >= length
    firsts, ids = runs["first"].to_numpy(), runs["doc_id"].to_numpy()
    found = firsts[owner[later]] + inner[later]
    rows, first, stop = _merge(owner[later], found, found + 1)
    settled = pd.DataFrame({"doc_id": ids[rows], "first": first, "stop": stop, "anchor": None, "bytes": None})
    shared = runs["shared"].to_numpy()
    if not shared.any():
        return settled
    first, stop, anchor, _ = anchored_runs(data, bounds, length, width, starts[later | ~shared[owner]])
    rows = np.searchsorted(bounds, first, side="right") - 1
    pieces = [data[lo : hi + length - 1].tobytes() for lo, hi in zip(first, stop, strict=True)]
    offsets = firsts[rows] - bounds[rows]
    passed = pd.DataFrame({"doc_id": ids[rows], "first": first + offsets, "stop": stop + offsets, "anchor": anchor.view(np.int64), "bytes": pieces})
    return pd.concat([settled.astype(object), passed.astype(object)])


def _with_runs(texts: DataFrame, runs: DataFrame) -> DataFrame:
    """The texts that have any of ``runs``, with a list of them."""
    wanted = runs.groupBy("doc_id").agg(F.collect_list(F.struct("first", "stop", "anchor")).alias("wanted"))
    return texts.transform(mark_listed, wanted).filter("listed").drop("listed").join(wanted, "doc_id")


def _settled_in_rounds(pieces: DataFrame, runs: DataFrame, length: int) -> DataFrame:
    """Ranges of starts whose strings also start earlier in ``pieces``, which are ``runs`` with their bytes."""
    kind = runs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, first int, stop int, anchor long, bytes binary"
    width, settled = ANCHOR_BYTES, []

    def settler(width: int) -> Callable[[pd.DataFrame], pd.DataFrame]:
        return lambda share: _settle_share(share, length, width)

    while True:
        width += (length - width + 1) // 2
        crowds = runs.groupBy("anchor").count().filter(F.col("count") > SHARE_RUNS)
        crowds = stored(crowds.select("anchor", F.ceil(F.col("count") / SHARE_RUNS).alias("shares")), "crowds")
        share = F.pmod(F.xxhash64("doc_id", "first"), F.coalesce("shares", F.lit(1)))
        bucket = F.pmod(F.xxhash64("anchor", share), F.lit(2 * runs.count() // SHARE_RUNS + 1))
        dealt = pieces.join(crowds, "anchor", "left").select("doc_id", "first", "bytes", F.col("shares").isNotNull().alias("shared"), bucket.alias("bucket"))
        results = dealt.groupBy("bucket").applyInPandas(settler(width), schema)
        last = crowds.isEmpty()
        if not last:
            results = stored(results, "shares")
        settled.append(results.filter("anchor IS NULL").select("doc_id", "first", "stop"))
        if last:
            return reduce(DataFrame.union, settled)
        pieces = runs = results.filter("anchor IS NOT NULL")


def repeated_ranges(docs: DataFrame, length: int = REPEAT_BYTES) -> DataFrame:
    """``doc_id, first, stop``: ranges of starts whose ``length``-byte string also starts earlier."""
    kind = docs.schema["doc_id"].dataType.simpleString()
    docs = docs.filter(F.col("doc_id").isNotNull())
    anchored = text_runs(docs, length).repartition("anchor")
    same_bytes = Window.partitionBy("anchor", "content").orderBy("doc_id", "first")
    meeting = Window.partitionBy("anchor")
    ranked = anchored.withColumns({"copy": F.rank().over(same_bytes) > 1, "least": F.min("content").over(meeting), "most": F.max("content").over(meeting)})
    settled = F.col("content").isNull() | F.col("copy")
    marked = ranked.withColumn("settled", settled).filter(F.col("settled") | (F.col("least") != F.col("most")))
    marked = stored(marked.select("doc_id", "first", "stop", "anchor", "settled"), "runs")
    open_runs = marked.filter(~F.col("settled"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                data, runs = batch.column(1)[row].as_py().encode(), batch.column(2)[row].as_py()
                keys = pa.array([batch.column(0)[row].as_py()] * len(runs), batch.schema.field(0).type)
                pieces = [data[run["first"] : run["stop"] + length - 1] for run in runs]
                columns = [keys, pa.array([run["first"] for run in runs], pa.int32()), pa.array([run["anchor"] for run in runs], pa.int64()), pa.array(pieces, pa.binary())]
                yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "first", "anchor", "bytes"])

    pieces = _with_runs(docs.select("doc_id", "text"), open_runs).mapInArrow(cut, f"doc_id {kind}, first int, anchor long, bytes binary")
    return marked.filter("settled").select("doc_id", "first", "stop").union(_settled_in_rounds(pieces, open_runs, length))


def without_repeats(docs: DataFrame, length: int = REPEAT_BYTES) -> DataFrame:
    """``doc_id``, the ``remaining`` bytes, ``n_bytes`` before, ``n_removed`` and ``n_spans`` removed.

    A byte goes if any ``length``-byte string over it also starts earlier: in a
    document with a smaller id, or further up in the same one. Texts are judged as
    given, not as cut. Null texts are empty. Rows with a null id are kept whole
    and remove nothing; repeated rows of an id must repeat its text and are
    treated alike.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    ranges = stored(repeated_ranges(docs, length), "ranges")
    by_doc = ranges.groupBy("doc_id").agg(F.collect_list(F.struct("first", "stop")).alias("ranges"))
    schema = f"doc_id {kind}, remaining binary, n_bytes long, n_removed long, n_spans long"

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                part, rows = batch.slice(start, 500), []
                for text, found in zip(part.column(1), part.column(2), strict=True):
                    data = (text.as_py() or "").encode()
                    found = sorted((r["first"], r["stop"] + length - 1) for r in found.as_py() or ())
                    kept, at, removed, spans, end = [], 0, 0, 0, -1
                    for first, stop in found:
                        if first > end:
                            kept.append(data[at:first])
                            spans += 1
                            removed -= first
                            removed += stop
                            end = at = stop
                        elif stop > end:
                            removed += stop - end
                            end = at = stop
                    kept.append(data[at:])
                    rows.append((b"".join(kept), len(data), removed, spans))
                columns = [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), (pa.binary(), pa.int64(), pa.int64(), pa.int64()), strict=True)]
                yield pa.RecordBatch.from_arrays([part.column(0), *columns], names=["doc_id", "remaining", "n_bytes", "n_removed", "n_spans"])

    marked = docs.select("doc_id", "text").transform(mark_listed, by_doc)
    touched = marked.filter("listed").drop("listed").join(by_doc, "doc_id", "left")
    whole = marked.filter(~F.col("listed")).drop("listed").withColumn("ranges", F.lit(None).cast(by_doc.schema["ranges"].dataType))
    return touched.mapInArrow(remove, schema).union(whole.mapInArrow(remove, schema))


def documents_without_repeats_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document, as counts and a SHA-256 of the remaining bytes."""
    left = without_repeats(read_documents(spark, tables_dir))
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("remaining", 256).alias("kept_sha256"))
