"""Near-duplicate groups: an n-gram Jaccard join by blocked sparse products.

Documents are rows and word shingles are columns of a sparse incidence matrix;
overlaps of document pairs are entries of its product with itself. Only columns
that can decide a pair are multiplied: with all shingles in one fixed order
(from rare to frequent), two sets of similarity ``t`` share a shingle among the first
``n - ceil(t n) + 1`` of each. Pairs whose overlap so far, plus all they could
still share, stays below the size-derived bound are discarded; the rest are
compared in full.

Large groups of near copies never meet pair by pair. First each document is
compared with one leader only, the earlier document it shares most shingles
with; documents already connected through leaders need no comparison. Only
pairs from different groups then go through the product.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerflow.llm.bytetext import mix, shingle_sets, text_blocks
from ledgerflow.llm.staging import mark_listed, read_documents, stored

SHINGLE_WORDS = 5
SIMILARITY_PERCENT = 75
BUCKET_BITS = 18


def _needed(size: Column | int) -> Column:
    """The overlap that a set of this size needs with any similar set."""
    return F.ceil(size * SIMILARITY_PERCENT / 100)


def _as_long(values: np.ndarray) -> np.ndarray:
    return values.view(np.int64)


def _buckets(shingles: np.ndarray) -> np.ndarray:
    return (shingles >> np.uint64(64 - BUCKET_BITS)).astype(np.int64)


def shingle_places(docs: DataFrame) -> np.ndarray:
    """The place of each bucket of shingles, from rare to frequent in all documents.

    Every shingle of every document is counted, under the first bits of its hash:
    a common one lifts its bucket above the others. The places only fix the order
    in which shingles are compared; any order gives the same result.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(1 << BUCKET_BITS, dtype=np.int64)
        for batch in batches:
            for block in text_blocks(batch.column(0)):
                totals += np.bincount(_buckets(np.concatenate(shingle_sets(block, SHINGLE_WORDS))), minlength=len(totals))
        used = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(totals[used])], names=["bucket", "n"])

    counts = docs.select("text").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    totals = np.zeros(1 << BUCKET_BITS, dtype=np.int64)
    totals[counts["bucket"].to_numpy()] = counts["n"].to_numpy()
    places = np.empty(len(totals), dtype=np.int32)
    places[np.argsort(totals, kind="stable")] = np.arange(len(totals), dtype=np.int32)
    return places


def shingle_sketches(docs: DataFrame) -> DataFrame:
    """Per document: ``n_shingles``, a ``signature`` of the whole set, and its ``prefix`` in the common order."""
    places = shingle_places(docs)
    kind = docs.schema["doc_id"].dataType.simpleString()

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch.column(1)):
                sizes, signatures, prefixes = [], [], []
                for shingles in shingle_sets(block, SHINGLE_WORDS):
                    count = len(shingles)
                    sizes.append(count)
                    signatures.append(np.array([mix(shingles).sum(), (mix(shingles ^ np.uint64(0xA5A5)) * np.uint64(3)).sum()]).tobytes())
                    length = count + (-count * SIMILARITY_PERCENT // 100) + 1 if count else 0
                    values = _as_long(shingles)[np.argsort(places[_buckets(shingles)], kind="stable")]
                    prefixes.append(values[:length])
                ends = np.cumsum([0] + [len(p) for p in prefixes]).astype(np.int32)
                lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(prefixes)))
                ids = batch.column(0).slice(block.first_row, block.rows)
                yield pa.RecordBatch.from_arrays(
                    [ids, pa.array(sizes, pa.int64()), pa.array(signatures, pa.binary()), lists],
                    names=["doc_id", "n_shingles", "signature", "prefix"],
                )

    schema = f"doc_id {kind}, n_shingles long, signature binary, prefix array<long>"
    return docs.select("doc_id", "text").mapInArrow(sketch, schema)


def compared_pairs(docs: DataFrame, pairs: DataFrame) -> DataFrame:
    """``left, right`` with ``similar``, the Jaccard similarity of their whole shingle sets, and whether they are ``linked``."""
    pairs = stored(pairs, "pairs")
    kind = docs.schema["doc_id"].dataType.simpleString()

    def sets(column: pa.Array) -> list[np.ndarray]:
        return [s for block in text_blocks(column) for s in shingle_sets(block, SHINGLE_WORDS)]

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, whole.num_rows, 500):
                batch, similar, linked = whole.slice(start, 500), [], []
                for a, b in zip(sets(batch.column(2)), sets(batch.column(3)), strict=True):
                    small, large = (a, b) if len(a) < len(b) else (b, a)
                    shared = int((large[np.minimum(np.searchsorted(large, small), len(large) - 1)] == small).sum())
                    either = len(a) + len(b) - shared
                    similar.append(shared / either)
                    linked.append(100 * shared >= SIMILARITY_PERCENT * either)
                columns = [batch.column(0), batch.column(1), pa.array(similar, pa.float64()), pa.array(linked, pa.bool_())]
                yield pa.RecordBatch.from_arrays(columns, names=["left", "right", "similar", "linked"])

    # Each pair picks up its right text first, then meets its left one; only documents in pairs are shuffled.
    def texts(side: str) -> DataFrame:
        ids = pairs.select(F.col(side).alias("doc_id")).distinct()
        listed = docs.select("doc_id", "text").transform(mark_listed, ids).filter("listed")
        return listed.select(F.col("doc_id").alias(side), F.col("text").alias(f"{side}_text"))

    both = pairs.join(texts("right"), "right").join(texts("left"), "left")
    return both.select("left", "right", "left_text", "right_text").mapInArrow(
        compare, f"left {kind}, right {kind}, similar double, linked boolean"
    )


def connected_groups(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """``doc_id, root``: the smallest id that each node reaches over ``links`` (``left, right``).

    Every round takes the smallest root among a node's neighbours and then jumps
    to that root's own, until nothing changes. Each round's table is written out.
    """
    edges = stored(links.select("left", "right").union(links.select("right", "left")).distinct(), "links")
    roots = stored(nodes.select("doc_id", F.col("doc_id").alias("root")), "roots")
    if edges.isEmpty():
        return roots
    while True:
        near = edges.join(roots, F.col("right") == F.col("doc_id")).groupBy("left").agg(F.min("root").alias("near"))
        # A root learns of the smallest root that any of its members has found.
        moved = roots.join(near, F.col("doc_id") == F.col("left"), "left")
        moved = moved.select("doc_id", "root", F.least("root", "near").alias("found"))
        moved = stored(moved, "moved")
        best = moved.filter(F.col("found") < F.col("root")).groupBy("root").agg(F.min("found").alias("best"))
        if best.isEmpty():
            return roots
        hooked = moved.join(best.withColumnRenamed("root", "old"), F.col("root") == F.col("old"), "left")
        hooked = stored(hooked.select("doc_id", F.least("found", "best").alias("root")), "hooked")
        above = hooked.select(F.col("doc_id").alias("parent"), F.col("root").alias("top"))
        roots = stored(hooked.join(above, F.col("root") == F.col("parent"), "left").select("doc_id", F.coalesce("top", "root").alias("root")), "roots")


def _close_sizes(one: str | Column, other: str | Column) -> Column:
    """Whether sets of these sizes can be similar at all: the larger one needs that much of the smaller."""
    return F.least(one, other) >= _needed(F.greatest(one, other))


def _bound(count: str = "shared") -> Column:
    """Whether a pair that shares ``count`` prefix shingles can still be similar enough.

    What both sets hold beyond their prefixes is at most the larger rest.
    """
    rest = F.greatest(_needed(F.col("left_size")), _needed(F.col("right_size"))) - 1
    both = F.col("left_size") + F.col("right_size")
    return (100 + SIMILARITY_PERCENT) * (F.col(count) + rest) >= SIMILARITY_PERCENT * both


def _leader_pairs(postings: DataFrame) -> DataFrame:
    """For each document, the shingles' first document that it shares most of its prefix with, among those of a close size."""
    led = postings.filter((F.col("leader.doc_id") < F.col("doc_id")) & _close_sizes(F.col("leader.n_shingles"), F.col("n_shingles")))
    counts = led.groupBy(F.col("leader.doc_id").alias("left"), F.col("doc_id").alias("right")).agg(
        F.count("*").alias("shared"), F.first("leader.n_shingles").alias("left_size"), F.first("n_shingles").alias("right_size")
    )
    best = counts.filter(_bound()).groupBy("right").agg(F.max_by("left", F.struct("shared", "left")).alias("left"))
    return best.select("left", "right")


def _balls(nodes: DataFrame, led: DataFrame, roots: DataFrame) -> DataFrame:
    """``doc_id, root, centre, away``: the document that each one was linked to (or itself), and its Jaccard distance."""
    linked = led.select(F.col("right").alias("doc_id"), F.col("left").alias("centre"), (1 - F.col("similar")).alias("away"))
    balls = nodes.join(roots, "doc_id").join(linked, "doc_id", "left")
    return balls.select("doc_id", "root", F.coalesce("centre", "doc_id").alias("centre"), F.coalesce("away", F.lit(0.0)).alias("away"))


def _product_pairs(docs: DataFrame, postings: DataFrame, balls: DataFrame) -> DataFrame:
    """All pairs from different groups that can still be similar enough.

    The product runs over balls of near copies, not over their members: two
    balls meet once for each shingle. Jaccard distance is a metric, so the
    distance of two centres bounds that of all their members, and only members
    that it leaves within reach, and whose own prefixes share enough, become pairs. Most shingles are used within one
    group only; they are left out first.
    """
    by_shingle = Window.partitionBy("shingle")
    grouped = postings.select("shingle", "doc_id", "n_shingles").join(balls, "doc_id")
    mixed = grouped.withColumns({"least": F.min("root").over(by_shingle), "most": F.max("root").over(by_shingle)})
    mixed = stored(mixed.filter(F.col("least") < F.col("most")).drop("least", "most"), "mixed")
    by_document = mixed.groupBy("doc_id", F.col("n_shingles").alias("size"), "centre", "away")
    members = stored(by_document.agg(F.collect_list("shingle").alias("prefix")), "members")
    extents = members.groupBy("centre").agg(F.min("size").alias("least"), F.max("size").alias("most"), F.max("away").alias("reach"))
    entries = stored(mixed.select("shingle", "root", "centre").distinct().join(extents, "centre"), "entries")
    columns = ("root", "centre", "least", "most", "reach")
    left = entries.select("shingle", *(F.col(c).alias(f"left_{c}") for c in columns))
    right = entries.select("shingle", *(F.col(c).alias(f"right_{c}") for c in columns))
    sizes = (100 * F.col("left_most") >= SIMILARITY_PERCENT * F.col("right_least")) & (
        100 * F.col("right_most") >= SIMILARITY_PERCENT * F.col("left_least")
    )
    met = left.join(right, "shingle").filter((F.col("left_root") < F.col("right_root")) & sizes)
    counts = met.groupBy(F.col("left_centre").alias("left"), F.col("right_centre").alias("right")).agg(
        F.count("*").alias("shared"),
        F.first(F.least("left_least", "right_least")).alias("least"),
        F.first(F.greatest("left_most", "right_most")).alias("most"),
        F.first(F.col("left_reach") + F.col("right_reach")).alias("reach"),
    )
    # The bound of a pair of documents, at its loosest for any two members.
    rest = F.col("most") * SIMILARITY_PERCENT / 100
    possible = (100 + SIMILARITY_PERCENT) * (F.col("shared") + rest) >= SIMILARITY_PERCENT * (F.col("least") + F.col("most"))
    near = compared_pairs(docs, counts.filter(possible).select("left", "right"))
    near = stored(near.select("left", "right", (1 - F.col("similar")).alias("apart")), "near")
    limit = 1 - SIMILARITY_PERCENT / 100 + 1e-9
    lefts, rights = (members.select(*(F.col(c).alias(f"{side}_{c}") for c in members.columns)) for side in ("left", "right"))
    reaches = extents.select(F.col("centre").alias("right"), "reach")
    half = near.join(reaches, "right").join(lefts, F.col("left") == F.col("left_centre"))
    half = half.filter(F.col("apart") <= limit + F.col("reach") + F.col("left_away"))
    pairs = half.join(rights, F.col("right") == F.col("right_centre"))
    pairs = pairs.filter(F.col("apart") <= limit + F.col("left_away") + F.col("right_away"))
    pairs = pairs.filter(_close_sizes("left_size", "right_size"))
    pairs = pairs.withColumn("shared", F.size(F.array_intersect("left_prefix", "right_prefix"))).filter((F.col("shared") > 0) & _bound())
    return pairs.select(F.col("left_doc_id").alias("left"), F.col("right_doc_id").alias("right"))


def near_duplicate_groups(docs: DataFrame) -> DataFrame:
    """``doc_id, n_shingles, component_id``: the smallest id among documents linked to each one.

    Documents link when their sets of five-word shingles (A-Z lower-cased) have a
    Jaccard similarity of at least 0.75; links are followed from document to
    document. Texts under five words have one shingle; null texts and texts
    without words have none and link with nothing. Repeated rows of one
    ``doc_id`` stay in the result. Null ids are groups of their own.
    """
    sketches = stored(shingle_sketches(docs), "sketches")
    filled = sketches.filter((F.col("n_shingles") > 0) & F.col("doc_id").isNotNull())
    same = filled.groupBy("n_shingles", "signature").agg(F.min("doc_id").alias("first_id"))
    narrow = filled.select("doc_id", F.col("n_shingles").alias("size"), F.col("signature").alias("of"))
    copies = narrow.join(same, (F.col("of") == F.col("signature")) & (F.col("size") == F.col("n_shingles")))
    copies = stored(copies.filter(F.col("doc_id") != F.col("first_id")).select("doc_id", "signature"), "copies")
    marked = filled.transform(mark_listed, copies)
    firsts = marked.filter(~F.col("listed")).union(marked.filter("listed").join(copies, ["doc_id", "signature"], "left_anti").select(*marked.columns))
    exploded = firsts.select("doc_id", "n_shingles", F.explode("prefix").alias("shingle"))
    by_shingle = Window.partitionBy("shingle").orderBy("doc_id")
    leader = F.first(F.struct("doc_id", "n_shingles")).over(by_shingle.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    alone = (F.col("leader.doc_id") == F.col("doc_id")) & F.lead("doc_id").over(by_shingle).isNull()
    postings = exploded.withColumn("leader", leader).withColumn("alone", alone)
    postings = stored(postings.filter(~F.col("alone")).drop("alone"), "postings")
    nodes = same.select(F.col("first_id").alias("doc_id")).distinct()
    led = stored(compared_pairs(docs, _leader_pairs(postings)).filter("linked"), "led")
    balls = _balls(nodes, led, connected_groups(nodes, led))
    others = compared_pairs(docs, _product_pairs(docs, postings, balls)).filter("linked")
    roots = connected_groups(nodes, led.union(others))
    members = same.join(roots, F.col("first_id") == F.col("doc_id")).select(
        F.col("n_shingles").alias("size"), F.col("signature").alias("of"), F.col("root")
    )
    joined = sketches.join(members, (F.col("signature") == F.col("of")) & (F.col("n_shingles") == F.col("size")), "left")
    return joined.select("doc_id", "n_shingles", F.coalesce("root", "doc_id").alias("component_id"))


def without_near_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one document of each group, the one with the smallest id; repeated rows of it collapse to one.

    Rows with a null id all stay. Decisions are made on ids alone; of the texts, only
    those of repeated rows and of the few ids that a bitmap cannot tell from copies are shuffled.
    """
    groups = stored(near_duplicate_groups(docs).filter(F.col("doc_id").isNotNull()), "groups")
    by_id = groups.groupBy("doc_id").agg(F.max(F.col("component_id") != F.col("doc_id")).alias("is_copy"), F.count("*").alias("n_rows"))
    suspects = stored(by_id.filter(F.col("is_copy") | (F.col("n_rows") > 1)), "suspects")
    listed = groups.select("doc_id").transform(mark_listed, suspects).filter("listed")
    cleared = stored(listed.join(suspects.filter("is_copy"), "doc_id", "left_anti").select("doc_id").distinct(), "cleared")
    rows = docs.select("doc_id", F.struct("*").alias("row"))
    kept = rows.transform(mark_listed, suspects).filter(~F.col("listed") | F.col("doc_id").isNull())
    once = rows.transform(mark_listed, cleared).filter("listed").join(cleared, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return kept.select("row.*").union(once.select("row.*"))


def near_duplicate_groups_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's near-duplicate group."""
    return near_duplicate_groups(read_documents(spark, tables_dir))
