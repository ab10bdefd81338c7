"""Approximate nearest neighbours by learned partitions.

The neighbour graph of a sample is cut into balanced parts that few edges
cross. A small classifier learns which part a vector belongs to, and so places
every vector of the table. A query goes to its several most probable parts,
where all members are compared with it exactly. How many parts that takes is
measured on the sample, against its true neighbours.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerflow.llm.staging import read_documents, stored

NEIGHBOURS = 5
SAMPLED_VECTORS = 4000
PARTS = 16
TARGET_RECALL = 0.97
BLOCK_VECTORS, BLOCK_QUERIES = 32_768, 4096
_GRAPH_NEIGHBOURS = 10


def usable_vectors(table: DataFrame, id_column: str, vector_column: str) -> DataFrame:
    """``vec_id, vector`` (doubles) of the vectors that can be compared.

    Left out: null ids, null or zero vectors, null or non-finite components, and
    vectors of another length than most. Rows that repeat an id count once.
    """
    vector = F.col(vector_column).cast("array<double>")
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = table.select(F.col(id_column).alias("vec_id"), vector.alias("vector"))
    rows = rows.filter(F.col("vec_id").isNotNull() & F.col("vector").isNotNull() & finite & F.exists("vector", lambda x: x != 0))
    common = rows.groupBy(F.size("vector").alias("length")).count().orderBy(F.col("count").desc(), "length").first()
    rows = rows.filter(F.size("vector") == (common["length"] if common else 0))
    return rows.groupBy("vec_id").agg(F.min("vector").alias("vector"))


def _unit(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)  # no overflow when squared
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def balanced_parts(graph: np.ndarray, parts: int, seed: int = 2) -> np.ndarray:
    """Cut a neighbour graph (row: a node's neighbours) into equal parts, by repeated spectral bisection."""
    random = np.random.default_rng(seed)
    labels = np.zeros(len(graph), dtype=np.int64)
    for _ in range(int(np.log2(parts))):
        halves = np.zeros(len(graph), dtype=np.int64)
        for part in np.unique(labels):
            own = np.flatnonzero(labels == part)
            place = np.full(len(graph), -1)
            place[own] = np.arange(len(own))
            near = place[graph[own]]
            sources, targets = np.repeat(np.arange(len(own)), graph.shape[1])[near.ravel() >= 0], near[near >= 0]
            degree = np.maximum(np.bincount(sources, minlength=len(own)) + np.bincount(targets, minlength=len(own)), 1)
            value = random.normal(size=len(own))
            for _ in range(60):  # towards the smoothest vector on the graph that is not constant
                value -= (value * degree).sum() / degree.sum()
                spread = np.bincount(sources, value[targets], len(own)) + np.bincount(targets, value[sources], len(own))
                value = value + spread / degree
                value /= np.abs(value).max() + 1e-300
            halves[own[np.argsort(value, kind="stable")[len(own) // 2 :]]] = 1
        labels = 2 * labels + halves
    return labels


@dataclass
class PartitionRouter:
    weights: np.ndarray
    probes: int

    def ranked(self, vectors: np.ndarray) -> np.ndarray:
        """Part numbers, most probable first."""
        return np.argsort(-(_unit(vectors) @ self.weights), axis=1, kind="stable")


def train_router(vectors: np.ndarray, parts: int = PARTS) -> PartitionRouter:
    """Learn a softmax over parts from where each sampled vector and its neighbours lie."""
    unit = _unit(vectors)
    count = min(_GRAPH_NEIGHBOURS, len(unit) - 1)
    if count < 1:
        return PartitionRouter(np.zeros((vectors.shape[1], 1)), 1)
    near = np.empty((len(unit), count), dtype=np.int64)
    for start in range(0, len(unit), 500):
        close = unit[start : start + 500] @ unit.T
        close[np.arange(len(close)), start + np.arange(len(close))] = -np.inf
        found = np.argpartition(-close, count - 1, axis=1)[:, :count]
        near[start : start + 500] = np.take_along_axis(found, np.argsort(-np.take_along_axis(close, found, 1), axis=1), 1)
    labels = balanced_parts(near, parts)
    target = np.eye(parts)[labels] * 0.5 + np.eye(parts)[labels[near]].mean(axis=1) * 0.5
    weights = np.zeros((vectors.shape[1], parts))
    for _ in range(300):
        scores = 8 * unit @ weights
        chances = np.exp(scores - scores.max(axis=1, keepdims=True))
        chances /= chances.sum(axis=1, keepdims=True)
        weights -= 2.0 * (unit.T @ (chances - target) / len(unit) + 1e-4 * weights)
    router = PartitionRouter(weights, parts)
    order = router.ranked(vectors)
    rank_of = np.argsort(order, axis=1)
    reached = np.sort(np.take_along_axis(rank_of, order[near[:, :NEIGHBOURS], 0], axis=1).ravel())
    router.probes = int(reached[min(len(reached) - 1, int(TARGET_RECALL * len(reached)))]) + 1
    return router


def _nearest_in_block(queries: pd.DataFrame, members: pd.DataFrame, count: int) -> pd.DataFrame:
    """The ``count`` members nearest to each query, by exact cosine; ties go to the smaller id."""
    empty = pd.DataFrame({"query_id": queries["query_id"][:0], "vec_id": queries["query_id"][:0], "score": np.zeros(0)})
    if queries.empty or members.empty:
        return empty
    ids, vectors = members["vec_id"].to_numpy(), np.stack(members["vector"].to_numpy())
    own, asked = queries["query_id"].to_numpy(), np.stack(queries["asked"].to_numpy())
    unit, asked_unit, found = _unit(vectors), _unit(asked), []
    lengths = np.sqrt((vectors * vectors).sum(axis=1))
    for start in range(0, len(own), 128):
        close = asked_unit[start : start + 128] @ unit.T
        for row, scores in enumerate(close, start):
            scores[ids == own[row]] = -np.inf
            least = np.partition(scores, -count)[-count] if len(scores) > count else -2.0
            near = np.flatnonzero(scores >= max(least - 1e-9, -2.0))
            query = asked[row]
            exact = (vectors[near] * query).sum(axis=1) / (lengths[near] * np.sqrt((query * query).sum()))
            best = np.lexsort((ids[near], -exact))[:count]
            found.append(pd.DataFrame({"query_id": own[row], "vec_id": ids[near][best], "score": exact[best]}))
    return pd.concat(found, ignore_index=True) if found else empty


def nearest_neighbours(vectors: DataFrame, is_query: Column, count: int = NEIGHBOURS) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``count`` nearest found for each row where ``is_query`` holds.

    ``vectors`` comes from ``usable_vectors``. Parts of any size are dealt into
    blocks of vectors and of queries, so no task holds a whole large part. With
    no vectors, or one alone, the result is empty.
    """
    kind = vectors.schema["vec_id"].dataType.simpleString()
    vectors = stored(vectors, "vectors")
    sample = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLED_VECTORS).select("vector").toPandas()
    schema = f"query_id {kind}, vec_id {kind}, score double"
    if len(sample) < 2:
        return vectors.sparkSession.createDataFrame([], f"query_id {kind}, rank int, vec_id {kind}, score double")
    router = train_router(np.stack(sample["vector"].to_numpy()))

    @F.pandas_udf("array<int>")
    def ranked_parts(vector: pd.Series) -> pd.Series:
        return pd.Series(list(router.ranked(np.stack(vector.to_numpy()))[:, : router.probes].astype(np.int32)))

    placed = stored(vectors.withColumns({"parts": ranked_parts("vector"), "is_query": is_query}), "placed")
    members = placed.withColumn("part", F.col("parts")[0])
    queries = placed.filter("is_query").select(F.col("vec_id").alias("query_id"), F.col("vector").alias("asked"), F.explode("parts").alias("part"))
    sizes = members.groupBy("part").count().withColumn("blocks", F.ceil(F.col("count") / BLOCK_VECTORS)).drop("count")
    asked = queries.groupBy("part").count().withColumn("query_blocks", F.ceil(F.col("count") / BLOCK_QUERIES)).drop("count")
    grid = F.broadcast(sizes.join(asked, "part"))  # one row per part

    def dealt(column: str, blocks: str) -> Column:
        return F.pmod(F.xxhash64(column), F.col(blocks))

    def every(blocks: str) -> Column:
        return F.explode(F.sequence(F.lit(0).cast("long"), F.col(blocks) - 1))

    members = members.join(grid, "part").select("part", dealt("vec_id", "blocks").alias("block"), every("query_blocks").alias("query_block"), "vec_id", "vector")
    queries = queries.join(grid, "part").select("part", every("blocks").alias("block"), dealt("query_id", "query_blocks").alias("query_block"), "query_id", "asked")
    cell = ["part", "block", "query_block"]
    found = queries.groupBy(*cell).cogroup(members.groupBy(*cell)).applyInPandas(lambda q, m: _nearest_in_block(q, m, count), schema)
    best = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= count).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five nearest embeddings of every fiftieth one, by id, among all others."""
    vectors = usable_vectors(read_documents(spark, tables_dir, "embeddings"), "vec_id", "embedding")
    return nearest_neighbours(vectors, F.col("vec_id") % 50 == 0)
