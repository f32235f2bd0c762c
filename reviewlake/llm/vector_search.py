"""Exact search for the vectors with the highest inner products, saved from most work by a table of pivots.

One more component gives all vectors the same length, after which the highest inner product is the least distance.
Distances of every vector to some pivots are computed once. By the triangle inequality each pivot then gives a lower
bound of the distance to a query, and the highest bound counts. Vectors are evaluated in the order of their bounds
until no later one can enter the result, so the result is exact whatever the pivots are.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reviewlake.session import materialize, new_work_dir

SCALE = 1024
PIVOTS = 32
#: Queries that are searched in one pass over the vectors; this bounds what is broadcast.
QUERY_BLOCK = 1000
_TABLE = "vec_id long, parts binary, distances binary"


def whole_vectors(vectors: DataFrame) -> DataFrame:
    """(vec_id, parts) with components ``floor(1024 * x)``, one row for each id.

    Null vectors and those with null or non-finite components are left out. Of different vectors with one id the
    least stays.
    """
    parts = F.transform("embedding", lambda x: F.floor(x.cast("double") * SCALE))
    usable = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    good = vectors.filter(F.col("vec_id").isNotNull() & F.coalesce(usable, F.lit(False)))
    return good.select("vec_id", parts.alias("parts")).groupBy("vec_id").agg(F.min("parts").alias("parts"))


def _matrix(rows: list, width: int) -> np.ndarray:
    out = np.zeros((len(rows), width))
    for i, row in enumerate(rows):
        out[i, :len(row)] = row
    return out


def _far(level: float, products: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(level - 2 * products, 0))


def pivot_table(parts: DataFrame, pivots: np.ndarray, reach: float, width: int) -> DataFrame:
    """(vec_id, parts, distances to all pivots), packed as numbers of 64 and 32 bits."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        added = np.sqrt(np.maximum(reach - (pivots**2).sum(1), 0))
        for batch in batches:
            x = _matrix(batch.column(1).to_pylist(), width)
            rest = np.sqrt(np.maximum(reach - (x**2).sum(1), 0))
            far = _far(2 * reach, x @ pivots.T + np.outer(rest, added)).astype(np.float32)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([r.tobytes() for r in x], pa.binary()),
                 pa.array([r.tobytes() for r in far], pa.binary())], names=["vec_id", "parts", "distances"])

    return parts.mapInArrow(run, _TABLE)


def _search(table: DataFrame, ids: np.ndarray, queries: np.ndarray, pivot_ids: np.ndarray, pivots: np.ndarray,
            reach: float, k: int) -> DataFrame:
    """The best k of each task for each query of a block."""
    shared = table.sparkSession.sparkContext.broadcast((ids, queries, pivot_ids, pivots))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, queries, pivot_ids, pivots = shared.value
        level = (queries**2).sum(1) + reach
        known = queries @ pivots.T
        near = _far(level[:, None], known)
        slack = 1e-5 * math.sqrt(4 * reach) + 1e-6  # of distances kept in 32 bits
        # Pivots are vectors too: the k-th best of them is a first bound of the result.
        others = np.where(ids[:, None] == pivot_ids, -np.inf, known)
        least = np.sort(others, 1)[:, -k] if len(pivot_ids) >= k else np.full(len(ids), -np.inf)
        found = [(np.empty(0, np.int64), np.empty(0)) for _ in ids]
        for batch in batches:
            own = batch.column(0).to_numpy()
            x = np.frombuffer(b"".join(batch.column(1).to_pylist()), np.float64).reshape(len(own), -1)
            far = np.frombuffer(b"".join(batch.column(2).to_pylist()), np.float32).reshape(len(own), -1)
            for q in range(len(ids)):
                bound = np.abs(far - near[q]).max(1) - slack if far.shape[1] else np.zeros(len(own))
                order = np.argsort(bound)
                highest = (level[q] - np.maximum(bound[order], 0) ** 2) / 2 + 1e-6 * level[q]
                at, size = 0, 64
                while at < len(order) and highest[at] >= least[q]:
                    some = order[at:at + size]
                    some = some[own[some] != ids[q]]
                    names, scores = np.append(found[q][0], own[some]), np.append(found[q][1], x[some] @ queries[q])
                    best = np.lexsort((names, -scores))[:k]
                    found[q] = names[best], scores[best]
                    if len(best) == k:
                        least[q] = max(least[q], scores[best[-1]])
                    at, size = at + size, size * 4
        for q, (names, scores) in zip(ids, found, strict=True):
            if len(names):
                yield pa.RecordBatch.from_arrays([pa.array([q] * len(names), pa.int64()), pa.array(names, pa.int64()),
                                                  pa.array(scores.astype(np.int64))], names=["query_id", "vec_id", "score"])

    return table.mapInArrow(run, "query_id long, vec_id long, score long")


def most_similar(vectors: DataFrame, every: int = 100, k: int = 10) -> DataFrame:
    """(query_id, rank, vec_id, score): for each id divisible by ``every``, the k other vectors of highest score.

    The score is the inner product of components ``floor(1024 * x)``; ties go to the smaller id. Shorter vectors
    count as filled up with zeros. See :func:`whole_vectors` for rows that take no part and for repeated ids.
    Scores are exact up to 2 ** 53. Without vectors the result is empty.
    """
    spark = vectors.sparkSession
    folder = new_work_dir(spark, "vector_search")
    parts = materialize(whole_vectors(vectors), f"{folder}/parts")
    square = F.aggregate("parts", F.lit(0.0), lambda a, x: a + x * x)
    n, width, reach = parts.agg(F.count_if(F.col("vec_id") % every == 0), F.max(F.size("parts")), F.max(square)).first()
    result = "query_id long, rank int, vec_id long, score long"
    if not n:
        return spark.createDataFrame([], result)
    chosen = parts.orderBy(F.xxhash64("vec_id"), "vec_id").limit(PIVOTS).collect()
    pivot_ids, pivots = np.array([r["vec_id"] for r in chosen]), _matrix([r["parts"] for r in chosen], width)
    table = materialize(pivot_table(parts, pivots, reach, width), f"{folder}/table")
    blocks = math.ceil(n / QUERY_BLOCK)
    for block in range(blocks):
        rows = parts.filter((F.col("vec_id") % every == 0) & (F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == block)).collect()
        if rows:
            ids, queries = np.array([r["vec_id"] for r in rows]), _matrix([r["parts"] for r in rows], width)
            _search(table, ids, queries, pivot_ids, pivots, reach, k).write.mode("append").parquet(f"{folder}/found")
    found = spark.read.schema("query_id long, vec_id long, score long").parquet(f"{folder}/found")
    order = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def similar_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten most similar vectors of every hundredth one."""
    return most_similar(spark.read.parquet(f"{folder}/embeddings.parquet"))
