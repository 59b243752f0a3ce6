"""Exact top-k search by inner product over vector-approximation cells.

Vectors are integers.  Each component is also quantised to a few bits; the
product of a query with the cells bounds its product with the vector from both
sides.  A task scans the cells of its vectors, reads the exact vectors with the
highest bounds first, and then only those whose bound still reaches the k-th
result.  Each task returns its k best for every query, and Spark merges them.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetlens.sources.trace import read_table

TOP = 20
SCALE = 64.0
CELL_BITS = 5
QUERY_BLOCK = 20_000
QUERY_EVERY = 20


def as_matrix(vectors: pa.Array, width: int | None = None) -> np.ndarray:
    """Rows of a list array as float64; missing components at the end are 0."""
    lengths = np.diff(vectors.offsets.to_numpy())
    width = max([0, *lengths]) if width is None else width
    matrix = np.zeros((len(vectors), width))
    row = np.repeat(np.arange(len(vectors)), lengths)
    column = np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    inside = column < width
    matrix[row[inside], column[inside]] = vectors.flatten().to_numpy()[inside]
    return matrix


class Best:
    """The best results so far of each query, ties going to smaller ids."""

    def __init__(self, queries: int, top: int):
        self.queries, self.top = queries, top
        self.query, self.ids, self.scores = (np.empty(0, np.int64) for _ in range(3))

    def add(self, query: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        query, ids, scores = (np.concatenate(x) for x in ((self.query, query), (self.ids, ids), (self.scores, scores)))
        order = np.lexsort((ids, -scores, query))
        query, ids, scores = query[order], ids[order], scores[order]
        keep = np.arange(len(query)) - np.searchsorted(query, query) < self.top
        self.query, self.ids, self.scores = query[keep], ids[keep], scores[keep]

    def least(self) -> np.ndarray:
        """Score of each query's last result; minus infinity while there are too few."""
        bound = np.full(self.queries, -np.inf)
        end = np.searchsorted(self.query, np.arange(self.queries), side="right")
        full = np.bincount(self.query, minlength=self.queries) == self.top
        bound[full] = self.scores[end[full] - 1]
        return bound


def scan(best: Best, query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, top: int) -> None:
    """Add the vectors that belong to the best of any query."""
    bits = max(0, math.ceil(math.log2(np.abs(vectors).max(initial=0) + 1)) + 1 - CELL_BITS)
    cells = np.floor(vectors / 2.0**bits)
    step = max(1, 2_000_000 // max(1, len(ids)))
    for first in range(0, len(queries), step):
        part = queries[first : first + step]
        above = np.maximum(part, 0).sum(axis=1) * (2.0**bits - 1)
        upper = (part @ cells.T) * 2.0**bits + above[:, None]
        upper[query_ids[first : first + step, None] == ids] = -np.inf
        nearest = np.argpartition(-upper, min(2 * top, len(ids)) - 1, axis=1)[:, : 2 * top]
        for chosen in ("nearest", "rest"):
            if chosen == "nearest":
                row, column = np.repeat(np.arange(len(part)), nearest.shape[1]), nearest.ravel()
                row, column = (x[upper[row, column] > -np.inf] for x in (row, column))
            else:
                np.put_along_axis(upper, nearest, -np.inf, axis=1)
                row, column = np.nonzero((upper >= best.least()[first : first + step, None]) & (upper > -np.inf))
            scores = np.concatenate(
                [np.einsum("ij,ij->i", part[row[i : i + 50_000]], vectors[column[i : i + 50_000]]) for i in range(0, len(row) or 1, 50_000)]
            )
            best.add(row + first, ids[column], scores.astype(np.int64))


def top_matches(
    vectors: DataFrame, queries: DataFrame, top: int = TOP, scale: float = SCALE, query_block: int = QUERY_BLOCK
) -> DataFrame:
    """The ``top`` rows of ``vectors`` with the highest inner product for each query.

    Both need ``vec_id`` and ``embedding``; components count as
    floor(``scale`` x component).  Returns ``query_id``, ``rank`` (from 1),
    ``vec_id`` and ``score``; ties go to the smaller ``vec_id``, and a query
    never finds rows with its own id.  Vectors that are NULL or hold a NULL or
    non-finite component take no part; a shorter vector counts as ending in
    zeros.  Scores are exact below 2^53.  Queries go to the executors in blocks
    of about ``query_block``; each block scans the vectors once.
    """
    spark = vectors.sparkSession

    def whole(df: DataFrame) -> DataFrame:
        numbers = F.transform("embedding", lambda x: F.floor(x.cast("double") * F.lit(scale)).cast("double"))
        sound = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
        return df.where(F.col("embedding").isNotNull() & sound).select(F.col("vec_id").cast("bigint").alias("vec_id"), numbers.alias("vector"))

    asked, rows = whole(queries), whole(vectors)
    blocks = max(1, math.ceil(asked.count() / query_block))
    found = []
    for block in range(blocks):
        own = asked.where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == block).toArrow()
        shared = spark.sparkContext.broadcast(
            (own["vec_id"].to_numpy(), as_matrix(pa.concat_arrays([pa.array([], own["vector"].type), *own["vector"].chunks])))
        )

        def search(batches, shared=shared):
            query_ids, matrix = shared.value
            best = Best(len(query_ids), top)
            for batch in batches:
                if len(batch) and len(query_ids):
                    exact = as_matrix(batch.column("vector"), matrix.shape[1])
                    scan(best, query_ids, matrix, batch.column("vec_id").to_numpy(), exact, top)
            yield pa.RecordBatch.from_arrays(
                [pa.array(query_ids[best.query]), pa.array(best.ids), pa.array(best.scores)], ["query_id", "vec_id", "score"]
            )

        found.append(rows.mapInArrow(search, "query_id bigint, vec_id bigint, score bigint"))
    merged = found[0]
    for part in found[1:]:
        merged = merged.union(part)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return merged.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, tables: str) -> DataFrame:
    """The 20 best matches among all embeddings for every 20th one (by id)."""
    vectors = read_table(spark, tables, "embeddings").select("vec_id", "embedding")
    return top_matches(vectors, vectors.where(F.col("vec_id") % QUERY_EVERY == 0))
