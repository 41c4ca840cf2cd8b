"""Nearest neighbours by inner product with a permutation index.

A vector is represented by the pivots nearest to it, in order. Pivot inverted
files hold for every pivot the vectors that list it, with the place it has
there. A query reads the files of its own pivots, which gives the footrule
distance between its order and every vector's, and the vectors of the least
distance are ranked again by their exact inner products.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PIVOTS = 256
LISTED = 64  # pivots that represent a vector
SHARE = 0.12  # of a shard's vectors that are ranked again
LEAST = 400
SHARD_ROWS = 8192


class PermutationIndex:
    """The inverted files of one shard of vectors."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, pivots: np.ndarray, listed: int = LISTED) -> None:
        self.ids, self.vectors, self.pivots = ids, vectors, pivots
        self.listed = min(listed, len(pivots), 255)
        # One file per pivot: for each vector the pivot's weight, which falls with its place; 0 if not listed.
        self.files = np.ascontiguousarray(self.weights(vectors).T)

    def weights(self, vectors: np.ndarray) -> np.ndarray:
        """For each vector and pivot, how many places from the end of the vector's list the pivot stands."""
        nearest = np.argsort(-(vectors @ self.pivots.T), axis=1, kind="stable")[:, : self.listed]
        found = np.zeros((len(vectors), len(self.pivots)), np.uint8)
        np.put_along_axis(found, nearest, np.arange(self.listed, 0, -1, dtype=np.uint8)[None], 1)
        return found

    def search(self, vector: np.ndarray, weights: np.ndarray, count: int, ranked: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and inner products of the ``count`` best of the ``ranked`` vectors least far by footrule."""
        own = np.flatnonzero(weights)
        # The footrule distance of two lists is a constant less twice the sum of the smaller weights.
        alike = np.minimum(self.files[own], weights[own, None]).sum(axis=0, dtype=np.uint16)
        near = np.argpartition(alike, len(alike) - ranked)[-ranked:] if ranked < len(alike) else np.arange(len(alike))
        # Summed in the same order for every row, so that equal vectors tie exactly; a matrix product need not.
        scores = np.einsum("ij,j->i", self.vectors[near], vector)
        best = np.lexsort((self.ids[near], -scores))[:count]
        return self.ids[near][best], scores[best]


def usable(vector: Column) -> Column:
    """Whether a vector has components, all of them finite numbers and not all zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def nearest(vectors: DataFrame, queries: DataFrame, count: int = 20, share: float = SHARE, least: int = LEAST) -> DataFrame:
    """The ``count`` nearest vectors of every query: query_id, rank, vec_id and score.

    Both frames have vec_id and embedding. Vectors that are null, zero, not
    finite or of another length than most take no part, nor do rows without a
    vec_id. A query never finds its own vec_id. Ties go to the smaller vec_id.
    Pivots are a fixed number of vectors, chosen by a hash of their vec_id.
    """
    clean = lambda df: df.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>")).where(
        F.col("vec_id").isNotNull() & usable(F.col("embedding"))
    )
    rows, asked = clean(vectors), clean(queries)
    lengths = rows.groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), "n").first()
    size = lengths.n if lengths else 0
    rows, asked = rows.where(F.size("embedding") == size), asked.where(F.size("embedding") == size)
    # Of equal vectors only the smallest ids can be among the nearest, one more than asked for lest one is the query.
    copies = Window.partitionBy("embedding").orderBy("vec_id")
    rows = rows.withColumn("copy", F.row_number().over(copies)).where(F.col("copy") <= count + 1)
    pivots = rows.where(F.col("copy") == 1).orderBy(F.xxhash64("vec_id")).limit(PIVOTS).collect()
    pivots = np.array([p.embedding for p in pivots], float).reshape(len(pivots), size)
    shards = max(1, math.ceil((lengths["count"] if lengths else 0) / SHARD_ROWS))

    # Every shard of vectors meets the whole set of queries, which stream through it.
    shard = F.pmod(F.xxhash64("vec_id"), F.lit(shards)).cast("int")
    held = rows.select(shard.alias("shard"), F.lit(0).alias("asks"), "vec_id", "embedding")
    everywhere = F.explode(F.sequence(F.lit(0), F.lit(shards - 1)))
    coming = asked.select(everywhere.alias("shard"), F.lit(1).alias("asks"), "vec_id", "embedding")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, ids, values, index = None, [], [], None
        for batch in batches:
            columns = [np.asarray(batch[c]) for c in ("shard", "asks", "vec_id")]
            matrix = np.asarray(batch["embedding"].flatten()).reshape(-1, size)
            edges = np.flatnonzero(np.diff(columns[0]) | np.diff(columns[1])) + 1
            for a, b in zip([0, *edges], [*edges, batch.num_rows], strict=True):
                if a == b:
                    continue
                if columns[0][a] != current:
                    current, ids, values, index = columns[0][a], [], [], None
                if not columns[1][a]:
                    ids.append(columns[2][a:b])
                    values.append(matrix[a:b])
                    continue
                if not ids:
                    continue
                index = index or PermutationIndex(np.concatenate(ids), np.concatenate(values), pivots)
                ranked = max(least, math.ceil(share * len(index.ids)))
                found = []
                for query, vector, weights in zip(columns[2][a:b].tolist(), matrix[a:b], index.weights(matrix[a:b]), strict=True):
                    near, scores = index.search(vector, weights, count + 1, ranked)
                    other = near != query
                    found.append((np.full(int(other.sum()), query), near[other], scores[other]))
                yield pa.record_batch([pa.array(np.concatenate(c)) for c in zip(*found, strict=True)], ["query_id", "vec_id", "score"])

    dealt = held.unionByName(coming).repartition("shard").sortWithinPartitions("shard", "asks", "vec_id")
    found = dealt.mapInArrow(search, "query_id long, vec_id long, score double").distinct()
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= count).select("query_id", "rank", "vec_id", "score")
