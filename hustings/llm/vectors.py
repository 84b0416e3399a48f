"""Exact top-k search by inner product with ball trees.

Vectors are dealt to shards, each with a ball tree.  A query block descends a
shard's tree with all queries whose best possible product with a ball,
``q . centre + |q| * radius``, still reaches their current k-th score; the more
promising child comes first.  All other shards start from the k-th scores of the first.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hustings.llm.tables import matrix, staged

#: Vectors in a shard and queries in a block.  Every block meets every shard, so larger ones are copied less often.
SHARD_ROWS = 16384
BLOCK_QUERIES = 8192
_LEAF = 256


def whole_vectors(vectors: DataFrame, scale: int = 64, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """(key, vector) with every component x as floor(scale * x).

    Rows without key and vectors that are null or hold null or non-finite
    components are left out.
    """
    bad = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
    fit = vectors.where(F.col(key).isNotNull() & F.col(vector).isNotNull() & ~F.exists(vector, lambda x: F.coalesce(bad(x), F.lit(True))))
    return fit.select(key, F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("double")).alias(vector))


class BallTree:
    """A binary tree of balls over the rows of a matrix, with the rows' ids."""

    def __init__(self, ids: np.ndarray, rows: np.ndarray):
        self.ids, self.rows = ids, rows
        self.order = np.arange(len(ids))
        self.root = self._node(0, len(ids))
        self.ids, self.rows = ids[self.order], rows[self.order]

    def _node(self, start: int, stop: int) -> tuple:
        at = self.order[start:stop]
        points = self.rows[at]
        centre = points.mean(axis=0)
        away = np.linalg.norm(points - centre, axis=1)
        radius, children = away.max(), ()
        if stop - start > _LEAF and radius > 0:
            far = points[away.argmax()]
            other = points[np.linalg.norm(points - far, axis=1).argmax()]
            # Rows are split at the median along the line between two far points.
            self.order[start:stop] = at[np.argsort(points @ (other - far), kind="stable")]
            middle = (start + stop) // 2
            children = (self._node(start, middle), self._node(middle, stop))
        return start, stop, centre, radius, children

    def search(self, queries: np.ndarray, own: np.ndarray, kth: np.ndarray, k: int) -> tuple[np.ndarray, ...]:
        """(query position, id, score) of the k best rows per query that reach its ``kth`` score, which is raised."""
        lengths = np.linalg.norm(queries, axis=1)
        top = np.full((len(queries), k), -np.inf)
        bound = lambda node, q: queries[q] @ node[2] + lengths[q] * node[3]
        found, held = [], 0
        work = [(self.root, np.arange(len(queries)))]
        while work:
            node, q = work.pop()
            # The slack covers rounding in the bound; equal scores must still be seen for their ids.
            upper = bound(node, q)
            q = q[upper + 1e-6 + 1e-9 * np.abs(upper) >= kth[q]]
            if not len(q):
                continue
            start, stop, _, _, children = node
            if children:
                work += sorted(((c, q) for c in children), key=lambda c: bound(c[0], q).sum())
                continue
            scores = queries[q] @ self.rows[start:stop].T
            scores[self.ids[start:stop] == own[q][:, None]] = -np.inf
            # Most leaves have nothing for most queries, which need no further look.
            some = scores.max(axis=1) >= kth[q]
            q, scores = q[some], scores[some]
            top[q] = np.partition(np.concatenate([top[q], scores], axis=1), stop - start, axis=1)[:, -k:]
            kth[q] = np.maximum(kth[q], top[q].min(axis=1))
            i, j = np.nonzero((scores >= kth[q][:, None]) & (scores > -np.inf))
            found.append((q[i], self.ids[start:stop][j], scores[i, j]))
            held += len(i)
            if held > 1 << 21:
                found = [_best(found, k)]
                held = len(found[0][0])
        return _best(found, k)


def _best(found: list[tuple[np.ndarray, ...]], k: int) -> tuple[np.ndarray, ...]:
    """The k highest scores per query, ties to the smaller id."""
    if not found:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)
    q, ids, scores = (np.concatenate(x) for x in zip(*found, strict=True))
    order = np.lexsort((ids, -scores, q))
    q, ids, scores = q[order], ids[order], scores[order]
    keep = np.arange(len(q)) - np.searchsorted(q, q) < k
    return q[keep], ids[keep], scores[keep]


def _dealt(df: DataFrame, rows: int, name: str, key: str, vector: str) -> tuple[DataFrame, int]:
    """(id, v, ``name``): rows dealt to parts of about ``rows``, and the number of parts."""
    count = max(1, -(-df.count() // rows))
    return df.select(F.col(key).alias("id"), F.col(vector).alias("v"), F.pmod(F.xxhash64(key), F.lit(count)).alias(name)), count


def top_inner_products(
    queries: DataFrame, vectors: DataFrame, k: int = 20, key: str = "vec_id", vector: str = "embedding"
) -> DataFrame:
    """(query_id, rank, key, score): each query's k highest inner products, ties to the smaller key.

    Inputs hold whole numbers, so products below 2**53 are exact.  A query never
    finds its own key.  Rows that repeat a key count once.
    """
    vectors = staged(vectors.dropDuplicates([key]), "vectors")
    queries = staged(queries.dropDuplicates([key]), "queries")
    width = max(vectors.agg(F.max(F.size(vector))).first()[0] or 0, queries.agg(F.max(F.size(vector))).first()[0] or 0)
    given, shards = _dealt(vectors, SHARD_ROWS, "shard", key, vector)
    asked, blocks = _dealt(queries, BLOCK_QUERIES, "block", key, vector)
    rows_of = lambda table: (table["id"].to_numpy(), matrix(table["v"].combine_chunks(), width, "float64"))

    def search(asked: pa.Table, given: pa.Table) -> pa.Table:
        ids, found, scores = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)
        if len(asked) and len(given):
            own, rows = rows_of(asked)
            q, found, scores = BallTree(*rows_of(given)).search(rows, own, asked["floor"].to_numpy().copy(), k)
            ids = own[q]
        return pa.table({"query_id": ids, "vec_id": found, "score": scores})

    def met(asked: DataFrame, first: int, stop: int) -> DataFrame:
        """What every block finds in the shards from ``first`` to before ``stop``; a task holds one of each."""
        every = lambda start, end: F.explode(F.sequence(F.lit(start).cast("long"), F.lit(end - 1).cast("long")))
        left = asked.withColumn("shard", every(first, stop)).groupBy("block", "shard")
        right = given.where(F.col("shard").between(first, stop - 1)).withColumn("block", every(0, blocks)).groupBy("block", "shard")
        return left.cogroup(right).applyInArrow(search, "query_id long, vec_id long, score double")

    # One shard gives every query a first k-th score, from which all other shards start.
    none = F.lit(float("-inf"))
    found = staged(met(asked.withColumn("floor", none), 0, 1), "seed-scores")
    if shards > 1:
        floors = found.groupBy(F.col("query_id").alias("id")).agg(F.when(F.count(F.lit(1)) == k, F.min("score")).alias("floor"))
        found = found.union(met(asked.join(floors, "id", "left").withColumn("floor", F.coalesce("floor", none)), 1, shards))
    ranked = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= k).select(
        "query_id", "rank", F.col("vec_id").alias(key), F.col("score").cast("long").alias("score")
    )


def nearest_vectors(spark: SparkSession, source: str) -> DataFrame:
    """The 20 best matches of every twentieth vector among all vectors of the source folder."""
    vectors = whole_vectors(spark.read.parquet(f"{source}/embeddings.parquet"))
    return top_inner_products(vectors.where("vec_id % 20 = 0"), vectors)
