"""Exact search for the vectors with the highest inner products.

Components are taken as small integers, a vector's impacts on its dimensions. An index
block orders its postings by impact: the first segment holds the components of largest
magnitude, the next one the smaller ones, and so on. Scores are built up a segment at a
time for all of a block's queries. After each segment, what a vector can still gain or
lose is at most the product of the query's length and the length of the vector's
components to come. Once the vectors that may still be among the best are few, and only
then, the search stops and scores those exactly in integers.

Queries and vectors meet in pairs of bounded blocks, and each pair passes on its best
vectors alone. Vectors that are NULL or hold a NULL or non-finite component take no part;
shorter vectors count as padded with zeros. Repeated rows count once. A query is never its
own answer; equal scores rank the smaller vec_id first.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sightline.llm.work import read_table, stored

#: Segment ends as shares of a block's components, from the largest magnitude down.
SEGMENTS = (0.75, 0.9, 0.97)
#: The search stops early once at most this share of a block's vectors is left.
FEW = 0.05
VECTORS, QUERIES = 8192, 1024


def impacts(vectors: DataFrame, scale: int = 64) -> DataFrame:
    """vec_id and ``impacts``, the components times ``scale`` rounded down, of usable vectors."""
    values = F.transform("embedding", lambda x: x.cast("double"))
    usable = F.forall(values, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return (vectors.where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & usable)
            .select("vec_id", F.transform(values, lambda x: F.floor(x * scale)).alias("impacts")).distinct())


def matrix(column: pa.Array, width: int) -> np.ndarray:
    ends, out = column.offsets.to_numpy(), np.zeros((len(column), width), np.int64)
    values, sizes = column.values.to_numpy(), np.diff(ends)
    out[np.repeat(np.arange(len(column)), sizes), np.arange(ends[0], ends[-1]) - np.repeat(ends[:-1], sizes)] = values[ends[0]:ends[-1]]
    return out


def segments(index: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """Per segment its components (zero elsewhere) and the lengths of what follows."""
    size = np.abs(index)
    bounds = [*np.quantile(size, [1 - share for share in SEGMENTS]), -1.0]
    found, above = [], np.inf
    for bound in bounds:
        part = np.where((size > bound) & (size <= above), index, 0).astype(np.float64)
        rest = np.sqrt((np.where(size <= bound, index, 0).astype(np.float64) ** 2).sum(axis=1))
        found.append((part, rest))
        above = bound
    return found


def best(index: np.ndarray, ids: np.ndarray, queries: np.ndarray, query_ids: np.ndarray, k: int):
    """Arrays (query_id, vec_id, score) of each query's ``k`` best vectors of a block, ties included."""
    score, length = np.zeros((len(queries), len(ids))), np.sqrt((queries.astype(np.float64) ** 2).sum(axis=1))
    own = query_ids[:, None] == ids[None, :]
    for part, rest in segments(index):
        score += queries.astype(np.float64) @ part.T
        slack = length[:, None] * rest[None, :] * (1 + 1e-9)
        low = np.where(own, -np.inf, score - slack)
        bar = np.partition(low, -k, axis=1)[:, -k] if len(ids) > k else np.full(len(queries), -np.inf)
        possible = (score + slack >= bar[:, None]) & ~own
        if possible.mean() <= FEW:
            break
    q, v = np.nonzero(possible)
    exact = np.concatenate([np.einsum("ij,ij->i", queries[q[i:i + 100_000]], index[v[i:i + 100_000]])
                            for i in range(0, max(len(q), 1), 100_000)])
    order = np.lexsort((ids[v], -exact, q))
    q, v, exact = q[order], v[order], exact[order]
    place = np.arange(len(q)) - np.searchsorted(q, q)
    top = place < k
    return query_ids[q[top]], ids[v[top]], exact[top]


def search(vectors: DataFrame, is_query, k: int = 20) -> DataFrame:
    """query_id, rank, vec_id and score of the ``k`` best vectors for each query.

    ``vectors`` has vec_id and impacts; ``is_query`` is a condition on its columns.
    """
    vectors = stored(vectors, "impacts")
    total, asked, width = vectors.agg(F.count("*"), F.count_if(is_query), F.coalesce(F.max(F.size("impacts")), F.lit(0))).first()
    parts, groups = -(-total // VECTORS) or 1, -(-asked // QUERIES) or 1

    def dealt(rows, own, count, other, others, asks):
        return rows.select(F.pmod(F.xxhash64("vec_id"), F.lit(count)).cast("int").alias(own),
                           F.explode(F.sequence(F.lit(0), F.lit(others - 1))).alias(other), F.lit(asks).alias("asks"), "vec_id", "impacts")

    def compare(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        asks = table.column("asks").to_numpy()
        ids = table.column("vec_id").to_numpy()
        rows = matrix(table.column("impacts").chunk(0), width)
        found = best(rows[~asks], ids[~asks], rows[asks], ids[asks], k) if asks.any() and not asks.all() else [np.zeros(0, np.int64)] * 3
        return pa.table(dict(zip(("query_id", "vec_id", "score"), found)))

    pairs = dealt(vectors, "part", parts, "query_group", groups, False).unionByName(
        dealt(vectors.where(is_query), "query_group", groups, "part", parts, True))
    found = pairs.groupBy("part", "query_group").applyInArrow(compare, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def embedding_search(spark: SparkSession, root: str) -> DataFrame:
    """The 20 best matches of every twentieth stored embedding among all others."""
    return search(impacts(read_table(spark, root, "embeddings")), F.col("vec_id") % 20 == 0)
