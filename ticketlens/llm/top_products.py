"""Exact top-k search by integer inner product, with sorted lists read in step.

Every coordinate of the candidates is a list sorted by value, read from its high end where the
query's coordinate is positive and from its low end where it is negative. After each stretch,
what is read gives every candidate a lower and an upper bound of its score: unread coordinates
lie between the last value read and the far end of their list. A candidate whose upper bound is
below the k-th best lower bound can't qualify. The lists are read on until few are left, whose
scores are then resolved. No list is read at random places before that.

Queries and candidates meet in blocks of bounded size, all queries of a block at once, so the
bounds are matrix products.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Rows of one block; a task holds one block of queries and one of candidates.
QUERY_BLOCK = 2_048
CANDIDATE_BLOCK = 8_192
#: Shares of each list that are read before candidates are judged.
DEPTHS = (0.8, 0.9)


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    """Integer rows as a matrix; rows shorter than the longest end in zeros."""
    lists = column.combine_chunks()
    counts = np.diff(lists.offsets.to_numpy())
    out = np.zeros((len(lists), counts.max(initial=0)), np.int64)
    out[np.arange(out.shape[1]) < counts[:, None]] = lists.flatten().to_numpy()
    return out


def top_products(queries: np.ndarray, rows: np.ndarray, own: np.ndarray, k: int) -> list[np.ndarray]:
    """For each query the rows that can be among its ``k`` best; ties with the last stay.

    ``own[i, j]`` marks rows that query i must leave out.
    """
    width = max(queries.shape[1], rows.shape[1])
    queries = np.pad(queries, ((0, 0), (0, width - queries.shape[1])))
    rows = np.pad(rows, ((0, 0), (0, width - rows.shape[1])))
    largest = float(np.abs(queries).max(initial=0)) * float(np.abs(rows).max(initial=0)) * max(width, 1)
    kind = np.float32 if largest < 2**24 else np.float64 if largest < 2**53 else np.int64
    up, down = np.maximum(queries, 0).astype(kind), np.minimum(queries, 0).astype(kind)
    k = min(k, rows.shape[0])
    lists = np.sort(rows, axis=0).astype(kind)  # one sorted list for each coordinate
    values = rows.astype(kind)
    least, most = lists[0], lists[-1]
    alive = ~own
    for depth in DEPTHS:
        read = min(len(rows) - 1, int(depth * len(rows)))
        high, low = lists[len(rows) - 1 - read], lists[read]
        upper = up @ np.maximum(values, high).T + down @ np.minimum(values, low).T
        lower = up @ np.where(values >= high, values, least).T + down @ np.where(values <= low, values, most).T
        lower[own] = np.iinfo(np.int64).min if kind is np.int64 else -np.inf
        bar = np.partition(lower, len(rows) - k, axis=1)[:, len(rows) - k]
        alive &= upper >= bar[:, None]
        if alive.mean() < 0.05:
            break
    found = []
    dense = up @ values.T + down @ values.T if alive.mean() >= 0.05 else None
    for i, left in enumerate(alive):
        at = np.flatnonzero(left)
        score = dense[i, at] if dense is not None else values[at] @ (up[i] + down[i])
        if len(at) > k:
            keep = score >= np.partition(score, len(at) - k)[len(at) - k]
            at, score = at[keep], score[keep]
        found.append(np.stack([at, score.astype(np.int64)]))
    return found


def _searched(queries: pa.Table, rows: pa.Table, k: int) -> pa.Table:
    out: list[np.ndarray] = []
    if queries.num_rows and rows.num_rows:
        asked, ids = queries["id"].to_numpy(), rows["id"].to_numpy()
        best = top_products(_matrix(queries["vector"]), _matrix(rows["vector"]), asked[:, None] == ids[None], k)
        for query, (at, score) in zip(asked, best, strict=True):
            order = np.lexsort([ids[at], -score])[:k]
            out.append(np.stack([np.full(len(order), query), ids[at][order], score[order]]))
    found = np.concatenate(out, axis=1) if out else np.zeros((3, 0), np.int64)
    return pa.table({"query_id": found[0], "vec_id": found[1], "score": found[2]})


def scaled(vector: Column, scale: int) -> Column:
    """Each component times ``scale``, rounded down; null if the vector or a component is null or not finite."""
    usable = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(usable, F.transform(vector, lambda x: F.floor(x.cast("double") * scale)))


def search_top_products(
    vectors: DataFrame, is_query: Column, k: int = 20, scale: int = 64, id_column: str = "vec_id", vector_column: str = "embedding"
) -> DataFrame:
    """The ``k`` rows with the highest inner product for each row that ``is_query`` marks.

    Components count as floor(scale * x). A query's own id is no candidate; of equal scores the
    smaller id comes first; where there are fewer rows, all are returned. Rows with a null id, or
    a vector that is null or has a null or non-finite component, take no part. Where vectors
    differ in length, missing components count as 0.
    """
    rows = vectors.withColumn("__asked", is_query).select(
        F.col(id_column).cast("long").alias("id"), scaled(F.col(vector_column), scale).alias("vector"), "__asked"
    )
    rows = rows.where("id is not null and vector is not null")
    size = rows.agg(F.count(F.lit(1)).alias("all"), F.count_if("__asked").alias("asked")).first()
    q_blocks, c_blocks = -(-size["asked"] // QUERY_BLOCK) or 1, -(-size["all"] // CANDIDATE_BLOCK) or 1

    def block(blocks: int, salt: int) -> Column:
        return F.pmod(F.xxhash64("id", F.lit(salt)), F.lit(blocks)).cast("int")

    def every(blocks: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))

    asked = rows.where("__asked").select("id", "vector", block(q_blocks, 1).alias("q"), every(c_blocks).alias("c"))
    candidates = rows.select("id", "vector", every(q_blocks).alias("q"), block(c_blocks, 2).alias("c"))
    found = asked.groupBy("q", "c").cogroup(candidates.groupBy("q", "c")).applyInArrow(
        lambda queries, rows: _searched(queries, rows, k), "query_id long, vec_id long, score long"
    )
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")
