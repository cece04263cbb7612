"""Exact top-k inner products with the threshold algorithm.

Candidates are cut into blocks.  Within a block every dimension has a list of
the vectors sorted by that component.  A query reads all lists from its
favourable end, a stretch at a time, scores the vectors it meets, and stops once
the score that a vector made of the components last read would have (no unread
vector can score more) is below its k-th best score.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from almacen.llm.common import exact_integers, read, stored, within_64_bits

SCALE = 256
BLOCK = 8192


def threshold_top_k(vectors: np.ndarray, ids: np.ndarray, lists: np.ndarray, query: np.ndarray, own: int, k: int) -> list[tuple[int, int]]:
    """The k best (score, id) for `query` among the rows of `vectors`, but for id `own`.

    `lists[d]` holds the row numbers by ascending component d.  Ties go to the
    smaller id.
    """
    used = np.flatnonzero(query)
    n, weights, up = len(ids), query[used], query[used] > 0
    seen = np.zeros(n, bool)
    best_score, best_id = np.empty(0, np.int64), np.empty(0, np.int64)
    depth, step = 0, 4 * k
    while depth < n:
        upto = min(n, depth + step)
        if len(used):
            read_rows = np.concatenate([lists[used[up], n - upto : n - depth].ravel(), lists[used[~up], depth:upto].ravel()])
            fresh = np.zeros(n, bool)
            fresh[read_rows] = True
            rows = np.flatnonzero(fresh & ~seen)
            seen[rows] = True
        else:
            rows, upto = np.arange(n), n
        score = vectors[rows] @ query
        keep = ids[rows] != own
        best_score, best_id = np.concatenate([best_score, score[keep]]), np.concatenate([best_id, ids[rows][keep]])
        order = np.lexsort((best_id, -best_score))[:k]
        best_score, best_id = best_score[order], best_id[order]
        depth, step = upto, step * 2
        if depth < n and len(best_score) == k:
            edge = np.where(up, lists[used, n - depth], lists[used, depth - 1])
            if int((vectors[edge, used] * weights).sum()) < best_score[-1]:
                break
    return list(zip(best_score.tolist(), best_id.tolist()))


def _search_block(k: int):
    def search(queries: pd.DataFrame, block: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(queries) and len(block):
            vectors, wanted = exact_integers(block["v"], queries["v"])
            ids = block["id"].to_numpy()
            lists = np.argsort(vectors.T, axis=1, kind="stable").astype(np.int32)
            for own, query in zip(queries["id"], wanted):
                best = threshold_top_k(vectors, ids, lists, query, own, k)
                found += [(own, i, within_64_bits(s)) for s, i in best]
        return pd.DataFrame(found, columns=["query_id", "vec_id", "score"]).astype("int64")

    return search


def scaled(vector: Column) -> Column:
    """256 x of every component."""
    return F.transform(vector, lambda x: x.cast("double") * SCALE)


def _numbers(n: int) -> Column:
    return F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long")))


def top_inner_products(vectors: DataFrame, is_query: Column, k: int, block: int = BLOCK) -> DataFrame:
    """The k highest inner products of each query with all other vectors, components x counting as floor(256 x).

    Columns: query_id, rank (from 1), vec_id, score; fewer than k rows when
    there are fewer other vectors.  Vectors that are null, or hold a null or
    non-finite component, take no part; nor do rows without an id.  Rows with
    the same id count once, by their greatest vector.  Only vectors of equal
    length are compared.  Scores beyond 64 bits are given as the nearest that
    fits, and those of different blocks then count as equal.
    """
    usable = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x.cast("double")) < F.lit(float("inf"))))
    whole = vectors.filter(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & usable)
    rows = stored(
        whole.groupBy("vec_id").agg(F.max(scaled(F.col("embedding"))).alias("v")).select(F.col("vec_id").alias("id"), "v", F.size("v").alias("dims"), is_query.alias("is_query")),
        "vectors",
    )
    counts = rows.agg(F.count("*").alias("n"), F.count_if("is_query").alias("q")).first()
    blocks, query_blocks = max(1, -(-counts["n"] // block)), max(1, -(-counts["q"] // block))
    place = F.xxhash64("id")
    queries = rows.filter("is_query").select(
        "id", "v", "dims", F.pmod(place, F.lit(query_blocks)).alias("qb"), _numbers(blocks).alias("cb")
    )
    others = rows.select(
        "id", "v", "dims", _numbers(query_blocks).alias("qb"), F.pmod(place, F.lit(blocks)).alias("cb")
    )
    cell = ["dims", "qb", "cb"]
    found = queries.groupBy(*cell).cogroup(others.groupBy(*cell)).applyInPandas(_search_block(k), "query_id long, vec_id long, score long")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The five best matches of every vector whose id is divisible by 50."""
    return top_inner_products(read(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0, 5)
