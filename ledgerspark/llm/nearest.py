"""Exact search for the vectors with the highest inner products, by branch and bound over columns.

Vectors lie in vertical order: one array per dimension.  The products of a
query are summed dimension block by block.  After each block the norms of what
remains bound every final score from both sides; candidates that can't reach the
k-th best lower bound are dropped, and the next block reads only the survivors.

Queries and candidates are cut into blocks of bounded size, every block of
queries meets every block of candidates once, and the best of each meeting are ranked.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerspark.tables import read_table

DIMENSIONS = 16
QUERY_ROWS, CANDIDATE_ROWS = 4096, 8192


def best_products(queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray, k: int) -> list[tuple[int, int, int]]:
    """``(query id, id, score)`` of each query's ``k`` best vectors; ties go to the smaller id, its own id is left out."""
    largest = float(np.abs(queries).max(initial=0)) * float(np.abs(vectors).max(initial=0)) * queries.shape[1]
    kind = np.float64 if largest < 2**52 else np.int64  # both exact
    columns, queries = np.ascontiguousarray(vectors.T.astype(kind)), queries.astype(kind)
    cuts = list(range(0, len(columns), DIMENSIONS)) + [len(columns)]
    rest = [np.sqrt((columns[c:].astype(np.float64) ** 2).sum(axis=0)) for c in cuts]
    found = []
    for query, name in zip(queries, query_ids.tolist()):
        alive = np.flatnonzero(ids != name)
        score = np.zeros(len(alive), kind)
        for n, (a, b) in enumerate(zip(cuts[:-1], cuts[1:]), 1):
            score += query[a:b] @ columns[a:b, alive]
            if len(alive) > k and b < len(columns):
                bound = rest[n][alive] * np.sqrt((query[b:].astype(np.float64) ** 2).sum()) * (1 + 1e-9) + 1
                least = np.partition(score - bound, len(alive) - k)[len(alive) - k]
                keep = score + bound >= least
                alive, score = alive[keep], score[keep]
        order = np.lexsort((ids[alive], -score))[:k]
        found += [(name, i, s) for i, s in zip(ids[alive[order]].tolist(), score[order].astype(np.int64).tolist())]
    return found


def top_products(queries: DataFrame, vectors: DataFrame, k: int = 10, id_col: str = "vec_id", vector_col: str = "vector") -> DataFrame:
    """``(query_id, rank, id_col, score)``: the ``k`` vectors with the highest integer inner products with each query.

    Both frames hold ``id_col`` and an ``array<long>``.  Ties go to the smaller
    id; a query never finds a row with its own id; all candidates come back if
    there are fewer than ``k``.  Rows with a null id or vector, and vectors of
    another length than the query's, take no part.  Rows that repeat an id are
    candidates of their own, and answer once as queries.
    """
    columns = [F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("vector"), F.size(vector_col).alias("length")]
    given = [f.select(*columns).where("id IS NOT NULL AND vector IS NOT NULL") for f in (queries.dropDuplicates([id_col]), vectors)]
    parts = [1 + f.count() // size for f, size in zip(given, (QUERY_ROWS, CANDIDATE_ROWS))]
    own = [F.pmod(F.xxhash64("id", F.lit(n)), F.lit(p)).cast("int") for n, p in enumerate(parts)]
    every = [F.explode(F.sequence(F.lit(0), F.lit(p - 1))) for p in parts]
    left = given[0].withColumn("q", own[0]).select("*", every[1].alias("c"))
    right = given[1].withColumn("c", own[1]).select("*", every[0].alias("q"))

    def meet(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(left) and len(right):
            sides = [(np.stack(f["vector"].to_numpy()).astype(np.int64), f["id"].to_numpy()) for f in (left, right)]
            found = best_products(*sides[0], *sides[1], k)
        return pd.DataFrame(found, columns=["query_id", "id", "score"]).astype("int64")

    keys = ["q", "c", "length"]
    best = left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInPandas(meet, "query_id long, id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id"))
    return best.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", F.col("id").alias(id_col), "score")


def nearest_embeddings(spark, sf_dir: str, k: int = 10, every: int = 100) -> DataFrame:
    """The nearest embeddings of every row whose id is divisible by ``every``, among all rows."""
    rows = read_table(spark, sf_dir, "embeddings").select("vec_id", F.col("embedding").cast("array<double>").alias("x"))
    finite = F.forall("x", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    whole = rows.where(F.col("x").isNotNull() & finite).select("vec_id", F.transform("x", lambda v: F.floor(v * 1024)).alias("vector"))
    return top_products(whole.where(F.col("vec_id") % every == 0), whole, k)
