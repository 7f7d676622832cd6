"""Exact top-k by inner product with block-at-a-time pruning.

Vectors are kept in blocks of neighbouring ids with the largest and smallest
value of each component.  A query's best possible score in a block is the sum
of its best products; blocks are scored in that order until the next bound is
below the k-th score found.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskbook.llm.ranges import quantile_borders, range_number

BLOCK = 512
GROUP = 16_384  # vectors that a task holds
PACK = 1024  # queries that meet them together


def integer_vectors(vectors: DataFrame, id_col: str, vector_col: str, scale: int) -> DataFrame:
    """(id, v) with each component x as floor(scale * x); vectors that are null
    or hold null or non-finite components are left out."""
    x = F.transform(F.col(vector_col), lambda e: e.cast("double"))
    usable = x.isNotNull() & F.forall(x, lambda e: e.isNotNull() & ~F.isnan(e) & (F.abs(e) != float("inf")))
    return vectors.where(usable & F.col(id_col).isNotNull()).select(
        F.col(id_col).cast("long").alias("id"), F.transform(x, lambda e: F.floor(e * scale).cast("long")).alias("v"))


def _matrix(vectors: list[np.ndarray], width: int) -> np.ndarray:
    """Rows padded with zeros; as doubles when all sums are exact in them."""
    out = np.zeros((len(vectors), width), np.int64)
    for row, v in zip(out, vectors, strict=True):
        row[: len(v)] = v
    return out


def best_in_blocks(ids: np.ndarray, matrix: np.ndarray, query_ids: np.ndarray, queries: np.ndarray,
                   k: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each query its k best (ids, scores), ties to smaller ids."""
    order = np.argsort(ids, kind="stable")
    ids, matrix = ids[order], matrix[order]
    limit = max(1, int(np.abs(matrix).max(initial=0))) * max(1, int(np.abs(queries).max(initial=0))) * matrix.shape[1]
    if limit >= 2**63:
        raise ValueError("vector components are too large: scores do not fit 64 bits")
    if limit < 2**53:
        matrix, queries = matrix.astype(np.float64), queries.astype(np.float64)
    blocks = [slice(i, i + BLOCK) for i in range(0, len(ids), BLOCK)]
    high, low = (np.array([f(matrix[b], axis=0) for b in blocks]) for f in (np.max, np.min))
    bounds = np.maximum(queries, 0) @ high.T + np.minimum(queries, 0) @ low.T
    for query_id, query, bound in zip(query_ids, queries, bounds, strict=True):
        best, scores = np.empty(0, np.int64), np.empty(0, matrix.dtype)
        for b in np.argsort(-bound, kind="stable"):
            if len(best) == k and bound[b] < scores[-1]:
                break
            found = matrix[blocks[b]] @ query
            own = ids[blocks[b]]
            keep = own != query_id
            if len(best) == k:
                keep &= found >= scores[-1]
            best, scores = np.concatenate([best, own[keep]]), np.concatenate([scores, found[keep]])
            top = np.lexsort((best, -scores))[:k]
            best, scores = best[top], scores[top]
        yield query_id, best, scores.astype(np.int64)


def exact_top_k(vectors: DataFrame, queries: DataFrame, k: int = 20, *, id_col: str = "vec_id",
                vector_col: str = "embedding", scale: int = 64) -> DataFrame:
    """The ``k`` rows of ``vectors`` with the highest inner product for each row
    of ``queries``: query_id, rank (from 1), vec_id, score.

    Components are compared as integers, floor(scale * x), so scores are exact.
    Scores beyond 64 bits stop the job.  Of rows with one id, that with the
    smallest components counts.  A query does not find its own id.  Equal scores rank by id;
    fewer than ``k`` others give fewer rows.  Unusable vectors and null ids
    take no part on either side; short vectors count as padded with zeros.
    Blocks of queries meet groups of vectors, a bounded number of each per task.
    """
    rows = integer_vectors(vectors, id_col, vector_col, scale)
    wanted = integer_vectors(queries, id_col, vector_col, scale)
    n, width = rows.agg(F.count(F.lit(1)), F.max(F.size("v"))).first()
    packs, width = max(1, -(-wanted.count() // PACK)), max(width or 0, 1)
    # Neighbouring ids share a group, so that blocks cover ranges of ids; quantiles give groups of one size.
    borders = quantile_borders(rows, "id", -(-n // GROUP))
    groups = len(borders) + 1
    rows = rows.withColumn("group", range_number(F.col("id"), borders))
    meeting = wanted.select(
        "id", "v", F.pmod(F.xxhash64("id"), F.lit(packs)).cast("int").alias("pack"),
        F.explode(F.sequence(F.lit(0), F.lit(groups - 1))).alias("group"))
    copies = rows.select("id", "v", F.explode(F.sequence(F.lit(0), F.lit(packs - 1))).alias("pack"), "group")

    def one_per_id(vectors: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
        vectors = vectors.assign(v=vectors["v"].map(lambda v: tuple(v[:width]))).sort_values(["id", "v"])
        vectors = vectors.drop_duplicates("id")
        return vectors["id"].to_numpy(), _matrix(vectors["v"].tolist(), width)

    def search(asked: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(asked) and len(held):
            found = best_in_blocks(*one_per_id(held), *one_per_id(asked), k)
            out = [pd.DataFrame({"query_id": q, "vec_id": ids, "score": scores}) for q, ids, scores in found]
        return pd.concat(out) if out else pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="int64")

    near = meeting.groupBy("pack", "group").cogroup(copies.groupBy("pack", "group")).applyInPandas(
        search, "query_id long, vec_id long, score long")
    ranked = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return near.withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")
