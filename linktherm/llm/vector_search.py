"""Exact top-k inner-product search with block-at-a-time pruning.

Vectors lie in blocks of neighbouring ids with the largest and smallest value
of each component. A query's bound for a block is the sum of its best terms;
blocks are scored in order of these bounds until the bound falls below the
query's k-th score so far.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linktherm.llm.distributed import stage
from linktherm.session import ship_package

BLOCK = 512
GROUP_ROWS = 8192
EXACT_FLOAT = 1 << 53


def search_blocks(queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray,
                  k: int) -> tuple[list[np.ndarray], list[np.ndarray]]:
    """The k best vectors of each query, ties to the smaller id; a query's own id takes no part. ``ids`` ascend."""
    starts = np.arange(0, len(vectors), BLOCK)
    high, low = np.maximum.reduceat(vectors, starts), np.minimum.reduceat(vectors, starts)
    bounds = np.maximum(queries, 0) @ high.T + np.minimum(queries, 0) @ low.T
    order = np.argsort(-bounds, axis=1, kind="stable")
    found_ids, found_scores = [], []
    for q, query in enumerate(queries):
        top_ids, top = np.empty(0, np.int64), np.empty(0, vectors.dtype)
        for b in order[q]:
            if len(top) == k and bounds[q, b] < top[-1]:
                break
            at = slice(starts[b], starts[b] + BLOCK)
            score, own = vectors[at] @ query, ids[at]
            keep = own != query_ids[q]
            if len(top) == k:
                keep &= score >= top[-1]
            score, own = np.concatenate([top, score[keep]]), np.concatenate([top_ids, own[keep]])
            best = np.lexsort((own, -score))[:k]
            top, top_ids = score[best], own[best]
        found_ids.append(top_ids)
        found_scores.append(top)
    return found_ids, found_scores


def top_k(vectors: DataFrame, is_query: str, k: int = 5, scale: int = 256) -> DataFrame:
    """For every row of ``vectors`` (vec_id, embedding) where ``is_query`` holds, its k best other rows.

    Components become floor(scale * x) and scores are their integer inner products. Rows whose vector is null or empty
    or holds a null or non-finite component take no part; a shorter vector counts as padded with zeros. Returns
    query_id, rank (from 1), vec_id and score, ties to the smaller vec_id, all candidates if there are fewer than k.
    """
    ship_package(vectors.sparkSession)
    value = F.col("embedding")
    finite = F.forall(value, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    rows = vectors.where(value.isNotNull() & (F.size(value) > 0)).where(finite).select(
        "vec_id", F.expr(is_query).alias("asks"),
        F.transform(value, lambda x: F.floor(x.cast("double") * scale).cast("long")).alias("v"))
    rows = stage(rows, "vector_search")
    size = rows.agg(F.count("*").alias("n"), F.count_if("asks").alias("asking"), F.max(F.size("v")).alias("width")).first()
    groups, asking, width = -(-size["n"] // GROUP_ROWS), -(-size["asking"] // GROUP_ROWS), size["width"]

    def matrix(key, frame):
        frame = frame.sort_values("vec_id", kind="stable")
        v = np.zeros((len(frame), width), dtype=np.int64)
        for i, x in enumerate(frame["v"]):
            v[i, :len(x)] = x
        return pd.DataFrame([(int(key[0]), frame["vec_id"].to_numpy(dtype=np.int64).tobytes(), v.tobytes())],
                            columns=["block", "ids", "data"])

    def blocks(df: DataFrame, n: int) -> DataFrame:
        dealt = df.select("vec_id", "v", F.pmod(F.xxhash64("vec_id"), F.lit(max(1, n))).alias("part"))
        return dealt.groupBy("part").applyInPandas(matrix, "block int, ids binary, data binary")

    def score(batches):
        for frame in batches:
            for row in frame.itertuples(index=False):
                own, q = np.frombuffer(row.q_ids, np.int64), np.frombuffer(row.q_data, np.int64).reshape(-1, width)
                ids, v = np.frombuffer(row.ids, np.int64), np.frombuffer(row.data, np.int64).reshape(-1, width)
                if float(np.abs(q).max()) * float(np.abs(v).max()) * width < EXACT_FLOAT:
                    q, v = q.astype(np.float64), v.astype(np.float64)
                found, scores = search_blocks(q, own, v, ids, k)
                yield pd.DataFrame({"query_id": np.repeat(own, [len(f) for f in found]),
                                    "vec_id": np.concatenate(found), "score": np.concatenate(scores).astype(np.int64)})

    left = blocks(rows, groups).withColumn("q", F.explode(F.sequence(F.lit(0), F.lit(max(0, asking - 1)))))
    right = blocks(rows.where("asks"), asking).select(
        F.col("block").alias("q"), F.col("ids").alias("q_ids"), F.col("data").alias("q_data"),
        F.explode(F.sequence(F.lit(0), F.lit(max(0, groups - 1)))).alias("block"))
    # both sides hold many copies, which Spark's size estimates miss: a broadcast would gather them in the driver
    best = left.join(right.hint("merge"), ["q", "block"]).select("ids", "data", "q_ids", "q_data").mapInPandas(
        score, "query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return best.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
