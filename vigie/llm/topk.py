"""Exact top-k inner products by the three-phase uniform threshold method.

A score is the sum of partial scores over ranges of dimensions. First every
task takes the best entries of each range's local list, scores them in full and
reports its k-th best; the highest of those is a safe cutoff, as k vectors
reach it. The cutoffs go back to the tasks. A vector that reaches a cutoff c has a
partial score of at least c / ranges in some range, so tasks collect just
those entries, and last resolve their full scores exactly.

Queries and vectors meet in blocks, so neither side has to fit into one task.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vigie.session import fresh_work_path

RANGES = 4
QUERY_BLOCK = 4096
VECTOR_BLOCK = 32_768
#: Queries whose scores are held in memory together.
QUERIES_AT_ONCE = 128
SCALE = 64


def quantise(vectors: pd.Series, width: int) -> np.ndarray:
    """floor(SCALE * x) of every component, shorter vectors filled up with zeros."""
    out = np.zeros((len(vectors), width))
    for k, vector in enumerate(vectors):
        out[k, :len(vector)] = np.floor(np.asarray(vector, np.float64) * SCALE)
    return out


def _exact_kind(a: np.ndarray, b: np.ndarray) -> type:
    """The fastest number type in which every partial score and sum is exact."""
    most = float(np.abs(a).max(initial=0)) * float(np.abs(b).max(initial=0)) * a.shape[1]
    if most >= 2.0 ** 62:
        raise ValueError("inner products exceed 64 bits")
    return np.float32 if most < 2 ** 24 else np.float64 if most < 2 ** 53 else np.int64


def _partial_scores(queries: pd.DataFrame, vectors: pd.DataFrame):
    """For some queries at a time: their rows, partial scores by range, and where a vector is the query's own row."""
    width = max(queries["vector"].map(len).max(), vectors["vector"].map(len).max())
    q, x = quantise(queries["vector"], width), quantise(vectors["vector"], width)
    kind = _exact_kind(q, x)
    q, x = q.astype(kind), x.astype(kind)
    cuts = np.linspace(0, width, RANGES + 1).astype(int)
    for at in range(0, len(q), QUERIES_AT_ONCE):
        rows = queries.iloc[at:at + QUERIES_AT_ONCE]
        partial = [q[at:at + QUERIES_AT_ONCE, a:b] @ x[:, a:b].T for a, b in zip(cuts[:-1], cuts[1:])]
        yield rows, partial, rows["row"].to_numpy()[:, None] == vectors["row"].to_numpy()[None, :]


def _cutoffs(queries: pd.DataFrame, vectors: pd.DataFrame, k: int) -> pd.DataFrame:
    """A score that k vectors of this block reach, for each query with so many."""
    found = []
    for rows, partial, own in _partial_scores(queries, vectors):
        if own.shape[1] <= k:
            break
        total = sum(partial).astype(np.float64 if partial[0].dtype != np.int64 else np.int64)
        least = np.iinfo(np.int64).min if total.dtype == np.int64 else -np.inf
        local = np.zeros(own.shape, bool)
        for scores in partial:
            np.put_along_axis(local, np.argpartition(-scores, k, axis=1)[:, :k + 1], True, axis=1)
        best = np.partition(np.where(local & ~own, total, least), -k, axis=1)[:, -k]
        found.append(pd.DataFrame({"row": rows["row"].to_numpy(), "cutoff": best.astype(np.int64)}))
    return pd.concat(found) if found else pd.DataFrame({"row": [], "cutoff": []}, dtype="int64")


def _entries(queries: pd.DataFrame, vectors: pd.DataFrame, k: int) -> pd.DataFrame:
    """The block's k best entries that reach the cutoff, for each query."""
    vectors = vectors.sort_values(["vec_id", "row"], na_position="last", ignore_index=True)
    found = []
    for rows, partial, own in _partial_scores(queries, vectors):
        cutoff = rows["cutoff"].astype("float64").fillna(-np.inf).to_numpy()[:, None]
        enough = np.zeros(own.shape, bool)
        for scores in partial:
            enough |= scores >= cutoff / RANGES - 0.5  # the margin covers the rounding of the quotient
        query, vector = np.nonzero(enough & ~own)
        score = sum(scores[query, vector].astype(np.int64) for scores in partial)
        reach = score >= cutoff[query, 0]
        query, vector, score = query[reach], vector[reach], score[reach]
        order = np.lexsort((vector, -score, query))
        query, vector, score = query[order], vector[order], score[order]
        place = np.arange(len(query)) - np.searchsorted(query, query)
        top = place < k
        query, vector = query[top], vector[top]
        found.append(pd.DataFrame({"row": rows["row"].to_numpy()[query], "query_id": rows["vec_id"].to_numpy()[query],
                                   "vec_id": vectors["vec_id"].array[vector], "other": vectors["row"].to_numpy()[vector],
                                   "score": score[top]}))
    return pd.concat(found)


def exact_top_k(vectors: DataFrame, is_query: Column, k: int = 20) -> DataFrame:
    """The k best other vectors for each query: query_id, rank (from 1), vec_id, score.

    ``vectors`` has vec_id and embedding; rows for which ``is_query`` is true are the queries.
    Components count as floor(64 * x), missing ones as 0. Equal scores go by the smaller
    vec_id, null ids last. A row is no answer to itself, but repeated rows answer each
    other. Vectors that are null or hold null or non-finite components take no part.
    With fewer than k others a query gets them all.
    """
    spark = vectors.sparkSession
    folder = fresh_work_path(spark, "top-k")
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    (vectors.where(F.col("embedding").isNotNull() & finite)
     .select(F.monotonically_increasing_id().alias("row"), F.col("vec_id").cast("bigint").alias("vec_id"),
             F.col("embedding").alias("vector"), F.coalesce(is_query, F.lit(False)).alias("is_query"))
     .write.parquet(f"{folder}/vectors"))
    stored = spark.read.parquet(f"{folder}/vectors")
    size = stored.agg(F.count("*").alias("rows"), F.count_if("is_query").alias("queries")).first()
    # Enough blocks to occupy the cluster, and never more rows in one than a task can hold.
    spread = min(-(-size["rows"] // 1024), 2 * spark.sparkContext.defaultParallelism)
    blocks = max(1, spread, -(-size["rows"] // VECTOR_BLOCK))
    query_blocks = max(1, -(-size["queries"] // QUERY_BLOCK))

    def every(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    here = F.pmod(F.xxhash64("row"), F.lit(blocks)).cast("int")
    asked_in = F.pmod(F.xxhash64("row"), F.lit(query_blocks)).cast("int")
    others = spark.read.parquet(f"{folder}/vectors").select(
        "row", "vec_id", "vector", here.alias("block"), every(query_blocks).alias("asked"))
    asked = stored.where("is_query").select("row", "vec_id", "vector", every(blocks).alias("block"), asked_in.alias("asked"))

    def meet(left: DataFrame, work, schema: str) -> DataFrame:
        def run(queries: pd.DataFrame, vectors: pd.DataFrame) -> pd.DataFrame:
            if len(queries) and len(vectors):
                return work(queries, vectors.astype({"vec_id": "Int64"}), k)
            return pd.DataFrame(columns=[part.split()[0] for part in schema.split(", ")])
        return left.groupBy("block", "asked").cogroup(others.groupBy("block", "asked")).applyInPandas(run, schema)

    (meet(asked, _cutoffs, "row long, cutoff long").groupBy("row").agg(F.max("cutoff").alias("cutoff"))
     .write.parquet(f"{folder}/cutoffs"))
    with_cutoff = asked.join(spark.read.parquet(f"{folder}/cutoffs"), "row", "left")
    entries = meet(with_cutoff, _entries, "row long, query_id long, vec_id long, other long, score long")
    best = Window.partitionBy("row").orderBy(F.desc("score"), F.asc_nulls_last("vec_id"), "other")
    return (entries.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
