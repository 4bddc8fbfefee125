"""Exact search for the vectors of highest inner product, bucket by bucket of length."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from posada.llm.common import bounded_sample, ship, stored

#: Vectors that give each query its first threshold.
SAMPLE = 2000
#: Vectors of a bucket, about, and queries, about, that one task compares at once.
BUCKET, QUERIES = 8000, 1000
#: Buckets per doubling of the length.
LENGTHS = 8
#: From this cosine on, a bucket is pruned by coordinate instead of by length.
BY_COORDINATE = 0.3

ship(__name__)


def quantized(vectors: DataFrame) -> DataFrame:
    """Distinct rows (vec_id, v, size, length) with v = floor(256 * x) for each component x.

    Rows without id, and vectors that are null or hold null or non-finite components, are left out.
    """
    value = F.col("embedding")
    fine = F.forall(value, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    v = F.transform(value, lambda x: F.floor(x.cast("double") * 256).cast("long"))
    rows = vectors.filter(F.col("vec_id").isNotNull() & value.isNotNull() & fine).select("vec_id", v.alias("v")).distinct()
    squares = F.aggregate("v", F.lit(0.0), lambda total, x: total + x.cast("double") * x)
    return rows.select("vec_id", "v", F.size("v").alias("size"), F.sqrt(squares).alias("length"))


def _matrix(column: pd.Series) -> np.ndarray:
    return np.stack([np.asarray(v, np.int64) for v in column])


def _best(ids: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    """Places of the k highest scores, ties by smaller id."""
    return np.lexsort((ids, -scores))[:k]


def search_bucket(queries: pd.DataFrame, bucket: pd.DataFrame, k: int) -> pd.DataFrame:
    """The k best vectors of a bucket for each query, if they can reach its threshold ``least``.

    The threshold and the longest vector give the least cosine that counts here.  If that is high,
    only vectors at such an angle to the query's main axis that the cosine is possible are compared;
    else only those that are long enough.  Products of what is left are exact integers.
    """
    ids, values = bucket["vec_id"].to_numpy(), _matrix(bucket["v"])
    lengths = bucket["length"].to_numpy()
    longest = lengths.max()
    order = np.argsort(-lengths, kind="stable")
    shares = values / np.maximum(lengths, 1e-12)[:, None]
    by_share = np.argsort(shares, axis=0, kind="stable")
    found = []
    for query, vector, length, least in zip(queries["vec_id"], _matrix(queries["v"]), queries["length"], queries["least"]):
        if least > length * longest * (1 + 1e-9):
            continue
        cosine = least / (length * longest) if length * longest > 0 else -1.0
        if cosine >= BY_COORDINATE:
            main = int(np.argmax(np.abs(vector)))
            axis, turn = np.arccos(np.clip(vector[main] / length, -1, 1)), np.arccos(min(cosine, 1.0))
            low, high = np.cos(min(np.pi, axis + turn)), np.cos(max(0.0, axis - turn))
            column = by_share[:, main]
            start, end = np.searchsorted(shares[column, main], [low - 1e-9, high + 1e-9])
            left = column[start:end]
        elif least > 0:
            left = order[:np.searchsorted(-lengths[order], -least / length * (1 - 1e-9), side="right")]
        else:
            left = order
        left = left[ids[left] != query]
        scores = values[left] @ vector
        for at in _best(ids[left], scores, k):
            if scores[at] >= least:
                found.append((query, ids[left[at]], scores[at]))
    return pd.DataFrame(found, columns=["query_id", "vec_id", "score"]).astype("int64")


def top_products(vectors: DataFrame, every: int = 50, k: int = 5) -> DataFrame:
    """The k vectors with the highest integer inner product for every vec_id divisible by ``every``.

    ``vectors`` needs vec_id and embedding; :func:`quantized` says which rows count.  Returns
    (query_id, rank, vec_id, score), ranks from 1 and ties to the smaller vec_id.  A query is not
    compared with vectors of its own id or of another number of components; identical rows count
    once.  Queries with no partner and empty tables give no rows.
    """
    rows = stored(quantized(vectors), "vectors")
    sample = [(r.vec_id, r.size, r.v) for r in bounded_sample(rows.select("vec_id", "size", "v"), "vec_id", SAMPLE).collect()]
    groups = {size: (np.array([i for i, s, _ in sample if s == size]), np.array([v for _, s, v in sample if s == size]))
              for size in {s for _, s, _ in sample}}

    def with_threshold(batches):
        for queries in batches:
            least = []
            for query, size, vector in zip(queries["vec_id"], queries["size"], queries["v"]):
                ids, values = groups.get(size, (np.array([]), np.zeros((0, size), np.int64)))
                ids, places = np.unique(ids, return_index=True)
                scores = np.sort((values[places] @ np.asarray(vector, np.int64))[ids != query])
                least.append(float(scores[-k]) if len(scores) >= k else float("-inf"))
            yield queries.assign(least=least)

    queries = rows.filter(F.col("vec_id") % every == 0).mapInPandas(
        with_threshold, "vec_id long, v array<long>, size int, length double, least double")
    queries = stored(queries, "vectors")
    doubling = F.floor(F.log2(F.greatest("length", F.lit(0.5))) * LENGTHS).alias("doubling")
    counts = rows.groupBy("size", doubling).agg(F.count("*").alias("n"), F.max("length").alias("longest"))
    counts = counts.withColumn("parts", F.ceil(F.col("n") / BUCKET).cast("int"))
    counts = stored(counts, "vectors")
    blocks = max(1, -(-queries.count() // QUERIES))
    part = lambda column, parts: F.pmod(F.xxhash64(column), parts).cast("int")
    dealt = rows.withColumn("doubling", doubling).join(F.broadcast(counts.select("size", "doubling", "parts")), ["size", "doubling"])
    dealt = dealt.select("size", "doubling", part("vec_id", F.col("parts")).alias("part"),
                         F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"), "vec_id", "v", "length")
    asked = queries.join(F.broadcast(counts), "size").filter(
        F.col("least") <= F.col("length") * F.col("longest") * (1 + 1e-9)).select(
        "size", "doubling", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"),
        part("vec_id", F.lit(blocks)).alias("block"), "vec_id", "v", "length", "least")
    keys = ["size", "doubling", "part", "block"]

    def compare(asked: pd.DataFrame, bucket: pd.DataFrame) -> pd.DataFrame:
        if asked.empty or bucket.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []}).astype("int64")
        return search_bucket(asked, bucket, k)

    found = asked.groupBy(*keys).cogroup(dealt.groupBy(*keys)).applyInPandas(compare, "query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.distinct().withColumn("rank", rank).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
