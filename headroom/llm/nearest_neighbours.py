"""Nearest neighbours with randomly rotated one-bit codes.

Vectors are rotated at random and only the signs of their coordinates are
kept, packed into bits, with two correction scalars: the vector's length and
its inner product with its own code. From packed bits alone the inner product
of a query and a vector can be estimated with a known error bound. Only
vectors whose best possible distance is within the k-th worst possible one
are compared exactly, so the bounds decide how many, not a cap.

Queries meet all vectors in blocks: every block of queries is sent once to
each group of vectors, so a task holds one block and one group.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from headroom.llm.tables import read

ERROR_WIDTH = 4.0  # standard deviations that the error bound spans
QUERIES = 256  # queries estimated at once


def rotation(size: int) -> np.ndarray:
    """The random orthogonal matrix used for vectors of ``size`` components."""
    return np.linalg.qr(np.random.default_rng(size).standard_normal((size, size)))[0]


def encode(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Packed signs of the rotated unit vectors, the lengths, and each unit vector's inner product with its code."""
    length = np.linalg.norm(vectors, axis=1)
    rotated = vectors / length[:, None] @ rotation(vectors.shape[1])
    return np.packbits(rotated > 0, axis=1), length, np.abs(rotated).sum(axis=1) / np.sqrt(vectors.shape[1])


def distance_bounds(queries: np.ndarray, codes: np.ndarray, length: np.ndarray, own: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Lower and upper bounds of the squared distances of all queries to all coded vectors."""
    size = queries.shape[1]
    signs = np.unpackbits(codes, axis=1, count=size).astype(np.float32) * 2 - 1
    norm = np.linalg.norm(queries, axis=1)
    rotated = (queries / norm[:, None] @ rotation(size)).astype(np.float32)
    inner = rotated @ signs.T / np.sqrt(size) / own
    error = ERROR_WIDTH * np.sqrt(np.maximum(1 - own**2, 0)) / own / np.sqrt(max(1, size - 1)) + 1e-5
    scale = 2 * norm[:, None] * length
    middle = norm[:, None] ** 2 + length**2 - scale * inner
    return middle - scale * error, middle + scale * error


def nearest_in_group(queries: pd.DataFrame, vectors: pd.DataFrame, k: int) -> Iterator[pd.DataFrame]:
    """The k nearest of one group of vectors for each query."""
    ids, rows = vectors["vec_id"].to_numpy(), np.stack(vectors["embedding"].to_numpy()).astype(np.float64)
    code = encode(rows)
    for start in range(0, len(queries), QUERIES):
        part = queries.iloc[start : start + QUERIES]
        asked, points = part["query_id"].to_numpy(), np.stack(part["embedding"].to_numpy()).astype(np.float64)
        low, high = distance_bounds(points, *code)
        own = asked[:, None] == ids
        low[own] = high[own] = np.inf
        limit = np.partition(high, min(k, len(ids)) - 1, axis=1)[:, min(k, len(ids)) - 1]
        for query, point, near in zip(asked, points, (low <= limit[:, None]) & ~own):
            near = np.flatnonzero(near)
            score = np.sqrt(((rows[near] - point) ** 2).sum(axis=1))
            best = np.lexsort((ids[near], score))[:k]
            yield pd.DataFrame({"query_id": query, "vec_id": ids[near[best]], "score": score[best]})


def usable(embedding: Column) -> Column:
    """Whether a vector has a direction: not NULL, all components finite numbers, not all zero."""
    finite = F.forall(embedding, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return F.coalesce(finite & F.exists(embedding, lambda x: x != 0), F.lit(False))


def nearest(vectors: DataFrame, is_query: Column, k: int = 10, group_rows: int = 16_384) -> DataFrame:
    """The ``k`` nearest other vectors of every row that ``is_query`` selects, by Euclidean distance.

    Groups of vectors and blocks of queries hold about ``group_rows`` rows each.

    ``vectors`` needs ``vec_id`` and ``embedding``. Vectors that are NULL, all
    zero, or hold NULL or non-finite components take no part, nor do rows
    without vec_id; vectors of different lengths are never compared. A query
    is not its own neighbour. Rows that repeat a vec_id count once, with the
    smallest of their vectors should these differ. Equal distances go to the
    smaller vec_id. Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and
    ``score``.
    """
    rows = vectors.where(F.col("vec_id").isNotNull() & usable(F.col("embedding")))
    rows = rows.select("vec_id", "embedding", is_query.alias("asks"))
    rows = rows.groupBy("vec_id").agg(F.min("embedding").alias("embedding"), F.max("asks").alias("asks")).withColumn("size", F.size("embedding"))
    groups, blocks = (max(1, -(-n // group_rows)) for n in rows.agg(F.count(F.lit(1)), F.count_if("asks")).first())

    def dealt(key: str, parts: int) -> Column:
        return F.pmod(F.xxhash64(key), F.lit(parts)).cast("int")

    def every(parts: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))

    members = rows.withColumn("part", dealt("vec_id", groups)).withColumn("block", every(blocks))
    queries = rows.where("asks").select(F.col("vec_id").alias("query_id"), "embedding", "size")
    queries = queries.withColumn("block", dealt("query_id", blocks)).withColumn("part", every(groups))

    def compare(asked: pd.DataFrame, group: pd.DataFrame) -> pd.DataFrame:
        found = list(nearest_in_group(asked, group, k)) if len(asked) and len(group) else []
        return pd.concat(found) if found else pd.DataFrame({"query_id": [], "vec_id": [], "score": []})

    pairs = queries.groupBy("size", "part", "block").cogroup(members.groupBy("size", "part", "block"))
    found = pairs.applyInPandas(compare, "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 10 nearest neighbours of every hundredth embedding."""
    return nearest(read(spark, data_dir, "embeddings"), F.col("vec_id") % 100 == 0)
