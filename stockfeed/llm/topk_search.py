"""Exact top-k search by inner product, reading sorted lists without random access.

Candidates are dealt into blocks. A block keeps one list per dimension, sorted by component.
For a query, the lists are read from their best ends in step: what has been read of a
candidate gives a lower and an upper bound of its score. Reading stops when nobody outside
the best k by lower bound, seen or unseen, can still enter, or when few are left; the scores
of those left are then resolved in full. The best of all blocks are merged by Spark.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stockfeed.llm.storage import corpus_table


#: How far the lists are read before the bounds are compared again, as shares of their length.
READ_SHARES = (0.25, 0.4, 0.6, 0.8, 1.0)


@dataclass(frozen=True)
class SearchSettings:
    """k  results per query; block_rows, query_rows  rows that meet in one task, about."""

    k: int = 10
    block_rows: int = 4096
    query_rows: int = 4096


def matrix(vectors: pd.Series, width: int) -> np.ndarray:
    """Vectors as rows; shorter ones end in zeros."""
    result = np.zeros((len(vectors), width), np.int64)
    for row, vector in zip(result, vectors):
        row[:len(vector)] = vector
    return result


class SortedLists:
    """A block of candidates with a sorted list for every dimension."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        order = np.argsort(ids, kind="stable")
        self.ids, self.vectors = ids[order], vectors[order]
        self.order = np.argsort(self.vectors, axis=0, kind="stable").T.copy()
        self.values = np.take_along_axis(self.vectors.T, self.order, axis=1).astype(np.float64)
        self.places = self.order + np.arange(len(self.order))[:, None] * len(ids)

    def candidates(self, query: np.ndarray, k: int, others: np.ndarray) -> np.ndarray:
        """Read the lists until few of the rows ``others`` can be among the best k; return those."""
        count, weights = len(self.ids), query.astype(np.float64)
        sides = [(np.flatnonzero(weights >= 0), False), (np.flatnonzero(weights < 0), True)]
        # What an unread component adds at least: the far end of its list.
        worst = weights * np.where(weights < 0, self.values[:, -1], self.values[:, 0])
        last = np.zeros_like(worst)
        read_sum, unread = np.zeros(count), np.ones((len(weights), count), np.float32)
        few, depth = max(4 * k, count // 4), 0
        for share in READ_SHARES:
            stop = max(depth + 1, min(count, k), int(count * share))
            for dims, rising in sides:
                span = slice(depth, stop) if rising else slice(max(0, count - stop), count - depth)
                scores = self.values[dims, span] * weights[dims, None]
                read_sum += np.bincount(self.order[dims, span].ravel(), scores.ravel(), count)
                unread.ravel()[self.places[dims, span].ravel()] = 0
                last[dims] = scores[:, -1 if rising else 0]
            # An unread component adds at most what its list gave last.
            bounds = np.stack((worst, last)).astype(np.float32) @ unread + read_sum
            low, high = bounds[:, others]
            least = np.partition(low, len(low) - k)[len(low) - k]
            others = others[high >= least - 1e-4 * (1 + np.abs(high) + np.abs(least))]
            depth = stop
            if len(others) <= few or depth >= count:
                break
        return others

    def top(self, query: np.ndarray, k: int, own: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and exact scores of the best k, ties to the smaller id; ``own`` is left out."""
        left = np.flatnonzero(self.ids != own)
        if len(left) > 4 * k and query.any():
            left = self.candidates(query, k, left)
        scores = self.vectors[left] @ query
        best = np.lexsort((left, -scores))[:k]
        return self.ids[left[best]], scores[best]


def top_k(queries: DataFrame, candidates: DataFrame, settings: SearchSettings = SearchSettings()) -> DataFrame:
    """query_id, rank (from 1), vec_id and score of each query's best candidates but itself.

    Both tables have a long ``vec_id`` and ``vector``, an array of integers without nulls; equal
    scores go to the smaller id. Blocks of queries meet blocks of candidates, so no task holds
    more than one of each. A query with no candidate gives no row.
    """
    def grid(rows: int, size: int) -> int:
        return max(1, -(-rows // size))

    blocks = grid(candidates.count(), settings.block_rows)
    query_blocks = grid(queries.count(), settings.query_rows)

    def dealt(side: DataFrame, own: str, count: int, other: str, copies: int) -> DataFrame:
        return side.select(F.pmod(F.xxhash64("vec_id"), F.lit(count)).alias(own),
                           F.explode(F.sequence(F.lit(0).cast("long"), F.lit(copies - 1))).alias(other),
                           "vec_id", "vector")

    def search(asked: pd.DataFrame, block: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(asked) and len(block):
            width = max(asked["vector"].map(len).max(), block["vector"].map(len).max())
            lists = SortedLists(block["vec_id"].to_numpy(), matrix(block["vector"], width))
            for own, query in zip(asked["vec_id"].tolist(), matrix(asked["vector"], width)):
                ids, scores = lists.top(query, settings.k, own)
                found.append(pd.DataFrame({"query_id": own, "vec_id": ids, "score": scores}))
        return pd.concat(found) if found else pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="int64")

    key = ["block", "query_block"]
    left = dealt(queries, "query_block", query_blocks, "block", blocks).groupBy(*key)
    right = dealt(candidates, "block", blocks, "query_block", query_blocks).groupBy(*key)
    found = left.cogroup(right).applyInPandas(search, "query_id long, vec_id long, score long")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= settings.k)
            .select("query_id", "rank", "vec_id", "score"))


def scaled(embeddings: DataFrame, scale: int = 1024) -> DataFrame:
    """vec_id and vector, whose components are floor(scale * x). Vectors that are null or hold a
    null or non-finite component are left out."""
    bad = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
    return (embeddings.where(F.col("embedding").isNotNull() & ~F.exists("embedding", bad))
            .select("vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * scale)).alias("vector")))


def nearest_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The ten best matches among all embeddings of every hundredth one."""
    vectors = scaled(corpus_table(spark, sf_dir, "embeddings"))
    return top_k(vectors.where("vec_id % 100 = 0"), vectors)
