"""Exact top-k search by inner product with a cover tree over the queries and one over the data.

Queries and vectors are dealt into blocks of bounded size, and each pair of blocks is one task's work.  Both blocks get
a cover tree: every node has a centre and the radius that covers its points, and its children's centres lie at least
half that radius apart.  A pair of nodes can't score above ``<q, r> + |q| * radius_r + |r| * radius_q + radius_q *
radius_r``, so it is left out if that is below the worst k-th score of the query node.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from thesisflow.llm.tables import stored

QUERY_BLOCK = 2048
DATA_BLOCK = 8192
LEAF = 64


@dataclass
class Node:
    """A node of a cover tree: its points, the one at its centre, and how far they reach from there."""

    points: np.ndarray
    centre: np.ndarray
    length: float
    radius: float
    children: list[Node] = field(default_factory=list)


def cover_tree(vectors: np.ndarray, points: np.ndarray, centre: int) -> Node:
    """Cover tree of ``vectors[points]`` around the vector number ``centre``."""
    away = np.linalg.norm(vectors[points] - vectors[centre], axis=1)
    node = Node(points, vectors[centre], float(np.linalg.norm(vectors[centre])), float(away.max(initial=0)))
    if len(points) <= LEAF or node.radius == 0:
        return node
    # The farthest points become centres until all are covered, or until the parts are about as small as leaves.
    centres, nearest = [centre], np.zeros(len(points), dtype=np.int64)
    while away.max() > node.radius / 2 and len(centres) < max(2, 2 * len(points) // LEAF):
        centres.append(int(points[away.argmax()]))
        new = np.linalg.norm(vectors[points] - vectors[centres[-1]], axis=1)
        nearest[new < away] = len(centres) - 1
        away = np.minimum(away, new)
    node.children = [cover_tree(vectors, points[nearest == i], c) for i, c in enumerate(centres)]
    return node


class DualSearch:
    """The best ``k`` vectors of each query, found by walking both trees together."""

    def __init__(self, queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray, k: int):
        self.queries, self.query_ids, self.vectors, self.ids, self.k = queries, query_ids, vectors, ids, k
        self.scores = np.full((len(queries), k), -np.inf)
        self.found = np.full((len(queries), k), np.iinfo(np.int64).max)
        self.visit(cover_tree(queries, np.arange(len(queries)), 0), [cover_tree(vectors, np.arange(len(vectors)), 0)])

    def visit(self, query: Node, nodes: list[Node]) -> None:
        """Search ``nodes`` for all queries below ``query``, the most promising first."""
        centres = np.array([n.centre for n in nodes])
        radius, length = np.array([n.radius for n in nodes]), np.array([n.length for n in nodes])
        most = centres @ query.centre + query.length * radius + length * query.radius + radius * query.radius
        most += 1e-9 * (1 + np.abs(most))
        for i in np.argsort(-most, kind="stable"):
            if most[i] < self.scores[query.points, -1].min():
                break
            node = nodes[i]
            if query.children and (query.radius >= node.radius or not node.children):
                for child in query.children:
                    self.visit(child, [node])
            elif node.children:
                self.visit(query, node.children)
            else:
                self.compare(query.points, node.points)

    def compare(self, rows: np.ndarray, points: np.ndarray) -> None:
        scores = self.queries[rows] @ self.vectors[points].T
        scores[self.query_ids[rows][:, None] == self.ids[points][None, :]] = -np.inf
        scores = np.concatenate([self.scores[rows], scores], axis=1)
        ids = np.concatenate([self.found[rows], np.broadcast_to(self.ids[points], (len(rows), len(points)))], axis=1)
        best = np.lexsort((ids, -scores), axis=1)[:, :self.k]
        self.scores[rows] = np.take_along_axis(scores, best, axis=1)
        self.found[rows] = np.take_along_axis(ids, best, axis=1)


def quantised(vector: Column, scale: int = 1024) -> Column:
    """``floor(scale * x)`` of each component; null for a vector that is null or holds null, NaN or infinity."""
    usable = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return F.when(usable, F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("double")))


def top_k(vectors: DataFrame, is_query: Column, k: int = 10) -> DataFrame:
    """The ``k`` highest inner products of each query with all other vectors, ties to the smaller id.

    ``vectors`` has ``vec_id`` and ``vector`` (an array of doubles that hold whole numbers).  Rows without id or vector
    take no part.  Vectors meet only those of their own length.  Repeated ids count as the query's own row for their
    query and once per row for others.  Scores are exact below 2**53.  Returns query_id, rank (from 1), vec_id, score.
    """
    rows = stored(vectors.select(F.col("vec_id").cast("long"), "vector", is_query.alias("is_query"))
                  .filter("vec_id is not null and vector is not null").withColumn("length", F.size("vector")), "top_k_rows")
    counts = rows.agg(F.count("*"), F.count_if("is_query")).first()
    blocks = {"data": max(1, -(-counts[0] // DATA_BLOCK)), "query": max(1, -(-counts[1] // QUERY_BLOCK))}

    def dealt(part: DataFrame, own: str, other: str) -> DataFrame:
        """Each row in its own block, once for every block of the other side."""
        return part.select("length", "vec_id", "vector", F.pmod(F.xxhash64("vec_id"), F.lit(blocks[own])).alias(own),
                           F.explode(F.expr(f"sequence(0L, {blocks[other] - 1}L)")).alias(other))

    def search(queries: pd.DataFrame, data: pd.DataFrame) -> pd.DataFrame:
        if not len(queries) or not len(data):
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []}).astype("int64")
        ids = [part["vec_id"].to_numpy() for part in (queries, data)]
        arrays = [np.stack(part["vector"].to_numpy()) for part in (queries, data)]
        found = DualSearch(arrays[0], ids[0], arrays[1], ids[1], k)
        query, place = np.nonzero(np.isfinite(found.scores))
        return pd.DataFrame({"query_id": ids[0][query], "vec_id": found.found[query, place],
                             "score": found.scores[query, place].astype("int64")})

    keys = ["length", "query", "data"]
    best = (dealt(rows.filter("is_query").dropDuplicates(["vec_id"]), "query", "data").groupBy(*keys)
            .cogroup(dealt(rows, "data", "query").groupBy(*keys))
            .applyInPandas(search, "query_id long, vec_id long, score long"))
    order = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    return (best.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten best partners of every hundredth embedding among all embeddings."""
    rows = spark.read.parquet(f"{tables_dir}/embeddings.parquet")
    return top_k(rows.select("vec_id", quantised(F.col("embedding")).alias("vector")), F.col("vec_id") % 100 == 0)
