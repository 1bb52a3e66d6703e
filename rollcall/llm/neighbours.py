"""Approximate nearest neighbours by largest inner product, with a k-means tree.

A tree of cluster centres is fitted on a bounded sample, and every vector goes
to one leaf.  A query visits leaves best first: a priority queue holds the
branches seen so far by their centre's inner product with the query.  How many
leaves suffice is calibrated: for some queries the exact neighbours are found
among all vectors, and the visits widen until the wanted share of these lies
in the leaves visited.  Scores are exact inner products in double precision.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rollcall.llm.words import hashed_sample
from rollcall.sources.sinks import cut_lineage
from rollcall.sources.tables import read_table

BRANCHES = 8
LEAF_ROWS = 1_000
SAMPLE_PER_LEAF = 20
BLOCK = 4_096
CALIBRATION_QUERIES = 100


def usable(vectors: DataFrame) -> DataFrame:
    """``vec_id`` and ``embedding`` as doubles, without vectors that are NULL, zero or not finite.

    Only vectors of the most common length take part; others can't be compared with them.
    """
    v = vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding")).where(
        F.col("vec_id").isNotNull() & F.col("embedding").isNotNull()
        & F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        & F.exists("embedding", lambda x: x != 0))
    length = v.groupBy(F.size("embedding").alias("length")).count().orderBy(F.desc("count"), "length").first()
    return v.where(F.size("embedding") == (length["length"] if length else 0))


def inner_products(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Inner products, summed in the order of the components: equal vectors score exactly alike."""
    out = np.zeros((len(queries), len(vectors)))
    for i in range(queries.shape[1]):
        out += np.multiply.outer(queries[:, i], vectors[:, i])
    return out


def _means(points: np.ndarray, count: int, rng: np.random.Generator, rounds: int = 10) -> tuple[np.ndarray, np.ndarray]:
    """Centres of k-means clusters, and the cluster of each point."""
    centres = points[rng.choice(len(points), count, replace=False)]
    for _ in range(rounds):
        near = (points @ centres.T - (centres**2).sum(axis=1) / 2).argmax(axis=1)
        kept = np.unique(near)
        centres = np.array([points[near == i].mean(axis=0) for i in kept])
    return centres, (points @ centres.T - (centres**2).sum(axis=1) / 2).argmax(axis=1)


class Tree:
    """Nested k-means clusters; a node is its children's centres and numbers, a leaf has none."""

    def __init__(self, points: np.ndarray, leaf_points: int, seed: int = 7):
        self.centres: list[np.ndarray] = []
        self.children: list[list[int]] = []
        self.leaves = 0
        self._grow(points, leaf_points, np.random.default_rng(seed))

    def _grow(self, points: np.ndarray, leaf_points: int, rng) -> int:
        node = len(self.children)
        self.children.append([])
        self.centres.append(np.empty((0, points.shape[1])))
        if len(points) > leaf_points:
            centres, near = _means(points, BRANCHES, rng)
            parts = [points[near == i] for i in range(len(centres))]
            if sum(map(bool, map(len, parts))) > 1:
                self.centres[node] = centres
                self.children[node] = [self._grow(p, leaf_points, rng) for p in parts]
        if not self.children[node]:
            self.leaves += 1
        return node

    def leaf_of(self, vectors: np.ndarray) -> np.ndarray:
        """Leaf of each vector: the nearest centre at every level."""
        at, todo = np.zeros(len(vectors), dtype=np.int64), [(0, np.arange(len(vectors)))]
        while todo:
            node, rows = todo.pop()
            if not self.children[node]:
                at[rows] = node
                continue
            c = self.centres[node]
            near = (vectors[rows] @ c.T - (c**2).sum(axis=1) / 2).argmax(axis=1)
            todo += [(child, rows[near == i]) for i, child in enumerate(self.children[node]) if (near == i).any()]
        return at

    def best_first(self, query: np.ndarray) -> Iterator[int]:
        """Leaves in the order in which a query visits them."""
        queue = [(0.0, 0)]
        while queue:
            _, node = heapq.heappop(queue)
            if not self.children[node]:
                yield node
            for score, child in zip(self.centres[node] @ query, self.children[node]):
                heapq.heappush(queue, (-score, child))


def _matrix(column: pd.Series) -> np.ndarray:
    return np.stack(column.to_list()).astype(float)


def _top(queries: pd.DataFrame, vectors: pd.DataFrame, k: int) -> pd.DataFrame:
    """The k best of some vectors for each query, ties to the smaller id, the query's own row left out."""
    vectors = vectors.sort_values("vec_id")
    ids, matrix, found = vectors["vec_id"].to_numpy(), _matrix(vectors["embedding"]), []
    for i in range(0, len(queries), 128):
        part = queries.iloc[i:i + 128]
        own = part["query_id"].to_numpy()
        scores = inner_products(_matrix(part["query"]), matrix)
        scores[own[:, None] == ids[None, :]] = -np.inf
        best = np.argsort(-scores, axis=1, kind="stable")[:, :k]
        row = np.repeat(np.arange(len(part)), best.shape[1])
        found.append(pd.DataFrame({"query_id": own[row], "vec_id": ids[best.ravel()], "score": scores[row, best.ravel()]}))
    out = pd.concat(found)
    return out[out["score"] > -np.inf]


FOUND = "query_id long, vec_id long, score double"


def _best(found: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def exact_neighbours(queries: pd.DataFrame, vectors: DataFrame, k: int) -> DataFrame:
    """Neighbours of a bounded set of queries (``query_id, query``) among all vectors."""

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            for i in range(0, len(rows), BLOCK):
                yield _top(queries, rows.iloc[i:i + BLOCK], k)

    return _best(vectors.select("vec_id", "embedding").mapInPandas(scan, FOUND), k)


def _visits(tree: Tree, queries: pd.DataFrame, found: pd.DataFrame, recall: float) -> int:
    """Leaves to visit so that the wanted share of the exact neighbours lies in them."""
    order = {q: {leaf: i for i, leaf in enumerate(tree.best_first(np.array(v, dtype=float)))}
             for q, v in zip(queries["query_id"], queries["query"])}
    needed = sorted(order[q][leaf] + 1 for q, leaf in zip(found["query_id"], found["leaf"]))
    return needed[max(0, int(np.ceil(recall * len(needed))) - 1)] if needed else 1


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 20, recall: float = 0.95, sample: int = 20_000) -> DataFrame:
    """The k nearest vectors found for each query: ``query_id, rank, vec_id, score``.

    ``vectors`` and ``queries`` have ``vec_id`` and ``embedding``; ids are
    unique.  A query's own id is no neighbour of it.  Vectors that are NULL,
    zero or hold NULL or non-finite components take no part.  The tree is
    fitted on at most ``sample`` vectors; all are indexed.
    """
    # Of equal vectors only the k + 1 smallest ids can be among anybody's k nearest.
    copies = Window.partitionBy("embedding").orderBy("vec_id")
    rows = usable(vectors).withColumn("copy", F.row_number().over(copies)).where(F.col("copy") <= k + 1).select("vec_id", "embedding")
    rows = cut_lineage(rows)
    total = rows.count()
    asked = usable(queries).select(F.col("vec_id").alias("query_id"), F.col("embedding").alias("query"))
    if not total:
        return asked.select("query_id", F.lit(1).alias("rank"), F.col("query_id").alias("vec_id"), F.lit(0.0).alias("score")).where("false")
    points = _matrix(hashed_sample(rows, sample, "vec_id").toPandas()["embedding"])
    leaves = min(max(1, total // LEAF_ROWS), max(1, len(points) // SAMPLE_PER_LEAF))
    tree = Tree(points, -(-len(points) // leaves))

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in batches:
            if len(part):
                yield part.assign(leaf=tree.leaf_of(_matrix(part["embedding"])))

    placed = cut_lineage(rows.mapInPandas(place, "vec_id long, embedding array<double>, leaf long"))
    tests = hashed_sample(asked, CALIBRATION_QUERIES, "query_id").toPandas()
    if not len(tests):
        return asked.select("query_id", F.lit(1).alias("rank"), F.col("query_id").alias("vec_id"), F.lit(0.0).alias("score")).where("false")
    exact = exact_neighbours(tests, placed, k).join(placed.select("vec_id", "leaf"), "vec_id").select("query_id", "leaf").toPandas()
    visits = _visits(tree, tests, exact, recall)

    def visit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in batches:
            for q, v in zip(part["query_id"], part["query"]):
                seen = [leaf for leaf, _ in zip(tree.best_first(np.array(v, dtype=float)), range(visits))]
                yield pd.DataFrame({"query_id": q, "query": [v] * len(seen), "leaf": seen})

    visiting = cut_lineage(asked.mapInPandas(visit, "query_id long, query array<double>, leaf long"))
    # A full leaf, or one that most queries visit, is split into blocks on either side.
    sizes = placed.groupBy("leaf").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    crowds = visiting.groupBy("leaf").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("crowds"))
    split = sizes.join(crowds, "leaf")
    block = lambda key, n: F.pmod(F.xxhash64(key), F.col(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    left = (placed.join(split, "leaf").withColumn("block", block("vec_id", "blocks")).withColumn("crowd", every("crowds"))
            .select("leaf", "block", "crowd", "vec_id", "embedding"))
    right = (visiting.join(split, "leaf").withColumn("crowd", block("query_id", "crowds")).withColumn("block", every("blocks"))
             .select("leaf", "block", "crowd", "query_id", "query"))

    def search(vectors_in: pd.DataFrame, queries_in: pd.DataFrame) -> pd.DataFrame:
        if not len(vectors_in) or not len(queries_in):
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []}).astype({"query_id": "int64", "vec_id": "int64"})
        return _top(queries_in, vectors_in, k)

    keys = ["leaf", "block", "crowd"]
    found = left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInPandas(search, FOUND)
    return _best(found, k).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 20 nearest neighbours of every twentieth embedding, among all embeddings."""
    vectors = read_table(spark, sf_dir, "embeddings")
    return nearest_neighbours(vectors, vectors.where(F.col("vec_id") % 20 == 0), k=20)
