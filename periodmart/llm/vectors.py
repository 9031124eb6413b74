"""Approximate nearest neighbours by balanced posting lists.

The space is cut into lists of about equal size around centroids.  A vector
near a boundary stands in several lists.  A query finds its nearest centroids
over a graph in memory and reads the lists whose distance is within a ratio
of the nearest one's.  Neighbouring lists are stored together as shelves, so a
query gets one answer for each shelf it reads, and a vector in several lists of
a shelf stands there once.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from periodmart.llm.tables import settled

LIST_SIZE = 4096
BLOCK_BYTES = 1 << 24
MOST_LISTS = 8192
NEIGHBOURS = 16
WIDTH = 256
BOUNDARY = 1.05
REPLICAS = 4
RECALL = 0.97


def balanced_centroids(sample: np.ndarray, lists: int) -> np.ndarray:
    """Centroids of equally large parts: each part is halved at the median
    between two means until there are ``lists``.  Neighbours in the result are
    close in space."""
    parts = [sample]
    while len(parts) < lists:
        at = int(np.argmax([len(p) for p in parts]))
        part = parts[at]
        if len(part) < 2:
            break
        a, b = part[0], part[int(np.argmax(((part - part[0]) ** 2).sum(axis=1)))]
        for _ in range(5):
            side = part @ (b - a)
            order = np.argsort(side, kind="stable")
            a, b = part[order[: len(part) // 2]].mean(axis=0), part[order[len(part) // 2 :]].mean(axis=0)
        parts[at : at + 1] = [part[order[: len(part) // 2]], part[order[len(part) // 2 :]]]
    return np.array([p.mean(axis=0) for p in parts])


@dataclass
class Index:
    """Centroids with their graph.  ``longest`` is the largest norm of all
    vectors: with one more component that fills each up to it, the largest
    inner product is the least distance.  ``shelf`` is the number of lists that
    are stored together."""

    centroids: np.ndarray
    graph: np.ndarray
    longest: float
    ratio: float = np.inf
    shelf: int = 1

    @classmethod
    def fit(cls, sample: np.ndarray, lists: int, longest: float) -> Index:
        """Index with the pruning ratio that finds the share RECALL of the
        sample's own neighbours."""
        index = cls(np.zeros((0, 0)), np.zeros((0, 0), int), longest)
        points = index.filled(sample)
        index.centroids = balanced_centroids(points, lists)
        between = ((index.centroids[:, None, :] - index.centroids[None]) ** 2).sum(axis=2) if lists <= 512 else None
        near = [np.argsort(between[i] if between is not None else ((c - index.centroids) ** 2).sum(axis=1))[:NEIGHBOURS]
                for i, c in enumerate(index.centroids)]
        index.graph = np.array(near)
        queries = sample[:200]
        best = []
        for at in range(0, len(queries), 20):
            scores = queries[at : at + 20] @ sample.T
            scores[np.arange(len(scores)), np.arange(at, at + len(scores))] = -np.inf
            best.append(np.argsort(-scores, axis=1)[:, :20])
        # Only these neighbours are looked up, as each takes room for all the centroids around it.
        others, place = np.unique(np.concatenate(best), return_inverse=True)
        place = place.reshape(len(queries), -1)
        looked = [index.nearest(points[others[at : at + 256]]) for at in range(0, len(others), 256)]
        lists_of, distances = (np.concatenate(x) for x in zip(*looked, strict=True))
        asked, away = index.nearest(index.flat(queries))
        needed = []
        for row, found in enumerate(place):
            reach = dict(zip(asked[row].tolist(), (away[row] / away[row, 0]).tolist(), strict=True))
            for other in found:
                inside = distances[other] <= BOUNDARY * distances[other, 0]
                inside[REPLICAS:] = False
                needed.append(min((reach.get(x, np.inf) for x in lists_of[other][inside].tolist()), default=np.inf))
        index.ratio = float(np.quantile(needed, RECALL, method="higher")) if needed else np.inf
        return index

    def filled(self, vectors: np.ndarray) -> np.ndarray:
        rest = np.sqrt(np.maximum(self.longest**2 - (vectors**2).sum(axis=1), 0))
        return np.column_stack([vectors, rest]) / self.longest

    def flat(self, queries: np.ndarray) -> np.ndarray:
        """Queries as unit vectors of the filled space."""
        return np.column_stack([queries / np.linalg.norm(queries, axis=1)[:, None], np.zeros(len(queries))])

    def nearest(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Up to WIDTH nearest centroids of each point, nearest first, found
        by walking the graph from evenly spread ones."""
        width = min(WIDTH, len(self.centroids))
        found = np.tile(np.linspace(0, len(self.centroids) - 1, width).astype(int), (len(points), 1))
        squares = (self.centroids**2).sum(axis=1)
        while True:
            around = found if width == len(self.centroids) else np.sort(
                np.concatenate([found, self.graph[found[:, :32]].reshape(len(points), -1)], axis=1), axis=1
            )
            away = squares[around] - 2 * np.einsum("pd,pcd->pc", points, self.centroids[around])
            away[:, 1:][around[:, 1:] == around[:, :-1]] = np.inf
            order = np.argsort(away, axis=1, kind="stable")[:, :width]
            closer = np.take_along_axis(around, order, axis=1)
            if width == len(self.centroids) or (np.sort(closer) == np.sort(found)).all():
                away = np.take_along_axis(away, order, axis=1) + (points**2).sum(axis=1)[:, None]
                return closer, np.sqrt(np.maximum(away, 1e-12))
            found = closer


def _matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def usable(vectors: DataFrame, id_name: str, name: str) -> DataFrame:
    """``id`` and ``vector`` of the rows that can be compared: not null, not
    zero, and all components finite."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    vector = F.col(name)
    rows = vectors.where(F.forall(vector, finite) & F.exists(vector, lambda x: x != 0))
    return rows.select(F.col(id_name).alias("id"), vector.cast("array<double>").alias("vector"))


def on_shelves(rows: DataFrame, index: Index, queries: bool) -> DataFrame:
    """``rows`` once for each shelf with a list that they belong to or, as
    queries, read."""

    def choose(column: pa.Array) -> pa.Array:
        shelves: list[list[int]] = []
        points = _matrix(column)
        for at in range(0, len(points), 256):
            part = points[at : at + 256]
            found, away = index.nearest(index.flat(part) if queries else index.filled(part))
            inside = away <= (index.ratio if queries else BOUNDARY) * away[:, :1]
            if not queries:
                inside[:, REPLICAS:] = False
            shelves += [np.unique(f[i] // index.shelf).tolist() for f, i in zip(found, inside, strict=True)]
        return pa.array(shelves, pa.list_(pa.int32()))

    column = F.arrow_udf(choose, "array<int>").asNondeterministic()
    return rows.select("id", "vector", F.explode(column("vector")).alias("shelf"))


def search(queries: DataFrame, postings: DataFrame, k: int, block: int) -> DataFrame:
    """The k best of each shelf for each query that reads it.

    Shelves and their queries are compared in blocks of about ``block`` rows,
    so a shelf or a query crowd of any size is spread over tasks."""
    blocks = lambda rows, name: rows.groupBy("shelf").agg(F.ceil(F.count("*") / block).cast("int").alias(name))
    sizes = settled(blocks(queries, "query_blocks").join(blocks(postings, "shelf_blocks"), "shelf"))
    deal = lambda own, other: F.explode(F.sequence(F.lit(0), F.col(other) - 1)).alias(own)
    mine = lambda n: F.pmod(F.xxhash64("id"), F.col(n)).cast("int")
    asked = queries.join(sizes, "shelf").select("id", "vector", "shelf", mine("query_blocks").alias("q"), deal("p", "shelf_blocks"))
    held = postings.join(sizes, "shelf").select("id", "vector", "shelf", mine("shelf_blocks").alias("p"), deal("q", "query_blocks"))

    def compare(left: pa.Table, right: pa.Table) -> pa.Table:
        rows: list[list[np.ndarray]] = [[], [], []]
        if left.num_rows and right.num_rows:
            right = right.sort_by("id")
            asking, ids = left["id"].to_numpy(), right["id"].to_numpy()
            table, vectors = _matrix(left["vector"]), _matrix(right["vector"]).T
            for at in range(0, len(asking), 256):
                scores = table[at : at + 256] @ vectors
                scores[asking[at : at + 256, None] == ids] = -np.inf
                least = np.partition(scores, -k, axis=1)[:, -k] if len(ids) > k else np.full(len(scores), -np.inf)
                query, other = np.nonzero((scores >= least[:, None]) & (scores > -np.inf))
                order = np.lexsort((other, -scores[query, other], query))
                query, other = query[order], other[order]
                place = np.arange(len(query)) - np.searchsorted(query, query)
                query, other = query[place < k], other[place < k]
                for column, values in zip(rows, (asking[at + query], ids[other], scores[query, other]), strict=True):
                    column.append(values)
        kinds = (np.int64, np.int64, np.float64)
        return pa.table({n: np.concatenate([np.zeros(0, t), *c]) for n, t, c in zip(("query_id", "vec_id", "score"), kinds, rows, strict=True)})

    keys = ("shelf", "p", "q")
    return asked.groupBy(*keys).cogroup(held.groupBy(*keys)).applyInArrow(compare, "query_id long, vec_id long, score double")


def ranked(found: DataFrame, k: int) -> DataFrame:
    """Each query's k best: larger scores first, then smaller ids."""
    best = found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def nearest_neighbours(
    vectors: DataFrame, queries: DataFrame, k: int = 20, id_name: str = "vec_id", name: str = "embedding",
    most_sampled: int = 100_000, seed: int = 3,
) -> DataFrame:
    """The k vectors with the largest inner product for each query.

    Both tables need an id and a vector; other columns are ignored.  Vectors
    that are null, zero or not finite take no part, and none is its own
    neighbour.  Rows that repeat an id count as one neighbour, by their best
    score.  The index learns from at most ``most_sampled`` vectors and holds
    all.  A query whose shelves hold fewer than k others reads every shelf.
    Returns query_id, rank from 1, vec_id and score.
    """
    rows, asked = usable(vectors, id_name, name), usable(queries, id_name, name)
    norm = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda s, x: s + x * x))
    count, different, longest = rows.agg(F.count("*"), F.count_distinct("id"), F.max(norm)).first()
    if not count:
        return asked.select(F.col("id").alias("query_id"), F.lit(0).alias("rank"), F.col("id").alias("vec_id"), F.lit(0.0).alias("score")).limit(0)
    sample = rows.orderBy(F.xxhash64(F.lit(seed), "id"), "id").limit(most_sampled).select("vector")
    points = _matrix(sample.toArrow()["vector"])
    index = Index.fit(points, min(MOST_LISTS, max(1, count // LIST_SIZE), len(points)), longest)
    block = max(1, BLOCK_BYTES // (8 * points.shape[1]))
    index.shelf = max(1, block * len(index.centroids) // count)
    postings = settled(on_shelves(rows, index, queries=False))
    found = settled(ranked(search(on_shelves(asked, index, queries=True), postings, k, block), k))

    enough = found.groupBy(F.col("query_id").alias("id")).count().where(F.col("count") >= min(k, different - 1)).select("id")
    short = settled(asked.join(enough, "id", "left_anti"))
    if different > 1 and not short.isEmpty():
        last = (len(index.centroids) - 1) // index.shelf
        shelves = short.select("id", "vector", F.explode(F.sequence(F.lit(0), F.lit(last))).alias("shelf"))
        again = ranked(search(shelves, postings, k, block), k)
        found = found.join(short.select(F.col("id").alias("query_id")).distinct(), "query_id", "left_anti").unionByName(again)
    return found.select("query_id", "rank", "vec_id", "score")
