"""Nearest neighbours by inner product with an inverted multi-index.

Every vector is cut into two halves, and each half has a codebook of its own.
A cell is a pair of centroids, one per half, so a few hundred centroids make
tens of thousands of cells. The inner product of a query with a cell's mean is
the sum of two numbers from short sorted lists. A heap walks through the cells
from the best sum on until they hold enough vectors; these are then ranked by
their exact inner products.

The codebooks, and the share of all vectors that a query has to visit, are
learned from a bounded sample in which the true neighbours are known. Every
vector is indexed. Cells with the same first centroid are one shelf. Crowded
shelves and shelves with many queries are cut into blocks, so each task
compares a bounded number of queries with a bounded number of vectors.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from calora.llm.tables import batch, written

NEIGHBOURS = 20
#: Vectors that the index is fitted on (expected number, chosen by a hash), and those of them used as trial queries.
SAMPLE = 1 << 14
TRIALS = 256
#: Share of the sample's true neighbours that a query's visited cells must hold.
RECALL = 0.96
#: Vectors per cell that the size of the codebooks aims at, and their largest size.
CELL = 16
MAX_CENTROIDS = 1024
#: Vectors and queries that meet in one task.
VECTOR_BLOCK = 1 << 15
QUERY_BLOCK = 1 << 13


def nearest_centroid(x: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return np.argmax(x @ centroids.T - (centroids**2).sum(axis=1) / 2, axis=1)


def codebook(x: np.ndarray, size: int, rounds: int = 12) -> np.ndarray:
    """Centroids of ``size`` clusters by k-means."""
    centroids = x[np.random.default_rng(size).choice(len(x), size, replace=False)].copy()
    for _ in range(rounds):
        cluster = nearest_centroid(x, centroids)
        sums, held = np.zeros_like(centroids), np.bincount(cluster, minlength=size)
        np.add.at(sums, cluster, x)
        centroids[held > 0] = sums[held > 0] / held[held > 0, None]
    return centroids


@dataclass(frozen=True)
class MultiIndex:
    """Codebooks of both halves, and the share of all vectors that a query visits."""

    first: np.ndarray
    second: np.ndarray
    share: float

    def halves(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return x[:, : self.first.shape[1]], x[:, self.first.shape[1] :]

    def cells(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The centroid of each half."""
        a, b = self.halves(x)
        return nearest_centroid(a, self.first), nearest_centroid(b, self.second)

    def visited(self, query: np.ndarray, held: list[list[int]], wanted: int) -> dict[int, list[int]]:
        """The best cells that together hold ``wanted`` vectors: second centroids by first centroid."""
        a, b = (centroids @ half[0] for centroids, half in zip((self.first, self.second), self.halves(query[None])))
        order_a, order_b = np.argsort(-a, kind="stable").tolist(), np.argsort(-b, kind="stable").tolist()
        a, b = (-a[order_a]).tolist(), (-b[order_b]).tolist()
        heap, found, cells = [(a[0] + b[0], 0, 0)], 0, {}
        while heap and found < wanted:
            _, i, j = heapq.heappop(heap)
            first, second = order_a[i], order_b[j]
            if held[first][second]:
                found += held[first][second]
                cells.setdefault(first, []).append(second)
            if j + 1 < len(b):
                heapq.heappush(heap, (a[i] + b[j + 1], i, j + 1))
            if not j and i + 1 < len(a):
                heapq.heappush(heap, (a[i + 1] + b[0], i + 1, 0))
        return cells


def fit_index(sample: np.ndarray, total: int, neighbours: int = NEIGHBOURS) -> MultiIndex:
    """Codebooks for ``total`` vectors, and the share to visit, from a sample of at least one."""
    size = min(2 ** round(np.log2(max(total / CELL, 1)) / 2), MAX_CENTROIDS, max(len(sample) // CELL, 1))
    half = sample.shape[1] // 2
    index = MultiIndex(codebook(sample[:, :half], size), codebook(sample[:, half:], size), 1.0)
    trials = sample[:TRIALS]
    exact = trials @ sample.T
    np.fill_diagonal(exact, -np.inf)
    near = np.argsort(-exact, axis=1)[:, :neighbours]
    (a, b), (left, right) = index.cells(sample), index.halves(trials)
    by_cell = (left @ index.first.T)[:, a] + (right @ index.second.T)[:, b]
    order = np.sort(-by_cell, axis=1)
    before = [np.searchsorted(o, -c[k], "right") for o, c, k in zip(order, by_cell, near)]
    return MultiIndex(index.first, index.second, float(np.quantile(np.concatenate(before), RECALL)) / len(sample))


def _matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Vectors of equal length in double precision."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def _filed(index: MultiIndex):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            if len(rows):
                first, second = index.cells(_matrix(rows.column("embedding")))
                yield batch(vec_id=rows.column("vec_id"), embedding=rows.column("embedding"), shelf=first.astype(np.int32), second=second.astype(np.int32))

    return run


def _visits(index: MultiIndex, held: np.ndarray, wanted: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = held.tolist()
        for rows in batches:
            for start in range(0, len(rows), 100):
                part = rows.slice(start, 100)
                cells = [index.visited(q, counts, wanted) for q in _matrix(part.column("embedding"))]
                at = pa.array([k for k, c in enumerate(cells) for _ in c], pa.int64())
                yield batch(
                    query_id=part.column("vec_id").take(at),
                    query=part.column("embedding").take(at),
                    shelf=pa.array([shelf for c in cells for shelf in c], pa.int32()),
                    seconds=pa.array([seconds for c in cells for seconds in c.values()], pa.list_(pa.int32())),
                )

    return run


def _ranked(neighbours: int, centroids: int):
    def rank(vectors: pa.Table, queries: pa.Table) -> pa.Table:
        """The nearest vectors of a block to each query among the cells that it visits."""
        found = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
        if len(vectors) and len(queries):
            x, ids, second = _matrix(vectors["embedding"]), vectors["vec_id"].to_numpy(), vectors["second"].to_numpy()
            margin = 1e-12 * np.linalg.norm(x, axis=1).max()
            for start in range(0, len(queries), 128):
                part = queries.slice(start, 128)
                q, own, seconds = _matrix(part["query"]), part["query_id"].to_numpy(), part["seconds"].to_pylist()
                visited = np.zeros((len(q), centroids), bool)
                visited[np.repeat(np.arange(len(q)), list(map(len, seconds))), np.concatenate(seconds).astype(np.int64)] = True
                scores = np.where(visited[:, second] & (ids != own[:, None]), q @ x.T, -np.inf)
                least = np.partition(scores, -neighbours, axis=1)[:, -neighbours] if len(x) > neighbours else np.full(len(q), -np.inf)
                row, column = np.nonzero((scores > -np.inf) & (scores >= (least - margin * np.linalg.norm(q, axis=1))[:, None]))
                score = (q[row] * x[column]).sum(axis=1)  # the same for equal vectors, unlike the matrix product
                order = np.lexsort((ids[column], -score, row))
                row, column, score = row[order], column[order], score[order]
                best = np.arange(len(row)) - np.searchsorted(row, row) < neighbours
                found.append((own[row[best]], ids[column[best]], score[best]))
        query_id, vec_id, score = map(np.concatenate, zip(*found))
        return pa.table({"query_id": query_id, "vec_id": vec_id, "score": score})

    return rank


def _search(rows: DataFrame, asked: Column, neighbours: int) -> DataFrame:
    """Search among vectors with the same number of dimensions."""
    copy = F.row_number().over(Window.partitionBy("embedding").orderBy("vec_id"))
    distinct = written(rows.withColumn("copy", copy).where(F.col("copy") <= neighbours + 1).drop("copy"), "vectors")
    total = distinct.count()
    picked = F.pmod(F.xxhash64("vec_id"), F.lit(1 << 20)) <= int((1 << 20) * SAMPLE / total)
    sample = distinct.where(picked).select("embedding").toArrow()["embedding"]
    if not len(sample):
        sample = distinct.limit(SAMPLE).select("embedding").toArrow()["embedding"]
    index = fit_index(_matrix(sample), total, neighbours)

    element = rows.schema["embedding"].dataType.simpleString()
    filed = written(distinct.mapInArrow(_filed(index), f"vec_id long, embedding {element}, shelf int, second int"), "shelves")
    cells = filed.groupBy("shelf", "second").count().toArrow()  # at most MAX_CENTROIDS ** 2 rows
    held = np.zeros((len(index.first), len(index.second)), np.int64)
    held[cells["shelf"].to_numpy(), cells["second"].to_numpy()] = cells["count"].to_numpy()
    wanted = max(int(np.ceil(index.share * total)), 10 * neighbours)
    visits = rows.where(asked).mapInArrow(_visits(index, held, wanted), f"query_id long, query {element}, shelf int, seconds array<int>")
    visits = written(visits, "visits")

    sizes = filed.groupBy("shelf").agg(F.ceil(F.count("*") / VECTOR_BLOCK).alias("blocks")).join(
        visits.groupBy("shelf").agg(F.ceil(F.count("*") / QUERY_BLOCK).alias("rounds")), "shelf"
    )
    sizes = F.broadcast(sizes)  # a row per centroid

    def dealt(table: DataFrame, key: str, own: tuple[str, str], other: tuple[str, str]) -> DataFrame:
        """Put each row into one block of its own kind, and let it meet all blocks of the other kind."""
        table = table.join(sizes, "shelf").withColumn(own[0], F.pmod(F.xxhash64(key), F.col(own[1])))
        return table.withColumn(other[0], F.explode(F.sequence(F.lit(0).cast("long"), F.col(other[1]) - 1))).drop("blocks", "rounds")

    block, round_ = ("block", "blocks"), ("round", "rounds")
    met = dealt(filed, "vec_id", block, round_).groupBy("shelf", "block", "round").cogroup(
        dealt(visits, "query_id", round_, block).groupBy("shelf", "block", "round")
    )
    return met.applyInArrow(_ranked(neighbours, len(index.second)), "query_id long, vec_id long, score double")


def nearest_neighbours(vectors: DataFrame, asked: Column, neighbours: int = NEIGHBOURS) -> DataFrame:
    """The rows of ``vectors`` (``vec_id``, ``embedding``) nearest to each row for which ``asked`` holds.

    Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``, the
    inner product in double precision; of equal scores the smaller vec_id comes
    first. A query's own vec_id is no candidate. With fewer candidates, all
    that were found are returned. Vectors that are NULL, empty, zero or hold
    NULL or non-finite numbers, and rows without vec_id, take no part. Of rows
    that share a vec_id, the smallest vector counts. Vectors are compared with
    those of as many dimensions. Of equal vectors, only the smallest ids are
    filed: no more can be among the nearest of anyone.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = F.col("vec_id").isNotNull() & finite & F.exists("embedding", lambda x: x != 0)
    rows = vectors.where(usable).groupBy(F.col("vec_id").cast("long").alias("vec_id")).agg(F.min("embedding").alias("embedding"))
    rows = written(rows, "distinct")
    sizes = [row[0] for row in rows.select(F.size("embedding")).distinct().collect()]
    found = [_search(rows.where(F.size("embedding") == size), asked, neighbours) for size in sizes]
    if not found:
        return rows.select(F.col("vec_id").alias("query_id"), F.lit(0).alias("rank"), "vec_id", F.lit(0.0).alias("score"))
    place = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    ranked = reduce(DataFrame.unionByName, found).withColumn("rank", place)
    return ranked.where(F.col("rank") <= neighbours).select("query_id", "rank", "vec_id", "score")
