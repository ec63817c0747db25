"""Approximate nearest neighbours by an inverted multi-index.

Both halves of a vector are quantised on their own, so a few centroids make many
cells. A query visits the cells in the order of their summed distance, found
with a heap, until they hold a set share of all vectors. Its candidates in these
cells are then ranked by the exact inner product. The share is fitted on a
bounded sample so that it reaches the wanted recall; every vector is indexed.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from heapq import heappop, heappush

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitrating.llm.shared import materialised
from pitrating.llm.vectors import BLOCK, FOUND, QUERY_BLOCK, clean_vectors, matrix, nearest, ranked

CENTROIDS = 64
SAMPLE = 8192
RECALL = 0.96


def distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Squared distances of each point to each centroid."""
    return (points**2).sum(1)[:, None] - 2 * points @ centroids.T + (centroids**2).sum(1)


def fit_centroids(points: np.ndarray, count: int, rounds: int = 10) -> np.ndarray:
    """Centroids by k-means, started from points spread evenly over the sample."""
    centroids = points[np.linspace(0, len(points) - 1, min(count, len(points))).astype(int)].copy()
    for _ in range(rounds):
        nearest_one = distances(points, centroids).argmin(axis=1)
        sizes = np.bincount(nearest_one, minlength=len(centroids))
        sums = np.zeros_like(centroids)
        np.add.at(sums, nearest_one, points)
        centroids[sizes > 0] = sums[sizes > 0] / sizes[sizes > 0, None]
    return centroids


@dataclass
class MultiIndex:
    """The centroids of both halves, and the share of all vectors that a search visits."""

    halves: tuple[np.ndarray, np.ndarray]
    share: float = 1.0

    def costs(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        cut = points.shape[1] // 2
        return distances(points[:, :cut], self.halves[0]), distances(points[:, cut:], self.halves[1])

    def cells(self, points: np.ndarray) -> np.ndarray:
        first, second = self.costs(points)
        return first.argmin(axis=1) * len(self.halves[1]) + second.argmin(axis=1)

    @classmethod
    def fit(cls, sample: np.ndarray, k: int, recall: float = RECALL, centroids: int = CENTROIDS) -> MultiIndex:
        cut = sample.shape[1] // 2
        index = cls((fit_centroids(sample[:, :cut], centroids), fit_centroids(sample[:, cut:], centroids)))
        # How much of the sample a query has visited when it reaches each of its true neighbours.
        queries = sample[:: max(1, len(sample) // 256)]
        true = np.argsort(-(queries @ sample.T), axis=1)[:, 1 : k + 1]
        first, second = index.costs(queries)
        cells = index.cells(sample)
        cost = first[:, cells // len(index.halves[1])] + second[:, cells % len(index.halves[1])]
        reached = (cost[:, None, :] <= np.take_along_axis(cost, true, axis=1)[:, :, None]).mean(axis=2)
        index.share = float(np.quantile(reached, recall)) if reached.size else 1.0
        return index

    def visit(self, first: np.ndarray, second: np.ndarray, sizes: np.ndarray, wanted: float) -> np.ndarray:
        """Cells in the order of their summed distance until they hold ``wanted`` vectors.

        A pair of centroids enters the heap when the pair before it in its row has
        been taken, so the heap never holds more pairs than there are rows.
        """
        rows, columns = np.argsort(first), np.argsort(second)
        a, b, held = first[rows].tolist(), second[columns].tolist(), 0
        seen, heap = [], [(a[0] + b[0], 0, 0)]
        while heap and held < wanted:
            _, i, j = heappop(heap)
            cell = rows[i] * len(columns) + columns[j]
            seen.append(cell)
            held += sizes[cell]
            if j == 0 and i + 1 < len(a):
                heappush(heap, (a[i + 1] + b[0], i + 1, 0))
            if j + 1 < len(b):
                heappush(heap, (a[i] + b[j + 1], i, j + 1))
        return np.array(seen)


def approximate_neighbours(table: DataFrame, is_query: Column, k: int, recall: float = RECALL) -> DataFrame:
    """The ``k`` nearest found of each row where ``is_query`` holds: query_id, rank, vec_id, score.

    Nearness is the inner product in double precision, ties go to the smaller
    vec_id, and a query never finds itself. Null, zero and non-finite vectors take
    no part. With fewer than ``k`` candidates in the visited cells there are fewer rows.
    """
    vectors = materialised(clean_vectors(table).filter(F.exists("embedding", lambda x: x != 0)))
    total, asked = vectors.count(), vectors.filter(is_query).count()
    if total < 2 or not asked:
        return ranked(table.sparkSession.createDataFrame([], FOUND), k)
    sample = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE).toPandas()
    index = MultiIndex.fit(matrix(sample["embedding"]), k, recall)
    cells = len(index.halves[0]) * len(index.halves[1])

    @F.pandas_udf("int")
    def cell_of(embedding: pd.Series) -> pd.Series:
        return pd.Series(index.cells(matrix(embedding)))

    entries = materialised(vectors.withColumn("cell", cell_of("embedding")))
    sizes = np.zeros(cells, np.int64)
    for cell, size in entries.groupBy("cell").count().collect():  # one row per cell: bounded by the centroids
        sizes[cell] = size
    ends = np.cumsum(sizes)
    # Cells lie one after another in blocks of equal size; a large cell spans several.
    begins = F.lit((ends - sizes).tolist())[F.col("cell")] + F.pmod(F.xxhash64("vec_id"), F.lit(sizes.tolist())[F.col("cell")])
    groups = -(-asked // QUERY_BLOCK)
    entries = entries.withColumn("block", (begins / BLOCK).cast("int"))
    entries = entries.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(groups - 1))))
    wanted = max(index.share * total, min(total, k + 1))

    def route(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), 256):
                rows, out = batch.iloc[at : at + 256], []
                costs = index.costs(matrix(rows["embedding"]))
                for vec_id, embedding, first, second in zip(rows["vec_id"], rows["embedding"], *costs, strict=True):
                    seen = index.visit(first, second, sizes, wanted)
                    seen = seen[sizes[seen] > 0]
                    blocks = [np.arange((ends[c] - sizes[c]) // BLOCK, (ends[c] - 1) // BLOCK + 1) for c in seen]
                    mask = np.zeros(cells, bool)
                    mask[seen] = True
                    visited = np.packbits(mask).tobytes()
                    out += [(vec_id, embedding, visited, int(b)) for b in np.unique(np.concatenate(blocks))]
                yield pd.DataFrame(out, columns=["vec_id", "embedding", "visited", "block"])

    routed = vectors.filter(is_query).repartition(F.col("vec_id")).mapInPandas(
        route, "vec_id bigint, embedding array<double>, visited binary, block int"
    )
    routed = routed.withColumn("part", F.pmod(F.xxhash64("vec_id"), F.lit(groups)).cast("int"))

    def rerank(held: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        if held.empty or queries.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        masks = np.stack([np.unpackbits(np.frombuffer(v, np.uint8), count=cells) for v in queries["visited"]])
        return nearest(queries, held, k, masks.astype(bool)[:, held["cell"].to_numpy()])

    key = ["block", "part"]
    return ranked(entries.groupBy(*key).cogroup(routed.groupBy(*key)).applyInPandas(rerank, FOUND), k)
