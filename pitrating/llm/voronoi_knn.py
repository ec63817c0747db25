"""Exact top-k inner products by a Voronoi join.

Queries are grouped around pivots. Each group is summarised by its radius and by
the lowest score that its queries are sure to reach, taken from a few real
vectors near every pivot. A vector is sent only to the groups where its largest
possible score reaches that bound, and each group is solved locally in blocks.
On clustered vectors most pairs of groups are never formed. On vectors without
clusters the bounds exclude little, and the join compares nearly all of them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitrating.llm.shared import materialised
from pitrating.llm.vectors import BLOCK, FOUND, QUERY_BLOCK, clean_vectors, matrix, nearest, ranked

GROUP_QUERIES = 512
MAX_PIVOTS = 256
# Real vectors near each pivot that give the queries their lower bounds.
WITNESSES = 32


def scaled_vectors(table: DataFrame, scale: int = 256) -> DataFrame:
    """Clean vectors with every component x turned into the whole number floor(scale * x)."""
    whole = F.transform("embedding", lambda x: F.floor(x * scale).cast("double"))
    return clean_vectors(table).withColumn("embedding", whole)


def exact_neighbours(vectors: DataFrame, is_query: Column, k: int) -> DataFrame:
    """The ``k`` best scores of each row where ``is_query`` holds, over all other rows of ``vectors``.

    ``vectors`` holds unique vec_id and an embedding of whole numbers, so scores are
    exact below 2**53. Returns query_id, rank, vec_id and score; ties go to the
    smaller vec_id. With fewer than ``k`` other rows, all are returned.
    """
    vectors = materialised(vectors)
    queries = vectors.filter(is_query)
    total, asked = vectors.count(), queries.count()
    if total < 2 or not asked:
        return ranked(vectors.sparkSession.createDataFrame([], FOUND), k)
    by_hash = F.xxhash64("vec_id"), F.col("vec_id")
    count = min(MAX_PIVOTS, -(-asked // GROUP_QUERIES))
    pivots = matrix(queries.orderBy(*by_hash).limit(count).toPandas()["embedding"])

    @F.pandas_udf("struct<pivot int, distance double>")
    def nearest_pivot(embedding: pd.Series) -> pd.DataFrame:
        points = matrix(embedding)
        squares = (points**2).sum(1)[:, None] - 2 * points @ pivots.T + (pivots**2).sum(1)
        best = squares.argmin(axis=1)
        gaps = np.sqrt(np.maximum(squares[np.arange(len(best)), best], 0.0))
        return pd.DataFrame({"pivot": best.astype("int32"), "distance": gaps})

    near = vectors.select("vec_id", "embedding", nearest_pivot("embedding").alias("near")).select("*", "near.*")
    kept = near.withColumn("n", F.expr("row_number() over (partition by pivot order by distance, vec_id)"))
    witnesses = kept.filter(F.col("n") <= max(WITNESSES, k + 1)).select("vec_id", "embedding").toPandas()
    known, known_ids = matrix(witnesses["embedding"]), witnesses["vec_id"].to_numpy()

    @F.pandas_udf("double")
    def sure_score(vec_id: pd.Series, embedding: pd.Series) -> pd.Series:
        scores = matrix(embedding) @ known.T
        scores[vec_id.to_numpy()[:, None] == known_ids] = -np.inf
        return pd.Series(np.partition(scores, -k, axis=1)[:, -k] if k <= len(known_ids) else np.full(len(scores), -np.inf))

    grouped = near.filter(is_query).withColumn("sure", sure_score("vec_id", "embedding"))
    summary = grouped.groupBy("pivot").agg(F.max("distance"), F.min("sure"), F.count(F.lit(1))).orderBy("pivot").collect()
    groups, radius, bound, sizes = (np.array(column) for column in zip(*summary, strict=True))
    centres, parts = pivots[groups], -(-sizes // QUERY_BLOCK)
    blocks = -(-total // BLOCK)

    def send(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            points = matrix(batch["embedding"])
            # q.x = p.x + (q - p).x, and the last term is at most radius * |x|.
            most = points @ centres.T + np.linalg.norm(points, axis=1)[:, None] * radius
            row, group = np.nonzero(most * (1 + 1e-9 * np.sign(most)) + 1e-6 >= bound)
            yield batch.iloc[row].assign(pivot=groups[group], parts=parts[group])

    sent = vectors.mapInPandas(send, "vec_id bigint, embedding array<double>, pivot int, parts int")
    sent = sent.withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    sent = sent.withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int"))
    size_of = F.create_map(*(F.lit(int(x)) for pair in zip(groups, parts, strict=True) for x in pair))
    asking = grouped.withColumn("part", F.pmod(F.xxhash64("vec_id", F.lit(1)), size_of[F.col("pivot")]).cast("int"))
    asking = asking.select("vec_id", "embedding", "pivot", "part", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"))

    def solve(held: pd.DataFrame, some: pd.DataFrame) -> pd.DataFrame:
        if held.empty or some.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        return nearest(some, held, k)

    key = ["pivot", "part", "block"]
    found = ranked(sent.groupBy(*key).cogroup(asking.groupBy(*key)).applyInPandas(solve, FOUND), k)
    return found.withColumn("score", F.col("score").cast("bigint"))
