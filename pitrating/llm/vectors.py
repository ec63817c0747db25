"""What the vector searches share: clean vectors, exact local top-k and the merge of partial lists."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Vectors, and queries, that one task compares at a time.
BLOCK = 8192
QUERY_BLOCK = 4096
FOUND = "query_id bigint, vec_id bigint, score double"


def usable_vectors(table: DataFrame) -> DataFrame:
    """The rows of ``table`` whose ``embedding`` can be compared with the others.

    Vectors that are null or empty, or hold null or non-finite components, are left
    out. So are vectors of another length than most; of equally frequent lengths the
    longest stays.
    """
    # A comparison with NULL or NaN is never true below infinity, so one test finds all three.
    finite = F.forall("embedding", lambda x: F.coalesce(F.abs(x.cast("double")) < F.lit(float("inf")), F.lit(False)))
    rows = table.filter("size(embedding) > 0").filter(finite)
    length = F.size("embedding")
    usual = rows.groupBy(length.alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    return rows.filter(length == usual.length) if usual else rows


def clean_vectors(table: DataFrame) -> DataFrame:
    """One row per vec_id with its ``embedding`` as doubles.

    Only usable vectors take part, and only rows with an id. Of an id with several
    vectors the smallest counts.
    """
    rows = usable_vectors(table.filter("vec_id is not null"))
    vector = F.transform("embedding", lambda x: x.cast("double"))
    return rows.select("vec_id", vector.alias("embedding")).groupBy("vec_id").agg(F.min("embedding").alias("embedding"))


def matrix(rows: pd.Series) -> np.ndarray:
    return np.stack(rows.to_numpy()).astype(np.float64)


def nearest(queries: pd.DataFrame, entries: pd.DataFrame, k: int, allowed: np.ndarray | None = None) -> pd.DataFrame:
    """The ``k`` entries of largest inner product for each query, ties to the smaller vec_id.

    ``allowed`` limits the entries of each query. A query never finds itself.
    """
    ids, vectors = entries["vec_id"].to_numpy(), matrix(entries["embedding"])
    asked, points = queries["vec_id"].to_numpy(), matrix(queries["embedding"])
    found = []
    for start in range(0, len(asked), 512):
        own, some = asked[start : start + 512], points[start : start + 512]
        scores = some @ vectors.T
        shut = ids[None, :] == own[:, None]
        scores[shut if allowed is None else shut | ~allowed[start : start + 512]] = -np.inf
        least = np.partition(scores, -k, axis=1)[:, -k] if k < len(ids) else np.full(len(own), -np.inf)
        for row, query, point, bound in zip(scores, own, some, least, strict=True):
            # Blocked products may differ in the last bits, so candidates within that slack are scored again.
            near = np.flatnonzero((row >= bound - 1e-9 * (1 + abs(bound))) & np.isfinite(row) if np.isfinite(bound) else np.isfinite(row))
            exact = (vectors[near] * point).sum(axis=1)
            best = np.lexsort((ids[near], -exact))[:k]
            found.append(pd.DataFrame({"query_id": query, "vec_id": ids[near][best], "score": exact[best]}))
    return pd.concat(found) if found else pd.DataFrame({"query_id": [], "vec_id": [], "score": []})


def ranked(found: DataFrame, k: int) -> DataFrame:
    """The ``k`` best of each query's partial lists, with their rank from 1."""
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    rows = found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
    return rows.select("query_id", "rank", "vec_id", "score")
