"""Whiten embedding vectors: centred, uncorrelated components of equal spread, strongest first.

Vectors are first scaled to whole numbers, which makes many rows equal. Equal vectors
are grouped, the covariance is fitted to the distinct ones, each counted once or as often
as it occurs, every distinct vector is whitened once, and the result is joined back to
the rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitrating.llm.shared import materialised
from pitrating.llm.vectors import usable_vectors

SCALE = 256
# Partial covariance matrices are added up in this many groups first.
PARTS = 64
# Components with less than this share of the variance are rounding errors.
NO_VARIANCE = 1e-13


def whole_numbers(rows: pd.Series) -> np.ndarray:
    """Vectors as the rows of a matrix of 64-bit integers."""
    return np.stack(rows.to_numpy()).astype(np.int64)


def exact(values: np.ndarray, factor: int) -> np.ndarray:
    """``values`` in a type that holds sums of ``factor`` times their size: 64-bit integers, or Python's where those are too small."""
    largest = max(int(values.max(initial=0)), -int(values.min(initial=0)))
    return values if largest * factor < 2**62 else values.astype(object)


def column_sums(vectors: DataFrame) -> list[int]:
    """Exact sum of each component of ``x``, each vector taken ``weight`` times."""

    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            weights = batch["weight"].to_numpy()
            x = exact(whole_numbers(batch["x"]), int(weights.sum()))
            yield pd.DataFrame({"i": range(x.shape[1]), "total": [str(t) for t in (x * weights[:, None]).sum(axis=0)]})

    partial = vectors.select("x", "weight").mapInPandas(add, "i int, total string")
    sums = partial.groupBy("i").agg(F.sum(F.col("total").cast("decimal(38,0)")).alias("total"))
    return [int(row.total) for row in sums.orderBy("i").collect()]


def covariance(vectors: DataFrame, column: str, mean: np.ndarray, total: int) -> np.ndarray:
    """Covariance with divisor ``total`` of the vectors in ``column``, each taken ``weight`` times and centred first."""

    def multiply(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        product = np.zeros((len(mean), len(mean)))
        for batch in batches:
            centred = np.stack(batch[column].to_numpy()).astype(np.float64) - mean
            product += centred.T @ (centred * batch["weight"].to_numpy()[:, None])
        part = TaskContext.get().partitionId() % PARTS
        yield pd.DataFrame({"i": range(len(mean)), "part": part, "row": list(product)})

    def add(rows: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"i": rows["i"].iloc[:1], "part": 0, "row": [np.stack(rows["row"].to_numpy()).sum(axis=0)]})

    schema = "i int, part int, row array<double>"
    partial = vectors.select(column, "weight").mapInPandas(multiply, schema)
    rows = partial.groupBy("i", "part").applyInPandas(add, schema).groupBy("i").applyInPandas(add, schema)
    return np.stack([np.array(row.row) for row in rows.orderBy("i").collect()]) / total


def whiten(table: DataFrame, components: int | None = None, count_copies: bool = False) -> DataFrame:
    """Each row's vec_id with its whitened vector and how well the fit holds.

    Each component c of ``embedding`` becomes floor(256 * c). Rows whose vector is
    null, empty, holds null or non-finite components or is of another length than most
    are left out. Repeated rows stay. The fit takes each distinct vector once, or
    with ``count_copies`` as often as it occurs. Columns:

    - ``n``: number of vectors in the fit
    - ``deviation``: squared distance from the mean, times n squared, exact
    - ``whitened``: the first ``components`` components, by falling variance; NULL where the vectors don't vary
    - ``explained``: each component's share of the variance; NULL when there is none at all
    - ``identity_error``: the largest difference between the covariance of ``whitened`` and the identity
    """
    scaled = F.transform("embedding", lambda c: F.floor(c.cast("double") * SCALE).cast("bigint")).alias("x")
    rows = usable_vectors(table).select("vec_id", scaled)
    weight = F.count("*") if count_copies else F.lit(1).cast("bigint")
    fitted = materialised(rows.groupBy("x").agg(weight.alias("weight")))
    total = fitted.agg(F.sum("weight")).first()[0]
    result = "vec_id bigint, n bigint, deviation decimal(38,0), whitened array<double>, explained array<double>, identity_error double"
    if total is None:
        return table.sparkSession.createDataFrame([], result)
    sums = column_sums(fitted)
    mean = np.array([s / total for s in sums])
    spread = covariance(fitted, "x", mean, total)
    values, axes = np.linalg.eigh(spread)
    best = np.argsort(-values)[:components]
    variance = float(np.trace(spread))
    varies = values[best] > NO_VARIANCE * variance
    kept = best[varies]
    projection = axes[:, kept] / np.sqrt(values[kept])

    def project(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        centre = np.array(sums, object)
        for batch in batches:
            x = whole_numbers(batch["x"])
            # Differences of n * x and the sums are below 2 * n * |x|, and their squares add up over all components.
            largest = 2 * total * max(1, int(np.abs(x.astype(np.float64)).max(initial=0)) + 1)
            small = largest**2 * x.shape[1] < 2**62
            away = total * (x if small else x.astype(object)) - (centre.astype(np.int64) if small else centre)
            squares = [str(d) for d in (away * away).sum(axis=1)]
            yield pd.DataFrame({"x": batch["x"], "weight": batch["weight"], "deviation": squares, "whitened": list((x - mean) @ projection)})

    whitened = fitted.mapInPandas(project, "x array<bigint>, weight bigint, deviation string, whitened array<double>")
    whitened = materialised(whitened)
    error = 0.0
    if len(kept):
        centre = whitened.select(*(F.sum(F.get("whitened", F.lit(i)) * F.col("weight")) / total for i in range(len(kept)))).first()
        error = float(np.abs(covariance(whitened, "whitened", np.array(centre), total) - np.eye(len(kept))).max())
    absent = F.array_repeat(F.lit(None).cast("double"), len(best) - len(kept))
    shares = F.array(*(F.lit(float(v) / variance if variance else None).cast("double") for v in np.maximum(values[best], 0)))
    return rows.join(whitened, "x").select(
        "vec_id",
        F.lit(total).cast("bigint").alias("n"),
        F.expr("try_cast(deviation as decimal(38,0))").alias("deviation"),
        F.concat("whitened", absent).alias("whitened"),
        shares.alias("explained"),
        F.lit(error).alias("identity_error"),
    )
