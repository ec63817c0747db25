"""Score text quality by the votes of its nearest labelled neighbours.

A text becomes counts of its byte triples, weighted as in document search, with
a few measures of how repetitive it is, and then a short latent-semantic vector. The vectors of a bounded sample of labelled
texts go to every task. Each document is compared with all of them by blocked
matrix products, and its nearest ones vote with their cosine as weight.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitrating.llm.shared import text_or_empty

FEATURES = 2048
TOPICS = 48
NEIGHBOURS = 15
# Labelled documents that are learnt from, for each label. More change the vote little.
SAMPLE_PER_LABEL = 1500
BLOCK = 512
# Score of every text when labelled documents of one or both qualities are missing. It rejects nothing.
UNKNOWN = 0.5
# How much the measures of repetition weigh beside the triples, and the bytes from which they count in full.
SHAPE_WEIGHT = 0.6
FULL_SHAPE = 600


def triple_counts(texts: list[str]) -> np.ndarray:
    """Counts of hashed byte triples, one row per text. Runs of the whole text count, however long."""
    counts = np.zeros((len(texts), FEATURES), np.float32)
    for row, text in enumerate(texts):
        raw = np.frombuffer(text.encode("utf-8", "replace"), np.uint8).astype(np.uint32)
        if len(raw) > 2:
            codes = (raw[:-2] * np.uint32(0x9E3779B1)) ^ (raw[1:-1] * np.uint32(0x85EBCA6B)) ^ (raw[2:] * np.uint32(0xC2B2AE35))
            codes = (codes * np.uint32(0x27D4EB2F)) >> np.uint32(21)
            counts[row] = np.bincount(codes, minlength=FEATURES)
    return counts


def unit_rows(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-12)


def repetition(counts: np.ndarray) -> np.ndarray:
    """Share of each text that its 1, 2, 4, ... 256 most frequent triples cover, and its length on a log scale.

    A few triples always cover much of a short text, so its shares are scaled down.
    """
    length = counts.sum(axis=1, keepdims=True)
    covered = np.cumsum(-np.sort(-counts, axis=1)[:, :256], axis=1)[:, [(1 << n) - 1 for n in range(9)]]
    shares = covered / np.maximum(length, 1) * np.minimum(1, length / FULL_SHAPE)
    return np.concatenate([shares, np.log1p(length) / 10], axis=1).astype(np.float32)


class MissingLabels(ValueError):
    """There are no labelled documents of one or both qualities."""


@dataclass
class NeighbourVote:
    """Labelled latent-semantic vectors, and the weights and projection that make a text one."""

    weights: np.ndarray
    projection: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray

    @staticmethod
    def weighted(counts: np.ndarray, weights: np.ndarray) -> np.ndarray:
        return np.concatenate([unit_rows(np.log1p(counts) * weights), SHAPE_WEIGHT * repetition(counts)], axis=1)

    @classmethod
    def fit(cls, counts: np.ndarray, labels: np.ndarray) -> NeighbourVote:
        weights = np.log((1 + len(counts)) / (1 + (counts > 0).sum(axis=0))).astype(np.float32) + 1
        rows = cls.weighted(counts, weights)
        values, axes = np.linalg.eigh(rows.T @ rows)
        projection = axes[:, np.argsort(values)[::-1][:TOPICS]].astype(np.float32)
        return cls(weights, projection, unit_rows(rows @ projection), labels.astype(np.float32))

    def scores(self, texts: list[str]) -> np.ndarray:
        """Share of label 1 among the neighbours' votes; 0 for a text without three bytes, which says nothing.

        Without labels every text has the score ``UNKNOWN``.
        """
        if not len(self.labels):
            return np.full(len(texts), UNKNOWN)
        counts = triple_counts(texts)
        near = unit_rows(self.weighted(counts, self.weights) @ self.projection) @ self.vectors.T
        k = min(NEIGHBOURS, near.shape[1])
        best = np.argpartition(-near, k - 1, axis=1)[:, :k]
        votes = np.maximum(np.take_along_axis(near, best, axis=1), 1e-9)
        share = (votes * self.labels[best]).sum(axis=1) / votes.sum(axis=1)
        return np.where(counts.any(axis=1), share, 0.0).clip(0.0, 1.0)


def in_fold(doc_id: str | Column, fold: int, folds: int) -> Column:
    """Whether a document is in ``fold``, by the CRC-32 of its id as text. A null id is in none."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % folds == fold, F.lit(False))


def fit_quality(docs: DataFrame, labels: DataFrame, per_label: int = SAMPLE_PER_LABEL) -> NeighbourVote:
    """Learn from at most ``per_label`` documents of each label, taken in the order of a hash.

    ``labels`` holds doc_id and quality (0 or 1; other values and null ids are
    ignored). A document labelled several times may be learnt from under any of
    its labels. Documents without a label, and labels without a document, don't count.
    Raises ``MissingLabels`` unless documents of both qualities are left.
    """
    known = labels.filter("doc_id is not null").select("doc_id", F.col("quality").cast("int").alias("quality"))
    order = F.xxhash64("doc_id"), F.col("doc_id")
    samples = [known.filter(F.col("quality") == label).distinct().orderBy(*order).limit(per_label) for label in (0, 1)]
    # At most 2 * per_label rows, so the broadcast is bounded; so are the rows that come back.
    sample = docs.select("doc_id", text_or_empty().alias("text")).join(F.broadcast(samples[0].union(samples[1])), "doc_id")

    def featurise(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            packed = [row.tobytes() for row in triple_counts(list(batch["text"]))]
            yield pd.DataFrame({"doc_id": batch["doc_id"], "quality": batch["quality"], "counts": packed})

    counted = sample.mapInPandas(featurise, "doc_id bigint, quality int, counts binary")
    rows = counted.groupBy("doc_id").agg(F.min(F.struct("quality", "counts")).alias("row")).select("row.*").toPandas()
    if rows["quality"].nunique() < 2:
        raise MissingLabels("labelled documents of both qualities are needed")
    counts = np.stack([np.frombuffer(row, np.float32) for row in rows["counts"]])
    return NeighbourVote.fit(counts, rows["quality"].to_numpy())


def fit_quality_if_labelled(docs: DataFrame, labels: DataFrame) -> NeighbourVote:
    """As ``fit_quality``, but without documents of both qualities every text gets the score ``UNKNOWN``."""
    try:
        return fit_quality(docs, labels)
    except MissingLabels:
        none = np.zeros(0, np.float32)
        return NeighbourVote(none, none, none, none)


def score_quality(docs: DataFrame, model: NeighbourVote, keep: list[str]) -> DataFrame:
    """Columns ``keep`` of ``docs`` with ``score`` (0 to 1) and ``predicted`` (1 from a score of 0.5 on).

    Every text is scored whole. A null text is an empty one. Columns of ``docs``
    named score or predicted are replaced.
    """

    @F.pandas_udf("double")
    def vote(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            blocks = [model.scores(list(batch.iloc[i : i + BLOCK])) for i in range(0, len(batch), BLOCK)]
            yield pd.Series(np.concatenate(blocks) if blocks else [], dtype="float64")

    keep = [c for c in keep if c not in ("score", "predicted")]
    scored = docs.select(*(F.col(f"`{c}`") for c in keep), vote(text_or_empty()).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
