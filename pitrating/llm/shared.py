"""Helpers that several operators share: materialising, measured joins and row keys."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitrating.session import ensure_checkpoint_dir

# A side of at most this many rows, and bytes as JSON, is sent to every executor.
BROADCAST_ROWS = 100_000
BROADCAST_BYTES = 32 << 20


def materialised(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and keep it in the shared checkpoint folder."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def is_small(df: DataFrame, rows: int = BROADCAST_ROWS, size: int = BROADCAST_BYTES) -> bool:
    """Whether materialised ``df`` has at most ``rows`` rows, and at most ``size`` bytes as JSON.

    Rows may hold long texts or arrays, so their number alone bounds nothing.
    """
    if df.count() > rows:
        return False
    written = F.octet_length(F.to_json(F.struct(*(F.col(f"`{c}`") for c in df.columns))))
    return (df.agg(F.sum(written.cast("bigint"))).first()[0] or 0) <= size


def join_measured(df: DataFrame, side: DataFrame, on: list[str], how: str) -> DataFrame:
    """Join wide ``df`` with narrow ``side``, moving ``df`` only when it must be.

    ``side`` is materialised and measured. A small one is broadcast, so the wide
    rows stay where they are; otherwise both sides are shuffled and adaptive
    execution splits skewed keys. The result is the same.
    """
    side = materialised(side)
    return df.join(F.broadcast(side) if is_small(side) else side, on, how)


def text_or_empty(name: str = "text") -> Column:
    return F.coalesce(F.col(name), F.lit(""))


def document_key() -> tuple[Column, Column]:
    """Two never-null columns that name a document by its id and its text.

    Rows that agree in both are one document: every operator treats them alike.
    """
    return (
        F.coalesce(F.col("doc_id").cast("string"), F.lit("")).alias("__id"),
        F.xxhash64(text_or_empty()).alias("__text"),
    )


KEY = ["__id", "__text"]
