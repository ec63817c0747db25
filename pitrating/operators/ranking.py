"""Ranked fallback, distributed row numbering and exact medians."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitrating.session import ensure_checkpoint_dir

# monotonically_increasing_id() keeps the partition index above bit 33.
_PARTITION_SHIFT = 33
_ROW_MASK = (1 << _PARTITION_SHIFT) - 1


def first_available(df: DataFrame, keys: Sequence[str], rank_col: str) -> DataFrame:
    """All rows of the best (smallest) ``rank_col`` within each key group.

    This is the "try candidates in order, take the first that has data" loop
    written as one set operation: ``rank() == 1`` keeps every row of the
    winning candidate (ties included). Spark plans it with a partial rank
    limit before the shuffle.
    """
    window = Window.partitionBy(*keys).orderBy(F.col(rank_col))
    return df.withColumn("_best", F.rank().over(window)).filter(F.col("_best") == 1).drop("_best")


def number_rows(df: DataFrame, order: Sequence[Column], name: str = "row_no") -> DataFrame:
    """Number all rows 1..n in ``order`` without moving them into one task.

    The rows are range-partitioned and sorted, tagged with their position in
    their partition, and checkpointed so positions survive recomputation. The
    per-partition row counts (one row per partition, so their size is bounded
    by the partition count) give each partition its offset. ``order`` must be
    a total order for the numbering to be deterministic.
    """
    ensure_checkpoint_dir(df.sparkSession)
    tagged = df.orderBy(*order).withColumn("_pos", F.monotonically_increasing_id())
    tagged = tagged.checkpoint(eager=True)
    part = F.shiftright(F.col("_pos"), _PARTITION_SHIFT)
    sizes = tagged.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_rows"))
    # One row per partition: a single-task window over them is bounded.
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.withColumn("_offset", F.coalesce(F.sum("_rows").over(before), F.lit(0))).select("_part", "_offset")
    numbered = tagged.join(F.broadcast(offsets), part == F.col("_part"), "inner")
    return numbered.withColumn(
        name, (F.col("_offset") + F.col("_pos").bitwiseAND(F.lit(_ROW_MASK)) + 1).cast("bigint")
    ).drop("_pos", "_part", "_offset")


def medians(df: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Per key group the exact ``median`` of ``value`` and the number of ``rows``.

    The median of an even number of values is the mean of the middle two. Values must
    not be NULL. All rows are sorted and numbered over all tasks, so a group may be of
    any size; only one row per group is joined back to find its middle.
    """
    numbered = number_rows(df.select(*keys, value), [F.col(c) for c in (*keys, value)], "_row")
    groups = numbered.groupBy(*keys).agg(F.min("_row").alias("_first"), F.count(F.lit(1)).alias("rows"))
    place = (F.col("_row") - F.col("_first")) * 2
    middle = numbered.join(groups, list(keys)).filter(place.between(F.col("rows") - 2, F.col("rows")))
    return middle.groupBy(*keys, "rows").agg(F.avg(value).alias("median"))
