"""Generic point-in-time operators over versioned tables.

* ``latest_per_key``  - top-1 row per key by an ordering (latest version, newest scenario)
* ``asof_join``       - backward as-of join: per left row, the right row of the same key
  that was the latest at or before the left row's time
* ``with_next``       - per key, the time of the next row in time order (validity intervals)
* ``up_to``, ``route_by_cutover`` - date cut-off and generation routing predicates

Skew. A key (an entity, a user) may hold a large share of all rows. Top-1 uses
``row_number() == 1``, which Spark plans with a partial ``WindowGroupLimit``
before the shuffle, so each map task forwards at most one row per key. The
as-of join and ``with_next`` never put a whole key into one task: rows are
cut into (key, time bucket) groups, each bucket is solved on its own, and a
small per-bucket summary carries the last value across bucket borders. No
pairs of rows within a key are ever formed.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BUCKET_DAYS = 30


def ntz(value: dt.datetime | dt.date | str) -> Column:
    """A timestamp-without-time-zone literal (compares with stored times exactly)."""
    if isinstance(value, dt.datetime):
        text = value.isoformat(sep=" ")
    elif isinstance(value, dt.date):
        text = f"{value.isoformat()} 00:00:00"
    else:
        text = value
    return F.lit(text).cast("timestamp_ntz")


def latest_per_key(df: DataFrame, keys: Sequence[str | Column], order: Sequence[Column]) -> DataFrame:
    """Keep the first row of each key group under ``order``.

    ``order`` must be a total order for a deterministic result (end it with
    tie-breaks). Planned as partial top-1 before the shuffle and final top-1
    after it.
    """
    window = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_top", F.row_number().over(window)).filter(F.col("_top") == 1).drop("_top")


def up_to(df: DataFrame, ts_col: str, day: dt.date) -> DataFrame:
    """Rows whose ``ts_col`` falls on ``day`` or earlier, at any time of day.

    Written as a range on the raw column so the filter reaches the Parquet scan.
    NULL times are never kept.
    """
    if day >= dt.date.max:
        return df.filter(F.col(ts_col).isNotNull())
    return df.filter(F.col(ts_col) < ntz(day + dt.timedelta(days=1)))


def route_by_cutover(ts: Column | str, cutover: dt.datetime) -> Column:
    """'legacy' up to and including ``cutover``, 'current' after it, NULL for NULL."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.when(ts <= ntz(cutover), F.lit("legacy")).when(ts > ntz(cutover), F.lit("current"))


def _bucket(ts: Column, bucket_days: int) -> Column:
    days = F.datediff(F.to_date(ts), F.lit(dt.date(1970, 1, 1)))
    return F.floor(days / F.lit(bucket_days))


def asof_join(
    left: DataFrame,
    right: DataFrame,
    by: Sequence[str],
    left_time: str,
    right_time: str,
    right_order: Sequence[str] = (),
    prefix: str = "asof_",
    bucket_days: int = DEFAULT_BUCKET_DAYS,
    complete: bool = False,
) -> DataFrame:
    """Backward as-of join, inclusive.

    Each left row gets the columns of the right row with the same ``by`` keys
    whose ``right_time`` is the latest at or before the left row's
    ``left_time``; equal times match. Among right rows with that time the one
    that sorts last by ``right_order`` (then by its other columns) wins. Right
    columns other than ``by`` come back with ``prefix``; they are NULL when
    nothing matches, when the left time is NULL or a ``by`` key is NULL. Right
    rows with a NULL time never match. Every left row is kept exactly once.
    ``complete`` says that no left row has a NULL key or time, which saves a read of ``left``.

    The plan is a union of both sides windowed per (key, time bucket) plus a
    per-bucket summary that carries the latest right row into later buckets.
    """
    by = list(by)
    left_cols = left.columns
    payload = [c for c in right.columns if c not in by and c != right_time]
    right_struct = F.struct(
        F.col(right_time).alias("_t"),
        *[F.col(c).alias(f"_o{i}") for i, c in enumerate(right_order)],
        *[F.col(c).alias(c) for c in payload],
    )
    right_rows = right.filter(F.col(right_time).isNotNull()).select(
        *by, F.col(right_time).alias("_t"), right_struct.alias("_r")
    )
    right_type = right_rows.schema["_r"].dataType

    keyed = F.col(left_time).isNotNull()
    for key in by:
        keyed = keyed & F.col(key).isNotNull()
    left_struct = F.struct(*[F.col(c) for c in left_cols])
    left_rows = left.filter(keyed).select(*by, F.col(left_time).alias("_t"), left_struct.alias("_l"))
    left_type = left_rows.schema["_l"].dataType
    unmatched = left.filter(~keyed)

    events = (
        left_rows.select(*by, "_t", F.lit(1).alias("_side"), "_l", F.lit(None).cast(right_type).alias("_r"))
        .unionByName(
            right_rows.select(*by, "_t", F.lit(0).alias("_side"), F.lit(None).cast(left_type).alias("_l"), "_r")
        )
        .withColumn("_b", _bucket(F.col("_t"), bucket_days))
    )
    # Within a bucket: the latest right row at or before each left row. Right
    # rows sort before left rows of the same time, so equal times match.
    in_bucket = Window.partitionBy(*by, "_b").orderBy("_t", "_side", "_r").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    solved = (
        events.withColumn("_in", F.last("_r", ignorenulls=True).over(in_bucket))
        .filter(F.col("_side") == 1)
        .select(*by, "_b", "_l", "_in")
    )
    # Across buckets: the latest right row of all earlier buckets, from one
    # summary row per (key, bucket) instead of the rows themselves.
    summaries = (
        right_rows.withColumn("_b", _bucket(F.col("_t"), bucket_days))
        .groupBy(*by, "_b")
        .agg(F.max("_r").alias("_last"))
        .select(*by, "_b", F.lit(1).alias("_side"), "_last")
    )
    markers = left_rows.withColumn("_b", _bucket(F.col("_t"), bucket_days)).select(*by, "_b").distinct()
    earlier = Window.partitionBy(*by).orderBy("_b", "_side").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    carried = (
        markers.select(*by, "_b", F.lit(0).alias("_side"), F.lit(None).cast(right_type).alias("_last"))
        .unionByName(summaries)
        .withColumn("_carry", F.last("_last", ignorenulls=True).over(earlier))
        .filter(F.col("_side") == 0)
        .select(*by, "_b", "_carry")
    )
    matched = solved.join(carried, on=[*by, "_b"], how="left").select(
        "_l", F.coalesce("_in", "_carry").alias("_m")
    )
    out_cols = [F.col(f"_l.{c}").alias(c) for c in left_cols]
    out_cols.append(F.col("_m._t").alias(f"{prefix}{right_time}"))
    out_cols += [F.col(f"_m.{c}").alias(f"{prefix}{c}") for c in payload]
    result = matched.select(*out_cols)
    if complete:
        return result
    filler = [F.lit(None).cast(right.schema[right_time].dataType).alias(f"{prefix}{right_time}")]
    filler += [F.lit(None).cast(right.schema[c].dataType).alias(f"{prefix}{c}") for c in payload]
    return result.unionByName(unmatched.select(*left_cols, *filler))


def with_next(
    df: DataFrame,
    by: Sequence[str],
    time_col: str,
    tiebreak: Sequence[str] = (),
    next_col: str = "next_time",
    bucket_days: int = DEFAULT_BUCKET_DAYS,
) -> DataFrame:
    """Add the time of the next row of the same key in (time, tiebreak) order.

    ``next_col`` is NULL for the last row of a key. Rows with a NULL time are
    dropped. Like ``asof_join`` it works per (key, time bucket) and links
    buckets through one summary row each, so a heavy key is spread over many
    tasks.
    """
    by = list(by)
    rows = df.filter(F.col(time_col).isNotNull()).withColumn("_b", _bucket(F.col(time_col), bucket_days))
    order = [F.col(time_col), *[F.col(c) for c in tiebreak]]
    in_bucket = Window.partitionBy(*by, "_b").orderBy(*order)
    rows = rows.withColumn("_next_in", F.lead(time_col).over(in_bucket))
    firsts = rows.groupBy(*by, "_b").agg(F.min(time_col).alias("_first"))
    following = Window.partitionBy(*by).orderBy("_b")
    links = firsts.withColumn("_next_bucket", F.lead("_first").over(following)).select(*by, "_b", "_next_bucket")
    return (
        rows.join(links, on=[*by, "_b"], how="left")
        .withColumn(next_col, F.coalesce("_next_in", "_next_bucket"))
        .drop("_b", "_next_in", "_next_bucket")
    )
