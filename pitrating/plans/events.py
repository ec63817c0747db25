"""The generic point-in-time operators applied to an event log.

The same operators that pick a borrower's latest rating and the entity
version known at a load time answer the usual event questions: each user's
latest event, and for every event the user's last purchase at or before it.
``event_sequences`` adds how far users get through given steps.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitrating.operators.temporal import asof_join, latest_per_key
from pitrating.session import ensure_checkpoint_dir

EVENT_COLUMNS = ["event_id", "ts", "user_id", "event_type", "value", "props"]


def latest_event_per_user(events: DataFrame) -> DataFrame:
    """Per user the latest event; NULL times count as earliest, ties by larger id, value, type, props."""
    latest = latest_per_key(
        events.filter(F.col("user_id").isNotNull()),
        ["user_id"],
        [
            F.desc_nulls_last("ts"),
            F.desc_nulls_last("event_id"),
            F.desc_nulls_last("value"),
            F.desc_nulls_last("event_type"),
            F.desc_nulls_last("props"),
        ],
    )
    return latest.select("user_id", "event_id", "ts", "event_type", "value", "props")


def event_asof_last_purchase(events: DataFrame, bucket_days: int = 7) -> DataFrame:
    """Each distinct event with the same user's last purchase at or before it (itself included)."""
    rows = events.filter(F.col("user_id").isNotNull() & F.col("ts").isNotNull()).select(*EVENT_COLUMNS).distinct()
    # Kept once, with the few columns that the join needs, because it reads its input several times.
    ensure_checkpoint_dir(events.sparkSession)
    rows = rows.select("event_id", "user_id", "ts", (F.col("event_type") == "purchase").alias("is_purchase"))
    rows = rows.checkpoint(eager=True)
    purchases = rows.filter("is_purchase").select(
        "user_id", F.col("ts").alias("purchase_ts"), F.col("event_id").alias("purchase_id")
    )
    joined = asof_join(
        rows, purchases, by=["user_id"], left_time="ts", right_time="purchase_ts",
        right_order=["purchase_id"], prefix="last_", bucket_days=bucket_days, complete=True,
    )
    return joined.select("event_id", "user_id", "ts", "last_purchase_id", "last_purchase_ts")


def event_sequences(events: DataFrame, steps: Sequence[str], within: dt.timedelta) -> DataFrame:
    """How far each user gets through the event types ``steps``, in order and ``within`` a time span of the first.

    Each step must be later than the one before; other events may lie between. Per user
    with a first step: the most steps reached, the earliest start of such a sequence, its
    earliest end, and the type that was missing next. Events are cut into time buckets a
    few spans wide. A bucket also sees the events up to one span after its end, so each
    start is followed through in its own bucket and a busy user is spread over many tasks.
    """
    micros = F.datediff(F.to_date("ts"), F.lit(dt.date(1970, 1, 1))) * F.lit(86_400_000_000) + (
        (F.hour("ts") * 3600 + F.minute("ts") * 60).cast("bigint") * 1_000_000
    ) + (F.expr("extract(second from ts)") * 1_000_000).cast("bigint")
    span = within // dt.timedelta(microseconds=1)
    width = F.lit(4 * max(span, 1))
    first_bucket, last_bucket = (F.floor(time / width) for time in (F.col("at") - span, F.col("at")))
    rows = (
        events.filter(F.col("user_id").isNotNull() & F.col("ts").isNotNull() & F.col("event_type").isin(*steps))
        .select("user_id", "ts", "event_type", micros.alias("at"))
        .withColumn("own", last_bucket)
        .withColumn("bucket", F.explode(F.sequence(first_bucket, last_bucket)))
    )
    # From the last step to the first: the times of a step and of the nearest later ones that follow it.
    later = Window.partitionBy("user_id", "bucket").orderBy(F.desc("at")).rangeBetween(Window.unboundedPreceding, -1)
    times = F.array("ts")
    for number in range(len(steps), 0, -1):
        rows = rows.withColumn(f"from_{number}", F.when(F.col("event_type") == steps[number - 1], times))
        times = F.concat(F.array("ts"), F.coalesce(F.last(f"from_{number}", ignorenulls=True).over(later), F.array().cast("array<timestamp_ntz>")))
    starts = rows.filter(F.col("from_1").isNotNull() & (F.col("own") == F.col("bucket")))
    reached = F.filter("from_1", lambda time: time - F.col("ts") <= F.lit(within))
    # The smallest of these has the most steps, then the earliest start.
    best = starts.select("user_id", F.struct((-F.size(reached)).alias("steps"), "ts", F.element_at(reached, -1).alias("end")).alias("best"))
    best = best.groupBy("user_id").agg(F.min("best").alias("best")).withColumn("steps", -F.col("best.steps"))
    return best.select(
        "user_id", "steps", F.col("best.ts").alias("started_at"), F.col("best.end").alias("reached_at"),
        F.get(F.array(*map(F.lit, steps)), F.col("steps")).alias("stopped_before"),
    )
