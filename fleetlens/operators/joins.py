"""Join helpers: size-checked broadcast and interval joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest number of rows a dimension may have to be shipped to every executor.
BROADCAST_ROWS = 200_000


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast only after counting that it has at most ``max_rows`` rows.

    The count reads at most ``max_rows + 1`` rows.  Larger inputs stay a shuffle join, which
    adaptive execution may still turn into a broadcast from run-time sizes.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def interval_join(
    points: DataFrame,
    intervals: DataFrame,
    key: str = "machine",
    ts: str = "ts",
    start: str = "start_ts",
    end: str = "end_ts",
    max_broadcast_rows: int = BROADCAST_ROWS,
) -> DataFrame:
    """Points joined to every interval of their key with ``start <= ts <= end`` (both closed).

    Small interval tables are broadcast, so the point side is never shuffled and a key holding a
    large share of the points cannot overload one task.  Larger interval tables are exploded into
    the UTC days they cover and equi-joined on ``(key, day)`` with the range as residual, which
    spreads each key over its days.
    """
    n = intervals.limit(max_broadcast_rows + 1).count()
    cond_cols = [key]
    if n <= max_broadcast_rows:
        joined = points.join(
            F.broadcast(intervals.withColumnRenamed(key, "_ikey")),
            (F.col(key) == F.col("_ikey")) & (F.col(ts) >= F.col(start)) & (F.col(ts) <= F.col(end)),
            "inner",
        ).drop("_ikey")
        return joined
    # clamp each interval to the days the points cover, so an open interval (from the epoch, or
    # one without an end in sight) is not spread over decades of empty days
    lo, hi = points.agg(F.min(ts), F.max(ts)).first()
    if lo is None:
        return points.join(intervals.withColumnRenamed(key, "_ikey"), F.lit(False), "inner").drop("_ikey")
    first = F.to_date(F.greatest(F.col(start), F.lit(lo).cast("timestamp")))
    last = F.to_date(F.least(F.col(end), F.lit(hi).cast("timestamp")))
    days = intervals.withColumn("_day", F.explode(F.when(first <= last, F.sequence(first, last))))
    pts = points.withColumn("_day", F.to_date(F.col(ts)))
    joined = pts.join(days, cond_cols + ["_day"], "inner").where(
        (F.col(ts) >= F.col(start)) & (F.col(ts) <= F.col(end))
    )
    return joined.drop("_day")
