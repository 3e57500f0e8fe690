"""Linear interpolation in time of one series at the times of another."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.functions.timegrid import day_of


def pulse_counts_at_levels(levels: DataFrame, pulses: DataFrame, keys: Sequence[str] = ("machine",)) -> DataFrame:
    """The pulse count at every distinct time of ``levels`` or ``pulses``, of keys (such as machines) that have both.

    Between two counter points the count is linear in time, after the last one it stays, before the first one
    there is none.  The neighbours are searched within each day; a summary with one row per key and day
    brings in those of other days, so no task holds the whole history of a machine.
    """
    rows = levels.select(*keys, "ts", F.lit(None).cast("double").alias("count"), F.lit(True).alias("level")).unionByName(
        pulses.select(*keys, "ts", F.col("value").alias("count"), F.lit(False).alias("level")))
    times = rows.withColumn("day", day_of("ts")).repartition(*keys, "day").groupBy(*keys, "day", "ts").agg(
        F.max("count").alias("count"), F.max("level").alias("level"),
    ).withColumn("point", F.when(F.col("count").isNotNull(), F.struct("ts", "count")))

    by_day = Window.partitionBy(*keys).orderBy("day")
    days = times.groupBy(*keys, "day").agg(
        F.min("point").alias("first"), F.max("point").alias("last"), F.max("level").alias("level"),
    ).select(
        *keys, "day",
        F.last("last", ignorenulls=True).over(by_day.rowsBetween(Window.unboundedPreceding, -1)).alias("earlier"),
        F.first("first", ignorenulls=True).over(by_day.rowsBetween(1, Window.unboundedFollowing)).alias("later"),
        F.max("level").over(Window.partitionBy(*keys)).alias("has_levels"),
    ).where("has_levels")

    within = Window.partitionBy(*keys, "day").orderBy("ts")
    near = times.select(
        *keys, "day", "ts",
        F.last("point", ignorenulls=True).over(within.rowsBetween(Window.unboundedPreceding, 0)).alias("before"),
        F.first("point", ignorenulls=True).over(within.rowsBetween(0, Window.unboundedFollowing)).alias("after"),
    ).join(days, [*keys, "day"]).select(
        *keys, "ts", F.coalesce("before", "earlier").alias("b"), F.coalesce("after", "later").alias("a"))
    passed = F.unix_micros("ts") - F.unix_micros("b.ts")
    span = F.unix_micros("a.ts") - F.unix_micros("b.ts")
    between = F.col("b.count") + (F.col("a.count") - F.col("b.count")) * passed / span
    count = F.when((passed == 0) | F.col("a").isNull(), F.col("b.count")).otherwise(between)
    return near.where(F.col("b").isNotNull()).select(*keys, "ts", count.alias("value"))
