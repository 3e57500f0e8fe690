"""Sets of time ranges per key, open at the start and closed at the end."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

FOREVER = "9999-12-31 00:00:00"


def merge_ranges(ranges: DataFrame, keys: list[str]) -> DataFrame:
    """The same times per key in as few ranges as possible: those that overlap or touch become one."""
    w = Window.partitionBy(*keys).orderBy("from_ts", "to_ts")
    reach = F.max("to_ts").over(w.rowsBetween(Window.unboundedPreceding, -1))
    marked = ranges.where("from_ts < to_ts").select(*keys, "from_ts", "to_ts", F.coalesce(F.col("from_ts") > reach, F.lit(False)).cast("int").alias("_new"))
    grouped = marked.withColumn("_set", F.sum("_new").over(w))
    return grouped.groupBy(*keys, "_set").agg(F.min("from_ts").alias("from_ts"), F.max("to_ts").alias("to_ts")).drop("_set")


def missing_ranges(wanted: DataFrame, loaded: DataFrame, key: str) -> DataFrame:
    """The parts of each key's one ``wanted`` range that none of its ``loaded`` ranges covers.

    All times outside the wanted range count as loaded, so a gap is whatever lies between the end of all earlier
    ranges and the start of the next one.
    """
    outside = F.array(
        F.struct(F.lit(None).cast("timestamp").alias("from_ts"), F.col("from_ts").alias("to_ts")),
        F.struct(F.col("to_ts").alias("from_ts"), F.lit(FOREVER).cast("timestamp").alias("to_ts")),
    )
    rows = wanted.where("from_ts < to_ts").select(key, F.inline(outside)).unionByName(
        loaded.where("from_ts < to_ts").join(wanted.select(key).distinct(), key, "left_semi").select(key, "from_ts", "to_ts")
    )
    w = Window.partitionBy(key).orderBy(F.asc_nulls_first("from_ts"), "to_ts").rowsBetween(Window.unboundedPreceding, -1)
    gaps = rows.select(key, F.max("to_ts").over(w).alias("_from"), F.col("from_ts").alias("to_ts"))
    return gaps.where(F.col("_from") < F.col("to_ts")).select(key, F.col("_from").alias("from_ts"), "to_ts")
