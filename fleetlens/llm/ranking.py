"""Gapless positions over large groups without sorting a group in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Rows that one sort bucket holds on average.
ROWS_PER_BUCKET = 5_000


def bucket_bits(rows: int, rows_per_bucket: int = ROWS_PER_BUCKET) -> int:
    """Bits of a uniform 64-bit key that cut ``rows`` rows into buckets of about ``rows_per_bucket``."""
    return max(0, min(40, (max(1, rows) // rows_per_bucket).bit_length()))


def hash_bucket(key: Column, bits: int) -> Column:
    """Leading ``bits`` bits of a 64-bit hash: buckets in the order of the hash itself."""
    return F.shiftright(key, 64 - bits) if bits else F.lit(0).cast("long")


def with_position(
    df: DataFrame, groups: list[str], bucket: Column, order: list[str], position: str, total: str | None = None
) -> DataFrame:
    """Add the 0-based ``position`` of each row within its group.

    ``bucket`` must not decrease along ``order``.  Rows are numbered inside their bucket and moved up by
    the row count of earlier buckets, so the largest sort is one bucket, not one group.  ``total`` names
    an optional column for the group's row count.  Group columns are compared null-safely.
    """
    keyed = df.withColumn("_bucket", bucket)
    counts = keyed.groupBy(*groups, "_bucket").agg(F.count("*").alias("_n"))
    earlier = Window.partitionBy(*groups).orderBy("_bucket")
    whole = Window.partitionBy(*groups)
    starts = counts.select(
        *[F.col(g).alias(f"_g{i}") for i, g in enumerate(groups)],
        F.col("_bucket").alias("_b"),
        (F.sum("_n").over(earlier) - F.col("_n")).alias("_start"),
        F.sum("_n").over(whole).alias("_total"),
    )
    inside = Window.partitionBy(*groups, "_bucket").orderBy(*order)
    numbered = keyed.withColumn("_in_bucket", F.row_number().over(inside) - 1)
    same = F.col("_bucket") == F.col("_b")
    for i, g in enumerate(groups):
        same = same & F.col(g).eqNullSafe(F.col(f"_g{i}"))
    out = numbered.join(starts, same).withColumn(position, F.col("_start") + F.col("_in_bucket"))
    if total:
        out = out.withColumn(total, F.col("_total"))
    return out.drop("_bucket", "_in_bucket", "_b", "_start", "_total", *[f"_g{i}" for i in range(len(groups))])
