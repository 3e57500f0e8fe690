"""Ordered operations per key that stay balanced when one key is very large.

A plain ``lag`` over ``partitionBy(key)`` sends every row of a key to one task.  Here rows are
first split into buckets (a coarse function of the ordering column, by default the UTC day), the
``lag`` runs inside each ``(key, bucket)``, and the first row of a bucket takes its predecessor
from a small per-bucket summary: the last row of the nearest earlier non-empty bucket.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_previous(
    df: DataFrame,
    keys: list[str],
    order: str,
    cols: list[str],
    bucket: Column | None = None,
    prefix: str = "prev_",
) -> DataFrame:
    """Attach the previous row's ``order`` and ``cols`` (in ``order`` within each key).

    The ordering column must be unique within a key.  If ``df`` is already partitioned by the keys and a
    column that it passes as ``bucket``, only the per-bucket summary is shuffled.  Output has the input columns plus
    ``prefix + c`` for ``order`` and every ``c`` in ``cols`` (NULL for the first row of a key).
    """
    bucket = F.to_date(F.col(order)) if bucket is None else bucket
    carried = [order] + [c for c in cols if c != order]
    b = df.withColumn("_bucket", bucket)
    w = Window.partitionBy(*keys, "_bucket").orderBy(order)
    inner = b.select(
        "*",
        F.row_number().over(w).alias("_rn"),
        *[F.lag(c).over(w).alias(prefix + c) for c in carried],
    )
    last = b.groupBy(*keys, "_bucket").agg(
        F.max_by(F.struct(*carried), F.col(order)).alias("_last")
    )
    wb = Window.partitionBy(*keys).orderBy("_bucket")
    carry = last.select(*keys, "_bucket", F.lag("_last").over(wb).alias("_carry"))
    joined = inner.join(carry, keys + ["_bucket"], "left")
    first = F.col("_rn") == 1
    out = joined
    for c in carried:
        out = out.withColumn(prefix + c, F.when(first, F.col("_carry")[c]).otherwise(F.col(prefix + c)))
    return out.drop("_rn", "_carry", "_bucket")
