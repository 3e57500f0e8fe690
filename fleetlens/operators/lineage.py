"""Materialising a small derived table that several later steps read."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once so later uses do not repeat its scan.

    With a checkpoint folder configured (``spark.checkpoint.dir``, shared storage on a cluster) the
    rows are written there and the lineage is cut, so a lost executor does not recompute the
    inputs.  Without one the rows are kept with ``MEMORY_AND_DISK`` and recomputed from lineage if
    lost.  Meant for aggregated tables (one row per channel and window, per interval, ...).
    """
    if df.sparkSession.sparkContext.getCheckpointDir():
        return df.checkpoint(eager=True)
    return df.persist(StorageLevel.MEMORY_AND_DISK)
