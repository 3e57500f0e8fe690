"""A signal store that can be compacted while others read it.

Points belong to partitions by machine and UTC day, which are compacted one by one.  A partition is often far too small for
a file of its own, so files hold many of them: every write under ``root`` has a folder, ``data/run=<name>``, whose files
are sorted by machine, signal and time and grow in number with the points, not with the machines and days.

The table ``published`` lists the runs that count.  A compaction also lists the partitions whose earlier rows it replaces in
``replaced/run=<name>``, and the files that hold nothing else, which are not opened any more.  A run becomes visible with its
entry, a single file, so one that stops half-way changes nothing, and the files that a reader has listed stay where
they are.  One writer at a time is assumed.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.operators.joins import broadcast_if_small
from fleetlens.operators.lineage import materialize
from fleetlens.operators.store import KEY, ROWS_PER_TASK, dealt_out, store_view
from fleetlens.operators.upsert import read_if_exists

#: ``emptied`` names the files left without a current row, NULL if the run is no compaction.
RUNS = "version long, run string, emptied array<string>"
POINTS = "machine string, signal string, ts timestamp, value double, written_at timestamp"
COLUMNS = ["machine", "signal", "ts", "value", "written_at"]


def lost_rows(points: DataFrame, n: int | None = None) -> DataFrame:
    """Partitions (machine, UTC day) whose rows the store view doesn't keep in full, with the reasons.

    ``repeats`` counts rows beyond the first of equal ones, ``replaced`` distinct rows that a later write has replaced.
    The rows are shuffled once, by point, which serves the first two of the three aggregates.  ``n`` is the number of
    ``points``, which are counted if it is missing.
    """
    rows = dealt_out(points.select(*COLUMNS), *KEY, n=n)
    writes = rows.groupBy(*COLUMNS).agg(F.count("*").alias("n"))
    keys = writes.groupBy("machine", "signal", "ts").agg(F.sum("n").alias("n"), F.count("*").alias("n_distinct"))
    days = keys.groupBy("machine", F.to_date("ts").alias("day")).agg(
        F.sum("n").alias("rows_before"), F.sum("n_distinct").alias("n_distinct"), F.count("*").alias("rows_after"))
    return days.where("rows_before > rows_after").select(
        "machine", "day", "rows_before", (F.col("rows_before") - F.col("n_distinct")).alias("repeats"),
        (F.col("n_distinct") - F.col("rows_after")).alias("replaced"), "rows_after")


def _runs(spark: SparkSession, root: str) -> DataFrame | None:
    return read_if_exists(spark, f"{root}/published", RUNS)


def _in_files(points: DataFrame, n: int) -> DataFrame:
    """``n`` points cut into the parts that become files, each a range of machine, signal and time."""
    return points.select(*COLUMNS).repartitionByRange(max(1, -(-n // ROWS_PER_TASK)), *KEY)


def _write_run(points: DataFrame, root: str, replaced: DataFrame | None = None, emptied: list[str] | None = None) -> None:
    """Write points and publish them, with the partitions and files that they replace."""
    spark, log, name = points.sparkSession, _runs(points.sparkSession, root), uuid.uuid4().hex
    points.select(*COLUMNS).sortWithinPartitions(*KEY).write.parquet(f"{root}/data/run={name}")
    if replaced is not None:
        replaced.write.parquet(f"{root}/replaced/run={name}")
    last = log.agg(F.max("version")).first()[0] if log is not None else 0
    spark.createDataFrame([(last + 1, name, emptied)], RUNS).coalesce(1).write.mode("append").parquet(f"{root}/published")


def append_points(points: DataFrame, root: str) -> None:
    """Add points with their write times to the store; all of them become visible at once."""
    _write_run(_in_files(points, points.count()), root.rstrip("/"))


def _in_partitions(rows: DataFrame, partitions: DataFrame, how: str) -> DataFrame:
    """``rows`` with a ``day`` joined to ``partitions`` (``machine``, ``day``, ...), whose key columns are left out."""
    named = broadcast_if_small(partitions.withColumnsRenamed({"machine": "_machine", "day": "_day"}))
    same = F.col("machine").eqNullSafe(F.col("_machine")) & F.col("day").eqNullSafe(F.col("_day"))
    return rows.join(named, same, how).drop("_machine", "_day")


def _stored(spark: SparkSession, root: str) -> DataFrame | None:
    """Current rows with their ``day`` and ``file``; None if nothing was published."""
    log = _runs(spark, root)
    if log is None:
        return None
    runs = log.collect()  # one row per write
    emptied = [name for run in runs for name in run["emptied"] or []]
    files = spark.read.schema(f"{POINTS}, run string").parquet(f"{root}/data")
    # conditions on folder and file names alone, so that replaced files are never opened
    files = files.where(F.col("run").isin([run["run"] for run in runs]) & ~F.col("_metadata.file_name").isin(emptied))
    rows = files.select(*COLUMNS, F.to_date("ts").alias("day"), F.col("_metadata.file_name").alias("file"), "run")
    if all(run["emptied"] is None for run in runs):
        return rows.drop("run")
    versions = F.broadcast(log.select("run", "version"))
    replaced = spark.read.schema("machine string, day date, run string").parquet(f"{root}/replaced")
    since = replaced.join(versions, "run").groupBy("machine", "day").agg(F.max("version").alias("since"))
    current = _in_partitions(rows.join(versions, "run"), since, "left").where("since IS NULL OR version >= since")
    return current.select(*COLUMNS, "day", "file")


def read_points(spark: SparkSession, root: str) -> DataFrame:
    """Rows of the store as of now; later writes and compactions don't disturb a reader."""
    rows = _stored(spark, root.rstrip("/"))
    return spark.createDataFrame([], POINTS) if rows is None else rows.select(*COLUMNS)


def compact_store(spark: SparkSession, root: str) -> DataFrame:
    """Rewrite the partitions that hold repeated or replaced rows; returns :func:`lost_rows` of the store before.

    The store view is the same before, during and after; a second run finds nothing.
    """
    root = root.rstrip("/")
    rows = _stored(spark, root)
    if rows is None:
        return materialize(lost_rows(read_points(spark, root)))
    held = materialize(rows.groupBy("file", "machine", "day").agg(F.count("*").alias("n")))
    lost = materialize(lost_rows(rows, held.agg(F.sum("n")).first()[0] or 0))
    n = lost.agg(F.sum("rows_before")).first()[0]
    if n:
        partitions = lost.select("machine", "day")
        files = _in_partitions(held, partitions.withColumn("lost", F.lit(True)), "left").groupBy("file").agg(
            F.count("lost").alias("lost"), F.count_if(F.col("lost").isNull()).alias("kept")
        ).where("lost = 0 OR kept = 0").collect()  # one for many thousand points at most
        emptied = [file["file"] for file in files if file["kept"] == 0]
        untouched = [file["file"] for file in files if file["lost"] == 0]
        changed = _in_partitions(rows.where(~F.col("file").isin(untouched)), partitions, "left_semi")
        # the view is taken inside the parts, so the rows are shuffled once
        _write_run(store_view(_in_files(changed, n)), root, partitions, emptied)
    return lost


LOST_ROWS_SQL = """
WITH d AS (SELECT machine, signal, ts, value, written_at, count(*) AS n
           FROM (FROM signal_points UNION ALL BY NAME FROM dense_points) GROUP BY ALL),
k AS (SELECT machine, signal, ts, sum(n) AS n, count(*) AS n_distinct FROM d GROUP BY ALL)
SELECT machine, CAST(timezone('UTC', ts) AS DATE) AS day, CAST(sum(n) AS BIGINT) AS rows_before,
  CAST(sum(n) - sum(n_distinct) AS BIGINT) AS repeats, CAST(sum(n_distinct) - count(*) AS BIGINT) AS replaced, count(*) AS rows_after
FROM k GROUP BY ALL HAVING sum(n) > count(*)
"""
