"""The signal store: a long table ``(machine, signal, ts, value, written_at)``.

Points may be written more than once; the *store view* keeps one current point per
``(machine, signal, ts)``: the latest write, ties broken by the largest value with NaN above all
numbers and NULL lowest (Spark's ordering of doubles inside a struct).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.operators.upsert import read_if_exists

KEY = ["machine", "signal", "ts"]
#: Points that one task gets, on average, when points are dealt out by their keys.
ROWS_PER_TASK = 250_000
# stated for reads, since a machine such as 0042 would be taken for a number in the folder names
STORED = "signal string, ts timestamp, value double, written_at timestamp, machine string, date date"


def parts_for(points: DataFrame, n: int | None = None) -> int:
    """As many parts as the number of ``points`` asks for; they are counted unless ``n`` says how many there are."""
    return max(1, -(-(points.count() if n is None else n) // ROWS_PER_TASK))


def dealt_out(points: DataFrame, *keys: str, n: int | None = None) -> DataFrame:
    """``points`` partitioned by ``keys`` into as many parts as their number ``n`` asks for.

    With a fixed number of parts, the memory of a task would grow with the table.
    """
    return points.repartition(parts_for(points, n), *keys)


def store_view(
    points: DataFrame,
    cluster: list[tuple[str, Column]] | None = None,
    partition: list[str] | None = None,
) -> DataFrame:
    """One current point per (machine, signal, ts).

    A single hash aggregate with map-side combine.  ``cluster`` optionally adds coarser columns
    derived from the key (for example the hour of ``ts``); the rows are then hash-partitioned on
    ``machine, signal`` and those columns once, and a following aggregate on the same columns
    reuses that partitioning instead of shuffling again; the points are counted first, for :func:`dealt_out`.  ``partition`` overrides the partitioning
    columns (any subset of the grouping columns keeps the aggregate free of another shuffle).  Filters on machine, signal or ts placed
    after the view are pushed below the aggregate into the scan.
    """
    extra = []
    df = points
    for name, expr in cluster or []:
        df = df.withColumn(name, expr)
    extra = [name for name, _ in cluster or []]
    if cluster or partition:
        df = dealt_out(df, *(partition or ["machine", "signal", *extra]))
    return df.groupBy("machine", "signal", *extra, "ts").agg(
        F.max(F.struct("written_at", "value")).alias("_cur")
    ).select(
        "machine",
        "signal",
        "ts",
        F.col("_cur.value").alias("value"),
        F.col("_cur.written_at").alias("written_at"),
        *extra,
    )


def usable(df: DataFrame, value: str = "value") -> DataFrame:
    """Drop NULL and NaN values (applied after the view: a later NULL write hides older values)."""
    return df.where(F.col(value).isNotNull() & ~F.isnan(F.col(value)))


def select_signals(points: DataFrame, signals) -> DataFrame:
    return points.where(F.col("signal").isin(list(signals)))


def new_points(stored: DataFrame, fresh: DataFrame) -> DataFrame:
    """Fresh points whose (machine, signal, ts) the store does not hold yet.

    Among several fresh rows for one key the earliest write wins, then the smallest value; NULL
    and NaN values are never appended.  The anti join shuffles only the key columns of the store.
    """
    candidates = usable(fresh).groupBy(*KEY).agg(
        F.min(F.struct("written_at", "value")).alias("_first")
    )
    present = stored.select(*KEY)
    return candidates.join(present, KEY, "left_anti").select(
        *KEY, F.col("_first.value").alias("value"), F.col("_first.written_at").alias("written_at")
    )


def write_points(df: DataFrame, store_path: str, written_at=None, mode: str = "append") -> None:
    """Write points to a store folder partitioned by machine and UTC date.

    Appending never rewrites older files; readers take the store view, so a rewrite of the same
    key with a later ``written_at`` replaces the older point.  Adaptive execution splits a large machine-day over
    several files and puts small ones together; each file is sorted by signal and time.
    """
    stamp = F.current_timestamp() if written_at is None else F.lit(written_at).cast("timestamp")
    out = df.select("machine", "signal", "ts", "value").withColumn("written_at", stamp)
    (
        out.withColumn("date", F.to_date("ts"))
        .hint("rebalance", "machine", "date")
        .sortWithinPartitions("machine", "date", "signal", "ts")
        .write.mode(mode)
        .partitionBy("machine", "date")
        .parquet(store_path)
    )


def read_store(spark, store_path: str) -> DataFrame:
    """Read a store folder written by :func:`write_points` back to the long layout."""
    return spark.read.schema(STORED).parquet(store_path).select("machine", "signal", "ts", "value", "written_at")


def append_new_points(df: DataFrame, store_path: str) -> None:
    """Append the points of ``df`` whose (machine, signal, ts) the store does not hold yet."""
    fresh = df.select(*KEY, "value").withColumn("written_at", F.current_timestamp())
    stored = read_if_exists(df.sparkSession, store_path, STORED)
    if stored is None:
        stored = fresh.limit(0)
    write_points(new_points(stored, fresh), store_path)
