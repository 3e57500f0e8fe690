"""Points tagged with the collector in place, while points and collector swaps arrive as two streams.

A swap changes the tag of all later points up to the next one, also of those that came before it.  A join of streams with
watermarks would drop them, so every micro-batch appends its own points with the swaps known by then, and again those
earlier points whose tag its swaps change.  The current table keeps the last tag of each point's last write.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetlens.operators.joins import broadcast_if_small
from fleetlens.operators.ranges import FOREVER
from fleetlens.operators.store import KEY, usable
from fleetlens.operators.upsert import read_if_exists
from fleetlens.plans.fill_rate import clean_swaps
from fleetlens.plans.profiles import PULSE_COUNT, TEMPERATURE_PAIRS
from fleetlens.sources.tables import SIGNAL_POINTS, SWAP_EVENTS

SIGNALS = [PULSE_COUNT, *(signal for pair in TEMPERATURE_PAIRS.values() for signal in pair)]
TAGGED = f"{SIGNAL_POINTS}, collector string, swap_ts timestamp, batch bigint"
WRITE = [*KEY, "value", "written_at"]
TAG = ["collector", "swap_ts"]


def with_collector(points: DataFrame, swaps: DataFrame) -> DataFrame:
    """Each point with its machine's latest swap at or before it; ``swaps`` as from ``clean_swaps``."""
    following = F.lead("ts").over(Window.partitionBy("machine").orderBy("ts"))
    spans = swaps.select(F.col("machine").alias("_m"), "collector", F.col("ts").alias("swap_ts"), following.alias("_next"))
    inside = (F.col("ts") >= F.col("swap_ts")) & (F.col("_next").isNull() | (F.col("ts") < F.col("_next")))
    return points.join(broadcast_if_small(spans), (F.col("machine") == F.col("_m")) & inside, "left").drop("_m", "_next")


def _append_batch(rows: DataFrame, root: str, batch_id: int) -> None:
    """Log a micro-batch; one that is run again appends the same entries, which the current table collapses."""
    spark, root = rows.sparkSession, root.rstrip("/")
    rows = rows.persist()
    points = rows.where("written_at is not null").select(*WRITE)
    new_swaps = rows.where("written_at is null").select("machine", "ts", "text")
    new_swaps.write.mode("append").parquet(f"{root}/swaps/batch={batch_id}")
    swaps = clean_swaps(spark.read.schema(new_swaps.schema).parquet(f"{root}/swaps"), FOREVER)
    tagged = with_collector(points, swaps)
    log = read_if_exists(spark, f"{root}/tagged", TAGGED)
    if log is not None and not new_swaps.isEmpty():
        since = new_swaps.groupBy("machine").agg(F.min("ts").alias("_since"))
        earlier = log.where(F.col("batch") < batch_id).join(broadcast_if_small(since), "machine").where("ts >= _since")
        known = earlier.groupBy(*WRITE).agg(F.max_by(F.struct(*TAG), "batch").alias("_known"))
        changed = with_collector(known, swaps).where(~F.col("_known").eqNullSafe(F.struct(*TAG)))
        tagged = tagged.unionByName(changed.drop("_known"))
    tagged.write.mode("append").parquet(f"{root}/tagged/batch={batch_id}")
    rows.unpersist()


def collector_point_stream(spark: SparkSession, points: str, swaps: str, root: str, checkpoint: str,
                           max_files_per_trigger: int | None = None, available_now: bool = True):
    """Tag temperatures and pulse counts from point files with the collector from swap files, as both arrive.

    The order of arrival and the batches don't change the result, however late a point or a swap is.
    """
    reader = lambda schema: spark.readStream.schema(schema).options(
        **({"maxFilesPerTrigger": max_files_per_trigger} if max_files_per_trigger else {}))
    arriving = reader(SIGNAL_POINTS).parquet(points).where(F.col("signal").isin(SIGNALS))
    both = arriving.unionByName(reader(SWAP_EVENTS).parquet(swaps), allowMissingColumns=True)
    writer = both.writeStream.option("checkpointLocation", checkpoint).foreachBatch(lambda df, n: _append_batch(df, root, n))
    query = (writer.trigger(availableNow=True) if available_now else writer).start()
    if available_now:
        query.awaitTermination()
    return query


def collector_points(spark: SparkSession, root: str) -> DataFrame:
    """Current points that have a value, with the collector's name and the time it was put in."""
    log = spark.read.schema(TAGGED).parquet(f"{root.rstrip('/')}/tagged")
    last = log.groupBy(*KEY).agg(F.max(F.struct("written_at", "value", "batch", *TAG)).alias("_l"))
    return usable(last.select(*KEY, "_l.value", *[f"_l.{c}" for c in TAG]))
