"""Keep stored 24-hour medians right when points arrive late or are rewritten after the medians were computed.

Only windows with rows written since the last run can have changed.  Their machines, signals and days are found first,
so that the rest of the store is neither shuffled nor copied into windows; the median before and the median now then
come from one pass over those days.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.functions.timegrid import hour_of, lit_ts
from fleetlens.operators.joins import broadcast_if_small
from fleetlens.operators.lineage import materialize
from fleetlens.operators.upsert import keyed_upsert, publish_tables, published_tables
from fleetlens.plans.fill_rate import DAY_US, G_US, MIN_HOURS, SECOND_US
from fleetlens.session import use_utc
from fleetlens.sources.tables import read_all_points

LAST_RUN = "2018-04-05 00:00:00"
WINDOW = ["machine", "signal", "anchor"]


def _anchors(last_run) -> Column:
    """Anchors whose window ``[anchor - 24 h + 1 s, anchor]`` holds the point, up to the last run."""
    ts = F.unix_micros("ts")
    first, last = F.ceil(ts / G_US) * G_US, F.floor((ts + DAY_US - SECOND_US) / G_US) * G_US
    last = F.least(last, F.unix_micros(lit_ts(last_run)))
    return F.transform(F.when(first <= last, F.sequence(first, last, F.lit(G_US))), F.timestamp_micros)


def changed_medians(points: DataFrame, last_run, min_hours: int = MIN_HOURS) -> DataFrame:
    """Windows whose exact median over all rows differs from that over the rows written up to ``last_run``.

    ``old_median`` or ``new_median`` is NULL where that side has points in fewer than ``min_hours`` clock hours.
    """
    since = F.col("written_at") > lit_ts(last_run)
    late = points.where(since & (F.col("ts") <= lit_ts(last_run))).select("machine", "signal", F.explode(_anchors(last_run)).alias("anchor"))
    windows = materialize(late.distinct())
    days = windows.select("machine", "signal", F.explode(F.array(F.to_date("anchor"), F.date_sub(F.to_date("anchor"), 1))).alias("day"))
    near = points.where(F.col("ts") <= lit_ts(last_run)).withColumn("day", F.to_date("ts")).join(
        broadcast_if_small(days.distinct()), ["machine", "signal", "day"], "left_semi")
    # the store view of both times at once
    write = F.struct("written_at", "value")
    both = near.groupBy("machine", "signal", "ts").agg(F.max(F.when(~since, write)).alias("old"), F.max(write).alias("new"))
    copied = both.select("machine", "signal", F.explode(_anchors(last_run)).alias("anchor"), hour_of("ts").alias("hour"),
                         *[F.when(~F.isnan(F.col(c)["value"]), F.col(c)["value"]).alias(c) for c in ("old", "new")])
    medians = copied.join(broadcast_if_small(windows), WINDOW, "left_semi").groupBy(*WINDOW).agg(
        *[F.median(c).alias(f"{c}_median") for c in ("old", "new")],
        *[F.size(F.collect_set(F.when(F.col(c).isNotNull(), F.col("hour")))).alias(f"{c}_hours") for c in ("old", "new")])
    old, new = (F.when(F.col(f"{c}_hours") >= min_hours, F.col(f"{c}_median")) for c in ("old", "new"))
    return medians.select(*WINDOW, old.alias("old_median"), new.alias("new_median")).where("not (old_median <=> new_median)")


def refreshed_medians(stored: DataFrame, changes: DataFrame) -> DataFrame:
    """Stored medians (machine, signal, anchor, median) with the changed ones replaced, added or removed."""
    new = changes.select(*WINDOW, F.col("new_median").alias("median"))
    return keyed_upsert(stored, new, WINDOW).where("median is not null")


def run_late_median_refresh(spark: SparkSession, base: str, last_run=LAST_RUN, table_root: str | None = None) -> DataFrame:
    """Medians of the whole store that late rows change; with ``table_root`` the table ``medians`` there is updated."""
    use_utc(spark)
    changes = changed_medians(read_all_points(spark, base), last_run)
    if table_root:
        changes = materialize(changes)
        publish_tables(spark, table_root, {"medians": refreshed_medians(published_tables(spark, table_root)["medians"], changes)})
    return changes


LATE_MEDIANS_SQL = """
WITH p AS (SELECT machine, signal, epoch_us(ts) AS t, value, written_at, written_at <= TIMESTAMPTZ '2018-04-05 00:00:00+00' AS early
           FROM (FROM signal_points UNION ALL BY NAME FROM dense_points) WHERE ts <= TIMESTAMPTZ '2018-04-05 00:00:00+00'),
v AS (SELECT 'new' AS side, machine, signal, t, value FROM p
      QUALIFY row_number() OVER (PARTITION BY machine, signal, t ORDER BY written_at DESC, value DESC NULLS LAST) = 1
      UNION ALL
      SELECT 'old' AS side, machine, signal, t, value FROM p WHERE early
      QUALIFY row_number() OVER (PARTITION BY machine, signal, t ORDER BY written_at DESC, value DESC NULLS LAST) = 1),
w AS (SELECT side, machine, signal, t, value, unnest(generate_series(
        CAST(ceil(t / 21600000000) AS BIGINT), (t + 86399000000) // 21600000000)) * 21600000000 AS a
      FROM v WHERE value IS NOT NULL AND NOT isnan(value)),
m AS (SELECT side, machine, signal, a, median(value) AS median FROM w WHERE a <= epoch_us(TIMESTAMPTZ '2018-04-05 00:00:00+00')
      GROUP BY ALL HAVING count(DISTINCT t // 3600000000) >= 7)
SELECT machine, signal, make_timestamp(a) AS anchor, o.median AS old_median, n.median AS new_median
FROM (FROM m WHERE side = 'old') o FULL JOIN (FROM m WHERE side = 'new') n USING (machine, signal, a)
WHERE o.median IS DISTINCT FROM n.median
"""
