"""When will the bucket be full: median fill level and pulse count of each machine's current collector,
their trend, the days left at that trend, and the reason where a machine gets no trend.

All jobs here read the regularly and the densely sampled points as one store.  The defaults of ``as_of`` and
``days_back`` cover the six weeks of the tables; a scheduled run passes its own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetlens.functions.names import database_prefix
from fleetlens.functions.timegrid import lit_ts
from fleetlens.operators.interpolate import pulse_counts_at_levels
from fleetlens.operators.joins import broadcast_if_small
from fleetlens.operators.lineage import materialize
from fleetlens.operators.store import append_new_points, store_view, usable, write_points
from fleetlens.plans.fill_rate import (
    FILL_LEVEL_MEDIAN_SIGNAL, FILL_LEVEL_SIGNAL, FILL_RATE_CONDITIONS, PULSE_MEDIAN_SIGNAL, anchor_bounds,
    collector_intervals, fill_level, fill_rate_machines, levels_of, rolling_median,
)
from fleetlens.plans.profiles import BAND_HIGH, BAND_LOW, PULSE_COUNT, pair_readings
from fleetlens.session import use_utc
from fleetlens.sources.tables import read_all_points, read_table

AS_OF = "2018-04-12 00:00:00"
DAYS_BACK = 42
DAY_US = 86_400 * 1_000_000


def _in_range(as_of, days_back: int) -> Column:
    ts, stop = F.col("ts"), lit_ts(as_of)
    return (ts >= stop - F.make_interval(days=F.lit(days_back + 1))) & (ts <= stop)


def pulse_points(points: DataFrame, as_of, days_back: int) -> DataFrame:
    return usable(store_view(points.where((F.col("signal") == PULSE_COUNT) & _in_range(as_of, days_back)))).select(
        "machine", "ts", "value")


def fill_level_medians(points: DataFrame, as_of, days_back: int) -> DataFrame:
    """24-hour medians every 6 hours of the levels of both sensor pairs taken as one series."""
    return _level_medians(fill_level(points, as_of, days_back), as_of, days_back)


def _level_medians(levels: DataFrame, as_of, days_back: int) -> DataFrame:
    first, last = anchor_bounds(as_of, days_back)
    series = levels.select("machine", "ts", F.col("level").alias("value"))
    return rolling_median(series, ["machine"], first, last).select(
        "machine", "anchor", F.col("median").alias("median_level"), F.col("n_points").alias("n_levels"), "n_hours")


def pulse_count_medians(points: DataFrame, as_of, days_back: int) -> DataFrame:
    """24-hour medians every 6 hours of the pulse count, interpolated at the times of the fill level first."""
    return _pulse_medians(fill_level(points, as_of, days_back), pulse_points(points, as_of, days_back), as_of, days_back)


def _pulse_medians(levels: DataFrame, pulses: DataFrame, as_of, days_back: int) -> DataFrame:
    first, last = anchor_bounds(as_of, days_back)
    counts = pulse_counts_at_levels(levels, pulses, ["machine"])
    return rolling_median(counts, ["machine"], first, last).select(
        "machine", "anchor", F.col("median").alias("median_pulses"), F.col("n_points").alias("n_times"), "n_hours")


def level_and_pulses(points: DataFrame, as_of, days_back: int) -> DataFrame:
    """Anchors that have both medians, the pulse count in giga-pulses (``gp``).

    Levels and pulse counts are kept before their medians are taken, so the points are read once for each.
    """
    levels, pulses = materialize(fill_level(points, as_of, days_back)), materialize(pulse_points(points, as_of, days_back))
    return _both_medians(levels, pulses, as_of, days_back)


def _both_medians(levels: DataFrame, pulses: DataFrame, as_of, days_back: int) -> DataFrame:
    level_medians = _level_medians(levels, as_of, days_back).select("machine", "anchor", "median_level")
    pulse_medians = _pulse_medians(levels, pulses, as_of, days_back).select(
        "machine", "anchor", (F.col("median_pulses") * 1e-9).alias("gp"))
    return level_medians.join(pulse_medians, ["machine", "anchor"])


def bucket_full_forecast(medians: DataFrame, swaps: DataFrame, machines: DataFrame, as_of,
                         days_back: int = DAYS_BACK) -> DataFrame:
    """Level, fill rate and days until full of every machine's current collector.

    ``medians`` is the result of :func:`level_and_pulses`.  Only anchors whose whole 24-hour window lies after the
    last swap count; of equal pulse counts the earliest stays.  The rate is the slope of the level over the last
    20 giga-pulses, or 10 or 5 where the anchors do not spread far enough; without a positive rate the forecast
    columns are NULL.
    """
    fleet = broadcast_if_small(fill_rate_machines(machines).select(F.col("machine_nr").alias("machine")))
    current = collector_intervals(swaps, machines, as_of, days_back).groupBy("machine").agg(
        F.max_by(F.struct("collector", "start_ts"), "seq").alias("now")
    ).select("machine", "now.*").join(fleet, "machine", "left_semi")
    series = medians.join(current, "machine").where(
        (F.unix_micros("anchor") - F.unix_micros("start_ts") >= DAY_US) & (F.col("anchor") <= lit_ts(as_of))
    ).groupBy("machine", "collector", "gp").agg(
        F.min("anchor").alias("anchor"), F.min_by("median_level", "anchor").alias("level"))
    newest = F.max_by("gp", "anchor").over(Window.partitionBy("machine"))
    # in a fixed order, since the last digits of the slopes depend on it
    series = series.withColumn("gp_now", newest).sortWithinPartitions("machine", "collector", "gp")

    windows = sorted(FILL_RATE_CONDITIONS, reverse=True)
    sums = []
    for width, _ in windows:
        inside = (F.col("gp") > F.col("gp_now") - width) & (F.col("gp") < F.col("gp_now"))
        at = F.when(inside, F.col("anchor"))
        sums += [
            F.regr_slope(F.when(inside, F.col("level")), F.when(inside, F.col("gp"))).alias(f"slope{width}"),
            (F.max_by("gp", at) - F.min_by("gp", at)).alias(f"spread{width}"),
            ((F.unix_micros(F.max(at)) - F.unix_micros(F.min(at))) / DAY_US).alias(f"days{width}"),
        ]
    trend = series.groupBy("machine", "collector").agg(
        F.max("anchor").alias("anchor"), F.max_by("level", "anchor").alias("level"), *sums)
    fits = [F.when(F.col(f"spread{width}") >= least, F.struct(
        F.lit(width).alias("gp_window"), F.col(f"slope{width}").alias("fill_rate"),
        F.col(f"spread{width}").alias("spread"), F.col(f"days{width}").alias("days"))) for width, least in windows]
    gp_left = F.when(F.col("fit.fill_rate") > 0, (100 - F.col("level")) / F.col("fit.fill_rate"))
    return trend.withColumn("fit", F.coalesce(*fits)).select(
        "machine", "collector", "anchor", "level", "fit.gp_window", "fit.fill_rate", gp_left.alias("gp_left"),
        (gp_left / F.col("fit.spread") * F.col("fit.days")).alias("days_left"))


def fill_rate_diagnosis(points: DataFrame, swaps: DataFrame, machines: DataFrame, as_of,
                        days_back: int = DAYS_BACK) -> DataFrame:
    """The first stage of the fill rate that lacks input, for every machine that should have one.

    ``status`` is ``no_temperatures``, ``out_of_band``, ``no_pulse_count``, ``no_median``, ``no_median_since_swap``,
    ``no_rate`` or ``ok``.
    """
    return diagnosis_and_forecast(points, swaps, machines, as_of, days_back)[0]


def diagnosis_and_forecast(points: DataFrame, swaps: DataFrame, machines: DataFrame, as_of,
                           days_back: int = DAYS_BACK) -> tuple[DataFrame, DataFrame, DataFrame]:
    """:func:`fill_rate_diagnosis` and :func:`bucket_full_forecast` from one reading of the points.

    The third table has the latest ``ts`` of each machine among the temperatures and pulse counts that were read.
    """
    readings = materialize(pair_readings(points.where(_in_range(as_of, days_back))).where("bot IS NOT NULL AND top IS NOT NULL"))
    counts = materialize(pulse_points(points, as_of, days_back))
    in_band = (F.col("bot") > BAND_LOW) & (F.col("bot") < BAND_HIGH)
    temperatures = readings.groupBy("machine").agg(
        F.lit(True).alias("readings"), F.max(F.when(in_band, F.col("ts"))).alias("last_level_ts"))
    pulses = counts.groupBy("machine").agg(F.max("ts").alias("last_pulse_ts"))
    medians = materialize(_both_medians(levels_of(readings), counts, as_of, days_back))
    full = materialize(bucket_full_forecast(medians, swaps, machines, as_of, days_back))
    seen = readings.select("machine", "ts").unionByName(counts.select("machine", "ts")).groupBy("machine").agg(F.max("ts").alias("ts"))
    forecast = full.select("machine", F.lit(True).alias("forecast"), "fill_rate")
    stages = fill_rate_machines(machines).select(F.col("machine_nr").alias("machine"))
    for stage in (temperatures, pulses, medians.groupBy("machine").agg(F.lit(True).alias("medians")), forecast):
        stages = stages.join(stage, "machine", "left")
    status = F.when(F.col("readings").isNull(), "no_temperatures")
    for column, missing in (("last_level_ts", "out_of_band"), ("last_pulse_ts", "no_pulse_count"),
                            ("medians", "no_median"), ("forecast", "no_median_since_swap"), ("fill_rate", "no_rate")):
        status = status.when(F.col(column).isNull(), missing)
    return stages.select("machine", status.otherwise("ok").alias("status"), "last_level_ts", "last_pulse_ts"), full, seen


# ---------------------------------------------------------------- runs

def _points(spark: SparkSession, base: str, only: list[str] | None) -> DataFrame:
    use_utc(spark)
    points = read_all_points(spark, base)
    return points if only is None else points.where(F.col("machine").isin(only))


def _machines(spark: SparkSession, base: str, only: list[str] | None) -> DataFrame:
    machines = read_table(spark, base, "machines")
    return machines if only is None else machines.where(F.col("machine_nr").isin(only))


def _named(rows: DataFrame, machines: DataFrame, name: str, ts: str, value: str) -> DataFrame:
    """Rows as store points under ``name`` with the prefix of the machine's database."""
    prefixes = broadcast_if_small(machines.select(F.col("machine_nr").alias("machine"), database_prefix("source_nr").alias("prefix")))
    return rows.join(prefixes, "machine").select(
        "machine", F.concat("prefix", F.lit(name)).alias("signal"), F.col(ts).alias("ts"), F.col(value).alias("value"))


def run_fill_level_medians(spark: SparkSession, base: str, as_of=AS_OF, days_back: int = DAYS_BACK,
                           only: list[str] | None = None, store_path: str | None = None) -> DataFrame:
    """Median fill levels; with ``store_path`` new levels are added to that store and the medians replace theirs.

    ``only`` restricts the run to some machines and gives exactly their rows.
    """
    points = _points(spark, base, only)
    medians = fill_level_medians(points, as_of, days_back)
    if store_path:
        machines, medians = _machines(spark, base, only), materialize(medians)
        append_new_points(_named(fill_level(points, as_of, days_back), machines, FILL_LEVEL_SIGNAL, "ts", "level"), store_path)
        write_points(_named(medians, machines, FILL_LEVEL_MEDIAN_SIGNAL, "anchor", "median_level"), store_path)
    return medians


def run_pulse_count_medians(spark: SparkSession, base: str, as_of=AS_OF, days_back: int = DAYS_BACK,
                            only: list[str] | None = None, store_path: str | None = None) -> DataFrame:
    """Median pulse counts; with ``store_path`` they are written to that store, replacing equal keys."""
    medians = pulse_count_medians(_points(spark, base, only), as_of, days_back)
    if store_path:
        medians = materialize(medians)
        write_points(_named(medians, _machines(spark, base, only), PULSE_MEDIAN_SIGNAL, "anchor", "median_pulses"), store_path)
    return medians


def run_bucket_full_forecast(spark: SparkSession, base: str, as_of=AS_OF, days_back: int = DAYS_BACK,
                             only: list[str] | None = None) -> DataFrame:
    medians = level_and_pulses(_points(spark, base, only), as_of, days_back)
    return bucket_full_forecast(medians, read_table(spark, base, "swap_events"), _machines(spark, base, only), as_of, days_back)


def run_fill_rate_diagnosis(spark: SparkSession, base: str, as_of=AS_OF, days_back: int = DAYS_BACK,
                            only: list[str] | None = None) -> DataFrame:
    return fill_rate_diagnosis(_points(spark, base, only), read_table(spark, base, "swap_events"),
                               _machines(spark, base, only), as_of, days_back)


# ---------------------------------------------------------------- reference queries

_SERIES = """
p AS (SELECT * FROM signal_points UNION ALL SELECT * FROM dense_points),
u AS (SELECT machine, signal, timezone('UTC', ts) AS ts, value FROM (
        SELECT *, row_number() OVER (PARTITION BY machine, signal, ts ORDER BY written_at DESC, value DESC NULLS LAST) AS rn FROM p)
      WHERE rn = 1 AND value IS NOT NULL AND NOT isnan(value)
        AND timezone('UTC', ts) BETWEEN TIMESTAMP '2018-04-12' - INTERVAL 43 DAY AND TIMESTAMP '2018-04-12'),
tt AS (SELECT b.machine, b.ts, b.value AS bot, t.value AS top FROM u b JOIN u t ON b.machine = t.machine AND b.ts = t.ts
       AND (b.signal, t.signal) IN (('VDR_HEATER.TCbot', 'VDR_HEATER.TCtop'),
                                    ('KPI.HTVB_Bot_Temperature_VALUE', 'KPI.HTVB_Top_Temperature_VALUE'))),
lv AS (SELECT machine, ts, 100 - 0.662 * (bot - top) AS level FROM tt WHERE bot > 547.15 AND bot < 549.15),
pc AS (SELECT machine, ts, value FROM u WHERE signal = 'Collector._PulseCount'),
a AS (SELECT unnest(generate_series(TIMESTAMP '2018-04-12' - INTERVAL 6 HOUR * 167, TIMESTAMP '2018-04-12', INTERVAL 6 HOUR)) AS anchor),
lm AS (SELECT machine, anchor, median(level) AS median_level, count(*) AS n_levels, count(DISTINCT date_trunc('hour', ts)) AS n_hours
       FROM lv JOIN a ON ts BETWEEN anchor - INTERVAL 86399 SECOND AND anchor GROUP BY ALL HAVING n_hours >= 7),
ti AS (SELECT machine, ts FROM lv UNION SELECT machine, ts FROM pc WHERE machine IN (SELECT machine FROM lv)),
nb AS (SELECT ti.machine, ti.ts, b.ts AS bt, b.value AS bv, n.ts AS nt, n.value AS nv
       FROM ti ASOF JOIN pc b ON ti.machine = b.machine AND ti.ts >= b.ts
       ASOF LEFT JOIN pc n ON ti.machine = n.machine AND ti.ts <= n.ts),
ct AS (SELECT machine, ts, CASE WHEN bt = ts OR nt IS NULL THEN bv
         ELSE bv + (nv - bv) * (epoch_us(ts) - epoch_us(bt)) / (epoch_us(nt) - epoch_us(bt)) END AS pulses FROM nb),
pm AS (SELECT machine, anchor, median(pulses) AS median_pulses, count(*) AS n_times, count(DISTINCT date_trunc('hour', ts)) AS n_hours
       FROM ct JOIN a ON ts BETWEEN anchor - INTERVAL 86399 SECOND AND anchor GROUP BY ALL HAVING n_hours >= 7)"""

FILL_LEVEL_MEDIANS_SQL = f"WITH {_SERIES} SELECT * FROM lm"
PULSE_COUNT_MEDIANS_SQL = f"WITH {_SERIES} SELECT * FROM pm"

_FORECAST = f"""{_SERIES},
sw AS (SELECT machine, timezone('UTC', ts) AS start_ts, min(CASE WHEN trim(text) NOT IN ('', 'None') THEN trim(text) END) AS collector
       FROM swap_events WHERE timezone('UTC', ts) <= TIMESTAMP '2018-04-12' GROUP BY machine, ts
       QUALIFY row_number() OVER (PARTITION BY machine ORDER BY ts DESC) = 1),
fleet AS (SELECT machine_nr AS machine, collector, coalesce(start_ts, TIMESTAMP '1970-01-01') AS start_ts
          FROM machines LEFT JOIN sw ON machine = machine_nr WHERE version IS DISTINCT FROM 'S1'),
s AS (SELECT machine, collector, anchor, median_level AS level, median_pulses * 1e-9 AS gp
      FROM fleet JOIN lm USING (machine) JOIN pm USING (machine, anchor) WHERE anchor >= start_ts + INTERVAL 24 HOUR
      QUALIFY row_number() OVER (PARTITION BY machine, median_pulses * 1e-9 ORDER BY anchor) = 1),
x AS (SELECT * FROM s QUALIFY row_number() OVER (PARTITION BY machine ORDER BY anchor DESC) = 1),
w AS (SELECT x.machine, g, regr_slope(s.level, s.gp) AS fill_rate, arg_max(s.gp, s.anchor) - arg_min(s.gp, s.anchor) AS d,
        (epoch_us(max(s.anchor)) - epoch_us(min(s.anchor))) / 86400e6 AS days
      FROM x, (VALUES (20, 15), (10, 7), (5, 2)) c(g, least_gp), s
      WHERE s.machine = x.machine AND s.gp > x.gp - g AND s.gp < x.gp GROUP BY x.machine, g, least_gp
      HAVING d >= least_gp QUALIFY row_number() OVER (PARTITION BY x.machine ORDER BY g DESC) = 1),
forecast AS (SELECT machine, collector, anchor, level, g AS gp_window, fill_rate,
        CASE WHEN fill_rate > 0 THEN (100 - level) / fill_rate END AS gp_left,
        CASE WHEN fill_rate > 0 THEN (100 - level) / fill_rate / d * days END AS days_left
      FROM x LEFT JOIN w USING (machine))"""

BUCKET_FULL_FORECAST_SQL = f"WITH {_FORECAST} SELECT * FROM forecast"

FILL_RATE_DIAGNOSIS_SQL = f"""
WITH {_FORECAST}
SELECT machine, CASE
    WHEN machine NOT IN (SELECT machine FROM tt) THEN 'no_temperatures'
    WHEN machine NOT IN (SELECT machine FROM lv) THEN 'out_of_band'
    WHEN machine NOT IN (SELECT machine FROM pc) THEN 'no_pulse_count'
    WHEN machine NOT IN (SELECT machine FROM lm JOIN pm USING (machine, anchor)) THEN 'no_median'
    WHEN machine NOT IN (SELECT machine FROM forecast) THEN 'no_median_since_swap'
    WHEN machine IN (SELECT machine FROM forecast WHERE fill_rate IS NULL) THEN 'no_rate' ELSE 'ok' END AS status,
  last_level_ts, last_pulse_ts
FROM fleet LEFT JOIN (SELECT machine, max(ts) AS last_level_ts FROM lv GROUP BY ALL) USING (machine)
LEFT JOIN (SELECT machine, max(ts) AS last_pulse_ts FROM pc GROUP BY ALL) USING (machine)
"""
