"""Signal store reports: resolution means, daily profiles, data quality, gaps, late writes,
inventory, band shares, wide views and approximate fleet screening.

Every report starts from the raw long table and, where it says so, the store view.  Aggregates are
hash aggregates with map-side combine, so a machine or signal holding a large share of the rows is
reduced inside the scan tasks before anything is shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.functions.timegrid import day_of, hour_of
from fleetlens.operators.joins import broadcast_if_small
from fleetlens.operators.sequence import with_previous
from fleetlens.operators.store import KEY, dealt_out, store_view, usable
from fleetlens.plans.oracle import STORE_VIEW, USABLE
from fleetlens.session import use_utc
from fleetlens.sources.tables import read_table

HOUR_US = 3_600_000_000
PULSE_COUNT = "Collector._PulseCount"
DLPA_AVERAGES = [
    "DL_RF_SENSORS.DLPA0_REFLECT_PWR_AVERAGE",
    "DL_RF_SENSORS.DLPA1_REFLECT_PWR_AVERAGE",
    "DL_RF_SENSORS.DLPA2_REFLECT_PWR_AVERAGE",
]
# Bottom and top temperature signals of the two bucket sensor pairs.
TEMPERATURE_PAIRS = {
    "heater": ("VDR_HEATER.TCbot", "VDR_HEATER.TCtop"),
    "kpi": ("KPI.HTVB_Bot_Temperature_VALUE", "KPI.HTVB_Top_Temperature_VALUE"),
}
BAND_LOW, BAND_HIGH = 547.15, 549.15


def _points(spark: SparkSession, base: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, base, "signal_points")


def _valid(c: str = "value"):
    return F.col(c).isNotNull() & ~F.isnan(F.col(c))


# ---------------------------------------------------------------- store view, reads

def run_signal_store_view(spark: SparkSession, base: str) -> DataFrame:
    """The store as jobs read it: one current point per machine, signal and time."""
    return store_view(_points(spark, base))


SIGNAL_STORE_VIEW_SQL = STORE_VIEW


def signal_range_read(points: DataFrame, machine: str, names, from_ts=None, to_ts=None) -> DataFrame:
    """Named signals of one machine between two times, both ends included; NULL dropped, NaN kept."""
    cond = (F.col("machine") == machine) & F.col("signal").isin(list(names))
    if from_ts is not None:
        cond &= F.col("ts") >= F.lit(from_ts).cast("timestamp")
    if to_ts is not None:
        cond &= F.col("ts") <= F.lit(to_ts).cast("timestamp")
    view = store_view(points.where(cond))
    return view.where(F.col("value").isNotNull()).select("machine", "signal", "ts", "value")


def _first_machine(spark: SparkSession, base: str) -> str:
    return read_table(spark, base, "machines").agg(F.min("machine_nr")).first()[0]


def run_signal_range_read(spark: SparkSession, base: str, machine: str | None = None, names=None,
                          from_ts=None, to_ts=None) -> DataFrame:
    """Range read; by default the first machine's DLPA averages over the whole store."""
    points = _points(spark, base)
    machine = machine or _first_machine(spark, base)
    return signal_range_read(points, machine, names or DLPA_AVERAGES, from_ts, to_ts)


SIGNAL_RANGE_READ_SQL = f"""
SELECT machine, signal, ts, value FROM ({STORE_VIEW})
WHERE machine = (SELECT min(machine_nr) FROM machines)
  AND signal IN ('DL_RF_SENSORS.DLPA0_REFLECT_PWR_AVERAGE', 'DL_RF_SENSORS.DLPA1_REFLECT_PWR_AVERAGE',
                 'DL_RF_SENSORS.DLPA2_REFLECT_PWR_AVERAGE')
  AND value IS NOT NULL
"""


def signal_pivot_wide(points: DataFrame, machine: str, names, columns=None, from_ts=None, to_ts=None) -> DataFrame:
    """One row per time, one column per signal: the value at exactly that time, else NULL.

    The pivot values are given, so Spark does not scan for distinct names first.
    """
    names = list(names)
    columns = list(columns) if columns else [f"s{i}" for i in range(len(names))]
    cond = (F.col("machine") == machine) & F.col("signal").isin(names)
    if from_ts is not None:
        cond &= F.col("ts") >= F.lit(from_ts).cast("timestamp")
    if to_ts is not None:
        cond &= F.col("ts") <= F.lit(to_ts).cast("timestamp")
    view = store_view(points.where(cond))
    wide = view.groupBy("ts").pivot("signal", names).agg(F.first("value"))
    return wide.select("ts", *[F.col(f"`{n}`").alias(c) for n, c in zip(names, columns)])


def run_signal_pivot_wide(spark: SparkSession, base: str, machine: str | None = None, names=None,
                          columns=None, from_ts=None, to_ts=None) -> DataFrame:
    """Wide view of the DLPA averages (columns avg0, avg1, avg2) of one machine."""
    points = _points(spark, base)
    machine = machine or _first_machine(spark, base)
    if names is None:
        names, columns = DLPA_AVERAGES, ["avg0", "avg1", "avg2"]
    return signal_pivot_wide(points, machine, names, columns, from_ts, to_ts)


SIGNAL_PIVOT_WIDE_SQL = f"""
WITH v AS (SELECT * FROM ({STORE_VIEW}) WHERE machine = (SELECT min(machine_nr) FROM machines))
SELECT ts,
  max(value) FILTER (WHERE signal = 'DL_RF_SENSORS.DLPA0_REFLECT_PWR_AVERAGE') AS avg0,
  max(value) FILTER (WHERE signal = 'DL_RF_SENSORS.DLPA1_REFLECT_PWR_AVERAGE') AS avg1,
  max(value) FILTER (WHERE signal = 'DL_RF_SENSORS.DLPA2_REFLECT_PWR_AVERAGE') AS avg2
FROM v WHERE signal IN ('DL_RF_SENSORS.DLPA0_REFLECT_PWR_AVERAGE', 'DL_RF_SENSORS.DLPA1_REFLECT_PWR_AVERAGE',
                        'DL_RF_SENSORS.DLPA2_REFLECT_PWR_AVERAGE')
GROUP BY ts
"""


# ---------------------------------------------------------------- resolution means, profiles

def hourly_mean(points: DataFrame) -> DataFrame:
    """Mean per machine, signal and UTC hour over usable store points.

    The store view and the hourly aggregate share one hash partitioning on
    (machine, signal, hour): a single shuffle for both.
    """
    view = usable(store_view(points, cluster=[("hour", hour_of("ts"))]))
    return view.groupBy("machine", "signal", "hour").agg(
        F.count("*").alias("n"), F.avg("value").alias("mean_value")
    )


def run_hourly_mean(spark: SparkSession, base: str) -> DataFrame:
    return hourly_mean(_points(spark, base))


HOURLY_MEAN_SQL = f"""
SELECT machine, signal, date_trunc('hour', ts) AS hour, count(*) AS n, avg(value) AS mean_value
FROM ({USABLE}) GROUP BY ALL
"""


def signal_daily_stats(points: DataFrame) -> DataFrame:
    """Daily profile per machine and signal: counts of all, NULL and NaN points; min, max, mean
    of the other values."""
    view = store_view(points, cluster=[("day", day_of("ts"))])
    good = F.when(_valid(), F.col("value"))
    return view.groupBy("machine", "signal", "day").agg(
        F.count("*").alias("n_points"),
        F.count_if(F.col("value").isNull()).alias("n_null"),
        F.count_if(F.isnan("value")).alias("n_nan"),
        F.min(good).alias("min_value"),
        F.max(good).alias("max_value"),
        F.avg(good).alias("mean_value"),
    )


def run_signal_daily_stats(spark: SparkSession, base: str) -> DataFrame:
    return signal_daily_stats(_points(spark, base))


SIGNAL_DAILY_STATS_SQL = f"""
SELECT machine, signal, CAST(ts AS DATE) AS day, count(*) AS n_points,
  count(*) FILTER (WHERE value IS NULL) AS n_null,
  count(*) FILTER (WHERE isnan(value)) AS n_nan,
  min(value) FILTER (WHERE NOT isnan(value)) AS min_value,
  max(value) FILTER (WHERE NOT isnan(value)) AS max_value,
  avg(value) FILTER (WHERE NOT isnan(value)) AS mean_value
FROM ({STORE_VIEW}) GROUP BY ALL
"""


def signal_quality_report(points: DataFrame, late_after_seconds: int = 3600) -> DataFrame:
    """How dirty the raw store is per machine and signal.

    Rows are hash-partitioned once on the point key (machine, signal, ts); the distinct-row,
    distinct-value and per-key steps all reuse that partitioning, and only the final per-signal
    aggregate shuffles again, after map-side combine.
    """
    late = (F.unix_micros("written_at") - F.unix_micros("ts")) > late_after_seconds * 1_000_000
    rows = dealt_out(points, *KEY)
    distinct_rows = rows.groupBy("machine", "signal", "ts", "value", "written_at").agg(
        F.count("*").alias("c")
    ).withColumn("late", late)
    per_value = distinct_rows.groupBy("machine", "signal", "ts", "value").agg(
        F.sum("c").alias("n_rows"),
        F.count("*").alias("n_distinct"),
        F.sum(F.when(F.col("late"), F.col("c")).otherwise(0)).alias("n_late"),
    )
    per_key = per_value.groupBy("machine", "signal", "ts").agg(
        F.sum("n_rows").alias("n_rows"),
        F.sum("n_distinct").alias("n_distinct"),
        F.sum("n_late").alias("n_late"),
        F.count("*").alias("n_values"),
        F.sum(F.when(F.col("value").isNull(), F.col("n_rows")).otherwise(0)).alias("n_null"),
        F.sum(F.when(F.isnan("value"), F.col("n_rows")).otherwise(0)).alias("n_nan"),
    )
    return per_key.groupBy("machine", "signal").agg(
        F.sum("n_rows").alias("n_rows"),
        (F.sum("n_rows") - F.sum("n_distinct")).alias("n_repeats"),
        F.count_if(F.col("n_values") > 1).alias("n_rewritten"),
        F.sum("n_late").alias("n_late"),
        F.sum("n_null").alias("n_null"),
        F.sum("n_nan").alias("n_nan"),
    )


def run_signal_quality_report(spark: SparkSession, base: str, late_after_seconds: int = 3600) -> DataFrame:
    return signal_quality_report(_points(spark, base), late_after_seconds)


SIGNAL_QUALITY_REPORT_SQL = """
WITH k AS (
  SELECT machine, signal, ts, count(*) AS n_rows,
    count(DISTINCT (value, written_at)) AS n_distinct,
    count(DISTINCT coalesce(CASE WHEN isnan(value) THEN 'nan' ELSE CAST(value AS VARCHAR) END, 'null')) AS n_values,
    count(*) FILTER (WHERE epoch_us(written_at) - epoch_us(ts) > 3600000000) AS n_late,
    count(*) FILTER (WHERE value IS NULL) AS n_null,
    count(*) FILTER (WHERE isnan(value)) AS n_nan
  FROM signal_points GROUP BY ALL)
SELECT machine, signal, sum(n_rows) AS n_rows, sum(n_rows) - sum(n_distinct) AS n_repeats,
  count(*) FILTER (WHERE n_values > 1) AS n_rewritten, sum(n_late) AS n_late,
  sum(n_null) AS n_null, sum(n_nan) AS n_nan
FROM k GROUP BY ALL
"""


def late_arrivals(points: DataFrame, late_after_seconds: int = 3600) -> DataFrame:
    """Raw points written more than ``late_after_seconds`` after their sample time, per machine
    and UTC day of the sample."""
    delay_us = F.unix_micros("written_at") - F.unix_micros("ts")
    late = points.where(delay_us > late_after_seconds * 1_000_000).withColumn("delay_us", delay_us)
    return late.groupBy("machine", day_of("ts").alias("day")).agg(
        F.count("*").alias("n_late"),
        F.floor(F.max("delay_us") / 1_000_000).cast("bigint").alias("max_delay_seconds"),
        F.count_distinct("signal").alias("n_signals"),
    )


def run_late_arrivals(spark: SparkSession, base: str, late_after_seconds: int = 3600) -> DataFrame:
    return late_arrivals(_points(spark, base), late_after_seconds)


LATE_ARRIVALS_SQL = """
SELECT machine, CAST(timezone('UTC', ts) AS DATE) AS day, count(*) AS n_late,
  max((epoch_us(written_at) - epoch_us(ts)) // 1000000) AS max_delay_seconds,
  count(DISTINCT signal) AS n_signals
FROM signal_points WHERE epoch_us(written_at) - epoch_us(ts) > 3600000000 GROUP BY ALL
"""


# ---------------------------------------------------------------- ordered reports

def current_by_day(points: DataFrame) -> DataFrame:
    """Store view with its ``day``, partitioned so that order within a day and day summaries need no other shuffle."""
    return store_view(points, cluster=[("day", F.to_date("ts"))])


def signal_gaps(points: DataFrame, min_gap_seconds: int = 6 * 3600) -> DataFrame:
    """Consecutive usable points of a signal further apart than ``min_gap_seconds``."""
    pts = usable(current_by_day(points)).select("machine", "signal", "ts", "day")
    paired = with_previous(pts, ["machine", "signal"], "ts", [], F.col("day"))
    gap_us = F.unix_micros("ts") - F.unix_micros("prev_ts")
    return paired.where(gap_us > min_gap_seconds * 1_000_000).select(
        "machine", "signal", F.col("prev_ts").alias("gap_start"), F.col("ts").alias("gap_end"),
        F.floor(gap_us / 1_000_000).cast("bigint").alias("seconds"),
    )


def run_signal_gaps(spark: SparkSession, base: str, min_gap_seconds: int = 6 * 3600) -> DataFrame:
    return signal_gaps(_points(spark, base), min_gap_seconds)


SIGNAL_GAPS_SQL = f"""
WITH p AS (SELECT machine, signal, ts, lag(ts) OVER (PARTITION BY machine, signal ORDER BY ts) AS prev FROM ({USABLE}))
SELECT machine, signal, prev AS gap_start, ts AS gap_end, (epoch_us(ts) - epoch_us(prev)) // 1000000 AS seconds
FROM p WHERE epoch_us(ts) - epoch_us(prev) > 21600000000
"""


def pulse_counter_resets(points: DataFrame, signal: str = PULSE_COUNT) -> DataFrame:
    """Consecutive pulse counter points where the counter goes down."""
    counter = current_by_day(points.where(F.col("signal") == signal))
    paired = with_previous(usable(counter), ["machine", "signal"], "ts", ["value"], F.col("day"))
    return paired.where(F.col("value") < F.col("prev_value")).select(
        "machine", "ts", F.col("prev_value").alias("value_before"), F.col("value").alias("value_after")
    )


def run_pulse_counter_resets(spark: SparkSession, base: str) -> DataFrame:
    return pulse_counter_resets(_points(spark, base))


PULSE_COUNTER_RESETS_SQL = f"""
WITH p AS (SELECT machine, ts, value, lag(value) OVER (PARTITION BY machine ORDER BY ts) AS prev
           FROM ({USABLE}) WHERE signal = 'Collector._PulseCount')
SELECT machine, ts, prev AS value_before, value AS value_after FROM p WHERE value < prev
"""


def machine_signal_inventory(points: DataFrame, machines: DataFrame) -> DataFrame:
    """Which signals each machine reports: time range, point count and the median sampling step.

    The step median is exact (mean of the middle two) and mergeable across tasks, holding one
    count per distinct step length.
    """
    pts = current_by_day(points).select("machine", "signal", "ts", "day")
    paired = with_previous(pts, ["machine", "signal"], "ts", [], F.col("day"))
    step = (F.unix_micros("ts") - F.unix_micros("prev_ts")) / 1_000_000.0
    inv = paired.groupBy("machine", "signal").agg(
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        F.count("*").alias("n_points"),
        F.median(step).alias("median_step_seconds"),
    )
    known = broadcast_if_small(machines.select(F.col("machine_nr").alias("machine")).distinct()).withColumn(
        "known", F.lit(True)
    )
    return inv.join(known, "machine", "left").select(
        "machine", "signal", "first_ts", "last_ts", "n_points", "median_step_seconds",
        F.coalesce(F.col("known"), F.lit(False)).alias("known"),
    )


def run_machine_signal_inventory(spark: SparkSession, base: str) -> DataFrame:
    return machine_signal_inventory(_points(spark, base), read_table(spark, base, "machines"))


MACHINE_SIGNAL_INVENTORY_SQL = f"""
WITH p AS (SELECT machine, signal, ts, lag(ts) OVER (PARTITION BY machine, signal ORDER BY ts) AS prev FROM ({STORE_VIEW}))
SELECT machine, signal, min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS n_points,
  median((epoch_us(ts) - epoch_us(prev)) / 1000000.0) AS median_step_seconds,
  machine IN (SELECT machine_nr FROM machines) AS known
FROM p GROUP BY machine, signal
"""


# ---------------------------------------------------------------- temperatures

def _pair_roles() -> tuple:
    pair = F.lit(None).cast("string")
    role = F.lit(None).cast("string")
    for name, (bot, top) in TEMPERATURE_PAIRS.items():
        pair = F.when(F.col("signal").isin(bot, top), F.lit(name)).otherwise(pair)
        role = F.when(F.col("signal") == bot, F.lit("bot")).when(F.col("signal") == top, F.lit("top")).otherwise(role)
    return pair, role


def pair_readings(points: DataFrame, cluster=None, partition=None) -> DataFrame:
    """Usable temperature points folded to one row per (machine, pair, ts) with ``bot`` and
    ``top`` (NULL when that side has no point), by conditional aggregation instead of a join."""
    names = [s for pair in TEMPERATURE_PAIRS.values() for s in pair]
    view = usable(store_view(points.where(F.col("signal").isin(names)), cluster=cluster, partition=partition))
    pair, role = _pair_roles()
    extra = [c for c, _ in (cluster or [])]
    return view.withColumn("pair", pair).withColumn("role", role).groupBy("machine", "pair", *extra, "ts").agg(
        F.max(F.when(F.col("role") == "bot", F.col("value"))).alias("bot"),
        F.max(F.when(F.col("role") == "top", F.col("value"))).alias("top"),
    )


def temperature_band_share(points: DataFrame) -> DataFrame:
    """Share of bottom temperature readings inside the valid band per machine, pair and UTC day.

    One shuffle on (machine, day) serves the store view, the pair fold and the daily aggregate.
    """
    rows = pair_readings(points, cluster=[("day", day_of("ts"))], partition=["machine", "day"])
    rows = rows.where(F.col("bot").isNotNull())
    in_band = (F.col("bot") > BAND_LOW) & (F.col("bot") < BAND_HIGH)
    return rows.groupBy("machine", "pair", "day").agg(
        F.count("*").alias("n"),
        F.count_if(in_band).alias("n_in_band"),
        (F.count_if(in_band) / F.count("*")).alias("share"),
        F.count_if(F.col("top").isNull()).alias("n_without_top"),
    )


def run_temperature_band_share(spark: SparkSession, base: str) -> DataFrame:
    return temperature_band_share(_points(spark, base))


TEMPERATURE_BAND_SHARE_SQL = f"""
WITH u AS ({USABLE}),
b AS (SELECT machine, CASE WHEN signal = 'VDR_HEATER.TCbot' THEN 'heater' ELSE 'kpi' END AS pair,
             CASE WHEN signal = 'VDR_HEATER.TCbot' THEN 'VDR_HEATER.TCtop' ELSE 'KPI.HTVB_Top_Temperature_VALUE' END AS top_signal,
             ts, value FROM u WHERE signal IN ('VDR_HEATER.TCbot', 'KPI.HTVB_Bot_Temperature_VALUE'))
SELECT b.machine, b.pair, CAST(b.ts AS DATE) AS day, count(*) AS n,
  count(*) FILTER (WHERE b.value > 547.15 AND b.value < 549.15) AS n_in_band,
  count(*) FILTER (WHERE b.value > 547.15 AND b.value < 549.15) / count(*) AS share,
  count(*) FILTER (WHERE t.ts IS NULL) AS n_without_top
FROM b LEFT JOIN u t ON t.machine = b.machine AND t.signal = b.top_signal AND t.ts = b.ts
GROUP BY ALL
"""


# ---------------------------------------------------------------- approximate screening

QUANTILE_ACCURACY = 10_000  # relative rank error 1/10000, well inside the 1% needed


def approx_signal_quantiles(points: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """1st, 50th and 99th percentile per machine and signal from mergeable quantile summaries."""
    view = usable(store_view(points))
    return view.groupBy("machine", "signal").agg(
        F.count("*").alias("n"),
        F.percentile_approx("value", [0.01, 0.5, 0.99], accuracy).alias("q"),
    ).select("machine", "signal", "n", F.col("q")[0].alias("p01"), F.col("q")[1].alias("p50"),
             F.col("q")[2].alias("p99"))


def run_approx_signal_quantiles(spark: SparkSession, base: str) -> DataFrame:
    return approx_signal_quantiles(_points(spark, base))


def approx_active_signals(points: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct reporting signals per machine and UTC day (HyperLogLog++)."""
    return points.where(F.col("value").isNotNull()).groupBy("machine", day_of("ts").alias("day")).agg(
        F.approx_count_distinct("signal", rsd).alias("approx_signals")
    )


def run_approx_active_signals(spark: SparkSession, base: str) -> DataFrame:
    return approx_active_signals(_points(spark, base))
