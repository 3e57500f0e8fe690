"""Collector bucket fill rate: fill level from bucket temperatures, 24-hour medians every 6 hours,
collector lifetime intervals from swap events, pulse counts interpolated onto the level series,
and the fill rate as the slope of level over trailing pulse windows.

All stages are DataFrames in one plan; only the published signals are written.  Rolling windows and
trailing pulse windows add up sums of pieces, so no step compares all pairs inside a machine or interval.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetlens.functions.timegrid import SIX_HOURS, data_clock, hour_of, lit_ts
from fleetlens.operators.interpolate import pulse_counts_at_levels
from fleetlens.operators.joins import broadcast_if_small, interval_join
from fleetlens.operators.lineage import materialize
from fleetlens.operators.store import append_new_points, store_view, usable, write_points
from fleetlens.plans.oracle import USABLE
from fleetlens.plans.profiles import BAND_HIGH, BAND_LOW, PULSE_COUNT, pair_readings
from fleetlens.session import use_utc
from fleetlens.sources.tables import read_table

G_US = SIX_HOURS * 1_000_000
DAY_US = 86_400 * 1_000_000
SECOND_US = 1_000_000
HOUR_US = 3_600 * 1_000_000
MIN_HOURS = 7
# (pulse window in giga-pulses, minimum pulse spread inside the window)
FILL_RATE_CONDITIONS = [(5, 2), (10, 7), (20, 15)]
# Names of the published signals, below the machine's database prefix 's<source_nr>.'.
FILL_LEVEL_SIGNAL = "VDR_BUCKET._FillLevel_2"
FILL_LEVEL_MEDIAN_SIGNAL = "VDR_BUCKET._FillLevel_Median_24h"
PULSE_MEDIAN_SIGNAL = "VDR_BUCKET._PulseCount_HTVBLevel_Median_24h"
FILL_RATE_SIGNAL = "VDR_BUCKET._FillRate_{}Gp"
EPOCH = dt.datetime(1970, 1, 1)


def _load(spark: SparkSession, base: str, *names: str) -> list[DataFrame]:
    use_utc(spark)
    return [read_table(spark, base, n) for n in names]


def _clock(points: DataFrame, as_of, days_back):
    if as_of is None or days_back is None:
        clock_as_of, clock_days = data_clock(points)
        as_of = clock_as_of if as_of is None else as_of
        days_back = clock_days if days_back is None else days_back
    return as_of, days_back


# ---------------------------------------------------------------- machines

def fill_rate_machines(machines: DataFrame) -> DataFrame:
    """Machines whose hardware version is not exactly 'S1' (NULL counts as not S1)."""
    return machines.where(~F.col("version").eqNullSafe("S1")).select("machine_nr", "source_nr", "version")


def run_fill_rate_machines(spark: SparkSession, base: str) -> DataFrame:
    (machines,) = _load(spark, base, "machines")
    return fill_rate_machines(machines)


FILL_RATE_MACHINES_SQL = "SELECT machine_nr, source_nr, version FROM machines WHERE version IS DISTINCT FROM 'S1'"


# ---------------------------------------------------------------- fill level

def fill_level(points: DataFrame, as_of=None, days_back: int | None = 5, lower=None) -> DataFrame:
    """Fill level per machine, sensor pair and time where bottom and top share a time stamp and
    the bottom temperature lies strictly inside the valid band.

    ``lower`` (default ``as_of - (days_back + 1) days``) and ``as_of`` bound the points, both ends
    included; ``days_back=None`` with ``lower=None`` reads all history up to ``as_of``.
    """
    if lower is None and days_back is not None:
        lower = lit_ts(as_of) - F.make_interval(days=F.lit(days_back + 1))
    cond = F.lit(True)
    if as_of is not None:
        cond &= F.col("ts") <= lit_ts(as_of)
    if lower is not None:
        cond &= F.col("ts") >= (lower if isinstance(lower, Column) else lit_ts(lower))
    return levels_of(pair_readings(points.where(cond)))


def levels_of(readings: DataFrame) -> DataFrame:
    """Fill level of every reading with both temperatures and the bottom one strictly inside the valid band."""
    rows = readings.where(F.col("bot").isNotNull() & F.col("top").isNotNull())
    rows = rows.where((F.col("bot") > BAND_LOW) & (F.col("bot") < BAND_HIGH))
    return rows.select("machine", "pair", "ts", (F.lit(100.0) - F.lit(0.662) * (F.col("bot") - F.col("top"))).alias("level"))


def run_fill_level(spark: SparkSession, base: str, as_of=None, days_back: int | None = None) -> DataFrame:
    (points,) = _load(spark, base, "signal_points")
    as_of, days_back = _clock(points, as_of, days_back)
    return fill_level(points, as_of, days_back)


def _clock_sql(days_back_sql: str | None = None) -> str:
    """SQL of the default clock: midnight after the newest sample and whole days back to
    midnight before the oldest one."""
    return """clock AS (
  SELECT date_trunc('day', max(timezone('UTC', ts))) + INTERVAL 1 DAY AS as_of,
         date_diff('day', date_trunc('day', min(timezone('UTC', ts))), date_trunc('day', max(timezone('UTC', ts))) + INTERVAL 1 DAY) AS days_back
  FROM signal_points)"""


FILL_LEVEL_SQL = f"""
WITH {_clock_sql()},
u AS ({USABLE}),
p AS (SELECT u.*, CASE WHEN signal LIKE 'VDR_HEATER.%' THEN 'heater' ELSE 'kpi' END AS pair,
             CASE WHEN signal IN ('VDR_HEATER.TCbot', 'KPI.HTVB_Bot_Temperature_VALUE') THEN 'bot' ELSE 'top' END AS role
      FROM u, clock WHERE signal IN ('VDR_HEATER.TCbot', 'VDR_HEATER.TCtop', 'KPI.HTVB_Bot_Temperature_VALUE', 'KPI.HTVB_Top_Temperature_VALUE')
        AND ts <= clock.as_of AND ts >= clock.as_of - to_days(CAST(clock.days_back + 1 AS INTEGER)))
SELECT b.machine, b.pair, b.ts, 100 - 0.662 * (b.value - t.value) AS level
FROM p b JOIN p t ON b.machine = t.machine AND b.pair = t.pair AND b.ts = t.ts AND b.role = 'bot' AND t.role = 'top'
WHERE b.value > 547.15 AND b.value < 549.15
"""


# ---------------------------------------------------------------- 24 h medians every 6 h

def anchor_bounds(as_of, days_back: int):
    """First and last anchor (epoch microseconds) of the 6-hour grid counted back from as_of."""
    last = F.floor(F.unix_micros(lit_ts(as_of)) / G_US) * G_US
    first = last - (4 * days_back - 1) * G_US
    return first, last


def rolling_median(series: DataFrame, keys: list[str], first: Column, last: Column,
                   min_hours: int = MIN_HOURS) -> DataFrame:
    """Exact 24-hour medians on the 6-hour anchor grid.

    ``series`` has ``keys``, ``ts`` and ``value``.  A window ``[a - 24 h + 1 s, a]`` is made of four 6-hour pieces;
    points in the first second after a grid instant stand apart, since the window that starts there leaves them out.
    Each point is shuffled once, to its piece.  The median of a window lies between the smallest and the largest median
    of its pieces, so a piece only sends the values between the two and counts the rest.  Windows with fewer than
    ``min_hours`` distinct clock hours are dropped.
    """
    ts_us = F.unix_micros("ts")
    grid = F.floor(ts_us / G_US)
    past = ts_us - grid * G_US
    # kept, since they are read twice: for the bounds of the windows and for the values between those
    pieces = materialize(series.select(
        *keys, "value", hour_of("ts").alias("_hour"), F.when(past == 0, grid - 1).otherwise(grid).alias("_piece"),
        ((past > 0) & (past < SECOND_US)).alias("_apart"),
    ).groupBy(*keys, "_piece", "_apart").agg(
        F.sort_array(F.collect_list("value")).alias("_values"), F.collect_set("_hour").alias("_hours")))
    # last anchor whose window holds the piece
    reach = (F.col("_piece") + F.when(F.col("_apart"), 3).otherwise(4)) * G_US
    n = F.size("_values")
    anchors = F.filter(F.sequence((F.col("_piece") + 1) * G_US, reach, F.lit(G_US)), lambda a: (a >= first) & (a <= last))
    windows = pieces.select(
        *keys, F.explode(anchors).alias("_a"), n.alias("_n"), "_hours",
        F.get("_values", F.floor((n - 1) / 2)).alias("_low"), F.get("_values", F.floor(n / 2)).alias("_high"),
    ).groupBy(*keys, "_a").agg(
        F.min("_low").alias("low"), F.max("_high").alias("high"), F.sum("_n").alias("n_points"),
        F.size(F.array_distinct(F.flatten(F.collect_list("_hours")))).cast("bigint").alias("n_hours"),
    ).where(F.col("n_hours") >= min_hours)
    number = (F.col("_a") / G_US).cast("bigint")
    of_piece = windows.select(
        *keys, F.explode(F.sequence(number - 4, number - 1)).alias("_piece"),
        F.struct("_a", "low", "high", "n_points", "n_hours").alias("_w"),
    ).groupBy(*keys, "_piece").agg(F.collect_list("_w").alias("_windows"))

    def part(w: Column) -> Column:
        upto = F.size(F.filter("_values", lambda v: v <= w["low"]))
        return F.struct(w.alias("w"), upto.alias("upto"), F.filter("_values", lambda v: (v > w["low"]) & (v < w["high"])).alias("between"))

    parts = pieces.join(of_piece, [*keys, "_piece"]).select(
        *keys, F.inline(F.transform(F.filter("_windows", lambda w: w["_a"] <= reach), part)))
    merged = parts.groupBy(*keys, "w").agg(F.sum("upto").alias("upto"), F.sort_array(F.flatten(F.collect_list("between"))).alias("between"))

    def ranked(rank: Column) -> Column:
        place = rank - F.col("upto")
        return F.when(place <= 0, F.col("w.low")).otherwise(F.coalesce(F.get("between", place - 1), F.col("w.high")))

    middle = (ranked(F.floor((F.col("w.n_points") + 1) / 2)) + ranked(F.floor(F.col("w.n_points") / 2) + 1)) / 2
    return merged.select(*keys, F.timestamp_micros("w._a").alias("anchor"), middle.alias("median"), "w.n_points", "w.n_hours")


def median_24h_6h(points: DataFrame, as_of, days_back: int = 5, signals=(PULSE_COUNT,)) -> DataFrame:
    """Rolling 24-hour medians every 6 hours per machine and signal (seven-hour coverage rule)."""
    first, last = anchor_bounds(as_of, days_back)
    lo = F.timestamp_micros(first - DAY_US + SECOND_US)
    hi = F.timestamp_micros(last)
    pts = usable(store_view(points.where(
        F.col("signal").isin(list(signals)) & (F.col("ts") >= lo) & (F.col("ts") <= hi)
    ))).select("machine", "signal", "ts", "value")
    return rolling_median(pts, ["machine", "signal"], first, last)


def run_median_24h_6h(spark: SparkSession, base: str, as_of=None, days_back: int | None = None,
                      signals=(PULSE_COUNT,)) -> DataFrame:
    (points,) = _load(spark, base, "signal_points")
    as_of, days_back = _clock(points, as_of, days_back)
    return median_24h_6h(points, as_of, days_back, signals)


MEDIAN_24H_6H_SQL = f"""
WITH {_clock_sql()},
a AS (SELECT unnest(generate_series(
        epoch_us(clock.as_of) // 21600000000 * 21600000000 - (4 * clock.days_back - 1) * 21600000000,
        epoch_us(clock.as_of) // 21600000000 * 21600000000, 21600000000)) AS a_us FROM clock),
u AS (SELECT * FROM ({USABLE}) WHERE signal = 'Collector._PulseCount')
SELECT machine, signal, make_timestamp(a_us) AS anchor, median(value) AS median, count(*) AS n_points,
  count(DISTINCT date_trunc('hour', ts)) AS n_hours
FROM u JOIN a ON epoch_us(u.ts) BETWEEN a.a_us - 86400000000 + 1000000 AND a.a_us
GROUP BY machine, signal, a_us HAVING count(DISTINCT date_trunc('hour', ts)) >= 7
"""


def approx_median_24h_6h(points: DataFrame, as_of, days_back: int = 5, k: int = 1000) -> DataFrame:
    """Approximate 24-hour medians every 6 hours for every machine and signal.

    No point is copied: points are summarised once per 6-hour piece into a mergeable KLL quantile
    sketch, a count and the set of clock hours, and each window merges its pieces.  A window
    ``[a - 24 h + 1 s, a]`` is exactly four closed pieces ``[P*6h + 1 s, (P+1)*6h]`` plus the three
    one-second gaps between them, so counts and hours stay exact.
    """
    first, last = anchor_bounds(as_of, days_back)
    lo = F.timestamp_micros(first - DAY_US + SECOND_US)
    hi = F.timestamp_micros(last)
    pts = usable(store_view(points.where((F.col("ts") >= lo) & (F.col("ts") <= hi))))
    ts_us = F.unix_micros("ts")
    p = F.floor(ts_us / G_US)
    r = ts_us - p * G_US
    gap = (r > 0) & (r < SECOND_US)
    piece = F.when(r == 0, p - 1).otherwise(p)
    # clock hours of a piece as bits: bit i is hour piece*6 + i (i = 0..6, the last one only for
    # a point exactly on the closing grid instant)
    hour_bit = F.call_function("shiftleft", F.lit(1).cast("bigint"), (F.floor(ts_us / HOUR_US) - piece * 6).cast("int"))
    pieces = pts.select(
        "machine", "signal", "value", hour_bit.alias("hour_bit"),
        gap.alias("gap"), piece.alias("piece"),
    ).groupBy("machine", "signal", "gap", "piece").agg(
        F.kll_sketch_agg_double("value", k).alias("sketch"),
        F.count("*").alias("n"),
        F.bit_or("hour_bit").alias("hours"),
    )
    # closed piece P serves anchors P+1..P+4, gap piece P serves anchors P+1..P+3
    span = F.when(F.col("gap"), 3).otherwise(4)
    anchors = F.sequence(F.col("piece") + 1, F.col("piece") + span)
    per_anchor = pieces.select("*", F.explode(anchors).alias("_a")).where(
        (F.col("_a") * G_US >= first) & (F.col("_a") * G_US <= last)
    )
    # the window of anchor A spans hours (A-4)*6 .. A*6: a piece's bits move up by 6 per piece
    # it lies after the window's first one
    window_bits = F.call_function("shiftleft", F.col("hours"), ((F.col("piece") - F.col("_a") + 4) * 6).cast("int"))
    merged = per_anchor.groupBy("machine", "signal", "_a").agg(
        F.kll_merge_agg_double("sketch").alias("sketch"),
        F.sum("n").alias("n_points"),
        F.bit_count(F.bit_or(window_bits)).cast("bigint").alias("n_hours"),
    )
    return merged.where(F.col("n_hours") >= MIN_HOURS).select(
        "machine", "signal", F.timestamp_micros(F.col("_a") * G_US).alias("anchor"),
        F.kll_sketch_get_quantile_double("sketch", F.lit(0.5)).alias("approx_median"),
        "n_points", "n_hours",
    )


def run_approx_median_24h_6h(spark: SparkSession, base: str, as_of=None, days_back: int | None = None) -> DataFrame:
    (points,) = _load(spark, base, "signal_points")
    as_of, days_back = _clock(points, as_of, days_back)
    return approx_median_24h_6h(points, as_of, days_back)


# ---------------------------------------------------------------- collector intervals

def clean_swaps(swaps: DataFrame, as_of) -> DataFrame:
    """Swap times up to ``as_of`` with the trimmed collector name (NULL for empty or 'None');
    exact repeats collapse and several names at one time keep the smallest non-null one."""
    name = F.trim(F.col("text"))
    name = F.when((name == "") | (name == "None"), F.lit(None)).otherwise(name)
    return swaps.where(F.col("ts") <= lit_ts(as_of)).select("machine", "ts", name.alias("collector")).groupBy(
        "machine", "ts"
    ).agg(F.min("collector").alias("collector"))


def collector_intervals(swaps: DataFrame, machines: DataFrame, as_of, days_back: int = 5) -> DataFrame:
    """Collector lifetime intervals per machine: swaps after ``as_of - days_back`` plus the last
    earlier one, each open until the next swap, the last until ``as_of``.  Machines without such
    swaps get one interval from the epoch to ``as_of`` with no collector name.

    Swap events are rare per machine, so the per-machine windows run over few rows.
    """
    cut = lit_ts(as_of) - F.make_interval(days=F.lit(days_back))
    s = clean_swaps(swaps, as_of)
    wm = Window.partitionBy("machine")
    s = s.withColumn("_last_before", F.max(F.when(F.col("ts") <= cut, F.col("ts"))).over(wm))
    kept = s.where((F.col("ts") > cut) | (F.col("ts") == F.col("_last_before")))
    wo = Window.partitionBy("machine").orderBy("ts")
    intervals = kept.select(
        "machine",
        F.row_number().over(wo).cast("int").alias("seq"),
        "collector",
        F.col("ts").alias("start_ts"),
        F.coalesce(F.lead("ts").over(wo), lit_ts(as_of)).alias("end_ts"),
    )
    without = broadcast_if_small(machines.select(F.col("machine_nr").alias("machine")).distinct()).join(
        intervals.select("machine").distinct(), "machine", "left_anti"
    ).select(
        "machine", F.lit(1).alias("seq"), F.lit(None).cast("string").alias("collector"),
        F.lit(EPOCH).cast("timestamp").alias("start_ts"), lit_ts(as_of).alias("end_ts"),
    )
    return intervals.unionByName(without)


def _swap_clock(swaps: DataFrame, points: DataFrame | None, as_of, days_back):
    if as_of is None or days_back is None:
        a, d = data_clock(points if points is not None else swaps)
        as_of = a if as_of is None else as_of
        days_back = d if days_back is None else days_back
    return as_of, days_back


def run_collector_intervals(spark: SparkSession, base: str, as_of=None, days_back: int | None = None) -> DataFrame:
    swaps, machines, points = _load(spark, base, "swap_events", "machines", "signal_points")
    as_of, days_back = _swap_clock(swaps, points, as_of, days_back)
    return collector_intervals(swaps, machines, as_of, days_back)


def _intervals_sql(days_back_expr: str = "clock.days_back") -> str:
    return f"""
s0 AS (SELECT machine, ts, min(CASE WHEN trim(text) IN ('', 'None') THEN NULL ELSE trim(text) END) AS collector
       FROM swap_events, clock WHERE ts <= clock.as_of GROUP BY machine, ts),
s1 AS (SELECT s0.*, max(CASE WHEN ts <= clock.as_of - to_days(CAST({days_back_expr} AS INTEGER)) THEN ts END) OVER (PARTITION BY machine) AS lb,
              clock.as_of - to_days(CAST({days_back_expr} AS INTEGER)) AS cut, clock.as_of AS as_of FROM s0, clock),
kept AS (SELECT * FROM s1 WHERE ts > cut OR ts = lb),
iv AS (
  SELECT machine, CAST(row_number() OVER (PARTITION BY machine ORDER BY ts) AS INTEGER) AS seq, collector,
         timezone('UTC', ts) AS start_ts, timezone('UTC', coalesce(lead(ts) OVER (PARTITION BY machine ORDER BY ts), as_of)) AS end_ts
  FROM kept
  UNION ALL
  SELECT DISTINCT machine_nr, 1, NULL, TIMESTAMP '1970-01-01', timezone('UTC', clock.as_of) FROM machines, clock
  WHERE machine_nr NOT IN (SELECT machine FROM kept))"""


COLLECTOR_INTERVALS_SQL = f"""
WITH {_clock_sql()}, {_intervals_sql()}
SELECT * FROM iv
"""


def interval_points(points: DataFrame, intervals: DataFrame, signal: str = PULSE_COUNT) -> DataFrame:
    """Points of ``signal`` assigned to every interval of their machine (both ends closed) and
    summarised per interval."""
    pts = usable(store_view(points.where(F.col("signal") == signal))).select("machine", "ts", "value")
    joined = interval_join(pts, intervals.select("machine", "seq", "start_ts", "end_ts"))
    return joined.groupBy("machine", "seq").agg(
        F.count("*").alias("n_points"),
        F.avg("value").alias("mean_value"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        F.min_by("value", "ts").alias("first_value"),
        F.max_by("value", "ts").alias("last_value"),
    )


def run_interval_points(spark: SparkSession, base: str, as_of=None, days_back: int | None = None,
                        signal: str = PULSE_COUNT) -> DataFrame:
    swaps, machines, points = _load(spark, base, "swap_events", "machines", "signal_points")
    as_of, days_back = _swap_clock(swaps, points, as_of, days_back)
    return interval_points(points, collector_intervals(swaps, machines, as_of, days_back), signal)


INTERVAL_POINTS_SQL = f"""
WITH {_clock_sql()}, {_intervals_sql()},
u AS (SELECT * FROM ({USABLE}) WHERE signal = 'Collector._PulseCount')
SELECT iv.machine, iv.seq, count(*) AS n_points, avg(value) AS mean_value, min(ts) AS first_ts, max(ts) AS last_ts,
  arg_min(value, ts) AS first_value, arg_max(value, ts) AS last_value
FROM iv JOIN u ON u.machine = iv.machine AND u.ts BETWEEN iv.start_ts AND iv.end_ts
GROUP BY iv.machine, iv.seq
"""


# ---------------------------------------------------------------- interpolation, fill rates

def merged_level(levels: DataFrame) -> DataFrame:
    """Fill level of both sensor pairs as one series per machine (both rows kept at a shared time)."""
    return levels.select("machine", "ts", F.col("level").alias("value"))


def interpolate_onto(a: DataFrame, b: DataFrame, keys: list[str], scale: float = 1e-9) -> DataFrame:
    """Series ``a`` and ``b`` (``keys``, ``ts``, ``value``) aligned on the union of their times.

    ``a_value`` is A at the time or NULL; ``gp`` is B at the time, else the time-linear
    interpolation between the nearest earlier and later B points, NULL before the first B point
    and the last B value after the last one; multiplied by ``scale``.  The inputs are derived
    6-hourly series, so the per-key windows run over few rows.
    """
    aa = a.groupBy(*keys, "ts").agg(F.first("value").alias("a_value"))
    bb = b.groupBy(*keys, "ts").agg(F.first("value").alias("b_value"))
    joined = aa.join(bb, keys + ["ts"], "full")
    t = F.unix_micros("ts").cast("double")
    b_t = F.when(F.col("b_value").isNotNull(), t)
    before = Window.partitionBy(*keys).orderBy("ts").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    after = Window.partitionBy(*keys).orderBy("ts").rowsBetween(Window.currentRow, Window.unboundedFollowing)
    j = joined.select(
        *keys, "ts", "a_value", "b_value",
        F.last("b_value", ignorenulls=True).over(before).alias("_pv"),
        F.last(b_t, ignorenulls=True).over(before).alias("_pt"),
        F.first("b_value", ignorenulls=True).over(after).alias("_nv"),
        F.first(b_t, ignorenulls=True).over(after).alias("_nt"),
    )
    interp = F.when(F.col("b_value").isNotNull(), F.col("b_value")).when(
        F.col("_pv").isNull(), F.lit(None)
    ).when(F.col("_nv").isNull(), F.col("_pv")).otherwise(
        F.col("_pv") + (F.col("_nv") - F.col("_pv")) * (t - F.col("_pt")) / (F.col("_nt") - F.col("_pt"))
    )
    return j.select(*keys, "ts", "a_value", (interp * F.lit(scale)).alias("gp"))


def _median_series(med: DataFrame) -> DataFrame:
    return med.select("machine", F.col("anchor").alias("ts"), F.col("median").alias("value"))


def level_and_pulse_medians(points: DataFrame, as_of, days_back: int):
    """24-hour medians of the merged fill level and of the pulse counter."""
    first, last = anchor_bounds(as_of, days_back)
    lvl = merged_level(fill_level(points, as_of, days_back)).withColumn("signal", F.lit(FILL_LEVEL_MEDIAN_SIGNAL))
    level_med = rolling_median(lvl, ["machine", "signal"], first, last)
    pulse_med = median_24h_6h(points, as_of, days_back)
    return level_med, pulse_med


def pulse_interpolation(points: DataFrame, as_of, days_back: int = 5) -> DataFrame:
    """Fill level medians with the pulse count medians interpolated onto them, in giga-pulses."""
    level_med, pulse_med = level_and_pulse_medians(points, as_of, days_back)
    return interpolate_onto(_median_series(level_med), _median_series(pulse_med), ["machine"])


def run_pulse_interpolation(spark: SparkSession, base: str, as_of=None, days_back: int | None = None) -> DataFrame:
    (points,) = _load(spark, base, "signal_points")
    as_of, days_back = _clock(points, as_of, days_back)
    return pulse_interpolation(points, as_of, days_back)


def _regression_sums(x: Column, rows) -> Column:
    """Sums for the slope of ``a_value`` on ``x`` over the window ``rows``, with its first and last row in time."""
    y, row = F.col("a_value"), F.struct("ts", "gp")
    parts = {"n": F.count("*"), "x": F.sum(x), "y": F.sum(y), "xy": F.sum(x * y), "xx": F.sum(x * x),
             "first": F.min(row), "last": F.max(row)}
    return F.struct(*[part.over(rows).alias(name) for name, part in parts.items()])


def trailing_fill_rate(rows: DataFrame, keys: list[str], conditions=FILL_RATE_CONDITIONS) -> DataFrame:
    """Slope of ``a_value`` on ``gp`` over the trailing open pulse window ``(gp_x - g, gp_x)``.

    ``rows`` has ``keys``, ``ts``, ``a_value`` and ``gp``.  Rows with equal gp inside a key keep the earliest.  The rate
    is NULL for an empty window or when the pulse spread, latest minus earliest in time, is below the condition's minimum.

    The pulse count is cut into pieces of width ``g``, so a row's window is the end of one piece and the start of the
    next.  Running sums from both ends of each piece give every window by one addition: rows are never paired, nothing is
    subtracted from long sums, and one shuffle serves all conditions.
    """
    r = rows.where(F.col("a_value").isNotNull() & F.col("gp").isNotNull()).repartition(*keys)
    r = r.groupBy(*keys, "gp").agg(F.min_by(F.struct("ts", "a_value"), "ts").alias("_f")).select(
        *keys, F.col("_f.ts").alias("ts"), F.col("_f.a_value").alias("a_value"), "gp"
    )
    everything_before, gp = Window.unboundedPreceding, F.col("gp")
    by_pulse = Window.partitionBy(*keys).orderBy("gp")
    rates = []
    for g, min_spread in conditions:
        r = r.withColumn("_piece", F.floor(gp / g))
        piece = Window.partitionBy(*keys, "_piece")
        x = gp - F.col("_piece") * g
        r = r.withColumn("_start", _regression_sums(x, piece.orderBy("gp").rowsBetween(everything_before, -1)))
        r = r.withColumn("_end", F.struct("_piece", _regression_sums(x - g, piece.orderBy(F.desc("gp")).rowsBetween(everything_before, 0)).alias("sums")))
        # the window's first row is the one after the last row that lies g or more behind
        r = r.withColumn("_next", F.lead("_end").over(by_pulse)).withColumn("_first", F.coalesce(
            F.last("_next").over(by_pulse.rangeBetween(everything_before, -g)), F.first("_end").over(by_pulse)))
        end = F.when(F.col("_first._piece") < F.col("_piece"), F.col("_first.sums"))
        n, sx, sy, sxy, sxx = (F.coalesce(f"_start.{c}", F.lit(0)) + F.coalesce(end[c], F.lit(0)) for c in ("n", "x", "y", "xy", "xx"))
        spread = F.greatest("_start.last", end["last"])["gp"] - F.least("_start.first", end["first"])["gp"]
        rate = F.when(spread >= min_spread, F.try_divide(n * sxy - sx * sy, n * sxx - sx * sx))
        r = r.withColumn(f"_rate{g}", rate).drop("_piece", "_start", "_end", "_next", "_first")
        rates.append(F.struct(F.lit(g).cast("int").alias("gp_window"), F.col(f"_rate{g}").alias("fill_rate")))
    return r.select(*keys, "ts", "gp", F.inline(F.array(*rates))).where("gp > gp_window").drop("gp")


def fill_rate_trailing(points: DataFrame, swaps: DataFrame, machines: DataFrame, as_of, days_back: int = 5) -> DataFrame:
    """Fill rate per machine, collector interval, time and pulse window."""
    interp = pulse_interpolation(points, as_of, days_back)
    intervals = collector_intervals(swaps, machines, as_of, days_back)
    rows = interval_join(interp, intervals.select("machine", "seq", "start_ts", "end_ts")).select(
        "machine", "seq", "ts", "a_value", "gp"
    )
    return trailing_fill_rate(rows, ["machine", "seq"])


def run_fill_rate_trailing(spark: SparkSession, base: str, as_of=None, days_back: int | None = None) -> DataFrame:
    points, swaps, machines = _load(spark, base, "signal_points", "swap_events", "machines")
    as_of, days_back = _clock(points, as_of, days_back)
    return fill_rate_trailing(points, swaps, machines, as_of, days_back)


def fleet_latest_fill_rate(points: DataFrame, swaps: DataFrame, machines: DataFrame, as_of, days_back: int = 5) -> DataFrame:
    """Latest non-null fill rate per machine and pulse window over the fill-rate machines."""
    eligible = broadcast_if_small(fill_rate_machines(machines).select(F.col("machine_nr").alias("machine")))
    rates = fill_rate_trailing(points, swaps, machines, as_of, days_back).join(eligible, "machine", "left_semi")
    latest = rates.where(F.col("fill_rate").isNotNull()).groupBy("machine", "gp_window").agg(
        F.max_by(F.struct("ts", "seq", "fill_rate"), F.struct("ts", "seq")).alias("_l")
    ).select("machine", "gp_window", F.col("_l.ts").alias("ts"), F.col("_l.seq").alias("seq"),
             F.col("_l.fill_rate").alias("fill_rate"))
    intervals = collector_intervals(swaps, machines, as_of, days_back).select("machine", "seq", "collector")
    return latest.join(intervals, ["machine", "seq"], "left").select(
        "machine", "gp_window", "ts", "collector", "fill_rate"
    )


def run_fleet_latest_fill_rate(spark: SparkSession, base: str, as_of=None, days_back: int | None = None) -> DataFrame:
    points, swaps, machines = _load(spark, base, "signal_points", "swap_events", "machines")
    as_of, days_back = _clock(points, as_of, days_back)
    return fleet_latest_fill_rate(points, swaps, machines, as_of, days_back)


def collector_lifetime(points: DataFrame, swaps: DataFrame, machines: DataFrame, as_of, days_back: int = 60) -> DataFrame:
    """Per collector interval: hours, pulses consumed (last minus first counter point, in
    giga-pulses) and the highest fill level reached inside the interval."""
    intervals = collector_intervals(swaps, machines, as_of, days_back)
    iv = intervals.select("machine", "seq", "start_ts", "end_ts")
    pts = usable(store_view(points.where(F.col("signal") == PULSE_COUNT))).select("machine", "ts", "value")
    pulses = interval_join(pts, iv).groupBy("machine", "seq").agg(
        F.when(F.count("*") >= 2, (F.max_by("value", "ts") - F.min_by("value", "ts")) * F.lit(1e-9)).alias("pulses_gp")
    )
    levels = fill_level(points, as_of, None).select("machine", "ts", "level")
    top = interval_join(levels, iv).groupBy("machine", "seq").agg(F.max("level").alias("max_level"))
    hours = (F.unix_micros("end_ts") - F.unix_micros("start_ts")) / 3.6e9
    return intervals.select("machine", "seq", "collector", hours.alias("hours")).join(
        pulses, ["machine", "seq"], "left"
    ).join(top, ["machine", "seq"], "left").select("machine", "seq", "collector", "hours", "pulses_gp", "max_level")


def run_collector_lifetime(spark: SparkSession, base: str, as_of=None, days_back: int = 60) -> DataFrame:
    points, swaps, machines = _load(spark, base, "signal_points", "swap_events", "machines")
    as_of, _ = _clock(points, as_of, days_back)
    return collector_lifetime(points, swaps, machines, as_of, days_back)


COLLECTOR_LIFETIME_SQL = f"""
WITH clock0 AS (SELECT date_trunc('day', max(timezone('UTC', ts))) + INTERVAL 1 DAY AS as_of FROM signal_points),
clock AS (SELECT as_of, 60 AS days_back FROM clock0), {_intervals_sql()},
u AS ({USABLE}),
pc AS (SELECT * FROM u WHERE signal = 'Collector._PulseCount'),
p AS (SELECT u.*, CASE WHEN signal LIKE 'VDR_HEATER.%' THEN 'heater' ELSE 'kpi' END AS pair,
             CASE WHEN signal IN ('VDR_HEATER.TCbot', 'KPI.HTVB_Bot_Temperature_VALUE') THEN 'bot' ELSE 'top' END AS role
      FROM u, clock WHERE signal IN ('VDR_HEATER.TCbot', 'VDR_HEATER.TCtop', 'KPI.HTVB_Bot_Temperature_VALUE', 'KPI.HTVB_Top_Temperature_VALUE')
        AND ts <= clock.as_of),
lv AS (SELECT b.machine, b.ts, 100 - 0.662 * (b.value - t.value) AS level
       FROM p b JOIN p t ON b.machine = t.machine AND b.pair = t.pair AND b.ts = t.ts AND b.role = 'bot' AND t.role = 'top'
       WHERE b.value > 547.15 AND b.value < 549.15),
pg AS (SELECT iv.machine, iv.seq, CASE WHEN count(*) >= 2 THEN (arg_max(value, ts) - arg_min(value, ts)) * 1e-9 END AS pulses_gp
       FROM iv JOIN pc ON pc.machine = iv.machine AND pc.ts BETWEEN iv.start_ts AND iv.end_ts GROUP BY ALL),
ml AS (SELECT iv.machine, iv.seq, max(level) AS max_level
       FROM iv JOIN lv ON lv.machine = iv.machine AND lv.ts BETWEEN iv.start_ts AND iv.end_ts GROUP BY ALL)
SELECT iv.machine, iv.seq, iv.collector, (epoch_us(end_ts) - epoch_us(start_ts)) / 3.6e9 AS hours, pulses_gp, max_level
FROM iv LEFT JOIN pg USING (machine, seq) LEFT JOIN ml USING (machine, seq)
"""


# ---------------------------------------------------------------- the whole job

def bucket_fill_rate(points: DataFrame, swaps: DataFrame, machines: DataFrame, as_of, days_back: int = 5) -> DataFrame:
    """The fill-rate job for all machines not of version S1, as the store rows it publishes.

    Per collector interval: the fill level inside the interval, its 24-hour medians and those of
    the pulse counts, interpolated at the times of the levels first, on the interval's own anchor
    grid (counted back from the interval end, four per whole day), the pulse medians interpolated
    onto the level medians, and the trailing fill rates.  Every stage reads the whole interval; only intervals with level data after the
    level horizon are processed, and each stage saves only its horizon: level after
    ``as_of - (days_back + 1)``, medians after ``as_of - (days_back + 2)``, rates after
    ``as_of - (days_back + 1)`` days, never before the interval start.  Names carry the
    machine's ``s<source_nr>.`` prefix.

    The intervals (one row per collector) and the interval levels are materialised once, since
    every later stage reads them; the point side of each interval join is never shuffled.
    """
    fr = broadcast_if_small(fill_rate_machines(machines))
    intervals = materialize(collector_intervals(swaps, machines, as_of, days_back).join(
        fr.select(F.col("machine_nr").alias("machine"), "source_nr"), "machine"
    ).select("machine", "seq", "start_ts", "end_ts", "source_nr"))
    # no stage needs a point from before the first interval
    earliest = F.lit(intervals.agg(F.min("start_ts")).first()[0]).cast("timestamp")
    level_horizon = F.greatest(lit_ts(as_of) - F.make_interval(days=F.lit(days_back + 1)), F.col("start_ts"))
    levels = materialize(interval_join(fill_level(points, as_of, None, earliest).select("machine", "ts", "level"), intervals).select(
        "machine", "seq", "ts", "level", (F.col("ts") > level_horizon).alias("fresh")))
    active = broadcast_if_small(levels.where("fresh").select("machine", "seq").distinct())
    iv = intervals.join(active, ["machine", "seq"], "left_semi")
    # anchors of an interval: back from floor6h(end), 4 per whole day of the interval
    end_us = F.floor(F.unix_micros("end_ts") / G_US) * G_US
    whole_days = F.floor((F.unix_micros("end_ts") - F.unix_micros("start_ts")) / DAY_US)
    grid = broadcast_if_small(iv.select("machine", "seq", end_us.alias("_last"), (end_us - (whole_days * 4 - 1) * G_US).alias("_first"))
                              .where(whole_days >= 1))
    pulse_pts = usable(store_view(points.where((F.col("signal") == PULSE_COUNT) & F.col("ts").between(earliest, lit_ts(as_of)))))
    pulses = interval_join(pulse_pts.select("machine", "ts", "value"), iv.select("machine", "seq", "start_ts", "end_ts")).select(
        "machine", "seq", "ts", "value")

    def medians(df):
        keys = ["machine", "seq"]
        found = rolling_median(df.join(grid, keys), [*keys, "_first", "_last"], F.col("_first"), F.col("_last"))
        return found.select(*keys, F.col("anchor").alias("ts"), F.col("median").alias("value"))

    # one row per anchor; both are saved and then joined for the rates
    level_med = materialize(medians(levels.select("machine", "seq", "ts", F.col("level").alias("value"))))
    pulse_med = materialize(medians(pulse_counts_at_levels(levels, pulses, ["machine", "seq"])))
    interp = interpolate_onto(level_med, pulse_med, ["machine", "seq"])
    rates = trailing_fill_rate(interp, ["machine", "seq"])
    names = intervals.select("machine", "seq", "start_ts", F.concat(F.lit("s"), F.col("source_nr"), F.lit(".")).alias("_prefix"))
    stages = [
        levels.where("fresh").select("machine", "seq", "ts", F.col("level").alias("value"),
                                     F.lit(FILL_LEVEL_SIGNAL).alias("_name"), F.lit(days_back + 1).alias("_days")),
        level_med.select("*", F.lit(FILL_LEVEL_MEDIAN_SIGNAL).alias("_name"), F.lit(days_back + 2).alias("_days")),
        pulse_med.select("*", F.lit(PULSE_MEDIAN_SIGNAL).alias("_name"), F.lit(days_back + 2).alias("_days")),
        rates.where(F.col("fill_rate").isNotNull()).select(
            "machine", "seq", "ts", F.col("fill_rate").alias("value"),
            F.concat(F.lit("VDR_BUCKET._FillRate_"), F.col("gp_window").cast("string"), F.lit("Gp")).alias("_name"),
            F.lit(days_back + 1).alias("_days")),
    ]
    out = stages[0]
    for stage in stages[1:]:
        out = out.unionByName(stage)
    # each stage saves after its horizon, never before the interval start; one join attaches the
    # interval start and the name prefix
    horizon = F.greatest(lit_ts(as_of) - F.make_interval(days=F.col("_days")), F.col("start_ts"))
    return out.join(broadcast_if_small(names), ["machine", "seq"]).where(F.col("ts") > horizon).select(
        "machine", F.concat("_prefix", "_name").alias("signal"), "ts", "value")


def run_bucket_fill_rate(spark: SparkSession, base: str, as_of=None, days_back: int | None = None,
                         only: list[str] | None = None, store_path: str | None = None) -> DataFrame:
    """Run the fill-rate job, for all machines or ``only`` some.

    With ``store_path`` the published rows are also written to that store: fill levels only where it has none at that
    time, medians and rates replacing those of earlier runs.
    """
    points, swaps, machines = _load(spark, base, "signal_points", "swap_events", "machines")
    as_of, days_back = _clock(points, as_of, days_back)
    if only is not None:
        points, swaps = (df.where(F.col("machine").isin(only)) for df in (points, swaps))
        machines = machines.where(F.col("machine_nr").isin(only))
    rows = bucket_fill_rate(points, swaps, machines, as_of, days_back)
    if store_path:
        rows = materialize(rows)
        level = F.col("signal").endswith(FILL_LEVEL_SIGNAL)
        append_new_points(rows.where(level), store_path)
        write_points(rows.where(~level), store_path)
    return rows
