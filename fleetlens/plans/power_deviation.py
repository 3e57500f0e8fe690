"""Hourly deviation of each RF channel's power from what its stored sensitivity predicts.

A channel's power is its sensitivity times the average of its DLPA.  A channel that fails leaves this line within hours,
long before the next sensitivities are fitted and their variation is known.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetlens.plans.sensitivities import channels_with_averages, sensitivities_in_store
from fleetlens.session import use_utc
from fleetlens.sources.tables import read_all_points, read_table


def channel_power_deviation(points: DataFrame, history: DataFrame) -> DataFrame:
    """Median power of every channel and UTC hour beside the median that its latest sensitivity predicts.

    ``history`` is a signal store with sensitivities.  A reading takes the last one at or before its time, however old;
    readings before the first, or without an average of their DLPA, are left out.  ``deviation_pct`` is NULL where
    nothing is expected.

    Readings and sensitivities meet in their hour, and only the last sensitivity of each hour is carried on to later
    ones, so the window over a channel's whole history orders hours instead of readings.
    """
    hour = F.date_trunc("hour", "ts").alias("hour")
    readings = channels_with_averages(points).where("x is not null").select("machine", "signal", "ts", "y", "x")
    known = sensitivities_in_store(history).withColumnRenamed("anchor", "ts")
    hours = readings.unionByName(known, allowMissingColumns=True).groupBy("machine", "signal", hour).agg(
        F.collect_list(F.when(F.col("sens").isNull(), F.struct("ts", "y", "x"))).alias("readings"),
        F.array_sort(F.collect_list(F.when(F.col("sens").isNotNull(), F.struct("ts", "sens")))).alias("changes"),
    )
    earlier = Window.partitionBy("machine", "signal").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    last = F.try_element_at("changes", F.lit(-1))["sens"]
    carried = hours.withColumn("carried", F.last(last, ignorenulls=True).over(earlier))
    each = carried.select("machine", "signal", "hour", "changes", "carried", F.explode("readings").alias("r"))
    in_hour = F.try_element_at(F.filter("changes", lambda c: c["ts"] <= F.col("r.ts")), F.lit(-1))["sens"]
    expected = each.select("machine", "signal", "hour", "r.y", (F.col("r.x") * F.coalesce(in_hour, "carried")).alias("e"))
    medians = expected.where("e is not null").groupBy("machine", "signal", "hour").agg(
        F.count("*").alias("n"), F.median("y").alias("power"), F.median("e").alias("expected"))
    deviation = F.when(F.col("expected") != 0, (F.col("power") - F.col("expected")) / F.col("expected") * 100)
    return medians.withColumn("deviation_pct", deviation)


def run_channel_power_deviation(spark: SparkSession, base: str) -> DataFrame:
    use_utc(spark)
    return channel_power_deviation(read_all_points(spark, base), read_table(spark, base, "sensitivity_history"))


CHANNEL_POWER_DEVIATION_SQL = """
WITH store AS (SELECT * FROM signal_points UNION ALL BY NAME SELECT * FROM dense_points
               UNION ALL BY NAME SELECT * FROM sensitivity_history),
v AS (SELECT machine, signal, ts, value, regexp_extract(signal, 'DLPA([0-2])_', 1) AS pa FROM store
      WHERE signal LIKE 'DL_RF_SENSORS.%'
      QUALIFY row_number() OVER (PARTITION BY machine, signal, ts ORDER BY written_at DESC, value DESC NULLS LAST) = 1),
u AS (SELECT * FROM v WHERE value IS NOT NULL AND NOT isnan(value)),
s AS (SELECT machine, replace(signal, 'REFLECT_PWR_Sens{', 'REFLECT_PWR{') AS signal, ts, value FROM u
      WHERE contains(signal, 'REFLECT_PWR_Sens{')),
pairs AS (SELECT c.machine, c.signal, c.ts, c.value AS power, a.value AS average
          FROM u c JOIN u a ON a.machine = c.machine AND a.ts = c.ts AND a.pa = c.pa
          WHERE contains(c.signal, '_MODX_REFLECT_PWR{') AND a.signal = 'DL_RF_SENSORS.DLPA' || c.pa || '_REFLECT_PWR_AVERAGE'),
r AS (SELECT p.*, p.average * s.value AS predicted
      FROM pairs p ASOF JOIN s ON s.machine = p.machine AND s.signal = p.signal AND p.ts >= s.ts),
h AS (SELECT machine, signal, date_trunc('hour', timezone('UTC', ts)) AS hour, count(*) AS n,
             median(power) AS power, median(predicted) AS expected FROM r GROUP BY ALL)
SELECT *, CASE WHEN expected <> 0 THEN (power - expected) / expected * 100 END AS deviation_pct FROM h
"""
