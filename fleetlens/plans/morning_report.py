"""What needs attention today, one row per machine of the fleet."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.functions.timegrid import lit_ts
from fleetlens.operators.joins import broadcast_if_small
from fleetlens.operators.lineage import materialize
from fleetlens.operators.store import store_view, usable
from fleetlens.operators.upsert import write_version
from fleetlens.plans.bucket_forecast import AS_OF, DAYS_BACK, diagnosis_and_forecast
from fleetlens.plans.intake import run_file_intake_manifest
from fleetlens.plans.retention import run_data_age_check
from fleetlens.session import use_utc
from fleetlens.sources.tables import read_all_points, read_table

#: A signal counts as silent if it had points in the week before the last day, but none on that day.
SILENT_AFTER, SEEN_WITHIN = "interval 1 day", "interval 8 days"


def signal_activity(points: DataFrame, as_of, seen: DataFrame | None = None) -> DataFrame:
    """Per machine, the latest point up to ``as_of`` (``last_ts``) and the number of signals fallen silent.

    ``seen`` may name a time ``ts`` up to ``as_of`` at which a machine is known to have a usable point.  Points that are
    older than both that time and the week in question change nothing, so they are left out before the shuffle.
    """
    points = points.where(F.col("ts") <= lit_ts(as_of))
    if seen is not None:
        known = broadcast_if_small(seen.select("machine", F.col("ts").alias("_seen")))
        needed = F.col("_seen").isNull() | (F.col("ts") >= F.least("_seen", lit_ts(as_of) - F.expr(SEEN_WITHIN)))
        points = points.join(known, "machine", "left").where(needed).drop("_seen")
    last = usable(store_view(points)).groupBy("machine", "signal").agg(F.max("ts").alias("ts"))
    silent = (F.col("ts") > lit_ts(as_of) - F.expr(SEEN_WITHIN)) & (F.col("ts") <= lit_ts(as_of) - F.expr(SILENT_AFTER))
    return last.groupBy("machine").agg(F.max("ts").alias("last_ts"), F.count_if(silent).alias("n_silent"))


def run_fleet_morning_report(spark: SparkSession, base: str, as_of=AS_OF, days_back: int = DAYS_BACK,
                             table_root: str | None = None) -> DataFrame:
    """Signals, collector bucket, written batches and files of every machine; machines without data have counts of 0.

    With ``table_root`` the report is also written as the next version of the table there.
    """
    use_utc(spark)
    machines = read_table(spark, base, "machines").select(F.col("machine_nr").alias("machine"), F.concat(F.lit("s"), "source_nr").alias("database"))
    old = run_data_age_check(spark, base, as_of).where("status = 'warn'").groupBy("database").agg(F.count("*").alias("n_old_batches"))
    missing = run_file_intake_manifest(spark, base).groupBy("machine").agg(F.count_distinct("path").alias("n_missing_files"))
    points, swaps = read_all_points(spark, base), read_table(spark, base, "swap_events")
    status, forecast, seen = diagnosis_and_forecast(points, swaps, read_table(spark, base, "machines"), as_of, days_back)
    report = machines.join(old, "database", "left")
    for part in (signal_activity(points, as_of, materialize(seen)), status.select("machine", F.col("status").alias("fill_status")),
                 forecast.select("machine", "days_left"), missing):
        report = report.join(part, "machine", "left")
    count = lambda name: F.coalesce(name, F.lit(0)).alias(name)
    report = report.select("machine", "last_ts", count("n_silent"), "fill_status", "days_left", count("n_old_batches"), count("n_missing_files"))
    if table_root:
        write_version(report, table_root)
    return report


SIGNAL_ACTIVITY_SQL = """
WITH v AS (SELECT machine, signal, timezone('UTC', ts) AS ts, value FROM (FROM signal_points UNION ALL BY NAME FROM dense_points)
           WHERE ts <= TIMESTAMPTZ '2018-04-12 00:00:00+00'
           QUALIFY row_number() OVER (PARTITION BY machine, signal, ts ORDER BY written_at DESC, value DESC NULLS LAST) = 1),
l AS (SELECT machine, signal, max(ts) AS ts FROM v WHERE value IS NOT NULL AND NOT isnan(value) GROUP BY ALL)
SELECT machine, max(ts) AS last_ts, count(*) FILTER (ts > TIMESTAMP '2018-04-04' AND ts <= TIMESTAMP '2018-04-11') AS n_silent FROM l GROUP BY machine
"""
