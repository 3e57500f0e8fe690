"""Forecast of full buckets and drift of sensitivities against reference queries and built rows."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from fleetlens.operators.store import append_new_points, read_store
from fleetlens.plans import bucket_forecast as B
from fleetlens.sources.tables import read_all_points


def test_counts_between_days(spark):
    def at(day, hour):
        return dt.datetime(2018, 3, day, hour)

    pulses = spark.createDataFrame([("m", at(2, 0), 100.0), ("m", at(4, 0), 300.0), ("x", at(2, 0), 1.0)],
                                   "machine string, ts timestamp, value double")
    levels = spark.createDataFrame([("m", at(1, 0)), ("m", at(3, 0)), ("m", at(3, 0)), ("m", at(9, 0)), ("y", at(1, 0))],
                                   "machine string, ts timestamp")
    got = {(r.machine, r.ts.day): r.value for r in B.pulse_counts_at_levels(levels, pulses).collect()}
    assert got == {("m", 2): 100.0, ("m", 3): 200.0, ("m", 4): 300.0, ("m", 9): 300.0}


def test_medians_come_from_series_read_once(spark, sf001):
    medians = B.level_and_pulses(read_all_points(spark, sf001), B.AS_OF, B.DAYS_BACK)
    assert "parquet" not in medians._jdf.queryExecution().optimizedPlan().toString()


def test_saving_twice_adds_no_levels(spark, sf001, scratch):
    path = f"{scratch}/store"
    for _ in range(2):
        B.run_fill_level_medians(spark, sf001, store_path=path)
    levels = read_store(spark, path).where(F.col("signal").endswith(B.FILL_LEVEL_SIGNAL))
    assert levels.count() == levels.select("machine", "signal", "ts").distinct().count() > 0


def test_store_keeps_text_and_existing_points(spark, scratch):
    path, at = f"{scratch}/store", dt.datetime(2018, 3, 1)
    schema = "machine string, signal string, ts timestamp, value double"
    append_new_points(spark.createDataFrame([("0042", "a", at, 1.0)], schema), path)
    append_new_points(spark.createDataFrame([("0042", "a", at, 2.0), ("0042", "b", at, 3.0)], schema), path)
    assert {(r.machine, r.signal, r.value) for r in read_store(spark, path).collect()} == {("0042", "a", 1.0), ("0042", "b", 3.0)}
