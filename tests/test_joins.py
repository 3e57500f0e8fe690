"""Interval join: the broadcast plan and the per-day shuffle plan give the same rows."""

import datetime as dt

from fleetlens.operators.joins import broadcast_if_small, interval_join


def test_interval_join_plans_agree(spark):
    t0 = dt.datetime(2018, 3, 1)
    points = spark.createDataFrame(
        [("m1", t0 + dt.timedelta(hours=h), float(h)) for h in range(0, 24 * 5, 5)]
        + [("m2", t0 + dt.timedelta(days=2), 7.0), ("m3", t0, 1.0)],
        "machine string, ts timestamp, value double",
    )
    intervals = spark.createDataFrame(
        [
            ("m1", 1, dt.datetime(1970, 1, 1), t0 + dt.timedelta(days=1)),  # open from the epoch
            ("m1", 2, t0 + dt.timedelta(days=1), t0 + dt.timedelta(days=3, hours=1)),  # shares an end point
            ("m1", 3, t0 + dt.timedelta(days=30), t0 + dt.timedelta(days=40)),  # after every point
            ("m2", 1, t0 + dt.timedelta(days=2), t0 + dt.timedelta(days=2)),  # a single instant
            ("m4", 1, t0, t0 + dt.timedelta(days=9)),  # a machine without points
        ],
        "machine string, seq int, start_ts timestamp, end_ts timestamp",
    )
    cols = ["machine", "seq", "ts", "value"]
    small = sorted(interval_join(points, intervals).select(*cols).collect())
    spread = sorted(interval_join(points, intervals, max_broadcast_rows=0).select(*cols).collect())
    brute = sorted(
        (p["machine"], i["seq"], p["ts"], p["value"])
        for p in points.collect() for i in intervals.collect()
        if p["machine"] == i["machine"] and i["start_ts"] <= p["ts"] <= i["end_ts"]
    )
    assert [tuple(r) for r in small] == [tuple(r) for r in spread] == brute
    empty = points.where("value < 0")
    assert interval_join(empty, intervals, max_broadcast_rows=0).count() == 0


def test_broadcast_only_below_the_row_limit(spark):
    df = spark.range(10)
    hinted = broadcast_if_small(df, max_rows=10)
    plain = broadcast_if_small(df, max_rows=9)
    assert "broadcast" in hinted._jdf.queryExecution().analyzed().toString().lower()
    assert "broadcast" not in plain._jdf.queryExecution().analyzed().toString().lower()
