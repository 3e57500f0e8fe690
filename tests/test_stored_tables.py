"""Versioned tables and the signal store: repeated, interrupted and failing writes."""

import datetime as dt
import os

import pytest

from fleetlens.operators.store import read_store, write_points
from fleetlens.operators.upsert import latest_version, published_tables, read_buckets, upsert_buckets, write_version
from fleetlens.plans import facts


def test_second_write_adds_a_version(spark, scratch):
    root = scratch + "/t"
    assert latest_version(spark, root) is None
    assert write_version(spark.range(3), root) == 1
    assert write_version(spark.range(5), root) == 2
    assert latest_version(spark, root).count() == 5


def test_interrupted_write_is_not_read_and_can_be_repeated(spark, scratch):
    root = scratch + "/t"
    write_version(spark.range(3), root)
    # made up for the test: data of a write that stopped before it was published
    spark.range(9).write.parquet(root + "/data/stopped")
    assert latest_version(spark, root).count() == 3
    assert write_version(spark.range(4), root) == 2
    assert latest_version(spark, root).count() == 4


def test_read_errors_are_raised(spark, scratch):
    root = scratch + "/t"
    os.makedirs(root + "/published")
    # made up for the test: a damaged log entry
    with open(root + "/published/part-0.parquet", "w") as file:
        file.write("damaged")
    with pytest.raises(Exception):
        latest_version(spark, root)


def test_store_keeps_leading_zeros_of_machines(spark, scratch):
    rows = [("0042", "a", dt.datetime(2018, 3, 1), 1.5)]
    write_points(spark.createDataFrame(rows, "machine string, signal string, ts timestamp, value double"), scratch + "/s")
    assert [(r.machine, r.value) for r in read_store(spark, scratch + "/s").collect()] == [("0042", 1.5)]


def test_handlers_keep_each_others_cursors_and_errors_count_once(spark, sf001, scratch):
    until = dt.datetime(2018, 4, 10)
    facts.ingest_run(spark, sf001, scratch, "laser", until, 60)
    laser = {r.signal_id: r.last_ts for r in published_tables(spark, scratch + "/state")["cursor"].collect()}
    first = {(r.handler, r.day): (r.n_loaded, r.n_errors) for r in published_tables(spark, scratch + "/state")["ingest_stats"].collect()}
    facts.ingest_run(spark, sf001, scratch, "cooling", until, 60)
    facts.ingest_run(spark, sf001, scratch, "laser", until, 60)
    both = {r.signal_id: r.last_ts for r in published_tables(spark, scratch + "/state")["cursor"].collect()}
    assert laser and laser.items() <= both.items() and len(both) > len(laser)
    again = {(r.handler, r.day): (r.n_loaded, r.n_errors) for r in published_tables(spark, scratch + "/state")["ingest_stats"].collect()}
    assert first.items() <= again.items()
    bad = published_tables(spark, scratch + "/state")["quarantine"].where("handler = 'laser'")
    assert sum(r.copies for r in bad.collect()) == sum(n for _, n in first.values())


def test_upsert_rewrites_only_the_buckets_that_change(spark, scratch):
    schema = "k string, n long, v double"
    rows = {("a" * (i % 3), i): float(i) for i in range(200)} | {(None, 5): 1.0, ("x", None): None}
    frame = lambda d: spark.createDataFrame([(*k, v) for k, v in d.items()], schema)
    held = lambda: {(r.k, r.n): r.v for r in read_buckets(spark, scratch).collect()}
    assert read_buckets(spark, scratch) is None
    assert len(upsert_buckets(frame(rows), scratch, ["k", "n"], buckets=8)) == 8 and held() == rows
    before = set(read_buckets(spark, scratch).inputFiles())
    # one key changes, and the whole table is delivered again
    rows[None, 5] = 2.0
    assert len(upsert_buckets(frame(rows), scratch, ["k", "n"])) == 1 and held() == rows
    assert len(before - set(read_buckets(spark, scratch).inputFiles())) == 1
    assert upsert_buckets(frame(rows), scratch, ["k", "n"]) == []
    rows["new", 1] = 3.0
    assert len(upsert_buckets(frame({("new", 1): 3.0}), scratch, ["k", "n"])) == 1 and held() == rows
    assert read_buckets(spark, scratch).count() == len(rows)
