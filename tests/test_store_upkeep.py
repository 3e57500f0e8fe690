"""Upkeep of the signal store and of medians stored from it."""

import datetime as dt

import pytest

from fleetlens.operators import compaction as C
from fleetlens.operators.store import store_view
from fleetlens.operators.upsert import publish_tables, published_tables
from fleetlens.plans import late_medians as L
from fleetlens.sources.tables import read_all_points
from tests.oracle import assert_same


def rows(df):
    return sorted(map(str, df.collect()))


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_lost_rows_against_sql(spark, request, which):
    base = request.getfixturevalue(which)
    assert_same(C.lost_rows(read_all_points(spark, base)), base, C.LOST_ROWS_SQL)


def test_compaction_keeps_the_store_view(spark, odd, scratch, monkeypatch):
    points = read_all_points(spark, odd)
    assert C.read_points(spark, scratch).count() == 0
    C.append_points(points.where("written_at < '2018-03-20'"), scratch)
    C.append_points(points.where("written_at >= '2018-03-20'"), scratch)
    before, view = C.read_points(spark, scratch), rows(store_view(points))
    assert rows(before) == rows(points)
    with monkeypatch.context() as stopped:
        # the rewritten partitions are there, but the run ends before it publishes them
        stopped.setattr(spark, "createDataFrame", lambda *a: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            C.compact_store(spark, scratch)
    assert rows(C.read_points(spark, scratch)) == rows(points)
    lost = C.compact_store(spark, scratch)
    after = C.read_points(spark, scratch)
    assert after.count() == points.count() - sum(r.rows_before - r.rows_after for r in lost.collect()) < points.count()
    assert rows(after) == rows(store_view(after)) == view
    assert rows(before) == rows(points)  # a reader from before still has its files
    assert C.compact_store(spark, scratch).count() == 0
    # a later write to a compacted partition counts, and is compacted in turn
    one = lost.first()
    changed = store_view(points).where((store_view(points).machine == one.machine)).limit(1).collect()[0]
    new = spark.createDataFrame([(changed.machine, changed.signal, changed.ts, -7.5, dt.datetime(2030, 1, 1))], after.schema)
    C.append_points(new, scratch)
    assert [r.replaced for r in C.compact_store(spark, scratch).collect()] == [1]
    assert rows(C.read_points(spark, scratch)) == rows(store_view(points.unionByName(new)))


def test_files_follow_the_points_not_the_partitions(spark, scratch):
    # made-up points: 40 machines on 30 days, two an hour apart each day; one of them is rewritten for the first machine
    t0, late = dt.datetime(2018, 3, 1), dt.datetime(2018, 5, 1)
    points = [(f"m{m:02}", "a", t0 + dt.timedelta(days=d, hours=h), 1.0, t0) for m in range(40) for d in range(30) for h in (0, 1)]
    points += [("m00", "a", t0 + dt.timedelta(days=d), 2.0, late) for d in range(30)]
    C.append_points(spark.createDataFrame(points, C.POINTS), scratch)
    (first,) = C.read_points(spark, scratch).inputFiles()
    assert C.compact_store(spark, scratch).count() == 30
    # only the partitions of the first machine were written again
    (written,) = {f for f in C.read_points(spark, scratch).inputFiles() if "/data/" in f} - {first}
    assert spark.read.parquet(written).groupBy("machine").count().collect() == [("m00", 60)]
    assert C.read_points(spark, scratch).count() == 2400


def test_compaction_rewrites_from_files_with_lost_rows(spark, scratch, monkeypatch):
    """The other files are not opened for it, and finding the lost rows takes no count of its own."""
    at = dt.datetime(2018, 3, 1)
    for machine, copies in ((None, 1), ("m", 2), ("x", 1)):
        C.append_points(spark.createDataFrame([(machine, "a", at, None, at)] * copies, C.POINTS), scratch)
    files = {r.machine: r.file for r in C._stored(spark, scratch).collect()}
    rewritten, in_files, lost_rows, given = [], C._in_files, C.lost_rows, []
    monkeypatch.setattr(C, "_in_files", lambda points, n: rewritten.append(points) or in_files(points, n))
    monkeypatch.setattr(C, "lost_rows", lambda points, *n: given.extend(n) or lost_rows(points, *n))
    assert [(r.machine, r.repeats, r.rows_after) for r in C.compact_store(spark, scratch).collect()] == [("m", 1, 1)]
    plan = rewritten[0]._jdf.queryExecution().optimizedPlan().toString()
    left_out = {machine for machine, file in files.items() if file in plan}
    assert left_out == {None, "x"} and given == [4]
    assert sorted(map(str, (r.machine for r in C.read_points(spark, scratch).collect()))) == ["None", "m", "x"]


def test_files_without_a_current_row_are_not_read(spark, scratch):
    t0 = dt.datetime(2018, 3, 1)
    point = spark.createDataFrame([("m", "a", t0, 1.0, t0)] * 3, C.POINTS)
    C.append_points(point, scratch)
    C.compact_store(spark, scratch)
    held = C._stored(spark, scratch).select("file").distinct().collect()
    log = spark.read.parquet(f"{scratch}/published").orderBy("version").collect()
    assert len(held) == 1 and [r.emptied and len(r.emptied) for r in log] == [None, 1] and held[0].file not in log[1].emptied


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_changed_medians_against_sql(spark, request, which):
    base = request.getfixturevalue(which)
    assert_same(L.run_late_median_refresh(spark, base), base, L.LATE_MEDIANS_SQL)


def test_refreshed_medians_equal_those_of_a_full_run(spark, scratch):
    # made-up signals sampled every half hour; some points are late, rewritten or taken back
    t0, early, late = dt.datetime(2018, 3, 1), dt.datetime(2018, 3, 4), dt.datetime(2018, 3, 9)
    points = []
    for signal in ("a", "b", "c"):
        for i in range(144):
            ts = t0 + dt.timedelta(minutes=30 * i)
            points.append(("m", signal, ts, float(i * 7 % 31), late if signal == "b" and i % 5 == 0 else early))
    points += [("m", "a", t0 + dt.timedelta(minutes=30 * i), float("nan"), late) for i in range(40, 60)]
    points += [("m", "c", t0 + dt.timedelta(minutes=30 * 70), 3.0, late)]
    df = spark.createDataFrame(points, "machine string, signal string, ts timestamp, value double, written_at timestamp")

    def medians(rows):
        """All medians: with nothing written before, every window is new."""
        moved = rows.withColumn("written_at", rows.written_at + dt.timedelta(days=3000))
        return L.changed_medians(moved, early).selectExpr("machine", "signal", "anchor", "new_median as median").where("median is not null")

    first = medians(df.where(df.written_at <= early))
    publish_tables(spark, scratch, {"medians": first})
    df.write.parquet(f"{scratch}/in/signal_points.parquet")
    df.limit(0).write.parquet(f"{scratch}/in/dense_points.parquet")
    for _ in range(2):
        changes = L.run_late_median_refresh(spark, f"{scratch}/in", early, scratch)
        stored = published_tables(spark, scratch)["medians"]
        assert rows(stored) == rows(medians(df)) != rows(first)
    assert 0 < changes.count() < first.count()
