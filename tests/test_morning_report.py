import datetime as dt

import pytest

from fleetlens.operators.upsert import latest_version
from fleetlens.plans import bucket_forecast
from fleetlens.plans import morning_report as M
from fleetlens.plans.bucket_forecast import run_bucket_full_forecast, run_fill_rate_diagnosis
from fleetlens.sources.tables import read_all_points, read_table
from tests.oracle import assert_same, duckdb_rows


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_signal_activity_against_sql(spark, request, which):
    base = request.getfixturevalue(which)
    assert_same(M.signal_activity(read_all_points(spark, base), M.AS_OF), base, M.SIGNAL_ACTIVITY_SQL)


def test_activity_needs_no_points_before_those_known(spark, monkeypatch):
    """With known times the result is the same, from fewer points; a later write without a value hides a point."""
    def at(month, day):
        return dt.datetime(2018, month, day)

    rows = [("m", "a", at(4, 11), 1.0, 1), ("m", "a", at(4, 11), 1.0, 1), ("m", "b", at(4, 9), 1.0, 1), ("m", "b", at(3, 2), 1.0, 1),
            ("m", "c", at(3, 2), 1.0, 1), ("old", "a", at(3, 5), 1.0, 1), ("old", "a", at(3, 7), 1.0, 1), ("old", "a", at(3, 7), None, 2),
            ("old", "b", at(3, 1), 1.0, 1), ("new", "a", at(3, 1), 1.0, 1), ("new", "a", at(4, 20), 1.0, 1), (None, "a", at(3, 1), 1.0, 1)]
    points = spark.createDataFrame([(*row[:4], at(5, row[4])) for row in rows],
                                   "machine string, signal string, ts timestamp, value double, written_at timestamp")
    seen = spark.createDataFrame([("m", at(4, 11)), ("old", at(3, 5))], "machine string, ts timestamp")
    viewed, view = [], M.store_view
    monkeypatch.setattr(M, "store_view", lambda points: viewed.append(points.count()) or view(points))
    results = [sorted(M.signal_activity(points, M.AS_OF, *known).collect(), key=str) for known in ((), (seen,))]
    assert results[0] == results[1]
    assert {tuple(r) for r in results[1]} == {("m", at(4, 11), 2), ("old", at(3, 5), 0), ("new", at(3, 1), 0), (None, at(3, 1), 0)}
    assert viewed == [11, 8]


def test_report_has_every_machine_once(spark, sf01, scratch):
    rows = {r.machine: r for r in M.run_fleet_morning_report(spark, sf01, table_root=scratch).collect()}
    machines = {r.machine_nr: r.source_nr for r in read_table(spark, sf01, "machines").collect()}
    assert rows.keys() == machines.keys() and latest_version(spark, scratch).count() == len(rows)
    status = {r.machine: r.status for r in run_fill_rate_diagnosis(spark, sf01).collect()}
    left = {r.machine: r.days_left for r in run_bucket_full_forecast(spark, sf01).collect()}
    # files of the source that some rule selects and the target lacks
    missing = duckdb_rows(sf01, r"""
        SELECT split_part(path, '/', 1) AS machine, count(DISTINCT path) AS n FROM file_listing f, file_handlers h
        WHERE area = 'source' AND path NOT IN (SELECT path FROM file_listing WHERE area = 'target')
          AND regexp_matches(split_part(path, '/', -1), h.file_regex)
          AND list_contains(h.directories, regexp_extract(path, '^[^/]+/\d{4}/\d{6}/(.+)/[^/]+$', 1)) GROUP BY ALL""")
    missing = {r["machine"]: r["n"] for r in missing}
    for machine, row in rows.items():
        assert (row.fill_status, row.days_left) == (status.get(machine), left.get(machine))
        assert row.n_missing_files == missing.get(machine, 0)
    assert sum(r.n_old_batches for r in rows.values()) > 0 and sum(r.n_silent for r in rows.values()) > 0


def test_report_computes_each_median_series_once(spark, sf001, monkeypatch):
    series = []
    rolling_median = bucket_forecast.rolling_median
    monkeypatch.setattr(bucket_forecast, "rolling_median", lambda *args: series.append(args) or rolling_median(*args))
    assert M.run_fleet_morning_report(spark, sf001).count() == read_table(spark, sf001, "machines").count()
    assert len(series) == 2  # fill levels and pulse counts
