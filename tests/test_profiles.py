import re

import pytest

from fleetlens.operators import compaction, store
from fleetlens.plans import profiles as P
from tests.oracle import assert_same

CASES = [
    ("signal_store_view", P.run_signal_store_view, P.SIGNAL_STORE_VIEW_SQL),
    ("hourly_mean", P.run_hourly_mean, P.HOURLY_MEAN_SQL),
    ("signal_daily_stats", P.run_signal_daily_stats, P.SIGNAL_DAILY_STATS_SQL),
    ("signal_quality_report", P.run_signal_quality_report, P.SIGNAL_QUALITY_REPORT_SQL),
    ("late_arrivals", P.run_late_arrivals, P.LATE_ARRIVALS_SQL),
    ("signal_gaps", P.run_signal_gaps, P.SIGNAL_GAPS_SQL),
    ("pulse_counter_resets", P.run_pulse_counter_resets, P.PULSE_COUNTER_RESETS_SQL),
    ("machine_signal_inventory", P.run_machine_signal_inventory, P.MACHINE_SIGNAL_INVENTORY_SQL),
    ("temperature_band_share", P.run_temperature_band_share, P.TEMPERATURE_BAND_SHARE_SQL),
    ("signal_range_read", P.run_signal_range_read, P.SIGNAL_RANGE_READ_SQL),
    ("signal_pivot_wide", P.run_signal_pivot_wide, P.SIGNAL_PIVOT_WIDE_SQL),
]


@pytest.mark.parametrize("name,run,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_against_sql(spark, request, which, name, run, sql):
    base = request.getfixturevalue(which)
    assert_same(run(spark, base), base, sql)


@pytest.mark.parametrize("n,parts", [(0, 1), (95, 10), (200, 20)])
def test_partitions_follow_the_number_of_points(spark, monkeypatch, n, parts):
    monkeypatch.setattr(store, "ROWS_PER_TASK", 10)
    points = spark.range(n).selectExpr(
        "'m' AS machine", "'a' AS signal", "timestamp_seconds(id * 3600) AS ts", "1D AS value", "timestamp_seconds(0) AS written_at"
    )
    dealt = [store.store_view(points, partition=["machine", "ts"]), P.current_by_day(points), P.signal_quality_report(points),
             compaction.lost_rows(points)]
    for df in dealt:
        plan = df._jdf.queryExecution().analyzed().toString()
        assert re.findall(r"RepartitionByExpression .*\], (\d+)", plan) == [str(parts)]
    assert dealt[0].count() == n
