import datetime as dt

import pytest

from fleetlens.plans import power_deviation as PD
from tests.oracle import assert_close

POINTS = "machine string, signal string, ts timestamp, value double, written_at timestamp"


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_against_sql(spark, request, which):
    base = request.getfixturevalue(which)
    found = PD.run_channel_power_deviation(spark, base)
    assert assert_close(found, base, PD.CHANNEL_POWER_DEVIATION_SQL, ["machine", "signal", "hour"]) > 0


def test_a_reading_takes_the_last_sensitivity_before_it(spark):
    """Made-up channel: no sensitivity before 10:20, 2 from then on, 0 from 13:00 on."""
    at = lambda hour, minute=0: dt.datetime(2018, 3, 1, hour, minute)
    channel = "DL_RF_SENSORS.DLPA1_RFGEN1_MODX_REFLECT_PWR{}{{module=1A}}"
    stored = [("m", channel.format("_Sens"), at(10, 20), 2.0, at(11)), ("m", channel.format("_Sens"), at(13), 0.0, at(14)),
              ("m", channel.format("_Sens_VAR"), at(9), 7.0, at(11)), ("m", channel.format("_Sens"), at(12), None, at(12))]
    readings = [(at(10, 0), 50.0), (at(10, 20), 20.0), (at(10, 40), 24.0), (at(12, 30), 10.0), (at(13, 0), 5.0)]
    points = [("m", channel.format(""), ts, value, ts) for ts, value in readings]
    points += [("m", "DL_RF_SENSORS.DLPA1_REFLECT_PWR_AVERAGE", ts, 10.0, ts) for ts, _ in readings]
    points.append(("m", channel.format(""), at(12, 40), 99.0, at(13)))  # no average at its time
    frames = [spark.createDataFrame(rows, POINTS) for rows in (points, stored)]
    rows = PD.channel_power_deviation(*frames).orderBy("hour").collect()
    assert [tuple(r)[2:] for r in rows] == [(at(10), 2, 22.0, 20.0, 10.0), (at(12), 1, 10.0, 20.0, -50.0), (at(13), 1, 5.0, 0.0, None)]
    empty = [f.limit(0) for f in frames]
    assert PD.channel_power_deviation(frames[0], empty[1]).count() == PD.channel_power_deviation(empty[0], frames[1]).count() == 0
