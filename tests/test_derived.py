"""Checks of derived queries against brute-force models built from their inputs."""

import datetime as dt
import math
import re
from zoneinfo import ZoneInfo

import numpy as np
import pytest
from fleetlens.plans import facts as FA
from fleetlens.plans import fill_rate as FR
from fleetlens.plans import profiles as P
from fleetlens.sources.tables import read_table


def test_cursor_advance_and_stats(spark, sf001):
    as_of, days = dt.datetime(2018, 4, 10), 20
    ingested = FA.run_fact_ingest(spark, sf001, "laser", as_of, days).collect()
    cursor = spark.createDataFrame([("m100000.pma.PMA.LASER.FLOW_144", dt.datetime(2018, 3, 30)),
                                    ("m100000.pma.PMA.UNKNOWN.PARAM_0", dt.datetime(2018, 3, 1))], "signal_id string, last_ts timestamp")
    adv = {r["signal_id"]: r["last_ts"] for r in FA.run_fact_cursor_advance(spark, sf001, "laser", as_of, days, cursor).collect()}
    work = {r["signal_id"] for r in FA.run_handler_signals(spark, sf001, "laser").collect()}
    assert set(adv) == work
    resumed = FA.run_fact_ingest(spark, sf001, "laser", as_of, days, cursor).collect()
    latest = {}
    for r in resumed:
        latest[r["signal_id"]] = max(latest.get(r["signal_id"], r["ts"]), r["ts"])
    prev = {r["signal_id"]: r["last_ts"] for r in cursor.collect()}
    for sid in work:
        assert adv[sid] == latest.get(sid, prev.get(sid))
    assert all(r["ts"] > dt.datetime(2018, 3, 30) for r in resumed if r["signal_id"] == "m100000.pma.PMA.LASER.FLOW_144")
    stats = FA.run_ingest_stats(spark, sf001, "laser", as_of, days).collect()
    assert sum(r["n_loaded"] for r in stats) == len(ingested)
    assert {r["day"]: r["n_errors"] for r in stats if r["n_errors"]} == _expected_ingest_errors(spark, sf001, "laser")


def _wall_status(local, zone_name):
    """'ok', 'ambiguous' or 'gap' for a wall time in a zone, with the UTC instant when 'ok'."""
    zone = ZoneInfo(zone_name)
    early, late = local.replace(tzinfo=zone, fold=0), local.replace(tzinfo=zone, fold=1)
    if early.utcoffset() != late.utcoffset():
        back = early.astimezone(dt.timezone.utc).astimezone(zone).replace(tzinfo=None)
        return ("ambiguous", None) if back == local else ("gap", None)
    return "ok", early.astimezone(dt.timezone.utc).replace(tzinfo=None)


def _expected_ingest_errors(spark, base, handler):
    """Rows of the handler's work list dropped for a bad value or wall time, per UTC day."""
    handlers = {r["name"]: r for r in read_table(spark, base, "fact_handlers").collect()}
    names = {s["name"] for s in handlers[handler]["signals"] if s["name"] is not None}
    machines = {r["machine_nr"]: (r["timezone"] or "UTC") for r in read_table(spark, base, "machines").collect()
                if r["use_pma_new"] == 1}
    dim_ids = {r["parameter_dim_id"] for r in read_table(spark, base, "parameter_dim").collect() if r["name"] in names}
    errors = {}
    for r in read_table(spark, base, "parameter_fact").collect():
        if r["equipment_nr"] not in machines or r["parameter_dim_id"] not in dim_ids:
            continue
        status, utc = _wall_status(r["sample_dt"], machines[r["equipment_nr"]])
        text = (r["value"] or "").strip()
        bad_value = not re.fullmatch(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?", text)
        if status != "ok" or bad_value:
            day = (utc or r["sample_dt"]).date()
            errors[day] = errors.get(day, 0) + 1
    return errors


def _made_up_rf_points():
    """Made-up RF series, every 10 minutes over four days: two machines (one unknown to the
    machine table), a DLPA0 and a DLPA3 channel, their averages, a NULL, a NaN and a rewrite."""
    t0 = dt.datetime(2018, 3, 1)
    rows = []
    for machine, scale in (("100000", 2.0), ("999999", 3.0)):
        for i in range(4 * 144):
            ts = t0 + dt.timedelta(minutes=10 * i)
            x = 10.0 + math.sin(i / 7.0)
            x4 = 12.0 + math.cos(i / 5.0)
            rows.append((machine, "DL_RF_SENSORS.DLPA0_REFLECT_PWR_AVERAGE", ts, x, ts))
            rows.append((machine, "DL_RF_SENSORS.DLPA0123_REFLECT_PWR_AVERAGE", ts, x4, ts))
            y0 = scale * x + math.sin(i) if i % 50 else None
            rows.append((machine, "DL_RF_SENSORS.DLPA0_RFGEN1_MODX_REFLECT_PWR{module=1A}", ts, y0, ts))
            y3 = float("nan") if i % 97 == 0 else 0.5 * x4 + math.cos(i)
            rows.append((machine, "DL_RF_SENSORS.DLPA3_RFGEN2_MODX_REFLECT_PWR{module=8B}", ts, y3, ts))
        # a later rewrite of one point replaces it
        ts = t0 + dt.timedelta(hours=30)
        rows.append((machine, "DL_RF_SENSORS.DLPA0_RFGEN1_MODX_REFLECT_PWR{module=1A}", ts, 99.0, ts + dt.timedelta(days=1)))
    return rows


def _brute_force_fits(rows, as_of, days_back):
    latest = {}
    for m, s, ts, v, w in rows:
        k = (m, s, ts)
        if k not in latest or w > latest[k][1]:
            latest[k] = (v, w)
    view = {k: v for k, (v, _) in latest.items() if v is not None and not math.isnan(v)}
    stop = dt.datetime(as_of.year, as_of.month, as_of.day, as_of.hour // 6 * 6)
    start = stop - dt.timedelta(days=days_back)
    out = {}
    raw = sorted({(m, s) for m, s, _ in view if "_RFGEN" in s})
    a = start + dt.timedelta(hours=24)
    while a <= stop:
        for m, s in raw:
            pa = int(s.split("DLPA")[1][0])
            pts = [(ts, v) for (mm, ss, ts), v in view.items() if mm == m and ss == s and a - dt.timedelta(hours=24) <= ts <= a]
            if sum(1 for _, v in pts if v > 1) < 100:
                continue
            res = {}
            for tag, xname in (("", f"DL_RF_SENSORS.DLPA{pa}_REFLECT_PWR_AVERAGE" if pa < 3 else None),
                               ("_4pa", "DL_RF_SENSORS.DLPA0123_REFLECT_PWR_AVERAGE")):
                pairs = [(view[(m, xname, ts)], y) for ts, y in pts if xname and (m, xname, ts) in view]
                xs, ys = np.array([p[0] for p in pairs]), np.array([p[1] for p in pairs])
                sxy, sxx, syy = float(xs @ ys), float(xs @ xs), float(ys @ ys)
                res["sens" + tag] = sxy / sxx if pairs and sxx else None
                if not pairs:
                    res["r" + tag] = None
                elif xs.min() == xs.max() and xs.min() != 0:
                    res["r" + tag] = 0.0
                else:
                    res["r" + tag] = sxy * sxy / (sxx * syy) if sxx * syy else None
                if tag == "":
                    res["n_pairs"] = len(pairs)
            out[(m, s, a)] = res
        a += dt.timedelta(hours=6)
    return out


def test_fleet_latest_picks_latest_non_null(spark, sf001):
    as_of, days = dt.datetime(2018, 4, 12), 42
    pts, swaps, machines = (read_table(spark, sf001, n) for n in ("signal_points", "swap_events", "machines"))
    rates = FR.fill_rate_trailing(pts, swaps, machines, as_of, days).collect()
    eligible = {r["machine_nr"] for r in machines.collect() if r["version"] != "S1"}
    best = {}
    for r in rates:
        if r["fill_rate"] is None or r["machine"] not in eligible:
            continue
        k = (r["machine"], r["gp_window"])
        if k not in best or (r["ts"], r["seq"]) > (best[k]["ts"], best[k]["seq"]):
            best[k] = r
    got = {(r["machine"], r["gp_window"]): r for r in FR.fleet_latest_fill_rate(pts, swaps, machines, as_of, days).collect()}
    assert set(got) == set(best)
    for k, r in best.items():
        assert got[k]["ts"] == r["ts"] and got[k]["fill_rate"] == r["fill_rate"]


def test_approx_quantiles_and_distinct_counts(spark, odd):
    pts = read_table(spark, odd, "signal_points")
    view = [r for r in P.usable(P.store_view(pts)).collect()]
    groups = {}
    for r in view:
        groups.setdefault((r["machine"], r["signal"]), []).append(r["value"])
    got = {(r["machine"], r["signal"]): r for r in P.approx_signal_quantiles(pts).collect()}
    assert set(got) == set(groups)
    for k, vals in groups.items():
        vals = np.sort(np.array(vals))
        n = len(vals)
        assert got[k]["n"] == n
        for q, col in ((0.01, "p01"), (0.5, "p50"), (0.99, "p99")):
            ranks = np.nonzero(vals == got[k][col])[0]
            assert len(ranks) and min(abs(ranks - q * n)) <= math.ceil(0.01 * n) + 1
    exact = {}
    for r in pts.where("value IS NOT NULL").collect():
        exact.setdefault((r["machine"], r["ts"].date()), set()).add(r["signal"])
    approx = {(r["machine"], r["day"]): r["approx_signals"] for r in P.approx_active_signals(pts).collect()}
    assert set(approx) == set(exact)
    for k, s in exact.items():
        assert abs(approx[k] - len(s)) <= 0.05 * len(s)


def test_ingest_errors_on_odd_rows(spark, odd):
    handler = sorted(r["name"] for r in read_table(spark, odd, "fact_handlers").collect() if r["name"])[0]
    as_of = dt.datetime(2018, 4, 14)
    stats = FA.run_ingest_stats(spark, odd, handler, as_of, 60).collect()
    assert {r["day"]: r["n_errors"] for r in stats if r["n_errors"]} == _expected_ingest_errors(spark, odd, handler)
    assert sum(r["n_loaded"] for r in stats) == FA.run_fact_ingest(spark, odd, handler, as_of, 60).count()
