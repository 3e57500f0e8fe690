import datetime as dt
import os
import random
import re
from zoneinfo import ZoneInfo

import pytest
from pyspark.sql import functions as F

from fleetlens.operators import ranges as R
from fleetlens.operators.upsert import publish_tables, published_tables
from fleetlens.plans import facts as FA
from tests.oracle import assert_same

UTC = ZoneInfo("UTC")


def utc_of(local, zone):
    """Brute force: every instant within a day whose wall time in ``zone`` equals ``local``."""
    z = ZoneInfo(zone)
    hits = set()
    for fold in (0, 1):
        cand = local.replace(tzinfo=z, fold=fold).astimezone(UTC).replace(tzinfo=None)
        if cand.replace(tzinfo=UTC).astimezone(z).replace(tzinfo=None) == local:
            hits.add(cand)
    if len(hits) == 2:
        return None, "ambiguous"
    if len(hits) == 1:
        return hits.pop(), "ok"
    return None, "gap"


def test_zone_edge_cases(spark):
    machines = spark.createDataFrame(
        [("1", "1", None, "America/Los_Angeles", 1), ("2", "2", None, "Australia/Lord_Howe", 1), ("3", "3", None, None, 1)],
        "machine_nr string, source_nr string, version string, timezone string, use_pma_new int")
    rows = [(1, "1", dt.datetime(2018, 3, 1, 12, 0), "1"), (1, "1", dt.datetime(2018, 11, 4, 1, 30), "1"),
            (1, "1", dt.datetime(2018, 3, 11, 2, 30), "1"), (1, "2", dt.datetime(2018, 4, 1, 1, 45), "1"),
            (1, "2", dt.datetime(2018, 10, 7, 2, 15), "1"), (1, "3", dt.datetime(2018, 3, 11, 2, 30), "1"),
            (1, "9", dt.datetime(2018, 3, 11, 2, 30), "1")]
    facts = spark.createDataFrame(rows, "parameter_dim_id bigint, equipment_nr string, sample_dt timestamp_ntz, value string")
    got = {(r["equipment_nr"], r["sample_dt"]): (r["ts_utc"], r["status"]) for r in FA.local_to_utc(facts, machines).collect()}
    assert got[("1", dt.datetime(2018, 3, 1, 12, 0))] == (dt.datetime(2018, 3, 1, 20, 0), "ok")
    assert got[("1", dt.datetime(2018, 11, 4, 1, 30))] == (None, "ambiguous")
    assert got[("1", dt.datetime(2018, 3, 11, 2, 30))] == (None, "gap")
    assert got[("2", dt.datetime(2018, 4, 1, 1, 45))] == (None, "ambiguous")
    assert got[("2", dt.datetime(2018, 10, 7, 2, 15))] == (None, "gap")
    assert got[("3", dt.datetime(2018, 3, 11, 2, 30))][1] == "ok"
    assert got[("9", dt.datetime(2018, 3, 11, 2, 30))] == (dt.datetime(2018, 3, 11, 2, 30), "ok")


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_local_to_utc_matches_zoneinfo(spark, request, which):
    base = request.getfixturevalue(which)
    zones = {r["machine_nr"]: r["timezone"] for r in FA.read_table(spark, base, "machines").collect()}
    for r in FA.run_local_to_utc(spark, base).collect():
        zone = zones.get(r["equipment_nr"]) or "UTC"
        assert r["zone"] == zone
        assert (r["ts_utc"], r["status"]) == utc_of(r["sample_dt"], zone), r


NUM = re.compile(FA.NUMBER_PATTERN)


def brute_ingest(spark, base, handler, as_of, days_back, cursor=None):
    def t(name):
        return [r.asDict() for r in FA.read_table(spark, base, name).collect()]

    machines, dims, handlers, facts = t("machines"), t("parameter_dim"), t("fact_handlers"), t("parameter_fact")
    h = [x for x in handlers if x["name"] == handler][0]
    names = {s["name"] for s in h["signals"] if s["name"] is not None}
    flagged = {m["machine_nr"]: (m["timezone"] or "UTC") for m in machines if m["use_pma_new"] == 1}
    id_name = {d["parameter_dim_id"]: d["name"] for d in dims}
    out = {}
    for f in facts:
        if f["equipment_nr"] not in flagged or id_name.get(f["parameter_dim_id"]) not in names:
            continue
        sid = f"m{f['equipment_nr']}.{h['signal_type']}.{id_name[f['parameter_dim_id']]}"
        ts, status = utc_of(f["sample_dt"], flagged[f["equipment_nr"]])
        text = (f["value"] or "").strip()
        if status != "ok" or not NUM.match(text):
            continue
        low = (cursor or {}).get(sid) or as_of - dt.timedelta(days=days_back)
        if low < ts <= as_of:
            key = (sid, ts)
            out[key] = max(out.get(key, float("-inf")), float(text))
    return out


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_fact_ingest_matches_brute_force(spark, request, which):
    base = request.getfixturevalue(which)
    as_of, days = dt.datetime(2018, 4, 10), 20
    for handler in ("laser", "cooling"):
        got = {(r["signal_id"], r["ts"]): r["value"] for r in FA.run_fact_ingest(spark, base, handler, as_of, days).collect()}
        assert got == brute_ingest(spark, base, handler, as_of, days)


def test_handler_signals_against_sql(spark, sf001, odd):
    for base in (sf001, odd):
        assert_same(FA.run_handler_signals(spark, base), base, FA.HANDLER_SIGNALS_SQL)


def test_unknown_or_empty_handler_gives_no_rows(spark, sf001):
    assert FA.run_fact_ingest(spark, sf001, "no-such-handler", dt.datetime(2018, 4, 10), 20).count() == 0
    assert FA.run_fact_ingest(spark, sf001, "empty", dt.datetime(2018, 4, 10), 20).count() == 0


def test_resume_from_stored_cursor(spark, sf001, scratch):
    root = os.path.join(scratch, "ingest")
    first = {r["signal_id"]: r["last_ts"] for r in FA.ingest_run(spark, sf001, root, "laser", dt.datetime(2018, 3, 25), 30).collect()}
    second = {r["signal_id"]: r["last_ts"] for r in FA.ingest_run(spark, sf001, root, "laser", dt.datetime(2018, 4, 10), 30).collect()}
    store = spark.read.parquet(os.path.join(root, "store"))
    total = store.count()
    expected = brute_ingest(spark, sf001, "laser", dt.datetime(2018, 4, 10), 30 + 16)
    assert total == len(expected)
    for sid, ts in second.items():
        assert first.get(sid) is None or ts is None or ts >= first[sid]
    stats = published_tables(spark, os.path.join(root, "state"))["ingest_stats"]
    assert stats.where("seconds > 0").count() == stats.count() > 0


def test_parameter_daily_mean_brute_force(spark, sf001):
    got = {(r["equipment_nr"], r["parameter_dim_id"], r["day"]): (r["n"], r["mean_value"])
           for r in FA.run_parameter_daily_mean(spark, sf001).collect()}
    zones = {r["machine_nr"]: r["timezone"] for r in FA.read_table(spark, sf001, "machines").collect()}
    acc = {}
    for f in {tuple(r) for r in FA.read_table(spark, sf001, "parameter_fact").collect()}:
        pid, eq, sample, value = f
        ts, status = utc_of(sample, zones.get(eq) or "UTC")
        text = (value or "").strip()
        if status == "ok" and NUM.match(text):
            acc.setdefault((eq, pid, ts.date()), []).append(float(text))
    assert set(got) == set(acc)
    for k, vals in acc.items():
        assert got[k][0] == len(vals) and abs(got[k][1] - sum(vals) / len(vals)) < 1e-9


def test_days_back_overrides_the_cursor(spark, sf001):
    as_of = dt.datetime(2018, 4, 10)
    cursor = FA.run_fact_cursor_advance(spark, sf001, "laser", as_of, 30)
    assert FA.run_fact_ingest(spark, sf001, "laser", as_of, None, cursor).count() == 0
    got = {(r["signal_id"], r["ts"]): r["value"] for r in FA.run_fact_ingest(spark, sf001, "laser", as_of, 20, cursor).collect()}
    assert got and got == brute_ingest(spark, sf001, "laser", as_of, 20)


def test_missing_ranges_against_minutes(spark):
    draw, day = random.Random(3), dt.datetime(2018, 3, 1)
    at = lambda m: day + dt.timedelta(minutes=m)
    loaded = [(str(k), *sorted((draw.randrange(-20, 80), draw.randrange(-20, 80)))) for k in range(30) for _ in range(k % 6)]
    ledger = spark.createDataFrame([(k, at(a), at(b)) for k, a, b in loaded] + [("other", at(0), at(9))], "k string, from_ts timestamp, to_ts timestamp")
    wanted = spark.createDataFrame([(str(k), at(0), at(60)) for k in range(30)], "k string, from_ts timestamp, to_ts timestamp")
    gaps = R.missing_ranges(wanted, ledger, "k").collect()
    for k in range(30):
        covered = {m for key, a, b in loaded if key == str(k) for m in range(a + 1, b + 1)}
        own = [m for r in gaps if r.k == str(k) for m in range(1, 61) if r.from_ts < at(m) <= r.to_ts]
        assert sorted(own) == [m for m in range(1, 61) if m not in covered]
    assert {r.k for r in gaps} <= {str(k) for k in range(30)}
    merged = R.merge_ranges(ledger, ["k"]).collect()
    assert len({(r.k, r.from_ts) for r in merged}) == len(merged) and R.missing_ranges(wanted, R.merge_ranges(ledger, ["k"]), "k").count() == len(gaps)


def loaded_state(spark, root):
    tables = published_tables(spark, os.path.join(root, "state"))
    store = [(r.signal, r.ts, r.value) for r in spark.read.parquet(os.path.join(root, "store")).collect()]
    stats = {r.day: (r.n_loaded, r.n_errors) for r in tables["ingest_stats"].collect()}
    return sorted(store), stats, {r.signal_id: r.last_ts for r in tables["cursor"].collect()}


def test_backfill_of_two_gaps_loads_each_fact_once(spark, sf01, scratch):
    """Runs that skip two stretches, and a backfill of both, leave what a single run over the whole time leaves."""
    day = lambda m, d: dt.datetime(2018, m, d)
    whole, parts = os.path.join(scratch, "whole"), os.path.join(scratch, "parts")
    FA.ingest_run(spark, sf01, whole, "laser", day(4, 10), 38)
    for as_of, days in ((day(3, 8), 5), (day(3, 20), 7), (day(4, 10), 9)):
        FA.ingest_run(spark, sf01, parts, "laser", as_of, days)
    before = loaded_state(spark, parts)
    expected = brute_ingest(spark, sf01, "laser", day(4, 10), 38)
    assert len(before[0]) < len(expected)
    FA.ingest_run(spark, sf01, parts, "laser", day(4, 10), 38)
    store, stats, cursor = loaded_state(spark, parts)
    assert store == sorted((sid, ts, v) for (sid, ts), v in expected.items())
    assert (store, stats, cursor) == loaded_state(spark, whole)
    assert sum(n for n, _ in stats.values()) == len(expected)
    FA.ingest_run(spark, sf01, parts, "laser", day(4, 10), 38)
    assert loaded_state(spark, parts) == (store, stats, cursor)


def test_run_after_a_stopped_one_appends_no_point_twice(spark, sf001, scratch, monkeypatch):
    as_of = dt.datetime(2018, 4, 10)
    calls = []

    def stop_before_the_last_step(spark, root, tables):
        calls.append(sorted(tables))
        if len(tables) > 1:
            raise RuntimeError("stopped")
        return publish_tables(spark, root, tables)

    with monkeypatch.context() as patched:
        patched.setattr(FA, "publish_tables", stop_before_the_last_step)
        with pytest.raises(RuntimeError):
            FA.ingest_run(spark, sf001, scratch, "laser", as_of, 20)
    assert calls[0] == ["ledger"] and spark.read.parquet(os.path.join(scratch, "store")).count() > 0
    # another handler's run in between keeps the note of what was begun
    FA.ingest_run(spark, sf001, scratch, "cooling", as_of, 20)
    FA.ingest_run(spark, sf001, scratch, "laser", as_of, 20)
    stored = [(r.signal, r.ts) for r in spark.read.parquet(os.path.join(scratch, "store")).collect()]
    expected = [*brute_ingest(spark, sf001, "laser", as_of, 20), *brute_ingest(spark, sf001, "cooling", as_of, 20)]
    assert sorted(stored) == sorted(expected)
    tables = published_tables(spark, os.path.join(scratch, "state"))
    assert tables["ingest_stats"].agg(F.sum("n_loaded")).first()[0] == len(expected)
    assert tables["ledger"].where("not loaded").isEmpty()


def test_gaps_of_all_handlers_load_once(spark, sf01):
    as_of, day = dt.datetime(2018, 4, 10), lambda m, d: dt.datetime(2018, m, d)
    tables = [FA.read_table(spark, sf01, n) for n in ("parameter_fact", "parameter_dim", "fact_handlers", "machines")]
    facts, dim, handlers, machines = tables
    work = FA.handler_signals(handlers, machines, dim, None)
    covered = [(day(3, 5), day(3, 20)), (day(3, 15), day(3, 25)), (day(4, 1), day(4, 2))]
    ledger = work.select("signal_id").distinct().crossJoin(spark.createDataFrame(covered, "from_ts timestamp, to_ts timestamp"))
    got = {(r.signal_id, r.ts): r.value for r in FA.backfill_gaps(*tables, ledger, as_of, 38).collect()}
    expected = {}
    for row in handlers.collect():
        expected |= brute_ingest(spark, sf01, row.name, as_of, 38)
    assert got == {k: v for k, v in expected.items() if not any(a < k[1] <= b for a, b in covered)} and got
    ranges = FA.unloaded_ranges(work, ledger, as_of, 38)
    assert FA.backfill_gaps(*tables, ledger.unionByName(ranges), as_of, 38).count() == 0
