import datetime as dt
import os

import pytest

from fleetlens.operators.upsert import published_tables
from fleetlens.plans import requests as R
from fleetlens.sources.tables import read_request_xml
from tests.oracle import assert_same

CASES = [
    ("request_parse", R.run_request_parse, R.REQUEST_PARSE_SQL),
    ("request_validity", R.run_request_validity, R.REQUEST_VALIDITY_SQL),
]


@pytest.mark.parametrize("name,run,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_against_sql(spark, request, which, name, run, sql):
    base = request.getfixturevalue(which)
    assert_same(run(spark, base), base, sql)


def fold(parsed_rows):
    """Brute force: apply snapshots one after another to a dict."""
    store, changes = {}, []
    by_time = {}
    for r in parsed_rows:
        by_time.setdefault(r["feed_time"], {}).setdefault(r["id"], set()).add(tuple(r[c] for c in R.FIELDS))
    for t in sorted(by_time):
        snap = by_time[t]
        seen = {i: next(iter(v)) for i, v in snap.items() if len(v) == 1}
        quarantined = {i for i, v in snap.items() if len(v) > 1}
        for i, vals in seen.items():
            cur = store.get(i)
            if cur is None:
                store[i] = dict(vals=vals, state="New", t=t)
            elif cur["state"] == "Deleted":
                store[i] = dict(vals=vals, state="Deleted-New", t=t, old=cur["vals"])
            elif cur["vals"] != vals:
                store[i] = dict(vals=vals, state="Updated", t=t, old=cur["vals"])
            else:
                continue
            changes.append((t, i, store[i]["state"]))
        for i, cur in store.items():
            if i not in seen and i not in quarantined and cur["state"] != "Deleted":
                store[i] = dict(vals=cur["vals"], state="Deleted", t=t)
                changes.append((t, i, "Deleted"))
    return store, changes


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_sync_matches_sequential_fold(spark, request, which):
    base = request.getfixturevalue(which)
    feed = R._feed(spark, base)
    parsed = [r.asDict() for r in R.request_parse(feed).collect()]
    store, changes = fold(parsed)
    got = {r["id"]: r for r in R.request_sync(feed).collect()}
    assert set(got) == set(store)
    for i, s in store.items():
        g = got[i]
        assert g["state"] == s["state"] and g["last_updated"] == s["t"], i
        assert tuple(g[c] for c in R.FIELDS) == s["vals"], i
        if s["state"] in ("Updated", "Deleted-New"):
            assert g["update_action"].startswith(s["state"] + ": Old values: ")
            assert "description=" + str(s["old"][0] if s["old"][0] is not None else "None") in g["update_action"]
        else:
            assert g["update_action"] == s["state"]
    per = {r["feed_time"]: r for r in R.request_changes_per_snapshot(feed).collect()}
    assert len(per) == len({r["feed_time"] for r in parsed})
    for t, row in per.items():
        kinds = [k for (tt, _, k) in changes if tt == t]
        assert row["n_new"] == kinds.count("New") and row["n_updated"] == kinds.count("Updated")
        assert row["n_deleted"] == kinds.count("Deleted") and row["n_readded"] == kinds.count("Deleted-New")


@pytest.mark.parametrize("which", ["sf001", "odd"])
@pytest.mark.parametrize("split", [1, 5])
def test_sync_seeded_with_stored_table_equals_whole_sync(spark, request, which, split):
    base = request.getfixturevalue(which)
    feed = R._feed(spark, base)
    times = sorted(r[0] for r in feed.select("feed_time").distinct().collect())
    cut = times[split - 1]
    early = R.request_sync(feed.where(feed.feed_time <= cut))
    seeded = R.request_sync(feed.where(feed.feed_time > cut), stored=early)
    got = {r["id"]: r.asDict() for r in seeded.collect()}
    assert got == {r["id"]: r.asDict() for r in R.request_sync(feed).collect()}


def test_apply_snapshots_in_batches_equals_whole_sync(spark, odd, scratch):
    parsed = R.request_parse(R._feed(spark, odd)).persist()
    times = sorted(r[0] for r in parsed.select("feed_time").distinct().collect())
    root = os.path.join(scratch, "requests")
    groups = [times[:3], times[3:4], times[4:]]
    for version, group in enumerate(groups):
        assert R.apply_snapshots(spark, root, parsed.where(parsed.feed_time.isin(group)))
    # delivering an applied snapshot again changes nothing
    assert not R.apply_snapshots(spark, root, parsed.where(parsed.feed_time == times[0]))
    got = {r["id"]: r.asDict() for r in R.read_request_store(spark, root).collect()}
    exp = {r["id"]: r.asDict() for r in R.request_sync(R._feed(spark, odd)).collect()}
    assert got == exp


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_history_holds_every_change(spark, request, which):
    feed = R._feed(spark, request.getfixturevalue(which))
    store, changes = fold([r.asDict() for r in R.request_parse(feed).collect()])
    rows = R.request_history(R.request_versions(R.request_parse(feed))).collect()
    assert sorted((r.valid_from, r.id, r.state) for r in rows) == sorted(changes)
    for r in rows:
        later = [t for t, i, _ in changes if i == r.id and t > r.valid_from]
        assert r.valid_to == min(later, default=None)
    last = {r.id: tuple(r[c] for c in R.FIELDS) for r in rows if r.valid_to is None}
    assert last == {i: s["vals"] for i, s in store.items()}


def test_snapshots_in_any_order_give_the_tables_of_time_order(spark, odd, scratch):
    parsed = R.request_parse(R._feed(spark, odd)).persist()
    times = sorted(r[0] for r in parsed.select("feed_time").distinct().collect())
    root = os.path.join(scratch, "requests")
    groups = [times[4:6], times[:2], times[7:], times[2:4]]
    for group in groups:
        assert R.apply_snapshots(spark, root, parsed.where(parsed.feed_time.isin(group)))
    # one snapshot comes in two parts, the second after newer ones
    part = parsed.where(parsed.feed_time == times[6])
    assert R.apply_snapshots(spark, root, part.where("crc32(id) % 2 = 0"))
    assert R.apply_snapshots(spark, root, part) and not R.apply_snapshots(spark, root, part)
    tables = published_tables(spark, root)
    rows = lambda df: sorted(map(str, df.collect()))
    assert rows(R.request_history(tables["versions"])) == rows(R.request_history(R.request_versions(parsed)))
    assert rows(R.read_request_store(spark, root)) == rows(R.request_sync(R._feed(spark, odd)))
    differing = parsed.distinct().groupBy("feed_time", "id").count().where("count > 1")
    assert tables["quarantine"].count() == sum(r["count"] for r in differing.collect()) > 0


def test_digest_and_recipients(spark, sf001):
    feed = R._feed(spark, sf001)
    store = R.request_sync(feed)
    rows = store.collect()
    as_of = feed.agg({"feed_time": "max"}).first()[0]
    digest = {r["email"]: r for r in R.expiry_digest(store, as_of).collect()}
    expected = {}
    for r in rows:
        if r["end_time"] and as_of < r["end_time"] < as_of + dt.timedelta(days=50) and r["emails"] is not None:
            for e in set(p for p in r["emails"].split(",") if p != ""):
                expected.setdefault(e, []).append((r["end_time"], r["id"]))
    assert set(digest) == set(expected)
    for e, items in expected.items():
        assert digest[e]["request_ids"] == [i for _, i in sorted(items)]
        assert digest[e]["subject"] == R.DIGEST_SUBJECT
        assert digest[e]["body"].count("<tr class=") == len(items)
    recips = {r["email"]: r["request_ids"] for r in R.request_recipients(store).collect()}
    for r in rows:
        for e in set(p for p in (r["emails"] or "").split(",") if p != ""):
            assert r["id"] in recips[e]


def test_xml_feed_with_repeated_email_tags(spark, scratch):
    # made-up request list in the feed's XML layout
    path = os.path.join(scratch, "feed.xml")
    with open(path, "w") as f:
        f.write("""<requests>
<request><id>1</id><component>STAGE</component><goskey>7</goskey><description> warm </description>
<starttime>2018-03-01T00:00:00.500000</starttime><endtime>2018-03-02T00:00:00.499999</endtime><owner>u1</owner>
<email>a@b.c</email><email> d@e.f </email></request>
<request><id>2</id><component>DOSE</component><description>x</description>
<starttime>2018-03-01T00:00:00</starttime><endtime>2018-03-02T00:00:00.1</endtime><owner>u2</owner>
<email>no-address</email></request>
</requests>""")
    feed = read_request_xml(spark, path, feed_time="2018-03-01 06:00:00")
    rows = {r["id"]: r for r in R.request_parse(feed).collect()}
    assert rows["1"]["emails"] == "a@b.c,d@e.f" and rows["1"]["component"] == "STAGE.7"
    assert str(rows["1"]["start_time"]) == "2018-03-01 00:00:01" and str(rows["1"]["end_time"]) == "2018-03-02 00:00:00"
    assert rows["1"]["description"] == "warm" and rows["1"]["validated"] is True
    assert rows["2"]["start_time"] is None and rows["2"]["validated"] is False
