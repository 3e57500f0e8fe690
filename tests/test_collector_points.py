"""Points and swaps that arrive in any order; all rows are made up for the test."""

import datetime as dt
import random

from fleetlens.sources.tables import SIGNAL_POINTS, SWAP_EVENTS
from fleetlens.streaming import collector_points as C


def test_order_of_arrival_does_not_change_the_tags(spark, scratch):
    draw, at = random.Random(4), lambda h: dt.datetime(2018, 3, 1) + dt.timedelta(hours=h)
    swaps = [("a", at(10), " C1 "), ("a", at(20), None), ("a", at(30), "C9"), ("a", at(30), "C3"), ("b", at(5), "None"), ("a", at(10), " C1 ")]
    points = [(m, C.SIGNALS[h % 5], at(h), float(h), at(50)) for m in "abc" for h in range(40)]
    points += [("a", C.SIGNALS[h % 5], at(h), None if h % 2 else -1.0, at(60)) for h in range(8, 14)] + [("a", "else", at(1), 1.0, at(1))]
    names = {("a", 10): "C1", ("a", 20): None, ("a", 30): "C3", ("b", 5): None}
    expected = set()
    for machine in "abc":
        for h in range(40):
            value = (None if h % 2 else -1.0) if machine == "a" and 8 <= h < 14 else float(h)
            last = max((t for m, t in names if m == machine and t <= h), default=None)
            if value is not None:
                expected.add((machine, C.SIGNALS[h % 5], at(h), value, names.get((machine, last)), None if last is None else at(last)))
    draw.shuffle(points)
    draw.shuffle(swaps)
    run = lambda: C.collector_point_stream(spark, f"{scratch}/points", f"{scratch}/swaps", f"{scratch}/out", f"{scratch}/state")
    for i in range(3):
        spark.createDataFrame(points[i::3], SIGNAL_POINTS).write.mode("append").parquet(f"{scratch}/points")
        events = [(m, "Collector.Swap", ts, text) for m, ts, text in swaps[i::3]]
        spark.createDataFrame(events, SWAP_EVENTS).write.mode("append").parquet(f"{scratch}/swaps")
        run()
    got = C.collector_points(spark, f"{scratch}/out").collect()
    assert {tuple(r) for r in got} == expected and len(got) == len(expected)
    run()  # a restart finds nothing new; a batch that is run again appends equal entries
    again = spark.createDataFrame([(*p, None) for p in points[2::3]], f"{SIGNAL_POINTS}, text string")
    C._append_batch(again.where(again.signal.isin(C.SIGNALS)), f"{scratch}/out", 2)
    assert {tuple(r) for r in C.collector_points(spark, f"{scratch}/out").collect()} == expected
