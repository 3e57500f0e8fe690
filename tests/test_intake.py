import os

import pytest
from fleetlens.sources.tables import list_files
from tests.oracle import assert_same


def test_listing_reads_no_content(spark, scratch):
    folder = os.path.join(scratch, "src", "m1", "1804", "180402", "Trace")
    os.makedirs(folder)
    with open(os.path.join(folder, "a.dat"), "wb") as f:
        f.write(b"x" * 123)
    files = list_files(spark, os.path.join(scratch, "src"))
    plan = files._jdf.queryExecution().executedPlan().toString()
    assert "content" not in plan.split("ReadSchema")[-1].split("\n")[0]
    rows = files.collect()
    assert [(r["path"], r["length"]) for r in rows] == [("m1/1804/180402/Trace/a.dat", 123)]
