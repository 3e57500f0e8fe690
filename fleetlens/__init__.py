"""fleetlens: Spark jobs for machine sensor data.

The package is organised the way the work flows:

* ``sources``   - reading the signal store and the side tables (Parquet, JSON, XML, JDBC, file listings)
* ``functions`` - column expressions: time grids, text parsing, regressions, signal names
* ``operators`` - reusable DataFrame operators: store view, ordered-pair stitching, interval joins,
                  keyed upserts
* ``plans``     - the jobs and reports, each a function of DataFrames plus a ``(spark, base)`` runner
* ``streaming`` - the same work as Structured Streaming queries over arriving files
"""

__version__ = "0.1.0"
