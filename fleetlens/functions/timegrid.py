"""Time grid helpers: the 6-hour anchor grid, hour and day truncation, clock defaults.

All arithmetic is on epoch seconds or microseconds of UTC instants, so results never depend on
the session zone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SIX_HOURS = 6 * 3600
DAY = 24 * 3600


def col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def hour_of(ts) -> Column:
    """Clock hour (UTC) of a timestamp."""
    return F.date_trunc("hour", col(ts))


def day_of(ts) -> Column:
    """UTC calendar date of a timestamp."""
    return F.to_date(col(ts))


def lit_ts(value) -> Column:
    return F.lit(value).cast("timestamp") if not isinstance(value, Column) else value


def data_clock(df: DataFrame, ts: str = "ts") -> tuple:
    """Default run clock from the data: midnight after the newest ``ts`` and the number of whole
    days back to midnight before the oldest one, so a run with these values covers all rows.

    One small aggregate; scheduled runs pass ``as_of`` and ``days_back`` explicitly instead.
    """
    row = df.agg(F.min(ts).alias("lo"), F.max(ts).alias("hi")).first()
    if row is None or row["hi"] is None:
        return None, 1
    import datetime as _dt

    hi = row["hi"]
    lo = row["lo"]
    as_of = _dt.datetime(hi.year, hi.month, hi.day) + _dt.timedelta(days=1)
    start = _dt.datetime(lo.year, lo.month, lo.day)
    return as_of, max(1, (as_of - start).days)
