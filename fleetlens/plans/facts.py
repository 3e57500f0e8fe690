"""Incremental copy of relational fact rows into the signal store.

A handler names parameters; for every flagged machine and parameter the fact rows newer than the
signal's cursor are converted from the machine's local wall time to UTC, parsed and appended.  The
work list (machines x parameter names) comes from configuration and is small, so it is broadcast
after a size check; the fact table is only scanned, with the time range and the machine and
parameter lists pushed into the read.
"""

from __future__ import annotations

import datetime as dt
import time

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.functions.timegrid import lit_ts
from fleetlens.operators.joins import broadcast_if_small
from fleetlens.operators.lineage import materialize
from fleetlens.operators.ranges import merge_ranges, missing_ranges
from fleetlens.operators.store import KEY, STORED, write_points
from fleetlens.operators.upsert import keyed_upsert, publish_tables, published_tables, read_if_exists
from fleetlens.session import use_utc
from fleetlens.sources.tables import read_table

NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
DEFAULT_DAYS_BACK = 7
PUSHDOWN_LIST_LIMIT = 10_000
#: Most time ranges pushed into one scan; beyond it the scan gets the whole range around them.
PUSHED_SPANS = 50
#: More than any zone's distance from UTC.
ZONES = dt.timedelta(days=1)


def _load(spark: SparkSession, base: str, *names: str) -> list[DataFrame]:
    use_utc(spark)
    return [read_table(spark, base, n) for n in names]


def number(text: Column) -> Column:
    """Trimmed decimal text as double; anything else (empty, NaN, 'n/a', decimal comma) NULL."""
    t = F.trim(text)
    return F.when(t.rlike(NUMBER_PATTERN), t.try_cast("double"))


def _offset_us(u: Column, zone: Column) -> Column:
    return F.unix_micros(F.from_utc_timestamp(u, zone)) - F.unix_micros(u)


def wall_to_utc(local: Column, zone: Column) -> tuple[Column, Column]:
    """UTC instant of a wall time in ``zone`` and its status: 'ok', 'ambiguous' or 'gap'.

    The offsets in force a day before and a day after are the only candidates (zone rules never
    change twice within two days); a candidate is valid when it shows the same wall time in the
    zone.  Two valid candidates make the time ambiguous, none puts it in a gap.
    """
    lu = local.cast("timestamp")
    day = F.expr("INTERVAL 1 DAY")
    c1 = F.timestamp_micros(F.unix_micros(lu) - _offset_us(lu - day, zone))
    c2 = F.timestamp_micros(F.unix_micros(lu) - _offset_us(lu + day, zone))
    ok1 = F.from_utc_timestamp(c1, zone) == lu
    ok2 = F.from_utc_timestamp(c2, zone) == lu
    both = ok1 & ok2 & (c1 != c2)
    status = F.when(both, "ambiguous").when(ok1 | ok2, "ok").otherwise("gap")
    ts = F.when(both, F.lit(None)).when(ok1, c1).when(ok2, c2)
    return ts, status


def with_zone(facts: DataFrame, machines: DataFrame) -> DataFrame:
    zones = broadcast_if_small(machines.select(F.col("machine_nr").alias("equipment_nr"), F.col("timezone")).dropDuplicates(["equipment_nr"]))
    return facts.join(zones, "equipment_nr", "left").withColumn("zone", F.coalesce(F.col("timezone"), F.lit("UTC"))).drop("timezone")


def local_to_utc(facts: DataFrame, machines: DataFrame) -> DataFrame:
    z = with_zone(facts, machines)
    ts, status = wall_to_utc(F.col("sample_dt"), F.col("zone"))
    return z.select("parameter_dim_id", "equipment_nr", "sample_dt", "zone", ts.alias("ts_utc"), status.alias("status"))


def run_local_to_utc(spark: SparkSession, base: str) -> DataFrame:
    facts, machines = _load(spark, base, "parameter_fact", "machines")
    return local_to_utc(facts, machines)


def parameter_daily_mean(facts: DataFrame, dim: DataFrame, machines: DataFrame) -> DataFrame:
    """Daily mean, min and max of each parameter per machine, in UTC days (identical fact rows
    count once; ambiguous and gap wall times and non-numeric values are left out)."""
    rows = with_zone(facts.select("parameter_dim_id", "equipment_nr", "sample_dt", "value").distinct(), machines)
    ts, status = wall_to_utc(F.col("sample_dt"), F.col("zone"))
    rows = rows.select("parameter_dim_id", "equipment_nr", ts.alias("ts_utc"), status.alias("status"),
                       number(F.col("value")).alias("v"))
    rows = rows.where((F.col("status") == "ok") & F.col("v").isNotNull())
    names = broadcast_if_small(dim.select("parameter_dim_id", "name").dropDuplicates(["parameter_dim_id"]))
    return rows.join(names, "parameter_dim_id", "left").groupBy(
        "equipment_nr", "parameter_dim_id", "name", F.to_date("ts_utc").alias("day")
    ).agg(F.count("*").alias("n"), F.avg("v").alias("mean_value"), F.min("v").alias("min_value"), F.max("v").alias("max_value"))


def run_parameter_daily_mean(spark: SparkSession, base: str) -> DataFrame:
    facts, dim, machines = _load(spark, base, "parameter_fact", "parameter_dim", "machines")
    return parameter_daily_mean(facts, dim, machines)


# ---------------------------------------------------------------- work list

def handler_signals(handlers: DataFrame, machines: DataFrame, dim: DataFrame, handler: str | None) -> DataFrame:
    """Flagged machines times the handler's distinct parameter names, with the stored signal id
    and how many dimension rows carry the name; without ``handler``, those of all handlers.

    The names are read once as a scalar subquery (they are configuration) and attached to every
    flagged machine: no join between the two tables.
    """
    own = handlers if handler is None else handlers.where(F.col("name") == handler)
    params = own.select("signal_type", F.explode("signals").alias("_s")).select("signal_type", F.col("_s.name").alias("param"))
    spec = params.where(F.col("param").isNotNull()).agg(F.collect_set(F.struct("signal_type", "param"))).scalar()
    flagged = machines.where(F.col("use_pma_new") == 1).select("machine_nr").distinct()
    work = flagged.select("machine_nr", F.explode(spec).alias("h")).select("machine_nr", "h.signal_type", "h.param")
    counts = broadcast_if_small(dim.groupBy(F.col("name").alias("param")).agg(F.count("*").alias("n_dim_ids")))
    sid = F.concat(F.lit("m"), F.col("machine_nr"), F.lit("."), F.col("signal_type"), F.lit("."), F.col("param"))
    return work.join(counts, "param", "left").select(
        "machine_nr", F.col("param").alias("name"), sid.alias("signal_id"),
        F.coalesce(F.col("n_dim_ids"), F.lit(0)).cast("int").alias("n_dim_ids"),
    )


def _first_handler(handlers: DataFrame) -> str:
    return handlers.agg(F.min("name")).first()[0]


def run_handler_signals(spark: SparkSession, base: str, handler: str | None = None) -> DataFrame:
    handlers, machines, dim = _load(spark, base, "fact_handlers", "machines", "parameter_dim")
    return handler_signals(handlers, machines, dim, handler or _first_handler(handlers))


HANDLER_SIGNALS_SQL = """
WITH h AS (SELECT signal_type, unnest(list_distinct(list_transform(signals, lambda s: s.name))) AS param
           FROM fact_handlers WHERE name = (SELECT min(name) FROM fact_handlers)),
m AS (SELECT DISTINCT machine_nr FROM machines WHERE use_pma_new = 1),
c AS (SELECT name, count(*) AS n FROM parameter_dim GROUP BY name)
SELECT m.machine_nr, h.param AS name, 'm' || m.machine_nr || '.' || h.signal_type || '.' || h.param AS signal_id,
  CAST(coalesce(c.n, 0) AS INTEGER) AS n_dim_ids
FROM m, h LEFT JOIN c ON c.name = h.param WHERE h.param IS NOT NULL
"""


# ---------------------------------------------------------------- ingest

def selected_rows(facts: DataFrame, dim: DataFrame, work: DataFrame, machines: DataFrame,
                  spans: list[tuple] | None = None) -> DataFrame:
    """Fact rows of the work list with zone, UTC time, status and parsed value.

    The machine and parameter id lists (from configuration) and the time ``spans`` (from, to) are applied
    to the fact scan itself, so the reader skips everything else.  Spans are widened by a day on both
    sides, since facts hold local times.
    """
    ids = broadcast_if_small(dim.join(work.select(F.col("name")).distinct(), "name").select("parameter_dim_id", "name"))
    pairs = broadcast_if_small(work.join(ids, "name").select(
        F.col("machine_nr").alias("equipment_nr"), "parameter_dim_id", "signal_id"))
    cond = F.lit(True)
    machine_list = [r[0] for r in work.select("machine_nr").distinct().limit(PUSHDOWN_LIST_LIMIT + 1).collect()]
    id_list = [r[0] for r in ids.select("parameter_dim_id").distinct().limit(PUSHDOWN_LIST_LIMIT + 1).collect()]
    if len(machine_list) <= PUSHDOWN_LIST_LIMIT:
        cond &= F.col("equipment_nr").isin(machine_list)
    if len(id_list) <= PUSHDOWN_LIST_LIMIT:
        cond &= F.col("parameter_dim_id").isin(id_list)
    if spans is not None:
        near = F.lit(False)
        for start, end in spans:
            near |= F.col("sample_dt").between(*(F.lit(t).cast("timestamp_ntz") for t in (start - ZONES, end + ZONES)))
        cond &= near
    rows = facts.where(cond).join(pairs, ["equipment_nr", "parameter_dim_id"])
    rows = with_zone(rows, machines)
    ts, status = wall_to_utc(F.col("sample_dt"), F.col("zone"))
    return rows.select(
        F.col("equipment_nr").alias("machine"), "signal_id", "sample_dt", ts.alias("ts"), status.alias("status"),
        number(F.col("value")).alias("v"), "value",
    )


def _bounds(as_of, days_back):
    days = DEFAULT_DAYS_BACK if days_back is None else days_back
    return lit_ts(as_of) - F.make_interval(days=F.lit(days))


def fact_ingest(facts: DataFrame, dim: DataFrame, handlers: DataFrame, machines: DataFrame, handler: str,
                as_of, days_back: int | None = None, cursor: DataFrame | None = None,
                work: DataFrame | None = None) -> DataFrame:
    """Fact rows newer than each signal's cursor and not after ``as_of``, one per (signal, ts).

    With ``days_back`` every signal starts that many days before ``as_of``, whatever its cursor; without it, a
    signal that has no cursor starts 7 days before.  Ambiguous and gap wall times
    and non-numeric values are dropped (see :func:`ingest_stats`); differing copies of a
    (signal, ts) keep the largest value.  ``work`` is the handler's work list when the caller
    already has it.
    """
    work = handler_signals(handlers, machines, dim, handler) if work is None else work
    if days_back is not None:
        cursor = None
    floor_ts = _bounds(as_of, days_back)
    rows = selected_rows(facts, dim, work, machines, [(_scan_from(as_of, days_back, cursor), _as_dt(as_of))])
    if cursor is not None:
        rows = rows.join(broadcast_if_small(cursor.select("signal_id", F.col("last_ts").alias("_cur"))), "signal_id", "left")
        floor_ts = F.coalesce(F.col("_cur"), floor_ts)
    return loadable_points(rows.where((F.col("ts") > floor_ts) & (F.col("ts") <= lit_ts(as_of))))


def loadable_points(rows: DataFrame) -> DataFrame:
    """One point per (signal, ts) of the selected rows that have a number and a definite time."""
    rows = rows.where((F.col("status") == "ok") & F.col("v").isNotNull())
    return rows.groupBy("machine", "signal_id", "ts").agg(F.max("v").alias("value"))


def _as_dt(value) -> dt.datetime:
    if isinstance(value, dt.datetime):
        return value
    return dt.datetime.fromisoformat(str(value))


def _scan_from(as_of, days_back, cursor) -> dt.datetime:
    """Lowest time any signal can need: the earliest cursor or the default start."""
    start = _as_dt(as_of) - dt.timedelta(days=DEFAULT_DAYS_BACK if days_back is None else days_back)
    low = None if cursor is None else cursor.agg(F.min("last_ts")).first()[0]
    return start if low is None else min(low, start)


def fact_cursor_advance(ingested: DataFrame, work: DataFrame, cursor: DataFrame | None = None) -> DataFrame:
    """New cursor per signal id of the work list: the latest ingested time, else the previous
    cursor, else NULL.  A backfill of older facts leaves the cursor where it is."""
    latest = ingested.groupBy("signal_id").agg(F.max("ts").alias("_new"))
    ids = work.select("signal_id").distinct()
    out = ids.join(latest, "signal_id", "left")
    if cursor is not None:
        out = out.join(cursor.select("signal_id", F.col("last_ts").alias("_old")), "signal_id", "left")
        last = F.greatest("_new", "_old")
    else:
        last = F.col("_new")
    return out.select("signal_id", last.alias("last_ts"))


def ingest_stats(facts: DataFrame, dim: DataFrame, handlers: DataFrame, machines: DataFrame, handler: str,
                 ingested: DataFrame, seconds: float | None = None, work: DataFrame | None = None) -> DataFrame:
    """Per UTC day: rows loaded and rows dropped for an unparseable value or an ambiguous or
    nonexistent wall time (all selected rows, before the cursor filter)."""
    work = handler_signals(handlers, machines, dim, handler) if work is None else work
    rows = selected_rows(facts, dim, work, machines)
    day = F.coalesce(F.to_date("ts"), F.to_date(F.col("sample_dt").cast("timestamp")))
    errors = rows.where((F.col("status") != "ok") | F.col("v").isNull()).groupBy(day.alias("day")).agg(
        F.count("*").alias("n_errors"))
    loaded = ingested.groupBy(F.to_date("ts").alias("day")).agg(F.count("*").alias("n_loaded"))
    return loaded.join(errors, "day", "full").select(
        "day", F.coalesce(F.col("n_loaded"), F.lit(0)).alias("n_loaded"),
        F.coalesce(F.col("n_errors"), F.lit(0)).alias("n_errors"),
        F.lit(seconds).cast("double").alias("seconds"),
    )


# ---------------------------------------------------------------- ranges loaded so far

def unloaded_ranges(work: DataFrame, ledger: DataFrame | None, as_of, days_back: int) -> DataFrame:
    """Per signal of the work list, the time ranges of the last ``days_back`` days that the ledger doesn't list.

    The ledger (``signal_id``, ``from_ts``, ``to_ts``) holds a row for each range loaded; ranges may overlap.
    """
    wanted = work.select("signal_id", _bounds(as_of, days_back).alias("from_ts"), lit_ts(as_of).alias("to_ts")).distinct()
    return wanted if ledger is None else missing_ranges(wanted, ledger, "signal_id")


def rows_in_ranges(facts: DataFrame, dim: DataFrame, work: DataFrame, machines: DataFrame, ranges: DataFrame) -> DataFrame:
    """Selected fact rows inside their signal's ``ranges``, including those that cannot be loaded.

    Only the time spans of the ranges are scanned.  Rows without a definite UTC time are placed by their local time.
    """
    merged = merge_ranges(ranges.select("from_ts", "to_ts").distinct(), [])
    spans = [tuple(row) for row in merged.orderBy("from_ts").limit(PUSHED_SPANS + 1).collect()]
    if len(spans) > PUSHED_SPANS:
        spans = [tuple(merged.agg(F.min("from_ts"), F.max("to_ts")).first())]
    rows = selected_rows(facts, dim, work, machines, spans)
    place = F.coalesce("ts", F.col("sample_dt").cast("timestamp"))
    own = broadcast_if_small(ranges.select(F.col("signal_id").alias("_id"), "from_ts", "to_ts"))
    inside = (F.col("signal_id") == F.col("_id")) & (place > F.col("from_ts")) & (place <= F.col("to_ts"))
    return rows.join(own, inside).drop("_id", "from_ts", "to_ts")


def backfill_gaps(facts: DataFrame, dim: DataFrame, handlers: DataFrame, machines: DataFrame, ledger: DataFrame | None,
                  as_of, days_back: int, handler: str | None = None) -> DataFrame:
    """Points of the last ``days_back`` days that lie in no range loaded before, for one or all handlers.

    The ledger alone decides, not what the store holds; with the ranges of this run added to it, the next run finds
    nothing.
    """
    work = materialize(handler_signals(handlers, machines, dim, handler))
    ranges = materialize(unloaded_ranges(work, ledger, as_of, days_back))
    return loadable_points(rows_in_ranges(facts, dim, work, machines, ranges))


def quarantined_rows(rows: DataFrame, handler: str) -> DataFrame:
    """The handler's rows that cannot be loaded, with the reason and the number of equal copies."""
    reason = F.when(F.col("status") != "ok", F.col("status")).when(F.col("v").isNull(), "value")
    day = F.coalesce(F.to_date("ts"), F.to_date(F.col("sample_dt").cast("timestamp")))
    bad = rows.select(F.lit(handler).alias("handler"), "signal_id", "sample_dt",
                      F.coalesce("value", F.lit("")).alias("value"), reason.alias("reason"), day.alias("day"))
    return bad.where("reason is not null").groupBy(*bad.columns).agg(F.count("*").alias("copies"))


def merged_stats(stored: DataFrame | None, points: DataFrame, quarantine: DataFrame, handler: str, seconds: float) -> DataFrame:
    """Statistics per handler and day over all runs.

    Loaded rows add up, since no run loads a fact again.  Errors are counted in the quarantine, which holds each bad
    row once however often it was read.  ``seconds`` is that of the last run that touched the day.
    """
    errors = quarantine.groupBy("handler", "day").agg(F.sum("copies").alias("n_errors"))
    loaded = points.groupBy(F.lit(handler).alias("handler"), F.to_date("ts").alias("day")).agg(
        F.count("*").alias("n_loaded"), F.lit(seconds).alias("seconds"), F.lit(1).alias("run"))
    if stored is not None:
        loaded = loaded.unionByName(stored.select("handler", "day", "n_loaded", "seconds", F.lit(0).alias("run")))
    loaded = loaded.groupBy("handler", "day").agg(F.sum("n_loaded").alias("n_loaded"), F.max_by("seconds", "run").alias("seconds"))
    return loaded.join(errors, ["handler", "day"], "full").select(
        "handler", "day", F.coalesce("n_loaded", F.lit(0)).alias("n_loaded"), F.coalesce("n_errors", F.lit(0)).alias("n_errors"),
        F.coalesce("seconds", F.lit(seconds)).alias("seconds"),
    )


def _fact_clock(facts: DataFrame):
    row = facts.agg(F.min("sample_dt").alias("lo"), F.max("sample_dt").alias("hi")).first()
    hi, lo = row["hi"], row["lo"]
    as_of = dt.datetime(hi.year, hi.month, hi.day) + dt.timedelta(days=2)
    return as_of, (as_of - dt.datetime(lo.year, lo.month, lo.day)).days + 1


def _params(spark, base, handler, as_of, days_back):
    facts, dim, handlers, machines = _load(spark, base, "parameter_fact", "parameter_dim", "fact_handlers", "machines")
    handler = handler or _first_handler(handlers)
    if as_of is None:
        as_of, clock_days = _fact_clock(facts)
        days_back = clock_days if days_back is None else days_back
    return facts, dim, handlers, machines, handler, as_of, days_back


def run_fact_ingest(spark: SparkSession, base: str, handler: str | None = None, as_of=None, days_back: int | None = None,
                    cursor: DataFrame | None = None) -> DataFrame:
    facts, dim, handlers, machines, handler, as_of, days_back = _params(spark, base, handler, as_of, days_back)
    return fact_ingest(facts, dim, handlers, machines, handler, as_of, days_back, cursor)


def work_list(handlers: DataFrame, machines: DataFrame, dim: DataFrame, handler: str) -> DataFrame:
    """The handler's work list computed once for all stages of a run (it is configuration sized:
    flagged machines times the handler's parameter names)."""
    return materialize(handler_signals(handlers, machines, dim, handler))


def run_fact_cursor_advance(spark: SparkSession, base: str, handler: str | None = None, as_of=None,
                            days_back: int | None = None, cursor: DataFrame | None = None) -> DataFrame:
    facts, dim, handlers, machines, handler, as_of, days_back = _params(spark, base, handler, as_of, days_back)
    work = work_list(handlers, machines, dim, handler)
    ingested = fact_ingest(facts, dim, handlers, machines, handler, as_of, days_back, cursor, work)
    return fact_cursor_advance(ingested, work, cursor)


def run_ingest_stats(spark: SparkSession, base: str, handler: str | None = None, as_of=None,
                     days_back: int | None = None) -> DataFrame:
    facts, dim, handlers, machines, handler, as_of, days_back = _params(spark, base, handler, as_of, days_back)
    work = work_list(handlers, machines, dim, handler)
    ingested = fact_ingest(facts, dim, handlers, machines, handler, as_of, days_back, work=work)
    return ingest_stats(facts, dim, handlers, machines, handler, ingested, work=work)


def ingest_run(spark: SparkSession, base: str, state_root: str, handler: str, as_of, days_back: int | None = None) -> DataFrame:
    """One ingest run with durable state under ``state_root``; returns the handler's new cursors.

    Without ``days_back`` each signal continues from its cursor (at first 7 days before ``as_of``).  With it, the run is
    a backfill: it loads those parts of the last ``days_back`` days that no earlier run has loaded.

    The fact table is scanned once; points, quarantine and statistics come from the rows read.  New points are appended
    to ``state_root/store``; then cursors, the ledger of loaded ranges, quarantine and statistics become current at once.
    Before the append, the ledger lists the ranges as begun.  If a run finds such ranges, an earlier one was stopped, and
    it leaves out the points that the store already holds.
    """
    started = time.monotonic()
    facts, dim, handlers, machines = _load(spark, base, "parameter_fact", "parameter_dim", "fact_handlers", "machines")
    root = state_root.rstrip("/")
    state = published_tables(spark, f"{root}/state")
    cursor, entries = state.get("cursor"), state.get("ledger")
    work = work_list(handlers, machines, dim, handler)
    ledger = None if entries is None else entries.where("loaded").drop("loaded")
    if days_back is not None:
        ranges = unloaded_ranges(work, ledger, as_of, days_back)
    else:
        start = _bounds(as_of, None)
        ranges = work.select("signal_id", start.alias("from_ts"), lit_ts(as_of).alias("to_ts")).distinct()
        if cursor is not None:
            ranges = ranges.join(cursor, "signal_id", "left").select("signal_id", F.coalesce("last_ts", "from_ts").alias("from_ts"), "to_ts")
    ranges = materialize(ranges.where("from_ts < to_ts"))
    rows = materialize(rows_in_ranges(facts, dim, work, machines, ranges))
    points = materialize(loadable_points(rows))
    new = points.select("machine", F.col("signal_id").alias("signal"), "ts", "value")
    begun = ranges.select("signal_id", "from_ts", "to_ts", F.lit(False).alias("loaded"))
    if entries is not None:
        if not entries.where("not loaded").isEmpty():
            stored = read_if_exists(spark, f"{root}/store", STORED)
            new = new if stored is None else new.join(stored.select(*KEY), KEY, "left_anti")
        begun = entries.unionByName(begun)
    publish_tables(spark, f"{root}/state", {"ledger": begun})
    write_points(new, f"{root}/store")
    new_cursor = fact_cursor_advance(points, work, cursor)
    bad = quarantined_rows(rows, handler)
    if "quarantine" in state:
        bad = keyed_upsert(state["quarantine"], bad, ["handler", "signal_id", "sample_dt", "value"])
    bad = materialize(bad)
    loaded = merge_ranges(ranges if ledger is None else ledger.unionByName(ranges), ["signal_id"]).withColumn("loaded", F.lit(True))
    done = F.expr("l.signal_id = b.signal_id and l.from_ts <= b.from_ts and l.to_ts >= b.to_ts")
    # ranges that another handler's stopped run has begun stay listed
    left = begun.where("not loaded").alias("b").join(loaded.alias("l"), done, "left_anti")
    publish_tables(spark, f"{root}/state", {
        # cursors of other handlers' signals stay
        "cursor": new_cursor if cursor is None else keyed_upsert(cursor, new_cursor, ["signal_id"]),
        "ledger": loaded.unionByName(left),
        "quarantine": bad,
        "ingest_stats": merged_stats(state.get("ingest_stats"), points, bad, handler, time.monotonic() - started),
    })
    return new_cursor
