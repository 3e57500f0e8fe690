"""On-demand requests: parse feed snapshots, keep the stored request table in step with them, and
build per-recipient expiry digests.

Applying snapshots one after another is a fold, but the state of a request after a snapshot only
depends on the previous *change-relevant* event of the same id, so the whole history is computed
at once: each (snapshot, id) is an event - seen, quarantined (differing copies), or absent right
after being seen - and ``lag``/``last`` windows per id decide New, Updated, Deleted and
Deleted-New.  Windows are partitioned by id; an id has at most two events per snapshot.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetlens.functions.timegrid import lit_ts
from fleetlens.operators.joins import broadcast_if_small
from fleetlens.operators.lineage import materialize
from fleetlens.operators.upsert import publish_tables, published_tables, read_if_exists
from fleetlens.session import use_utc
from fleetlens.sources.tables import read_table

# A valid address starts with: optional double quote, one or more of letters, digits and -.`?{},
# then '@', word characters, '.', word characters.  Only the start is anchored.
EMAIL_PATTERN = r'^"?[-a-zA-Z0-9.`?{}]+@\w+\.\w+'
REQUEST_TIME_PATTERN = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{1,6}$"
FIELDS = ["description", "component", "start_time", "end_time", "emails", "validated", "owner"]
DIGEST_SUBJECT = "On-demand ADC request expirations"
EXPIRE_PERIOD_DAYS = 50


def _feed(spark: SparkSession, base: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, base, "request_feed")


def trimmed(c: str) -> Column:
    t = F.trim(F.col(c))
    return F.when(t != "", t)


def request_time(c: str) -> Column:
    """``yyyy-MM-ddTHH:mm:ss.ffffff`` as UTC, rounded half up to the second; other forms NULL."""
    t = F.trim(F.col(c))
    parsed = F.try_to_timestamp(F.regexp_replace(t, "T", " "), F.lit("yyyy-MM-dd HH:mm:ss.[SSSSSS][SSSSS][SSSS][SSS][SS][S]"))
    rounded = F.date_trunc("second", parsed + F.expr("INTERVAL 500 MILLISECONDS"))
    return F.when(t.rlike(REQUEST_TIME_PATTERN), rounded)


def address_ok(e: Column) -> Column:
    return (F.trim(e) != "") & e.rlike(EMAIL_PATTERN)


def request_parse(feed: DataFrame) -> DataFrame:
    """Feed rows as request records with the validity flag."""
    goskey = trimmed("goskey")
    comp = trimmed("component")
    emails = F.when(
        F.col("email").isNotNull(), F.array_join(F.transform("email", lambda e: F.coalesce(F.trim(e), F.lit(""))), ",")
    )
    rec = feed.select(
        "feed_time", F.trim("id").alias("id"), trimmed("description").alias("description"),
        F.when(goskey.isNotNull(), F.concat(comp, F.lit("."), goskey)).otherwise(comp).alias("component"),
        request_time("starttime").alias("start_time"), request_time("endtime").alias("end_time"),
        emails.alias("emails"), trimmed("owner").alias("owner"),
    )
    valid = (
        F.col("description").isNotNull() & F.col("start_time").isNotNull() & F.col("end_time").isNotNull()
        & F.col("emails").isNotNull() & F.forall(F.split("emails", ","), address_ok)
    )
    return rec.withColumn("validated", F.coalesce(valid, F.lit(False))).select(
        "feed_time", "id", "description", "component", "start_time", "end_time", "emails", "owner", "validated"
    )


def run_request_parse(spark: SparkSession, base: str) -> DataFrame:
    return request_parse(_feed(spark, base))


def request_validity(parsed: DataFrame) -> DataFrame:
    pieces = F.split("emails", ",")
    return parsed.select(
        "feed_time", "id", "validated",
        F.coalesce(F.size(pieces), F.lit(0)).cast("int").alias("n_addresses"),
        F.coalesce(F.size(F.filter(pieces, lambda e: ~address_ok(e))), F.lit(0)).cast("int").alias("n_bad_addresses"),
    )


def run_request_validity(spark: SparkSession, base: str) -> DataFrame:
    return request_validity(request_parse(_feed(spark, base)))


REQUEST_PARSE_SQL = r"""
WITH t AS (SELECT feed_time, trim(id) AS id, nullif(trim(description), '') AS description, nullif(trim(component), '') AS component,
                  nullif(trim(goskey), '') AS goskey, trim(starttime) AS st, trim(endtime) AS et, nullif(trim(owner), '') AS owner,
                  CASE WHEN email IS NOT NULL THEN array_to_string(list_transform(email, lambda e: coalesce(trim(e), '')), ',') END AS emails
           FROM request_feed),
p AS (SELECT timezone('UTC', feed_time) AS feed_time, id, description,
        CASE WHEN goskey IS NOT NULL THEN component || '.' || goskey ELSE component END AS component,
        CASE WHEN regexp_full_match(st, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{1,6}')
             THEN date_trunc('second', try_strptime(st, '%Y-%m-%dT%H:%M:%S.%f') + INTERVAL 500 MILLISECOND) END AS start_time,
        CASE WHEN regexp_full_match(et, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{1,6}')
             THEN date_trunc('second', try_strptime(et, '%Y-%m-%dT%H:%M:%S.%f') + INTERVAL 500 MILLISECOND) END AS end_time,
        emails, owner FROM t)
SELECT *, coalesce(description IS NOT NULL AND start_time IS NOT NULL AND end_time IS NOT NULL AND emails IS NOT NULL
   AND list_bool_and(list_transform(string_split(emails, ','), lambda e: trim(e) <> '' AND regexp_matches(e, '^"?[-a-zA-Z0-9.`?{}]+@[A-Za-z0-9_]+\.[A-Za-z0-9_]+'))), false) AS validated
FROM p
"""

REQUEST_VALIDITY_SQL = f"""
WITH r AS ({REQUEST_PARSE_SQL})
SELECT feed_time, id, validated, CAST(coalesce(len(string_split(emails, ',')), 0) AS INTEGER) AS n_addresses,
  CAST(coalesce(len(list_filter(string_split(emails, ','), lambda e: NOT (trim(e) <> '' AND regexp_matches(e, '^"?[-a-zA-Z0-9.`?{{}}]+@[A-Za-z0-9_]+\\.[A-Za-z0-9_]+')))), 0) AS INTEGER) AS n_bad_addresses
FROM r
"""


# ---------------------------------------------------------------- sync

# A stored table enters the fold as a snapshot taken before every real one (its deleted rows are
# then marked absent just after it), so later snapshots see it exactly as an earlier sync left it.
STORED_AT = "0001-01-01 00:00:00"
STORED_DELETED_AT = "0001-01-01 00:00:01"


def snapshot_events(parsed: DataFrame, stored: DataFrame | None = None) -> DataFrame:
    """One event per (snapshot, id): 'S' seen with its values, 'Q' differing copies, and 'A' when
    an id seen or quarantined in one snapshot is missing from the next.  With ``stored`` (a
    request table) its rows are seen at ``STORED_AT`` and its deleted rows absent right after.

    The rows are shuffled once, by id; everything after that (copies per snapshot, the next
    sighting of the id, the events) runs inside those partitions, and so does the fold that reads
    the events.  Only the distinct snapshot times, a small table, are broadcast.
    """
    rows = parsed.select("feed_time", "id", F.struct(*FIELDS).alias("v"), F.lit(False).alias("_deleted"))
    if stored is not None:
        rows = rows.unionByName(stored.select(
            F.lit(STORED_AT).cast("timestamp").alias("feed_time"), "id",
            F.struct(*[F.col(c).cast(rows.schema["v"].dataType[c].dataType).alias(c) for c in FIELDS]).alias("v"),
            (F.col("state") == "Deleted").alias("_deleted"),
        ))
    snaps = rows.select("feed_time").distinct()
    nxt = broadcast_if_small(snaps.select("feed_time", F.lead("feed_time").over(Window.orderBy("feed_time")).alias("next_time")))
    copies = rows.repartition("id").groupBy("feed_time", "id").agg(
        F.collect_set("v").alias("_vs"), F.max("_deleted").alias("_deleted"))
    w = Window.partitionBy("id").orderBy("feed_time")
    seen = copies.join(nxt, "feed_time").select(
        "feed_time", "id", "next_time", "_deleted", "_vs", F.lead("feed_time").over(w).alias("_next_seen"),
    )
    gone = F.col("next_time").isNotNull() & (F.col("_next_seen").isNull() | (F.col("_next_seen") != F.col("next_time")))
    no_values = F.lit(None).cast(rows.schema["v"].dataType)

    def event(t, kind, v):
        return F.struct(t.alias("feed_time"), kind.alias("kind"), v.alias("v"))

    one = F.size("_vs") == 1
    events = F.array(
        event(F.col("feed_time"), F.when(one, "S").otherwise("Q"), F.when(one, F.col("_vs")[0]).otherwise(no_values)),
        F.when(gone, event(F.col("next_time"), F.lit("A"), no_values)),
        F.when(F.col("_deleted"), event(F.lit(STORED_DELETED_AT).cast("timestamp"), F.lit("A"), no_values)),
    )
    return seen.select("id", F.explode(events).alias("_e")).where(F.col("_e").isNotNull()).select(
        F.col("_e.feed_time").alias("feed_time"), "id", F.col("_e.kind").alias("kind"), F.col("_e.v").alias("v"))


def _old_values(v: Column) -> Column:
    def show(c):
        return F.coalesce(v[c].cast("string"), F.lit("None"))

    return F.concat_ws(", ", *[F.concat(F.lit(c + "="), show(c)) for c in FIELDS])


def sync_changes(events: DataFrame) -> DataFrame:
    """Every state change of the store: (feed_time, id, state, values, update_action)."""
    ev = events.where(F.col("kind") != "Q")
    w = Window.partitionBy("id").orderBy("feed_time")
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    ev = ev.select(
        "*",
        F.last(F.when(F.col("kind") == "S", F.col("v")), ignorenulls=True).over(before).alias("prev_v"),
    )
    # kind of the previous event among those after the first sighting
    ev = ev.withColumn("_stored", F.col("prev_v").isNotNull()).withColumn(
        "_prev_kind", F.lag(F.when(F.col("_stored") | (F.col("kind") == "S"), F.col("kind"))).over(w)
    )
    changed = F.lit(False)
    for c in FIELDS:
        changed = changed | ~F.col("v")[c].eqNullSafe(F.col("prev_v")[c])
    state = (
        F.when((F.col("kind") == "S") & ~F.col("_stored"), "New")
        .when((F.col("kind") == "S") & (F.col("_prev_kind") == "A"), "Deleted-New")
        .when((F.col("kind") == "S") & changed, "Updated")
        .when((F.col("kind") == "A") & F.col("_stored") & (F.col("_prev_kind") != "A"), "Deleted")
    )
    # an 'A' that follows a no-op 'A' sees _prev_kind 'A'; one after 'S' sees 'S'
    out = ev.withColumn("state", state).where(F.col("state").isNotNull())
    action = F.when(F.col("state").isin("Updated", "Deleted-New"),
                    F.concat(F.col("state"), F.lit(": Old values: "), _old_values(F.col("prev_v")))).otherwise(F.col("state"))
    vals = F.when(F.col("state") == "Deleted", F.col("prev_v")).otherwise(F.col("v"))
    return out.select("feed_time", "id", "state", vals.alias("v"), action.alias("update_action"))


STORE_COLUMNS = ["id", *FIELDS, "last_updated", "state", "update_action"]


def sync_parsed(parsed: DataFrame, stored: DataFrame | None = None) -> DataFrame:
    """The request table after applying the parsed snapshots in time order to ``stored`` (an
    earlier result of this function; None for an empty table)."""
    changes = sync_changes(snapshot_events(parsed, stored))
    if stored is not None:
        changes = changes.where(F.col("feed_time") > F.lit(STORED_DELETED_AT).cast("timestamp"))
    last = changes.groupBy("id").agg(F.max_by(F.struct("feed_time", "state", "v", "update_action"), "feed_time").alias("_l"))
    out = last.select(
        "id", *[F.col("_l.v")[c].alias(c) for c in FIELDS],
        F.col("_l.feed_time").alias("last_updated"), F.col("_l.state").alias("state"), F.col("_l.update_action").alias("update_action"),
    )
    if stored is None:
        return out
    untouched = stored.select(*STORE_COLUMNS).join(out.select("id"), "id", "left_anti")
    return out.unionByName(untouched.select(*[F.col(c).cast(out.schema[c].dataType) for c in STORE_COLUMNS]))


def request_sync(feed: DataFrame, stored: DataFrame | None = None) -> DataFrame:
    """The stored request table after applying every snapshot of the feed in time order."""
    return sync_parsed(request_parse(feed), stored)


def run_request_sync(spark: SparkSession, base: str, table_root: str | None = None) -> DataFrame:
    """Sync the request table from the whole feed; with ``table_root`` the feed is applied to the tables there."""
    feed = _feed(spark, base)
    if table_root is None:
        return request_sync(feed)
    apply_snapshots(spark, table_root, request_parse(feed))
    return read_request_store(spark, table_root)


# ---------------------------------------------------------------- history

VERSION_COLUMNS = ["id", "valid_from", "state", *FIELDS, "update_action"]


def request_versions(parsed: DataFrame, stored: DataFrame | None = None) -> DataFrame:
    """A row for every change that the parsed snapshots make to ``stored``: the request right after it.

    A version is valid from its snapshot's time until the id's next version.  The order of the rows doesn't matter.
    """
    changes = sync_changes(snapshot_events(parsed, stored)).where(F.col("feed_time") > F.lit(STORED_DELETED_AT).cast("timestamp"))
    return changes.select("id", F.col("feed_time").alias("valid_from"), "state", *[F.col("v")[c].alias(c) for c in FIELDS], "update_action")


def request_history(versions: DataFrame) -> DataFrame:
    """Versions with the time each was valid; ``valid_to`` is NULL for the last one of an id."""
    following = F.lead("valid_from").over(Window.partitionBy("id").orderBy("valid_from"))
    return versions.select("id", "valid_from", following.alias("valid_to"), "state", "description", "component", "start_time",
                           "end_time", "emails", "validated", "owner")


def requests_at(versions: DataFrame, before=None) -> DataFrame:
    """The request table after all changes, or after those made before a time."""
    if before is not None:
        versions = versions.where(F.col("valid_from") < F.lit(before).cast("timestamp"))
    last = versions.groupBy("id").agg(F.max_by(F.struct(*VERSION_COLUMNS[1:]), "valid_from").alias("_l"))
    return last.select("id", *[F.col("_l")[c].alias(c) for c in FIELDS], F.col("_l.valid_from").alias("last_updated"),
                       F.col("_l.state").alias("state"), F.col("_l.update_action").alias("update_action"))


def differing_copies(parsed: DataFrame) -> DataFrame:
    """All copies of ids that one snapshot lists with different values; the sync leaves these ids as they are."""
    copies = parsed.groupBy("feed_time", "id").agg(F.collect_set(F.struct(*FIELDS)).alias("_vs")).where(F.size("_vs") > 1)
    return copies.select("feed_time", "id", F.inline("_vs"))


def run_request_history(spark: SparkSession, base: str) -> DataFrame:
    return request_history(request_versions(request_parse(_feed(spark, base))))


def request_changes_per_snapshot(feed: DataFrame) -> DataFrame:
    """How many ids each snapshot made New, Updated, Deleted, Deleted-New, and quarantined."""
    events = snapshot_events(request_parse(feed))
    changes = sync_changes(events)
    counts = changes.groupBy("feed_time").agg(
        *[F.count_if(F.col("state") == s).alias(n) for s, n in
          (("New", "n_new"), ("Updated", "n_updated"), ("Deleted", "n_deleted"), ("Deleted-New", "n_readded"))]
    )
    quarantined = events.where(F.col("kind") == "Q").groupBy("feed_time").agg(F.count("*").alias("n_quarantined"))
    snaps = feed.select("feed_time").distinct()
    cols = ["n_new", "n_updated", "n_deleted", "n_readded", "n_quarantined"]
    return snaps.join(counts, "feed_time", "left").join(quarantined, "feed_time", "left").select(
        "feed_time", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in cols]
    )


def run_request_changes_per_snapshot(spark: SparkSession, base: str) -> DataFrame:
    return request_changes_per_snapshot(_feed(spark, base))


# ---------------------------------------------------------------- recipients and digests

def _recipient_rows(store: DataFrame) -> DataFrame:
    return store.select("*", F.explode(F.split("emails", ",")).alias("email")).where(F.col("email") != "").dropDuplicates(
        ["email", "id"]
    )


def request_recipients(store: DataFrame) -> DataFrame:
    """Every address with its stored requests ordered by end time (NULL last), then id."""
    rows = _recipient_rows(store)
    return rows.groupBy("email").agg(
        F.count("*").cast("int").alias("n_requests"),
        F.array_sort(F.collect_list(F.struct(F.col("end_time").isNull().alias("_nul"), "end_time", "id"))).alias("_r"),
    ).select("email", "n_requests", F.transform("_r", lambda r: r["id"]).alias("request_ids"))


def run_request_recipients(spark: SparkSession, base: str) -> DataFrame:
    return request_recipients(request_sync(_feed(spark, base)))


def _fmt(c: Column) -> Column:
    return F.coalesce(F.date_format(c, "yyyy-MM-dd HH:mm:ss"), F.lit(""))


def _escape(c: Column) -> Column:
    return F.replace(F.replace(F.replace(F.coalesce(c, F.lit("")), F.lit("&"), F.lit("&amp;")), F.lit("<"), F.lit("&lt;")),
                     F.lit(">"), F.lit("&gt;"))


def expiry_digest(store: DataFrame, as_of, expire_period_days: int = EXPIRE_PERIOD_DAYS) -> DataFrame:
    """One digest per recipient of the requests ending within the expire period, soonest first.

    The body is an HTML table with alternating row classes; deleted and invalid requests are
    included.
    """
    t = lit_ts(as_of)
    due = store.where((F.col("end_time") > t) & (F.col("end_time") < t + F.make_interval(days=F.lit(expire_period_days))))
    rows = _recipient_rows(due)
    item = F.struct("end_time", "id", "description", "start_time")
    grouped = rows.groupBy("email").agg(F.array_sort(F.collect_list(item)).alias("_r"))
    header = "<table><tr><th>id</th><th>description</th><th>start</th><th>end</th></tr>"

    def line(r, i):
        return F.concat(
            F.lit('<tr class="'), F.when(i % 2 == 0, "even").otherwise("odd"), F.lit('"><td>'), _escape(r["id"]),
            F.lit("</td><td>"), _escape(r["description"]), F.lit("</td><td>"), _fmt(r["start_time"]),
            F.lit("</td><td>"), _fmt(r["end_time"]), F.lit("</td></tr>"),
        )

    body = F.concat(F.lit(header), F.array_join(F.transform("_r", line), ""), F.lit("</table>"))
    return grouped.select(
        "email", F.lit(DIGEST_SUBJECT).alias("subject"), F.size("_r").cast("int").alias("n_requests"),
        F.transform("_r", lambda r: r["id"]).alias("request_ids"), body.alias("body"),
    )


def run_expiry_digest(spark: SparkSession, base: str, as_of=None, expire_period_days: int = EXPIRE_PERIOD_DAYS,
                      out_path: str | None = None) -> DataFrame:
    """Digests after syncing the whole feed; by default ``as_of`` is the last snapshot time.
    With ``out_path`` the digest table (email, subject, body) is written instead of mailing."""
    feed = _feed(spark, base)
    if as_of is None:
        as_of = feed.agg(F.max("feed_time")).first()[0]
    out = expiry_digest(request_sync(feed), as_of, expire_period_days)
    if out_path:
        out.select("email", "subject", "body").write.mode("errorifexists").parquet(out_path)
    return out


# ---------------------------------------------------------------- incremental application

def read_request_store(spark: SparkSession, root: str) -> DataFrame | None:
    """The request table maintained by :func:`apply_snapshots`, or None if there is none yet."""
    tables = published_tables(spark, root)
    return requests_at(tables["versions"]) if tables else None


def apply_snapshots(spark: SparkSession, root: str, parsed: DataFrame) -> bool:
    """Apply parsed snapshots, in whatever order they come, to the request tables under ``root``.

    ``root/snapshots`` keeps the rows of all snapshots.  If some are older than those applied before, the table is
    taken back to the time before them, and all snapshots from there on are applied again, so the result is always that
    of applying them in time order.  Current at once become: ``versions`` (see :func:`request_versions`),
    ``quarantine`` (see :func:`differing_copies`) and ``applied``, a checksum of each snapshot applied.  A snapshot
    delivered again changes nothing, rows that were missing from it do.  Returns False when nothing was new.
    """
    first = parsed.agg(F.min("feed_time")).first()[0]
    if first is None:
        return False
    since = F.col("feed_time") >= F.lit(first).cast("timestamp")
    log = f"{root.rstrip('/')}/snapshots"
    known = read_if_exists(spark, log, parsed.schema)
    fresh = parsed.distinct() if known is None else parsed.subtract(known.where(since))
    fresh.write.mode("append").parquet(log)
    rows = spark.read.schema(parsed.schema).parquet(log)
    marks = rows.where(since).distinct().groupBy("feed_time").agg(F.count("*").alias("n"), F.bit_xor(F.xxhash64(*rows.columns)).alias("mark"))
    state = published_tables(spark, root)
    changed = materialize(marks.subtract(state["applied"]) if state else marks)
    start = changed.agg(F.min("feed_time")).first()[0]
    if start is None:
        return False
    again = materialize(rows.where(F.col("feed_time") >= F.lit(start).cast("timestamp")))
    versions = request_versions(again, requests_at(state["versions"], start) if state else None)
    new = {"versions": versions, "quarantine": differing_copies(again), "applied": changed}
    if state:
        kept = {name: state[name].where(F.col(time) < F.lit(start).cast("timestamp")) for name, time in (("versions", "valid_from"), ("quarantine", "feed_time"))}
        kept["applied"] = state["applied"].join(changed, "feed_time", "left_anti")
        new = {name: kept[name].unionByName(df) for name, df in new.items()}
    publish_tables(spark, root, new)
    return True
