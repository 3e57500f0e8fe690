"""Removal of repeated substrings by a column-wise suffix index over the whole collection.

A byte is removed if it lies in a string of ``LENGTH`` bytes that also starts earlier in the collection.

Anchors (the smallest hashed ``GRAM`` bytes of every window of ``LENGTH`` bytes) cut texts into overlapping
fragments such that equal windows lie at equal distance from equal anchors.  Only fragments whose anchor repeats
are compared.  Each group of them is indexed column by column from the right: every round puts one more symbol in
front of each fragment and updates the sorted order (the Burrows-Wheeler transform of the collection) and the
common prefixes of neighbours.  Windows with a common prefix of ``LENGTH`` are equal, and the first one stays.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.session import table_path

LENGTH = 100
GRAM = 24
#: Windows that can share an anchor: those that contain its gram.
REACH = LENGTH - GRAM
#: Fragments that a task remembers so as not to send them again.
MOST_SENT = 200_000
PRIMES = [np.uint64(p) for p in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x27D4EB2F165667C5, 0xD6E8FEB86659FD93)]
HIGH = np.uint64(0xFFFFFFFF00000000)
LOW = np.uint64(0xFFFFFFFF)


def anchors(data: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hash, position, first window and last window of each anchor of a text."""
    if len(data) < LENGTH:
        none = np.zeros(0, np.int64)
        return none, none, none, none
    one = np.frombuffer(data, np.uint8).astype(np.uint64) + np.uint64(1)
    two = one[:-1] * PRIMES[0] + one[1:]
    four = two[:-2] * PRIMES[1] + two[2:]
    eight = four[:-4] * PRIMES[2] + four[4:]
    sixteen = eight[:-8] * PRIMES[3] + eight[8:]
    gram = sixteen[:-8] * PRIMES[4] + eight[16:]
    gram ^= gram >> np.uint64(29)
    gram *= PRIMES[0]
    gram ^= gram >> np.uint64(32)
    # the position in the low half makes the leftmost of equal grams the smallest
    least = (gram & HIGH) | np.arange(len(gram), dtype=np.uint64)
    width = 1
    while 2 * width <= REACH + 1:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    rest = REACH + 1 - width
    least = np.minimum(least[: len(least) - rest], least[rest:])
    at = (least & LOW).astype(np.int64)
    first = np.flatnonzero(np.diff(at, prepend=-1))
    last = np.append(first[1:], len(at)) - 1
    return gram[at[first]].view(np.int64), at[first], first, last


def first_windows(symbols: np.ndarray, owned: np.ndarray) -> np.ndarray:
    """Which windows of each fragment are the first of their kind.

    ``symbols`` has a row per fragment, in collection order, aligned so that column ``REACH`` is the anchor;
    ``owned`` says which of the windows starting at columns 0 to ``REACH`` exist.
    """
    count, columns = symbols.shape
    order, common = np.arange(count), np.zeros(count, np.uint8)
    out = np.zeros_like(owned)
    for column in range(columns - 1, -1, -1):
        head = symbols[order, column]
        moved = np.argsort(head, kind="stable")
        before, after = moved[:-1], moved[1:]
        # smallest common prefix between the old places of new neighbours
        shared = np.zeros(count, np.uint8)
        same = np.flatnonzero(head[before] == head[after])
        span, start = after[same] - before[same], before[same] + 1
        level, width = common, 1
        while len(same):
            now = (span >= width) & (span < 2 * width)
            if now.any():
                a, b = start[now], start[now] + span[now] - width
                shared[same[now] + 1] = np.minimum(np.minimum(level[a], level[b]), LENGTH - 1) + 1
            if 2 * width > span.max():
                break
            level = np.minimum(level[:-width], level[width:])
            width *= 2
        order, common = order[moved], shared
        if column <= REACH:
            runs = np.flatnonzero(common < LENGTH)
            candidates = np.where(owned[order, column], order, count)
            first = np.minimum.reduceat(candidates, runs)
            out[first[first < count], column] = True
    return out


def _anchor_rows(batches):
    for batch in batches:
        for key, row, text in zip(*(batch.column(i) for i in range(3))):
            hashes, at, first, last = anchors(text.as_py())
            if len(at):
                place = at << 14 | (at - first) << 7 | (at - last)
                same = [pa.array(np.full(len(at), c.as_py(), np.int64)) for c in (key, row)]
                yield pa.RecordBatch.from_arrays([*same, pa.array(hashes), pa.array(place)], ["key", "row", "hash", "place"])


def unpack(places: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Position, first window and last window from the packed form."""
    at = places >> 14
    return at, at - (places >> 7 & 127), at - (places & 127)


def _fragments(batches):
    """Fragments of each text, without those that an earlier text of the same task had."""
    sent: set[tuple[int, bytes]] = set()
    for batch in batches:
        for key, row, text, hashes, places in zip(*(batch.column(i).to_pylist() for i in range(5))):
            places = np.array(places, np.int64)
            _, first, last = unpack(places)
            parts = [text[a : b + LENGTH] for a, b in zip(first.tolist(), last.tolist())]
            new = []
            for i in np.argsort(places).tolist():
                known = int(places[i] >> 7 & 127), parts[i]
                if known not in sent:
                    sent.add(known)
                    new.append(i)
            if len(sent) > MOST_SENT:
                sent.clear()
            places, parts, hashes = places[new], [parts[i] for i in new], [hashes[i] for i in new]
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(parts), key)), pa.array(np.full(len(parts), row)), pa.array(hashes, pa.int64()),
                 pa.array(places), pa.array(places >> 7 & 127), pa.array(parts, pa.binary())],
                ["key", "row", "hash", "place", "lead", "fragment"],
            )


def _kept_windows(batches):
    """(``key``, ``row``, ``first``, ``last``): ranges of windows that start nowhere earlier."""
    table = pa.Table.from_batches(list(batches))
    if not table.num_rows:
        return
    table = table.sort_by([("key", "ascending"), ("row", "ascending"), ("place", "ascending")])
    places = table["place"].to_numpy()
    at, first, last = unpack(places)
    symbols = np.zeros((len(places), REACH + LENGTH), np.uint8)
    for i, (part, lead) in enumerate(zip(table["fragment"].to_pylist(), (at - first).tolist())):
        symbols[i, REACH - lead : REACH - lead + len(part)] = np.frombuffer(part, np.uint8)
    column = np.arange(REACH + 1)
    owned = (column >= (REACH - at + first)[:, None]) & (column <= (REACH - at + last)[:, None])
    kept = np.pad(first_windows(symbols, owned), ((0, 0), (1, 1))).astype(np.int8)
    change = np.diff(kept, axis=1)
    rows, starts = np.nonzero(change == 1)
    _, ends = np.nonzero(change == -1)
    shift = (at - REACH)[rows]
    yield pa.RecordBatch.from_arrays(
        [pa.array(table["key"].to_numpy()[rows]), pa.array(table["row"].to_numpy()[rows]), pa.array(starts + shift), pa.array(ends - 1 + shift)],
        ["key", "row", "first", "last"],
    )


def removed_runs(size: int, places: list[int] | None, kept: list[dict] | None) -> list[tuple[int, int]]:
    """Maximal runs of removed bytes (start, end) of a text of ``size`` bytes."""
    if not places:
        return []
    _, first, last = unpack(np.array(places, np.int64))
    repeated = np.zeros(size + 1, np.int64)
    np.add.at(repeated, first, 1)
    np.add.at(repeated, last + 1, -1)
    if kept:
        np.add.at(repeated, [k["first"] for k in kept], -1)
        np.add.at(repeated, [k["last"] + 1 for k in kept], 1)
    starts = np.flatnonzero(np.cumsum(repeated) > 0)
    if not len(starts):
        return []
    cut = np.flatnonzero(np.diff(starts) > LENGTH)
    return list(zip(starts[np.r_[0, cut + 1]].tolist(), (starts[np.r_[cut, len(starts) - 1]] + LENGTH).tolist()))


def _clean(batches):
    for batch in batches:
        rows = []
        for key, text, original, places, kept in zip(*(batch.column(i).to_pylist() for i in range(5))):
            if original:
                runs = removed_runs(len(text), places, kept)
            else:
                runs = [(0, len(text))] if len(text) >= LENGTH else []
            edges = [0, *(x for run in runs for x in run), len(text)]
            rest = b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2]))
            rows.append((key, len(text), [{"start": a, "end": b} for a, b in runs], rest))
        columns = zip(*rows) if rows else [[]] * 4
        types = [pa.int64(), pa.int64(), pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])), pa.binary()]
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], ["id", "n_bytes", "removed", "kept"])


def remove_repeats(df: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """(``id``, ``n_bytes``, ``removed``, ``kept``) for every row of ``df``.

    ``removed`` lists the maximal runs of removed bytes (``start``, ``end``) and ``kept`` holds all other bytes of
    the UTF-8 text.  "Earlier" means a smaller id, or an earlier start in the same text.  NULL texts are empty; a
    NULL id comes before all others; rows that repeat in full count as one text and get the same result; other
    columns are ignored; an empty table gives an empty result.
    """
    text = F.coalesce(F.col(text_col), F.lit("")).cast("binary")
    lowest = -(1 << 63)
    docs = df.select(F.coalesce(F.col(id_col).cast("long"), F.lit(lowest)).alias("key"), text.alias("text"))
    docs = docs.select("key", F.xxhash64("text").alias("row"), "text").repartition("key", "row")
    # of texts that are equal as a whole only the first takes part; a later one is removed as a whole
    originals = docs.groupBy(F.sha2("text", 256).alias("digest")).agg(F.min("key").alias("key"), F.first("row").alias("row"))
    originals = originals.select("key", "row", F.lit(True).alias("original"))
    found = docs.join(originals, ["key", "row"]).select("key", "row", "text").mapInArrow(
        _anchor_rows, "key long, row long, hash long, place long"
    )
    repeated = found.groupBy("hash").agg(F.count("*").alias("n")).where("n > 1").select("hash")
    # a set, since rows that repeat in full report the same places
    lists = found.join(repeated, "hash").groupBy("key", "row").agg(F.collect_set(F.struct("hash", "place")).alias("all"))
    lists = lists.select("key", "row", F.col("all.hash").alias("hashes"), F.col("all.place").alias("places"))
    by_order = docs.join(lists, ["key", "row"]).sortWithinPartitions("key", "row")
    fragments = by_order.select("key", "row", "text", "hashes", "places").mapInArrow(
        _fragments, "key long, row long, hash long, place long, lead long, fragment binary"
    )
    # each task has sent the first of its equal fragments; the first of all is taken where an anchor's fragments meet
    distinct = fragments.repartition("hash").groupBy("hash", "lead", "fragment").agg(F.min(F.struct("key", "row", "place")).alias("first"))
    kept = (
        distinct.select("hash", "first.*", "fragment")
        .mapInArrow(_kept_windows, "key long, row long, first long, last long")
        .groupBy("key", "row").agg(F.collect_list(F.struct("first", "last")).alias("windows"))
    )
    joined = docs.join(originals, ["key", "row"], "left").join(lists, ["key", "row"], "left").join(kept, ["key", "row"], "left")
    cleaned = joined.select("key", "text", F.coalesce("original", F.lit(False)).alias("original"), "places", "windows").mapInArrow(
        _clean, "id long, n_bytes long, removed array<struct<start:long,end:long>>, kept binary"
    )
    return cleaned.withColumn("id", F.when(F.col("id") != lowest, F.col("id")))


def run_repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What stays of every document without passages of 100 bytes or more that occur earlier."""
    docs = spark.read.parquet(table_path(sf_dir, "documents")).select("doc_id", "text")
    run = lambda total, r: total + r["end"] - r["start"]
    return remove_repeats(docs, "doc_id", "text").select(
        F.col("id").alias("doc_id"), "n_bytes",
        F.aggregate("removed", F.lit(0).cast("long"), run).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
