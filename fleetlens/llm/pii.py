"""Personal data in whole texts: fixed formats, and identifiers that bootstrapped contexts give away.

E-mail addresses, IP addresses, payment cards and phone numbers are found by their formats.  They are the seeds
of a graph between contexts (one or two words before or after an identifier) and the values seen in them: a context that
mostly introduces seeds of one kind gets a high score, passes it on to its other values, and these to their
contexts.  Values that only good contexts introduce are identifiers no fixed format covers.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.llm.components import saved
from fleetlens.session import table_path

KINDS = ("email", "ip", "card", "phone")
#: Rounds in which scores pass between contexts and values.
ROUNDS = 3
#: Different seed values a context needs, and the score from which a context and a value are trusted.
MIN_SEEDS, TRUSTED = 5, 0.8
#: Characters before and after an identifier in which its context words are looked for.
REACH = 80

ADDRESS_CHARS = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
DIGIT = re.compile("[0-9]")
IDENTIFIER = re.compile(r"(?<![^\s\"'(<\[])[^\s\"'()<>\[\]]*?[0-9][^\s\"'()<>\[\]]*+")
BEFORE = re.compile(r"(?:(\S+)\s+)?(?<!\S)(\S+)\s+\S*$")
AFTER = re.compile(r"\S*\s+(\S+)(?:\s+(\S+))?")

Span = tuple[str, int, int]


def find_emails(text: str) -> Iterator[tuple[int, int]]:
    """Leftmost addresses that do not overlap, in time linear in the text."""
    after, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > after and text[start - 1] in ADDRESS_CHARS:
            start -= 1
        domain = DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            yield start, domain.end()
            after = domain.end()
        at = text.find("@", max(after, at + 1))


def luhn(digits: str) -> bool:
    total = sum(map(int, digits[-1::-2]))
    return (total + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])) % 10 == 0


def find_formats(text: str) -> list[Span]:
    """Spans (kind, start, end) of the fixed formats, by start and then kind; offsets count characters."""
    found = [("email", a, b) for a, b in find_emails(text)]
    if DIGIT.search(text):
        for m in IP.finditer(text):
            parts = [p.lstrip("0") or "0" for p in m[0].split(".")]
            if all(len(p) <= 3 and int(p) <= 255 for p in parts):
                found.append(("ip", *m.span()))
        for m in CARD.finditer(text):
            digits = m[0].replace(" ", "").replace("-", "")
            if 14 <= len(digits) <= 19 and luhn(digits):
                found.append(("card", *m.span()))
        for m in PHONE.finditer(text) if "+" in text else ():
            if 10 <= sum(map(str.isdigit, m[0])) <= 15:
                found.append(("phone", *m.span()))
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0])))


def contexts_of(text: str, start: int, end: int) -> Iterator[str]:
    """One and two words on each side of a value, whose place is marked by ``_``."""
    if words := BEFORE.search(text[max(0, start - REACH) : start].lower()):
        yield f"{words[2]} _"
        if words[1]:
            yield f"{words[1]} {words[2]} _"
    if words := AFTER.match(text[end : end + REACH].lower()):
        yield f"_ {words[1]}"
        if words[2]:
            yield f"_ {words[1]} {words[2]}"


def candidates(text: str, known: list[Span]) -> Iterator[tuple[str, str, str | None, int, int]]:
    """(context, value, kind, start, end) of seeds and of other words with digits; these have no kind."""
    covered = sorted((a, b) for _, a, b in known)
    for kind, a, b in known:
        for context in contexts_of(text, a, b):
            yield context, text[a:b].lower(), kind, a, b
    if DIGIT.search(text):
        at = 0
        for m in IDENTIFIER.finditer(text):
            while at < len(covered) and covered[at][1] <= m.start():
                at += 1
            if at == len(covered) or covered[at][0] >= m.end():
                for context in contexts_of(text, *m.span()):
                    yield context, m[0].lower(), None, *m.span()


SPAN = "struct<kind:string,start:long,end:long>"
SEEN = "struct<context:string,value:string,kind:string,start:long,end:long>"


ARROW_SPAN = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])
ARROW_SEEN = pa.struct([("context", pa.string()), ("value", pa.string()), *ARROW_SPAN])


def _scan(batches):
    for batch in batches:
        texts = [t or "" for t in batch.column("text").to_pylist()]
        known = [find_formats(t) for t in texts]
        seen = [list(candidates(t, spans)) for t, spans in zip(texts, known)]
        yield pa.RecordBatch.from_arrays(
            [batch.column("id"), batch.column("row"), pa.array(known, pa.list_(ARROW_SPAN)), pa.array(seen, pa.list_(ARROW_SEEN))],
            ["id", "row", "spans", "seen"],
        )


def trusted_contexts(seen: DataFrame, rounds: int = ROUNDS) -> DataFrame:
    """(``context``, ``kind``, ``score``) of the contexts that give away identifiers, from all of ``seen``.

    A context's score for a kind is the mean score of the different values it introduces; seeds score 1 for
    their kind.  A context counts from ``MIN_SEEDS`` scored values on.  A value takes the best score of its
    contexts, which lets it support contexts without any seed in the next round.
    """
    links = saved(seen.select("context", "value", "kind").distinct())
    sizes = links.groupBy("context").agg(F.count_distinct("value").alias("n"))
    seeds = links.where("kind is not null").select("value", "kind", F.lit(1.0).alias("score")).distinct()
    scored, contexts = seeds, None
    for _ in range(rounds):
        supported = links.select("context", "value").distinct().join(scored, "value").groupBy("context", "kind").agg(
            F.count("*").alias("seeds"), F.sum("score").alias("total")
        )
        contexts = saved(
            supported.where(F.col("seeds") >= MIN_SEEDS).join(sizes, "context")
            .select("context", "kind", (F.col("total") / F.col("n")).alias("score"))
            .where(F.col("score") >= TRUSTED)
        )
        if contexts.isEmpty():
            break
        new = links.where("kind is null").select("context", "value").join(contexts, "context")
        new = new.join(seeds.select("value"), "value", "left_anti").groupBy("value", "kind").agg(F.max("score").alias("score"))
        scored = seeds.unionByName(new)
    return contexts


def find_personal_data(df: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """(``id``, ``base``, ``extra``) for every row: spans (``kind``, ``start``, ``end``) in characters.

    ``base`` holds the fixed formats, ``extra`` what trusted contexts add outside them.  NULL texts are empty;
    rows with equal or NULL ids are all returned with the spans of their own text; an empty table gives an
    empty result; other columns are ignored.
    """
    rows = df.select(F.col(id_col).cast("long").alias("id"), F.xxhash64(text_col).alias("row"), F.col(text_col).alias("text"))
    scanned = saved(rows.mapInArrow(_scan, f"id long, row long, spans array<{SPAN}>, seen array<{SEEN}>"))
    seen = scanned.select("id", "row", F.inline("seen"))
    contexts = trusted_contexts(seen)
    best = contexts.groupBy("context").agg(F.max(F.struct("score", F.col("kind").alias("found"))).alias("best"))
    # of a value's contexts the best one names its kind
    named = seen.where("kind is null").join(best, "context").groupBy("id", "row", "start", "end").agg(F.max("best").alias("best"))
    extra = named.groupBy("id", "row").agg(
        F.collect_list(F.struct(F.col("best.found").alias("kind"), "start", "end")).alias("extra")
    ).select(F.col("id").alias("_id"), F.col("row").alias("_row"), "extra")
    joined = scanned.join(extra, F.col("id").eqNullSafe(F.col("_id")) & (F.col("row") == F.col("_row")), "left")
    return joined.select("id", F.col("spans").alias("base"), F.coalesce("extra", F.array().cast(f"array<{SPAN}>")).alias("extra"))


def written(spans: Column) -> Column:
    """``kind:start:end`` of each span, comma-joined, by start and then in the order of ``KINDS``."""
    rank = lambda s: F.array_position(F.array(*map(F.lit, KINDS)), s["kind"])
    keyed = F.transform(spans, lambda s: F.struct(s["start"], rank(s), s["end"], s["kind"].alias("kind")))
    return F.array_join(
        F.transform(F.array_sort(keyed), lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ","
    )


def run_personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Personal data in every document: counts and a checksum of the fixed formats, and all spans."""
    docs = spark.read.parquet(table_path(sf_dir, "documents")).select("doc_id", "text")
    found = find_personal_data(docs, "doc_id", "text")
    count = lambda kind: F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select(
        F.col("id").alias("doc_id"), *map(count, KINDS),
        F.sha2(written(F.col("base")).cast("binary"), 256).alias("base_sha256"),
        written(F.concat("base", "extra")).alias("spans"),
    )
