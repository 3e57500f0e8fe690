"""SimHash near-duplicate groups through an inverted index of positional fingerprint bytes."""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.llm.components import connected_components, saved
from fleetlens.session import table_path

#: Words of one shingle, seed of its XXH64 hash, and largest number of differing fingerprint bits of a link.
SHINGLE_WORDS = 4
HASH_SEED = 42
MAX_BITS = 4
#: Shingles whose bits are counted at once, which bounds the memory that a very long text takes.
BLOCK = 1 << 16
#: Longest index list whose pairs are joined directly; longer ones are linked block by block.
LIST_ROWS = 100
#: Distinct fingerprints that one task puts into the index.
PRINTS_PER_TASK = 10_000


def text_fingerprint(text: str | None, words: int = SHINGLE_WORDS) -> int:
    """64-bit SimHash of the word shingles of ``text``; NULL and blank texts give 0.

    Letters A-Z are lower-cased and words are split at ASCII white space.  A bit is set if it is set in more
    than half of the shingle hashes, repeats included; a text shorter than one shingle is one shingle.
    """
    tokens = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not tokens:
        return 0
    joined = b" ".join(tokens)
    gaps = np.flatnonzero(np.frombuffer(joined, np.uint8) == 32)
    starts = [0, *(gaps + 1).tolist()]
    ends = [*gaps.tolist(), len(joined)][words - 1 :] or [len(joined)]
    digest = xxhash.xxh64_intdigest
    ones = np.zeros(64, np.int64)
    for at in range(0, len(ends), BLOCK):
        hashes = np.array(
            [digest(joined[a:b], HASH_SEED) for a, b in zip(starts[at : at + BLOCK], ends[at : at + BLOCK])], np.uint64
        )
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.uint32)
    majority = np.packbits(ones * 2 > len(ends), bitorder="little")
    return int(majority.view(np.uint64)[0])


def _fingerprint_batches(batches, words: int):
    for batch in batches:
        signed = np.array([text_fingerprint(t, words) for t in batch.column(1).to_pylist()], np.uint64).view(np.int64)
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(signed, pa.int64())], ["id", "fingerprint"])


def fingerprints(df: DataFrame, id_col: str, text_col: str, words: int = SHINGLE_WORDS) -> DataFrame:
    """(``id``, ``fingerprint`` as signed 64-bit number) for every row."""
    narrow = df.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    return narrow.mapInArrow(lambda batches: _fingerprint_batches(batches, words), "id long, fingerprint long")


def _forest(prints: np.ndarray, ids: np.ndarray, max_bits: int) -> list[tuple[int, int]]:
    """Links that connect the fingerprints as all links within ``max_bits`` would, without loops."""
    waiting = np.arange(len(prints))
    links = []
    while len(waiting):
        queue, waiting = [waiting[0]], waiting[1:]
        while queue and len(waiting):
            at = queue.pop()
            near = np.bitwise_count(prints[waiting] ^ prints[at]) <= max_bits
            found, waiting = waiting[near], waiting[~near]
            links += [(ids[at], ids[x]) for x in found]
            queue += found.tolist()
    return links


def shared_lists(classes: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Index rows (``set``, ``bytes``, ``fingerprint``, ``first_id``, ``n``) of the lists that hold ``n`` > 1 fingerprints.

    Every fingerprint is listed under each set of ``8 - max_bits`` of its positional bytes.
    """
    if not 0 <= max_bits < 8:
        raise ValueError("max_bits must be between 0 and 7")
    masks = [
        sum(0xFF << 8 * p for p in kept) - (1 << 64 if 7 in kept else 0)
        for kept in combinations(range(8), 8 - max_bits)
    ]
    keys = F.explode(
        F.array(*[F.struct(F.lit(i).alias("set"), F.col("fingerprint").bitwiseAND(F.lit(m)).alias("bytes")) for i, m in enumerate(masks)])
    )
    # each fingerprint becomes many index rows, so tasks are cut by rows; by their bytes a few would hold them all
    spread = classes.repartition(max(1, -(-classes.count() // PRINTS_PER_TASK)), "fingerprint")
    index = spread.select("fingerprint", "first_id", keys.alias("_k")).select("fingerprint", "first_id", "_k.set", "_k.bytes")
    repeated = index.groupBy("set", "bytes").agg(F.count("*").alias("n")).where("n > 1")
    # Spark sizes the index like the fingerprints before they were listed, and would send all of it to every executor
    return index.join(repeated.hint("merge"), ["set", "bytes"])


def near_links(classes: DataFrame, max_bits: int = MAX_BITS, list_rows: int = LIST_ROWS) -> DataFrame:
    """Links (``a``, ``b``) between ``classes`` (``fingerprint``, ``first_id``) of distinct fingerprints.

    Two fingerprints that differ in at most ``max_bits`` bits differ in at most as many of their eight bytes,
    so they share at least ``8 - max_bits`` bytes at equal positions.  The inverted index lists each
    fingerprint under every set of that many positional bytes; a pair that meets in a list has reached the
    guaranteed number of matches, and only such pairs are verified bit by bit.

    Pairs of short lists come from a join.  A list above ``list_rows`` is cut into blocks, each pair of blocks
    is one group, and it returns a spanning forest of its links: connected as by all links, but linear in size.
    """
    listed = saved(shared_lists(classes, max_bits))
    short = listed.where(F.col("n") <= list_rows)
    left = short.select("set", "bytes", F.col("fingerprint").alias("fa"), F.col("first_id").alias("a"))
    right = short.select("set", "bytes", F.col("fingerprint").alias("fb"), F.col("first_id").alias("b"))
    close = F.bit_count(F.col("fa").bitwiseXOR(F.col("fb"))) <= max_bits
    links = left.join(right, ["set", "bytes"]).where((F.col("a") < F.col("b")) & close).select("a", "b")

    blocks = F.ceil(F.col("n") / list_rows)
    long = listed.where(F.col("n") > list_rows).withColumn("block", F.pmod(F.xxhash64("first_id"), blocks))
    other = F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1))
    paired = long.select("*", other.alias("other")).select(
        "set", "bytes", "fingerprint", "first_id",
        F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"),
    )

    def link(rows: pd.DataFrame) -> pd.DataFrame:
        prints, ids = rows["fingerprint"].to_numpy(np.int64).view(np.uint64), rows["first_id"].to_numpy()
        return pd.DataFrame(_forest(prints, ids, max_bits), columns=["a", "b"], dtype="int64")

    return links.union(paired.groupBy("set", "bytes", "low", "high").applyInPandas(link, "a long, b long")).distinct()


def near_duplicates(
    df: DataFrame, id_col: str, text_col: str, words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS
) -> DataFrame:
    """(``id``, ``fingerprint``, ``component``) for every row of ``df``.

    Fingerprints that differ in at most ``max_bits`` bits are linked; ``component`` is the smallest id that
    links reach, the row's own included.  NULL and blank texts have fingerprint 0 and are linked like others.
    Repeated rows are all returned.  A row with a NULL id gets the component of its fingerprint, NULL if no row
    with an id is linked to it.  An empty table gives an empty result; other columns are ignored.
    """
    prints = saved(fingerprints(df, id_col, text_col, words))
    classes = prints.where("id is not null").groupBy("fingerprint").agg(F.min("id").alias("first_id"))
    found = connected_components(near_links(classes, max_bits))
    named = classes.join(found, classes["first_id"] == found["node"], "left").select(
        F.col("fingerprint").alias("_print"), F.coalesce("component", "first_id").alias("component")
    )
    return prints.join(named, prints["fingerprint"] == named["_print"], "left").select("id", "fingerprint", "component")


def run_simhash_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Near-duplicate group of every document by its SimHash fingerprint."""
    docs = spark.read.parquet(table_path(sf_dir, "documents")).select("doc_id", "text")
    return near_duplicates(docs, "doc_id", "text").select(
        F.col("id").alias("doc_id"),
        F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"),
        F.col("component").alias("component_id"),
    )


def drop_near_duplicates(df: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``df`` with one row of each near-duplicate group, the one with the smallest id; columns unchanged.

    Of rows that share an id one stays.  Rows with a NULL id stay only if no row with an id is linked to them.
    """
    groups = near_duplicates(df, id_col, text_col)
    first = groups.where(F.col("id").eqNullSafe(F.col("component"))).groupBy("id").agg(F.count("*").alias("copies"))
    first = saved(first)
    kept = df.join(first.select(F.col("id").alias("_id")), F.col(id_col).eqNullSafe(F.col("_id")), "left_semi")
    if first.where((F.col("copies") > 1) & F.col("id").isNotNull()).isEmpty():
        return kept
    with_id = kept.where(F.col(id_col).isNotNull()).dropDuplicates([id_col])
    return with_id.unionByName(kept.where(F.col(id_col).isNull()))
