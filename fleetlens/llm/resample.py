"""Importance resampling: draw documents whose word runs look like those of a target collection.

Features are runs of one to ``LONGEST`` words, hashed into buckets.  A bucket's gain compares its share among the
target's features with its share in the corpus; a document's weight is the sum of its features' gains, and Gumbel noise
on top of the weights turns "the highest scores" into a draw without replacement.

Texts are taken in batches: joined with a sentinel between documents, searched for words in one pass, and word runs
that reach over a document's end are masked by the documents' offsets before anything is counted.  Checksums of runs
are put together from those of the distinct words.
"""

from __future__ import annotations

import math
import re
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.operators.lineage import materialize
from fleetlens.session import table_path

BUCKETS = 10_000
LONGEST = 3
LEAST_WORDS = 20
DRAWN_PERCENT = 5
SEED = 42
#: Letters and digits of ASCII in lower case, and every byte of other characters, stay; the rest become blanks.
LETTERS = bytes(c if c >= 128 or chr(c).isalnum() else 32 for c in bytes(range(256)).lower())
WORD = re.compile(rb"[^ ]+")
#: Stands between the texts of a batch as a word of its own; no text has it after ``LETTERS``.
SENTINEL = b"\0"
#: Bytes of text that are searched at a time, unless one text has more.
BATCH_BYTES = 4_000_000
#: Positions inside a partition in the numbers that Spark gives to sorted rows.
IN_PARTITION = 33


def _zeros_appended() -> np.ndarray:
    """What a checksum becomes when up to ``TABLE_LENGTH`` zero bytes follow, by length, byte of it and byte value."""
    step = np.zeros(256, np.uint32)
    for value in range(256):
        step[value ^ 255] = crc32(bytes([value])) ^ 0xFF000000
    table = [np.arange(256, dtype=np.uint32) << np.arange(0, 32, 8, dtype=np.uint32)[:, None]]
    for _ in range(TABLE_LENGTH):
        table.append(table[-1] >> 8 ^ step[table[-1] & 255])
    return np.concatenate(table).reshape(-1)


#: Longest blank and word whose checksums are put together by table.
TABLE_LENGTH = 48
ZEROS = _zeros_appended()


def word_runs(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Document number and bucket of every feature of ``texts``, and the number of words of each text."""
    joined = (b" " + SENTINEL + b" ").join([*(text.translate(LETTERS) for text in texts), b""])
    found = pa.array(WORD.findall(joined), pa.binary()).dictionary_encode()
    codes, words = found.indices.to_numpy(), found.dictionary.to_numpy(zero_copy_only=False).tolist()
    ends = np.flatnonzero(codes == words.index(SENTINEL))
    places = np.arange(len(codes))
    owner = np.searchsorted(ends, places)
    alone = np.array(list(map(crc32, words)), np.uint32)
    following = np.array([crc32(b" " + word) for word in words], np.uint32)
    size = np.array(list(map(len, words))) + 1
    rows = np.minimum(size, TABLE_LENGTH) * 1024
    run, owners, hashes = alone[codes], [], []
    for length in range(1, LONGEST + 1):
        if length > 1:
            added = codes[length - 1 :]
            run, row, longer = run[:-1], rows[added], following[added]
            for part in range(4):
                longer = longer ^ ZEROS[row + part * 256 + (run >> np.uint32(8 * part) & np.uint32(255))]
            for i in np.flatnonzero(size[added] > TABLE_LENGTH).tolist():
                longer[i] = crc32(b" " + words[added[i]], int(run[i]))
            run = longer
        # a run that reaches its document's end holds the sentinel
        inside = places[: len(run)] + length - 1 < ends[owner[: len(run)]]
        owners.append(owner[: len(run)][inside])
        hashes.append(run[inside] % np.uint32(BUCKETS))
    return np.concatenate(owners), np.concatenate(hashes).astype(np.int64), np.diff(ends, prepend=-1) - 1


def _text_batches(texts: list[bytes]):
    """(first, last) of stretches of texts with at most ``BATCH_BYTES`` bytes, or of one longer text."""
    first = size = 0
    for i, text in enumerate(texts):
        if i > first and size + len(text) > BATCH_BYTES:
            yield first, i
            first, size = i, 0
        size += len(text)
    if first < len(texts):
        yield first, len(texts)


def _count_buckets(batches):
    counts = np.zeros(BUCKETS, np.int64)
    for batch in batches:
        texts = batch.column(0).to_pylist()
        for first, last in _text_batches(texts):
            counts += np.bincount(word_runs(texts[first:last])[1], minlength=BUCKETS)
    used = np.flatnonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used])], ["bucket", "n"])


def _bytes(column: str):
    return F.coalesce(F.col(column), F.lit("")).cast("binary")


def bucket_counts(df: DataFrame, text_col: str) -> np.ndarray:
    """Features of all texts of ``df`` by bucket; ``BUCKETS`` numbers, whatever the size of ``df``."""
    counted = df.select(_bytes(text_col).alias("text")).mapInArrow(_count_buckets, "bucket long, n long")
    out = np.zeros(BUCKETS, np.int64)
    for row in counted.groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        out[row["bucket"]] = row["n"]
    return out


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of each bucket's smoothed shares in target and corpus, rounded down."""
    all_corpus, all_target = float(corpus.sum() + BUCKETS), float(target.sum() + BUCKETS)
    pairs = zip(corpus.astype(float).tolist(), target.astype(float).tolist())
    return np.array([math.floor(1000 * math.log((t + 1) * all_corpus / ((s + 1) * all_target))) for s, t in pairs], np.int64)


def _weigh(gains: np.ndarray):
    def weigh(batches):
        for batch in batches:
            texts = batch.column(1).to_pylist()
            for first, last in _text_batches(texts):
                owner, bucket, words = word_runs(texts[first:last])
                count = last - first
                # sums of whole numbers below 2^53 are exact
                weights = np.bincount(owner, gains[bucket], count).astype(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, count), pa.array(words), pa.array(np.bincount(owner, minlength=count)), pa.array(weights)],
                    ["id", "n_words", "n_features", "weight"],
                )

    return weigh


def resample(
    df: DataFrame, id_col: str, text_col: str, target: DataFrame, target_text: str,
    percent: int = DRAWN_PERCENT, least_words: int = LEAST_WORDS, seed: int = SEED,
) -> DataFrame:
    """``id``, ``n_words``, ``n_features``, ``weight``, ``score`` and ``rank`` of every row of ``df``.

    Of the rows with at least ``least_words`` words, ``percent`` of a hundred are drawn: those with the highest scores,
    ties to the smaller id.  ``rank`` numbers them from 1 and is NULL for all others.  NULL texts have no words; the
    noise of a NULL id is that of the empty string; rows that repeat are drawn apart; an empty table gives an empty
    result; an empty target leaves all gains to the smoothing; other columns are ignored.
    """
    gains = bucket_gains(bucket_counts(df, text_col), bucket_counts(target, target_text))
    weighed = df.select(F.col(id_col).cast("long").alias("id"), _bytes(text_col).alias("text")).mapInArrow(
        _weigh(gains), "id long, n_words long, n_features long, weight long"
    )
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("id").cast("string"), F.lit(""))), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 4294967296.0
    # sorting reads its input twice, the first time to find the partitions' limits
    scored = materialize(weighed.withColumn("score", F.col("weight") + F.floor(-1000 * F.log(-F.log(uniform)))))
    order = [F.col("n_words") < least_words, F.desc("score"), F.col("id")]
    # sorted rows are numbered inside their partition, and partitions by the rows before them
    numbered = materialize(scored.orderBy(*order).withColumn("_at", F.monotonically_increasing_id()))
    part = F.shiftright("_at", IN_PARTITION)
    sizes = numbered.groupBy(part.alias("part")).agg(F.count("*").alias("n"), F.count_if(F.col("n_words") >= least_words).alias("able"))
    before, starts, able = 0, {}, 0
    for row in sizes.orderBy("part").collect():  # one row per partition
        starts[row["part"]] = before
        before += row["n"]
        able += row["able"]
    if not starts:
        return numbered.withColumn("rank", F.lit(None).cast("long")).drop("_at")
    start = F.element_at(F.create_map(*[F.lit(x).cast("long") for pair in starts.items() for x in pair]), part)
    place = start + F.col("_at") - F.shiftleft(part, IN_PARTITION) + 1
    return numbered.withColumn("rank", F.when(place <= percent * able // 100, place)).drop("_at")


def run_benchmark_like_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Weight and score of every document, and the rank of those drawn to resemble the benchmark's texts."""
    docs, benchmark = (spark.read.parquet(table_path(sf_dir, name)) for name in ("documents", "benchmark"))
    drawn = resample(docs, "doc_id", "text", benchmark, "text")
    return drawn.select(F.col("id").alias("doc_id"), "n_features", "weight", "score", "rank")
