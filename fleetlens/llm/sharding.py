"""Sharding by proportional stratified interleaving: every shard has the mixture of the whole."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetlens.llm.components import saved
from fleetlens.llm.mixing import mix_sources
from fleetlens.llm.ranking import ROWS_PER_BUCKET, bucket_bits, hash_bucket, with_position
from fleetlens.session import table_path

SHARDS = 40
SEED = 17
#: Bytes that a record takes besides its text.
RECORD_OVERHEAD = 16


def interleave_shards(df: DataFrame, shards: int, id_col: str, source_col: str, seed: int = SEED) -> DataFrame:
    """Add ``shard`` (0 to ``shards`` - 1) and ``slot`` (gapless from 0 within the shard) to every row.

    Rows of a source are shuffled by a seeded hash of their id and ranked.  Sorting all rows by the
    fraction ``(rank + 1/2) / rows of the source`` interleaves the sources in proportion, and equal cuts
    of that order give shards whose row counts differ by at most one and whose share of any source
    differs from the whole by less than two rows.

    NULL sources form a source of their own; rows with equal or NULL ids all get places, in no promised
    order among themselves; an empty table gives an empty result.  Columns of the input named ``shard`` or
    ``slot`` are replaced.
    """
    df = df.drop("shard", "slot")
    rows = df.count()
    bits = bucket_bits(rows)
    shuffled = df.withColumn("_order", F.xxhash64(F.lit(seed), F.col(id_col)))
    ranked = with_position(
        shuffled, [source_col], hash_bucket(F.col("_order"), bits), ["_order", id_col], "_rank", "_source_rows"
    )
    placed = ranked.withColumn("_fraction", (F.col("_rank") + 0.5) / F.col("_source_rows"))
    cut = F.floor(F.col("_fraction") * (1 << bits))
    ordered = with_position(placed, [], cut, ["_fraction", "_order", id_col], "_position")
    shard = F.expr(f"_position * {shards} div {max(1, rows)}")
    first = F.expr(f"(shard * {rows} + {shards - 1}) div {shards}")
    return (
        ordered.withColumn("shard", shard.cast("int"))
        .withColumn("slot", F.col("_position") - first)
        .drop("_order", "_rank", "_source_rows", "_fraction", "_position")
    )


def shards_in_mix_order(
    df: DataFrame, shards: int, id_col: str, source_col: str, weights: dict[str | None, float] | None = None
) -> DataFrame:
    """The shards of ``interleave_shards``, with the slots of each shard in the order of the mix.

    A reader that takes a shard slot by slot meets the sources at their target ``weights`` (see ``mix_sources``).
    Places are found on ids and sources alone; whole rows are moved once, to meet their places.
    """
    df = df.drop("shard", "slot")
    row = F.xxhash64(*df.columns)
    mixed = saved(mix_sources(df.select(id_col, source_col, row.alias("_row")), id_col, source_col, weights))
    dealt = saved(interleave_shards(mixed, shards, id_col, source_col).select("_row", "mix_position", "shard"))
    bucket = F.expr(f"mix_position div {ROWS_PER_BUCKET * shards}")
    places = with_position(dealt, ["shard"], bucket, ["mix_position"], "slot")
    places = places.groupBy("_row").agg(F.collect_list(F.struct("shard", "slot")).alias("_places"))
    # rows that repeat in full share a list of places and take one each
    nth = F.row_number().over(Window.partitionBy("_row").orderBy("_row"))
    placed = df.withColumn("_row", row).join(places, "_row").withColumn("_place", F.get("_places", nth - 1))
    return placed.select(*df.columns, "_place.shard", "_place.slot")


def run_document_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Shard of every document, with the size and checksum that a loader verifies."""
    text = F.coalesce(F.col("text"), F.lit(""))
    docs = spark.read.parquet(table_path(sf_dir, "documents")).select(
        "doc_id",
        "source",
        (F.octet_length(text) + RECORD_OVERHEAD).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
    )
    return interleave_shards(docs, SHARDS, "doc_id", "source").select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"), "source",
    )
