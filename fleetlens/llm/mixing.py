"""Mixing sources to target weights with a proportionate-fair (Pfair) block schedule.

Each source is cut into blocks of rows.  A source of weight ``w`` must have had its ``j``-th block by slot
``ceil(j / w)`` and not before slot ``floor((j - 1) / w)``; running the released block with the earliest
deadline in every slot keeps each source within one block of its share at any time.  The schedule repeats
after a fixed number of slots, so only one period is scheduled here; every row finds its own slot from its
rank by arithmetic.
"""

from __future__ import annotations

import heapq

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.llm.ranking import bucket_bits, hash_bucket, with_position
from fleetlens.session import table_path

#: Slots of one period: weights are rounded to multiples of 1 / PERIOD.
PERIOD = 1000
BLOCK_ROWS = 16
#: Exponent of the target weights: below 1, small sources get more than their share.
TEMPERING = 0.7
SEED = 29

PHASE_SCHEMA = "_key string, phase int, first_block long, end_block long, first_slot long, quota long, length long, missing long"
SLOT_SCHEMA = "_key string, phase int, job long, offset long, release long, deadline long"


def quotas(weights: dict[str, float], period: int) -> dict[str, int]:
    """Whole slots per period for each source: largest remainders, at least one slot each."""
    period = max(period, len(weights))
    total = sum(weights.values())
    exact = {k: w / total * period for k, w in weights.items()}
    out = {k: max(1, int(x)) for k, x in exact.items()}
    while (gap := period - sum(out.values())) != 0:
        if gap > 0:
            out[max(out, key=lambda k: (exact[k] - out[k], k))] += 1
        else:
            out[min((k for k in out if out[k] > 1), key=lambda k: (exact[k] - out[k], k))] -= 1
    return out


def period_schedule(quota: dict[str, int]) -> list[tuple[str, int, int, int]]:
    """(source, job, release, deadline) for each slot of one period, earliest deadline first."""
    period = sum(quota.values())
    jobs = sorted((j * period // n, -(-(j + 1) * period // n), k, j) for k, n in quota.items() for j in range(n))
    ready: list[tuple[int, str, int, int]] = []
    out, at = [], 0
    for slot in range(period):
        while at < len(jobs) and jobs[at][0] <= slot:
            release, deadline, k, j = jobs[at]
            heapq.heappush(ready, (deadline, k, j, release))
            at += 1
        deadline, k, j, release = heapq.heappop(ready)
        out.append((k, j, release, deadline))
    return out


def plan_phases(rows: dict[str, int], weights: dict[str, float], block_rows: int, period: int):
    """Phases and slot tables of the whole mix.

    A phase lasts until a source has no blocks left; the others go on at their weights relative to each
    other.  A short last block always closes its phase, so ``missing`` rows are constant within a phase.
    """
    blocks = {k: -(-n // block_rows) for k, n in rows.items() if n}
    done = dict.fromkeys(blocks, 0)
    phases, slots, start, missing, phase = [], [], 0, 0, 0
    while blocks:
        quota = quotas({k: weights[k] for k in blocks}, period)
        order = period_schedule(quota)
        length = len(order)
        offsets: dict[str, list[int]] = {k: [] for k in quota}
        for slot, (k, job, release, deadline) in enumerate(order):
            offsets[k].append(slot)
            slots.append((k, phase, job, slot, release, deadline))
        left = {k: blocks[k] - done[k] for k in blocks}
        last = {k: (n - 1) // quota[k] * length + offsets[k][(n - 1) % quota[k]] for k, n in left.items()}
        ended = min(last, key=last.get)
        end = last[ended] + 1
        for k in blocks:
            used = end // length * quota[k] + sum(o < end % length for o in offsets[k])
            phases.append((k, phase, done[k], done[k] + used, start, quota[k], length, missing))
            done[k] += used
        missing += blocks[ended] * block_rows - rows[ended]
        start += end
        phase += 1
        del blocks[ended]
    return phases, slots


def mix_sources(
    df: DataFrame,
    id_col: str,
    source_col: str,
    weights: dict[str | None, float] | None = None,
    block_rows: int = BLOCK_ROWS,
    period: int = PERIOD,
    seed: int = SEED,
) -> DataFrame:
    """Give every row its place in a mix of the sources at target weights.

    Adds ``mix_position`` (gapless from 0), ``mix_slot`` (the block's slot), ``mix_release`` and
    ``mix_deadline`` (the slots between which the block was due).  All rows are kept: when a source has run
    out, the rest continue at their relative weights.  ``weights`` maps each source to a positive number; by
    default the row count to the power ``TEMPERING``.  Sources without a weight get the smallest one given.

    NULL is a source of its own; rows with equal or NULL ids all get places; an empty table gives an empty
    result.  Input columns with the names of added ones are replaced.  One row per source reaches the driver.
    """
    added = ["mix_position", "mix_slot", "mix_release", "mix_deadline"]
    spark = df.sparkSession
    keyed = df.drop(*added).withColumn("_key", F.coalesce(F.concat(F.lit("="), source_col), F.lit("")))
    rows = {r["_key"]: r["n"] for r in keyed.groupBy("_key").agg(F.count("*").alias("n")).collect()}
    if weights:
        given = {"" if k is None else f"={k}": float(w) for k, w in weights.items()}
        if min(given.values()) <= 0:
            raise ValueError("weights must be positive")
        target = {k: given.get(k, min(given.values())) for k in rows}
    else:
        target = {k: n**TEMPERING for k, n in rows.items()}
    phases, slots = plan_phases(rows, target, block_rows, period)
    phase_table = spark.createDataFrame(phases, PHASE_SCHEMA)
    slot_table = spark.createDataFrame(slots, SLOT_SCHEMA)

    bits = bucket_bits(sum(rows.values()))
    shuffled = keyed.withColumn("_order", F.xxhash64(F.lit(seed), F.col(id_col)))
    ranked = with_position(shuffled, ["_key"], hash_bucket(F.col("_order"), bits), ["_order", id_col], "_rank")
    blocks = ranked.withColumn("_block", F.expr(f"_rank div {block_rows}"))
    # both tables have at most (sources x period) rows, whatever the number of documents
    in_phase = blocks.join(
        F.broadcast(phase_table.withColumnRenamed("_key", "_k")),
        (F.col("_key") == F.col("_k")) & (F.col("_block") >= F.col("first_block")) & (F.col("_block") < F.col("end_block")),
    ).drop("_k").withColumn("job", F.expr("(_block - first_block) % quota"))
    placed = in_phase.join(F.broadcast(slot_table), ["_key", "phase", "job"])
    period_start = F.expr("first_slot + (_block - first_block) div quota * length")
    slot = period_start + F.col("offset")
    return placed.select(
        *[c for c in df.columns if c not in added],
        (slot * block_rows + F.col("_rank") % block_rows - F.col("missing")).alias("mix_position"),
        slot.alias("mix_slot"),
        (period_start + F.col("release")).alias("mix_release"),
        (period_start + F.col("deadline")).alias("mix_deadline"),
    )


def run_source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Order in which training reads all documents, sources tempered towards small ones."""
    docs = spark.read.parquet(table_path(sf_dir, "documents")).select("doc_id", "source")
    return mix_sources(docs, "doc_id", "source")


def in_mix_order(df: DataFrame, id_col: str, source_col: str, weights: dict[str | None, float] | None = None) -> DataFrame:
    """``df`` with its rows in the order of the mix, so files written from it are read at the target weights."""
    placed = mix_sources(df, id_col, source_col, weights)
    return placed.repartitionByRange("mix_position").sortWithinPartitions("mix_position").select(*df.columns)
