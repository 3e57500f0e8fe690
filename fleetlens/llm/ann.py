"""Approximate nearest neighbours by largest inner product: multiprobe p-stable hashing.

Gaussian projections cut into cells of equal width hash vectors into buckets, once per table.  A query visits its
own bucket and the neighbouring ones in the order of their estimated chance to hold near vectors; what all
tables find is merged and ranked by the exact inner product.  Vectors are hashed in ranges of length, each with
tables of its own, and a query that finds too few vectors is compared with all of them.
"""

from __future__ import annotations

from functools import cache
from itertools import product
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetlens.llm.components import saved
from fleetlens.session import table_path

NEIGHBOURS = 20
SEED = 11


class Hashing(NamedTuple):
    """Tables, projections per table, cell width for vectors of length one, and buckets visited per table.

    The defaults are for vectors without any structure, the hardest case: they find over 95 % of the true 20 nearest,
    but visit most vectors.  Clustered vectors need far fewer visits; :func:`measured` shows what other numbers give.
    """

    tables: int = 2
    projections: int = 5
    width: float = 2.0
    probes: int = 90


#: Most vectors of either side that one group compares at once.
BLOCK = 4096

@cache
def steps(projections: int) -> np.ndarray:
    """All ways to a neighbouring bucket, the bucket itself included."""
    return np.array(list(product((-1, 0, 1), repeat=projections)))


def usable(vector: Column) -> Column:
    """True for vectors whose components are all finite and not all zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def cells(vectors: np.ndarray, table: int, hashing: Hashing) -> tuple[np.ndarray, np.ndarray]:
    """Cell numbers of each vector in ``table`` and its place (0 to 1) inside each cell."""
    random = np.random.default_rng([SEED, table])
    directions, shift = random.standard_normal((vectors.shape[1], hashing.projections)), random.uniform(0, hashing.width, hashing.projections)
    at = (vectors @ directions + shift) / hashing.width
    whole = np.floor(at)
    return whole.astype(np.int64), at - whole


def bucket(cell: np.ndarray) -> np.ndarray:
    # numbers that wrap around only put more vectors into one bucket
    return (cell + 512) @ (1024 ** np.arange(cell.shape[-1], dtype=np.int64))


def probe_order(place: np.ndarray, probes: int) -> np.ndarray:
    """Indexes into :func:`steps`: the buckets with the smallest squared distance from the query to their cells."""
    up, down = (1 - place[:, None, :]) ** 2, place[:, None, :] ** 2
    step = steps(place.shape[1])
    distance = np.where(step == 1, up, np.where(step == -1, down, 0.0)).sum(axis=2)
    return np.argsort(distance, axis=1, kind="stable")[:, :probes]


def lengths_of(vectors: np.ndarray) -> np.ndarray:
    """Length of each row, also where the squares of its components are too small or too large for a double."""
    largest = np.abs(vectors).max(axis=1, keepdims=True)
    return largest * np.linalg.norm(vectors / largest, axis=1, keepdims=True)


def length_range(length):
    """Number of the range that holds ``length``; lengths in it differ by less than a factor of two."""
    return np.floor(np.log2(length) + 0.5).astype(np.int64)


def _hashed(frames, longest: dict[int, float], probing: bool, hashing: Hashing):
    """Rows (``table``, ``bucket``, ``class``, ``vector``): one per table, or one per visited bucket.

    ``longest`` has the largest length of each range; a query visits the tables of all ranges.
    """
    ranges = sorted(longest)
    for frame in frames:
        if frame.empty:
            continue
        vectors = np.stack(frame["vector"].to_numpy()).astype(np.float64)
        length = lengths_of(vectors)
        own = np.searchsorted(ranges, length_range(length[:, 0]))
        # one more component turns the largest inner product into the smallest distance
        scale = length if probing else np.array([longest[r] for r in ranges])[own][:, None]
        unit = np.hstack([vectors / scale, np.sqrt(np.maximum(0, 1 - (length / scale) ** 2))])
        for table in range(hashing.tables):
            cell, place = cells(unit, table, hashing)
            if probing:
                codes = bucket(cell[:, None, :] + steps(hashing.projections)[probe_order(place, hashing.probes)])
            else:
                codes = bucket(cell)[:, None]
            rows = np.repeat(np.arange(len(frame)), codes.shape[1])
            for number in range(len(ranges)) if probing else [own[rows]]:
                yield pd.DataFrame({
                    "table": number * hashing.tables + table, "bucket": codes.ravel(),
                    "class": frame["class"].to_numpy()[rows], "vector": frame["vector"].to_numpy()[rows],
                })


def measured(vectors: np.ndarray, queries: np.ndarray, hashing: Hashing, count: int = NEIGHBOURS) -> tuple[float, float]:
    """Recall and share of vectors compared for rows ``queries`` of a sample of ``vectors`` that fits into memory."""
    unit = vectors / lengths_of(vectors)
    seen = np.zeros((len(queries), len(unit)), bool)
    for table in range(hashing.tables):
        cell, place = cells(unit, table, hashing)
        own = cell[queries][:, None, :] + steps(hashing.projections)[probe_order(place[queries], hashing.probes)]
        seen |= np.stack([np.isin(bucket(cell), codes) for codes in bucket(own)])
    scores = unit[queries] @ unit.T
    seen[np.arange(len(queries)), queries] = False
    scores[np.arange(len(queries)), queries] = -np.inf
    best = np.argsort(-scores, axis=1)[:, :count]
    return float(np.take_along_axis(seen, best, 1).mean()), float(seen.mean())


def _best(base: pd.DataFrame, queries: pd.DataFrame, count: int) -> pd.DataFrame:
    """The ``count`` largest inner products of each query with the vectors of one group."""
    if base.empty or queries.empty:
        return pd.DataFrame({"query": [], "found": [], "score": []})
    base = base.sort_values("class")
    left = np.stack(queries["vector"].to_numpy()).astype(np.float64)
    scores = left @ np.stack(base["vector"].to_numpy()).astype(np.float64).T
    order = np.argsort(-scores, axis=1, kind="stable")[:, :count]
    rows = np.repeat(np.arange(len(left)), order.shape[1])
    return pd.DataFrame({
        "query": queries["class"].to_numpy()[rows], "found": base["class"].to_numpy()[order.ravel()],
        "score": scores[rows, order.ravel()],
    })


def _blocks(df: DataFrame, own: str, other: str, sizes: DataFrame) -> DataFrame:
    """Cut a hot bucket's rows into blocks ``own`` and repeat them for each block of the ``other`` side."""
    joined = df.join(sizes, ["table", "bucket"])
    return joined.withColumn(own, F.pmod(F.xxhash64("class"), F.col(f"{own}_blocks"))).withColumn(
        other, F.explode(F.sequence(F.lit(0).cast("long"), F.col(f"{other}_blocks") - 1))
    ).select("table", "bucket", "left", "right", "class", "vector")


def _compared(base: DataFrame, probes: DataFrame, count: int) -> DataFrame:
    """(``query``, ``found``, ``score``): the best of each bucket's vectors for the queries that visit it."""
    blocks = lambda d, name: d.groupBy("table", "bucket").agg(F.ceil(F.count("*") / BLOCK).alias(name))
    sizes = saved(blocks(base, "left_blocks").join(blocks(probes, "right_blocks"), ["table", "bucket"]))
    keys = ["table", "bucket", "left", "right"]
    return _blocks(base, "left", "right", sizes).groupBy(*keys).cogroup(
        _blocks(probes, "right", "left", sizes).groupBy(*keys)
    ).applyInPandas(lambda b, q: _best(b, q, count), "query long, found long, score double")


def nearest(df: DataFrame, id_col: str, vector_col: str, is_query: Column, count: int = NEIGHBOURS,
            hashing: Hashing = Hashing()) -> DataFrame:
    """(``query_id``, ``rank`` from 1, ``vec_id``, ``score``): the nearest rows found for each query row.

    ``is_query`` is a condition on the column ``id``; every other row is a candidate.  Ties go to the smaller id.
    Rows with a NULL id or an unusable vector take no part; of an id's rows the smallest vector counts, so
    repeated rows count once.  Equal vectors are searched once and expanded at the end.  Vectors must have
    the same length.  An empty table gives an empty result; other columns are ignored.
    """
    rows = df.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("vector"))
    rows = rows.where(F.col("id").isNotNull() & usable(F.col("vector"))).groupBy("id").agg(F.min("vector").alias("vector"))
    same = Window.partitionBy("vector").orderBy("id")
    first = rows.withColumn("n", F.row_number().over(same)).where(F.col("n") <= count + 1)
    classes = saved(
        first.groupBy("vector").agg(F.sort_array(F.collect_list("id")).alias("ids")).withColumn("class", F.get("ids", F.lit(0)))
    )
    asked = rows.where(is_query).join(classes.select("vector", "class"), "vector").select("id", "class")
    largest = F.array_max(F.transform("vector", lambda x: F.abs(x.cast("double"))))
    squares = F.aggregate("vector", F.lit(0.0), lambda s, x: s + (x / F.col("largest")) * (x / F.col("largest")))
    lengths = classes.withColumn("largest", largest).select((F.col("largest") * F.sqrt(squares)).alias("length")).groupBy(F.floor(F.log2("length") + 0.5).alias("range"))
    longest = {r["range"]: r["longest"] for r in lengths.agg(F.max("length").alias("longest")).collect()}

    kind = classes.schema["vector"].dataType.simpleString()
    schema = f"table int, bucket long, class long, vector {kind}"
    base = classes.select("class", "vector").mapInPandas(lambda f: _hashed(f, longest, False, hashing), schema)
    searched = classes.join(asked.select("class").distinct(), "class").select("class", "vector")
    probes = searched.mapInPandas(lambda f: _hashed(f, longest, True, hashing), schema)

    ranked = lambda key, id_name: Window.partitionBy(key).orderBy(F.desc("score"), id_name)

    def top(pairs: DataFrame) -> DataFrame:
        best = pairs.groupBy("query", "found").agg(F.max("score").alias("score"))
        return best.withColumn("n", F.row_number().over(ranked("query", "found"))).where(F.col("n") <= count + 1).drop("n")

    merged = saved(top(_compared(base, probes, count + 1)))
    # the query itself may be among those found
    enough = merged.join(classes.select(F.col("class").alias("found"), F.size("ids").alias("n")), "found")
    enough = enough.groupBy(F.col("query").alias("class")).agg(F.sum("n").alias("n")).where(F.col("n") > count)
    short = saved(searched.join(enough, "class", "left_anti"))
    if not short.isEmpty():
        # renamed, since both sides come from the same table
        own = [F.col(c).alias(c) for c in ("class", "vector")]
        whole = lambda d: d.select(F.lit(0).alias("table"), F.lit(0).cast("long").alias("bucket"), *own)
        merged = top(merged.union(_compared(whole(classes), whole(short), count + 1)))
    ids = merged.join(classes.select(F.col("class").alias("found"), "ids"), "found").select(
        "query", F.explode("ids").alias("vec_id"), "score"
    )
    ids = ids.withColumn("n", F.row_number().over(ranked("query", "vec_id"))).where(F.col("n") <= count + 1).drop("n")
    answers = asked.select(F.col("id").alias("query_id"), F.col("class").alias("query")).join(ids, "query")
    return (
        answers.where(F.col("query_id") != F.col("vec_id"))
        .withColumn("rank", F.row_number().over(ranked("query_id", "vec_id")))
        .where(F.col("rank") <= count)
        .select("query_id", "rank", "vec_id", "score")
    )


def run_nearest_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth embedding."""
    vectors = spark.read.parquet(table_path(sf_dir, "embeddings"))
    return nearest(vectors, "vec_id", "embedding", F.col("id") % 20 == 0)
