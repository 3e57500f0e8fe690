"""Keyed table maintenance on plain Parquet: last-wins upsert, insert-if-absent, versions.

Parquet has no ``MERGE``; an upsert is an anti join of the old table against the new keys plus
the new rows, written to a new version folder so readers of the old version are never disturbed.  Large
tables are kept in buckets of their keys, of which an upsert rewrites only those that change.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fleetlens.operators.lineage import materialize

PUBLISHED = "version long, folder string"


def last_per_key(df: DataFrame, keys: list[str], order: list, values: list[str]) -> DataFrame:
    """For each key the row that is last by ``order`` (a list of columns compared in turn).

    One aggregate with map-side combine: ``max_by`` of the value struct by the order struct.
    """
    order_struct = F.struct(*[F.col(c) if isinstance(c, str) else c for c in order])
    return df.groupBy(*keys).agg(
        F.max_by(F.struct(*values), order_struct).alias("_last")
    ).select(*keys, *[F.col("_last")[v].alias(v) for v in values])


def keyed_upsert(old: DataFrame, new: DataFrame, keys: list[str]) -> DataFrame:
    """Rows of ``old`` whose key is not in ``new``, plus all of ``new`` (keys unique in ``new``)."""
    kept = old.join(new.select(*keys), keys, "left_anti")
    return kept.unionByName(new.select(*old.columns))


def insert_if_absent(old: DataFrame, candidates: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """Insert the distinct ``candidates`` keys that ``old`` lacks.

    Returns ``(report, table)``: the report has one row per candidate key with ``created``; the
    table is ``old`` plus one row per created key, other columns NULL.
    """
    names = candidates.select(key).where(F.col(key).isNotNull()).distinct()
    existing = old.select(F.col(key).alias("_k")).distinct().withColumn("_hit", F.lit(True))
    report = names.join(existing, names[key] == existing["_k"], "left").select(
        key, F.col("_hit").isNull().alias("created")
    )
    created = report.where("created").select(key)
    fill: list[Column] = [
        (F.col(key) if c == key else F.lit(None).cast(old.schema[c].dataType)).alias(c) for c in old.columns
    ]
    table = old.unionByName(created.select(*fill))
    return report, table


def read_if_exists(spark: SparkSession, path: str, schema: str | StructType) -> DataFrame | None:
    """The Parquet table at ``path``, or None if the path does not exist; any other error is raised."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return None
        raise


def _newest(spark: SparkSession, root: str) -> Row | None:
    log = read_if_exists(spark, f"{root.rstrip('/')}/published", PUBLISHED)
    return None if log is None else log.orderBy(F.desc("version"), "folder").first()


def write_version(df: DataFrame, root: str) -> int:
    """Write ``df`` as the next version of the table at ``root`` and return its number.

    The rows go to a folder of their own first; a one-row entry in ``published`` then makes them the
    newest version.  A write that stops half-way is never read and can simply be repeated.  One writer
    at a time is assumed.
    """
    spark = df.sparkSession
    newest = _newest(spark, root)
    version, folder = (newest["version"] if newest else 0) + 1, f"data/{uuid.uuid4()}"
    df.write.parquet(f"{root.rstrip('/')}/{folder}")
    entry = spark.createDataFrame([(version, folder)], PUBLISHED).coalesce(1)
    entry.write.mode("append").parquet(f"{root.rstrip('/')}/published")
    return version


def latest_version(spark: SparkSession, root: str) -> DataFrame | None:
    """Newest published version of a table written by :func:`write_version`, or None if none exists."""
    newest = _newest(spark, root)
    return None if newest is None else spark.read.parquet(f"{root.rstrip('/')}/{newest['folder']}")


PUBLISHED_TABLES = "version long, name string, folder string"


def _published(spark: SparkSession, root: str) -> tuple[int, dict[str, str]]:
    log = read_if_exists(spark, f"{root.rstrip('/')}/published", PUBLISHED_TABLES)
    rows = [] if log is None else log.where(F.col("version") == log.agg(F.max("version")).scalar()).collect()
    return (rows[0]["version"] if rows else 0), {row["name"]: row["folder"] for row in rows}


def publish_tables(spark: SparkSession, root: str, tables: dict[str, DataFrame]) -> int:
    """Write several tables and make all of them current at once; tables not named stay as they are.

    One entry, a single file, lists the folders of all current tables, so readers see either the state before or
    the state after, also when a write stops half-way.  One writer at a time is assumed.
    """
    version, folders = _published(spark, root)
    for name, df in tables.items():
        folder = f"data/{uuid.uuid4()}"
        df.write.parquet(f"{root.rstrip('/')}/{folder}")
        folders[name] = folder
    return _publish(spark, root, version, folders)


def _publish(spark: SparkSession, root: str, version: int, folders: dict[str, str]) -> int:
    entry = spark.createDataFrame([(version + 1, name, folder) for name, folder in folders.items()], PUBLISHED_TABLES)
    entry.coalesce(1).write.mode("append").parquet(f"{root.rstrip('/')}/published")
    return version + 1


def published_tables(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The current tables of :func:`publish_tables` by name; empty if none were published."""
    _, folders = _published(spark, root)
    return {name: spark.read.parquet(f"{root.rstrip('/')}/{folder}") for name, folder in folders.items()}


BUCKETS = 64


def _bucket_number(keys: list[str], buckets: int) -> Column:
    return F.pmod(F.xxhash64(*keys), F.lit(buckets)).cast("int")


def upsert_buckets(new: DataFrame, root: str, keys: list[str], buckets: int = BUCKETS) -> list[int]:
    """Upsert rows with unique ``keys`` into a table that is kept in buckets of its keys; returns those rewritten.

    Only buckets with a row that is new or differs from the stored one are written again, all of them in one job, and
    become current at once; the others keep their files.  ``buckets`` counts when the table is created; a bucket should
    hold some hundred megabytes.  NULL keys equal each other.
    """
    spark, root = new.sparkSession, root.rstrip("/")
    version, folders = _published(spark, root)
    if folders:
        buckets = int(next(iter(folders)).split("/")[1])
    number = _bucket_number(keys, buckets)
    stored = read_buckets(spark, root)
    changed = materialize(new if stored is None else new.select(*stored.columns).subtract(stored))
    touched = sorted(row[0] for row in changed.select(number).distinct().collect())
    if not touched:
        return []
    rows = changed
    held = [f"{root}/{folders[f'{k}/{buckets}']}" for k in touched if f"{k}/{buckets}" in folders]
    if held:
        old, fresh = spark.read.schema(changed.schema).parquet(*held), changed.select(*[F.col(k).alias(f"_{k}") for k in keys])
        same = [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys]
        rows = old.join(fresh, same, "left_anti").unionByName(changed)
    folder = f"data/{uuid.uuid4()}"
    rows.withColumn("_bucket", number).repartition("_bucket").write.partitionBy("_bucket").parquet(f"{root}/{folder}")
    _publish(spark, root, version, folders | {f"{k}/{buckets}": f"{folder}/_bucket={k}" for k in touched})
    return touched


def read_buckets(spark: SparkSession, root: str) -> DataFrame | None:
    """The current rows of a table kept by :func:`upsert_buckets`, or None if there is none yet."""
    _, folders = _published(spark, root)
    return spark.read.parquet(*[f"{root.rstrip('/')}/{folder}" for folder in folders.values()]) if folders else None
