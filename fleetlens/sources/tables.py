"""Typed readers for the tables the jobs use.

Every reader takes the folder that holds the tables, so the same code runs against a local folder,
HDFS or object storage.  Schemas are fixed here: a changed upstream schema fails loudly instead of
silently producing wrong columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.session import table_path

SIGNAL_POINTS = "machine STRING, signal STRING, ts TIMESTAMP, value DOUBLE, written_at TIMESTAMP"
SWAP_EVENTS = "machine STRING, signal STRING, ts TIMESTAMP, text STRING"
MACHINES = "machine_nr STRING, source_nr STRING, version STRING, timezone STRING, use_pma_new INT"
PARAMETER_DIM = "parameter_dim_id BIGINT, name STRING"
PARAMETER_FACT = "parameter_dim_id BIGINT, equipment_nr STRING, sample_dt TIMESTAMP_NTZ, value STRING"
FACT_HANDLERS = "name STRING, signal_type STRING, signals ARRAY<STRUCT<name: STRING>>"
JSON_DOCUMENT = (
    "machine_number STRING, model STRING, "
    "time_series ARRAY<STRUCT<name: STRING, data: ARRAY<STRUCT<time: STRING, value: DOUBLE>>>>, "
    "annotations ARRAY<STRUCT<time: STRING, id: STRING, description: STRING>>, "
    "limits ARRAY<STRUCT<id: STRING, description: STRING, value: DECIMAL(15,5)>>"
)
JSON_DOCS = "file_name STRING, received_at TIMESTAMP, " + JSON_DOCUMENT
REQUEST_FEED = (
    "feed_time TIMESTAMP, id STRING, component STRING, goskey STRING, description STRING, "
    "starttime STRING, endtime STRING, owner STRING, email ARRAY<STRING>"
)
RETENTION_POLICIES = "database STRING, pos INT, name STRING, shard_group_duration STRING, is_default BOOLEAN"
POINT_BATCHES = "database STRING, rp STRING, job_name STRING, time_ns BIGINT, measurement STRING"
FILE_HANDLERS = "name STRING, file_regex STRING, directories ARRAY<STRING>"
FILE_LISTING = "path STRING, area STRING, modification_time TIMESTAMP, length BIGINT"
CURSOR = "signal_id STRING, last_ts TIMESTAMP"

SCHEMAS = {
    "signal_points": SIGNAL_POINTS,
    "dense_points": SIGNAL_POINTS,
    "sensitivity_history": SIGNAL_POINTS,
    "swap_events": SWAP_EVENTS,
    "machines": MACHINES,
    "parameter_dim": PARAMETER_DIM,
    "parameter_fact": PARAMETER_FACT,
    "fact_handlers": FACT_HANDLERS,
    "json_docs": JSON_DOCS,
    "request_feed": REQUEST_FEED,
    "retention_policies": RETENTION_POLICIES,
    "point_batches": POINT_BATCHES,
    "file_handlers": FILE_HANDLERS,
    "file_listing": FILE_LISTING,
}


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read table ``name`` from folder ``base`` with its fixed schema (columns in schema order)."""
    df = spark.read.parquet(table_path(base, name))
    schema = SCHEMAS.get(name)
    if schema is None:
        return df
    cols = [c.strip().split(" ")[0] for c in _top_level(schema)]
    return df.select(*cols)


def read_all_points(spark: SparkSession, base: str) -> DataFrame:
    """The whole signal store: the regularly sampled points and those of dense measuring campaigns."""
    return read_table(spark, base, "signal_points").unionByName(read_table(spark, base, "dense_points"))


def _top_level(ddl: str) -> list[str]:
    """Split a DDL column list on the commas that are not inside ``<...>``."""
    parts, depth, cur = [], 0, []
    for ch in ddl:
        if ch == "<":
            depth += 1
        elif ch == ">":
            depth -= 1
        if ch == "," and depth == 0:
            parts.append("".join(cur))
            cur = []
        else:
            cur.append(ch)
    parts.append("".join(cur))
    return [p.strip() for p in parts if p.strip()]


def empty(spark: SparkSession, ddl: str) -> DataFrame:
    return spark.createDataFrame([], ddl)


def read_json_documents(spark: SparkSession, path: str, multi_line: bool = True) -> DataFrame:
    """Nested machine documents from JSON files, with the fixed document schema.

    Unreadable files are kept: their text lands in ``_corrupt_record`` instead of failing the job.
    ``file_name`` is the source file and ``received_at`` its modification time.
    """
    schema = JSON_DOCUMENT + ", _corrupt_record STRING"
    return (
        spark.read.schema(schema)
        .option("multiLine", multi_line)
        .option("mode", "PERMISSIVE")
        .option("columnNameOfCorruptRecord", "_corrupt_record")
        .json(path)
        .select(
            F.col("_metadata.file_path").alias("file_name"),
            F.col("_metadata.file_modification_time").alias("received_at"),
            "*",
        )
    )


def read_request_xml(spark: SparkSession, path: str, feed_time=None) -> DataFrame:
    """Request list from an XML feed: one ``<request>`` element per request.

    Repeated ``<email>`` tags become an array.  ``feed_time`` stamps the snapshot; by default it is
    the file's modification time.
    """
    schema = (
        "id STRING, component STRING, goskey STRING, description STRING, starttime STRING, "
        "endtime STRING, owner STRING, email ARRAY<STRING>"
    )
    df = spark.read.format("xml").option("rowTag", "request").schema(schema).load(path)
    stamp = F.col("_metadata.file_modification_time") if feed_time is None else F.lit(feed_time).cast("timestamp")
    return df.select(stamp.alias("feed_time"), "*")


def read_fact_jdbc(
    spark: SparkSession,
    url: str,
    fact_table: str,
    dim_table: str,
    from_local,
    to_local,
    options: dict | None = None,
    num_partitions: int = 64,
) -> DataFrame:
    """Relational fact rows joined to their dimension, read from a database over JDBC.

    The time bounds go into the pushed query, and the read is split on ``sample_dt`` into
    ``num_partitions`` ranges so many tasks read in parallel.  Task retries replace hand-written
    retry loops.  Credentials come in ``options`` from the caller.
    """
    query = (
        f"(SELECT f.parameter_dim_id, f.equipment_nr, f.sample_dt, CAST(f.value AS VARCHAR(64)) AS value, d.name "
        f"FROM {fact_table} f JOIN {dim_table} d ON f.parameter_dim_id = d.parameter_dim_id) q"
    )
    reader = (
        spark.read.format("jdbc")
        .option("url", url)
        .option("dbtable", query)
        .option("partitionColumn", "sample_dt")
        .option("lowerBound", str(from_local))
        .option("upperBound", str(to_local))
        .option("numPartitions", num_partitions)
        .option("fetchsize", 10000)
    )
    for key, value in (options or {}).items():
        reader = reader.option(key, value)
    df = reader.load()
    return df.where((F.col("sample_dt") > F.lit(from_local)) & (F.col("sample_dt") <= F.lit(to_local)))


def list_files(spark: SparkSession, root: str) -> DataFrame:
    """Files under ``root`` with path relative to it, modification time and size.

    Only file metadata is selected, so the file contents are never read.
    """
    prefix = root.rstrip("/") + "/"
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .load(root)
        .select("path", "modificationTime", "length")
    )
    rel = F.regexp_replace(F.col("path"), r"^.*?" + _regex_escape(prefix.split("://")[-1].lstrip("/")), "")
    return files.select(
        rel.alias("path"),
        F.col("modificationTime").alias("modification_time"),
        F.col("length"),
    )


def _regex_escape(text: str) -> str:
    out = []
    for ch in text:
        out.append("\\" + ch if ch in r".^$*+?{}[]\|()" else ch)
    return "".join(out)
