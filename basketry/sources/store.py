"""Datasets and append-only entry lists in a shared folder.

Nothing here deletes or overwrites a path. A *versioned table* is a
folder of immutable version directories plus an append-only list of version
entries; the newest entry names the current version. A write goes to a new
version directory, and the entry is appended only after the data is
complete, so readers never see a half-written table and a job never writes
over the version it is reading. This assumes one writer per table at a time.
Old versions stay until an operator removes them.
"""

from __future__ import annotations

import time
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

VERSIONS = "_versions"


def new_version_name() -> str:
    """Sortable, unique name: nanosecond clock and a random suffix."""
    return f"v{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def append_entry(spark: SparkSession, entries_path: str, **values: str) -> None:
    """Appends one entry (a one-row JSON file) to an append-only entry list."""
    row = {"written_at": f"{time.time_ns():020d}", **values}
    columns = ", ".join(f"{name} string" for name in row)
    spark.createDataFrame([tuple(row.values())], columns).coalesce(1).write.mode("append").json(entries_path)


def read_entries(spark: SparkSession, entries_path: str) -> DataFrame | None:
    """All entries of a list, or None when it has none yet."""
    try:
        return spark.read.json(entries_path)
    except AnalysisException as error:
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise


def latest_row(spark: SparkSession, entries_path: str) -> dict[str, str] | None:
    """The newest entry of a list, or None when it has none yet."""
    entries = read_entries(spark, entries_path)
    row = None if entries is None else entries.orderBy(F.col("written_at").desc()).first()
    return None if row is None else row.asDict()


def latest_entry(spark: SparkSession, entries_path: str, column: str) -> str | None:
    return (latest_row(spark, entries_path) or {}).get(column)


def current_version(spark: SparkSession, table_root: str) -> str | None:
    """The current version of a versioned table, or None when it has none."""
    return latest_entry(spark, f"{table_root.rstrip('/')}/{VERSIONS}", "version")


def read_current(spark: SparkSession, table_root: str) -> DataFrame | None:
    """All rows of the current version, which must be one folder; None when there is no version."""
    entry = latest_row(spark, f"{table_root.rstrip('/')}/{VERSIONS}")
    if entry is None:
        return None
    if entry.get("range_bits") is not None:
        raise ValueError(f"{table_root} is laid out by key ranges; read it with keyed.read_table")
    return spark.read.parquet(f"{table_root.rstrip('/')}/{entry['version']}")


def publish_version(df: DataFrame, table_root: str, sort_by: tuple[str, ...] = (), version: str | None = None) -> str:
    """Writes ``df`` as a new version, then makes it current; returns the version.

    ``sort_by`` clusters rows within each file, so a lookup of one key skips
    most row groups by their min/max statistics.
    """
    version = version or new_version_name()
    root = table_root.rstrip("/")
    data = df.sortWithinPartitions(*sort_by) if sort_by else df
    data.write.mode("errorifexists").parquet(f"{root}/{version}")
    append_entry(df.sparkSession, f"{root}/{VERSIONS}", version=version)
    return version


def write_dataset(df: DataFrame, root: str, name: str) -> str:
    """Replaces dataset ``<root>/<name>`` by a new version; returns its path."""
    table = f"{root.rstrip('/')}/{name}"
    return f"{table}/{publish_version(df, table)}"


def read_dataset(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Reads every part file of the current version of ``<root>/<name>``."""
    table = f"{root.rstrip('/')}/{name}"
    current = read_current(spark, table)
    if current is None:
        raise FileNotFoundError(f"dataset {table} has no version")
    return current


def merge_rows(old: DataFrame | None, new: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    """Rows of ``new`` plus rows of ``old`` whose key is not among them."""
    if old is None:
        return new
    kept = old.join(new.select(*keys), list(keys), "left_anti").select(*old.columns)
    return kept.unionByName(new.select(*old.columns))


def export_csv_lines(df: DataFrame, root: str) -> str:
    """Writes a one-column text frame as headerless, unquoted CSV lines in a new
    folder below ``root``; returns that folder."""
    path = f"{root.rstrip('/')}/{new_version_name()}"
    df.select(F.col(df.columns[0]).alias("value")).write.mode("errorifexists").text(path)
    return path


# ---- micro-batch outputs -------------------------------------------------------------------


def new_attempt_name() -> str:
    """Name of one attempt at a micro-batch; never mistaken for a number."""
    return f"a{uuid.uuid4().hex}"


def batch_committed(spark: SparkSession, commits_path: str, batch_id: int) -> bool:
    """True when every output of the micro-batch was written and committed."""
    return read_entries(spark, f"{commits_path.rstrip('/')}/batch_id={batch_id}") is not None


def write_batch_output(df: DataFrame, sink_root: str, batch_id: int, attempt: str, partition_by: tuple[str, ...] = ()) -> None:
    """Writes one output of a micro-batch attempt to its own new folder."""
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(f"{sink_root.rstrip('/')}/batch_id={batch_id}/attempt={attempt}")


def commit_batch(spark: SparkSession, commits_path: str, batch_id: int, attempt: str) -> None:
    append_entry(spark, f"{commits_path.rstrip('/')}/batch_id={batch_id}", attempt=attempt)


def read_committed(spark: SparkSession, sink_root: str, commits_path: str) -> DataFrame | None:
    """Rows of committed micro-batch attempts only; None before the first commit.

    The commit list has one small entry per micro-batch.
    """
    commits = read_entries(spark, commits_path)
    if commits is None:
        return None
    try:
        rows = spark.read.parquet(sink_root)
    except AnalysisException as error:
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise
    committed = commits.select(F.col("batch_id").cast("long").alias("batch_id"), F.col("attempt").cast("string").alias("attempt"))
    keyed = rows.withColumn("batch_id", F.col("batch_id").cast("long")).withColumn("attempt", F.col("attempt").cast("string"))
    return keyed.join(committed, ["batch_id", "attempt"], "left_semi")
