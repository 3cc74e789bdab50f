"""The archive: every event-log record copied unchanged into hourly folders.

A second streaming query follows the commit entries of the event log, so it
copies exactly the micro-batches that count, however old their records are:
an attempt that failed before its commit is never archived. Each record
becomes one line of uncompressed text under ``year=/month=/day=/hour=`` folders
of its UTC arrival time, every 60 seconds. Files of one archive attempt lie in
an ``attempt=`` folder below the hour and count once the attempt is committed,
so a restart neither loses nor repeats a line. Small files of an hour are
merged later, while streams go on.
"""

from __future__ import annotations

import functools
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.settings import prepare_session
from basketry.sources import store

COMMIT_SCHEMA = "written_at string, attempt string, batch_id long"
HOUR = ("year", "month", "day", "hour")
MERGED_FILE_BYTES = 128 << 20


def archive_lines(log: DataFrame) -> DataFrame:
    """One text line per record with its UTC arrival hour folders, zero padded."""
    return log.select(
        F.col("record").alias("value"),
        F.date_format("received_at", "yyyy").alias("year"),
        F.date_format("received_at", "MM").alias("month"),
        F.date_format("received_at", "dd").alias("day"),
        F.date_format("received_at", "HH").alias("hour"),
    )


def archive_batch(commits: DataFrame, batch_id: int, log_path: str, archive_path: str) -> None:
    """Archives the log records of the newly committed log batches."""
    spark = commits.sparkSession
    done = f"{archive_path}/_commits"
    entries = commits.select("batch_id", "attempt").distinct().collect()
    if not entries or store.batch_committed(spark, done, batch_id):
        return
    attempt = store.new_attempt_name()
    folders = [f"{log_path}/batch_id={entry.batch_id}/attempt={entry.attempt}" for entry in entries]
    lines = archive_lines(spark.read.parquet(*folders)).withColumn("attempt", F.lit(attempt))
    lines.write.mode("append").option("compression", "none").partitionBy(*HOUR, "attempt").text(f"{archive_path}/files")
    store.commit_batch(spark, done, batch_id, attempt)


def start_archive(
    spark: SparkSession,
    log_path: str,
    commits_path: str,
    archive_path: str,
    checkpoint: str,
    available_now: bool = False,
    interval: str = "60 seconds",
    batches_per_trigger: int = 1000,
):
    """Starts the archive; ``available_now`` archives what exists and stops."""
    prepare_session(spark)
    commits = spark.readStream.schema(COMMIT_SCHEMA).option("maxFilesPerTrigger", batches_per_trigger).json(commits_path)
    writer = commits.writeStream.foreachBatch(
        lambda batch, batch_id: archive_batch(batch, batch_id, log_path, archive_path)
    ).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)
    return writer.start()


def _counting(spark: SparkSession, archive_path: str) -> Callable[[DataFrame], DataFrame]:
    """Keeps the rows of a frame with hour and attempt columns that count now.

    An attempt counts once it is committed, in the hours where no merge has
    replaced it. Ask for this before listing files: entries only name files
    that exist by then, and none is ever removed.
    """
    merges = store.read_entries(spark, f"{archive_path}/_merges")
    commits = store.read_entries(spark, f"{archive_path}/_commits")
    attempts = [entries.select("attempt") for entries in (commits, merges) if entries is not None]
    if not attempts:
        return lambda rows: rows.limit(0)
    committed = functools.reduce(DataFrame.union, attempts).distinct()
    if merges is None:
        return lambda rows: rows.join(committed, "attempt", "left_semi")
    replaced = merges.select(*HOUR, F.col("replaced").alias("attempt"))
    return lambda rows: rows.join(committed, "attempt", "left_semi").join(replaced, [*HOUR, "attempt"], "left_anti")


def _lines(spark: SparkSession, archive_path: str, *folders: str) -> DataFrame:
    columns = ", ".join(f"{name} string" for name in ("value", *HOUR, "attempt"))
    files = f"{archive_path}/files"
    return spark.read.schema(columns).option("basePath", files).text([f"{files}/{folder}" for folder in folders] or files)


def read_archive(spark: SparkSession, archive_path: str) -> DataFrame:
    """Every archived line with its hour folders, as text."""
    counting = _counting(spark, archive_path)
    return counting(_lines(spark, archive_path)).select(*HOUR, F.col("value").alias("line"))


def archive_files(spark: SparkSession, archive_path: str) -> DataFrame:
    """The files that readers see, with hour, attempt and length; contents are not read."""
    counting = _counting(spark, archive_path)
    found = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(f"{archive_path}/files").select("path", "length")
    return counting(found.withColumns({name: F.regexp_extract("path", f"/{name}=([^/]+)/", 1) for name in (*HOUR, "attempt")}))


def compact_archive(spark: SparkSession, archive_path: str, file_bytes: int = MERGED_FILE_BYTES) -> int:
    """Merges the files of every hour that has more than it needs; returns the number of such hours.

    Merged lines are written as an attempt of their own. One entry file then
    makes them count and the merged attempts not, so readers see every line
    once, before, after and if the job stops halfway. Streams may go on: what
    they add meanwhile is left for the next run. Only one compaction of an
    archive may run at a time.
    """
    attempt = store.new_attempt_name()
    files = archive_files(spark, archive_path)
    sizes = files.groupBy(*HOUR).agg(
        F.count("*").alias("files"), F.greatest(F.ceil(F.sum("length") / file_bytes), F.lit(1)).cast("int").alias("needed"), F.collect_set("attempt").alias("attempts")
    )
    crowded = sizes.filter("files > needed").collect()
    if not crowded:
        return 0
    hours = ", ".join(f"{name} string" for name in HOUR)
    chosen = spark.createDataFrame([(*[hour[name] for name in HOUR], hour.needed, hour.attempts) for hour in crowded], f"{hours}, needed int, attempts array<string>")
    merged = chosen.select(*HOUR, "needed", F.explode("attempts").alias("attempt"))
    lines = _lines(spark, archive_path, *["/".join(f"{name}={hour[name]}" for name in HOUR) for hour in crowded]).join(merged, [*HOUR, "attempt"])
    # Each file has an attempt folder of its own, so that one task can write several.
    part = lambda number: F.concat(F.lit(f"{attempt}-"), number.cast("string")).alias("attempt")
    dealt = lines.select("value", *HOUR, part(F.monotonically_increasing_id() % F.col("needed"))).repartition(*HOUR, "attempt")
    dealt.write.mode("append").option("compression", "none").partitionBy(*HOUR, "attempt").text(f"{archive_path}/files")
    parts = F.explode(F.sequence(F.lit(0), F.col("needed") - 1))
    entry = merged.select(*HOUR, F.col("attempt").alias("replaced"), parts.alias("part")).withColumn("attempt", part(F.col("part"))).drop("part")
    entry.coalesce(1).write.mode("append").json(f"{archive_path}/_merges")
    return len(crowded)


def hour_report(spark: SparkSession, archive_path: str) -> DataFrame:
    """(year, month, day, hour, lines, files) of every hour folder, as readers see it."""
    files = archive_files(spark, archive_path).groupBy(*HOUR).agg(F.count("*").cast("int").alias("files"))
    lines = read_archive(spark, archive_path).groupBy(*HOUR).agg(F.count("*").alias("lines"))
    return lines.join(files, list(HOUR)).select(*HOUR, "lines", "files")
