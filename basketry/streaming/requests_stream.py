"""The request stream: route, answer and log every arriving request.

One Structured Streaming query reads the request records and handles each
micro-batch with ``foreachBatch``:

1. *first arrivals*: the stream keeps every request id with its first arrival
   and the time of its first micro-batch as state on disk, so a client retry is
   recognised however late it comes, and a batch costs no more as history grows;
2. *routing*: every request gets an outcome; unusable records (malformed or
   not an object) go to a rejects table partitioned by status, and never
   stop the batch;
3. *answers*: usable requests get their user's precomputed list, read from
   the current version of the published list table at every batch (only the
   lists of the batch's users are nested), so a new model is picked up
   without a restart;
4. *event log*: every logged request gets its log record and partition key.

Every output of batch N is written to a new ``batch_id=N/attempt=...``
folder, and the batch counts only once a commit entry for that attempt is
appended after all its outputs; readers see committed attempts only. A batch
replayed after a restart is skipped when it was committed and otherwise
written again as a new attempt, so nothing is lost, repeated or deleted. A
failed write fails the batch, which the query replays from its checkpoint.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.operators import ranking, requests
from basketry.settings import prepare_session
from basketry.sources import store
from basketry.sources.raw import REQUESTS_SCHEMA


def stream_source_path(path: str) -> str:
    """File-stream sources watch folders; a table stored as one file is
    watched through a glob that matches exactly that file."""
    if path.endswith(".parquet"):
        return path[:-1] + "[" + path[-1] + "]"
    return path


def read_request_stream(spark: SparkSession, path: str, files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(REQUESTS_SCHEMA)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(stream_source_path(path))


@dataclass(frozen=True)
class RequestSinks:
    """Output folders of the request stream, below one root."""

    root: str

    @property
    def answers(self) -> str:
        return f"{self.root}/answers"

    @property
    def outcomes(self) -> str:
        return f"{self.root}/outcomes"

    @property
    def rejects(self) -> str:
        return f"{self.root}/rejects"

    @property
    def event_log(self) -> str:
        return f"{self.root}/event_log"

    @property
    def checkpoint(self) -> str:
        return f"{self.root}/_checkpoint"

    @property
    def commits(self) -> str:
        return f"{self.root}/_commits"


def new_requests(stream: DataFrame) -> DataFrame:
    """The earliest copy of each request in the micro-batch that first holds its id; later copies give no row.

    Spark keeps a micro-batch's time in the checkpoint, so a replayed batch
    picks the same requests. Run in update mode.
    """
    seen = (
        stream.withColumn("now", F.current_timestamp())
        .groupBy("request_id")
        .agg(F.min(F.struct("received_at", "raw")).alias("first"), F.min("now").alias("first_batch"), F.max("now").alias("last_batch"))
    )
    return seen.filter("first_batch = last_batch").select("request_id", "first.received_at", "first.raw")


def answer(classified: DataFrame, user_lists: DataFrame) -> DataFrame:
    """status_code and recommendations of every request: NULL for 500, the
    user's list for usable requests ([] when the user has none), [] otherwise."""
    lists = ranking.recommendation_lists(user_lists)
    empty = F.array().cast(ranking.RECOMMENDATION_TYPE)
    status = F.col("status")
    joined = classified.join(lists, "user_id", "left")
    return joined.withColumns(
        {
            "status_code": F.when(status == requests.MALFORMED, F.lit(500)).otherwise(F.lit(200)),
            "recommendations": F.when(status == requests.MALFORMED, F.lit(None).cast(ranking.RECOMMENDATION_TYPE))
            .when(status == requests.OK, F.coalesce(F.col("recommendations"), empty))
            .otherwise(empty),
        }
    )


def outcomes(classified: DataFrame) -> DataFrame:
    accepted = F.col("status").isin(*requests.LOGGED_STATUSES)
    return classified.select(
        "request_id",
        F.when(accepted, F.lit("accepted")).otherwise(F.lit("rejected")).alias("outcome"),
        F.col("status").alias("reason"),
        "raw",
        "received_at",
    )


def process_batch(fresh: DataFrame, batch_id: int, sinks: RequestSinks, lists_table: str | Callable[[], str] | None) -> None:
    """Routes, answers and logs the new requests of one micro-batch; without a list table it only routes.

    A function as ``lists_table`` is asked at every batch, so a running stream
    follows a table that moves with each new model.
    """
    spark = fresh.sparkSession
    prepare_session(spark)
    if store.batch_committed(spark, sinks.commits, batch_id):
        return
    attempt = store.new_attempt_name()
    classified = requests.classify_requests(requests.unwrap_envelopes(fresh)).persist()
    try:
        routed = outcomes(classified)
        store.write_batch_output(routed, sinks.outcomes, batch_id, attempt)
        rejected = routed.filter(F.col("outcome") == "rejected").withColumnRenamed("reason", "status")
        store.write_batch_output(rejected, sinks.rejects, batch_id, attempt, ("status",))
        if lists_table is None:
            seen = classified.select("request_id", "received_at", F.to_date("received_at").alias("received_date"))
            store.write_batch_output(seen, sinks.answers, batch_id, attempt, ("received_date",))
            store.commit_batch(spark, sinks.commits, batch_id, attempt)
            return
        lists_table = lists_table() if callable(lists_table) else lists_table
        published = store.read_current(spark, lists_table)
        if published is None:
            raise FileNotFoundError(f"no recommendation lists are published in {lists_table}")
        batch_users = classified.filter(F.col("status") == requests.OK).select("user_id").distinct()
        user_lists = published.join(batch_users, "user_id", "left_semi")
        answered = answer(classified, user_lists)
        logged = answered.filter(F.col("status").isin(*requests.LOGGED_STATUSES)).select(
            "request_id",
            "received_at",
            requests.log_record(F.col("request"), F.col("received_at"), F.col("recommendations")).alias("record"),
        )
        store.write_batch_output(requests.assign_partition_key(logged), sinks.event_log, batch_id, attempt)
        replies = answered.select(
            "request_id",
            "status_code",
            "recommendations",
            "received_at",
            F.to_date("received_at").alias("received_date"),
        )
        store.write_batch_output(replies, sinks.answers, batch_id, attempt, ("received_date",))
        store.commit_batch(spark, sinks.commits, batch_id, attempt)
    finally:
        classified.unpersist()


def start_request_stream(
    spark: SparkSession,
    source: str,
    lists_table: str | Callable[[], str] | None,
    sinks: RequestSinks,
    available_now: bool = False,
    interval: str = "60 seconds",
    files_per_trigger: int | None = None,
):
    """Starts the request stream; ``available_now`` processes what exists and stops."""
    prepare_session(spark)
    stream = read_request_stream(spark, source, files_per_trigger)
    writer = new_requests(stream).writeStream.outputMode("update").foreachBatch(
        lambda batch, batch_id: process_batch(batch, batch_id, sinks, lists_table)
    ).option("checkpointLocation", sinks.checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)
    return writer.start()


def read_sink(spark: SparkSession, sinks: RequestSinks, path: str) -> DataFrame:
    """All rows of committed micro-batches in one output folder of the request stream."""
    rows = store.read_committed(spark, path, sinks.commits)
    if rows is None:
        raise FileNotFoundError(f"the request stream has committed no batch into {path}")
    return rows
