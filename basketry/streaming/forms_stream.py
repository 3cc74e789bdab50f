"""The cart-form stream: validate forms, append accepted ones to the request log.

Each micro-batch validates its forms. Accepted forms become request records
(``request_id`` = form id, ``received_at`` = submission time, ``raw`` = the
request as JSON), appended to a request log that the request stream can read;
rejected forms go to a quarantine table with their reason. Outputs of batch N
go to new ``batch_id=N/attempt=...`` folders and count once the attempt is
committed, so a replayed batch neither loses nor repeats rows. Double submits are separate forms.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.operators import forms
from basketry.settings import prepare_session
from basketry.sources import store
from basketry.sources.raw import CART_FORMS_SCHEMA
from basketry.streaming.requests_stream import stream_source_path


@dataclass(frozen=True)
class FormSinks:
    root: str

    @property
    def outcomes(self) -> str:
        return f"{self.root}/outcomes"

    @property
    def request_log(self) -> str:
        return f"{self.root}/request_log"

    @property
    def quarantine(self) -> str:
        return f"{self.root}/quarantine"

    @property
    def checkpoint(self) -> str:
        return f"{self.root}/_checkpoint"

    @property
    def commits(self) -> str:
        return f"{self.root}/_commits"


def form_outcomes(batch: DataFrame) -> DataFrame:
    """form_id, accepted, reason and the request text of accepted forms."""
    validated = forms.validate_cart_forms(batch)
    texts = forms.cart_request_text(forms.build_cart_events(validated)).select("form_id", "request_text")
    return validated.join(texts, "form_id", "left").select(
        "form_id",
        F.col("valid").alias("accepted"),
        "reason",
        "request_text",
        "submitted_at",
        "user_id_text",
        "product_ids_text",
        "event_type",
    )


def process_batch(batch: DataFrame, batch_id: int, sinks: FormSinks) -> None:
    spark = batch.sparkSession
    prepare_session(spark)
    if store.batch_committed(spark, sinks.commits, batch_id):
        return
    attempt = store.new_attempt_name()
    checked = form_outcomes(batch).persist()
    try:
        outcomes = checked.select("form_id", "accepted", "reason", "request_text")
        store.write_batch_output(outcomes, sinks.outcomes, batch_id, attempt)
        accepted = checked.filter(F.col("accepted")).select(
            F.col("form_id").alias("request_id"), F.col("submitted_at").alias("received_at"), F.col("request_text").alias("raw")
        )
        store.write_batch_output(accepted, sinks.request_log, batch_id, attempt)
        store.write_batch_output(checked.filter(~F.col("accepted")).drop("request_text"), sinks.quarantine, batch_id, attempt)
        store.commit_batch(spark, sinks.commits, batch_id, attempt)
    finally:
        checked.unpersist()


def read_output(spark: SparkSession, sinks: FormSinks, path: str) -> DataFrame:
    """All rows of committed micro-batches in one output folder of the form stream."""
    rows = store.read_committed(spark, path, sinks.commits)
    if rows is None:
        raise FileNotFoundError(f"the form stream has committed no batch into {path}")
    return rows


def start_form_stream(
    spark: SparkSession, source: str, sinks: FormSinks, available_now: bool = False, interval: str = "60 seconds"
):
    prepare_session(spark)
    stream = spark.readStream.schema(CART_FORMS_SCHEMA).parquet(stream_source_path(source))
    writer = stream.writeStream.foreachBatch(lambda batch, batch_id: process_batch(batch, batch_id, sinks)).option(
        "checkpointLocation", sinks.checkpoint
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)
    return writer.start()
