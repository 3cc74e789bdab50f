"""The session stream: requests grouped into shopping visits, however late they arrive.

Each micro-batch keeps its usable requests, and the sessions of its customers
are worked out again from all their stored requests. A late request can so
extend a session or join two, and the joined rows replace the old ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from basketry.operators import requests
from basketry.settings import prepare_session
from basketry.sources import keyed, store
from basketry.streaming.cart_stream import ADD, CHECKOUT, keep_events, trimmed
from basketry.streaming.requests_stream import read_request_stream

PAUSE_MINUTES = 30


def session_requests(classified: DataFrame) -> DataFrame:
    """Usable requests: request_id, received_at, user_id, checkout, and the products they add to a cart."""
    usable = requests.usable_requests(classified)
    added = (
        requests.explode_cart(usable.filter(F.col("event") == ADD))
        .groupBy("request_id")
        .agg(F.collect_set(trimmed(F.col("product_text"))).alias("products"))
    )
    none = F.array().cast("array<string>")
    checkout = F.coalesce(F.col("event") == CHECKOUT, F.lit(False)).alias("checkout")
    return usable.join(added, "request_id", "left").select("request_id", "received_at", "user_id", checkout, F.coalesce("products", none).alias("products"))


def shopping_sessions(events: DataFrame, pause_minutes: float = PAUSE_MINUTES) -> DataFrame:
    """One row per session: a customer's requests without a pause of more than ``pause_minutes``.

    Requests are first joined within each hour and only these runs are then
    joined per customer. Their number depends on the time they span, so a
    customer with very many requests never meets in one task.
    """
    first = events.groupBy("request_id").agg(F.min("received_at").alias("at"), *[F.any_value(name).alias(name) for name in ("user_id", "checkout", "products")])
    pause = int(pause_minutes * 60_000_000)

    def begins(start: str, end: str, window) -> F.Column:
        return F.coalesce(F.unix_micros(start) - F.unix_micros(F.lag(end).over(window)) > pause, F.lit(True))

    hour, run = ["user_id", "hour"], ["user_id", "hour", "run"]
    in_hour = Window.partitionBy(*hour).orderBy("at", "request_id")
    hours = first.withColumn("hour", F.date_trunc("hour", "at"))
    runs = hours.withColumn("begins", begins("at", "at", in_hour).cast("int")).withColumn("run", F.sum("begins").over(in_hour))
    joined = runs.groupBy(*run).agg(F.min("at").alias("start"), F.max("at").alias("end"), F.count("*").alias("requests"), F.bool_or("checkout").alias("checkout"))
    of_user = Window.partitionBy("user_id").orderBy("start")
    placed = joined.withColumn("begins", begins("start", "end", of_user)).withColumn("session_start", F.max(F.when(F.col("begins"), F.col("start"))).over(of_user))
    session = ["user_id", "session_start"]
    added = runs.select(*run, F.explode("products").alias("product")).distinct().join(placed.select(*run, "session_start"), run)
    counts = added.select(*session, "product").distinct().groupBy(*session).agg(F.count("*").alias("products_added"))
    sessions = placed.groupBy(*session).agg(F.max("end").alias("session_end"), F.sum("requests").alias("requests"), F.bool_or("checkout").alias("checked_out"))
    return sessions.join(counts, session, "left").select(*session, "session_end", "requests", F.coalesce("products_added", F.lit(0)).alias("products_added"), "checked_out")


def process_batch(batch: DataFrame, batch_id: int, root: str, pause_minutes: float = PAUSE_MINUTES) -> None:
    """Stores the requests of one micro-batch and replaces the sessions of its customers.

    A batch that is delivered again changes nothing.
    """
    events, _ = keep_events(batch, batch_id, root, session_requests)
    store.write_dataset(shopping_sessions(events, pause_minutes), root, "changed")
    keyed.upsert(store.read_dataset(batch.sparkSession, root, "changed"), f"{root}/sessions", ("user_id",))


def start_session_stream(spark: SparkSession, source: str, root: str, available_now: bool = False, interval: str = "60 seconds", pause_minutes: float = PAUSE_MINUTES):
    """Starts grouping requests into sessions; ``available_now`` processes what exists and stops."""
    prepare_session(spark)
    writer = read_request_stream(spark, source).writeStream.foreachBatch(lambda batch, batch_id: process_batch(batch, batch_id, root, pause_minutes))
    writer = writer.option("checkpointLocation", f"{root}/_checkpoint")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)
    return writer.start()


def read_sessions(spark: SparkSession, root: str) -> DataFrame:
    """The current table of sessions."""
    sessions = keyed.read_table(spark, f"{root}/sessions")
    if sessions is None:
        raise FileNotFoundError(f"no sessions are published in {root}")
    return sessions
