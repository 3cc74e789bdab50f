"""The cart stream: what lies in every open cart, from cart events in any order.

Each micro-batch keeps its usable cart events in an event store; a batch
counts once it is committed, so a restart neither loses nor repeats one. The
carts of the batch's users are then worked out again from their stored events.
That depends only on the events, not on when or how often they arrived: the
newest ``update_cart`` or ``checkout`` of a user clears the cart, and each
product goes by the newest event that names it.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.operators import requests
from basketry.settings import prepare_session
from basketry.sources import store
from basketry.streaming.requests_stream import read_request_stream

ADD, REMOVE, UPDATE, CHECKOUT = "add_to_cart", "remove_from_cart", "update_cart", "checkout"


def trimmed(text: F.Column) -> F.Column:
    """Text without Unicode white space at its ends; NULL if nothing is left."""
    return F.nullif(F.regexp_replace(text, r"(?U)^\s+|\s+\z", ""), F.lit(""))


def cart_events(classified: DataFrame) -> DataFrame:
    """Usable requests that change a cart: request_id, received_at, user_id, event, products.

    An update without a product list changes nothing and gives no row.
    """
    usable = requests.usable_requests(classified).filter(F.col("event").isin(ADD, REMOVE, UPDATE, CHECKOUT))
    named = (
        requests.explode_cart(usable)
        .select("request_id", trimmed(F.col("product_text")).alias("product"))
        .groupBy("request_id")
        .agg(F.collect_set("product").alias("products"))
    )
    listed = usable.withColumn("_listed", requests.has_cart(F.col("request"))).filter((F.col("event") != UPDATE) | F.col("_listed"))
    none = F.array().cast("array<string>")
    return listed.join(named, "request_id", "left").select("request_id", "received_at", "user_id", "event", F.coalesce("products", none).alias("products"))


def open_carts(events: DataFrame) -> DataFrame:
    """(user_id, product, added_at) of every product in a cart after all ``events``, in any order and with retries."""
    first = events.groupBy("request_id").agg(F.min("received_at").alias("received_at"), *[F.any_value(name).alias(name) for name in ("user_id", "event", "products")])
    at = F.struct("received_at", "request_id")
    cleared = first.filter(F.col("event").isin(UPDATE, CHECKOUT)).groupBy("user_id").agg(F.max(at).alias("cleared"))
    touched = (
        first.filter(F.col("event") != CHECKOUT)
        .select("user_id", at.alias("at"), "event", F.explode("products").alias("product"))
        .groupBy("user_id", "product")
        .agg(F.max(F.struct("at", "event")).alias("last"))
    )
    inside = (F.col("last.event") != REMOVE) & (F.col("cleared").isNull() | (F.col("last.at") >= F.col("cleared")))
    return touched.join(cleared, "user_id", "left").filter(inside).select("user_id", "product", F.col("last.at.received_at").alias("added_at"))


def keep_events(batch: DataFrame, batch_id: int, root: str, pick: Callable[[DataFrame], DataFrame]) -> tuple[DataFrame, DataFrame]:
    """Stores what ``pick`` takes from the classified requests of one micro-batch, unless it was committed before.

    Returns all stored events of the batch's users, and these users.
    """
    spark = batch.sparkSession
    prepare_session(spark)
    events, commits = f"{root}/events", f"{root}/_commits"
    if not store.batch_committed(spark, commits, batch_id):
        attempt = store.new_attempt_name()
        # Kept after parsing: later filters would be pushed into the parse and repeat it.
        classified = requests.classify_requests(requests.unwrap_envelopes(requests.first_arrivals(batch))).persist()
        try:
            store.write_batch_output(pick(classified), events, batch_id, attempt)
        finally:
            classified.unpersist()
        store.commit_batch(spark, commits, batch_id, attempt)
    stored = store.read_committed(spark, events, commits)
    users = stored.filter(F.col("batch_id") == batch_id).select("user_id").distinct()
    return stored.join(users, "user_id", "left_semi"), users


def process_batch(batch: DataFrame, batch_id: int, root: str) -> None:
    """Stores the cart events of one micro-batch and brings its users' carts up to date.

    A batch that was committed before is not stored again, but its users' carts
    are, as the earlier attempt may have ended in between.
    """
    carts = f"{root}/carts"
    events, users = keep_events(batch, batch_id, root, cart_events)
    now, before = open_carts(events), store.read_current(batch.sparkSession, carts)
    others = before.join(users, "user_id", "left_anti") if before is not None else None
    store.publish_version(now if others is None else others.unionByName(now), carts, sort_by=("user_id", "product"))


def start_cart_stream(spark: SparkSession, source: str, root: str, available_now: bool = False, interval: str = "60 seconds", files_per_trigger: int | None = None):
    """Starts following the carts; ``available_now`` processes what exists and stops."""
    prepare_session(spark)
    writer = read_request_stream(spark, source, files_per_trigger).writeStream.foreachBatch(lambda batch, batch_id: process_batch(batch, batch_id, root))
    writer = writer.option("checkpointLocation", f"{root}/_checkpoint")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)
    return writer.start()


def read_carts(spark: SparkSession, root: str) -> DataFrame:
    """The current table of open carts."""
    carts = store.read_current(spark, f"{root}/carts")
    if carts is None:
        raise FileNotFoundError(f"no carts are published in {root}")
    return carts
