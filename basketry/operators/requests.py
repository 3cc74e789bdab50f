"""Recommendation requests: unwrapping, validation, carts, replies and log records.

A request table has one row per received record (``request_id``,
``received_at``, ``raw``). A client retry repeats the ``request_id`` and the
record with a later arrival time; the earliest arrival counts. All parsing
uses the variant type, so it runs inside the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketry.functions import json_text as J
from basketry.operators.ranking import RECOMMENDATION_TYPE
from basketry.settings import FEATURES, TOP_K

# Statuses of a request, and which of them are answered, logged or failed.
OK = "ok"
MALFORMED = "malformed"
NOT_OBJECT = "not_object"
NO_USER_ID = "no_user_id"
BAD_USER_ID = "bad_user_id"
LOGGED_STATUSES = (OK, NO_USER_ID, BAD_USER_ID)
INTERNAL_ERROR = "Internal server error"
LOG_SOURCE = "api-gateway"
REPLACED_KEYS = ("timestamp", "source", "recommendations")


def first_arrivals(requests: DataFrame) -> DataFrame:
    """One row per ``request_id``: the earliest arrival and its record."""
    return requests.groupBy("request_id").agg(
        F.min("received_at").alias("received_at"),
        F.min_by("raw", "received_at").alias("raw"),
    )


def unwrap_envelopes(requests: DataFrame) -> DataFrame:
    """Adds ``enveloped`` and ``request_text``.

    A record that is a JSON object with a ``body`` key is an envelope: the
    request text is the body's string exactly as sent, or NULL when the body
    is null or not a string. Any other record is the request text itself.
    """
    parsed = J.with_strict_json(requests, "raw", "_record")
    record = F.col("_record")
    enveloped = F.coalesce(J.is_object(record) & J.has_key(record, "body"), F.lit(False))
    with_body = parsed.withColumns({"enveloped": enveloped, "_body": J.field(record, "body")})
    text = F.when(F.col("enveloped"), J.string_value(F.col("_body"))).otherwise(F.col("raw"))
    return with_body.withColumn("request_text", text).drop("_record", "_body")


def parse_requests(requests: DataFrame) -> DataFrame:
    """One row per request: request_id, received_at, enveloped, request_text."""
    return unwrap_envelopes(first_arrivals(requests)).select(
        "request_id", "received_at", "enveloped", "request_text"
    )


def classify_requests(parsed: DataFrame) -> DataFrame:
    """Adds the parsed ``request`` (variant), ``status``, ``user_id`` and ``event``.

    status: 'malformed' when the text is missing or not one JSON value;
    'not_object' for other JSON values; 'no_user_id' for an object without
    that key; 'bad_user_id' when it is not a JSON integer or a text of ASCII
    digits within bigint range; else 'ok'.
    """
    request = F.col("request")
    with_request = J.with_strict_json(parsed, "request_text", "request")
    with_fields = with_request.withColumns(
        {
            "_kind": J.kind(request),
            "_has_user_id": J.has_key(request, "user_id"),
            "_user_value": J.field(request, "user_id"),
            "_event_value": J.field(request, "event"),
        }
    )
    user_value = F.col("_user_value")
    with_user = with_fields.withColumn(
        "_user_id", F.coalesce(J.integer_value(user_value), J.digits_value(J.string_value(user_value)))
    )
    status = (
        F.when(request.isNull(), F.lit(MALFORMED))
        .when(~F.coalesce(F.col("_kind").startswith("OBJECT"), F.lit(False)), F.lit(NOT_OBJECT))
        .when(~F.col("_has_user_id"), F.lit(NO_USER_ID))
        .when(F.col("_user_id").isNull(), F.lit(BAD_USER_ID))
        .otherwise(F.lit(OK))
    )
    return (
        with_user.withColumn("status", status)
        .withColumn("user_id", F.when(F.col("status") == OK, F.col("_user_id")))
        .withColumn("event", J.string_value(F.col("_event_value")))
        .drop("_kind", "_has_user_id", "_user_value", "_event_value", "_user_id")
    )


def validate_requests(classified: DataFrame) -> DataFrame:
    return classified.select("request_id", "status", "user_id", "event")


def usable_requests(classified: DataFrame) -> DataFrame:
    """Requests with status 'ok' and their user ids."""
    return classified.filter(F.col("status") == OK)


def has_cart(request: Column) -> Column:
    """True when a request names its products in a list, even an empty one."""
    return F.coalesce(J.is_array(J.field(request, "product_ids")), F.lit(False))


def explode_cart(classified: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per cart entry of every usable request, repeats and order kept.

    ``product_text`` is a string entry as sent or an integer entry as decimal
    text; ``product_id`` the entry's integer, or the digits of a string
    entry after trimming blanks. Other entries keep a row with NULLs. A
    missing or non-array cart gives no rows. ``keep`` names further request
    columns to carry along.
    """
    carts = usable_requests(classified).select(
        "request_id", "user_id", *keep, J.field(F.col("request"), "product_ids").alias("_cart"), "request_text"
    )
    exploded = carts.select(
        "request_id", "user_id", *keep, F.posexplode(J.array_items(F.col("_cart"))).alias("position", "item"), "request_text"
    )
    text = J.string_value(F.col("item"))
    very_long = J.long_integer_text(F.col("item"), F.col("request_text"), "product_ids", F.col("position"))
    number = J.integer_value(F.col("item"))
    return exploded.select(
        "request_id",
        "user_id",
        F.col("position").cast("int").alias("position"),
        F.coalesce(text, J.integer_text(F.col("item")), very_long).alias("product_text"),
        F.coalesce(number, J.digits_value(F.trim(text))).alias("product_id"),
        *keep,
    )


def lookup_user_candidates(usable: DataFrame, serving: DataFrame) -> DataFrame:
    """Every serving row of each usable request's user; unknown users give none."""
    return usable.select("request_id", "user_id").join(serving, "user_id", "inner")


def build_responses(classified: DataFrame, serving: DataFrame, k: int = TOP_K) -> DataFrame:
    """The reply of every request: status code, number of recommendations, logged flag, error.

    The counts are checkpointed: between two plain shuffles adaptive execution
    splits a user with very many requests, which it does not do beside an
    aggregate. Requests without a user stay out of the join.
    """
    counts = serving.groupBy("user_id").agg(F.count(F.lit(1)).alias("candidates")).checkpoint(eager=True)
    ok = F.col("status") == OK
    answered = usable_requests(classified).select("request_id", "status", "user_id").join(counts, "user_id", "left")
    others = classified.filter(~ok).select("request_id", "status")
    return (
        answered.unionByName(others, allowMissingColumns=True)
        .select(
            "request_id",
            F.when(F.col("status") == MALFORMED, F.lit(500)).otherwise(F.lit(200)).alias("status_code"),
            F.when(F.col("status") == MALFORMED, F.lit(None).cast("int"))
            .when(ok, F.least(F.lit(k), F.coalesce(F.col("candidates"), F.lit(0))).cast("int"))
            .otherwise(F.lit(0))
            .alias("n_recommendations"),
            F.col("status").isin(*LOGGED_STATUSES).alias("logged"),
            F.when(F.col("status") == MALFORMED, F.lit(INTERNAL_ERROR)).alias("error"),
        )
    )


def log_record(request: Column, received_at: Column, recommendations: Column) -> Column:
    """The request's own keys, with timestamp, source and recommendations replaced, as JSON text."""
    own = F.map_filter(J.object_entries(request), lambda key, _: ~key.isin(*REPLACED_KEYS))
    added = F.struct(
        F.date_format(received_at, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS").alias("timestamp"),
        F.lit(LOG_SOURCE).alias("source"),
        recommendations.alias("recommendations"),
    )
    return F.to_json(F.map_concat(own, J.object_entries(F.parse_json(F.to_json(added)))))


def enrich_events(classified: DataFrame, lists: DataFrame) -> DataFrame:
    """The log record of every logged request.

    ``lists`` holds (request_id, recommendations) for answered requests; a
    logged request without one gets an empty list.
    """
    empty = F.array().cast(RECOMMENDATION_TYPE)
    logged = classified.filter(F.col("status").isin(*LOGGED_STATUSES))
    return logged.join(lists.select("request_id", "recommendations"), "request_id", "left").select(
        "request_id",
        "received_at",
        log_record(F.col("request"), F.col("received_at"), F.coalesce(F.col("recommendations"), empty)).alias(
            "record"
        ),
    )


def partition_key(record: Column, buckets: int = 1000) -> Column:
    """First eight hex digits of the record's MD5, as a number, modulo ``buckets``, as text."""
    head = F.conv(F.substring(F.md5(record), 1, 8), 16, 10).cast("long")
    return F.pmod(head, F.lit(buckets)).cast("string")


def assign_partition_key(records: DataFrame, buckets: int = 1000) -> DataFrame:
    return records.withColumn("partition_key", partition_key(F.col("record"), buckets))


def cart_features(cart: DataFrame, user_features: DataFrame, product_features: DataFrame) -> DataFrame:
    """Raw features for every cart entry with a product id; absent values stay NULL."""
    return (
        cart.filter(F.col("product_id").isNotNull())
        .select("request_id", "user_id", "position", "product_id")
        .join(user_features, "user_id", "left")
        .join(product_features, "product_id", "left")
        .select("request_id", "user_id", "position", "product_id", *FEATURES)
    )


def union_cart_and_history(history_candidates: DataFrame, cart_rows: DataFrame) -> DataFrame:
    """History candidates and cart rows aligned by column name, duplicates kept."""
    return history_candidates.unionByName(cart_rows, allowMissingColumns=True)
