"""Open carts against a plain replay in order. All requests are made up for the test."""

from __future__ import annotations

import json
import random
from datetime import datetime, timedelta, timezone

from basketry.operators import requests
from basketry.settings import prepare_session
from basketry.sources.raw import REQUESTS_SCHEMA
from basketry.streaming import cart_stream

START = datetime(2026, 3, 2, tzinfo=timezone.utc)
EVENTS = ("add_to_cart", "add_to_cart", "add_to_cart", "remove_from_cart", "update_cart", "checkout", "Checkout", "get_recommendations")


def made_up_requests(count: int) -> list[tuple]:
    rng = random.Random(11)
    rows = []
    for number in range(count):
        body = {"user_id": rng.choice((1, 1, "2", *range(3, 14))), "event": rng.choice(EVENTS)}
        if rng.random() < 0.9:
            body["product_ids"] = rng.choice(("7", None, [], *[rng.choices(["7", "07", 7, " PROD001 ", "", " ", None, 2.5, 10**49 + 3], k=3)] * 9))
        rows.append((f"r{number:04}", START + timedelta(seconds=rng.randrange(count // 2)), json.dumps(body)))
        if rng.random() < 0.1:
            rows.append((rows[-1][0], rows[-1][1] + timedelta(seconds=rng.randrange(200)), rows[-1][2]))
    return [*rows, ("x1", START, "{broken"), ("x2", START, "[1]"), ("x3", START, json.dumps({"event": "checkout"}))]


def replay(rows: list[tuple]) -> set[tuple]:
    first: dict[str, tuple] = {}
    for request_id, at, raw in rows:
        if raw.startswith("{\"user_id"):
            first[request_id] = min(first.get(request_id, (at, raw)), (at, raw))
    carts: dict[int, dict[str, datetime]] = {}
    for at, _, raw in sorted((at, request_id, raw) for request_id, (at, raw) in first.items()):
        body = json.loads(raw)
        cart, given = carts.setdefault(int(body["user_id"]), {}), body.get("product_ids")
        items = given if isinstance(given, list) else []
        named = {str(item).strip() for item in items if isinstance(item, (str, int)) and str(item).strip()}
        if body["event"] == "checkout" or (body["event"] == "update_cart" and isinstance(given, list)):
            cart.clear()
        if body["event"] in ("add_to_cart", "update_cart"):
            cart.update(dict.fromkeys(named, at))
        if body["event"] == "remove_from_cart":
            for item in named:
                cart.pop(item, None)
    return {(user, product, at) for user, cart in carts.items() for product, at in cart.items()}


def carts_of(frame) -> set[tuple]:
    return {(row.user_id, row.product, row.added_at.astimezone(timezone.utc)) for row in frame.collect()}


def test_carts_equal_a_replay_however_the_requests_arrive(spark, tmp_path):
    prepare_session(spark)
    rows = made_up_requests(300)
    expected = replay(rows)
    assert len(expected) > 5 and any(len(product) == 50 for _, product, _ in expected)
    root, source = str(tmp_path / "carts"), str(tmp_path / "requests")
    shuffled = random.Random(4).sample(rows, len(rows))
    for first in range(0, len(rows), 150):
        part = shuffled[first : first + 150]
        spark.createDataFrame(part, REQUESTS_SCHEMA).coalesce(1).write.mode("append").parquet(source)
        cart_stream.start_cart_stream(spark, source, root, available_now=True).awaitTermination()
        assert carts_of(cart_stream.read_carts(spark, root)) == replay(shuffled[: first + 150])
    batch = spark.createDataFrame(shuffled[:150], REQUESTS_SCHEMA)
    cart_stream.process_batch(batch, 0, root)  # a batch that is delivered again
    assert carts_of(cart_stream.read_carts(spark, root)) == expected


def test_very_long_product_numbers_keep_their_digits(spark):
    prepare_session(spark)
    digits = "12345678901234567890123456789012345678901234567890"
    raw = f'{{"user_id": 1, "product_ids": [{digits}, 1.5, -{digits}, 1e60, 8]}}'
    parsed = requests.parse_requests(spark.createDataFrame([("r", START, raw)], REQUESTS_SCHEMA))
    cart = requests.explode_cart(requests.classify_requests(parsed)).orderBy("position").collect()
    assert [row.product_text for row in cart] == [digits, None, f"-{digits}", None, "8"]
