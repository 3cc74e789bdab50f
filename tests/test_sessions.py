"""Shopping sessions against a plain walk through each customer's requests. All requests are made up for the test."""

from __future__ import annotations

import json
import random
from datetime import timedelta, timezone

from basketry.settings import prepare_session
from basketry.sources.raw import REQUESTS_SCHEMA
from basketry.streaming import sessions_stream
from test_carts import START, made_up_requests


def walk(rows: list[tuple], pause: timedelta) -> set[tuple]:
    first: dict[str, tuple] = {}
    for request_id, at, raw in rows:
        if raw.startswith("{\"user_id"):
            first[request_id] = min(first.get(request_id, (at, raw)), (at, raw))
    sessions: dict[int, list[list]] = {}
    for at, raw in sorted(first.values()):
        body = json.loads(raw)
        own = sessions.setdefault(int(body["user_id"]), [])
        if not own or at - own[-1][1] > pause:
            own.append([at, at, 0, set(), False])
        items = body.get("product_ids") if body["event"] == "add_to_cart" else None
        named = {str(item).strip() for item in items if isinstance(item, (str, int))} if isinstance(items, list) else set()
        own[-1][1:] = [at, own[-1][2] + 1, own[-1][3] | named - {""}, own[-1][4] or body["event"] == "checkout"]
    return {(user, start, end, count, len(products), paid) for user, own in sessions.items() for start, end, count, products, paid in own}


def found(frame) -> set[tuple]:
    utc = lambda time: time.astimezone(timezone.utc)
    return {(row.user_id, utc(row.session_start), utc(row.session_end), row.requests, row.products_added, row.checked_out) for row in frame.collect()}


def test_sessions_equal_a_walk_in_order_however_requests_arrive(spark, tmp_path):
    prepare_session(spark)
    rows = [(request_id, START + (at - START) * 600, raw) for request_id, at, raw in made_up_requests(300)]
    pause, root, source = timedelta(minutes=30), str(tmp_path / "out"), str(tmp_path / "requests")
    shuffled = [("x0", START, "{broken"), *random.Random(4).sample(rows, len(rows))]
    for first, last in ((0, 1), (1, 170), (170, len(shuffled))):
        spark.createDataFrame(shuffled[first:last], REQUESTS_SCHEMA).coalesce(1).write.mode("append").parquet(source)
        sessions_stream.start_session_stream(spark, source, root, available_now=True).awaitTermination()
        assert found(sessions_stream.read_sessions(spark, root)) == walk(shuffled[:last], pause)
    assert len(walk(rows, pause)) < 290
    sessions_stream.process_batch(spark.createDataFrame(shuffled[1:170], REQUESTS_SCHEMA), 1, root)  # delivered again
    assert found(sessions_stream.read_sessions(spark, root)) == walk(rows, pause)


def test_a_pause_of_exactly_the_limit_goes_on_across_hours(spark):
    prepare_session(spark)
    minutes = (0, 30, 59, 61, 92, 122, 152.01)
    events = [(str(n), START + timedelta(minutes=minute), 1, False, ["a"]) for n, minute in enumerate(minutes)]
    frame = spark.createDataFrame(events, "request_id string, received_at timestamp, user_id long, checkout boolean, products array<string>")
    assert sorted(row.requests for row in sessions_stream.shopping_sessions(frame).collect()) == [1, 2, 4]
