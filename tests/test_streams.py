"""Streaming jobs: routing, answers, the event log, the archive and cart forms.

The request records below are made up for the test. They arrive in two
files; the second holds a client retry of a request from the first and one
new request. The retry must not be answered again, a rerun with no new files
must add nothing, and every logged request must reach the archive once.
"""

from __future__ import annotations

import json
import os
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from basketry.operators import forms
from basketry.settings import prepare_session
from basketry.sources import store
from basketry.sources.raw import CART_FORMS_SCHEMA, REQUESTS_SCHEMA
from basketry.streaming import archive, forms_stream, requests_stream

T0 = datetime(2026, 3, 2, 18, 59, 58, 123456, tzinfo=timezone.utc)
T1 = datetime(2026, 3, 2, 19, 0, 5, tzinfo=timezone.utc)
T2 = datetime(2026, 3, 2, 19, 0, 30, tzinfo=timezone.utc)

FIRST = [
    ("r1", T0, json.dumps({"user_id": 1, "event": "add_to_cart", "source": "web-app", "extra": {"a": 1}})),
    ("r2", T0, json.dumps({"body": json.dumps({"user_id": "2", "event": "checkout"})})),
    ("r3", T1, "{broken"),
    ("r4", T1, "[1, 2]"),
    ("r5", T1, json.dumps({"event": "checkout"})),
]
SECOND = [
    ("r1", T2, FIRST[0][2]),
    ("r6", T2, json.dumps({"user_id": 1})),
]
LISTS = [
    (1, 1, "10", 0.9, "Bananas", "produce", "fruit"),
    (1, 2, "20", 0.4, "Milk", "dairy", "chilled"),
]


@pytest.fixture()
def stream_setup(spark, tmp_path):
    prepare_session(spark)
    source = tmp_path / "requests"
    lists = str(tmp_path / "lists")
    store.publish_version(
        spark.createDataFrame(
            LISTS,
            "user_id long, rank int, product_id string, probability double, product_name string, department string, aisle string",
        ),
        lists,
    )
    sinks = requests_stream.RequestSinks(str(tmp_path / "out"))
    return source, lists, sinks


def _run(spark, source, lists, sinks):
    query = requests_stream.start_request_stream(spark, str(source), lists, sinks, available_now=True)
    query.awaitTermination()


def _archive(spark, sinks, files):
    archive.start_archive(spark, sinks.event_log, sinks.commits, files, f"{files}_cp", available_now=True).awaitTermination()


def test_request_stream_routes_answers_and_logs_once(spark, stream_setup, tmp_path):
    source, lists, sinks = stream_setup

    def read(path):
        return requests_stream.read_sink(spark, sinks, path)

    spark.createDataFrame(FIRST, REQUESTS_SCHEMA).coalesce(1).write.parquet(str(source / "part1"))
    _run(spark, source / "*", lists, sinks)
    spark.createDataFrame(SECOND, REQUESTS_SCHEMA).coalesce(1).write.parquet(str(source / "part2"))
    _run(spark, source / "*", lists, sinks)
    _run(spark, source / "*", lists, sinks)  # nothing new: adds nothing

    answers = {r["request_id"]: r for r in read(sinks.answers).collect()}
    assert sorted(answers) == ["r1", "r2", "r3", "r4", "r5", "r6"]
    assert read(sinks.answers).count() == 6
    assert answers["r3"]["status_code"] == 500 and answers["r3"]["recommendations"] is None
    assert [e["product_id"] for e in answers["r1"]["recommendations"]] == ["10", "20"]
    assert answers["r2"]["recommendations"] == [] and answers["r4"]["recommendations"] == []

    outcomes = {r["request_id"]: (r["outcome"], r["reason"]) for r in read(sinks.outcomes).collect()}
    assert outcomes["r3"] == ("rejected", "malformed") and outcomes["r4"] == ("rejected", "not_object")
    assert outcomes["r5"] == ("accepted", "no_user_id")
    rejects = sorted((r["request_id"], r["status"]) for r in read(sinks.rejects).collect())
    assert rejects == [("r3", "malformed"), ("r4", "not_object")]

    log = {r["request_id"]: r for r in read(sinks.event_log).collect()}
    assert sorted(log) == ["r1", "r2", "r5", "r6"]
    record = json.loads(log["r1"]["record"])
    assert record["timestamp"] == "2026-03-02T18:59:58.123456"
    assert record["source"] == "api-gateway" and record["extra"] == {"a": 1} and record["user_id"] == 1
    assert [e["product_id"] for e in record["recommendations"]] == ["10", "20"]
    assert json.loads(log["r5"]["record"])["recommendations"] == []

    files = str(tmp_path / "archive")
    for _ in range(2):
        _archive(spark, sinks, files)
    lines = archive.read_archive(spark, files).collect()
    assert len(lines) == 4
    hours = sorted((r["year"], r["month"], r["day"], r["hour"], json.loads(r["line"])["timestamp"][:13]) for r in lines)
    assert hours[0][:4] == ("2026", "03", "02", "18") and hours[-1][:4] == ("2026", "03", "02", "19")
    assert sorted(r["line"] for r in lines) == sorted(r["record"] for r in log.values())


def test_old_records_and_late_retries(spark, stream_setup, tmp_path):
    """Made-up requests: a retry three days later answers nothing again, and records 20 days older are archived."""
    source, lists, sinks = stream_setup
    files, body = str(tmp_path / "archive"), '{"user_id": 1}'
    day = timedelta(days=1)
    parts = (
        [("a", T0, body), ("b", T1, body)],
        [("a", T0 + 3 * day, body), ("c", T0 - 20 * day, body)],
        [("c", T0, body), ("d", T0 - 21 * day, body), ("d", T0 - 22 * day, '{"user_id": 2}')],
    )
    for n, rows in enumerate(parts):
        spark.createDataFrame(rows, REQUESTS_SCHEMA).coalesce(1).write.parquet(str(source / f"part{n}"))
        _run(spark, source / "*", lists, sinks)
        orphan = requests_stream.read_sink(spark, sinks, sinks.event_log).limit(1).drop("batch_id", "attempt")
        store.write_batch_output(orphan, sinks.event_log, n, "failed")
        _archive(spark, sinks, files)
        log = requests_stream.read_sink(spark, sinks, sinks.event_log).collect()
        assert sorted(row.line for row in archive.read_archive(spark, files).collect()) == sorted(row.record for row in log)
    assert sorted(row.request_id for row in log) == ["a", "b", "c", "d"]
    assert {row.request_id: row.received_at for row in log}["d"] == (T0 - 22 * day).replace(tzinfo=None)


def test_routing_only_stream_needs_no_lists(spark, stream_setup):
    source, _, sinks = stream_setup
    spark.createDataFrame(FIRST + SECOND, REQUESTS_SCHEMA).coalesce(1).write.parquet(str(source / "part1"))
    _run(spark, source / "*", None, sinks)
    outcomes = requests_stream.read_sink(spark, sinks, sinks.outcomes)
    assert outcomes.count() == 6
    assert outcomes.filter(F.col("outcome") == "rejected").count() == 2


def test_form_stream_equals_batch(spark, tmp_path):
    # Made-up cart forms: a valid one, blank user id, full-width digits, unsafe product text, a tab-padded one.
    rows = [
        ("f1", T0, " 12 ", "10, 20 ,,20", "add_to_cart"),
        ("f2", T0, "  ", "10", "checkout"),
        ("f3", T0, "１２", "10", "checkout"),
        ("f4", T0, "7", "10;20", None),
        ("f5", T1, "\t8\n", "", None),
    ]
    source = tmp_path / "forms"
    spark.createDataFrame(rows, CART_FORMS_SCHEMA).coalesce(1).write.parquet(str(source / "part1"))
    sinks = forms_stream.FormSinks(str(tmp_path / "forms_out"))
    for _ in range(2):
        forms_stream.start_form_stream(spark, str(source / "*"), sinks, available_now=True).awaitTermination()
    got = {r["form_id"]: r for r in forms_stream.read_output(spark, sinks, sinks.outcomes).collect()}
    assert len(got) == 5 and forms_stream.read_output(spark, sinks, sinks.outcomes).count() == 5
    assert [got[f]["reason"] for f in ("f1", "f2", "f3", "f4", "f5")] == [
        None,
        "missing_user_id",
        "invalid_user_id",
        "invalid_product_ids",
        None,
    ]
    assert json.loads(got["f1"]["request_text"]) == {
        "user_id": 12,
        "product_ids": ["10", "20", "20"],
        "event": "add_to_cart",
        "timestamp": "2026-03-02T18:59:58.123Z",
        "source": "web-app",
    }
    assert json.loads(got["f5"]["request_text"])["product_ids"] == [] and json.loads(got["f5"]["request_text"])["event"] is None
    batch = forms.validate_cart_forms(spark.createDataFrame(rows, CART_FORMS_SCHEMA)).select("form_id", "valid").collect()
    assert {r["form_id"]: r["valid"] for r in batch} == {k: v["accepted"] for k, v in got.items()}
    log = forms_stream.read_output(spark, sinks, sinks.request_log)
    assert sorted(r["request_id"] for r in log.collect()) == ["f1", "f5"]
    assert sorted(r["form_id"] for r in forms_stream.read_output(spark, sinks, sinks.quarantine).collect()) == ["f2", "f3", "f4"]
    assert os.path.isdir(sinks.checkpoint)


def test_uncommitted_attempts_are_invisible_and_replays_skip(spark, stream_setup):
    source, lists, sinks = stream_setup
    batch = spark.createDataFrame(FIRST, REQUESTS_SCHEMA)
    # An attempt that failed before its commit left rows behind.
    store.write_batch_output(batch.select("request_id"), sinks.outcomes, 0, "afailed")
    requests_stream.process_batch(batch, 0, sinks, lists)
    requests_stream.process_batch(batch, 0, sinks, lists)  # a replay of a committed batch
    outcomes = requests_stream.read_sink(spark, sinks, sinks.outcomes)
    assert outcomes.count() == 5
    assert outcomes.filter(F.col("attempt") == "afailed").count() == 0


def test_stream_answers_equal_the_batch_results(spark):
    from basketry import jobs
    from paths import data_root

    sf = os.path.join(data_root(), "sf0.001")
    streamed = {r["request_id"]: r for r in jobs.stream_recommendations(spark, sf).collect()}
    replies = {r["request_id"]: r for r in jobs.build_responses(spark, sf).collect()}
    statuses = {r["request_id"]: r["status"] for r in jobs.validate_requests(spark, sf).collect()}
    lists = {}
    for r in jobs.precompute_user_top10(spark, sf).collect():
        lists.setdefault(r["user_id"], []).append((r["rank"], r["product_id"]))
    users = {r["request_id"]: r["user_id"] for r in jobs.validate_requests(spark, sf).collect()}
    assert set(streamed) == set(replies)
    for request_id, row in streamed.items():
        assert row["status_code"] == replies[request_id]["status_code"]
        if row["status_code"] == 500:
            assert row["recommendations"] is None
            continue
        got = [e["product_id"] for e in row["recommendations"]]
        assert len(got) == replies[request_id]["n_recommendations"]
        if statuses[request_id] == "ok":
            assert got == [p for _, p in sorted(lists.get(users[request_id], []))]
        else:
            assert got == []
    assert len(jobs.stream_recommendations(spark, sf).collect()) == len(streamed)


def test_missing_lists_fail_the_batch_without_a_commit(spark, stream_setup, tmp_path):
    _, _, sinks = stream_setup
    batch = spark.createDataFrame(FIRST, REQUESTS_SCHEMA)
    with pytest.raises(FileNotFoundError):
        requests_stream.process_batch(batch, 0, sinks, str(tmp_path / "no_lists"))
    assert not store.batch_committed(spark, sinks.commits, 0)
