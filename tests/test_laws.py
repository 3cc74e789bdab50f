"""Results without a SQL statement, checked against plain-Python readings and laws."""

from __future__ import annotations

import os

import pyarrow.parquet as pq
import pytest

from basketry import jobs
from paths import data_root
from test_requests import python_view

# White space as a web form's trim and \s understand it.
FORM_WHITE_SPACE = "\t\n\x0b\x0c\r \xa0\u1680" + "".join(chr(c) for c in range(0x2000, 0x200B)) + "\u2028\u2029\u202f\u205f\u3000\ufeff"


def _trim(text):
    return text.strip(FORM_WHITE_SPACE)


def _form_view(row):
    user = _trim(row["user_id_text"] or "")
    products = _trim(row["product_ids_text"] or "")
    if user == "":
        return "missing_user_id", None
    if not (user.isascii() and user.isdigit()):
        return "invalid_user_id", None
    allowed = set("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789,") | set(FORM_WHITE_SPACE)
    if products and not set(products) <= allowed:
        return "invalid_product_ids", None
    pieces = [p for p in (_trim(x) for x in products.split(",")) if p] if products else []
    stamp = row["submitted_at"].strftime("%Y-%m-%dT%H:%M:%S.") + f"{row['submitted_at'].microsecond // 1000:03d}Z"
    return None, (int(user), pieces, row["event_type"], stamp, "web-app")


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_cart_forms_match_python(spark, folder):
    sf = os.path.join(data_root(), folder)
    rows = pq.read_table(os.path.join(sf, "cart_forms.parquet")).to_pylist()
    expected = {r["form_id"]: _form_view(r) for r in rows}
    reasons = {r["form_id"]: r["reason"] for r in jobs.validate_cart_forms(spark, sf).collect()}
    assert reasons == {k: v[0] for k, v in expected.items()}
    events = {
        r["form_id"]: (r["user_id"], list(r["product_ids"]), r["event"], r["timestamp"], r["source"])
        for r in jobs.build_cart_events(spark, sf).collect()
    }
    assert events == {k: v[1] for k, v in expected.items() if v[0] is None}


def test_replies_match_python(spark):
    sf = os.path.join(data_root(), "sf0.01")
    expected = python_view(pq.read_table(os.path.join(sf, "api_requests.parquet")).to_pylist())
    candidates = {}
    for r in jobs.serving_subset(spark, sf).select("user_id").collect():
        candidates[r["user_id"]] = candidates.get(r["user_id"], 0) + 1
    for r in jobs.build_responses(spark, sf).collect():
        _, _, status, user_id, _, _ = expected[r["request_id"]]
        assert r["status_code"] == (500 if status == "malformed" else 200)
        assert r["error"] == ("Internal server error" if status == "malformed" else None)
        assert r["logged"] == (status in ("ok", "no_user_id", "bad_user_id"))
        want = None if status == "malformed" else (min(10, candidates.get(user_id, 0)) if status == "ok" else 0)
        assert r["n_recommendations"] == want


def test_lists_nest_the_named_rows(spark):
    sf = os.path.join(data_root(), "sf0.01")
    rows = {}
    for r in jobs.enrich_recommendations(spark, sf).collect():
        rows.setdefault(r["user_id"], []).append((r["rank"], (r["product_id"], r["probability"], r["product_name"], r["department"], r["aisle"])))
    expected = {u: [entry for _, entry in sorted(v)] for u, v in rows.items()}
    statuses = {r["request_id"]: r for r in jobs.validate_requests(spark, sf).collect()}
    collected = jobs.collect_recommendations(spark, sf).collect()
    assert {r["request_id"] for r in collected} == {k for k, v in statuses.items() if v["status"] == "ok"}
    for r in collected:
        got = [tuple(e) for e in r["recommendations"]]
        assert got == expected.get(r["user_id"], [])
    report = jobs.recommendation_report(spark, sf).collect()
    assert len(report) == sum(len(r["recommendations"]) for r in collected)


def test_model_recommendation_laws(spark):
    sf = os.path.join(data_root(), "sf0.001")
    pairs = {(r["user_id"], int(r["product_id"])) for r in jobs.serving_subset(spark, sf).select("user_id", "product_id").collect()}
    per_user = {}
    for r in jobs.precompute_user_top10(spark, sf).collect():
        assert 0.0 <= r["probability"] <= 1.0
        assert (r["user_id"], int(r["product_id"])) in pairs
        per_user.setdefault(r["user_id"], []).append((r["rank"], -r["probability"], int(r["product_id"])))
    served = {u for u, _ in pairs}
    assert set(per_user) == served
    for user, ranked in per_user.items():
        ranked.sort()
        assert [rank for rank, _, _ in ranked] == list(range(1, len(ranked) + 1))
        assert len(ranked) == min(10, sum(1 for u, _ in pairs if u == user))
        assert [(p, i) for _, p, i in ranked] == sorted((p, i) for _, p, i in ranked)
    answers = jobs.recommend_top10(spark, sf).collect()
    for r in answers:
        assert (r["user_id"], int(r["product_id"])) in pairs
    with_cart = jobs.recommend_with_cart(spark, sf).collect()
    by_request = {}
    for r in with_cart:
        by_request.setdefault(r["request_id"], []).append(r["rank"])
    assert all(sorted(v) == list(range(1, len(v) + 1)) and len(v) <= 10 for v in by_request.values())


def test_lists_for_users_filter_at_the_scan(spark, tmp_path):
    from basketry.plans.recommend import lists_for_users
    from basketry.sources import store

    rows = [(u, r, str(100 + r), 1.0 / r, "n", "d", "a") for u in range(50) for r in range(1, 4)]
    table = str(tmp_path / "lists")
    store.publish_version(
        spark.createDataFrame(rows, "user_id long, rank int, product_id string, probability double, product_name string, department string, aisle string"),
        table,
        sort_by=("user_id", "rank"),
    )
    got = lists_for_users(spark, table, [7, 8])
    assert [(r["user_id"], r["rank"]) for r in got.collect()] == [(7, 1), (7, 2), (7, 3), (8, 1), (8, 2), (8, 3)]
    plan = got._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [In(user_id, [7,8])" in plan
