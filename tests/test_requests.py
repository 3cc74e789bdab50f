"""Request parsing, validation and carts agree with a plain-Python reading of the rules.

Every record of the request table (sf0.01 and the table with odd rows) is
classified by Spark and by Python's json module, with NaN and Infinity
rejected as they are not JSON.
"""

from __future__ import annotations

import json
import os

import pyarrow.parquet as pq
import pytest

from basketry.operators import requests
from basketry.settings import prepare_session
from basketry.sources.raw import read_table
from paths import data_root

BIGINT_MAX = 2**63 - 1


def _reject_constant(name):
    raise ValueError(name)


def _loads(text):
    if text is None:
        return False, None
    try:
        return True, json.loads(text, parse_constant=_reject_constant)
    except ValueError:
        return False, None


def _digits(text):
    return text.isascii() and text.isdigit() and int(text) <= BIGINT_MAX


def python_view(rows):
    """request_id -> (enveloped, request_text, status, user_id, event, cart rows)."""
    first = {}
    for row in sorted(rows, key=lambda r: r["received_at"]):
        first.setdefault(row["request_id"], row)
    out = {}
    for request_id, row in first.items():
        raw = row["raw"]
        ok, record = _loads(raw)
        enveloped = ok and isinstance(record, dict) and "body" in record
        text = (record["body"] if isinstance(record["body"], str) else None) if enveloped else raw
        ok, request = _loads(text)
        cart = []
        user_id = None
        event = None
        if not ok:
            status = "malformed"
        elif not isinstance(request, dict):
            status = "not_object"
        elif "user_id" not in request:
            status = "no_user_id"
        else:
            value = request["user_id"]
            if isinstance(value, int) and not isinstance(value, bool) and -(2**63) <= value <= BIGINT_MAX:
                user_id = value
            elif isinstance(value, str) and _digits(value):
                user_id = int(value)
            status = "ok" if user_id is not None else "bad_user_id"
        if isinstance(request, dict) and isinstance(request.get("event"), str):
            event = request["event"]
        if status == "ok" and isinstance(request.get("product_ids"), list):
            for position, item in enumerate(request["product_ids"]):
                if isinstance(item, str):
                    stripped = item.strip(" ")
                    pid = int(stripped) if _digits(stripped) else None
                    cart.append((position, item, pid))
                elif isinstance(item, int) and not isinstance(item, bool) and abs(item) <= BIGINT_MAX:
                    cart.append((position, str(item), item))
                else:
                    cart.append((position, None, None))
        out[request_id] = (enveloped, text, status, user_id, event, cart)
    return out


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_requests_match_python(spark, folder):
    data_dir = os.path.join(data_root(), folder)
    prepare_session(spark)
    table = read_table(spark, data_dir, "api_requests")
    expected = python_view(pq.read_table(os.path.join(data_dir, "api_requests.parquet")).to_pylist())

    parsed = requests.parse_requests(table)
    classified = requests.classify_requests(parsed)
    got = {
        r["request_id"]: (r["enveloped"], r["request_text"], r["status"], r["user_id"], r["event"])
        for r in classified.select("request_id", "enveloped", "request_text", "status", "user_id", "event").collect()
    }
    assert set(got) == set(expected)
    mismatches = [(k, got[k], expected[k][:5]) for k in got if got[k] != expected[k][:5]]
    assert not mismatches, mismatches[:5]

    carts = {}
    for r in requests.explode_cart(classified).collect():
        carts.setdefault(r["request_id"], []).append((r["position"], r["product_text"], r["product_id"]))
    for request_id, value in expected.items():
        assert sorted(carts.get(request_id, [])) == value[5], request_id
