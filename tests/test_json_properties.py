"""Strict JSON classification agrees with Python's json module on generated text.

The texts are generated for the test: JSON values serialised in several
styles, then some truncated, some followed by extra text, some wrapped as a
gateway envelope.
"""

from __future__ import annotations

import json

from hypothesis import given, settings
from hypothesis import strategies as st

from basketry.operators import requests
from basketry.settings import prepare_session
from basketry.sources.raw import REQUESTS_SCHEMA
from test_requests import python_view

scalars = st.one_of(
    st.none(),
    st.booleans(),
    st.integers(min_value=-(2**70), max_value=2**70),
    st.floats(allow_nan=False, allow_infinity=False),
    st.text(max_size=8),
)
values = st.recursive(
    scalars,
    lambda inner: st.one_of(st.lists(inner, max_size=4), st.dictionaries(st.text(max_size=6), inner, max_size=4)),
    max_leaves=12,
)
requests_like = st.fixed_dictionaries(
    {},
    optional={
        "user_id": st.one_of(st.integers(min_value=-5, max_value=2**64), st.text(alphabet="0123456789 x-+", max_size=6), st.floats(allow_nan=False, allow_infinity=False), st.none()),
        "event": st.one_of(st.text(max_size=6), st.integers()),
        "product_ids": st.one_of(st.lists(st.one_of(st.text(alphabet="0123456789 P", max_size=5), st.integers(min_value=-3, max_value=2**64)), max_size=4), st.text(max_size=3)),
        "extra": values,
    },
)


@st.composite
def records(draw):
    value = draw(st.one_of(requests_like, values))
    text = json.dumps(value, ensure_ascii=draw(st.booleans()))
    style = draw(st.sampled_from(["plain", "envelope", "truncated", "trailing", "padded"]))
    if style == "envelope":
        return json.dumps({"resource": "/submit", "body": text})
    if style == "truncated" and len(text) > 1:
        return text[: draw(st.integers(min_value=0, max_value=len(text) - 1))]
    if style == "trailing":
        return text + draw(st.sampled_from([" x", "}", "]", ", 1", " {}", "\n"]))
    if style == "padded":
        return "  " + text + "\t"
    return text


@settings(max_examples=4, deadline=None)
@given(st.lists(records(), min_size=50, max_size=120))
def test_classification_matches_python(spark, texts):
    from datetime import datetime, timezone

    prepare_session(spark)
    at = datetime(2026, 3, 1, 18, 0, tzinfo=timezone.utc)
    rows = [(f"g{i}", at, text) for i, text in enumerate(texts)]
    expected = python_view([{"request_id": r, "received_at": t, "raw": x} for r, t, x in rows])
    classified = requests.classify_requests(requests.parse_requests(spark.createDataFrame(rows, REQUESTS_SCHEMA)))
    got = {
        r["request_id"]: (r["enveloped"], r["request_text"], r["status"], r["user_id"], r["event"])
        for r in classified.select("request_id", "enveloped", "request_text", "status", "user_id", "event").collect()
    }
    mismatches = [(k, got[k], expected[k][:5]) for k in got if got[k] != expected[k][:5]]
    assert not mismatches, mismatches[:3]
