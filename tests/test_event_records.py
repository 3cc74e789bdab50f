"""Log records and partition keys agree with Python's json and hashlib on real requests."""

from __future__ import annotations

import hashlib
import json
import os

import pyarrow.parquet as pq

from basketry import jobs
from paths import data_root
from test_requests import python_view


def test_records_and_keys(spark):
    sf = os.path.join(data_root(), "sf0.01")
    rows = pq.read_table(os.path.join(sf, "api_requests.parquet")).to_pylist()
    expected = python_view(rows)
    first_seen = {}
    for row in sorted(rows, key=lambda r: r["received_at"]):
        first_seen.setdefault(row["request_id"], row["received_at"])
    lists = {
        r["request_id"]: [e.asDict() for e in r["recommendations"]]
        for r in jobs.collect_recommendations(spark, sf).collect()
    }
    keyed = jobs.assign_partition_key(spark, sf).collect()
    logged = {k for k, v in expected.items() if v[2] in ("ok", "no_user_id", "bad_user_id")}
    assert {r["request_id"] for r in keyed} == logged
    for r in keyed:
        record = json.loads(r["record"])
        request = json.loads(expected[r["request_id"]][1])
        for key in ("timestamp", "source", "recommendations"):
            request.pop(key, None)
        assert {k: v for k, v in record.items() if k not in ("timestamp", "source", "recommendations")} == request
        assert record["source"] == "api-gateway"
        assert record["timestamp"] == first_seen[r["request_id"]].strftime("%Y-%m-%dT%H:%M:%S.%f")
        assert record["recommendations"] == lists.get(r["request_id"], [])
        digest = hashlib.md5(r["record"].encode("utf-8")).hexdigest()
        assert r["partition_key"] == str(int(digest[:8], 16) % 1000)
