"""Exchange formats round-trip exactly."""

from __future__ import annotations

import os

from basketry import jobs
from basketry.settings import SCALED
from paths import data_root


def test_scoring_csv_lines_parse_back_to_the_stored_doubles(spark):
    sf = os.path.join(data_root(), "sf0.01")
    lines = {(r["user_id"], r["product_id"]): r["line"] for r in jobs.export_scoring_csv(spark, sf).collect()}
    serving = jobs.serving_subset(spark, sf).collect()
    assert len(lines) == len(serving)
    for row in serving:
        fields = lines[(row["user_id"], row["product_id"])].split(",")
        assert fields[:2] == [str(row["user_id"]), str(row["product_id"])]
        assert [float(v) for v in fields[2:]] == [row[name] for name in SCALED]
