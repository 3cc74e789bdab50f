"""Uptake of recommended products, on showings and additions made up for the test."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter

from basketry.operators import metrics

DAY = dt.timedelta(hours=24)


def test_uptake_equals_a_comparison_of_all_pairs(spark):
    random.seed(5)
    start = dt.datetime(2024, 5, 1, tzinfo=dt.timezone.utc)
    moments = [start + dt.timedelta(hours=6 * n) for n in range(24)] + [start + DAY + dt.timedelta(microseconds=1)]
    shown = [(user, product, rank, at) for user in (1, 2) for at in random.choices(moments, k=30) for rank, product in enumerate((7, 8, 9), 1)]
    added = [(random.choice((1, 2, 3)), random.choice((7, 8, 5)), at) for at in random.choices(moments, k=25)]
    added.append(added[0])
    counts, taken = Counter(), Counter()
    for user, product, rank, at in shown:
        counts[at.date(), rank] += 1
        taken[at.date(), rank] += any(a[:2] == (user, product) and at < a[2] <= at + DAY for a in added)
    result = metrics.recommendation_uptake(
        spark.createDataFrame(shown, "user_id long, product_id long, rank int, received_at timestamp"),
        spark.createDataFrame(added, "user_id long, product_id long, received_at timestamp"),
    ).collect()
    assert {(r.day, r.rank): (r.shown, r.taken) for r in result} == {key: (n, taken[key]) for key, n in counts.items()}
    assert sum(taken.values()) > 0
    assert all(r.uptake == r.taken / r.shown for r in result)


def test_backtest_without_users_has_a_row_per_length(spark):
    empty = spark.createDataFrame([], "user_id long, product_id long, rank int")
    rows = metrics.backtest_recommendations(empty, empty, k=3).collect()
    assert [tuple(r) for r in rows] == [(n, 0, 0, None, None, None) for n in (1, 2, 3)]
