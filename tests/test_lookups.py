"""Lookups in published tables against joins with the tables they were published from."""

from __future__ import annotations

from basketry import jobs


def _rows(df):
    return sorted((tuple(row) for row in df.collect()), key=repr)


def test_candidates_of_requested_users(spark, sf0001):
    usable = jobs.validate_requests(spark, sf0001).filter("status = 'ok'").select("request_id", "user_id")
    expected = usable.join(jobs.serving_subset(spark, sf0001).select("user_id", "product_id"), "user_id")
    found = _rows(jobs.lookup_user_candidates(spark, sf0001))
    assert found and found == _rows(expected.select("request_id", "user_id", "product_id"))


def test_metadata_of_products_in_carts(spark, sf0001):
    named = {row.product_id for row in jobs.explode_cart(spark, sf0001).collect()}
    expected = [row for row in _rows(jobs.product_metadata(spark, sf0001)) if row[0] in named]
    found = jobs.lookup_by_keys(spark, sf0001)
    assert expected and _rows(found) == expected
