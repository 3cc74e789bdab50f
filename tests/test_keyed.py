"""Keyed tables: which ranges an upsert rewrites and a lookup opens, and what both give."""

from __future__ import annotations

import random

import pytest

from basketry.sources import keyed, store

KEYS = ("user_id", "product_id")
SCHEMA = "user_id long, product_id long, note string"


def _rows(df):
    return sorted((tuple(row) for row in df.collect()), key=repr)


def test_upsert_of_a_few_users_rewrites_only_their_ranges(spark, tmp_path):
    root = str(tmp_path / "table")
    keyed.replace_table(spark.createDataFrame([(user, p, "old") for user in range(100) for p in (1, 2)], SCHEMA), root, KEYS, rows_per_range=20)
    before = keyed.current_ranges(spark, root)
    assert len(before.folders) >= 6
    keyed.upsert(spark.createDataFrame([(3, 2, "new"), (3, 9, "new"), (5000, 1, "new")], SCHEMA), root, KEYS, rows_per_range=20)
    after = keyed.current_ranges(spark, root)
    changed = {number for number, folder in after.folders.items() if before.folders.get(number) != folder}
    assert changed == {3 >> after.bits, 5000 >> after.bits}
    expected = [(u, p, "old") for u in range(100) for p in (1, 2) if (u, p) != (3, 2)] + [(3, 2, "new"), (3, 9, "new"), (5000, 1, "new")]
    assert _rows(keyed.read_table(spark, root)) == sorted(expected, key=repr)
    assert _rows(before.read(spark)) == sorted([(u, p, "old") for u in range(100) for p in (1, 2)], key=repr)


def test_lookup_opens_only_ranges_of_its_keys(spark, tmp_path):
    root = str(tmp_path / "table")
    keyed.replace_table(spark.createDataFrame([(user, 1, "x") for user in range(-50, 50)], SCHEMA), root, KEYS, rows_per_range=10)
    found = keyed.lookup(root, spark.createDataFrame([(-7,), (-7,), (31,), (None,), (10**12,)], "user_id long"), "user_id")
    assert _rows(found) == [(-7, 1, "x"), (31, 1, "x")]
    opened = {int(path.split("key_range=")[1].split("/")[0]) for path in found.inputFiles() if "key_range=" in path}
    bits = keyed.current_ranges(spark, root).bits
    assert opened == {-7 >> bits, 31 >> bits}


def test_random_upserts_equal_a_dictionary(spark, tmp_path):
    rng, root, kept = random.Random(4), str(tmp_path / "table"), {}
    for turn in range(5):
        new = {(rng.choice((rng.randrange(-40, 40), 2**62, -(2**63))), rng.randrange(3)): f"turn {turn}" for _ in range(30 if turn == 0 else 4)}
        keyed.upsert(spark.createDataFrame([(*key, note) for key, note in new.items()], SCHEMA), root, KEYS, rows_per_range=5)
        kept |= new
        assert _rows(keyed.read_table(spark, root)) == sorted([(*key, note) for key, note in kept.items()], key=repr)


def test_empty_tables_null_keys_and_plain_versions(spark, tmp_path):
    root, empty = str(tmp_path / "table"), spark.createDataFrame([], SCHEMA)
    assert keyed.read_table(spark, root) is None
    keyed.upsert(empty, root, KEYS)
    assert _rows(keyed.read_table(spark, root)) == []
    keyed.upsert(spark.createDataFrame([(None, 1, "no user"), (1, None, "no product")], SCHEMA), root, KEYS)
    keyed.upsert(empty, root, KEYS)
    assert _rows(keyed.read_table(spark, root)) == [(1, None, "no product"), (None, 1, "no user")]
    with pytest.raises(ValueError):
        store.read_current(spark, root)
    plain = str(tmp_path / "plain")
    store.publish_version(spark.createDataFrame([(1, 1, "a"), (2, 1, "b")], SCHEMA), plain)
    keyed.upsert(spark.createDataFrame([(2, 1, "c")], SCHEMA), plain, KEYS)
    assert _rows(keyed.read_table(spark, plain)) == [(1, 1, "a"), (2, 1, "c")]
