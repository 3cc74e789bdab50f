"""Removed bytes against brute force over every 100-byte string."""

from __future__ import annotations

import hashlib
import random

from basketry.llm import repeats


def brute_force(texts: dict[int, str | None]) -> dict[int, tuple]:
    seen, result = set(), {}
    for doc_id in sorted(texts):
        data = (texts[doc_id] or "").encode()
        gone = [False] * len(data)
        for start in range(len(data) - 99):
            part = data[start : start + 100]
            if part in seen:
                gone[start : start + 100] = [True] * 100
            seen.add(part)
        runs = sum(now and not before for now, before in zip(gone, [False, *gone], strict=False))
        kept = bytes(byte for byte, out in zip(data, gone, strict=True) if not out)
        result[doc_id] = (len(data), sum(gone), runs, hashlib.sha256(kept).hexdigest())
    return result


def test_matches_brute_force(spark, monkeypatch):
    rng = random.Random(4)
    letters = lambda n: "".join(rng.choices("abcdé ", k=n))
    shared, other = letters(400), letters(99)
    texts = [None, "", "short", shared, "x" * 350, "x" * 120, shared[:99], shared[50:150], other, "ab" * 200]
    texts += [letters(rng.randint(0, 200)) + shared[rng.randint(0, 150) : rng.randint(200, 400)] + letters(rng.randint(0, 200)) for _ in range(20)]
    texts += [letters(30) + other + letters(30), shared + shared, texts[-1], texts[-2] + texts[-3]]
    order = list(range(len(texts)))
    rng.shuffle(order)
    rows = [(doc_id, text, "x") for doc_id, text in zip(order, texts, strict=True)]
    docs = spark.createDataFrame([*rows, rows[3]], "doc_id long, text string, anchor string").repartition(5)
    for regions, shard_bytes in ((2_000_000, 2 << 20), (20, 500)):
        monkeypatch.setattr(repeats, "BUCKET_REGIONS", regions)
        monkeypatch.setattr(repeats, "SHARD_BYTES", shard_bytes)
        found = {row[0]: tuple(row)[1:] for row in repeats.remove_repeats(docs).collect()}
        assert found == brute_force({doc_id: text for doc_id, text, _ in rows})


def test_a_text_that_repeats_only_itself(spark):
    """Rulers and patterns with a short period, each the only one of its kind in the table."""
    rng = random.Random(6)
    letters = lambda n: "".join(rng.choices("abcdefgh ", k=n))
    parts = ["-" * 150, "=~" * 60, "123456789 " * 12, letters(40) * 4, letters(52) * 3, letters(70) * 3, "é" * 60]
    texts = dict(enumerate([letters(80) + part + letters(80) for part in parts] + ["#" * 101, "." * 199, "0" * 100]))
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    found = {row[0]: tuple(row)[1:] for row in repeats.remove_repeats(docs).collect()}
    assert found == brute_force(texts)
    assert sum(removed > 0 for _, removed, _, _ in found.values()) >= 8


def test_empty_table(spark):
    assert repeats.remove_repeats(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_rows_without_an_id_stay_whole(spark):
    text = "".join(random.Random(5).choices("abcdef ", k=300))
    docs = spark.createDataFrame([(None, text), (1, text), (None, None), (2, "z" + text)], "doc_id long, text string")
    found = sorted((row.doc_id or 0, row.n_bytes, row.n_removed) for row in repeats.remove_repeats(docs).collect())
    assert found == [(0, 0, 0), (0, 300, 0), (1, 300, 0), (2, 301, 300)]
