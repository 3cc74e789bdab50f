"""Vector codes against plain loops over all entries."""

from __future__ import annotations

import hashlib
import math
import random

import numpy as np

from basketry.llm import vector_codes

SCHEMA = "vec_id long, embedding array<float>, label int, code string"


def expected(rows: list[tuple], parts: int, entries: int) -> tuple[dict, str]:
    kept = sorted((i, [math.floor(256 * x) for x in v]) for i, v, *_ in rows if v and all(x is not None and math.isfinite(x) for x in v))
    width = len(kept[0][1]) // parts
    cut = lambda v, p: v[p * width : (p + 1) * width]
    books = [[cut(v, p) for _, v in kept[:entries]] for p in range(parts)]
    far = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b, strict=True))
    near = lambda v, p: min(range(len(books[p])), key=lambda e: (far(cut(v, p), books[p][e]), e))
    for _ in range(2):
        codes = {i: [near(v, p) for p in range(parts)] for i, v in kept}
        for p in range(parts):
            for e in range(len(books[p])):
                if own := [cut(v, p) for i, v in kept if codes[i][p] == e]:
                    books[p][e] = [sum(column) // len(own) for column in zip(*own, strict=True)]
    result = {}
    for i, v in kept:
        code = [near(v, p) for p in range(parts)]
        result[i] = ("".join(f"{c:02x}" for c in code), sum(far(cut(v, p), books[p][c]) for p, c in enumerate(code)))
    text = ",".join(str(x) for book in books for entry in book for x in entry)
    return result, hashlib.sha256(text.encode()).hexdigest()


def vectors(count: int) -> list[tuple]:
    """Clustered vectors with coarse steps, so that distances often tie, and unusable rows."""
    rng = random.Random(3)
    centres = [[rng.randint(-4, 4) / 8 for _ in range(64)] for _ in range(5)]
    rows = [(i * 7 % 1009, [x + rng.randint(-2, 2) / 128 for x in rng.choice(centres)], rng.choice((1, 2, None)), "x") for i in range(count)]
    odd = [None, [float("nan")] * 64, [0.5] * 63 + [None], [float("inf")] + [0.0] * 63]
    return rows + [(-1 - i, v, 1, None) for i, v in enumerate(odd)]


def test_codes_match_plain_loops(spark, tmp_path):
    rows = vectors(400)
    spark.createDataFrame(rows, SCHEMA).repartition(5).write.parquet(str(tmp_path / "embeddings.parquet"))
    found = vector_codes.vector_codes(spark, str(tmp_path)).collect()
    codes, digest = expected(rows, 16, 64)
    assert {row.vec_id: (row.code, row.error) for row in found} == codes
    assert {row.codebooks_sha256 for row in found} == {digest}
    labels = {i: label for i, _, label, _ in rows}
    for row in found:
        assert row.label_error == sum(error for i, (_, error) in codes.items() if labels[i] == labels[row.vec_id])


def test_rings_find_the_nearest_entry_from_any_ball():
    rng = np.random.default_rng(0)
    for width in (1, 2, 4):
        parts, entries = rng.integers(-6, 6, (300, width)), rng.integers(-6, 6, (20, width))
        own, least = vector_codes.nearest_of_all(parts, entries)
        found = vector_codes.nearest_by_rings(parts, entries, rng.integers(0, 20, 300))
        assert (found[0] == own).all() and (found[1] == least).all()


def test_restored_vectors_differ_by_the_reported_error(spark):
    rows = [row for row in vectors(150) if row[0] >= 0]
    codes, books = vector_codes.compress_vectors(spark.createDataFrame(rows, SCHEMA), entries=8)
    back = {row.vec_id: row.vector for row in vector_codes.restore_vectors(codes, books).collect()}
    errors = {row.vec_id: row.error for row in codes.collect()}
    for i, vector, *_ in rows:
        steps = np.floor(256 * np.array(vector))
        assert ((steps - 256 * np.array(back[i])) ** 2).sum() == errors[i]


def test_no_usable_vectors(spark):
    odd = spark.createDataFrame([(1, None, 1, None), (2, [], 1, None)], SCHEMA)
    codes, _ = vector_codes.compress_vectors(odd)
    assert codes.count() == 0
