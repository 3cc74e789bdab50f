"""Packed pieces: same ids as the plain tokenizer, gapless sequences, and few of them."""

from __future__ import annotations

import os
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from basketry.llm import packing
from paths import data_root


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def pieces_of(tokenizer, text, capacity):
    ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
    parts = [ids[i : i + capacity] for i in range(0, len(ids), capacity)]
    return [(n, n * capacity, len(part), zlib.crc32(np.array(part, "<u4").tobytes())) for n, part in enumerate(parts)]


def test_pieces_match_the_tokenizer_and_fill_sequences_without_gaps(spark, path):
    rng = random.Random(2)
    texts = [None, "", " ", "It's  ÉTÉ, isn't it?\x1cyes\x85no", "a<|endoftext|>b <|endoftext|>", "ΟΔΟΣ ΣΑΣ. é ﬁ 12345 \U0001f600!!", "word " * 9000]
    texts += [" ".join(rng.choices(["alpha", "beta!", "gamma-ray", "x1", "don't"], k=rng.randint(1, 900))) for _ in range(60)]
    docs = spark.createDataFrame([(n, text, 1) for n, text in enumerate(texts)], "doc_id long, text string, length int")
    rows = packing.pack(docs.union(docs.limit(3)), path).collect()
    tokenizer = Tokenizer.from_file(path)
    expected = [(n, *piece) for n, text in [*enumerate(texts), *enumerate(texts[:3])] for piece in pieces_of(tokenizer, text, 2048)]
    assert sorted((r.doc_id, r.piece, r.start, r.length, r.ids_crc32) for r in rows) == sorted(expected)
    filled: dict[int, list] = {}
    for row in rows:
        filled.setdefault(row.sequence_id, []).append((row.offset, row.length))
    for parts in filled.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= 2048


@pytest.mark.parametrize("lengths", [(700,), (1025, 1023, 3), tuple(range(1, 2049)), (900, 600, 548, 500, 424), (2048,)])
def test_plans_are_exact_and_near_the_lower_bound(lengths):
    rng = np.random.default_rng(1)
    counts = np.zeros(2049, np.int64)
    counts[list(lengths)] = rng.integers(1, 5000, len(lengths))
    plan = packing.plan_sequences(counts)
    used = np.zeros_like(counts)
    for filling, number in plan:
        assert sum(filling) <= 2048 and number > 0
        np.add.at(used, list(filling), number)
    assert (used == counts).all()
    sequences = sum(number for _, number in plan)
    alone = counts[1025:].sum()
    bound = max(np.ceil((counts * np.arange(2049)).sum() / 2048), alone, np.ceil(counts[683:].sum() / 2))
    assert sequences <= 1.01 * bound + 2


def test_the_rounded_program_places_most_tokens_in_no_more_sequences_than_best_fit(spark, path):
    docs = spark.read.parquet(os.path.join(data_root(), "sf0.1", "documents.parquet"))
    counts = np.zeros(2049, np.int64)
    for length, pieces in packing.cut_pieces(docs, path).groupBy("length").count().collect():
        counts[length] = pieces
    tokens = np.arange(2049)
    fractions = packing.solve_configurations(counts, 2048)
    covered = np.zeros(2049)
    for filling, amount in fractions.items():
        np.add.at(covered, list(filling), amount)
    assert np.allclose(covered, counts, atol=1e-3)
    started, left = packing.round_configurations(counts, fractions)
    assert (left * tokens).sum() <= 0.1 * (counts * tokens).sum()
    sequences = sum(number for _, number in packing.complete(started, left, 2048))
    assert sequences <= sum(number for _, number in packing.best_fit(counts, 2048))


def test_empty_table(spark, path):
    assert packing.pack(spark.createDataFrame([], "doc_id long, text string"), path).count() == 0
