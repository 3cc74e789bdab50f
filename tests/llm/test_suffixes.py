"""Induced suffix arrays and their common prefixes against sorting every suffix."""

from __future__ import annotations

import random

import numpy as np

from basketry.llm.suffixes import repeats_previous, suffix_array


def test_order_and_repeats_match_plain_sorting():
    rng = random.Random(1)
    for _ in range(1500):
        text = bytes(rng.choices(rng.choice([b"a", b"ab", b"abc", b"abcdef\xff\0"]), k=rng.randint(1, 60))) * rng.randint(1, 3)
        values, depth = np.frombuffer(text, np.uint8), rng.choice([1, 3, 8, 20, 200])
        order = suffix_array(values, depth).tolist()
        assert sorted(order) == list(range(len(text)))
        assert [text[at : at + depth] for at in order] == sorted(text[at : at + depth] for at in order)
        repeats = repeats_previous(values, np.array(order), depth)
        for above, at in zip(order, order[1:], strict=False):
            if max(above, at) + depth <= len(text):
                assert repeats[at] == (text[above : above + depth] == text[at : at + depth])
