"""Spelling variants against a comparison of all pairs of words."""

from __future__ import annotations

import random
import zlib
from collections import Counter

import re

from basketry.llm import spelling


def one_edit_apart(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def expected(rows: list[tuple], min_uses: int) -> set[tuple]:
    counts: Counter[str] = Counter()
    for doc_id, text in rows:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            run = "".join(char.lower() if char.isascii() else char for char in run)
            code = zlib.crc32(f"{doc_id}:{run}".encode())
            if code % 199 == 0:
                run = run[: code % len(run)] + run[code % len(run) + 1 :]
            counts[run] += 1
    words = {word: n for word, n in counts.items() if len(word) >= 6 and n >= min_uses}
    near = {word: [other for other in words if one_edit_apart(word, other)] for word in words}
    form = {}
    for word, others in near.items():
        best = min(others, key=lambda other: (-words[other], other), default=None)
        form[word] = best if best and words[best] >= 5 * words[word] else None
    result = set()
    for word, n in words.items():
        root = word
        while form[root]:
            root = form[root]
        result.add((word, form[word], root, n, len(near[word]), words.get(form[word])))
    return result


def test_variants_match_a_comparison_of_all_pairs(spark):
    rng = random.Random(5)
    parts = ["an", "ti", "on", "er", "re", "st", "éa", "he", "o", "Üb", "x÷"]
    stems = ["".join(rng.choices(parts, k=rng.randint(3, 6))) for _ in range(60)]
    rows = []
    for doc_id in range(300):
        words = [rng.choice(stems[: rng.choice((3, 10, 60))]) for _ in range(40)]
        for i in range(0, 40, 8):
            at = rng.randrange(len(words[i]))
            words[i] = words[i][:at] + rng.choice(("", "a", words[i][at] + "n")) + words[i][at + 1 :]
        rows.append((doc_id, rng.choice((" ", ", ", "中", "\n1")).join(words)))
    rows += [(900, None), (901, ""), (902, "Straßen " * 6 + "strassen " * 40), (902, "Straßen " * 6)]
    docs = spark.createDataFrame([(*row, "n") for row in rows], "doc_id long, text string, n string")
    found = {tuple(row) for row in spelling.group_spellings(docs, min_uses=2).collect()}
    assert found == expected(rows, 2)
    assert len(found) > 200


def test_every_edit_of_a_word_is_found_through_its_grams():
    """Each word one edit away holds a looked-up gram at the expected place, whatever the dictionary."""
    rng = random.Random(1)
    letters = "abn"
    for _ in range(300):
        dictionary = {"".join(rng.choices(letters + "$", k=rng.randint(2, 4))): rng.randint(1, 9) for _ in range(rng.randint(0, 60))}
        grams = spelling.Grams(dictionary)
        word = "".join(rng.choices(letters, k=rng.randint(6, 9)))
        own = grams.decompose(word)
        first, second = grams.looked_up(word, own)
        for at in range(len(word) + 1):
            for char in letters:
                for other in (word[:at] + char + word[at + 1 :], word[:at] + char + word[at:]):
                    if one_edit_apart(word, other):
                        there = grams.decompose(other)
                        moved = second + len(other) - len(word)
                        assert there[first] == own[first] or there[moved] == own[second]


def test_no_documents(spark):
    assert spelling.group_spellings(spark.createDataFrame([], "doc_id long, text string")).count() == 0
