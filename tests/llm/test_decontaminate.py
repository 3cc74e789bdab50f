"""Benchmark passages planted in made-up documents, exact and with replaced words."""

from __future__ import annotations

import random

from basketry.llm import decontaminate


def words(rng: random.Random, count: int) -> list[str]:
    return [f"w{rng.randrange(5000)}" for _ in range(count)]


def test_planted_passages_are_found_and_clean_documents_are_not(spark):
    rng = random.Random(5)
    items = [words(rng, n) for n in (40, 30, 13, 9, 5)]
    benchmark = [(n, " ".join(item), "x") for n, item in enumerate(items)] + [(None, None, "x"), (8, "", "x")]
    docs, expected = [], {}

    def add(middle, found=None):
        doc_id = len(docs)
        docs.append((doc_id, " ".join([*words(rng, 50), *middle, *words(rng, 50)]), "x"))
        if found is not None:
            expected[doc_id] = [found]

    for _ in range(20):
        add([])
    add(items[0], 0)
    add([word.upper() + "," for word in items[1]], 1)
    add(items[0][10:25], 0)
    replaced = list(items[0])
    for at in range(3, 40, 8):
        replaced[at] = "other"
    add(replaced, 0)
    add(items[2], 2)
    add(items[3], 3)
    add(items[4])
    add(items[0][:6])
    docs += [(len(docs), " ".join(items[1]), "x"), (len(docs) + 1, None, "x"), (len(docs) + 2, "", "x"), (len(docs) + 3, "one", "x")]
    expected[docs[-4][0]] = [1]
    docs.append(docs[-4])
    docs = spark.createDataFrame(docs, "doc_id long, text string, item_id string")
    benchmark = spark.createDataFrame(benchmark, "item_id long, text string, doc_id string")
    for at_once in (1_000_000, 50):
        found = decontaminate.find_contamination(docs, benchmark, seeds_at_once=at_once)
        assert {row.doc_id: row["items"] for row in found.collect()} == expected


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b c d e f g h i j k l m n")], "doc_id long, text string")
    benchmark = spark.createDataFrame([(1, "a b c d e f g h i j k l m n")], "item_id long, text string")
    assert decontaminate.find_contamination(docs, benchmark.limit(0)).count() == 0
    assert decontaminate.find_contamination(docs.limit(0), benchmark).count() == 0
    assert decontaminate.find_contamination(docs, benchmark).count() == 1
