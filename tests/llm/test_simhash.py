"""Fingerprints and components against brute force over all pairs."""

from __future__ import annotations

import random
import re

import xxhash

from basketry.llm import simhash
from basketry.llm.components import components


def plain_fingerprint(text: str | None) -> int:
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lower)
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def smallest_reachable(nodes: dict[int, int], distance: int = 3) -> dict[int, int]:
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n

    for a in nodes:
        for b in nodes:
            if a < b and (nodes[a] ^ nodes[b]).bit_count() <= distance:
                low, high = sorted((find(a), find(b)))
                root[high] = low
    return {n: find(n) for n in nodes}


def test_documents_match_brute_force(spark):
    rng = random.Random(7)
    words = [f"w{i}" for i in range(500)]
    texts = [None, "", "\n\t", "One two", "ONE  two", "É é", "x " * 3000]
    for _ in range(40):
        base = rng.choices(words, k=rng.randint(3, 400))
        texts.append(" ".join(base))
        for _ in range(rng.randint(0, 4)):
            base[rng.randrange(len(base))] = rng.choice(words)
            texts.append(" ".join(base))
    rows = [(1000 - n, text, "extra") for n, text in enumerate(texts)]
    found = simhash.group_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string, bits string")).collect()
    prints = {doc: plain_fingerprint(text) for doc, text, _ in rows}
    assert {r.doc_id: r.fingerprint for r in found} == {doc: f"{bits:016x}" for doc, bits in prints.items()}
    assert {r.doc_id: r.component_id for r in found} == smallest_reachable(prints)


def test_links_of_dense_buckets_match_brute_force_in_chunks(spark):
    rng = random.Random(3)
    prints = {}
    for center in (rng.getrandbits(64), (1 << 64) - 1, 0):
        for _ in range(60):
            bits = center
            for _ in range(rng.randint(0, 9)):
                bits ^= 1 << rng.randrange(64)
            prints[bits] = len(prints)
    nodes = {node: bits for bits, node in prints.items()}
    signed = [(node, bits - (1 << 64) if bits >> 63 else bits) for node, bits in nodes.items()]
    links = simhash.fingerprint_links(spark.createDataFrame(signed, "id long, bits long"), 3, chunk=8)
    expected = smallest_reachable(nodes)
    found = {row.node: row.component for row in components(links).collect()}
    assert {node: found.get(node, node) for node in nodes} == expected


def test_long_chain_is_one_component(spark):
    order = list(range(200))
    random.Random(1).shuffle(order)
    chain = spark.createDataFrame(list(zip(order, order[1:], strict=False)) * 2, "a long, b long")
    assert {row.component for row in components(chain).collect()} == {0}


def test_empty_table(spark):
    assert simhash.group_near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0
