"""Near-duplicate documents by SimHash fingerprints and pigeonhole blocks.

A 64-bit fingerprint is cut into six blocks. Two fingerprints that differ in
at most three bits agree in at least three whole blocks, so every close pair
shares one of the twenty choices of three blocks. Fingerprints meet on these
keys, their distance is verified, and links are joined into components.
Equal fingerprints are one node from the start, so copies never form pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.llm.components import components
from basketry.llm.tables import read_table, stored, text_slices, texts_of

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
BITS = 64
# Blocks beyond the allowed distance; more of them make keys longer and buckets smaller.
SPARE_BLOCKS = 3
# Fingerprints compared in one go; larger buckets are dealt out as pairs of chunks.
CHUNK = 2048
SEED = 42


def shingle_hashes(text: bytes, size: int = SHINGLE_WORDS) -> np.ndarray:
    """XXH64 of every run of ``size`` words, lower-cased (ASCII) and joined by single spaces."""
    words = text.lower().split()
    if not words:
        return np.zeros(0, np.uint64)
    line = b" ".join(words)
    ends = np.cumsum([len(word) + 1 for word in words]) - 1
    starts = [0, *(ends[:-1] + 1).tolist()]
    digest = xxhash.xxh64_intdigest
    last = ends[min(size, len(words)) - 1 :].tolist()
    return np.fromiter((digest(line[a:b], SEED) for a, b in zip(starts, last, strict=False)), np.uint64, len(last))


def fingerprint(hashes: np.ndarray) -> int:
    """Bits that are set in more than half of the hashes; zero without hashes."""
    counts = np.zeros(BITS, np.int64)
    for first in range(0, len(hashes), 1 << 16):
        part = hashes[first : first + (1 << 16)].astype("<u8")
        bits = np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        counts += bits.sum(axis=0, dtype=np.int64)
    packed = np.packbits(2 * counts > len(hashes), bitorder="little")
    return int(packed.view("<i8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """(doc_id, bits): the fingerprint of every row's whole text as a signed 64-bit number."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch, texts in text_slices(whole):
                bits = [fingerprint(shingle_hashes(text, shingle_words)) for text in texts]
                yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(bits, pa.int64())], names=["doc_id", "bits"])

    return texts_of(docs).mapInArrow(scan, "doc_id long, bits long")


def block_masks(max_distance: int = MAX_DISTANCE, spare: int = SPARE_BLOCKS) -> list[int]:
    """Signed masks of every choice of ``spare`` blocks out of ``max_distance + spare``."""
    edges = np.linspace(0, BITS, max_distance + spare + 1).round().astype(int).tolist()
    blocks = [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:], strict=False)]
    masks = [sum(chosen) for chosen in combinations(blocks, spare)]
    return [mask - (1 << BITS) if mask >> (BITS - 1) else mask for mask in masks]


def close_links(ids: np.ndarray, bits: np.ndarray, max_distance: int) -> list[tuple[int, int]]:
    """Links that connect exactly what pairs within ``max_distance`` bits connect.

    Walks from value to value and never compares a value again once reached,
    so n values give fewer than n links, however many pairs are close.
    """
    links, rest = [], np.arange(len(bits))
    while len(rest):
        frontier, rest = [rest[0]], rest[1:]
        while frontier and len(rest):
            at = frontier.pop()
            near = np.bitwise_count(bits[rest] ^ bits[at]) <= max_distance
            links += [(int(ids[at]), int(ids[other])) for other in rest[near]]
            frontier += rest[near].tolist()
            rest = rest[~near]
    return links


def fingerprint_links(nodes: DataFrame, max_distance: int = MAX_DISTANCE, chunk: int = CHUNK) -> DataFrame:
    """Links (a, b) between the ids of distinct fingerprints (bits, id) that are close.

    A bucket of more than ``chunk`` fingerprints is split into chunks, and each
    pair of chunks is compared on its own: every pair is still compared, and no
    task holds more than two chunks of a bucket.
    """
    keys = F.array(*[F.struct(F.lit(n).alias("part"), F.col("bits").bitwiseAND(F.lit(mask)).alias("key")) for n, mask in enumerate(block_masks(max_distance))])
    blocks = nodes.select("id", "bits", F.inline(keys))
    shared = blocks.groupBy("part", "key").agg(F.count("*").alias("members")).filter("members > 1")
    chunks = F.ceil(F.col("members") / chunk).cast("int")
    mine = F.pmod(F.xxhash64("bits"), F.col("chunks")).cast("int")
    members = (
        blocks.join(shared, ["part", "key"])
        .withColumn("chunks", chunks)
        .withColumn("mine", mine)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("chunks") - 1)))
    )
    pair = [F.least("mine", "other").alias("left"), F.greatest("mine", "other").alias("right")]
    groups = members.groupBy("part", "key", *pair).agg(F.collect_list("id").alias("ids"), F.collect_list("bits").alias("bits"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            links = set()
            for ids, bits in zip(batch.column("ids"), batch.column("bits"), strict=True):
                links.update(close_links(ids.values.to_numpy(), bits.values.to_numpy().view(np.uint64), max_distance))
            a, b = zip(*links, strict=True) if links else ((), ())
            yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], names=["a", "b"])

    return groups.select("ids", "bits").mapInArrow(compare, "a long, b long")


def group_near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """(doc_id, fingerprint, component_id) for every row of ``docs`` (doc_id, text).

    component_id is the smallest doc_id that a chain of close fingerprints
    reaches. A null or empty text has fingerprint zero and is linked like any
    other; texts shorter than a shingle are one shingle; repeated rows stay;
    an empty table gives an empty result; other columns are ignored.
    """
    marked = stored(fingerprints(docs, shingle_words))
    nodes = stored(marked.groupBy("bits").agg(F.min("doc_id").alias("id")))
    found = components(fingerprint_links(nodes.filter("id is not null"), max_distance))
    roots = nodes.join(found, nodes.id == found.node, "left").select("bits", F.coalesce("component", "id").alias("component_id"))
    digits = F.lower(F.lpad(F.hex("bits"), 16, "0"))
    return marked.join(roots, "bits").select("doc_id", digits.alias("fingerprint"), "component_id")


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents are near copies of each other?"""
    return group_near_duplicates(read_table(spark, folder, "documents"))
