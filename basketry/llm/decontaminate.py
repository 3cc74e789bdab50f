"""Benchmark decontamination with spaced seeds.

A seed is a short run of words of which a fixed mask ignores some, so a
passage with replaced words still shares seeds with its source. Seeds of all
training documents are looked up among the benchmark's seeds; every hit fixes
how an item lies against a document, and the words around it are compared
place by place. Everything runs as DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.llm.tables import read_table, stored

# Words compared by each seed, as offsets; the gaps are the ignored positions.
MASKS = ((0, 1, 2, 4, 7), (0, 2, 3, 5, 6), (0, 1, 3, 4, 5))
# An overlap counts where this many neighbouring words match up to the share of replaced ones.
OVERLAP_WORDS = 13
MIN_MATCH = 0.8
# Benchmark seeds sent to every executor at once (tens of MB); more are looked up in blocks of this size.
SEEDS_AT_ONCE = 1_000_000


def words(text: Column) -> Column:
    """Runs of letters and digits, lower-cased; every character above ASCII counts as a letter."""
    spaced = F.regexp_replace(F.coalesce(text.cast("string"), F.lit("")), "[\\x00-\\x2F\\x3A-\\x40\\x5B-\\x60\\x7B-\\x7F]+", " ")
    return F.split(F.trim(F.lower(spaced)), " ")


def _seeds(tokens: str, at: str) -> Column:
    """Seeds that start at the 0-based position ``at``: one hash per mask, null past the end."""
    keys = []
    for number, mask in enumerate(MASKS):
        picked = [F.get(tokens, F.col(at) + offset) for offset in mask]
        keys.append(F.when(picked[-1].isNotNull(), F.xxhash64(F.lit(number), *picked)))
    return F.array(*keys)


def _starts(tokens: str) -> Column:
    return F.explode(F.sequence(F.lit(0), F.size(tokens) - 1))


def benchmark_seeds(items: DataFrame) -> DataFrame:
    """(seed, item, item_at, item_words): where every seed stands in the benchmark."""
    return (
        items.withColumn("item_at", _starts("item_tokens"))
        .select("item", "item_at", F.size("item_tokens").alias("item_words"), F.explode(_seeds("item_tokens", "item_at")).alias("seed"))
        .filter("seed is not null")
        .distinct()
    )


def _longest_overlap(overlap_words: int) -> tuple[Column, Column]:
    """Which places match (column ``same``), and the most matches in any ``overlap_words`` neighbouring places of an item laid against a document."""
    same = F.transform("item_tokens", lambda word, i: F.coalesce((F.get("part", i - F.col("skipped")) == word).cast("int"), F.lit(0)))
    windows = F.sequence(F.lit(1), F.greatest(F.size("item_tokens") - overlap_words + 1, F.lit(1)))
    total = F.transform(windows, lambda at: F.aggregate(F.slice("same", at, overlap_words), F.lit(0), lambda a, b: a + b))
    return same, F.array_max(total)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    overlap_words: int = OVERLAP_WORDS,
    min_match: float = MIN_MATCH,
    seeds_at_once: int = SEEDS_AT_ONCE,
) -> DataFrame:
    """One row per document that holds a benchmark passage.

    Reads docs (doc_id, text) and benchmark (item_id, text); other columns are
    ignored. Returns doc_id, items (sorted ids of the items found) and
    matched_words (the most matching words in one window). An item shorter than
    ``overlap_words`` must match over its whole length, and one of fewer than
    eight words is too short to tell and never matches. Null and empty texts
    hold nothing, repeated rows give one result row, and an empty table on
    either side gives an empty result.
    """
    items = stored(
        benchmark.select(F.col("item_id").alias("item"), words(F.col("text")).alias("item_tokens"))
        .filter(F.size("item_tokens") >= max(mask[-1] for mask in MASKS) + 1)
        .distinct()
    )
    seeds = stored(benchmark_seeds(items))
    count = seeds.count()
    blocks = max(1, -(-count // seeds_at_once))
    places = docs.select(F.col("doc_id").cast("long").alias("doc_id"), words(F.col("text")).alias("tokens")).withColumn("at", _starts("tokens"))
    looked_up = places.select("doc_id", "tokens", "at", F.explode(_seeds("tokens", "at")).alias("seed"))
    start = F.col("at") - F.col("item_at")
    hits = None
    for block in range(blocks):
        part = seeds.filter(F.pmod("seed", F.lit(blocks)) == block) if blocks > 1 else seeds
        found = looked_up.join(F.broadcast(part), "seed").select(
            "doc_id",
            "item",
            start.alias("start"),
            F.slice("tokens", F.greatest(start, F.lit(0)) + 1, F.col("item_words")).alias("part"),
        )
        hits = found if hits is None else hits.union(found)
    same, longest = _longest_overlap(overlap_words)
    needed = F.ceil(F.least(F.size("item_tokens"), F.lit(overlap_words)) * min_match)
    return (
        hits.distinct()
        .join(items, "item")
        .withColumn("skipped", F.greatest(-F.col("start"), F.lit(0)))
        .withColumn("same", same)
        .withColumn("matched_words", longest)
        .filter(F.col("matched_words") >= needed)
        .groupBy("doc_id")
        .agg(F.array_sort(F.collect_set("item")).alias("items"), F.max("matched_words").alias("matched_words"))
    )


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents hold passages of the benchmark?"""
    return find_contamination(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
