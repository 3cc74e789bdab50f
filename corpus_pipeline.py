"""From raw documents to packed training sequences, in five stages.

Each stage takes (session, documents, input folder) and returns a DataFrame;
all but the last return the columns of documents. Every row is judged and
changed on its own, also where its doc_id is null or repeats. ``run`` writes every stage's
result to the shared folder and reads it back as the next one's documents.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.llm import decontaminate, line_rules, packing, secrets, simhash
from basketry.llm.tables import known_by_key, read_table, stored, with_row_keys


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that fail the repetition rules or consist of boilerplate lines, and such lines from the others.

    Null and empty texts go.
    """
    return line_rules.clean_documents(docs)


def keep_one_near_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one row of every group of near copies: the one with the smallest id, or any if none has an id.

    Null and empty texts are copies of each other.
    """
    keyed, key = with_row_keys(docs)
    groups = stored(simhash.group_near_duplicates(known_by_key(keyed, key)).select(F.col("doc_id").alias(key), "component_id"))
    order = F.struct(F.col("doc_id").isNull(), "doc_id", key)
    kept = groups.join(keyed.select(key, "doc_id"), key).groupBy("component_id").agg(F.min(order)[key].alias(key))
    return keyed.join(stored(groups.join(kept, key, "left_anti").select(key)), key, "left_anti").select(*docs.columns)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that hold a passage of the benchmark; null and empty texts hold none."""
    keyed, key = with_row_keys(docs)
    found = decontaminate.find_contamination(known_by_key(keyed, key), read_table(spark, sf_dir, "benchmark"))
    return keyed.join(stored(found.select(F.col("doc_id").alias(key))), key, "left_anti").select(*docs.columns)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replaces passwords, keys and tokens in the texts; every document stays."""
    return secrets.redact(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Gives every piece of every document its place in a training sequence."""
    return packing.pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER_FILE))


STAGES = [
    ("quality rules", keep_good_documents),
    ("near duplicates", keep_one_near_copy),
    ("benchmark decontamination", drop_benchmark_passages),
    ("secret scans", redact_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Turns the documents of a folder into packed training sequences."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs
