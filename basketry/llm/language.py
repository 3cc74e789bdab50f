"""Language identification by rank-order n-gram profiles.

A profile lists the most frequent letter n-grams of a language by rank. A
document is compared with every profile by the out-of-place distance: how far
each of its own most frequent n-grams stands from its place in the profile.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from basketry.llm.tables import read_table, texts_of

PROFILE_SIZE = 400
LONGEST_GRAM = 3
# Labelled documents that the profile of each language is learned from, about as many at any corpus size.
LEARNED_DOCUMENTS = 20_000
UNKNOWN = "und"
_BITS = 21


@functools.cache
def letter_codes() -> np.ndarray:
    """For every code point its lower-case letter, or 0 where it is no letter."""
    codes = np.zeros(0x110000, np.uint64)
    for code in range(len(codes)):
        if (char := chr(code)).isalpha():
            codes[code] = ord(char.lower()[0])
    return codes


def gram_counts(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Distinct n-grams of one to three places and their counts; runs of non-letters are one blank."""
    codes = letter_codes()[np.frombuffer(f" {text} ".encode("utf-32-le", "surrogatepass"), "<u4")]
    codes = codes[np.append(True, (codes[1:] > 0) | (codes[:-1] > 0))]
    grams = [codes[codes > 0]]
    for size in range(2, LONGEST_GRAM + 1):
        if len(codes) >= size:
            parts = [codes[place : len(codes) - size + 1 + place] << np.uint64(_BITS * place) for place in range(size)]
            grams.append(np.bitwise_or.reduce(parts))
    return np.unique(np.concatenate(grams).view(np.int64), return_counts=True)


def ranked(grams: np.ndarray, counts: np.ndarray, size: int = PROFILE_SIZE) -> np.ndarray:
    """The most frequent n-grams, ties by code."""
    return grams[np.lexsort((grams, -counts))[:size]]


def learn_profiles(labelled: DataFrame, size: int = PROFILE_SIZE) -> dict[str, np.ndarray]:
    """Profiles from (text, lang) rows; only ``size`` n-grams per language reach the driver."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: dict[str, list] = {}
            for text, lang in zip(batch.column("text"), batch.column("lang").to_pylist(), strict=True):
                found.setdefault(lang, []).append(gram_counts(text.as_py()))
            for lang, parts in found.items():
                grams, place = np.unique(np.concatenate([part[0] for part in parts]), return_inverse=True)
                totals = np.bincount(place, np.concatenate([part[1] for part in parts])).astype(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array([lang] * len(grams), pa.string()), pa.array(grams), pa.array(totals)], names=["lang", "gram", "uses"])

    totals = (
        labelled.filter("text is not null and lang is not null")
        .select("text", "lang")
        .mapInArrow(count, "lang string, gram long, uses long")
        .groupBy("lang", "gram")
        .agg(F.sum("uses").alias("uses"))
    )
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("uses"), "gram"))
    profiles: dict[str, list[int]] = {}
    for lang, gram, _ in totals.select("lang", "gram", place.alias("place")).filter(F.col("place") <= size).orderBy("lang", "place").collect():
        profiles.setdefault(lang, []).append(gram)
    return {lang: np.array(grams, np.int64) for lang, grams in profiles.items()}


def predict(docs: DataFrame, profiles: dict[str, np.ndarray], size: int = PROFILE_SIZE) -> DataFrame:
    """Adds lang_pred and score to every row of ``docs`` (text; the other columns are passed on).

    The score is how much closer the best profile is than the second best, from
    0 (equally far) to 1; with a single profile it is the closeness to it. A
    null text, one without letters, or a missing profile gives ``und`` and 0.
    """
    names = sorted(profiles)
    known = np.unique(np.concatenate([*profiles.values(), np.zeros(0, np.int64)]))
    places = np.full((len(names), len(known) + 1), -1, np.int64)
    for row, name in enumerate(names):
        places[row, np.searchsorted(known, profiles[name])] = np.arange(len(profiles[name]))

    def judge(text: str | None) -> tuple[str, float]:
        grams = ranked(*gram_counts(text or ""), size)
        if not len(grams) or not names:
            return UNKNOWN, 0.0
        at = np.minimum(np.searchsorted(known, grams), len(known) - 1)
        at[known[at] != grams] = len(known)
        there = places[:, at]
        distance = np.where(there < 0, size, np.abs(there - np.arange(len(grams)))).sum(axis=1)
        order = np.argsort(distance, kind="stable")
        second = distance[order[1]] if len(order) > 1 else size * len(grams)
        return names[order[0]], float(1 - distance[order[0]] / second) if second else 0.0

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [judge(text.as_py()) for text in batch.column("text")]
            rest = batch.drop_columns(["text"])
            columns = [*rest.columns, pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.float64())]
            yield pa.RecordBatch.from_arrays(columns, names=[*rest.schema.names, "lang_pred", "score"])

    passed = ", ".join(f"`{field.name}` {field.dataType.simpleString()}" for field in docs.drop("text").schema)
    return docs.mapInArrow(run, f"{passed}, lang_pred string, score double")


def fold(doc_id: Column, folds: int) -> Column:
    """A document's fold, from the CRC-32 of its id as text."""
    return F.crc32(doc_id.cast("string").cast("binary")) % folds


def in_share(share: Column) -> Column:
    """Whether a document is in a share (0 to 1) of all, by a hash of its doc_id."""
    return F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share * 1_000_000


def sample(labelled: DataFrame, most: int) -> DataFrame:
    """About ``most`` rows of every lang value, or all where there are fewer."""
    shares = labelled.groupBy("lang").agg(F.least(F.lit(1.0), most / F.count("*")).alias("share"))
    return labelled.join(F.broadcast(shares), "lang").filter(in_share(F.col("share"))).select(*labelled.columns)


def identify_languages(docs: DataFrame, learned_documents: int = LEARNED_DOCUMENTS) -> DataFrame:
    """Learns from three of four folds of ``docs`` (doc_id, text, lang) and predicts every row.

    Returns doc_id, held_out (the document is in the fold that is never learned
    from), lang_pred and score. Every language's profile comes from about
    ``learned_documents`` of its other documents, or all where there are fewer.
    Repeated rows are predicted each; an empty
    table gives an empty result; other columns are ignored.
    """
    held_out = fold(F.col("doc_id"), 4) == 2
    rows = texts_of(docs, held_out=F.coalesce(held_out, F.lit(False)), lang=F.col("lang").cast("string"))
    labelled = rows.filter("not held_out and lang is not null and text is not null")
    return predict(rows.select("doc_id", "held_out", "text"), learn_profiles(sample(labelled, learned_documents)))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """In which language is every document written?"""
    return identify_languages(read_table(spark, folder, "documents"))
