"""Quality rules: repetition inside a document, and lines that many documents of a host share.

Every text is scanned once. Repetition and symbol counts come from the text
alone. Cross-document line frequency then counts, per host, the distinct
documents of every normalised line; lines above both limits are boilerplate,
and a document that keeps too few words without them is rejected.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from basketry.llm.tables import count_characters, known_by_key, read_table, stored, text_slices, texts_of, unused_name, with_row_keys

WINDOW = 8
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
# A line is boilerplate when more documents of its host hold it than both limits allow.
MAX_LINE_DOCUMENTS = 10
MAX_LINE_SHARE = 0.01
# A document is depleted when less than this share of its words is left.
MIN_WORDS_LEFT = 0.3

_SPACE = b" \t\n\v\f\r"
_SYMBOLS = b"#*$%&|<>"
_SCANNED = (
    "doc_id long, host string, digest long, n_words long, word_chars long, n_symbols long, n_dup_lines long, "
    "n_repeat_words long, lines array<struct<line: long, words: int>>"
)
_LINES = pa.list_(pa.struct([("line", pa.int64()), ("words", pa.int32())]))


def repeated_words(documents: list[list[bytes]], window: int = WINDOW) -> np.ndarray:
    """Per document, its words inside word windows that occur twice or more in it."""
    lengths = np.array([len(words) for words in documents], np.int64)
    total = int(lengths.sum())
    if total < window:
        return np.zeros(len(documents), np.int64)
    hashes = np.fromiter((hash(word) for words in documents for word in words), np.int64, total).view(np.uint64)
    ends = np.cumsum(lengths)
    owner = np.repeat(np.arange(len(documents)), lengths)
    count = total - window + 1
    keys = owner[:count].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    for step in range(window):
        keys *= np.uint64(0x100000001B3)
        keys += hashes[step : step + count]
    inside = np.arange(count) + window <= ends[owner[:count]]
    ordered = np.sort(keys[inside])
    repeated = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
    covered = np.zeros(total + 1, np.int32)
    if len(repeated):
        place = np.minimum(np.searchsorted(repeated, keys), len(repeated) - 1)
        starts = np.flatnonzero(inside & (repeated[place] == keys))
        covered[starts] += 1
        covered[starts + window] -= 1
    sums = np.concatenate([[0], np.cumsum(np.cumsum(covered[:-1]) > 0)])
    return sums[ends] - sums[ends - lengths]


def _signed_hash(value: bytes) -> int:
    return xxhash.xxh64_intdigest(value) - (1 << 63)


def _lines(text: bytes) -> tuple[list[dict], int]:
    """Normalised lines of a text with the words of all their occurrences, and how many lines repeat an earlier one."""
    repeats, found = 0, {}
    for line, times in Counter(text.split(b"\n")).items():
        words = line.split()
        if words:
            repeats += times - 1
            key = _signed_hash(b" ".join(words).lower())
            found[key] = found.get(key, 0) + times * len(words)
    return [{"line": key, "words": n} for key, n in found.items()], repeats


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for whole in batches:
        for batch, texts in text_slices(whole):
            documents = [text.split() for text in texts]
            lines, repeats = zip(*map(_lines, texts), strict=True)
            code_points = [len(text.translate(None, _SPACE).decode()) for text in texts]
            columns = [
                batch.column("doc_id"),
                batch.column("host"),
                pa.array([_signed_hash(text) for text in texts], pa.int64()),
                pa.array([len(words) for words in documents], pa.int64()),
                pa.array(code_points, pa.int64()),
                pa.array([len(text) - len(text.translate(None, _SYMBOLS)) for text in texts], pa.int64()),
                pa.array(repeats, pa.int64()),
                pa.array(repeated_words(documents), pa.int64()),
                pa.array(lines, _LINES),
            ]
            names = ["doc_id", "host", "digest", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "lines"]
            yield pa.RecordBatch.from_arrays(columns, names=names)


def boilerplate_lines(lines: DataFrame, hosts: DataFrame, max_documents: int, max_share: float) -> DataFrame:
    """(host, line) of every line above both limits.

    Documents are told apart by the digest of their whole text, here and in
    ``hosts``, so exact copies count once. The distinct step spreads a very
    common line over its documents before it is counted.
    """
    seen = lines.select("host", "line", "digest").distinct()
    counts = seen.groupBy("host", "line").agg(F.count("*").alias("documents")).filter(F.col("documents") > max_documents)
    return (
        counts.join(hosts, "host")
        .filter(F.col("documents") > max_share * F.col("host_documents"))
        .select("host", "line")
    )


def judge_documents(
    docs: DataFrame,
    *,
    max_line_documents: int = MAX_LINE_DOCUMENTS,
    max_line_share: float = MAX_LINE_SHARE,
    min_words_left: float = MIN_WORDS_LEFT,
) -> DataFrame:
    """One row per row of ``docs`` (doc_id, source, text; other columns are ignored).

    A null text has no words and fails; a null source is a host of its own;
    repeated rows are judged each; an empty table gives an empty result. Words
    are runs of characters other than ASCII white space. ``removed_words``
    counts the words in every occurrence of boilerplate lines; ``kept`` is
    false where the base rules fail or the words left are too few;
    ``boilerplate`` names the lines for ``remove_lines``, null if there are none.
    """
    source = F.coalesce(F.col("source").cast("string"), F.lit(""))
    scanned = stored(texts_of(docs, host=source).mapInArrow(_scan, _SCANNED).withColumn("row", F.monotonically_increasing_id()))
    lines = scanned.select("row", "host", "digest", F.inline("lines"))
    hosts = scanned.select("host", "digest").distinct().groupBy("host").agg(F.count("*").alias("host_documents"))
    common = stored(boilerplate_lines(lines, hosts, max_line_documents, max_line_share))
    removed = (
        lines.select("row", "host", "line", "words")
        .join(common, ["host", "line"], "left_semi")
        .groupBy("row")
        .agg(F.sum("words").alias("removed_words"), F.collect_set("line").alias("boilerplate"))
    )
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    left = F.col("n_words") - F.col("removed_words")
    return (
        scanned.drop("lines", "host", "digest")
        .join(removed, "row", "left")
        .withColumn("removed_words", F.coalesce("removed_words", F.lit(0)))
        .withColumn("base_failed", failed)
        .withColumn("kept", ~failed & (left >= min_words_left * F.col("n_words")))
        .drop("row")
    )


def without_lines(text: str, keys: set[int]) -> str:
    """A text without the lines whose normalised form has one of the keys."""
    return "\n".join(line for line in text.split("\n") if not (words := line.encode().split()) or _signed_hash(b" ".join(words).lower()) not in keys)


@F.pandas_udf(StringType())
def remove_lines(text: pd.Series, boilerplate: pd.Series) -> pd.Series:
    """Texts without the lines that ``judge_documents`` names in ``boilerplate``."""
    return pd.Series([without_lines(value, set(keys.tolist())) for value, keys in zip(text, boilerplate, strict=True)], dtype=object)


def clean_documents(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that are kept, without boilerplate lines and with ``n_chars`` counted anew where it is a column.

    Every row is judged on its own, also where its doc_id is null or repeats.
    Null and empty texts go; an empty table gives an empty result; all columns
    of ``docs`` return.
    """
    keyed, key = with_row_keys(docs)
    kept, lines = unused_name(docs, "_kept"), unused_name(docs, "_lines")
    judged = judge_documents(known_by_key(keyed, key)).filter("not kept or boilerplate is not null")
    found = stored(judged.select(F.col("doc_id").alias(key), F.col("kept").alias(kept), F.col("boilerplate").alias(lines)))
    left = keyed.join(found, key, "left").filter(F.coalesce(kept, F.lit(True)))
    changed = F.col(lines).isNotNull()
    shorter = remove_lines(F.when(changed, F.col("text")).otherwise(""), F.coalesce(lines, F.array().cast("array<bigint>")))
    return count_characters(left.withColumn("text", F.when(changed, shorter).otherwise(F.col("text"))), changed).select(*docs.columns)


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents are worth keeping, by repetition and shared boilerplate lines?"""
    return judge_documents(read_table(spark, folder, "documents"))
