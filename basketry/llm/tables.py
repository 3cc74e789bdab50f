"""Reading corpus tables, keeping intermediate ones, and walking texts in bounded batches."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from pathlib import Path

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.settings import shared_dir

# Bits that say which keys are wanted, 64 to a row: the table stays below 10 MB, whatever the number of keys.
KEY_BITS = 1 << 25
# Text bytes that a task turns into arrays at once; a longer single text is one batch.
BATCH_BYTES = 4 << 20

_PACKAGE_ROOT = str(Path(__file__).resolve().parents[2])


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def let_workers_import(spark: SparkSession) -> None:
    """Python workers import this package from where the driver has it, and get rows in batches of bounded size."""
    spark.sparkContext.environment.setdefault("PYTHONPATH", _PACKAGE_ROOT)
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))


def texts_of(docs: DataFrame, **others: Column) -> DataFrame:
    """The columns doc_id and text of ``docs``, and ``others``, under types the operators rely on."""
    let_workers_import(docs.sparkSession)
    more = [column.alias(name) for name, column in others.items()]
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"), *more)


def stored(df: DataFrame) -> DataFrame:
    """Writes ``df`` as a new table below ``spark.checkpoint.dir`` and reads it back.

    This cuts the lineage: a lost executor costs a re-read, not a recompute,
    and row keys made before the write stay the same in every later job.
    """
    path = f"{shared_dir(df.sparkSession)}/basketry-corpus/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def possible_matches(rows: DataFrame, key: Column, wanted: DataFrame, wanted_key: Column) -> DataFrame:
    """The rows whose ``key`` is among the keys of ``wanted``, and a few others.

    One bit is kept for the keys that share a hash, so a join that follows
    shuffles little more than the rows it finds. Ever more others pass as the
    keys near ``KEY_BITS``; none that is wanted is lost.
    """
    place = lambda column: F.pmod(F.xxhash64(column), F.lit(KEY_BITS))
    bit = lambda column: F.pmod(place(column), F.lit(64)).cast("int")
    own_bit = F.call_function("shiftleft", F.lit(1).cast("long"), bit(wanted_key))
    marks = wanted.groupBy(F.shiftright(place(wanted_key), 6).alias("_group")).agg(F.bit_or(own_bit).alias("_bits"))
    placed = rows.withColumn("_group", F.shiftright(place(key), 6)).join(F.broadcast(marks), "_group")
    return placed.filter(F.getbit("_bits", bit(key)) == 1).select(*rows.columns)


def unused_name(docs: DataFrame, name: str) -> str:
    """``name``, with more underscores in front if ``docs`` has such a column."""
    taken = {column.lower() for column in docs.columns}
    while name in taken:
        name = "_" + name
    return name


def with_row_keys(docs: DataFrame) -> tuple[DataFrame, str]:
    """``docs`` with a number of its own for every row, and the name of that column.

    Unlike doc_id it is never null and never repeats, so what an operator says
    of a row can be joined back to exactly that row. A table as read from files
    gets the place of the row there, which is the same in every job; any other
    one is stored first.
    """
    key, file = unused_name(docs, "_row_key"), unused_name(docs, "_row_file")
    try:
        placed = docs.withColumns({file: F.col("_metadata.file_path"), key: F.col("_metadata.row_index")})
    except AnalysisException:
        return with_row_keys(stored(docs))
    number = unused_name(placed, "_file_number")
    # One row per file, of which Spark's driver holds a list anyway.
    files = stored(placed.select(file).distinct().coalesce(1).withColumn(number, F.monotonically_increasing_id()))
    numbered = placed.join(F.broadcast(files), file).withColumn(key, F.shiftleft(number, 40) + F.col(key))
    return numbered.select(*docs.columns, key), key


def known_by_key(keyed: DataFrame, key: str) -> DataFrame:
    """The rows of ``with_row_keys`` with their key as doc_id, for operators that report by doc_id."""
    return keyed.withColumn("doc_id", F.col(key)).drop(key)


def count_characters(docs: DataFrame, changed: Column) -> DataFrame:
    """``docs`` with the column n_chars, where there is one, counted anew for rows whose text ``changed``."""
    if "n_chars" not in docs.columns:
        return docs
    counted = F.length("text").cast(docs.schema["n_chars"].dataType)
    return docs.withColumn("n_chars", F.when(changed, counted).otherwise(F.col("n_chars")))


def text_slices(batch: pa.RecordBatch, column: str = "text", most: int = BATCH_BYTES) -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    """Row ranges of a batch with their texts as UTF-8 bytes (null: empty), at most ``most`` bytes each."""
    texts = [text or b"" for text in batch.column(column).cast(pa.binary()).to_pylist()]
    first, total = 0, 0
    for row, text in enumerate(texts):
        if row > first and total + len(text) > most:
            yield batch.slice(first, row - first), texts[first:row]
            first, total = row, 0
        total += len(text)
    if first < len(texts):
        yield batch.slice(first), texts[first:]
