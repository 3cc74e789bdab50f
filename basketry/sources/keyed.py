"""Keyed tables laid out by ranges of their first key.

All rows of one key range lie in one folder, and a list of ranges names the
version folder that holds each. An upsert rewrites only the ranges that its
rows fall into; the new version takes the other ranges from where they are. A
lookup opens only the ranges that can hold its keys. Folders never change, so
readers of an older version are not disturbed.

The first key is a whole number. A range spans a power of two of key values,
chosen for about ``rows_per_range`` rows; it is chosen anew whenever an upsert
touches every range. Rows without a key lie in the range of key 0 and are
never replaced. A table may not have a column named ``key_range``.

Rows to publish are read several times, so they should come from storage.
The list of ranges is held by the driver: one short entry for a range.
"""

from __future__ import annotations

import json
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from basketry.sources import store

RANGE = "key_range"
ROWS_PER_RANGE = 1_000_000
_WIDEST = 63


@dataclass(frozen=True)
class KeyRanges:
    """The current version of a keyed table: which folder holds each range."""

    root: str
    bits: int
    schema: T.StructType
    folders: dict[int, str]

    def read(self, spark: SparkSession, ranges: set[int] | None = None) -> DataFrame:
        """Rows of some ranges, or of all."""
        paths = [f"{self.root}/{folder}/{RANGE}={number}" for number, folder in sorted(self.folders.items()) if ranges is None or number in ranges]
        return spark.read.schema(self.schema).parquet(*paths) if paths else spark.createDataFrame([], self.schema)


def _range_of(key: str, bits: int) -> Column:
    return F.coalesce(F.shiftright(F.col(key).cast("long"), bits), F.lit(0))


def current_ranges(spark: SparkSession, table_root: str) -> KeyRanges | None:
    """The ranges of the current version; None for a table that has none yet."""
    root = table_root.rstrip("/")
    entry = store.latest_row(spark, f"{root}/{store.VERSIONS}")
    if entry is None or entry.get("range_bits") is None:
        return None
    listed = spark.read.schema(f"{RANGE} long, folder string").json(f"{root}/_ranges/{entry['version']}").collect()
    return KeyRanges(root, int(entry["range_bits"]), T.StructType.fromJson(json.loads(entry["schema"])), {row[RANGE]: row.folder for row in listed})


def _spread(rows: DataFrame, key: str, bits: int) -> dict[int, tuple]:
    """Number of rows, smallest and largest key of every range that has rows."""
    found = rows.groupBy(_range_of(key, bits).alias(RANGE)).agg(F.count("*").alias("rows"), F.min(key).alias("low"), F.max(key).alias("high"))
    return {row[RANGE]: (row["rows"], row.low, row.high) for row in found.collect()}


def _fitting_bits(spreads: list[tuple], rows_per_range: int) -> int:
    lows, highs = [low for _, low, _ in spreads if low is not None], [high for _, _, high in spreads if high is not None]
    if not lows:
        return _WIDEST
    ranges = max(1, sum(rows for rows, _, _ in spreads) // rows_per_range)
    return min(_WIDEST, ((max(highs) - min(lows)) // ranges).bit_length())


def _publish(rows: DataFrame, root: str, key_columns: tuple[str, ...], bits: int, untouched: dict[int, str]) -> str:
    spark, version = rows.sparkSession, store.new_version_name()
    placed = rows.withColumn(RANGE, _range_of(key_columns[0], bits)).hint("rebalance", F.col(RANGE))
    placed.sortWithinPartitions(RANGE, *key_columns).write.mode("errorifexists").partitionBy(RANGE).parquet(f"{root}/{version}")
    written = spark.read.schema(T.StructType([*rows.schema.fields, T.StructField(RANGE, T.LongType())])).parquet(f"{root}/{version}")
    folders = untouched | {row[RANGE]: version for row in written.select(RANGE).distinct().collect()}
    listed = spark.createDataFrame(list(folders.items()), f"{RANGE} long, folder string")
    listed.coalesce(1).write.mode("errorifexists").json(f"{root}/_ranges/{version}")
    store.append_entry(spark, f"{root}/{store.VERSIONS}", version=version, range_bits=str(bits), schema=rows.schema.json())
    return version


def replace_table(rows: DataFrame, table_root: str, keys: tuple[str, ...], rows_per_range: int = ROWS_PER_RANGE) -> str:
    """Publishes ``rows`` as the whole table; returns the new version."""
    bits = _fitting_bits(list(_spread(rows, keys[0], _WIDEST).values()), rows_per_range)
    return _publish(rows, table_root.rstrip("/"), keys, bits, {})


def upsert(new: DataFrame, table_root: str, keys: tuple[str, ...], rows_per_range: int = ROWS_PER_RANGE) -> str:
    """Replaces rows with the keys of ``new`` and adds the others; returns the new version.

    Other keys stay. A table written as a whole by ``store.publish_version``
    is laid out by ranges at its first upsert.
    """
    spark, root = new.sparkSession, table_root.rstrip("/")
    ranges = current_ranges(spark, root)
    added = _spread(new, keys[0], ranges.bits if ranges else _WIDEST)
    if ranges and ranges.folders.keys() - added.keys():
        typed = new.select(*[F.col(field.name).cast(field.dataType) for field in ranges.schema])
        merged = store.merge_rows(ranges.read(spark, set(added)), typed, keys)
        untouched = {number: folder for number, folder in ranges.folders.items() if number not in added}
        return _publish(merged, root, keys, ranges.bits, untouched)
    old = ranges.read(spark) if ranges else store.read_current(spark, root)
    before = [] if old is None else list(_spread(old, keys[0], _WIDEST).values())
    return _publish(store.merge_rows(old, new, keys), root, keys, _fitting_bits([*before, *added.values()], rows_per_range), {})


def read_table(spark: SparkSession, table_root: str) -> DataFrame | None:
    """All rows of the current version, or None for a table without one."""
    ranges = current_ranges(spark, table_root)
    return store.read_current(spark, table_root) if ranges is None else ranges.read(spark)


def lookup(table_root: str, wanted: DataFrame, key: str) -> DataFrame:
    """Rows of the table whose first key ``key`` is among ``wanted``; absent keys give no row."""
    spark = wanted.sparkSession
    ranges = current_ranges(spark, table_root)
    if ranges is None:
        raise FileNotFoundError(f"keyed table {table_root} has no key ranges")
    distinct = wanted.select(key).where(F.col(key).isNotNull()).distinct()
    numbers = {row[0] for row in distinct.select(_range_of(key, ranges.bits)).distinct().collect()}
    return ranges.read(spark, numbers).join(distinct, key, "left_semi")
