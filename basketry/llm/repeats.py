"""Exact removal of long byte strings that occur earlier in the corpus, by suffix arrays.

Every window of 100 bytes is represented by its anchor, the 48-byte string in
it with the smallest hash. Neighbouring windows with one anchor form a region,
and equal windows lie in regions of equal anchors. Regions that equal an
earlier one go by their digest. Where regions share an anchor but differ
around it, their texts meet in a shard, whose suffix array is induced; common
prefixes of neighbouring suffixes then show which windows repeat. Whole copies
of an earlier document are known by their digest and take no part in this.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.llm.suffixes import repeats_previous, suffix_array
from basketry.llm.tables import read_table, stored, text_slices, texts_of

WINDOW = 100
ANCHOR = 48
# Regions that meet in one bucket, and text bytes of one suffix array, on average.
BUCKET_REGIONS = 2_000_000
SHARD_BYTES = 2 << 20
# What became of a region: it equals an earlier one, or others with its anchor differ from it.
LATER, UNSETTLED = 0, 1
_PLACE_BITS = 28
_MIX = np.random.default_rng(11).integers(1, 1 << 63, 10, dtype=np.uint64) | np.uint64(1)
_BYTES = np.random.default_rng(12).integers(0, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def _mixed(hashes: np.ndarray) -> np.ndarray:
    hashes = (hashes ^ (hashes >> np.uint64(32))) * _MIX[8]
    return hashes ^ (hashes >> np.uint64(29))


def regions(text: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of window starts with one anchor: first start, last start, anchor hash, digest of all their bytes, and
    whether the anchor stands there more than once; only then can two windows of a region be equal."""
    count = len(text) - WINDOW + 1
    if count < 1:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(0, np.uint64), np.zeros(0, bool)
    sizes = {1: _BYTES[np.frombuffer(text, np.uint8)]}
    for step in range(6):
        size, part = 1 << step, sizes[1 << step]
        sizes[2 * size] = part[:-size] * _MIX[step] + part[size:]
    grams = sizes[32][: 1 - ANCHOR + 31] * _MIX[6] + sizes[16][32:]
    low = np.uint64((1 << _PLACE_BITS) - 1)
    least = ((grams ^ (grams >> np.uint64(29))) * _MIX[0] & ~low) | np.arange(len(grams), dtype=np.uint64)
    width, reach = WINDOW - ANCHOR + 1, 1
    while 2 * reach <= width:
        least = np.minimum(least[:-reach], least[reach:])
        reach *= 2
    least = np.minimum(least[:count], least[width - reach : width - reach + count])
    places = (least & low).astype(np.int64)
    anchors = grams[places]
    # The first and the last window of a region cover all of it, so no region has more than WINDOW starts.
    change = np.flatnonzero(np.append(True, anchors[1:] != anchors[:-1]))
    runs = np.diff(np.append(change, count))
    parts = -(-runs // WINDOW)
    within = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
    first = np.repeat(change, parts) + WINDOW * within
    last = np.minimum(first + WINDOW, np.repeat(change + runs, parts)) - 1
    ends = [sizes[64][at] * _MIX[6] + sizes[32][at + 64] * _MIX[7] + sizes[4][at + 96] for at in (first, last)]
    digests = _mixed(_mixed(ends[0]) * _MIX[9] + _mixed(ends[1]) + (last - first).astype(np.uint64))
    return first, last, _mixed(anchors[first]), digests, places[first] != places[last]


def spans(docs: np.ndarray, starts: np.ndarray) -> list[np.ndarray]:
    """Runs of neighbouring window starts as (doc, first byte, end)."""
    order = np.lexsort((starts, docs))
    docs, starts = docs[order], starts[order]
    new = np.append(True, (docs[1:] != docs[:-1]) | (starts[1:] > starts[:-1] + 1)) if len(docs) else np.zeros(0, bool)
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(docs)) - 1 if len(docs) else first
    return [docs[first], starts[first], starts[last] + WINDOW]


def repeated_windows(texts: list[bytes], docs: np.ndarray, starts: np.ndarray) -> list[np.ndarray]:
    """Spans (doc, begin, end) of windows in ``texts`` that equal one at an earlier place.

    A text stands at byte ``starts`` of its document; texts are ordered by document and place.
    """
    # No UTF-8 text holds the byte 255, so no window crosses it.
    text = np.frombuffer(b"\xff".join([*texts, b""]), np.uint8)
    sizes = np.array([len(part) + 1 for part in texts])
    begins = np.cumsum(sizes) - sizes
    order = suffix_array(text, WINDOW)
    group = np.cumsum(~repeats_previous(text, order, WINDOW)[order])
    owner = np.repeat(np.arange(len(texts)), sizes)
    window = np.arange(len(text)) + WINDOW < np.repeat(begins + sizes, sizes)
    real = window[order]
    places, group = order[real], group[real]
    heads = np.flatnonzero(np.append(True, group[1:] != group[:-1]))
    firsts = np.repeat(np.minimum.reduceat(places, heads), np.diff(np.append(heads, len(places))))
    at = lambda places: (docs[owner[places]], starts[owner[places]] + places - begins[owner[places]])
    (ids, found), (first_ids, first_found) = at(places), at(firsts)
    # A row that is there twice is no earlier place than itself.
    later = (ids != first_ids) | (found != first_found)
    return spans(ids[later], found[later])


def _batch(names: str, rows: list[tuple], *kinds: pa.DataType) -> pa.RecordBatch:
    columns = zip(*rows, strict=True) if rows else [()] * len(kinds)
    return pa.RecordBatch.from_arrays([pa.array(c, kind) for c, kind in zip(columns, kinds, strict=True)], names=names.split())


def _by_bucket(buckets: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Every bucket with the places of its members, in their order."""
    order = np.argsort(buckets, kind="stable")
    for some in np.split(order, np.flatnonzero(np.diff(buckets[order])) + 1):
        if len(some):
            yield int(buckets[some[0]]), some


def _buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, list[tuple]]]:
    """The rows of every bucket, from batches that are sorted by it."""
    current, rows = None, []
    for batch in batches:
        for bucket, *row in zip(*(column.to_pylist() for column in batch.columns), strict=True):
            if bucket != current and rows:
                yield current, rows
                rows = []
            current = bucket
            rows.append(tuple(row))
    if rows:
        yield current, rows


def settle_regions(texts: DataFrame, buckets: int) -> DataFrame:
    """(doc_id, state, digests): regions that are LATER copies, and UNSETTLED ones; all others do not repeat.

    A document sends a region once, and equal regions of documents that are
    read together are settled there, so a passage that very many documents
    share does not pile up in its bucket.
    """

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch, values in text_slices(whole):
                rows = sorted((doc_id, text) for doc_id, text in zip(batch.column("doc_id").to_pylist(), values, strict=True) if doc_id is not None)
                found = [regions(text)[2:4] for _, text in rows]
                ids = np.repeat(np.array([doc_id for doc_id, _ in rows], np.int64), [len(part[0]) for part in found])
                anchors, digests = (np.concatenate([*part, np.zeros(0, np.uint64)]).astype(np.uint64) for part in (zip(*found, strict=True) if found else ((), ())))
                _, first, own = np.unique(digests, return_index=True, return_inverse=True)
                copies = np.flatnonzero(ids != ids[first[own]])
                first.sort()
                out = [(int(anchors[some[0]] % np.uint64(buckets)), ids[some].tobytes(), b"", digests[some].tobytes()) for _, some in _by_bucket(ids[copies]) for some in [copies[some]]]
                for bucket, some in _by_bucket((anchors[first] % np.uint64(buckets)).astype(np.int64)):
                    some = first[some]
                    out.append((bucket, ids[some].tobytes(), (anchors[some] >> np.uint64(32)).astype(np.uint32).tobytes(), digests[some].tobytes()))
                yield _batch("bucket docs anchors digests", out, pa.int64(), *[pa.binary()] * 3)

    def settle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, rows in _buckets(batches):
            out = [(int(np.frombuffer(docs, np.int64)[0]), LATER, digests) for docs, anchors, digests in rows if not anchors]
            ids, anchors, digests = (
                np.frombuffer(b"".join(row[n] for row in rows if row[1]), kind) for n, kind in enumerate((np.int64, np.uint32, np.uint64))
            )
            order = np.argsort(anchors, kind="stable")
            same = anchors[order][1:] == anchors[order][:-1]
            some = order[np.append(same, False) | np.append(False, same)] if len(order) else order
            some = some[np.lexsort((ids[some], digests[some], anchors[some]))]
            again = np.append(False, digests[some][1:] == digests[some][:-1])[: len(some)]
            first = np.maximum.accumulate(np.where(again, 0, np.arange(len(some))))
            # A row that is there twice is no earlier document than itself.
            later, kept = again & (ids[some] != ids[some[first]]), some[~again]
            same = anchors[kept][1:] == anchors[kept][:-1]
            unsettled = kept[np.append(same, False) | np.append(False, same)] if len(kept) else kept
            for state, chosen in ((LATER, some[later]), (UNSETTLED, unsettled)):
                out += [(doc_id, state, digests[chosen[own]].tobytes()) for doc_id, own in _by_bucket(ids[chosen])]
            yield _batch("doc_id state digests", out, pa.int64(), pa.int32(), pa.binary())

    dealt = texts.mapInArrow(deal, "bucket long, docs binary, anchors binary, digests binary")
    return dealt.repartition(buckets, "bucket").sortWithinPartitions("bucket").mapInArrow(settle, "doc_id long, state int, digests binary")


def repeated_spans(docs: DataFrame) -> DataFrame:
    """(doc_id, begin, end): bytes covered by windows that occur earlier."""
    own = texts_of(docs).withColumn("digest", F.sha2("text", 256)).withColumn("size", F.octet_length("text").cast("long"))
    known = stored(own.filter(F.col("size") >= WINDOW).select("doc_id", "digest", "size"))
    firsts = stored(known.groupBy("digest").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).filter("first < last"))
    copies = stored(known.join(firsts, "digest").filter("doc_id > first").select("doc_id", F.lit(0).cast("long").alias("begin"), F.col("size").alias("end")))
    total = known.agg(F.sum("size")).first()[0] or 0
    buckets = max(1, -(-2 * total // (WINDOW - ANCHOR + 2) // BUCKET_REGIONS))
    settled = settle_regions(texts_of(docs).join(copies, "doc_id", "left_anti"), buckets)
    states = stored(settled.groupBy("doc_id").agg(*[F.collect_list(F.when(F.col("state") == state, F.col("digests"))).alias(name) for name, state in (("later", LATER), ("unsettled", UNSETTLED))]))
    open_regions = states.agg(F.sum(F.aggregate("unsettled", F.lit(0).cast("long"), lambda total, part: total + F.octet_length(part)))).first()[0] or 0
    shards = max(1, -(-open_regions // 8 * (WINDOW + ANCHOR // 2) // SHARD_BYTES))

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch, values in text_slices(whole):
                out, periodic = [], []
                for doc_id, text, *own in zip(batch.column("doc_id").to_pylist(), values, *(batch.column(name).to_pylist() for name in ("later", "unsettled")), strict=True):
                    if doc_id is None:
                        continue
                    first, last, anchors, digests, recurs = regions(text)
                    later, unsettled = (np.isin(digests, np.frombuffer(b"".join(part or ()), np.uint64)) for part in own)
                    # Of equal regions in one document only the first can stay.
                    again = np.ones(len(digests), bool)
                    again[np.unique(digests, return_index=True)[1]] = False
                    gone = np.flatnonzero(later | again)
                    for run in np.split(gone, np.flatnonzero(np.diff(gone) > 1) + 1):
                        if len(run):
                            out.append((-1 - doc_id % shards, doc_id, int(first[run[0]]), int(last[run[-1]]) + WINDOW, None))
                    for at in np.flatnonzero(unsettled & ~later & ~again).tolist():
                        begin, end = int(first[at]), int(last[at]) + WINDOW
                        out.append((int(anchors[at] % np.uint64(shards)), doc_id, begin, end, text[begin:end]))
                    # No other region has the anchor of these, but their own windows can repeat.
                    for at in np.flatnonzero(recurs & ~unsettled & ~later & ~again).tolist():
                        periodic.append((doc_id, int(first[at]), text[first[at] : last[at] + WINDOW]))
                if periodic:
                    ids, starts, parts = zip(*sorted(periodic), strict=True)
                    found = repeated_windows(list(parts), np.array(ids, np.int64), np.array(starts, np.int64))
                    out += [(-1 - doc_id % shards, doc_id, begin, end, None) for doc_id, begin, end in zip(*(part.tolist() for part in found), strict=True)]
                yield _batch("shard doc_id begin end text", out, *[pa.int64()] * 4, pa.binary())

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard, rows in _buckets(batches):
            if shard < 0:
                found = [np.array(column, np.int64) for column in list(zip(*rows, strict=True))[:3]]
            else:
                rows.sort()
                found = repeated_windows([row[3] for row in rows], *(np.array([row[n] for row in rows], np.int64) for n in (0, 1)))
            yield pa.RecordBatch.from_arrays([pa.array(part) for part in found], names=["doc_id", "begin", "end"])

    texts = texts_of(docs).join(states, "doc_id", "left").select("doc_id", "text", "later", "unsettled")
    dealt = texts.mapInArrow(deal, "shard long, doc_id long, begin long, end long, text binary")
    met = dealt.repartition(shards, "shard").sortWithinPartitions("shard").mapInArrow(compare, "doc_id long, begin long, end long")
    return met.union(copies)


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for whole in batches:
        for batch, texts in text_slices(whole):
            rows = []
            for doc_id, text, found in zip(batch.column("doc_id").to_pylist(), texts, batch.column("found").to_pylist(), strict=True):
                kept, end, runs, left = hashlib.sha256(), -1, 0, 0
                for begin, stop in sorted((span["begin"], span["end"]) for span in found or ()):
                    if begin > end:
                        part = text[max(end, 0) : begin]
                        kept.update(part)
                        left, runs = left + len(part), runs + 1
                    end = max(end, stop)
                part = text[max(end, 0) :]
                kept.update(part)
                rows.append((doc_id, len(text), len(text) - left - len(part), runs, kept.hexdigest()))
            kinds = (*[pa.int64()] * 4, pa.string())
            columns = zip(*rows, strict=True)
            names = ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"]
            yield pa.RecordBatch.from_arrays([pa.array(c, kind) for c, kind in zip(columns, kinds, strict=True)], names=names)


def remove_repeats(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text): what is left without repeated strings.

    A byte goes if a 100-byte string that covers it also starts earlier: in a
    document with a smaller id, or further up in the same one. Returns doc_id,
    n_bytes, n_removed, n_spans (separate removed runs) and kept_sha256. A null
    text is empty; shorter texts stay whole; equal rows that share a doc_id are
    one document and each get its result; rows without a doc_id stay whole; an
    empty table gives an empty result; other columns are ignored.
    """
    found = repeated_spans(docs).groupBy("doc_id").agg(F.collect_list(F.struct("begin", "end")).alias("found"))
    returned = "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string"
    return texts_of(docs).join(found, "doc_id", "left").select("doc_id", "text", "found").mapInArrow(_cut, returned)


def document_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Which parts of every document repeat earlier ones word for word?"""
    return remove_repeats(read_table(spark, folder, "documents"))
