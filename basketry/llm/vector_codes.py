"""Short codes for vectors: each part of a vector is replaced by its nearest codebook entry.

Codebooks are learned by ball k-means. The parts nearest to an entry form its
ball. A part in the stable core of its ball, nearer to its entry than half the
way to any other one, keeps it without a comparison. Around the core lie rings,
one for every neighbouring entry in order of distance; a part is compared only
with the neighbours whose ring it reaches. Everything is integer arithmetic, so
codes do not depend on how the vectors are spread over tasks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.llm.tables import let_workers_import, read_table, stored

PARTS = 16
ENTRIES = 64
ROUNDS = 2
# Vectors are coded in steps of 1 / SCALE; components beyond LARGEST steps count as that many.
SCALE = 256
LARGEST = 1 << 26
# Vectors that a task compares at once.
VECTORS_AT_ONCE = 8192


def _distances(parts: np.ndarray, entries: np.ndarray) -> np.ndarray:
    return ((parts - entries) ** 2).sum(axis=-1)


def nearest_of_all(parts: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest entry of every part, ties to the lower index, and its squared distance."""
    distances = np.stack([_distances(parts, entry) for entry in entries], axis=1)
    own = distances.argmin(axis=1)
    return own, distances[np.arange(len(parts)), own]


def nearest_by_rings(parts: np.ndarray, entries: np.ndarray, ball: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """As ``nearest_of_all``, starting from the ball that every part is in.

    An entry further from the ball's own than twice a part's distance cannot be
    nearer to the part. Neighbours come in order of distance, so each step
    looks only at the parts whose ring lies at least that far out.
    """
    between = _distances(entries[:, None], entries[None])
    np.fill_diagonal(between, -1)
    neighbours = between.argsort(axis=1, kind="stable")
    reach = np.take_along_axis(between, neighbours, axis=1)
    first = _distances(parts, entries[ball])
    own, least = ball.copy(), first.copy()
    outside = np.arange(len(parts))
    for step in range(1, len(entries)):
        outside = outside[4 * first[outside] >= reach[ball[outside], step]]
        if not len(outside):
            break
        other = neighbours[ball[outside], step]
        distance = _distances(parts[outside], entries[other])
        nearer = (distance < least[outside]) | ((distance == least[outside]) & (other < own[outside]))
        own[outside[nearer]], least[outside[nearer]] = other[nearer], distance[nearer]
    return own, least


def encode(vectors: np.ndarray, books: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Entry and squared distance of every part (vectors x parts x width) under the last of successive codebooks.

    Each codebook's balls are where the search under the next one starts.
    Repeating the earlier rounds costs little and needs no stored codes.
    """
    codes = np.empty(vectors.shape[:2], np.int64)
    errors = np.empty_like(codes)
    for part in range(vectors.shape[1]):
        own, least = nearest_of_all(vectors[:, part], books[0][part])
        for book in books[1:]:
            own, least = nearest_by_rings(vectors[:, part], book[part], own)
        codes[:, part], errors[:, part] = own, least
    return codes, errors


def quantized(batch: pa.RecordBatch, parts: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Slices of a batch with their vectors as whole steps, cut into parts; a last short part is filled with zeros."""
    for first in range(0, batch.num_rows, VECTORS_AT_ONCE):
        rows = batch.slice(first, VECTORS_AT_ONCE)
        values = rows.column("vector").flatten().to_numpy(zero_copy_only=False).reshape(rows.num_rows, -1)
        steps = np.clip(np.floor(SCALE * values), -LARGEST, LARGEST).astype(np.int64)
        steps = np.pad(steps, ((0, 0), (0, -steps.shape[1] % parts)))
        yield rows, steps.reshape(rows.num_rows, parts, -1)


def usable_vectors(embeddings: DataFrame) -> DataFrame:
    """Rows whose vector has only finite components and as many as that of the smallest vec_id, as doubles."""
    infinite = F.lit(float("inf"))
    bad: Column = F.exists("vector", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == infinite))
    rows = embeddings.select(
        F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("string").alias("label"), F.col("embedding").cast("array<double>").alias("vector")
    ).filter(F.col("vector").isNotNull() & (F.size("vector") > 0) & ~bad)
    first = rows.orderBy("vec_id", "vector").select(F.size("vector").alias("size")).first()
    return rows.filter(F.size("vector") == (first.size if first else 0))


def first_codebooks(vectors: DataFrame, parts: int, entries: int) -> np.ndarray:
    """Parts x entries x width: the vectors with the smallest ids, cut into parts."""
    chosen = vectors.orderBy("vec_id", "vector").limit(entries).select("vector").toArrow().combine_chunks().to_batches()
    steps = [steps for batch in chosen for _, steps in quantized(batch, parts)]
    return np.concatenate(steps).transpose(1, 0, 2) if steps else np.zeros((parts, 0, 0), np.int64)


def moved_codebooks(vectors: DataFrame, books: list[np.ndarray]) -> np.ndarray:
    """The last codebooks with every entry moved to the mean of its ball, rounded down; unused ones stay."""
    parts, entries, width = books[-1].shape

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, sums = np.zeros(parts * entries, np.int64), np.zeros((parts * entries, width), np.int64)
        for batch in batches:
            for _, steps in quantized(batch, parts):
                place = encode(steps, books)[0] + np.arange(parts) * entries
                counts += np.bincount(place.ravel(), minlength=len(counts))
                np.add.at(sums, place.ravel(), steps.reshape(-1, width))
        used = np.flatnonzero(counts)
        columns = [pa.array(used), pa.array(counts[used]), *[pa.array(column[used]) for column in sums.T]]
        yield pa.RecordBatch.from_arrays(columns, names=["place", "members", *[f"s{i}" for i in range(width)]])

    names = [f"s{i}" for i in range(width)]
    added = vectors.select("vector").mapInArrow(add_up, "place long, members long, " + ", ".join(f"{name} long" for name in names))
    moved = books[-1].reshape(-1, width).copy()
    for row in added.groupBy("place").agg(F.sum("members"), *[F.sum(name) for name in names]).collect():
        moved[row[0]] = np.array(row[2:], np.int64) // row[1]
    return moved.reshape(parts, entries, width)


def compress_vectors(embeddings: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> tuple[DataFrame, np.ndarray]:
    """Codes of all usable rows of ``embeddings`` (vec_id, embedding, label), and the codebooks.

    The codes are a stored table of vec_id, label, code (two hex digits per
    part) and error (squared distance to the coded vector, in steps). Rows
    whose vector is null, empty, of another length or not finite are left out;
    repeated rows are coded each; an empty table gives an empty result; other
    columns are ignored. At most 256 entries fit the code.
    """
    let_workers_import(embeddings.sparkSession)
    vectors = usable_vectors(embeddings)
    books = [first_codebooks(vectors, parts, entries)]
    for _ in range(rounds if books[0].size else 0):
        books.append(moved_codebooks(vectors, books))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, steps in quantized(batch, parts):
                codes, errors = encode(steps, books)
                text = codes.astype(np.uint8).tobytes().hex()
                digits = [text[at : at + 2 * parts] for at in range(0, len(text), 2 * parts)]
                columns = [rows.column("vec_id"), rows.column("label"), pa.array(digits, pa.string()), pa.array(errors.sum(axis=1))]
                yield pa.RecordBatch.from_arrays(columns, names=["vec_id", "label", "code", "error"])

    return stored(vectors.mapInArrow(write, "vec_id long, label string, code string, error long")), books[-1]


def restore_vectors(codes: DataFrame, codebooks: np.ndarray) -> DataFrame:
    """(vec_id, vector): the vectors that the codes stand for, from the codebooks they were made with."""
    parts, _, width = codebooks.shape

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            entries = np.frombuffer(bytes.fromhex("".join(batch.column("code").to_pylist())), np.uint8).reshape(-1, parts)
            values = codebooks[np.arange(parts), entries].reshape(len(entries), parts * width) / SCALE
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), pa.array(list(values), pa.list_(pa.float64()))], names=["vec_id", "vector"])

    return codes.select("vec_id", "code").mapInArrow(read, "vec_id long, vector array<double>")


def vector_codes(spark: SparkSession, folder: str) -> DataFrame:
    """The short code of every vector, and how much each code and each label loses."""
    codes, books = compress_vectors(read_table(spark, folder, "embeddings"))
    losses = codes.groupBy(F.col("label").alias("of_label")).agg(F.sum("error").alias("label_error"))
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    return codes.join(losses, F.col("label").eqNullSafe(F.col("of_label"))).select("vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
