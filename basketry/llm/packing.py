"""Packing documents into fixed-length training sequences with few of them and no gaps.

Documents become pieces of at most one sequence. How many sequences of which
make-up are needed is a linear program over the histogram of piece lengths,
which has one row per length however large the corpus is: its columns are the
ways to fill a sequence, priced by a knapsack dynamic program while
multiplicative weights lower the price of lengths that are covered to a larger
part. The rounds go on until every piece is covered. The rounded solution
gives every piece its place by its rank among pieces of equal length.
"""

from __future__ import annotations

import functools
import os
import zlib
from array import array
from collections import Counter
from collections.abc import Iterator
from unicodedata import is_normalized

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from basketry.llm.tables import read_table, stored, texts_of

TOKENIZER_FILE = "word_bpe_49k.json"
SEQUENCE_TOKENS = 2048
SEPARATOR = 0
# The share of a length that one pricing round may cover, how strongly prices
# answer to coverage, how far below the best a filling's price may lie to be
# used, and the power that favours long pieces.
STEP = 0.2
RATE = 1.0
TOLERANCE = 0.01
LONG_FIRST = 1.3
# Coverage missing from a length that counts as none, in pieces.
_COVERED = 1e-6
# Words whose ids a task remembers between documents.
REMEMBERED_WORDS = 1_200_000


# Byte-level vocabularies write bytes as characters: printable ones as themselves, the others from 256 on.
_BYTE_NAMES = {byte: 256 + n for n, byte in enumerate([*range(33), *range(127, 161), 173])}
# Letters whose lower case depends on their neighbours or takes two characters.
_UNUSUAL = frozenset("\u03a3\u0130")


class WordTokenizer:
    """Encodes texts with a tokenizer file whose tokens never span white space.

    Ids of a word do not depend on its neighbours, so each distinct word is
    encoded once and remembered.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.encode_special_tokens = False
        self._known: dict[str, bytes] = {}

    def _encode(self, text: str) -> bytes:
        return np.array(self._tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def _word(self, word: str) -> bytes:
        if "<|" in word:
            return self._encode(word)
        letters = word.rstrip(".,")
        if letters.isalpha() and (letters.isascii() or (is_normalized("NFC", letters) and not _UNUSUAL.intersection(letters))):
            return self._letters(letters.lower()) + self._stops(word[len(letters) :])
        normal = self._tokenizer.normalizer.normalize_str(word)
        model = self._tokenizer.model
        parts = self._tokenizer.pre_tokenizer.pre_tokenize_str(normal)
        return np.array([token.id for part, _ in parts for token in model.tokenize(part)], "<u4").tobytes()

    def _letters(self, letters: str) -> bytes:
        """Ids of plain lower-case letters, which are one part for the model however they end."""
        if letters not in self._known:
            part = letters if letters.isascii() else letters.encode().decode("latin-1").translate(_BYTE_NAMES)
            self._known[letters] = array("I", [token.id for token in self._tokenizer.model.tokenize(part)]).tobytes()
        return self._known[letters]

    def _stops(self, stops: str) -> bytes:
        if stops not in self._known:
            self._known[stops] = self._encode(stops)
        return self._known[stops]

    def encode(self, text: str) -> bytes:
        """Token ids as little-endian unsigned 32-bit integers."""
        if any(mark in text for mark in "\x1c\x1d\x1e\x1f"):
            return self._encode(text)
        known, words = self._known, text.split()
        if len(known) > REMEMBERED_WORDS:
            known.clear()
        for word in set(words).difference(known):
            known[word] = self._word(word)
        return b"".join([known[word] for word in words])


@functools.cache
def tokenizer(path: str) -> WordTokenizer:
    return WordTokenizer(path)


_PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long, task int, nth long"


def cut_pieces(docs: DataFrame, tokenizer_path: str, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Tokenized pieces of every document, numbered per task and length (``task``, ``nth``)."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, task, seen = tokenizer(tokenizer_path), TaskContext.get().partitionId(), np.zeros(capacity + 1, np.int64)
        end = np.array([SEPARATOR], "<u4").tobytes()
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text"), strict=True):
                ids = encoder.encode(text.as_py() or "") + end
                for piece, first in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[first : first + 4 * capacity]
                    length = len(part) // 4
                    rows.append((doc_id, piece, first // 4, length, zlib.crc32(part), task, int(seen[length])))
                    seen[length] += 1
            kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int64())
            columns = zip(*rows, strict=True) if rows else [()] * len(kinds)
            names = [column.split()[0] for column in _PIECES.split(", ")]
            yield pa.RecordBatch.from_arrays([pa.array(values, kind) for values, kind in zip(columns, kinds, strict=True)], names=names)

    return texts_of(docs).mapInArrow(cut, _PIECES)


def best_contents(prices: np.ndarray, capacity: int) -> tuple[np.ndarray, list[int]]:
    """Value of the best contents of every space up to ``capacity``, and one length in them, by a knapsack dynamic program.

    Only lengths up to half the capacity are contents. A space that nothing fits has length 0.
    """
    short = np.flatnonzero(prices[: capacity // 2 + 1])
    value, choice = np.zeros(capacity + 1), np.zeros(capacity + 1, np.int64)
    worth, fits = prices[short], np.searchsorted(short, np.arange(capacity + 1), side="right").tolist()
    for space in range(1, capacity + 1):
        if n := fits[space]:
            totals = value[space - short[:n]] + worth[:n]
            best = int(totals.argmax())
            value[space], choice[space] = totals[best], short[best]
    return value, choice.tolist()


def solve_configurations(counts: np.ndarray, capacity: int, step: float = STEP, rate: float = RATE, tolerance: float = TOLERANCE) -> dict[tuple[int, ...], float]:
    """Fractional numbers of sequences per filling that cover the whole length histogram.

    Prices start near a length's share of a sequence, the more above it the
    longer it is, as long pieces are the hardest to place, and fall
    exponentially with the share that is covered. One dynamic program prices a
    round: every length is completed by the best contents of the space it
    leaves. Fillings of pieces up to half a sequence are used if their price is
    within ``tolerance`` of the best; each longer piece needs a sequence of its
    own in any case. Every round covers ``step`` of at least one length, or all
    that was left of it, so the number of rounds depends on ``capacity`` only.
    """
    base, all_of = (np.arange(capacity + 1) / capacity) ** LONG_FIRST, np.maximum(counts, 1)
    left, used = counts.astype(float), {}
    while (left > _COVERED).any():
        prices = np.where(left > _COVERED, base * np.exp(rate * (left / all_of - 1)), 0)
        value, choice = best_contents(prices, capacity)
        room = np.minimum(left, np.maximum(step * counts, 1))
        free = room.tolist()
        leads = np.flatnonzero(prices)[::-1]
        good = (leads > capacity // 2) | (prices[leads] + value[capacity - leads] >= (1 - tolerance) * value[capacity])
        for lead in leads[good].tolist():
            filling, space = [lead], capacity - lead
            while choice[space]:
                filling.append(choice[space])
                space -= filling[-1]
            times = Counter(filling)
            amount = min(free[length] / number for length, number in times.items())
            if amount > 0:
                key = tuple(sorted(filling, reverse=True))
                used[key] = used.get(key, 0.0) + amount
                for length, number in times.items():
                    free[length] = max(free[length] - amount * number, 0.0)
        left -= room - np.array(free)
    return used


def best_fit(counts: np.ndarray, capacity: int, started: list[tuple[tuple[int, ...], int]] = ()) -> list[tuple[tuple[int, ...], int]]:
    """Packs the counted pieces, longest first, each into the fullest sequence with room for it."""
    free: dict[int, list[tuple[tuple[int, ...], int]]] = {}
    for filled, number in started:
        free.setdefault(capacity - sum(filled), []).append((filled, number))
    for length in np.flatnonzero(counts)[::-1].tolist():
        todo = int(counts[length])
        while todo:
            space = min((room for room in free if room >= length), default=None)
            if space is None:
                per = min(todo, capacity // length)
                filled, number = (length,) * per, todo // per
                todo -= per * number
            else:
                filled, open_now = free[space].pop()
                number = min(todo, open_now)
                if open_now > number:
                    free[space].append((filled, open_now - number))
                if not free[space]:
                    del free[space]
                filled, todo = (*filled, length), todo - number
            free.setdefault(capacity - sum(filled), []).append((filled, number))
    return [entry for entries in free.values() for entry in entries]


def round_configurations(counts: np.ndarray, fractions: dict[tuple[int, ...], float]) -> tuple[list[tuple[tuple[int, ...], int]], np.ndarray]:
    """Whole numbers of sequences per filling from the linear program, and the pieces that rounding leaves over.

    Fractions add up over the fillings with the same longest piece, so their
    total changes by less than one sequence. A length that runs out leaves room.
    """
    started, left, total = [], counts.copy(), np.zeros(len(counts))
    for filling, amount in sorted(fractions.items(), reverse=True):
        longest, before = filling[0], int(total[filling[0]] + _COVERED)
        total[longest] += amount
        number = min(int(total[longest] + _COVERED) - before, int(left[longest]))
        if number:
            held = []
            for length in filling:
                if left[length] >= number:
                    held.append(length)
                    left[length] -= number
            started.append((tuple(held), number))
    return started, left


def complete(started: list[tuple[tuple[int, ...], int]], left: np.ndarray, capacity: int) -> list[tuple[tuple[int, ...], int]]:
    """Adds the pieces that rounding left over where they fit best.

    If it takes fewer sequences, those with more than one token of room are
    packed anew along with them.
    """
    plans = [best_fit(left, capacity, started)]
    if started:
        opened, kept = left.copy(), []
        for filling, number in started:
            if capacity - sum(filling) <= 1:
                kept.append((filling, number))
            else:
                np.add.at(opened, list(filling), number)
        plans.append(best_fit(opened, capacity, kept))
    return min(plans, key=lambda plan: sum(number for _, number in plan))


def plan_sequences(counts: np.ndarray, capacity: int = SEQUENCE_TOKENS) -> list[tuple[tuple[int, ...], int]]:
    """Fillings with whole numbers of sequences that hold exactly the counted pieces."""
    started, left = round_configurations(counts, solve_configurations(counts, capacity))
    return complete(started, left, capacity)


def _slots(plan: list[tuple[tuple[int, ...], int]], capacity: int) -> dict[int, tuple[np.ndarray, ...]]:
    """Per length: first rank, sequence and offset of every run of equal places."""
    slots: dict[int, list[tuple[int, int, int]]] = {}
    next_rank = np.zeros(capacity + 1, np.int64)
    sequence = 0
    for filling, number in plan:
        offset = 0
        for length in filling:
            slots.setdefault(length, []).append((int(next_rank[length]), sequence, offset))
            next_rank[length] += number
            offset += length
        sequence += number
    return {length: tuple(np.array(rows).T) for length, rows in slots.items()}


def pack(docs: DataFrame, tokenizer_path: str, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """One row per piece of every row of ``docs`` (doc_id, text), with its place in a sequence.

    Returns doc_id, piece, start, length, ids_crc32, sequence_id and offset. A
    document is its token ids and a closing separator, so a null or empty text
    is one token; only documents longer than a sequence are cut. Repeated rows
    are packed each, an empty table gives an empty result, and other columns
    are ignored. Only the histogram (one number per length) and the plan made
    from it pass through the driver; their size depends on ``capacity`` alone.
    """
    pieces = stored(cut_pieces(docs, tokenizer_path, capacity))
    counted = stored(pieces.groupBy("task", "length").agg(F.count("*").alias("pieces")))
    counts = np.zeros(capacity + 1, np.int64)
    for length, total in counted.groupBy("length").agg(F.sum("pieces")).collect():
        counts[length] = total
    slots = _slots(plan_sequences(counts, capacity), capacity)
    earlier = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    before = counted.select("task", "length", F.coalesce(F.sum("pieces").over(earlier), F.lit(0)).alias("before"))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths, ranks = batch.column("length").to_numpy(), batch.column("rank").to_numpy()
            sequence, offset = np.zeros(len(ranks), np.int64), np.zeros(len(ranks), np.int64)
            for length in np.unique(lengths).tolist():
                rows = np.flatnonzero(lengths == length)
                first, sequences, offsets = slots[length]
                at = np.searchsorted(first, ranks[rows], side="right") - 1
                sequence[rows], offset[rows] = sequences[at] + ranks[rows] - first[at], offsets[at]
            columns = [*batch.columns[:-1], pa.array(sequence), pa.array(offset)]
            yield pa.RecordBatch.from_arrays(columns, names=[*batch.schema.names[:-1], "sequence_id", "offset"])

    ranked = pieces.join(before, ["task", "length"]).select("doc_id", "piece", "start", "length", "ids_crc32", (F.col("before") + F.col("nth")).alias("rank"))
    return ranked.mapInArrow(place, "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long")


def pack_documents(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Where does every piece of every document lie in the training sequences?"""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    return pack(read_table(spark, folder, "documents"), path)
