"""Toxicity by a linear-chain conditional random field over the words of each line.

Only documents are labelled, so training words get their label from the
corpus: a word is toxic where labelled toxic documents use it far more often
than others, and its document is one of them. The field then tags every word
of every text; forward-backward marginals give toxic spans, and their sums and
maxima give the document's score.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.llm.language import fold, in_share
from basketry.llm.tables import read_table, stored, texts_of

WORD = re.compile(r"[^\W\d_]+")
# Words of a line that form one chain; longer lines continue in the next chain.
CHAIN = 64
# Labelled documents that word odds, and that the field itself, are learned from.
COUNTED_DOCUMENTS = 50_000
TRAINING_DOCUMENTS = 3_000
TRAINING_CHAINS = 1_500
# Words kept from the odds: seen in this many toxic documents, and the most telling ones.
MIN_DOCUMENTS = 4
LEXICON_SIZE = 2_000
TOXIC_ODDS = 3.0
LEVELS = 8


def word_odds(labelled: DataFrame, size: int = LEXICON_SIZE) -> dict[str, float]:
    """Log odds of the words that toxic documents use most distinctly, from (text, toxic) rows."""

    def distinct_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts: dict[str, list[int]] = {}
            for text, toxic in zip(batch.column("text"), batch.column("toxic").to_pylist(), strict=True):
                for word in set(WORD.findall((text.as_py() or "").lower())):
                    counts.setdefault(word, [0, 0])[toxic] += 1
            clean, toxic = zip(*counts.values(), strict=True) if counts else ((), ())
            yield pa.RecordBatch.from_arrays([pa.array(list(counts), pa.string()), pa.array(clean, pa.int64()), pa.array(toxic, pa.int64())], names=["word", "clean", "toxic"])

    totals = labelled.agg(F.sum(1 - F.col("toxic")), F.sum("toxic")).first()
    if not totals[0] or not totals[1]:
        return {}
    odds = F.log((F.col("toxic") + 0.5) / (totals[1] + 1)) - F.log((F.col("clean") + 0.5) / (totals[0] + 1))
    found = (
        labelled.select("text", "toxic")
        .mapInArrow(distinct_words, "word string, clean long, toxic long")
        .groupBy("word")
        .agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
        .filter(F.col("toxic") >= MIN_DOCUMENTS)
        .select("word", odds.alias("odds"))
        .filter("odds > 0")
        .orderBy(F.desc("odds"), "word")
        .limit(size)
    )
    return {row.word: row.odds for row in found.collect()}


def chains(text: str, levels: dict[str, int]) -> list[bytes]:
    """Feature levels of the words of every line, one byte per word, in chains of bounded length."""
    level, found = levels.get, []
    for line in text.split("\n"):
        ranks = bytes([level(word.lower(), 0) for word in WORD.findall(line)])
        found += [ranks[i : i + CHAIN] for i in range(0, len(ranks), CHAIN)]
    return found


@dataclass
class Field:
    """Two states (0 clean, 1 toxic); scores of a word's own and its neighbours' levels, and of state changes."""

    own: np.ndarray
    near: np.ndarray
    change: np.ndarray

    @classmethod
    def untrained(cls) -> Field:
        return cls(np.zeros((LEVELS, 2)), np.zeros((LEVELS, 2)), np.zeros((2, 2)))

    def marginals(self, levels: np.ndarray, real: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """State probabilities of every place, and summed ones of every neighbouring pair, by forward-backward.

        ``levels`` is padded at the end of its rows; ``real`` marks true places.
        """
        rows, steps = levels.shape
        before, after = np.zeros_like(levels), np.zeros_like(levels)
        before[:, 1:], after[:, :-1] = levels[:, :-1], levels[:, 1:]
        emit = np.exp(self.own[levels] + self.near[before] + self.near[after])
        emit[~real] = 1
        move = np.exp(self.change)
        forward, backward = np.empty((steps, rows, 2)), np.ones((steps, rows, 2))
        state = np.ones((rows, 2))
        for step in range(steps):
            state = (state @ move if step else state) * emit[:, step]
            state /= state.sum(axis=1, keepdims=True)
            forward[step] = state
        for step in range(steps - 2, -1, -1):
            state = (backward[step + 1] * emit[:, step + 1]) @ move.T
            state = np.where(real[:, step + 1, None], state, 1)
            backward[step] = state / state.sum(axis=1, keepdims=True)
        both = forward * backward
        both /= both.sum(axis=2, keepdims=True)
        pairs = forward[:-1, :, :, None] * move * (emit.transpose(1, 0, 2)[1:] * backward[1:])[:, :, None, :]
        pairs /= np.maximum(pairs.sum(axis=(2, 3), keepdims=True), 1e-300)
        return both.transpose(1, 0, 2), (pairs * real.T[1:, :, None, None]).sum(axis=(0, 1))


def pad(parts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Chains as the rows of one array, padded at the end, and which of its places are real."""
    lengths = np.array([len(part) for part in parts], np.int64)
    real = np.arange(lengths.max(initial=1)) < lengths[:, None]
    padded = np.zeros(real.shape, np.int64)
    padded[real] = np.frombuffer(b"".join(parts), np.uint8)
    return padded, real


def fit_field(levels: list[bytes], labels: list[bytes], steps: int = 60) -> Field:
    """Maximises the likelihood of the labelled chains: observed minus expected counts, by gradient steps."""
    field = Field.untrained()
    if not levels:
        return field
    (padded, real), (states, _) = pad(levels), pad(labels)
    before, after = np.zeros_like(padded), np.zeros_like(padded)
    before[:, 1:], after[:, :-1] = padded[:, :-1], padded[:, 1:]
    truth = np.eye(2)[states]
    pair = real[:, 1:]
    moves = np.einsum("ni,nj->ij", truth[:, :-1][pair], truth[:, 1:][pair])
    sums = [np.zeros_like(part) for part in (field.own, field.near, field.change)]
    for _ in range(steps):
        found, expected = field.marginals(padded, real)
        error = (truth - found)[real]
        own, near = np.zeros((LEVELS, 2)), np.zeros((LEVELS, 2))
        np.add.at(own, padded[real], error)
        np.add.at(near, before[real], error)
        np.add.at(near, after[real], error)
        for part, slope, total in zip((field.own, field.near, field.change), (own, near, moves - expected), sums, strict=True):
            slope = slope / len(levels) - 0.001 * part
            total += slope**2
            part += 0.3 * slope / (np.sqrt(total) + 1e-8)
    return field


@dataclass
class ToxicityModel:
    levels: dict[str, int]
    field: Field
    weights: np.ndarray

    def tag(self, texts: list[str]) -> tuple[np.ndarray, list[list[tuple[int, int]]]]:
        """Document features (a constant, the largest marginal, the logarithm of their sum) and toxic places.

        Equal chains have equal marginals, so each distinct chain is solved once.
        """
        parts = [chains(text, self.levels) for text in texts]
        distinct = sorted({chain for own in parts for chain in own})
        toxic: dict[bytes, np.ndarray] = {}
        for first in range(0, len(distinct), 4096):
            some = distinct[first : first + 4096]
            values = self.field.marginals(*pad(some))[0][:, :, 1]
            toxic.update((chain, row[: len(chain)]) for chain, row in zip(some, values, strict=True))
        features, spans = np.zeros((len(texts), 3)), []
        features[:, 0] = 1
        for row, (text, own) in enumerate(zip(texts, parts, strict=True)):
            marginal = np.concatenate([toxic[chain] for chain in own]) if own else np.zeros(0)
            likely = np.flatnonzero(marginal >= 0.5).tolist()
            features[row, 1:] = marginal.max(initial=0), np.log1p(marginal[likely].sum())
            places = [match.span() for match in WORD.finditer(text)] if likely else []
            spans.append([places[i] for i in likely])
        return features, spans

    def scores(self, features: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-(features @ self.weights)))


def train(texts: DataFrame, marked: DataFrame) -> ToxicityModel:
    """Learns word odds, the field and the document weights from (doc_id, text) rows and one (doc_id, toxic) row per label.

    Word odds come from about COUNTED_DOCUMENTS rows; the driver gets
    LEXICON_SIZE words and the texts of at most TRAINING_DOCUMENTS rows.
    Labels are chosen before they meet the texts: so few go to every task, and
    no text is shuffled.
    """
    known = texts.select("doc_id").join(marked, "doc_id")
    total = max(1, known.count())
    share = lambda most: in_share(F.lit(min(1.0, most / total)))
    chosen = stored(known.filter(share(COUNTED_DOCUMENTS)).distinct())
    labelled = texts.join(F.broadcast(chosen), "doc_id")
    odds = word_odds(labelled)
    levels = {word: min(LEVELS - 1, int(2 * value)) for word, value in odds.items()}
    rows = labelled.filter(share(TRAINING_DOCUMENTS)).orderBy("doc_id", "text").limit(TRAINING_DOCUMENTS).select("text", "toxic").collect()
    texts, toxic = [row.text or "" for row in rows], np.array([row.toxic for row in rows], float)
    parts = {(chain, bytes(int(label and level >= 2 * TOXIC_ODDS) for level in chain)) for text, label in zip(texts, toxic, strict=True) for chain in chains(text, levels)}
    chosen = sorted(parts)[:: 1 + len(parts) // TRAINING_CHAINS]
    model = ToxicityModel(levels, fit_field([part[0] for part in chosen], [part[1] for part in chosen]), np.zeros(3))
    if len(texts):
        features, _ = model.tag(texts)
        for _ in range(60):
            found = model.scores(features)
            slope = features.T @ (toxic - found) - 0.01 * model.weights
            curve = (features * (found * (1 - found))[:, None]).T @ features + 0.01 * np.eye(3)
            model.weights = model.weights + np.clip(np.linalg.solve(curve, slope), -2, 2)
    return model


def score_toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text), learned from ``labels`` (doc_id, toxic 0 or 1).

    Returns doc_id, held_out (a fifth of the documents, never learned from),
    score, predicted and spans (code-point places of toxic words). A null or
    empty text gets the score of a text without toxic words; without labels of
    both kinds nothing is toxic; repeated rows are scored each; an empty table
    gives an empty result; other columns are ignored.
    """
    held_out = F.coalesce(fold(F.col("doc_id"), 5) == 0, F.lit(False))
    rows = texts_of(docs, held_out=held_out)
    marked = labels.filter("toxic in (0, 1)").groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    model = train(rows.filter("not held_out").select("doc_id", "text"), marked)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for first in range(0, whole.num_rows, 256):
                batch = whole.slice(first, 256)
                features, spans = model.tag([text or "" for text in batch.column("text").to_pylist()])
                score = model.scores(features)
                places = [[{"start": a, "end": b} for a, b in row] for row in spans]
                kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
                columns = [batch.column("doc_id"), batch.column("held_out"), pa.array(score), pa.array((score >= 0.5).astype(np.int32)), pa.array(places, kind)]
                yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "held_out", "score", "predicted", "spans"])

    return rows.mapInArrow(judge, "doc_id long, held_out boolean, score double, predicted int, spans array<struct<start: int, end: int>>")


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """How toxic is every document, and which words make it so?"""
    return score_toxicity(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))
