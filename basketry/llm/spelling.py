"""Spelling variants: words that differ by one letter, grouped under their most common form.

Words are found through a variable-length gram index. A dictionary holds the
common grams of three and four letters; every place of a word contributes the
longest dictionary gram that starts there, or its first two letters. One edit
leaves some grams untouched, and which ones is known per word: two grams are
enough to have one of them survive any edit, so only the lists of the two
rarest such grams are merged, and each candidate is verified.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.llm.tables import let_workers_import, read_table, stored, text_slices, texts_of

MIN_LETTERS = 6
MIN_USES = 5
# A form must be used this many times as often as its variant.
FORM_RATIO = 5
# One in this many of a document's words loses a letter.
TYPO_RATE = 199
SHORTEST_GRAM, LONGEST_GRAM = 2, 4
# A longer gram enters the dictionary if it is at least this share of all grams of its length,
# so each length has at most 100,000 of them.
MIN_GRAM_SHARE = 1e-5
END = "$"
# Distinct words that a task holds before it passes their counts on.
COUNTED_AT_ONCE = 500_000

# One byte per code point up to U+00FF: letters stay, A-Z become small, the rest are blanks.
_LETTERS = bytes(code if 97 <= code <= 122 or code >= 0xC0 else code + 32 if 65 <= code <= 90 else 32 for code in range(256))


def document_words(doc_id: int | None, text: str) -> Counter[bytes]:
    """A document's letter runs (Latin-1 bytes) and their counts, after deleting a letter from one run in TYPO_RATE.

    The deletions depend only on the document's id and the run, so every run gives the same word.
    """
    start = zlib.crc32(b"%d:" % doc_id if doc_id is not None else b":")
    words: Counter[bytes] = Counter()
    for run, uses in Counter(text.encode("latin-1", "replace").translate(_LETTERS).split()).items():
        code = zlib.crc32(run if run.isascii() else run.decode("latin-1").encode(), start)
        if code % TYPO_RATE == 0:
            at = code % len(run)
            run = run[:at] + run[at + 1 :]
        words[run] += uses
    return words


def count_words(docs: DataFrame, min_letters: int = MIN_LETTERS, min_uses: int = MIN_USES) -> DataFrame:
    """(word, n) of all words of ``docs`` (doc_id, text) that are long and common enough."""

    def rows(words: Counter[bytes]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array([word.decode("latin-1") for word in words], pa.string()), pa.array(list(words.values()), pa.int64())], names=["word", "n"]
        )

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words: Counter[bytes] = Counter()
        for whole in batches:
            for batch, texts in text_slices(whole):
                for doc_id, text in zip(batch.column("doc_id").to_pylist(), texts, strict=True):
                    for word, uses in document_words(doc_id, text.decode()).items():
                        if len(word) >= min_letters:
                            words[word] += uses
                if len(words) > COUNTED_AT_ONCE:
                    yield rows(words)
                    words = Counter()
        yield rows(words)

    counted = texts_of(docs).mapInArrow(count, "word string, n long")
    return counted.groupBy("word").agg(F.sum("n").alias("n")).filter(F.col("n") >= min_uses)


def gram_dictionary(words: DataFrame, min_share: float = MIN_GRAM_SHARE) -> dict[str, int]:
    """Common grams of the words and how often they occur; two-letter grams are there whatever their share."""
    found: dict[str, int] = {}
    marked = F.concat("word", F.lit(END))
    for size in range(SHORTEST_GRAM, LONGEST_GRAM + 1):
        places = F.sequence(F.lit(1), F.length(marked) - size + 1)
        grams = words.select(F.explode(F.transform(places, lambda at: F.substring(marked, at, F.lit(size)))).alias("gram"))
        counts = grams.groupBy("gram").agg(F.count("*").alias("uses"))
        least = F.lit(min_share) * (words.select(F.sum(F.length(marked) - size + 1)).first()[0] or 0)
        found |= {row.gram: row.uses for row in counts.filter(F.col("uses") >= least).collect()}
    return found


class Grams:
    """Decomposes words by a gram dictionary and picks the grams that are looked up."""

    def __init__(self, dictionary: dict[str, int]):
        self.uses = dictionary
        self.begun = {gram[:size] for gram in dictionary for size in range(1, len(gram))}

    def decompose(self, word: str) -> list[str]:
        """For every place of the word, the longest dictionary gram that starts there."""
        marked, grams = word + END, []
        for at in range(len(word)):
            size = min(LONGEST_GRAM, len(marked) - at)
            while size > SHORTEST_GRAM and marked[at : at + size] not in self.uses:
                size -= 1
            grams.append(marked[at : at + size])
        return grams

    def first_safe_edit(self, word: str, at: int, size: int) -> int:
        """The first place at and after which an edit leaves the gram at ``at`` as it is.

        The edit must come after the gram, and no longer dictionary gram may
        begin with the letters from ``at`` up to the edit.
        """
        edit = at + size
        while edit < at + LONGEST_GRAM and word[at:edit] in self.begun:
            edit += 1
        return edit

    def looked_up(self, word: str, grams: list[str]) -> tuple[int, int]:
        """Places of two grams of which any single edit leaves one untouched, with the shortest lists.

        An edit before the second gram only moves it, and one from the first
        gram's safe place on leaves that gram alone.
        """
        cost = [self.uses.get(gram, 0) for gram in grams]
        pairs = (
            (cost[first] + cost[second], first, second)
            for first in range(len(grams))
            for second in range(self.first_safe_edit(word, first, len(grams[first])), len(grams))
        )
        return min(pairs)[1:]


def near_pairs(words: DataFrame, min_share: float = MIN_GRAM_SHARE) -> DataFrame:
    """(word, n, other, other_n) for all words exactly one inserted, deleted or replaced letter apart, both ways.

    ``words`` (word, n) have six letters or more each: in shorter ones an edit
    may touch every gram. Of a pair the shorter word looks for the longer one.
    """
    grams = Grams(gram_dictionary(words, min_share))
    places = pa.list_(pa.struct([("gram", pa.string()), ("at", pa.int32()), ("letters", pa.int32())]))

    def decompose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            held, wanted = [], []
            for word in batch.column("word").to_pylist():
                own, size = grams.decompose(word), len(word)
                first, second = grams.looked_up(word, own)
                held.append([{"gram": gram, "at": at, "letters": size} for at, gram in enumerate(own)])
                wanted.append(
                    [{"gram": own[first], "at": first, "letters": letters} for letters in (size, size + 1)]
                    + [{"gram": own[second], "at": second + more, "letters": size + more} for more in (0, 1)]
                )
            yield pa.RecordBatch.from_arrays([batch.column("word"), batch.column("n"), pa.array(held, places), pa.array(wanted, places)], names=["word", "n", "held", "wanted"])

    listed = "array<struct<gram: string, at: int, letters: int>>"
    let_workers_import(words.sparkSession)
    split = stored(words.mapInArrow(decompose, f"word string, n long, held {listed}, wanted {listed}"))
    index = split.select(F.col("word").alias("other"), F.col("n").alias("other_n"), F.inline("held"))
    found = (
        split.select("word", "n", F.inline("wanted"))
        .join(index, ["gram", "at", "letters"])
        .filter((F.length("word") < F.col("letters")) | (F.col("word") < F.col("other")))
        .filter(F.levenshtein("word", "other", 1) == 1)
        .select("word", "n", "other", "other_n")
        .distinct()
    )
    both = F.array(F.struct("word", "n", "other", "other_n"), F.struct(F.col("other").alias("word"), F.col("other_n").alias("n"), F.col("word").alias("other"), F.col("n").alias("other_n")))
    return found.select(F.inline(both))


def follow_forms(forms: DataFrame) -> DataFrame:
    """(word, root) for every row of ``forms`` (word, form): the last form reached from the word.

    Each pass doubles the steps that a word is ahead; as every form is several
    times as common as its variant, a few passes reach all roots.
    """
    ahead = stored(forms.filter("form is not null").select("word", F.col("form").alias("root")))
    while True:
        further = ahead.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = stored(ahead.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")))
        ahead = moved.select("word", "root")
        if moved.filter("moved").isEmpty():
            return ahead


def group_spellings(docs: DataFrame, form_ratio: int = FORM_RATIO, min_uses: int = MIN_USES) -> DataFrame:
    """One row per common word of ``docs`` (doc_id, text) with its form and root.

    Returns word, form (the most common word one letter away, ties by code
    point, where it is ``form_ratio`` times as common; else null), root (the
    last form that following forms reaches), n (uses), n_near (words one letter
    away) and form_n. Null and empty texts have no words, repeated rows count
    each, an empty table gives an empty result; other columns are ignored.
    """
    words = stored(count_words(docs, min_uses=min_uses))
    best = F.min(F.struct((-F.col("other_n")).alias("uses"), F.col("other").alias("form")))
    near = near_pairs(words).groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    common = -F.col("best.uses") >= form_ratio * F.col("n")
    forms = stored(
        words.join(near, "word", "left").select(
            "word",
            F.when(common, F.col("best.form")).alias("form"),
            "n",
            F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
            F.when(common, -F.col("best.uses")).alias("form_n"),
        )
    )
    return forms.join(follow_forms(forms), "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def spelling_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Which words are rare spellings of a common one?"""
    return group_spellings(read_table(spark, folder, "documents"))
