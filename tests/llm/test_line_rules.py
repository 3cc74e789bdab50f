"""Quality rules against a plain Python reading, and boilerplate lines on small made-up hosts."""

from __future__ import annotations

import re
from collections import Counter

from basketry.llm import line_rules

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def base_counts(text: str | None) -> tuple:
    text = text or ""
    words = WORD.findall(text)
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    often = Counter(windows)
    covered = {i + j for i, window in enumerate(windows) if often[window] > 1 for j in range(8)}
    lines = [line for line in text.split("\n") if WORD.search(line)]
    failed = len(words) < 20 or 100 * len(covered) > 30 * len(words)
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered), failed


def test_base_columns_match_python(spark):
    phrase = "one two three four five six seven eight"
    texts = [
        None,
        "",
        " \t\r\n\v\f ",
        "one",
        f"{phrase} {phrase} nine",
        f"{phrase}\n{phrase}\n\n{phrase} <b>&\n",
        "née à #  wide über\u0085 " * 30,
        " ".join(f"w{i}" for i in range(30_000)),
        "a " * 5_000,
    ]
    rows = [(n, "h", text, n) for n, text in enumerate([*texts, *texts])]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string, host int")
    got = {row.doc_id: tuple(row)[1:7] for row in line_rules.judge_documents(docs).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed").collect()}
    assert got == {n: base_counts(text) for n, _, text, _ in rows}


def test_shared_lines_deplete_documents_but_copies_do_not(spark):
    banner = "accept all cookies to go on reading this page " * 3
    own = [" ".join(f"w{n}x{i}" for i in range(40)) for n in range(60)]
    rows = [(n, "hot", f"{banner}\nshort {n} tail") for n in range(20)]
    rows += [(100 + n, "hot", f"{own[0]}\n{own[1]}") for n in range(30)]
    rows += [(200 + n, None, f"{own[n]}\n{own[n + 1]} end") for n in range(5)]
    kept = {row.doc_id: row.kept for row in line_rules.judge_documents(
        spark.createDataFrame(rows, "doc_id long, source string, text string")).collect()}
    assert {n for n, keep in kept.items() if not keep} == set(range(20))


def test_lines_that_always_stand_together_are_boilerplate(spark):
    notice, footer = (" ".join(f"{name}{i}" for i in range(20)) for name in ("cookie", "legal"))
    rows = [(n, "hot", f"{notice}\nown words {n}\n{footer}") for n in range(11)]
    rows += [(100 + n, "copied", f"{notice}\n{footer}") for n in range(2000)]
    rows += [(5000 + n, "copied", f"{notice}\nown words {n}") for n in range(10)]
    judged = line_rules.judge_documents(spark.createDataFrame(rows, "doc_id long, source string, text string")).collect()
    assert {row.doc_id: row.removed_words for row in judged if row.removed_words} == {
        **{n: 40 for n in range(11)}, **{100 + n: 20 for n in range(2000)}, **{5000 + n: 20 for n in range(10)}}
    assert {row.doc_id for row in judged if row.kept} == set(range(100, 2100))


def test_every_occurrence_of_a_shared_line_is_removed(spark):
    shared = ["Reply Share Report", "reply  share report", "Reply Share Report"]
    rows = [(n, "forum", "\n".join(f"own{n}x{i}\n{shared[i % 3]}" for i in range(30))) for n in range(11)]
    judged = line_rules.judge_documents(spark.createDataFrame(rows, "doc_id long, source string, text string")).collect()
    assert {(row.n_words, row.removed_words, row.base_failed, row.kept) for row in judged} == {(120, 90, False, False)}


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, source string, text string")
    assert line_rules.judge_documents(docs).count() == 0
