"""License phrases and notices against a plain Python reading of made-up texts."""

from __future__ import annotations

import re

from basketry.llm import licenses


def plain(text: str | None) -> tuple:
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
    places = [(i, label) for phrase, label in licenses.PHRASES.items() for i in range(len(words)) if words[i : i + len(phrase.split())] == phrase.split()]
    starts = [i for i, _ in places]
    return len(words), len(places), min(starts, default=None), max(starts, default=None), ",".join(sorted({label for _, label in places}))


def test_phrases_match_python_and_notices_add_labels(spark):
    texts = {
        None: "",
        "": "",
        "Released UNDER the MIT-License. Licensed under the Apache License, Version 2.0. cc by_nc cc by-nc": "apache-2,cc-by-nc,mit",
        "under the MIT\nlicense under the mit licenses": "mit",
        "é This work is licensed under the GNU General Public License, version 3.": "gpl-3",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and documentation": "mit",
        "Permission to copy the software and its documentation is free of charge for any person": "",
        "GNU is a general word in public, a license version 3 is not": "",
        "word " * 20_000: "",
    }
    rows = [(n, text, "x") for n, text in enumerate(texts)]
    docs = spark.createDataFrame([*rows, rows[4]], "doc_id long, text string, words string")
    found = licenses.scan_licenses(docs).collect()
    assert len(found) == len(rows) + 1
    for row in found:
        text = rows[row.doc_id][1]
        assert (row.n_words, row.n_base, row.first_word, row.last_word, row.base_labels) == plain(text)
        assert row.labels == texts[text] and 0 <= row.score <= 1 and (row.score > 0) == bool(row.labels)


def test_every_notice_counts_whatever_else_a_file_holds(spark):
    notices = [notice for _, notice, _ in licenses.NOTICES]
    prose = " ".join(sorted({word for notice in notices for word in licenses.plain(notice)}))
    mit, bsd = notices[0], notices[2]
    texts = [f"{mit}. {bsd}.", ". ".join(notices), *[f"{prose} {notice} {prose}" for notice in notices], *[mit] * 30]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    labels = {row.doc_id: set(row.labels.split(",")) for row in licenses.scan_licenses(docs).collect()}
    assert labels[0] == {"bsd", "mit"}
    assert labels[1] == {label for label, *_ in licenses.NOTICES}
    assert all(label in labels[n] for n, (label, *_) in enumerate(licenses.NOTICES, 2))


def test_empty_table(spark):
    assert licenses.scan_licenses(spark.createDataFrame([], "doc_id long, text string")).count() == 0
