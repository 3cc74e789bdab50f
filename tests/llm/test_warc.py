"""WARC archives: exact round trip of made-up pages through the index."""

from __future__ import annotations

import hashlib

import pytest

from basketry.llm import warc


@pytest.mark.parametrize("size", [1 << 30, 2_000])
def test_round_trip(spark, tmp_path, size):
    long = "<p>é\r\n\r\nx</p>" * 20
    pages = [(9, "http://a/9", long), (3, "http://a/3\r\nX: 1", long), (5, None, long), (1, "u", ""), (2, "u", None), (4, "u", "a" * 99), (6, "u", "a" * 99), (7, "u", "a" * 100)]
    pages += [(n, f"http://b/{n}", f"page {n} " * n) for n in range(10, 60)]
    frame = spark.createDataFrame([(*page, "x") for page in pages], "page_id long, url string, html string, digest string")
    root = str(tmp_path / "warc")
    index = warc.write_archives(frame, root, archive_bytes=size)
    found = {row.page_id: tuple(row)[1:] for row in warc.read_records(index, root).collect()}
    for page_id, _, html in pages:
        data = (html or "").encode()
        refers = 3 if html == long and page_id != 3 else None
        assert found[page_id] == (len(data), hashlib.sha256(data).hexdigest(), "revisit" if refers else "response", refers)
    assert len(found) == len(pages) == index.count()
    some = warc.read_records(index.filter("page_id in (3, 40)"), root).collect()
    assert sorted(row.page_id for row in some) == [3, 40]


def test_empty_table(spark, tmp_path):
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    assert warc.read_records(warc.write_archives(pages, str(tmp_path / "w")), str(tmp_path / "w")).count() == 0
